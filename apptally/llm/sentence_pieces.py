"""Encoding and decoding with a SentencePiece model, BPE or unigram.

The distinct uncached words of a batch are concatenated and indexed by a suffix array. A binary
search for every vocabulary piece gives the range of its occurrences. These become the edges of a
lattice, and relaxing them in order of position finds the model's segmentation. The `sentencepiece`
library is only used to load the model and normalise the text.
"""

import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from apptally.llm.arrays import (
    flatten_binary_array,
    counts_to_offsets,
    slice_by_size,
    build_binary_array,
    build_list_array,
    slice_by_text_bytes,
)
from apptally.llm.merge_order import MergeOrder
from apptally.llm.piece_lattice import UNKNOWN, Lattice
from apptally.llm.suffix_array import PatternSet
from apptally.llm.tokenizing import MEMO_BLOCK_BYTES, WordEncodingCache
from apptally.llm.words import sanitize_text
from apptally.llm.workers import WorkerLocal

# Represents a space in pieces and in normalised text.
SPACE_MARKER = "▁"
# A unigram model scores an unknown character this far below its lowest-scoring piece.
_UNKNOWN_PENALTY = 10


def _parse_model(model_file: bytes):
    """Parse the model proto, rejecting models for which encoding could differ from the library."""
    model = sentencepiece_model_pb2.ModelProto.FromString(model_file)
    trainer_spec = model.trainer_spec
    piece_types = model.SentencePiece
    if trainer_spec.model_type not in (trainer_spec.BPE, trainer_spec.UNIGRAM):
        raise ValueError("only BPE and unigram models are supported")
    if any(
        piece.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
        for piece in model.pieces
    ):
        raise ValueError("user-defined and unused pieces are not supported")
    if any(SPACE_MARKER in piece.piece.lstrip(SPACE_MARKER) for piece in model.pieces):
        raise ValueError("pieces that reach across words are not supported")
    return model


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split normalised texts before each run of space markers; return words and per-text offsets."""
    data, text_starts = flatten_binary_array(texts)
    marker = SPACE_MARKER.encode()
    padded = np.frombuffer(data + bytes(len(marker)), np.uint8)
    is_marker = np.logical_and.reduce(
        [padded[shift:][: len(data) + 1] == byte for shift, byte in enumerate(marker)]
    )
    is_boundary = is_marker.copy()
    is_boundary[len(marker) :] &= ~is_marker[: -len(marker)]
    is_boundary[text_starts] = True
    boundaries = np.flatnonzero(is_boundary)
    return build_binary_array(data, boundaries).cast(pa.string()), np.searchsorted(
        boundaries, text_starts
    )


class PieceEncoder:
    """Encodes batches of texts as lists of token ids."""

    def __init__(self, model_file: bytes):
        model = _parse_model(model_file)
        self._processor = processor = SentencePieceProcessor(model_proto=model_file)
        normal_type = model.SentencePiece.NORMAL
        scores = {
            piece.piece: piece.score
            for piece in model.pieces
            if piece.type == normal_type
        }
        is_bpe = model.trainer_spec.model_type == model.trainer_spec.BPE
        self._merges = MergeOrder(scores) if is_bpe else None
        pieces = self._merges.pieces if self._merges else list(scores)
        self._patterns = PatternSet(pieces)
        self._lengths = np.array([*map(len, pieces), 1], np.int32)
        self._scores = np.array(
            [*map(scores.get, pieces), min(scores.values()) - _UNKNOWN_PENALTY]
        )
        self._ids = np.array(
            [*processor.piece_to_id(pieces), processor.unk_id()], np.int32
        )
        self._spells_bytes = model.trainer_spec.byte_fallback
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        self._memo = WordEncodingCache(self._encode_words)

    def encode(self, texts: pa.Array) -> pa.Array:
        normalised = [self._processor.normalize(text) for text in texts.to_pylist()]
        words, offsets = _split_words(pa.array(normalised, pa.string()))
        ids, word_offsets = self._memo.encode(words)
        return build_list_array(ids, word_offsets[offsets])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        # No piece contains NUL, so using it as the separator prevents matches across words.
        joined = "\0".join([*words.to_pylist(), ""])
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        word_starts = counts_to_offsets(pc.utf8_length(words).to_numpy() + 1)
        lattice = Lattice(code_points, self._patterns, self._lengths)
        if self._merges:
            starts, piece_indices = lattice.merged_path(self._merges)
        else:
            starts, piece_indices = lattice.best_scored_path(self._scores)
        separators = np.searchsorted(starts, word_starts[1:] - 1)
        starts = np.delete(starts, separators)
        piece_indices = np.delete(piece_indices, separators)
        ids, offsets = self._spell_unknown(code_points, starts, piece_indices)
        return build_list_array(ids, offsets[np.searchsorted(starts, word_starts)])

    def _spell_unknown(
        self, code_points: np.ndarray, starts: np.ndarray, piece_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of a lattice path, and each edge's offset into them.

        With byte fallback, an unknown character is encoded as its UTF-8 bytes. Without it, a run of
        unknown characters collapses to a single unknown id.
        """
        is_unknown = piece_indices == UNKNOWN
        unknown_chars = code_points[starts[is_unknown]]
        counts = np.ones(len(piece_indices), np.int64)
        if self._spells_bytes:
            counts[is_unknown] = np.searchsorted(
                [0, 0x80, 0x800, 0x10000], unknown_chars, "right"
            )
        else:
            counts[is_unknown] = np.diff(starts[is_unknown], prepend=-2) > 1
        ids = np.repeat(self._ids[piece_indices], counts)
        if self._spells_bytes:
            utf8_bytes = np.frombuffer(
                unknown_chars.tobytes().decode("utf-32-le").encode(), np.uint8
            )
            ids[np.repeat(is_unknown, counts)] = self._byte_ids[utf8_bytes]
        return ids, counts_to_offsets(counts)


class PieceDecoder:
    """Decodes batches of token id lists into texts."""

    def __init__(self, model_file: bytes):
        model = _parse_model(model_file)
        piece_types = model.SentencePiece
        normalizer = model.normalizer_spec
        strip_leading_space = (
            normalizer.add_dummy_prefix or normalizer.remove_extra_whitespaces
        )

        def get_surface(piece, strip_prefix: str) -> bytes:
            if piece.type == piece_types.BYTE:
                return bytes.fromhex(piece.piece[3:5])
            if piece.type == piece_types.NORMAL:
                return (
                    piece.piece.removeprefix(strip_prefix)
                    .replace(SPACE_MARKER, " ")
                    .encode()
                )
            return (
                model.trainer_spec.unk_surface.encode()
                if piece.type == piece_types.UNKNOWN
                else b""
            )

        surfaces = [get_surface(piece, "") for piece in model.pieces]
        leading_surfaces = [
            get_surface(piece, SPACE_MARKER * strip_leading_space)
            for piece in model.pieces
        ]
        self._surfaces = pa.array(surfaces + leading_surfaces)
        self._is_visible = np.array([bool(text) for text in surfaces])
        self._unknown_id = [piece.type for piece in model.pieces].index(
            piece_types.UNKNOWN
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        offsets = counts_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        vocab_size = len(self._is_visible)
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self._unknown_id)
        visible_positions = np.append(np.flatnonzero(self._is_visible[ids]), len(ids))
        first_visible = visible_positions[
            np.searchsorted(visible_positions, offsets[:-1])
        ]
        ids[first_visible[first_visible < offsets[1:]]] += vocab_size
        joined = pc.binary_join(
            build_list_array(self._surfaces.take(ids), offsets), b""
        )
        try:
            return joined.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in joined.to_pylist()
            )
            return pa.array([re.sub(r"[\udc80-\udcff]", "�", text) for text in escaped])


def _shared(spark: SparkSession, factory: type, model_path: str) -> WorkerLocal:
    model_file = Path(model_path).read_bytes()
    _parse_model(model_file)
    return WorkerLocal(spark, factory, model_file)


def encode_pieces(
    documents: DataFrame, model_path: str, with_decoded: bool = False
) -> DataFrame:
    """Add `ids`, the token ids of each full `text`, without BOS or EOS tokens.

    `with_decoded` also adds `decoded`, the round-tripped text, computed in the same UDF call.
    It differs from `text` where the model normalises, and where a text contains the space marker.

    A null or empty text has no ids. Rows are encoded independently, so document ids, duplicates and
    length do not matter. Other columns are preserved, and existing output columns are overwritten.
    """
    encoder = _shared(documents.sparkSession, PieceEncoder, model_path)
    decoder = (
        _shared(documents.sparkSession, PieceDecoder, model_path)
        if with_decoded
        else None
    )
    output_types = {"ids": "array<int>"} | ({"decoded": "string"} if decoder else {})

    @arrow_udf(", ".join(map(" ".join, output_types.items())))
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in slice_by_text_bytes(texts, MEMO_BLOCK_BYTES):
                ids = encoder.get().encode(texts[chunk])
                columns = [ids, decoder.get().decode(ids)] if decoder else [ids]
                yield pa.StructArray.from_arrays(columns, list(output_types))

    result = encode(sanitize_text())
    return documents.withColumns({name: result[name] for name in output_types})


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Add or replace `decoded`, the text decoded from each array of `ids`.

    A null or empty array decodes to an empty string. Control ids are skipped, null and
    out-of-vocabulary ids decode as the unknown piece, and each invalid UTF-8 byte becomes U+FFFD.
    """
    decoder = _shared(encoded.sparkSession, PieceDecoder, model_path)

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for chunk in slice_by_size(
                id_lists.value_lengths().fill_null(0).to_numpy()
            ):
                yield decoder.get().decode(id_lists[chunk])

    return encoded.withColumn("decoded", decode(col("ids").try_cast("array<int>")))
