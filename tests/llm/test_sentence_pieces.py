import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from apptally.llm import queries
from apptally.llm.sentence_pieces import (
    PieceDecoder,
    PieceEncoder,
    decode_pieces,
    encode_pieces,
)
from apptally.llm.suffix_array import PatternSet
from tests.llm.support import EDGE_CASE_TEXTS, documents, edge_case_rows
from tests.support import assert_same_rows, read_rows, tuples


@pytest.fixture(scope="module")
def model_path(vocabulary):
    return vocabulary(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=model_path)


def make_random_model(rng, model_type, byte_fallback):
    """Build a random SentencePiece model over a three-letter alphabet.

    For BPE, scores often tie and do not follow any merge order.
    """
    model = sentencepiece_model_pb2.ModelProto()
    model.trainer_spec.model_type = getattr(model.trainer_spec, model_type)
    model.trainer_spec.byte_fallback = byte_fallback
    model.pieces.add(piece="<unk>", type=model.SentencePiece.UNKNOWN)
    for byte in range(256 * byte_fallback):
        model.pieces.add(piece=f"<0x{byte:02X}>", type=model.SentencePiece.BYTE)
    suffixes = ("".join(rng.choices("abc", k=n % 4 + 1)) for n in range(90))
    multi_char_pieces = (rng.choice("▁abc") + suffix for suffix in suffixes)
    for piece in dict.fromkeys([*"▁abc", *multi_char_pieces]):
        model.pieces.add(
            piece=piece, score=-rng.randint(1, 6 if model_type == "BPE" else 900)
        )
    return model


def test_suffix_array_finds_all_occurrences():
    rng = random.Random(1)
    text = "".join(rng.choices("ab\0\U0010ffff", [9, 9, 1, 1], k=3000)) + "a" * 40
    patterns = sorted(
        {text[n : n + n % 25 + 1].replace("\0", "c") for n in range(0, 3040, 7)}
    )
    matches = PatternSet(patterns).occurrences(np.array([*map(ord, text)]))
    assert sorted(zip(*matches)) == [
        (start, pattern_index)
        for start in range(len(text))
        for pattern_index, pattern in enumerate(patterns)
        if text.startswith(pattern, start)
    ]


def test_encode_and_decode_match_sentencepiece_on_random_sequences(model_path, library):
    rng = random.Random(2)
    model_bytes = Path(model_path).read_bytes()
    id_lists = [
        rng.choices(range(rng.choice([400, 32_000])), k=n % 40) for n in range(2000)
    ]
    texts = [library.decode(ids) for ids in id_lists]
    assert PieceDecoder(model_bytes).decode(pa.array(id_lists)).to_pylist() == texts
    assert PieceEncoder(model_bytes).encode(
        pa.array(texts)
    ).to_pylist() == library.encode(texts)


@pytest.mark.parametrize("byte_fallback", [False, True])
@pytest.mark.parametrize("kind", ["BPE", "UNIGRAM"])
def test_encode_matches_sentencepiece_on_random_models(kind, byte_fallback):
    rng = random.Random(3)
    for _ in range(10):
        model_bytes = make_random_model(rng, kind, byte_fallback).SerializeToString()
        texts = [
            "".join(rng.choices("abc é", [9, 9, 9, 2, 1], k=n)) for n in range(120)
        ]
        texts += EDGE_CASE_TEXTS[1:]
        expected = SentencePieceProcessor(model_proto=model_bytes).encode(texts)
        assert PieceEncoder(model_bytes).encode(pa.array(texts)).to_pylist() == expected


def test_rejects_model_with_pieces_spanning_words():
    model = make_random_model(random.Random(4), "BPE", False)
    model.pieces.add(piece="a▁b")
    with pytest.raises(ValueError, match="across words"):
        PieceEncoder(model.SerializeToString())


@pytest.mark.parametrize(
    "rows", [edge_case_rows(), [(1, None)], []], ids=["odd", "null", "empty"]
)
def test_encodes_all_rows_and_preserves_columns(spark, model_path, library, rows):
    encoded_df = encode_pieces(documents(spark, rows), model_path)
    result = tuples(
        decode_pieces(encoded_df, model_path).select("doc_id", "ids", "decoded", "row")
    )
    expected = [(doc_id, library.encode(text or "")) for doc_id, text in rows]
    assert result == [
        (doc_id, ids, library.decode(ids), "row") for doc_id, ids in expected
    ]


def test_decodes_null_and_out_of_vocabulary_ids(spark, model_path, library):
    ids_df = spark.createDataFrame([(None,), ([None, -1, 2**40],)], "ids array<long>")
    decoded_df = decode_pieces(ids_df, model_path).select("decoded")
    assert_same_rows(decoded_df, [("",), (library.decode([library.unk_id()] * 3),)])


def test_query_ids_match_sentencepiece(spark, data_root, library):
    data_dir = str(data_root / "sf0.01")
    expected = {
        row.doc_id: library.encode(row.text) for row in read_rows(data_dir, "documents")
    }
    result = tuples(queries.sentence_piece_ids(spark, data_dir))
    assert sorted(result) == [
        (n, ids, len(ids), True) for n, ids in sorted(expected.items())
    ]
