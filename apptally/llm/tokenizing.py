"""Encode texts as token ids using a vocabulary file from the `tokenizers` library."""

import os
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from apptally.llm.arrays import (
    flatten_list_array,
    counts_to_offsets,
    build_list_array,
    slice_by_text_bytes,
)
from apptally.llm.workers import WorkerLocal

# The dtype of token ids in binary columns.
ID_TYPE = np.dtype("<u4")

# Per-worker memory limit for the word cache.
MEMO_BYTES = 48 << 20
# Each block lookup scans the whole cache, so use larger blocks than usual to amortize the cost.
MEMO_BLOCK_BYTES = 4 << 20
_NEW_WORD_BYTES = 256 << 10
_CALL_BYTES = 4 << 10

_SPACING_PROBE = " It's  a\ttest,\n\nof\x0b12\x0cspaced\r\nwords. "


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of vocabulary file `name` in `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordEncodingCache:
    """Encodes each distinct word once and caches the results up to `MEMO_BYTES`, with no eviction.

    Frequent words tend to appear early, so the hit rate stays high once the cache is full.
    """

    def __init__(self, encode_words: Callable[[pa.Array], pa.Array]):
        self._encode_words = encode_words
        self._pages: list[tuple[pa.Array, pa.Array]] = []
        self._size = 0

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of `words` and the per-word offsets."""
        dict_encoded = words.dictionary_encode()
        distinct_words = dict_encoded.dictionary
        word_indices = [np.empty(0, np.int64)]
        id_lists = [pa.array([], pa.list_(pa.int32()))]
        if self._pages:
            cached_words = pa.chunked_array(
                [page_words for page_words, _ in self._pages]
            )
            matches = pc.index_in(cached_words, distinct_words).fill_null(-1).to_numpy()
            for _, page_ids in self._pages:
                page_matches = matches[: len(page_ids)]
                matches = matches[len(page_ids) :]
                hits = np.flatnonzero(page_matches >= 0)
                word_indices.append(page_matches[hits])
                id_lists.append(page_ids.take(hits))
        misses = np.delete(np.arange(len(distinct_words)), np.concatenate(word_indices))
        if len(misses):
            word_indices.append(misses)
            id_lists.append(self._learn(distinct_words.take(misses)))
        take_indices = np.argsort(np.concatenate(word_indices))[
            dict_encoded.indices.to_numpy()
        ]
        return flatten_list_array(pa.concat_arrays(id_lists).take(take_indices))

    def _learn(self, words: pa.Array) -> pa.Array:
        id_lists = [
            self._encode_words(words[chunk])
            for chunk in slice_by_text_bytes(words, _NEW_WORD_BYTES)
        ]
        ids = pa.concat_arrays(id_lists)
        if self._size + words.nbytes + ids.nbytes <= MEMO_BYTES:
            self._pages.append((words, ids))
            self._size += words.nbytes + ids.nbytes
        return ids


class TextEncoder:
    """Produces the same ids as calling the tokenizer on each full text, without special tokens.

    A tokenizer that splits on whitespace and discards it encodes a word the same way in any
    context. In that case each distinct word is encoded only once, which is several times faster.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        per_word_ids = [
            token
            for word in _SPACING_PROBE.split()
            for token in self._encoded(word).ids
        ]
        ignores_whitespace = per_word_ids == self._encoded(_SPACING_PROBE).ids
        self._memo = (
            WordEncodingCache(self._encode_words) if ignores_whitespace else None
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null `texts`, appending `end_id` to each. Return ids and per-text offsets."""
        if self._memo:
            words = pc.ascii_split_whitespace(texts)
            ids, word_offsets = self._memo.encode(words.flatten())
            offsets = word_offsets[counts_to_offsets(words.value_lengths().to_numpy())]
        else:
            id_lists = (self._encoded(text).ids for text in texts.to_pylist())
            ids, offsets = flatten_list_array(
                pa.array(id_lists, pa.list_(pa.int32()), size=len(texts))
            )
        terminated_ids = np.insert(ids, offsets[1:], end_id).astype(ID_TYPE)
        return terminated_ids, offsets + np.arange(len(offsets))

    def _encoded(self, text: str):
        return self._tokenizer.encode(text, add_special_tokens=False)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in batched calls, mapping tokens back to words by character offset."""
        id_lists = []
        for chunk in slice_by_text_bytes(words, _CALL_BYTES):
            encoded = self._encoded(" ".join(words[chunk].to_pylist()))
            token_starts = np.fromiter(chain.from_iterable(encoded.offsets), np.int64)[
                ::2
            ]
            word_starts = counts_to_offsets(pc.utf8_length(words[chunk]).to_numpy() + 1)
            ids = np.array(encoded.ids, np.int32)
            id_lists.append(
                build_list_array(ids, np.searchsorted(token_starts, word_starts))
            )
        return pa.concat_arrays(id_lists)


def create_shared_encoder(
    spark: SparkSession, tokenizer_path: str
) -> WorkerLocal[TextEncoder]:
    """Create a worker-local encoder. The tokenizer file only needs to exist on the driver."""
    return WorkerLocal(
        spark, TextEncoder, Path(tokenizer_path).read_text(encoding="utf-8")
    )
