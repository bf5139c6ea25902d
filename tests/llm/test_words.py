import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from apptally.llm import arrays, tokenizing
from apptally.llm.words import WordBlock
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    random_text,
    word_ngrams,
    split_into_words,
)

TEXTS = [text or "" for text in EDGE_CASE_TEXTS]


@pytest.mark.parametrize("width", [1, 2, 13])
def test_window_hashes_are_equal_iff_words_are_equal(width):
    rng = random.Random(1)
    similar_words = [
        "a",
        "a\0",
        "b",
        "ab",
        "abcdefgh",
        "abcdefghi",
        "abcdefgh" * 2,
        "iabcdefgh",
    ]
    texts = TEXTS + [" \n".join(rng.choices(similar_words, k=n)) for n in range(40)] * 2
    hashes, counts = WordBlock(pa.array(["left out", *texts])[1:]).window_hashes(width)
    expected = [word_ngrams(split_into_words(text), width) for text in texts]
    assert counts.tolist() == [len(ngrams) for ngrams in expected]
    pairs = set(zip(hashes.tolist(), sum(expected, [])))
    assert (
        len(pairs)
        == len({key for key, _ in pairs})
        == len({window for _, window in pairs})
    )


@pytest.mark.parametrize("texts", [[], [""], [" ", ""]])
def test_block_without_words_has_no_windows(texts):
    hashes, counts = WordBlock(pa.array(texts, pa.string())).window_hashes(
        2, keep_short=True
    )
    assert (len(hashes), counts.tolist()) == (0, [0] * len(texts))


def test_slice_by_size_covers_all_rows_without_splitting_any():
    blocks = arrays.slice_by_size(np.array([4, 4, 4, 50, 0, 1]), 10)
    assert [(block.start, block.stop) for block in blocks] == [(0, 3), (3, 4), (4, 6)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("memo_bytes", [0, 30_000, 1 << 30])
def test_memoized_encoding_matches_reference_tokenizer(
    vocabulary, monkeypatch, name, memo_bytes
):
    monkeypatch.setattr(tokenizing, "MEMO_BYTES", memo_bytes)
    tokenizer = Tokenizer.from_file(vocabulary(name))
    encoder = tokenizing.TextEncoder(tokenizer.to_str())
    rng = random.Random(2)
    characters = sorted(set("".join(TEXTS)))
    for _ in range(4):
        noise = ["".join(rng.choices(characters, k=200)) for _ in range(20)]
        texts = [*TEXTS, *noise, random_text(rng, 600)]
        ids, offsets = encoder.encode(pa.array(texts), end_id=7)
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids + [7] for text in texts
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == expected
