import os
from pathlib import Path

import pytest

from apptally.llm import (
    hamming_join,
    repeated_spans,
    robust_covariance,
    shared_keys,
    top_products,
)


@pytest.fixture(scope="session")
def vocabulary():
    """Return a function that resolves a vocabulary file name to its path."""
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("set TOKENIZER_DIR to the folder of vocabulary files")
    return lambda name: str(Path(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture
def tiny_limits(monkeypatch, as_if_large):
    """Make small inputs span many buckets, shuffles, tiles and blocks, as a large corpus would."""
    monkeypatch.setattr(shared_keys, "BUCKET_KEYS", 2000)
    monkeypatch.setattr(shared_keys, "FAN_OUT", 4)
    monkeypatch.setattr(hamming_join, "TILE", 7)
    monkeypatch.setattr(repeated_spans, "BLOCK_WORDS", 16)
    monkeypatch.setattr(repeated_spans, "PASSAGES_PER_COPY", 3)
    monkeypatch.setattr(top_products, "BLOCK_COMPONENTS", 100)
    monkeypatch.setattr(robust_covariance, "BROADCAST_GROUPS", 0)
