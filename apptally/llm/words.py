"""Word splitting with Spark expressions, and word offsets and hashes for blocks of texts.

A word is a run of characters other than ASCII whitespace (space, and tab through carriage return).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_extract_all,
)

from apptally.llm.arrays import (
    flatten_binary_array,
    mix64,
    counts_to_offsets,
    concat_ranges,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Maps each byte to a class. A word is a run of bytes of the same nonzero class.
NON_WHITESPACE_TABLE = bytes(not bytes([byte]).isspace() for byte in range(256))

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def sanitize_text(column: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(column), lit("")))


def extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def _compute_powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


class WordBlock:
    """The words in a block of non-null texts, indexed consecutively across the block.

    Word `i` is `data[starts[i]:stops[i]]`. Text `t` has `counts[t]` words starting at word index
    `offsets[t]`, and begins at byte offset `text_starts[t]`.
    """

    def __init__(self, texts: pa.Array, class_table: bytes = NON_WHITESPACE_TABLE):
        self.data, self.text_starts = flatten_binary_array(texts)
        byte_classes = np.frombuffer(self.data.translate(class_table), np.uint8)
        is_boundary = np.ones(len(byte_classes) + 1, bool)
        is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
        is_boundary[self.text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(byte_classes[boundaries[:-1]])
        self.starts = boundaries[word_runs]
        self.stops = boundaries[word_runs + 1]
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)

    def window_hashes(
        self, width: int, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a 64-bit hash of each sliding window of `width` words, and the count per text.

        With `keep_short`, a text with 1 to `width` - 1 words gets a single window of all its words.
        """
        counts = np.maximum(self.counts - width + 1, keep_short & (self.counts > 0))
        starts = concat_ranges(self.offsets[:-1], counts)
        stops = starts + np.repeat(np.minimum(self.counts, width), counts)
        # Polynomial rolling hash: prefix sums give any window's hash in constant time.
        prefix_sums = np.zeros(len(self.starts) + 1, np.uint64)
        np.cumsum(
            self._hashes() * _compute_powers(_HASH_BASE, len(self.starts)),
            out=prefix_sums[1:],
        )
        inverse_powers = _compute_powers(_HASH_BASE_INVERSE, len(self.starts))[starts]
        return (
            mix64((prefix_sums[stops] - prefix_sums[starts]) * inverse_powers),
            counts,
        )

    def _hashes(self) -> np.ndarray:
        """Hash each word by summing the hashes of its 8-byte chunks."""
        uint64_view = np.ndarray(
            len(self.data), "<u8", self.data + bytes(8), strides=(1,)
        )
        chunk_counts = (self.stops - self.starts + 7) >> 3
        chunk_starts = np.repeat(self.starts, chunk_counts) + 8 * concat_ranges(
            0, chunk_counts
        )
        remaining = np.repeat(self.stops, chunk_counts) - chunk_starts
        chunks = uint64_view[chunk_starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        chunk_hashes = mix64(
            chunks + remaining.astype(np.uint64) * np.uint64(_HASH_BASE)
        )
        return np.add.reduceat(chunk_hashes, counts_to_offsets(chunk_counts)[:-1])
