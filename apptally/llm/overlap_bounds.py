"""Exact upper bounds on the overlap of two sets, using a few bits per member.

A member unique to one set can never be in an intersection. Shared members are hashed into a bitmap
with XOR, so the Hamming distance between two bitmaps is at most the number of shared members in
which the sets differ (Sandes, Teodoro and Melo, "Bitmap Filter", 2020). The filter has no false
negatives and few false positives.
"""

from collections.abc import Callable, Iterable
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from apptally.llm.arrays import counts_to_offsets, build_list_array
from apptally.llm.shared_keys import find_shared_keys

# Minimum bits per shared member. Bitmaps are rounded up to a power-of-two number of 64-bit words.
_BITS_PER_MEMBER = 3
_BITMAP_WORDS_PER_BLOCK = 1 << 18


def _build_bitmaps(shared: np.ndarray) -> pa.RecordBatch:
    encoded_ids = pa.array(shared["doc_id"]).dictionary_encode()
    rows = encoded_ids.indices.to_numpy()
    counts = np.bincount(rows)
    widths = 1 << np.frexp((counts * _BITS_PER_MEMBER - 1) // 64)[1]
    offsets, (word_idx, bit_idx) = counts_to_offsets(widths), np.divmod(
        shared["place"], 64
    )
    words = np.zeros(offsets[-1], np.int64)
    np.bitwise_xor.at(
        words, offsets[rows] + word_idx % widths[rows], 1 << bit_idx.astype(np.int64)
    )
    return pa.record_batch(
        {
            "doc_id": encoded_ids.dictionary,
            "n_shared": counts,
            "bitmap": build_list_array(words, offsets),
        }
    )


def find_shared_members(
    df: DataFrame,
    extract_members: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    total_members: int,
) -> DataFrame:
    """Return `doc_id`, `n_shared` and `bitmap` for each set that shares a member with another.

    `extract_members` maps a batch of `df` to `occurrences` of hashes. `total_members` is the number
    of occurrences across all batches.
    """

    def assign_bit_positions(batch: pa.RecordBatch) -> Iterable[np.ndarray]:
        for members in extract_members(batch):
            members["place"] = members["key"] >> np.uint64(40)
            yield members

    schema = "doc_id long, n_shared long, bitmap array<long>"
    return find_shared_keys(
        df, assign_bit_positions, total_members, _build_bitmaps, schema
    )


def meets_jaccard_threshold(threshold: Fraction, overlap, size, other_size):
    """Check if sets sharing `overlap` members meet `threshold`. Accepts ints, arrays or Columns."""
    return (
        overlap * threshold.denominator
        >= (size + other_size - overlap) * threshold.numerator
    )


class OverlapBound:
    """Filter for pairs of sets that may be similar, using `size` and `find_shared_members` output."""

    def __init__(self, threshold: Fraction, sets: pa.RecordBatch):
        self._threshold = threshold
        self._sizes = sets["size"].to_numpy()
        self._shared = sets["n_shared"].to_numpy()
        self._widths = sets["bitmap"].value_lengths().to_numpy()
        # One table per width: all bitmaps at least that wide, XOR-folded to it, widest first.
        self._rows = np.argsort(np.argsort(-self._widths, kind="stable"))
        self._tables = {}
        table = np.empty((0, 2 * self._widths.max()), np.uint64)
        while width := table.shape[1] // 2:
            bitmaps = (
                sets["bitmap"]
                .filter(self._widths == width)
                .flatten()
                .to_numpy()
                .view(np.uint64)
            )
            table = np.vstack(
                [table[:, :width] ^ table[:, width:], bitmaps.reshape(-1, width)]
            )
            self._tables[width] = table

    def __call__(self, indices: np.ndarray, others: np.ndarray) -> np.ndarray:
        sizes = self._sizes[indices], self._sizes[others]
        max_overlap = np.minimum(self._shared[indices], self._shared[others])
        widths = np.minimum(self._widths[indices], self._widths[others])
        widths[~meets_jaccard_threshold(self._threshold, max_overlap, *sizes)] = 0
        for width, table in self._tables.items():
            pair_idx = np.flatnonzero(widths == width)
            for block in np.array_split(
                pair_idx, len(pair_idx) * width // _BITMAP_WORDS_PER_BLOCK + 1
            ):
                left, right = indices[block], others[block]
                diff_bits = np.bitwise_count(
                    table[self._rows[left]] ^ table[self._rows[right]]
                )
                max_matched = (
                    self._shared[left]
                    + self._shared[right]
                    - diff_bits.sum(axis=1, dtype=int)
                )
                max_overlap[block] = np.minimum(max_overlap[block], max_matched // 2)
        return meets_jaccard_threshold(self._threshold, max_overlap, *sizes)
