"""A character-level suffix array for finding all occurrences of many short patterns."""

import numpy as np

from apptally.llm.arrays import concat_ranges, find_run_boundaries

_MAX_CHARACTER = chr(0x10FFFF)


def _sort_suffixes(code_points: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix positions sorted by their first `depth` characters, using prefix doubling.

    Each pass packs as many consecutive prefix ranks as fit into a 63-bit sort key.
    """
    ranks = np.cumsum(np.bincount(code_points) > 0)[code_points]
    prefix_length = 1
    while True:
        bits_per_rank = int(ranks.max()).bit_length()
        ranks_per_key = min(63 // bits_per_rank, -(-depth // prefix_length))
        keys = np.zeros(len(ranks), np.int64)
        for shift in range(0, ranks_per_key * prefix_length, prefix_length):
            shifted_ranks = ranks[shift:]
            keys <<= bits_per_rank
            keys[: len(shifted_ranks)] |= shifted_ranks
        order = np.argsort(keys)
        prefix_length = ranks_per_key * prefix_length
        if prefix_length >= depth:
            return order.astype(np.int32)
        bounds = find_run_boundaries(keys[order])
        ranks[order] = np.repeat(np.arange(1, len(bounds)), np.diff(bounds))


class PatternSet:
    """Patterns for multi-pattern search. Each must be non-empty and contain no NUL characters."""

    def __init__(self, patterns: list[str]):
        self._width = max(map(len, patterns))
        # Lower and upper bounds of the fixed-width strings that start with each pattern.
        self._least = np.array(patterns, f"<U{self._width}")
        self._greatest = np.array(
            [pattern.ljust(self._width, _MAX_CHARACTER) for pattern in patterns]
        )

    def occurrences(self, code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and pattern index of every match in non-empty `code_points`."""
        suffixes = _sort_suffixes(code_points, self._width)
        padded = np.pad(code_points.astype("<u4"), (0, self._width))
        prefixes = np.ndarray(len(code_points), self._least.dtype, padded, strides=(4,))

        def count_suffixes(compare: np.ufunc, bounds: np.ndarray) -> np.ndarray:
            """Count the suffixes satisfying `compare` per bound, by vectorized binary search."""
            counts = np.zeros(len(bounds), np.int64)
            for bit in reversed(range(len(suffixes).bit_length())):
                candidates = np.minimum(counts + (1 << bit), len(suffixes))
                counts = np.where(
                    compare(prefixes[suffixes[candidates - 1]], bounds),
                    candidates,
                    counts,
                )
            return counts

        range_starts = count_suffixes(np.less, self._least)
        first_prefixes = prefixes[suffixes.take(range_starts, mode="clip")]
        matched = np.flatnonzero(
            (range_starts < len(suffixes)) & (first_prefixes <= self._greatest)
        )
        counts = (
            count_suffixes(np.less_equal, self._greatest[matched])
            - range_starts[matched]
        )
        return suffixes[concat_ranges(range_starts[matched], counts)], np.repeat(
            matched.astype(np.int32), counts
        )
