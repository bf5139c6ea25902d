"""Top-k maximum inner product search for one block of queries against one shard of vectors.

See Teflioudi, Gemulla and Mykytiuk, "LEMP: Fast Retrieval of Large Entries in a Matrix Product"
(2015). Vectors are bucketed by norm. A query's current k-th best score determines the minimum
cosine similarity required in the next bucket. If that exceeds 1, the bucket and all buckets with
smaller norms are skipped. Otherwise candidates are pruned by norm or by coordinate, whichever is
cheaper, and the rest are scored exactly.
"""

from collections.abc import Callable, Iterator

import numpy as np

from apptally.llm.arrays import concat_ranges, slice_by_size

# Scores that would overflow 64 bits saturate at this magnitude.
MAX_SCORE = (1 << 63) - 1
NO_SCORE = -MAX_SCORE - 1

# A bucket ends where norms fall below this fraction of its largest, subject to the size limits.
_MIN_NORM_RATIO = 0.9
_BUCKET_SIZE_RANGE = 32, 1024
_FOCUS_COORDINATES = 4
# Cost of checking one candidate by random access, measured in rows of a matrix product.
_SCATTER_COST = 4
_MAX_BLOCK_ELEMENTS = 1 << 20
# Tolerance applied to every bound so that rounding error never prunes a tie.
_EPSILON = 1e-6


def norms(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors.astype(np.float64), axis=1)


def min_required_norms(thresholds: np.ndarray, query_norms: np.ndarray) -> np.ndarray:
    """Return the minimum norm to reach each threshold. Non-zero integer vectors have norm >= 1."""
    return np.maximum(thresholds, 0) / np.maximum(query_norms, 1) * (1 - _EPSILON)


def _scores(
    product_fn: Callable, ours: np.ndarray, theirs: np.ndarray, bound: float
) -> np.ndarray:
    """Compute inner products of at most `bound` using the fastest dtype that keeps them exact."""
    dtype = np.float64 if bound < 2**52 else np.int64 if bound < 2**62 else object
    products = product_fn(ours.astype(dtype), theirs.astype(dtype))
    return (
        products.clip(-MAX_SCORE, MAX_SCORE) if dtype is object else products
    ).astype(np.int64)


def _rowwise_dot(ours: np.ndarray, theirs: np.ndarray) -> np.ndarray:
    return (ours * theirs).sum(axis=1)


class TopKQueries:
    """Integer query vectors with their running top-`k` `scores` and `ids`, best first.

    `lower_bounds` are known lower bounds on each query's k-th score, possibly from another shard.
    """

    def __init__(
        self,
        query_ids: np.ndarray,
        vectors: np.ndarray,
        lower_bounds: np.ndarray | int,
        k: int,
    ):
        self.own_ids = query_ids
        self.vectors = vectors
        self.norms = norms(vectors)
        self.focus = np.argsort(-np.abs(vectors), axis=1)[:, :_FOCUS_COORDINATES]
        cosines = (
            np.take_along_axis(vectors, self.focus, 1)
            / np.maximum(self.norms, 1)[:, None]
        )
        self.focus_angles = np.arccos(np.clip(cosines, -1, 1))
        self.scores = np.full((len(vectors), k), NO_SCORE)
        self.ids = np.zeros_like(self.scores)
        self._floors = lower_bounds

    def thresholds(self) -> np.ndarray:
        return np.maximum(self._floors, self.scores[:, -1])

    def offer(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Insert candidates that beat a query's k-th result, breaking ties by smaller ID."""
        kth_scores = self.scores[rows, -1]
        kth_ids = self.ids[rows, -1]
        k = self.ids.shape[1]
        accepted = (scores > kth_scores) | ((scores == kth_scores) & (ids < kth_ids))
        accepted &= ids != self.own_ids[rows]
        updated_rows = np.flatnonzero(np.bincount(rows[accepted]))
        rows = np.concatenate([rows[accepted], np.repeat(updated_rows, k)])
        ids = np.concatenate([ids[accepted], self.ids[updated_rows].ravel()])
        scores = np.concatenate([scores[accepted], self.scores[updated_rows].ravel()])
        order = np.lexsort((ids, ~scores, rows))
        top_k = order[
            np.searchsorted(rows[order], updated_rows)[:, None] + np.arange(k)
        ]
        self.scores[updated_rows], self.ids[updated_rows] = scores[top_k], ids[top_k]


class NormBucket:
    """Vectors of similar norm, largest first, with a sorted index of directions per coordinate."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self._ids = ids
        self._vectors = vectors
        self._norms = norms(vectors)
        self._directions = vectors / np.maximum(self._norms, 1)[:, None]
        order = np.argsort(self._directions.T, axis=1)
        # Shift coordinate `c` by 4c so that all sorted lists form one ascending array.
        shifts = 4 * np.arange(vectors.shape[1])[:, None]
        self._listed_values = (
            np.take_along_axis(self._directions.T, order, 1) + shifts
        ).ravel()
        self._listed = order.ravel()

    def search(self, queries: TopKQueries) -> bool:
        """Update each query's top-k. Return False if the bucket's norms are too small for all."""
        min_norms = min_required_norms(queries.thresholds(), queries.norms)
        active_rows = np.flatnonzero(min_norms <= self._norms[0])
        for block in slice_by_size(
            np.full(len(active_rows), len(self._ids)), _MAX_BLOCK_ELEMENTS
        ):
            rows = active_rows[block]
            norm_counts = np.searchsorted(-self._norms, -min_norms[rows], "right")
            min_cosines = min_norms[rows] / max(self._norms[0], 1)
            # The angles of two directions to an axis differ by at most the angle between them.
            max_angles = np.where(min_cosines > 0, np.arccos(min_cosines), np.pi)[
                :, None
            ]
            low = (
                np.cos(np.minimum(queries.focus_angles[rows] + max_angles, np.pi))
                - _EPSILON
            )
            high = (
                np.cos(np.maximum(queries.focus_angles[rows] - max_angles, 0))
                + _EPSILON
            )
            _, range_counts = self._list_ranges(
                queries.focus[rows, 0], low[:, 0], high[:, 0]
            )
            use_coords = range_counts * _SCATTER_COST < norm_counts
            if use_coords.any():
                self.prune_by_coordinates(
                    queries, rows[use_coords], low[use_coords], high[use_coords]
                )
            if not use_coords.all():
                self.prune_by_length(
                    queries, rows[~use_coords], norm_counts[~use_coords].max()
                )
        return len(active_rows) > 0

    def prune_by_length(
        self, queries: TopKQueries, rows: np.ndarray, count: int
    ) -> None:
        """Score the `count` vectors with the largest norms and update the top-k."""
        bound = queries.norms[rows].max() * self._norms[0]
        products = _scores(
            np.matmul, queries.vectors[rows], self._vectors[:count].T, bound
        )
        cutoffs = queries.thresholds()[rows]
        k = queries.ids.shape[1]
        if count > k:
            non_self_scores = np.where(
                self._ids[:count] == queries.own_ids[rows, None], NO_SCORE, products
            )
            cutoffs = np.maximum(cutoffs, np.partition(non_self_scores, -k)[:, -k])
        query_idx, vector_idx = np.nonzero(products >= cutoffs[:, None])
        queries.offer(
            rows[query_idx], self._ids[vector_idx], products[query_idx, vector_idx]
        )

    def prune_by_coordinates(
        self, queries: TopKQueries, rows: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> None:
        """Score the vectors whose direction is within bounds on every focus coordinate."""
        starts, counts = self._list_ranges(
            queries.focus[rows, 0], low[:, 0], high[:, 0]
        )
        query_idx = np.repeat(np.arange(len(rows)), counts)
        vector_idx = self._listed[concat_ranges(starts, counts)]
        values = self._directions[vector_idx[:, None], queries.focus[rows[query_idx]]]
        in_bounds = ((values >= low[query_idx]) & (values <= high[query_idx])).all(
            axis=1
        )
        bound = queries.norms[rows].max() * self._norms[0]
        rows = rows[query_idx[in_bounds]]
        vector_idx = vector_idx[in_bounds]
        for block in slice_by_size(
            np.full(len(rows), self._vectors.shape[1]), _MAX_BLOCK_ELEMENTS
        ):
            query_vectors = queries.vectors[rows[block]]
            candidate_vectors = self._vectors[vector_idx[block]]
            scores = _scores(_rowwise_dot, query_vectors, candidate_vectors, bound)
            queries.offer(rows[block], self._ids[vector_idx[block]], scores)

    def _list_ranges(
        self, coordinates: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        starts = np.searchsorted(self._listed_values, low + 4 * coordinates)
        return (
            starts,
            np.searchsorted(self._listed_values, high + 4 * coordinates) - starts,
        )


def _build_buckets(ids: np.ndarray, vectors: np.ndarray) -> Iterator[NormBucket]:
    neg_norms = -norms(vectors)
    order = np.lexsort((ids, neg_norms))
    neg_norms, start = neg_norms[order], 0
    while start < len(order):
        similar_count = (
            np.searchsorted(neg_norms, neg_norms[start] * _MIN_NORM_RATIO, "right")
            - start
        )
        indices = order[start : start + np.clip(similar_count, *_BUCKET_SIZE_RANGE)]
        yield NormBucket(ids[indices], vectors[indices])
        start += len(indices)


def search(queries: TopKQueries, ids: np.ndarray, vectors: np.ndarray) -> None:
    """Update the queries' top-k results with `vectors`, which must have the same dimension."""
    for bucket in _build_buckets(ids, vectors):
        if not bucket.search(queries):
            break
