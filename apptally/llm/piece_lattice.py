"""Lattice of all possible tokenizations of a text, with Viterbi and BPE path search."""

from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np

from apptally.llm.arrays import concat_ranges, find_run_boundaries
from apptally.llm.merge_order import MergeOrder
from apptally.llm.suffix_array import PatternSet

# Token ID of an out-of-vocabulary character. It indexes the last entry of per-token tables.
UNKNOWN = -1
# With fewer segments left than this, scalar edge relaxation is faster than vectorized.
_FEW_SEGMENTS_THRESHOLD = 4


class Lattice:
    """Token lattice with one edge for each occurrence of a token in `characters`.

    The text is split into segments at positions that no edge crosses. Edges are sorted by offset
    within their segment, so one vectorized step relaxes that offset in all segments. `lengths`
    holds the length of each token, followed by that of an unknown character.
    """

    def __init__(self, characters: np.ndarray, vocab: PatternSet, lengths: np.ndarray):
        self._lengths = lengths
        starts, piece_ids = vocab.occurrences(characters)
        positions = np.arange(len(characters), dtype=np.int32)
        unknown_positions = np.delete(positions, starts[lengths[piece_ids] == 1])
        starts = np.concatenate([starts, unknown_positions])
        piece_ids = np.concatenate(
            [piece_ids, np.full(len(unknown_positions), UNKNOWN, np.int32)]
        )

        max_stops = np.zeros(len(characters), np.int32)
        np.maximum.at(max_stops, starts, starts + lengths[piece_ids])
        self._segment_stops = (
            np.flatnonzero(np.maximum.accumulate(max_stops) == positions + 1) + 1
        )
        segment_sizes = np.diff(self._segment_stops, prepend=0)
        self._depths = concat_ranges(0, segment_sizes).astype(
            np.min_scalar_type(segment_sizes.max())
        )
        order = np.argsort(self._depths[starts], kind="stable")
        self._starts = starts[order]
        self._numbers = piece_ids[order]
        vectorized_depth_limit = np.sort(segment_sizes)[-_FEW_SEGMENTS_THRESHOLD:][0]
        self._in_steps = np.count_nonzero(self._depths[starts] < vectorized_depth_limit)

    def best_scored_path(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the token positions and IDs of the Viterbi path maximizing the sum of `scores`."""
        backpointers = np.zeros(len(self._depths) + 1, np.int32)
        best_scores = np.full(len(backpointers), -np.inf)
        for depth, (starts, stops, piece_ids) in enumerate(self._steps()):
            path_scores = scores[piece_ids] + (best_scores[starts] if depth else 0)
            improved = path_scores > best_scores[stops]
            best_scores[stops[improved]], backpointers[stops[improved]] = (
                path_scores[improved],
                piece_ids[improved],
            )
        for start, stop, piece_id in self._remaining_edges():
            if best_scores[start] + scores[piece_id] > best_scores[stop]:
                best_scores[stop], backpointers[stop] = (
                    best_scores[start] + scores[piece_id],
                    piece_id,
                )
        return self._trace_back(backpointers)

    def merged_path(self, merge_order: MergeOrder) -> tuple[np.ndarray, np.ndarray]:
        """Return the token positions and IDs of the BPE tokenization.

        Of the edges ending at a position, exactly one is a valid extension of the path to its start.
        """
        backpointers = np.zeros(len(self._depths) + 1, np.int32)
        for depth, (starts, stops, piece_ids) in enumerate(self._steps()):
            is_valid = (
                merge_order.stay_apart(backpointers[starts], piece_ids)
                if depth
                else slice(None)
            )
            backpointers[stops[is_valid]] = piece_ids[is_valid]
        is_valid_pair = cache(
            lambda *pair: merge_order.stay_apart(*np.array(pair)[:, None])[0]
        )
        backpointer_view = memoryview(backpointers)
        for start, stop, piece_id in self._remaining_edges():
            if is_valid_pair(backpointer_view[start], piece_id):
                backpointer_view[stop] = piece_id
        return self._trace_back(backpointers)

    def _steps(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for run_start, run_stop in pairwise(
            find_run_boundaries(self._depths[self._starts[: self._in_steps]])
        ):
            starts = self._starts[run_start:run_stop]
            piece_ids = self._numbers[run_start:run_stop]
            yield starts, starts + self._lengths[piece_ids], piece_ids

    def _remaining_edges(self) -> Iterator[tuple[int, int, int]]:
        starts = self._starts[self._in_steps :]
        piece_ids = self._numbers[self._in_steps :]
        return zip(
            *map(memoryview, (starts, starts + self._lengths[piece_ids], piece_ids))
        )

    def _trace_back(self, backpointers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        is_stop = np.zeros(len(backpointers), bool)
        stops = self._segment_stops
        while len(stops):
            is_stop[stops] = True
            starts = stops - self._lengths[backpointers[stops]]
            stops = starts[self._depths[starts] > 0]
        stops = np.flatnonzero(is_stop)
        return stops - self._lengths[backpointers[stops]], backpointers[stops]
