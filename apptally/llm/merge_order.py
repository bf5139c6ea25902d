"""Check which tokens can be adjacent in the output of byte-pair encoding (BPE).

BPE repeatedly merges the adjacent pair that forms the highest-scoring token, breaking ties by
leftmost position. A token sequence is a valid BPE output if and only if every adjacent pair,
encoded in isolation, yields the same two tokens: the first merge across any token boundary in the
sequence would also occur in that pair. This reduces BPE to a path search, like the unigram model.
"""

from collections.abc import Mapping
from itertools import pairwise

import numpy as np

from apptally.llm.arrays import counts_to_offsets

# Number of slots in the token pair cache (a prime).
_CACHE_SLOTS = 1_048_573


def _trace_merges(
    piece: str, scores: Mapping[str, float]
) -> list[tuple[str, str, float]] | None:
    """Return (first symbol, last symbol, next merge score) for each step of encoding `piece`.

    Return None if its characters do not merge into `piece`, meaning BPE can never produce it.
    """
    symbols, steps = list(piece), []
    while len(symbols) > 1:
        merge_scores = [
            scores.get(left + right, -np.inf) for left, right in pairwise(symbols)
        ]
        best_score = max(merge_scores)
        if best_score == -np.inf:
            return None
        steps.append((symbols[0], symbols[-1], best_score))
        pos = merge_scores.index(best_score)
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
    return [*steps, (piece, piece, -np.inf)]


class MergeOrder:
    """BPE merge traces. `pieces` lists the scored tokens BPE can produce, indexed by token ID."""

    def __init__(self, scores: Mapping[str, float]):
        if not set("".join(scores)) <= scores.keys():
            raise ValueError("every character of a piece must be a piece itself")
        traces = {
            piece: steps for piece in scores if (steps := _trace_merges(piece, scores))
        }
        self.pieces = list(traces)
        piece_ids = {piece: piece_id for piece_id, piece in enumerate(self.pieces)}
        first_symbols, last_symbols, merge_scores = zip(
            *(step for steps in traces.values() for step in steps)
        )
        self._first_step = counts_to_offsets([len(steps) for steps in traces.values()])
        self._first_symbol = np.array([piece_ids[symbol] for symbol in first_symbols])
        self._last_symbol = np.array([piece_ids[symbol] for symbol in last_symbols])
        self._next_merge = np.array(merge_scores)
        merge_rules = sorted(
            (
                piece_ids[piece[:split]] * len(piece_ids) + piece_ids[piece[split:]],
                scores[piece],
            )
            for piece in self.pieces
            for split in range(1, len(piece))
            if piece[:split] in piece_ids and piece[split:] in piece_ids
        )
        sentinel = len(piece_ids) ** 2, -np.inf
        self._joinable, self._join_score = map(np.array, zip(*merge_rules, sentinel))
        self._memo_pair = np.full(_CACHE_SLOTS, -1)
        self._memo_answer = np.zeros(_CACHE_SLOTS, bool)

    def stay_apart(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return whether the concatenated text of each pair encodes to the same two tokens."""
        pair_keys = left_ids.astype(np.int64) * len(self.pieces) + right_ids
        slots = pair_keys % _CACHE_SLOTS
        results = self._memo_answer[slots]
        cache_misses = np.flatnonzero(self._memo_pair[slots] != pair_keys)
        if len(cache_misses):
            new_keys, inverse = np.unique(pair_keys[cache_misses], return_inverse=True)
            computed = self._replay(*np.divmod(new_keys, len(self.pieces)))
            results[cache_misses] = computed[inverse]
            (
                self._memo_pair[new_keys % _CACHE_SLOTS],
                self._memo_answer[new_keys % _CACHE_SLOTS],
            ) = (new_keys, computed)
        return results

    def _replay(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Interleave both tokens' merges; return False where a cross-boundary merge comes first."""
        is_valid_pair = np.ones(len(left_ids), bool)
        pending = np.arange(len(left_ids))
        left_step = self._first_step[left_ids]
        right_step = self._first_step[right_ids]
        while len(pending):
            boundary_key = (
                self._last_symbol[left_step] * len(self.pieces)
                + self._first_symbol[right_step]
            )
            rule_idx = np.searchsorted(self._joinable, boundary_key)
            boundary_score = np.where(
                self._joinable[rule_idx] == boundary_key,
                self._join_score[rule_idx],
                -np.inf,
            )
            left_score = self._next_merge[left_step]
            right_score = self._next_merge[right_step]
            merges_across = (boundary_score > left_score) & (
                boundary_score >= right_score
            )
            is_valid_pair[pending[merges_across]] = False
            is_active = ~merges_across & (np.maximum(left_score, right_score) > -np.inf)
            left_step = left_step + (left_score >= right_score)
            right_step = right_step + (left_score < right_score)
            pending = pending[is_active]
            left_step = left_step[is_active]
            right_step = right_step[is_active]
        return is_valid_pair
