"""Evolution of a single island between migrations in the island-model bin packing search.

Implements a grouping genetic algorithm in which the genes are whole bins, after Falkenauer, "A
hybrid grouping genetic algorithm for bin packing" (1996). A packing is an array that maps each
item to its bin, with bins numbered consecutively from 0.
"""

from bisect import bisect_left, insort

import numpy as np

_UNPLACED = -1
# Maximum bins injected per crossover, and bins randomly sampled for emptying per mutation.
_INJECTED_BINS = 24
_EMPTIED_BINS = 4
# Standard deviation of the noise in the initial longest-first order, as a fraction of capacity.
_INITIAL_POPULATION_NOISE = 0.01


class Island:
    """Evolves packings of items with the given `lengths` into bins of size `capacity`."""

    def __init__(self, lengths: np.ndarray, capacity: int, seed: list[int]):
        self._lengths = lengths
        self._capacity = capacity
        self._random = np.random.default_rng(seed)

    def founders(self, count: int) -> list[np.ndarray]:
        """Build the initial population from best-fit decreasing and random perturbations of it."""
        packings = []
        for i in range(count):
            noise_std = _INITIAL_POPULATION_NOISE * self._capacity if i else 0
            noisy_lengths = self._lengths + self._random.normal(
                0, noise_std, len(self._lengths)
            )
            empty_packing = np.full(len(noisy_lengths), _UNPLACED)
            packings.append(
                self._best_fit(empty_packing, np.argsort(-noisy_lengths, kind="stable"))
            )
        return packings

    def evolve(
        self, packings: list[np.ndarray], population_size: int, num_offspring: int
    ) -> list[np.ndarray]:
        """Evolve with elitism and return the top `population_size` packings, best first."""
        by_cost = {self.cost(packing): packing for packing in packings}
        min_bins = self.lower_bound()
        for _ in range(num_offspring):
            costs = sorted(by_cost)[:population_size]
            by_cost = {cost: by_cost[cost] for cost in costs}
            if costs[0][0] <= min_bins:
                break
            receiver_rank, donor_rank = np.sort(
                self._random.integers(len(costs), size=2)
            )
            child = self.mutate(
                self.cross(by_cost[costs[receiver_rank]], by_cost[costs[donor_rank]])
            )
            by_cost[self.cost(child)] = child
        return [by_cost[cost] for cost in sorted(by_cost)[:population_size]]

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Rank by bin count, then prefer uneven loads, as a nearly empty bin is easier to remove."""
        loads = self._loads(packing)
        return len(loads), -int(loads @ loads)

    def lower_bound(self) -> int:
        """Return the L2 lower bound on the number of bins, from Martello and Toth (1990)."""
        lengths = np.sort(self._lengths)
        capacity = self._capacity
        prefix_sums = np.concatenate([[0], np.cumsum(lengths)])
        num_small = np.searchsorted(lengths, capacity // 2, "right")
        # An item longer than capacity - threshold can only share a bin with items below threshold.
        thresholds = np.append(0, lengths[:num_small])
        start = np.searchsorted(lengths, thresholds)
        stop = np.searchsorted(lengths, capacity - thresholds, "right")
        shared_bins = -((prefix_sums[start] - prefix_sums[stop]) // capacity)
        return int(
            max(len(lengths) - num_small, (len(lengths) - stop + shared_bins).max())
        )

    def cross(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled `donor` bins into `receiver` and repack the bins they overlap."""
        loads = self._loads(donor)
        well_filled = self._random.permutation(
            np.flatnonzero(loads >= np.median(loads))
        )
        is_injected = np.isin(
            donor, well_filled[: self._random.integers(_INJECTED_BINS) + 1]
        )
        child = np.where(np.isin(receiver, receiver[is_injected]), _UNPLACED, receiver)
        child[is_injected] = donor[is_injected] + receiver.max() + 1
        return self._refit(child)

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Repack the least-filled bin and a random sample of bins weighted by free space."""
        weights = self._capacity - self._loads(packing) + 1
        sampled_bins = self._random.choice(
            len(weights), _EMPTIED_BINS, p=weights / weights.sum()
        )
        is_removed = np.isin(packing, np.append(sampled_bins, weights.argmax()))
        return self._refit(np.where(is_removed, _UNPLACED, packing))

    def _loads(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing - _UNPLACED, self._lengths)[1:].astype(np.int64)

    def _refit(self, packing: np.ndarray) -> np.ndarray:
        unplaced = np.flatnonzero(packing == _UNPLACED)
        longest_first = np.argsort(-self._lengths[unplaced], kind="stable")
        return self._best_fit(packing, unplaced[longest_first])

    def _best_fit(self, packing: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Assign each of `items` to the fullest bin it fits in, opening a new bin if needed."""
        free_space = self._capacity - self._loads(packing)
        usable_bins = np.flatnonzero(
            free_space >= self._lengths[items].min(initial=self._capacity)
        )
        open_bins = sorted(zip(free_space[usable_bins].tolist(), usable_bins.tolist()))
        bin_count, assignments = len(free_space), []
        for length in self._lengths[items].tolist():
            position = bisect_left(open_bins, (length, 0))
            if position < len(open_bins):
                remaining, bin_id = open_bins.pop(position)
            else:
                remaining = self._capacity
                bin_id = bin_count
                bin_count = bin_count + 1
            assignments.append(bin_id)
            if remaining > length:
                insort(open_bins, (remaining - length, bin_id))
        packing[items] = assignments
        return (np.cumsum(np.bincount(packing) > 0, dtype=np.int32) - 1)[packing]
