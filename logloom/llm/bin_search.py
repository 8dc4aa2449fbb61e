"""Bin packing for a bounded pool of items: best-fit decreasing, then swap-based local search.

The search increases the sum of squared bin loads. This shifts free space from fuller bins to emptier
ones, until some become empty and can be dropped. A bin's *residual load* is its load after removing a
subset of its items. Swapping subsets between two bins changes the objective by twice the difference in
subset size times the difference in residual load. For each subset size, only the candidate with the
smallest residual load therefore needs to be considered.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Sequence
from itertools import combinations

import numpy as np

Items = tuple[int, ...]

# (outgoing, incoming) item counts: a single move, a 1-for-1 swap, and a 2-for-1 swap in either direction.
_EXCHANGES = ((0, 1), (1, 1), (1, 2), (2, 1))


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items, largest first, into the tightest-fitting bin. Return the item indices in each bin."""
    bins: list[list[int]] = []
    free_space: list[tuple[int, int]] = []
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        position = bisect_left(free_space, (sizes[item], 0))
        if position < len(free_space):
            remaining, bin_id = free_space.pop(position)
        else:
            remaining, bin_id = capacity, len(bins)
            bins.append([])
        bins[bin_id].append(item)
        insort(free_space, (remaining - sizes[item], bin_id))
    return bins


def improve_by_swaps(
    bins: Sequence[Sequence[int]], sizes: Sequence[int], capacity: int
) -> list[list[int]]:
    """Swap items until the sum of squared loads reaches a local maximum. Return the non-empty bins."""
    optimizer = _SwapOptimizer(bins, sizes, capacity)
    while optimizer.sweep():
        pass
    return [items for items in optimizer.bins if items]


class _SwapOptimizer:
    """Track the bins and index swap candidates (single items and pairs in underfull bins) by size."""

    def __init__(
        self, bins: Sequence[Sequence[int]], sizes: Sequence[int], capacity: int
    ) -> None:
        self.bins = [list(items) for items in bins]
        self._sizes, self._capacity = sizes, capacity
        self._fills = [self._size(items) for items in bins]
        # A candidate is (residual load, bin id, version, items). It goes stale when the bin version changes.
        self._versions = [0] * len(bins)
        self._offers = {count: defaultdict(list) for count in (1, 2)}
        self._least_rest = {count: np.full(capacity + 1, capacity) for count in (1, 2)}
        self._growth = np.arange(1, capacity + 1)
        for bin_id in self._underfull():
            self._offer(bin_id)

    def sweep(self) -> bool:
        """Apply all improving swaps to each underfull bin, fullest first. Return whether any bin changed."""
        changed = False
        for bin_id in sorted(
            self._underfull(), key=lambda bin_id: -self._fills[bin_id]
        ):
            self._versions[bin_id] += 1
            while swap := self._best_exchange(bin_id):
                self._exchange(bin_id, *swap)
                changed = True
            self._offer(bin_id)
        return changed

    def _best_exchange(self, bin_id: int) -> tuple[Items, int, Items] | None:
        """Return the highest-gain swap as (outgoing items, other bin id, incoming items), or None."""
        load = self._fills[bin_id]
        if not 0 < load < self._capacity:
            return None
        best_swap, best_gain = None, 0
        for num_outgoing, num_incoming in _EXCHANGES:
            for size, outgoing in self._sets(bin_id, num_outgoing).items():
                gain, candidate = self._best_offer(num_incoming, size, load - size)
                if gain > best_gain:
                    best_swap = (outgoing, *candidate)
                    best_gain = gain
        return best_swap

    def _best_offer(
        self, count: int, size: int, residual_load: int
    ) -> tuple[int, tuple[int, Items] | None]:
        """Return the gain, bin id and items of the best larger subset that fits with ``residual_load``."""
        min_residuals = self._least_rest[count]
        while True:
            residuals = min_residuals[size + 1 : self._capacity - residual_load + 1]
            gains = self._growth[: len(residuals)] * (residual_load - residuals)
            best_index = int(gains.argmax())
            if gains[best_index] <= 0:
                return 0, None
            candidates = self._offers[count][size + 1 + best_index]
            while candidates and candidates[0][2] != self._versions[candidates[0][1]]:
                heapq.heappop(candidates)
            if candidates and candidates[0][0] == residuals[best_index]:
                _, other_bin_id, _, items = candidates[0]
                return int(gains[best_index]), (other_bin_id, items)
            min_residuals[size + 1 + best_index] = (
                candidates[0][0] if candidates else self._capacity
            )

    def _exchange(
        self, bin_id: int, outgoing: Items, other_bin_id: int, incoming: Items
    ) -> None:
        for target_id, removed, added in (
            (bin_id, outgoing, incoming),
            (other_bin_id, incoming, outgoing),
        ):
            self.bins[target_id] = [
                item for item in self.bins[target_id] if item not in removed
            ] + list(added)
            self._fills[target_id] += self._size(added) - self._size(removed)
        self._versions[other_bin_id] += 1
        self._offer(other_bin_id)

    def _offer(self, bin_id: int) -> None:
        if self._fills[bin_id] == self._capacity:
            return
        for count, candidates in self._offers.items():
            for size, items in self._sets(bin_id, count).items():
                residual_load = self._fills[bin_id] - size
                heapq.heappush(
                    candidates[size],
                    (residual_load, bin_id, self._versions[bin_id], items),
                )
                self._least_rest[count][size] = min(
                    self._least_rest[count][size], residual_load
                )

    def _sets(self, bin_id: int, count: int) -> dict[int, Items]:
        """Return one ``count``-item subset of the bin for each distinct total size."""
        items_by_size = defaultdict(list)
        for item in self.bins[bin_id]:
            items_by_size[self._sizes[item]].append(item)
        representatives = [
            item for items in items_by_size.values() for item in items[:count]
        ]
        return {
            self._size(items): items for items in combinations(representatives, count)
        }

    def _underfull(self) -> list[int]:
        return [
            bin_id
            for bin_id, load in enumerate(self._fills)
            if 0 < load < self._capacity
        ]

    def _size(self, items: Sequence[int]) -> int:
        return sum(map(self._sizes.__getitem__, items))
