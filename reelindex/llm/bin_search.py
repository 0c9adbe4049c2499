"""Bin packing within a single task: best-fit decreasing, then a local search to reduce the bin count.

The search maximizes the sum of squared bin loads (Falkenauer and Delchambre 1992; Fleszar and
Hindi 2002). This objective favours moving load from nearly empty bins to fuller ones, until they are empty.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import combinations

ItemIndices = tuple[int, ...]


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Place each item, longest first, in the bin it fits most tightly. Return the item indices of each bin."""
    bins: list[list[int]] = []
    bins_by_free_space: dict[int, list[list[int]]] = defaultdict(list)
    # Bit r is set while some bin has a remaining capacity of exactly r.
    free_space_mask = 0
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        if feasible_mask := free_space_mask >> lengths[item]:
            free_space = (
                lengths[item] + (feasible_mask & -feasible_mask).bit_length() - 1
            )
            target_bin = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(item)
        bins_by_free_space[free_space - lengths[item]].append(target_bin)
        free_space_mask |= 1 << free_space - lengths[item]
    return bins


def improve_by_swaps(
    bins: Sequence[Sequence[int]], lengths: Sequence[int], capacity: int
) -> list[list[int]]:
    """Exchange items between underfull bins until no exchange increases the sum of squared loads.

    An exchange moves one item, swaps one for one, or swaps two for one in either direction.
    Empty bins are dropped from the result.
    """
    search = _SwapSearch(bins, lengths, capacity)
    while search.sweep():
        pass
    return [items for items in search.bins if items]


class _SwapSearch:
    """Local search that indexes underfull bins' items and pairs by length, to find swaps without a full scan."""

    def __init__(
        self, bins: Sequence[Sequence[int]], lengths: Sequence[int], capacity: int
    ) -> None:
        self.bins = [list(items) for items in bins]
        self.lengths = lengths
        self.capacity = capacity
        self.fills = [self._length(items) for items in bins]
        self.versions = [0] * len(bins)
        # Min-heaps of (load, bin, version, items), indexed by item count (1 or 2) and then by total length.
        self.offers: dict[int, list[list]] = {
            count: [[] for _ in range(capacity + 1)] for count in (1, 2)
        }
        for bin_id in range(len(bins)):
            self._offer(bin_id)

    def sweep(self) -> bool:
        """Apply improving exchanges to each underfull bin, fullest first. Return whether any bin changed."""
        changed, exhausted_shapes = False, set()
        for target in sorted(
            filter(self._underfull, range(len(self.bins))),
            key=lambda bin_id: -self.fills[bin_id],
        ):
            while (
                self._underfull(target)
                and (shape := self._shape(target)) not in exhausted_shapes
            ):
                if exchange := self._best_exchange(target):
                    self._exchange(target, *exchange)
                    changed = True
                else:
                    exhausted_shapes.add(shape)
        return changed

    def _best_exchange(
        self, target: int
    ) -> tuple[ItemIndices, int, ItemIndices] | None:
        load = self.fills[target]
        best = None
        best_gain = 0
        for outgoing in [(), *self._selections(target)]:
            length = self._length(outgoing)
            for count in (1, 2) if len(outgoing) == 1 else (1,):
                for delta, heap in enumerate(
                    self.offers[count][length + 1 : length + 1 + self.capacity - load],
                    1,
                ):
                    # Gain is half the increase in squared load. The heap top may be stale, but gives an upper bound.
                    if heap and delta * (load + delta - heap[0][0]) > best_gain:
                        candidate = self._emptiest(heap, target)
                        if (
                            candidate
                            and (gain := delta * (load + delta - candidate[0]))
                            > best_gain
                        ):
                            best = (outgoing, candidate[1], candidate[3])
                            best_gain = gain
        return best

    def _emptiest(self, heap: list, excluded_bin: int) -> tuple | None:
        while heap and heap[0][2] != self.versions[heap[0][1]]:
            heapq.heappop(heap)
        if not heap or heap[0][1] != excluded_bin:
            return heap[0] if heap else None
        excluded_entry = heapq.heappop(heap)
        next_best = self._emptiest(heap, excluded_bin)
        heapq.heappush(heap, excluded_entry)
        return next_best

    def _exchange(
        self, target: int, outgoing: ItemIndices, source: int, incoming: ItemIndices
    ) -> None:
        for bin_id, removed, added in (
            (target, outgoing, incoming),
            (source, incoming, outgoing),
        ):
            self.bins[bin_id] = [
                item for item in self.bins[bin_id] if item not in removed
            ] + list(added)
            self.fills[bin_id] += self._length(added) - self._length(removed)
            self.versions[bin_id] += 1
            self._offer(bin_id)

    def _offer(self, bin_id: int) -> None:
        if self._underfull(bin_id):
            for items in self._selections(bin_id):
                candidate = (self.fills[bin_id], bin_id, self.versions[bin_id], items)
                heapq.heappush(self.offers[len(items)][self._length(items)], candidate)

    def _selections(self, bin_id: int) -> Iterator[ItemIndices]:
        """Yield a bin's single items and then its pairs, each deduplicated by total length."""
        by_length = defaultdict(list)
        for item in self.bins[bin_id]:
            by_length[self.lengths[item]].append(item)
        yield from ((group[0],) for group in by_length.values())
        pairs = combinations(
            [item for group in by_length.values() for item in group[:2]], 2
        )
        yield from {self._length(pair): pair for pair in pairs}.values()

    def _underfull(self, bin_id: int) -> bool:
        return 0 < self.fills[bin_id] < self.capacity

    def _shape(self, bin_id: int) -> ItemIndices:
        return tuple(sorted(self.lengths[item] for item in self.bins[bin_id]))

    def _length(self, items: Sequence[int]) -> int:
        return sum(self.lengths[item] for item in items)
