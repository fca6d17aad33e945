"""Bin packing by bin completion, for the items of one shard.

Based on Korf, "A new algorithm for optimal bin packing" (AAAI 2002). Best-fit-decreasing gives the first incumbent.
A depth-first search then fills one bin at a time around the largest remaining item, tries only undominated
completions, and backtracks as soon as the accumulated waste plus a lower bound on future waste rules out beating
the incumbent. Items of equal length are interchangeable, so the search works on item counts per length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate
from operator import neg

import numpy as np

MAX_SEARCH_STEPS = 4000

# The lengths of the items in one bin, largest first.
Bin = tuple[int, ...]


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[Bin]:
    """Assign each item, largest first, to the fullest bin with enough remaining capacity."""
    bins = []
    bins_by_residual = defaultdict(list)
    residuals = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(residuals, length)
        if index == len(residuals):
            residual, items = capacity, []
            bins.append(items)
        else:
            residual, items = residuals[index], bins_by_residual[residuals[index]].pop()
            if not bins_by_residual[residual]:
                del residuals[index]
        items.append(length)
        if not bins_by_residual[residual - length]:
            insort(residuals, residual - length)
        bins_by_residual[residual - length].append(items)
    return [tuple(items) for items in bins]


def waste_lower_bound(counts: np.ndarray) -> int:
    """Return a lower bound on the space that smaller items cannot fill next to items larger than half a bin.

    `counts[n]` is the number of items of length n, up to the capacity. This is the bound of Martello and Toth.
    """
    residuals = np.arange(len(counts) // 2)
    return int(
        np.cumsum(residuals * (counts[::-1][residuals] - counts[residuals])).max(
            initial=0
        )
    )


def _extend_subset_sums(sums: int, length: int, count: int, limit: int) -> int:
    """Extend a bitset of subset sums with up to `count` items of one length, dropping sums above `limit`."""
    count, batch = min(count, limit // length), 1
    while count:
        sums |= sums << length * min(batch, count)
        count = count - min(batch, count)
        batch = 2 * batch
    return sums & (2 << limit) - 1


def is_dominated(completion: Bin, slack: int, counts: Sequence[int]) -> bool:
    """Check whether one unused item could replace a possibly empty subset of `completion` without adding waste."""
    used = Counter(completion)
    subset_sums = 0
    multi_item_sums = 0
    for length in completion:
        multi_item_sums |= subset_sums << length
        subset_sums |= (subset_sums | 1) << length
    ranges = [(length + 1, length + slack) for length in (0, *used)]
    while multi_item_sums:
        total = multi_item_sums.bit_length() - 1
        ranges.append((total, total + slack))
        multi_item_sums ^= 1 << total
    return any(
        counts[length] > used[length]
        for low, high in ranges
        for length in range(low, high + 1)
    )


def generate_completions(counts: Sequence[int], residual: int) -> Iterator[Bin]:
    """Yield every item combination that fits the `residual` capacity, fullest first, avoiding small items on ties."""
    lengths = [length for length in range(residual, 0, -1) if counts[length]]
    # Entry i holds the subset sums reachable with the i largest lengths, so the search skips infeasible branches.
    sums = list(
        accumulate(
            lengths,
            lambda acc, length: _extend_subset_sums(
                acc, length, counts[length], residual
            ),
            initial=1,
        )
    )

    def generate_subsets(total: int, n_lengths: int) -> Iterator[Bin]:
        if not total:
            yield ()
        for index in range(bisect_left(lengths, -total, key=neg), n_lengths):
            smallest = lengths[index]
            for count in range(1, min(counts[smallest], total // smallest) + 1):
                if sums[index] >> total - count * smallest & 1:
                    yield from (
                        rest + (smallest,) * count
                        for rest in generate_subsets(total - count * smallest, index)
                    )

    for total in range(residual, -1, -1):
        if sums[-1] >> total & 1:
            yield from generate_subsets(total, len(lengths))


class _BranchAndBound:
    """Branch-and-bound search. `path` holds the bins filled so far, each with its unexplored alternatives."""

    def __init__(self, lengths: Sequence[int], capacity: int, steps: int):
        self.capacity = capacity
        self.steps = steps
        self.total = sum(lengths)
        self.counts = np.bincount(lengths, minlength=capacity + 1)
        self.fewest = -(-(self.total + waste_lower_bound(self.counts)) // capacity)
        self.incumbent = best_fit_decreasing(lengths, capacity)
        self.path: list[tuple[Bin, Iterator[Bin]]] = []
        self.waste = 0

    def run(self) -> list[Bin]:
        alternatives = self._completions()
        while len(self.incumbent) > self.fewest and self.steps > 0:
            if bin_items := next(alternatives, None):
                self._fill(bin_items, alternatives)
                if not self.counts.any():
                    self.incumbent = [items for items, _ in self.path]
                alternatives = self._completions()
            elif self.path:
                bin_items, alternatives = self.path.pop()
                self._take(bin_items, -1)
            else:
                break
        return self.incumbent

    def _spare(self) -> int:
        """Return the remaining waste budget for a solution with one bin fewer than the incumbent."""
        return (len(self.incumbent) - 1) * self.capacity - self.total - self.waste

    def _completions(self, excluded_bin: Bin = ()) -> Iterator[Bin]:
        """Yield undominated bins containing the largest remaining item, determined lazily on the first iteration."""
        self.steps -= 1
        if waste_lower_bound(self.counts) > self._spare():
            return
        counts = self.counts.tolist()
        largest = int(np.flatnonzero(self.counts)[-1])
        counts[largest] -= 1
        residual = self.capacity - largest
        # A single item that fits exactly dominates all other completions.
        for completion in (
            [(residual,)]
            if counts[residual]
            else generate_completions(counts, residual)
        ):
            slack = residual - sum(completion)
            if slack > self._spare() or self.steps <= 0:
                return
            if (largest, *completion) == excluded_bin or is_dominated(
                completion, slack, counts
            ):
                self.steps -= 1
            else:
                yield largest, *completion

    def _fill(self, bin_items: Bin, alternatives: Iterator[Bin]) -> None:
        """Fill as many identical bins as the item counts and waste budget allow.

        A completion stays undominated when other items are removed.
        """
        slack = self.capacity - sum(bin_items)
        n_bins = min(
            int(self.counts[length]) // needed
            for length, needed in Counter(bin_items).items()
        )
        n_bins = min(n_bins, self._spare() // slack) if slack else n_bins
        self.path += [
            (bin_items, alternatives),
            *((bin_items, self._completions(bin_items)) for _ in range(n_bins - 1)),
        ]
        self._take(bin_items, n_bins)

    def _take(self, bin_items: Bin, n_bins: int) -> None:
        np.subtract.at(self.counts, list(bin_items), n_bins)
        self.waste += n_bins * (self.capacity - sum(bin_items))


def complete_bins(
    lengths: Sequence[int], capacity: int, steps: int = MAX_SEARCH_STEPS
) -> list[Bin]:
    """Pack items of length 1 to `capacity` into bins.

    The result never uses more bins than best-fit-decreasing, and is optimal if the search ends within `steps`.
    """
    if not all(length is not None and 0 < length <= capacity for length in lengths):
        raise ValueError(
            f"every length must lie between 1 and the capacity of {capacity}"
        )
    return _BranchAndBound(lengths, capacity, steps).run()
