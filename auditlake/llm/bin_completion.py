"""Bin packing by bin completion (Korf, "A New Algorithm for Optimal Bin Packing", 2002).

A branch-and-bound search fills one bin at a time. It places the largest remaining item and
branches over the undominated completions of that bin. Best fit decreasing provides the initial
incumbent. A branch is pruned once it wastes too much capacity to improve on the incumbent.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Sequence
from itertools import islice

Bins = list[tuple[int, ...]]

FILLING_BATCH_SIZE = 8
"""Maximum number of bin completions to enumerate before trying them in order of least waste."""


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> Bins:
    """Pack items in descending size order, placing each in the bin with the tightest fit."""
    bins: Bins = []
    open_bins: list[tuple[int, int]] = []
    for size in sorted(sizes, reverse=True):
        position = bisect_left(open_bins, (size, 0))
        if position == len(open_bins):
            open_bins.append((capacity, len(bins)))
            bins.append(())
        free_space, bin_index = open_bins.pop(position)
        bins[bin_index] += (size,)
        if free_space > size:
            insort(open_bins, (free_space - size, bin_index))
    return bins


def complete_bins(sizes: Sequence[int], capacity: int, max_steps: int) -> Bins:
    """Pack all `sizes`, each from 1 to `capacity`, into as few bins as possible.

    The packing is optimal if the search finishes within `max_steps`. Otherwise the best packing
    found is returned, which is never worse than best fit decreasing.
    """
    return _BinCompletionSearch(sizes, capacity, max_steps).run()


class _BinCompletionSearch:
    def __init__(self, sizes: Sequence[int], capacity: int, max_steps: int):
        self.capacity = capacity
        self.steps_left = max_steps
        self.left, self.total = sorted(sizes), sum(sizes)
        self.best = best_fit_decreasing(sizes, capacity)
        self.filled: Bins = []
        self.waste = 0

    def run(self) -> Bins:
        branches = [self._fillings()] if self.left else []
        max_depth = 0
        while branches:
            completion = next(branches[-1], None)
            if completion is not None:
                self._fill(completion)
                branches.append(self._fillings())
                continue
            if len(self.filled) > max_depth or not self.left:
                max_depth = len(self.filled)
                self._finish_by_best_fit()
            branches.pop()
            if self.filled:
                self._undo()
        return self.best

    def _finish_by_best_fit(self) -> None:
        """Pack the remaining items greedily and update the incumbent if the result is better."""
        self.steps_left -= len(self.left)
        packing = self.filled + best_fit_decreasing(self.left, self.capacity)
        self.best = min(self.best, packing, key=len)

    def _spare(self) -> int:
        """Return how much more capacity can be wasted while still improving on the incumbent."""
        return (len(self.best) - 1) * self.capacity - self.total - self.waste

    def _fill(self, completion: tuple[int, ...]) -> None:
        for size in completion:
            del self.left[bisect_left(self.left, size)]
        self.filled.append(completion)
        self.waste += self.capacity - sum(completion)

    def _undo(self) -> None:
        completion = self.filled.pop()
        for size in completion:
            insort(self.left, size)
        self.waste -= self.capacity - sum(completion)

    def _fillings(self) -> Iterator[tuple[int, ...]]:
        """Yield the undominated completions of the largest item's bin within the waste bound."""
        candidates = self._maximal_fillings()
        while True:
            batch = []
            for free_space, completion in islice(candidates, FILLING_BATCH_SIZE):
                batch.append((free_space, len(completion), completion))
                if free_space == 0:
                    break
            if not batch:
                return
            for free_space, _, completion in sorted(batch):
                if free_space <= self._spare() and not self._is_dominated(
                    completion, free_space
                ):
                    yield completion

    def _maximal_fillings(self) -> Iterator[tuple[int, tuple[int, ...]]]:
        """Yield (free space, items) for bins that fit no smaller item, larger items first."""
        remaining = self.left
        # Each entry is (items so far, free space, number of smallest items still eligible).
        stack = (
            [((remaining[-1],), self.capacity - remaining[-1], len(remaining) - 1)]
            if remaining
            else []
        )
        is_new = True
        while stack and self.steps_left > 0 and self._spare() >= 0:
            self.steps_left -= 1
            items, free_space, end = stack.pop()
            end = bisect_right(remaining, free_space, 0, end)
            if is_new and not end:
                yield free_space, items
            is_new = end > 0 and remaining[end - 1] * end >= free_space - self._spare()
            if is_new:
                size = remaining[end - 1]
                stack.append((items, free_space, bisect_left(remaining, size, 0, end)))
                stack.append(((*items, size), free_space - size, end - 1))

    def _is_dominated(self, completion: tuple[int, ...], free_space: int) -> bool:
        """Check whether one excluded item can replace some added items without increasing waste.

        The replaced items fit wherever that item would have gone, so the swap is never worse.
        """
        item_sizes, subset_sums = set(), set()
        for size in completion[1:]:
            subset_sums |= {size + other for other in item_sizes | subset_sums}
            item_sizes.add(size)
        ranges = [(size + 1, size + free_space) for size in (0, *item_sizes)]
        ranges += [(total, total + free_space) for total in subset_sums]
        included = completion[::-1]
        return any(
            _count_in_range(self.left, *bounds) > _count_in_range(included, *bounds)
            for bounds in ranges
        )


def _count_in_range(sorted_values: Sequence[int], lower: int, upper: int) -> int:
    return bisect_right(sorted_values, upper) - bisect_left(sorted_values, lower)
