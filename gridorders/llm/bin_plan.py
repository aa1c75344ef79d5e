"""Bin packing on a histogram of item sizes: a dominance reduction, then best fit decreasing.

The reduction follows Martello and Toth, "Lower bounds and reduction procedures for the bin
packing problem" (1990). Items of equal size are interchangeable, so both steps handle them in bulk,
and time and memory depend on the bin capacity, not on the number of items.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class Pattern(NamedTuple):
    """A packing pattern: (size, item count) pairs in `runs`, and the number of `bins` using it."""

    runs: tuple[tuple[int, int], ...]
    bins: int


def _max_pair_sum(items: np.ndarray, limit: int) -> int:
    """Return the largest sum of two items that is at most `limit`. `items` must be ascending."""
    pair_indices = np.searchsorted(items, limit - items, side="right") - 1
    return int(
        (items + items[pair_indices])[pair_indices > np.arange(len(items))].max()
    )


def _dominant_partners(counts: np.ndarray, size: int) -> list[int] | None:
    """Return a dominant set of sizes to pack with an item of `size`, or None if none is proven.

    A set dominates another if the other can be partitioned into subsets that each fit in place of
    one of its items. Swapping the two never worsens a packing, so some optimal one contains the set.
    """
    free_space = len(counts) - 1 - size
    other_counts = counts[: free_space + 1] - (np.arange(free_space + 1) == size)
    items = np.repeat(np.arange(free_space + 1), np.minimum(other_counts, 3))
    if not len(items):
        return []
    largest = int(items[-1])
    if largest == free_space or len(items) == 1 or items[:2].sum() > free_space:
        return [largest]
    if len(items) > 2 and items[:3].sum() <= free_space:
        return None
    best_pair_sum = _max_pair_sum(items, free_space)
    if largest >= best_pair_sum:
        return [largest]
    complement = best_pair_sum - largest
    next_larger = items[items > complement][:2]
    if complement in items[:-1] and (
        len(next_larger) < 2 or next_larger.sum() > free_space
    ):
        return [largest, complement]
    return None


def reduce_by_dominance(counts: np.ndarray) -> list[Pattern]:
    """Fix bins of up to three items that belong to an optimal packing, updating `counts` in place.

    `counts[size]` is the number of items of each size up to the capacity. Removing items only
    removes alternatives, so a dominant set stays dominant until its items are exhausted.
    """
    fixed: list[Pattern] = []
    while True:
        prev_num_fixed = len(fixed)
        for size in np.flatnonzero(counts)[::-1].tolist():
            while (
                counts[size]
                and (partners := _dominant_partners(counts, size)) is not None
            ):
                runs = tuple(Counter([size, *partners]).items())
                num_bins = min(
                    int(counts[item_size]) // copies for item_size, copies in runs
                )
                for item_size, copies in runs:
                    counts[item_size] -= num_bins * copies
                fixed.append(Pattern(runs, num_bins))
        if len(fixed) == prev_num_fixed:
            return fixed


class _OpenBins:
    """Packing patterns indexed by the free space in their bins."""

    def __init__(self) -> None:
        self._rooms: list[int] = []
        self._patterns: dict[int, list[Pattern]] = {}

    def add(self, free_space: int, pattern: Pattern) -> None:
        if pattern.bins:
            if free_space not in self._patterns:
                insort(self._rooms, free_space)
            self._patterns.setdefault(free_space, []).append(pattern)

    def take_tightest(self, size: int) -> tuple[int, Pattern] | None:
        index = bisect_left(self._rooms, size)
        if index == len(self._rooms):
            return None
        free_space = self._rooms[index]
        pattern = self._patterns[free_space].pop()
        if not self._patterns[free_space]:
            del self._patterns[free_space], self._rooms[index]
        return free_space, pattern

    def patterns(self) -> list[Pattern]:
        return [
            pattern
            for free_space in self._rooms
            for pattern in self._patterns[free_space]
        ]


def best_fit_decreasing(counts: np.ndarray) -> list[Pattern]:
    """Pack each item, largest first, into the fullest bin it fits, opening a new bin if needed."""
    capacity, open_bins = len(counts) - 1, _OpenBins()
    for size in np.flatnonzero(counts)[::-1].tolist():
        num_unpacked = int(counts[size])
        while num_unpacked:
            new_bins = capacity, Pattern((), -(-num_unpacked // (capacity // size)))
            free_space, (runs, num_bins) = open_bins.take_tightest(size) or new_bins
            # The best-fit bin remains the best fit until it has no space for this size.
            items_per_bin = free_space // size
            num_filled = min(num_bins, num_unpacked // items_per_bin)
            remainder = (
                num_unpacked - num_filled * items_per_bin
                if num_filled < num_bins
                else 0
            )
            open_bins.add(
                free_space - items_per_bin * size,
                Pattern((*runs, (size, items_per_bin)), num_filled),
            )
            open_bins.add(
                free_space - remainder * size,
                Pattern((*runs, (size, remainder)), min(remainder, 1)),
            )
            open_bins.add(
                free_space, Pattern(runs, num_bins - num_filled - min(remainder, 1))
            )
            num_unpacked -= num_filled * items_per_bin + remainder
    return open_bins.patterns()


def plan_bins(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[Pattern], list[Pattern]]:
    """Return the patterns fixed by the reduction and the best-fit patterns for the other items."""
    if not all(size is not None and 0 < size <= capacity for size in histogram):
        raise ValueError(f"Every length must lie between 1 and {capacity}")
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    fixed = reduce_by_dominance(counts)
    return fixed, best_fit_decreasing(counts)
