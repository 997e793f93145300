"""Bin packing on a histogram of item sizes: dominance reduction, then best fit decreasing.

Items of the same size are interchangeable, so both steps work on counts. Their time and memory
depend on the capacity, not on the number of items.

The reduction follows Martello and Toth, "Lower bounds and reduction procedures for the bin
packing problem" (1990). Item set A dominates set B if B can be partitioned into groups that each
fit in the place of a distinct item of A. If a set containing a given item dominates all others
containing it, some optimal packing uses that set as a bin, so it can be fixed permanently.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class BinPattern(NamedTuple):
    """An ordered tuple of item sizes and the number of bins packed that way."""

    sizes: tuple[int, ...]
    bins: int


def plan_bins(counts: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Return patterns packing exactly ``counts[size]`` items of each size, 1 to ``capacity``."""
    fixed_patterns, remaining = reduce_by_dominance(counts, capacity)
    return fixed_patterns + best_fit_decreasing(remaining, capacity)


def reduce_by_dominance(
    counts: Mapping[int, int], capacity: int
) -> tuple[list[BinPattern], dict[int, int]]:
    """Fix dominant sets of up to three items. Return their patterns and the remaining counts."""
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(counts)] = list(counts.values())
    fixed_patterns: list[BinPattern] = []
    changed = True
    while changed:
        changed = False
        for size in np.flatnonzero(remaining)[::-1].tolist():
            while remaining[size] and (
                sizes := _dominant_set(size, remaining, capacity)
            ):
                # Removing items only eliminates alternatives, so the set dominates until exhausted.
                num_bins = min(
                    int(remaining[item_size]) // per_bin
                    for item_size, per_bin in Counter(sizes).items()
                )
                np.subtract.at(remaining, list(sizes), num_bins)
                fixed_patterns.append(BinPattern(sizes, num_bins))
                changed = True
    return fixed_patterns, {
        size: int(remaining[size]) for size in np.flatnonzero(remaining).tolist()
    }


def _dominant_set(size: int, remaining: np.ndarray, capacity: int) -> tuple[int, ...]:
    """Return the dominant set containing an item of ``size``, or ``()`` if none is proven."""
    free_space = capacity - size
    other_counts = remaining[: free_space + 1] - (np.arange(free_space + 1) == size)
    # Sorted ascending. The checks below need at most three items of each size.
    candidates = np.repeat(np.arange(free_space + 1), np.minimum(other_counts, 3))
    if not len(candidates):
        return (size,)
    largest = int(candidates[-1])
    if (
        largest == free_space
        or len(candidates) == 1
        or candidates[:2].sum() > free_space
    ):
        return size, largest
    if len(candidates) > 2 and candidates[:3].sum() <= free_space:
        return ()

    # Two more items fit, but never three. Pair each item with the largest preceding one that fits.
    partner_counts = np.minimum(
        np.searchsorted(candidates, free_space - candidates, "right"),
        np.arange(len(candidates)),
    )
    partners = np.where(partner_counts > 0, candidates[partner_counts - 1], 0)
    if (candidates + partners).max() == largest:
        return size, largest
    if (
        partners[-1]
        and ((partners <= partners[-1]) | (candidates + partners <= largest)).all()
    ):
        return size, largest, int(partners[-1])
    return ()


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Assign each item, in descending size order, to the fullest bin that can hold it."""
    # Groups of identical bins, sorted by free space. The last group is a pool of empty bins.
    groups = [(capacity, BinPattern((), sum(counts.values())))]
    for size, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            free_space, pattern = groups.pop(bisect_left(groups, (size,)))
            # The chosen bin remains the best fit until no more items of this size fit in it.
            per_bin = min(free_space // size, remaining)
            num_bins = min(pattern.bins, remaining // per_bin)
            insort(
                groups,
                (
                    free_space - per_bin * size,
                    BinPattern(pattern.sizes + (size,) * per_bin, num_bins),
                ),
            )
            if num_bins < pattern.bins:
                insort(
                    groups,
                    (free_space, BinPattern(pattern.sizes, pattern.bins - num_bins)),
                )
            remaining -= num_bins * per_bin
    return [pattern for _, pattern in groups if pattern.sizes]
