"""Bin packing over a length histogram: Martello-Toth reduction followed by best-fit decreasing.

Items of equal length are interchangeable, so runtime depends on bin capacity rather than the number of items.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class BinGroup(NamedTuple):
    """A group of ``count`` identical bins, with ``contents`` given as (length, item count) pairs."""

    count: int
    contents: tuple[tuple[int, int], ...]


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[BinGroup]:
    """Assign each item to exactly one bin. ``histogram`` maps lengths from 1 to ``capacity`` to item counts."""
    if not all(1 <= length <= capacity for length in histogram):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    fixed_bins, remaining = fix_dominant_bins(histogram, capacity)
    return fixed_bins + best_fit_decreasing(remaining, capacity)


def fix_dominant_bins(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[BinGroup], dict[int, int]]:
    """Return bins of up to three items that belong to some optimal packing, and the remaining histogram.

    Removing items only eliminates alternatives, so each dominant set is fixed as many times as the counts allow.
    """
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    fixed_bins, changed = [], True
    while changed:
        changed = False
        for length in np.flatnonzero(counts)[::-1].tolist():
            while (
                counts[length]
                and (partners := _find_dominant_partners(counts, length, capacity))
                is not None
            ):
                contents = Counter([length, *partners])
                num_bins = min(
                    int(counts[item_length]) // items_per_bin
                    for item_length, items_per_bin in contents.items()
                )
                counts[list(contents)] -= num_bins * np.array(list(contents.values()))
                fixed_bins.append(BinGroup(num_bins, tuple(contents.items())))
                changed = True
    return fixed_bins, {
        length: int(counts[length]) for length in np.flatnonzero(counts).tolist()
    }


def _find_dominant_partners(
    counts: np.ndarray, length: int, capacity: int
) -> tuple[int, ...] | None:
    """Return the lengths that form a dominant set with an item of ``length``, or None if dominance is unproven."""
    free_space = capacity - length
    available_counts = counts[: free_space + 1] - (np.arange(free_space + 1) == length)
    candidate_lengths = np.flatnonzero(available_counts)
    if not len(candidate_lengths):
        return ()
    largest = int(candidate_lengths[-1])
    if largest == free_space:
        return (largest,)
    # The checks below need at most three items of each length.
    items = np.repeat(
        candidate_lengths, np.minimum(available_counts[candidate_lengths], 3)
    )
    if len(items) > 2 and items[:3].sum() <= free_space:
        return None
    partner_indices = (
        np.minimum(
            np.searchsorted(items, free_space - items, side="right"),
            np.arange(len(items)),
        )
        - 1
    )
    pair_sums = np.where(partner_indices >= 0, items + items[partner_indices], 0)
    if pair_sums.max() <= largest:
        return (largest,)
    if partner_indices[-1] < 0:
        return None
    # The largest item and its best partner dominate any other pair, unless both its items exceed the partner.
    partner = int(items[partner_indices[-1]])
    larger_items = items[items > partner]
    return (
        (largest, partner)
        if len(larger_items) < 2 or larger_items[:2].sum() > free_space
        else None
    )


def best_fit_decreasing(histogram: Mapping[int, int], capacity: int) -> list[BinGroup]:
    """Pack items in decreasing length order, placing each in the fullest bin with enough free space.

    The chosen bin remains the best fit until no more items of that length fit, so identical bins are filled in bulk.
    """
    bins_by_space: list[tuple[int, BinGroup]] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            best_index = bisect_left(bins_by_space, (length,))
            free_space, (count, contents) = (
                bins_by_space.pop(best_index)
                if best_index < len(bins_by_space)
                else (capacity, BinGroup(remaining, ()))
            )
            items_per_bin = min(free_space // length, remaining)
            num_bins = min(count, remaining // items_per_bin)
            insort(
                bins_by_space,
                (
                    free_space - items_per_bin * length,
                    BinGroup(num_bins, (*contents, (length, items_per_bin))),
                ),
            )
            if contents and num_bins < count:
                insort(
                    bins_by_space, (free_space, BinGroup(count - num_bins, contents))
                )
            remaining -= num_bins * items_per_bin
    return [group for _, group in bins_by_space]
