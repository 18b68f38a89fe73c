"""Compute exact intersection sizes for selected pairs of sets within one task, without evaluating any other pairs."""

from __future__ import annotations

import numpy as np

from nightcatch.llm.arrays import (
    lengths_to_offsets,
    lookup_sorted,
    lengths_to_segment_ids,
    concat_ranges,
    find_runs,
)

_WORDS_AT_ONCE = 1 << 17
_LOOKUPS_AT_ONCE = 1 << 19
# An element is frequent if at least one in this many sets has it. That caps bitmaps at this many bits per input element.
_BITMAP_SPARSITY_LIMIT = 256


def intersection_sizes(
    elements: np.ndarray, sizes: np.ndarray, one: np.ndarray, other: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each pair of sets with indices ``one[i]`` and ``other[i]``.

    Frequent elements are counted with bitmaps and rare ones by lookup, which is fast both for one large group of
    near-duplicates and for many small groups. Elements that occur in only one set are skipped.

    Args:
        elements, sizes: The concatenated distinct elements of each set, and the size of each set.
    """
    order = np.argsort(elements)
    owners, (_, frequencies) = lengths_to_segment_ids(sizes)[order], find_runs(
        elements[order]
    )
    is_frequent = frequencies * _BITMAP_SPARSITY_LIMIT >= len(sizes)
    overlaps = np.zeros(len(one), np.int64)
    for count_fn, mask in (
        (_count_overlaps_by_bitmap, (frequencies > 1) & is_frequent),
        (_count_overlaps_by_lookup, (frequencies > 1) & ~is_frequent),
    ):
        if mask.any():
            overlaps += count_fn(
                owners[np.repeat(mask, frequencies)],
                lengths_to_segment_ids(frequencies[mask]),
                len(sizes),
                one,
                other,
            )
    return overlaps


def _count_overlaps_by_bitmap(
    owners: np.ndarray, codes: np.ndarray, sets: int, one: np.ndarray, other: np.ndarray
) -> np.ndarray:
    """Count overlaps with bitmaps. Set ``owners[i]`` contains element ``codes[i]``, and the codes ascend from zero."""
    num_words = codes[-1] // 64 + 1
    bitmaps = np.zeros((sets, num_words), np.uint64)
    overlaps = np.empty(len(one), np.int64)
    np.add.at(
        bitmaps.ravel(),
        owners * num_words + codes // 64,
        np.uint64(1) << (codes % 64).astype(np.uint64),
    )
    batch_size = max(1, _WORDS_AT_ONCE // num_words)
    for start in range(0, len(one), batch_size):
        batch = slice(start, start + batch_size)
        overlaps[batch] = np.bitwise_count(
            bitmaps.take(one[batch], axis=0) & bitmaps.take(other[batch], axis=0)
        ).sum(axis=1)
    return overlaps


def _count_overlaps_by_lookup(
    owners: np.ndarray, codes: np.ndarray, sets: int, one: np.ndarray, other: np.ndarray
) -> np.ndarray:
    """Count overlaps by looking up each element of a pair's smaller set in the larger set.

    Takes the same arguments as :func:`_count_overlaps_by_bitmap`.
    """
    num_codes = codes[-1] + 1
    sizes = np.bincount(owners, minlength=sets)
    keys = np.sort(owners * num_codes + codes)
    offsets = lengths_to_offsets(sizes)
    overlaps = np.zeros(len(one), np.int64)
    smaller = np.where(sizes[one] <= sizes[other], one, other)
    pairs = np.flatnonzero(sizes[smaller])
    for start, count in zip(
        *find_runs(lengths_to_offsets(sizes[smaller[pairs]])[:-1] // _LOOKUPS_AT_ONCE)
    ):
        batch = pairs[start : start + count]
        probe_sets = smaller[batch]
        target_sets = one[batch] + other[batch] - probe_sets
        pair_idx = lengths_to_segment_ids(sizes[probe_sets])
        found, _ = lookup_sorted(
            keys,
            keys[concat_ranges(offsets[probe_sets], sizes[probe_sets])]
            + ((target_sets - probe_sets) * num_codes)[pair_idx],
        )
        overlaps[batch] = np.bincount(pair_idx[found], minlength=count)
    return overlaps
