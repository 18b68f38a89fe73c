"""Build suffix arrays and longest common prefix (LCP) arrays by merging Burrows-Wheeler transforms (BWTs).

Each shard of a text is transformed independently. The BWTs are then merged by refining their interleave, using a
longer prefix in each pass (Holt and McMillan, Bioinformatics 2014). The pass in which two adjacent rows split into
different blocks gives their LCP (Egidi and Manzini, SPIRE 2017). Suffixes from different shards are never directly
compared or sorted.

Each shard is treated as a cyclic string, and suffix order and LCP values are computed up to a given depth.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np

from nightcatch.llm.arrays import (
    lengths_to_offsets,
    sliding_uint64_windows,
    lengths_to_segment_ids,
    find_runs,
)


def build_cyclic_suffix_array(shard: np.ndarray, depth: int) -> np.ndarray:
    """Build the suffix array of a cyclic byte string by prefix doubling, sorted on at least ``depth`` bytes."""
    keys = sliding_uint64_windows(np.resize(shard, len(shard) + 8))[
        : len(shard)
    ].byteswap()
    prefix_length = 8
    while True:
        order = np.argsort(keys)
        _, run_lengths = find_runs(keys[order])
        if prefix_length >= depth or len(run_lengths) == len(shard):
            return order
        ranks = np.empty(len(shard), np.int64)
        ranks[order] = lengths_to_segment_ids(run_lengths)
        keys = ranks * len(shard) + np.roll(ranks, -prefix_length)
        prefix_length = 2 * prefix_length


def merge_transforms(
    transforms: Sequence[np.ndarray], depth: int, stride: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Merge BWTs using only their symbols, without access to the original text.

    Args:
        stride: After this many passes, block IDs identify all substrings of this length, so each later pass prepends
            ``stride`` symbols at once. Longer LCP values are then rounded down to the last pass that still matched.

    Returns:
        The interleave, which maps each merged row to its row in the concatenated BWTs, and the LCP array, which holds
        the length of the prefix that each merged row shares with the previous row, capped at ``depth``.
    """
    last_column = np.concatenate(transforms)
    # Last-to-first (LF) mapping of each BWT: maps a row to the row obtained by prepending its last symbol.
    lf_mapping = np.empty(len(last_column), np.int64)
    for transform, start in zip(
        transforms, lengths_to_offsets(np.array(list(map(len, transforms))))
    ):
        lf_mapping[start + np.argsort(transform, kind="stable")] = start + np.arange(
            len(transform)
        )
    interleave = _Interleave(len(last_column), depth)
    strided_lf_mapping = np.arange(len(last_column))
    for _ in range(stride):
        interleave.refine(last_column, lf_mapping, 1)
        strided_lf_mapping = lf_mapping[strided_lf_mapping]
    prefix_ranks = np.empty_like(interleave.blocks)
    prefix_ranks[interleave.rows] = interleave.blocks
    preceding_ranks = prefix_ranks[strided_lf_mapping]
    for _ in range(depth // stride - 1):
        interleave.refine(preceding_ranks, strided_lf_mapping, stride)
    for _ in range(depth % stride):
        interleave.refine(last_column, lf_mapping, 1)
    return interleave.rows, interleave.common


def find_repeated_intervals(
    data: np.ndarray, shard_offsets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the merged suffix array and the start of each interval of rows sharing a ``depth``-byte prefix."""
    suffix_arrays, transforms = [], []
    for start, end in zip(shard_offsets[:-1], shard_offsets[1:]):
        suffix_array = build_cyclic_suffix_array(data[start:end], depth)
        suffix_arrays.append(suffix_array + start)
        transforms.append(data[start:end][suffix_array - 1])
    interleave, lcp = merge_transforms(transforms, depth, math.isqrt(depth))
    return np.concatenate(suffix_arrays)[interleave], np.flatnonzero(lcp < depth)


class _Interleave:
    """BWT merge state: ``rows`` in merged order, grouped into ``blocks`` of rows whose prefixes are equal so far."""

    def __init__(self, size: int, depth: int):
        self.rows = np.arange(size)
        self._places = np.arange(size)
        self.blocks = np.zeros(size, np.int32)
        self.common = np.zeros(size, np.min_scalar_type(depth))

    def refine(
        self, preceding_symbols: np.ndarray, lf_mapping: np.ndarray, length: int
    ) -> None:
        """Stable-sort the rows by their ``length`` preceding symbols, apply ``lf_mapping``, and update blocks and LCPs."""
        sorted_keys = np.sort(
            _gather(preceding_symbols, self.rows).astype(np.int64) << 32 | self._places
        )
        order = sorted_keys & 0xFFFFFFFF
        symbols = sorted_keys >> 32
        self.rows, blocks = _gather(_gather(lf_mapping, self.rows), order), _gather(
            self.blocks, order
        )
        same_block = (symbols[1:] == symbols[:-1]) & (blocks[1:] == blocks[:-1])
        self.common[1:] += same_block * self.common.dtype.type(length)
        np.cumsum(~same_block, dtype=self.blocks.dtype, out=self.blocks[1:])


def _gather(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values[indices]``. Indices are always in range, so wrap mode avoids NumPy's slower bounds check."""
    return values.take(indices, mode="wrap")
