"""Hierarchical residual packing of token pieces into training sequences.

Pieces are hash-partitioned into groups, and each group is packed by best-fit decreasing. Nearly full bins are finalized
at that level. Underfull bins become the items of the next level, where several groups are merged and packed the same
way, until one group remains. Only lengths are passed up the tree, and group size does not grow with the corpus.

A group promotes only its emptiest underfull bins, which does not increase the sequence count. Two bins can merge only
if one is at most half full, and best fit leaves at most one such bin per group. So a level makes at most one merge per
child group, and anything that fits into a finalized bin also fits into the emptier ones that were promoted.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightcatch.llm.corpus import pack_other_columns
from nightcatch.llm.tokens import SEQUENCE_TOKENS
from nightcatch.sources.workspace import materialize

_PLACEMENT_SCHEMA = (
    "item bigint, bin bigint, offset bigint, residual bigint, group bigint"
)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    *,
    nearly_full: float = 0.99,
    group_items: int = 50_000,
    fan_in: int = 8,
) -> DataFrame:
    """Pack the pieces contiguously into few sequences, adding each piece's ``sequence_id`` and ``offset``.

    Duplicate rows are separate pieces, and pieces of equal length are placed in input order. A piece whose ``length``
    is null, negative or above the capacity is not packed and gets nulls. Other columns are preserved, except that
    existing ``sequence_id`` and ``offset`` columns are replaced. Empty input gives no sequences.

    Args:
        nearly_full: The fraction of the capacity at which a bin is finalized.
        group_items: Approximate number of items packed by one task.
        fan_in: The number of groups merged at the next level. Each promotes its emptiest ``group_items / fan_in``
            underfull bins and finalizes the rest as they are.
    """
    if fan_in < 2:
        raise ValueError("At least two groups must meet at each level.")
    indexed_df = materialize(
        pieces.select(
            pack_other_columns(pieces, "sequence_id", "offset"),
            F.monotonically_increasing_id().alias("item"),
        )
    )
    items = indexed_df.selectExpr("item", "bigint(other.length) AS length").where(
        F.col("length").between(0, capacity)
    )
    num_groups = max(1, math.ceil(indexed_df.count() / group_items))
    items = items.withColumn("group", F.pmod(F.xxhash64("item"), F.lit(num_groups)))

    def pack_level(items: DataFrame, max_promoted: int) -> DataFrame:
        return items.groupBy("group").applyInArrow(
            lambda group: _pack_group(
                group, capacity, nearly_full * capacity, max_promoted
            ),
            _PLACEMENT_SCHEMA,
        )

    lower_levels = []
    while num_groups > 1:
        lower_levels.append(
            materialize(pack_level(items, max(1, group_items // fan_in)))
        )
        residuals = lower_levels[-1].where("residual IS NOT NULL")
        items = residuals.selectExpr(
            "bin AS item", "residual AS length", f"group DIV {fan_in} AS group"
        )
        num_groups = math.ceil(num_groups / fan_in)
    placements = pack_level(items, 0).select("item", "bin", "offset")
    for level_df in reversed(lower_levels):
        placements = level_df.join(
            placements.toDF("bin", "merged_into", "shift"), "bin", "left"
        ).selectExpr(
            "item",
            "coalesce(merged_into, bin) AS bin",
            "offset + coalesce(shift, 0) AS offset",
        )
    return indexed_df.join(placements, "item", "left").select(
        "other.*", F.col("bin").alias("sequence_id"), "offset"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated token ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed_df.where("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Place each item, in order, into the fullest bin that has room.

    Returns each item's bin, identified by the index of the bin's first item, and its offset in that bin.
    """
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    free_sizes: list[int] = []
    bins, offsets = [], []
    for item, length in enumerate(lengths):
        best_idx = bisect_left(free_sizes, length)
        if best_idx == len(free_sizes):
            bin_id, free_space = item, capacity
        else:
            free_space = free_sizes[best_idx]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_sizes[best_idx]
        bins.append(bin_id)
        offsets.append(capacity - free_space)
        if not bins_by_free_space[free_space - length]:
            insort(free_sizes, free_space - length)
        bins_by_free_space[free_space - length].append(bin_id)
    return bins, offsets


def _pack_group(
    group: pa.Table, capacity: int, full_threshold: float, max_promoted: int
) -> pa.Table:
    """Pack one group by best-fit decreasing.

    A bin is identified by its first item. If the bin is promoted, that item's row holds its fill as ``residual``.
    """
    group = group.sort_by([("length", "descending"), ("item", "ascending")])
    items = group["item"].to_numpy()
    lengths = group["length"].to_numpy()
    bins, offsets = map(np.array, best_fit(lengths.tolist(), capacity))
    fill = np.bincount(bins, lengths, len(items)).astype(np.int64)
    underfull = np.unique(bins[fill[bins] < full_threshold])
    not_promoted = np.ones(len(items), bool)
    not_promoted[
        underfull[np.argsort(fill[underfull], kind="stable")[:max_promoted]]
    ] = False
    placements = {"item": items, "bin": items[bins], "offset": offsets}
    return pa.table(
        placements
        | {"residual": pa.array(fill, mask=not_promoted), "group": group["group"]}
    )
