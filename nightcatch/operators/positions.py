"""Skew-tolerant ordering and row numbering within groups of any size.

A window function sends each group to a single task, so these operators measure group sizes first. Regular groups use
a window. Hot groups are range-partitioned, and each partition is numbered in parallel and then offset by the number
of preceding rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightcatch.operators.lookups import lookup_join, repeated_keys
from nightcatch.operators.sieve import BloomFilter, should_use_bloom_filter
from nightcatch.session import get_size_limit
from nightcatch.sources.workspace import materialize

# Number of hash buckets used to estimate group sizes. Bounds both the shuffle and the collected result.
GROUP_SIZE_BUCKETS = 1 << 16

SortOrder = Sequence[str | Column]
FrameTransform = Callable[[DataFrame], DataFrame]


def apply_by_group_size(
    df: DataFrame,
    group_cols: Sequence[str],
    transform_regular: FrameTransform,
    transform_hot: FrameTransform,
    sizing_df: DataFrame | None = None,
) -> DataFrame:
    """Apply ``transform_regular`` to groups that fit in one task, and ``transform_hot`` to the rest. Nulls form a group.

    Both transforms must give the same result: a small group is treated as hot if it shares a bucket with a large one.

    Args:
        sizing_df: A cheaper DataFrame to measure group sizes on when ``df`` is expensive to compute.
    """
    bucket_expr = f"pmod(xxhash64({', '.join(group_cols)}), {GROUP_SIZE_BUCKETS})"
    bucket_sizes_df = (
        (df if sizing_df is None else sizing_df).groupBy(F.expr(bucket_expr)).count()
    )
    large_buckets = dict(
        bucket_sizes_df.where(
            f"count > {get_size_limit(df.sparkSession, 'hotGroupRows')}"
        ).collect()
    )
    # In a very large table every bucket exceeds the limit, so only those well above the mean count as hot.
    mean_bucket_size = sum(large_buckets.values()) / GROUP_SIZE_BUCKETS
    hot_buckets = [
        str(bucket_id)
        for bucket_id, size in large_buckets.items()
        if size > 2 * mean_bucket_size
    ]
    if not hot_buckets:
        return transform_regular(df)
    df = df if sizing_df is None else materialize(df)
    is_hot = f"{bucket_expr} IN ({', '.join(hot_buckets)})"
    return transform_regular(df.where(f"NOT {is_hot}")).unionByName(
        transform_hot(df.where(is_hot))
    )


def with_distributed_row_number(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, output_col: str
) -> DataFrame:
    """Add a 1-based row number per group without shuffling a whole group to one task. Materializes the rows."""
    # Materializing also pins the range partition boundaries, which vary between evaluations.
    partitioned_df = materialize(
        df.repartitionByRange(*group_cols, *order_by)
        .sortWithinPartitions(*group_cols, *order_by)
        .withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats_df = partitioned_df.groupBy(*group_cols, "_slice").agg(
        F.count("*").alias("_rows"), F.max("_serial").alias("_last")
    )
    cumulative_count = F.sum("_rows").over(
        Window.partitionBy(*group_cols).orderBy("_slice")
    )
    offsets_df = materialize(
        partition_stats_df.select(
            *group_cols, "_slice", (cumulative_count - F.col("_last")).alias("_offset")
        )
    )
    return (
        lookup_join(
            partitioned_df, offsets_df, [*group_cols, "_slice"], nulls_match=True
        )
        .withColumn(output_col, F.expr("_serial + _offset"))
        .drop("_slice", "_serial", "_offset")
    )


def with_row_number_for_duplicates(
    df: DataFrame,
    group_cols: Sequence[str],
    serial_col: str,
    order_by: SortOrder,
    output_col: str,
) -> DataFrame:
    """Add the 1-based row number within the group where ``serial_col`` is duplicated in that group, and null elsewhere."""
    duplicate_key = [*group_cols, serial_col]

    def transform_regular(subset_df: DataFrame) -> DataFrame:
        # Counting duplicates with a range frame over the group reuses its partitioning and saves a shuffle.
        serial_count = F.count("*").over(
            Window.partitionBy(*group_cols).orderBy(serial_col).rangeBetween(0, 0)
        )
        row_number = (
            F.row_number()
            .over(Window.partitionBy(*group_cols).orderBy(*order_by))
            .cast("long")
        )
        return subset_df.withColumn(output_col, F.when(serial_count > 1, row_number))

    def transform_hot(subset_df: DataFrame) -> DataFrame:
        numbered_df = with_distributed_row_number(
            subset_df, group_cols, order_by, output_col
        )
        counted_df = lookup_join(
            numbered_df,
            repeated_keys(numbered_df, duplicate_key),
            duplicate_key,
            nulls_match=True,
        )
        return counted_df.withColumn(
            output_col, F.expr(f"nvl2(copies, {output_col}, NULL)")
        ).drop("copies")

    if not should_use_bloom_filter(df):
        return apply_by_group_size(df, group_cols, transform_regular, transform_hot)
    candidates_df, unique_df = BloomFilter.of_repeats(
        df, group_cols, within=[serial_col]
    ).split(df, group_cols)
    return apply_by_group_size(
        candidates_df, group_cols, transform_regular, transform_hot
    ).unionByName(unique_df, allowMissingColumns=True)


def changes(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    value_col: str,
    previous_col: str,
) -> DataFrame:
    """Return rows whose ``value_col`` differs from the previous row in the group, with that value as ``previous_col``."""

    def transform_regular(subset_df: DataFrame) -> DataFrame:
        return subset_df.withColumn(
            previous_col,
            F.lag(value_col).over(Window.partitionBy(*group_cols).orderBy(*order_by)),
        )

    def transform_hot(subset_df: DataFrame) -> DataFrame:
        # Deduplicate first: range partitioning cannot split identical rows, and they contribute no changes.
        numbered_df = with_distributed_row_number(
            subset_df.distinct(), group_cols, order_by, "_position"
        )
        lagged_df = numbered_df.selectExpr(
            *group_cols, "_position + 1 AS _position", f"{value_col} AS {previous_col}"
        )
        return lookup_join(
            numbered_df, lagged_df, [*group_cols, "_position"], nulls_match=True
        ).drop("_position")

    return apply_by_group_size(df, group_cols, transform_regular, transform_hot).where(
        f"{value_col} != {previous_col}"
    )
