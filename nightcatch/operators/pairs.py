"""Many-to-many joins and row replication, whose output can be far larger than their input.

Adaptive query execution splits work by input size, so it would leave the entire cross product of a small key to one
task. These operators count first and repartition the rows before the fan-out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightcatch.operators.lookups import lookup_join
from nightcatch.session import run_concurrently, get_size_limit, get_task_count
from nightcatch.sources.workspace import materialize


def all_matches(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join each row of ``left_df`` with all rows of ``right_df`` that share its key. Nulls compare equal.

    Keys that produce many pairs are salted: left rows are split into buckets and right rows are replicated to each one.
    """
    spark = left_df.sparkSession
    left_df, right_df = run_concurrently(
        spark,
        materialize,
        [left_df.withColumn("_row", F.monotonically_increasing_id()), right_df],
    )
    tagged_keys_df = left_df.selectExpr(*on, "true AS _own").unionByName(
        right_df.selectExpr(*on, "false AS _own")
    )
    salt_count_expr = f"ceil(count_if(_own) / {get_size_limit(spark, 'hotGroupRows')} * count_if(NOT _own))"
    salt_counts_df = tagged_keys_df.groupBy(*on).agg(
        F.expr(f"least(count_if(_own), {salt_count_expr}) AS _slices")
    )
    hot_keys_df = materialize(salt_counts_df.where("_slices > 1"))

    def salt_and_repartition(df: DataFrame, salt_expr: str) -> DataFrame:
        salted_df = (
            lookup_join(df, hot_keys_df, on, nulls_match=True)
            .fillna(1, ["_slices"])
            .withColumn("_slice", F.expr(salt_expr))
        )
        keyed_df = salted_df.withColumn("_meeting", F.struct(*on, "_slice")).drop(
            "_row", "_slice", "_slices"
        )
        return keyed_df.repartition(get_task_count(spark), "_meeting")

    replicated_df = salt_and_repartition(
        right_df, "explode(sequence(0L, _slices - 1))"
    ).drop(*on)
    return (
        salt_and_repartition(left_df, "pmod(xxhash64(_row), _slices)")
        .join(replicated_df, "_meeting", how)
        .drop("_meeting")
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, which must be positive, and drop that column."""
    spark = df.sparkSession
    chunk_size = get_size_limit(spark, "hotGroupRows")
    return (
        df.withColumn(
            "_done", F.expr(f"explode(sequence(0L, {count_col} - 1, {chunk_size}))")
        )
        .repartition(get_task_count(spark), *df.columns, "_done")
        .withColumn(
            "_copy",
            F.expr(f"explode(sequence(1L, least({chunk_size}, {count_col} - _done)))"),
        )
        .drop(count_col, "_done", "_copy")
    )
