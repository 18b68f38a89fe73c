"""Exact quantiles computed from histograms, so a task only holds the distinct values of a group."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def histogram_with_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return one row per group and distinct non-null value, with its ``frequency``, the ``group_size`` and quantiles.

    Quantile ``p`` is the sorted value at the zero-based position ``p * (group_size - 1)``, interpolated linearly.

    Args:
        quantiles: A mapping from output column name to probability ``p``.
    """
    group_window = Window.partitionBy(*group_cols)
    histogram_df = (
        df.where(f"{value_col} IS NOT NULL")
        .groupBy(*group_cols, value_col)
        .agg(F.count("*").alias("frequency"))
        .withColumns(
            {
                "_up_to": F.sum("frequency").over(group_window.orderBy(value_col)),
                "group_size": F.sum("frequency").over(group_window),
            }
        )
    )
    quantile_cols = {}
    for name, probability in quantiles.items():
        position_expr = f"({probability}D * (group_size - 1))"
        lower = F.expr(
            f"min(IF(_up_to > floor{position_expr}, {value_col}, NULL))"
        ).over(group_window)
        upper = F.expr(
            f"min(IF(_up_to > ceil{position_expr}, {value_col}, NULL))"
        ).over(group_window)
        quantile_cols[name] = lower + (upper - lower) * F.expr(f"{position_expr} % 1")
    return histogram_df.withColumns(quantile_cols).drop("_up_to")
