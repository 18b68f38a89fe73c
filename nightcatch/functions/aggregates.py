"""Aggregates that select one row per group. Partial aggregation before the shuffle keeps large groups cheap."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def min_row_struct(*columns: str, where: str = "true") -> Column:
    """Return the group's minimum row as a struct, comparing ``columns`` in order with nulls last."""
    fields_sql = ", ".join(
        f"{column} IS NULL AS no_{column}, {column}" for column in columns
    )
    return F.expr(f"min(struct({fields_sql})) FILTER (WHERE {where})")
