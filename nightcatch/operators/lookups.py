"""Joins between a large DataFrame and a lookup table reduced to one row per join key.

No broadcast hints are used, because sites, sessions and rules all grow with the study. Spark broadcasts the lookup
table when it is small enough, and otherwise splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightcatch.sources.workspace import materialize


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``df`` with ``lookup_df`` on the columns ``on``, keeping the key columns of ``df``.

    The join condition is null-safe even when nulls must not match. This forces a separate shuffle of an aggregated
    lookup table, and adaptive query execution splits a skewed join only if both sides come directly from a shuffle.
    """
    if not nulls_match:
        lookup_df = lookup_df.where(" AND ".join(f"{key} IS NOT NULL" for key in on))
    aliases = {key: f"_sought_{key}" for key in on}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def semi_join(
    df: DataFrame, other_df: DataFrame, on: Sequence[str], *, nulls_match: bool = False
) -> DataFrame:
    """Return the rows whose join key exists in ``other_df``."""
    return lookup_join(
        df, other_df.select(*on).distinct(), on, "left_semi", nulls_match=nulls_match
    )


def anti_join(
    df: DataFrame, other_df: DataFrame, on: Sequence[str], *, nulls_match: bool = False
) -> DataFrame:
    """Return the rows whose join key does not exist in ``other_df``."""
    return lookup_join(
        df, other_df.select(*on).distinct(), on, "left_anti", nulls_match=nulls_match
    )


def with_child_count(
    parents: DataFrame,
    children: DataFrame,
    on: Sequence[str],
    output_col: str,
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Add the number of matching child rows to each parent row, or 0 if there are none."""
    counts_df = children.groupBy(*on).agg(F.count("*").alias(output_col))
    return lookup_join(parents, counts_df, on, nulls_match=nulls_match).fillna(
        0, [output_col]
    )


def repeated_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their row count as ``copies``. Nulls compare equal."""
    return df.groupBy(*key).agg(F.count("*").alias("copies")).where("copies > 1")


def filter_duplicate_rows(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return all rows whose key occurs more than once. Nulls compare equal.

    The duplicate keys are materialized first. There are usually few, so knowing their size lets Spark avoid shuffling ``df``.
    """
    return lookup_join(
        df, materialize(repeated_keys(df, key)), key, "left_semi", nulls_match=True
    )


def filter_varying_groups(
    df: DataFrame, key: Sequence[str], value_expr: str
) -> DataFrame:
    """Return all rows of groups in which the SQL expression ``value_expr`` has more than one distinct non-null value."""
    varying_keys_df = (
        df.groupBy(*key)
        .agg(F.expr(f"min({value_expr}) < max({value_expr}) AS varies"))
        .where("varies")
    )
    return lookup_join(df, varying_keys_df, key, "left_semi")
