"""Support for data from legacy app versions whose schema lacks columns that the checks rely on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightcatch.functions.aggregates import min_row_struct
from nightcatch.operators.lookups import lookup_join
from nightcatch.quality.catalogue import SEVERITY_SQL
from nightcatch.quality.link_checks import COUNT_CHECK_SQL, DECLARED_FEMALES_SQL


def with_parent_household(children: DataFrame, parents: DataFrame) -> DataFrame:
    """Add ``hhid`` and ``mrccode`` from the session's parent record to children that have neither column.

    If a session has several parents, the one with the smallest ``uniqueid`` is used. If it has none, ``hhid`` is null
    and ``mrccode`` is ''.
    """
    parent_lookup_df = parents.groupBy("session_id").agg(
        min_row_struct("uniqueid", "hhid", "mrccode").alias("parent")
    )
    return lookup_join(children, parent_lookup_df, ["session_id"]).selectExpr(
        *children.columns, "parent.hhid", "coalesce(parent.mrccode, '') AS mrccode"
    )


def compare_counts_by_session(
    collections_df: DataFrame, mosquitoes_df: DataFrame
) -> DataFrame:
    """Compare declared female counts with mosquito record counts for each site, matching on session only.

    Without a location, a mosquito cannot be matched to a specific collection within its session, so a session with
    multiple collections is reported as ambiguous instead of being checked.
    """
    session_key = ["mrccode", "session_id"]
    declared_counts_df = (
        collections_df.dropna(subset=session_key)
        .groupBy(*session_key)
        .agg(
            F.count("*").alias("collections"),
            F.expr(f"max({DECLARED_FEMALES_SQL}) AS declared"),
        )
    )
    actual_counts_df = mosquitoes_df.groupBy(*session_key).agg(
        F.count("*").alias("actual")
    )
    return (
        declared_counts_df.join(actual_counts_df, session_key, "left")
        .fillna(0, ["actual"])
        .groupBy(
            "mrccode",
            F.expr(
                f"IF(collections > 1, 'ambiguous_session', {COUNT_CHECK_SQL}) AS check_name"
            ),
        )
        .agg(F.count("*").alias("record_count"))
        .where("check_name IS NOT NULL")
        .selectExpr(
            "mrccode", "check_name", f"{SEVERITY_SQL} AS severity", "record_count"
        )
    )
