"""Species composition per collection method, at the site-month, site and study levels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightcatch.forms import METHOD_LABELS
from nightcatch.functions.text import day, is_blank, map_code_to_label, number
from nightcatch.sites import filter_to_sites

# Valid species codes are 1-9; any other value maps to 0.
SPECIES_CODES = range(10)
SPECIES_CODE_SQL = f"int(coalesce(array_position(CAST(sequence(1, 9) AS ARRAY<DOUBLE>), {number.sql('grossspecies')}), 0))"


def compute_species_composition(
    collections: DataFrame, mosquitoes: DataFrame, sites: DataFrame
) -> DataFrame:
    """Compute session and mosquito counts, ``per_session`` and ``share`` by method, ``level``, site, month and species.

    Each session is counted once, under its minimum (site, day, method), even if it caught nothing. Every group has a
    row for every species. Species stay pivoted as columns until the final step, so each session is a single row in the
    join and the rollup.
    """
    dated = collections.withColumn("day", day("dateofcollection")).where(
        F.col("datasource").isin(*METHOD_LABELS)
    )
    sessions = (
        filter_to_sites(
            dated.where(~is_blank("session_id") & F.col("day").isNotNull()), sites
        )
        .groupBy("session_id")
        .agg(F.min(F.struct("mrccode", "day", "datasource")).alias("first"))
        .select(
            "session_id",
            map_code_to_label("first.datasource", METHOD_LABELS).alias("method"),
            "first.mrccode",
            F.expr("left(string(first.day), 7) AS month"),
        )
    )
    species_counts = (
        mosquitoes.selectExpr("session_id", f"{SPECIES_CODE_SQL} AS species")
        .groupBy("session_id")
        .agg(
            *(
                F.expr(f"count_if(species = {code}) AS of_{code}")
                for code in SPECIES_CODES
            )
        )
    )
    group_cols = ["method", "mrccode", "month"]
    totals_sql = f"array({', '.join(f'zeroifnull(sum(of_{code}))' for code in SPECIES_CODES)}) AS totals"
    return (
        sessions.join(species_counts, "session_id", "left")
        .groupingSets([group_cols, group_cols[:2], group_cols[:1]], *group_cols)
        .agg(F.count("*").alias("sessions"), F.expr(totals_sql))
        .selectExpr("*", "posexplode(totals) AS (species, mosquitoes)")
        .selectExpr(
            "method",
            "nvl2(month, 'month', nvl2(mrccode, 'site', 'study')) AS level",
            "coalesce(mrccode, '') AS mrccode",
            "coalesce(month, '') AS month",
            "species",
            "sessions",
            "mosquitoes",
            "mosquitoes / sessions AS per_session",
            "try_divide(mosquitoes, aggregate(totals, 0L, (so_far, more) -> so_far + more)) AS share",
        )
    )
