"""Biting rates by hour and location, and the expected bites per resident."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightcatch.forms import HOUR_COLUMNS, LANDING_CATCH, LOCATION_NAMES
from nightcatch.functions import hours
from nightcatch.functions.text import is_blank, map_code_to_label, number
from nightcatch.protocol import Protocol
from nightcatch.sites import filter_to_sites

# Hourly status codes that count a resident as present, grouped by exposure category.
EXPOSURE_CATEGORIES = {
    "under_net": (hours.UNDER_NET,),
    "outdoors": (hours.OUTDOORS,),
    "indoors_exposed": (hours.ASLEEP_WITHOUT_NET, hours.AWAKE_INDOORS),
}


def compute_biting_rates(
    collections: DataFrame, mosquitoes: DataFrame, sites: DataFrame, protocol: Protocol
) -> DataFrame:
    """Compute mosquitoes per landing-catch session by site, location and hour. Hours with no catch count as zero.

    Hours stay pivoted as columns until the final step, so each session is a single row in every shuffle.
    """
    join_keys = ["session_id", "clocation"]
    sessions = (
        collections.where(f"datasource = '{LANDING_CATCH}'")
        .where(~is_blank("session_id"))
        .select(
            "mrccode",
            *join_keys,
            map_code_to_label("clocation", LOCATION_NAMES).alias("location"),
        )
        .where("location IS NOT NULL")
        .distinct()
    )
    hourly_counts = (
        mosquitoes.withColumn("hour", number("chour"))
        .groupBy(*join_keys)
        .agg(
            *(
                F.expr(f"count_if(hour = {hour}) AS at_{hour}")
                for hour in protocol.catch_hours
            )
        )
    )
    hourly_entries_sql = ", ".join(
        f"{hour}, coalesce(sum(at_{hour}), 0)" for hour in protocol.catch_hours
    )
    totals = (
        sessions.join(hourly_counts, join_keys, "left")
        .groupBy("mrccode", "location")
        .agg(
            F.expr("count(*) AS sessions"),
            F.expr(f"map({hourly_entries_sql}) AS per_hour"),
        )
    )
    return (
        filter_to_sites(totals, sites)
        .selectExpr("*", "explode(per_hour) AS (chour, mosquitoes)")
        .selectExpr(
            "mrccode",
            "location",
            "chour",
            "sessions",
            "mosquitoes",
            "mosquitoes / sessions AS rate",
        )
    )


def compute_net_use_exposure(
    households: DataFrame,
    persons: DataFrame,
    rates: DataFrame,
    sites: DataFrame,
    protocol: Protocol,
) -> DataFrame:
    """Compute residents per exposure category and expected bites per person, by site and hour.

    ``rates`` is the output of :func:`compute_biting_rates`. Residents under a net are assumed to receive no bites, and
    all others to be bitten at the same rate as a collector at that location.
    """
    conditions = {
        f"{name}_{hour}": f"substr(night, {position}, 1) IN ({', '.join(map(repr, codes))})"
        for position, hour in enumerate(protocol.catch_hours, start=1)
        for name, codes in EXPOSURE_CATEGORIES.items()
    }
    session_counts = (
        persons.withColumn(
            "night",
            hours.encode_night_hours(
                [HOUR_COLUMNS[hour - 1] for hour in protocol.catch_hours]
            ),
        )
        .groupBy("session_id")
        .agg(
            *(
                F.expr(f"count_if({condition}) AS {alias}")
                for alias, condition in conditions.items()
            )
        )
    )
    hourly_structs_sql = ", ".join(
        f"struct({hour} AS chour, {', '.join(f'sum({name}_{hour}) AS {name}' for name in EXPOSURE_CATEGORIES)})"
        for hour in protocol.catch_hours
    )
    site_counts = (
        session_counts.join(
            households.select("session_id", "mrccode").distinct(), "session_id"
        )
        .groupBy("mrccode")
        .agg(F.expr(f"array({hourly_structs_sql}) AS per_hour"))
    )
    pivoted_rates = rates.groupBy("mrccode", "chour").agg(
        *(
            F.expr(f"max(rate) FILTER (WHERE location = '{name}') AS {name}_rate")
            for name in LOCATION_NAMES.values()
        )
    )
    present_count = f"({' + '.join(EXPOSURE_CATEGORIES)})"
    return (
        filter_to_sites(site_counts, sites)
        .selectExpr("mrccode", "inline(per_hour)")
        .where(f"{present_count} > 0")
        .join(pivoted_rates, ["mrccode", "chour"], "left")
        .selectExpr(
            "mrccode",
            "chour",
            *EXPOSURE_CATEGORIES,
            f"under_net / {present_count} AS net_share",
            f"(outdoors * outdoor_rate + indoors_exposed * indoor_rate) / {present_count} AS bites_per_person",
        )
    )
