"""Analysis table with one row per household and night, joining catch data to resident data."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightcatch.forms import (
    COLLECTION,
    HOUSEHOLD,
    LANDING_CATCH,
    LOCATION_NAMES,
    MOSQUITO,
    PERSON,
    Form,
)
from nightcatch.functions import hours
from nightcatch.functions.text import day, integer, is_blank, map_code_to_label
from nightcatch.operators.lookups import lookup_join
from nightcatch.sites import filter_to_sites

NIGHTS_REPORT = "household_nights"

_NIGHT_KEY = ("mrccode", "hhid", "night")


def household_nights(silver: Mapping[Form, DataFrame], sites: DataFrame) -> DataFrame:
    """Aggregate declared and recorded females by location, nets and residents per enrolled site, household and night.

    A night has up to three components (``part``): the indoor catch, the outdoor catch, and the household observation.
    Metrics for a missing component are null. Parent and child records are both pre-aggregated to one row per component
    and session, so duplicate parents cannot fan out their children and a single join covers all three components.
    """
    location = map_code_to_label("clocation", LOCATION_NAMES)
    home = F.lit("home")
    landing_catches = silver[COLLECTION].where(f"datasource = '{LANDING_CATCH}'")
    parent_totals = (
        _select_night_components(COLLECTION, landing_catches, location, "numfanoph")
        .unionByName(
            _select_night_components(
                HOUSEHOLD, silver[HOUSEHOLD], home, "numhangbednets"
            )
        )
        .groupBy(*_NIGHT_KEY, "part", "session_id")
        .agg(F.sum("stated").alias("total"), F.max("stated").alias("most"))
    )
    under_net = hours.encode_night_hours().contains(hours.UNDER_NET).alias("under_net")
    child_counts = (
        silver[PERSON]
        .select(home.alias("part"), "session_id", under_net)
        .unionByName(
            silver[MOSQUITO].select(location.alias("part"), "session_id"),
            allowMissingColumns=True,
        )
        .where(~is_blank("session_id"))
        .groupBy("part", "session_id")
        .agg(F.count("*").alias("children"), F.count_if("under_net").alias("under_net"))
    )

    def aggregate_component(component: str, agg_sql: str, alias: str) -> Column:
        return F.expr(f"{agg_sql} FILTER (WHERE part = '{component}') AS {alias}")

    catch_metrics = [
        aggregate_component(component, agg_sql, f"{component}_{metric}")
        for component in ("indoor", "outdoor")
        for agg_sql, metric in (
            ("sum(total)", "declared"),
            ("sum(zeroifnull(children))", "recorded"),
        )
    ]
    nights = (
        lookup_join(parent_totals, child_counts, ["part", "session_id"])
        .groupBy(*_NIGHT_KEY)
        .agg(
            *catch_metrics,
            aggregate_component("home", "max(most)", "nets"),
            aggregate_component("home", "sum(zeroifnull(children))", "residents"),
            aggregate_component("home", "sum(zeroifnull(under_net))", "net_users"),
        )
    )
    return filter_to_sites(nights, sites).select("mrccode", "site", *nights.columns[1:])


def _select_night_components(
    form: Form, df: DataFrame, component: Column, count_col: str
) -> DataFrame:
    declared = F.when(integer(count_col) >= 0, integer(count_col)).alias("stated")
    night = day(form.date_column).alias("night")
    components = df.select(
        "mrccode", "hhid", night, component.alias("part"), "session_id", declared
    )
    return components.where(~is_blank("hhid")).where(
        "night IS NOT NULL AND part IS NOT NULL"
    )
