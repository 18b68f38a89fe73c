"""Record-level listings for the most frequent issues, with the columns field teams need to correct them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightcatch.forms import ASPIRATION, HOUR_COLUMNS, LOCATION_NAMES
from nightcatch.functions import hours
from nightcatch.functions.text import integer, map_code_to_label, number
from nightcatch.operators.lookups import (
    filter_varying_groups,
    semi_join,
    with_child_count,
)
from nightcatch.operators.pairs import all_matches, repeat_rows
from nightcatch.sites import with_site_name
from nightcatch.sources.workspace import materialize

LOCATION_TITLES = {code: name.title() for code, name in LOCATION_NAMES.items()}

_VISIT_COLUMNS = ["mrccode", "site", "session_id", "hhid"]
_CATCH_KEY = ["session_id", "clocation"]


def count_mismatches(
    collections: DataFrame, mosquitoes: DataFrame, sites: DataFrame
) -> DataFrame:
    """Return collections that declare females but have a different mosquito record count, with the ``discrepancy``."""
    return _mismatched_collections(collections, mosquitoes, sites).select(
        *_VISIT_COLUMNS,
        "dateofcollection",
        map_code_to_label("clocation", LOCATION_TITLES).alias("location"),
        F.expr("numfanoph AS declared"),
        "recorded",
        F.expr("recorded + try_cast(-females AS BIGINT) AS discrepancy"),
    )


def mismatch_mosquitoes(
    collections: DataFrame, gold_mosquitoes: DataFrame, sites: DataFrame
) -> DataFrame:
    """Return the mosquito records of each collection in :func:`count_mismatches`, to reconcile with sample tubes."""
    mosquito_columns = [
        "mosquito_number",
        "chour",
        "grossspecies",
        "abdstatus",
        "mosq_barcode",
    ]
    mismatched_df = _mismatched_collections(collections, gold_mosquitoes, sites).select(
        *_VISIT_COLUMNS, "dateofcollection", "clocation"
    )
    mismatched_df = materialize(mismatched_df.where("session_id IS NOT NULL"))
    affected_mosquitoes = semi_join(
        gold_mosquitoes.select(*_CATCH_KEY, *mosquito_columns),
        mismatched_df,
        _CATCH_KEY,
        nulls_match=True,
    )
    return all_matches(affected_mosquitoes, mismatched_df, _CATCH_KEY).select(
        *_VISIT_COLUMNS,
        "dateofcollection",
        map_code_to_label("clocation", LOCATION_TITLES, otherwise="clocation").alias(
            "location"
        ),
        *mosquito_columns,
    )


def duplicate_households(households: DataFrame, sites: DataFrame) -> DataFrame:
    """Return household nights that share a household and date with a record that has a different ``uniqueid``."""
    duplicates_df = filter_varying_groups(
        households.where("uniqueid IS NOT NULL"),
        ["hhid", "dateofobservation"],
        "uniqueid",
    )
    return with_site_name(duplicates_df, sites).select(
        *_VISIT_COLUMNS,
        "dateofobservation",
        "numpeople",
        "numsleeprooms",
        "numsleepareas",
        "numhangbednets",
        "starttime",
        "lastmod",
    )


def person_count_mismatches(
    households: DataFrame, persons: DataFrame, sites: DataFrame
) -> DataFrame:
    """Return household nights whose person record count differs from the declared residents, with the ``discrepancy``.

    Duplicate nights are collapsed into one row, and their person records are counted once per duplicate.
    """
    nights = (
        households.groupBy(
            "mrccode", "session_id", "hhid", "dateofobservation", "numpeople"
        )
        .agg(F.count("*").alias("alike"))
        .where("NOT startswith(numpeople, '-')")
    )
    counts_df = with_child_count(
        nights, persons.where("uniqueid IS NOT NULL"), ["session_id"], "persons"
    ).selectExpr(
        "*",
        "alike * persons AS person_records",
        f"alike * persons - {integer.sql('numpeople')} AS discrepancy",
    )
    return with_site_name(counts_df.where("discrepancy != 0"), sites).selectExpr(
        *_VISIT_COLUMNS,
        "dateofobservation",
        "numpeople AS declared_numpeople",
        "person_records",
        "discrepancy",
    )


def location_mismatches(
    collections: DataFrame, mosquitoes: DataFrame, sites: DataFrame
) -> DataFrame:
    """Return one row per mosquito and collection in the same session whose locations differ, excluding aspirations.

    Both sides are pre-aggregated by location so that the join does not fan out over the many pairs that agree.
    """
    collection_counts = (
        collections.where(
            f"session_id IS NOT NULL AND datasource IS DISTINCT FROM '{ASPIRATION}'"
        )
        .groupBy("session_id", F.expr("clocation AS due"))
        .agg(F.count("*").alias("collections"))
    )
    mosquito_counts = mosquitoes.groupBy("mrccode", "hhid", *_CATCH_KEY).agg(
        F.count("*").alias("mosquitoes")
    )
    mismatched_df = with_site_name(
        all_matches(mosquito_counts, collection_counts, ["session_id"]).where(
            "clocation != due"
        ),
        sites,
    )
    return repeat_rows(
        mismatched_df.withColumn("pairs", F.expr("mosquitoes * collections")), "pairs"
    ).select(
        *_VISIT_COLUMNS,
        map_code_to_label("clocation", LOCATION_TITLES, otherwise="clocation").alias(
            "mosquito_clocation"
        ),
        map_code_to_label("due", LOCATION_TITLES, otherwise="due").alias(
            "collection_clocation"
        ),
    )


def net_transitions(households: DataFrame, gold_persons: DataFrame) -> DataFrame:
    """Return persons who left their net for one hour to go outdoors or sleep without it, with all hourly codes."""
    # The explode blocks predicate pushdown, which would repeat the casting and encoding of all hours for each use.
    transitions_df = (
        gold_persons.withColumn("night", F.explode(F.array(hours.encode_night_hours())))
        .selectExpr(
            "session_id",
            "hhid",
            "dateofobservation",
            "individualnum",
            "age",
            "gender",
            f"array({', '.join(HOUR_COLUMNS)}) AS hours",
            f"contains(night, '{hours.NET_OUT_NET}') AS net_out_net",
            f"contains(replace(night, '{hours.MISSING}'), '{hours.NET_ASLEEP_NET}') AS net_asleep_net",
        )
        .where("net_out_net OR net_asleep_net")
    )
    session_sites = households.where("session_id IS NOT NULL").select(
        "session_id", "mrccode"
    )
    return all_matches(transitions_df, session_sites, ["session_id"], "left").select(
        "mrccode", *transitions_df.columns
    )


def _mismatched_collections(
    collections: DataFrame, mosquitoes: DataFrame, sites: DataFrame
) -> DataFrame:
    collections_with_females = collections.withColumn(
        "females", number("numfanoph")
    ).where("females >= 1")
    counts_df = with_child_count(
        collections_with_females, mosquitoes, _CATCH_KEY, "recorded", nulls_match=True
    )
    return with_site_name(counts_df.where("females != recorded"), sites)
