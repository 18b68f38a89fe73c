"""Select each household's first nights, so that all households are weighted equally in a partner's analysis."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightcatch.forms import (
    ASPIRATIONS,
    COLLECTION,
    HLC,
    HOUSEHOLD,
    LINEAGE_COLUMNS,
    METHOD_LABELS,
    MOSQUITO,
    NOT_APPLICABLE,
    PERSON,
    SKIPPED,
    Form,
)
from nightcatch.functions.aggregates import min_row_struct
from nightcatch.functions.text import day, map_code_to_label, sql_literal, number
from nightcatch.operators.days import filter_earliest_days
from nightcatch.operators.lookups import lookup_join, semi_join
from nightcatch.sites import filter_to_sites

# Declared columns that are irrelevant to partners. Exports drop these along with the lineage columns.
INTERNAL_COLUMNS = (
    "swver",
    "survey_id",
    "lastmod",
    "mosq_barcode_num",
    "mosq_barcode_num2",
)

# Method-specific questions are set to SKIPPED for the other method, and weather values are cast to integers.
_RECODE_EXPRESSIONS = {
    "aspirations_method": f"IF(label = '{HLC}', '{SKIPPED}', aspirations_method)",
    "clocation": f"IF(label = '{ASPIRATIONS}', '{SKIPPED}', clocation)",
    "rain": f"coalesce(try_cast({number.sql('rain')} AS INT), {NOT_APPLICABLE})",
    "windforce": f"coalesce(try_cast({number.sql('windforce')} AS INT), {NOT_APPLICABLE})",
}

# Columns that a zero-filled row inherits from its parent collection.
_INHERITED_COLLECTION_COLUMNS = ("hhid", "mrccode", "dateofcollection", "clocation")


def get_export_columns(form: Form) -> list[str]:
    """Return the form's columns that are exported to partners."""
    return [column for column in form.declared if column not in INTERNAL_COLUMNS]


def drop_internal_columns(df: DataFrame) -> DataFrame:
    """Drop the internal and lineage columns."""
    return df.drop(*INTERNAL_COLUMNS, *LINEAGE_COLUMNS)


def with_method_label(collections: DataFrame) -> DataFrame:
    """Add the method ``label``, dropping collections with no method. Unknown methods get 'ds' plus their code."""
    label = map_code_to_label(
        "datasource", METHOD_LABELS, otherwise="'ds' || datasource"
    )
    return collections.where("datasource != ''").withColumn("label", label)


def select_first_collections(collections: DataFrame, nights: int) -> DataFrame:
    """Return the recoded collections from each household's first ``nights``, counted separately per method."""
    dated_df = with_method_label(collections).withColumn("day", day("dateofcollection"))
    return _recode_columns(
        filter_earliest_days(dated_df, ["datasource", "hhid"], nights), COLLECTION
    )


def select_mosquitoes_for_collections(
    collections: DataFrame, mosquitoes: DataFrame
) -> DataFrame:
    """Return the mosquitoes of the given collections, once per ``label`` and ``datasource`` of their session."""
    sessions = collections.select("session_id", "label", "datasource").distinct()
    return _recode_columns(
        lookup_join(mosquitoes, sessions, ["session_id"], "inner"),
        MOSQUITO,
        "datasource",
    )


def select_first_observations(households: DataFrame, nights: int) -> DataFrame:
    """Return the records from each household's first ``nights`` of observation."""
    dated_df = households.withColumn("day", day("dateofobservation"))
    return filter_earliest_days(dated_df, ["hhid"], nights).select(
        *get_export_columns(HOUSEHOLD)
    )


def select_persons_for_households(
    households: DataFrame, persons: DataFrame
) -> DataFrame:
    """Return the person records that belong to the given household sessions."""
    return semi_join(persons, households, ["session_id"]).select(
        *get_export_columns(PERSON)
    )


def zero_fill_missing_hours(
    collections: DataFrame,
    mosquitoes: DataFrame,
    hours: Sequence[int],
    hours_by_label: Mapping[str, Sequence[int]] | None = None,
) -> DataFrame:
    """Append a zero-filled row for each expected hour in which a session has no mosquito records.

    Args:
        hours: The default expected hours, used for any method not in ``hours_by_label``.
    """

    def to_array_sql(hour_codes: Sequence[int]) -> str:
        return f"CAST(array({', '.join(str(int(code)) for code in hour_codes)}) AS ARRAY<STRING>)"

    expected_hours_sql = to_array_sql(hours)
    for label, hour_codes in (hours_by_label or {}).items():
        expected_hours_sql = f"IF(label = {sql_literal(label)}, {to_array_sql(hour_codes)}, {expected_hours_sql})"
    session_key = ["label", "session_id"]
    parent_struct = min_row_struct(*_INHERITED_COLLECTION_COLUMNS).alias("parent")
    sessions = (
        collections.where("session_id IS NOT NULL")
        .groupBy(*session_key)
        .agg(parent_struct)
    )
    in_expected_hours = mosquitoes.where(f"array_contains({expected_hours_sql}, chour)")
    hours_with_catch = in_expected_hours.groupBy(*session_key).agg(
        F.collect_set("chour").alias("seen")
    )
    column_exprs = {name: name for name in (*session_key, "chour")} | {
        name: f"parent.{name}" for name in _INHERITED_COLLECTION_COLUMNS
    }
    zero_rows = (
        sessions.join(hours_with_catch, session_key, "left")
        .selectExpr(
            "*",
            f"explode(array_except({expected_hours_sql}, coalesce(seen, array()))) AS chour",
        )
        .selectExpr(
            *(
                f"{column_exprs.get(column, sql_literal('0'))} AS {column}"
                for column in mosquitoes.columns
            )
        )
    )
    return mosquitoes.unionByName(zero_rows)


def household_nights(collections: DataFrame, sites: DataFrame) -> DataFrame:
    """Return the landing-catch ``nights`` of each household at an enrolled site, with the site's maximum count."""
    households = (
        collections.where(f"label = '{HLC}'")
        .groupBy("mrccode", "hhid")
        .agg(F.sort_array(F.collect_set("dateofcollection")).alias("nights"))
    )
    site_max_nights = filter_to_sites(
        households.groupBy("mrccode").agg(
            F.expr("max(size(nights)) AS site_max_nights")
        ),
        sites,
    )
    return lookup_join(households, site_max_nights, ["mrccode"], "inner").selectExpr(
        "mrccode",
        "site",
        "hhid",
        "size(nights) AS night_count",
        "site_max_nights",
        "array_min(nights) AS first_night",
        "array_max(nights) AS last_night",
        "nights",
    )


def find_partial_households(collections: DataFrame, sites: DataFrame) -> DataFrame:
    """Return households with fewer nights than their site's maximum; they probably dropped out or were replaced."""
    return household_nights(collections, sites).where("night_count < site_max_nights")


def _recode_columns(df: DataFrame, form: Form, *extra_columns: str) -> DataFrame:
    columns = (column for column in form.columns if column in df.columns)
    return df.selectExpr(
        "label",
        *(
            f"{_RECODE_EXPRESSIONS.get(column, column)} AS {column}"
            for column in columns
        ),
        *extra_columns,
    )
