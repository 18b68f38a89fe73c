"""Referential integrity checks that compare records with their parents, their children or the enrolled sites.

Child records are pre-aggregated and the other side is reduced to one row per join key, so joins never fan out.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightcatch.forms import (
    ASPIRATION,
    ASSAY,
    ASSAY_SITE,
    COLLECTION,
    HOUSEHOLD,
    MOSQUITO,
    PERSON,
)
from nightcatch.functions.text import number, truncated
from nightcatch.operators.lookups import lookup_join
from nightcatch.quality.scope import (
    Flags,
    Scope,
    SummaryBuilder,
    summarize_collection_sessions,
    flag_rows,
    summarize_household_sessions,
    summarize_mosquito_sessions,
    summarize_person_sessions,
    build_person_site_mapping,
)

# Compares a collection's ``declared`` females with its ``actual`` mosquito records: the failed check's name, or NULL.
COUNT_CHECK_SQL = """CASE
    WHEN declared = 0 AND actual > 0 THEN 'unexpected_child_records'
    WHEN declared >= 1 AND actual = 0 THEN 'missing_child_records'
    WHEN declared >= 1 AND actual != declared THEN 'count_mismatch'
END"""
DECLARED_FEMALES_SQL = f"coalesce({number.sql('numfanoph')}, 0)"

_PERSON_COUNT_CHECK = {
    "check_name": "'person_count_vs_numpeople'",
    "field": "'numpeople'",
}


def flag_unknown_site_codes(scope: Scope) -> list[Flags]:
    """Flag records whose numeric site code does not match any enrolled site."""
    enrolled_codes_df = scope.enrolled.select(number("mrccode").alias("code"))
    flags = []
    for form in (COLLECTION, HOUSEHOLD):
        with_code_df = (
            scope.rows(form)
            .withColumn("code", number("mrccode"))
            .where("code IS NOT NULL")
        )
        unmatched_df = lookup_join(
            with_code_df, enrolled_codes_df, ["code"], "left_anti"
        )
        flags.append(
            flag_rows(
                form,
                unmatched_df,
                check_name="'invalid_mrccode'",
                field="'mrccode'",
                value="mrccode",
            )
        )
    return flags


def flag_orphans(scope: Scope) -> list[Flags]:
    """Flag child records without a parent. Nothing is flagged where no parent records have been ingested at all."""
    collection_sessions_df = scope.summary(summarize_collection_sessions)
    household_sessions_df = scope.summary(summarize_household_sessions)
    find_session_orphans = partial(_find_orphans, key="session_id")
    flags = [
        flag_rows(
            MOSQUITO,
            _find_violations(
                scope,
                summarize_mosquito_sessions,
                partial(
                    find_session_orphans,
                    parents=collection_sessions_df,
                    within=["mrccode"],
                ),
            ),
            scope.route(MOSQUITO).where("collects"),
            check_name="'orphan_mosquito'",
            field="'session_id'",
            value="session_id",
        )
    ]
    assay_sites_df = scope.silver[ASSAY_SITE].select("site_id").distinct()
    orphan_assays_df = _find_orphans(scope.rows(ASSAY), assay_sites_df, "site_id")
    orphan_persons_df = _find_violations(
        scope,
        summarize_person_sessions,
        partial(find_session_orphans, parents=household_sessions_df),
    )
    for form, orphans_df, parent_form, key, check_name in (
        (ASSAY, orphan_assays_df, ASSAY_SITE, "site_id", "orphan_assay"),
        (PERSON, orphan_persons_df, HOUSEHOLD, "session_id", "orphan_hbo_person"),
    ):
        flagged_df = orphans_df.where(scope.has_rows(parent_form))
        flags.append(
            flag_rows(
                form,
                flagged_df,
                check_name=f"'{check_name}'",
                field=f"'{key}'",
                value=key,
            )
        )
    return flags


def flag_parent_mismatches(scope: Scope) -> list[Flags]:
    """Flag mosquitoes whose location or household is null or differs from their parent collection's."""
    unpivot_sql = "stack(2, 'clocation', clocation, due_clocation, 'hhid', hhid, due_hhid) AS (field, value, due)"

    def find_mismatches(mosquitoes_df: DataFrame) -> DataFrame:
        return (
            lookup_join(
                mosquitoes_df,
                scope.summary(summarize_collection_sessions),
                ["mrccode", "session_id"],
                "inner",
            )
            .selectExpr("*", unpivot_sql)
            .where("due IS NOT NULL AND value IS DISTINCT FROM due")
        )

    mismatches_df = _find_violations(
        scope, summarize_mosquito_sessions, find_mismatches
    )
    return [
        flag_rows(
            MOSQUITO,
            mismatches_df,
            check_name="concat('mosquito_', field, nvl2(value, '_mismatch', '_null'))",
        )
    ]


def flag_child_count_mismatches(scope: Scope) -> list[Flags]:
    """Flag collections whose declared female count differs from their number of mosquito records.

    An aspiration has no location, so it matches all mosquitoes in its session. A single rollup computes both the
    per-location and the per-session counts.
    """
    session_sql = "coalesce(session_id, '') AS session"
    location_sql = "coalesce(clocation, '')"
    join_keys = ["mrccode", "session", "place"]
    counts_df = (
        scope.summary(summarize_mosquito_sessions)
        .selectExpr("mrccode", session_sql, f"{location_sql} AS place", "weight")
        .groupingSets([join_keys, join_keys[:2]], *join_keys)
        .agg(F.sum("weight").alias("actual"))
        .where("session != '' OR place != ''")
    )
    collections_df = scope.in_doubt(COLLECTION).selectExpr(
        "*",
        session_sql,
        f"IF(datasource = '{ASPIRATION}', NULL, {location_sql}) AS place",
        f"{DECLARED_FEMALES_SQL} AS declared",
    )
    violations_df = (
        lookup_join(collections_df, counts_df, join_keys, nulls_match=True)
        .fillna(0, ["actual"])
        .selectExpr(
            "*",
            f"explode(array(nvl2(numfanoph, NULL, 'null_declared_count'), {COUNT_CHECK_SQL})) AS check_name",
        )
        .where("check_name IS NOT NULL")
    )
    value_sql = "concat(numfanoph, ' declared, ', actual, ' recorded')"
    return [flag_rows(COLLECTION, violations_df, field="'numfanoph'", value=value_sql)]


def flag_household_person_mismatches(scope: Scope) -> list[Flags]:
    """Flag household nights with a person count mismatch, and persons under a net in a household with no hung nets."""
    value_sql = "concat(session_id, ': ', numpeople, ' declared, ', actual, ' entered')"
    no_nets_mapping = scope.route(PERSON).where("netless")
    return [
        flag_rows(
            PERSON, _mismatched_nights(scope), **_PERSON_COUNT_CHECK, value=value_sql
        ),
        flag_rows(
            PERSON,
            scope.detailed(summarize_person_sessions, no_nets_mapping.sites).where(
                "under_net > 0"
            ),
            no_nets_mapping,
            check_name="'under_net_no_bednets'",
            field="'numhangbednets'",
            weight="under_net",
        ),
    ]


def flag_persons_of_mismatched_nights(scope: Scope) -> list[Flags]:
    """Flag the persons of household nights with a person count mismatch.

    These flags have zero weight because the report counts the nights and uses their persons only to list details.
    """
    site_mapping = build_person_site_mapping(_mismatched_nights(scope))
    return [
        flag_rows(
            PERSON,
            scope.detailed(summarize_person_sessions, site_mapping.sites),
            site_mapping,
            **_PERSON_COUNT_CHECK,
            weight="0",
        )
    ]


def _find_violations(
    scope: Scope, summarize: SummaryBuilder, check_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the child summary rows that ``check_fn`` selects, with detail columns. It must not depend on those columns."""
    return check_fn(scope.detailed(summarize, check_fn(scope.summary(summarize))))


def _mismatched_nights(scope: Scope) -> DataFrame:
    person_counts_df = (
        scope.summary(summarize_person_sessions)
        .groupBy("session_id")
        .agg(F.sum("weight").alias("actual"))
    )
    joined_df = lookup_join(
        scope.rows(HOUSEHOLD).where("session_id != ''"),
        person_counts_df,
        ["session_id"],
    ).fillna(0, ["actual"])
    return joined_df.where(f"{truncated.sql('numpeople')} != actual")


def _find_orphans(
    children: DataFrame, parents: DataFrame, key: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return the children with no matching key in ``parents``, which must already be deduplicated by key and site."""
    keyed_children_df = children.selectExpr("*", f"coalesce({key}, '') AS parent_key")
    return lookup_join(
        keyed_children_df,
        parents.selectExpr(*within, f"{key} AS parent_key"),
        [*within, "parent_key"],
        "left_anti",
    )
