"""Test quality checks, detail reports and audits against hand-computed results on synthetic data, including boundaries."""

from __future__ import annotations

import json
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from nightcatch.audit.logs import build_count_history
from nightcatch.forms import (
    ASSAY,
    ASSAY_SITE,
    COLLECTION,
    FORMS,
    HOUR_COLUMNS,
    HOUSEHOLD,
    MOSQUITO,
    PERSON,
)
from nightcatch.protocol import SEASON_2026
from nightcatch.quality import details, group_checks, link_checks, queries
from nightcatch.quality.report import run_record_checks, count_issue_records
from nightcatch.quality.scope import Scope
from nightcatch.sources.study import ROW_COUNT_LOG_SCHEMA, SITES_SCHEMA
from tests.support import LOADED_AT, make_df, records, values, write_study

OUTLIERS = (10, 11, 12, 13, 14, 15, 900)


def table(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in rows]


@pytest.fixture(scope="module")
def sites(spark):
    return make_df(spark, SITES_SCHEMA, ("1", "One", False), ("2", "Two", False))


@pytest.fixture
def scope_of(spark, sites):
    def build_scope(tables: dict) -> Scope:
        return Scope(
            {form: records(spark, form, *tables.get(form, [])) for form in FORMS},
            sites,
            SEASON_2026,
        )

    return build_scope


def collect_issues(flags_df, condition: str = "true") -> list[tuple]:
    return values(
        count_issue_records(flags_df).where(condition),
        "check_name",
        "mrccode",
        "field",
        "record_count",
    )


def test_exactly_half_null_is_not_sparse(scope_of):
    rows = table(
        "mrccode rain", ("1", None), ("1", "1"), ("2", None), ("2", None), ("2", "")
    )
    assert collect_issues(
        group_checks.flag_sparse_columns(scope_of({COLLECTION: rows})), "field = 'rain'"
    ) == [("sparse_column", "2", "rain", 2)]


def test_outlier_requires_ten_samples_nonzero_iqr_and_value_above_upper_fence(scope_of):
    # With 1 to 9 and a larger tenth value, the quartiles are 3.25 and 7.75, and the upper fence is 14.5.
    counts_by_site = {
        "above": [*range(1, 10), 15],
        "on the fence": [*range(1, 10), 14.5],
        "nine": [*range(1, 9), 900, "junk"],
        "flat": [*[2] * 9, 900],
    }
    rows = [
        (site, "h", "2", str(count))
        for site in counts_by_site
        for count in counts_by_site[site]
    ]
    scope = scope_of({COLLECTION: table("mrccode hhid clocation numculex", *rows)})
    assert collect_issues(group_checks.count_outliers(scope)) == [
        ("count_outlier", "above", "numculex", 1)
    ]


def test_duplicate_keys_are_detected_per_site(scope_of):
    scope = scope_of(
        {
            COLLECTION: table(
                "mrccode uniqueid clocation session_id",
                *[
                    ("1", "a", "1", "s"),
                    ("1", " a", "1 ", "t"),
                    ("1", "a", "2", "s"),
                    ("2", "a", "1", "s"),
                ],
                *[("2", "b", None, None)] * 3,
            ),
            MOSQUITO: table(
                "mrccode uniqueid",
                *[("1", "m"), ("1", " "), ("no site", "m")] * 2,
                ("2", "m"),
            ),
            HOUSEHOLD: table(
                "mrccode session_id hhid",
                ("1", "s", "a"),
                ("2", "t", "b"),
                ("2", "u", "c"),
            ),
            PERSON: table(
                "session_id uniqueid", ("s", "p"), ("t", "p"), ("u", "p"), ("lost", "p")
            ),
        }
    )
    assert collect_issues(group_checks.flag_duplicate_keys(scope)) == [
        ("duplicate_collection_key", "1", "uniqueid", 2),
        ("duplicate_session_datasource", "2", "session_id", 3),
        ("duplicate_uniqueid", "1", "uniqueid", 2),
        ("duplicate_uniqueid", "2", "uniqueid", 2),
    ]


def test_flags_numeric_site_codes_that_are_not_enrolled(scope_of):
    rows = table("mrccode", ("1",), (" 2.0",), ("3",), ("3",), ("three",))
    assert collect_issues(
        link_checks.flag_unknown_site_codes(scope_of({HOUSEHOLD: rows}))
    ) == [("invalid_mrccode", "3", "mrccode", 2)]


def test_flags_orphan_assays_and_persons_only_when_parent_table_has_rows(scope_of):
    children = {
        ASSAY: table("site_id", ("s",), ("s ",), (None,)),
        PERSON: table("session_id", ("s",), ("t",), (None,)),
    }
    parents = {
        ASSAY_SITE: table("site_id", ("s",)),
        HOUSEHOLD: table("session_id", ("s",), ("",)),
    }
    assert collect_issues(link_checks.flag_orphans(scope_of(children))) == []
    assert collect_issues(link_checks.flag_orphans(scope_of(children | parents))) == [
        ("orphan_assay", "", "site_id", 2),
        ("orphan_hbo_person", "", "session_id", 1),
    ]


def test_household_and_assay_checks_at_boundary_values(scope_of):
    scope = scope_of(
        {
            HOUSEHOLD: table(
                "mrccode dateofobservation numhangbednets numsleepareas",
                *[
                    ("1", "2026-10-15", "20", "0"),
                    ("2", "2026-10-16", "21", "-1"),
                    ("2", "2026-04-13", "-1", "20"),
                ],
            ),
            ASSAY: table(
                "numtested numdead pctmortality numkd pctkd",
                *[
                    ("20", "20", "100", "5", "25.09"),
                    ("20", "21", "105", "5", "25.11"),
                    ("0", "1", "7", "1", "7"),
                ],
            ),
        }
    )
    assert collect_issues(
        run_record_checks(scope), "check_name != 'missing_required_field'"
    ) == [
        ("dead_exceeds_tested", "", "numdead", 2),
        ("future_obs_date", "2", "dateofobservation", 1),
        ("invalid_numhangbednets", "2", "numhangbednets", 2),
        ("invalid_numsleepareas", "2", "numsleepareas", 1),
        ("kd_exceeds_tested", "", "numkd", 1),
        ("pct_inconsistency", "", "pctkd", 1),
    ]


def test_person_is_checked_once_per_site_in_their_session(scope_of):
    scope = scope_of(
        {
            HOUSEHOLD: table(
                "mrccode session_id", ("1", "s"), ("1", "s"), ("9", "s"), (None, "t")
            ),
            PERSON: table("session_id", ("s",), ("t",), (None,)),
            MOSQUITO: table("mrccode", ("9",), ("2",)),
            ASSAY: [{}],
        }
    )
    assert values(scope.coverage()) == [
        *[(MOSQUITO.name, "", False, 1), (MOSQUITO.name, "9", True, 1)],
        *[
            (HOUSEHOLD.name, "", False, 1),
            (HOUSEHOLD.name, "1", True, 2),
            (HOUSEHOLD.name, "9", True, 1),
        ],
        *[
            (PERSON.name, "", False, 2),
            (PERSON.name, "1", True, 1),
            (PERSON.name, "9", True, 1),
        ],
        (ASSAY.name, "", True, 1),
    ]


def test_record_on_cutoff_date_is_not_stale(spark, tmp_path):
    rows = table(
        "mrccode dateofcollection",
        ("1", "2026-09-15"),
        ("1", "2026-09-14T23:59:59"),
        ("1", "2026-05-01"),
    )
    assert values(
        queries.stale_records(spark, write_study(tmp_path, ento_collection=rows))
    ) == [(COLLECTION.name, "1", 2, date(2026, 5, 1))]


def test_collection_detail_reports(spark, sites):
    collection_rows = [
        ("s", "1", "3", "1"),
        ("s", "1", "2", None),
        ("s", "2", "0", "1"),
        ("s", None, "2.5", "2"),
    ]
    collections_df = records(
        spark,
        COLLECTION,
        *table("session_id clocation numfanoph datasource", *collection_rows),
    )
    mosquito_rows = table(
        "session_id clocation mosq_barcode",
        ("s", "1", "a"),
        ("s", "1", "b"),
        ("s", "2", "c"),
        ("s", None, "d"),
    )
    mosquitoes_df = records(spark, MOSQUITO, *mosquito_rows).withColumn(
        "mosquito_number", F.lit(1)
    )
    inputs = collections_df, mosquitoes_df, sites
    assert values(
        details.count_mismatches(*inputs),
        "location",
        "declared",
        "recorded",
        "discrepancy",
    ) == [(None, "2.5", 1, -1), ("Outdoor", "3", 2, -1)]
    assert values(details.mismatch_mosquitoes(*inputs), "location", "mosq_barcode") == [
        (None, "d"),
        ("Outdoor", "a"),
        ("Outdoor", "b"),
    ]
    assert values(
        details.location_mismatches(*inputs),
        "mosquito_clocation",
        "collection_clocation",
    ) == [*[("Indoor", "Outdoor")] * 2, *[("Outdoor", "Indoor")] * 2]


def test_household_detail_reports(spark, sites):
    household_rows = [
        ("1", "s", "a", "h", "5", "2"),
        ("2", "s", "b", "h", "5", "3"),
        ("1", "t", None, "h", "5", "1"),
    ]
    households_df = records(
        spark,
        HOUSEHOLD,
        *table(
            "mrccode session_id uniqueid hhid dateofobservation numpeople",
            *household_rows,
        ),
    )
    person_rows = [
        ("s", "p", "1", "2", "1"),
        ("s", "q", "1", "2", None, "1"),
        ("lost", None, "1", None, "3", "1"),
    ]
    persons_df = records(
        spark,
        PERSON,
        *table(f"session_id uniqueid {' '.join(HOUR_COLUMNS)}", *person_rows),
    )
    assert values(details.duplicate_households(households_df, sites), "site") == [
        "One",
        "Two",
    ]
    assert values(
        details.person_count_mismatches(households_df, persons_df, sites),
        "site",
        "session_id",
        "discrepancy",
    ) == [("One", "t", -1), ("Two", "s", -1)]
    assert values(
        details.net_transitions(households_df, persons_df),
        "mrccode",
        "net_out_net",
        "net_asleep_net",
    ) == [(None, False, True), ("1", True, False), ("2", True, False)]


@pytest.mark.parametrize(
    "listing", ["mismatch_mosquitoes", "location_mismatches", "net_transitions"]
)
def test_skewed_session_join_is_spread_across_partitions(
    spark, configure, sites, listing
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.nightcatch.hotGroupRows": 200,
        }
    )

    def make_session_df(form, num_rows: int, **fields: str):
        return records(
            spark, form, *[{"session_id": "", **fields}] * num_rows
        ).withColumn("mosquito_number", F.lit(1))

    collections_df = make_session_df(COLLECTION, 50, clocation="1", numfanoph="1")
    transition_hours = dict(zip(HOUR_COLUMNS, "121"))
    inputs = {
        "mismatch_mosquitoes": (
            collections_df,
            make_session_df(MOSQUITO, 100, clocation="1"),
            sites,
        ),
        "location_mismatches": (
            collections_df,
            make_session_df(MOSQUITO, 100, clocation="2"),
            sites,
        ),
        "net_transitions": (
            make_session_df(HOUSEHOLD, 50),
            make_session_df(PERSON, 100, **transition_hours),
        ),
    }
    partition_sizes = values(
        getattr(details, listing)(*inputs[listing])
        .groupBy(F.spark_partition_id())
        .count(),
        "count",
    )
    assert sum(partition_sizes) == 5000
    assert max(partition_sizes) <= 2000


def test_row_count_drop_of_25_percent_triggers_alert(spark):
    entries = [
        (f"r{n}", LOADED_AT + timedelta(n), "gold", "t", count)
        for n, count in enumerate([100, 76, 57, 0, 5])
    ]
    log_df = make_df(spark, ROW_COUNT_LOG_SCHEMA, *entries)
    assert values(
        build_count_history(log_df),
        "run_id",
        "previous_count",
        "drop_fraction",
        "drop_alert",
    ) == [
        ("r0", None, None, False),
        ("r1", 100, 0.24, False),
        ("r2", 76, 0.25, True),
        ("r3", 57, 1, True),
        ("r4", 0, None, False),
    ]


@pytest.fixture(scope="module")
def study(tmp_path_factory) -> str:
    """Write a study with seven count outliers in one household and two sessions missing some or all person records."""
    indexed_counts = enumerate([*OUTLIERS, *[1, 2] * 20])
    return write_study(
        tmp_path_factory.mktemp("named"),
        ento_collection=table(
            "mrccode hhid clocation dateofcollection uniqueid session_id numculex",
            *(
                ("1", "h", "1", "2026-05-04", f"id{i}", f"s{i}", str(count))
                for i, count in indexed_counts
            ),
        ),
        hbo_household=table(
            "mrccode hhid session_id numpeople",
            ("1", "a", "empty", "2"),
            ("1", "b", "short", "2"),
        ),
        hbo_person=table("hhid session_id", ("b", "short")),
        study_sites=table("mrccode site aspiration", ("1", "One", False)),
        site_clusters=table(
            "cluster_id recipients mrc_codes", ("all", ["desk@example.invalid"], ["1"])
        ),
    )


def test_findings_have_positive_counts_and_identify_sessions_without_persons(
    spark, study
):
    findings_df = queries.quality_findings(spark, study)
    assert min(values(findings_df, "record_count")) == 1
    assert values(
        findings_df.where("check_name = 'person_count_vs_numpeople'"),
        "hhid",
        "session_id",
        "record_count",
    ) == [("a", "empty", 1), ("b", "short", 1)]


def test_issue_message_lists_largest_outliers(spark, study):
    (message,) = (
        queries.issue_messages(spark, study)
        .where("check_name = 'count_outlier'")
        .collect()
    )
    assert (message.record_count, message.offending_values) == (
        7,
        ["900", "15", "14", "13", "12"],
    )
