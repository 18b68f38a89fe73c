"""Test the generic operators against brute-force results and check that their query plans handle skewed keys."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nightcatch.operators import days, lookups, positions
from nightcatch.operators.components import to_star_edges, connected_components
from nightcatch.operators.frames import conform_to_schema, count_rows, empty_frame
from nightcatch.operators.latest import keep_latest
from nightcatch.operators.quantiles import histogram_with_quantiles
from tests.support import assert_same_rows, make_df, values


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def collect_groups(rows) -> dict:
    groups = defaultdict(list)
    for group, *rest in rows:
        groups[group].append(tuple(rest))
    return groups


def test_conform_to_schema_reorders_casts_adds_and_drops_columns(spark):
    schema = StructType.fromDDL("b int, c date, a string")
    assert conform_to_schema(
        make_df(spark, "a string, b string, z string", ("x", "1", "gone")), schema
    ).collect() == [(1, None, "x")]
    assert values(
        count_rows(spark, {"none": empty_frame(spark, schema), "two": spark.range(2)})
    ) == [("none", 0), ("two", 2)]


def test_keep_latest_ranks_nulls_lowest_and_keeps_rows_with_blank_keys(spark):
    keyed_rows = [
        ("a", 1, "old"),
        ("a", 2, "new"),
        ("a", 2, None),
        ("a", None, "z"),
        (" a", 0, "other key"),
    ]
    blank_key_rows = [
        (None, 1, "x"),
        (None, 1, "x"),
        (None, 2, "x"),
        (" ", 1, "x"),
        (" ", 2, "x"),
    ]
    latest_df = keep_latest(
        make_df(
            spark, "id string, at int, answer string", *keyed_rows, *blank_key_rows
        ),
        ["id"],
        ["at"],
    )
    assert_same_rows(
        latest_df, [("a", 2, "new"), (" a", 0, "other key"), *blank_key_rows[1:]]
    )
    assert_same_rows(keep_latest(latest_df, ["id"], ["at"]), latest_df)


def test_keep_latest_partially_deduplicates_before_the_shuffle(spark):
    plan = get_final_plan(
        keep_latest(
            spark.range(100).selectExpr("string(id % 2) AS k", "id"), ["k"], ["id"]
        )
    )
    assert "row_number(), 1, Partial" in plan.partition("Exchange")[2]


@pytest.mark.parametrize("hot_rows", [20, 100_000])
def test_row_numbers_for_duplicate_serials(spark, configure, hot_rows):
    configure(
        {
            "spark.nightcatch.hotGroupRows": hot_rows,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    rng = random.Random(1)
    rows = [
        (rng.choice([None, "hot", f"g{ts % 30}"]), ts, rng.choice([None, *range(60)]))
        for ts in rng.sample(range(999), 400)
    ]
    expected = [
        (
            group,
            ts,
            serial,
            row_number if Counter(other for _, other in members)[serial] > 1 else None,
        )
        for group, members in collect_groups(rows).items()
        for row_number, (ts, serial) in enumerate(sorted(members), start=1)
    ]
    df = make_df(spark, "session string, at int, serial int", *rows)
    assert_same_rows(
        positions.with_row_number_for_duplicates(
            df, ["session"], "serial", ["at"], "place"
        ),
        expected,
    )


@pytest.mark.parametrize("hot_rows", [20, 100_000])
def test_detects_changes_between_consecutive_rows(spark, configure, hot_rows):
    configure(
        {
            "spark.nightcatch.hotGroupRows": hot_rows,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    rng = random.Random(2)
    rows = [
        (rng.choice(["hot", f"g{i % 30}"]), rng.randrange(80), rng.choice("ab"))
        for i in range(400)
    ]
    expected = [
        (group, *current, previous[1])
        for group, members in collect_groups(sorted(rows)).items()
        for previous, current in zip(members, members[1:])
        if previous[1] != current[1]
    ]
    df = make_df(spark, "id string, at int, answer string", *rows)
    assert_same_rows(
        positions.changes(df, ["id"], ["at", "answer"], "answer", "before"), expected
    )


def test_only_hot_groups_use_skew_handling(spark, configure):
    configure({"spark.nightcatch.hotGroupRows": 50})
    df = spark.range(300).selectExpr("IF(id % 3 = 0, NULL, string(id % 10)) AS session")
    tagged_df = positions.apply_by_group_size(
        df,
        ["session"],
        lambda subset_df: subset_df.withColumn("hot", F.lit(False)),
        lambda subset_df: subset_df.withColumn("hot", F.lit(True)),
    )
    assert values(tagged_df.groupBy(F.isnull("session"), "hot").count()) == [
        (False, False, 200),
        (True, True, 100),
    ]


def test_uses_skew_join_when_lookup_table_is_too_large_to_broadcast(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(0, 40_000, 1, 8).selectExpr(
        "IF(id % 10 > 0, 'hot', string(id)) AS session", "md5(string(id)) AS id"
    )
    assert "skew=true" in get_final_plan(
        lookups.with_child_count(df, df, ["session"], "siblings")
    )


def test_lookups_match_null_keys_only_when_enabled(spark):
    left_df = make_df(spark, "k string", ("a",), ("",), (None,))
    right_df = make_df(spark, "k string", ("a",), ("a",), (None,))
    assert values(lookups.semi_join(left_df, right_df, ["k"]), "k") == ["a"]
    assert values(
        lookups.semi_join(left_df, right_df, ["k"], nulls_match=True), "k"
    ) == [None, "a"]
    assert values(lookups.anti_join(left_df, right_df, ["k"]), "k") == [None, ""]
    assert values(lookups.with_child_count(left_df, right_df, ["k"], "n")) == [
        (None, 0),
        ("", 0),
        ("a", 2),
    ]


def test_quantiles_match_numpy_linear_interpolation(spark):
    rng = random.Random(3)
    rows = [
        (size, rng.choice([0, 1, 1, 2, 7.5, -3, 40]))
        for size in range(1, 15)
        for _ in range(size)
    ]
    df = make_df(spark, "size int, v double", *rows, (3, None))
    quantiles_df = (
        histogram_with_quantiles(df, ["size"], "v", {"q1": 0.25, "q2": 0.5})
        .select("group_size", "q1", "q2")
        .distinct()
    )
    assert_same_rows(
        quantiles_df,
        [
            (size, *np.quantile(members, [0.25, 0.5]))
            for size, members in collect_groups(rows).items()
        ],
    )


def test_sessionize_days_splits_only_beyond_max_gap_and_matches_session_window(spark):
    df = make_df(
        spark,
        "site string, day date",
        *(("a", date(2026, 5, day)) for day in (5, 7, 10, 11, 13)),
    )
    sessionized_df = days.sessionize_days(df, ["site"], max_gap=2)
    assert values(sessionized_df, "spell", "day_in_spell") == [
        (1, 1),
        (1, 2),
        (2, 1),
        (2, 2),
        (2, 3),
    ]
    windows_df = df.groupBy(
        "site", F.session_window(F.col("day").cast("timestamp"), "2 days")
    ).agg(F.min("day"), F.max("day"))
    assert_same_rows(
        sessionized_df.select("site", "first_day", "last_day").distinct(),
        windows_df.drop("session_window"),
    )


def test_filter_earliest_days_keeps_all_rows_of_each_selected_day(spark):
    rows = [("a", date(2026, 5, day)) for day in (9, 1, 1, 3)]
    df = make_df(
        spark, "hhid string, day date", *rows, ("a", None), (None, date(2026, 5, 1))
    )
    assert_same_rows(days.filter_earliest_days(df, ["hhid"], 2), rows[1:])


def test_absences_use_iso_weeks_across_year_boundary(spark):
    rng = random.Random(4)
    rows = [
        ("s", rng.choice("abcde"), date(2026, 12, 24) + timedelta(rng.randrange(18)))
        for _ in range(40)
    ]
    same_week = {
        ("s", hhid, day)
        for *_, day in rows
        for _, hhid, visit_day in rows
        if f"{day:%G%V}" == f"{visit_day:%G%V}"
    }
    expected = list(same_week - set(rows))
    df = make_df(
        spark,
        "site string, hhid string, day date",
        *rows,
        ("s", None, date(2026, 12, 23)),
    )
    assert_same_rows(days.absences_by_week(df, ["site"], "hhid"), expected)


@pytest.mark.parametrize("batch_rows", [None, 40])
def test_connected_components_of_chain_star_and_pair(spark, configure, batch_rows):
    chain = [(f"c{i}", f"c{i + 1}") for i in range(150)]
    star = [(f"s{leaf}", "s") for leaf in range(60)]
    edges_df = make_df(
        spark,
        "a string, b string",
        *chain,
        *star,
        ("p", "q"),
        ("q", "p"),
        ("alone", "alone"),
    )
    if batch_rows:
        configure({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows})
        edges_df = to_star_edges(edges_df)
    components = collect_groups(
        values(connected_components(edges_df), "component", "node")
    ).values()
    assert sorted((len(nodes), nodes[0][0], nodes[-1][0]) for nodes in components) == [
        (2, "p", "q"),
        (61, "s", "s9"),
        (151, "c0", "c99"),
    ]
