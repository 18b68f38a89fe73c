"""Tests that bundles avoid redundant computation and write sections concurrently. All records are synthetic."""

from __future__ import annotations

import threading

from nightcatch.cleaning.corrections import Corrections
from nightcatch.forms import HOUR_COLUMNS, HOUSEHOLD, PERSON
from nightcatch.functions.hours import encode_night_hours
from nightcatch.quality import clusters, details
from nightcatch.sources.deliveries import Delivery
from nightcatch.sources.study import CLUSTERS_SCHEMA
from tests.support import (
    assert_same_rows,
    make_df,
    generate_wide_records,
    records,
    make_rule,
    make_rules_df,
    values,
)


def get_optimized_plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_values_with_delimiters_or_markers_encode_to_one_character_per_hour(spark):
    cases = {
        ("1", "-6", None): "1n_",
        ("1,2", "3", "4"): "_34",
        ("1,", "", "4"): "__4",
        ("n", "_", "x"): "___",
        (" 01", "6", "5\n"): "1x5",
    }
    df = make_df(
        spark,
        "id int, a string, b string, c string",
        *((i, *hours) for i, hours in enumerate(cases)),
    )
    assert values(df.select("id", encode_night_hours(["a", "b", "c"]))) == list(
        enumerate(cases.values())
    )


def test_net_transitions_encodes_hours_only_once(spark, monkeypatch):
    monkeypatch.setattr(
        details, "all_matches", lambda df, other_df, on, how: df.join(other_df, on, how)
    )
    persons_df = generate_wide_records(
        spark, PERSON, 4, **dict(zip(HOUR_COLUMNS, ("1", "id", "1")))
    )
    transitions_df = details.net_transitions(
        records(spark, HOUSEHOLD, {"session_id": "other"}), persons_df
    )
    assert get_optimized_plan(transitions_df).count("transform(") == 1
    assert values(transitions_df, "net_out_net", "net_asleep_net") == [
        (False, True),
        (True, False),
    ]


def test_sections_are_written_concurrently(spark, monkeypatch, tmp_path):
    barrier = threading.Barrier(2, timeout=60)
    monkeypatch.setattr(Delivery, "write", lambda *_, **__: barrier.wait())
    summary_df = make_df(
        spark,
        "check_name string, mrccode string, site string, detail string",
        ("check", "9", "", ""),
    )
    clusters_df = make_df(
        spark, CLUSTERS_SCHEMA, ("north", None, ["desk@example.invalid"], ["9"])
    )
    result_df = clusters.write_sections(
        Delivery(spark, str(tmp_path)), {"summary": summary_df}, clusters_df
    )
    assert values(result_df, "cluster_id", "section") == [("north", "summary")]


def test_large_table_corrections_patch_only_columns_set_by_rules(
    spark, configure, whole_and_sifted
):
    configure({"spark.sql.debug.maxToStringFields": 100})
    df = generate_wide_records(spark, PERSON, 4, session_id="id", age="30", gender="1")
    session_rule = make_rule(
        "session", PERSON, {"hhid": "7"}, session_id="1", correct_session_id="2"
    )
    record_rule = make_rule("record", PERSON, {"age": None}, uniqueid="id3")
    corrections = Corrections.of(
        PERSON, make_rules_df(spark, session_rule, record_rule)
    )

    def apply_corrections():
        adapted = corrections.suited_to(df)
        return adapted.fix_records(adapted.rename_sessions(df))

    baseline_df, pruned_df = whole_and_sifted(apply_corrections)
    assert "[gender]" in get_optimized_plan(
        baseline_df
    ) and "[gender]" not in get_optimized_plan(pruned_df)
    assert_same_rows(pruned_df, baseline_df)
