"""Tests for corrections, deduplication and incremental updates of the silver layer."""

from __future__ import annotations

import json
import random
from datetime import timedelta
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from nightcatch.cleaning import chains
from nightcatch.cleaning.accounting import count_rule_matches
from nightcatch.cleaning.corrections import Corrections
from nightcatch.cleaning.layer import (
    DuplicateKeyError,
    rebuild_silver,
    update_silver,
    verify_physical_keys,
)
from nightcatch.cleaning.queries import silver_collection
from nightcatch.cleaning.silver import clean_form, get_cleaned_form
from nightcatch.forms import ASSAY, COLLECTION, FORMS, HOUSEHOLD, MOSQUITO, PERSON
from nightcatch.plain_sql import load_statements
from nightcatch.sources.study import RULES_SCHEMA, Study
from tests.support import (
    LOADED_AT,
    assert_matches_sql,
    make_df,
    count_spark_jobs,
    assign_rule_ids,
    records,
    make_rule,
    make_rules_df,
    values,
    write_study,
)

LATER = LOADED_AT + timedelta(1)
SILVER_SQL = {
    form: load_statements()[f"silver_{name}"]
    for form, name in zip(
        FORMS,
        ("collection", "mosquito", "pheno_site", "pheno_assay", "household", "person"),
    )
}


def silver(spark, form, rows, *rules):
    return clean_form(
        records(spark, form, *rows), Corrections.of(form, make_rules_df(spark, *rules))
    )


def rename(form, old_id, new_id, **kwargs):
    return make_rule(
        "session", form, session_id=old_id, correct_session_id=new_id, **kwargs
    )


def append_to_bronze(lake, form, *rows):
    with lake.bronze.change() as bronze:
        bronze.append(form.name, records(lake.spark, form, *rows))


def test_deduplication_keeps_both_locations_with_same_id(spark):
    rows = [
        {"uniqueid": "a", "clocation": "1", "rain": "1"},
        {"uniqueid": "a", "clocation": "1", "rain": "", "extracted_at": LATER},
        {"uniqueid": "a", "clocation": "2"},
    ]
    assert values(silver(spark, COLLECTION, rows), "clocation", "rain") == [
        ("1", ""),
        ("2", "-6"),
    ]


def test_deduplication_orders_by_parsed_lastmod_not_string_or_load_time(spark):
    rows = [
        {
            "uniqueid": "a",
            "session_id": "s",
            "lastmod": "2026-05-04T20:00:00+03:00",
            "extracted_at": LATER,
        },
        {"uniqueid": "b", "session_id": "s", "lastmod": "2026-05-04 18:00:00"},
        {
            "uniqueid": "c",
            "session_id": "s",
            "lastmod": "unknown",
            "extracted_at": LATER,
        },
    ]
    assert values(silver(spark, HOUSEHOLD, rows), "uniqueid") == ["b"]


def test_excluding_top_ranked_record_keeps_its_duplicate(spark):
    rows = [{"uniqueid": uid, "mosq_barcode": "H26-A-0001"} for uid in "ab"]
    assert values(
        silver(spark, MOSQUITO, rows, make_rule("exclusion", MOSQUITO, uniqueid="b")),
        "uniqueid",
    ) == ["a"]


def test_renumbers_only_sessions_with_an_excluded_person(spark):
    rows = [
        {
            "uniqueid": f"{session}{person_num}",
            "session_id": session,
            "individualnum": person_num,
        }
        for session in "st"
        for person_num in ("1", "9", "10", "x")
    ]
    cleaned_df = silver(
        spark, PERSON, rows, make_rule("exclusion", PERSON, uniqueid="s1")
    )
    assert dict(values(cleaned_df, "uniqueid", "individualnum")) == {
        **{"s9": "1", "s10": "2", "sx": "x"},
        **{"t1": "1", "t9": "9", "t10": "10", "tx": "x"},
    }


def test_session_rules_handle_swaps_reverse_order_chains_and_location_changes(spark):
    rules = [
        *(
            rename(MOSQUITO, *pair)
            for pair in (
                ("a", "spare"),
                ("b", "a"),
                ("spare", "b"),
                ("d", "e"),
                ("c", "d"),
            )
        ),
        rename(
            MOSQUITO, "m", "n", fixes={"clocation": "2", "hhid": "first", "chour": "3"}
        ),
        rename(MOSQUITO, "n", "outdoors", clocation="1"),
        rename(
            MOSQUITO,
            "n",
            "indoors",
            clocation="2",
            fixes={"hhid": None, "uniqueid": "ignored"},
        ),
    ]
    rows = [
        {"uniqueid": uid, "session_id": uid, "clocation": "1", "hhid": "h"}
        for uid in "abcm"
    ]
    assert values(
        silver(spark, MOSQUITO, rows, *rules), "uniqueid", "session_id", "hhid", "chour"
    ) == [
        ("a", "b", "h", None),
        ("b", "a", "h", None),
        ("c", "d", "h", None),
        ("m", "indoors", None, "3"),
    ]


def test_long_rename_chain_is_fully_resolved(spark):
    rules_df = make_rules_df(
        spark, *(rename(HOUSEHOLD, f"s{i}", f"s{i + 1}") for i in range(300))
    )
    resolved_df = chains.resolve_chains(chains.build_session_steps(rules_df))
    assert values(
        resolved_df, "key", "chain.patch.session_id", "chain.rules_applied"
    ) == sorted((f"s{i}", "s300", 300 - i) for i in range(300))
    raw_df = records(
        spark,
        HOUSEHOLD,
        {"session_id": "s0"},
        {"session_id": "s0"},
        {"session_id": "s200"},
    )
    assert (
        values(count_rule_matches({HOUSEHOLD: raw_df}, rules_df), "matched_rows")
        == [2] * 200 + [3] * 100
    )


@pytest.mark.parametrize(
    "form", [COLLECTION, MOSQUITO, ASSAY, PERSON], ids=lambda form: form.name
)
def test_large_data_code_paths_match_sql_regardless_of_input_order(
    spark, configure, hostile, form
):
    configure(
        {
            "spark.nightcatch.hotGroupRows": 12,
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    study = Study(spark, hostile)
    assert_matches_sql(
        clean_form(study.raw(form).repartition(5), Corrections.of(form, study.rules())),
        hostile,
        SILVER_SQL[form],
    )


@pytest.mark.parametrize("form", FORMS, ids=lambda form: form.name)
def test_cleaning_scans_once_and_shuffles_once_per_key(spark, sample, form):
    plan = (
        get_cleaned_form(Study(spark, sample), form)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count(f"{form.name}.parquet") == 1
    assert plan.count("Exchange hashpartitioning") == (2 if form.logical_key else 1)


def test_incremental_merge_matches_full_rebuild(spark, lake, hostile):
    study = Study(spark, hostile)
    for batch_filter in ("pmod(hash(*), 9) != 0", "pmod(hash(*), 9) = 0"):
        with lake.bronze.change() as bronze:
            for form in FORMS:
                bronze.append(form.name, study.raw(form).where(batch_filter))
        merged = update_silver(lake, study.rules())
    for form, df in merged.forms().items():
        assert_matches_sql(df, hostile, SILVER_SQL[form])
    assert update_silver(lake, study.rules()).number == merged.number == 2


def test_added_updated_and_deleted_rules_merge_without_rebuild(
    spark, lake, hostile, monkeypatch
):
    study = Study(spark, hostile)
    renumbered_df = (
        study.rules().where("rule_id % 3 != 0").withColumn("rule_id", -F.col("rule_id"))
    )
    deleted_rules = [
        make_rule("exclusion", form, uniqueid=blank)
        for form in FORMS
        for blank in ("", " ")
    ]
    old_rules_df = renumbered_df.union(
        make_rules_df(spark, *deleted_rules).withColumn(
            "rule_id", F.col("rule_id") + 10**12
        )
    )
    for batch_filter in ("pmod(hash(*), 2) = 0", "pmod(hash(*), 2) = 1"):
        with lake.bronze.change() as bronze:
            for form in FORMS:
                bronze.append(form.name, study.raw(form).where(batch_filter))
        update_silver(lake, old_rules_df)

    monkeypatch.setattr(
        "nightcatch.cleaning.layer.rebuild_silver", Mock(side_effect=AssertionError)
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
        patch.setattr(
            "nightcatch.cleaning.layer.affected_rows",
            Mock(side_effect=OSError("made up")),
        )
        update_silver(lake, study.rules().where("rule_id % 2 = 0"))
    for form, df in update_silver(lake, study.rules()).forms().items():
        assert_matches_sql(df, hostile, SILVER_SQL[form])


def test_merge_restores_dropped_duplicate_after_key_change_and_applies_new_rules_to_old_rows(
    spark, lake
):
    append_to_bronze(
        lake, MOSQUITO, *({"uniqueid": uid, "mosq_barcode": "one"} for uid in "ab")
    )
    silver_v1 = update_silver(lake, make_rules_df(spark))
    assert values(silver_v1.read(MOSQUITO.name), "uniqueid") == ["b"]
    append_to_bronze(
        lake, MOSQUITO, {"uniqueid": "b", "mosq_barcode": "two", "extracted_at": LATER}
    )
    silver_v2 = update_silver(lake, make_rules_df(spark))
    assert values(silver_v2.read(MOSQUITO.name), "uniqueid", "mosq_barcode") == [
        ("a", "one"),
        ("b", "two"),
    ]
    assert silver_v2.paths(PERSON.name) == silver_v1.paths(PERSON.name)
    silver_v3 = update_silver(
        lake, make_rules_df(spark, make_rule("exclusion", MOSQUITO, uniqueid="a"))
    )
    assert values(silver_v3.read(MOSQUITO.name), "uniqueid") == ["b"]


def test_failure_in_one_form_preserves_previous_silver_version(spark, lake, tmp_path):
    append_to_bronze(lake, MOSQUITO, {"uniqueid": "a"})
    counts = values(rebuild_silver(lake, make_rules_df(spark)).row_counts())
    assert sorted(count for _, count in counts) == [0, 0, 0, 0, 0, 1]
    (tmp_path / "broken.parquet").write_text("corrupted on purpose")
    with lake.bronze.change() as bronze:
        bronze.append(MOSQUITO.name, records(spark, MOSQUITO, {"uniqueid": "b"}))
        bronze.adopt(ASSAY.name, ASSAY.schema, [str(tmp_path / "broken.parquet")])
    with pytest.raises(Exception, match="broken.parquet"):
        rebuild_silver(lake, make_rules_df(spark))
    assert values(lake.silver.current().row_counts()) == counts


def test_duplicate_physical_key_raises(spark):
    verify_physical_keys(
        {MOSQUITO: records(spark, MOSQUITO, *[{"uniqueid": ""}] * 2)},
        make_rules_df(spark),
    )
    with pytest.raises(DuplicateKeyError, match="'a'"):
        verify_physical_keys(
            {MOSQUITO: records(spark, MOSQUITO, *[{"uniqueid": "a"}] * 2)},
            make_rules_df(spark),
        )


def test_merge_checks_uniqueness_of_inserted_keys(spark, lake):
    append_to_bronze(lake, MOSQUITO, {"uniqueid": "a", "mosq_barcode": "one"})
    update_silver(lake, make_rules_df(spark))
    with lake.silver.change() as tampered:
        tampered.append(
            MOSQUITO.name,
            records(spark, MOSQUITO, {"uniqueid": "b", "mosq_barcode": "stray"}),
        )
    append_to_bronze(lake, MOSQUITO, {"uniqueid": "b", "mosq_barcode": "two"})
    with pytest.raises(DuplicateKeyError, match="'b'"):
        update_silver(lake, make_rules_df(spark))
    assert lake.silver.current().number == tampered.number


def test_locations_propagate_only_through_chains_that_reference_them(spark):
    location_rules = [
        rename(MOSQUITO, f"a{i}", "b", clocation=f"place {i}") for i in range(100)
    ]
    plain_rules = [rename(MOSQUITO, f"c{i}", "d") for i in range(100)]
    assert (
        chains.resolve_chains(
            chains.build_session_steps(
                make_rules_df(spark, *location_rules, *plain_rules)
            )
        ).count()
        == 2 * 100 + 100
    )


def test_overlapping_rules_match_sequential_application(spark):
    rng = random.Random(0)
    sessions = list("abcdef")
    locations = ["1", "2", "3", None]
    rules = [
        rename(
            MOSQUITO,
            *rng.choices(sessions, k=2),
            clocation=rng.choice(locations),
            fixes=rng.choice(
                [None, None, {"clocation": rng.choice(locations)}, {"chour": str(i)}]
            ),
        )
        for i in range(60)
    ]
    rows = [
        {"uniqueid": f"{s}{loc}", "session_id": s, "clocation": loc}
        for s in sessions
        for loc in [*locations, "9"]
    ]
    expected = [row | {"chour": None} for row in rows]
    match_counts = []
    for rule in rules:
        session_rows = (
            row for row in expected if row["session_id"] == rule["session_id"]
        )
        matched_rows = [
            row for row in session_rows if rule["clocation"] in (None, row["clocation"])
        ]
        match_counts.append(len(matched_rows))
        for row in matched_rows:
            row["session_id"] = rule["correct_session_id"]
            row.update(
                (fix["field"], fix["value"]) for fix in rule["correct_fields"] or []
            )
    actual_df = silver(spark, MOSQUITO, rows, *rules)
    assert values(actual_df, *expected[0]) == sorted(
        tuple(row.values()) for row in expected
    )
    match_counts_df = count_rule_matches(
        {MOSQUITO: records(spark, MOSQUITO, *rows)}, make_rules_df(spark, *rules)
    )
    assert values(match_counts_df, "rule_id", "matched_rows") == list(
        enumerate(match_counts, start=1)
    )


def test_session_and_record_rules_chain_across_rule_id_blocks(spark):
    rng, keys = random.Random(3), list("abcde")

    def make_random_rule(index: int) -> dict:
        fixes = {
            rng.choice(["numpeople", "hhid", "session_id"]): rng.choice(
                [None, str(index)]
            )
        }
        if index % 2:
            return make_rule("record", HOUSEHOLD, fixes, uniqueid=rng.choice(keys))
        return rename(HOUSEHOLD, *rng.choices(keys, k=2), fixes={"mrccode": str(index)})

    rule_ids = sorted(
        rng.sample(range(-10 << chains.BLOCK_BITS, 10 << chains.BLOCK_BITS), 70)
    )
    rules = [
        make_random_rule(i) | {"rule_id": rule_id} for i, rule_id in enumerate(rule_ids)
    ]
    corrections = Corrections.of(HOUSEHOLD, make_df(spark, RULES_SCHEMA, *rules))
    # Record IDs and session IDs use the same values to check that the two keys are never confused.
    rows = [
        {"uniqueid": key, "session_id": key, "mrccode": "", "numpeople": "", "hhid": ""}
        for key in keys
    ]
    actual_df = records(spark, HOUSEHOLD, *rows)
    for key_col, transform in (
        ("session_id", corrections.rename_sessions),
        ("uniqueid", corrections.fix_records),
    ):
        for rule in filter(lambda rule: rule.get(key_col), rules):
            for row in [row for row in rows if row[key_col] == rule[key_col]]:
                row["session_id"] = rule.get("correct_session_id", row["session_id"])
                row.update(
                    (fix["field"], fix["value"]) for fix in rule["correct_fields"]
                )
        actual_df = transform(actual_df)
        assert values(actual_df, *rows[0]) == [tuple(row.values()) for row in rows]


def test_only_exclusion_rules_exclude_rows_and_they_update_no_fields(spark):
    rules = [
        make_rule("record", ASSAY, {"excluded": "true", "uniqueid": "b"}, uniqueid="a"),
        make_rule("exclusion", ASSAY, {"numdead": "9"}, uniqueid="b"),
        make_rule("record", ASSAY, {"excluded": None, "numkd": "1"}, uniqueid="b"),
        make_rule("exclusion", ASSAY, uniqueid=None),
    ]
    df = records(spark, ASSAY, *({"uniqueid": uid} for uid in (None, "a", "b")))
    corrected_df = Corrections.of(ASSAY, make_rules_df(spark, *rules)).fix_records(df)
    assert values(corrected_df, "uniqueid", "excluded", "numdead", "numkd") == [
        (None, False, None, None),
        ("a", False, None, None),
        ("b", True, None, "1"),
    ]


def test_silver_collection_runs_at_most_12_jobs(spark, sample):
    assert (
        count_spark_jobs(spark, lambda: silver_collection(spark, sample).collect())
        <= 12
    )


def test_rules_can_be_loaded_from_json(spark, tmp_path):
    folder = write_study(tmp_path, ento_mosquito=[{"uniqueid": "a"}, {"uniqueid": "b"}])
    rules = assign_rule_ids(
        make_rule("exclusion", MOSQUITO, uniqueid="a"),
        make_rule("record", MOSQUITO, {"chour": 4}, uniqueid="b"),
    )
    (tmp_path / "correction_rules.json").write_text(json.dumps(rules, indent=2))
    assert values(
        get_cleaned_form(Study(spark, folder), MOSQUITO), "uniqueid", "chour"
    ) == [("b", "4")]
