"""Test the reports that data managers review before and after a correction. All records and archives are synthetic."""

from __future__ import annotations

from collections import Counter
from unittest.mock import Mock

import pytest

from nightcatch.audit.trace import trace_records
from nightcatch.cleaning.changes import changed_rows
from nightcatch.cleaning.displaced import find_displaced_records
from nightcatch.cleaning.layer import rebuild_silver
from nightcatch.forms import (
    COLLECTION,
    FORMS,
    FORMS_BY_NAME,
    HOUSEHOLD,
    MOSQUITO,
    PERSON,
)
from nightcatch.gold.layer import rebuild_gold
from nightcatch.gold.publish import publish
from nightcatch.gold.rejects import REJECT_COUNTS, REJECTS
from nightcatch.plain_sql import load_statements
from nightcatch.plans.backfill import backfill
from nightcatch.plans.queries import correction_backfill
from nightcatch.sources.files import UploadFolder
from tests import brute_force
from tests.support import (
    make_archive,
    make_archive_name,
    assert_same_rows,
    to_multiset,
    write_files,
    local,
    records,
    make_rule,
    make_rules_df,
    run_sql,
    values,
    write_study,
)


def test_displaced_record_lists_fields_that_differ_from_kept_record(spark):
    base_fields = {"session_id": "s", "hhid": "h", "numpeople": "4"}
    households = [
        base_fields
        | {"uniqueid": "kept", "lastmod": "2026-05-02", "numsleeprooms": ""},
        base_fields
        | {
            "uniqueid": "edited before",
            "lastmod": "2026-05-01",
            "numpeople": "3",
            "swver": "1.0",
        },
        base_fields | {"uniqueid": "alike", "numsleeprooms": ""},
        base_fields | {"uniqueid": "excluded", "lastmod": "2026-05-03"},
        *(
            {"uniqueid": uniqueid, "session_id": " "}
            for uniqueid in ("blank", "blank too")
        ),
    ]
    collection_rows = [
        {"uniqueid": "c", "session_id": "s", "datasource": "1", "clocation": location}
        for location in "12"
    ]
    bronze = {
        HOUSEHOLD: records(spark, HOUSEHOLD, *households),
        COLLECTION: records(spark, COLLECTION, *collection_rows),
    }
    key_collision_rule = make_rule(
        "record", COLLECTION, {"clocation": "2"}, uniqueid="c"
    )
    displaced_df = find_displaced_records(
        bronze,
        make_rules_df(
            spark,
            make_rule("exclusion", HOUSEHOLD, uniqueid="excluded"),
            key_collision_rule,
        ),
    )
    assert values(
        displaced_df,
        "uniqueid",
        "key_values",
        "kept_uniqueid",
        "fields",
        "lost_values",
        "kept_values",
    ) == [
        ("alike", ["s"], "kept", [], [], []),
        ("c", ["s", "2", "1"], "c", [], [], []),
        (
            "edited before",
            ["s"],
            "kept",
            ["numsleeprooms", "numpeople"],
            [None, "3"],
            ["", "4"],
        ),
    ]


def test_displaced_records_of_hot_barcode_are_spread_across_partitions(
    spark, configure
):
    configure({"spark.nightcatch.hotGroupRows": 50})
    mosquito_df = records(
        spark,
        MOSQUITO,
        *({"uniqueid": f"{i:04d}", "mosq_barcode": "hot"} for i in range(2000)),
    )
    displaced_df = find_displaced_records(
        {MOSQUITO: mosquito_df}, make_rules_df(spark)
    ).selectExpr("kept_uniqueid", "spark_partition_id()")
    partition_counts = Counter(values(displaced_df))
    assert partition_counts.total() == 1999 and {
        kept_id for kept_id, _ in partition_counts
    } == {"1999"}
    assert max(partition_counts.values()) < 600


def test_rejected_values_are_stored_in_gold_without_dropping_records(
    spark, lake, tmp_path
):
    collection_rows = [
        {
            "dateofcollection": "2026-02-30",
            "numfanoph": "2147483648",
            "nummanoph": " 5",
            "numculex": " ",
        },
        {"dateofcollection": "today", "numfanoph": "2147483647", "nummanoph": "1"},
    ]
    persons = [
        {
            "session_id": "s",
            "individualnum": "stuck",
            "dateofobservation": "2026-05-31",
            "obs_4_5pm": "overwritten",
        },
        {
            "session_id": "s",
            "individualnum": "stuck",
            "age": "3,5",
            "obs_6_7pm": "stays text",
        },
        {
            "session_id": "t",
            "individualnum": "stuck",
            "dateofobservation": "2026-06-01",
            "obs_4_5pm": "1.0",
        },
    ]
    with lake.silver.change() as silver:
        silver.replace(
            COLLECTION.name,
            records(spark, COLLECTION, *collection_rows, collection_rows[0]),
        )
        silver.replace(PERSON.name, records(spark, PERSON, *persons))
    gold = rebuild_gold(lake, rejects=True)
    assert set(values(gold.read(REJECTS), "field", "raw_value", "reason")) == {
        ("dateofcollection", "2026-02-30", "impossible_date"),
        ("dateofcollection", "today", "malformed"),
        ("numfanoph", "2147483648", "overflow"),
        ("nummanoph", " 5", "malformed"),
        ("total_mosquito_count", "2147483648", "overflow"),
        ("age", "3,5", "malformed"),
        ("individualnum", "stuck", "malformed"),
        ("obs_4_5pm", "1.0", "malformed"),
    }
    assert (COLLECTION.name, "numfanoph", "overflow", 2) in values(
        gold.read(REJECT_COUNTS)
    )
    assert gold.sizes([COLLECTION.name, PERSON.name, REJECTS]) == {
        COLLECTION.name: 3,
        PERSON.name: 3,
        REJECTS: 11,
    }

    with pytest.raises(Exception, match="made up"):
        rebuild_gold(
            lake,
            write_files(
                tmp_path / "bad", {"a.sql": b"SELECT int(raise_error('made up'))"}
            ),
            rejects=True,
        )
    assert lake.gold.current().paths(REJECTS) == gold.paths(REJECTS)
    assert list(
        rebuild_gold(
            lake, write_files(tmp_path / "plain", {"a.sql": b"SELECT 1 AS one"})
        ).tables
    ) == ["a"]


def test_changed_rows_uses_multiset_diff_and_reports_updates_only_for_complete_keys(
    spark,
):
    def make_snapshot(*rows):
        row_dicts = (dict(zip(("uniqueid", "clocation", "rain"), row)) for row in rows)
        return {COLLECTION: records(spark, COLLECTION, *row_dicts)}

    before = make_snapshot(
        ("a", "1", None),
        ("a", "2", "gone"),
        ("b", None, "old"),
        *[(None, None, "copy")] * 3,
    )
    after = make_snapshot(("a", "1", ""), ("b", None, "new"), (None, None, "copy"))
    assert values(
        changed_rows(before, after).selectExpr("change", "field_values[10]")
    ) == [
        *[("delete", "copy")] * 2,
        ("delete", "gone"),
        ("delete", "old"),
        ("insert", "new"),
        ("update_after", ""),
        ("update_before", None),
    ]


def test_backfill_is_resumable_idempotent_and_reversible(
    spark, lake, tmp_path, monkeypatch
):
    persons = [
        {"uniqueid": uniqueid, "session_id": "s", "individualnum": serial}
        for uniqueid, serial in zip("abc", "123")
    ]
    with lake.bronze.change() as bronze:
        bronze.append(PERSON.name, records(spark, PERSON, *persons))
    transforms_dir = write_files(
        tmp_path / "sql",
        {"persons.sql": b"SELECT uniqueid, individualnum FROM silver_hbo_person"},
    )
    rebuild_silver(lake, make_rules_df(spark))
    rebuild_gold(lake, transforms_dir)
    publish(lake)

    def run_backfill(*rules):
        changes_df = backfill(lake, make_rules_df(spark, *rules), transforms_dir)
        return values(
            changes_df.selectExpr(
                "silver_version",
                "change",
                "element_at(field_values, -6)",
                "field_values[3]",
            )
        )

    exclusion = make_rule("exclusion", PERSON, uniqueid="b")
    for step in ("changed_rows", "publish"):
        with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
            patch.setattr(
                f"nightcatch.plans.backfill.{step}",
                Mock(side_effect=OSError("made up")),
            )
            run_backfill(exclusion)
    expected = [
        (2, "delete", "b", "2"),
        (2, "update_after", "c", "2"),
        (2, "update_before", "c", "3"),
    ]
    assert run_backfill(exclusion) == run_backfill(exclusion) == expected
    assert values(lake.stable.current().read("persons")) == [("a", "1"), ("c", "2")]
    assert [layer.current().number for layer in lake.layers.values()] == [1, 2, 2, 2]

    revert_changes = [
        (3, "insert", "b", "2"),
        (3, "update_after", "c", "3"),
        (3, "update_before", "c", "2"),
    ]
    assert run_backfill() == expected + revert_changes
    assert values(lake.stable.current().read("persons")) == [
        ("a", "1"),
        ("b", "2"),
        ("c", "3"),
    ]


def test_correction_backfill_matches_diff_of_uncorrected_and_corrected_silver(
    spark, hostile, tmp_path
):
    silver_query = f"SELECT form, record['file_name'], map_values(record)[:-6] FROM ({load_statements()['silver_records']})"
    uncorrected_dir = write_study(
        tmp_path, **{form.name: brute_force.table(hostile, form.name) for form in FORMS}
    )
    before, after = (
        to_multiset(run_sql(study_dir, silver_query))
        for study_dir in (uncorrected_dir, hostile)
    )

    def get_physical_key(form_name: str, _: str, field_values: tuple) -> tuple | None:
        key_values = [
            field_values[FORMS_BY_NAME[form_name].declared.index(column)]
            for column in FORMS_BY_NAME[form_name].physical_key
        ]
        return (
            (form_name, *key_values)
            if all(value and value.strip() for value in key_values)
            else None
        )

    def diff_rows(
        left: Counter, right: Counter, unmatched_label: str, matched_label: str
    ) -> list[tuple]:
        right_keys = {get_physical_key(*row) for row in right - left} - {None}
        return [
            (
                row[0],
                (
                    matched_label
                    if get_physical_key(*row) in right_keys
                    else unmatched_label
                ),
                *row[1:],
            )
            for row in (left - right).elements()
        ]

    expected = diff_rows(before, after, "delete", "update_before") + diff_rows(
        after, before, "insert", "update_after"
    )
    assert len({change for _, change, *_ in expected}) == 4
    assert_same_rows(correction_backfill(spark, hostile), expected)


def test_trace_reports_status_of_every_uploaded_record_without_ingesting(
    spark, lake, tmp_path
):
    def make_mosquito_rows(*ids):
        return [{"uniqueid": uniqueid} for uniqueid in ids]

    with lake.bronze.change() as bronze, lake.silver.change() as silver:
        bronze.append(
            MOSQUITO.name,
            records(
                spark,
                MOSQUITO,
                *make_mosquito_rows("kept", "kept", "out", "lost", None, " "),
            ),
        )
        silver.append(
            MOSQUITO.name, records(spark, MOSQUITO, *make_mosquito_rows("kept", None))
        )
    files = {
        make_archive_name(2): make_archive(
            ento_mosquito=make_mosquito_rows("kept", "Kept", "")
        ),
        make_archive_name(3): b"junk",
    }
    upload_folder = UploadFolder(
        write_files(
            tmp_path / "drop",
            files
            | {"other.zip": make_archive(ento_mosquito=make_mosquito_rows("ignored"))},
        )
    )
    exclusions = [
        make_rule("exclusion", MOSQUITO, uniqueid=uniqueid)
        for uniqueid in ("out", "Kept", "never delivered")
    ]
    rules_df = make_rules_df(
        spark, *exclusions, make_rule("exclusion", PERSON, uniqueid="lost")
    )
    trace_df = trace_records(lake, upload_folder.list(spark), rules_df)
    assert values(trace_df.drop("form", "last_file")) == [
        ("", "no_id", 2, 2, 1),
        ("Kept", "not_loaded", 1, 0, 0),
        ("kept", "kept", 2, 2, 1),
        ("lost", "displaced", 1, 1, 0),
        ("out", "excluded", 1, 1, 0),
    ]
    assert (
        values(trace_df.where("files = 2"), "last_file") == [make_archive_name(2)] * 2
    )
    assert lake.bronze.current().number == 1 and not local(lake.quarantine).exists()
