"""Tests for raw-layer audits, using synthetic cases small enough to verify by hand."""

from __future__ import annotations

from datetime import timedelta

from nightcatch.audit import uploads
from nightcatch.forms import COLLECTION, HOUSEHOLD, MOSQUITO
from nightcatch.protocol import SEASON_2026
from tests.support import LOADED_AT, make_archive_name, records, values


def test_edit_history_records_changes_and_reverts(spark):
    answers = ["4", "4", "", None, "4"]
    versions = [
        {
            "uniqueid": "a",
            "numpeople": answer,
            "extracted_at": LOADED_AT + timedelta(day),
            "file_name": f"day{day}",
        }
        for day, answer in enumerate(answers)
    ]
    history_df = uploads.build_edit_history(
        HOUSEHOLD,
        records(spark, HOUSEHOLD, *versions, {"uniqueid": " "}, {"hhid": "x"}),
    )
    assert values(history_df, "file_name", "field", "old_value", "new_value") == [
        ("day2", "numpeople", "4", ""),
        ("day3", "numpeople", "", None),
        ("day4", "numpeople", None, "4"),
    ]


def test_same_id_at_different_locations_is_not_a_duplicate(spark):
    keys = [
        ("a", "1"),
        ("a", "2"),
        ("b", "1"),
        ("b", "1"),
        ("b", "2"),
        ("b", "2"),
        ("c", ""),
        ("c", ""),
    ]
    raw_df = records(
        spark,
        COLLECTION,
        *({"mrccode": "1", "uniqueid": uid, "clocation": loc} for uid, loc in keys),
    )
    duplicates_df = uploads.summarize_duplicate_keys(
        COLLECTION, raw_df, COLLECTION.physical_key
    )
    assert values(duplicates_df, "record_count", "repeated_keys", "examples") == [
        (4, 2, ["b"])
    ]


def test_upload_delay_uses_first_upload_only(spark):
    upload_days = [("a", 3), ("a", 30), ("b", 16), ("c", 17), ("d", 1)]
    rows = [
        {
            "mrccode": "1",
            "uniqueid": uid,
            "dateofobservation": "2026-10-02",
            "file_name": make_archive_name(1, day),
        }
        for uid, day in upload_days
    ]
    summary_df = uploads.summarize_delays(
        uploads.compute_first_upload_delays(
            HOUSEHOLD, records(spark, HOUSEHOLD, *rows)
        ),
        SEASON_2026,
    )
    assert values(
        summary_df, "records", "late_records", "median_delay", "max_delay"
    ) == [(4, 1, 7.5, 15)]


def test_barcode_conflicts_are_transitive_across_relabelled_records(spark):
    labels = [
        ("c", "1"),
        ("b", "1"),
        ("b", "2"),
        ("a", "2"),
        ("a", "3"),
        ("alone", "4"),
        ("alone", "4"),
        ("x", ""),
        ("y", ""),
    ]
    raw_df = records(
        spark,
        MOSQUITO,
        *({"uniqueid": uid, "mosq_barcode": barcode} for uid, barcode in labels),
    )
    assert values(uploads.find_barcode_conflicts(raw_df)) == [
        (uid, "a", 3, 3) for uid in "abc"
    ]
