"""Test that incremental merges maintain accurate silver row counts. All records are synthetic."""

from __future__ import annotations

from unittest.mock import Mock

import pytest

from nightcatch.cleaning.layer import update_silver
from nightcatch.forms import FORMS_BY_NAME, MOSQUITO
from nightcatch.sources.layers import Transaction
from tests.support import (
    make_df,
    count_spark_jobs,
    records,
    make_rule,
    make_rules_df,
    values,
)


def load(lake, **barcodes):
    rows = (
        {"uniqueid": uniqueid, "mosq_barcode": barcode}
        for uniqueid, barcode in barcodes.items()
    )
    with lake.bronze.change() as bronze:
        bronze.append(MOSQUITO.name, records(lake.spark, MOSQUITO, *rows))


def merge_and_count_mosquitoes(lake, *rules) -> int:
    """Merge into silver and return the mosquito row count.

    Also assert that all recorded row counts match the stored files and are available without running a Spark job.
    """
    update_silver(lake, make_rules_df(lake.spark, *rules))
    silver = lake.silver.current()
    assert count_spark_jobs(lake.spark, lambda: silver.sizes(FORMS_BY_NAME)) == 0
    assert silver.sizes(FORMS_BY_NAME) == dict(values(silver.row_counts()))
    return silver.sizes(FORMS_BY_NAME)[MOSQUITO.name]


def test_row_counts_track_new_displaced_and_excluded_records_across_compaction(
    lake, configure
):
    configure(
        {"spark.nightcatch.uncompactedBatches": 2, "spark.nightcatch.folderRows": 10}
    )
    load(lake, **{f"id{i}": f"tube {i}" for i in range(40)})
    assert merge_and_count_mosquitoes(lake) == 40
    load(lake, new="tube 40", rival="tube 0")
    assert merge_and_count_mosquitoes(lake) == 41
    load(lake, loose="", second_rival="tube 0", rival_of_new="tube 40")
    exclusions = [
        make_rule("exclusion", MOSQUITO, uniqueid=uniqueid)
        for uniqueid in ("id1", "id2", "id3", "nobody")
    ]
    assert merge_and_count_mosquitoes(lake, *exclusions[:3]) == 39
    compacted_table = lake.silver.current().tables[MOSQUITO.name]
    assert (len(compacted_table.paths), len(compacted_table.removals)) == (2, 1)
    assert merge_and_count_mosquitoes(lake, *exclusions) == 39


def test_row_counts_are_correct_after_failure_between_count_update_and_silver_commit(
    lake, monkeypatch
):
    load(lake, a="one", b="two")
    assert merge_and_count_mosquitoes(lake) == 2
    load(lake, c="one", d="three")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
        patch.setattr(
            Transaction, "note_size", Mock(side_effect=OSError("a made up stop"))
        )
        merge_and_count_mosquitoes(lake)
    # This transaction reuses the version number of the failed merge.
    with lake.silver.change() as manual_txn:
        manual_txn.append(
            MOSQUITO.name,
            records(lake.spark, MOSQUITO, {"uniqueid": "e", "mosq_barcode": "stray"}),
        )
    assert merge_and_count_mosquitoes(lake) == 4


def test_recorded_row_count_is_updated_by_appends_and_invalidated_by_upserts(
    spark, lake
):
    with lake.reports.change() as txn:
        txn.replace("pairs", make_df(spark, "key int", (1,), (1,), (2,)))
        txn.upsert("pairs", make_df(spark, "key int", (1,)), ["key"])
        txn.note_size("pairs", 2)
        txn.append("pairs", make_df(spark, "key int", (2,)))
    assert lake.reports.current().tables["pairs"].size == 3
    with lake.reports.change() as txn:
        txn.upsert("pairs", make_df(spark, "key int", (2,)), ["key"])
    assert txn.tables["pairs"].size is None and txn.sizes(["pairs"]) == {"pairs": 2}
