"""Tests for atomic layer commits and cleanup of shared scratch space."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from nightcatch.forms import MOSQUITO
from nightcatch.ingest.migrations import MIGRATIONS_TABLE, add_missing_columns
from nightcatch.session import run_concurrently
from nightcatch.sources.lake import Lake
from nightcatch.sources.workspace import materialize, scratch_space, get_shared_folder
from tests.support import make_df, count_spark_jobs, local, values

KEY_VALUE_SCHEMA = "k string, v int"


def test_changes_are_not_visible_until_commit(spark, lake):
    with lake.gold.change() as draft:
        draft.replace_all({"one": spark.range(1), "two": spark.range(2)})
        assert draft.read("two").count() == 2
        assert not lake.gold.current().tables
    assert values(lake.gold.current().row_counts()) == [("one", 1), ("two", 2)]


def test_failed_change_rolls_back_and_deletes_its_files(spark, lake):
    with lake.gold.change() as initial_draft:
        initial_draft.replace("one", spark.range(1))
    with pytest.raises(Exception, match="made up"), lake.gold.change() as failed_draft:
        failed_draft.replace_all(
            {
                "one": spark.range(5),
                "two": spark.range(1).selectExpr("int(raise_error('made up')) AS id"),
            }
        )
    assert values(lake.gold.current().row_counts()) == [("one", 1)]
    assert not local(failed_draft.folder).exists()


def test_reader_keeps_its_snapshot_across_later_commits(spark, lake):
    with lake.gold.change() as draft:
        draft.replace("one", spark.range(1))
    snapshot_df = lake.gold.current().read("one")
    for version in range(2, 12):
        with lake.gold.change(from_scratch=True):
            pass
        assert lake.gold.current().number == version
    assert snapshot_df.count() == 1
    (local(lake.gold.root) / "_versions" / "000001.json").unlink()
    assert lake.gold.current().number == 11


def test_lake_is_readable_after_moving_its_root(spark, lake, tmp_path):
    with lake.gold.change() as draft:
        draft.append("ids", spark.range(1))
        draft.append("ids", spark.range(2))
    local(lake.root).rename(tmp_path / "elsewhere")
    assert values(
        Lake(spark, str(tmp_path / "elsewhere")).gold.current().read("ids"), "id"
    ) == [0, 0, 1]


def test_concurrent_write_conflict_fails_the_later_commit(lake):
    with pytest.raises(FileExistsError), lake.gold.change() as slow_writer:
        slow_writer.notes["by"] = "slow"
        with lake.gold.change() as fast_writer:
            fast_writer.notes["by"] = "quick"
    assert lake.gold.current().notes == {"by": "quick"}


@pytest.mark.parametrize("name", ["Upper", "1st", "a-b", "../x", "", "a\n"])
def test_unsafe_table_names_are_rejected(spark, lake, name):
    with pytest.raises(
        ValueError, match="not a valid name"
    ), lake.gold.change() as draft:
        draft.replace(name, spark.range(1))


def test_upsert_replaces_and_deletes_keys_without_affecting_later_appends(spark, lake):
    with lake.silver.change() as draft:
        draft.append(
            "pairs",
            make_df(
                spark,
                KEY_VALUE_SCHEMA,
                ("a", 1),
                (None, 1),
                ("gone", 1),
                ("back", 1),
                ("kept", 1),
            ),
        )
    with lake.silver.change() as draft:
        replaced_keys_df = make_df(
            spark, "k string", ("a",), (None,), ("gone",), ("back",)
        )
        draft.upsert(
            "pairs",
            make_df(spark, KEY_VALUE_SCHEMA, ("a", 2), ("c", 2)),
            ["k"],
            replaced_keys_df,
        )
        draft.append("pairs", make_df(spark, KEY_VALUE_SCHEMA, ("back", 3)))
        draft.upsert("pairs", make_df(spark, KEY_VALUE_SCHEMA, ("c", 4)), ["k"])
    add_missing_columns(
        lake.silver, "pairs", StructType.fromDDL(f"{KEY_VALUE_SCHEMA}, note string")
    )
    expected = [("a", 2), ("back", 3), ("c", 4), ("kept", 1)]
    assert values(lake.silver.current().read("pairs"), "k", "v") == expected
    assert not lake.silver.superseded_folders()

    with lake.silver.change() as compaction_draft:
        compaction_draft.compact(3)
    assert (
        values(spark.read.parquet(*compaction_draft.paths("pairs")), "k", "v")
        == expected
    )
    assert [local(folder).name[:7] for folder in lake.silver.superseded_folders()] == [
        "v000001",
        "v000002",
    ]


def test_upsert_write_volume_is_proportional_to_batch_size(spark, lake):
    with lake.silver.change() as initial_draft:
        initial_draft.replace(
            "pairs",
            spark.range(400_000)
            .selectExpr("string(id) AS k", "0 AS v")
            .repartition(32, "k"),
        )
    with lake.silver.change() as upsert_draft:
        upsert_draft.upsert(
            "pairs",
            spark.range(0, 400_000, 2000).selectExpr("string(id) AS k", "1 AS v"),
            ["k"],
        )
    rows_written = sum(
        pq.read_metadata(file).num_rows
        for file in local(upsert_draft.folder).rglob("*.parquet")
    )
    assert rows_written == 200 + 200
    assert values(lake.silver.current().read("pairs").groupBy("v").count()) == [
        (0, 399_800),
        (1, 200),
    ]


@pytest.mark.parametrize("cluster", ["", "k"])
def test_compaction_merges_small_changes_without_rewriting_base_files(
    spark, configure, lake, cluster
):
    configure({"spark.nightcatch.folderRows": 300})
    with lake.silver.change() as draft:
        draft.replace(
            "pairs", spark.range(1000).selectExpr("string(id) AS k", "0 AS v"), cluster
        )
        (base_path,) = draft.paths("pairs")
        draft.upsert(
            "pairs",
            make_df(spark, KEY_VALUE_SCHEMA, ("1", 1), ("new", 1)),
            ["k"],
            make_df(spark, KEY_VALUE_SCHEMA, ("1", 0), ("2", 0)),
        )
        draft.upsert("pairs", make_df(spark, KEY_VALUE_SCHEMA, ("1", 2)), ["k"])
        draft.compact(2)
        assert len(draft.paths("pairs")) == 2 and draft.paths("pairs")[0] == base_path
        draft.upsert("pairs", make_df(spark, KEY_VALUE_SCHEMA, ("new", 3)), ["k"])
    snapshot = lake.silver.current()
    lookup_keys_df = make_df(spark, "k string", ("1",), ("2",), ("3",), ("new",))
    assert values(
        snapshot.read("pairs", near=lookup_keys_df).join(lookup_keys_df, "k")
    ) == [("1", 2), ("3", 0), ("new", 3)]
    assert snapshot.sizes(["pairs", "absent"]) == {"pairs": 1000}


def test_row_counts_are_recorded_on_write_and_read_without_spark_jobs(spark, lake):
    with lake.gold.change() as draft:
        draft.replace_all(
            {"none": spark.range(0), "some": spark.range(7).repartition(3)}
        )
        draft.append("some", spark.range(5))
    snapshot = lake.gold.current()
    assert count_spark_jobs(spark, lambda: snapshot.sizes(snapshot.tables)) == 0
    assert (
        snapshot.sizes(snapshot.tables)
        == dict(values(snapshot.row_counts()))
        == {"none": 0, "some": 12}
    )


def test_add_missing_columns_preserves_rows_and_is_idempotent(spark, lake):
    with lake.bronze.change() as initial_draft:
        initial_draft.replace(
            MOSQUITO.name,
            make_df(spark, "retired string, uniqueid string", ("r", "old")),
        )
    new_schema_df = make_df(spark, "uniqueid string, clocation string", ("new", "1"))
    with pytest.raises(
        ValueError, match="widen it first"
    ), lake.bronze.change() as draft:
        draft.append(MOSQUITO.name, new_schema_df)
    assert [
        add_missing_columns(lake.bronze, MOSQUITO.name, MOSQUITO.schema)
        for _ in range(2)
    ] == [True, False]
    with lake.bronze.change() as draft:
        draft.append(MOSQUITO.name, new_schema_df)
    migrated_df = lake.bronze.current().read(MOSQUITO.name)
    assert migrated_df.columns == [*MOSQUITO.columns, "retired"]
    assert values(migrated_df, "uniqueid", "clocation", "retired") == [
        ("new", "1", None),
        ("old", None, "r"),
    ]
    assert len(lake.bronze.current().notes[MIGRATIONS_TABLE]) == 1


def test_add_missing_columns_creates_missing_table_and_rejects_type_mismatch(lake):
    assert add_missing_columns(
        lake.bronze, "pairs", StructType.fromDDL(KEY_VALUE_SCHEMA)
    )
    assert lake.bronze.current().read("pairs").isEmpty()
    with pytest.raises(ValueError, match="other types"):
        add_missing_columns(lake.bronze, "pairs", StructType.fromDDL("v string"))


def test_scratch_space_uses_shared_folder_and_is_cleaned_up_on_exit(spark):
    outer_df = materialize(spark.range(1))
    with scratch_space(spark) as retain:
        (scratch_df,) = run_concurrently(spark, materialize, [spark.range(1)])
        scratch_file = local(scratch_df.inputFiles()[0])
        assert scratch_file.exists() and scratch_file.is_relative_to(
            local(get_shared_folder(spark))
        )
        retained_df = retain(scratch_df)
    assert not scratch_file.exists()
    assert outer_df.count() == retained_df.count() == 1
