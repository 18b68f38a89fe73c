"""Tests for building the gold layer from a folder of SQL files and publishing it."""

from __future__ import annotations

from datetime import date
from unittest.mock import Mock

import pytest

from nightcatch.forms import COLLECTION, MOSQUITO, PERSON
from nightcatch.gold.layer import rebuild_gold, typed
from nightcatch.gold.publish import publish
from nightcatch.sources.storage import Storage
from tests.support import write_files, make_df, records, values


def write_silver_collections(lake, *rows):
    with lake.silver.change() as silver:
        silver.replace(COLLECTION.name, records(lake.spark, COLLECTION, *rows))


def write_sql_folder(folder, **queries) -> str:
    return write_files(
        folder, {f"{name}.sql": query.encode() for name, query in queries.items()}
    )


def test_totals_ignore_non_integers_and_are_null_only_on_overflow(spark):
    counts = [("3", "-1", " 5"), (None, "5.0", "99999999999"), ("2147483647", "1", "0")]
    rows = [
        dict(
            zip(("uniqueid", "numfanoph", "nummanoph", "numculex"), (str(index), *row))
        )
        for index, row in enumerate(counts)
    ]
    gold_df = typed(COLLECTION, records(spark, COLLECTION, *rows))
    assert values(gold_df, "uniqueid", "total_mosquito_count") == [
        ("0", 2),
        ("1", 0),
        ("2", None),
    ]


def test_only_duplicate_mosquito_numbers_are_renumbered_by_entry_order(spark):
    entries = [
        ("a", "7", None),
        ("b", "7", "10:00"),
        ("c", "3", "09:00"),
        ("d", "x", "11:00"),
    ]
    rows = [
        {
            "session_id": "s",
            "uniqueid": unique_id,
            "mosqnum": number,
            "starttime": start_time,
        }
        for unique_id, number, start_time in entries
    ]
    gold_df = typed(MOSQUITO, records(spark, MOSQUITO, *rows))
    assert values(gold_df, "uniqueid", "mosquito_number") == [
        ("a", 4),
        ("b", 2),
        ("c", 3),
        ("d", None),
    ]


def test_extended_observation_hours_are_not_applicable_through_may(spark):
    expected = {
        None: "4",
        "": "-6",
        "2026-05-31": "-6",
        "2026-05-31T16:00:00": "4",
        "2026-06-01": "4",
    }
    rows = [
        {
            "session_id": day,
            "dateofobservation": day,
            "obs_4_5pm": "04",
            "obs_6_7pm": "04",
        }
        for day in expected
    ]
    gold_df = typed(PERSON, records(spark, PERSON, *rows))
    assert values(gold_df, "dateofobservation", "obs_4_5pm", "obs_6_7pm") == [
        (*pair, "04") for pair in expected.items()
    ]


def test_strict_mode_tolerates_free_text_in_date_and_count_columns(lake):
    write_silver_collections(
        lake,
        {"dateofcollection": "soon", "numculex": "many"},
        {"dateofcollection": "2026-06-30"},
    )
    assert values(
        rebuild_gold(lake, strict=True).read(COLLECTION.name), "collection_date"
    ) == [None, date(2026, 6, 30)]


def test_custom_sql_reads_upstream_tables_and_replaces_previous_build(
    spark, lake, tmp_path
):
    write_silver_collections(lake, {"hhid": "123"}, {"hhid": "1"})
    with lake.gold.change() as gold:
        gold.replace("validation_report", spark.range(1))
    rebuild_gold(lake, write_sql_folder(tmp_path / "old", retired="SELECT 1 AS one"))
    queries = {
        "a_long_ids": "SELECT hhid FROM silver_ento_collection WHERE hhid RLIKE '^[0-9]{3}'; -- three digits\n",
        "b_doubled": "WITH ids AS (SELECT as_integer(hhid) AS id FROM gold_a_long_ids) SELECT 2 * id AS id FROM ids",
    }
    gold = rebuild_gold(lake, write_sql_folder(tmp_path / "new", **queries))
    assert sorted(gold.tables) == ["a_long_ids", "b_doubled", "validation_report"]
    assert values(gold.read("b_doubled"), "id") == [246]


def test_rebuild_raises_on_empty_sql_folder_or_missing_column(lake, tmp_path):
    with pytest.raises(FileNotFoundError):
        rebuild_gold(lake, str(tmp_path))
    with pytest.raises(Exception, match="collection_date"):
        rebuild_gold(
            lake,
            write_sql_folder(
                tmp_path, ento_collection="SELECT * FROM silver_ento_collection"
            ),
        )
    assert not lake.gold.current().tables


def test_views_reflect_latest_publish_and_survive_failed_publish(spark, lake, tmp_path):
    def publish_catches(df):
        with lake.gold.change() as gold:
            gold.replace("catches", df)
        publish(lake, "analysts")

    publish_catches(make_df(spark, "n int", (1,), (1,)))
    spark.sql("CREATE VIEW analysts.total AS SELECT sum(n) AS n FROM analysts.catches")
    assert values(spark.table("analysts.total"), "n") == [2]
    publish_catches(make_df(spark, "n int, note string", (5, "a new column")))
    assert values(spark.table("analysts.total"), "n") == [5]
    assert values(spark.table("analysts.catches")) == [(5, "a new column")]

    with pytest.raises(ValueError, match="no longer has the columns"):
        publish_catches(make_df(spark, "n string, note string", ("9", "another type")))
    with lake.gold.change() as gold:
        gold.adopt("lost", COLLECTION.schema, [str(tmp_path / "absent")])
    with pytest.raises(Exception, match="absent"):
        publish_catches(make_df(spark, "n int, note string", (9, None)))
    assert values(spark.table("analysts.total"), "n") == [5]
    with pytest.raises(ValueError, match="not a valid name"):
        publish(lake, "drop; table")


@pytest.mark.parametrize(
    ("database", "failing"),
    [
        ("at_move", "`c` SET LOCATION"),
        ("at_widening", "`c` ADD COLUMNS"),
        ("at_commit", None),
    ],
)
def test_publish_rolls_back_on_partial_failure(
    spark, lake, monkeypatch, database, failing
):
    def fail_sql_once(statement: str, original_sql=spark.sql):
        if failing in statement:
            monkeypatch.undo()
            raise OSError("made up")
        return original_sql(statement)

    with lake.gold.change() as gold:
        gold.replace_all(dict.fromkeys("ac", make_df(spark, "n int", (1,))))
    publish(lake, database)
    spark.sql(
        f"CREATE VIEW {database}.both AS SELECT n FROM {database}.a UNION ALL SELECT n FROM {database}.c"
    )
    with lake.gold.change() as gold:
        gold.replace_all(
            dict.fromkeys("abc", make_df(spark, "n int, note string", (2, "new")))
        )
    if failing:
        monkeypatch.setattr(spark, "sql", fail_sql_once)
    else:
        monkeypatch.setattr(
            Storage, "create_text", Mock(side_effect=OSError("made up"))
        )
    with pytest.raises(OSError, match="made up"):
        publish(lake, database)
    monkeypatch.undo()

    assert [
        values(spark.table(f"{database}.{name}")) for name in ("a", "c", "both")
    ] == [[(1,)], [(1,)], [(1,), (1,)]]
    assert not spark.catalog.tableExists(f"{database}.b")
    assert values(lake.stable.current().row_counts()) == [("a", 1), ("c", 1)]
    publish(lake, database)
    assert values(spark.table(f"{database}.both"), "n") == [2, 2]
