"""Tests that cast rejects are derived from the gold layer's SQL files. All records are synthetic."""

from __future__ import annotations

import pytest

from nightcatch.forms import COLLECTION, MOSQUITO
from nightcatch.functions.text import integer
from nightcatch.gold.casts import extract_casts
from nightcatch.gold.layer import rebuild_gold
from nightcatch.gold.rejects import REJECT_COUNTS, REJECTS, cast_rejects
from tests.support import write_files, records, values


def collect_cast_rejects(spark, form, rows: list[dict], *queries: str) -> list[tuple]:
    sql_files = {f"file_{i}": query for i, query in enumerate(queries)}
    return values(
        cast_rejects(spark, sql_files, {form: records(spark, form, *rows)}),
        "field",
        "raw_value",
        "reason",
    )


def test_rejects_match_values_cast_to_null_by_custom_sql(spark, lake, tmp_path):
    weather_sql = b"""-- It's not as_integer(numfanoph) any more.
        SELECT
            AS_INTEGER( catches.`Rain` ) AS rain_code,
            as_decimal(replace(windforce, ',', '.') /* as_day(hhid) */) AS wind,
            'as_day(dateofcollection)' AS remark
        FROM silver_ento_collection AS catches;"""
    collections = [
        {
            "uniqueid": "a",
            "rain": "heavy",
            "windforce": "2,5",
            "numfanoph": "many",
            "dateofcollection": "today",
        },
        {"uniqueid": "b", "rain": "9" * 10, "windforce": "2,5 (gusts)", "hhid": "none"},
        {"uniqueid": "c", "rain": "1", "windforce": "3"},
    ]
    with lake.silver.change() as silver:
        silver.replace(COLLECTION.name, records(spark, COLLECTION, *collections))
    gold = rebuild_gold(
        lake,
        write_files(tmp_path / "edited", {"weather.sql": weather_sql}),
        rejects=True,
    )
    assert values(gold.read("weather"), "rain_code", "wind") == [
        (None, None),
        (None, 2.5),
        (1, 3.0),
    ]
    assert values(gold.read(REJECTS), "uniqueid", "field", "raw_value", "reason") == [
        ("a", "rain", "heavy", "malformed"),
        ("b", "rain", "9" * 10, "overflow"),
        ("b", "wind", "2.5 (gusts)", "malformed"),
    ]

    gold = rebuild_gold(
        lake,
        write_files(tmp_path / "plain", {"one.sql": b"SELECT 1 AS one"}),
        rejects=True,
    )
    assert gold.sizes([REJECTS, REJECT_COUNTS]) == {REJECTS: 0, REJECT_COUNTS: 0}


def test_reject_is_reported_once_unless_exempted_by_every_query(spark):
    base_sql = "SELECT as_integer(rain) AS once, as_integer(rain) + 1 AS twice FROM silver_ento_collection"
    exempt_sql = f"-- Not judged where as_integer(datasource) = 2 OR hhid = 'a:b': rain\n{base_sql}"
    rows = [{"rain": "n/a", "datasource": "2"}, {"rain": "wet"}]
    assert collect_cast_rejects(spark, COLLECTION, rows, exempt_sql) == [
        ("rain", "wet", "malformed")
    ]
    assert [
        value
        for _, value, _ in collect_cast_rejects(
            spark, COLLECTION, rows, exempt_sql, base_sql
        )
    ] == ["n/a", "wet"]
    with pytest.raises(ValueError, match="rian"):
        collect_cast_rejects(
            spark, COLLECTION, rows, f"-- Not judged where true: rian\n{base_sql}"
        )


def test_duplicate_malformed_number_is_rejected_unless_query_renumbers(spark):
    rows = [{"session_id": "s", "mosqnum": "stuck"}] * 2
    renumber_sql = "SELECT coalesce(repeat_position, as_integer(mosqnum)) AS number FROM numbered_ento_mosquito"
    assert collect_cast_rejects(spark, MOSQUITO, rows, renumber_sql) == []
    assert (
        len(
            collect_cast_rejects(
                spark,
                MOSQUITO,
                rows,
                "SELECT as_integer(mosqnum) AS number FROM silver_ento_mosquito",
            )
        )
        == 2
    )


@pytest.mark.parametrize(
    "argument", ["from_a_subquery", "max(rain)", "lag(rain) OVER (ORDER BY hhid)"]
)
def test_warns_when_cast_cannot_be_evaluated_per_source_row(spark, caplog, argument):
    query = f"SELECT as_integer({argument}) AS result FROM silver_ento_collection"
    assert extract_casts(spark, {"odd": query})[COLLECTION] == []
    assert (
        f"odd.sql: what as_integer({argument}) loses cannot be listed."
        in caplog.messages
    )
