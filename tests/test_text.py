"""The readers of typed-in text. The odd spellings here are corrupted on purpose."""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from nightcatch.functions import hours, text
from tests.support import make_df

SIX_PM = datetime(2026, 5, 4, 18, tzinfo=timezone.utc)
CASES = {
    "trimmed": {
        None: None,
        " a b\t\n": "a b",
        "\N{NO-BREAK SPACE}a\N{IDEOGRAPHIC SPACE}": "a",
        "\x1fa": "\x1fa",
    },
    "is_blank": {
        None: True,
        "": True,
        " \r\n\N{EM SPACE}": True,
        "n/a": False,
        "\N{ZERO WIDTH SPACE}": False,
    },
    "tidied": {None: "", " CÔTE ": "cÔte"},
    "number": {
        **{
            "5": 5.0,
            " 05 ": 5.0,
            "+5.0": 5.0,
            ".5": 0.5,
            "5.": 5.0,
            "5e0": 5.0,
            "5\n": 5.0,
            "-1E-2": -0.01,
        },
        **dict.fromkeys(
            [
                None,
                "",
                ".",
                "5d",
                "3,5",
                "NaN",
                "inf",
                "1e999",
                "0x10",
                "5 5",
                "\N{FULLWIDTH DIGIT THREE}",
            ]
        ),
    },
    "truncated": {"2.9": 2.0, "-2.9": -2.0, "1e30": 1e30, "x": None},
    "integer": {
        **{"02": 2, "-9": -9, "2147483647": 2147483647, "0" * 30 + "7": 7},
        **dict.fromkeys([None, " 5", "5\n", "5.0", "+5", "2147483648"]),
    },
    "decimal": {
        "40": 40.0,
        "-40.5": -40.5,
        **dict.fromkeys(["40.", ".5", "40,0", "40%", " 40", "4e1"]),
    },
    "day": {
        **dict.fromkeys(
            ["2026-05-04", "2026-05-04T23:00:00-11:00", "2026-05-04x"], date(2026, 5, 4)
        ),
        **dict.fromkeys(
            [
                None,
                "2026",
                "2026-06-31",
                "2026-5-4",
                " 2026-05-04",
                "04/05/2026",
                "0000-01-01",
            ]
        ),
    },
    "instant": {
        **dict.fromkeys(
            [
                "2026-05-04 18:00:00",
                "2026-05-04T18:00:00.000Z",
                "2026-05-04T21:00:00+03:00",
            ],
            SIX_PM,
        ),
        "2026-05-04": SIX_PM.replace(hour=0),
        "2026-05-04T18:00:00.25": SIX_PM.replace(microsecond=250_000),
        **dict.fromkeys(
            [
                None,
                "2026-05-04 18:00",
                "2026-05-04 24:00:00",
                "2026-02-30 10:00:00",
                "2026-05-04Z",
                "now",
            ]
        ),
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("reader", CASES)
def test_parser_returns_expected_values(spark, configure, reader, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    df = make_df(
        spark, "typed string", *((raw_value,) for raw_value in CASES[reader])
    ).repartition(1)
    parsed = (
        df.select("typed", getattr(text, reader)("typed").alias("value"))
        .toArrow()
        .to_pydict()
    )
    assert dict(zip(parsed["typed"], parsed["value"])) == CASES[reader]


def test_parsers_handle_very_long_strings(spark):
    df = make_df(spark, "typed string", ("1" * 200_000 + "x",), (" " * 200_000 + "x",))
    assert df.select(
        text.number("typed"), text.integer("typed"), text.is_blank("typed")
    ).distinct().collect() == [(None, None, False)]


def test_sql_literal_escapes_quotes_backslashes_and_variables(spark):
    raw_value = "it's \\n a \\'test\\ of ${spark.master}"
    assert (
        spark.range(1).select(F.expr(text.sql_literal(raw_value))).first()[0]
        == raw_value
    )


def test_encode_night_hours_parses_each_hour_as_a_number(spark):
    codes = ("1", " 02", "3.0", "-6", "-6.0", "7", "4.5", None, "x")
    columns = [f"hour{i}" for i in range(len(codes))]
    df = make_df(spark, ", ".join(f"{name} string" for name in columns), codes).select(
        hours.encode_night_hours(columns)
    )
    assert df.first()[0] == "123nnxx__"
