"""Build the gold tables from a folder of SQL files.

A file can read:

* ``silver_FORM``, a silver table;
* ``numbered_FORM``, for mosquitoes and persons: the silver table plus ``repeat_position``, which is the row number
  within the session, ordered by entry time, if the serial number is duplicated in that session, and null otherwise;
* ``gold_NAME``, the result of a file that sorts earlier by name.

It can call ``as_day``, ``as_integer`` and ``as_decimal``, which return null for text in any other format. The cast
rejects are derived from these calls; see :mod:`nightcatch.gold.casts`.
"""

from __future__ import annotations

import threading
from collections.abc import Mapping
from functools import partial
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightcatch.forms import FORMS_BY_NAME, Form
from nightcatch.functions.text import (
    DATE_PATTERN,
    INTEGER_PATTERN,
    day,
    decimal,
    integer,
    sql_literal,
)
from nightcatch.gold.rejects import REJECT_COUNTS, REJECTS, cast_rejects, count_rejects
from nightcatch.operators.frames import conform_to_schema
from nightcatch.operators.positions import with_row_number_for_duplicates
from nightcatch.sources.lake import Lake
from nightcatch.sources.layers import Version
from nightcatch.sources.sql_files import SqlFolder, read_sql_files, run_query
from nightcatch.sources.workspace import scratch_space

STANDARD_TRANSFORMS = resources.files(__package__) / "transforms"

# The SQL functions are session-scoped, so strict and lenient builds must not be planned concurrently.
_PLANNING_LOCK = threading.Lock()


def rebuild_gold(
    lake: Lake,
    transforms: SqlFolder = STANDARD_TRANSFORMS,
    *,
    strict: bool = False,
    rejects: bool = False,
) -> Version:
    """Run the SQL files against silver and atomically replace their output tables.

    The quality report and its metrics are retained until their own stage replaces them.

    Args:
        strict: Fail on invalid calendar dates and 32-bit integer overflow instead of returning null.
        rejects: Also write tables of the values that fail to cast and their counts (:mod:`nightcatch.gold.rejects`).
    """
    queries = read_sql_files(lake.spark, transforms)
    if not queries:
        raise FileNotFoundError(f"There is no SQL file in {transforms}")
    silver = lake.silver.current()
    with scratch_space(lake.spark), lake.gold.change() as gold:
        forms = silver.forms()
        gold.replace_group(
            "transforms", build_gold_tables(lake.spark, queries, forms, strict=strict)
        )
        gold.replace_group(
            "rejects",
            {REJECTS: cast_rejects(lake.spark, queries, forms)} if rejects else {},
        )
        gold.replace_group(
            "reject_counts",
            {REJECT_COUNTS: count_rejects(gold.read(REJECTS))} if rejects else {},
        )
        gold.notes["silver"] = silver.number
    return gold


def build_gold_tables(
    spark: SparkSession,
    queries: Mapping[str, str],
    silver: Mapping[Form, DataFrame],
    *,
    strict: bool = False,
) -> dict[str, DataFrame]:
    """Return each query's result by name. A table named after a form is conformed to that form's gold schema."""
    inputs, tables = {}, {}
    for form, df in silver.items():
        inputs[f"silver_{form.name}"] = partial(silver.get, form)
        if form.serial_column:
            inputs[f"numbered_{form.name}"] = partial(with_repeat_position, form, df)
    with _PLANNING_LOCK:
        _register_sql_functions(spark, strict)
        for name, query in queries.items():
            df = run_query(spark, query, inputs)
            if name in FORMS_BY_NAME:
                schema = FORMS_BY_NAME[name].gold_schema
                df = conform_to_schema(df.selectExpr(*schema.names), schema)
            tables[name] = df
            inputs[f"gold_{name}"] = partial(tables.get, name)
    return tables


def typed(form: Form, silver: DataFrame) -> DataFrame:
    """Apply a form's standard SQL transform. Lineage columns missing from ``silver`` are filled with null."""
    spark = silver.sparkSession
    query = read_sql_files(spark, STANDARD_TRANSFORMS)[form.name]
    return build_gold_tables(
        spark, {form.name: query}, {form: conform_to_schema(silver, form.schema)}
    )[form.name]


def with_repeat_position(form: Form, silver: DataFrame) -> DataFrame:
    """Add ``repeat_position``. This is done outside the SQL files, where a skewed session would run in a single task."""
    entry_order = map(
        F.asc_nulls_last, dict.fromkeys(["starttime", "uniqueid", *form.columns])
    )
    return with_row_number_for_duplicates(
        silver, ["session_id"], form.serial_column, list(entry_order), "repeat_position"
    )


def summarize_date_coverage(form: Form, gold_df: DataFrame) -> DataFrame:
    """Summarize a gold table in one row: row counts, date range, and the count of well-formed but invalid dates."""
    parsed_date_column = form.derived[0][0]
    return gold_df.selectExpr(
        f"{sql_literal(form.name)} AS form",
        "count(*) AS row_count",
        f"count({parsed_date_column}) AS dated_rows",
        f"count_if({parsed_date_column} IS NULL AND {form.date_column} RLIKE r'{DATE_PATTERN}') AS impossible_dates",
        f"min({parsed_date_column}) AS first_date",
        f"max({parsed_date_column}) AS last_date",
    )


def _register_sql_functions(spark: SparkSession, strict: bool) -> None:
    for name, sql_type, parser, strict_pattern in (
        ("as_day", "DATE", day, DATE_PATTERN),
        ("as_integer", "INT", integer, INTEGER_PATTERN),
        ("as_decimal", "DOUBLE", decimal, None),
    ):
        body = parser.sql("typed")
        if strict and strict_pattern:
            error_sql = f"raise_error('Not a valid {sql_type}: ' || typed)"
            body = f"coalesce({body}, IF(typed RLIKE r'{strict_pattern}', {error_sql}, NULL))"
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(typed STRING) RETURNS {sql_type} RETURN {body}"
        )
