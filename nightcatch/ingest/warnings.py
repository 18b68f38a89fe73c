"""Ingestion warnings and errors. Most functions take the output of ``sources.archives.unpack_archives``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightcatch.forms import FORMS
from nightcatch.functions.text import sql_literal, number
from nightcatch.operators.frames import union_all
from nightcatch.operators.lookups import anti_join
from nightcatch.quality.catalogue import ERROR, SEVERITY_SQL, WARNING
from nightcatch.sources.archives import (
    IS_ARCHIVE_ROW,
    IS_TABLE_ROW,
    filter_archive_files,
    unpack_archives,
)
from nightcatch.sources.files import ORIGIN_COLUMNS

UNLISTABLE_FOLDER_CHECK = "unlistable_folder"

# Tables that tablets are known to deliver but the study does not load.
UNSUPPORTED_TABLES = ("larvae",)

# Projection for ``unpack_archives`` when only each table's column names and row count are needed.
TABLES_ONLY_PROJECTION = dict.fromkeys(
    [*(form.name for form in FORMS), *UNSUPPORTED_TABLES], ()
)

# Projection for ``unpack_archives`` when its output is passed to :func:`count_records_by_country`.
COUNTRY_COLUMN = "countrycode"
COUNTRY_ONLY_PROJECTION = {form.name: [COUNTRY_COLUMN] for form in FORMS}
_HAS_COUNTRY_COLUMN = f"array_contains(columns, '{COUNTRY_COLUMN}')"


def build_archive_warnings(unpacked_df: DataFrame) -> DataFrame:
    """Return a warning for each unreadable archive, unsupported table and form with schema drift.

    Origin columns are passed through if the input has them.
    """
    declared_sql = _lookup_by_table_sql({form.name: form.declared for form in FORMS})
    check_name_sql = f"""CASE
        WHEN problem IS NOT NULL THEN fault
        WHEN table_name IN ({", ".join(map(sql_literal, UNSUPPORTED_TABLES))}) THEN 'unsupported_table'
        WHEN size(extra_columns) + size(missing_columns) > 0 THEN 'schema_drift'
    END"""
    detail_sql = """concat(file_name, CASE
        WHEN problem IS NOT NULL THEN concat(' cannot be read: ', problem)
        WHEN check_name = 'unsupported_table' THEN concat(' holds a table ', table_name, ', which is not loaded')
        ELSE concat(' holds ', table_name, ' with ', string(extra_columns), ' and without ', string(missing_columns))
    END, '.')"""
    return (
        unpacked_df.where(f"{IS_ARCHIVE_ROW} OR {IS_TABLE_ROW}")
        .selectExpr(
            "*",
            f"coalesce(sort_array(array_except(columns, {declared_sql})), array()) AS extra_columns",
            f"coalesce(sort_array(array_except({declared_sql}, columns)), array()) AS missing_columns",
        )
        .selectExpr("*", f"{check_name_sql} AS check_name")
        .where("check_name IS NOT NULL")
        .selectExpr(
            "file_name",
            "check_name",
            f"nvl2(problem, '{ERROR}', '{WARNING}') AS severity",
            "coalesce(table_name, 'archive') AS field",
            "coalesce(row_count, 1) AS record_count",
            "extra_columns",
            "missing_columns",
            f"{detail_sql} AS detail",
            *(name for name in ORIGIN_COLUMNS if name in unpacked_df.columns),
        )
    )


def build_empty_selection_warning(
    selected_df: DataFrame, expected_df: DataFrame | None = None
) -> DataFrame:
    """Return one warning if ``selected_df`` has no files, which usually means that uploads have stopped arriving.

    Args:
        expected_df: Expected countries and communities. If given, return a warning for each one that has no files.
    """
    if expected_df is None:
        missing_df = selected_df.groupBy().count().where("count = 0").drop("count")
    else:
        missing_df = anti_join(
            expected_df.select(*ORIGIN_COLUMNS).distinct(), selected_df, ORIGIN_COLUMNS
        )
    return _build_folder_warnings(
        missing_df, "no_new_files", WARNING, "'The drop folder holds no archive.'"
    )


def build_upload_warnings(uploads_df: DataFrame) -> DataFrame:
    """Return all warnings for the uploaded files, by origin. Empty input yields one warning with a blank origin."""
    archives_df = filter_archive_files(
        uploads_df.select("file_name", *ORIGIN_COLUMNS, "content")
    )
    blank_origin_df = (
        uploads_df.groupBy()
        .count()
        .where("count = 0")
        .select(*(F.lit("").alias(name) for name in ORIGIN_COLUMNS))
    )
    no_files_df = build_empty_selection_warning(
        archives_df, uploads_df.select(*ORIGIN_COLUMNS).unionByName(blank_origin_df)
    )
    return build_archive_warnings(
        unpack_archives(archives_df, TABLES_ONLY_PROJECTION)
    ).unionByName(no_files_df)


def build_listing_errors(listing_df: DataFrame) -> DataFrame:
    """Return an error for each folder that ``sources.files.list_folders`` could not list."""
    detail_sql = "concat(file_path, ' cannot be listed: ', problem, '.')"
    return _build_folder_warnings(
        listing_df.where("problem IS NOT NULL"),
        UNLISTABLE_FOLDER_CHECK,
        ERROR,
        detail_sql,
    )


def find_missing_required_columns(unpacked_df: DataFrame) -> DataFrame:
    """Return the required columns missing from delivered tables. Once loaded, they would look like blank answers."""
    required_sql = _lookup_by_table_sql({form.name: form.required for form in FORMS})
    return (
        unpacked_df.where(IS_TABLE_ROW)
        .selectExpr(
            "*",
            f"explode(array_except({required_sql}, columns)) AS field",
            "'missing_column' AS check_name",
        )
        .selectExpr(
            "file_name",
            "table_name AS form",
            "field",
            "check_name",
            f"{SEVERITY_SQL} AS severity",
            "row_count AS record_count",
        )
    )


def count_records_by_country(unpacked_df: DataFrame, country_code: int) -> DataFrame:
    """Count the records that a filter on ``country_code`` would keep and drop, per archive and form."""
    kept_count_sql = f"size({country_filter_sql(country_code)})"
    return (
        unpacked_df.where("records IS NOT NULL")
        .groupBy(
            "file_name",
            F.expr("table_name AS form"),
            F.expr(f"{_HAS_COUNTRY_COLUMN} AS has_countrycode"),
        )
        .agg(
            F.expr(f"sum({kept_count_sql}) AS kept_rows"),
            F.expr(f"sum(size(records) - {kept_count_sql}) AS dropped_rows"),
        )
    )


def country_filter_sql(country_code: int) -> str:
    """Return SQL that filters ``records`` to those whose last value, the country, equals ``country_code``.

    All records are kept if the table has no country column.
    """
    matches_country = f"{number.sql('element_at(record, -1)')} = {int(country_code)}"
    return f"IF({_HAS_COUNTRY_COLUMN}, filter(records, record -> {matches_country}), records)"


def append_warnings(
    report_df: DataFrame, warning_dfs: Sequence[DataFrame]
) -> DataFrame:
    """Union the quality report with the ingestion warnings, filling missing columns with null."""
    return union_all([report_df, *warning_dfs], fill_missing=True)


def _build_folder_warnings(
    folders_df: DataFrame, check_name: str, severity: str, detail_sql: str
) -> DataFrame:
    return folders_df.selectExpr(
        "'' AS file_name",
        f"'{check_name}' AS check_name",
        f"'{severity}' AS severity",
        "'archive' AS field",
        "0L AS record_count",
        "CAST(array() AS ARRAY<STRING>) AS extra_columns",
        "CAST(array() AS ARRAY<STRING>) AS missing_columns",
        f"{detail_sql} AS detail",
        *(name for name in ORIGIN_COLUMNS if name in folders_df.columns),
    )


def _lookup_by_table_sql(columns_by_table: Mapping[str, Sequence[str]]) -> str:
    entries = ", ".join(
        f"{sql_literal(table)}, array({', '.join(map(sql_literal, names))})"
        for table, names in columns_by_table.items()
    )
    return f"try_element_at(map({entries}), table_name)"
