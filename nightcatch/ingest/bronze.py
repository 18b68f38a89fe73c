"""Load archives into bronze, storing each record as strings in its form's declared columns, plus lineage columns."""

from __future__ import annotations

import operator
import posixpath
import uuid
from collections.abc import Mapping
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightcatch.forms import FORMS, LINEAGE_COLUMNS, Form
from nightcatch.functions.text import is_blank, sql_literal
from nightcatch.ingest.warnings import (
    COUNTRY_COLUMN,
    TABLES_ONLY_PROJECTION,
    build_archive_warnings,
    country_filter_sql,
)
from nightcatch.operators.frames import union_all
from nightcatch.operators.lookups import anti_join
from nightcatch.session import run_concurrently, get_size_limit
from nightcatch.sources.archives import (
    IS_ARCHIVE_ROW,
    unpack_archives,
    with_upload_metadata,
)
from nightcatch.sources.files import ORIGIN_COLUMNS, copy_files
from nightcatch.sources.lake import Lake
from nightcatch.sources.layers import Transaction, Version, read_parquet_paths
from nightcatch.sources.workspace import materialize, scratch_space

MANIFEST_TABLE = "manifest"

# Identifies an archive across communities, since two communities may use the same device number.
ARCHIVE_KEY = ("file_name", *ORIGIN_COLUMNS)


def rebuild_bronze(
    lake: Lake,
    files: DataFrame,
    extracted_at: datetime | None = None,
    country_code: int | None = None,
) -> Version:
    """Overwrite bronze with the archives in ``files``, an upload folder listing.

    Args:
        extracted_at: The load time for all archives, defaulting to now. Cleaning breaks ties by file name, so the
            result does not depend on task order.
        country_code: If given, filter out records with any other ``countrycode``. Such records come from tablets
            reused across studies. Tables without the column are loaded unfiltered.
    """
    return _load_archives(
        lake,
        _with_lineage(files, _load_time_sql(extracted_at)),
        country_code,
        from_scratch=True,
    )


def append_to_bronze(
    lake: Lake,
    files: DataFrame,
    extracted_at: datetime | None = None,
    country_code: int | None = None,
    *,
    per_community: bool = False,
    as_uploaded: bool = False,
) -> Version:
    """Append the archives that are not yet in the manifest.

    Records and manifest are committed atomically, so each archive is loaded exactly once even if the load is
    interrupted or retried.

    Args:
        per_community: Treat archives with the same name from different communities as distinct.
        as_uploaded: Use each archive's upload time as its ``extracted_at``, which makes the cleaning result
            independent of load order.
    """
    bronze = lake.bronze.current()
    if MANIFEST_TABLE in bronze.tables:
        files = anti_join(
            files,
            bronze.read(MANIFEST_TABLE),
            ARCHIVE_KEY if per_community else ["file_name"],
        )
    archives_df = _with_lineage(
        files, "uploaded_at" if as_uploaded else _load_time_sql(extracted_at)
    )
    return _load_archives(lake, archives_df, country_code, from_scratch=False)


def backfill_manifest(lake: Lake) -> DataFrame:
    """Add manifest entries for rows written to bronze outside a regular load, and return the manifest.

    These rows are scanned only once. After that the manifest is the source of truth, so the form tables need no scan.
    """
    snapshot = lake.bronze.current()
    load_dirs = set(map(posixpath.dirname, snapshot.paths(MANIFEST_TABLE)))
    listed_paths = snapshot.notes.get("listed_paths", [])
    paths = (path for form in FORMS for path in snapshot.paths(form.name))
    unlisted_paths = [
        path
        for path in paths
        if posixpath.dirname(path) not in load_dirs and path not in listed_paths
    ]
    if unlisted_paths or not load_dirs:
        unlisted_df = read_parquet_paths(
            lake.spark, unlisted_paths, FORMS[0].schema[-len(LINEAGE_COLUMNS) :]
        )
        lineage_df = (
            unlisted_df.distinct()
            .groupBy(*ARCHIVE_KEY)
            .agg(F.max(F.struct(*LINEAGE_COLUMNS)).alias("lineage"))
        )
        entries_df = lineage_df.selectExpr(
            "lineage.*", "timestamp(NULL) AS last_modified", "true AS loaded"
        )
        with lake.bronze.change() as bronze:
            bronze.append(
                MANIFEST_TABLE,
                anti_join(
                    entries_df,
                    snapshot.read(MANIFEST_TABLE, entries_df.schema),
                    ARCHIVE_KEY,
                ),
            )
            bronze.notes["listed_paths"] = [*listed_paths, *unlisted_paths]
    return lake.bronze.current().read(MANIFEST_TABLE)


def read_all_records(layer: Version, *lineage_columns: str) -> DataFrame:
    """Read all six forms of a layer into one DataFrame using :func:`union_forms`."""
    return union_forms(layer.forms(), *lineage_columns)


def union_forms(forms: Mapping[Form, DataFrame], *shared_columns: str) -> DataFrame:
    """Union forms into a DataFrame of ``form``, the shared columns, and the declared columns as a ``field_values`` array."""
    return union_all(
        df.selectExpr(
            f"{sql_literal(form.name)} AS form",
            *shared_columns,
            f"array({', '.join(form.declared)}) AS field_values",
        )
        for form, df in forms.items()
    )


def count_records_per_archive(bronze: Version) -> DataFrame:
    """Return the loaded ``row_count`` and ``distinct_ids`` for each archive and form."""
    ids_df = union_all(
        df.select("file_name", F.lit(form.name).alias("form"), "uniqueid")
        for form, df in bronze.forms().items()
    )
    distinct_ids = F.count_distinct(F.when(~is_blank("uniqueid"), F.col("uniqueid")))
    return ids_df.groupBy("file_name", "form").agg(
        F.count("*").alias("row_count"), distinct_ids.alias("distinct_ids")
    )


def _load_archives(
    lake: Lake, archives_df: DataFrame, country_code: int | None, *, from_scratch: bool
) -> Version:
    projection = TABLES_ONLY_PROJECTION | {
        form.name: [*form.declared, COUNTRY_COLUMN] for form in FORMS
    }
    # Commit the warnings after bronze, so that a failed load changes neither.
    with scratch_space(lake.spark), lake.warnings.change() as warnings:
        # Partition by table, so that each archive is opened once and each form reads only its own records.
        unpacked = materialize(unpack_archives(archives_df, projection), "table_name")
        readable_df = unpacked.where(f"{IS_ARCHIVE_ROW} AND problem IS NULL")
        record_issues = partial(
            _record_ingest_issues, lake, warnings, unpacked, from_scratch
        )
        if not from_scratch and readable_df.isEmpty():
            record_issues()
            return lake.bronze.current()
        tables = {
            form.name: _extract_form_records(unpacked, form, country_code)
            for form in FORMS
        }
        tables[MANIFEST_TABLE] = readable_df.selectExpr(
            *LINEAGE_COLUMNS, "last_modified", "true AS loaded"
        )
        with lake.bronze.change(from_scratch=from_scratch) as bronze:
            append_tasks = [
                partial(bronze.append, name, df) for name, df in tables.items()
            ]
            run_concurrently(lake.spark, operator.call, [record_issues, *append_tasks])
    return bronze


def _record_ingest_issues(
    lake: Lake, warnings: Transaction, unpacked: DataFrame, from_scratch: bool
) -> None:
    """Quarantine unreadable archives and replace the stored warnings for every processed archive."""
    processed_df = unpacked.where(IS_ARCHIVE_ROW)
    target_sql = f"{sql_literal(lake.quarantine)} || '/' || relative_path AS target"
    copy_files(
        processed_df.where("problem IS NOT NULL").selectExpr("file_path", target_sql)
    )
    warnings_df = build_archive_warnings(unpacked)
    if from_scratch:
        warnings.replace("bronze", warnings_df)
    else:
        warnings.declare("bronze", warnings_df.schema)
        warnings.upsert(
            "bronze", warnings_df, ["file_name", *ORIGIN_COLUMNS], replaced=processed_df
        )
        warnings.compact(get_size_limit(lake.spark, "uncompactedBatches"))


def _load_time_sql(extracted_at: datetime | None) -> str:
    return f"TIMESTAMP_LTZ '{(extracted_at or datetime.now(timezone.utc)).astimezone(timezone.utc).isoformat()}'"


def _with_lineage(files: DataFrame, extracted_at: str) -> DataFrame:
    """Filter the files to archives and add lineage columns. ``extracted_at`` is a SQL expression for the load time."""
    # Derive each archive's ID from a single per-load UUID, so that task retries produce the same IDs.
    digest = f"md5('{uuid.uuid4()}' || file_path)"
    archives_df = with_upload_metadata(files).where("uploaded_at IS NOT NULL")
    return archives_df.selectExpr(
        f"regexp_replace({digest}, '(.{{8}})(.{{4}})(.{{4}})(.{{4}})(.*)', '$1-$2-$3-$4-$5') AS run_uuid",
        "file_name",
        "file_path",
        "country",
        "community",
        f"{extracted_at} AS extracted_at",
        "last_modified",
        "relative_path",
    )


def _extract_form_records(
    unpacked: DataFrame, form: Form, country_code: int | None
) -> DataFrame:
    records_sql = (
        "records" if country_code is None else country_filter_sql(country_code)
    )
    return (
        unpacked.where(f"table_name = {sql_literal(form.name)}")
        .selectExpr(f"explode({records_sql}) AS record", *LINEAGE_COLUMNS)
        .selectExpr(
            *(f"record[{index}] AS {name}" for index, name in enumerate(form.declared)),
            *LINEAGE_COLUMNS,
        )
    )
