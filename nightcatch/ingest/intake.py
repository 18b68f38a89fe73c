"""Ingest the drop folders of several communities in one job and report the outcome for every file."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nightcatch.forms import FORMS
from nightcatch.ingest.bronze import ARCHIVE_KEY, append_to_bronze, backfill_manifest
from nightcatch.ingest.pickup import Pickup, landing_folder, pick_up
from nightcatch.ingest.warnings import UNLISTABLE_FOLDER_CHECK
from nightcatch.operators.frames import union_all
from nightcatch.sources.files import UploadFolder
from nightcatch.sources.lake import Lake
from nightcatch.sources.layers import Version, read_parquet_paths
from nightcatch.sources.workspace import scratch_space

INTAKE_REPORT = "intake"


def run_intake(
    lake: Lake,
    drop_folders: Sequence[UploadFolder],
    extracted_at: datetime | None = None,
    country_code: int | None = None,
) -> DataFrame:
    """Pick up each community's folder, append the accepted archives to bronze, and write and return the report.

    Folders are independent: file names and devices are scoped to their community, and a folder that cannot be listed
    is reported while the others load. The job is idempotent, so it can be rerun after an interruption at any point.

    Returns:
        One row per ``country``, ``community`` and ``file_name``, with the file's ``status``, the number of ``records``
        this call loaded from it, and the names of its ``warnings``. A row with an empty file name represents a folder,
        with status 'none' if it has no archives and 'failed' if it could not be listed.
    """
    with scratch_space(lake.spark):
        pickup = pick_up(
            lake,
            drop_folders,
            backfill_manifest(lake),
            [(folder.country, folder.community) for folder in drop_folders],
        )
        before = lake.bronze.current()
        landed_df = landing_folder(lake, drop_folders[0]).list(lake.spark)
        after = append_to_bronze(
            lake, landed_df, extracted_at, country_code, per_community=True
        )
        report_df = _aggregate_file_outcomes(
            pickup,
            _get_newly_loaded_archives(before, after),
            lake.warnings.current().read("bronze"),
        )
        return lake.keep_report(INTAKE_REPORT, report_df)


def _get_newly_loaded_archives(before: Version, after: Version) -> DataFrame:
    paths = [
        path
        for form in FORMS
        for path in set(after.paths(form.name)) - set(before.paths(form.name))
    ]
    return read_parquet_paths(
        after.spark, paths, StructType([FORMS[0].schema[name] for name in ARCHIVE_KEY])
    )


def _aggregate_file_outcomes(
    pickup: Pickup, new_records_df: DataFrame, load_warnings_df: DataFrame
) -> DataFrame:
    """Union statuses, warnings and new records and aggregate per file. This takes one shuffle; joins would take several."""
    folder_status = f"IF(file_name = '', IF(check_name = '{UNLISTABLE_FOLDER_CHECK}', 'failed', 'none'), NULL) AS status"
    input_dfs = [
        pickup.files.select(*ARCHIVE_KEY, "status"),
        pickup.warnings.selectExpr(*ARCHIVE_KEY, "check_name", folder_status),
        load_warnings_df.select(*ARCHIVE_KEY, "check_name"),
        new_records_df.withColumn("record", F.lit(True)),
    ]
    was_processed = "status NOT IN ('ignored', 'superseded', 'present') OR records > 0"
    return (
        union_all(input_dfs, fill_missing=True)
        .groupBy("country", "community", "file_name")
        .agg(
            F.min("status").alias("status"),
            F.count("record").alias("records"),
            F.sort_array(F.collect_set("check_name")).alias("warnings"),
        )
        .where("status IS NOT NULL")
        .withColumn("warnings", F.expr(f"IF({was_processed}, warnings, array())"))
    )
