"""Stream archives from the upload folder into bronze, and optionally through to silver.

The stream carries only file metadata; tasks open the files. Each path is processed once, so an upload should only get
its final name when it is complete. Spark's file source skips empty files, so a separate scan picks them up when the
query starts and then in one micro-batch per hour.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from nightcatch.cleaning.layer import update_silver
from nightcatch.ingest.bronze import append_to_bronze, backfill_manifest
from nightcatch.sources.files import UploadFolder
from nightcatch.sources.lake import Lake
from nightcatch.sources.storage import Storage
from nightcatch.sources.workspace import materialize_with_metrics, scratch_space
from nightcatch.streaming.batches import start

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_SWEEP_INTERVAL_SECONDS = 3600


def ingest_archives(
    lake: Lake,
    upload_folder: UploadFolder,
    files_per_batch: int | None = None,
    trigger_interval: str | None = None,
    country_code: int | None = None,
) -> StreamingQuery:
    """Append each readable archive to bronze and its manifest exactly once, and quarantine unreadable ones.

    Archives with the same name from different communities are treated as distinct.
    """

    def load_files(files_df: DataFrame) -> None:
        append_to_bronze(lake, files_df, country_code=country_code, per_community=True)

    return _start_archive_stream(
        lake, upload_folder, load_files, files_per_batch, trigger_interval
    )


def clean_archives(
    lake: Lake,
    upload_folder: UploadFolder,
    load_rules: Callable[[], DataFrame],
    files_per_batch: int | None = None,
    trigger_interval: str | None = None,
    country_code: int | None = None,
) -> StreamingQuery:
    """Load archives like :func:`ingest_archives`, and merge each micro-batch into all six silver tables atomically.

    An archive's upload time is used as its load time, so a late archive has the same precedence as if it had arrived
    on time, and the result does not depend on batch order or size. Archives that already have rows in bronze are
    skipped.

    The two layers commit separately and track their own progress: bronze in its manifest, and silver by recording the
    bronze files it has processed. After a failure between the commits, the batch is replayed, the bronze append is a
    no-op, and silver catches up.

    Args:
        load_rules: Returns the correction rules. Called for every micro-batch, so a running stream picks up edits.
    """

    def load_files(files_df: DataFrame) -> None:
        append_to_bronze(
            lake,
            files_df,
            country_code=country_code,
            per_community=True,
            as_uploaded=True,
        )
        update_silver(lake, load_rules())

    backfill_manifest(lake)
    update_silver(lake, load_rules())
    return _start_archive_stream(
        lake, upload_folder, load_files, files_per_batch, trigger_interval
    )


def _start_archive_stream(
    lake: Lake,
    upload_folder: UploadFolder,
    load_files: Callable[[DataFrame], None],
    files_per_batch: int | None,
    trigger_interval: str | None,
) -> StreamingQuery:
    spark, last_sweep_time = lake.spark, 0.0
    root = Storage(spark, upload_folder.path).qualified(upload_folder.path)

    def sweep_empty_files() -> None:
        nonlocal last_sweep_time
        with scratch_space(spark):
            empty_files_df, (file_count,) = materialize_with_metrics(
                upload_folder.list(spark).where("size = 0"), "count(*)"
            )
            if file_count:
                load_files(empty_files_df)
        last_sweep_time = time.monotonic()

    def process_batch(batch_df: DataFrame, _: int) -> None:
        load_files(upload_folder.describe(batch_df))
        if time.monotonic() >= last_sweep_time + _SWEEP_INTERVAL_SECONDS:
            sweep_empty_files()

    sweep_empty_files()
    rate_limit_options = (
        {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    )
    files_df = spark.readStream.load(
        root,
        "binaryFile",
        _FILE_SCHEMA,
        recursiveFileLookup=True,
        maxFileAge="36500d",
        **rate_limit_options,
    )
    metadata_df = files_df.selectExpr(
        f"substr(path, {len(root) + 2}) AS relative_path",
        "modificationTime AS last_modified",
    )
    return start(
        metadata_df, process_batch, f"{lake.bronze.root}/_progress", trigger_interval
    )
