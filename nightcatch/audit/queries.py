"""Audit queries that run against a study folder."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from nightcatch.audit import logs, uploads
from nightcatch.cleaning.layer import rebuild_silver
from nightcatch.forms import COLLECTION, FORMS, HOUSEHOLD, MOSQUITO
from nightcatch.gold.layer import rebuild_gold
from nightcatch.gold.publish import publish
from nightcatch.operators.frames import union_all
from nightcatch.protocol import SEASON_2026, Protocol
from nightcatch.session import run_concurrently
from nightcatch.sources.lake import Lake
from nightcatch.sources.study import Study


def audit_row_counts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build and publish all layers, log their row counts, and compare them with the study's previous counts.

    If the lake has no row count log yet, it is seeded with a copy of the study's log.
    """
    study = Study(spark, folder)
    lake = Lake.over(study, output)
    rebuild_silver(lake, study.rules())
    rebuild_gold(lake)
    publish(lake)
    study.row_count_log().write.mode("ignore").parquet(lake.row_count_log)
    return logs.log_row_counts(lake, str(uuid.uuid4()), datetime.now(timezone.utc))


def audit_count_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return all logged row counts, flagging sharp drops and mismatches between layers."""
    return logs.build_count_history(Study(spark, folder).row_count_log())


def audit_stage_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Report which stages of each logged run succeeded, failed or were skipped."""
    return logs.summarize_stages(Study(spark, folder).run_log())


def raw_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate IDs and barcodes per site in the raw data, with example values."""
    study = Study(spark, folder)
    form_keys = [
        (form, form.physical_key) for form in (COLLECTION, MOSQUITO, HOUSEHOLD)
    ]
    form_keys.append((MOSQUITO, MOSQUITO.logical_key))
    return union_all(
        uploads.summarize_duplicate_keys(form, study.raw(form), key)
        for form, key in form_keys
    )


def record_edit_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the field-level changes between successive uploads of each record."""
    study = Study(spark, folder)
    return union_all(
        run_concurrently(
            spark, lambda form: uploads.build_edit_history(form, study.raw(form)), FORMS
        )
    )


def upload_delays(
    spark: SparkSession, folder: str, protocol: Protocol = SEASON_2026
) -> DataFrame:
    """Summarize the delay to first upload for collection and household records, per site."""
    study = Study(spark, folder)
    delays = union_all(
        uploads.compute_first_upload_delays(form, study.raw(form))
        for form in (COLLECTION, HOUSEHOLD)
    )
    return uploads.summarize_delays(delays, protocol)


def barcode_conflict_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return groups of mosquito records connected by reused or shifted barcodes."""
    return uploads.find_barcode_conflicts(Study(spark, folder).raw(MOSQUITO))


def approx_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return null, blank and approximate distinct counts for every raw column."""
    study = Study(spark, folder)
    return union_all(uploads.profile_columns(form, study.raw(form)) for form in FORMS)
