"""Reports on the uploads stored in a study folder's table of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nightcatch.ingest import warnings
from nightcatch.sources.archives import filter_archive_files, unpack_archives
from nightcatch.sources.study import Study


def ingest_warnings(spark: SparkSession, folder: str) -> DataFrame:
    """Return warnings for corrupt archives, unsupported tables and schema drift, or a warning if there are no archives."""
    archives_df = _read_archives(spark, folder)
    warnings_df = warnings.build_archive_warnings(
        unpack_archives(archives_df, warnings.TABLES_ONLY_PROJECTION)
    )
    return warnings_df.unionByName(
        warnings.build_empty_selection_warning(archives_df)
    ).drop("detail")


def archive_missing_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the required columns that are missing from the uploaded form tables."""
    return warnings.find_missing_required_columns(
        unpack_archives(_read_archives(spark, folder), warnings.TABLES_ONLY_PROJECTION)
    )


def country_filter(
    spark: SparkSession, folder: str, country_code: int = 1
) -> DataFrame:
    """Count the records from the study's country and from other countries, per archive and form."""
    return warnings.count_records_by_country(
        unpack_archives(
            _read_archives(spark, folder), warnings.COUNTRY_ONLY_PROJECTION
        ),
        country_code,
    )


def _read_archives(spark: SparkSession, folder: str) -> DataFrame:
    return filter_archive_files(
        Study(spark, folder).archives().select("file_name", "content")
    )
