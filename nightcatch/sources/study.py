"""Read a study folder, which holds the raw forms and the study's metadata tables, each as ``NAME.parquet``.

The three manually maintained tables (rules, sites and clusters) may instead be ``NAME.json``, an array of objects.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from nightcatch.forms import Form
from nightcatch.sources.storage import Storage

RULES_SCHEMA = (
    "rule_id bigint, kind string, form string, session_id string, clocation string, correct_session_id string,"
    " uniqueid string, correct_fields array<struct<field: string, value: string>>, note string"
)
SITES_SCHEMA = "mrccode string, site string, aspiration boolean"
CLUSTERS_SCHEMA = "cluster_id string, supervisor string, recipients array<string>, mrc_codes array<string>"
ARCHIVES_SCHEMA = "file_name string, file_path string, country string, community string, last_modified timestamp, content binary"
RUN_LOG_SCHEMA = (
    "run_id string, started_at timestamp, finished_at timestamp, stage string, success boolean,"
    " rows_written bigint, error_text string, duration_s double"
)
ROW_COUNT_LOG_SCHEMA = "run_id string, counted_at timestamp, layer string, table_name string, row_count bigint"


@dataclass(frozen=True)
class Study:
    """Reads the tables of a study folder with their declared schemas. Columns missing from a file are read as null."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return a table's Parquet path."""
        return f"{self.folder}/{table}.parquet"

    def raw(self, form: Form) -> DataFrame:
        """Read a form's raw records, before corrections and deduplication."""
        return self._read(form.name, form.schema)

    def rules(self) -> DataFrame:
        """Read the manual correction and exclusion rules."""
        return self._read_hand_kept("correction_rules", RULES_SCHEMA)

    def sites(self) -> DataFrame:
        """Read the enrolled sites, one row per site code."""
        return self._read_hand_kept("study_sites", SITES_SCHEMA)

    def clusters(self) -> DataFrame:
        """Read the site clusters, each of which gets its own quality report."""
        return self._read_hand_kept("site_clusters", CLUSTERS_SCHEMA)

    def archives(self) -> DataFrame:
        """Read the table of uploaded files, one row per file with its binary content."""
        return self._read("device_archives", ARCHIVES_SCHEMA)

    def run_log(self) -> DataFrame:
        """Read the per-stage log of previous runs."""
        return self._read("run_log", RUN_LOG_SCHEMA)

    def row_count_log(self) -> DataFrame:
        """Read the table row counts recorded after previous runs."""
        return self._read("row_count_log", ROW_COUNT_LOG_SCHEMA)

    def _read(self, table: str, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table))

    def _read_hand_kept(self, table: str, schema: str) -> DataFrame:
        json_path = f"{self.folder}/{table}.json"
        if Storage(self.spark, json_path).exists(json_path):
            return self.spark.read.json(
                json_path, schema, multiLine=True, mode="FAILFAST"
            )
        return self._read(table, schema)
