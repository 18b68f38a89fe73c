"""Reconcile tablet uploads with the silver layer to trace the outcome of every delivered record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightcatch.forms import FORMS
from nightcatch.functions.text import is_blank
from nightcatch.ingest.bronze import read_all_records
from nightcatch.operators.frames import union_all
from nightcatch.operators.lookups import with_child_count
from nightcatch.operators.positions import apply_by_group_size
from nightcatch.sources.archives import filter_archive_files, unpack_archives
from nightcatch.sources.lake import Lake
from nightcatch.sources.layers import Version
from nightcatch.sources.workspace import materialize, scratch_space

TRACE_REPORT = "record_trace"

_RECORD_KEY = ["form", "uniqueid"]

_OUTCOME_SQL = """CASE
    WHEN uniqueid = '' THEN 'no_id'
    WHEN silver_rows > 0 THEN 'kept'
    WHEN bronze_rows = 0 THEN 'not_loaded'
    WHEN exclusion_rows > 0 THEN 'excluded'
    ELSE 'displaced'
END"""


def trace_records(lake: Lake, uploads: DataFrame, rules: DataFrame) -> DataFrame:
    """Write and return the outcome (``fate``), file count, and bronze and silver row counts for each form and ID.

    A record counts as delivered if it appears in bronze or in any readable archive, accepted or not. Blank IDs are
    normalized to ''. Nothing is ingested or quarantined, and only IDs are read from the archives.

    Args:
        uploads: A file listing of the drop folders.
    """
    unpacked = unpack_archives(
        filter_archive_files(uploads), {form.name: ["uniqueid"] for form in FORMS}
    )
    uploaded_ids = unpacked.selectExpr(
        "table_name AS form", "explode(flatten(records)) AS uniqueid", "file_name"
    )
    exclusions = rules.where("kind = 'exclusion'").selectExpr(
        "form", "uniqueid", "string(NULL) AS file_name"
    )
    ids_by_source = {
        "bronze": _select_record_ids(lake.bronze.current()),
        "silver": _select_record_ids(lake.silver.current()),
        "exclusion": exclusions,
    }

    def count_occurrences(occurrences: DataFrame) -> DataFrame:
        # The distinct file count takes two shuffles, the first by file, so no single task gets all rows of a hot key.
        return occurrences.groupBy(*_RECORD_KEY).agg(
            F.count_distinct("file_name").alias("files"),
            F.max("file_name").alias("last_file"),
            *(
                F.expr(f"count_if(place = '{name}') AS {name}_rows")
                for name in ids_by_source
            ),
        )

    def count_with_single_shuffle(occurrences: DataFrame) -> DataFrame:
        return count_occurrences(occurrences.repartition(*_RECORD_KEY))

    with scratch_space(lake.spark):
        all_sources = ids_by_source | {"": materialize(uploaded_ids, dense=True)}
        occurrences = union_all(
            df.withColumn("place", F.lit(name)) for name, df in all_sources.items()
        )
        occurrences = occurrences.withColumn(
            "uniqueid", F.expr(f"IF({is_blank.sql('uniqueid')}, '', uniqueid)")
        )
        trace = apply_by_group_size(
            occurrences, _RECORD_KEY, count_with_single_shuffle, count_occurrences
        ).where("files > 0")
        columns = [
            *_RECORD_KEY,
            f"{_OUTCOME_SQL} AS fate",
            "files",
            "last_file",
            "bronze_rows",
            "silver_rows",
        ]
        return lake.keep_report(TRACE_REPORT, trace.selectExpr(*columns))


def with_bronze_row_count(lake: Lake) -> DataFrame:
    """Return every silver row with the number of bronze rows that share its ID, or null if the ID is blank."""
    silver_df = read_all_records(lake.silver.current(), "uniqueid", "file_name")
    counted_df = with_child_count(
        silver_df,
        _select_record_ids(lake.bronze.current()),
        ["form", "uniqueid"],
        "bronze_copies",
    )
    return counted_df.withColumn(
        "bronze_copies", F.when(~is_blank("uniqueid"), F.col("bronze_copies"))
    ).drop("uniqueid")


def _select_record_ids(layer: Version) -> DataFrame:
    return read_all_records(layer, "uniqueid", "file_name").drop("field_values")
