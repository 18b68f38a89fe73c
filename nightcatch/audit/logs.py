"""Append-only run log and row count log. Both grow with the number of runs, not with data volume."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nightcatch.forms import FORMS_BY_NAME
from nightcatch.functions.text import sql_literal
from nightcatch.sources.lake import Lake
from nightcatch.sources.study import ROW_COUNT_LOG_SCHEMA, RUN_LOG_SCHEMA

logger = logging.getLogger(__name__)

# Error text recorded for a stage that was skipped because an upstream stage failed.
SKIPPED = "skipped"

# Alert when a table loses at least this fraction of its rows between two runs.
DROP_ALERT_THRESHOLD = 0.25

# No rows are removed after silver, so these layers must have equal row counts.
_CLEAN_LAYER_ROW_COUNT_SQL = (
    "IF(layer IN ('silver', 'gold', 'stable'), row_count, NULL)"
)


@dataclass(frozen=True)
class StageOutcome:
    """The result of a single stage in a pipeline run.

    Attributes:
        partial: The stage failed on some of its input, but its output is valid, so downstream stages still ran.
    """

    stage: str
    success: bool
    rows_written: int = 0
    error_text: str | None = None
    duration_s: float | None = None
    partial: bool = False


def log_stages(
    lake: Lake,
    run_id: str,
    started_at: datetime,
    finished_at: datetime,
    outcomes: Sequence[StageOutcome],
) -> None:
    """Append one row per stage to the run log."""
    run_metadata = {
        "run_id": run_id,
        "started_at": started_at,
        "finished_at": finished_at,
    }
    _append_to_log(
        lake,
        lake.run_log,
        [run_metadata | asdict(outcome) for outcome in outcomes],
        RUN_LOG_SCHEMA,
    )


def read_run_log(lake: Lake) -> DataFrame:
    """Read all stage entries from the run log."""
    return lake.spark.read.schema(RUN_LOG_SCHEMA).parquet(lake.run_log)


def with_status(run_log: DataFrame) -> DataFrame:
    """Add each stage's ``status``: OK, SKIP or FAIL."""
    status_sql = f"CASE WHEN success THEN 'OK' WHEN error_text = '{SKIPPED}' THEN 'SKIP' ELSE 'FAIL' END"
    return run_log.withColumn("status", F.expr(status_sql))


def summarize_stages(run_log: DataFrame) -> DataFrame:
    """Return deduplicated stage entries with their status, rows written (if successful) and overall ``run_status``."""
    stages = with_status(run_log).selectExpr(
        "run_id", "stage", "status", "IF(success, rows_written, NULL) AS rows_written"
    )
    run_failed = F.expr("bool_or(status = 'FAIL')").over(Window.partitionBy("run_id"))
    return stages.distinct().withColumn(
        "run_status", F.when(run_failed, "FAILED").otherwise("Run complete")
    )


def log_row_counts(lake: Lake, run_id: str, counted_at: datetime) -> DataFrame:
    """Log the row count of each form in each layer, and warn about row count drops and mismatches between layers.

    The counts were captured at write time, so rebuilt tables are not rescanned.

    Returns:
        This run's row counts with their alert flags.
    """
    counts = [
        {
            "run_id": run_id,
            "counted_at": counted_at,
            "layer": layer_name,
            "table_name": form_name,
            "row_count": row_count,
        }
        for layer_name, layer in lake.layers.items()
        for form_name, row_count in layer.current().sizes(FORMS_BY_NAME).items()
    ]
    _append_to_log(lake, lake.row_count_log, counts, ROW_COUNT_LOG_SCHEMA)
    comparison = compare_run_counts(
        lake.spark.read.schema(ROW_COUNT_LOG_SCHEMA).parquet(lake.row_count_log), run_id
    )
    for row in comparison.where("drop_alert OR layer_mismatch").collect():
        table_label = f"{row.layer} {row.table_name}"
        if row.drop_alert:
            logger.warning(
                "%s fell from %d to %d rows.",
                table_label,
                row.previous_count,
                row.row_count,
            )
        if row.layer_mismatch and row.layer != "bronze":
            logger.warning(
                "%s has %d rows, unlike another cleaned layer.",
                table_label,
                row.row_count,
            )
    return comparison


def compare_run_counts(count_log: DataFrame, run_id: str) -> DataFrame:
    """Compare each of a run's row counts with the latest count for the same table from any other run."""
    join_keys = ["layer", "table_name"]
    previous_counts = (
        count_log.where(f"run_id != {sql_literal(run_id)}")
        .groupBy(*join_keys)
        .agg(F.expr("max_by(row_count, struct(counted_at, run_id)) AS previous_count"))
    )
    current_counts = count_log.where(f"run_id = {sql_literal(run_id)}")
    return _with_alerts(current_counts.join(previous_counts, join_keys, "left")).drop(
        "run_id", "drop_fraction"
    )


def build_count_history(count_log: DataFrame) -> DataFrame:
    """Compare every logged row count with the previous one for the same table, and add alert flags."""
    previous_count = F.lag("row_count").over(
        Window.partitionBy("layer", "table_name").orderBy("counted_at", "run_id")
    )
    return _with_alerts(count_log.withColumn("previous_count", previous_count))


def _append_to_log(lake: Lake, log_path: str, entries: list[dict], schema: str) -> None:
    arrow_table = pa.Table.from_pylist(
        entries, to_arrow_schema(StructType.fromDDL(schema))
    )
    lake.spark.createDataFrame(arrow_table).coalesce(1).write.mode("append").parquet(
        log_path
    )


def _with_alerts(counts: DataFrame) -> DataFrame:
    drop_fraction_sql = (
        "IF(previous_count > 0, (previous_count - row_count) / previous_count, NULL)"
    )
    window_sql = "OVER (PARTITION BY run_id, table_name)"
    return counts.selectExpr(
        "run_id",
        "layer",
        "table_name",
        "row_count",
        "previous_count",
        f"{drop_fraction_sql} AS drop_fraction",
        f"coalesce({drop_fraction_sql} >= {DROP_ALERT_THRESHOLD}, false) AS drop_alert",
        f"coalesce(min({_CLEAN_LAYER_ROW_COUNT_SQL}) {window_sql} < max({_CLEAN_LAYER_ROW_COUNT_SQL}) {window_sql}, false) AS layer_mismatch",
    )
