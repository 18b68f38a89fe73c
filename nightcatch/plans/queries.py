"""Multi-stage pipelines that use a study folder's raw tables as the bronze layer."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from nightcatch.cleaning.changes import CHANGE_COLUMNS
from nightcatch.cleaning.layer import rebuild_silver
from nightcatch.functions.text import sql_literal
from nightcatch.gold.layer import rebuild_gold
from nightcatch.gold.publish import publish
from nightcatch.operators.frames import union_all
from nightcatch.plans.backfill import backfill
from nightcatch.protocol import SEASON_2026, Protocol
from nightcatch.quality.report import rebuild_report
from nightcatch.sources.lake import Lake
from nightcatch.sources.study import Study


def publish_stable(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    protocol: Protocol = SEASON_2026,
    database: str | None = None,
) -> DataFrame:
    """Build and publish gold to ``database`` (default: a new one), and return row and distinct id counts per table.

    Publishes twice so that the counts cover both write paths: creating the tables and overwriting
    their rows.
    """
    study, database = Study(spark, folder), database or f"stable_{uuid.uuid4().hex}"
    lake = Lake.over(study, output)
    rebuild_silver(lake, study.rules())
    rebuild_gold(lake)
    rebuild_report(lake, study.sites(), protocol)
    publish(lake, database)
    tables = {
        name: spark.table(f"{database}.{name}")
        for name in publish(lake, database).tables
    }
    return union_all(
        df.selectExpr(
            f"{sql_literal(name)} AS table_name",
            "count(*) AS row_count",
            f"{'count(DISTINCT uniqueid)' if 'uniqueid' in df.columns else 'bigint(NULL)'} AS distinct_ids",
        )
        for name, df in tables.items()
    )


def correction_backfill(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the uncorrected forms, backfill the correction rules through all layers, and return the changed rows."""
    study = Study(spark, folder)
    lake = Lake.over(study, output)
    rebuild_silver(lake, study.rules().where("false"))
    rebuild_gold(lake)
    publish(lake)
    changes = backfill(lake, study.rules())
    return changes.where(f"silver_version = {lake.silver.current().number}").select(
        *CHANGE_COLUMNS
    )
