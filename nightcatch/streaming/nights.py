"""Incrementally maintain each site's collection rounds from a stream of raw collections."""

from __future__ import annotations

import operator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from nightcatch.forms import LANDING_CATCH
from nightcatch.functions.text import day
from nightcatch.operators.days import sessionize_days
from nightcatch.operators.lookups import lookup_join, semi_join
from nightcatch.protocol import Protocol
from nightcatch.session import run_concurrently, get_size_limit
from nightcatch.sources.layers import Transaction, Layer, read_parquet_paths
from nightcatch.sources.storage import Storage
from nightcatch.sources.workspace import materialize
from nightcatch.streaming.batches import maintain

VISITS_TABLE_PREFIX = "visits"
COLLECTION_ROUNDS_TABLE = "collection_rounds"

_VISIT_KEY = ("mrccode", "day", "hhid")
_VISITS_SCHEMA = "mrccode string, day date, hhid string, records bigint"
_MONTH_SQL = "date_format(day, 'yyyy_MM')"


def maintain_collection_rounds(
    collections_df: DataFrame,
    layer: Layer,
    protocol: Protocol,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain the ``collection_rounds`` table: each round's date range and its night, household and record counts.

    The ``visits_YYYY_MM`` tables hold record counts per site, day and household. Each micro-batch recomputes only the
    rounds it affects and reads only the months they span. A late-arriving night that bridges a gap merges the two
    adjacent rounds.
    """
    gap_days = protocol.round_gap_days
    landing_catches_df = (
        collections_df.where(f"datasource = '{LANDING_CATCH}' AND mrccode IS NOT NULL")
        .select(
            "mrccode",
            day("dateofcollection").alias("day"),
            "hhid",
            F.lit(1).cast("long").alias("records"),
        )
        .where("day IS NOT NULL")
    )

    def process_batch(draft: Transaction, batch: DataFrame) -> None:
        visits_df, affected_rounds_df = batch, None
        if COLLECTION_ROUNDS_TABLE in draft.tables:
            padded_days_df = _explode_date_ranges(
                draft.read(COLLECTION_ROUNDS_TABLE), gap_days
            )
            affected_rounds_df = materialize(
                semi_join(padded_days_df, batch, ["mrccode", "day"]).drop("day")
            )
            visits_df = batch.unionByName(
                _read_stored_visits(draft, _explode_date_ranges(affected_rounds_df, 0))
            )
        upsert_rounds = partial(
            draft.upsert,
            COLLECTION_ROUNDS_TABLE,
            _aggregate_rounds(visits_df, gap_days),
            ["mrccode", "first_day"],
            affected_rounds_df,
        )
        run_concurrently(
            layer.spark,
            operator.call,
            [upsert_rounds, partial(_upsert_visits, draft, batch)],
        )

    return maintain(landing_catches_df, layer, process_batch, trigger_interval)


def _explode_date_ranges(ranges_df: DataFrame, padding_days: int) -> DataFrame:
    day_sql = f"explode(sequence(first_day - {padding_days}, last_day + {padding_days})) AS day"
    return ranges_df.selectExpr("mrccode", "first_day", "last_day", day_sql)


def _read_stored_visits(draft: Transaction, days_df: DataFrame) -> DataFrame:
    # Safe to collect: there is at most one row per calendar month.
    months = days_df.selectExpr(_MONTH_SQL).distinct().collect()
    paths = [
        path
        for (month,) in months
        for path in draft.paths(f"{VISITS_TABLE_PREFIX}_{month}")
    ]
    return semi_join(
        read_parquet_paths(draft.spark, paths, StructType.fromDDL(_VISITS_SCHEMA)),
        days_df,
        ["mrccode", "day"],
    )


def _upsert_visits(draft: Transaction, batch: DataFrame) -> None:
    def aggregate_visits(visits_df: DataFrame) -> DataFrame:
        return visits_df.groupBy(*_VISIT_KEY).agg(F.sum("records").alias("records"))

    folder = f"{draft.folder}/{VISITS_TABLE_PREFIX}"
    aggregate_visits(batch).withColumn("month", F.expr(_MONTH_SQL)).write.parquet(
        folder, partitionBy="month"
    )
    for name in Storage(draft.spark, folder).names(folder):
        if name.startswith("month="):
            table = name.replace("month=", f"{VISITS_TABLE_PREFIX}_")
            draft.adopt(
                table,
                StructType.fromDDL(_VISITS_SCHEMA),
                [*draft.paths(table), f"{folder}/{name}"],
            )
            if len(draft.paths(table)) > get_size_limit(
                draft.spark, "uncompactedBatches"
            ):
                draft.replace(table, aggregate_visits(draft.read(table)))


def _aggregate_rounds(visits_df: DataFrame, gap_days: int) -> DataFrame:
    round_days_df = sessionize_days(
        visits_df.select("mrccode", "day").distinct(), ["mrccode"], gap_days
    )
    return (
        lookup_join(visits_df, round_days_df, ["mrccode", "day"], "inner")
        .groupBy("mrccode", "first_day", "last_day")
        .agg(
            F.expr("max(day_in_spell) AS nights"),
            F.expr("count(DISTINCT hhid) AS households"),
            F.expr("sum(records) AS records"),
        )
    )
