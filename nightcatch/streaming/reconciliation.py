"""Reconcile declared catch counts with mosquito records, either of which may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nightcatch.functions.text import instant, integer, is_blank
from nightcatch.operators.frames import union_all
from nightcatch.sources.layers import Transaction, Layer
from nightcatch.streaming.batches import maintain, without_nearby_copies

SESSIONS_TABLE = "sessions"

_STATUS_SQL = """CASE
    WHEN declaration IS NULL THEN 'orphan'
    WHEN declaration.females IS NULL THEN 'undeclared'
    WHEN recorded < declaration.females THEN 'short'
    WHEN recorded > declaration.females THEN 'over'
    ELSE 'match'
END"""


def reconcile(collections_df: DataFrame, mosquitoes_df: DataFrame) -> DataFrame:
    """Compare each session's latest ``declared`` female count with the number of distinct barcodes ``recorded``.

    Supports batch and streaming DataFrames. The inputs are unioned rather than joined, so neither waits for the other,
    and the aggregation state per session is one declaration and one count regardless of the number of mosquitoes.
    """
    declaration_sql = f"struct({instant.sql('lastmod')}, extracted_at, {integer.sql('numfanoph')} AS females)"
    declarations_df = collections_df.where(~is_blank("session_id")).selectExpr(
        "session_id", f"{declaration_sql} AS declaration"
    )
    specimens_df = mosquitoes_df.where(~is_blank("session_id")).selectExpr(
        "session_id", "mosq_barcode AS barcode"
    )
    distinct_barcodes_df = without_nearby_copies(
        specimens_df.where(~is_blank("barcode"))
    ).dropDuplicates()
    # A record without a barcode only shows that its session exists, so it needs no deduplication state.
    missing_barcode_df = specimens_df.where(is_blank("barcode")).select("session_id")
    return (
        union_all(
            [declarations_df, distinct_barcodes_df, missing_barcode_df],
            fill_missing=True,
        )
        .groupBy("session_id")
        .agg(
            F.max("declaration").alias("declaration"),
            F.count("barcode").alias("recorded"),
        )
        .selectExpr(
            "session_id",
            "declaration.females AS declared",
            "recorded",
            f"{_STATUS_SQL} AS status",
        )
    )


def maintain_reconciliation(
    collections_df: DataFrame,
    mosquitoes_df: DataFrame,
    layer: Layer,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Stream the output of :func:`reconcile` into the ``sessions`` table. Each micro-batch upserts only changed rows."""

    def process_batch(transaction: Transaction, updates_df: DataFrame) -> None:
        transaction.upsert(SESSIONS_TABLE, updates_df, ["session_id"])

    return maintain(
        reconcile(collections_df, mosquitoes_df), layer, process_batch, trigger_interval
    )
