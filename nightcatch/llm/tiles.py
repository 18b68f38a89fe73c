"""Cogroup the rows in each index cell with the queries that probe it, splitting skewed cells to bound task size."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightcatch.sources.workspace import materialize


def apply_in_tiles(
    index_df: DataFrame,
    query_df: DataFrame,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    *,
    cell: Sequence[str],
    identity: str,
    weight: str,
    tile_weight: int,
) -> DataFrame:
    """Call ``search_fn(index_rows, query_rows)`` so that each index/query row pair in a cell is in exactly one call.

    Both inputs are scanned first to compute cell sizes, so they should be materialized. In an oversized cell, index
    rows are hashed into ``part`` buckets and queries into ``turn`` buckets, and a tile is one (``part``, ``turn``)
    pair. Either side of a call may be empty.

    Args:
        identity: A column in both inputs that uniquely identifies a row within its cell.
        weight: SQL expression for the size of a row.
        tile_weight: Approximate maximum total weight of each side of a tile.
    """

    def bucket_count_sql(predicate: str) -> str:
        return f"least(count_if({predicate}), ceil(sum(weight) FILTER (WHERE {predicate}) / {int(tile_weight)}))"

    row_weights = index_df.selectExpr(
        *cell, f"{weight} AS weight", "true AS resident"
    ).unionByName(
        query_df.selectExpr(*cell, f"{weight} AS weight", "false AS resident")
    )
    bucket_counts = materialize(
        row_weights.groupBy(*cell)
        .agg(
            F.expr(f"{bucket_count_sql('resident')} AS parts"),
            F.expr(f"{bucket_count_sql('NOT resident')} AS turns"),
        )
        .where("parts > 0 AND turns > 0")
    )

    def assign_tiles(df: DataFrame, bucket_col: str, replica_col: str) -> DataFrame:
        # Re-alias every column to avoid ambiguous references when both sides derive from the same DataFrame.
        return df.join(bucket_counts, list(cell)).selectExpr(
            *(f"{name} AS {name}" for name in df.columns),
            f"pmod(xxhash64({identity}), {bucket_col}s) AS {bucket_col}",
            f"explode(sequence(0L, {replica_col}s - 1)) AS {replica_col}",
        )

    tile_keys = [*cell, "part", "turn"]
    cogrouped = (
        assign_tiles(index_df, "part", "turn")
        .groupBy(*tile_keys)
        .cogroup(assign_tiles(query_df, "turn", "part").groupBy(*tile_keys))
    )
    return cogrouped.applyInArrow(
        lambda index_rows, query_rows: search_fn(index_rows, query_rows), schema
    )
