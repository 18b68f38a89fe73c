"""Hash-partitioned Parquet, so that a lookup of a few keys reads only a few partitions.

The bucket count scales with the row count and is always a power of two. Buckets are numbered like the nodes of a
binary tree, so a single partition filter prunes both large and small writes of a table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StructField, StructType

from nightcatch.operators.frames import union_all
from nightcatch.session import get_size_limit

BUCKET_COLUMN = "_cell"

# A write has at most 2 ** _MAX_BUCKET_DEPTH buckets, which bounds the bucket IDs a reader collects to the driver.
_MAX_BUCKET_DEPTH = 18


def compute_bucket_depth(spark: SparkSession, row_count: int) -> int:
    """Return the depth (log2 of the bucket count) needed to fit ``row_count`` rows into target-size partitions."""
    return min(
        _MAX_BUCKET_DEPTH,
        math.ceil(math.log2(max(1, row_count / get_size_limit(spark, "folderRows")))),
    )


def repartition_by_bucket(df: DataFrame, key: str, depth: int) -> DataFrame:
    """Add ``BUCKET_COLUMN`` by hashing the SQL expression ``key``, and rebalance on it. AQE splits skewed buckets."""
    return df.selectExpr("*", _cell(key, depth)).hint("rebalance", BUCKET_COLUMN)


def read_matching_buckets(
    lookup_df: DataFrame, key: str, depth: int, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read all rows from the buckets that may contain any ``key`` value in ``lookup_df``."""
    buckets = {
        bucket
        for (bucket,) in lookup_df.selectExpr(_cell(key, depth)).distinct().collect()
    }
    buckets_with_ancestors = {1} | {
        bucket >> shift for bucket in buckets for shift in range(depth)
    }
    reader = lookup_df.sparkSession.read.schema(
        StructType([*schema, StructField(BUCKET_COLUMN, IntegerType())])
    )
    return (
        union_all(map(reader.parquet, paths))
        .where(f"{BUCKET_COLUMN} IN ({', '.join(map(str, buckets_with_ancestors))})")
        .drop(BUCKET_COLUMN)
    )


def _cell(key: str, depth: int) -> str:
    max_buckets = 1 << _MAX_BUCKET_DEPTH
    return f"shiftright(int({max_buckets} + pmod(xxhash64({key}), {max_buckets})), {_MAX_BUCKET_DEPTH - depth}) AS {BUCKET_COLUMN}"
