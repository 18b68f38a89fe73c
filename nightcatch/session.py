"""Spark session configuration and a helper for running independent Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8
TASKS_PER_CORE = 4

ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# These settings do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}

# Performance tuning thresholds. Override one by setting spark.nightcatch.NAME; they do not affect results.
SIZE_LIMITS = {
    # Maximum rows of one group that a single task may sort.
    "hotGroupRows": 100_000,
    # Maximum append and upsert batches in a table before compaction.
    "uncompactedBatches": 50,
    # Rows per partition directory of a clustered table, which is how much a single-key lookup reads.
    "folderRows": 100_000,
    # Maximum table size on disk, in bytes, for shuffling it in full rather than pre-filtering with a Bloom filter.
    "unsiftedBytes": 5 << 20,
    # Maximum number of 64-byte blocks in a Bloom filter.
    "sieveBlocks": 1 << 19,
    # Maximum size on disk, in bytes, for broadcasting the resolved rules, per form, to a Bloom-filtered table.
    "broadcastRuleBytes": 64 << 20,
    # Maximum number of changed keys for using point lookups and joining without a Bloom filter.
    "fewKeys": 10_000,
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    merged_settings = RECOMMENDED_SETTINGS | dict(settings or {})
    return (
        SparkSession.builder.appName("nightcatch")
        .config(map=merged_settings)
        .getOrCreate()
    )


@contextmanager
def with_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session, without overriding any that are already set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_size_limit(spark: SparkSession, name: str) -> int:
    """Return the session's value for a size limit, falling back to the default in ``SIZE_LIMITS``."""
    return int(spark.conf.get(f"spark.nightcatch.{name}", str(SIZE_LIMITS[name])))


def get_task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use for per-file work, which Spark cannot partition by byte size.

    This is the number of shuffle partitions, capped at ``TASKS_PER_CORE`` per core unless dynamic allocation is enabled.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true":
        return shuffle_partitions
    return min(
        shuffle_partitions, TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    )


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` on each item in a thread pool, so that small tables do not queue behind a large one.

    The first error is raised only after all jobs have finished, so no writes are in flight when the caller cleans up.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
    return [future.result() for future in futures]
