"""Scratch space on storage shared by the whole cluster, so that intermediate results survive executor loss."""

from __future__ import annotations

import functools
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nightcatch.session import run_concurrently
from nightcatch.sources.storage import Storage

_SCOPED_SCRATCH_FOLDER: ContextVar[str | None] = ContextVar(
    "block_scratch", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the warehouse directory. All executors can access both."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    return (checkpoint_dir or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def resolve_output_folder(
    spark: SparkSession, prefix: str, output_folder: str | None = None
) -> str:
    """Return ``output_folder`` if given, or else a new temporary folder that is deleted when the application exits."""
    return (
        output_folder
        or f"{_get_application_scratch_folder(spark, get_shared_folder(spark))}/{prefix}-{uuid.uuid4().hex}"
    )


def get_parquet_codec(spark: SparkSession) -> str:
    """Return the Parquet codec for record tables: the one set on the session, or Zstandard by default."""
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"


def materialize(
    rows: DataFrame,
    *partition_by: str,
    reader: SparkSession | None = None,
    dense: bool = False,
) -> DataFrame:
    """Write the DataFrame to temporary Parquet files and read it back, so that it is computed only once.

    This truncates the lineage and survives executor loss. Parquet also allows column pruning and gives the planner
    accurate size statistics for broadcast decisions. The files are kept until the enclosing :func:`scratch_space`
    exits or, if there is none, until the application exits.

    Args:
        reader: The session used to read the data back. Defaults to the session of ``rows``.
        dense: Compress the files with the codec from :func:`get_parquet_codec`.
    """
    spark = reader or rows.sparkSession
    path = _new_path(spark)
    rows.write.parquet(
        path,
        partitionBy=list(partition_by) or None,
        compression=get_parquet_codec(spark) if dense else None,
    )
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, *metric_exprs: str
) -> tuple[DataFrame, list]:
    """Call :func:`materialize` and also return SQL aggregates collected during the write, without an extra job."""
    observed_df, get_metrics = observe_metrics(rows, *metric_exprs)
    return materialize(observed_df), get_metrics()


def observe_metrics(
    rows: DataFrame, *metric_exprs: str
) -> tuple[DataFrame, Callable[[], list]]:
    """Attach SQL aggregates to a DataFrame. Return it with a function that fetches their values after the write.

    Write the returned DataFrame once, with no shuffle in between: Spark only avoids double-counting retried tasks in
    a job's final stage.
    """
    observation = Observation()
    names = [f"measure_{index}" for index in range(len(metric_exprs))]
    observed_df = rows.observe(
        observation,
        *(F.expr(expr).alias(name) for expr, name in zip(metric_exprs, names)),
    )
    return observed_df, lambda: list(map(observation.get.get, names))


def materialize_union(
    spark: SparkSession, jobs: Sequence[Callable[[], DataFrame]]
) -> DataFrame:
    """Materialize jobs with the same schema concurrently and read all their results back in a single scan.

    With a regular union, Spark would plan and compile the downstream operators once per job.
    """

    def write_result(job: Callable[[], DataFrame]) -> tuple[str, StructType]:
        df, path = job(), _new_path(spark)
        df.write.parquet(path)
        return path, df.schema

    paths, schemas = zip(*run_concurrently(spark, write_result, jobs))
    return spark.read.schema(schemas[0]).parquet(*paths)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete data materialized in the block on exit, so that it does not accumulate in a long-running application.

    Yields a function that materializes a DataFrame in the enclosing scope, so that it outlives the block.
    """
    parent = get_shared_folder(spark)
    outer_context = copy_context()
    folder = Storage(spark, parent).new_folder(parent, "nightcatch-scratch")
    token = _SCOPED_SCRATCH_FOLDER.set(folder.path)
    try:
        yield lambda rows: outer_context.copy().run(materialize, rows)
    finally:
        _SCOPED_SCRATCH_FOLDER.reset(token)
        folder.discard()


def _new_path(spark: SparkSession) -> str:
    return f"{_SCOPED_SCRATCH_FOLDER.get() or _get_application_scratch_folder(spark, get_shared_folder(spark))}/{uuid.uuid4().hex}"


@functools.lru_cache(maxsize=8)
def _get_application_scratch_folder(spark: SparkSession, parent: str) -> str:
    folder = Storage(spark, parent).new_folder(parent, "nightcatch-scratch")
    folder.discard_at_exit()
    return folder.path
