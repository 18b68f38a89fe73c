"""Corpus table loading and DataFrame helpers shared by the document operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightcatch.operators.positions import with_distributed_row_number
from nightcatch.session import with_default_settings
from nightcatch.sources.workspace import materialize, scratch_space

_LOW_FOOTPRINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
}
_BLOOM_FILTER_WORDS = 1 << 18


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    """Read ``<table_name>.parquet`` from a corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")


def pack_other_columns(df: DataFrame, *excluded_columns: str) -> Column:
    """Pack all but ``excluded_columns`` into the struct ``other`` to avoid name clashes with intermediate columns."""
    column_names = df.drop(*excluded_columns).columns
    return F.struct(
        *(F.col("`" + name.replace("`", "``") + "`") for name in column_names)
    ).alias("other")


def sanitize_text(column_name: str = "text") -> Column:
    """Prepare a text column for executor-side code by converting nulls to empty strings and replacing invalid UTF-8."""
    return F.make_valid_utf8(F.coalesce(column_name, F.lit(""))).alias(column_name)


def is_finite_vector(column_name: str) -> Column:
    """Return whether a vector is non-null and has only finite components."""
    return F.coalesce(
        F.forall(column_name, lambda value: F.abs(value.cast("double")) < float("inf")),
        F.lit(False),
    )


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Keep the rows whose key is in ``keys_df``, plus a few false positives, using a fixed-size Bloom filter.

    The filter is broadcast, so rejected rows are never shuffled.
    """
    word_index = F.expr(
        f"pmod(shiftright(xxhash64({', '.join(key)}), 6), {_BLOOM_FILTER_WORDS})"
    )
    bit_mask = F.expr(f"shiftleft(1L, int(xxhash64({', '.join(key)}) & 63))")
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    return df.join(
        F.broadcast(bloom_df),
        (word_index == F.col("_word")) & (bit_mask.bitwiseAND(F.col("_bits")) != 0),
        "left_semi",
    )


def split_skewed_buckets(df: DataFrame, skewed_buckets_df: DataFrame) -> DataFrame:
    """Salt the bucket key ``lot``, a content hash, so that each row in a skewed bucket gets its own bucket.

    These rows are indistinguishable by content, so they are materialised and salted with a row number. The resulting
    set of bucket keys does not depend on row order.
    """
    skewed_buckets_df = materialize(skewed_buckets_df.select("lot"))
    duplicates_df = materialize(
        df.join(skewed_buckets_df, "lot", "left_semi").withColumn(
            "_row", F.monotonically_increasing_id()
        )
    )
    numbered_df = with_distributed_row_number(duplicates_df, ["lot"], ["_row"], "_copy")
    salted_df = numbered_df.withColumn("lot", F.xxhash64("lot", "_copy")).drop(
        "_row", "_copy"
    )
    return df.join(skewed_buckets_df, "lot", "left_anti").unionByName(salted_df)


@contextmanager
def managed_intermediate_storage(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Limit the disk usage of a multi-step job to that of its largest step.

    Within the context, shuffle files are deleted as soon as the step that wrote them has materialised its result, and
    text is sent to Python workers in small Arrow batches. Materialised tables are deleted on exit, except for those
    passed to the yielded function.
    """
    with with_default_settings(spark, _LOW_FOOTPRINT_CONF), scratch_space(
        spark
    ) as retain:
        yield retain
