"""Mixing of data sources to target weights by Sainte-Lague apportionment, using only DataFrame operations.

The mix consists of fixed-size blocks of words. Blocks are apportioned to sources by highest quotients, and each
source's blocks are apportioned to its shards in the same way. Each shard arranges its documents in a seeded circular
order (a ring) and samples its quota of consecutive blocks from a seeded starting block. As a result, no word is
repeated until every word in its shard has been sampled.

Only tables with one row per source, or one row per shard of a source, are processed in a single window partition.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightcatch.llm.corpus import pack_other_columns, split_skewed_buckets
from nightcatch.llm.words import WORD_PATTERN
from nightcatch.operators.lookups import lookup_join
from nightcatch.sources.workspace import materialize

PLAN_COLUMNS = ("size", "source_size", "target", "taken", "copies")

# Adds a ``weight`` column to a DataFrame that has one row per ``source`` with its ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    Attributes:
        share: The word count of the mix, as a multiple of the word count of the corpus.
        max_repeats: The maximum number of times a word may be sampled.
        block_words: The number of words per block. A source deviates from its target by at most about one block.
        shard_words: The approximate number of words processed by one task.
        seed: The random seed for the document order and the starting block.
    """

    share: float = 1.0
    max_repeats: int = 3
    block_words: int = 32
    shard_words: int = 1 << 20
    seed: int = 0


def make_cyclic_weighting(weights: Sequence[float]) -> Weighting:
    """Return a weighting that cycles through ``weights``, with sources in code-point order and nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        index = (
            F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
        )
        return sources.withColumn(
            "weight", F.lit(list(map(float, weights)))[index % len(weights)]
        )

    return add_weights


def make_table_weighting(weights_df: DataFrame) -> Weighting:
    """Return a weighting that looks up ``weight`` by ``source``. Duplicates are summed; unlisted sources get null."""
    source_weights = weights_df.groupBy("source").agg(F.sum("weight").alias("weight"))
    return lambda sources: lookup_join(
        sources, source_weights, ["source"], nulls_match=True
    )


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    config: MixConfig = MixConfig(),
    *,
    with_text: bool = True,
) -> DataFrame:
    """Compute how much of each document to sample for the mix.

    The mix is allocated to sources by weight. Each target is capped at ``max_repeats`` times the source size, and the
    excess is redistributed among the other sources. A null source is a separate source, and a null or negative weight
    is treated as zero. A null or empty text has size 0 and is not sampled. Duplicate rows are separate documents. Other
    columns are preserved unless their names collide with an output column. The plan depends on the rows and the
    config, but not on row order. An empty input yields an empty plan.

    Args:
        with_text: Whether to keep ``text``. If false, texts are read only once and the plan uses materialized sizes.

    Returns:
        Each row with its ``size`` in words, its ``source_size``, its source's ``target``, ``taken`` (the words sampled
        from it, including repeats), and ``copies`` (how many times its midpoint is sampled, for whole-document mixes).
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    doc_hash = F.xxhash64(F.lit(config.seed), "source", "doc_id", "text").alias("lot")
    passthrough = pack_other_columns(
        docs if with_text else docs.drop("text"), *PLAN_COLUMNS
    )
    sized_docs = docs.select(
        "source", "doc_id", size.alias("size"), doc_hash, passthrough
    )
    if with_text:
        sizes = materialize(sized_docs.select("source", "size", "lot"))
    else:
        sized_docs = sizes = materialize(sized_docs)
    bucket_stats = sizes.groupBy("lot").agg(
        F.sum(F.col("size") + 1).alias("words"), F.count("*").alias("copies")
    )
    skewed_buckets = bucket_stats.where(f"copies > 1 AND words > {config.shard_words}")
    if not skewed_buckets.isEmpty():
        sized_docs = split_skewed_buckets(sized_docs, skewed_buckets)
        sizes = materialize(sized_docs.select(*sizes.columns))
    sources = materialize(_compute_source_quotas(sizes, weighting, config))

    def assign_shards(df: DataFrame) -> DataFrame:
        with_shard_counts = lookup_join(
            df, sources.select("source", "shards"), ["source"], nulls_match=True
        )
        # The shard key combines the shard number and the source, and is never null.
        return with_shard_counts.withColumn(
            "shard", F.expr("concat(pmod(lot, shards), coalesce(':' || source, ''))")
        )

    shard_sizes = (
        assign_shards(sizes)
        .groupBy("source", "shard")
        .agg(F.sum("size").alias("shard_size"))
    )
    with_quotas = lookup_join(shard_sizes, sources, ["source"], nulls_match=True)
    shards = materialize(
        apportion_sainte_lague(
            with_quotas, ["source"], "shard", "shard_size", "source_blocks", "blocks"
        )
    )
    shard_window = (
        Window.partitionBy("shard")
        .orderBy("lot", "doc_id", "size")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = (
        assign_shards(sized_docs)
        .join(shards, "shard")
        .withColumn("end", F.sum("size").over(shard_window))
    )
    start = F.expr("end - size")
    midpoint = F.expr("end - size + size DIV 2")
    return with_offsets.select(
        "other.*",
        "size",
        "source_size",
        "target",
        _count_sampled_words(start, F.col("end"), config).alias("taken"),
        _count_sampled_words(midpoint, F.least(midpoint + 1, "end"), config).alias(
            "copies"
        ),
    )


def mix_documents(
    docs: DataFrame, weighting: Weighting, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return a whole-document mix: each row, with all its columns, repeated ``copies`` times per :func:`plan_mix`."""
    plan = plan_mix(
        docs.select("source", "doc_id", "text", pack_other_columns(docs)),
        weighting,
        config,
    )
    return plan.select(
        "other", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    ).select("other.*")


def apportion_sainte_lague(
    df: DataFrame,
    within: Sequence[str],
    key_col: str,
    weight_col: str,
    total_col: str,
    output_col: str,
) -> DataFrame:
    """Allocate ``total_col`` units to rows by the highest quotients ``weight / 1, weight / 3, ...``, as ``output_col``.

    Each allocation is known to be close to the row's proportional share, so only the few quotients around it are
    generated and ranked, however large the total. Ties go to the smaller ``key_col``. A zero weight gets no units.

    Args:
        within: The columns that identify a group. ``total_col`` must be constant within each group.
    """
    group_window = Window.partitionBy(*within)
    share = F.coalesce(
        F.try_divide(weight_col, F.sum(weight_col).over(group_window)), F.lit(0.0)
    )
    margin = F.count("*").over(group_window) / 2
    with_bounds = df.withColumns(
        {
            "_certain": F.greatest(
                F.floor(share * (F.col(total_col) - margin)), F.lit(0)
            ),
            "_most": F.ceil(share * (F.col(total_col) + margin)),
        }
    )
    quotients = with_bounds.withColumn(
        "_contested", F.col(total_col) - F.sum("_certain").over(group_window)
    ).withColumn("_held", F.explode(F.sequence("_certain", "_most")))
    quotient_window = group_window.orderBy(
        F.desc(F.col(weight_col) / (2 * F.col("_held") + 1)),
        F.asc_nulls_last(key_col),
        "_held",
    )
    is_allocated = (F.row_number().over(quotient_window) <= F.col("_contested")) & (
        F.col(weight_col) > 0
    )
    return (
        quotients.withColumn("_wins", is_allocated)
        .groupBy(*df.columns)
        .agg((F.min("_certain") + F.count_if("_wins")).alias(output_col))
    )


def _compute_source_quotas(
    sizes: DataFrame, weighting: Weighting, config: MixConfig
) -> DataFrame:
    sources = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.ceil(F.sum(F.col("size") + 1) / config.shard_words).alias("shards"),
    )
    global_window = Window.partitionBy()
    weighted = weighting(sources).withColumns(
        {
            "weight": F.greatest(F.col("weight").cast("double"), F.lit(0.0)),
            "cap": F.col("source_size") * config.max_repeats,
            "wanted": F.sum("source_size").over(global_window) * config.share,
        }
    )
    # Water-filling: for each source, assume that all earlier sources are capped and the others split the remainder.
    # The highest resulting level (words per unit of weight) is the one at which redistribution converges.
    cap_ratio_window = Window.orderBy(
        F.try_divide("cap", "weight").asc_nulls_last(), "source"
    )
    capped_words = F.sum("cap").over(cap_ratio_window) - F.col("cap")
    uncapped_weight = F.sum("weight").over(
        Window.orderBy(
            F.try_divide("cap", "weight").desc_nulls_first(), F.desc("source")
        )
    )
    targets = (
        weighted.withColumn(
            "level", F.try_divide(F.col("wanted") - capped_words, uncapped_weight)
        )
        .withColumn(
            "target",
            F.least(
                "cap",
                F.col("weight")
                * F.coalesce(F.max("level").over(global_window), F.lit(0.0)),
            ),
        )
        .withColumn(
            "all_blocks",
            F.round(F.sum("target").over(global_window) / config.block_words).cast(
                "long"
            ),
        )
        .select("source", "source_size", "shards", "target", "all_blocks")
    )
    return apportion_sainte_lague(
        targets, [], "source", "target", "all_blocks", "source_blocks"
    ).drop("all_blocks")


def _count_sampled_words(start: Column, end: Column, config: MixConfig) -> Column:
    """Count the sampled words, including repeats, in the range ``[start, end)`` of a shard's ring."""
    ring_size = F.greatest("shard_size", F.lit(1))
    sample_start = (
        F.pmod(
            F.xxhash64(F.lit(config.seed), "shard"),
            F.ceil(ring_size / config.block_words),
        )
        * config.block_words
    )
    sample_end = sample_start + F.least(
        F.col("blocks") * config.block_words, F.col("shard_size") * config.max_repeats
    )

    def cumulative_count(offset: Column) -> Column:
        return F.floor(offset / ring_size) * (end - start) + F.greatest(
            start, F.least(end, offset % ring_size)
        )

    return cumulative_count(sample_end) - cumulative_count(sample_start)
