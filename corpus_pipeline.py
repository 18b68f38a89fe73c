"""Pipeline that turns raw documents into packed training sequences. This module is part of ``nightcatch.llm``.

Each stage takes the Spark session, the previous stage's output, and the corpus directory. Every stage except the last
preserves the document schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightcatch.llm.corpus import read_table, managed_intermediate_storage
from nightcatch.llm.jaccard_join import deduplicate_by_jaccard
from nightcatch.llm.mixing import mix_documents, make_cyclic_weighting
from nightcatch.llm.packing import pack_pieces
from nightcatch.llm.queries import SOURCE_WEIGHTS, document_pieces, fit_severity_model
from nightcatch.llm.repeats import remove_repeats
from nightcatch.llm.toxicity import without_toxic


def filter_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus labels.

    Nothing is dropped unless the labels include both classes.
    """
    return without_toxic(fit_severity_model(docs, sf_dir), docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first row of each near-duplicate group. Repeated rows and null or empty texts count as duplicates."""
    return deduplicate_by_jaccard(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in an earlier document and recompute ``n_chars``. Null text becomes empty."""
    return remove_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to match the source weights. Documents with no words are dropped."""
    return mix_documents(docs, make_cyclic_weighting(SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's token IDs into training sequences. A repeated document is packed once per occurrence."""
    return pack_pieces(document_pieces(docs))


STAGES = [
    ("toxicity", filter_toxic_documents),
    ("jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materializing each result as Parquet for the next stage to read.

    Extra columns pass through up to the last stage, regardless of their names. Empty input produces no sequences.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with managed_intermediate_storage(spark) as materialize:
            docs = materialize(stage(spark, docs, sf_dir))
    return docs
