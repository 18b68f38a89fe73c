"""Entry points that run each job on the tables in a corpus directory with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightcatch.llm import language_model, toxicity, whitening
from nightcatch.llm.corpus import (
    is_finite_vector,
    read_table,
    managed_intermediate_storage,
)
from nightcatch.llm.jaccard_join import jaccard_join
from nightcatch.llm.mixing import plan_mix, make_cyclic_weighting
from nightcatch.llm.nearest import approximate_top_k
from nightcatch.llm.packing import pack_pieces
from nightcatch.llm.repeats import cut_repeats
from nightcatch.llm.search import quantize, top_k
from nightcatch.llm.spelling import group_variants, extract_letter_runs
from nightcatch.llm.tokens import tokenize_into_pieces
from nightcatch.sources.workspace import materialize

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 0
SOURCE_WEIGHTS = (1, 2, 3)
# Mild, moderate and severe.
SEVERITY_LEVELS = 3
# Scale and zero point of the fixed-point representation used to whiten embeddings.
FIXED_POINT_STEPS = 64
FIXED_POINT_ZERO = 1_000_000


def document_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into pieces that fit a training sequence, and add a checksum of each piece's token ids.

    Args:
        tokenizer_dir: Directory containing the tokenizer file. Defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokenize_into_pieces(
        docs, tokenizer_path, END_OF_DOCUMENT, by_word=True
    ).withColumn("ids_crc32", F.crc32("ids"))


def fit_severity_model(docs: DataFrame, corpus_dir: str) -> toxicity.SeverityModel:
    """Fit a severity model on the documents using the corpus's ``labels`` table."""
    labels = read_table(docs.sparkSession, corpus_dir, "labels").selectExpr(
        "doc_id", "toxic AS grade"
    )
    return toxicity.fit(docs, labels, levels=SEVERITY_LEVELS)


def packed_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences, returning one row per piece."""
    return pack_pieces(
        document_pieces(read_table(spark, corpus_dir, "documents")).drop("ids")
    )


def similar_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's class and link count at a Jaccard threshold of 0.8 on five-word shingles."""
    return jaccard_join(read_table(spark, corpus_dir, "documents")).select(
        "doc_id", "class_id", "n_links"
    )


def document_likelihoods(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document with a class-based bigram model, excluding a ``held_out`` seventh from training."""
    held_out = F.expr("crc32(string(doc_id)) % 7 <=> 2 AS held_out")
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", held_out, "text")
    model = language_model.fit(docs.where("NOT held_out"))
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    return language_model.score(model, docs).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "spelling_score",
        "perplexity",
    )


def removed_repeats(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents, returning removal counts and a hash of the kept text."""
    return cut_repeats(
        read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the number of words taken from each document when source weights cycle through 1, 2 and 3."""
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", "source", "text")
    plan = plan_mix(docs, make_cyclic_weighting(SOURCE_WEIGHTS), with_text=False)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def document_toxicity(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's expected severity and whether it is toxic."""
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    predictions = toxicity.with_severity(fit_severity_model(docs, corpus_dir), docs)
    return predictions.select(
        "doc_id", "toxic", "toxic_probability", "severity", "grade"
    )


def nearest_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find the exact top 5 neighbours by inner product for every 50th embedding."""
    vectors = read_table(spark, corpus_dir, "embeddings").select(
        "vec_id", quantize("embedding").alias("vector")
    )
    return top_k(vectors, F.col("vec_id") % 50 == 0, 5)


def spelling_variants(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the canonical form and group root of each word with at least six letters and five occurrences."""
    return group_variants(
        extract_letter_runs(read_table(spark, corpus_dir, "documents"))
    )


def approximate_neighbours(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find the approximate top 20 by inner product for every 20th embedding, tuning the relaxation to the data."""
    vectors = read_table(spark, corpus_dir, "embeddings").selectExpr(
        "vec_id", "embedding AS vector"
    )
    return approximate_top_k(vectors, F.col("vec_id") % 20 == 0, 20)


def whitened_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the first 16 whitened components of every finite embedding, one row per component.

    Embeddings are converted to fixed point, and the model is fitted on the distinct vectors. ``n`` is the number of
    distinct vectors. ``deviation`` is a row's exact squared distance from their mean, multiplied by ``n`` squared, or
    null if that overflows 64 bits. An input component that itself overflows 64 bits raises an error.
    """
    fixed_point = whitening.to_fixed_point(
        "embedding", FIXED_POINT_STEPS, FIXED_POINT_ZERO
    )
    finite_embeddings = read_table(spark, corpus_dir, "embeddings").where(
        is_finite_vector("embedding")
    )
    vectors = finite_embeddings.select("vec_id", fixed_point.alias("vector"))
    with managed_intermediate_storage(spark):
        distinct_vectors = materialize(vectors.select("vector").distinct())
        model = whitening.fit(distinct_vectors, 16)
        sums = whitening.exact_sums(distinct_vectors)
    deviation = whitening.scaled_deviation("vector", model.rows, sums)
    return (
        whitening.whiten(model, vectors.withColumn("deviation", deviation))
        # With a non-outer explode, Spark would whiten every row twice, once just to check that the array is non-empty.
        .select(
            "vec_id",
            "deviation",
            F.posexplode_outer("whitened").alias("place", "whitened"),
        )
        .where("place IS NOT NULL")
        .select(
            "vec_id",
            (F.col("place") + 1).alias("component"),
            F.lit(model.rows).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.lit(model.explained)[F.col("place")].alias("explained"),
            F.lit(model.identity_error).alias("identity_error"),
        )
    )
