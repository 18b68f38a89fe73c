"""Score toxicity severity with cumulative-link ordinal regression on sparse word features.

Features are counts of hashed lowercase words and their prefix character n-grams, divided by the square root of the text
length. This keeps one ambiguous word from flagging a long clean text, and a long clean text from masking an abusive
paragraph. Feature selection runs in Spark and keeps every feature significantly associated with toxic or clean text.
The signed weights, shared by all grades, and the thresholds between grades are fitted on a bounded sample.
Scoring takes a single pass with no shuffle.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from nightcatch.llm.arrays import lookup_sorted, mix64, lengths_to_segment_ids
from nightcatch.llm.corpus import (
    pack_other_columns,
    sanitize_text,
    managed_intermediate_storage,
)
from nightcatch.llm.minhash import MinHash, compute_signatures
from nightcatch.llm.ordinal import (
    CooMatrix,
    exceedance_probabilities,
    fit_cumulative_link,
)
from nightcatch.llm.words import Words, slice_batches
from nightcatch.sources.workspace import materialize, materialize_with_metrics

_PREDICTION_SCHEMA = pa.schema(
    {
        "severity": pa.float64(),
        "toxic_probability": pa.float64(),
        "grade": pa.int32(),
        "toxic": pa.bool_(),
    }
)
_SEPARATORS = string.whitespace + string.punctuation
_STEM_BYTES = (4, 5, 6, 7)
# Added to every word count during length normalization, so that a single word cannot dominate a short text.
_SMOOTHING_WORDS = 100
# Cap on a feature's count per text during feature selection. Repeats add evidence only up to this limit.
_MAX_REPEATS = 3
# Minimum likelihood-ratio statistic, scaled by log(example count) because larger samples yield more false positives.
_MIN_EVIDENCE = 2.5
# A selected feature must be more than this many times as frequent in one class as in the other.
_MIN_LIFT = 8
# Weights are regularized toward this multiple of their features' naive Bayes log-ratios.
_PRIOR_SHARE = 0.8
_PREFILTER_SLOTS = 1 << 18
_SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class SeverityModel:
    """A fitted model: sorted feature hashes, their weights, and the ascending thresholds between grades."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray


def fit(
    docs: DataFrame,
    grades: DataFrame,
    *,
    levels: int | None = None,
    max_examples: int = 20_000,
    penalty: float = 0.1,
) -> SeverityModel:
    """Fit a model on the documents whose ``doc_id`` has a ``grade``, where 0 is clean and higher is more severe.

    Null ids and null or negative grades are ignored. Duplicate ids resolve to the maximum grade and the maximum text.
    Every example is used, but near-duplicates within a grade share a total sample weight of one, so that unrelated
    words in a heavily duplicated text are not selected as features.
    If there are no clean examples or no toxic examples, the model never predicts toxic.

    Args:
        levels: Number of toxic grades to derive from binary labels. Toxic examples are split into this many
            equal-sized buckets by their weighted density of selected features.
        max_examples: Maximum number of labelled documents, sampled by id hash. This is the only size limit.
        penalty: Regularization strength pulling each weight toward its feature's naive Bayes prior.
    """
    sampled_labels = (
        grades.where("doc_id IS NOT NULL AND grade >= 0")
        .groupBy("doc_id")
        .agg(F.max("grade").cast("int").alias("grade"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labelled = docs.select("doc_id", sanitize_text()).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    with managed_intermediate_storage(docs.sparkSession):
        texts = (
            labelled.groupBy("doc_id", "grade")
            .agg(F.max("text").alias("text"))
            .withColumn("copy", F.col("text"))
        )
        with_signatures = materialize(
            compute_signatures(texts, "copy", family=MinHash(bands=1, band_rows=1))
        )
        group_weights, (num_toxic, num_clean) = materialize_with_metrics(
            with_signatures.groupBy("grade", "copy").agg(
                (1 / F.count("*")).alias("share")
            ),
            "count_if(grade > 0)",
            "count_if(grade = 0)",
        )
        if not (num_toxic and num_clean):
            return SeverityModel(np.zeros(0, np.int64), np.zeros(0), np.array([np.inf]))
        examples = with_signatures.join(
            F.broadcast(group_weights), ["grade", "copy"]
        ).drop("copy")
        features, log_ratios = _select_features(examples, num_toxic, num_clean)
        feature_matrix, labels, sample_weights = _collect_training_data(
            examples, features
        )
    prior = _PRIOR_SHARE * log_ratios
    if levels:
        weights, _ = fit_cumulative_link(
            feature_matrix, np.sign(labels), prior, penalty, sample_weights
        )
        scores = feature_matrix.times(weights, len(labels))
        quantiles = np.arange(1, levels) / levels
        is_toxic = labels > 0
        bin_edges = np.quantile(
            scores[is_toxic],
            quantiles,
            method="inverted_cdf",
            weights=sample_weights[is_toxic],
        )
        labels = np.where(is_toxic, 1 + np.searchsorted(bin_edges, scores), 0)
    return SeverityModel(
        features,
        *fit_cumulative_link(feature_matrix, labels, prior, penalty, sample_weights),
    )


def with_severity(model: SeverityModel, docs: DataFrame) -> DataFrame:
    """Add severity predictions, scoring each ``text`` as a whole.

    A null or empty text scores the same as any text with none of the model's features. Every row is scored, including
    duplicates. Other columns are preserved unless they share a name with an output column. Empty input yields an
    empty result. Each text must fit in a worker's memory.

    Returns:
        The input rows with ``severity`` (expected grade), ``toxic_probability`` (probability of a grade above 0),
        ``grade`` (median grade), and ``toxic`` (whether the median grade is above 0).
    """
    return docs.select(
        pack_other_columns(docs, *_PREDICTION_SCHEMA.names), _prediction_column(model)
    ).select("other.*", "verdict.*")


def without_toxic(model: SeverityModel, docs: DataFrame) -> DataFrame:
    """Filter out the rows that :func:`with_severity` classifies as toxic, preserving all columns."""
    return docs.where(~_prediction_column(model)["toxic"])


def _prediction_column(model: SeverityModel) -> Column:
    @F.arrow_udf(from_arrow_schema(_PREDICTION_SCHEMA))
    def predict(texts: pa.Array) -> pa.Array:
        slices = slice_batches(
            [pa.record_batch({"text": texts})], "text", size=_SLICE_BYTES
        )
        scores = (
            _term_frequencies(batch["text"], model.features).times(
                model.weights, len(batch)
            )
            for batch in slices
        )
        exceedance = exceedance_probabilities(
            np.concatenate([np.zeros(0), *scores]), model.thresholds
        )
        grade = (exceedance > 0.5).sum(axis=1, dtype=np.int32)
        return pa.StructArray.from_arrays(
            [exceedance.sum(axis=1), exceedance[:, 0], grade, grade > 0],
            _PREDICTION_SCHEMA.names,
        )

    return predict(sanitize_text()).alias("verdict")


def _extract_feature_hashes(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and hash of every word and stem, plus the word count of each text."""
    words = Words(texts, _SEPARATORS)
    row_idx = lengths_to_segment_ids(words.counts)
    stem_masks = [(size, words.lengths >= size) for size in _STEM_BYTES]
    hashes = np.concatenate(
        [
            words.hashes(),
            *(words.stem_hashes(size)[has_stem] for size, has_stem in stem_masks),
        ]
    )
    return (
        np.concatenate([row_idx, *(row_idx[has_stem] for _, has_stem in stem_masks)]),
        hashes.view(np.int64),
        words.counts,
    )


def _term_frequencies(texts: pa.Array, features: np.ndarray) -> CooMatrix:
    row_idx, hashes, word_counts = _extract_feature_hashes(texts)
    prefilter = np.zeros(_PREFILTER_SLOTS, bool)
    prefilter[features & (_PREFILTER_SLOTS - 1)] = True
    candidates = np.flatnonzero(prefilter[hashes & (_PREFILTER_SLOTS - 1)])
    found, col_idx = lookup_sorted(features, hashes[candidates])
    flat_idx, counts = np.unique(
        row_idx[candidates[found]] * len(features) + col_idx, return_counts=True
    )
    row_idx, col_idx = np.divmod(flat_idx, max(len(features), 1))
    return CooMatrix(
        row_idx, col_idx, counts / np.sqrt(1 + word_counts[row_idx] / _SMOOTHING_WORDS)
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", size=_SLICE_BYTES):
        row_idx, hashes, _ = _extract_feature_hashes(batch["text"])
        _, first_idx, counts = np.unique(
            hashes + mix64(row_idx).view(np.int64),
            return_index=True,
            return_counts=True,
        )
        row_idx, (features, feature_idx) = row_idx[first_idx], np.unique(
            hashes[first_idx], return_inverse=True
        )
        weighted_counts = (
            np.minimum(counts, _MAX_REPEATS) * batch["share"].to_numpy()[row_idx]
        )
        is_toxic = batch["grade"].to_numpy() > 0
        toxic_counts, clean_counts = (
            np.bincount(feature_idx, weighted_counts * mask[row_idx]).astype(float)
            for mask in (is_toxic, ~is_toxic)
        )
        yield pa.record_batch(
            {"feature": features, "toxic": toxic_counts, "clean": clean_counts}
        )


def _select_features(
    examples: DataFrame, num_toxic: int, num_clean: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted feature hashes that pass the lift and G-test thresholds, and their toxic/clean log-ratios."""
    class_priors = {
        "toxic": num_toxic / (num_toxic + num_clean),
        "clean": num_clean / (num_toxic + num_clean),
    }
    g_test_terms = (
        f"zeroifnull(2 * {label} * ln({label} / (toxic + clean) / {prior}D))"
        for label, prior in class_priors.items()
    )
    toxic_freq, clean_freq = (
        F.col(label) / prior for label, prior in class_priors.items()
    )
    selected = (
        examples.mapInArrow(
            _count_features, "feature bigint, toxic double, clean double"
        )
        .groupBy("feature")
        .agg(*(F.round(F.sum(label), 6).alias(label) for label in class_priors))
        .where(
            F.greatest(toxic_freq, clean_freq)
            > _MIN_LIFT * F.least(toxic_freq, clean_freq)
        )
        .where(
            F.expr(" + ".join(g_test_terms))
            >= _MIN_EVIDENCE * math.log(num_toxic + num_clean)
        )
        .select("feature", F.log((toxic_freq + 1) / (clean_freq + 1)))
    )
    return tuple(
        column.to_numpy() for column in selected.toArrow().sort_by("feature").columns
    )


def _collect_training_data(
    examples: DataFrame, features: np.ndarray
) -> tuple[CooMatrix, np.ndarray, np.ndarray]:
    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", size=_SLICE_BYTES):
            term_freqs = _term_frequencies(batch["text"], features)
            offsets = np.searchsorted(term_freqs.row, np.arange(len(batch) + 1))
            list_arrays = [
                pa.ListArray.from_arrays(offsets, array)
                for array in (term_freqs.column, term_freqs.value)
            ]
            yield batch.drop_columns("text").append_column(
                "columns", list_arrays[0]
            ).append_column("values", list_arrays[1])

    sparse_schema = StructType.fromDDL("columns array<long>, values array<double>")
    table = (
        examples.mapInArrow(
            vectorize, StructType([*examples.drop("text").schema, *sparse_schema])
        )
        .toArrow()
        .sort_by("doc_id")
    )
    columns = table["columns"].combine_chunks()
    values = table["values"].combine_chunks()
    coo_arrays = (columns.value_parent_indices(), columns.flatten(), values.flatten())
    return (
        CooMatrix(*(array.to_numpy() for array in coo_arrays)),
        table["grade"].to_numpy(),
        table["share"].to_numpy(),
    )
