"""Text scoring with a Brown class-based bigram language model.

A token's probability is the transition probability from the previous class to its class, times its emission probability
in that class. A text is tokenized into words, with ASCII letters lowercased, followed by one end-of-sequence (EOS)
token, which also serves as the context of the first word.

*Frequent* words are assigned classes by exchange clustering. They are limited in number and length, and are broadcast.
All other (*tail*) words stay in a DataFrame and are joined. Each tail word that meets the minimum count is assigned the
class that best fits its left contexts, and the rest share the *rare* class with unknown words. As the context of the
next token, every tail word is treated as rare, so a token can be scored without looking up the previous word's row.

Transitions use Witten-Bell interpolation with the class frequencies. The total count of unknown words is the number of
singletons (the Good-Turing estimate) plus one, so the probabilities of all tokens sum to one. A byte-level model fitted
on the singletons distributes that mass over all spellings, which is what gives junk text a low probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nightcatch.llm.arrays import (
    lengths_to_offsets,
    to_bytes_and_offsets,
    lengths_to_segment_ids,
)
from nightcatch.llm.corpus import (
    pack_other_columns,
    sanitize_text,
    managed_intermediate_storage,
)
from nightcatch.llm.word_classes import (
    MESSAGE_SCHEMA,
    Clustering,
    partition_bigram_counts,
    run_exchange_clustering,
    build_neighbour_blocks,
)
from nightcatch.llm.words import slice_batches, split_words
from nightcatch.sources.workspace import materialize

SCORE_COLUMNS = (
    "n_tokens",
    "n_known",
    "base_score",
    "score",
    "spelling_score",
    "perplexity",
)

_MAX_FREQUENT_WORD_LENGTH = 64
_SLICE_BYTES = 1 << 23
_TOKENS_PER_BLOCK = 1 << 19
_WORDS_PER_BLOCK = 1 << 12


@dataclass(frozen=True)
class ClassBigramModel:
    """A fitted model. Token IDs cover the frequent words first, then one ID for all rare words, then one for EOS.

    Attributes:
        word_counts: Every ``word`` in the training texts with its ``count``.
        tail_classes: The ``word_class`` of each ``word`` that meets the minimum count but is not a frequent word.
        frequent_words: The clustered words, as a broadcast Arrow array.
        counts: The number of occurrences of each token ID in the training texts.
        clustering: The class of each token ID, and the transition counts between classes.
        distinct_tokens: The number of distinct tokens in the training texts.
        unknown_count: The pseudo-count for all unknown words combined.
        log_bytes: The log10 probability of each byte in an unknown word, followed by that of the end of the word.
    """

    word_counts: DataFrame
    tail_classes: DataFrame
    frequent_words: Broadcast
    counts: np.ndarray
    clustering: Clustering
    distinct_tokens: int
    unknown_count: int
    log_bytes: np.ndarray

    @property
    def tokens(self) -> int:
        """The total number of tokens in the training texts."""
        return int(self.counts.sum())

    def log_transitions(self) -> np.ndarray:
        """Return the smoothed log10 transition probabilities from each class (row) to each class (column)."""
        observed = self.clustering.transitions
        sizes = self.class_sizes()
        n_successors = np.maximum((observed > 0).sum(axis=1, keepdims=True), 1)
        smoothed = (observed + n_successors * sizes / sizes.sum()) / (
            observed.sum(axis=1, keepdims=True) + n_successors
        )
        return np.log10(
            smoothed, where=smoothed > 0, out=np.full_like(smoothed, -np.inf)
        )

    def log_emissions(self) -> np.ndarray:
        """Return the log10 emission probability of each token ID in its class. The rare ID uses a count of one."""
        emission_counts = np.concatenate(
            [self.counts[:-2], [1, max(self.counts[-1], 1)]]
        )
        return np.log10(emission_counts / self.class_sizes()[self.clustering.classes])

    def class_sizes(self) -> np.ndarray:
        """Return the token count of each class, including unknown words. The rare and EOS classes come last."""
        sizes = self.clustering.transitions.sum(axis=0)
        return np.concatenate(
            [sizes[:-2], [sizes[-2] + self.unknown_count, max(sizes[-1], 1)]]
        )


def fit(
    docs: DataFrame,
    *,
    classes: int = 32,
    passes: int = 8,
    clustered_words: int = 1 << 18,
    min_count: int = 5,
) -> ClassBigramModel:
    """Fit a model on the ``text`` column. Each text is read in full, so it must fit in a worker's memory.

    Null texts are treated as empty, duplicate rows are all counted, and an empty input yields an empty vocabulary. Ties
    between equally frequent words are broken by code-point order, and ties between classes go to the first class.

    Args:
        classes: The number of classes for frequent words.
        passes: The number of exchange clustering passes.
        clustered_words: The maximum number of frequent words.
        min_count: The minimum number of occurrences for a word to be assigned a class.
    """
    texts = docs.select(sanitize_text())
    with managed_intermediate_storage(docs.sparkSession) as persist:
        partial_counts = texts.mapInArrow(_count_words, "word string, count bigint")
        word_counts = persist(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
        )
        agg_exprs = (
            "sum(count)",
            "count(*)",
            "count_if(count = 1)",
            f"count_if(count >= {min_count})",
        )
        n_words, n_distinct, n_singletons, n_eligible = word_counts.selectExpr(
            *agg_exprs
        ).first()
        frequent = (
            word_counts.where(
                f"count >= {min_count} AND octet_length(word) <= {_MAX_FREQUENT_WORD_LENGTH}"
            )
            .orderBy(F.desc("count"), "word")
            .limit(clustered_words)
            .toArrow()
        )
        frequent_words = docs.sparkSession.sparkContext.broadcast(
            frequent["word"].combine_chunks()
        )
        frequent_counts = frequent["count"].to_numpy()
        n_docs = texts.count()
        counts = np.concatenate(
            [frequent_counts, [(n_words or 0) - frequent_counts.sum(), n_docs]]
        )
        n_blocks = math.ceil(
            max(counts.sum() / _TOKENS_PER_BLOCK, len(counts) / _WORDS_PER_BLOCK)
        )
        neighbours = build_neighbour_blocks(
            _count_bigrams(texts, frequent_words, n_blocks), len(counts), n_blocks
        )
        clustering = run_exchange_clustering(
            neighbours, len(frequent_counts), 2, classes, passes
        )
        tail_classes = word_counts.selectExpr("word", "0 AS word_class").limit(0)
        if n_eligible > len(frequent):
            contexts = _count_contexts(texts, frequent_words, clustering.classes)
            tail_classes, clustering = _assign_tail_classes(
                contexts, word_counts.where(f"count >= {min_count}"), clustering
            )
            tail_classes = persist(tail_classes)
        log_bytes = _fit_byte_model(word_counts.where("count = 1").select("word"))
    return ClassBigramModel(
        word_counts,
        tail_classes,
        frequent_words,
        counts,
        clustering,
        n_distinct + (n_docs > 0),
        n_singletons + 1,
        log_bytes,
    )


def score(model: ClassBigramModel, docs: DataFrame) -> DataFrame:
    """Score the full ``text`` of each row.

    A null or empty text consists of the EOS token only. Every row is scored, including duplicates. Other columns are
    preserved unless their names collide with an output column. An empty input yields an empty result.

    Returns:
        Each row without ``text``, plus ``n_tokens`` and ``n_known`` (tokens seen in training). ``score`` is the log10
        probability of the tokens with all unknown words mapped to one token, and ``base_score`` is the same under an
        add-one unigram model. ``spelling_score`` is the log10 probability of the unknown words' spellings.
        ``perplexity`` combines ``score`` and ``spelling_score``, and is the metric to filter on.
    """
    sizes = model.class_sizes()
    # Log10 probability of a word with a count of one, indexed by the previous class and the word's own class.
    unit_log_probs = F.lit(
        (model.log_transitions() - np.log10(np.maximum(sizes, 1))).ravel()
    )
    unit_log_prob = unit_log_probs[
        F.col("before") * len(sizes) + F.coalesce("word_class", F.lit(len(sizes) - 2))
    ]
    with managed_intermediate_storage(docs.sparkSession) as persist:
        partial_scores = materialize(
            _score_frequent_words(model, docs).withColumn(
                "row", F.monotonically_increasing_id()
            )
        )
        rare_scores = (
            partial_scores.select("row", F.inline("rare_words"))
            .join(model.word_counts, "word", "left")
            .join(model.tail_classes, "word", "left")
            .groupBy("row")
            .agg(
                F.count("count").alias("rare_known"),
                F.sum(F.log10(F.col("count") + 1)).alias("rare_base"),
                F.sum(
                    unit_log_prob
                    + F.log10(F.coalesce("count", F.lit(model.unknown_count)))
                ).alias("rare_score"),
                F.expr("sum(spelling) FILTER (WHERE count IS NULL) AS spelling"),
            )
        )
        base_log_denominator = math.log10(model.tokens + model.distinct_tokens + 1)
        total_score = F.col("score") + F.zeroifnull("rare_score")
        return persist(
            partial_scores.join(rare_scores, "row", "left").select(
                "other.*",
                "n_tokens",
                (F.col("n_known") + F.zeroifnull("rare_known")).alias("n_known"),
                (
                    F.col("base")
                    + F.zeroifnull("rare_base")
                    - F.col("n_tokens") * base_log_denominator
                ).alias("base_score"),
                total_score.alias("score"),
                F.zeroifnull("spelling").alias("spelling_score"),
                F.pow(
                    10, -(total_score + F.zeroifnull("spelling")) / F.col("n_tokens")
                ).alias("perplexity"),
            )
        )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", size=2 * _SLICE_BYTES):
        word_counts = split_words(pc.ascii_lower(batch["text"]))[0].value_counts()
        yield pa.record_batch(word_counts.flatten(), ["word", "count"])


def _encode_token_ids(
    texts: pa.Array, frequent_words: pa.Array
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the concatenated token IDs of all texts, the offsets of each text, and the rare words in order."""
    words, counts = split_words(pc.ascii_lower(texts))
    rare_id = len(frequent_words)
    eos_id = len(frequent_words) + 1
    token_ids = pc.index_in(words, frequent_words).fill_null(rare_id).to_numpy()
    return (
        np.insert(token_ids, lengths_to_offsets(counts)[1:], eos_id),
        lengths_to_offsets(counts + 1),
        words.filter(token_ids == rare_id),
    )


def _count_bigrams(
    texts: DataFrame, frequent_words: Broadcast, n_blocks: int
) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", size=_SLICE_BYTES):
            token_ids, _, _ = _encode_token_ids(batch["text"], frequent_words.value)
            yield from partition_bigram_counts(
                np.roll(token_ids, 1),
                token_ids,
                len(frequent_words.value) + 2,
                n_blocks,
            ).to_batches()

    return texts.mapInArrow(count_partition, MESSAGE_SCHEMA)


def _count_contexts(
    texts: DataFrame, frequent_words: Broadcast, classes: np.ndarray
) -> DataFrame:
    """Return partial counts for each tail ``word`` and the class of its preceding token (``before``)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", size=_SLICE_BYTES):
            token_ids, _, rare_words = _encode_token_ids(
                batch["text"], frequent_words.value
            )
            prev_classes = classes[
                np.roll(token_ids, 1)[token_ids == len(classes) - 2]
            ].astype(np.int32)
            grouped = pa.table({"word": rare_words, "before": prev_classes}).group_by(
                ["word", "before"], use_threads=False
            )
            yield from grouped.aggregate([([], "count_all")]).to_batches()

    return texts.mapInArrow(
        count_partition, "word string, before int, count_all bigint"
    )


def _assign_tail_classes(
    contexts: DataFrame, eligible_words: DataFrame, clustering: Clustering
) -> tuple[DataFrame, Clustering]:
    """Move eligible tail words from the rare class to their best-fitting class, and update the transition counts.

    Words are assigned independently, as each is too infrequent to affect another's assignment.
    """
    transitions = clustering.transitions.copy()
    smoothed = transitions[:, :-2] + 1 / len(transitions)
    log_context_probs = np.log(smoothed / smoothed.sum(axis=0))

    @F.arrow_udf("int")
    def best_class(context_counts: pa.Array) -> pa.Array:
        prev_class, count = (
            field.to_numpy() for field in context_counts.flatten().flatten()
        )
        counts = np.zeros((len(context_counts), len(log_context_probs)))
        counts[
            lengths_to_segment_ids(context_counts.value_lengths().to_numpy()),
            prev_class,
        ] = count
        return pa.array((counts @ log_context_probs).argmax(axis=1), pa.int32())

    assignments = materialize(
        contexts.join(eligible_words, "word", "left_semi")
        .groupBy("word", "before")
        .agg(F.sum("count_all").alias("count"))
        .groupBy("word")
        .agg(F.collect_list(F.struct("before", "count")).alias("seen"))
        .withColumn("word_class", best_class("seen"))
    )
    transition_deltas = (
        assignments.select("word_class", F.inline("seen"))
        .groupBy("before", "word_class")
        .sum("count")
    )
    for prev_class, word_class, count in transition_deltas.collect():
        transitions[prev_class, [word_class, -2]] += count, -count
    return assignments.drop("seen"), replace(clustering, transitions=transitions)


def _fit_byte_model(words: DataFrame) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(257, np.int64)
        for batch in batches:
            counts += np.append(
                np.bincount(to_bytes_and_offsets(batch["word"])[0], minlength=256),
                len(batch),
            )
        yield pa.record_batch({"byte": np.arange(257), "count": counts})

    byte_totals = (
        words.mapInArrow(count_partition, "byte bigint, count bigint")
        .groupBy("byte")
        .sum("count")
        .toArrow()
    )
    counts = 1 + np.bincount(byte_totals[0].to_numpy(), byte_totals[1].to_numpy(), 257)
    return np.log10(counts / counts.sum())


def _score_frequent_words(model: ClassBigramModel, docs: DataFrame) -> DataFrame:
    """Score the tokens that need no join, and list the remaining ``rare_words`` with context and spelling score."""
    frequent_words = model.frequent_words
    classes = model.clustering.classes
    log_bytes = model.log_bytes
    known_counts = np.concatenate([model.counts[:-2], [0, model.counts[-1]]])
    lookup_tables = docs.sparkSession.sparkContext.broadcast(
        (known_counts, model.log_transitions(), model.log_emissions())
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, transitions, emissions = lookup_tables.value
        for batch in slice_batches(batches, "text", size=_SLICE_BYTES):
            token_ids, offsets, rare_words = _encode_token_ids(
                batch["text"], frequent_words.value
            )
            token_classes = classes[token_ids]
            token_counts = counts[token_ids]
            is_rare = token_ids == len(counts) - 2
            prev_classes, (word_bytes, word_offsets) = np.roll(
                token_classes, 1
            ), to_bytes_and_offsets(rare_words)
            log_probs = np.where(
                is_rare,
                0,
                transitions[prev_classes, token_classes] + emissions[token_ids],
            )
            spelling_scores = (
                np.add.reduceat(log_bytes[word_bytes], word_offsets[:-1])
                + log_bytes[-1]
            )
            rare_batch = pa.record_batch(
                {
                    "word": rare_words,
                    "before": prev_classes[is_rare].astype("i4"),
                    "spelling": spelling_scores,
                }
            )
            yield pa.record_batch(
                {
                    "other": batch["other"],
                    "n_tokens": np.diff(offsets),
                    "n_known": np.diff(lengths_to_offsets(token_counts > 0)[offsets]),
                    "base": np.add.reduceat(np.log10(token_counts + 1), offsets[:-1]),
                    "score": np.add.reduceat(log_probs, offsets[:-1]),
                    "rare_words": pa.ListArray.from_arrays(
                        lengths_to_offsets(is_rare)[offsets],
                        rare_batch.to_struct_array(),
                    ),
                }
            )

    input_df = docs.select(
        pack_other_columns(docs, "text", *SCORE_COLUMNS), sanitize_text()
    )
    score_schema = StructType.fromDDL(
        "n_tokens bigint, n_known bigint, base double, score double,"
        " rare_words array<struct<word: string, before: int, spelling: double>>"
    )
    return input_df.mapInArrow(
        score_partition, StructType([input_df.schema["other"], *score_schema])
    )
