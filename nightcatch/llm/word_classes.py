"""Exchange clustering: find word classes that maximise the likelihood of a class bigram model.

The model follows Brown et al. (Computational Linguistics, 1992) and the exchange step follows Kneser and Ney
(Eurospeech 1993). As in Uszkoreit and Brants (ACL 2008), words are partitioned into blocks that hold their own bigram
counts, and each iteration reassigns a subset of the words to their best classes in parallel. Only the class
assignments and the class transition matrix are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightcatch.llm.arrays import (
    mix64,
    lengths_to_segment_ids,
    pack_payloads,
    find_runs,
    unpack_payloads,
)
from nightcatch.sources.workspace import materialize

MESSAGE_SCHEMA = "address bigint, parcel binary"
_FOLLOWING, _PRECEDING = 0, 1
_WORDS_AT_ONCE = 128


@dataclass(frozen=True)
class Clustering:
    """Word-to-class assignments and the matrix of transition counts from each class (row) to the next (column)."""

    classes: np.ndarray
    transitions: np.ndarray

    @property
    def likelihood(self) -> float:
        """The class-dependent part of the corpus log-likelihood."""
        return float(
            _x_log_x(self.transitions).sum()
            - 2 * _x_log_x(self.transitions.sum(axis=1)).sum()
        )


def partition_bigram_counts(
    left_ids: np.ndarray, right_ids: np.ndarray, vocab_size: int, num_blocks: int
) -> pa.Table:
    """Count bigrams of word IDs and hash-partition the partial counts for aggregation."""
    bigrams, counts = np.unique(
        left_ids.astype(np.int64) * vocab_size + right_ids, return_counts=True
    )
    return pack_payloads(
        (mix64(bigrams) % num_blocks).astype(np.min_scalar_type(num_blocks)),
        bigrams,
        counts,
    )


def build_neighbour_blocks(
    partial_counts_df: DataFrame, vocab_size: int, num_blocks: int
) -> DataFrame:
    """Sum the output of :func:`partition_bigram_counts` and materialize predecessor and successor counts per word block.

    Counts are summed before grouping by word, so even the most frequent word has at most two entries per neighbour.
    """

    def sum_and_partition(messages: pa.Table) -> pa.Table:
        bigrams, counts = _sum_by_key(messages)
        left, right = np.divmod(bigrams, vocab_size)
        keys = np.concatenate(
            [
                (2 * left + _FOLLOWING) * vocab_size + right,
                (2 * right + _PRECEDING) * vocab_size + left,
            ]
        )
        order = np.argsort(keys)
        keys = keys[order]
        counts = np.tile(counts, 2)[order]
        return pack_payloads(
            (keys // (2 * vocab_size) % num_blocks).astype(
                np.min_scalar_type(num_blocks)
            ),
            keys,
            counts,
        )

    def merge_block(messages: pa.Table) -> pa.Table:
        keys, counts = _sum_by_key(messages)
        return pack_payloads(
            np.full(len(keys), messages["address"][0].as_py()), keys, counts
        )

    summed_df = partial_counts_df.groupBy("address").applyInArrow(
        sum_and_partition, MESSAGE_SCHEMA
    )
    return materialize(
        summed_df.groupBy("address").applyInArrow(merge_block, MESSAGE_SCHEMA)
    )


def run_exchange_clustering(
    neighbours_df: DataFrame,
    num_movable: int,
    num_fixed: int,
    num_classes: int,
    num_iterations: int,
) -> Clustering:
    """Cluster the first ``num_movable`` words, whose IDs are in descending order of frequency.

    Each of the next ``num_fixed`` words gets its own class. Simultaneous moves can cancel each other's gains, so an
    iteration that lowers the likelihood is discarded and halves the fraction of words reassigned in the next one.
    """
    classes = np.concatenate(
        [np.arange(num_movable) % num_classes, num_classes + np.arange(num_fixed)]
    )
    best = _build_clustering(neighbours_df, classes, num_classes + num_fixed)
    num_subsets = 2
    for iteration in range(num_iterations):
        is_active = (
            mix64(np.arange(len(classes))) % num_subsets == iteration % num_subsets
        ) & (np.arange(len(classes)) < num_movable)
        candidate = _build_clustering(
            neighbours_df,
            _reassign_words(neighbours_df, best, is_active, num_classes),
            num_classes + num_fixed,
        )
        if candidate.likelihood >= best.likelihood:
            best = candidate
        else:
            num_subsets *= 2
    return best


def likelihood_gains(
    transitions: np.ndarray,
    current_classes: np.ndarray,
    following: np.ndarray,
    preceding: np.ndarray,
    self_counts: np.ndarray,
) -> np.ndarray:
    """Return the log-likelihood gain of adding each word to each class after removing it from its current class.

    Args:
        following, preceding: Per-class counts of the other words that follow and precede each word.
        self_counts: The number of times each word follows itself.
    """
    word_indices = np.arange(len(current_classes))
    class_ids = np.arange(len(transitions))
    word_totals = following.sum(axis=1) + self_counts
    class_totals = np.tile(transitions.sum(axis=1), (len(current_classes), 1))
    class_totals[word_indices, current_classes] -= word_totals
    intra_class_counts = following + preceding + self_counts[:, None]
    diagonal = np.tile(transitions.diagonal(), (len(current_classes), 1))
    diagonal[word_indices, current_classes] -= intra_class_counts[
        word_indices, current_classes
    ]
    gains = _x_log_x_delta(diagonal, intra_class_counts) - 2 * _x_log_x_delta(
        class_totals, word_totals[:, None]
    )
    for matrix, side_counts, opposite_counts in (
        (transitions.T, following, preceding),
        (transitions, preceding, following),
    ):
        word_idx, neighbour_class = np.nonzero(side_counts)
        increments = side_counts[word_idx, neighbour_class][:, None]
        cell_counts = (
            matrix[neighbour_class]
            - (current_classes[word_idx, None] == class_ids) * increments
        )
        same_class_idx = np.flatnonzero(neighbour_class == current_classes[word_idx])
        cell_counts[same_class_idx] -= opposite_counts[word_idx[same_class_idx]]
        deltas = _x_log_x_delta(cell_counts, increments)
        deltas[np.arange(len(word_idx)), neighbour_class] = 0
        run_starts, _ = find_runs(word_idx)
        gains[word_idx[run_starts]] += np.add.reduceat(deltas, run_starts)
    return gains


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _x_log_x_delta(counts: np.ndarray, increments: np.ndarray) -> np.ndarray:
    return _x_log_x(counts + increments) - _x_log_x(counts)


def _sum_by_key(messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    _, keys, counts = unpack_payloads(messages["parcel"], 2)
    order = np.argsort(keys)
    run_starts, _ = find_runs(keys[order])
    return keys[order[run_starts]], np.add.reduceat(counts[order], run_starts)


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], vocab_size: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each block as arrays of word ID, side, neighbour ID and count, sorted by word ID."""
    for batch in batches:
        for row_idx in range(len(batch)):
            _, keys, counts = unpack_payloads(batch["parcel"].slice(row_idx, 1), 2)
            word_side_keys, neighbour_ids = np.divmod(keys, vocab_size)
            yield word_side_keys >> 1, word_side_keys & 1, neighbour_ids, counts


def _build_clustering(
    neighbours_df: DataFrame, classes: np.ndarray, total_classes: int
) -> Clustering:
    compact_classes = classes.astype(np.min_scalar_type(total_classes))

    def count_transitions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cell_counts = np.zeros(total_classes * total_classes, np.int64)
        for word_ids, sides, neighbour_ids, counts in _iter_blocks(
            batches, len(compact_classes)
        ):
            cell_idx = (
                compact_classes[word_ids].astype(np.int64) * total_classes
                + compact_classes[neighbour_ids]
            )
            cell_counts += np.bincount(
                cell_idx, counts * (sides == _FOLLOWING), len(cell_counts)
            ).astype(np.int64)
        yield pa.record_batch(
            {"cell": np.flatnonzero(cell_counts), "count": cell_counts[cell_counts > 0]}
        )

    totals = (
        neighbours_df.mapInArrow(count_transitions, "cell bigint, count bigint")
        .groupBy("cell")
        .agg(F.sum("count"))
        .toArrow()
    )
    transitions = np.zeros(total_classes * total_classes)
    transitions[totals[0].to_numpy()] = totals[1].to_numpy()
    return Clustering(
        compact_classes, transitions.reshape(total_classes, total_classes)
    )


def _reassign_words(
    neighbours_df: DataFrame,
    clustering: Clustering,
    is_active: np.ndarray,
    num_classes: int,
) -> np.ndarray:
    classes = clustering.classes
    transitions = clustering.transitions
    total_classes = len(clustering.transitions)

    def select_best_classes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches, len(classes)):
            word_ids, sides, neighbour_ids, counts = (
                column[is_active[block[0]]] for column in block
            )
            run_starts, run_lengths = find_runs(word_ids)
            row_idx = lengths_to_segment_ids(run_lengths)
            is_self_bigram = word_ids == neighbour_ids
            self_counts = (
                np.bincount(row_idx, counts * is_self_bigram, len(run_starts)) / 2
            )
            cell_idx = (2 * row_idx + sides) * total_classes + classes[neighbour_ids]
            neighbour_counts = np.bincount(
                cell_idx, counts * ~is_self_bigram, 2 * total_classes * len(run_starts)
            ).reshape(-1, 2, total_classes)
            for start in range(0, len(run_starts), _WORDS_AT_ONCE):
                chunk = slice(start, start + _WORDS_AT_ONCE)
                chunk_word_ids = word_ids[run_starts[chunk]]
                following = neighbour_counts[chunk, _FOLLOWING]
                preceding = neighbour_counts[chunk, _PRECEDING]
                gains = likelihood_gains(
                    transitions,
                    classes[chunk_word_ids],
                    following,
                    preceding,
                    self_counts[chunk],
                )
                yield pa.record_batch(
                    {
                        "word": chunk_word_ids,
                        "class": gains[:, :num_classes].argmax(axis=1),
                    }
                )

    assignments = neighbours_df.mapInArrow(
        select_best_classes, "word bigint, class bigint"
    ).toArrow()
    new_classes = classes.copy()
    new_classes[assignments["word"].to_numpy()] = assignments["class"].to_numpy()
    return new_classes
