"""A self-join on n-gram Jaccard similarity with Bayesian candidate pruning (Satuluri and Parthasarathy, VLDB 2012).

The MinHash signatures of a candidate pair are compared in chunks. Under a uniform prior, ``m`` matches among ``n``
hashes give the similarity a Beta(m + 1, n - m + 1) posterior. A pair is pruned as soon as its posterior probability of
reaching the threshold falls below a tolerance. The remaining pairs are verified by exact set intersection, so there
are no false positives.
"""

from __future__ import annotations

import math
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame

from nightcatch.llm.minhash import MinHash
from nightcatch.llm.near_duplicates import (
    PART_BYTES,
    SIMILARITY_THRESHOLD,
    select_cluster_representatives,
    cluster_near_duplicates,
)

TOLERANCE = 1e-6
_VALUES_PER_STEP = 32
_PAIR_BATCH_SIZE = 1 << 12


class BayesianPruning:
    """Prune candidate pairs whose signatures show that they are unlikely to reach the similarity threshold."""

    def __init__(self, threshold: float, tolerance: float, signature_size: int):
        hash_counts = [
            *range(_VALUES_PER_STEP, signature_size, _VALUES_PER_STEP),
            signature_size,
        ]
        self.least_agreements = {
            num_compared: sum(
                posterior < tolerance
                for posterior in compute_threshold_posteriors(threshold, num_compared)
            )
            for num_compared in hash_counts
        }

    def __call__(
        self, signatures: np.ndarray, one: np.ndarray, other: np.ndarray
    ) -> np.ndarray:
        """Return the indices of the pairs that pass every pruning step. Pair ``i`` is rows ``one[i]`` and ``other[i]``."""
        retained_batches = [np.zeros(0, np.int64)]
        signature_chunks = list(
            map(
                np.ascontiguousarray, np.hsplit(signatures, list(self.least_agreements))
            )
        )
        for batch_start in range(0, len(one), _PAIR_BATCH_SIZE):
            candidates = np.arange(
                batch_start, min(batch_start + _PAIR_BATCH_SIZE, len(one))
            )
            match_counts = np.zeros(len(candidates), np.int64)
            for chunk, min_matches in zip(
                signature_chunks, self.least_agreements.values()
            ):
                matches = chunk.take(one[candidates], axis=0) == chunk.take(
                    other[candidates], axis=0
                )
                match_counts += np.einsum("ij->i", matches.view(np.uint8))
                keep_mask = match_counts >= min_matches
                candidates = candidates[keep_mask]
                match_counts = match_counts[keep_mask]
            retained_batches.append(candidates)
        return np.concatenate(retained_batches)


def compute_threshold_posteriors(threshold: float, num_compared: int) -> list[float]:
    """Return the posterior probability that the similarity reaches the threshold, for 0 to ``num_compared`` matches."""
    # The upper tail of Beta(m + 1, n - m + 1) equals the probability of at most m successes in n + 1 trials.
    trials = num_compared + 1
    binomial_pmf = (
        math.comb(trials, k) * threshold**k * (1 - threshold) ** (trials - k)
        for k in range(trials)
    )
    return list(accumulate(binomial_pmf))


def jaccard_join(
    docs_df: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    minhash: MinHash = MinHash(),
    *,
    tolerance: float = TOLERANCE,
    count_links: bool = True,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Return each document with its cluster ID (``class_id``) and number of near-duplicates (``n_links``).

    The schema and the handling of nulls, empty texts, duplicate rows, extra columns and empty input match
    :func:`nightcatch.llm.near_duplicates.cluster_near_duplicates`. The threshold is inclusive.
    """
    pruner = BayesianPruning(threshold, tolerance, minhash.size)
    return cluster_near_duplicates(
        docs_df,
        threshold,
        minhash,
        prune=pruner,
        count_links=count_links,
        part_bytes=part_bytes,
    )


def deduplicate_by_jaccard(
    docs_df: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest ``doc_id`` and preserving all columns."""
    return select_cluster_representatives(
        docs_df, jaccard_join(docs_df, threshold, count_links=False)
    )
