"""Exact top-k inner product search using columnar branch and bound (based on de Vries et al., SIGMOD 2002).

Queries and candidates are hash-partitioned into blocks, and each pair of query and candidate blocks is processed in one
task. Candidates are stored in columnar layout, and a query's scores are accumulated a few dimensions at a time. The
remaining dimensions contribute at most the product of the two remaining norms, so candidates that cannot reach the
k-th best exact score are pruned and their remaining values are skipped.

Vectors are integer-valued, so scores and ties are exact. The rare vectors whose partial sums could overflow 64 bits go
through the same search with arbitrary-precision integers.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightcatch.llm.arrays import to_padded_matrix
from nightcatch.llm.corpus import is_finite_vector
from nightcatch.sources.workspace import materialize_with_metrics

_DIMENSIONS_PER_STEP = 16
_SEEDS_PER_RESULT = 4
# Below this squared norm, no partial inner product of two vectors can overflow 64 bits.
_MAX_SQUARED_NORM = 2.0**61
# Loosens the pruning bounds by more than the floating-point rounding error.
_ROUNDING_MARGIN = 1 + 1e-9
_OVERFLOW_MESSAGE = "One of the best scores does not fit 64 bits."


def quantize(vector_col: str, scale: int = 256) -> Column:
    """Map each component ``x`` to ``floor(scale * x)``, stored as a double to avoid overflow."""
    scaled = F.transform(vector_col, lambda value: value.cast("double") * scale)
    return F.transform(
        scaled, lambda value: F.rint(value) - (F.rint(value) > value).cast("double")
    )


def top_k(
    vectors: DataFrame,
    is_query: Column,
    k: int,
    *,
    block_queries: int = 8192,
    block_candidates: int = 8192,
) -> DataFrame:
    """For each row matching ``is_query``, return the ``k`` other rows whose ``vector`` has the highest inner product.

    Ties are broken by the smaller ``vec_id``, and a query with fewer than ``k`` candidates returns all of them. Rows
    with a null id, a null vector, or a null or non-finite component are ignored. Shorter vectors are zero-padded.
    Duplicate rows are treated as separate queries and candidates. Other columns are dropped, and empty input produces
    an empty result. The job fails if a score in the result overflows 64 bits.

    Args:
        vectors: ``vec_id`` and an integer-valued ``vector``, such as the output of :func:`quantize`.
        block_queries, block_candidates: Approximate number of each per task. These do not affect the result.

    Returns:
        ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.
    """
    valid_df, (candidate_count, query_count, num_dims) = materialize_with_metrics(
        vectors.where(F.col("vec_id").isNotNull() & is_finite_vector("vector")).select(
            F.col("vec_id").cast("long"),
            "vector",
            is_query.alias("is_query"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "count(*)",
        "count_if(is_query)",
        "greatest(max(size(vector)), 1)",
    )
    num_query_blocks = max(1, math.ceil(query_count / block_queries))
    num_candidate_blocks = max(1, math.ceil(candidate_count / block_candidates))

    def assign_blocks(
        df: DataFrame,
        block_col: str,
        num_blocks: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        return df.selectExpr(
            "row AS row",
            "vec_id AS vec_id",
            "vector AS vector",
            f"pmod(xxhash64(row), {num_blocks}) AS {block_col}",
            f"explode(sequence(0L, {num_replicas - 1})) AS {replica_col}",
        )

    block_keys = ("query_block", "candidate_block")
    queries = assign_blocks(
        valid_df.where("is_query"),
        "query_block",
        num_query_blocks,
        "candidate_block",
        num_candidate_blocks,
    )
    candidates = assign_blocks(
        valid_df,
        "candidate_block",
        num_candidate_blocks,
        "query_block",
        num_query_blocks,
    )
    block_top_k = (
        queries.groupBy(*block_keys)
        .cogroup(candidates.groupBy(*block_keys))
        .applyInArrow(
            lambda queries, candidates: _search_block(queries, candidates, k, num_dims),
            "query_row bigint, query_id bigint, vec_id bigint, score bigint",
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    )
    global_top_k = block_top_k.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).where(F.col("rank") <= k)
    return global_top_k.withColumn(
        "score", F.coalesce("score", F.raise_error(_OVERFLOW_MESSAGE))
    )


class ColumnarBlock:
    """Candidate vectors in columnar layout, with dimensions ordered by descending sum of squares."""

    def __init__(self, vectors: np.ndarray):
        self._order = np.argsort(
            -np.square(vectors.astype(float)).sum(axis=0), kind="stable"
        )
        self._columns = np.ascontiguousarray(vectors[:, self._order].T)
        self._remaining = _remaining_norms(self._columns) * _ROUNDING_MARGIN

    def contenders(
        self, query: np.ndarray, indices: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Prune ``indices`` to the candidates that may be in or tied with the top ``k``; return them with scores."""
        query = query[self._order]
        query_norms = _remaining_norms(query)
        scores = np.zeros(len(indices), query.dtype)
        threshold = -math.inf
        for step, start in enumerate(range(0, len(query), _DIMENSIONS_PER_STEP)):
            for dimension in range(
                start, min(start + _DIMENSIONS_PER_STEP, len(query))
            ):
                scores += query[dimension] * self._columns[dimension].take(indices)
            if len(indices) > k:
                # Fully score the current top candidates to get a lower bound on the k-th best score.
                seed_count = min(len(indices), _SEEDS_PER_RESULT * k)
                seeds = indices[np.argpartition(scores, -seed_count)[-seed_count:]]
                threshold = max(threshold, np.sort(query @ self._columns[:, seeds])[-k])
                can_reach = threshold - scores <= query_norms[step] * self._remaining[
                    step
                ].take(indices)
                indices = indices[can_reach]
                scores = scores[can_reach]
        return indices, scores


def _remaining_norms(columns: np.ndarray) -> np.ndarray:
    """Return the Euclidean norm of the dimensions remaining after each step."""
    squared_norms = np.add.reduceat(
        np.square(columns.astype(float)),
        np.arange(0, len(columns), _DIMENSIONS_PER_STEP),
    )
    suffix_sums = np.cumsum(squared_norms[:0:-1], axis=0)[::-1]
    return np.sqrt(np.concatenate([suffix_sums, np.zeros_like(squared_norms[:1])]))


def _split_by_norm(
    rows: pa.Table, num_dims: int
) -> Iterator[tuple[bool, pa.Table, np.ndarray]]:
    """Group vectors by whether their norm risks overflow, yielding the flag, rows and matrix of each group."""
    vectors = to_padded_matrix(
        rows["vector"], num_dims, rows["vector"].type.value_type.to_pandas_dtype()
    )
    is_large = np.square(vectors.astype(float)).sum(axis=1) >= _MAX_SQUARED_NORM
    return (
        (flag, rows.filter(is_large == flag), vectors[is_large == flag])
        for flag in np.unique(is_large)
    )


def _search_block(
    queries: pa.Table, candidates: pa.Table, k: int, num_dims: int
) -> pa.Table:
    """Return each query's top ``k`` within one candidate block.

    Scores below the int64 range become null and rank last instead of failing, since other blocks may have better ones.
    """
    results = []
    group_pairs = itertools.product(
        _split_by_norm(queries, num_dims), _split_by_norm(candidates, num_dims)
    )
    for (is_large_query, query_table, query_vectors), (
        is_large_candidate,
        candidate_table,
        candidate_vectors,
    ) in group_pairs:
        to_int = (
            np.frompyfunc(int, 1, 1)
            if is_large_query or is_large_candidate
            else np.int64
        )
        block = ColumnarBlock(to_int(candidate_vectors))
        rows = candidate_table["row"].to_numpy()
        ids = candidate_table["vec_id"].to_numpy()
        for vector, row, query_id in zip(
            to_int(query_vectors),
            query_table["row"].to_numpy(),
            query_table["vec_id"].to_numpy(),
        ):
            indices, scores = block.contenders(vector, np.flatnonzero(rows != row), k)
            for i in np.lexsort((ids[indices], -scores))[:k]:
                if scores[i] >= 2**63:
                    raise OverflowError(_OVERFLOW_MESSAGE)
                results.append(
                    (
                        row,
                        query_id,
                        ids[indices[i]],
                        scores[i] if scores[i] >= -(2**63) else None,
                    )
                )
    names = ["query_row", "query_id", "vec_id", "score"]
    return pa.table(
        [
            pa.array([result[col_index] for result in results], pa.int64())
            for col_index in range(len(names))
        ],
        names,
    )
