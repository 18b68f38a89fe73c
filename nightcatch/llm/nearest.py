"""Approximate nearest neighbours by inner product, with a vantage-point tree per shard and relaxed pruning.

An extra dimension projects all vectors onto a sphere, where the largest inner product is the smallest Euclidean
distance (Bachrach et al., RecSys 2014), so the triangle inequality holds. A subtree is pruned if it is provably further
from a query than the current k-th best distance divided by the *relaxation*. A relaxation of one is therefore an exact
search, and a larger one prunes more and may miss neighbours.

The shards are themselves the leaves of a tree built from a bounded sample; every row is assigned to one. A query first
searches its home shard, then uses the resulting bound to probe only the other shards that the same rule cannot prune.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from nightcatch.llm.arrays import to_padded_matrix, concat_ranges, find_runs
from nightcatch.llm.corpus import is_finite_vector, managed_intermediate_storage
from nightcatch.llm.tiles import apply_in_tiles
from nightcatch.llm.vantage_tree import VantageTree, chord_distance
from nightcatch.sources.workspace import materialize, materialize_with_metrics

LEAF_ROWS = 64
SHARD_VALUES, SAMPLE_VALUES = 1 << 20, 1 << 23
SQUARED_LENGTH = "aggregate(vector, 0D, (mass, value) -> mass + double(value) * value)"

_SAMPLES_PER_SHARD = 32
_MAX_RELAXATION = 16.0
# Floating-point tolerances: absolute for distances on the sphere, and relative to the two vector norms for scores.
_DISTANCE_SLACK, _SCORE_SLACK = 1e-6, 1e-12
_VALUES_PER_BATCH = 1 << 19

_MATCH_SCHEMA = "query_row bigint, query_id bigint, vec_id bigint, score double"

# Takes a tree, queries and their search radii, and yields each leaf with the indices of the queries that probe it.
ProbeStrategy = Callable[
    [VantageTree, np.ndarray, np.ndarray], Iterator[tuple[int, np.ndarray]]
]


def approximate_top_k(
    vectors: DataFrame,
    is_query: Column,
    k: int,
    *,
    is_candidate: Column | bool = True,
    relaxation: float | None = None,
    recall: float = 0.97,
    probes: int = 256,
    shard_values: int = SHARD_VALUES,
    sample_values: int = SAMPLE_VALUES,
) -> DataFrame:
    """Find the approximate top ``k`` other rows by ``vector`` inner product for each row matching ``is_query``.

    Scores are exact: the component products are computed as doubles and summed in order. Ties go to the smaller
    ``vec_id``, and a query with fewer than ``k`` candidates gets all of them. A row is ignored if its id or vector is
    null, or if the vector is zero or has a null or non-finite component. Shorter vectors are zero-padded. Duplicate
    rows are treated as separate queries and candidates. Other columns are dropped, and empty input gives empty output.

    Args:
        is_candidate: Which rows can be returned as neighbours. Only these are indexed.
        relaxation: One for an exact search, or higher for a faster one. Defaults to the largest value that achieves
            the target ``recall`` on a sample of ``probes`` queries, whose true neighbours are found by brute force.
        shard_values: Approximate total number of vector components per shard.
        sample_values: Maximum number of vector components collected to build the shard layout.

    Returns:
        ``query_id``, ``rank`` (1-based), ``vec_id``, ``score``, and the ``relaxation`` that was used.
    """
    if k < 1 or (relaxation is not None and relaxation < 1):
        raise ValueError("Both k and the relaxation must be at least one.")
    with managed_intermediate_storage(vectors.sparkSession) as persist_result:
        valid_df, (num_candidates, num_dims, max_squared_norm) = (
            materialize_with_metrics(
                select_valid_vectors(
                    vectors,
                    is_query.alias("is_query"),
                    F.lit(is_candidate).alias("is_candidate"),
                ),
                "count_if(is_candidate)",
                "coalesce(max(size(vector)), 1)",
                f"coalesce(max(IF(is_candidate, {SQUARED_LENGTH}, NULL)), 1)",
            )
        )
        candidates = valid_df.where("is_candidate")
        sphere = SphereProjection(num_dims, math.sqrt(max_squared_norm))
        layout = build_shard_layout(
            candidates, num_candidates, sphere, shard_values, sample_values
        )
        sharded_df = materialize(assign_vector_shards(candidates, layout, sphere, k))
        index = ShardedVectors(lambda _: sharded_df, layout, sphere, k, shard_values)
        queries = valid_df.where("is_query").drop("is_query", "is_candidate")
        relaxation = relaxation or index.relaxation_for(queries, probes, recall)
        matches = index.search(queries, relaxation)
        return persist_result(
            matches.select(
                "query_id",
                "rank",
                "vec_id",
                "score",
                F.lit(float(relaxation)).alias("relaxation"),
            )
        )


def approximate_matches(
    queries: DataFrame, vectors: DataFrame, k: int, **options: float
) -> DataFrame:
    """Find the approximate ``k`` nearest ``vectors`` for each row of ``queries``, such as a day's new embeddings.

    Queries are not matched to each other. The two tables' ids are independent, so a query can match a row with the
    same ``vec_id``. Columns, options and edge cases are the same as for :func:`approximate_top_k`.
    """
    flagged_queries = queries.selectExpr("vec_id", "vector", "true AS asks")
    combined_df = flagged_queries.union(vectors.selectExpr("vec_id", "vector", "false"))
    return approximate_top_k(
        combined_df, F.col("asks"), k, is_candidate=~F.col("asks"), **options
    )


@dataclass(frozen=True)
class SphereProjection:
    """Projection onto the unit sphere for vectors with at most ``width`` components and norm at most ``longest``."""

    width: int
    longest: float

    def candidates(self, vectors: np.ndarray) -> np.ndarray:
        """Scale the vectors by the maximum norm and append a component that brings each to unit length."""
        scaled = vectors / self.longest
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))]
        )

    def queries(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the normalized queries and each one's maximum score, that of a candidate at distance zero."""
        norms = np.linalg.norm(vectors, axis=1)
        return (
            np.column_stack([vectors / norms[:, None], np.zeros(len(vectors))]),
            norms * self.longest,
        )


def select_valid_vectors(vectors: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select the valid rows and add a unique ``row`` id. Materialize the result before relying on that id."""
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite_vector("vector")
        & F.exists("vector", lambda value: value != 0)
    )
    row_id = F.monotonically_increasing_id().alias("row")
    return vectors.where(is_valid).select(
        row_id, F.col("vec_id").cast("long"), "vector", *extra_columns
    )


def build_shard_layout(
    df: DataFrame,
    num_rows: int,
    sphere: SphereProjection,
    shard_values: int,
    sample_values: int,
) -> VantageTree:
    """Build the tree whose leaves define the shards, using a bounded sample of the ``num_rows`` rows of ``df``."""
    num_shards = math.ceil(num_rows * sphere.width / shard_values)
    sample_size = min(_SAMPLES_PER_SHARD * num_shards, sample_values // sphere.width)
    oversampled_df = df.where(
        F.pmod(F.xxhash64("vec_id"), F.lit(1 << 40))
        < 2 * (sample_size / max(num_rows, 1)) * (1 << 40)
    )
    sample = to_padded_matrix(
        _sample_by_hash(oversampled_df, sample_size).toArrow()["vector"], sphere.width
    )
    return VantageTree(sphere.candidates(sample), _SAMPLES_PER_SHARD)


def assign_vector_shards(
    df: DataFrame, layout: VantageTree, sphere: SphereProjection, k: int
) -> DataFrame:
    """Assign a ``shard`` to each row, dropping duplicate vectors that can never be in a query's top ``k``."""

    @F.arrow_udf("bigint")
    def find_shard(vectors: pa.Array) -> pa.Array:
        return pa.array(
            layout.leaves_of(sphere.candidates(to_padded_matrix(vectors, sphere.width)))
        )

    # Identical vectors always tie, so only the k smallest ids can be returned. Keep one extra to allow for self-matches.
    duplicate_rank = F.row_number().over(
        Window.partitionBy("vector").orderBy("vec_id", "row")
    )
    eligible_df = df.withColumn("copy", duplicate_rank).where(F.col("copy") <= k + 1)
    return eligible_df.select(
        "row", "vec_id", "vector", find_shard("vector").alias("shard")
    )


@dataclass(frozen=True)
class ShardedVectors:
    """An index of materialized rows, each with a ``shard``, and the routing tree that is serialized with the tasks.

    Attributes:
        residents: Takes the routed queries and returns at least the indexed rows of the shards they probe.
    """

    residents: Callable[[DataFrame], DataFrame]
    layout: VantageTree
    sphere: SphereProjection
    k: int
    shard_values: int

    def relaxation_for(self, queries: DataFrame, probes: int, recall: float) -> float:
        """Estimate the largest relaxation that achieves the target ``recall`` on a sample of ``probes`` queries.

        A neighbour is guaranteed to be found if its separation times the relaxation is within the final bound.
        """
        layout = self.layout
        sphere = self.sphere
        k = self.k

        def search_exhaustively(
            shard_candidates: pa.Table, shard_queries: pa.Table
        ) -> pa.Table:
            search = ShardSearch(shard_candidates, shard_queries, sphere, k)
            search.scan(_probe_all_leaves)
            matches = search.found()
            points = search.points[search.query]
            leaf_separation = search.tree.separations(
                points, search.leaf_of_resident()[search.resident]
            )
            shard_separation = layout.separations(
                points, shard_queries["shard"].to_numpy()[search.query]
            )
            matches = matches.append_column(
                "distance",
                [chord_distance(search.score / search.full_score[search.query])],
            )
            return matches.append_column(
                "separation", [np.maximum(leaf_separation, shard_separation)]
            )

        sample_queries = _sample_by_hash(queries, probes).withColumn(
            "floor", F.lit(-math.inf)
        )
        extra_schema = "distance double, separation double"
        ground_truth = self._best(
            self._visit(
                sample_queries,
                _probe_all_leaves,
                1,
                search_exhaustively,
                f"{_MATCH_SCHEMA}, {extra_schema}",
            )
        )
        kth_distance = F.max("distance").over(Window.partitionBy("query_row"))
        max_safe_relaxation = F.least(
            F.try_divide(kth_distance, "separation"), F.lit(_MAX_RELAXATION)
        )
        limits = ground_truth.select(max_safe_relaxation).toArrow()[0].to_numpy()
        return (
            max(1.0, float(np.quantile(limits, 1 - recall, method="lower")))
            if len(limits)
            else 1.0
        )

    def search(self, queries: DataFrame, relaxation: float) -> DataFrame:
        """Search each query's home shard, then merge in better matches from other shards within its search radius."""
        sphere, k = self.sphere, self.k

        def search_shard(
            shard_candidates: pa.Table, shard_queries: pa.Table
        ) -> pa.Table:
            search = ShardSearch(shard_candidates, shard_queries, sphere, k, relaxation)
            search.scan(probe_home_leaf)
            search.scan(probe_other_leaves)
            return search.found()

        unbounded_queries = queries.withColumn("floor", F.lit(-math.inf))
        home_matches = materialize(
            self._best(
                self._visit(
                    unbounded_queries,
                    probe_home_leaf,
                    relaxation,
                    search_shard,
                    _MATCH_SCHEMA,
                )
            )
        )
        min_scores = home_matches.where(F.col("rank") == k).selectExpr(
            "query_row AS row", "score AS floor"
        )
        bounded_queries = queries.join(min_scores, "row", "left").fillna(
            -math.inf, ["floor"]
        )
        other_matches = self._visit(
            bounded_queries, probe_other_leaves, relaxation, search_shard, _MATCH_SCHEMA
        )
        return self._best(home_matches.drop("rank").unionByName(other_matches))

    def _best(self, matches: DataFrame) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
        )
        return matches.withColumn("rank", rank).where(F.col("rank") <= self.k)

    def _visit(
        self,
        queries: DataFrame,
        probe_strategy: ProbeStrategy,
        relaxation: float,
        search_fn: Callable,
        schema: str,
    ) -> DataFrame:
        layout, sphere = self.layout, self.sphere

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                points, max_score = sphere.queries(
                    to_padded_matrix(batch["vector"], sphere.width)
                )
                radius = _search_radius(
                    batch["floor"].to_numpy(), max_score, relaxation
                )
                for shard, query_idx in probe_strategy(layout, points, radius):
                    yield batch.take(query_idx).append_column(
                        "shard", pa.array(np.full(len(query_idx), shard))
                    )

        routed_df = materialize(
            queries.mapInArrow(
                route_queries,
                StructType([*queries.schema, StructField("shard", LongType())]),
            )
        )
        tile_options = {
            "weight": str(sphere.width),
            "tile_weight": 2 * self.shard_values,
        }
        return apply_in_tiles(
            self.residents(routed_df),
            routed_df,
            search_fn,
            schema,
            cell=["shard"],
            identity="row",
            **tile_options,
        )


class ShardSearch:
    """Top-k search over a tree of one shard's candidates, using each query's ``floor`` as its minimum score.

    Attributes:
        query, resident, score: The query index, candidate index and score of the best matches so far.
        compared: The number of pairs scored.
    """

    def __init__(
        self,
        candidates: pa.Table,
        queries: pa.Table,
        sphere: SphereProjection,
        k: int,
        relaxation: float = 1,
    ):
        self._residents = candidates.sort_by(
            [("vec_id", "ascending"), ("row", "ascending")]
        )
        self._visitors = queries
        self._known, self._asked = (
            to_padded_matrix(table["vector"], sphere.width)
            for table in (self._residents, queries)
        )
        self._k = k
        self._relaxation = relaxation
        self._floor = queries["floor"].to_numpy().copy()
        self.tree = VantageTree(sphere.candidates(self._known), LEAF_ROWS)
        self.points, self.full_score = sphere.queries(self._asked)
        self.query = np.zeros(0, int)
        self.resident = np.zeros(0, int)
        self.score = np.zeros(0)
        self.compared = 0

    def scan(self, probe_strategy: ProbeStrategy) -> None:
        """Score the leaves that ``probe_strategy`` yields, updating its search radii in place as the bounds tighten."""
        radius = _search_radius(self._floor, self.full_score, self._relaxation)
        hits = []
        num_pending = 0
        for leaf, query_idx in probe_strategy(self.tree, self.points, radius):
            members = self.tree.leaves[leaf]
            min_score = (
                self._floor[query_idx] - _SCORE_SLACK * self.full_score[query_idx]
            )
            hit_rows, hit_cols = np.nonzero(
                self._asked[query_idx] @ self._known[members].T >= min_score[:, None]
            )
            hits.append(np.stack([query_idx[hit_rows], members[hit_cols]]))
            self.compared, num_pending = self.compared + len(query_idx) * len(
                members
            ), num_pending + len(hit_rows)
            if 2 * num_pending > len(self.query):
                self._admit(hits)
                radius[:], hits, num_pending = (
                    _search_radius(self._floor, self.full_score, self._relaxation),
                    [],
                    0,
                )
        if hits:
            self._admit(hits)

    def found(self) -> pa.Table:
        """Return the best matches with their query and candidate ids."""
        query_keys = self._visitors.select(["row", "vec_id"]).take(self.query)
        candidate_ids = self._residents["vec_id"]
        names = ["query_row", "query_id", "vec_id", "score"]
        return pa.table(
            [*query_keys.columns, candidate_ids.take(self.resident), self.score], names
        )

    def leaf_of_resident(self) -> np.ndarray:
        """Return the leaf index of each candidate."""
        leaves = self.tree.leaves
        return np.repeat(np.arange(len(leaves)), list(map(len, leaves)))[
            np.argsort(np.concatenate(leaves))
        ]

    def _admit(self, hits: list[np.ndarray]) -> None:
        """Rescore the hits and merge them into the top k.

        Matrix multiplication sums in its own order, so its rounding errors could otherwise break ties.
        """
        query, candidate = np.concatenate(hits, axis=1)
        not_self = (
            self._visitors["row"].to_numpy()[query]
            != self._residents["row"].to_numpy()[candidate]
        )
        query, candidate, scores = query[not_self], candidate[not_self], [self.score]
        batch_size = math.ceil(_VALUES_PER_BATCH / self._known.shape[1])
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(query), batch_size)
        ):
            scores.append(
                np.cumsum(
                    self._asked[query[batch]] * self._known[candidate[batch]], axis=1
                )[:, -1]
                + 0.0
            )
        query, candidate, score = (
            np.append(self.query, query),
            np.append(self.resident, candidate),
            np.hstack(scores),
        )
        order = np.lexsort((candidate, -score, query))
        rank = concat_ranges(1, find_runs(query[order])[1])
        top_k = order[rank <= self._k]
        kth = order[rank == self._k]
        self.query, self.resident, self.score = (
            query[top_k],
            candidate[top_k],
            score[top_k],
        )
        self._floor[query[kth]] = np.maximum(self._floor[query[kth]], score[kth])


def probe_home_leaf(
    tree: VantageTree, queries: np.ndarray, _: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Route each query to its home leaf, the one that contains it."""
    home_leaves = tree.leaves_of(queries)
    order = np.argsort(home_leaves, kind="stable")
    return (
        (home_leaves[order[start]], order[start : start + count])
        for start, count in zip(*find_runs(home_leaves[order]))
    )


def probe_other_leaves(
    tree: VantageTree, queries: np.ndarray, reach: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Route each query to every leaf within its search radius ``reach``, except its home leaf."""
    home_leaves = tree.leaves_of(queries)
    return (
        (leaf, query_idx[home_leaves[query_idx] != leaf])
        for leaf, query_idx in tree.visits(queries, reach)
    )


def _probe_all_leaves(
    tree: VantageTree, queries: np.ndarray, _: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    return ((leaf, np.arange(len(queries))) for leaf in range(len(tree.leaves)))


def _search_radius(
    min_score: np.ndarray, max_score: np.ndarray, relaxation: float
) -> np.ndarray:
    return chord_distance(min_score / max_score) / relaxation + _DISTANCE_SLACK


def _sample_by_hash(df: DataFrame, sample_size: int) -> DataFrame:
    return df.orderBy(F.xxhash64("vec_id", "vector"), "row").limit(sample_size)
