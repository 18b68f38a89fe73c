from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from nightcatch.llm.nearest import (
    ShardSearch,
    SphereProjection,
    approximate_matches,
    approximate_top_k,
    probe_other_leaves,
    probe_home_leaf,
)
from nightcatch.llm.queries import approximate_neighbours
from nightcatch.llm.tiles import apply_in_tiles
from tests.llm.texts import with_conflicting_columns
from tests.support import assert_same_rows, make_df, values

VECTORS_SCHEMA = "vec_id bigint, vector array<double>"


def brute_force_neighbors(rows: list[tuple], query_stride: int, k: int) -> list[tuple]:
    ids = [vec_id for vec_id, _ in rows]
    dim = max(len(vector) for _, vector in rows)
    matrix = np.array(
        [[*vector, *[0] * (dim - len(vector))] for _, vector in rows], float
    )
    expected = []
    for row, query_id in enumerate(ids):
        if query_id % query_stride == 0:
            scores = np.cumsum(matrix * matrix[row], axis=1)[:, -1].tolist()
            ranked = sorted(
                (-scores[other], ids[other])
                for other in range(len(ids))
                if other != row
            )
            expected += [
                (query_id, rank, vec_id, -score)
                for rank, (score, vec_id) in enumerate(ranked[:k], start=1)
            ]
    return expected


def compute_recall(actual: list[tuple], expected: list[tuple]) -> float:
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def make_clustered_vectors(count: int, dim: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    points = rng.normal(size=(40, dim))[rng.integers(0, 40, count)] + 0.25 * rng.normal(
        size=(count, dim)
    )
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def test_relaxation_of_one_is_exact_across_shards_with_ties_duplicates_and_invalid_rows(
    spark,
):
    rng = random.Random(0)
    rows = [
        (vec_id, [rng.randint(-3, 3) / 10 for _ in range(5)] + [0.1])
        for vec_id in range(-50, 1200)
    ]
    rows += [(vec_id, [0.3, 0.3, 0.3, 0.0, 0.1, 0.2]) for vec_id in range(1200, 1900)]
    rows += [rows[70], (2000, [2.0, -1.0]), (2010, [1e-30] * 7)]
    invalid_rows = [
        (None, [1.0]),
        (3000, None),
        (3010, [1.0, None]),
        (3020, [math.nan]),
        (3030, [math.inf]),
        (3040, []),
    ]
    vectors = with_conflicting_columns(
        make_df(spark, VECTORS_SCHEMA, *rows, *invalid_rows, (3050, [0.0, -0.0]))
    )
    actual = approximate_top_k(
        vectors, F.col("vec_id") % 10 == 0, 7, relaxation=1, shard_values=1200
    )
    assert sorted(values(actual.drop("relaxation"))) == sorted(
        brute_force_neighbors(rows, 10, 7)
    )


def test_higher_relaxation_trades_recall_for_fewer_comparisons():
    points = make_clustered_vectors(8000, 16)
    rows = pa.table(
        {"row": np.arange(8000), "vec_id": np.arange(8000), "vector": list(points)}
    )
    queries = rows.slice(0, 200).append_column("floor", [np.full(200, -math.inf)])
    true_pairs = {
        (row, other)
        for row in range(200)
        for other in np.argsort(-(points @ points[row]))[1:11]
    }
    compared_fractions, recalls = [], []
    for relaxation in (1, 3, 16):
        search = ShardSearch(rows, queries, SphereProjection(16, 1.0), 10, relaxation)
        search.scan(probe_home_leaf)
        search.scan(probe_other_leaves)
        compared_fractions.append(search.compared / (200 * 8000))
        recalls.append(
            len(true_pairs & set(zip(search.query, search.resident))) / len(true_pairs)
        )
    assert (
        0.5
        > compared_fractions[0]
        > 2 * compared_fractions[1]
        > 2 * compared_fractions[2]
    )
    assert 1 == recalls[0] >= recalls[1] > recalls[2] and recalls[1] > 0.9


@pytest.mark.parametrize("longest", [1, 1000])
def test_tuned_relaxation_maintains_recall_beyond_probe_queries(spark, longest):
    rows = list(enumerate(make_clustered_vectors(6000, 12).tolist()))
    rows[1] = (1, [longest * value for value in rows[1][1]])
    vectors = make_df(spark, VECTORS_SCHEMA, *rows)
    actual = values(
        approximate_top_k(
            vectors, F.col("vec_id") % 10 == 0, 10, probes=100, shard_values=9000
        )
    )
    assert (
        len(actual) == 6000
        and compute_recall(actual, brute_force_neighbors(rows, 10, 10)) >= 0.93
    )
    assert (actual[0][-1] > 2) == (longest == 1)


def test_top_k_handles_small_and_empty_inputs_and_rejects_invalid_relaxation(spark):
    rows = [(0, [1.0, 0.0]), (1, [-1.0, 0.0]), (2, [-1.0, 5.0])]
    actual = approximate_top_k(make_df(spark, VECTORS_SCHEMA, *rows), F.lit(True), 20)
    assert_same_rows(actual.drop("relaxation"), brute_force_neighbors(rows, 1, 20))
    assert approximate_top_k(make_df(spark, VECTORS_SCHEMA), F.lit(True), 20).isEmpty()
    with pytest.raises(ValueError, match="at least one"):
        approximate_top_k(
            make_df(spark, VECTORS_SCHEMA), F.lit(True), 20, relaxation=0.5
        )


def test_queries_from_separate_table_match_only_indexed_rows(spark):
    indexed_points = make_clustered_vectors(600, 8)
    # The queries have much larger norms than the indexed rows, so they would be each other's best matches.
    query_points = 50 * indexed_points[:40]
    queries = with_conflicting_columns(
        make_df(
            spark,
            VECTORS_SCHEMA,
            *enumerate(query_points.tolist()),
            (40, None),
            (41, [0.0]),
        )
    )
    vectors = make_df(spark, VECTORS_SCHEMA, *enumerate(indexed_points.tolist()))
    actual = approximate_matches(queries, vectors, 5, relaxation=1, shard_values=800)
    nearest = np.argsort(-(query_points @ indexed_points.T))[:, :5]
    assert (nearest[:, 0] == np.arange(40)).all()
    expected = [
        (query_id, position + 1, vec_id)
        for (query_id, position), vec_id in np.ndenumerate(nearest)
    ]
    assert values(actual, "query_id", "rank", "vec_id") == expected
    assert approximate_matches(queries, make_df(spark, VECTORS_SCHEMA), 5).isEmpty()


def test_skewed_cell_is_split_into_bounded_tiles_covering_each_pair_once(spark):
    indexed_df = spark.range(900).selectExpr(
        "id", "IF(id < 800, 0, id % 2 + 1) AS cell"
    )

    def count_tile_rows(indexed: pa.Table, queries: pa.Table) -> pa.Table:
        return pa.table({"living": [len(indexed)], "visiting": [len(queries)]})

    tile_options = {
        "cell": ["cell"],
        "identity": "id",
        "weight": "1",
        "tile_weight": 100,
    }
    tile_sizes = values(
        apply_in_tiles(
            indexed_df,
            indexed_df.where("id >= 500"),
            count_tile_rows,
            "living long, visiting long",
            **tile_options,
        )
    )
    assert (
        sum(num_indexed * num_queries for num_indexed, num_queries in tile_sizes)
        == 800 * 300 + 2 * 50 * 50
    )
    assert max(map(max, tile_sizes)) < 140


def test_embedding_neighbors_have_high_recall_and_exact_scores(spark, test_data):
    table = pq.read_table(test_data / "sf0.1" / "embeddings.parquet")
    rows = list(zip(table["vec_id"].to_pylist(), table["embedding"].to_pylist()))
    actual = values(approximate_neighbours(spark, str(test_data / "sf0.1")))
    expected = brute_force_neighbors(rows, 20, 20)
    scores = {row[::2]: row[3] for row in brute_force_neighbors(rows, 20, len(rows))}
    assert [row[:2] for row in actual] == sorted(row[:2] for row in expected)
    assert compute_recall(actual, expected) >= 0.95 and actual[0][-1] > 1
    assert all(
        score == scores[query_id, vec_id] for query_id, _, vec_id, score, _ in actual
    )
