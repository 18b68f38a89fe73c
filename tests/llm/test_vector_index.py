from __future__ import annotations

import math

import numpy as np
import pytest

from nightcatch.llm.vantage_tree import VantageTree
from nightcatch.llm.vector_index import LAYOUT, RESIDENTS, VectorIndex
from tests.llm.test_nearest import (
    VECTORS_SCHEMA,
    make_clustered_vectors,
    compute_recall,
)
from tests.llm.texts import with_conflicting_columns
from tests.support import measure_bytes_read, make_df, get_stored_bytes, values


def brute_force_neighbors(
    queries: list[tuple], rows: list[tuple], k: int
) -> list[tuple]:
    dim = max(len(vector) for _, vector in queries + rows)
    query_matrix, indexed_matrix = (
        np.array([np.pad(vector, (0, dim - len(vector))) for _, vector in records])
        for records in (queries, rows)
    )
    ids, expected = [vec_id for vec_id, _ in rows], []
    for (query_id, _), query in zip(queries, query_matrix):
        scores = np.cumsum(indexed_matrix * query, axis=1)[:, -1]
        top_k = np.lexsort((ids, -scores))[:k]
        expected += [
            (query_id, rank, ids[row], scores[row])
            for rank, row in enumerate(top_k, start=1)
        ]
    return expected


@pytest.fixture
def index(spark, tmp_path) -> VectorIndex:
    return VectorIndex(spark, str(tmp_path / "an index"))


@pytest.mark.parametrize("count", [0, 5, 700])
def test_tree_restored_from_spheres_assigns_same_leaves(count):
    points = make_clustered_vectors(900, 6)
    original = VantageTree(points[:count], 8)
    restored = VantageTree.of_spheres(original.spheres())
    assert (
        len(restored.leaves) == len(original.leaves)
        and (restored.leaves_of(points) == original.leaves_of(points)).all()
    )


def test_reopened_index_is_exact_with_appended_duplicate_and_invalid_rows(spark, index):
    points = make_clustered_vectors(900, 6).tolist()
    initial_rows = [
        *enumerate(points[:600]),
        *((vec_id, points[0]) for vec_id in range(1000, 1300)),
    ]
    appended_rows = [
        *enumerate(points[600:], start=600),
        (-1, points[0]),
        initial_rows[5],
        (2000, [0.5]),
    ]
    invalid_rows = [
        (None, [0.1]),
        (3000, None),
        (3001, [0.1, None]),
        (3002, [math.inf]),
        (3003, [0.0]),
        (3004, []),
    ]
    queries = [
        *enumerate(points[::30]),
        (30, points[5]),
        (31, [*points[7], 9.0]),
        (32, [-40.0]),
    ]
    index.build(
        with_conflicting_columns(
            make_df(spark, VECTORS_SCHEMA, *initial_rows, *invalid_rows)
        ),
        4,
        shard_values=600,
    )
    layout_paths = index.store.current().paths(LAYOUT)
    index.add(
        with_conflicting_columns(
            make_df(spark, VECTORS_SCHEMA, *appended_rows, *invalid_rows)
        )
    )
    assert index.store.current().paths(LAYOUT) == layout_paths

    invalid_wide_queries = [(33, [0.0] * 6 + [1.0]), (34, [1.0] * 6 + [math.nan])]
    queries_df = with_conflicting_columns(
        make_df(spark, VECTORS_SCHEMA, *queries, *invalid_rows, *invalid_wide_queries)
    )
    assert values(
        VectorIndex(spark, index.store.root).search(queries_df)
    ) == brute_force_neighbors(queries, initial_rows + appended_rows, 4)


def test_empty_index_returns_no_rows_and_is_rebuilt_for_rows_outside_its_layout(
    spark, index
):
    queries = [(0, [1.0, 1.0])]
    higher_dim_rows = [(1, [0.5, 0.1]), (2, [-0.5])]
    larger_norm_rows = [(3, [30.0, -20.0])]
    with pytest.raises(FileNotFoundError, match="No index"):
        index.search(make_df(spark, VECTORS_SCHEMA, *queries))
    index.build(make_df(spark, VECTORS_SCHEMA), 5)
    assert index.search(make_df(spark, VECTORS_SCHEMA, *queries)).isEmpty()
    for rows in (higher_dim_rows, [], larger_norm_rows):
        index.add(make_df(spark, VECTORS_SCHEMA, *rows))
    with pytest.raises(Exception, match="made up"):
        index.build(
            spark.sql(
                "SELECT 9 AS vec_id, array(double(raise_error('made up'))) AS vector"
            ),
            5,
        )
    assert values(
        index.search(make_df(spark, VECTORS_SCHEMA, *queries))
    ) == brute_force_neighbors(queries, higher_dim_rows + larger_norm_rows, 5)


def test_tuned_index_maintains_recall_and_prunes_shards_for_single_query(
    spark, index, configure
):
    configure({"spark.nightcatch.folderRows": 400})
    points = list(enumerate(make_clustered_vectors(20_200, 24).tolist()))
    probes = points[:100]
    queries = points[100:200]
    rows = points[200:]
    index.build(make_df(spark, VECTORS_SCHEMA, *rows), 10, shard_values=10_000)
    assert index.tune(make_df(spark, VECTORS_SCHEMA, *probes)) > 1
    assert (
        compute_recall(
            values(index.search(make_df(spark, VECTORS_SCHEMA, *queries))),
            brute_force_neighbors(queries, rows, 10),
        )
        >= 0.93
    )
    bytes_read = measure_bytes_read(
        spark, lambda: index.search(make_df(spark, VECTORS_SCHEMA, queries[0]))
    )
    assert bytes_read < get_stored_bytes(*index.store.current().paths(RESIDENTS)) / 3
