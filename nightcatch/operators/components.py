"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the minimum-rank node among itself and its neighbours. The first iteration ranks
nodes by value, which immediately resolves pairs, cliques and stars centred on their smallest node. Later iterations
rank by hash, which removes a constant fraction of the nodes for any graph shape, so even long chains converge quickly.
Hashes are seeded with the iteration number, so task retries are deterministic.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightcatch.operators.lookups import lookup_join
from nightcatch.sources.workspace import materialize, materialize_with_metrics


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` that has a neighbour, with a ``component`` ID shared by all nodes connected to it.

    Args:
        edges_df: Two non-null columns of the same type. Edge direction and duplicates are ignored.
    """
    edges_df, (edge_count,) = _normalize_edges(edges_df.toDF("one", "other"))
    mappings = []
    while edge_count:
        rank_expr = f"xxhash64({len(mappings)}, near)" if mappings else "near"
        mapping_df = materialize(
            edges_df.selectExpr(
                "stack(4, one, one, one, other, other, one, other, other) AS (node, near)"
            )
            .groupBy("node")
            .agg(F.expr(f"min(struct({rank_expr} AS rank, near)).near AS component"))
        )
        mappings.append(mapping_df)
        for endpoint in ("one", "other"):
            edges_df = (
                lookup_join(edges_df, mapping_df.toDF(endpoint, "leader"), [endpoint])
                .withColumn(endpoint, F.col("leader"))
                .drop("leader")
            )
        edges_df, (edge_count,) = _normalize_edges(edges_df)
    if not mappings:
        return edges_df.toDF("node", "component")
    components_df = mappings.pop()
    for mapping_df in reversed(mappings):
        components_df = lookup_join(
            mapping_df, components_df.toDF("component", "final"), ["component"]
        ).selectExpr("node", "coalesce(final, component) AS component")
    return materialize(components_df) if mappings else components_df


def to_star_edges(edges_df: DataFrame) -> DataFrame:
    """Rewrite each component within an Arrow batch as a star around its smallest node, preserving connectivity.

    This acts as a map-side combiner for :func:`connected_components`. It saves nearly all iterations when the edges
    of a chain are co-located.
    """

    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def find_root(node):
            while (parent := parents.setdefault(node, node)) != node:
                parents[node], node = parents[parent], parent
            return node

        for batch in batches:
            parents = {}
            for edge in zip(*(column.to_pylist() for column in batch.columns)):
                min_root, max_root = sorted(map(find_root, edge))
                parents[max_root] = min_root
            yield pa.record_batch(
                [list(parents), list(map(find_root, parents))], schema=batch.schema
            )

    return edges_df.mapInArrow(contract_batches, edges_df.schema)


def _normalize_edges(edges_df: DataFrame) -> tuple[DataFrame, list[int]]:
    canonical_df = edges_df.where("one != other").selectExpr(
        "least(one, other) AS one", "greatest(one, other) AS other"
    )
    return materialize_with_metrics(canonical_df.distinct(), "count(*)")
