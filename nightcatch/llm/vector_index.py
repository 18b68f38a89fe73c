"""Persist the shards of :mod:`nightcatch.llm.nearest` as an index that later jobs can search and append to.

Rows are partitioned by shard, so a search reads only the shards its queries are routed to. The routing tree is stored
as its spheres rather than rebuilt from the sample, because floating-point rounding can differ between machines.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightcatch.llm.corpus import is_finite_vector, managed_intermediate_storage
from nightcatch.llm.nearest import (
    SAMPLE_VALUES,
    SHARD_VALUES,
    SQUARED_LENGTH,
    ShardedVectors,
    SphereProjection,
    assign_vector_shards,
    build_shard_layout,
    select_valid_vectors,
)
from nightcatch.llm.vantage_tree import VantageTree
from nightcatch.session import get_size_limit
from nightcatch.sources.layers import Layer, Version
from nightcatch.sources.workspace import materialize, materialize_with_metrics

RESIDENTS, LAYOUT = "residents", "layout"

# Margin on the maximum norm, so that rounding error in normalized vectors added later does not trigger a rebuild.
_HEADROOM = 1 + 1e-5


class VectorIndex:
    """A persistent index for maximum inner product search. Every update is atomic.

    Input DataFrames need ``vec_id`` and ``vector`` columns. For the handling of invalid rows, ties and other columns,
    see :func:`nightcatch.llm.nearest.approximate_top_k`.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.store = Layer(spark, folder)

    def build(
        self,
        vectors: DataFrame,
        k: int,
        *,
        shard_values: int = SHARD_VALUES,
        sample_values: int = SAMPLE_VALUES,
    ) -> None:
        """Build a top-``k`` index, overwriting any existing one. Searches are exact until :meth:`tune` is called."""
        if k < 1:
            raise ValueError("k must be at least one.")
        with managed_intermediate_storage(self.store.spark), self.store.change(
            from_scratch=True
        ) as txn:
            valid_vectors, count, min_sphere = _prepare_vectors(vectors)
            sphere = SphereProjection(min_sphere.width, min_sphere.longest * _HEADROOM)
            layout = build_shard_layout(
                valid_vectors, count, sphere, shard_values, sample_values
            )
            nodes = pa.table(
                {
                    "node": np.arange(len(layout.leaves)),
                    "sphere": list(layout.spheres()),
                }
            )
            txn.replace(LAYOUT, self.store.spark.createDataFrame(nodes))
            txn.replace(
                RESIDENTS,
                assign_vector_shards(valid_vectors, layout, sphere, k),
                "shard",
                count,
            )
            options = {
                "k": k,
                "shard_values": shard_values,
                "sample_values": sample_values,
            }
            txn.notes.update(
                options=options, sphere=[sphere.width, sphere.longest], relaxation=1.0
            )

    def add(self, vectors: DataFrame) -> None:
        """Append rows to the existing shards without reading the rows already indexed.

        If the new rows have a larger norm, more dimensions or different column types than the index supports, it is
        rebuilt from the old and new rows with :meth:`build`. Rows are not deduplicated: a row added twice is returned
        twice.
        """
        version = self._current()
        shards = _load_shards(version)
        indexed_vectors = version.read(RESIDENTS).select("vec_id", "vector")
        with managed_intermediate_storage(self.store.spark):
            new_vectors, count, min_sphere = _prepare_vectors(vectors)
            if not count:
                return
            fits_layout = (
                min_sphere.width <= shards.sphere.width
                and min_sphere.longest <= shards.sphere.longest
            )
            if (
                not fits_layout
                or new_vectors.drop("row").dtypes != indexed_vectors.dtypes
            ):
                self.build(
                    indexed_vectors.union(new_vectors.drop("row")),
                    **version.notes["options"],
                )
                return
            with self.store.change() as txn:
                txn.append(
                    RESIDENTS,
                    assign_vector_shards(
                        new_vectors, shards.layout, shards.sphere, shards.k
                    ),
                    count,
                )
                txn.compact(get_size_limit(self.store.spark, "uncompactedBatches"))

    def tune(
        self, queries: DataFrame, recall: float = 0.97, sample_size: int = 256
    ) -> float:
        """Save and return the largest relaxation that achieves ``recall`` on ``sample_size`` representative queries.

        Ground-truth neighbours are computed by brute force, which scans the full index once.
        """
        shards = _load_shards(self._current())
        with managed_intermediate_storage(self.store.spark), self.store.change() as txn:
            txn.notes["relaxation"] = shards.relaxation_for(
                _visitors(queries, shards.sphere), sample_size, recall
            )
        return txn.notes["relaxation"]

    def search(self, queries: DataFrame, relaxation: float | None = None) -> DataFrame:
        """Return each query's neighbours as ``query_id``, ``rank`` (1-based), ``vec_id`` and the exact ``score``.

        Query ids are independent of indexed ids. Components beyond the index's dimensionality do not affect scores,
        and a query that is nonzero only in those components is treated as a zero vector.

        Args:
            relaxation: Use 1 for an exact search. Defaults to the value the index was tuned to.
        """
        if relaxation is not None and relaxation < 1:
            raise ValueError("The relaxation must be at least one.")
        version = self._current()
        shards = _load_shards(version)
        with managed_intermediate_storage(self.store.spark) as retain:
            neighbours = shards.search(
                _visitors(queries, shards.sphere),
                relaxation or version.notes["relaxation"],
            )
            return retain(neighbours.select("query_id", "rank", "vec_id", "score"))

    def _current(self) -> Version:
        version = self.store.current()
        if RESIDENTS not in version.tables:
            raise FileNotFoundError(f"No index has been built in {self.store.root}")
        return version


def _prepare_vectors(vectors: DataFrame) -> tuple[DataFrame, int, SphereProjection]:
    """Return the materialized valid rows, their count, and the smallest sphere projection that fits them all."""
    metric_exprs = (
        "count(*)",
        "coalesce(max(size(vector)), 1)",
        f"coalesce(max({SQUARED_LENGTH}), 1)",
    )
    valid_vectors, (count, width, max_squared_norm) = materialize_with_metrics(
        select_valid_vectors(vectors), *metric_exprs
    )
    return valid_vectors, count, SphereProjection(width, math.sqrt(max_squared_norm))


def _load_shards(version: Version) -> ShardedVectors:
    """Load a version's shards. The layout is safe to collect: it is smaller than the bounded sample that built it."""
    sphere = SphereProjection(*version.notes["sphere"])
    options = version.notes["options"]
    nodes = version.read(LAYOUT).toArrow().sort_by("node")
    layout = VantageTree.of_spheres(np.stack(nodes["sphere"].to_numpy()))
    return ShardedVectors(
        lambda routed_queries: version.read(RESIDENTS, near=routed_queries),
        layout,
        sphere,
        options["k"],
        options["shard_values"],
    )


def _visitors(queries: DataFrame, sphere: SphereProjection) -> DataFrame:
    """Materialize the valid queries, truncated to the index's dimensionality.

    Queries get negative row ids so that an indexed row with the same id is never excluded as a self-match.
    """
    truncated = queries.where(is_finite_vector("vector")).select(
        "vec_id", F.slice("vector", 1, sphere.width).alias("vector")
    )
    return materialize(
        select_valid_vectors(truncated).withColumn("row", -1 - F.col("row"))
    )
