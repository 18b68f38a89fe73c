"""Split the neighbourhoods of an LSH band join into tiles that each fit in one task.

A neighbourhood is split into partitions, and each pair of partitions is compared in a *tile*. That is quadratic, so
exact bounds first prune the two kinds of *hot* (oversized) neighbourhood found in a corpus:

- Near-duplicates. Jaccard distance obeys the triangle inequality, so the nodes within half the maximum distance of one
  representative (``hub``) all match each other and need not be compared.
- Texts that share a passage and little else. A node is *isolated* if too many of its shingles occur in no other node
  of any hot neighbourhood. It cannot reach the threshold with any of them, so it is dropped from those neighbourhoods.

A hot group that neither bound resolves, such as pages from one template, fills several neighbourhoods with nearly the
same nodes. Nodes with the same ``first_home`` (smallest neighbourhood id) are compared only in that neighbourhood.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightcatch.llm.arrays import (
    lengths_to_offsets,
    lookup_sorted,
    lengths_to_segment_ids,
    find_runs,
)
from nightcatch.llm.minhash import MinHash
from nightcatch.llm.words import slice_batches
from nightcatch.sources.workspace import materialize

# Each text counts as at least this many bytes of a partition, which bounds the number of pairs in a tile.
_MIN_BYTES = 1 << 11
# Below this many partitions, replicating each text to all its tiles is cheaper than pruning.
_HOT_GROUP_PARTS = 4
_MULTIPLE_NODES = -1


class Neighbourhoods:
    """Prunes and tiles the LSH neighbourhoods of a set of nodes.

    Args:
        members: One row per ``node`` with its ``copies``, ``text``, shingle set ``size`` and ``homes``. For each
            band, ``homes`` holds the node that identifies its bucket, or a negative number for a singleton bucket.
        part_bytes: Approximate bytes of text on each side of a tile.
    """

    def __init__(self, members: DataFrame, family: MinHash, part_bytes: int):
        self._family = family
        self._part_bytes = part_bytes
        weight = F.greatest(F.octet_length("text"), F.lit(_MIN_BYTES))
        first_home = F.array_min(F.filter("homes", lambda home: home >= 0))
        self._members = materialize(
            members.withColumns({"weight": weight, "first_home": first_home})
        )
        part_counts = (
            _explode_neighbourhoods(self._members)
            .groupBy("home")
            .agg(F.ceil(F.sum("weight") / part_bytes).alias("parts"))
        )
        self._crowds = materialize(
            part_counts.where(F.col("parts") >= _HOT_GROUP_PARTS)
        )

    def hubs(self, min_similarity: float) -> DataFrame:
        """Return each ``node`` whose similarity to a hot neighbourhood's representative exceeds ``min_similarity``.

        The representative is the node that identifies the neighbourhood. ``hub`` is the smallest one that matches.
        """
        family = self._family
        parts_expr = "IF(node = home, sequence(0L, parts - 1), array(pmod(xxhash64(node), parts)))"
        return materialize(
            _explode_neighbourhoods(self._members)
            .join(self._crowds, "home")
            .selectExpr(
                "home", f"explode({parts_expr}) AS part", "node", "copies", "text"
            )
            .groupBy("home", "part")
            .applyInArrow(
                lambda part: _filter_near_representative(part, min_similarity, family),
                "node long, copies long, home long",
            )
            .groupBy("node", "copies")
            .agg(F.min("home").alias("hub"))
        )

    def loners(self, threshold: float) -> DataFrame:
        """Return each isolated ``node`` of the hot neighbourhoods.

        Such a node shares less than ``threshold`` of its shingles with all other nodes of hot neighbourhoods combined.
        """
        family = self._family
        hot_nodes = (
            _explode_neighbourhoods(self._members)
            .join(self._crowds, "home")
            .dropDuplicates(["node"])
        )
        unshared_counts = (
            hot_nodes.select("node", "text")
            .mapInArrow(
                lambda batches: _shingle_owners(batches, family),
                "shingle long, node long",
            )
            .groupBy("shingle")
            .agg(F.min("node").alias("node"), F.count("*").alias("reports"))
            .where(f"reports = 1 AND node != {_MULTIPLE_NODES}")
            .groupBy("node")
            .agg(F.count("*").alias("unshared"))
        )
        shingle_counts = unshared_counts.join(
            self._members.select("node", "size"), "node"
        )
        return materialize(
            shingle_counts.where(F.expr("(size - unshared) / size") < threshold).select(
                "node"
            )
        )

    def tiles(self, hubs: DataFrame, isolated_nodes: DataFrame) -> DataFrame:
        """Replicate each member, with its ``hub`` and ``part``, to each tile (``home``, ``low``, ``high``) that needs it.

        A node without a hub gets a unique negative one. Nodes need not be compared if they share a hub, or share a
        ``first_home`` other than this neighbourhood. The largest such group (``circle``) by weight is the
        neighbourhood's ``core``, whose partitions come last and are compared only with non-core partitions.
        """
        hub_group = "struct(true AS of_hub, hub AS name)"
        home_group = "struct(false AS of_hub, first_home AS name)"
        memberships = (
            _explode_neighbourhoods(
                self._members.join(hubs.select("node", "hub"), "node", "left")
            )
            .join(isolated_nodes.withColumn("loner", F.lit(True)), "node", "left")
            .join(self._crowds, "home", "left")
            .where("loner IS NULL OR parts IS NULL")
            .withColumn("hub", F.expr("coalesce(hub, -1 - node)"))
            .withColumn(
                "circles",
                F.expr(
                    f"slice(array({hub_group}, {home_group}), 1, IF(first_home < home, 2, 1))"
                ),
            )
            .drop("size", "loner", "parts")
        )
        part_expr = "IF(in_core, other_parts + pmod(xxhash64(node), core_parts), pmod(xxhash64(node), other_parts))"
        return (
            memberships.join(materialize(self._layouts(memberships)), "home", "left")
            .fillna({"core_parts": 0, "other_parts": 1})
            .where("other_parts > 0")
            .withColumn("in_core", F.array_contains("circles", F.col("core")))
            .withColumn("part", F.expr(part_expr))
            .withColumn(
                "met",
                F.expr(
                    "explode(sequence(0L, other_parts + IF(in_core, 0, core_parts) - 1))"
                ),
            )
            .withColumns(
                {"low": F.least("part", "met"), "high": F.greatest("part", "met")}
            )
            .drop(
                "weight",
                "circles",
                "in_core",
                "core",
                "core_parts",
                "other_parts",
                "met",
            )
        )

    def _layouts(self, memberships: DataFrame) -> DataFrame:
        """Return the ``core`` group and the partition counts of each neighbourhood larger than one partition."""
        total_weight = F.expr("sum(weight) FILTER (WHERE circle.of_hub) AS weight")
        return (
            memberships.select("home", F.explode("circles").alias("circle"), "weight")
            .groupBy("home", "circle")
            .agg(F.sum("weight").alias("weight"))
            .groupBy("home")
            .agg(F.max(F.struct("weight", "circle")).alias("heaviest"), total_weight)
            .where(F.col("weight") > self._part_bytes)
            .selectExpr(
                "home",
                "heaviest.circle AS core",
                f"ceil(heaviest.weight / {self._part_bytes}) AS core_parts",
                f"ceil((weight - heaviest.weight) / {self._part_bytes}) AS other_parts",
            )
        )


def _explode_neighbourhoods(members: DataFrame) -> DataFrame:
    """Return one row per member and distinct neighbourhood (``home``) that it belongs to in any band."""
    return members.withColumn(
        "home", F.explode(F.array_distinct(F.filter("homes", lambda home: home >= 0)))
    )


def _filter_near_representative(
    part: pa.Table, min_similarity: float, family: MinHash
) -> pa.Table:
    shingles, counts = family.shingles(part["text"])
    representative = np.argmax(part["node"].to_numpy() == part["home"].to_numpy())
    is_shared, _ = lookup_sorted(
        shingles[
            slice(*lengths_to_offsets(counts)[representative : representative + 2])
        ],
        shingles,
    )
    overlap = np.bincount(
        lengths_to_segment_ids(counts)[is_shared], minlength=len(part)
    )
    return part.select(["node", "copies", "home"]).filter(
        overlap / (counts + counts[representative] - overlap) > min_similarity
    )


def _shingle_owners(
    batches: Iterator[pa.RecordBatch], family: MinHash
) -> Iterator[pa.RecordBatch]:
    """Yield the distinct shingles of each batch slice, each with its only node or ``_MULTIPLE_NODES``."""
    for batch in slice_batches(batches, "text"):
        shingles, counts = family.shingles(batch["text"])
        order = np.argsort(shingles)
        run_starts, node_counts = find_runs(shingles[order])
        nodes = np.where(
            node_counts == 1,
            np.repeat(batch["node"].to_numpy(), counts)[order[run_starts]],
            _MULTIPLE_NODES,
        )
        yield pa.record_batch(
            {"shingle": shingles[order[run_starts]].view(np.int64), "node": nodes}
        )
