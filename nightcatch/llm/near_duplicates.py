"""Near-duplicate clustering: MinHash LSH bands are joined in Spark, and candidates are verified by Jaccard similarity.

Document pairs are never materialized as rows:

1. Documents with identical shingle sets are collapsed into a single *node*.
2. Nodes that match in a band share a bucket, labelled with its smallest node ID (its ``home``). Buckets with the same
   label form a *neighbourhood*, so a text is shuffled to a few neighbourhoods rather than to each of its buckets. Each
   pair is verified in only one: the nodes' first neighbourhood if it is the same for both, otherwise that of their
   first matching band.
3. :mod:`nightcatch.llm.neighbourhoods` resolves as much of a large neighbourhood as it can using exact bounds, and
   partitions the rest into *tiles* that fit in one task.
4. Each tile outputs, for each node, its link count and the smallest node it is connected to.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightcatch.llm.arrays import lengths_to_offsets, to_bytes_and_offsets
from nightcatch.llm.corpus import (
    pack_other_columns,
    apply_bloom_filter,
    sanitize_text,
    managed_intermediate_storage,
)
from nightcatch.llm.minhash import SIGNATURE_DTYPE, MinHash, compute_signatures
from nightcatch.llm.neighbourhoods import Neighbourhoods
from nightcatch.llm.overlaps import intersection_sizes
from nightcatch.llm.words import slice_batches
from nightcatch.operators.components import connected_components
from nightcatch.operators.lookups import lookup_join
from nightcatch.sources.workspace import materialize

SIMILARITY_THRESHOLD = 0.8
PART_BYTES = 1 << 21

# Takes a signature matrix and the row indices of candidate pairs, and returns the indices of the pairs to verify.
Pruning = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]

# Composite key that distinguishes rows even when IDs are duplicated or null.
_ROW_KEY = ["doc_id", "text_hash"]


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    family: MinHash = MinHash(),
    *,
    prune: Pruning | None = None,
    count_links: bool = True,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Link documents whose shingle Jaccard similarity is at least ``threshold``, and cluster by connected components.

    Null texts are treated as empty, and empty texts are duplicates of each other. Every row is a document: identical
    rows are duplicates, and rows that share only a ``doc_id`` are evaluated separately. A null ``doc_id`` sorts last.
    Other columns are dropped. An empty input yields an empty result. Each text is read in full, so it must fit in a
    worker's memory.

    Args:
        prune: An optional filter that discards candidate pairs before verification.
        count_links: Whether to return ``n_links``. If false, every node linked to a hub is resolved through that hub.
        part_bytes: The approximate text size in bytes of each side of a tile. It does not affect the result.

    Returns:
        For each row: ``doc_id``, ``class_id`` (the smallest ``doc_id`` in its cluster), ``n_links`` (the number of
        other rows it is linked to), ``text_hash``, and ``leads_class``, which is true for a cluster's first document.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.xxhash64("text").alias("text_hash"),
        sanitize_text(),
    )
    with managed_intermediate_storage(docs.sparkSession) as persist:
        sketches = materialize(_compute_sketches(texts, family))
        nodes = materialize(_build_nodes(sketches))
        members = _members(texts, nodes, family.bands)
        if prune:
            members = compute_signatures(
                members.withColumn("signature", F.col("text")),
                "signature",
                family=family,
            )
        neighbourhoods = Neighbourhoods(members, family, part_bytes)
        hubs = neighbourhoods.hubs((1 + threshold) / 2 if count_links else threshold)
        node_links = materialize(
            neighbourhoods.tiles(hubs, neighbourhoods.loners(threshold))
            .groupBy("home", "low", "high")
            .applyInArrow(
                lambda tile: _verify_candidates(tile, threshold, family, prune),
                "node bigint, links bigint, root bigint",
            )
            .unionByName(_resolve_same_hub_pairs(hubs))
        )
        clusters = _assign_duplicate_classes(sketches, nodes, node_links)
        return persist(clusters if count_links else clusters.drop("n_links"))


def select_cluster_representatives(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return one row of ``docs``, with all its columns, per cluster found by :func:`cluster_near_duplicates`."""
    key = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    ).alias("key")
    representatives = (
        clusters.where("leads_class")
        .select(F.struct(*_ROW_KEY).alias("key"))
        .distinct()
    )
    # The struct key is never null, so deduplication and the join share a single shuffle.
    return (
        docs.select(key, pack_other_columns(docs))
        .dropDuplicates(["key"])
        .join(representatives, "key")
        .select("other.*")
    )


def _compute_sketches(texts: DataFrame, family: MinHash) -> DataFrame:
    """Compute each row's unique ID, the ``digest`` and ``size`` of its shingle set, and its LSH ``buckets`` by band."""

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            shingles, counts = family.shingles(batch["text"])
            shingle_sets = np.split(shingles, lengths_to_offsets(counts)[1:-1])
            digests = pa.array(
                [
                    hashlib.sha256(shingle_set).digest()[:16]
                    for shingle_set in shingle_sets
                ],
                pa.binary(),
            )
            sketch_columns = {
                "digest": digests,
                "size": counts,
                "signature": family.signatures(shingles, counts),
            }
            yield pa.record_batch(
                {name: batch[name] for name in _ROW_KEY} | sketch_columns
            )

    sketches = texts.mapInArrow(
        sketch_partition,
        "doc_id bigint, text_hash bigint, digest binary, size bigint, signature binary",
    )
    with_buckets = sketches.withColumns(
        {
            "row": F.monotonically_increasing_id(),
            "buckets": family.band_keys("signature"),
        }
    )
    return with_buckets.drop("signature")


def _build_nodes(sketches: DataFrame) -> DataFrame:
    """Deduplicate by shingle set, keeping the ``first`` row, its ID as ``node``, and the row count as ``copies``."""
    first_row = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), *_ROW_KEY, "row"))
    return sketches.groupBy("digest").agg(
        first_row.alias("first"),
        first_row["row"].alias("node"),
        F.count("*").alias("copies"),
        F.any_value("size").alias("size"),
        F.any_value("buckets").alias("buckets"),
    )


def _members(texts: DataFrame, nodes: DataFrame, n_bands: int) -> DataFrame:
    """Return the nodes that share a bucket with another node, with their texts and per-band bucket labels (``homes``)."""
    node_buckets = nodes.select("node", F.posexplode("buckets").alias("band", "bucket"))
    bucket_bounds = node_buckets.groupBy("bucket").agg(
        F.min("node").alias("home"), F.max("node").alias("last")
    )
    shared_buckets = materialize(
        bucket_bounds.where("home < last").select("bucket", "home")
    )
    bucket_labels = (
        apply_bloom_filter(node_buckets, shared_buckets, ["bucket"])
        .join(shared_buckets, "bucket")
        .groupBy("node")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("band", "home"))).alias("homes")
        )
    )
    # A singleton bucket gets a negative label that is unique to its node.
    labels_expr = f"transform(sequence(0, {n_bands - 1}), band -> coalesce(homes[band], -1 - node)) AS homes"
    key_cols = (f"first.{name}" for name in _ROW_KEY)
    candidates = materialize(
        nodes.join(bucket_labels, "node").selectExpr(
            *key_cols, "node", "copies", "size", labels_expr
        )
    )
    unique_texts = (
        apply_bloom_filter(texts, candidates, _ROW_KEY)
        .groupBy(F.struct(*_ROW_KEY).alias("key"))
        .agg(F.any_value("text"))
    )
    return (
        unique_texts.toDF("key", "text")
        .join(candidates, F.col("key") == F.struct(*_ROW_KEY))
        .drop("key", *_ROW_KEY)
    )


def _resolve_same_hub_pairs(hubs: DataFrame) -> DataFrame:
    """Return link counts and roots for pairs that share a hub, in the same schema as the tile output."""
    totals = hubs.groupBy("hub").agg(F.sum("copies").alias("total"))
    return lookup_join(hubs, totals, ["hub"]).selectExpr(
        "node", "total - copies AS links", "hub AS root"
    )


def _verify_candidates(
    tile: pa.Table, threshold: float, family: MinHash, prune: Pruning | None
) -> pa.Table:
    tile = tile.sort_by("node").combine_chunks()
    left, right = _candidate_pairs(tile)
    if prune:
        signatures = (
            to_bytes_and_offsets(tile["signature"])[0]
            .view(SIGNATURE_DTYPE)
            .reshape(len(tile), -1)
        )
        to_verify = prune(signatures, left, right)
        left, right = left[to_verify], right[to_verify]
    if len(left):
        is_candidate = np.zeros(len(tile), bool)
        is_candidate[left] = is_candidate[right] = True
        (shingles, sizes), set_index = (
            family.shingles(tile["text"].filter(is_candidate)),
            np.cumsum(is_candidate) - 1,
        )
        left_sets = set_index[left]
        right_sets = set_index[right]
        overlap = intersection_sizes(shingles, sizes, left_sets, right_sets)
        is_match = (
            overlap / (sizes[left_sets] + sizes[right_sets] - overlap) >= threshold
        )
        left, right = left[is_match], right[is_match]
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    link_counts = (
        np.bincount(left, copies[right], len(tile))
        + np.bincount(right, copies[left], len(tile))
    ).astype(np.int64)
    node_links = pa.table(
        {
            "node": nodes,
            "links": link_counts,
            "root": nodes[_component_roots(len(tile), left, right)],
        }
    )
    return node_links.filter(link_counts > 0)


def _candidate_pairs(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices of the pairs that share a bucket, belong to the tile's neighbourhood, and have different hubs."""
    tile_label, low, high = (tile[name][0].as_py() for name in ("home", "low", "high"))
    labels = tile["homes"].chunk(0).flatten().to_numpy().reshape(len(tile), -1)
    parts, hubs, first_labels = (
        tile[name].to_numpy() for name in ("part", "hub", "first_home")
    )
    left = np.flatnonzero(parts == low)[:, None]
    right = np.flatnonzero(parts == high)
    first_band = (labels[left] == labels[right]).argmax(axis=2)
    pair_labels = labels[left, first_band]
    in_neighbourhood = np.where(
        first_labels[left] == first_labels[right],
        first_labels[right] == tile_label,
        pair_labels == tile_label,
    )
    is_unique_pair = (left < right) | (low != high)
    row, column = np.nonzero(
        (pair_labels == labels[right, first_band])
        & in_neighbourhood
        & is_unique_pair
        & (hubs[left] != hubs[right])
    )
    return left[row, 0], right[column]


def _component_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots


def _assign_duplicate_classes(
    sketches: DataFrame, nodes: DataFrame, node_links: DataFrame
) -> DataFrame:
    components = connected_components(node_links.select("node", "root"))
    representatives = (
        components.join(nodes, "node")
        .groupBy("component")
        .agg(F.min("first").alias("leader"))
    )
    link_counts = node_links.groupBy("node").agg(F.sum("links").alias("links"))
    assignments = (
        nodes.join(
            lookup_join(components, representatives, ["component"]), "node", "left"
        )
        .join(link_counts, "node", "left")
        .selectExpr(
            "digest",
            "coalesce(leader, first) AS leader",
            "copies - 1 + coalesce(links, 0) AS n_links",
        )
    )
    return lookup_join(sketches, assignments, ["digest"]).selectExpr(
        "doc_id",
        "leader.doc_id AS class_id",
        "n_links",
        "text_hash",
        "doc_id <=> leader.doc_id AND text_hash = leader.text_hash AS leads_class",
    )
