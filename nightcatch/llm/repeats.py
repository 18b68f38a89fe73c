"""Exact substring deduplication: remove substrings that already occur in an earlier document.

A *window* is a substring of the minimum repeat length. Its *anchor* is its minimizer, the smallest hash of its shorter
substrings, so equal windows have equal anchors and about ten adjacent windows share one. Anchors only determine the
partition in which a window is compared; duplicates are detected from merged Burrows-Wheeler transforms.

1. Documents are partitioned into shards of a few megabytes, and anchors are counted across all shards. A window whose
   anchor occurs once is unique.
2. Every other anchor gets a *route*, a shuffle key that is the same in all shards. The anchors of a passage with few
   copies share a route, so the passage is shuffled as one record. A frequent anchor gets its own route, and a heavily
   skewed one is routed per window. Each shard emits identical passages once, so no route exceeds a task's capacity.
3. Within each partition, the passages' transforms are built and merged, and each interval of equal windows is mapped
   to its earliest document.
4. The duplicate spans are shuffled back to their shards and removed.
"""

from __future__ import annotations

import math
import zlib
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nightcatch.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    to_bytes_and_offsets,
    sliding_uint64_windows,
    lookup_sorted,
    mix64,
    lengths_to_segment_ids,
    pack_payloads,
    concat_ranges,
    find_runs,
    unpack_payloads,
)
from nightcatch.llm.burrows_wheeler import find_repeated_intervals
from nightcatch.llm.corpus import (
    pack_other_columns,
    split_skewed_buckets,
    managed_intermediate_storage,
)

_CUT_RESULT_SCHEMA = (
    "n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"
)
_MESSAGE_SCHEMA = "address bigint, parcel binary"
_PASSAGES_SCHEMA = "meeting bigint, shard bigint, passages array<struct<bytes: binary, places: array<bigint>, ranks: array<bigint>>>"

_MAX_RANK = np.iinfo(np.int64).max
# Per-row overhead added to the text size, so that shards of empty texts are also bounded.
_ROW_BYTES = 64
_ANCHOR_BITS = 48
_ANCHOR_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HASH_BATCH_SIZE = 1 << 15
_MAX_RUN_LENGTH = 1 << 10
_ROUTE_BYTES = 1 << 13
_ROUTE_BY_WINDOW = 0
_PARTITIONS_PER_SHARD = 4
_TRANSFORMS_PER_PARTITION = 16


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Match length and partitioning settings for the repeat search. Only ``window`` affects the result.

    Attributes:
        window: Minimum length of a repeat in bytes. Must be at least eight.
        shard_bytes: Approximate bytes of text a task holds at a time.
        frequent: Occurrence count above which an anchor gets its own route.
        crowded: Occurrence count above which each window of an anchor is routed separately.
    """

    window: int = 50
    shard_bytes: int = 1 << 22
    frequent: int = 1 << 8
    crowded: int = 1 << 14

    def __post_init__(self) -> None:
        if self.window < 8:
            raise ValueError("A window has at least eight bytes.")


def cut_repeats(
    docs: DataFrame,
    config: RepeatSearchConfig = RepeatSearchConfig(),
    *,
    whole_characters: bool = False,
) -> DataFrame:
    """Remove each byte of ``text`` covered by a window that also occurs in a document with a smaller ``doc_id``.

    Windows never cross document boundaries and are matched against the original input. Null text is treated as empty,
    and text shorter than a window is unchanged. Rows with the same ``doc_id`` are not deduplicated against each other,
    and a null ``doc_id`` sorts last. Other columns are preserved unless their names collide with an output column.
    Empty input produces an empty result.

    Args:
        whole_characters: Expand each span to character boundaries, so that the remaining bytes are valid UTF-8.

    Returns:
        The input rows without ``text``, plus ``n_bytes``, the maximal removed byte ``spans`` (``start`` inclusive,
        ``end`` exclusive) and the ``kept`` bytes.
    """
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text")
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_RANK)).alias("rank")
    rows = docs.select(
        rank, text, pack_other_columns(docs, "text", "n_bytes", "spans", "kept")
    )
    sharded_df, num_shards = assign_text_shards(rows, config.shard_bytes)
    with managed_intermediate_storage(docs.sparkSession) as persist_result:
        spans = persist_result(
            _find_repeated_spans(
                sharded_df.drop("other").repartition("shard"), num_shards, config
            )
        )
    schema = StructType(
        [sharded_df.schema["other"], *StructType.fromDDL(_CUT_RESULT_SCHEMA)]
    )
    return (
        sharded_df.groupBy("shard")
        .cogroup(spans.groupBy("address"))
        .applyInArrow(lambda rows, spans: _cut(rows, spans, whole_characters), schema)
        .select("other.*", "n_bytes", "spans", "kept")
    )


def remove_repeats(
    docs: DataFrame, config: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Return the documents with repeats removed from ``text`` at character boundaries. See :func:`cut_repeats`."""
    deduped_df = cut_repeats(
        docs.select("doc_id", "text", pack_other_columns(docs, "text")),
        config,
        whole_characters=True,
    )
    return deduped_df.select("other.*", F.col("kept").cast("string").alias("text")).to(
        docs.schema.toNullable()
    )


def assign_text_shards(rows: DataFrame, shard_bytes: int) -> tuple[DataFrame, int]:
    """Return the rows with a ``shard`` column that is stable across reads, and the number of shards.

    Rows are hash-partitioned on ``rank`` and ``text``. Groups of duplicates that would exceed the shard size are split.
    """
    bucketed_df = rows.withColumn("lot", F.xxhash64("rank", "text"))
    bucket_bytes = F.sum(F.length("text").cast("long") + _ROW_BYTES)
    is_skewed = (bucket_bytes > shard_bytes) & (F.count("*") > 1)
    bucket_stats = bucketed_df.groupBy("lot").agg(
        bucket_bytes.alias("weight"), is_skewed.alias("overfull")
    )
    total_bytes, has_skew = bucket_stats.agg(
        F.sum("weight"), F.bool_or("overfull")
    ).first()
    if has_skew:
        bucketed_df = split_skewed_buckets(bucketed_df, bucket_stats.where("overfull"))
    num_shards = math.ceil((total_bytes or 1) / shard_bytes)
    return (
        bucketed_df.select(
            F.pmod("lot", F.lit(num_shards)).alias("shard"), *rows.columns
        ),
        num_shards,
    )


def _find_repeated_spans(
    sharded_df: DataFrame, num_shards: int, config: RepeatSearchConfig
) -> DataFrame:
    anchors = sharded_df.groupBy("shard").applyInArrow(
        lambda rows: _count_anchors(rows, num_shards, config),
        f"{_MESSAGE_SCHEMA}, shard bigint",
    )
    routes = anchors.groupBy("address").applyInArrow(
        lambda counts: _choose_routes(counts, config), _MESSAGE_SCHEMA
    )
    passages = (
        sharded_df.groupBy("shard")
        .cogroup(routes.groupBy("address"))
        .applyInArrow(
            lambda rows, routes: _emit_passages(rows, routes, num_shards, config),
            _PASSAGES_SCHEMA,
        )
    )
    return passages.groupBy("meeting").applyInArrow(
        lambda partition: _compare_passages(partition, config.window), _MESSAGE_SCHEMA
    )


def _sort_shard_rows(rows: pa.Table) -> pa.Table:
    """Sort a shard's rows so that byte offsets into the concatenated texts are the same in every stage."""
    return rows.sort_by([("rank", "ascending"), ("text", "ascending")])


def _window_anchors(data: np.ndarray, window: int) -> np.ndarray:
    """Return each window's minimizer: the smallest hash of its n-grams, with n about two thirds of the window size."""
    ngram_size = max(1, window // 12) * 8
    uint64_windows = sliding_uint64_windows(data).copy()
    num_ngrams = len(data) - ngram_size + 1
    hashes = np.zeros(num_ngrams, np.uint64)
    for offset in range(0, ngram_size, 8):
        hashes ^= hashes >> 32
        hashes += uint64_windows[offset : offset + num_ngrams]
        hashes *= _ANCHOR_MULTIPLIER
    covered = 1
    ngrams_per_window = window - ngram_size + 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


def _anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start offset, window count and anchor of each run of same-anchor windows within a document."""
    is_window = np.ones(len(data), bool)
    tail_lengths = np.minimum(np.diff(offsets), window - 1)
    is_window[concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = False
    start_batches = [np.zeros(0, np.int64)]
    anchor_batches = [np.zeros(0, np.uint64)]
    for batch_start in range(0, len(data) - window + 1, _HASH_BATCH_SIZE):
        anchors = _window_anchors(
            data[batch_start : batch_start + _HASH_BATCH_SIZE + window - 1], window
        )
        run_starts, _ = find_runs(
            anchors, is_window[batch_start : batch_start + len(anchors)]
        )
        start_batches.append(batch_start + run_starts)
        anchor_batches.append(anchors[run_starts])
    starts = np.concatenate(start_batches)
    anchors = np.concatenate(anchor_batches)
    run_starts, _ = find_runs(anchors, is_window[starts])
    starts = starts[run_starts]
    anchors = anchors[run_starts]
    lengths = np.diff(starts, append=len(data) - window + 1) * is_window[starts]
    # Periodic text has a single anchor throughout, so split long runs into chunks.
    chunk_counts = -(-lengths // _MAX_RUN_LENGTH)
    run_ids = lengths_to_segment_ids(chunk_counts)
    chunk_offsets = concat_ranges(0, chunk_counts) * _MAX_RUN_LENGTH
    anchors = (mix64(anchors[run_ids]) >> (64 - _ANCHOR_BITS)).astype(np.int64)
    return (
        starts[run_ids] + chunk_offsets,
        np.minimum(lengths[run_ids] - chunk_offsets, _MAX_RUN_LENGTH),
        anchors,
    )


def _count_anchors(
    rows: pa.Table, num_reducers: int, config: RepeatSearchConfig
) -> pa.Table:
    """Emit each anchor in a shard with its count and the byte block where it first occurs, keyed by reducer."""
    starts, _, anchors = _anchor_runs(
        *to_bytes_and_offsets(_sort_shard_rows(rows)["text"]), config.window
    )
    order = np.argsort(anchors)
    group_starts, counts = find_runs(anchors[order])
    anchors = anchors[order[group_starts]]
    block_ids = np.minimum.reduceat(starts[order], group_starts) // _ROUTE_BYTES
    anchor_counts = pack_payloads(
        anchors // -(-(1 << _ANCHOR_BITS) // num_reducers), anchors, counts, block_ids
    )
    return anchor_counts.append_column(
        "shard", pa.repeat(rows["shard"][0], len(anchor_counts))
    )


def _choose_routes(anchor_counts: pa.Table, config: RepeatSearchConfig) -> pa.Table:
    """Assign a route to each anchor that occurs more than once, keyed by the shards that contain it."""
    row_ids, anchors, counts, block_ids = unpack_payloads(anchor_counts["parcel"], 3)
    order = np.argsort(anchors)
    anchors = anchors[order]
    shard_ids = anchor_counts["shard"].to_numpy()[row_ids[order]]
    group_starts, shard_counts = find_runs(anchors)
    totals = np.repeat(np.add.reduceat(counts[order], group_starts), shard_counts)
    # Adjacent anchors of a duplicated passage occur in the same blocks, so they get the same minimum block hash.
    min_block_hashes = np.repeat(
        np.minimum.reduceat(
            mix64(((shard_ids + 1) << 32) + block_ids[order]), group_starts
        ),
        shard_counts,
    )
    routes = (
        mix64(
            np.where(
                totals > config.frequent, anchors.astype(np.uint64), min_block_hashes
            )
        )
        >> 33
    ) + 1
    routes[totals > config.crowded] = _ROUTE_BY_WINDOW
    is_repeated = totals > 1
    return pack_payloads(
        shard_ids[is_repeated], anchors[is_repeated], routes[is_repeated]
    )


def _emit_passages(
    rows: pa.Table, anchor_routes: pa.Table, num_shards: int, config: RepeatSearchConfig
) -> pa.Table:
    """Emit a shard's distinct candidate passages with their byte offsets and document ranks."""
    rows = _sort_shard_rows(rows)
    data, offsets = to_bytes_and_offsets(rows["text"])
    starts, lengths, anchors = _anchor_runs(data, offsets, config.window)
    _, repeated_anchors, routes = unpack_payloads(anchor_routes["parcel"], 2)
    order = np.argsort(repeated_anchors)
    matched, match_indices = lookup_sorted(repeated_anchors[order], anchors)
    starts = starts[matched]
    lengths = lengths[matched]
    routes = routes[order[match_indices]]
    group_starts, _ = find_runs(routes, starts - lengths_to_offsets(lengths)[:-1])
    ends = (
        starts[group_starts]
        + np.add.reduceat(lengths, group_starts)
        + config.window
        - 1
    )

    text, by_route = data.tobytes(), defaultdict(list)
    for route, start, end in zip(
        routes[group_starts].tolist(), starts[group_starts].tolist(), ends.tolist()
    ):
        by_route[route, text[start:end]].append(start)
    num_partitions = num_shards * _PARTITIONS_PER_SHARD
    by_partition = defaultdict(list)
    for (route, passage), positions in by_route.items():
        positions = np.array(positions)
        if route != _ROUTE_BY_WINDOW:
            by_partition[route % num_partitions, passage].append(positions)
            continue
        for offset in range(len(passage) - config.window + 1):
            window = passage[offset : offset + config.window]
            by_partition[zlib.crc32(window) % num_partitions, window].append(
                positions + offset
            )
    return _build_passage_table(by_partition, rows, offsets)


def _build_passage_table(
    by_partition: dict[tuple[int, bytes], list[np.ndarray]],
    rows: pa.Table,
    offsets: np.ndarray,
) -> pa.Table:
    keys = sorted(by_partition)
    partition_ids = np.array([partition_id for partition_id, _ in keys], np.int64)
    positions = np.concatenate(
        [np.zeros(0, np.int64), *(chunk for key in keys for chunk in by_partition[key])]
    )
    ranks = rows["rank"].to_numpy()[
        np.searchsorted(offsets, positions, side="right") - 1
    ]
    list_offsets = lengths_to_offsets(
        np.array([sum(map(len, by_partition[key])) for key in keys])
    )
    passages = pa.StructArray.from_arrays(
        [
            pa.array([passage for _, passage in keys], pa.binary()),
            pa.ListArray.from_arrays(list_offsets, positions),
            pa.ListArray.from_arrays(list_offsets, ranks),
        ],
        ["bytes", "places", "ranks"],
    )
    partition_starts, partition_sizes = find_runs(partition_ids)
    return pa.table(
        {
            "meeting": partition_ids[partition_starts],
            "shard": pa.repeat(rows["shard"][0], len(partition_starts)),
            "passages": pa.ListArray.from_arrays(
                lengths_to_offsets(partition_sizes), passages
            ),
        }
    )


def _find_first_occurrences(
    passages: pa.Array, ranks: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Split distinct passages into runs of windows that first occur in the same document.

    Returns:
        For each run, its passage index, its offset in that passage, its window count, and the earliest document's rank.
    """
    data, offsets = to_bytes_and_offsets(passages)
    split_points = np.linspace(0, len(data), _TRANSFORMS_PER_PARTITION + 1)
    suffixes, intervals = find_repeated_intervals(
        data, np.unique(offsets[np.searchsorted(offsets, split_points)]), window
    )
    window_counts = np.diff(offsets) - window + 1
    passage_ids = lengths_to_segment_ids(window_counts)
    positions = concat_ranges(offsets[:-1], window_counts)
    # A suffix that runs past the end of its passage is not a valid window; rank it last so it cannot lower the minimum.
    min_ranks = np.full(len(data), _MAX_RANK)
    min_ranks[positions] = ranks[passage_ids]
    min_ranks[suffixes] = np.repeat(
        np.minimum.reduceat(min_ranks[suffixes], intervals),
        np.diff(intervals, append=len(data)),
    )
    run_starts, lengths = find_runs(passage_ids, min_ranks[positions])
    return (
        passage_ids[run_starts],
        positions[run_starts] - offsets[passage_ids[run_starts]],
        lengths,
        min_ranks[positions[run_starts]],
    )


def _compare_passages(partition: pa.Table, window: int) -> pa.Table:
    """Return the passage spans that also occur in an earlier document, keyed by source shard."""
    passage_lists = partition["passages"].combine_chunks()
    passages = passage_lists.flatten()
    encoded = passages.field("bytes").dictionary_encode()
    parent_indices = pc.list_parent_indices(passages.field("places")).to_numpy()
    shard_ids = partition["shard"].to_numpy()[
        pc.list_parent_indices(passage_lists).to_numpy()
    ][parent_indices]
    passage_ids = encoded.indices.to_numpy()[parent_indices]
    positions, ranks = (
        passages.field(name).flatten().to_numpy() for name in ("places", "ranks")
    )
    min_ranks = np.full(len(encoded.dictionary), _MAX_RANK)
    np.minimum.at(min_ranks, passage_ids, ranks)

    run_passage_ids, run_offsets, lengths, run_ranks = _find_first_occurrences(
        encoded.dictionary, min_ranks, window
    )
    first_run, run_counts = find_runs(run_passage_ids)
    occurrence_ids = lengths_to_segment_ids(run_counts[passage_ids])
    run_ids = concat_ranges(first_run[passage_ids], run_counts[passage_ids])
    is_repeated = run_ranks[run_ids] < ranks[occurrence_ids]
    occurrence_ids = occurrence_ids[is_repeated]
    run_ids = run_ids[is_repeated]
    return pack_payloads(
        shard_ids[occurrence_ids],
        positions[occurrence_ids] + run_offsets[run_ids],
        lengths[run_ids] + window - 1,
    )


def _cut(rows: pa.Table, repeated_spans: pa.Table, whole_characters: bool) -> pa.Table:
    rows = _sort_shard_rows(rows)
    data, offsets = to_bytes_and_offsets(rows["text"])
    _, starts, lengths = unpack_payloads(repeated_spans["parcel"], 2)
    order = np.argsort(starts)
    starts, ends = starts[order], np.maximum.accumulate((starts + lengths)[order])
    row_ids = np.searchsorted(offsets, starts, side="right") - 1
    if whole_characters:
        is_continuation_byte = np.append(data & 0xC0 == 0x80, False)
        is_continuation_byte[offsets] = False
        for _ in range(3):
            starts = starts - is_continuation_byte[starts]
            ends = ends + is_continuation_byte[ends]
    group_starts, counts = find_runs(row_ids, np.cumsum(starts > np.roll(ends, 1)))
    row_ids = row_ids[group_starts]
    starts = starts[group_starts]
    ends = ends[group_starts + counts - 1]

    boundaries = np.concatenate(
        [[0], np.stack([starts, ends], axis=1).ravel(), [len(data)]]
    )
    is_kept = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    span_offsets = np.searchsorted(row_ids, np.arange(len(offsets)))
    spans = pa.StructArray.from_arrays(
        [starts - offsets[row_ids], ends - offsets[row_ids]], ["start", "end"]
    )
    return pa.table(
        {
            "other": rows["other"],
            "n_bytes": np.diff(offsets),
            "spans": pa.ListArray.from_arrays(span_offsets, spans),
            "kept": to_binary_array(
                data[is_kept], offsets - lengths_to_offsets(ends - starts)[span_offsets]
            ),
        }
    )
