from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nightcatch.llm.burrows_wheeler import merge_transforms, build_cyclic_suffix_array
from nightcatch.llm.queries import removed_repeats
from nightcatch.llm.repeats import (
    RepeatSearchConfig,
    cut_repeats,
    assign_text_shards,
    remove_repeats,
)
from tests.llm.texts import (
    brute_force_remove_repeats,
    make_documents_df,
    apply_random_edits,
    generate_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, values


def make_overlapping_corpus() -> list[tuple]:
    rng = random.Random(3)
    passage = " ".join(generate_words(rng, 30))
    base_words = generate_words(rng, 150)
    texts = [
        None,
        "",
        "short",
        "x" * 49,
        "x" * 50,
        "x" * 5000,
        "ab" * 3000,
        "\0" * 70,
        "\0" * 60,
        "é数🦟" * 40,
    ]
    texts += [
        f"{' '.join(generate_words(rng, 20))} {passage} {rng.random()}"
        for _ in range(40)
    ]
    texts += [apply_random_edits(rng, base_words, rng.randrange(6)) for _ in range(30)]
    texts += ["".join(rng.choices("ab", [30, 1], k=300)) for _ in range(20)]
    texts += [
        long_text := " ".join(generate_words(rng, 20_000)),
        f"{long_text[70_000:]} {long_text[:40_000]}",
        "é数🦟" * 20,
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts, -5),
        (7, texts[12]),
        (7, passage),
        (None, passage),
        (None, "only here " * 9),
    ]


def select_span_results(df):
    return df.selectExpr(
        "doc_id",
        "n_bytes",
        "transform(spans, span -> array(span.start, span.end))",
        "kept",
    )


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("ab\0", min_size=1, max_size=40), min_size=1, max_size=5),
    st.integers(1, 50),
)
def test_merge_transforms_returns_sort_order_and_lcp_of_all_rotations(texts, depth):
    shards = [np.frombuffer(text.encode(), np.uint8) for text in texts]
    suffix_arrays = [build_cyclic_suffix_array(shard, depth) for shard in shards]
    interleave, lcp = merge_transforms(
        [shard[suffix_array - 1] for shard, suffix_array in zip(shards, suffix_arrays)],
        depth,
    )
    contexts = [
        (text * (depth + 1))[start : start + depth]
        for text, suffix_array in zip(texts, suffix_arrays)
        for start in suffix_array
    ]
    merged = [contexts[row] for row in interleave]
    assert merged == sorted(contexts)
    expected_lcp = [
        max(n for n in range(depth + 1) if left[:n] == right[:n])
        for left, right in zip(merged, merged[1:])
    ]
    assert lcp.tolist() == [0, *expected_lcp]

    stride = math.isqrt(depth)
    checked_lengths = [
        *range(stride),
        *range(stride, depth + 1, stride),
        *range(depth - depth % stride, depth + 1),
    ]
    strided_interleave, strided_lcp = merge_transforms(
        [shard[suffix_array - 1] for shard, suffix_array in zip(shards, suffix_arrays)],
        depth,
        stride,
    )
    assert strided_interleave.tolist() == interleave.tolist()
    assert strided_lcp.tolist() == [
        max(length for length in checked_lengths if length <= prefix_length)
        for prefix_length in lcp
    ]


@pytest.mark.parametrize(
    "search",
    [
        RepeatSearchConfig(),
        RepeatSearchConfig(shard_bytes=40_000, frequent=4, crowded=25),
        RepeatSearchConfig(window=8, shard_bytes=200_000),
    ],
    ids=["one shard", "all kinds of route", "short windows"],
)
def test_cut_repeats_matches_brute_force(spark, search):
    rows = make_overlapping_corpus()
    actual = cut_repeats(
        with_conflicting_columns(make_documents_df(spark, *rows)), search
    )
    assert_same_rows(
        select_span_results(actual), brute_force_remove_repeats(rows, search.window)
    )


def test_repeat_requires_full_window_in_single_earlier_document(spark):
    text = "".join(f"{number:02d}" for number in range(50))
    rows = [
        (1, text[:30]),
        (2, text[30:60]),
        (3, text[:60]),
        (4, f"<{text[:49]}>"),
        (5, f"<<{text[5:55]}>"),
    ]
    rows += [(6, text[50:] * 2), (6, text[50:])]
    actual = cut_repeats(make_documents_df(spark, *rows)).where("size(spans) > 0")
    assert_same_rows(select_span_results(actual), [(5, 53, [(2, 52)], b"<<>")])


def test_remove_repeats_respects_character_boundaries_and_preserves_other_columns(
    spark,
):
    shared_text = "".join(f"{number:02d}" for number in range(30))
    docs = with_conflicting_columns(
        make_documents_df(
            spark, (1, f"é{shared_text}é"), (2, f"a ĩ{shared_text}è z"), (3, None)
        )
    )
    deduplicated = remove_repeats(docs)
    assert deduplicated.columns == docs.columns
    assert values(deduplicated, "doc_id", "text", "other") == [
        (1, f"é{shared_text}é", "extra"),
        (2, "a  z", "extra"),
        (3, "", "extra"),
    ]


def test_duplicate_rows_are_balanced_across_shards(spark):
    docs = make_documents_df(
        spark, *[(1, "x" * 936)] * 400, *((doc_id, "y" * 936) for doc_id in range(400))
    )
    sharded, num_shards = assign_text_shards(docs.toDF("rank", "text"), 40_000)
    shard_sizes = [
        size for _, size in values(sharded.groupBy("shard").count(), "shard", "count")
    ]
    assert (num_shards, sum(shard_sizes)) == (20, 800)
    assert max(shard_sizes) < 80


def test_duplicate_rows_across_shards_match_brute_force(spark):
    rng = random.Random(4)
    first, second, third = (" ".join(generate_words(rng, 40)) for _ in range(3))
    rows = [
        (1, first),
        *[(2, f"{first} {second}")] * 90,
        (3, second),
        *[(None, f"{second} {third}")] * 90,
    ]
    actual = cut_repeats(
        with_conflicting_columns(make_documents_df(spark, *rows)),
        RepeatSearchConfig(shard_bytes=20_000),
    )
    assert_same_rows(select_span_results(actual), brute_force_remove_repeats(rows))


def test_empty_input_returns_no_rows(spark):
    assert cut_repeats(make_documents_df(spark)).isEmpty()


def test_sample_corpus_matches_brute_force(spark, sample):
    rows = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{sample}/documents.parquet").to_pylist()
    ]
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force_remove_repeats(rows)
    ]
    assert_same_rows(removed_repeats(spark, sample), expected)
