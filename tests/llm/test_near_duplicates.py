from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from nightcatch.llm import overlaps
from nightcatch.llm.jaccard_join import (
    BayesianPruning,
    compute_threshold_posteriors,
    jaccard_join,
    deduplicate_by_jaccard,
)
from nightcatch.llm.minhash import MinHash, compute_signatures
from nightcatch.llm.near_duplicates import cluster_near_duplicates
from nightcatch.llm.neighbourhoods import Neighbourhoods
from nightcatch.llm.queries import similar_documents
from nightcatch.llm.words import shingle_hashes
from tests.llm.texts import (
    brute_force_classes,
    make_documents_df,
    apply_random_edits,
    generate_words,
    jaccard,
    build_shingles,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, values


def make_near_duplicate_corpus() -> list[tuple]:
    rng = random.Random(5)
    base, chain, passage = (generate_words(rng, count) for count in (120, 400, 60))
    long_words = generate_words(rng, 60_000)
    threshold_words = generate_words(rng, 14)
    texts = [
        None,
        "",
        " \n",
        "one",
        "ONE",
        "one two",
        "two one",
        "a b c d e",
        " ".join(threshold_words),
        " ".join(threshold_words[:-2]),
    ]
    texts += [apply_random_edits(rng, base, rng.randrange(4)) for _ in range(90)]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 8)]
    texts += [
        " ".join(passage + generate_words(rng, rng.randrange(4, 30))) for _ in range(50)
    ]
    texts += [
        " ".join(long_words),
        apply_random_edits(rng, long_words, 300),
        " ".join(long_words[:45_000] + generate_words(rng, 15_000)),
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (3, texts[3]),
        (3, "another text under that id"),
        (None, texts[9]),
        (None, "unnamed"),
    ]


@pytest.fixture(scope="module")
def corpus():
    rows = make_near_duplicate_corpus()
    return rows, brute_force_classes(rows)


def test_pruned_join_matches_brute_force_across_many_tiles(spark, corpus):
    joined_df = jaccard_join(
        with_conflicting_columns(make_documents_df(spark, *corpus[0])),
        part_bytes=40_000,
    )
    assert_same_rows(joined_df.select("doc_id", "class_id", "n_links"), corpus[1])


def test_lsh_band_join_without_pruning_matches_brute_force(spark, corpus):
    clusters_df = cluster_near_duplicates(make_documents_df(spark, *corpus[0]))
    assert_same_rows(clusters_df.select("doc_id", "class_id", "n_links"), corpus[1])


def test_clusters_without_link_counts_match_brute_force_across_many_tiles(
    spark, corpus
):
    clusters_df = jaccard_join(
        make_documents_df(spark, *corpus[0]), count_links=False, part_bytes=40_000
    )
    assert "n_links" not in clusters_df.columns
    assert_same_rows(
        clusters_df.select("doc_id", "class_id"), [row[:2] for row in corpus[1]]
    )


@pytest.fixture
def largest_neighbourhood(monkeypatch) -> list[int]:
    """Record the largest number of rows assigned to one neighbourhood's tiles, for each join in the test."""
    original_tiles = Neighbourhoods.tiles
    max_row_counts = []

    def spy_tiles(*args):
        tiles_df = original_tiles(*args)
        max_row_counts.append(
            tiles_df.groupBy("home").count().agg({"count": "max"}).first()[0]
        )
        return tiles_df

    monkeypatch.setattr(Neighbourhoods, "tiles", spy_tiles)
    return max_row_counts


@pytest.mark.parametrize("own_words", [1, 45], ids=["close copies", "a shared passage"])
def test_dense_neighbourhood_keeps_all_links_without_all_pairs_comparison(
    spark, largest_neighbourhood, own_words
):
    rng = random.Random(8)
    base = generate_words(rng, 150)
    texts = [" ".join(base + generate_words(rng, own_words)) for _ in range(400)]
    texts += [apply_random_edits(rng, text.split(), 3) for text in texts[:4]]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    joined_df = jaccard_join(make_documents_df(spark, *rows), part_bytes=40_000)
    assert_same_rows(
        joined_df.select("doc_id", "class_id", "n_links"), brute_force_classes(rows)
    )
    # The neighbourhood spans twenty partitions, so an all-pairs comparison would replicate every text twenty times.
    assert largest_neighbourhood[0] < 2 * len(rows)


def test_templated_pages_spanning_several_neighbourhoods_are_compared_once(
    spark, monkeypatch
):
    def spy_tiles(*args):
        tiles_df = original_tiles(*args)
        row_counts.extend(values(tiles_df.groupBy("home").count(), "count"))
        return tiles_df

    rng = random.Random(9)
    original_tiles = Neighbourhoods.tiles
    row_counts = []
    template = generate_words(rng, 300)
    rows = [
        (doc_id, apply_random_edits(rng, template, rng.choice([3, 4, 5])))
        for doc_id in range(600)
    ]
    monkeypatch.setattr(Neighbourhoods, "tiles", spy_tiles)
    joined_df = jaccard_join(make_documents_df(spark, *rows), part_bytes=40_000)
    assert_same_rows(
        joined_df.select("doc_id", "class_id", "n_links"), brute_force_classes(rows)
    )
    assert sum(row_counts) < 1.5 * max(row_counts)


def test_text_exactly_at_similarity_threshold_stays_in_cluster(spark):
    # The passage has 80 shingles, so 20 extra words put the similarity exactly at the threshold and 21 put it below.
    passage = [f"p{position}" for position in range(84)]
    texts = [
        passage + [f"w{number}-{position}" for position in range(20 + number % 2)]
        for number in range(60)
    ]
    rows = list(enumerate(map(" ".join, [passage, *texts])))
    joined_df = jaccard_join(make_documents_df(spark, *rows), part_bytes=20_000)
    expected = [
        (doc_id, 0, 1) if doc_id % 2 else (doc_id, doc_id, 0) for doc_id in range(1, 61)
    ]
    assert_same_rows(
        joined_df.select("doc_id", "class_id", "n_links"), [(0, 0, 30), *expected]
    )


def test_sample_corpus_matches_brute_force(spark, sample):
    rows = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{sample}/documents.parquet").to_pylist()
    ]
    assert_same_rows(similar_documents(spark, sample), brute_force_classes(rows))


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [
        (4, "a b"),
        (2, "A  b"),
        (2, "A  b"),
        (None, "a b"),
        (2, "c"),
        (7, None),
        (8, ""),
        (None, "d"),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, *rows))
    deduplicated_df = deduplicate_by_jaccard(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert values(deduplicated_df, "doc_id", "text") == [
        (None, "d"),
        (2, "A  b"),
        (2, "c"),
        (7, None),
    ]


def test_empty_table_returns_no_clusters_or_signatures(spark):
    assert jaccard_join(make_documents_df(spark)).isEmpty()
    assert compute_signatures(make_documents_df(spark), "text").isEmpty()


def test_posterior_matches_numerical_integration():
    similarity = (np.arange(100_000) + 0.5) / 100_000
    for agreements in (10, 20, 26, 32):
        density = similarity**agreements * (1 - similarity) ** (32 - agreements)
        tail_probability = density[similarity >= 0.8].sum() / density.sum()
        assert compute_threshold_posteriors(0.8, 32)[agreements] == pytest.approx(
            tail_probability, rel=1e-4
        )


@pytest.mark.parametrize(("similarity", "lasting"), [(0.8, 20_000), (0.35, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    similarity, lasting
):
    mismatches = np.random.default_rng(0).random((20_000, 128)) >= similarity
    signatures = np.vstack([np.zeros((1, 128)), mismatches]).astype(np.uint32)
    retained_pairs = BayesianPruning(0.8, 1e-6, 128)(
        signatures, np.zeros(20_000, int), np.arange(1, 20_001)
    )
    assert len(retained_pairs) == lasting


def test_intersection_sizes_are_exact_for_common_and_rare_elements(monkeypatch):
    monkeypatch.setattr(overlaps, "_WORDS_AT_ONCE", 1000)
    monkeypatch.setattr(overlaps, "_LOOKUPS_AT_ONCE", 1000)
    rng = random.Random(1)
    sets = [
        {*rng.sample(range(90), 20), *rng.sample(range(90, 9000), rng.randrange(40))}
        for _ in range(1500)
    ]
    pairs = [(left, right) for left in range(80) for right in range(1300, 1500)] + [
        (5, 5),
        (1400, 3),
    ]
    elements = np.concatenate([list(members) for members in sets])
    sizes = np.array(list(map(len, sets)))
    overlap_sizes = overlaps.intersection_sizes(elements, sizes, *np.transpose(pairs))
    assert overlap_sizes.tolist() == [
        len(sets[left] & sets[right]) for left, right in pairs
    ]


def test_pruned_pair_is_not_intersected_even_if_both_texts_remain_in_other_pairs(
    spark, monkeypatch
):
    def intersect_similar_pairs_only(elements, sizes, left, right):
        overlap_sizes = original_intersection_sizes(elements, sizes, left, right)
        if (overlap_sizes < 0.7 * sizes[left]).any():
            raise AssertionError("A distant pair was intersected.")
        return overlap_sizes

    rng = random.Random(4)
    original_intersection_sizes = overlaps.intersection_sizes
    passage = generate_words(rng, 100)
    texts = [passage + generate_words(rng, 90) for _ in range(15)]
    rows = list(
        enumerate(
            apply_random_edits(rng, words, 1) for words in texts for _ in range(2)
        )
    )
    monkeypatch.setattr(
        "nightcatch.llm.near_duplicates.intersection_sizes",
        intersect_similar_pairs_only,
    )
    joined_df = jaccard_join(make_documents_df(spark, *rows))
    assert_same_rows(
        joined_df.select("doc_id", "class_id", "n_links"), brute_force_classes(rows)
    )
    with pytest.raises(Exception, match="A distant pair was intersected"):
        cluster_near_duplicates(make_documents_df(spark, *rows))


def test_signatures_match_pure_python_minhash(spark):
    def mix64(value: int) -> int:
        # SplitMix64 finaliser.
        value %= 2**64
        for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            value = (value ^ value >> shift) * multiplier % 2**64
        return value ^ value >> 31

    def compute_reference_signature(text: str | None) -> bytes:
        hashes = shingle_hashes(
            pa.array([" ".join(shingle) for shingle in build_shingles(text)]), 5
        )[0].tolist()
        coefficients = [
            mix64(mix64(family.seed) + index) for index in range(1, 2 * family.size + 1)
        ]
        minima = (
            min(((a | 1) * x + b) % 2**64 for x in hashes)
            for a, b in zip(coefficients[::2], coefficients[1::2])
        )
        return b"".join((min_hash % 2**32).to_bytes(4, "little") for min_hash in minima)

    rng = random.Random(6)
    family = MinHash(bands=4, seed=9)
    texts = [
        None,
        "",
        "One",
        "a b c d e a b c d e",
        *(" ".join(generate_words(rng, n)) for n in (4, 40_000, 90)),
    ]
    signatures_df = compute_signatures(
        make_documents_df(spark, *enumerate(texts)), "text", family=family
    )
    assert values(signatures_df, "doc_id", "text") == list(
        enumerate(map(compute_reference_signature, texts))
    )


def test_shingle_hashes_depend_on_every_byte_and_respect_text_boundaries():
    texts = [
        "abcdefgh",
        "abcdefghi",
        "abcdefghj",
        "a",
        "a\0",
        "\0a",
        "x" * 99 + "y",
        "x" * 99 + "z",
        "",
        "a b",
        "b a",
    ]
    hashes, counts = shingle_hashes(pa.array(texts), 5)
    assert counts.tolist() == [1] * len(texts)
    assert hashes.tolist() == [
        shingle_hashes(pa.array([text]), 5)[0][0] for text in texts
    ]
    assert len(set(hashes)) == len(texts)


def test_signature_similarity_estimates_jaccard_similarity(spark):
    rng = random.Random(2)
    words = generate_words(rng, 400)
    long_words = generate_words(rng, 100_000)
    pairs = [
        (" ".join(words), apply_random_edits(rng, words, edits))
        for edits in (0, 5, 20, 60, 300)
    ]
    pairs += [
        (
            " ".join(long_words),
            " ".join(long_words[:50_000] + generate_words(rng, 50_000)),
        )
    ]
    pairs += [(None, ""), (None, ""), ("Two  words", "two\nwords"), ("one", "other")]
    pairs_df = make_df(
        spark,
        "place int, one string, two string",
        *((index, *pair) for index, pair in enumerate(pairs)),
    )
    signatures_df = compute_signatures(with_conflicting_columns(pairs_df), "one", "two")
    estimates = values(
        signatures_df.withColumn("likeness", MinHash().likeness("one", "two")),
        "place",
        "likeness",
        "other",
    )
    assert len(estimates) == len(pairs)
    for (_, estimate, extra), pair in zip(estimates, pairs):
        exact = jaccard(*map(build_shingles, pair))
        assert estimate == pytest.approx(exact, abs=0 if exact in (0, 1) else 0.13)
        assert extra == "extra"
