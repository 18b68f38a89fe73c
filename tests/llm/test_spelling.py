"""Compare spelling variant detection with a brute-force search over all edits. The misspellings are synthetic."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from nightcatch.llm.kd_tree import KdTree
from nightcatch.llm.one_edit import letter_counts
from nightcatch.llm.queries import spelling_variants
from nightcatch.llm.spelling import group_variants, extract_letter_runs
from tests.llm.texts import (
    brute_force_variants,
    make_documents_df,
    letter_runs_of,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, values


def make_words_df(spark, words):
    return make_df(spark, "word string", *((word,) for word in words))


@pytest.mark.parametrize(("length", "shortfall"), [(7, 1), (8, 0)])
def test_kd_tree_range_search_is_exact_and_visits_few_leaves(length, shortfall):
    rng = np.random.default_rng(0)
    points, queries = (
        letter_counts(rng.integers(97, 112, shape))
        for shape in ((6000, 7), (100, length))
    )
    tree = KdTree(points, 4)
    expected = np.argwhere(
        np.abs(queries[:, None] - points).sum(axis=2) <= 1 + shortfall
    )
    assert (
        sorted(map(list, zip(*tree.points_in_reach(queries, 1, shortfall))))
        == expected.tolist()
        != []
    )
    leaf_visits, _ = tree.leaves_in_reach(queries, 1, shortfall)
    assert len(leaf_visits) < 0.05 * len(queries) * len(set(tree.leaves_of(points)))


def test_variants_require_dominant_form_break_ties_by_sort_order_and_resolve_to_root(
    spark,
):
    counts = {
        "mosquito": 625,
        "mosquitto": 125,
        "mosquittoe": 25,
        "mosquittoes": 5,
        "mosquita": 126,
    }
    counts |= {
        "barcode": 30,
        "bàrcode": 30,
        "brcode": 6,
        "mosquiot": 9,
        "mosqito": 4,
        "short": 99,
    }
    actual = group_variants(
        make_words_df(spark, (word for word, n in counts.items() for _ in range(n)))
    )
    assert values(actual) == [
        ("barcode", None, "barcode", 30, 2, None),
        ("brcode", "barcode", "barcode", 6, 2, 30),
        ("bàrcode", None, "bàrcode", 30, 2, None),
        ("mosquiot", None, "mosquiot", 9, 0, None),
        ("mosquita", None, "mosquita", 126, 1, None),
        ("mosquito", None, "mosquito", 625, 2, None),
        ("mosquitto", "mosquito", "mosquito", 125, 2, 625),
        ("mosquittoe", "mosquitto", "mosquito", 25, 2, 125),
        ("mosquittoes", "mosquittoe", "mosquito", 5, 1, 25),
    ]


@pytest.mark.parametrize("cell_letters", [600, 1 << 19])
def test_dense_vocabulary_with_many_anagrams_matches_brute_force_for_any_cell_size(
    spark, cell_letters
):
    rng = random.Random(0)
    words = ["".join(rng.choices("abcdAá🦟", k=rng.randint(1, 7))) for _ in range(2500)]
    words += map("".join, itertools.permutations("abcdef"))
    words += [word for word in words[:300] for _ in range(rng.choice([6, 40]))]
    actual = group_variants(
        make_words_df(spark, [*words, None, ""]),
        shortest=0,
        fewest=1,
        cell_letters=cell_letters,
    )
    assert_same_rows(actual, brute_force_variants(words, 1, 1))


def test_long_texts_are_not_truncated_and_only_ascii_is_lowercased(spark):
    long_word = "ab" * 100_000
    rows = [
        (1, None),
        (2, ""),
        *[(3, "ÉCLAIR, Éclair;éclair×7naïvely")] * 3,
        (None, f"{long_word} " * 25 + f"b{long_word} " * 5),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, *rows)).withColumnRenamed(
        "row", "word"
    )
    actual = group_variants(
        with_conflicting_columns(extract_letter_runs(docs)), fewest=3
    )
    assert values(actual, "word", "form", "n", "n_near") == [
        (long_word, None, 25, 1),
        (f"b{long_word}", long_word, 5, 1),
        ("naïvely", None, 3, 0),
        ("Éclair", None, 6, 0),
        ("éclair×", None, 3, 0),
    ]


def test_empty_input_returns_no_words_and_dominance_must_exceed_one(spark):
    assert group_variants(extract_letter_runs(make_documents_df(spark))).isEmpty()
    with pytest.raises(ValueError, match="circle"):
        group_variants(make_words_df(spark, []), dominance=1)


def test_sample_corpus_matches_brute_force(spark, sample):
    texts = pq.read_table(f"{sample}/documents.parquet")["text"].to_pylist()
    expected = brute_force_variants(
        word for text in texts for word in letter_runs_of(text)
    )
    assert_same_rows(spelling_variants(spark, sample), expected)
