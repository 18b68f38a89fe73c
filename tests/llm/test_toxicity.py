"""Tests for the toxicity classifier. The insults used here are synthetic."""

from __future__ import annotations

import math
import random
import re
import string

import numpy as np
import pytest
from pyspark.sql import functions as F

from nightcatch.llm import toxicity
from nightcatch.llm.corpus import read_table
from nightcatch.llm.ordinal import CooMatrix, fit_cumulative_link
from nightcatch.llm.queries import document_toxicity, fit_severity_model
from tests.llm.texts import make_documents_df, generate_words, with_conflicting_columns
from tests.support import make_df, values

GRADES_SCHEMA = "doc_id bigint, grade int"
INSULTS = ["Blarg,", "snivelgrub", "snivelgrubs!", "(gronk)"]
INSULTS_PER_GRADE = [0, 2, 5, 10]


def generate_graded_text(rng: random.Random, grade: int) -> str:
    words = generate_words(rng, 100) + rng.choices(INSULTS, k=INSULTS_PER_GRADE[grade])
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    grades = rng.choices(range(4), [6, 1, 1, 1], k=900)
    docs = make_documents_df(
        spark,
        *(
            (doc_id, generate_graded_text(rng, grade))
            for doc_id, grade in enumerate(grades)
        ),
        (0, None),
    )
    labels = make_df(
        spark,
        GRADES_SCHEMA,
        *enumerate(grades),
        (1, 0),
        (None, 3),
        (2, None),
        (3, -1),
        (5000, 3),
    )
    return toxicity.fit(with_conflicting_columns(docs), labels, max_examples=800)


def test_cumulative_link_fit_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(0)
    features = rng.random((8000, 3)) * (rng.random((8000, 3)) < 0.5)
    grades = np.searchsorted(
        [0.5, 1.5, 3.0], features @ [4.0, -2.0, 1.0] + rng.logistic(size=8000)
    )
    sparse_features = CooMatrix(*np.nonzero(features), features[features != 0])
    weights, thresholds = fit_cumulative_link(
        sparse_features, grades, np.zeros(3), penalty=0
    )
    assert weights == pytest.approx([4, -2, 1], abs=0.2)
    assert thresholds == pytest.approx([0.5, 1.5, 3], abs=0.15)


def test_predicts_correct_grades_for_held_out_texts(spark, model):
    rng = random.Random(1)
    docs = make_documents_df(
        spark,
        *(
            (grade, generate_graded_text(rng, grade))
            for grade in range(4)
            for _ in range(25)
        ),
    )
    scored = toxicity.with_severity(model, docs)
    for true_grade, grade, severity, toxic in values(
        scored, "doc_id", "grade", "severity", "toxic"
    ):
        assert (grade, toxic) == (true_grade, true_grade > 0)
        assert severity == pytest.approx(true_grade, abs=0.3)


def test_filter_scores_full_text_and_preserves_non_toxic_rows_and_columns(spark, model):
    long_text = " ".join(generate_words(random.Random(2), 200_000))
    rows = [(None, None), (1, ""), (2, "fine"), (2, "fine"), (3, f"{long_text} gronk")]
    rows += [(4, long_text + " GRONK" * 8000), (5, "gronk blarg")]
    docs = with_conflicting_columns(make_documents_df(spark, *rows))
    filtered = toxicity.without_toxic(model, docs)
    assert filtered.columns == docs.columns
    assert values(filtered, "doc_id", "text", "toxic") == [
        (*row, "extra") for row in rows[:5]
    ]
    assert toxicity.with_severity(model, make_documents_df(spark)).isEmpty()


@pytest.mark.parametrize("grades", [[], [(1, 0)], [(1, 2)]])
def test_predicts_non_toxic_when_training_data_lacks_either_class(spark, grades):
    docs = make_documents_df(spark, (1, "gronk"))
    scored = toxicity.with_severity(
        toxicity.fit(docs, make_df(spark, GRADES_SCHEMA, *grades)), docs
    )
    assert values(scored, "severity", "toxic") == [(0, False)]


def test_binary_labels_are_graded_by_density_and_duplicates_do_not_bias_neutral_words(
    spark,
):
    rng = random.Random(3)
    texts = [
        generate_graded_text(rng, grade) for grade in [*[0] * 200, *[1, 2, 3] * 30]
    ]
    texts += [f"harmless {texts[-1]}"] * 60
    binary_labels = make_df(
        spark,
        GRADES_SCHEMA,
        *((doc_id, int(doc_id >= 200)) for doc_id in range(len(texts))),
    )
    fitted_model = toxicity.fit(
        make_documents_df(spark, *enumerate(texts)), binary_labels, levels=3
    )
    docs = make_documents_df(
        spark,
        (0, "harmless " * 20),
        *((grade, generate_graded_text(rng, grade)) for grade in (1, 2, 3)),
    )
    assert values(toxicity.with_severity(fitted_model, docs), "doc_id", "grade") == [
        (0, 0),
        (1, 1),
        (2, 2),
        (3, 3),
    ]


def test_high_accuracy_precision_and_recall_on_held_out_documents(spark, test_data):
    docs, labels = (
        read_table(spark, str(test_data / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 4 == 0
    fitted_model = toxicity.fit(
        docs,
        labels.where(~is_held_out).selectExpr("doc_id", "toxic AS grade"),
        levels=3,
    )
    held_out_labels = labels.where(is_held_out).selectExpr(
        "doc_id", "quality", "toxic = 1 AS truth"
    )
    predictions = values(
        toxicity.with_severity(fitted_model, docs).join(held_out_labels, "doc_id"),
        "quality",
        "truth",
        "toxic",
    )
    assert np.mean([label == predicted for _, label, predicted in predictions]) >= 0.985
    assert np.mean([label for _, label, predicted in predictions if predicted]) >= 0.97
    # Some low-quality documents are labelled toxic but have no abusive text left, so recall excludes low quality.
    assert (
        np.mean(
            [
                predicted
                for quality, label, predicted in predictions
                if label and quality
            ]
        )
        >= 0.97
    )


def test_small_training_set_gives_high_cross_validated_recall(spark, test_data):
    docs, labels = (
        read_table(spark, str(test_data / "sf0.01"), name)
        for name in ("documents", "labels")
    )
    predictions = []
    for fold in range(4):
        is_held_out = F.col("doc_id") % 4 == fold
        fitted_model = toxicity.fit(
            docs,
            labels.where(~is_held_out).selectExpr("doc_id", "toxic AS grade"),
            levels=3,
        )
        held_out_labels = labels.where(is_held_out).selectExpr(
            "doc_id", "toxic = 1 AS truth"
        )
        predictions += values(
            toxicity.with_severity(fitted_model, docs).join(held_out_labels, "doc_id"),
            "truth",
            "toxic",
        )
    assert np.mean([predicted for label, predicted in predictions if label]) >= 0.9
    assert np.mean([predicted for label, predicted in predictions if not label]) <= 0.01


def test_keeps_all_toxic_features_and_gives_non_toxic_words_negative_weights(spark):
    toxic_vocab, benign_vocab = (
        " ".join(f"{number}{suffix}" for number in range(3000))
        for suffix in ("gronk", "please")
    )
    rng = random.Random(4)
    texts = [
        " ".join(rng.sample(vocab.split(), 2500))
        for vocab in (toxic_vocab, benign_vocab)
        for _ in range(40)
    ]
    grades = make_df(
        spark, GRADES_SCHEMA, *((doc_id, int(doc_id < 40)) for doc_id in range(80))
    )
    weights = toxicity.fit(make_documents_df(spark, *enumerate(texts)), grades).weights
    assert min((weights > 0).sum(), (weights < 0).sum()) > 5000


def test_document_severity_matches_per_word_reference_implementation(spark, sample):
    def mix64(value: int) -> int:
        for shift, factor in (
            (30, 0xBF58476D1CE4E5B9),
            (27, 0x94D049BB133111EB),
            (31, 1),
        ):
            value = (value ^ value >> shift) * factor % 2**64
        return value

    def hash_features(word: bytes) -> list[int]:
        def read_uint64(start: int, size: int) -> int:
            return int.from_bytes(word[start : start + size].rjust(8, b"\0"), "little")

        word_hash = len(word) + sum(
            mix64((read_uint64(start, 8) + mix64(start)) % 2**64)
            for start in range(0, len(word), 8)
        )
        return [
            word_hash % 2**64,
            *(
                mix64(read_uint64(0, size))
                for size in (4, 5, 6, 7)
                if len(word) >= size
            ),
        ]

    docs = read_table(spark, sample, "documents")
    model = fit_severity_model(docs, sample)
    weights = dict(zip(model.features.view(np.uint64).tolist(), model.weights))

    def compute_severity(text: str) -> float:
        words = re.findall(
            f"[^{re.escape(string.whitespace + string.punctuation)}]+", text.lower()
        )
        total = sum(
            weights.get(feature, 0)
            for word in words
            for feature in hash_features(word.encode())
        )
        return sum(
            (1 + math.tanh((total / math.sqrt(1 + len(words) / 100) - threshold) / 2))
            / 2
            for threshold in model.thresholds
        )

    expected = {
        doc_id: compute_severity(text)
        for doc_id, text in values(docs, "doc_id", "text")
    }
    assert dict(
        values(document_toxicity(spark, sample), "doc_id", "severity")
    ) == pytest.approx(expected)
    assert max(expected.values()) > 1
