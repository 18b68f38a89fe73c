from __future__ import annotations

import math
import random
import string
from collections import Counter

import numpy as np
import pytest

from nightcatch.llm import language_model
from nightcatch.llm.queries import document_likelihoods
from nightcatch.llm.stated_sql import UNIGRAM_SCORES
from nightcatch.llm.word_classes import Clustering, likelihood_gains
from tests.llm.texts import (
    run_corpus_sql,
    make_documents_df,
    with_conflicting_columns,
    words_of,
)
from tests.support import values

PARTS_OF_SPEECH = [
    [f"{kind}{number}" for number in range(8)] for kind in ("the", "noun", "verb")
]
END_TOKEN = " end"


def generate_sentences(rng: random.Random, count: int) -> str:
    return " ".join(
        rng.choice(words) for _ in range(count) for words in PARTS_OF_SPEECH
    )


def reference_tokenize(text: str | None) -> list[str]:
    return [*words_of((text or "").encode().lower().decode()), END_TOKEN]


@pytest.fixture(scope="module")
def training():
    rng = random.Random(0)
    return [
        *(generate_sentences(rng, 12) for _ in range(150)),
        None,
        "",
        "once Twice twice É " + ("y" * 70 + " ") * 9,
    ]


@pytest.fixture(scope="module")
def model(spark, training):
    return language_model.fit(
        make_documents_df(spark, *enumerate(training)), classes=4, passes=6
    )


def test_likelihood_gains_match_full_recomputation():
    rng = np.random.default_rng(0)
    tokens = rng.integers(0, 9, 300)
    classes = rng.integers(0, 4, 9)
    bigrams = np.zeros((9, 9))
    np.add.at(bigrams, (np.roll(tokens, 1), tokens), 1)

    def compute_likelihood(word: int, target: int) -> float:
        membership = np.eye(4)[np.where(np.arange(9) == word, target, classes)]
        return Clustering(classes, membership.T @ bigrams @ membership).likelihood

    membership = np.eye(4)[classes]
    off_diagonal = bigrams - np.diag(bigrams.diagonal())
    gains = likelihood_gains(
        membership.T @ bigrams @ membership,
        classes,
        off_diagonal @ membership,
        off_diagonal.T @ membership,
        bigrams.diagonal(),
    )
    recomputed = np.array(
        [[compute_likelihood(word, target) for target in range(4)] for word in range(9)]
    )
    assert gains - gains[:, :1] == pytest.approx(recomputed - recomputed[:, :1])


def test_exchange_clustering_separates_parts_of_speech(model):
    word_to_class = dict(
        zip(model.frequent_words.value.to_pylist(), model.clustering.classes)
    )
    class_sets = [{word_to_class[word] for word in words} for words in PARTS_OF_SPEECH]
    assert sum(map(len, class_sets)) == len(set.union(*class_sets))


def test_held_out_text_scores_above_unigram_baseline_and_shuffled_text(spark, model):
    rng = random.Random(1)
    text = generate_sentences(rng, 40)
    docs_df = make_documents_df(
        spark, (1, text), (2, " ".join(rng.sample(text.split(), 120)))
    )
    (_, original_score, base_score, perplexity), (_, shuffled_score, _, _) = values(
        language_model.score(model, docs_df),
        "doc_id",
        "score",
        "base_score",
        "perplexity",
    )
    assert shuffled_score < base_score < original_score
    assert perplexity == pytest.approx(8, rel=0.1)


def test_token_probabilities_sum_to_one(model):
    emissions = 10 ** model.log_emissions()
    # Only one tail word is frequent enough to be assigned a class, and it occurs nine times.
    ((_, tail_class),) = values(model.tail_classes)
    emissions[-2] *= model.counts[-2] - 9 + model.unknown_count
    emissions = [*emissions, 9 / model.class_sizes()[tail_class]]
    classes = [*model.clustering.classes, tail_class]
    assert 10 ** model.log_transitions()[:, classes] @ emissions == pytest.approx(1)


def test_scores_match_per_token_reference_implementation(spark, model, training):
    counts = Counter(token for text in training for token in reference_tokenize(text))
    word_to_class = dict(
        zip(model.frequent_words.value.to_pylist(), model.clustering.classes)
    ) | {END_TOKEN: END_TOKEN}
    unknown_count = sum(count == 1 for count in counts.values()) + 1
    tail_classes = dict(values(model.tail_classes))

    def get_transitions(text: str | None) -> list[tuple]:
        states = [word_to_class.get(token) for token in reference_tokenize(text)]
        return list(
            zip(
                [END_TOKEN, *states],
                map(tail_classes.get, reference_tokenize(text), states),
            )
        )

    transition_counts = Counter(
        transition for text in training for transition in get_transitions(text)
    )
    class_sizes = Counter(
        next_class for _, next_class in transition_counts.elements()
    ) + Counter({None: unknown_count})

    # None is the end-of-word marker.
    byte_counts = Counter(
        byte
        for token, count in counts.items()
        if count == 1
        for byte in [*token.encode(), None]
    )

    def compute_spelling_prob(token: str) -> float:
        return math.prod(
            (byte_counts[byte] + 1) / (byte_counts.total() + 257)
            for byte in [*token.encode(), None]
        )

    def compute_token_prob(prev_class, next_class, token: str) -> float:
        successor_counts = [
            count
            for (state, _), count in transition_counts.items()
            if state == prev_class
        ]
        smoothed_count = (
            transition_counts[prev_class, next_class]
            + len(successor_counts) * class_sizes[next_class] / class_sizes.total()
        )
        return (
            smoothed_count
            / (sum(successor_counts) + len(successor_counts))
            * counts.get(token, unknown_count)
            / class_sizes[next_class]
        )

    long_text = generate_sentences(random.Random(2), 10_000)
    rows = [
        (None, None),
        (1, ""),
        (2, "THE1\x0bnoun2 once unseen twice é É"),
        (3, "y" * 70),
        (3, "y" * 70),
        (4, long_text),
    ]
    scored_df = language_model.score(
        model, with_conflicting_columns(make_documents_df(spark, *rows))
    )
    results = values(
        scored_df,
        "doc_id",
        "row",
        "n_tokens",
        "n_known",
        "base_score",
        "score",
        "spelling_score",
    )
    assert len(results) == len(rows)
    for result, (doc_id, text) in zip(results, rows):
        tokens = reference_tokenize(text)
        base_score = sum(
            math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
            for token in tokens
        )
        score = sum(
            math.log10(compute_token_prob(*transition, token))
            for transition, token in zip(get_transitions(text), tokens)
        )
        n_known = sum(token in counts for token in tokens)
        spelling_score = sum(
            math.log10(compute_spelling_prob(token))
            for token in tokens
            if token not in counts
        )
        assert result == (
            doc_id,
            "extra",
            len(tokens),
            n_known,
            *map(pytest.approx, (base_score, score, spelling_score)),
        )


def test_non_broadcast_words_get_classes_and_probabilities_sum_to_one(spark, training):
    small_model = language_model.fit(
        make_documents_df(spark, *enumerate(training[:150])),
        classes=3,
        passes=6,
        clustered_words=18,
    )
    tail_classes = dict(values(small_model.tail_classes))
    word_to_class = (
        dict(
            zip(
                small_model.frequent_words.value.to_pylist(),
                small_model.clustering.classes,
            )
        )
        | tail_classes
    )
    assert len(tail_classes) == 6 and [
        len({word_to_class[word] for word in words}) for words in PARTS_OF_SPEECH
    ] == [1, 1, 1]

    # A single-word document scores log P(word | end token) + log P(end token | word).
    end_log_probs = small_model.log_transitions()[:, -1]
    scores = dict(
        values(
            language_model.score(
                small_model, make_documents_df(spark, *enumerate(word_to_class))
            ),
            "doc_id",
            "score",
        )
    )
    first_word_scores = [
        scores[doc_id]
        - end_log_probs[-2 if word in tail_classes else word_to_class[word]]
        for doc_id, word in enumerate(word_to_class)
    ]
    assert 0.999 < sum(10**score for score in first_word_scores) <= 1


def test_random_letters_have_higher_perplexity_than_most_held_out_documents(
    spark, sample
):
    docs_df = spark.read.parquet(f"{sample}/documents.parquet").select("doc_id", "text")
    rng = random.Random(3)
    random_text = " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=9)) for _ in range(300)
    )
    fitted_model = language_model.fit(docs_df.where("doc_id % 5 != 0"), passes=1)
    scored_df = language_model.score(
        fitted_model,
        docs_df.where("doc_id % 5 = 0").union(
            make_documents_df(spark, (-1, random_text))
        ),
    )
    random_perplexity, *held_out_perplexities = (
        perplexity for _, perplexity in values(scored_df, "doc_id", "perplexity")
    )
    assert random_perplexity > np.quantile(held_out_perplexities, 0.95)


def test_model_fit_on_empty_table_has_empty_vocabulary(spark):
    empty_model = language_model.fit(make_documents_df(spark), passes=1)
    scored_df = language_model.score(
        empty_model, make_documents_df(spark, (1, "any word"))
    )
    # Each token has probability 1/2 (word or end token), and each of the nine bytes and end-of-word markers has 1/257.
    assert values(scored_df, "n_tokens", "n_known", "base_score", "perplexity") == [
        (3, 0, 0, pytest.approx(2 * 257**3))
    ]
    assert language_model.score(empty_model, make_documents_df(spark)).isEmpty()


def test_sample_corpus_matches_reference_sql_and_held_out_scores_beat_baseline(
    spark, sample
):
    scored = document_likelihoods(spark, sample).toArrow().sort_by("doc_id")
    expected = run_corpus_sql(sample, UNIGRAM_SCORES).sort_by("doc_id")
    for name in expected.column_names:
        assert scored[name].to_pylist() == pytest.approx(
            expected[name].to_pylist(), rel=1e-10
        )
    held_out = scored.filter(scored["held_out"])
    assert sum(held_out["score"].to_pylist()) > sum(held_out["base_score"].to_pylist())
