from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction

import pytest

from nightcatch.llm.mixing import (
    MixConfig,
    mix_documents,
    plan_mix,
    apportion_sainte_lague,
    make_table_weighting,
    make_cyclic_weighting,
)
from nightcatch.llm.queries import source_mix
from nightcatch.llm.stated_sql import SOURCE_SIZES
from tests.llm.texts import (
    run_corpus_sql,
    uses_python_udf,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows, make_df, values

SOURCED_DOCS_SCHEMA = "doc_id bigint, text string, source string"
ROUND_ROBIN_WEIGHTS = make_cyclic_weighting([1, 2, 3])


def apportion_sequentially(votes: list[int], seats: int) -> list[int]:
    allocation = [0] * len(votes)
    for _ in range(seats if any(votes) else 0):
        allocation[
            max(
                range(len(votes)),
                key=lambda party: Fraction(votes[party], 2 * allocation[party] + 1),
            )
        ] += 1
    return allocation


def compute_redistributed_targets(sizes: dict) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {
        source: index % 3 + 1 for index, source in enumerate(sources)
    }, {}
    while True:
        remaining, uncapped = sum(sizes.values()) - sum(capped.values()), [
            source for source in sources if source not in capped
        ]
        shares = {
            source: remaining
            * weights[source]
            / sum(weights[other] for other in uncapped)
            for source in uncapped
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if shares[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def assert_meets_targets(plan_df, slack: int) -> None:
    rows = plan_df.collect()
    sizes = Counter()
    sampled_words = Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    targets = compute_redistributed_targets(sizes)
    for row in rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.taken <= 3 * row.size and 0 <= row.copies <= 3
    assert dict(sampled_words) == pytest.approx(targets, abs=slack)


def test_sainte_lague_allocates_seats_to_highest_quotients(spark):
    rng = random.Random(0)
    elections = [
        ([53_000, 24_000, 23_000], 7),
        ([5, 5, 5], 4),
        ([0, 0], 3),
        ([9, 3], 2),
        ([1], 0),
    ]
    elections += [([1000] + [9] * 30, 60)]
    elections += [
        ([rng.randrange(30) for _ in range(rng.randint(1, 9))], rng.randrange(300))
        for _ in range(100)
    ]
    rows = [
        (election, party, party_votes, seats, party_seats)
        for election, (votes, seats) in enumerate(elections)
        for party, (party_votes, party_seats) in enumerate(
            zip(votes, apportion_sequentially(votes, seats))
        )
    ]
    parties_df = make_df(
        spark,
        "election int, party int, votes bigint, seats bigint",
        *(row[:4] for row in rows),
    )
    assert_same_rows(
        apportion_sainte_lague(
            parties_df, ["election"], "party", "votes", "seats", "won"
        ),
        rows,
    )


def test_multi_shard_sources_meet_targets_regardless_of_row_order(spark):
    rng = random.Random(1)
    counts = {"hot": 400, "Z": 25, "é": 3, "": 40, None: 30, "b": 1}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (doc_id, "w " * rng.randint(1, 80), source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [
        (None, "a b\x0bc", "Z"),
        rows[0],
        rows[0],
        (-1, None, "hollow"),
        (-2, "", "b"),
        (-3, "w " * 50_000, "hot"),
    ]
    config = MixConfig(block_words=4, shard_words=2000)
    plan_df = plan_mix(
        with_conflicting_columns(make_df(spark, SOURCED_DOCS_SCHEMA, *rows)),
        ROUND_ROBIN_WEIGHTS,
        config,
    )
    assert not uses_python_udf(plan_df)
    assert_same_rows(
        plan_df.select("doc_id", "size"),
        [(doc_id, len(words_of(text))) for doc_id, text, _ in rows],
    )
    assert_meets_targets(plan_df, slack=8)
    reordered_plan_df = plan_mix(
        make_df(spark, SOURCED_DOCS_SCHEMA, *reversed(rows)).repartition(3),
        ROUND_ROBIN_WEIGHTS,
        config,
    )
    assert_same_rows(
        reordered_plan_df.select("doc_id", "taken"), plan_df.select("doc_id", "taken")
    )


def test_plan_is_order_independent_with_null_ids_and_many_duplicates(spark):
    rows = [(None, "a b c d", "hot")] * 300 + [
        (None, f"a b c d{number}", "hot") for number in range(60)
    ]
    rows += [(None, "a b c d", "small")] * 20
    config = MixConfig(block_words=4, shard_words=400, share=0.5)
    plan_df, reordered_plan_df = (
        plan_mix(
            make_df(spark, SOURCED_DOCS_SCHEMA, *ordering), ROUND_ROBIN_WEIGHTS, config
        )
        for ordering in (rows, rows[::-1])
    )
    plan_rows = values(plan_df, "source", "text", "taken")
    assert not uses_python_udf(plan_df)
    assert len(plan_rows) == len(rows)
    assert sum(word_count for *_, word_count in plan_rows) == 2 * len(rows)
    assert plan_rows == values(reordered_plan_df, "source", "text", "taken")


def test_downsampling_depends_on_seed_and_is_without_replacement(spark):
    docs_df = make_df(
        spark,
        SOURCED_DOCS_SCHEMA,
        *((doc_id, "w " * 32, "only") for doc_id in range(40)),
    )
    samples = [
        values(
            mix_documents(
                docs_df, ROUND_ROBIN_WEIGHTS, MixConfig(share=0.5, seed=seed)
            ),
            "doc_id",
        )
        for seed in (1, 2)
    ]
    assert samples[0] != samples[1]
    assert (
        [len(doc_ids) for doc_ids in samples]
        == [len(set(doc_ids)) for doc_ids in samples]
        == [20, 20]
    )


def test_mix_upsamples_whole_rows_and_drops_unlisted_sources(spark):
    rows = [
        (doc_id, "w " * 32, source)
        for doc_id, source in enumerate(["small", "unlisted", *[None] * 8])
    ]
    docs_df = with_conflicting_columns(make_df(spark, SOURCED_DOCS_SCHEMA, *rows))
    mixed_df = mix_documents(
        docs_df,
        make_table_weighting(
            make_df(spark, "source string, weight double", ("small", 1.0), (None, 1.0))
        ),
    )
    assert mixed_df.columns == docs_df.columns
    assert Counter(values(mixed_df, "source", "size")) == {
        ("small", "extra"): 3,
        (None, "extra"): 7,
    }


def test_corpus_without_words_samples_nothing(spark):
    assert plan_mix(make_df(spark, SOURCED_DOCS_SCHEMA), ROUND_ROBIN_WEIGHTS).isEmpty()
    plan_df = plan_mix(
        make_df(spark, SOURCED_DOCS_SCHEMA, (1, None, None)), ROUND_ROBIN_WEIGHTS
    )
    assert values(plan_df, "size", "target", "taken", "copies") == [(0, 0, 0, 0)]


def test_sample_corpus_matches_reference_sql_and_meets_targets(spark, sample):
    plan_df = source_mix(spark, sample)
    assert_same_rows(
        plan_df.select("doc_id", "size", "source_size"),
        run_corpus_sql(sample, SOURCE_SIZES),
    )
    assert_meets_targets(plan_df, slack=2 * MixConfig().block_words)


def test_plan_without_text_matches_full_plan_and_does_not_recount_words(spark):
    rows = [
        (doc_id, "word " * (doc_id % 23), (None, "a", "b")[doc_id % 3])
        for doc_id in range(120)
    ]
    docs_df = make_df(
        spark,
        SOURCED_DOCS_SCHEMA,
        *rows,
        (None, None, "a"),
        *[(7, "one row again and again", "b")] * 60,
    )
    config = MixConfig(block_words=4, shard_words=100)
    no_text_plan_df = plan_mix(docs_df, ROUND_ROBIN_WEIGHTS, config, with_text=False)
    assert (
        "regexp" not in no_text_plan_df._jdf.queryExecution().optimizedPlan().toString()
    )
    assert_same_rows(
        no_text_plan_df, plan_mix(docs_df, ROUND_ROBIN_WEIGHTS, config).drop("text")
    )
