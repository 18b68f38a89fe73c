"""Test that prefiltering large tables reduces shuffle without changing the cleaned output. All records are synthetic."""

from __future__ import annotations

import pytest

from nightcatch.cleaning.corrections import Corrections
from nightcatch.cleaning.silver import clean_form
from nightcatch.forms import ASSAY, COLLECTION, MOSQUITO, PERSON
from nightcatch.operators.sieve import BloomFilter
from nightcatch.sources.study import Study
from tests.support import (
    assert_same_rows,
    measure_shuffle_bytes,
    generate_wide_records,
    make_rule,
    make_rules_df,
    values,
)


@pytest.mark.parametrize(("blocks", "most_caught"), [(1 << 19, 4500), (1, 20_000)])
def test_bloom_filter_matches_every_duplicate_even_when_saturated(
    spark, configure, blocks, most_caught
):
    configure({"spark.nightcatch.sieveBlocks": blocks})
    df = spark.range(20_000).selectExpr(
        "id", "nullif(string(IF(id < 4000, id DIV 2, id)), '0') AS key"
    )
    matched_ids, unmatched_ids = (
        values(subset_df, "id")
        for subset_df in BloomFilter.of_repeats(df, ["key"]).split(df, ["key"])
    )
    assert matched_ids[:4000] == list(range(4000))
    assert len(matched_ids) <= most_caught
    assert sorted(matched_ids + unmatched_ids) == list(range(20_000))


@pytest.mark.parametrize(
    "form", [COLLECTION, MOSQUITO, ASSAY, PERSON], ids=lambda form: form.name
)
def test_prefiltering_preserves_output_on_adversarial_data(
    spark, hostile, whole_and_sifted, form
):
    study = Study(spark, hostile)
    corrections = Corrections.of(form, study.rules())
    assert_same_rows(
        *whole_and_sifted(lambda: clean_form(study.raw(form), corrections))
    )


def test_only_sessions_with_duplicates_or_exclusions_are_shuffled(
    spark, whole_and_sifted
):
    individualnum_expr = "IF(id % 400 = 1, 1, id % 4 + 1)"
    uniqueid_expr = "'id' || IF(id % 50 = 3, id - 1, id)"
    df = generate_wide_records(
        spark,
        PERSON,
        4000,
        session_id="id DIV 4",
        individualnum=individualnum_expr,
        uniqueid=uniqueid_expr,
    )
    rules = make_rule("exclusion", PERSON, uniqueid="id8"), make_rule(
        "record", PERSON, {"session_id": "5"}, uniqueid="id40"
    )
    corrections = Corrections.of(PERSON, make_rules_df(spark, *rules))
    baseline_df, prefiltered_df = whole_and_sifted(lambda: clean_form(df, corrections))
    assert (
        measure_shuffle_bytes(prefiltered_df) < measure_shuffle_bytes(baseline_df) / 10
    )
    assert_same_rows(prefiltered_df, baseline_df)
