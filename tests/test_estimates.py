"""Tests that approximate statistics and fitted models meet their stated accuracy."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from nightcatch.analysis import baselines, queries
from nightcatch.audit.queries import approx_column_profile
from nightcatch.forms import COLLECTION, FORMS
from nightcatch.plain_sql import load_statements
from nightcatch.protocol import SEASON_2026
from nightcatch.sources.layers import Layer
from nightcatch.sources.study import SITES_SCHEMA
from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_df,
    records,
    run_sql,
    values,
    write_study,
)

TOTALS_SCHEMA = (
    "mrccode string, month string, clocation string, records bigint, observed bigint"
)


@pytest.fixture(params=["realistic", "hostile", "empty"])
def folder(request, test_data, hostile, tmp_path) -> str:
    return {
        "realistic": str(test_data / "sf0.01"),
        "hostile": hostile,
        "empty": write_study(tmp_path / "empty"),
    }[request.param]


def assert_marginal_totals_match(rows) -> None:
    for term in baselines.MODEL_TERMS:
        observed, expected = Counter(), Counter()
        for row in rows:
            assert math.isfinite(row.expected) and row.expected >= 0
            observed[row[term]] += row.observed
            expected[row[term]] += row.expected
        assert dict(expected) == pytest.approx(dict(observed), rel=0.01, abs=0.5)


def test_column_profile_has_exact_counts_and_approximate_distinct_counts(spark, folder):
    profile = {
        (row.form, row.field): row
        for row in approx_column_profile(spark, folder).collect()
    }
    assert len(profile) == sum(len(form.declared) for form in FORMS)
    for form in FORMS:
        rows = brute_force.table(folder, form.name)
        for field in form.declared:
            column_values, stats = [row[field] for row in rows], profile[
                form.name, field
            ]
            blank_count = sum(not (value or "").strip() for value in column_values)
            assert (stats.row_count, stats.null_count, stats.blank_count) == (
                len(column_values),
                column_values.count(None),
                blank_count,
            )
            assert stats.distinct_estimate == pytest.approx(
                len(set(column_values) - {None}), rel=0.03
            )


def test_approx_quartiles_are_within_one_percent_rank_error(spark):
    counts = [
        int(value) for value in np.random.default_rng(1).geometric(0.001, 30_000) - 5
    ]
    rows = [
        {"mrccode": "1", "clocation": "1", "numculex": str(value), "nummanoph": "1.5"}
        for value in counts
    ]
    small_group_rows = [{"mrccode": "1", "clocation": "2", "numculex": "1"}] * 9
    (fence,) = baselines.compute_outlier_fences(
        records(spark, COLLECTION, *rows, *small_group_rows).repartition(7)
    ).collect()
    assert (fence.field, fence.value_count) == ("numculex", len(counts))
    for estimate, quantile in ((fence.q1, 0.25), (fence.q3, 0.75)):
        assert (
            estimate
            in sorted(counts)[
                int((quantile - 0.01) * len(counts)) : int(
                    (quantile + 0.01) * len(counts)
                )
            ]
        )
    assert fence.upper_fence == fence.q3 + 1.5 * (fence.q3 - fence.q1)


def test_fences_cover_exactly_the_groups_meeting_minimum_sample_size(spark, folder):
    counts_by_group = {
        tuple(row.values())[:3]: row["caught"]
        for row in run_sql(folder, load_statements()["sorted_catches"]).to_pylist()
    }
    fences = {
        row[:3]: row for row in queries.approx_count_fences(spark, folder).collect()
    }
    assert set(fences) == {
        group for group, counts in counts_by_group.items() if len(counts) >= 10
    }
    for group, fence in fences.items():
        size = len(counts_by_group[group])
        assert fence.value_count == size
        for estimate, quantile in ((fence.q1, 0.25), (fence.q3, 0.75)):
            assert (
                estimate
                in counts_by_group[group][
                    int((quantile - 0.01) * size) : math.ceil((quantile + 0.01) * size)
                ]
            )


def test_catch_model_matches_marginal_totals_and_persists_factors(
    spark, folder, tmp_path
):
    fitted_df = queries.expected_catch_model(spark, folder, str(tmp_path / "model"))
    assert_same_rows(
        fitted_df.drop("expected"), run_sql(folder, load_statements()["catch_totals"])
    )
    rows = fitted_df.collect()
    assert_marginal_totals_match(rows)
    factors_df = Layer(spark, str(tmp_path / "model")).current().read("factors")
    factors = {(term, level): factor for term, level, factor in factors_df.collect()}
    for row in rows:
        assert row.expected == pytest.approx(
            row.records
            * math.prod(factors[term, row[term]] for term in baselines.MODEL_TERMS)
        )


def test_catch_model_predicts_held_out_site_months(spark):
    rng = np.random.default_rng(2)
    true_rates = {
        (str(site), f"2026-0{month}", location): (1 + site % 5)
        * (0.5 + month % 3)
        * int(location)
        for site in range(20)
        for month in range(5, 10)
        for location in "12"
    }
    held_out = [cell for cell in true_rates if int(cell[0]) % 4 + 5 == int(cell[1][-1])]
    training_rows = [
        (*cell, 500, int(rng.poisson(500 * rate)))
        for cell, rate in true_rates.items()
        if cell not in held_out
    ]
    factors = baselines.fit_factors(make_df(spark, TOTALS_SCHEMA, *training_rows))
    scored_df = baselines.with_expected_catch(
        make_df(spark, TOTALS_SCHEMA, *held_out, ("new", "2026-05", "1")), factors
    )
    predicted = {row[:3]: row.usual_catch for row in scored_df.collect()}
    assert predicted.pop(("new", "2026-05", "1")) is None
    assert predicted == pytest.approx(
        {cell: true_rates[cell] for cell in held_out}, rel=0.05
    )


def test_catch_model_converges_when_zero_counts_push_a_factor_to_the_boundary(spark):
    cells = [
        ("a", "2026-05", "1", 10, 900),
        ("a", "2026-06", "1", 10, 0),
        ("b", "2026-06", "1", 10, 900),
        ("c", "2026-07", "2", 10, 0),
    ]
    totals_df = make_df(spark, TOTALS_SCHEMA, *cells)
    scored_df = baselines.with_expected_catch(
        totals_df, baselines.fit_factors(totals_df)
    )
    assert_marginal_totals_match(
        scored_df.selectExpr("*", "records * usual_catch AS expected").collect()
    )


def test_flags_mistyped_catch_but_not_equally_large_valid_catch(spark):
    rng = np.random.default_rng(3)
    rows = [
        {
            "mrccode": site,
            "datasource": "1",
            "clocation": "1",
            "dateofcollection": "2026-05-04",
            "numfanoph": str(count),
        }
        for site, mean_catch in (("dry", 4), ("wet", 60))
        for count in rng.poisson(mean_catch, 300)
    ]
    collections_df = records(
        spark, COLLECTION, *rows, rows[0] | {"numfanoph": "55", "session_id": "typo"}
    )
    catches_df = baselines.get_valid_landing_catches(
        collections_df,
        make_df(spark, SITES_SCHEMA, ("dry", "", False), ("wet", "", False)),
        SEASON_2026,
    )
    factors = baselines.fit_factors(baselines.catch_totals(catches_df))
    assert values(
        baselines.find_anomalous_catches(catches_df, factors), "session_id"
    ) == ["typo"]


def test_extreme_outlier_does_not_mask_anomalies_at_any_site(spark, tmp_path):
    rng = np.random.default_rng(4)
    baseline_counts = [(site, count) for site in "123" for count in rng.poisson(6, 100)]
    rows = [
        {
            "mrccode": site,
            "session_id": str(index),
            "uniqueid": str(index),
            "numfanoph": str(count),
        }
        | {
            "datasource": "1",
            "clocation": "1",
            "dateofcollection": f"2026-0{5 + index % 2}-04",
        }
        for index, (site, count) in enumerate(
            [*baseline_counts, ("1", 40), ("2", 45), ("2", 9999)]
        )
    ]
    sites = [{"mrccode": site, "site": site, "aspiration": False} for site in "123"]
    anomalies_df = queries.unusual_catches(
        spark, write_study(tmp_path, ento_collection=rows, study_sites=sites)
    )
    assert values(anomalies_df, "mrccode", "females") == [
        ("1", 40),
        ("2", 45),
        ("2", 9999),
    ]
    assert values(anomalies_df, "usual_catch") == pytest.approx([6.4] * 3, abs=1)
