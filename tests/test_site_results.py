"""Test that deliveries to selected clusters read only their sites' cached results. All records are synthetic."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from nightcatch.plans.settings import Settings, SettingsError
from nightcatch.protocol import SEASON_2026
from nightcatch.quality import by_site
from nightcatch.quality.by_site import SiteResults
from nightcatch.quality.scope import DETAIL_COLUMNS, ISSUE_KEY_COLUMNS
from nightcatch.sources.study import CLUSTERS_SCHEMA, SITES_SCHEMA
from tests.support import make_df, local, values

FINDINGS_SCHEMA = " string, ".join(
    [*ISSUE_KEY_COLUMNS, *DETAIL_COLUMNS, "weight bigint"]
)


@pytest.fixture
def checks_run(spark, monkeypatch) -> list:
    """Stub the checks with one finding for each of four site codes and return a list that records each call."""
    issue = {
        "form": "ento_collection",
        "check_name": "negative_count",
        "field": "numculex",
        "qualifier": "",
    }
    findings_df = make_df(
        spark,
        FINDINGS_SCHEMA,
        *(issue | {"mrccode": code, "weight": 2} for code in ("1", "2", "3", "")),
    )
    calls = []

    def stub_all_findings(scope, details):
        calls.append(scope)
        return findings_df

    monkeypatch.setattr(by_site, "all_findings", stub_all_findings)
    return calls


@pytest.fixture
def results(spark, lake) -> SiteResults:
    with_recipients = ("told", None, ["desk@example.invalid"], ["1"])
    without_recipients = ("silent", None, [], ["1", "2", "2", None])
    clusters_df = make_df(spark, CLUSTERS_SCHEMA, with_recipients, without_recipients)
    return SiteResults(
        lake,
        make_df(spark, SITES_SCHEMA, ("2", "Two", False)),
        clusters_df,
        SEASON_2026,
    )


def test_unrouted_findings_are_listed_once_with_a_reason(results, checks_run):
    assert values(
        results.unrouted_records(), "mrccode", "site", "reason", "record_count"
    ) == [
        ("", "", "no_site", 2),
        ("2", "Two", "no_recipients", 2),
        ("3", "", "no_cluster", 2),
    ]


def test_checks_rerun_only_when_silver_site_names_or_protocol_change(
    spark, lake, results, checks_run
):
    def query_and_count_runs(site_results: SiteResults) -> int:
        site_results.unrouted_records()
        return len(checks_run)

    assert [
        query_and_count_runs(results),
        query_and_count_runs(replace(results, clusters=results.clusters.limit(0))),
    ] == [1, 1]
    with lake.silver.change():
        pass
    renamed_results = replace(
        results, sites=make_df(spark, SITES_SCHEMA, ("2", "Second", False))
    )
    next_day_results = replace(
        renamed_results, protocol=replace(SEASON_2026, as_of=date(2026, 10, 16))
    )
    assert list(
        map(
            query_and_count_runs,
            [results, renamed_results, next_day_results, next_day_results],
        )
    ) == [2, 3, 4, 4]


def test_invalid_cluster_ids_are_rejected_before_any_write(lake, results):
    with pytest.raises(ValueError, match="No cluster has the id tolt"):
        results.deliver_bundles(["told", "tolt"])
    assert not local(lake.root).exists()
    with pytest.raises(SettingsError, match="list of cluster ids"):
        Settings.from_json('{"clusters": "told"}')
