"""Test that checks on large tables flag child records without shuffling valid sessions. All records are synthetic."""

from __future__ import annotations

from nightcatch.forms import FORMS
from nightcatch.protocol import SEASON_2026
from nightcatch.quality import group_checks, link_checks
from nightcatch.quality.scope import (
    DETAIL_COLUMNS,
    Scope,
    build_findings,
    summarize_mosquito_sessions,
    summarize_person_sessions,
)
from nightcatch.sources.study import Study
from tests.support import assert_same_rows

CHILD_RECORD_CHECKS = (
    link_checks.flag_orphans,
    link_checks.flag_parent_mismatches,
    link_checks.flag_child_count_mismatches,
    link_checks.flag_household_person_mismatches,
    link_checks.flag_persons_of_mismatched_nights,
    group_checks.flag_person_numbering,
)


def test_summaries_without_record_ids_produce_the_same_findings(
    spark, hostile, whole_and_sifted
):
    study = Study(spark, hostile)
    scope = Scope(
        {form: study.raw(form) for form in FORMS},
        study.sites(),
        SEASON_2026,
        DETAIL_COLUMNS,
    )
    baseline_scope, prefiltered_scope = whole_and_sifted(scope.with_stored_summaries)

    def run_checks(scope):
        return build_findings(
            [flags for check in CHILD_RECORD_CHECKS for flags in check(scope)],
            DETAIL_COLUMNS,
        )

    for summarize in (summarize_mosquito_sessions, summarize_person_sessions):
        assert (
            prefiltered_scope.summary(summarize).count()
            < baseline_scope.summary(summarize).count()
        )
    assert_same_rows(run_checks(prefiltered_scope), run_checks(baseline_scope))
