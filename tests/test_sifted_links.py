"""Test that joins skip sessions with consistent collection and mosquito records. All records are synthetic."""

from __future__ import annotations

from nightcatch.forms import COLLECTION, FORMS, MOSQUITO
from nightcatch.operators.frames import empty_frame
from nightcatch.protocol import SEASON_2026
from nightcatch.quality.link_checks import (
    flag_child_count_mismatches,
    flag_orphans,
    flag_parent_mismatches,
)
from nightcatch.quality.scope import Scope, build_findings
from nightcatch.sources.study import SITES_SCHEMA
from tests.support import (
    assert_same_rows,
    measure_shuffle_bytes,
    make_df,
    generate_wide_records,
    values,
)


def test_only_potentially_mismatched_sessions_are_joined(spark, whole_and_sifted):
    silver = {form: empty_frame(spark, form.schema) for form in FORMS}
    silver[COLLECTION] = generate_wide_records(
        spark,
        COLLECTION,
        2001,
        mrccode="IF(id = 1, 2, 1)",
        session_id="IF(id = 2000, 9, nullif(id, 0))",
        clocation="IF(id = 2000, 2, 1)",
        hhid="7",
        numfanoph="CASE id WHEN 2 THEN NULL WHEN 3 THEN '3' WHEN 4 THEN 'two' WHEN 2000 THEN '0' ELSE '2' END",
    )
    silver[MOSQUITO] = generate_wide_records(
        spark,
        MOSQUITO,
        4000,
        mrccode="1",
        session_id="nullif(id DIV 2, 0)",
        clocation="IF(id = 10, NULL, 1)",
        hhid="IF(id DIV 2 = 6, 8, 7)",
    )
    scope = Scope(
        silver,
        make_df(spark, SITES_SCHEMA, ("1", "One", False)),
        SEASON_2026,
        ["session_id"],
    )

    def run_checks():
        stored_scope = scope.with_stored_summaries()
        return build_findings(
            [
                *flag_orphans(stored_scope),
                *flag_parent_mismatches(stored_scope),
                *flag_child_count_mismatches(stored_scope),
            ],
            scope.details,
        )

    baseline_df, prefiltered_df = whole_and_sifted(run_checks)
    assert (
        measure_shuffle_bytes(prefiltered_df) < measure_shuffle_bytes(baseline_df) / 10
    )
    assert values(prefiltered_df, "session_id", "check_name", "weight") == [
        (None, "orphan_mosquito", 2),
        ("1", "missing_child_records", 1),
        ("1", "orphan_mosquito", 2),
        ("2", "null_declared_count", 1),
        ("2", "unexpected_child_records", 1),
        ("3", "count_mismatch", 1),
        ("4", "unexpected_child_records", 1),
        ("5", "count_mismatch", 1),
        ("5", "mosquito_clocation_null", 1),
        ("6", "mosquito_hhid_mismatch", 2),
        ("9", "mosquito_clocation_mismatch", 2),
    ]
    assert_same_rows(prefiltered_df, baseline_df)
