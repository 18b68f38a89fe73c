"""Tests for issue tracking across runs, run digests and record-level outlier details. All test data is synthetic."""

from __future__ import annotations
from datetime import date

import pytest
from nightcatch.quality.queries import detail_count_outliers
from nightcatch.sources.study import SITES_SCHEMA
from tests.support import read_csv_records, get_delivery_path, values, write_study

ENTRIES_SCHEMA = (
    "form string, check_name string, mrccode string, field string, qualifier string, session_id string,"
    " record_count bigint"
)


def test_outlier_details_include_fence_and_message_lists_top_five_values(
    spark, tmp_path
):
    baseline_counts = ["1", "3"] * 10
    counts_by_household = {
        "a": [*baseline_counts, "6", "12", "12.0", "95", "900"],
        "b": [*baseline_counts, "7", "8.9", "40", "x"],
        "few": ["1", "99"],
    }
    collections = [
        {
            "mrccode": "1",
            "hhid": hhid,
            "clocation": "2",
            "uniqueid": f"{hhid}{index}",
            "numculex": count,
        }
        for hhid, counts in counts_by_household.items()
        for index, count in enumerate(counts)
    ]
    outliers_df = detail_count_outliers(
        spark, write_study(tmp_path, ento_collection=collections), str(tmp_path)
    )
    assert values(
        outliers_df, "observed", "uniqueid", "upper_fence", "example_rank"
    ) == [
        (7, "b20", 6, None),
        (8.9, "b21", 6, 5),
        (12, "a21", 6, 4),
        (12, "a22", 6, 4),
        (40, "b22", 6, 3),
        (95, "a23", 6, 2),
        (900, "a24", 6, 1),
    ]
    (issue,) = read_csv_records(
        get_delivery_path(spark, tmp_path, "count_outliers") / "messages.csv"
    )
    assert issue["message"].startswith("7 indoor") and issue["message"].endswith(
        "Largest: 900, 95, 40, 12, 8."
    )
