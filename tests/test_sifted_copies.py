"""Test that older duplicates of a record are dropped without being shuffled. All records are synthetic."""

from __future__ import annotations

import pytest

from nightcatch.forms import MOSQUITO
from nightcatch.operators.latest import keep_latest, prefilter_latest
from tests.support import assert_same_rows, generate_wide_records


@pytest.mark.parametrize(("blocks", "most_compared"), [(1 << 19, 600), (1, 4000)])
def test_only_ties_and_blank_keys_need_full_row_comparison(
    spark, configure, blocks, most_compared
):
    configure({"spark.nightcatch.sieveBlocks": blocks})
    uniqueid_expr = (
        "CASE WHEN id < 10 THEN NULL WHEN id < 20 THEN ' ' ELSE 'id' || (id DIV 2) END"
    )
    extracted_at_expr = "timestamp_seconds(CASE WHEN id % 100 < 3 THEN NULL WHEN id % 100 < 6 THEN 0 ELSE id % 7 END)"
    df = generate_wide_records(
        spark,
        MOSQUITO,
        4000,
        uniqueid=uniqueid_expr,
        extracted_at=extracted_at_expr,
        file_name="id % 3",
    )
    key_columns = ["uniqueid"]
    order_columns = ["extracted_at", "file_name"]
    tied_df, resolved_df = prefilter_latest(df, key_columns, "extracted_at")
    assert tied_df.count() <= most_compared
    assert_same_rows(
        keep_latest(tied_df, key_columns, order_columns).unionByName(resolved_df),
        keep_latest(df, key_columns, order_columns),
    )
