"""Test that reads after large upserts shuffle only the rows that may have been replaced. All records are synthetic."""

from __future__ import annotations

from nightcatch.forms import MOSQUITO
from tests.support import assert_same_rows, measure_shuffle_bytes, generate_wide_records


def test_read_does_not_shuffle_rows_unaffected_by_upserts(
    spark, configure, lake, whole_and_sifted
):
    configure({"spark.nightcatch.fewKeys": 20})
    for batch_id, row_count in enumerate([4000, 100, 50]):
        batch_df = generate_wide_records(
            spark,
            MOSQUITO,
            row_count,
            mosq_barcode="nullif(id, 7)",
            file_name=str(batch_id),
        )
        with lake.silver.change() as silver:
            silver.upsert(
                "tubes", batch_df, ["lower(mosq_barcode) AS tube", "clocation"]
            )
    baseline_df, prefiltered_df = whole_and_sifted(
        lambda: lake.silver.current().read("tubes")
    )
    assert (
        measure_shuffle_bytes(prefiltered_df) < measure_shuffle_bytes(baseline_df) / 5
    )
    assert_same_rows(prefiltered_df, baseline_df)
    assert_same_rows(
        prefiltered_df.groupBy("file_name").count(), [("0", 3900), ("1", 50), ("2", 50)]
    )
