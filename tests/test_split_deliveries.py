"""Test partitioned deliveries written directly by Spark tasks. The synthetic strings cover CSV edge cases."""

from __future__ import annotations

from datetime import date

from nightcatch.sources.deliveries import Delivery
from tests.support import LOADED_AT, read_csv_records, make_df

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " padded ",
    'a "b", c',
    "two\nlines",
    "end\n",
    "\r\n",
    "back\\slash",
    "=1+1",
    "#1",
    "é🦟",
    "\t",
]


def test_partitioned_output_matches_spark_csv_writer_without_sidecar_files(
    spark, tmp_path
):
    schema = "first string, id int, day date, at timestamp, share double, last string"
    df = make_df(
        spark,
        schema,
        *(
            (text, row_id, date(2026, 5, 1), LOADED_AT, 1e-7, text)
            for row_id, text in enumerate(EDGE_CASE_STRINGS)
        ),
    )
    output_dir = tmp_path / "100% a delivery"
    delivery = Delivery(spark, str(output_dir))
    delivery.write(
        "ordered",
        df,
        split_by={"cluster": "string(id)"},
        order_by=["id"],
        for_spreadsheets=True,
    )
    delivery.write(
        "plain", df, split_by={"cluster": "string(id)"}, for_spreadsheets=True
    )

    def read_files(pattern):
        return sorted(
            (file.parent.name, file.read_bytes()) for file in output_dir.glob(pattern)
        )

    assert len(read_files("plain/*/*.csv")) == len(EDGE_CASE_STRINGS)
    assert read_files("ordered/*/*") == read_files("plain/*/*.csv")


def test_large_partition_is_written_in_order_by_multiple_tasks(
    spark, configure, tmp_path
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 700})
    Delivery(spark, str(tmp_path)).write(
        "all", spark.range(20_000), split_by={"cluster": "'one'"}, order_by=["id"]
    )
    assert len(list(tmp_path.glob("all/cluster=one/*.csv"))) > 1
    assert [int(row["id"]) for row in read_csv_records(tmp_path / "all")] == list(
        range(20_000)
    )
