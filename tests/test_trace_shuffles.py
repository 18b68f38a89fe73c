"""Test that the record trace shuffles each row of a non-skewed ID only once, using synthetic data."""

from __future__ import annotations

from nightcatch.audit.trace import trace_records
from nightcatch.forms import MOSQUITO
from nightcatch.sources.files import UploadFolder
from tests.support import (
    make_archive,
    make_archive_name,
    write_files,
    generate_wide_records,
    make_rules_df,
    values,
)


def test_only_skewed_ids_require_extra_shuffles(
    spark, configure, lake, monkeypatch, tmp_path
):
    with lake.bronze.change() as bronze:
        df = generate_wide_records(
            spark,
            MOSQUITO,
            22,
            uniqueid="IF(id < 20, 'hot', 'plain')",
            file_name="id % 5",
        )
        bronze.append(MOSQUITO.name, df)
    files = {make_archive_name(2): make_archive(ento_mosquito=[{"uniqueid": "plain"}])}
    uploads = UploadFolder(write_files(tmp_path / "drop", files)).list(spark)
    keep_report = lake.keep_report
    shuffle_counts = []

    def spy_keep_report(name, trace_df):
        shuffle_counts.append(
            trace_df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .count("Exchange hashpartitioning")
        )
        return keep_report(name, trace_df)

    monkeypatch.setattr(lake, "keep_report", spy_keep_report)
    for skew_threshold in (100, 10):
        configure({"spark.nightcatch.hotGroupRows": skew_threshold})
        trace_df = trace_records(lake, uploads, make_rules_df(spark))
        assert values(trace_df, "uniqueid", "files", "bronze_rows") == [
            ("hot", 5, 20),
            ("plain", 3, 2),
        ]
    assert shuffle_counts == [1, 3]
