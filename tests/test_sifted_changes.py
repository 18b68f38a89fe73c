"""Test that diffing two versions shuffles only the rows that may have changed. All records are synthetic."""

from __future__ import annotations

from nightcatch.cleaning import changes
from nightcatch.forms import MOSQUITO
from nightcatch.sources.workspace import materialize
from tests.support import measure_shuffle_bytes, generate_wide_records, values


def test_unchanged_rows_are_not_shuffled_when_broadcast_is_disabled(
    spark, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    before_df = generate_wide_records(spark, MOSQUITO, 4000)
    after_df = generate_wide_records(spark, MOSQUITO, 4010)
    shuffle_bytes = []

    def spy_materialize(df):
        shuffle_bytes.append(measure_shuffle_bytes(df))
        return materialize(df)

    monkeypatch.setattr(changes, "materialize", spy_materialize)
    assert (
        values(
            changes.changed_rows({MOSQUITO: before_df}, {MOSQUITO: after_df}), "change"
        )
        == ["insert"] * 10
    )
    assert 0 < sum(shuffle_bytes) < measure_shuffle_bytes(before_df.repartition(2)) / 5
