"""Tests for the Parquet compression codec used to store tables."""

from __future__ import annotations

from nightcatch.gold.publish import publish
from tests.support import get_parquet_codecs


def test_layers_default_to_zstd_unless_session_sets_codec(spark, configure, lake):
    with lake.gold.change() as gold:
        gold.replace("numbers", spark.range(10))
    assert get_parquet_codecs(gold.folder, publish(lake).folder) == {"ZSTD"}
    configure({"spark.sql.parquet.compression.codec": "snappy"})
    assert get_parquet_codecs(publish(lake).folder) == {"SNAPPY"}
