from __future__ import annotations

import os
from pathlib import Path

import pytest

from nightcatch.session import build_session
from nightcatch.sources.lake import Lake
from tests.hostile_study import write_adversarial_study


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # Use a zone far from UTC to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Marquesas",
            # Thousands of tiny jobs do not benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.leafNodeDefaultParallelism": "2",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of a test."""
    original_settings = {}

    def override_settings(settings: dict) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def whole_and_sifted(configure):
    """Plan a job without and with Bloom filtering, as for small and large tables. Auto-broadcast is disabled."""

    def build_plans(job):
        configure(
            {
                "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.nightcatch.unsiftedBytes": 1 << 30,
            }
        )
        unfiltered_result = job()
        configure({"spark.nightcatch.unsiftedBytes": 0})
        return unfiltered_result, job()

    return build_plans


@pytest.fixture(scope="session")
def test_data() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(test_data) -> str:
    return str(test_data / "sf0.001")


@pytest.fixture(scope="session")
def hostile(spark, tmp_path_factory) -> str:
    return write_adversarial_study(tmp_path_factory.mktemp("hostile"), seed=7)


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "a lake"))
