"""Test end-to-end pipeline runs from the command line and after failures. The study data is synthetic."""

from __future__ import annotations

import json
import logging
from dataclasses import replace
from datetime import date, timedelta

import pytest

from nightcatch.__main__ import main
from nightcatch.audit import logs
from nightcatch.forms import COLLECTION
from nightcatch.plans.settings import Settings
from nightcatch.plans.stages import STAGES
from tests.support import (
    LOADED_AT,
    make_archive,
    make_archive_name,
    write_files,
    records,
    values,
    write_study,
)

SESSION_FIELDS = {"session_id": "s", "mrccode": 12, "hhid": "400000001", "clocation": 1}
COLLECTION_ROW = SESSION_FIELDS | {
    "uniqueid": "c",
    "dateofcollection": "2026-05-04",
    "datasource": 1,
    "numfanoph": 1,
    "numculex": 2,
}


@pytest.fixture
def settings_file(lake, tmp_path):
    archive = make_archive(
        ento_collection=[COLLECTION_ROW],
        ento_mosquito=[SESSION_FIELDS | {"uniqueid": "m", "chour": 3}] * 2,
        hbo_household=[
            SESSION_FIELDS | {"uniqueid": uniqueid}
            for uniqueid in ("entered", "entered again")
        ],
    )
    study_dir = write_study(
        tmp_path / "study",
        study_sites=[{"mrccode": "12", "site": "Twelve", "aspiration": True}],
        site_clusters=[
            {
                "cluster_id": "all",
                "recipients": ["desk@example.invalid"],
                "mrc_codes": ["12"],
            }
        ],
    )
    upload_dir = write_files(
        tmp_path / "drop",
        {make_archive_name(1): archive, make_archive_name(2): b"corrupted on purpose"},
    )
    settings = {
        "lake": lake.root,
        "study_folder": study_dir,
        "drop_folder": upload_dir,
        "protocol": {"as_of": "2026-10-15"},
    }
    (tmp_path / "settings.json").write_text(json.dumps(settings))
    return tmp_path / "settings.json"


@pytest.fixture
def settings(settings_file) -> Settings:
    return Settings.from_json(settings_file.read_text())


def test_list_option_prints_all_stages(capsys):
    assert main(["--list"]) == 0
    assert [
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    ] == list(STAGES)


def test_warns_on_row_count_drops_and_layer_mismatches(spark, lake, caplog):
    def write_and_log_counts(day: int, **row_counts: int):
        for layer_name, row_count in row_counts.items():
            with lake.layers[layer_name].change() as txn:
                txn.replace(COLLECTION.name, spark.range(row_count))
        audit_df = logs.log_row_counts(lake, f"run{day}", LOADED_AT + timedelta(day))
        return values(
            audit_df, "layer", "previous_count", "drop_alert", "layer_mismatch"
        )

    assert write_and_log_counts(1, bronze=120, silver=100) == [
        ("bronze", None, False, False),
        ("silver", None, False, False),
    ]
    with caplog.at_level(logging.WARNING):
        assert write_and_log_counts(2, bronze=91, silver=75, gold=74) == [
            ("bronze", 120, False, True),
            ("gold", None, False, True),
            ("silver", 100, True, True),
        ]
    assert "silver ento_collection fell from 100 to 75 rows" in caplog.text
