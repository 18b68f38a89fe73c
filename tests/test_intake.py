"""Several communities' drop folders in one run. The archives are made up, and some are corrupted on purpose."""

from __future__ import annotations

from pathlib import Path

import pytest

from nightcatch.forms import MOSQUITO
from nightcatch.ingest.bronze import MANIFEST_TABLE, backfill_manifest
from nightcatch.ingest.intake import run_intake
from nightcatch.plans.settings import Settings, SettingsError
from nightcatch.sources.files import UploadFolder, list_folders
from tests.support import (
    make_archive,
    make_archive_name,
    write_files,
    local,
    records,
    values,
)

COMPLETE_MOSQUITO_ROW = dict.fromkeys(MOSQUITO.declared, "1")
TWO_MOSQUITOES = make_archive(ento_mosquito=[COMPLETE_MOSQUITO_ROW] * 2)
DRIFTED = make_archive(ento_mosquito=[{"x": 1}], larvae=[{"dips": 1}])
EARLY = make_archive_name(7, 1, "2.0")
LATE = make_archive_name(7, 2, "2.0")


def list_stored_archives(folder: str) -> list[str]:
    return sorted(
        str(file.relative_to(local(folder))) for file in local(folder).rglob("*.zip")
    )


def test_intake_isolates_folders_and_is_idempotent(spark, lake, tmp_path):
    first_archive, second_archive, third_archive = map(make_archive_name, (1, 2, 3))
    write_files(
        tmp_path / "a",
        {
            EARLY: b"",
            LATE: TWO_MOSQUITOES,
            first_archive: b"",
            second_archive: b"junk",
            "notes.txt": b"",
        },
    )
    write_files(
        tmp_path / "b",
        {EARLY: DRIFTED, first_archive: TWO_MOSQUITOES, second_archive: b"junk"},
    )
    (tmp_path / "empty").mkdir()
    origins = {
        "a": ("nowhere", "Nowhere Hills"),
        "b": ("else/where", "B"),
        "empty": ("c", "C"),
        "gone": ("d", "D"),
    }
    upload_folders = [
        UploadFolder(str(tmp_path / name), *origin) for name, origin in origins.items()
    ]
    with lake.bronze.change() as bronze:
        bronze.append(
            MOSQUITO.name, records(spark, MOSQUITO, {"file_name": first_archive})
        )

    assert values(run_intake(lake, upload_folders).drop("country")) == [
        ("B", first_archive, "accepted", 2, []),
        ("B", second_archive, "quarantined", 0, ["corrupt_archive"]),
        ("B", EARLY, "accepted", 1, ["schema_drift", "unsupported_table"]),
        ("C", "", "none", 0, ["no_new_files"]),
        ("D", "", "failed", 0, ["unlistable_folder"]),
        ("Nowhere Hills", first_archive, "present", 0, []),
        ("Nowhere Hills", second_archive, "quarantined", 0, ["corrupt_archive"]),
        ("Nowhere Hills", EARLY, "superseded", 0, []),
        ("Nowhere Hills", LATE, "accepted", 2, []),
        ("Nowhere Hills", "notes.txt", "ignored", 0, []),
    ]
    partition_a = "country=nowhere/community=Nowhere+Hills"
    partition_b = "country=else%2Fwhere/community=B"
    assert list_stored_archives(lake.landing) == [
        f"{partition_b}/{first_archive}",
        f"{partition_b}/{EARLY}",
        f"{partition_a}/{LATE}",
    ]
    assert list_stored_archives(lake.quarantine) == [
        f"{partition_b}/{second_archive}",
        f"{partition_a}/{second_archive}",
    ]
    assert (
        values(lake.warnings.current().read("bronze"), "country", "community")
        == [("else/where", "B")] * 2
    )

    write_files(tmp_path / "gone", {third_archive: TWO_MOSQUITOES})
    assert values(
        run_intake(lake, upload_folders).where(
            "records > 0 OR status IN ('accepted', 'failed')"
        )
    ) == [("d", "D", third_archive, "accepted", 2, [])]
    assert lake.bronze.current().sizes([MOSQUITO.name, MANIFEST_TABLE]) == {
        MOSQUITO.name: 8,
        MANIFEST_TABLE: 5,
    }


def test_list_folders_returns_error_row_for_each_unlistable_folder(spark, tmp_path):
    write_files(tmp_path, {"good/upload": b"", "file": b""})
    paths = {name: str(tmp_path / name) for name in ("good", "file", "absent")} | {
        "scheme": "madeup://host/drop"
    }
    listing_df = list_folders(
        spark, [UploadFolder(path, community=name) for name, path in paths.items()]
    )
    assert values(
        listing_df.selectExpr("community", "file_name", "problem IS NOT NULL")
    ) == [
        ("absent", "", True),
        ("file", "", True),
        ("good", "upload", False),
        ("scheme", "", True),
    ]
    with pytest.raises(Exception, match="NotADirectoryError"):
        UploadFolder(paths["file"]).list(spark).collect()


def test_manifest_is_backfilled_once_from_externally_loaded_rows(spark, lake):
    with lake.bronze.change() as bronze:
        bronze.append(
            MOSQUITO.name,
            records(spark, MOSQUITO, {"run_uuid": "one"}, {"run_uuid": "two"}),
        )
    assert [backfill_manifest(lake).count() for _ in range(2)] == [1, 1]
    assert lake.bronze.current().number == 2


@pytest.mark.parametrize(
    "communities", [["ab"], [["a"]], [["a", "b", "/one"], ["a", "b", "/two"]]]
)
def test_malformed_or_duplicate_communities_are_rejected(communities):
    with pytest.raises(SettingsError, match="communit"):
        Settings(communities=communities)
