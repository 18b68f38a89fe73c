"""Test streaming with late-arriving data, restarts and replayed batches. All records and archives are synthetic."""

from __future__ import annotations

from datetime import date
from unittest.mock import Mock, create_autospec

import pytest
from pyspark.errors import StreamingQueryException

from nightcatch.forms import MOSQUITO
from nightcatch.ingest.bronze import MANIFEST_TABLE, count_records_per_archive
from nightcatch.sources.files import UploadFolder
from nightcatch.sources.layers import Layer
from nightcatch.streaming.archives import clean_archives, ingest_archives
from tests.support import (
    make_archive,
    make_archive_name,
    write_files,
    local,
    records,
    make_rules_df,
    values,
)


def remove_last_batch_commit(layer: Layer) -> None:
    """Simulate a query that crashed after writing its last batch but before committing it to the checkpoint."""
    commits_dir = local(layer.root) / "_progress" / "commits"
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for file in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        file.unlink(missing_ok=True)


def test_archives_are_ingested_exactly_once_and_corrupt_ones_do_not_stop_the_stream(
    lake, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        UploadFolder,
        "list",
        create_autospec(UploadFolder.list, side_effect=UploadFolder.list),
    )
    archive = make_archive(
        ento_mosquito=[{"uniqueid": "a"}, {"uniqueid": "a"}, {"uniqueid": ""}]
    )

    def run_stream(files):
        ingest_archives(
            lake,
            UploadFolder(write_files(tmp_path / "drop folder", files)),
            files_per_batch=2,
        ).awaitTermination()

    run_stream(
        {
            make_archive_name(1): archive,
            make_archive_name(2): b"corrupted on purpose",
            "notes.txt": archive,
        }
    )
    remove_last_batch_commit(lake.bronze)
    run_stream(
        {f"community=A+%25/{make_archive_name(3)}": archive, make_archive_name(4): b""}
    )
    bronze = lake.bronze.current()
    assert values(count_records_per_archive(bronze)) == [
        (make_archive_name(device), MOSQUITO.name, 3, 1) for device in (1, 3)
    ]
    assert values(bronze.read(MANIFEST_TABLE), "community") == ["", "A %"]
    assert sorted(file.name for file in local(lake.quarantine).iterdir()) == [
        make_archive_name(2),
        make_archive_name(4),
    ]
    assert UploadFolder.list.call_count == 2


def test_empty_uploads_are_quarantined_even_if_nothing_else_arrives(lake, tmp_path):
    ingest_archives(
        lake, UploadFolder(write_files(tmp_path / "drop", {make_archive_name(1): b""}))
    ).awaitTermination()
    assert [file.name for file in local(lake.quarantine).iterdir()] == [
        make_archive_name(1)
    ]


def test_late_updates_reach_silver_exactly_once_after_failure_between_layers(
    spark, lake, tmp_path
):
    def make_mosquito_row(uniqueid, barcode, day, chour):
        return {
            "uniqueid": uniqueid,
            "mosq_barcode": barcode,
            "lastmod": f"2026-05-0{day}",
            "chour": chour,
        }

    def run_stream(rows_by_archive, load_rules=lambda: make_rules_df(spark)):
        archives = {
            name: make_archive(ento_mosquito=rows)
            for name, rows in rows_by_archive.items()
        }
        upload_folder = UploadFolder(
            write_files(tmp_path / "drop", archives), "nowhere", "Nowhere Hills"
        )
        clean_archives(lake, upload_folder, load_rules).awaitTermination()

    def read_mosquito_rows(layer):
        return values(layer.current().read(MOSQUITO.name), "uniqueid", "chour")

    with lake.bronze.change() as bronze:
        initial_rows = [
            make_mosquito_row("a", "one", 2, "first"),
            make_mosquito_row("b", "two", 2, "first"),
        ]
        bronze.append(
            MOSQUITO.name,
            records(
                spark,
                MOSQUITO,
                *(row | {"file_name": make_archive_name(1)} for row in initial_rows),
            ),
        )
    uploads = {
        make_archive_name(1): [make_mosquito_row("loaded before", "three", 1, "")],
        make_archive_name(2, day=9): [
            make_mosquito_row("a", "one", 2, "uploaded last"),
            make_mosquito_row("c", "two", 3, "edited last"),
        ],
    }
    with pytest.raises(StreamingQueryException, match="made up"):
        run_stream(
            uploads, Mock(side_effect=[make_rules_df(spark), OSError("made up")])
        )
    assert len(read_mosquito_rows(lake.bronze)) == 4 and read_mosquito_rows(
        lake.silver
    ) == [("a", "first"), ("b", "first")]

    late_uploads = {
        make_archive_name(2, day=5): [
            make_mosquito_row("a", "one", 2, "uploaded earlier")
        ]
    }
    run_stream(
        late_uploads
        | {
            f"community=Other/{make_archive_name(2, day=9)}": [
                make_mosquito_row("d", "four", 1, "same name")
            ]
        }
    )
    assert read_mosquito_rows(lake.silver) == [
        ("a", "uploaded last"),
        ("c", "edited last"),
        ("d", "same name"),
    ]
    assert (
        len(read_mosquito_rows(lake.bronze)),
        lake.bronze.current().read(MANIFEST_TABLE).count(),
    ) == (6, 4)
