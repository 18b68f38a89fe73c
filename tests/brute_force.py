"""Row-by-row reference implementations of jobs that cannot be expressed in SQL, written for clarity over speed."""

from __future__ import annotations

import io
import re
import sqlite3
import zipfile
from contextlib import closing
from datetime import datetime, timezone

import pyarrow.parquet as pq

from nightcatch.forms import FORMS


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def parse_archive_name(name: str) -> tuple[str | None, str, datetime] | None:
    """Parse the version, device and upload time from an archive name. Return None if the name is invalid."""
    match = re.fullmatch(
        r"field_entomology_(?:v([0-9.]+)_)?([0-9]+)_([0-9_-]{16})\.zip", name.lower()
    )
    try:
        return match and (
            match[1],
            match[2],
            datetime.strptime(match[3], "%Y-%m-%d_%H_%M").replace(tzinfo=timezone.utc),
        )
    except ValueError:
        return None


def open_archive(content: bytes) -> dict[str, list[dict]] | None:
    """Return an archive's non-empty tables, or None if it is unreadable."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive, closing(
            sqlite3.connect(":memory:")
        ) as database:
            database.deserialize(
                archive.read(
                    [name for name in archive.namelist() if name.endswith(".sqlite")][0]
                )
            )
            database.row_factory = sqlite3.Row
            names = [
                row["name"]
                for row in database.execute("SELECT name FROM sqlite_master")
            ]
            tables = {
                name: [dict(row) for row in database.execute(f"SELECT * FROM {name}")]
                for name in names
            }
    except (zipfile.BadZipFile, sqlite3.Error, IndexError):
        return None
    return {
        name: [
            {
                column: None if value is None else str(value)
                for column, value in row.items()
            }
            for row in rows
        ]
        for name, rows in tables.items()
        if rows
    }


def archives(folder: str) -> list[dict]:
    """Return the uploads that have a valid archive name, each with its extracted ``tables``."""
    return [
        file | {"tables": open_archive(file["content"])}
        for file in table(folder, "device_archives")
        if parse_archive_name(file["file_name"])
    ]


def expected_warnings(tables: dict[str, list[dict]] | None) -> list[str]:
    """Return the names of the warnings expected for an archive's extracted tables."""
    if tables is None:
        return ["corrupt_archive"]
    drifted_forms = [
        form
        for form in FORMS
        if form.name in tables and set(tables[form.name][0]) != set(form.declared)
    ]
    return ["schema_drift"] * len(drifted_forms) + ["unsupported_table"] * (
        "larvae" in tables
    )


def expected_pickup_statuses(folder: str, existing_names: set[str]) -> dict[str, str]:
    return expected_file_statuses(table(folder, "device_archives"), existing_names)


def expected_file_statuses(
    files: list[dict], existing_names: set[str]
) -> dict[str, str]:
    parsed_names = {
        file["file_name"]: parse_archive_name(file["file_name"]) for file in files
    }

    def get_status(file: dict) -> str:
        name = file["file_name"]
        if not parsed_names[name]:
            return "ignored"
        version, device, uploaded_at = parsed_names[name]
        for other_name, parts in parsed_names.items():
            if version and parts and parts[0] and parts[1] == device:
                if parts[2] > uploaded_at or (
                    parts[2] == uploaded_at and other_name < name
                ):
                    return "superseded"
        if name in existing_names:
            return "present"
        return "quarantined" if open_archive(file["content"]) is None else "accepted"

    return {file["file_name"]: get_status(file) for file in files}


def bronze_rows(files: list[dict]) -> dict[str, list[dict]]:
    """Return each form's records from the given archives, with the source file name, country and community."""
    return {
        form.name: [
            {column: row.get(column) for column in form.declared}
            | {key: file[key] for key in ("file_name", "country", "community")}
            for file in files
            for row in (file["tables"] or {}).get(form.name, [])
        ]
        for form in FORMS
    }
