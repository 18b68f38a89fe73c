"""Parse tablet archive file names and extract the tables the archives contain.

An archive is a ZIP file containing an SQLite database. Extraction is the only step that processes form data in
Python. It runs in memory within a task, and ZIP member paths are never used as filesystem paths.
"""

from __future__ import annotations

import io
import lzma
import sqlite3
import sys
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import closing
from decimal import Decimal
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from nightcatch.sources.files import read_file_content, repartition_files, store

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Captures the optional app version, the device ID, and the upload date, hour and minute in UTC.
ARCHIVE_NAME_PATTERN = r"(?i)^field_entomology_(?:v([0-9.]+)_)?([0-9]+)_((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})_([0-9]{2})_([0-9]{2})\.zip\z"

# Records are passed from Python to Spark in chunks of this size, so a large table is never held in memory twice.
RECORDS_PER_ROW = 5_000

# SQLite's size limit for an in-memory database, in bytes. Larger ones are reported without failing other archives.
LARGEST_DATABASE = 1 << 30

# Archive error types: corrupt, too large to open, or could not be fetched on this attempt.
CORRUPT = "corrupt_archive"
OVERSIZED = "oversized_archive"
UNREACHABLE = "unreachable_archive"

_SQLITE_HEADER = b"SQLite format 3\0"
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    sqlite3.Error,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)
_CAST_TO_TEXT_SQL = """CASE typeof("{0}") WHEN 'real' THEN shortest_decimal("{0}") ELSE CAST("{0}" AS TEXT) END"""
_CONTENTS_SCHEMA = pa.schema(
    {
        "problem": pa.string(),
        "fault": pa.string(),
        "table_name": pa.string(),
        "columns": pa.list_(pa.string()),
        "row_count": pa.int64(),
        "records": pa.list_(pa.list_(pa.string())),
    }
)
_VALIDATION_SCHEMA = _CONTENTS_SCHEMA.append(pa.field("copied", pa.bool_()))

IS_ARCHIVE_ROW = "table_name IS NULL"
IS_TABLE_ROW = "row_count IS NOT NULL"


class _ArchiveTooLargeError(ValueError):
    pass


def with_upload_metadata(files_df: DataFrame) -> DataFrame:
    """Add ``uploaded_at``, ``device`` and ``version`` parsed from ``file_name``; all null for non-archive names."""
    timestamp_expr = (
        f"regexp_replace(file_name, r'{ARCHIVE_NAME_PATTERN}', '$3T$4:$5:00Z')"
    )
    metadata_exprs = (
        f"nvl2(uploaded_at, nullif(regexp_extract(file_name, r'{ARCHIVE_NAME_PATTERN}', {group}), ''), NULL) AS {name}"
        for name, group in (("device", 2), ("version", 1))
    )
    uploaded_at = f"IF(file_name RLIKE r'{ARCHIVE_NAME_PATTERN}', try_cast({timestamp_expr} AS TIMESTAMP), NULL) AS uploaded_at"
    return files_df.selectExpr("*", uploaded_at).selectExpr("*", *metadata_exprs)


def filter_archive_files(files_df: DataFrame) -> DataFrame:
    """Return the files that have a valid archive file name."""
    return (
        with_upload_metadata(files_df)
        .where("uploaded_at IS NOT NULL")
        .select(*files_df.columns)
    )


def unpack_archives(
    files_df: DataFrame, wanted: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Extract the requested tables from each archive.

    The result has three row types, each carrying the columns of ``files_df`` except ``content``:

    * one per archive (``IS_ARCHIVE_ROW``), with an error message (``problem``) and type (``fault``) if unreadable;
    * one per non-empty requested table (``IS_TABLE_ROW``), with its source ``columns`` and ``row_count``;
    * zero or more per such table with ``columns`` and ``records``, each record holding the requested columns as text.

    Args:
        files_df: Files with either a ``content`` or a ``file_path`` column.
        wanted: Maps each table name to the columns to read. Columns missing from a table are returned as null.
    """
    schema = StructType(
        [*files_df.drop("content").schema, *from_arrow_schema(_CONTENTS_SCHEMA)]
    )
    wanted = {name: list(columns) for name, columns in wanted.items()}
    return repartition_files(files_df).mapInArrow(
        partial(_unpack_batches, wanted), schema
    )


def validate_and_store_archives(
    files_df: DataFrame, sound: str, unreadable: str
) -> DataFrame:
    """Validate each archive and write it to the ``sound`` folder if valid, or the ``unreadable`` folder otherwise.

    Each archive is fetched once and the validated bytes are the ones written, so an upload that is replaced or deleted
    mid-run cannot land corrupted or fail other archives. Files are written lazily, when the result is evaluated, and
    existing files are never overwritten.

    Args:
        files_df: Files with a ``file_path`` and a ``kept_as`` path relative to the destination folder.

    Returns:
        The archive rows of :func:`unpack_archives`, plus a ``copied`` flag for newly written files. Archives that
        cannot be fetched have ``fault`` set to ``UNREACHABLE``.
    """
    schema = StructType([*files_df.schema, *from_arrow_schema(_VALIDATION_SCHEMA)])
    return repartition_files(files_df).mapInArrow(
        partial(_validate_and_store_batches, sound, unreadable), schema
    )


def _validate_and_store_batches(
    sound: str, unreadable: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def validate_and_store(file: dict) -> dict:
        try:
            content = read_file_content(file)
        except OSError as error:
            return {"problem": str(error), "fault": UNREACHABLE, "copied": False}
        (entry,) = _read_archive_entries(content, {})
        target_folder = unreadable if entry["problem"] else sound
        return entry | {
            "copied": store(f"{target_folder}/{file['kept_as']}", lambda: content)
        }

    for batch in batches:
        results = [file | validate_and_store(file) for file in batch.to_pylist()]
        yield pa.RecordBatch.from_pylist(
            results, pa.schema([*batch.schema, *_VALIDATION_SCHEMA])
        )


def _unpack_batches(
    wanted: dict[str, list[str]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        schema = pa.schema(
            [
                *(field for field in batch.schema if field.name != "content"),
                *_CONTENTS_SCHEMA,
            ]
        )
        rows, buffered_count = [], 0
        for row_index in range(batch.num_rows):
            (file,) = batch.slice(row_index, 1).to_pylist()
            for entry in _read_archive_entries(read_file_content(file), wanted):
                rows.append(file | entry)
                buffered_count += len(entry.get("records", [None]))
                if buffered_count >= RECORDS_PER_ROW:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_count = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)


def _read_archive_entries(
    content: bytes, wanted: dict[str, list[str]]
) -> Iterator[dict]:
    """Yield an archive's entries, validating the whole archive first so that it is never partially loaded."""
    with closing(sqlite3.connect(":memory:")) as connection:
        try:
            _load_database(connection, content)
            table_names = connection.execute(
                "SELECT name FROM sqlite_master WHERE type = 'table'"
            ).fetchall()
            tables = [
                _describe_table(connection, name)
                for (name,) in table_names
                if name in wanted
            ]
        except _CORRUPT_ARCHIVE_ERRORS as error:
            error_type = (
                OVERSIZED if isinstance(error, _ArchiveTooLargeError) else CORRUPT
            )
            yield {"problem": str(error) or type(error).__name__, "fault": error_type}
            return
        yield {"problem": None}
        for name, columns, row_count in tables:
            if row_count:
                yield {"table_name": name, "columns": columns, "row_count": row_count}
            for records in _read_table_records(connection, name, columns, wanted[name]):
                yield {"table_name": name, "columns": columns, "records": records}


def _load_database(connection: sqlite3.Connection, content: bytes) -> None:
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        if corrupt_member := archive.testzip():
            raise ValueError(f"member {corrupt_member!r} is damaged")
        member = next(
            (
                member
                for member in archive.infolist()
                if member.filename.endswith(".sqlite")
            ),
            None,
        )
        if member is None:
            raise ValueError("there is no .sqlite member")
        if member.file_size > LARGEST_DATABASE:
            raise _ArchiveTooLargeError(
                f"member {member.filename!r} unpacks to more than {LARGEST_DATABASE} bytes"
            )
        db_bytes = bytearray()
        with archive.open(member) as stream:
            while chunk := stream.read(1 << 20):
                db_bytes += chunk
    if not db_bytes.startswith(_SQLITE_HEADER):
        raise ValueError(f"member {member.filename!r} is no SQLite file")
    # Tablets often leave the database in WAL mode, which in-memory databases do not support. Disable it in the header.
    db_bytes[18:20] = b"\1\1"
    connection.deserialize(db_bytes)
    connection.text_factory = partial(str, encoding="utf-8", errors="replace")
    connection.create_function(
        "shortest_decimal", 1, _format_shortest_decimal, deterministic=True
    )
    (check_result,) = connection.execute("PRAGMA quick_check(1)").fetchone()
    if check_result != "ok":
        raise ValueError(check_result)


def _describe_table(
    connection: sqlite3.Connection, table: str
) -> tuple[str, list[str], int]:
    columns = [
        name
        for (name,) in connection.execute(
            "SELECT name FROM pragma_table_xinfo(?)", [table]
        )
    ]
    (row_count,) = connection.execute(f'SELECT count(*) FROM "{table}"').fetchone()
    return table, columns, row_count


def _read_table_records(
    connection: sqlite3.Connection,
    table: str,
    source_columns: list[str],
    wanted: list[str],
) -> Iterator[list]:
    if wanted:
        select_list = ", ".join(
            _CAST_TO_TEXT_SQL.format(column) if column in source_columns else "NULL"
            for column in wanted
        )
        cursor = connection.execute(f'SELECT {select_list} FROM "{table}"')
        while records := cursor.fetchmany(RECORDS_PER_ROW):
            yield records


def _format_shortest_decimal(value: float) -> str:
    return format(Decimal(repr(value)).normalize(), "f")
