"""List, read and copy uploaded files on the executors, using DataFrames of file metadata.

Spark's ``binaryFile`` source would read every file before a join could filter it out. It also skips empty files, which
are failed uploads that must be reported. Files are therefore listed first and opened only when selected.
"""

from __future__ import annotations

import os
import posixpath
import re
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from nightcatch.functions.text import sql_literal
from nightcatch.session import get_task_count
from nightcatch.sources.storage import Storage

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Columns that identify the origin of an upload.
ORIGIN_COLUMNS = ("country", "community")

# Suffix for temporary files that are still being written. Listings exclude them.
IN_PROGRESS_SUFFIX = ".nightcatch-unfinished"

# Cache filesystem connections so that a task does not reconnect for each file.
_FILESYSTEM_CACHE: dict[str, tuple[fs.FileSystem, str]] = {}

_ENTRIES_PER_BATCH = 10_000
_LINES_PER_WRITE = 1000
_LISTING_SCHEMA = pa.schema(
    {
        "root": pa.int64(),
        "relative_path": pa.string(),
        "size": pa.int64(),
        "last_modified": pa.timestamp("us", "UTC"),
        "folder": pa.bool_(),
        "problem": pa.string(),
    }
)

# SQL for a file's relative path in the lake, partitioned by its origin columns regardless of its source folder.
ORIGIN_PATH_SQL = """concat(
    'country=', url_encode(country), '/community=', url_encode(community), '/',
    regexp_replace(relative_path, '(?<![^/])(?:country|community)=[^/]*/', '')
)"""


@dataclass(frozen=True)
class UploadFolder:
    """A folder of uploads with a default country and community.

    Subfolders named ``country=...`` or ``community=...`` (URL-encoded) override the defaults for their files.
    """

    path: str
    country: str = ""
    community: str = ""

    def list(self, spark: SparkSession) -> DataFrame:
        """List files recursively, with ``size``, ``last_modified`` and the columns added by :meth:`describe`.

        A missing folder gives an empty result; any other error is raised. The folder is listed again each time the
        DataFrame is evaluated, so materialize the result to get a snapshot.
        """
        return _build_listing(spark, [self], report_errors=False).drop("problem")

    def describe(self, files_df: DataFrame) -> DataFrame:
        """Add ``file_name``, ``file_path``, ``country`` and ``community`` to rows that have a ``relative_path``."""
        return _with_file_metadata(files_df.selectExpr("*", "0 AS root"), [self])


def list_folders(spark: SparkSession, folders: Sequence[UploadFolder]) -> DataFrame:
    """List several folders in one job, like :meth:`UploadFolder.list` but with failures isolated per folder.

    A missing or unlistable folder or subfolder produces a row with the error in ``problem`` and an empty ``file_name``.
    """
    return _build_listing(spark, folders, report_errors=True)


def copy_files(files_df: DataFrame) -> int:
    """Copy each file to its ``target``, skipping existing targets, and return the number of files copied.

    Each copy is written to a temporary file and renamed when complete, so failed or retried tasks are safe.

    Args:
        files_df: Files with a ``target`` column and either ``content`` or ``file_path``.
    """
    source_column = "content" if "content" in files_df.columns else "file_path"
    return (
        repartition_files(files_df.select(source_column, "target"))
        .mapInArrow(_copy_file_batches, "target string")
        .count()
    )


def write_lines(lines_df: DataFrame, header: str) -> None:
    """Write each ``line`` to its ``target`` file, after a header. A file's lines must be contiguous in one partition.

    Intended for large numbers of small files. Spark's built-in writers spend far longer creating and committing such
    files than writing their data, and then move them into place sequentially on the driver. Here each task renames a
    file as soon as it is complete, and a retried task overwrites it.
    """
    lines_df.select("target", "line").mapInArrow(
        partial(_write_line_batches, header), "target string"
    ).count()


def repartition_files(files_df: DataFrame) -> DataFrame:
    """Distribute files across all tasks. A listing is small, but each row represents a whole file to process.

    A DataFrame that includes ``content`` is shuffled only if it has too few partitions to keep all tasks busy.
    """
    tasks = get_task_count(files_df.sparkSession)
    if "content" in files_df.columns and files_df.rdd.getNumPartitions() > tasks:
        return files_df
    return files_df.repartition(tasks, *files_df.drop("content").columns)


def read_file_content(file: dict) -> bytes:
    """Return a file's ``content`` if present, or read the bytes from its ``file_path``. Runs on executors."""
    if "content" in file:
        return file["content"]
    system, path = _resolve_filesystem(file["file_path"])
    with system.open_input_file(path) as stream:
        return stream.read()


def store(target: str, get_content: Callable[[], bytes]) -> bool:
    """Write a file atomically unless it already exists, and return whether it was written. Runs on executors."""
    system, path = _resolve_filesystem(target)
    if system.get_file_info(path).is_file:
        return False
    data = get_content()
    with _open_atomic_output(system, path) as stream:
        stream.write(data)
    return True


@contextmanager
def _open_atomic_output(system: fs.FileSystem, path: str) -> Iterator[pa.NativeFile]:
    folder = posixpath.dirname(path)
    system.create_dir(folder)
    temp_path = f"{folder}/.{uuid.uuid4().hex}{IN_PROGRESS_SUFFIX}"
    with system.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    system.move(temp_path, path)


def _write_line_batches(
    header: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    for target, target_rows in groupby(rows, itemgetter(0)):
        lines = chain([header], map(itemgetter(1), target_rows))
        with _open_atomic_output(*_resolve_filesystem(target)) as stream:
            while chunk := list(islice(lines, _LINES_PER_WRITE)):
                stream.write("\n".join([*chunk, ""]).encode())
        yield pa.record_batch({"target": [target]})


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    scheme, authority, path = re.fullmatch(
        r"(?:(\w+):)?(?://([^/]*))?(.*)", uri, re.DOTALL
    ).groups()
    if scheme in (None, "file"):
        return fs.LocalFileSystem(), path
    root_uri = f"{'s3' if scheme == 's3a' else scheme}://{authority or ''}/"
    if root_uri not in _FILESYSTEM_CACHE:
        _FILESYSTEM_CACHE[root_uri] = fs.FileSystem.from_uri(root_uri)
    system, base_path = _FILESYSTEM_CACHE[root_uri]
    return system, base_path.rstrip("/") + path


def _qualify_path(spark: SparkSession, path: str) -> str:
    """Fully qualify a path. If its store is unreachable, return it unchanged so the listing task hits the error."""
    try:
        return Storage(spark, path).qualified(path)
    except (Py4JJavaError, PySparkException):
        return path


def _with_file_metadata(
    files_df: DataFrame, folders: Sequence[UploadFolder]
) -> DataFrame:
    def lookup_by_root(values: Iterable[str]) -> str:
        return f"array({', '.join(map(sql_literal, values))})[int(root)]"

    origin_exprs = (
        f"coalesce(try_url_decode(get(regexp_extract_all(relative_path, '(?:^|/){name}=([^/]*)(?=/)'), 0)),"
        f" {lookup_by_root(getattr(folder, name) for folder in folders)}) AS {name}"
        for name in ORIGIN_COLUMNS
    )
    root_path_expr = lookup_by_root(
        _qualify_path(files_df.sparkSession, folder.path) for folder in folders
    )
    return files_df.selectExpr(
        "* EXCEPT (root)",
        "substring_index(relative_path, '/', -1) AS file_name",
        f"{root_path_expr} || '/' || relative_path AS file_path",
        *origin_exprs,
    )


def _build_listing(
    spark: SparkSession, folders: Sequence[UploadFolder], report_errors: bool
) -> DataFrame:
    tasks = get_task_count(spark)
    schema = from_arrow_schema(_LISTING_SCHEMA)
    list_entries = partial(
        _list_entries,
        [_qualify_path(spark, folder.path) for folder in folders],
        report_errors,
    )
    roots_df = spark.range(0, len(folders), 1, max(1, min(len(folders), tasks)))
    top_levels_df = roots_df.selectExpr("id AS root", "'' AS relative_path").mapInArrow(
        partial(_list_top_levels, list_entries, tasks), schema
    )
    files_df = top_levels_df.repartition(tasks, "root", "relative_path").mapInArrow(
        partial(_list_subfolders, list_entries), schema
    )
    return _with_file_metadata(files_df.drop("folder"), folders)


def _list_top_levels(
    entries: Callable, tasks: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """List breadth-first until there are enough subfolders for all tasks, then emit those without listing them."""

    def walk_breadth_first() -> Iterator[dict]:
        pending_folders = [
            folder | {"folder": True}
            for batch in batches
            for folder in batch.to_pylist()
        ]
        while 0 < len(pending_folders) < max(tasks, 2):
            current_level, pending_folders = pending_folders, []
            for entry in (
                entry for folder in current_level for entry in entries(folder)
            ):
                if entry["folder"] and len(pending_folders) < tasks:
                    pending_folders.append(entry)
                else:
                    yield entry
        yield from pending_folders

    return _to_record_batches(walk_breadth_first())


def _list_subfolders(
    entries: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def walk_files(listing: Iterable[dict]) -> Iterator[dict]:
        for entry in listing:
            yield from walk_files(entries(entry)) if entry["folder"] else [entry]

    return _to_record_batches(
        walk_files(entry for batch in batches for entry in batch.to_pylist())
    )


def _list_entries(
    roots: list[str], report_errors: bool, folder: dict
) -> Iterator[dict]:
    root_index = folder["root"]
    path = folder["relative_path"]
    try:
        system, base_path = _resolve_filesystem(roots[root_index])
        for entry in _list_children(system, f"{base_path}/{path}".rstrip("/")):
            if entry.type in (
                fs.FileType.File,
                fs.FileType.Directory,
            ) and not entry.path.endswith(IN_PROGRESS_SUFFIX):
                values = (
                    root_index,
                    entry.path[len(base_path) + 1 :],
                    entry.size,
                    entry.mtime,
                    not entry.is_file,
                )
                yield dict(zip(_LISTING_SCHEMA.names, values))
    except (OSError, pa.ArrowException) as error:
        if report_errors:
            yield {
                "root": root_index,
                "relative_path": f"{path}/".lstrip("/"),
                "folder": False,
                "problem": str(error),
            }
        elif not isinstance(error, FileNotFoundError):
            raise


def _list_children(system: fs.FileSystem, folder: str) -> Iterator[fs.FileInfo]:
    """Yield a folder's children. Local listings are streamed; for other stores, Arrow can only fetch them at once."""
    if isinstance(system, fs.LocalFileSystem):
        with os.scandir(folder) as entries:
            yield from (system.get_file_info(entry.path) for entry in entries)
    else:
        yield from system.get_file_info(fs.FileSelector(folder))


def _to_record_batches(entries: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(entries, _ENTRIES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, _LISTING_SCHEMA)


def _copy_file_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        copied_paths = [
            file["target"]
            for file in batch.to_pylist()
            if store(file["target"], partial(read_file_content, file))
        ]
        yield pa.record_batch({"target": pa.array(copied_paths, pa.string())})
