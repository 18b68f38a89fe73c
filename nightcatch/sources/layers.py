"""Versioned sets of Parquet tables with atomic multi-table commits.

A transaction writes to a new folder and then commits by adding a small JSON file to ``_versions`` that lists the
paths of every table. Readers use the latest version file, so they never see a partial write, and a failed transaction
leaves nothing behind. Existing files are never overwritten or deleted.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from nightcatch.forms import FORMS, Form
from nightcatch.operators.frames import (
    conform_to_schema,
    count_rows,
    empty_frame,
    union_all,
)
from nightcatch.operators.sieve import BloomFilter, should_use_bloom_filter
from nightcatch.session import run_concurrently, get_size_limit
from nightcatch.sources import clustering
from nightcatch.sources.storage import Storage
from nightcatch.sources.workspace import (
    get_parquet_codec,
    materialize_with_metrics,
    observe_metrics,
)

TABLE_NAME_PATTERN = re.compile(r"[a-z_][a-z0-9_]*")
_VERSION_FOLDER_PATTERN = re.compile(r"v([0-9]+)-[0-9a-f]+")

# Hidden sequence column: the table's upsert count when a row or tombstone was written. Missing means zero.
_UPSERTS_SUFFIX = "_upserts"

# Compaction rewrites the whole table once its deltas reach this fraction of the base row count.
_SMALL_FRACTION = 0.25


def validate_table_name(name: str) -> str:
    """Return the name if it is safe as a folder name and SQL identifier; otherwise raise ``ValueError``."""
    if not TABLE_NAME_PATTERN.fullmatch(name):
        raise ValueError(
            f"{name!r} is not a valid name: it must match {TABLE_NAME_PATTERN.pattern}"
        )
    return name


@dataclass(frozen=True)
class Table:
    """Table metadata: the schema in Spark's JSON format and the Parquet folders that hold the data.

    Attributes:
        removals: One tombstone folder per upsert, holding the ``key`` values whose earlier rows are deleted.
        sizes: Row count of each path written by a transaction, collected during the write.
        cluster, depth: SQL expression for the clustering key, if any, and the maximum bucket depth.
        outdated: Number of stored rows deleted by the tombstones, if the writer recorded it.
        removed_keys: Total number of tombstone keys.
    """

    schema: dict[str, Any]
    paths: list[str]
    key: list[str] = field(default_factory=list)
    removals: list[str] = field(default_factory=list)
    sizes: list[int] = field(default_factory=list)
    cluster: str = ""
    depth: int = 0
    outdated: int | None = None
    removed_keys: int = 0

    @property
    def size(self) -> int | None:
        """The row count, or None if it cannot be derived from metadata."""
        deleted_count = self.outdated if self.removals else 0
        return (
            None
            if deleted_count is None or len(self.sizes) < len(self.paths)
            else sum(self.sizes) - deleted_count
        )

    def moved(self, map_path: Callable[[str], str]) -> Table:
        """Return a copy with ``map_path`` applied to every data and tombstone path."""
        return replace(
            self,
            paths=list(map(map_path, self.paths)),
            removals=list(map(map_path, self.removals)),
        )


@dataclass
class Version:
    """A snapshot of a layer after one commit. Version 0 is the empty layer before the first commit.

    Attributes:
        folder: The folder where the transaction wrote its files.
        notes: Job metadata committed with the tables, such as read offsets.
    """

    spark: SparkSession
    number: int = 0
    folder: str = ""
    tables: dict[str, Table] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def schema(self, name: str) -> StructType:
        """Return a table's schema."""
        return StructType.fromJson(self.tables[name].schema)

    def paths(self, name: str) -> list[str]:
        """Return a table's data paths, or an empty list if the table does not exist."""
        return self.tables[name].paths if name in self.tables else []

    def read(
        self,
        name: str,
        schema: StructType | None = None,
        *,
        near: DataFrame | None = None,
    ) -> DataFrame:
        """Read a table. If ``schema`` is given, a missing table is read as empty.

        Args:
            near: DataFrame with the table's clustering key columns. Partitions with none of its keys are pruned.
        """
        return self._rows(
            self.tables.get(name, Table({}, [])), schema or self.schema(name), near
        )

    def forms(self) -> dict[Form, DataFrame]:
        """Read the six form tables of a bronze or silver layer. Missing tables are read as empty."""
        return {form: self.read(form.name, form.schema) for form in FORMS}

    def row_counts(self) -> DataFrame:
        """Return ``table_name`` and ``row_count`` for every table, counted from the stored files."""
        return count_rows(self.spark, {name: self.read(name) for name in self.tables})

    def sizes(self, names: Iterable[str]) -> dict[str, int]:
        """Return row counts for the named tables that exist. Runs a Spark job only for counts missing from metadata."""
        recorded_sizes = {
            name: self.tables[name].size for name in names if name in self.tables
        }
        uncounted_dfs = {
            name: self.read(name)
            for name, size in recorded_sizes.items()
            if size is None
        }
        return recorded_sizes | dict(
            count_rows(self.spark, uncounted_dfs).collect() if uncounted_dfs else []
        )

    def _rows(
        self, table: Table, schema: StructType, near: DataFrame | None = None
    ) -> DataFrame:
        read_schema = (
            StructType([*schema, StructField(_UPSERTS_SUFFIX, IntegerType())])
            if table.removals
            else schema
        )
        if table.depth and near is not None:
            stored_df = clustering.read_matching_buckets(
                near, table.cluster, table.depth, table.paths, read_schema
            )
        else:
            stored_df = read_parquet_paths(
                self.spark,
                table.paths,
                read_schema,
                recursiveFileLookup=bool(table.cluster),
            )
        if not table.removals:
            return stored_df
        tombstones_df = read_parquet_paths(
            self.spark,
            table.removals,
            stored_df.selectExpr(*table.key, _UPSERTS_SUFFIX).schema,
        )
        tombstones_df = tombstones_df.select(
            F.struct(*tombstones_df.columns[:-1]).alias("_gone"),
            F.col(_UPSERTS_SUFFIX).alias("_by"),
        )
        key_sql = f"struct({', '.join(table.key)})"
        sequence_sql = f"coalesce({_UPSERTS_SUFFIX}, 0)"
        bypass_dfs = []
        if table.removed_keys > get_size_limit(
            self.spark, "fewKeys"
        ) and should_use_bloom_filter(stored_df):
            # The tombstones may be too large to broadcast, so pre-filter to avoid a full-table shuffle on every read.
            is_latest = F.expr(f"{_UPSERTS_SUFFIX} <=> {len(table.removals)}")
            candidates_df, unmatched_df = BloomFilter.of(
                tombstones_df, ["_gone"], table.removed_keys
            ).split(stored_df.where(~is_latest), [key_sql])
            stored_df, bypass_dfs = candidates_df, [
                unmatched_df,
                stored_df.where(is_latest),
            ]
        live_df = stored_df.join(
            tombstones_df,
            F.expr(f"{key_sql} = _gone AND {sequence_sql} < _by"),
            "left_anti",
        )
        return union_all([live_df, *bypass_dfs]).drop(_UPSERTS_SUFFIX)


@dataclass
class Transaction(Version):
    """The next version, not yet committed. It reads its own writes, which other readers cannot see until commit."""

    _writes: Counter[str] = field(default_factory=Counter)

    def replace(
        self,
        name: str,
        rows: DataFrame,
        cluster_by: str = "",
        estimated_rows: int | None = None,
    ) -> None:
        """Overwrite the table with ``rows``. See :meth:`declare` and :meth:`append` for the options."""
        table = Table(rows.schema.jsonValue(), [], cluster=cluster_by)
        self.tables[name] = self._grown(name, table, rows, estimated_rows, dense=True)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several tables concurrently."""
        run_concurrently(
            self.spark,
            lambda name: self.replace(name, tables[name]),
            list(map(validate_table_name, tables)),
        )

    def replace_group(self, group: str, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite the tables owned by one job, dropping any from its previous run that it no longer defines."""
        for name in self.notes.get(group, []):
            self.tables.pop(name, None)
        self.replace_all(tables)
        self.notes[group] = sorted(tables)

    def append(
        self,
        name: str,
        rows: DataFrame,
        estimated_rows: int | None = None,
        *,
        dense: bool = False,
    ) -> None:
        """Append rows, matching columns by name. Create the table if it does not exist.

        Args:
            estimated_rows: Approximate row count. If omitted for a clustered table, the rows are materialized to
                count them.
            dense: Use the same compression codec as overwrites and upserts, whose rows are rewritten frequently.
        """
        schema = self.schema(name) if name in self.tables else rows.schema
        if extra_columns := sorted(set(rows.columns) - set(schema.names)):
            raise ValueError(
                f"Table {name} lacks the columns {extra_columns}; widen it first."
            )
        table = self.tables.get(name, Table(schema.jsonValue(), []))
        rows = conform_to_schema(rows, schema)
        if table.removals:
            rows = rows.withColumn(_UPSERTS_SUFFIX, F.lit(len(table.removals)))
        self.tables[name] = self._grown(name, table, rows, estimated_rows, dense)

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        replaced: DataFrame | None = None,
    ) -> DataFrame:
        """Delete stored rows whose key is in ``replaced`` (default: ``rows``), then append and return ``rows``.

        This is merge-on-read: only the new rows and the tombstones are written, and no existing data is read. Readers
        filter out the deleted rows until :meth:`compact` drops them permanently. Key comparison is null-safe, and a
        key part may be an expression of the form ``SQL AS name``.
        """
        if self.paths(name):
            table = self.tables[name]
            if table.removals and table.key != list(key):
                raise ValueError(
                    f"Table {name} is upserted by {table.key}; compact it before using another key."
                )
            keys_df = rows.selectExpr(*key)
            keys_df = (
                keys_df if replaced is None else replaced.select(*keys_df.columns)
            ).distinct()
            tombstone_path = self._new_path(name)
            keys_df, get_metrics = observe_metrics(
                keys_df.withColumn(_UPSERTS_SUFFIX, F.lit(len(table.removals) + 1)),
                "count(*)",
            )
            keys_df.write.parquet(tombstone_path)
            table = replace(
                table,
                key=list(key),
                removals=[*table.removals, tombstone_path],
                outdated=None,
            )
            self.tables[name] = replace(
                table, removed_keys=table.removed_keys + (get_metrics()[0] or 0)
            )
        self.append(name, rows, dense=True)
        return self._rows(
            replace(self.tables[name], paths=self.paths(name)[-1:], removals=[]),
            self.schema(name),
        )

    def note_size(self, name: str, rows: int) -> None:
        """Record a table's row count after upserts, so that readers do not have to compute it."""
        self.tables[name] = replace(
            self.tables[name], outdated=sum(self.tables[name].sizes) - rows
        )

    def compact(self, max_paths: int) -> None:
        """Compact each table with more than ``max_paths`` data paths into well-sized files.

        If the deltas are small relative to the base (the first path), only the deltas are merged.
        """
        for name, table in list(self.tables.items()):
            if len(table.paths) <= max_paths:
                continue
            if (
                len(table.sizes) < len(table.paths)
                or sum(table.sizes[1:]) >= table.sizes[0] * _SMALL_FRACTION
            ):
                self.replace(name, self.read(name).hint("rebalance"), table.cluster)
                continue
            deltas_df = self._rows(
                replace(table, paths=table.paths[1:]), self.schema(name)
            ).hint("rebalance")
            base_table = replace(table, paths=table.paths[:1], sizes=table.sizes[:1])
            self.tables[name] = replace(base_table, removals=[], removed_keys=0)
            if table.removals:
                tombstones_df = read_parquet_paths(
                    self.spark, table.removals, deltas_df.selectExpr(*table.key).schema
                )
                self.upsert(name, deltas_df, table.key, tombstones_df)
            else:
                self.append(name, deltas_df)

    def adopt(self, name: str, schema: StructType, paths: Sequence[str]) -> None:
        """Register existing Parquet files as the table's data without copying them."""
        self.tables[validate_table_name(name)] = Table(schema.jsonValue(), list(paths))

    def declare(self, name: str, schema: StructType, cluster_by: str = "") -> None:
        """Set the schema used to read the table's files.

        A missing table is created empty, clustered by the SQL expression ``cluster_by`` if one is given.
        """
        table = self.tables.get(
            validate_table_name(name), Table({}, [], cluster=cluster_by)
        )
        self.tables[name] = replace(table, schema=schema.jsonValue())

    def _grown(
        self,
        name: str,
        table: Table,
        rows: DataFrame,
        estimated_rows: int | None,
        dense: bool,
    ) -> Table:
        path = self._new_path(name)
        depth = 0
        codec = get_parquet_codec(self.spark) if dense else None
        if table.cluster:
            if estimated_rows is None:
                rows, (estimated_rows,) = materialize_with_metrics(rows, "count(*)")
            depth = clustering.compute_bucket_depth(self.spark, estimated_rows)
            rows, get_metrics = observe_metrics(
                clustering.repartition_by_bucket(rows, table.cluster, depth), "count(*)"
            )
            rows.write.parquet(
                path, partitionBy=clustering.BUCKET_COLUMN, compression=codec
            )
        else:
            rows, get_metrics = observe_metrics(rows, "count(*)")
            rows.write.parquet(path, compression=codec)
        return replace(
            table,
            paths=[*table.paths, path],
            sizes=[*table.sizes, *get_metrics()],
            depth=max(table.depth, depth),
        )

    def _new_path(self, name: str) -> str:
        self._writes[validate_table_name(name)] += 1
        return f"{self.folder}/{name}" + (
            f"-{self._writes[name]}" if self._writes[name] > 1 else ""
        )


class Layer:
    """The version history stored under one root folder. Supports a single writer and any number of readers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._storage = Storage(spark, root)
        self.root = self._storage.qualified(root)
        self._seen = 0

    def current(self) -> Version:
        """Return the latest committed version."""
        return self.version(self._newest_number())

    def version(self, number: int) -> Version:
        """Return the given version. It remains readable until its folders are expired."""
        if not number:
            return Version(self.spark)
        metadata = json.loads(self._storage.read_text(self._version_file(number)))
        tables = {
            name: Table(**table).moved(self._absolute)
            for name, table in metadata["tables"].items()
        }
        return Version(
            self.spark,
            number,
            self._absolute(metadata["folder"]),
            tables,
            metadata["notes"],
        )

    @contextmanager
    def change(self, *, from_scratch: bool = False) -> Iterator[Transaction]:
        """Yield a transaction that is committed as the next version if the block exits without an error.

        Args:
            from_scratch: Start empty instead of inheriting the current tables and notes.
        """
        base = self.current()
        folder = self._storage.new_folder(self.root, f"v{base.number + 1:06d}")
        transaction = Transaction(self.spark, base.number + 1, folder=folder.path)
        if not from_scratch:
            transaction.tables, transaction.notes = base.tables, base.notes
        try:
            yield transaction
        except BaseException:
            folder.discard()
            raise
        tables = {
            name: asdict(table.moved(self._relative))
            for name, table in transaction.tables.items()
        }
        metadata = {
            "folder": self._relative(transaction.folder),
            "tables": tables,
            "notes": transaction.notes,
        }
        self._storage.create_text(
            self._version_file(transaction.number), json.dumps(metadata, sort_keys=True)
        )

    def superseded_folders(self) -> list[str]:
        """List older version folders that the current version does not reference, for a retention job to expire."""
        version = self.current()
        paths = [
            version.folder,
            *(
                path
                for table in version.tables.values()
                for path in table.paths + table.removals
            ),
        ]
        in_use = {
            path.removeprefix(f"{self.root}/").partition("/")[0] for path in paths
        }
        matches = filter(
            None,
            map(
                _VERSION_FOLDER_PATTERN.fullmatch,
                set(self._storage.names(self.root)) - in_use,
            ),
        )
        return sorted(
            f"{self.root}/{match[0]}"
            for match in matches
            if int(match[1]) < version.number
        )

    def _relative(self, path: str) -> str:
        """Make a path inside the layer relative to its root, so that the lake can be moved or copied."""
        return (
            f".{path.removeprefix(self.root)}"
            if path.startswith(f"{self.root}/")
            else path
        )

    def _absolute(self, path: str) -> str:
        return self.root + path[1:] if path.startswith("./") else path

    def _version_file(self, number: int) -> str:
        return f"{self.root}/_versions/{number:06d}.json"

    def _newest_number(self) -> int:
        """Return the latest version number. Streams create many versions, so list once and then probe for newer ones."""
        if not self._seen:
            names = self._storage.names(f"{self.root}/_versions")
            self._seen = max(
                (
                    int(name.removesuffix(".json"))
                    for name in names
                    if name.endswith(".json")
                ),
                default=0,
            )
        number = self._seen
        while self._storage.exists(self._version_file(number + 1)):
            number += 1
        self._seen = number
        return number


def read_parquet_paths(
    spark: SparkSession, paths: Sequence[str], schema: StructType, **options: bool
) -> DataFrame:
    """Read Parquet files or folders with ``schema``. Return an empty DataFrame if there are no paths."""
    return (
        spark.read.schema(schema).parquet(*paths, **options)
        if paths
        else empty_frame(spark, schema)
    )
