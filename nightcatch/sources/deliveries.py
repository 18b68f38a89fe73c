"""Deliveries: sets of CSV exports that are published atomically.

An export is a folder of UTF-8 part files, each with a header, so no table has to be written by a single task.
Deliveries are versioned like layers: republishing switches readers to the new version and leaves earlier files intact.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from nightcatch.session import get_task_count
from nightcatch.sources.files import write_lines
from nightcatch.sources.layers import Layer
from nightcatch.sources.storage import Storage

# Escape quotes by doubling them (RFC 4180), and preserve leading and trailing whitespace.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Spreadsheets interpret a cell that starts with one of these characters as a formula (CSV injection).
FORMULA_PREFIXES = ("=", "+", "-", "@", "\t", "\r")
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

DELIVERY_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]*")


def escape_formulas(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Prefix formula-like strings in ``columns`` (default: all) with an apostrophe to prevent CSV injection."""
    prefixes_sql = ", ".join(f"'{prefix}'" for prefix in FORMULA_PREFIXES)
    return df.withColumns(
        {
            field.name: F.expr(
                f"IF(left(`{field.name}`, 1) IN ({prefixes_sql}), '\\'' || `{field.name}`, `{field.name}`)"
            )
            for field in df.schema
            if isinstance(field.dataType, StringType)
            and (columns is None or field.name in columns)
        }
    )


def sanitize_folder_name(value_expr: str) -> Column:
    """Convert a SQL string expression to a safe folder name.

    Safe names are unchanged. Others are sanitized and given a hash suffix to avoid collisions.
    """
    sanitized_expr = f"left(regexp_replace({value_expr}, '[^A-Za-z0-9_.-]', '_'), 60) || '~' || left(sha2({value_expr}, 256), 16)"
    return F.expr(
        f"IF({value_expr} RLIKE r'^[A-Za-z0-9][A-Za-z0-9_.-]{{0,79}}\\z', {value_expr}, coalesce({sanitized_expr}, '~none'))"
    )


@dataclass(frozen=True)
class Delivery:
    """Reads and writes the exports in one version of a delivery."""

    spark: SparkSession
    folder: str

    def write(
        self,
        export_name: str,
        df: DataFrame,
        *,
        columns: Sequence[str] | None = None,
        split_by: Mapping[str, str] | None = None,
        order_by: Sequence[str | Column] = (),
        for_spreadsheets: bool = False,
    ) -> None:
        """Append rows to an export.

        Args:
            columns: The columns to write. Defaults to all columns.
            split_by: Maps partition column names to SQL expressions. Rows go into nested ``NAME=VALUE`` subfolders.
            order_by: The sort order within each folder, across its part files in file name order. Rows are
                range-partitioned, so a large folder is still written by many tasks.
            for_spreadsheets: Whether to escape formulas and start each file with a byte-order mark.
        """
        columns = columns or df.columns
        partition_columns = {
            name: sanitize_folder_name(expr) for name, expr in (split_by or {}).items()
        }
        df = df.withColumns(partition_columns)
        if order_by and partition_columns:
            # Use a fixed task count, because opening many small files is slow regardless of their row count.
            df = df.repartitionByRange(
                get_task_count(self.spark), *partition_columns, *order_by
            )
            df = df.sortWithinPartitions(*partition_columns, *order_by)
        elif order_by:
            df = df.orderBy(*order_by)
        df = df.select(*columns, *partition_columns)
        if for_spreadsheets:
            df = escape_formulas(df, columns).withColumnRenamed(
                columns[0], BYTE_ORDER_MARK + columns[0]
            )
        if order_by and partition_columns:
            _write_partitioned_csv(
                df, list(partition_columns), f"{self.folder}/{export_name}"
            )
        else:
            df.write.mode("append").options(**CSV_OPTIONS).partitionBy(
                *partition_columns
            ).csv(f"{self.folder}/{export_name}")

    def write_headers(
        self,
        export_name: str,
        df: DataFrame,
        columns: Sequence[str],
        split_by: Mapping[str, str],
    ) -> None:
        """Write a header-only file to the partition of each row in ``df``. Rows must map to distinct partitions."""
        partition_columns = (
            sanitize_folder_name(expr).alias(name) for name, expr in split_by.items()
        )
        headers_df = df.select(F.lit(",".join(columns)), *partition_columns)
        headers_df.write.mode("append").partitionBy(*split_by).text(
            f"{self.folder}/{export_name}"
        )

    def read(self, export_name: str, split_by: Sequence[str] = ()) -> DataFrame:
        """Read an export as strings, adding the ``split_by`` partition columns parsed from the file path."""
        reader = self.spark.read.options(
            **CSV_OPTIONS, multiLine=True, recursiveFileLookup=True
        )
        partition_exprs = (
            f"regexp_extract(_metadata.file_path, '.*/{name}=([^/]*)/', 1) AS {name}"
            for name in split_by
        )
        return reader.csv(f"{self.folder}/{export_name}").selectExpr(
            "*", *partition_exprs
        )


def _write_partitioned_csv(
    df: DataFrame, partition_columns: Sequence[str], path: str
) -> None:
    """Append files as a partitioned CSV write would. Rows must be sorted by ``partition_columns`` within each task."""
    spark = df.sparkSession
    data_columns = [name for name in df.columns if name not in partition_columns]
    storage = Storage(spark, path)
    options = {name: str(value) for name, value in CSV_OPTIONS.items()}
    storage.create_folder(path)
    (header,) = (
        spark.range(0, 1, 1, 1)
        .select(F.to_csv(F.struct(*map(F.lit, data_columns)), options))
        .first()
    )
    partition_folders = (
        F.concat(F.lit(f"{name}="), name) for name in partition_columns
    )
    file_name = F.format_string(f"part-%05d-{uuid.uuid4()}.csv", F.spark_partition_id())
    target = F.concat_ws(
        "/", F.lit(storage.qualified(path)), *partition_folders, file_name
    )
    line = F.make_valid_utf8(
        F.to_csv(F.struct(*(f"`{name}`" for name in data_columns)), options)
    )
    write_lines(df.select(target.alias("target"), line.alias("line")), header)


@contextmanager
def publish_delivery(spark: SparkSession, root: str, name: str) -> Iterator[Delivery]:
    """Yield a new version of the delivery ``name``, and commit it if the block exits without an error."""
    if not DELIVERY_NAME_PATTERN.fullmatch(name):
        raise ValueError(
            f"{name!r} is not a valid delivery name: it must match {DELIVERY_NAME_PATTERN.pattern}"
        )
    with Layer(spark, f"{root}/{name}").change(from_scratch=True) as transaction:
        yield Delivery(spark, transaction.folder)


def get_current_delivery(spark: SparkSession, root: str, name: str) -> Delivery | None:
    """Return the latest committed version of a delivery, or ``None`` if there is none."""
    folder = Layer(spark, f"{root}/{name}").current().folder
    return Delivery(spark, folder) if folder else None
