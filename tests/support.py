"""Helpers for building small test inputs and comparing results. All generated rows are synthetic."""

from __future__ import annotations

import csv
import io
import sqlite3
import zipfile
from collections import Counter
from collections.abc import Callable
from contextlib import closing
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nightcatch.forms import FORMS, Form
from nightcatch.operators.frames import conform_to_schema
from nightcatch.session import with_default_settings
from nightcatch.sources import study
from nightcatch.sources.deliveries import get_current_delivery
from nightcatch.sources.workspace import materialize

LOADED_AT = datetime(2026, 6, 1, tzinfo=timezone.utc)
LINEAGE = {
    "run_uuid": "run",
    "file_name": "field_entomology_1_2026-06-01_08_00.zip",
    "file_path": "landing/1.zip",
    "country": "nowhere",
    "community": "Nowhere Hills",
    "extracted_at": LOADED_AT,
}
SCHEMAS = {
    **{form.name: form.schema for form in FORMS},
    "correction_rules": study.RULES_SCHEMA,
    "study_sites": study.SITES_SCHEMA,
    "site_clusters": study.CLUSTERS_SCHEMA,
    "device_archives": study.ARCHIVES_SCHEMA,
    "run_log": study.RUN_LOG_SCHEMA,
    "row_count_log": study.ROW_COUNT_LOG_SCHEMA,
}


def make_arrow_table(rows: list[dict], schema: StructType | str) -> pa.Table:
    return pa.Table.from_pylist(
        rows,
        to_arrow_schema(
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        ),
    )


def make_df(
    spark: SparkSession, schema: StructType | str, *rows: tuple | dict
) -> DataFrame:
    """Create a DataFrame from tuples or dicts, filling missing columns with null."""
    names = (StructType.fromDDL(schema) if isinstance(schema, str) else schema).names
    return spark.createDataFrame(
        make_arrow_table(
            [row if isinstance(row, dict) else dict(zip(names, row)) for row in rows],
            schema,
        )
    )


def records(spark: SparkSession, form: Form, *rows: dict) -> DataFrame:
    """Create a DataFrame with the form's schema and default lineage values."""
    return make_df(spark, form.schema, *(LINEAGE | row for row in rows))


def make_rule(
    kind: str, form: Form, fixes: dict | None = None, **columns: str | None
) -> dict:
    correct_fields = (
        None
        if fixes is None
        else [{"field": field, "value": value} for field, value in fixes.items()]
    )
    return {
        "kind": kind,
        "form": form.name,
        "correct_fields": correct_fields,
        **columns,
    }


def assign_rule_ids(*rules: dict) -> list[dict]:
    return [{"rule_id": rule_id} | rule for rule_id, rule in enumerate(rules, start=1)]


def make_rules_df(spark: SparkSession, *rules: dict) -> DataFrame:
    return make_df(spark, study.RULES_SCHEMA, *assign_rule_ids(*rules))


def write_study(folder: Path, **tables: list[dict]) -> str:
    """Write a study folder. Tables that are not provided are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        rows = [
            (LINEAGE if isinstance(schema, StructType) else {}) | row
            for row in tables.get(name, [])
        ]
        pq.write_table(make_arrow_table(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def make_sqlite_bytes(**tables: list[dict]) -> bytes:
    """Build a serialized SQLite database. Each table takes its untyped columns from its first row."""
    with closing(sqlite3.connect(":memory:")) as conn:
        conn.execute("CREATE TABLE app_settings (name)")
        for name, rows in tables.items():
            columns = list(rows[0]) if rows else ["uniqueid"]
            conn.execute(f"CREATE TABLE {name} ({', '.join(columns)})")
            conn.executemany(
                f"INSERT INTO {name} VALUES ({', '.join('?' * len(columns))})",
                [list(row.values()) for row in rows],
            )
        conn.commit()
        return conn.serialize()


def make_zip(
    members: dict[str, bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def make_archive(**tables: list[dict]) -> bytes:
    return make_zip({"forms.sqlite": make_sqlite_bytes(**tables)})


def make_archive_name(device: int, day: int = 1, version: str | None = None) -> str:
    return f"field_entomology_{f'v{version}_' if version else ''}{device}_2026-10-{day:02d}_08_00.zip"


def write_files(folder: Path, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def local(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def get_delivery_path(spark: SparkSession, root: Path | str, name: str) -> Path:
    """Return the local path of a delivery's current version."""
    return local(get_current_delivery(spark, str(root), name).folder)


def read_csv_records(folder: Path) -> list[dict]:
    """Read all CSV part files under a folder in path order, without Spark."""
    rows = []
    for part_file in sorted(folder.rglob("part-*")):
        with part_file.open(encoding="utf-8-sig", newline="") as csv_file:
            rows.extend(csv.DictReader(csv_file))
    return rows


def get_stored_bytes(*paths: str) -> int:
    return sum(
        file.stat().st_size for path in paths for file in local(path).rglob("*.parquet")
    )


def measure_bytes_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the bytes read by ``action``, including intermediate files. Disables vectored I/O, which isn't counted."""

    def get_total_bytes_read() -> int:
        return sum(
            stats.getBytesRead()
            for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        )

    with with_default_settings(spark, {"parquet.hadoop.vectored.io.enabled": "false"}):
        bytes_before = get_total_bytes_read()
        action()
        return get_total_bytes_read() - bytes_before


def count_spark_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of Spark jobs triggered by ``action``."""
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    jobs_before = scheduler.numTotalJobs()
    action()
    return scheduler.numTotalJobs() - jobs_before


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Execute the DataFrame and return its total uncompressed shuffle size in bytes."""

    def sum_shuffle_bytes(node) -> int:
        node_type = node.getClass().getSimpleName()
        children = node.children()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_shuffle_bytes(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_shuffle_bytes(node.plan())
        node_bytes = (
            node.metrics().apply("dataSize").value()
            if node_type == "ShuffleExchangeExec"
            else 0
        )
        return node_bytes + sum(
            sum_shuffle_bytes(children.apply(i)) for i in range(children.size())
        )

    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return sum_shuffle_bytes(execution.executedPlan())


def generate_wide_records(
    spark: SparkSession, form: Form, count: int, **columns: str
) -> DataFrame:
    """Materialize form rows with unique IDs and a long string field. ``columns`` are SQL expressions over ``id``."""
    column_exprs = {
        "uniqueid": "'id' || id",
        "starttime": "repeat(sha2(string(id), 512), 4)",
    } | columns
    df = spark.range(count).selectExpr(
        *(f"{expr} AS {name}" for name, expr in column_exprs.items())
    )
    return materialize(conform_to_schema(df, form.schema))


def get_parquet_codecs(*paths: str) -> set[str]:
    """Return the compression codecs of the non-empty Parquet files at or under the given paths."""
    files = (
        file
        for path in map(local, paths)
        for file in (path.rglob("*.parquet") if path.is_dir() else [path])
    )
    return {
        meta.row_group(0).column(0).compression
        for meta in map(pq.read_metadata, files)
        if meta.num_rows
    }


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows as sorted tuples, or as scalars if a single column is requested. Nulls sort first."""
    rows = [tuple(row) for row in df.select(*columns or "*").collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def to_multiset(rows: DataFrame | pa.Table | list[tuple]) -> Counter:
    """Convert rows to a multiset, normalizing values so that Spark, DuckDB and Python results compare equal."""

    def normalize(value):
        if isinstance(value, (list, tuple)):
            return tuple(map(normalize, value))
        if isinstance(value, datetime):
            return value if value.tzinfo else value.replace(tzinfo=timezone.utc)
        return float(f"{value:.12g}") if isinstance(value, float) else value

    rows = rows.toArrow() if isinstance(rows, DataFrame) else rows
    return Counter(
        map(
            normalize,
            (
                zip(*(column.to_pylist() for column in rows.columns))
                if isinstance(rows, pa.Table)
                else rows
            ),
        )
    )


def assert_same_rows(
    actual: DataFrame | pa.Table | list[tuple],
    expected: DataFrame | pa.Table | list[tuple],
) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    extra = list((actual - expected).items())
    missing = list((expected - actual).items())
    assert not (
        extra or missing
    ), f"{len(extra)} surplus: {extra[:3]}\n{len(missing)} missing: {missing[:3]}"


def run_sql(folder: str, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in a study folder."""
    with closing(duckdb.connect()) as conn:
        for name in SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return pa.table(conn.sql(query))


def assert_matches_sql(df: DataFrame, folder: str, query: str) -> None:
    expected = run_sql(folder, query)
    assert df.columns == expected.column_names
    assert_same_rows(df, expected)
