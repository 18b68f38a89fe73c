"""Publish gold to the stable layer, which is updated only after an entire run succeeds."""

from __future__ import annotations

from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from nightcatch.forms import FORMS_BY_NAME
from nightcatch.functions.text import sql_literal
from nightcatch.sources.lake import Lake
from nightcatch.sources.layers import Version, validate_table_name


def publish(lake: Lake, database: str | None = None) -> Version:
    """Atomically copy all gold tables to the stable layer.

    Args:
        database: If given, also register each table in this Spark catalog database. An existing table has its
            location updated instead of being dropped, so its views and grants keep working. All targets are validated
            first, then the data is written, then the catalog is updated, and the layer is committed last. On any
            error the catalog changes are rolled back.

    Raises:
        ValueError: If a target is not an external table, or its columns are no longer a prefix of the gold schema.
            New trailing columns are added automatically.
    """
    spark, gold = lake.spark, lake.gold.current()
    qualified_names = (
        {}
        if database is None
        else {
            name: f"`{validate_table_name(database)}`.`{name}`" for name in gold.tables
        }
    )
    targets = {
        name: _PublishTarget.checked(spark, table, gold.schema(name))
        for name, table in qualified_names.items()
    }
    with ExitStack() as commit_rollback:
        # The inner stack rolls back the catalog before a failed transaction deletes the files it points to.
        with lake.stable.change() as stable, ExitStack() as rollback:
            stable.replace_all(
                {
                    name: _apply_publish_layout(gold, name, lake.by_site)
                    for name in gold.tables
                }
            )
            stable.notes["gold"] = gold.number
            if targets:
                spark.sql(
                    f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {sql_literal(f'{lake.root}/catalog')}"
                )
            for name, target in targets.items():
                target.point_at(*stable.paths(name), rollback)
            for target in targets.values():
                target.add_columns(rollback)
            commit_rollback.push(rollback.pop_all())
        commit_rollback.pop_all()
    return stable


def _apply_publish_layout(gold: Version, name: str, by_site: bool) -> DataFrame:
    """Sort form tables by site and session if ``by_site``, so analysts' SQL filters can skip data via Parquet statistics."""
    df = gold.read(name)
    sort_columns = [
        column
        for column in ("mrccode", "session_id", "uniqueid")
        if column in df.columns
    ]
    return (
        df.orderBy(*sort_columns)
        if by_site and name in FORMS_BY_NAME and "session_id" in sort_columns
        else df
    )


@dataclass(frozen=True)
class _PublishTarget:
    """A catalog table with its target schema (``due``) and, if it exists, its ``published`` schema and location."""

    spark: SparkSession
    table: str
    due: StructType
    published: StructType | None = None
    location: str | None = None

    @classmethod
    def checked(
        cls, spark: SparkSession, table: str, target_schema: StructType
    ) -> _PublishTarget:
        if not spark.catalog.tableExists(table):
            return cls(spark, table, target_schema)
        metadata = {
            row.col_name: row.data_type
            for row in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
        }
        if metadata["Type"] != "EXTERNAL":
            raise ValueError(
                f"{table} exists and is no external table, so it cannot be pointed at published rows."
            )
        published_schema = spark.table(table).schema
        if _get_column_definitions(target_schema)[
            : len(published_schema)
        ] != _get_column_definitions(published_schema):
            raise ValueError(
                f"Gold no longer has the columns of {table}. Drop that table to publish the new ones."
            )
        return cls(spark, table, target_schema, published_schema, metadata["Location"])

    def point_at(self, path: str, rollback: ExitStack) -> None:
        if self.published is None:
            rollback.callback(self._drop)
            self._create(path, self.due)
        else:
            rollback.callback(self._relocate, self.location)
            self._relocate(path)

    def add_columns(self, rollback: ExitStack) -> None:
        if self.published is not None and (
            new_columns := _get_column_definitions(self.due)[len(self.published) :]
        ):
            self.spark.sql(
                f"ALTER TABLE {self.table} ADD COLUMNS ({', '.join(new_columns)})"
            )
            # The catalog cannot drop columns, so roll back by recreating the external table. Its files and views remain.
            rollback.callback(self._create, self.location, self.published)
            rollback.callback(self._drop)

    def _create(self, path: str, schema: StructType) -> None:
        self.spark.catalog.createTable(
            self.table, path=path, source="parquet", schema=schema.toNullable()
        )

    def _relocate(self, path: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.table} SET LOCATION {sql_literal(path)}")

    def _drop(self) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.table}")


def _get_column_definitions(schema: StructType) -> list[str]:
    return [f"`{field.name}` {field.dataType.simpleString()}" for field in schema]
