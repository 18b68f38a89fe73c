"""Helpers for unioning DataFrames and conforming them to a schema."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nightcatch.functions.text import sql_literal


def union_all(dfs: Iterable[DataFrame], *, fill_missing: bool = False) -> DataFrame:
    """Union the DataFrames by column name. With ``fill_missing``, missing columns are filled with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=fill_missing),
        dfs,
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, reorder and cast columns to match ``schema`` exactly. Missing columns are filled with null."""
    existing_cols = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({f'`{field.name}`' if field.name in existing_cols else 'NULL'} AS {field.dataType.simpleString()})"
            f" AS `{field.name}`"
            for field in schema
        )
    )


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    return conform_to_schema(spark.range(1).select().limit(0), schema)


def count_rows(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute ``table_name`` and ``row_count`` for every table, including empty ones, in a single job."""
    names_expr = f"CAST(array({', '.join(map(sql_literal, tables))}) AS ARRAY<STRING>)"
    zero_counts_df = spark.sql(
        f"SELECT explode({names_expr}) AS table_name, 0 AS row_count"
    )
    unit_count_dfs = (
        df.selectExpr(f"{sql_literal(name)} AS table_name", "1 AS row_count")
        for name, df in tables.items()
    )
    return (
        union_all([zero_counts_df, *unit_count_dfs])
        .groupBy("table_name")
        .agg(F.sum("row_count").alias("row_count"))
    )
