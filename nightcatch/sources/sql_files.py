"""Load and run user-editable SQL files. Each file holds one query that defines the table of the same name."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from functools import partial
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame, SparkSession

from nightcatch.sources.layers import validate_table_name
from nightcatch.sources.storage import Storage

# A path accessible to Spark, or a package resource folder (the package may be distributed as a ZIP).
SqlFolder = str | Traversable

_TRAILING_SEMICOLON_PATTERN = re.compile(r";(?:\s|--.*+)*+\Z")


def read_sql_files(spark: SparkSession, folder: SqlFolder) -> dict[str, str]:
    """Return the contents of each ``NAME.sql`` file in the folder, keyed and sorted by name."""
    if isinstance(folder, str):
        storage = Storage(spark, folder)
        readers = {
            name: partial(storage.read_text, f"{folder}/{name}")
            for name in storage.names(folder)
        }
    else:
        readers = {
            file.name: partial(file.read_text, encoding="utf-8")
            for file in folder.iterdir()
        }
    return {
        validate_table_name(name.removesuffix(".sql")): readers[name]()
        for name in sorted(readers)
        if name.endswith(".sql")
    }


def run_query(
    spark: SparkSession,
    query: str,
    table_factories: Mapping[str, Callable[[], DataFrame]],
) -> DataFrame:
    """Run a query with the keys of ``table_factories`` available as table names.

    Only tables mentioned in the query are built. They are bound as CTEs scoped to this query, so they neither
    conflict with nor replace the session's views.
    """
    tokens = set(re.findall(r"\w+", query.lower()))
    referenced_dfs = {
        name: factory() for name, factory in table_factories.items() if name in tokens
    }
    query = _TRAILING_SEMICOLON_PATTERN.sub("", query)
    if not referenced_dfs:
        return spark.sql(query)
    ctes = ", ".join(f"{name} AS (FROM {{{name}}})" for name in referenced_dfs)
    escaped_query = query.replace("{", "{{").replace("}", "}}")
    return spark.sql(f"WITH {ctes} SELECT * FROM ({escaped_query}\n)", **referenced_dfs)
