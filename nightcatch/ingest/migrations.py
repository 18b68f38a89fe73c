"""Migrate tables written with an older form schema to the current schema."""

from __future__ import annotations

from pyspark.sql.types import StructType

from nightcatch.forms import FORMS
from nightcatch.sources.layers import Layer

MIGRATIONS_TABLE = "migrations"


def add_missing_columns(layer: Layer, table: str, schema: StructType) -> bool:
    """Add missing ``schema`` columns to a table, creating it empty if it is absent. Return whether anything changed.

    No data is rewritten, because columns missing from a Parquet file are read as null. Existing columns that are not
    in ``schema`` are kept at the end. The migration is recorded in the version that applies it and is not reapplied.
    """
    current = layer.current()
    existing_schema = current.schema(table) if table in current.tables else StructType()
    legacy_fields = [
        field for field in existing_schema if field.name not in schema.names
    ]
    if type_conflicts := [
        field.name
        for field in existing_schema
        if field not in legacy_fields and field.dataType != schema[field.name].dataType
    ]:
        raise ValueError(
            f"Table {table} holds {type_conflicts} under other types than declared."
        )
    new_columns = [name for name in schema.names if name not in existing_schema.names]
    if not new_columns:
        return False
    with layer.change() as txn:
        txn.declare(table, StructType([*schema, *legacy_fields]))
        txn.notes.setdefault(MIGRATIONS_TABLE, []).append(
            {"table": table, "added": new_columns, "version": txn.number}
        )
    return True


def evolve_form_schemas(layer: Layer) -> None:
    """Add any missing columns to all six form tables of a bronze or silver layer."""
    for form in FORMS:
        add_missing_columns(layer, form.name, form.schema)
