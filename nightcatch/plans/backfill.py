"""Backfill updated correction rules into already published layers, and record a change log for analysts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nightcatch.cleaning.changes import changed_rows
from nightcatch.cleaning.layer import update_silver
from nightcatch.gold.layer import STANDARD_TRANSFORMS, rebuild_gold
from nightcatch.gold.publish import publish
from nightcatch.session import get_size_limit
from nightcatch.sources.lake import Lake
from nightcatch.sources.sql_files import SqlFolder
from nightcatch.sources.workspace import scratch_space

CHANGE_LIST_TABLE = "change_list"
_CHANGE_SCHEMA = "silver_version int, form string, change string, file_name string, field_values array<string>"


def backfill(
    lake: Lake,
    rules: DataFrame,
    transforms: SqlFolder = STANDARD_TRANSFORMS,
    database: str | None = None,
    *,
    strict: bool = False,
    rejects: bool = False,
) -> DataFrame:
    """Apply the rules to silver, gold and stable, and return the full change log from :func:`read_change_list`.

    Affected records are reprocessed from the immutable bronze layer, so rules can be added, edited or removed.
    Indirect effects, such as a previously suppressed record reappearing, are logged like any other change.

    The baseline silver version is checkpointed first, and each later step checks layer metadata to decide whether it
    needs to run. An interrupted backfill therefore resumes to the same result, and reapplying the same rules is idempotent.
    """
    if "compare_with" not in lake.changes.current().notes:
        with lake.changes.change() as txn:
            txn.notes["compare_with"] = lake.silver.current().number
    silver = update_silver(lake, rules)
    with scratch_space(lake.spark), lake.changes.change() as txn:
        baseline = lake.silver.version(txn.notes.pop("compare_with"))
        txn.declare(CHANGE_LIST_TABLE, StructType.fromDDL(_CHANGE_SCHEMA))
        if baseline.number != silver.number:
            changes_df = changed_rows(baseline.forms(), silver.forms())
            txn.append(
                CHANGE_LIST_TABLE,
                changes_df.withColumn("silver_version", F.lit(silver.number)),
            )
            txn.compact(get_size_limit(lake.spark, "uncompactedBatches"))
    if lake.gold.current().notes.get("silver") != silver.number:
        rebuild_gold(lake, transforms, strict=strict, rejects=rejects)
    if lake.stable.current().notes.get("gold") != lake.gold.current().number:
        publish(lake, database)
    return read_change_list(lake)


def read_change_list(lake: Lake) -> DataFrame:
    """Return the changes from all backfills, each with the resulting ``silver_version``."""
    return lake.changes.current().read(
        CHANGE_LIST_TABLE, StructType.fromDDL(_CHANGE_SCHEMA)
    )
