"""Report entered values that fail to cast. Their records remain in gold, with null in place of the value.

The casts are extracted from the SQL files (:mod:`nightcatch.gold.casts`), so the report stays in sync with them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nightcatch.forms import Form
from nightcatch.functions.text import (
    DATE_PATTERN,
    INTEGER_PATTERN,
    day,
    integer,
    is_blank,
    sql_literal,
)
from nightcatch.gold.casts import Cast, extract_casts
from nightcatch.operators.frames import empty_frame, union_all

REJECTS = "cast_rejects"
REJECT_COUNTS = "cast_reject_counts"

_REJECTS_SCHEMA = "form string, uniqueid string, file_name string, field string, raw_value string, reason string"

# Per parser: the pattern of well-formed input, and the reject reason when such input still fails to cast.
_REJECT_REASONS_BY_PARSER = {
    day: (DATE_PATTERN, "impossible_date"),
    integer: (INTEGER_PATTERN, "overflow"),
}


def cast_rejects(
    spark: SparkSession, queries: Mapping[str, str], silver: Mapping[Form, DataFrame]
) -> DataFrame:
    """Return one row per record and field whose non-blank value fails to cast. Only rejected rows are shuffled.

    The ``reason`` is 'impossible_date' or 'overflow' if the value is well-formed, and 'malformed' otherwise. A serial
    number that is duplicated within its session is not a reject if gold renumbers those rows.

    Args:
        queries: The contents of each SQL file, keyed by name.
    """
    casts = extract_casts(spark, queries)
    reject_dfs = [empty_frame(spark, StructType.fromDDL(_REJECTS_SCHEMA))]
    for form, df in silver.items():
        if regular_casts := [cast for cast in casts[form] if not cast.renumbered]:
            reject_dfs.append(
                _find_form_rejects(form, df, regular_casts).select("reject.*")
            )
        for serial_cast in (cast for cast in casts[form] if cast.renumbered):
            grouped = _find_form_rejects(form, df, [serial_cast]).groupBy(
                "session_id", "reject.raw_value"
            )
            counts_df = grouped.agg(
                F.count("*").alias("holders"), F.max("reject").alias("reject")
            )
            reject_dfs.append(counts_df.where("holders = 1").select("reject.*"))
    return union_all(reject_dfs)


def count_rejects(rejects_df: DataFrame) -> DataFrame:
    """Count rejected values by form, field and reason."""
    return rejects_df.groupBy("form", "field", "reason").agg(
        F.count("*").alias("value_count")
    )


def _find_form_rejects(form: Form, df: DataFrame, casts: Sequence[Cast]) -> DataFrame:
    checked_df = df.selectExpr(
        "*", f"inline(array({', '.join(map(_cast_check_sql, casts))}))"
    )
    reject_struct = f"struct({sql_literal(form.name)} AS form, uniqueid, file_name, field, raw_value, reason) AS reject"
    return checked_df.where("reason IS NOT NULL").selectExpr("*", reject_struct)


def _cast_check_sql(cast: Cast) -> str:
    """Build SQL for a struct of ``field``, ``raw_value`` and ``reason``. The reason is null unless the value is rejected."""
    text, reason = cast.text, "'malformed'"
    if cast.reader in _REJECT_REASONS_BY_PARSER:
        pattern, reason_code = _REJECT_REASONS_BY_PARSER[cast.reader]
        reason = f"IF({text} RLIKE r'{pattern}', '{reason_code}', {reason})"
    is_rejected = f"({cast.reader.sql(text)}) IS NULL AND NOT {is_blank.sql(text)}"
    return f"struct({sql_literal(cast.field)} AS field, {text} AS raw_value, IF({is_rejected}, {reason}, NULL) AS reason)"
