"""Per-group date operators. Windows run over distinct days only, so the date range bounds their size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightcatch.operators.lookups import lookup_join


def sessionize_days(
    days_df: DataFrame, group_cols: Sequence[str], max_gap: int
) -> DataFrame:
    """Group days into sessions (spells), starting a new one more than ``max_gap`` days after the previous day.

    Args:
        days_df: One row per group and ``day``.

    Returns:
        The input rows with 1-based ``spell`` and ``day_in_spell``, and the session's ``first_day`` and ``last_day``.
    """
    day_window = Window.partitionBy(*group_cols).orderBy("day")
    session_window = Window.partitionBy(*group_cols, "spell")
    is_same_session = F.datediff("day", F.lag("day").over(day_window)) <= max_gap
    return (
        days_df.withColumn("_starts", F.when(is_same_session, 0).otherwise(1))
        .withColumn("spell", F.sum("_starts").over(day_window).cast("int"))
        .withColumns(
            {
                "day_in_spell": F.row_number().over(session_window.orderBy("day")),
                "first_day": F.min("day").over(session_window),
                "last_day": F.max("day").over(session_window),
            }
        )
        .drop("_starts")
    )


def filter_earliest_days(
    df: DataFrame, group_cols: Sequence[str], num_days: int
) -> DataFrame:
    """Return the rows on the ``num_days`` earliest distinct values of ``day`` in each group.

    Rows with a null ``day`` or a null group column are dropped.
    """
    earliest_days_df = (
        df.where("day IS NOT NULL")
        .select(*group_cols, "day")
        .distinct()
        .withColumn(
            "_rank", F.row_number().over(Window.partitionBy(*group_cols).orderBy("day"))
        )
        .where(f"_rank <= {int(num_days)}")
    )
    return lookup_join(df, earliest_days_df, [*group_cols, "day"], "left_semi")


def absences_by_week(
    df: DataFrame, group_cols: Sequence[str], member_col: str
) -> DataFrame:
    """Return one row per member and ``day`` on which the group has records but the member has none.

    Only ISO weeks in which the member appears are considered. Each week is encoded as a 7-bit mask, which avoids a
    cross join of members and days.
    """
    week_key = [*group_cols, "_monday"]
    presence_df = (
        df.where(f"day IS NOT NULL AND {member_col} IS NOT NULL")
        .groupBy(
            *group_cols, member_col, F.expr("date_sub(day, weekday(day)) AS _monday")
        )
        .agg(F.expr("bit_or(shiftleft(1, weekday(day))) AS _present"))
    )
    return (
        lookup_join(
            presence_df,
            presence_df.groupBy(*week_key).agg(F.bit_or("_present").alias("_due")),
            week_key,
            nulls_match=True,
        )
        .where("_present != _due")
        .selectExpr("*", "explode(sequence(0, 6)) AS _weekday")
        .where("bit_get(_due ^ _present, _weekday) = 1")
        .selectExpr(*group_cols, member_col, "date_add(_monday, _weekday) AS day")
    )
