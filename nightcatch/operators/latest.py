"""Latest-wins deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightcatch.functions.text import any_blank_sql
from nightcatch.operators.sieve import BloomFilter


def keep_latest(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    *,
    identity: str | None = None,
    within: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate by key, keeping the highest-ranking row.

    Spark drops lower-ranking rows within each task before the shuffle, so a key with millions of duplicates shuffles
    only one row per task. Rows with a blank key column are not deduplicated by key: they are kept and spread across tasks.

    Args:
        key: String columns, compared exactly.
        order_by: SQL expressions, compared in order, descending with nulls last. Remaining ties are broken by the
            greatest full row, so the result does not depend on input order.
        identity: A column that distinguishes rows with a blank key, dropped from the output. By default such rows
            are compared on all columns, so exact duplicates are removed.
        within: Additional columns that must match for rows to count as duplicates.
    """
    partition_cols = [*key, *within]
    output_cols = [column for column in df.columns if column != identity]
    # Pack the other columns into one struct in sort order, which Spark can copy as a unit and sort by directly.
    sort_exprs = [
        expr if expr in output_cols else f"{expr} AS _rank{i}"
        for i, expr in enumerate(order_by)
    ]
    struct_fields = ", ".join(
        expr
        for expr in dict.fromkeys([*sort_exprs, *output_cols])
        if expr not in partition_cols
    )
    blank_key_expr = f"IF({any_blank_sql(key)}, {identity or '_row'}, NULL)"
    partition_by = ", ".join([*partition_cols, blank_key_expr])
    return (
        df.selectExpr(
            *partition_cols,
            *([identity] if identity else []),
            f"struct({struct_fields}) AS _row",
        )
        .selectExpr(
            *partition_cols,
            "_row",
            f"row_number() OVER (PARTITION BY {partition_by} ORDER BY _row DESC) AS _place",
        )
        .where("_place = 1")
        .selectExpr(
            *(
                column if column in partition_cols else f"_row.{column}"
                for column in output_cols
            )
        )
    )


def prefilter_latest(
    df: DataFrame, key: Sequence[str], time_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return the rows that still need :func:`keep_latest`, and the rows it is guaranteed to keep.

    Only keys and timestamps are shuffled. A duplicate is dropped if it is absent from a Bloom filter of each key's
    latest timestamp, which is safe because the filter has no false negatives. Ties, rows with a blank key column and
    the few older duplicates that pass as false positives are left for exact deduplication.

    Args:
        time_col: The first column of the sort order.
    """
    flagged_df = BloomFilter.of_repeats(df, key).mark(df, key, "_copied")
    latest_times_df = (
        flagged_df.where("_copied").groupBy(*key).agg(F.max(time_col).alias(time_col))
    )
    flagged_df = BloomFilter.of_computed(latest_times_df, [*key, time_col]).mark(
        flagged_df, [*key, time_col], "_latest"
    )
    candidates_df = flagged_df.where(f"NOT _copied OR _latest OR {any_blank_sql(key)}")
    return BloomFilter.of_repeats(candidates_df.where("_copied"), key).split(
        candidates_df.drop("_copied", "_latest"), key
    )
