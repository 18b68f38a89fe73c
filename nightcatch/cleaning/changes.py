"""Diff two versions of silver into a change feed that transforms one into the other."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightcatch.forms import Form
from nightcatch.functions.text import any_blank_sql, sql_literal
from nightcatch.operators.frames import union_all
from nightcatch.operators.lookups import lookup_join
from nightcatch.operators.pairs import repeat_rows
from nightcatch.operators.sieve import BloomFilter
from nightcatch.sources.workspace import materialize, materialize_with_metrics

CHANGE_COLUMNS = ("form", "change", "file_name", "field_values")
_ROW_COLUMNS = ("form", "file_name", "field_values")


def changed_rows(
    before: Mapping[Form, DataFrame], after: Mapping[Form, DataFrame]
) -> DataFrame:
    """Return the multiset difference of two versions in both directions, comparing file name and declared columns.

    If a complete physical key has differing rows in both versions, their ``change`` is 'update_before' and
    'update_after'; otherwise it is 'delete' or 'insert'. Most rows are unchanged, so only their digests are shuffled.
    """
    rows = union_all(
        _to_signed_rows(form, df, sign)
        for forms, sign in ((before, -1), (after, 1))
        for form, df in forms.items()
    )
    net_counts = rows.groupBy("digest").agg(F.sum("sign").alias("net"))
    changed_digests, (count,) = materialize_with_metrics(
        net_counts.where("net != 0").select("digest"), "count(*)"
    )
    candidates = BloomFilter.of(changed_digests, ["digest"], count).catch(
        rows, ["digest"]
    )
    diff_df = materialize(
        candidates.groupBy(*_ROW_COLUMNS, "key")
        .agg(F.sum("sign").alias("net"))
        .where("net != 0")
    )
    update_flags = diff_df.groupBy("form", "key").agg(
        F.expr("min(net) < 0 AND max(net) > 0 AS updated")
    )
    change = "IF(updated, IF(net < 0, 'update_before', 'update_after'), IF(net < 0, 'delete', 'insert')) AS change"
    changes_df = lookup_join(diff_df, update_flags, ["form", "key"]).selectExpr(
        *_ROW_COLUMNS, change, "abs(net) AS copies"
    )
    return repeat_rows(changes_df, "copies").select(*CHANGE_COLUMNS)


def _to_signed_rows(form: Form, rows: DataFrame, sign: int) -> DataFrame:
    values = f"array({', '.join(form.declared)})"
    return rows.selectExpr(
        f"{sql_literal(form.name)} AS form",
        "file_name",
        f"{values} AS field_values",
        f"IF({any_blank_sql(form.physical_key)}, NULL, array({', '.join(form.physical_key)})) AS key",
        f"unhex(sha1(to_json(array({sql_literal(form.name)}, file_name) || {values}))) AS digest",
        f"{sign} AS sign",
    )
