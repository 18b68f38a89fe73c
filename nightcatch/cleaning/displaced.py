"""Report the records dropped by logical-key deduplication, each paired with the record that was kept.

If the two differ by more than a correction would explain, they are probably distinct entities that share a barcode,
session or person number, and a rule should assign one of them a new key.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightcatch.cleaning.corrections import Corrections
from nightcatch.cleaning.silver import EDIT_ORDER, get_corrected_records
from nightcatch.forms import APP_COLUMNS, Form
from nightcatch.functions.text import any_blank, sql_literal
from nightcatch.operators.lookups import filter_duplicate_rows
from nightcatch.operators.pairs import all_matches
from nightcatch.sources.workspace import materialize, materialize_union

DISPLACED_REPORT = "displaced_records"

_GROUP_KEY = ["form", "key_values"]
_REPORT_COLUMNS = ("uniqueid", "lastmod", "file_name")


def find_displaced_records(
    bronze: Mapping[Form, DataFrame], rules: DataFrame
) -> DataFrame:
    """Return one row per dropped logical-key duplicate, with the kept record's id and the questions that differ.

    Values are taken after corrections but before defaults and renumbering. Only rows with duplicate keys are shuffled.
    The duplicates of a skewed key are spread across tasks, with the kept record replicated to each.
    """
    forms = [form for form in bronze if form.logical_key]
    corrections = Corrections.of_forms(forms, rules)
    jobs = [
        lambda form=form: _get_dedup_candidates(bronze[form], corrections[form])
        for form in forms
    ]
    duplicates = filter_duplicate_rows(
        materialize_union(rules.sparkSession, jobs), _GROUP_KEY
    )
    # Rules can make two rows identical, yet only one is kept, so add a surrogate id to tell them apart.
    duplicates = materialize(
        duplicates.withColumn("entry", F.monotonically_increasing_id())
    )
    latest_df = duplicates.groupBy(*_GROUP_KEY).agg(
        F.expr("max(struct(own AS kept, entry AS kept_entry)) AS best")
    )
    pairs = all_matches(duplicates, latest_df.select(*_GROUP_KEY, "best.*"), _GROUP_KEY)
    questions = ", ".join(
        f"{sql_literal(form.name)}, array({', '.join(map(sql_literal, form.questions))})"
        for form in forms
    )
    diff_indices = "filter(sequence(0, size(own.answers) - 1), at -> NOT own.answers[at] <=> kept.answers[at])"
    array_exprs = {
        "fields": f"map({questions})[form]",
        "lost_values": "own.answers",
        "kept_values": "kept.answers",
    }
    return (
        pairs.where("entry != kept_entry")
        .withColumn("differing", F.expr(diff_indices))
        .selectExpr(
            *_GROUP_KEY,
            *(f"own.{name}" for name in _REPORT_COLUMNS),
            *(f"kept.{name} AS kept_{name}" for name in _REPORT_COLUMNS),
            *(
                f"transform(differing, at -> {values}[at]) AS {name}"
                for name, values in array_exprs.items()
            ),
        )
    )


def _get_dedup_candidates(bronze: DataFrame, corrections: Corrections) -> DataFrame:
    """Return the rows to deduplicate by logical key, in a schema shared by all forms. The greatest ``own`` is kept."""
    form = corrections.form
    key, answers, app_values = (
        f"array({', '.join(columns)})"
        for columns in (form.logical_key, form.questions, APP_COLUMNS)
    )
    sort_struct = f"struct({', '.join(EDIT_ORDER)}, {answers} AS answers, {app_values} AS tail, lastmod) AS own"
    candidates = get_corrected_records(bronze, corrections).where(
        ~F.col("excluded") & ~any_blank(form.logical_key)
    )
    return candidates.selectExpr(
        f"{sql_literal(form.name)} AS form", f"{key} AS key_values", sort_struct
    )
