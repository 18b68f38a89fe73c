"""Clean a form down to one row per recorded entity, in its latest corrected version.

Tablets repeatedly upload their whole database, and staff sometimes re-enter a record under a different id. Each form
is therefore deduplicated twice, by physical key and by logical key, with corrections applied in between:

1. Apply the session rules, which rename sessions before any rows are compared.
2. Keep the most recently loaded row per physical key. Exact duplicates are dropped even if they have no key.
3. Apply the record rules, which set fields, and the exclusions, which drop rows.
4. Keep the most recently edited row per logical key.
5. Fill questions missing from older app versions with "not applicable", and renumber sessions with an excluded person.

Remaining ties are broken by taking the greatest row, so the result does not depend on input order or partitioning.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightcatch.cleaning.corrections import Corrections
from nightcatch.forms import NOT_APPLICABLE, Form
from nightcatch.functions.text import any_blank_sql, instant, number
from nightcatch.operators.frames import union_all
from nightcatch.operators.latest import keep_latest, prefilter_latest
from nightcatch.operators.lookups import lookup_join
from nightcatch.operators.positions import (
    apply_by_group_size,
    with_distributed_row_number,
)
from nightcatch.operators.sieve import BloomFilter
from nightcatch.session import run_concurrently
from nightcatch.sources.study import Study
from nightcatch.sources.workspace import materialize

# Sort orders that determine the latest row per physical key and per logical key, respectively.
LOAD_ORDER = ("extracted_at", "file_name")
EDIT_ORDER = (instant.sql("lastmod"), *LOAD_ORDER, "uniqueid")

# Lineage columns that no ranking, check or report reads.
ORIGIN_COLUMNS = ("run_uuid", "file_path", "country", "community")


def clean_form(bronze: DataFrame, corrections: Corrections) -> DataFrame:
    """Return the silver rows of a form. This takes two shuffles, or one if the form has no logical key.

    For large tables, only rows that may tie on load time go through the first shuffle, and only possible logical-key
    duplicates go through the second.
    """
    corrections = corrections.suited_to(bronze)
    form = corrections.form
    records = get_corrected_records(bronze, corrections)
    passthrough_dfs = []
    if corrections.sifts and form.logical_key:
        records, unique_df = _split_dedup_candidates(records, form)
        passthrough_dfs.append(unique_df)
    if form.closes_gaps:
        deduped = _deduplicate_and_renumber(
            records,
            form,
            census=corrections.rename_sessions(bronze.select("session_id")),
        )
    elif form.logical_key:
        deduped = keep_latest(
            records.where("NOT excluded"),
            form.logical_key,
            EDIT_ORDER,
            identity="as_loaded",
        )
    else:
        deduped = records.where("NOT excluded")
    fill_exprs = {
        column: f"coalesce({column}, '{NOT_APPLICABLE}') AS {column}"
        for column in form.late_questions
    }
    columns = [fill_exprs.get(column, column) for column in form.columns]
    return union_all(df.selectExpr(*columns) for df in (*passthrough_dfs, deduped))


def get_corrected_records(bronze: DataFrame, corrections: Corrections) -> DataFrame:
    """Apply cleaning steps 1 to 3, flagging rows that match an exclusion as ``excluded`` instead of dropping them."""
    form = corrections.form
    renamed = corrections.rename_sessions(bronze.selectExpr(*form.columns))
    if corrections.sifts:
        tied_df, untied_df = prefilter_latest(renamed, form.physical_key, LOAD_ORDER[0])
        latest_df = untied_df.unionByName(
            materialize(keep_latest(tied_df, form.physical_key, LOAD_ORDER), dense=True)
        )
    else:
        latest_df = keep_latest(renamed, form.physical_key, LOAD_ORDER)
    # Rows without a logical key are all kept, even if rules make them identical, so identify them by their loaded values.
    row_if_keyless = f"IF({any_blank_sql(form.physical_key)}, struct({', '.join(form.columns)}), NULL)"
    row_identity = F.expr(f"struct({', '.join(form.physical_key)}, {row_if_keyless})")
    return corrections.fix_records(latest_df.withColumn("as_loaded", row_identity))


def get_cleaned_forms(study: Study, *forms: Form) -> dict[Form, DataFrame]:
    """Return the silver rows of the given forms for checks and reports, without the ``ORIGIN_COLUMNS``.

    These columns make up a quarter of a row's size and come last in the tie-break order, so they never affect which
    answers are kept. Their values are shuffled only for rows without a key, where they keep distinct rows apart.
    """
    corrections = Corrections.of_forms(forms, study.rules())

    def clean_without_lineage(form: Form) -> DataFrame:
        is_keyless = any_blank_sql(form.physical_key)
        pruned = study.raw(form).withColumns(
            {name: F.expr(f"IF({is_keyless}, {name}, NULL)") for name in ORIGIN_COLUMNS}
        )
        return clean_form(pruned, corrections[form]).drop(*ORIGIN_COLUMNS)

    return dict(zip(forms, run_concurrently(study.spark, clean_without_lineage, forms)))


def get_cleaned_form(study: Study, form: Form) -> DataFrame:
    """Return the result of :func:`get_cleaned_forms` for a single form."""
    return get_cleaned_forms(study, form)[form]


def materialize_cleaned_forms(study: Study, *forms: Form) -> dict[Form, DataFrame]:
    """Materialize the results of :func:`get_cleaned_forms` concurrently, so they can be read repeatedly."""
    materialize_dense = partial(materialize, dense=True)
    return dict(
        zip(
            forms,
            run_concurrently(
                study.spark,
                materialize_dense,
                get_cleaned_forms(study, *forms).values(),
            ),
        )
    )


def _split_dedup_candidates(
    records: DataFrame, form: Form
) -> tuple[DataFrame, DataFrame]:
    """Split corrected records into those that may need deduplication or renumbering and those that pass through."""
    if form.closes_gaps:
        bloom_filter = BloomFilter.of_repeats(
            records, ["session_id"], within=[form.serial_column], also="excluded"
        )
        return bloom_filter.split(records, ["session_id"])
    included_df = records.where("NOT excluded")
    return BloomFilter.of_repeats(included_df, form.logical_key).split(
        included_df, form.logical_key
    )


def _deduplicate_and_renumber(
    records: DataFrame, form: Form, census: DataFrame
) -> DataFrame:
    """Deduplicate, then renumber the rows of each session with an excluded row from 1, preserving their order.

    Excluded rows are deduplicated separately and are dropped only after their session is flagged for renumbering.
    """
    session_key = ["session_id"]
    serial_col = form.serial_column
    tiebreakers = dict.fromkeys([*EDIT_ORDER, *form.columns])
    order = [F.asc_nulls_last("old"), *(F.desc(F.expr(expr)) for expr in tiebreakers)]

    def deduplicate(df: DataFrame) -> DataFrame:
        latest_df = keep_latest(
            df, form.logical_key, EDIT_ORDER, identity="as_loaded", within=["excluded"]
        )
        return latest_df.selectExpr(
            "*",
            f"IF(excluded OR session_id IS NULL, NULL, {number.sql(serial_col)}) AS old",
        )

    def number_regular_sessions(df: DataFrame) -> DataFrame:
        # The logical key includes the session, so deduplication and numbering share one shuffle.
        window = Window.partitionBy(*session_key).orderBy(*order)
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        window_cols = {
            "new": F.row_number().over(window),
            "thinned": F.bool_or("excluded").over(full_window),
        }
        return deduplicate(df.repartition(*session_key)).withColumns(window_cols)

    def number_skewed_sessions(df: DataFrame) -> DataFrame:
        numbered = with_distributed_row_number(
            deduplicate(df), session_key, order, "new"
        )
        return lookup_join(
            numbered,
            numbered.where("excluded")
            .selectExpr(*session_key, "true AS thinned")
            .distinct(),
            session_key,
        )

    flagged = apply_by_group_size(
        records, session_key, number_regular_sessions, number_skewed_sessions, census
    ).where("NOT excluded")
    return flagged.withColumn(
        serial_col,
        F.expr(f"IF(thinned AND old IS NOT NULL, string(new), {serial_col})"),
    )
