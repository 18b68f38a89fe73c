"""Look at the raw layer before cleaning hides anything: copies, edits, delays and tangled barcodes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightcatch.forms import Form
from nightcatch.functions.text import any_blank, day, is_blank, sql_literal
from nightcatch.operators.components import to_star_edges, connected_components
from nightcatch.operators.lists import smallest_values
from nightcatch.operators.lookups import lookup_join, repeated_keys
from nightcatch.operators.positions import changes
from nightcatch.operators.quantiles import histogram_with_quantiles
from nightcatch.protocol import Protocol
from nightcatch.sources.archives import with_upload_metadata
from nightcatch.sources.workspace import materialize

MAX_EXAMPLES = 5

# Sketches with 2**15 registers estimate distinct values with a standard error of about 0.6 percent.
SKETCH_BITS = 15


def summarize_duplicate_keys(
    form: Form, raw: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Per site, how many complete keys repeat, in how many rows, and the first values of the key's leading column."""
    repeated = repeated_keys(
        raw.where("mrccode IS NOT NULL").where(~any_blank(key)), ["mrccode", *key]
    )
    totals = repeated.groupBy("mrccode").agg(
        F.sum("copies").alias("record_count"), F.count("*").alias("repeated_keys")
    )
    return totals.join(
        smallest_values(repeated, ["mrccode"], key[0], MAX_EXAMPLES, "examples"),
        "mrccode",
    ).selectExpr(
        f"{sql_literal(form.name)} AS form",
        "mrccode",
        f"{sql_literal(key[0])} AS field",
        "record_count",
        "repeated_keys",
        "examples",
    )


def build_edit_history(form: Form, raw: DataFrame) -> DataFrame:
    """One row per field that differs between two successive copies of a record."""
    key = list(form.physical_key)
    answers = f"array({', '.join(form.declared)}) AS answers"
    copies = raw.where(~any_blank(key)).selectExpr(
        *key, "extracted_at", "file_name", answers
    )
    return (
        changes(
            copies, key, ["extracted_at", "file_name", "answers"], "answers", "before"
        )
        .selectExpr("*", "posexplode(answers) AS (place, new_value)")
        .where("new_value IS DISTINCT FROM before[place]")
        .selectExpr(
            f"{sql_literal(form.name)} AS form",
            "uniqueid",
            "clocation" if "clocation" in key else "string(NULL) AS clocation",
            f"array({', '.join(map(sql_literal, form.declared))})[place] AS field",
            "before[place] AS old_value",
            "new_value",
            "file_name",
        )
    )


def compute_first_upload_delays(form: Form, raw: DataFrame) -> DataFrame:
    """Per record, the ``delay`` in days from its date to the first upload that held it."""
    # Counting whole days since 1970 keeps the session's time zone out of it.
    delay = f"int(floor(unix_seconds(uploaded_at) / 86400)) - unix_date({day.sql(form.date_column)})"
    return (
        with_upload_metadata(
            raw.where("mrccode IS NOT NULL").where(~is_blank("uniqueid"))
        )
        .groupBy(F.lit(form.name).alias("form"), "mrccode", "uniqueid")
        .agg(F.expr(f"min({delay}) AS delay"))
    )


def summarize_delays(delays: DataFrame, protocol: Protocol) -> DataFrame:
    """Per form and site, the number of records, the late ones, and the median and longest delay."""
    return (
        histogram_with_quantiles(delays, ["form", "mrccode"], "delay", {"median": 0.5})
        .groupBy("form", "mrccode")
        .agg(
            F.expr("sum(frequency) AS records"),
            F.expr(
                f"sum(IF(delay > {protocol.late_after_days}, frequency, 0)) AS late_records"
            ),
            F.expr("max(median) AS median_delay"),
            F.expr("max(delay) AS max_delay"),
        )
    )


def find_barcode_conflicts(mosquitoes: DataFrame) -> DataFrame:
    """The records that shared barcodes tie into groups, which deduplication by barcode would thin out unnoticed.

    Each holder of a barcode is linked to its first holder only, so a label on a million tubes makes a million
    links and not their pairs.
    """
    pair = ["uniqueid", "mosq_barcode"]
    labels = mosquitoes.where(~any_blank(pair)).select(*pair)
    holders = F.expr("min(uniqueid) AS node"), F.expr(
        "min(uniqueid) < max(uniqueid) AS shared"
    )
    barcodes = materialize(labels.groupBy("mosq_barcode").agg(*holders))
    links = lookup_join(
        labels, barcodes.where("shared"), ["mosq_barcode"], "inner"
    ).distinct()
    # A run of shifted labels is a chain of neighbouring barcodes, so sorting by barcode brings its links together.
    members = connected_components(
        to_star_edges(
            links.orderBy("mosq_barcode", "uniqueid").select("uniqueid", "node")
        )
    )
    groups = (
        members.join(barcodes.groupBy("node").count(), "node", "left")
        .groupBy("component")
        .agg(
            F.expr("min(node) AS group_id"),
            F.expr("count(*) AS group_records"),
            F.expr("sum(count) AS group_barcodes"),
        )
    )
    return (
        lookup_join(members, groups, ["component"], "inner")
        .drop("component")
        .withColumnRenamed("node", "uniqueid")
    )


def profile_columns(form: Form, raw: DataFrame) -> DataFrame:
    """Per declared column, the exact nulls and blanks and an estimate of the distinct values, in one scan."""
    profiles = raw.selectExpr(
        f"array({', '.join(map(_column_profile_sql, form.declared))}) AS profiles"
    )
    return profiles.selectExpr(f"{sql_literal(form.name)} AS form", "inline(profiles)")


def _column_profile_sql(column: str) -> str:
    # Values are hashed before they are sketched, because a sketch ignores empty text.
    sketch = f"hll_sketch_agg(nvl2({column}, xxhash64({column}), NULL), {SKETCH_BITS})"
    return f"""struct(
        {sql_literal(column)} AS field,
        count(*) AS row_count,
        count(*) - count({column}) AS null_count,
        count_if({is_blank.sql(column)}) AS blank_count,
        hll_sketch_estimate({sketch}) AS distinct_estimate
    )"""
