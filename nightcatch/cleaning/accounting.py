"""Audit the cleaning step: why rows were removed, and how many rows each manual correction rule matched."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightcatch.cleaning import chains
from nightcatch.cleaning.corrections import Corrections
from nightcatch.forms import Form
from nightcatch.functions.text import any_blank, sql_literal
from nightcatch.operators.frames import union_all
from nightcatch.operators.lookups import lookup_join, semi_join
from nightcatch.operators.sieve import BloomFilter
from nightcatch.sources.workspace import materialize


def reconcile_row_counts(
    bronze: DataFrame, silver: DataFrame, corrections: Corrections
) -> DataFrame:
    """Return one row that breaks a form's ``bronze_rows`` down into four removal reasons and the ``silver_rows``."""
    corrections = corrections.suited_to(bronze)
    totals = corrections.fix_records(
        _count_records_per_key(bronze, corrections)
    ).selectExpr(
        "coalesce(sum(loaded), 0) AS loaded",
        "coalesce(sum(different), 0) AS different",
        "coalesce(sum(records), 0) AS records",
        "coalesce(sum(records) FILTER (WHERE excluded), 0) AS excluded",
    )
    return totals.withColumn(
        "silver_rows", silver.selectExpr("count(*)").scalar()
    ).selectExpr(
        f"{sql_literal(corrections.form.name)} AS form",
        "loaded AS bronze_rows",
        "loaded - different AS exact_duplicates",
        "different - records AS key_duplicates",
        "excluded",
        "records - excluded - silver_rows AS logical_duplicates",
        "silver_rows",
    )


def count_rule_matches(bronze: Mapping[Form, DataFrame], rules: DataFrame) -> DataFrame:
    """Return each rule with ``matched_rows``: the rows it matches when applied in order, even if no value changes."""
    record_rules = rules.where("kind IN ('record', 'exclusion')")
    corrections = Corrections.of_forms(list(bronze), rules)
    records = union_all(
        _count_records_per_key(
            semi_join(
                df, record_rules.where(f"form = {sql_literal(form.name)}"), ["uniqueid"]
            ),
            corrections[form],
        ).selectExpr(f"{sql_literal(form.name)} AS form", "uniqueid", "records")
        for form, df in bronze.items()
    )
    records_per_id = records.groupBy("form", "uniqueid").agg(
        F.sum("records").alias("matched_rows")
    )
    matches = lookup_join(
        record_rules, records_per_id, ["form", "uniqueid"], "inner"
    ).select("rule_id", "matched_rows")
    matches = matches.unionByName(_count_session_rule_matches(bronze, rules))
    return (
        rules.select("rule_id", "kind", "form")
        .join(matches, "rule_id", "left")
        .fillna(0, ["matched_rows"])
    )


def _count_records_per_key(bronze: DataFrame, corrections: Corrections) -> DataFrame:
    """Count the total (``loaded``), distinct (``different``) and deduplicated (``records``) rows per physical key."""
    key = corrections.form.physical_key
    df = corrections.rename_sessions(bronze)
    unique_counts = []
    if corrections.sifts:
        df, unique_df = BloomFilter.of_repeats(df, key).split(df, key)
        unique_counts.append(
            unique_df.selectExpr(
                *key, "1L AS loaded", "1L AS different", "1L AS records"
            )
        )
    grouped_counts = (
        df.groupBy(*corrections.form.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy(*key)
        .agg(F.sum("copies").alias("loaded"), F.count("*").alias("different"))
        .withColumn("records", F.when(any_blank(key), F.col("different")).otherwise(1))
    )
    return union_all([grouped_counts, *unique_counts])


def _count_session_rule_matches(
    bronze: Mapping[Form, DataFrame], rules: DataFrame
) -> DataFrame:
    """Count the rows at each session's first rule, then propagate the counts along the chains by pointer jumping."""
    steps = chains.build_session_steps(rules)
    single_step, *multi_step = chains.expand_transitions(steps)
    session_locations = union_all(
        df.selectExpr(
            f"{sql_literal(form.name)} AS form",
            "session_id",
            (
                "clocation"
                if form in chains.LOCATION_FORMS
                else "string(NULL) AS clocation"
            ),
        )
        for form, df in bronze.items()
        if form in chains.SESSION_FORMS
    )
    first_rules = steps.groupBy("form", F.col("key").alias("session_id")).agg(
        F.min("rule_id").alias("next_rule_id")
    )
    entry_rows = lookup_join(
        session_locations, first_rules, ["form", "session_id"], "inner"
    )
    counts = materialize(
        entry_rows.groupBy("next_rule_id", "clocation").agg(
            F.count("*").alias("visitors")
        )
    )
    join_cond = F.expr(
        f"next_rule_id = at_rule AND {chains.matches_location_sql('ahead', 'clocation')}"
    )
    exprs = (
        "ahead.next_rule_id",
        f"{chains.patched_location_sql('ahead.patch', 'clocation')} AS clocation",
        "visitors",
    )
    for transitions in [single_step, *multi_step[:-1]]:
        hops = [counts]
        for _ in range(chains.JUMP_FACTOR - 1):
            hops.append(
                hops[-1]
                .join(chains.key_transitions_by_rule(transitions), join_cond)
                .selectExpr(*exprs)
            )
        active_df = union_all(hops).where("next_rule_id IS NOT NULL")
        counts = materialize(
            active_df.groupBy("next_rule_id", "clocation").agg(
                F.sum("visitors").alias("visitors")
            )
        )
    matched = counts.join(
        steps,
        F.expr("next_rule_id = rule_id AND (location IS NULL OR location = clocation)"),
    )
    return matched.groupBy("rule_id").agg(F.sum("visitors").alias("matched_rows"))
