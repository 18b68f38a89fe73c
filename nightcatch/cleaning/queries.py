"""Cleaning jobs that run on a study folder. Jobs that write data take an ``output`` folder for their lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nightcatch.cleaning import chains
from nightcatch.cleaning.accounting import reconcile_row_counts, count_rule_matches
from nightcatch.cleaning.corrections import Corrections
from nightcatch.cleaning.displaced import DISPLACED_REPORT, find_displaced_records
from nightcatch.cleaning.layer import rebuild_silver
from nightcatch.cleaning.silver import clean_form
from nightcatch.forms import (
    ASSAY,
    ASSAY_SITE,
    COLLECTION,
    FORMS,
    HOUSEHOLD,
    INDOOR,
    MOSQUITO,
    OUTDOOR,
    PERSON,
    Form,
)
from nightcatch.operators.frames import union_all
from nightcatch.sources.lake import Lake
from nightcatch.sources.study import Study
from nightcatch.sources.workspace import resolve_output_folder


def silver_collection(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write and return the corrected collections, one per session, location and method."""
    return _build_silver_table(spark, folder, COLLECTION, output)


def silver_mosquito(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write and return the corrected mosquito records, one per barcode."""
    return _build_silver_table(spark, folder, MOSQUITO, output)


def silver_household(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write and return the corrected household nights, one per session."""
    return _build_silver_table(spark, folder, HOUSEHOLD, output)


def silver_person(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write and return the corrected person records, renumbered where an exclusion left a gap."""
    return _build_silver_table(spark, folder, PERSON, output)


def silver_pheno_site(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write and return the corrected insecticide test sites, one per id."""
    return _build_silver_table(spark, folder, ASSAY_SITE, output)


def silver_pheno_assay(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write and return the corrected insecticide tests, one per id."""
    return _build_silver_table(spark, folder, ASSAY, output)


def silver_rebuild(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Rebuild the silver layer and return a bronze-to-silver row count reconciliation for each form."""
    study = Study(spark, folder)
    corrections = Corrections.of_forms(FORMS, study.rules())
    silver = rebuild_silver(
        Lake.over(study, output), study.rules(), corrections
    ).forms()
    return union_all(
        reconcile_row_counts(study.raw(form), silver[form], corrections[form])
        for form in FORMS
    )


def correction_rule_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows that each correction or exclusion matches. A count of 0 indicates a mistyped or obsolete rule."""
    study = Study(spark, folder)
    return count_rule_matches({form: study.raw(form) for form in FORMS}, study.rules())


def displaced_records(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write and return each dropped duplicate of a barcode, session or number, with its diff from the kept record."""
    study = Study(spark, folder)
    lake = Lake.over(study, output)
    return lake.keep_report(
        DISPLACED_REPORT,
        find_displaced_records(lake.bronze.current().forms(), study.rules()),
    )


def session_rule_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Return the final id and location of each session in the session rules, per starting location (including none)."""
    resolved = chains.resolve_chains(
        chains.build_session_steps(Study(spark, folder).rules())
    )
    start_locations = (
        f"IF({chains.HAS_LOCATION}, array('{OUTDOOR}', '{INDOOR}', NULL), array(NULL))"
    )
    return (
        resolved.selectExpr("*", f"explode({start_locations}) AS origin")
        .where(chains.matches_location_sql("chain", "origin"))
        .selectExpr(
            "form",
            "key AS session_id",
            "coalesce(origin, 'none') AS start_clocation",
            "IF(chain.rules_applied = 0, key, chain.patch['session_id']) AS final_session_id",
            f"IF({chains.HAS_LOCATION}, {chains.patched_location_sql('chain.patch', 'origin')}, NULL) AS final_clocation",
            "chain.rules_applied",
        )
    )


def _build_silver_table(
    spark: SparkSession, folder: str, form: Form, output: str | None
) -> DataFrame:
    study = Study(spark, folder)
    with Lake(
        spark, resolve_output_folder(spark, "lake", output)
    ).silver.change() as silver:
        silver.replace(
            form.name, clean_form(study.raw(form), Corrections.of(form, study.rules()))
        )
        # The layer no longer derives from a single bronze snapshot, so clear its metadata to force a rebuild next time.
        silver.notes.clear()
    return silver.read(form.name)
