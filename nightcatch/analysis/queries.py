"""Analysis queries that run against a study folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nightcatch.analysis import baselines, exposure, nights, species
from nightcatch.cleaning.silver import get_cleaned_form, get_cleaned_forms
from nightcatch.forms import ASSAY, ASSAY_SITE, COLLECTION, HOUSEHOLD, MOSQUITO, PERSON
from nightcatch.gold.layer import typed
from nightcatch.protocol import SEASON_2026, Protocol
from nightcatch.sources.lake import Lake
from nightcatch.sources.layers import Layer
from nightcatch.sources.study import Study
from nightcatch.sources.workspace import materialize, resolve_output_folder


def hourly_biting_rates(
    spark: SparkSession, folder: str, protocol: Protocol = SEASON_2026
) -> DataFrame:
    """Return mosquitoes per landing-catch session by site, location and hour."""
    study = Study(spark, folder)
    silver = get_cleaned_forms(study, COLLECTION, MOSQUITO)
    return exposure.compute_biting_rates(
        silver[COLLECTION], silver[MOSQUITO], study.sites(), protocol
    )


def net_use_exposure(
    spark: SparkSession, folder: str, protocol: Protocol = SEASON_2026
) -> DataFrame:
    """Return bed net use and expected bites per resident, by site and hour."""
    study = Study(spark, folder)
    silver = get_cleaned_forms(study, COLLECTION, MOSQUITO, HOUSEHOLD, PERSON)
    rates = exposure.compute_biting_rates(
        silver[COLLECTION], silver[MOSQUITO], study.sites(), protocol
    )
    return exposure.compute_net_use_exposure(
        silver[HOUSEHOLD], silver[PERSON], rates, study.sites(), protocol
    )


def household_night_table(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write and return a report with one row per household and night, with catch, net and resident counts."""
    study = Study(spark, folder)
    report = nights.household_nights(
        get_cleaned_forms(study, COLLECTION, MOSQUITO, HOUSEHOLD, PERSON), study.sites()
    )
    return Lake(spark, resolve_output_folder(spark, "lake", output)).keep_report(
        nights.NIGHTS_REPORT, report
    )


def species_composition(spark: SparkSession, folder: str) -> DataFrame:
    """Return species shares and per-session rates for each collection method, by site and month, with rollups."""
    study = Study(spark, folder)
    silver = get_cleaned_forms(study, COLLECTION, MOSQUITO)
    return species.compute_species_composition(
        silver[COLLECTION], silver[MOSQUITO], study.sites()
    )


def approx_count_fences(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate quartiles and outlier fences for catch counts, per site and location."""
    return baselines.compute_outlier_fences(
        get_cleaned_form(Study(spark, folder), COLLECTION)
    )


def expected_catch_model(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    protocol: Protocol = SEASON_2026,
) -> DataFrame:
    """Fit the expected-catch model, write its ``factors`` under ``output``, and return observed and expected totals."""
    study = Study(spark, folder)
    catches = baselines.get_valid_landing_catches(
        get_cleaned_form(study, COLLECTION), study.sites(), protocol
    )
    totals = materialize(baselines.catch_totals(catches))
    with Layer(spark, resolve_output_folder(spark, "catch-model", output)).change(
        from_scratch=True
    ) as model:
        model.replace("factors", baselines.fit_factors(totals))
    return baselines.with_expected_catch(totals, model.read("factors")).selectExpr(
        *totals.columns, "records * usual_catch AS expected"
    )


def unusual_catches(
    spark: SparkSession, folder: str, protocol: Protocol = SEASON_2026
) -> DataFrame:
    """Return landing catches far above the seasonal baseline, which also applies to households new to the study."""
    study = Study(spark, folder)
    catches = materialize(
        baselines.get_valid_landing_catches(
            get_cleaned_form(study, COLLECTION), study.sites(), protocol
        )
    )
    factors = baselines.fit_factors(
        baselines.catch_totals(baselines.drop_extreme_outliers(catches))
    )
    return baselines.find_anomalous_catches(catches, materialize(factors))
