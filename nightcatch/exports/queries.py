"""Export jobs that run on a study folder. Jobs that write a delivery take an ``output`` folder."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from nightcatch.cleaning.layer import rebuild_silver
from nightcatch.cleaning.silver import get_cleaned_form, get_cleaned_forms
from nightcatch.exports import first_nights
from nightcatch.exports.deliver import VisitSelection, deliver_gold, deliver_visits
from nightcatch.exports.steps import tally_species, make_zero_fill_step
from nightcatch.forms import ASSAY_SITE, COLLECTION, HOUSEHOLD, MOSQUITO, PERSON
from nightcatch.gold.layer import rebuild_gold
from nightcatch.ingest.bronze import union_forms
from nightcatch.operators.frames import conform_to_schema
from nightcatch.protocol import SEASON_2026, Protocol
from nightcatch.sites import read_forms_for_sites
from nightcatch.sources.deliveries import publish_delivery, escape_formulas
from nightcatch.sources.lake import Lake
from nightcatch.sources.study import Study
from nightcatch.sources.workspace import resolve_output_folder


def export_gold_csv(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    protocol: Protocol = SEASON_2026,
) -> DataFrame:
    """Build the gold layer, export its tables as CSV, and return a summary of each export."""
    study = Study(spark, folder)
    lake = Lake.over(study, output)
    rebuild_silver(lake, study.rules())
    return deliver_gold(rebuild_gold(lake), lake.deliveries, protocol.as_of)


def export_visits(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    protocol: Protocol = SEASON_2026,
    nights: int = 3,
    sites: Sequence[str] | None = None,
) -> DataFrame:
    """Export each household's first ``nights`` at ``sites`` (default: all) and return a summary of each export."""
    study = Study(spark, folder)
    silver = get_cleaned_forms(study, COLLECTION, MOSQUITO, HOUSEHOLD, PERSON)
    root = resolve_output_folder(spark, "deliveries", output)
    name = f"first_{nights}_nights_{protocol.as_of}"
    return deliver_visits(
        silver, study.sites(), VisitSelection(nights, sites), root, name
    ).contents


def export_zero_filled(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    protocol: Protocol = SEASON_2026,
    nights: int = 2,
    sites: Sequence[str] | None = None,
    hours_by_label: Mapping[str, Sequence[int]] | None = None,
) -> DataFrame:
    """Export the first ``nights``, zero-filling hours with no catch, and return the mosquito rows.

    Defaults to the aspiration sites, with the protocol's catch hours as the expected hours for every method.
    """
    study = Study(spark, folder)
    silver = get_cleaned_forms(study, COLLECTION, MOSQUITO, HOUSEHOLD, PERSON)
    selected_sites = study.sites().where("aspiration") if sites is None else sites
    selection = VisitSelection(nights, selected_sites)
    step = make_zero_fill_step(protocol.catch_hours, hours_by_label)
    root = resolve_output_folder(spark, "deliveries", output)
    name = f"zero_filled_{protocol.as_of}"
    return deliver_visits(silver, study.sites(), selection, root, name, step).mosquitoes


def export_partner_tallies(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    protocol: Protocol = SEASON_2026,
    nights: int = 3,
) -> DataFrame:
    """Export the first ``nights`` with one row of species counts per session, and read those rows back."""
    study = Study(spark, folder)
    silver = get_cleaned_forms(study, COLLECTION, MOSQUITO, HOUSEHOLD, PERSON)
    root = resolve_output_folder(spark, "deliveries", output)
    name = f"tallies_{nights}_nights_{protocol.as_of}"
    delivery = deliver_visits(
        silver, study.sites(), VisitSelection(nights), root, name, tally_species
    )
    # Spark reads empty strings in CSV as null.
    return conform_to_schema(
        delivery.mosquito_files(), delivery.mosquitoes.schema
    ).fillna("")


def aspiration_site_records(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Partition silver by site and read only the aspiration sites' collection, household and child records."""
    study = Study(spark, folder)
    silver = rebuild_silver(Lake.over(study, output, by_site=True), study.rules())
    return union_forms(
        read_forms_for_sites(silver, study.sites().where("aspiration")), "file_name"
    )


def export_visits_collections(
    spark: SparkSession, folder: str, nights: int = 3
) -> DataFrame:
    """Return the collections from each household's first ``nights`` per method, recoded for partners."""
    return first_nights.select_first_collections(
        first_nights.drop_internal_columns(
            get_cleaned_form(Study(spark, folder), COLLECTION)
        ),
        nights,
    )


def export_visits_mosquitoes(
    spark: SparkSession, folder: str, nights: int = 3
) -> DataFrame:
    """Return the mosquitoes caught in each household's first ``nights``, recoded for partners."""
    silver = get_cleaned_forms(Study(spark, folder), COLLECTION, MOSQUITO)
    mosquitoes = first_nights.select_mosquitoes_for_collections(
        first_nights.select_first_collections(silver[COLLECTION], nights),
        silver[MOSQUITO],
    )
    return first_nights.drop_internal_columns(mosquitoes).drop("datasource")


def export_visits_households(
    spark: SparkSession, folder: str, nights: int = 3
) -> DataFrame:
    """Return the records from each household's first ``nights`` of observation."""
    return first_nights.select_first_observations(
        get_cleaned_form(Study(spark, folder), HOUSEHOLD), nights
    )


def export_visits_persons(
    spark: SparkSession, folder: str, nights: int = 3
) -> DataFrame:
    """Return the persons observed in each household's first ``nights``."""
    silver = get_cleaned_forms(Study(spark, folder), HOUSEHOLD, PERSON)
    return first_nights.select_persons_for_households(
        first_nights.select_first_observations(silver[HOUSEHOLD], nights),
        silver[PERSON],
    )


def partial_households(spark: SparkSession, folder: str, nights: int = 3) -> DataFrame:
    """Return the households with fewer exported nights than their site's maximum."""
    collections = export_visits_collections(spark, folder, nights)
    return first_nights.find_partial_households(
        collections, Study(spark, folder).sites()
    )


def csv_formula_guard(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export the raw insecticide test sites, escaping spreadsheet formulas because place names are free text."""
    assay_sites = (
        Study(spark, folder).raw(ASSAY_SITE).select(*ASSAY_SITE.questions, "uniqueid")
    )
    with publish_delivery(
        spark, resolve_output_folder(spark, "deliveries", output), "test_sites"
    ) as delivery:
        delivery.write(f"{ASSAY_SITE.name}.csv", assay_sites, for_spreadsheets=True)
    return escape_formulas(assay_sites)
