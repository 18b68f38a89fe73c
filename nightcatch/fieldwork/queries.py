"""Progress report jobs that run on a study folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nightcatch.cleaning.silver import (
    get_cleaned_form,
    get_cleaned_forms,
    materialize_cleaned_forms,
)
from nightcatch.fieldwork import progress
from nightcatch.fieldwork.progress import CollectionRounds, ObservedRounds
from nightcatch.fieldwork.report import deliver_progress_report, collect_open_items
from nightcatch.forms import COLLECTION, HOUSEHOLD, PERSON
from nightcatch.protocol import SEASON_2026, Protocol
from nightcatch.sources.study import Study
from nightcatch.sources.workspace import resolve_output_folder


def round_status(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    protocol: Protocol = SEASON_2026,
) -> DataFrame:
    """Publish the progress report and return the completion status of each site's collection rounds."""
    study = Study(spark, folder)
    silver = materialize_cleaned_forms(study, COLLECTION, HOUSEHOLD, PERSON)
    return deliver_progress_report(
        silver,
        study.sites(),
        protocol,
        resolve_output_folder(spark, "deliveries", output),
    )


def round_short_counts(
    spark: SparkSession, folder: str, protocol: Protocol = SEASON_2026
) -> DataFrame:
    """Return the nights, locations and observations that are below the household target."""
    study = Study(spark, folder)
    silver = get_cleaned_forms(study, COLLECTION, HOUSEHOLD)
    return ObservedRounds(
        silver[COLLECTION], silver[HOUSEHOLD], study.sites(), protocol
    ).shortfalls()


def round_observation_gaps(
    spark: SparkSession, folder: str, protocol: Protocol = SEASON_2026
) -> DataFrame:
    """Return households with a missing observation, and observations with an incorrect date."""
    study = Study(spark, folder)
    silver = materialize_cleaned_forms(study, COLLECTION, HOUSEHOLD)
    return ObservedRounds(
        silver[COLLECTION], silver[HOUSEHOLD], study.sites(), protocol
    ).observation_gaps()


def round_person_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return household sessions whose person record count differs from the declared count."""
    study = Study(spark, folder)
    silver = get_cleaned_forms(study, HOUSEHOLD, PERSON)
    return progress.find_person_count_mismatches(
        silver[HOUSEHOLD], silver[PERSON], study.sites()
    )


def round_open_items(
    spark: SparkSession, folder: str, protocol: Protocol = SEASON_2026
) -> DataFrame:
    """Return all follow-up items for field teams: shortfalls, observation gaps and person count mismatches."""
    study = Study(spark, folder)
    silver = materialize_cleaned_forms(study, COLLECTION, HOUSEHOLD, PERSON)
    rounds = ObservedRounds(
        silver[COLLECTION], silver[HOUSEHOLD], study.sites(), protocol
    )
    return collect_open_items(rounds, silver[HOUSEHOLD], silver[PERSON], study.sites())


def aspiration_visits(
    spark: SparkSession, folder: str, protocol: Protocol = SEASON_2026
) -> DataFrame:
    """Return each visit to an aspiration site with its household count."""
    study = Study(spark, folder)
    return progress.summarize_aspiration_visits(
        get_cleaned_form(study, COLLECTION), study.sites(), protocol
    )


def sites_behind(
    spark: SparkSession, folder: str, protocol: Protocol = SEASON_2026
) -> DataFrame:
    """Flag sites with fewer collection rounds than the most common round count."""
    study = Study(spark, folder)
    return CollectionRounds(
        get_cleaned_form(study, COLLECTION), study.sites(), protocol
    ).sites_behind()
