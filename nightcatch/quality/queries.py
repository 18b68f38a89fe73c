"""Data quality jobs that run on a study folder.

Each ``check_*`` function cleans the forms that it needs and returns one row per issue, with its ``record_count``.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightcatch.cleaning.layer import rebuild_silver
from nightcatch.cleaning.silver import get_cleaned_forms, materialize_cleaned_forms
from nightcatch.forms import ASSAY, COLLECTION, FORMS, HOUSEHOLD, MOSQUITO, PERSON, Form
from nightcatch.functions.text import day
from nightcatch.gold.layer import typed
from nightcatch.ingest.warnings import build_upload_warnings
from nightcatch.operators.frames import union_all
from nightcatch.protocol import SEASON_2026, Protocol
from nightcatch.quality import (
    clusters,
    details,
    group_checks,
    link_checks,
    report,
    row_checks,
)
from nightcatch.quality.by_site import SiteResults
from nightcatch.quality.outliers import write_outliers
from nightcatch.quality.report import (
    REPORT_TABLE,
    all_findings,
    issue_report,
    rebuild_report,
    count_issue_records,
)
from nightcatch.quality.row_checks import apply_rules
from nightcatch.quality.scope import DETAIL_COLUMNS, ISSUE_KEY_COLUMNS, Scope
from nightcatch.sources.deliveries import publish_delivery
from nightcatch.sources.lake import Lake
from nightcatch.sources.layers import Version
from nightcatch.sources.study import Study
from nightcatch.sources.workspace import materialize, resolve_output_folder

_CHECKED_FORMS = (COLLECTION, MOSQUITO, ASSAY, HOUSEHOLD, PERSON)


def quality_report(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    protocol: Protocol = SEASON_2026,
) -> DataFrame:
    """Run every check, write the report to the gold layer and return it."""
    return _build_stored_report(Study(spark, folder), output, protocol).read(
        REPORT_TABLE
    )


def quality_summary(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    protocol: Protocol = SEASON_2026,
) -> DataFrame:
    """Write the report and its metrics, and return the number of issues per severity."""
    return _build_stored_report(Study(spark, folder), output, protocol).read(
        "qc_summary"
    )


def issue_messages(
    spark: SparkSession, folder: str, protocol: Protocol = SEASON_2026
) -> DataFrame:
    """Return one message per issue for field staff, listing the invalid values and the sessions to review."""
    scope = _build_stored_scope(spark, folder, FORMS, protocol)
    return report.issue_messages(report.message_findings(scope), scope.enrolled)


def quality_findings(
    spark: SparkSession, folder: str, protocol: Protocol = SEASON_2026
) -> DataFrame:
    """Return the report with one row per issue, household, session and location, so cells stay small for large sites."""
    findings_df = all_findings(_build_stored_scope(spark, folder, FORMS, protocol))
    return findings_df.groupBy(*findings_df.drop("weight").columns).agg(
        F.sum("weight").alias("record_count")
    )


def site_scope(spark: SparkSession, folder: str) -> DataFrame:
    """Count each form's records that are checked under each site, and those not assigned to any site."""
    return _build_scope(spark, folder, FORMS).coverage()


def check_required_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Check for blank required fields."""
    return count_issue_records(
        apply_rules(
            _build_scope(spark, folder, _CHECKED_FORMS),
            row_checks.required_field_rules(),
        )
    )


def check_code_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Check for values outside their code list, including site codes and hourly observation codes."""
    scope = _build_scope(spark, folder, _CHECKED_FORMS)
    return count_issue_records(
        [
            *apply_rules(scope, row_checks.code_list_rules()),
            *link_checks.flag_unknown_site_codes(scope),
        ]
    )


def check_value_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Check for negative catch counts and out-of-range numbers of rooms, nets, residents and years."""
    return count_issue_records(
        apply_rules(
            _build_scope(spark, folder, [COLLECTION, HOUSEHOLD, PERSON]),
            row_checks.value_range_rules(),
        )
    )


def check_id_formats(spark: SparkSession, folder: str) -> DataFrame:
    """Check for malformed session IDs, barcodes and household IDs."""
    return count_issue_records(
        apply_rules(
            _build_scope(spark, folder, [COLLECTION, MOSQUITO, HOUSEHOLD]),
            row_checks.id_format_rules(),
        )
    )


def check_dates_durations(
    spark: SparkSession, folder: str, protocol: Protocol = SEASON_2026
) -> DataFrame:
    """Check for dates outside the study period to date, and for durations that are negative or too long."""
    scope = _build_scope(spark, folder, [COLLECTION, MOSQUITO, HOUSEHOLD], protocol)
    return count_issue_records(
        apply_rules(scope, row_checks.date_and_duration_rules(protocol))
    )


def check_collection_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Check for mosquitoes recorded outside collection hours."""
    return count_issue_records(
        apply_rules(
            _build_scope(spark, folder, [COLLECTION, MOSQUITO, HOUSEHOLD]),
            row_checks.collection_hour_rules(),
        )
    )


def check_assay_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Check for insecticide assays with inconsistent counts and percentages."""
    return count_issue_records(
        apply_rules(
            _build_scope(spark, folder, [ASSAY]), row_checks.assay_consistency_rules()
        )
    )


def check_observation_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Check for residents whose hourly observations are incomplete or implausible."""
    return count_issue_records(
        apply_rules(
            _build_scope(spark, folder, [HOUSEHOLD, PERSON]),
            row_checks.observation_pattern_rules(),
        )
    )


def check_sparse_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Check for columns that are null in most of a site's records."""
    return count_issue_records(
        group_checks.flag_sparse_columns(
            _build_scope(spark, folder, [COLLECTION, MOSQUITO, HOUSEHOLD])
        )
    )


def check_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Check for IDs and business keys that are still duplicated within a site after cleaning."""
    return count_issue_records(
        group_checks.flag_duplicate_keys(
            _build_stored_scope(spark, folder, _CHECKED_FORMS)
        )
    )


def check_low_volume_files(spark: SparkSession, folder: str) -> DataFrame:
    """Check for archives that contribute only one or two of a site's collections."""
    return count_issue_records(
        group_checks.flag_low_volume_files(_build_scope(spark, folder, [COLLECTION]))
    )


def check_missing_nights(spark: SparkSession, folder: str) -> DataFrame:
    """Check for households that were visited in a week but are missing a collection, grouped by ``night``."""
    return count_issue_records(
        group_checks.flag_missing_nights(_build_scope(spark, folder, [COLLECTION])),
        "date(qualifier) AS night",
    )


def check_count_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Check for catch counts that are unusually high for their household, grouped by ``location``."""
    return count_issue_records(
        group_checks.count_outliers(_build_scope(spark, folder, [COLLECTION])),
        "qualifier AS location",
    )


def check_sleeprooms_vary(spark: SparkSession, folder: str) -> DataFrame:
    """Check for households whose number of sleeping rooms changes between visits."""
    return count_issue_records(
        group_checks.flag_varying_sleeprooms(_build_scope(spark, folder, [HOUSEHOLD]))
    )


def check_person_numbering(spark: SparkSession, folder: str) -> DataFrame:
    """Check for household nights whose persons are not numbered sequentially from 1 to n."""
    return count_issue_records(
        group_checks.flag_person_numbering(
            _build_stored_scope(spark, folder, [HOUSEHOLD, PERSON])
        )
    )


def check_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Check for mosquitoes, insecticide assays and persons without a parent record."""
    return count_issue_records(
        link_checks.flag_orphans(_build_scope(spark, folder, FORMS))
    )


def check_parent_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Check for mosquitoes whose location or household is null or differs from their parent collection's."""
    return count_issue_records(
        link_checks.flag_parent_mismatches(
            _build_scope(spark, folder, [COLLECTION, MOSQUITO])
        )
    )


def check_child_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Check for collections whose declared female count differs from their number of mosquito records."""
    return count_issue_records(
        link_checks.flag_child_count_mismatches(
            _build_scope(spark, folder, [COLLECTION, MOSQUITO])
        )
    )


def check_household_vs_persons(spark: SparkSession, folder: str) -> DataFrame:
    """Check for household nights whose resident or net counts are inconsistent with their person records."""
    return count_issue_records(
        link_checks.flag_household_person_mismatches(
            _build_stored_scope(spark, folder, [HOUSEHOLD, PERSON])
        )
    )


def stale_records(
    spark: SparkSession, folder: str, protocol: Protocol = SEASON_2026
) -> DataFrame:
    """Return the count and oldest date of stale collections and household nights, per form and site."""
    record_dates_df = union_all(
        df.select(
            F.lit(form.name).alias("form"),
            "mrccode",
            day(form.date_column).alias("day"),
        )
        for form, df in get_cleaned_forms(
            Study(spark, folder), COLLECTION, HOUSEHOLD
        ).items()
    )
    return (
        record_dates_df.where(
            f"mrccode IS NOT NULL AND day < DATE '{protocol.as_of - timedelta(protocol.stale_after_days)}'"
        )
        .groupBy("form", "mrccode")
        .agg(F.count("*").alias("record_count"), F.min("day").alias("oldest_day"))
    )


def detail_count_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Return the collections whose declared female count differs from their number of mosquito records."""
    scope = _build_scope(spark, folder, [COLLECTION, MOSQUITO])
    return details.count_mismatches(
        scope.silver[COLLECTION], scope.silver[MOSQUITO], scope.enrolled
    )


def detail_count_outliers(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish a message per outlier issue, and return the underlying collections with their household's upper fence."""
    scope = _build_scope(spark, folder, [COLLECTION])
    with publish_delivery(
        spark, resolve_output_folder(spark, "deliveries", output), "count_outliers"
    ) as delivery:
        return write_outliers(delivery, scope.silver[COLLECTION], scope.enrolled)


def detail_mismatch_mosquitoes(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the mosquito records of collections with a count mismatch, partitioned by site, and return them."""
    scope = _build_stored_scope(spark, folder, [COLLECTION, MOSQUITO])
    mosquitoes_df = typed(MOSQUITO, scope.silver[MOSQUITO])
    mismatches_df = materialize(
        details.mismatch_mosquitoes(
            scope.silver[COLLECTION], mosquitoes_df, scope.enrolled
        )
    )
    with publish_delivery(
        spark, resolve_output_folder(spark, "deliveries", output), "mismatch_mosquitoes"
    ) as delivery:
        sort_cols = ["session_id", F.asc_nulls_last("mosquito_number")]
        delivery.write(
            "sites",
            mismatches_df,
            split_by={"site_code": "mrccode"},
            order_by=sort_cols,
            for_spreadsheets=True,
        )
    return mismatches_df


def detail_duplicate_households(spark: SparkSession, folder: str) -> DataFrame:
    """Return the household nights that were entered more than once."""
    scope = _build_scope(spark, folder, [HOUSEHOLD])
    return details.duplicate_households(scope.silver[HOUSEHOLD], scope.enrolled)


def detail_person_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the household nights whose number of person records differs from the declared resident count."""
    scope = _build_scope(spark, folder, [HOUSEHOLD, PERSON])
    return details.person_count_mismatches(
        scope.silver[HOUSEHOLD], scope.silver[PERSON], scope.enrolled
    )


def detail_location_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mosquitoes whose location differs from that of a collection in their session."""
    scope = _build_scope(spark, folder, [COLLECTION, MOSQUITO])
    return details.location_mismatches(
        scope.silver[COLLECTION], scope.silver[MOSQUITO], scope.enrolled
    )


def detail_net_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the residents who left their net for one hour, with all of their hourly observations."""
    silver_dfs = materialize_cleaned_forms(Study(spark, folder), HOUSEHOLD, PERSON)
    return details.net_transitions(
        silver_dfs[HOUSEHOLD], typed(PERSON, silver_dfs[PERSON])
    )


def cluster_reports(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    protocol: Protocol = SEASON_2026,
) -> DataFrame:
    """Publish the report split by cluster, and return each cluster's row counts by severity, site and check."""
    scope = _build_stored_scope(spark, folder, FORMS, protocol)
    site_clusters = Study(spark, folder).clusters()
    issues_df = materialize(issue_report(report.report_findings(scope), scope.enrolled))
    with publish_delivery(
        spark,
        resolve_output_folder(spark, "deliveries", output),
        f"cluster_reports_{protocol.as_of}",
    ) as delivery:
        return clusters.write_cluster_reports(delivery, issues_df, site_clusters)


def cluster_detail_bundle(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    protocol: Protocol = SEASON_2026,
) -> DataFrame:
    """Publish a bundle of issues and their underlying records for each cluster, and return every line of the bundles."""
    scope = _build_stored_scope(spark, folder, FORMS, protocol)
    site_clusters = Study(spark, folder).clusters()
    findings_df = all_findings(scope, DETAIL_COLUMNS)
    gold_dfs = {
        form: typed(form, scope.silver[form])
        for form in (COLLECTION, MOSQUITO, HOUSEHOLD, PERSON)
    }
    with publish_delivery(
        spark,
        resolve_output_folder(spark, "deliveries", output),
        f"cluster_bundles_{protocol.as_of}",
    ) as delivery:
        return clusters.write_detail_bundles(
            delivery, findings_df, gold_dfs, scope.enrolled, site_clusters
        )


def unrouted_findings(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    protocol: Protocol = SEASON_2026,
) -> DataFrame:
    """Check all sites and write the findings by site. Return those not routed to any supervisor, with the reason."""
    study = Study(spark, folder)
    lake = Lake.over(study, output, by_site=True)
    rebuild_silver(lake, study.rules())
    unrouted_df = SiteResults(
        lake, study.sites(), study.clusters(), protocol
    ).unrouted_records()
    return unrouted_df.groupBy(
        "reason", "site", *ISSUE_KEY_COLUMNS, *report.LIST_SEPARATORS
    ).agg(F.sum("record_count").alias("record_count"))


def _build_scope(
    spark: SparkSession,
    folder: str,
    forms: Iterable[Form],
    protocol: Protocol = SEASON_2026,
) -> Scope:
    study = Study(spark, folder)
    return Scope(get_cleaned_forms(study, *forms), study.sites(), protocol)


def _build_stored_scope(
    spark: SparkSession,
    folder: str,
    forms: Iterable[Form],
    protocol: Protocol = SEASON_2026,
) -> Scope:
    study = Study(spark, folder)
    return Scope(materialize_cleaned_forms(study, *forms), study.sites(), protocol)


def _build_stored_report(
    study: Study, output: str | None, protocol: Protocol
) -> Version:
    lake = Lake.over(study, output)
    rebuild_silver(lake, study.rules())
    return rebuild_report(lake, study.sites(), protocol)
