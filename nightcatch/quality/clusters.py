"""Split the quality report by cluster of sites and write it as CSV folders for a downstream mailer."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from nightcatch.forms import COLLECTION, HOUR_COLUMNS, HOUSEHOLD, MOSQUITO, PERSON, Form
from nightcatch.functions.text import sql_literal
from nightcatch.operators.frames import union_all
from nightcatch.operators.lookups import lookup_join, semi_join
from nightcatch.quality import details
from nightcatch.quality.report import issue_breakdown, issue_summary
from nightcatch.session import run_concurrently
from nightcatch.sites import with_site_name
from nightcatch.sources.deliveries import Delivery
from nightcatch.sources.workspace import materialize

# Name of the single export in these deliveries, partitioned by cluster and then by section.
CLUSTERS_OUTPUT = "clusters"

_BUNDLE_LINE_COLUMNS = ("check_name", "mrccode", "site")
_BUNDLE_ORDER = ("check_name", "mrccode", "session_id", "mosquito_number")
_PER_SITE_SECTIONS = ("count_mismatch", "count_mismatch_mosquitoes")


def cluster_memberships(clusters: DataFrame) -> DataFrame:
    """Explode clusters that have recipients into one row per site: ``cluster_id``, ``supervisor`` and ``mrccode``."""
    return clusters.where("size(recipients) > 0").selectExpr(
        "cluster_id",
        "coalesce(supervisor, 'Cluster ' || cluster_id) AS supervisor",
        "explode(array_distinct(mrc_codes)) AS mrccode",
    )


def route_to_clusters(rows: DataFrame, clusters: DataFrame) -> DataFrame:
    """Join each row to every cluster that receives reports for its site."""
    return lookup_join(
        rows, cluster_memberships(clusters), ["mrccode"], "inner"
    ).select("cluster_id", "supervisor", *rows.columns)


def write_cluster_reports(
    delivery: Delivery, report: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Write each cluster's report rows (one section per check) and recipients, and return the issue breakdown."""
    issues = route_to_clusters(report.drop("clocation"), clusters).drop("supervisor")
    _write_section(
        delivery, issues, "check_name", ["mrccode", "form", "field", "qualifier"]
    )
    _write_section(
        delivery, _report_recipients(report, clusters), "'recipients'", ["recipient"]
    )
    return route_to_clusters(issue_breakdown(report), clusters)


def write_detail_bundles(
    delivery: Delivery,
    findings: DataFrame,
    gold: Mapping[Form, DataFrame],
    sites: DataFrame,
    clusters: DataFrame,
) -> DataFrame:
    """Write each cluster's issues and affected records, one per row so that no cell contains a list.

    The ``affected_records`` section covers all checks. Five checks also have their own detail listing. The count
    mismatch listing is partitioned by site because each team reviews its own sample tubes. Net transitions with no
    matching household have no cluster, so they are written once, alongside the cluster folders.

    Args:
        findings: Findings from all checks, including all detail columns.

    Returns:
        All bundle rows, with cluster, section, check and site, and the remaining columns as a JSON ``record``.
    """
    sections = build_finding_sections(findings, sites) | build_listing_sections(
        gold, sites
    )
    materialized = dict(
        zip(sections, run_concurrently(delivery.spark, materialize, sections.values()))
    )
    write_sleepers_without_site(delivery, materialized)
    return write_sections(delivery, materialized, clusters)


def write_sections(
    delivery: Delivery, sections: Mapping[str, DataFrame], clusters: DataFrame
) -> DataFrame:
    """Write already materialized sections and return the bundle rows described in :func:`write_detail_bundles`."""
    recipients = _report_recipients(sections["summary"], clusters)
    bundle_dfs = []
    write_tasks = [
        partial(_write_section, delivery, recipients, "'recipients'", ["recipient"])
    ]
    for name, df in sections.items():
        routed_df = route_to_clusters(df, clusters)
        sort_columns = [column for column in _BUNDLE_ORDER if column in df.columns]
        section_df = routed_df.drop("supervisor")
        write_tasks.append(
            partial(
                _write_section,
                delivery,
                section_df,
                sql_literal(name),
                sort_columns,
                by_site=name in _PER_SITE_SECTIONS,
            )
        )
        record_expr = f"to_json(struct({', '.join(df.drop(*_BUNDLE_LINE_COLUMNS).columns)})) AS record"
        bundle_dfs.append(
            routed_df.selectExpr(
                "cluster_id",
                "supervisor",
                f"{sql_literal(name)} AS section",
                *_BUNDLE_LINE_COLUMNS,
                record_expr,
            )
        )
    run_concurrently(delivery.spark, operator.call, write_tasks)
    return union_all(bundle_dfs)


def write_sleepers_without_site(
    delivery: Delivery, sections: Mapping[str, DataFrame]
) -> None:
    """Write the net transitions that have no matching household, and therefore no site or cluster."""
    unassigned_df = sections["net_transitions"].where("mrccode IS NULL")
    delivery.write(
        "net_transitions_without_site.csv", unassigned_df, for_spreadsheets=True
    )


def build_finding_sections(
    findings: DataFrame, sites: DataFrame
) -> dict[str, DataFrame]:
    """Build the bundle sections derived from findings: the issue summary and the affected records."""
    affected_df = with_site_name(
        findings.withColumnRenamed("weight", "record_count"), sites
    )
    return {"summary": issue_summary(findings, sites), "affected_records": affected_df}


def build_listing_sections(
    gold: Mapping[Form, DataFrame], sites: DataFrame
) -> dict[str, DataFrame]:
    """Build the bundle sections that list the full records for a single check."""
    catch_tables = (gold[COLLECTION], gold[MOSQUITO])
    observation_tables = (gold[HOUSEHOLD], gold[PERSON])
    listings = {
        "count_mismatch": ("count_mismatch", details.count_mismatches, catch_tables),
        "count_mismatch_mosquitoes": (
            "count_mismatch",
            details.mismatch_mosquitoes,
            catch_tables,
        ),
        "duplicate_households": (
            "duplicate_hhid_per_date",
            details.duplicate_households,
            [gold[HOUSEHOLD]],
        ),
        "person_counts": (
            "person_count_vs_numpeople",
            details.person_count_mismatches,
            observation_tables,
        ),
        "location_mismatch": (
            "mosquito_clocation_mismatch",
            details.location_mismatches,
            catch_tables,
        ),
        "net_transitions": (
            "obs_transition_net_out_net",
            _transitions_by_hour,
            observation_tables,
        ),
    }

    def build_section(name: str) -> DataFrame:
        check_name, build_listing, tables = listings[name]
        return build_listing(*tables, sites).selectExpr(
            f"{sql_literal(check_name)} AS check_name", "*"
        )

    return dict(
        zip(listings, run_concurrently(sites.sparkSession, build_section, listings))
    )


def _transitions_by_hour(
    households: DataFrame, persons: DataFrame, sites: DataFrame
) -> DataFrame:
    hour_exprs = (
        f"hours[{index}] AS {name}" for index, name in enumerate(HOUR_COLUMNS)
    )
    return with_site_name(
        details.net_transitions(households, persons).selectExpr(
            "* EXCEPT (hours)", *hour_exprs
        ),
        sites,
    )


def _report_recipients(report: DataFrame, clusters: DataFrame) -> DataFrame:
    clusters_with_issues = (
        semi_join(cluster_memberships(clusters), report, ["mrccode"])
        .select("cluster_id", "supervisor")
        .distinct()
    )
    recipients = clusters.selectExpr(
        "cluster_id", "explode(array_distinct(recipients)) AS recipient"
    )
    return clusters_with_issues.join(recipients, "cluster_id")


def _write_section(
    delivery: Delivery,
    rows: DataFrame,
    section: str,
    order_by: Sequence[str],
    *,
    by_site: bool = False,
) -> None:
    partition_exprs = {"cluster": "cluster_id", "section": section} | (
        {"site_code": "mrccode"} if by_site else {}
    )
    delivery.write(
        CLUSTERS_OUTPUT,
        rows,
        split_by=partition_exprs,
        order_by=order_by,
        for_spreadsheets=True,
    )
