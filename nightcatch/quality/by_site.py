"""Export quality results from a cache partitioned by site, so selected clusters only read their own sites' files.

The checks cannot run per site: a mosquito may have a different site than its collection, and a household may be
entered under two sites. They therefore run once over the whole study, on first request, and the results are cached
by site until the source layer, the site names or the protocol change.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightcatch.forms import FORMS, FORMS_BY_NAME
from nightcatch.operators.lookups import lookup_join, anti_join
from nightcatch.protocol import Protocol
from nightcatch.quality.clusters import (
    build_finding_sections,
    build_listing_sections,
    cluster_memberships,
    write_cluster_reports,
    write_sections,
    write_sleepers_without_site,
)
from nightcatch.quality.report import REPORT_TABLE, all_findings
from nightcatch.quality.scope import DETAIL_COLUMNS, Scope
from nightcatch.session import run_concurrently
from nightcatch.sources.deliveries import publish_delivery
from nightcatch.sources.lake import Lake
from nightcatch.sources.layers import Version
from nightcatch.sources.workspace import materialize, scratch_space

_UNROUTED_REASON_SQL = "CASE WHEN listed THEN 'no_recipients' WHEN mrccode = '' THEN 'no_site' ELSE 'no_cluster' END"


@dataclass(frozen=True)
class SiteResults:
    """A lake's quality results for the enrolled ``sites`` and the ``clusters`` they belong to.

    A delivery covers all clusters, or only those in ``cluster_ids``. In the latter case its name is prefixed with
    ``chosen_`` so that it does not overwrite that day's full delivery.
    """

    lake: Lake
    sites: DataFrame
    clusters: DataFrame
    protocol: Protocol

    def deliver_reports(self, cluster_ids: Sequence[str] | None = None) -> DataFrame:
        """Export the gold quality report split by cluster, and return the row counts for each cluster."""
        clusters, site_filter = self._audience(cluster_ids)
        report = self.lake.gold.current().read(REPORT_TABLE, near=site_filter)
        with publish_delivery(
            self.lake.spark,
            self.lake.deliveries,
            self._name("cluster_reports", cluster_ids),
        ) as delivery:
            return write_cluster_reports(delivery, report, clusters)

    def deliver_bundles(self, cluster_ids: Sequence[str] | None = None) -> DataFrame:
        """Export each cluster's issues with the affected records, and return all bundle rows.

        A full delivery also writes the unrouted records alongside the bundles.
        """
        clusters, site_filter = self._audience(cluster_ids)
        self._with_findings()
        version = self._with_listings()
        sections = {
            name: version.read(name, near=site_filter) for name in version.tables
        }
        with publish_delivery(
            self.lake.spark,
            self.lake.deliveries,
            self._name("cluster_bundles", cluster_ids),
        ) as delivery:
            if cluster_ids is None:
                write_sleepers_without_site(delivery, sections)
                delivery.write(
                    "unrouted_records.csv",
                    self.unrouted_records(),
                    for_spreadsheets=True,
                )
            return write_sections(delivery, sections, clusters)

    def unrouted_records(self) -> DataFrame:
        """Return the affected records of issues that are not routed to any recipient, with a ``reason`` column.

        The reason is 'no_recipients' if the site is only in clusters without recipients, 'no_site' for records checked
        without a site, such as insecticide tests, and 'no_cluster' otherwise.
        """
        version = self._with_findings()
        clustered_sites = self.clusters.selectExpr(
            "explode(mrc_codes) AS mrccode", "true AS listed"
        ).distinct()
        issue_sites = version.read("summary").select("mrccode").distinct()
        unrouted_sites = lookup_join(
            anti_join(issue_sites, cluster_memberships(self.clusters), ["mrccode"]),
            clustered_sites,
            ["mrccode"],
        )
        reasons = materialize(
            unrouted_sites.selectExpr("mrccode", f"{_UNROUTED_REASON_SQL} AS reason")
        )
        records = version.read("affected_records", near=reasons)
        return lookup_join(records, reasons, ["mrccode"], "inner").select(
            "reason", *records.columns
        )

    def _audience(
        self, cluster_ids: Sequence[str] | None
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return the selected clusters and their sites. The sites are ``None`` if no ids are given."""
        if cluster_ids is None:
            return self.clusters, None
        clusters = self.clusters.where(F.col("cluster_id").isin(list(cluster_ids)))
        if unknown_ids := sorted(
            set(cluster_ids)
            - {row.cluster_id for row in clusters.select("cluster_id").collect()}
        ):
            raise ValueError(f"No cluster has the id {', '.join(unknown_ids)}.")
        return clusters, cluster_memberships(clusters)

    def _name(self, base_name: str, cluster_ids: Sequence[str] | None) -> str:
        return f"{'' if cluster_ids is None else 'chosen_'}{base_name}_{self.protocol.as_of}"

    def _with_findings(self) -> Version:
        silver = self.lake.silver.current()

        def build_sections() -> Mapping[str, DataFrame]:
            scope = Scope(
                silver.forms(),
                self.sites,
                self.protocol,
                sizes=silver.sizes(FORMS_BY_NAME),
            )
            return build_finding_sections(
                all_findings(scope, DETAIL_COLUMNS), self.sites
            )

        return self._kept(
            "findings", [silver.number, repr(self.protocol)], build_sections
        )

    def _with_listings(self) -> Version:
        gold = self.lake.gold.current()

        def build_sections() -> Mapping[str, DataFrame]:
            return build_listing_sections(
                {form: gold.read(form.name, form.gold_schema) for form in FORMS},
                self.sites,
            )

        return self._kept("listings", [gold.number], build_sections)

    def _kept(
        self,
        group: str,
        source: list,
        build_sections: Callable[[], Mapping[str, DataFrame]],
    ) -> Version:
        """Return the cached results, first rebuilding the sections in ``group`` if ``source`` or the sites changed."""
        layer = self.lake.site_results
        spark = self.lake.spark
        source = [
            *source,
            *self.sites.selectExpr(
                "count(*)", "bit_xor(xxhash64(mrccode, site))"
            ).first(),
        ]
        if (version := layer.current()).notes.get(group) == source:
            return version
        with scratch_space(spark), layer.change() as version:
            run_concurrently(
                spark,
                lambda section: version.replace(*section, self.lake.site_key),
                build_sections().items(),
            )
            version.notes[group] = source
        return version
