"""Pipeline stages. Each reads and overwrites persisted tables, so any stage can run independently."""

from __future__ import annotations

import pkgutil
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from nightcatch.analysis.nights import NIGHTS_REPORT, household_nights
from nightcatch.audit.trace import TRACE_REPORT, trace_records
from nightcatch.cleaning.displaced import DISPLACED_REPORT, find_displaced_records
from nightcatch.cleaning.layer import rebuild_silver, update_silver
from nightcatch.exports.deliver import VisitSelection, deliver_gold, deliver_visits
from nightcatch.exports.steps import ExportStep, make_zero_fill_step
from nightcatch.fieldwork.report import deliver_progress_report
from nightcatch.forms import FORMS_BY_NAME
from nightcatch.gold.layer import rebuild_gold
from nightcatch.gold.publish import publish
from nightcatch.ingest.bronze import append_to_bronze, rebuild_bronze
from nightcatch.ingest.migrations import evolve_form_schemas
from nightcatch.ingest.pickup import pick_up
from nightcatch.ingest.warnings import append_warnings
from nightcatch.operators.frames import union_all
from nightcatch.plans.backfill import backfill, read_change_list
from nightcatch.plans.settings import Settings
from nightcatch.quality.by_site import SiteResults
from nightcatch.quality.history import latest_run, tracked_report
from nightcatch.quality.report import REPORT_TABLE
from nightcatch.sources.deliveries import publish_delivery
from nightcatch.sources.files import UploadFolder
from nightcatch.sources.lake import Lake
from nightcatch.sources.study import Study


class IncompletePickupError(OSError):
    """Raised when some folders or files could not be accessed during pickup.

    Attributes:
        copied: Number of files copied successfully.
        reached_any: Whether at least one file was listed.
    """

    def __init__(self, message: str, copied: int, reached_any: bool):
        super().__init__(message)
        self.copied = copied
        self.reached_any = reached_any


class Deployment:
    """Pipeline stages for one lake. Each returns the number of rows written, unless documented otherwise."""

    def __init__(self, spark: SparkSession, settings: Settings):
        self.spark = spark
        self.settings = settings
        self.protocol = settings.protocol
        self.lake = Lake(spark, settings.lake, by_site=settings.by_site)
        self.study = Study(spark, settings.study_folder)
        self._typing = {
            "transforms": settings.transforms,
            "strict": settings.strict,
            "rejects": settings.cast_rejects,
        }

    def pickup(self) -> int:
        """Copy new uploads to landing or quarantine and return the file count."""
        result = pick_up(
            self.lake, self.settings.drop_folders, communities=self.settings.communities
        )
        failure_count, sample_error = result.failures.selectExpr(
            "count(*)", "min(detail)"
        ).first()
        if failure_count:
            message = f"{failure_count} folder(s) or file(s) could not be reached. {sample_error}"
            raise IncompletePickupError(
                message, result.copied, not result.files.isEmpty()
            )
        return result.copied

    def bronze(self) -> int:
        """Load the archives in the landing folder into bronze as string columns."""
        files = UploadFolder(
            self.lake.landing, self.settings.country, self.settings.community
        ).list(self.spark)
        if self.settings.incremental:
            evolve_form_schemas(self.lake.bronze)
        append = partial(
            append_to_bronze, per_community=self.settings.communities is not None
        )
        load = append if self.settings.incremental else rebuild_bronze
        return sum(
            load(self.lake, files, country_code=self.settings.country_code)
            .sizes(FORMS_BY_NAME)
            .values()
        )

    def silver(self) -> int:
        """Correct and deduplicate the forms."""
        build = update_silver if self.settings.incremental else rebuild_silver
        return sum(build(self.lake, self.study.rules()).sizes(FORMS_BY_NAME).values())

    def gold(self) -> int:
        """Cast the forms using the SQL transforms. Returns 0 because the rows were already counted in silver."""
        rebuild_gold(self.lake, **self._typing)
        return 0

    def quality(self) -> int:
        """Persist the quality report, its measures and its history, and export it with the ingest warnings."""
        warnings_version = self.lake.warnings.current()
        warnings = [
            warnings_version.read(name).drop("extra_columns", "missing_columns")
            for name in warnings_version.tables
        ]
        # No output is committed until all of them have been written.
        with (
            publish_delivery(
                self.spark, self.lake.deliveries, f"quality_{self.protocol.as_of}"
            ) as delivery,
            tracked_report(
                self.lake, self.study.sites(), self.protocol, self.settings.measures
            ) as (gold, history),
        ):
            delivery.write(
                "issues.csv",
                append_warnings(gold.read(REPORT_TABLE), warnings),
                for_spreadsheets=True,
            )
            delivery.write(
                "changes.csv",
                latest_run(history).where("status != 'same'"),
                for_spreadsheets=True,
            )
        return gold.sizes([REPORT_TABLE])[REPORT_TABLE]

    def publish(self) -> int:
        """Copy gold to the stable layer and return the table count."""
        publish(self.lake, self.settings.database)
        return len(self.lake.gold.current().tables)

    def export_gold(self) -> int:
        """Export the gold forms as CSV."""
        return _sum_column(
            deliver_gold(
                self.lake.gold.current(), self.lake.deliveries, self.protocol.as_of
            )
        )

    def export_visits(self) -> int:
        """Export the first nights of each household."""
        selection = VisitSelection(
            self.settings.export_nights, self.settings.export_sites
        )
        step = (
            pkgutil.resolve_name(self.settings.export_step)
            if self.settings.export_step
            else None
        )
        return self._deliver_visits(selection, f"first_{selection.nights}_nights", step)

    def export_zero_filled(self) -> int:
        """Export the first nights, zero-filling hours that have no catch."""
        settings = self.settings
        sites = settings.zero_fill_sites or self.study.sites().where("aspiration")
        step = make_zero_fill_step(self.protocol.catch_hours, settings.zero_fill_hours)
        return self._deliver_visits(
            VisitSelection(settings.zero_fill_nights, sites), "zero_filled", step
        )

    def round_status(self) -> int:
        """Export the progress report for the collection rounds."""
        silver = self.lake.silver.current().forms()
        return deliver_progress_report(
            silver, self.study.sites(), self.protocol, self.lake.deliveries
        ).count()

    def cluster_reports(self) -> int:
        """Export the persisted quality report, split by cluster."""
        return _sum_column(
            self._site_results().deliver_reports(self.settings.clusters), "issue_rows"
        )

    def cluster_bundles(self) -> int:
        """Export each cluster's issues together with the affected records."""
        return self._site_results().deliver_bundles(self.settings.clusters).count()

    def backfill(self) -> int:
        """Apply edited rules to silver, gold and stable, and return the number of rows added to the change list."""
        initial_count = read_change_list(self.lake).count()
        return (
            backfill(
                self.lake,
                self.study.rules(),
                database=self.settings.database,
                **self._typing,
            ).count()
            - initial_count
        )

    def displaced_records(self) -> int:
        """Report the records dropped by deduplication on barcode, session or person number."""
        self.lake.keep_report(
            DISPLACED_REPORT,
            find_displaced_records(
                self.lake.bronze.current().forms(), self.study.rules()
            ),
        )
        return self._reported_rows(DISPLACED_REPORT)

    def record_trace(self) -> int:
        """Trace every tablet record through the pipeline and report its outcome."""
        uploads = union_all(
            folder.list(self.spark) for folder in self.settings.drop_folders
        )
        trace_records(self.lake, uploads, self.study.rules())
        return self._reported_rows(TRACE_REPORT)

    def household_nights(self) -> int:
        """Report each household's nights, with their catches and residents."""
        nights_df = household_nights(
            self.lake.silver.current().forms(), self.study.sites()
        )
        self.lake.keep_report(NIGHTS_REPORT, nights_df)
        return self._reported_rows(NIGHTS_REPORT)

    def _reported_rows(self, name: str) -> int:
        return self.lake.reports.current().sizes([name])[name]

    def _site_results(self) -> SiteResults:
        return SiteResults(
            self.lake, self.study.sites(), self.study.clusters(), self.protocol
        )

    def _deliver_visits(
        self, selection: VisitSelection, base_name: str, step: ExportStep | None
    ) -> int:
        silver = self.lake.silver.current()
        name = f"{base_name}_{self.protocol.as_of}"
        return _sum_column(
            deliver_visits(
                silver, self.study.sites(), selection, self.lake.deliveries, name, step
            ).contents
        )


@dataclass(frozen=True)
class Stage:
    """A pipeline stage and its dependencies.

    Attributes:
        after: The upstream daily stage whose output it reads.
        needs: The settings it requires in addition to ``lake``.
    """

    work: Callable[[Deployment], int]
    after: str | None = None
    needs: tuple[str, ...] = ()


DAILY_STAGES = {
    "pickup": Stage(Deployment.pickup, needs=("drop_folders",)),
    "bronze": Stage(Deployment.bronze, "pickup"),
    "silver": Stage(Deployment.silver, "bronze", ("study_folder",)),
    "gold": Stage(Deployment.gold, "silver", ("transforms",)),
    "quality": Stage(Deployment.quality, "gold", ("study_folder", "measures")),
    "publish": Stage(Deployment.publish, "quality"),
}

ON_REQUEST_STAGES = {
    "backfill": Stage(Deployment.backfill, "bronze", ("study_folder", "transforms")),
    "export_gold": Stage(Deployment.export_gold, "gold"),
    "export_visits": Stage(
        Deployment.export_visits, "silver", ("study_folder", "export_nights")
    ),
    "export_zero_filled": Stage(
        Deployment.export_zero_filled, "silver", ("study_folder", "zero_fill_nights")
    ),
    "round_status": Stage(Deployment.round_status, "silver", ("study_folder",)),
    "cluster_reports": Stage(Deployment.cluster_reports, "quality", ("study_folder",)),
    "cluster_bundles": Stage(Deployment.cluster_bundles, "quality", ("study_folder",)),
    "displaced_records": Stage(
        Deployment.displaced_records, "bronze", ("study_folder",)
    ),
    "record_trace": Stage(
        Deployment.record_trace, "silver", ("study_folder", "drop_folders")
    ),
    "household_nights": Stage(Deployment.household_nights, "silver", ("study_folder",)),
}

STAGES = DAILY_STAGES | ON_REQUEST_STAGES


def _sum_column(df: DataFrame, column: str = "row_count") -> int:
    return df.selectExpr(f"coalesce(sum({column}), 0)").first()[0]
