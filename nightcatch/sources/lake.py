"""Data lake folder layout for a single deployment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nightcatch.forms import FORMS
from nightcatch.sources.layers import Layer
from nightcatch.sources.storage import Storage
from nightcatch.sources.study import Study
from nightcatch.sources.workspace import resolve_output_folder


class Lake:
    """The four data layers, source archives, derived tables, logs and deliveries under one root path.

    Args:
        by_site: Cluster silver, stable and the data quality results by site, so that a job for a few sites can skip
            the other sites' files. Adds one shuffle to each write.
    """

    def __init__(self, spark: SparkSession, root: str, *, by_site: bool = True):
        self.spark = spark
        self.by_site = by_site
        self.root = Storage(spark, root).qualified(root)
        self.bronze = Layer(spark, f"{self.root}/bronze")
        self.silver = Layer(spark, f"{self.root}/silver")
        self.gold = Layer(spark, f"{self.root}/gold")
        self.stable = Layer(spark, f"{self.root}/stable")
        self.warnings = Layer(spark, f"{self.root}/warnings")
        self.by_key = Layer(spark, f"{self.root}/by_key")
        self.issue_history = Layer(spark, f"{self.root}/issue_history")
        self.site_results = Layer(spark, f"{self.root}/site_results")
        self.changes = Layer(spark, f"{self.root}/changes")
        self.reports = Layer(spark, f"{self.root}/reports")
        self.landing = f"{self.root}/landing"
        self.quarantine = f"{self.root}/quarantine"
        self.deliveries = f"{self.root}/deliveries"
        self.run_log = f"{self.root}/logs/run_log"
        self.row_count_log = f"{self.root}/logs/row_count_log"

    @property
    def layers(self) -> dict[str, Layer]:
        """The data layers by name, in pipeline order."""
        return {
            "bronze": self.bronze,
            "silver": self.silver,
            "gold": self.gold,
            "stable": self.stable,
        }

    @property
    def site_key(self) -> str:
        """The clustering key for tables with site codes, or an empty string if site clustering is disabled."""
        return "mrccode" if self.by_site else ""

    def keep_report(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table ``name`` in the ``reports`` layer with ``df``, and read it back."""
        with self.reports.change() as transaction:
            transaction.replace(name, df)
        return transaction.read(name)

    @classmethod
    def over(
        cls, study: Study, root: str | None = None, *, by_site: bool = False
    ) -> Lake:
        """Create a single-job lake whose bronze layer references the study's raw tables without copying them."""
        lake = cls(
            study.spark,
            resolve_output_folder(study.spark, "lake", root),
            by_site=by_site,
        )
        storage = Storage(study.spark, study.folder)
        with lake.bronze.change(from_scratch=True) as transaction:
            for form in FORMS:
                transaction.adopt(
                    form.name, form.schema, [storage.qualified(study.path(form.name))]
                )
        return lake
