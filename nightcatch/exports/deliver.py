"""Write export deliveries and read them back, so that summaries reflect the files partners receive."""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nightcatch.exports import first_nights
from nightcatch.exports.steps import ExportStep
from nightcatch.forms import COLLECTION, FORMS, HOUSEHOLD, MOSQUITO, PERSON, Form
from nightcatch.functions.text import sql_literal
from nightcatch.operators.frames import empty_frame, union_all
from nightcatch.operators.lookups import semi_join, anti_join
from nightcatch.session import run_concurrently
from nightcatch.sites import read_forms_for_sites
from nightcatch.sources.deliveries import (
    Delivery,
    publish_delivery,
    sanitize_folder_name,
)
from nightcatch.sources.layers import Version
from nightcatch.sources.workspace import materialize

_EXPORT_SUMMARY_SCHEMA = "export_name string, header string, row_count bigint"

# The output of an export step is sorted by whichever of these columns it contains.
_STEP_SORT_COLUMNS = ("session_id", "chour", "mosqnum")

ReadBack = Callable[[], DataFrame]


@dataclass(frozen=True)
class VisitSelection:
    """Selection criteria for a first-nights delivery.

    Attributes:
        sites: Site codes to include, as a list or a DataFrame with an ``mrccode`` column. None selects all sites.
    """

    nights: int = 3
    sites: Sequence[str] | DataFrame | None = None

    def site_table(self, spark: SparkSession) -> DataFrame:
        """Return the selected sites as a DataFrame with an ``mrccode`` column."""
        if isinstance(self.sites, DataFrame):
            return self.sites
        codes_sql = ", ".join(sql_literal(str(code)) for code in self.sites)
        return spark.sql(
            f"SELECT explode(CAST(array({codes_sql}) AS ARRAY<STRING>)) AS mrccode"
        )

    def restrict(self, rows: DataFrame) -> DataFrame:
        """Filter rows to the selected sites."""
        if isinstance(self.sites, DataFrame):
            return semi_join(rows, self.sites, ["mrccode"])
        return (
            rows
            if self.sites is None
            else rows.where(F.col("mrccode").isin([str(code) for code in self.sites]))
        )


@dataclass(frozen=True)
class VisitDelivery:
    """The result of a published first-nights delivery.

    Attributes:
        mosquitoes: The exported mosquito rows for all collection methods.
        read_backs: Callables that summarize the exports by reading the written files.
        mosquito_files: Callable that reads the mosquito exports back as string columns, including ``label``.
    """

    mosquitoes: DataFrame
    read_backs: Sequence[ReadBack]
    mosquito_files: Callable[[], DataFrame]

    @property
    def contents(self) -> DataFrame:
        """The name, header and row count of each export, read from the written files."""
        spark = self.mosquitoes.sparkSession
        summaries = run_concurrently(spark, operator.call, self.read_backs)
        return union_all(
            [empty_frame(spark, StructType.fromDDL(_EXPORT_SUMMARY_SCHEMA)), *summaries]
        )


def deliver_gold(gold: Version, root: str, as_of: date) -> DataFrame:
    """Export every non-empty gold table and return each export's name, header, row count and non-empty cell count."""
    spark = gold.spark
    empty_summary = empty_frame(
        spark, StructType.fromDDL(f"{_EXPORT_SUMMARY_SCHEMA}, filled_cells bigint")
    )

    def export_form(form: Form) -> DataFrame:
        df = gold.read(form.name, form.gold_schema)
        if df.isEmpty():
            return empty_summary
        filled_cells_sql = " + ".join(
            f"IF({column} != '', 1, 0)" for column in form.gold_schema.names
        )
        return _write_export(
            delivery, f"{form.name}.csv", df, f"sum({filled_cells_sql}) AS filled_cells"
        )()

    with publish_delivery(spark, root, f"gold_{as_of}") as delivery:
        return union_all(run_concurrently(spark, export_form, FORMS))


def deliver_visits(
    silver: Version | Mapping[Form, DataFrame],
    sites: DataFrame,
    selection: VisitSelection,
    root: str,
    name: str,
    step: ExportStep | None = None,
) -> VisitDelivery:
    """Export the first nights: collections and mosquitoes by method, households, persons and partial households.

    Each form is read once and filtered to the selection before it is materialized, so the inputs do not need to be
    materialized. A form with no silver rows is skipped, along with its child form.

    Args:
        silver: The cleaned forms. For a persisted layer, only the selected sites' partitions are read.
        step: Transforms the mosquito exports; see :mod:`nightcatch.exports.steps`. If it fails, nothing is published.
    """
    spark = sites.sparkSession
    unfiltered_forms = forms = silver.forms() if isinstance(silver, Version) else silver
    if isinstance(silver, Version) and selection.sites is not None:
        forms = read_forms_for_sites(silver, selection.site_table(spark))

    def has_rows(form: Form, selected_df: DataFrame) -> bool:
        return not (selected_df.isEmpty() and unfiltered_forms[form].isEmpty())

    def prune_columns(form: Form) -> DataFrame:
        return (
            forms[form]
            if step and form in (COLLECTION, MOSQUITO)
            else first_nights.drop_internal_columns(forms[form])
        )

    def load_selected_sites(form: Form) -> DataFrame:
        return materialize(selection.restrict(prune_columns(form)))

    def export_catches() -> VisitDelivery:
        all_collections = load_selected_sites(COLLECTION)
        method_labels = (
            first_nights.with_method_label(all_collections).select("label").distinct()
        )
        first_collections = first_nights.select_first_collections(
            all_collections, selection.nights
        )
        collections, labels = run_concurrently(
            spark, materialize, [first_collections, method_labels]
        )
        selected_mosquitoes = materialize(
            first_nights.select_mosquitoes_for_collections(
                collections, prune_columns(MOSQUITO)
            )
        )
        mosquitoes, sort_columns = selected_mosquitoes.drop("datasource"), []
        if step:
            mosquitoes = first_nights.drop_internal_columns(
                selected_mosquitoes.transform(step, collections)
            ).drop("datasource")
            if "label" not in mosquitoes.columns:
                raise ValueError(
                    "A step must keep the column label, which says which export a row belongs to."
                )
            mosquitoes, sort_columns = materialize(mosquitoes), [
                column for column in _STEP_SORT_COLUMNS if column in mosquitoes.columns
            ]
        partial_households = first_nights.find_partial_households(collections, sites)
        partial_households = partial_households.withColumn(
            "nights", F.array_join("nights", ", ")
        )
        write_tasks = {
            "": partial(
                delivery.write,
                "partial_households.csv",
                partial_households,
                order_by=["mrccode", "hhid"],
            )
        }
        if has_rows(COLLECTION, all_collections):
            collection_export = first_nights.drop_internal_columns(collections)
            write_tasks["collection"] = partial(
                _write_exports_by_label,
                delivery,
                "collection",
                collection_export,
                labels,
            )
            if has_rows(MOSQUITO, selected_mosquitoes):
                write_tasks["mosquito"] = partial(
                    _write_exports_by_label,
                    delivery,
                    "mosquito",
                    mosquitoes,
                    labels,
                    sort_columns,
                )
        _, *read_backs = run_concurrently(spark, operator.call, write_tasks.values())
        written_labels = labels if "mosquito" in write_tasks else labels.limit(0)
        return VisitDelivery(
            mosquitoes,
            read_backs,
            partial(
                _read_exports_by_label, delivery, "mosquito", mosquitoes, written_labels
            ),
        )

    def export_observations() -> list[ReadBack]:
        all_households = load_selected_sites(HOUSEHOLD)
        if not has_rows(HOUSEHOLD, all_households):
            return []
        households = materialize(
            first_nights.select_first_observations(all_households, selection.nights)
        )
        persons = materialize(
            first_nights.select_persons_for_households(households, forms[PERSON])
        )
        exports = {HOUSEHOLD: households} | (
            {PERSON: persons} if has_rows(PERSON, persons) else {}
        )
        return [
            _write_export(delivery, f"{form.name}.csv", df)
            for form, df in exports.items()
        ]

    with publish_delivery(spark, root, name) as delivery:
        catch_delivery, observation_read_backs = run_concurrently(
            spark, operator.call, [export_catches, export_observations]
        )
    return replace(
        catch_delivery, read_backs=[*catch_delivery.read_backs, *observation_read_backs]
    )


def _write_export(
    delivery: Delivery, name: str, rows: DataFrame, *agg_exprs: str
) -> ReadBack:
    def read_back() -> DataFrame:
        written_df = delivery.read(name)
        header = sql_literal(",".join(written_df.columns))
        return written_df.selectExpr(
            f"{sql_literal(name)} AS export_name",
            f"{header} AS header",
            "count(*) AS row_count",
            *agg_exprs,
        )

    delivery.write(name, rows)
    return read_back


def _write_exports_by_label(
    delivery: Delivery,
    kind: str,
    rows: DataFrame,
    labels: DataFrame,
    order: Sequence[str] = (),
) -> ReadBack:
    """Write one export per collection method in a single job. A method with no rows gets a header-only file."""

    def read_back() -> DataFrame:
        if labels.isEmpty():
            return empty_frame(
                delivery.spark, StructType.fromDDL(_EXPORT_SUMMARY_SCHEMA)
            )
        written_df = delivery.read(kind, split_by=["export"])
        row_counts = written_df.groupBy("export").agg(F.count("*").alias("records"))
        return (
            labels.withColumn("export", sanitize_folder_name(export_name_sql))
            .join(row_counts, "export", "left")
            .selectExpr(
                f"{export_name_sql} AS export_name",
                f"{sql_literal(','.join(written_df.drop('export').columns))} AS header",
                "coalesce(records, 0) AS row_count",
            )
        )

    export_name_sql = f"label || '_{kind}.csv'"
    columns = rows.drop("label").columns
    delivery.write(
        kind,
        rows,
        columns=columns,
        split_by={"export": export_name_sql},
        order_by=order,
    )
    delivery.write_headers(
        kind, anti_join(labels, rows, ["label"]), columns, {"export": export_name_sql}
    )
    return read_back


def _read_exports_by_label(
    delivery: Delivery, kind: str, rows: DataFrame, labels: DataFrame
) -> DataFrame:
    if labels.isEmpty():
        return rows.select(
            *(rows[column].cast("string") for column in rows.columns)
        ).limit(0)
    label_partitions = labels.withColumn(
        "export", sanitize_folder_name(f"label || '_{kind}.csv'")
    )
    return label_partitions.join(
        delivery.read(kind, split_by=["export"]), "export"
    ).drop("export")
