"""Build the progress report for field teams and publish it as three CSV exports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightcatch.fieldwork.progress import (
    ROUND_KEY,
    ObservedRounds,
    summarize_aspiration_visits,
    find_person_count_mismatches,
    site_sort_order,
)
from nightcatch.forms import COLLECTION, HOUSEHOLD, PERSON, Form
from nightcatch.operators.frames import union_all
from nightcatch.protocol import Protocol
from nightcatch.session import run_concurrently
from nightcatch.sources.deliveries import publish_delivery
from nightcatch.sources.workspace import materialize


def collect_open_items(
    rounds: ObservedRounds, households: DataFrame, persons: DataFrame, sites: DataFrame
) -> DataFrame:
    """Union all follow-up items for field teams. Person count mismatches have a null ``round``."""
    observation_items = union_all(
        [
            rounds.observation_gaps(),
            find_person_count_mismatches(households, persons, sites),
        ],
        fill_missing=True,
    )
    open_items = union_all([rounds.shortfalls(), observation_items], fill_missing=True)
    return open_items.fillna(
        {"collection_type": "HBO", "hhid": "", "clocation": ""}
    ).select(*ROUND_KEY, "collection_type", "hhid", "date_text", "clocation", "status")


def deliver_progress_report(
    silver: Mapping[Form, DataFrame], sites: DataFrame, protocol: Protocol, root: str
) -> DataFrame:
    """Export the round summary, aspiration visits and open items, and return the summary.

    Raises:
        ValueError: If there are no collections, since an empty report would imply that no work is outstanding.
    """
    spark = sites.sparkSession
    collections = silver[COLLECTION]
    households = silver[HOUSEHOLD]
    if collections.isEmpty():
        raise ValueError("There are no collections to report on.")
    rounds = ObservedRounds(collections, households, sites, protocol)
    summary = rounds.status()
    round_sort_order = [*site_sort_order(), F.asc_nulls_last("round")]
    exports = {
        "summary.csv": (
            summary.join(rounds.sites_behind().select("mrccode", "behind"), "mrccode"),
            round_sort_order,
        ),
        "aspirations.csv": (
            summarize_aspiration_visits(collections, sites, protocol),
            [*site_sort_order(), "asp_dates"],
        ),
        "incomplete.csv": (
            collect_open_items(rounds, households, silver[PERSON], sites),
            [*round_sort_order, "status", "hhid"],
        ),
    }

    def write_export(name: str) -> None:
        df, sort_order = exports[name]
        # Materialize first: sorting samples its input, which would otherwise compute the DataFrame twice.
        delivery.write(
            name, materialize(df), order_by=sort_order, for_spreadsheets=True
        )

    with publish_delivery(spark, root, f"round_status_{protocol.as_of}") as delivery:
        run_concurrently(spark, write_export, exports)
    return summary
