"""Group each site's landing catches into collection rounds and check each round for completeness.

A round is complete when every household has indoor and outdoor collections on two nights, plus an observation of its
residents. Records are aggregated by site and day before any window function runs, and observations are matched to
rounds with an equi-join on the day.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightcatch.forms import ASPIRATION, LANDING_CATCH, LOCATION_NAMES
from nightcatch.functions.text import day, number, trimmed
from nightcatch.operators.days import sessionize_days
from nightcatch.operators.lookups import lookup_join, anti_join, with_child_count
from nightcatch.protocol import Protocol
from nightcatch.sites import filter_to_sites
from nightcatch.sources.workspace import materialize

ROUND_KEY = ["mrccode", "site", "round"]

# Maps each of a round's four (night, location) catches to its household count column.
CATCH_COUNT_COLUMNS = {
    (night, location): f"hlc_n{night}_{location}"
    for night in (1, 2)
    for location in ("indoor", "outdoor")
}

_DATE_SPAN_SQL = "concat(first_day, ' / ', last_day)"


def date_span_sql(start: str, end: str) -> str:
    """Return SQL that formats a date range as ``START / END``, as one date if they are equal, or as '' if null."""
    return f"coalesce(IF({start} = {end}, string({start}), concat({start}, ' / ', {end})), '')"


def site_sort_order() -> list[Column]:
    """Return sort expressions that order sites numerically by code, with non-numeric codes last."""
    return [number("mrccode").asc_nulls_last(), F.asc("mrccode")]


class CollectionRounds:
    """Collection rounds at the enrolled sites."""

    def __init__(self, collections: DataFrame, sites: DataFrame, protocol: Protocol):
        self._catches = _with_valid_day(
            collections.where(f"datasource = '{LANDING_CATCH}'"), "dateofcollection"
        )
        self._sites = sites
        self._protocol = protocol

    @cached_property
    def nights(self) -> DataFrame:
        """One row per site and collection day, with its ``round``, ``night`` number and household counts."""
        location_sql = number.sql("clocation")
        household_counts = (
            self._catches.groupBy("mrccode", "day", "hhid")
            .agg(
                *(
                    F.expr(f"bool_or({location_sql} = {code}) AS {location}")
                    for code, location in LOCATION_NAMES.items()
                )
            )
            .groupBy("mrccode", "day")
            .agg(
                *(
                    F.expr(f"count_if({location} AND hhid IS NOT NULL) AS {location}")
                    for location in LOCATION_NAMES.values()
                )
            )
        )
        sessionized_df = sessionize_days(
            filter_to_sites(household_counts, self._sites),
            ["mrccode"],
            self._protocol.round_gap_days,
        )
        return materialize(
            sessionized_df.withColumnsRenamed(
                {"spell": "round", "day_in_spell": "night"}
            )
        )

    def sites_behind(self) -> DataFrame:
        """Compare each site's ``last_round`` with ``expected_round``, the most common last round across sites.

        Using the mode stops one early site from flagging all others as behind. The lowest site code breaks ties.
        """
        last_rounds = self.nights.groupBy("mrccode", "site").agg(
            F.max("round").alias("last_round")
        )
        code_sql = number.sql("mrccode")
        modal_round = (
            last_rounds.groupBy("last_round")
            .agg(
                F.expr(
                    f"struct(-count(*), min(struct({code_sql} IS NULL, {code_sql}, mrccode))) AS standing"
                )
            )
            .selectExpr("min_by(last_round, standing)")
        )
        with_expected_round = last_rounds.withColumn(
            "expected_round", modal_round.scalar()
        )
        return with_expected_round.withColumn(
            "behind", F.expr("last_round < expected_round")
        )


class ObservedRounds(CollectionRounds):
    """Collection rounds joined with their household observations."""

    def __init__(
        self,
        collections: DataFrame,
        households: DataFrame,
        sites: DataFrame,
        protocol: Protocol,
    ):
        super().__init__(collections, sites, protocol)
        self._households = households

    def status(self) -> DataFrame:
        """Return one row per round with dates, household counts, and catch and observation completeness flags."""
        target = self._protocol.households_per_site
        return self._counts.selectExpr(
            *ROUND_KEY,
            f"{date_span_sql('first_day', 'last_day')} AS hlc_dates",
            *CATCH_COUNT_COLUMNS.values(),
            " AND ".join(
                f"{count_column} = {target}"
                for count_column in CATCH_COUNT_COLUMNS.values()
            )
            + " AS hlc_complete",
            "hbo_dates",
            "hbo_hh",
            f"hbo_hh >= {target} AS hbo_complete",
        )

    def shortfalls(self) -> DataFrame:
        """Return one row for each catch or set of observations in a round that is below the household target."""
        target = self._protocol.households_per_site
        shortfall_exprs = [
            _shortfall_sql(
                "second_day IS NULL", "HLC", "first_day", "'missing night 2 entirely'"
            )
        ]
        for (night, location), count_column in CATCH_COUNT_COLUMNS.items():
            date_column = "first_day" if night == 1 else "second_day"
            status_sql = f"concat('missing night {night} {location} (', {count_column}, '/{target} HH)')"
            shortfall_exprs.append(
                _shortfall_sql(
                    f"{date_column} IS NOT NULL AND {count_column} < {target}",
                    "HLC",
                    date_column,
                    status_sql,
                    location,
                )
            )
        status_sql = f"concat('HBO incomplete (', hbo_hh, '/{target} HH)')"
        shortfall_exprs.append(
            _shortfall_sql(f"hbo_hh < {target}", "HBO", "hbo_dates", status_sql)
        )
        return self._counts.selectExpr(
            *ROUND_KEY, f"inline(array_compact(array({', '.join(shortfall_exprs)})))"
        )

    def observation_gaps(self) -> DataFrame:
        """Return households collected but not observed in a round, and observations not dated on a collection night."""
        observations = self._observations
        round_catches = lookup_join(
            self._catches, self.nights, ["mrccode", "day"], "inner"
        )
        unobserved_df = anti_join(
            round_catches.where("hhid IS NOT NULL")
            .selectExpr(*ROUND_KEY, "hhid", f"{_DATE_SPAN_SQL} AS date_text")
            .distinct(),
            observations,
            ["mrccode", "round", "hhid"],
        )
        misdated_df = anti_join(
            observations, self.nights, ["mrccode", "round", "day"]
        ).selectExpr(
            *ROUND_KEY,
            "hhid",
            "string(day) AS date_text",
            f"concat('wrong date: entered ', day, ', expected a collection night in ', {_DATE_SPAN_SQL}) AS status",
        )
        return unobserved_df.selectExpr(
            "*", "'HBO missing for this HH' AS status"
        ).unionByName(misdated_df)

    @cached_property
    def _observations(self) -> DataFrame:
        """One row per household observation and each round within ``observation_slack_days`` of it."""
        slack_days = self._protocol.observation_slack_days
        round_days = self.nights.where("night = 1").selectExpr(
            *ROUND_KEY,
            "first_day",
            "last_day",
            f"explode(sequence(first_day - {slack_days}, last_day + {slack_days})) AS day",
        )
        observation_days = _with_valid_day(
            self._households, "dateofobservation"
        ).select("mrccode", "day", "hhid")
        return materialize(
            lookup_join(observation_days, round_days, ["mrccode", "day"], "inner")
        )

    @cached_property
    def _counts(self) -> DataFrame:
        catch_counts = self.nights.groupBy(*ROUND_KEY, "first_day", "last_day").agg(
            F.expr("max(day) FILTER (WHERE night = 2) AS second_day"),
            *(
                F.expr(f"sum(IF(night = {night}, {location}, 0)) AS {count_column}")
                for (night, location), count_column in CATCH_COUNT_COLUMNS.items()
            ),
        )
        observation_counts = self._observations.groupBy(*ROUND_KEY).agg(
            F.expr("count(DISTINCT hhid) AS hbo_hh"),
            F.expr(f"{date_span_sql('min(day)', 'max(day)')} AS hbo_dates"),
        )
        return materialize(
            catch_counts.join(observation_counts, ROUND_KEY, "left").fillna(
                {"hbo_hh": 0, "hbo_dates": ""}
            )
        )


def summarize_aspiration_visits(
    collections: DataFrame, sites: DataFrame, protocol: Protocol
) -> DataFrame:
    """Return the date range and household count of each visit to an aspiration site."""
    aspirations = _with_valid_day(
        collections.where(f"datasource = '{ASPIRATION}'"), "dateofcollection"
    )
    household_days = filter_to_sites(
        aspirations.select("mrccode", "day", "hhid").distinct(),
        sites.where("aspiration"),
    )
    visits = sessionize_days(
        household_days.select("mrccode", "day").distinct(),
        ["mrccode"],
        protocol.round_gap_days,
    )
    return (
        lookup_join(household_days, visits, ["mrccode", "day"], "inner")
        .groupBy(
            "mrccode",
            "site",
            F.expr(f"{date_span_sql('first_day', 'last_day')} AS asp_dates"),
        )
        .agg(F.expr("count(DISTINCT hhid) AS asp_hh"))
    )


def find_person_count_mismatches(
    households: DataFrame, persons: DataFrame, sites: DataFrame
) -> DataFrame:
    """Return household sessions at enrolled sites whose person record count differs from ``numpeople``."""
    declared_sql = trimmed.sql("numpeople")
    expected_count = F.expr(
        f"IF({declared_sql} RLIKE r'^[+-]?[0-9]+\\z', try_cast({declared_sql} AS BIGINT), NULL)"
    )
    person_counts = with_child_count(
        households.withColumn("expected", expected_count),
        persons,
        ["session_id"],
        "actual",
    )
    return filter_to_sites(person_counts.where("actual != expected"), sites).selectExpr(
        "mrccode",
        "site",
        "session_id",
        "hhid",
        "IF(contains(session_id, '-'), substr(session_id, instr(session_id, '-') + 1), '') AS date_text",
        "expected",
        "actual",
        "concat('person count mismatch: ', actual, ' entered, ', expected, ' expected') AS status",
    )


def _shortfall_sql(
    condition: str,
    collection_type: str,
    date_column: str,
    status_sql: str,
    location: str = "",
) -> str:
    """Return SQL that evaluates to a report row struct when ``condition`` is true, and to null otherwise."""
    fields_sql = f"'{collection_type}' AS collection_type, string({date_column}) AS date_text, '{location}' AS clocation, {status_sql} AS status"
    return f"IF({condition}, struct({fields_sql}), NULL)"


def _with_valid_day(df: DataFrame, date_column: str) -> DataFrame:
    return df.withColumn("day", day(date_column)).where("day IS NOT NULL")
