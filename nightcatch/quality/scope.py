"""Which site a record is checked under, and how flagged records get there.

Sites are the codes that occur in collections and household nights, enrolled or not. All sites are checked in one
pass, with the code as a grouping and join key.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightcatch.forms import ASPIRATION, COLLECTION, HOUSEHOLD, MOSQUITO, PERSON, Form
from nightcatch.functions import hours
from nightcatch.functions.aggregates import min_row_struct
from nightcatch.functions.text import sql_literal, number
from nightcatch.operators.frames import union_all
from nightcatch.operators.lookups import lookup_join
from nightcatch.operators.sieve import BloomFilter, should_use_bloom_filter
from nightcatch.protocol import Protocol
from nightcatch.session import run_concurrently
from nightcatch.sources.workspace import materialize

# The columns that identify an issue, and those that say more about one of its findings.
ISSUE_KEY_COLUMNS = ("form", "check_name", "mrccode", "field", "qualifier")
DETAIL_COLUMNS = ("hhid", "session_id", "clocation", "uniqueid", "date", "value")

# No check compares a mosquito with a collection that differs from it in these.
_SITE_SESSION_KEY = ("mrccode", "coalesce(session_id, '')")

SummaryBuilder = Callable[["Scope"], DataFrame]


@dataclass(frozen=True, eq=False)
class SiteMapping:
    """Leads records to their sites: ``sites`` has the column ``key`` of the records, and ``mrccode``."""

    key: str
    sites: DataFrame

    def where(self, condition: str) -> SiteMapping:
        """The route to those of its sites for which a SQL condition holds."""
        return SiteMapping(self.key, self.sites.where(condition))


@dataclass(frozen=True)
class Flags:
    """Flagged rows with a ``weight``, which is what each adds to the count of its issue.

    Attributes:
        route: How the rows find their sites. Without one, their ``mrccode`` is final.
        summed: Whether the rows stem from a summary, and so need no shuffle before they take their route.
    """

    rows: DataFrame
    route: SiteMapping | None = None
    summed: bool = False


def flag_rows(
    form: Form, /, rows: DataFrame, route: SiteMapping | None = None, **columns: str
) -> Flags:
    """Flag all of ``rows``.

    Args:
        columns: SQL for ``check_name`` and ``field``, and for any other column of a finding that is not simply
            the column of that name in ``rows``.
    """
    present = set(rows.columns)
    absent = {"mrccode": "''", "qualifier": "''", "weight": "1"}
    columns = {"form": sql_literal(form.name), **columns}

    def source(name: str) -> str:
        own = _resolve_detail_column(form, name)
        return columns.get(name) or (
            own if own in present else absent.get(name, "NULL")
        )

    texts = (
        f"CAST({source(name)} AS STRING) AS {name}"
        for name in ISSUE_KEY_COLUMNS + DETAIL_COLUMNS
    )
    flagged = rows.selectExpr(*texts, f"CAST({source('weight')} AS BIGINT) AS weight")
    return Flags(flagged, route, summed="weight" in {*present, *columns})


def build_findings(flags: Iterable[Flags], details: Sequence[str] = ()) -> DataFrame:
    """Assign flags to their sites, keeping the issue columns, ``weight`` and the chosen ``details``.

    Flags are summed before they travel: persons with a blank session belong to every site that has such a
    household night, and must not be paired with them one by one.
    """
    kept = [*ISSUE_KEY_COLUMNS, *details]
    by_route = defaultdict(list)
    for part in flags:
        by_route[part.route, part.summed].append(part.rows)
    placed = []
    for (route, summed), parts in by_route.items():
        rows = union_all(parts)
        if route and not summed:
            grain = dict.fromkeys(
                [route.key, *(column for column in kept if column != "mrccode")]
            )
            rows = rows.groupBy(*grain).agg(F.sum("weight").alias("weight"))
        if route:
            own = rows if route.key == "mrccode" else rows.drop("mrccode")
            rows = lookup_join(own, route.sites, [route.key], "inner")
        placed.append(rows.select(*kept, "weight"))
    return union_all(placed)


@dataclass(frozen=True, eq=False)
class Scope:
    """What the checks look at: the silver forms, the enrolled sites and the protocol.

    Attributes:
        details: Which of the ``DETAILS`` the findings must keep. The fewer, the further rows can be condensed.
        stored: The ``SUMMARIES`` that have been computed already.
        sizes: The rows of those forms whose number is known, by name.
        coarse: The stored summaries that lack the details, each with the form that it condenses.
        doubts: The sessions whose collections and mosquitoes may disagree, if they have been looked for.
    """

    silver: Mapping[Form, DataFrame]
    enrolled: DataFrame
    protocol: Protocol
    details: Sequence[str] = ()
    stored: Mapping[SummaryBuilder, DataFrame] = field(default_factory=dict)
    sizes: Mapping[str, int] = field(default_factory=dict)
    coarse: Mapping[SummaryBuilder, Form] = field(default_factory=dict)
    doubts: BloomFilter | None = None

    def has_rows(self, form: Form) -> Column:
        """Whether any record of a form has arrived. It takes a job only if the form's size is unknown."""
        return (
            F.lit(self.sizes[form.name] > 0)
            if form.name in self.sizes
            else self.silver[form].exists()
        )

    def summary(self, summarize: SummaryBuilder) -> DataFrame:
        """One of the ``SUMMARIES``."""
        return self.stored[summarize] if summarize in self.stored else summarize(self)

    def detailed(self, summarize: SummaryBuilder, suspects: DataFrame) -> DataFrame:
        """A summary of children with all the details. It holds at least the sessions of the ``suspects``."""
        if summarize not in self.coarse:
            return self.summary(summarize)
        form = self.coarse[summarize]
        session = ["session_id"]
        children = BloomFilter.of_computed(suspects, session).catch(
            self.silver[form], session
        )
        return summarize(replace(self, silver={form: children}))

    def with_stored_summaries(self) -> Scope:
        """The same scope for running many checks, which then share one computation of each summary.

        With their ids, children would not condense at all. So a large table of them is judged without the details, and
        only the sessions at fault are then :meth:`detailed`. Of many collections or mosquitoes, only those
        :meth:`in_doubt` are summarized.
        """
        large = any(
            should_use_bloom_filter(self.silver[form])
            for form in (MOSQUITO, COLLECTION)
        )
        scope = (
            replace(self, doubts=_build_suspect_session_filter(self)) if large else self
        )
        children = (
            {summarize_mosquito_sessions: MOSQUITO, summarize_person_sessions: PERSON}
            if "uniqueid" in self.details
            else {}
        )
        coarse = {
            summarize: form
            for summarize, form in children.items()
            if should_use_bloom_filter(self.silver[form])
        }

        def store(summarize: SummaryBuilder) -> DataFrame:
            return materialize(
                summarize(replace(scope, details=()) if summarize in coarse else scope)
            )

        tables = run_concurrently(self.enrolled.sparkSession, store, SUMMARY_BUILDERS)
        return replace(scope, stored=dict(zip(SUMMARY_BUILDERS, tables)), coarse=coarse)

    def rows(self, form: Form) -> DataFrame:
        """A form's rows, without those whose own site code is null."""
        rows = self.silver[form]
        return rows.where("mrccode IS NOT NULL") if "mrccode" in form.declared else rows

    def in_doubt(self, form: Form) -> DataFrame:
        """The collections or mosquitoes that must be compared with the other form. A session is whole or absent."""
        return (
            self.doubts.catch(self.rows(form), _SITE_SESSION_KEY)
            if self.doubts
            else self.rows(form)
        )

    def condensed(self, form: Form, *columns: str, **totals: Column) -> DataFrame:
        """A form's rows reduced to ``columns`` and the details, each with the number of rows alike as ``weight``.

        A session's many mosquitoes become a row or two before they are shuffled to their collection.
        """
        details = (_resolve_detail_column(form, detail) for detail in self.details)
        grain = dict.fromkeys(
            [*columns, *(column for column in details if column in form.declared)]
        )
        totals = {"weight": F.count("*"), **totals}
        return (
            self.rows(form)
            .groupBy(*grain)
            .agg(*(total.alias(name) for name, total in totals.items()))
        )

    def route(self, form: Form) -> SiteMapping | None:
        """How the rows of a form find their sites.

        A mosquito's route tells whether the site ``collects``, and a person's whether the night there is ``netless``.
        """
        if form is MOSQUITO:
            return self._by_code
        if form is PERSON:
            return self._by_household
        return None

    def coverage(self) -> DataFrame:
        """Per form, the ``record_count`` that is ``checked`` at each site and that which no site covers."""
        parts = []
        for form, rows in self.silver.items():
            if route := self.route(form):
                sites = route.sites.selectExpr(route.key, "mrccode AS found")
                counts = lookup_join(
                    rows.groupBy(route.key).count(), sites, [route.key]
                )
            else:
                site = "mrccode" if "mrccode" in form.declared else "''"
                counts = rows.selectExpr(f"{site} AS found", "1 AS count")
            parts.append(
                counts.selectExpr(f"{sql_literal(form.name)} AS form", "found", "count")
            )
        return (
            union_all(parts)
            .groupBy(
                "form",
                F.expr("coalesce(found, '') AS mrccode"),
                F.expr("found IS NOT NULL AS checked"),
            )
            .agg(F.sum("count").alias("record_count"))
        )

    @cached_property
    def _by_code(self) -> SiteMapping:
        return SiteMapping("mrccode", self.summary(_summarize_site_codes))

    @cached_property
    def _by_household(self) -> SiteMapping:
        return SiteMapping(
            "session_id", self.summary(summarize_household_sessions)
        ).where("mrccode IS NOT NULL")


def build_person_site_mapping(households: DataFrame) -> SiteMapping:
    """The route of persons to every site at which one of ``households`` has their session."""
    return SiteMapping(
        "session_id", households.select("session_id", "mrccode").distinct()
    )


def summarize_mosquito_sessions(scope: Scope) -> DataFrame:
    """The mosquitoes in doubt, condensed to what links them to their collections."""
    doubted = replace(scope, silver={MOSQUITO: scope.in_doubt(MOSQUITO)})
    return doubted.condensed(MOSQUITO, "mrccode", "session_id", "clocation", "hhid")


def summarize_collection_sessions(scope: Scope) -> DataFrame:
    """Each site's sessions with collections in doubt, and the ``due_clocation`` and ``due_hhid`` of their mosquitoes."""
    choice = ("uniqueid", "clocation", "hhid")
    located = min_row_struct(
        *choice, where=f"datasource IS DISTINCT FROM '{ASPIRATION}'"
    )
    return (
        scope.in_doubt(COLLECTION)
        .groupBy("mrccode", "session_id")
        .agg(
            located["clocation"].alias("due_clocation"),
            min_row_struct(*choice)["hhid"].alias("due_hhid"),
        )
    )


def summarize_person_sessions(scope: Scope) -> DataFrame:
    """The persons, condensed to their sessions, with how many of them were ever ``under_net``."""
    shown = ["individualnum"] if "value" in scope.details else []
    under_net = F.count_if(hours.encode_night_hours().contains(hours.UNDER_NET))
    return scope.condensed(PERSON, "session_id", *shown, under_net=under_net)


def summarize_household_sessions(scope: Scope) -> DataFrame:
    """Each session with a household night, once per site code or null, and whether such a night is ``netless``."""
    netless = F.bool_or(number("numhangbednets") == 0).alias("netless")
    return scope.silver[HOUSEHOLD].groupBy("session_id", "mrccode").agg(netless)


def _build_suspect_session_filter(scope: Scope) -> BloomFilter:
    """All sessions but those with a single collection and just its declared mosquitoes, at its location and household.

    Most sessions are of that kind, and one shuffle of counts spares them the joins of every check.
    """
    place = ("mrccode", "session_id", "clocation", "hhid")
    declared = scope.rows(COLLECTION).selectExpr(
        *place, "1 AS collections", f"{number.sql('numfanoph')} AS declared"
    )
    caught = scope.rows(MOSQUITO).selectExpr(*place, "1 AS caught")
    totals = (
        "count(collections) AS collections",
        "max(declared) AS declared",
        "count(caught) AS caught",
    )
    places = (
        union_all([declared, caught], fill_missing=True)
        .groupBy(*place)
        .agg(*map(F.expr, totals))
    )
    agreed = "session_id != '' AND collections = 1 AND declared = caught"
    return BloomFilter.of_repeats(
        places, _SITE_SESSION_KEY, also=f"({agreed}) IS NOT TRUE"
    )


def _summarize_site_codes(scope: Scope) -> DataFrame:
    codes = union_all(
        scope.rows(form).select("mrccode", F.lit(form is COLLECTION).alias("collects"))
        for form in (COLLECTION, HOUSEHOLD)
    )
    return codes.groupBy("mrccode").agg(F.bool_or("collects").alias("collects"))


def _resolve_detail_column(form: Form, detail: str) -> str:
    return form.date_column if detail == "date" else detail


SUMMARY_BUILDERS = (
    summarize_mosquito_sessions,
    summarize_person_sessions,
    summarize_collection_sessions,
    summarize_household_sessions,
    _summarize_site_codes,
)
