"""Aggregate findings into issue counts, the stored validation report, or messages for field staff."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from functools import partial
from importlib import resources

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nightcatch.forms import ASSAY, COLLECTION, FORMS_BY_NAME, HOUSEHOLD, LOCATION_NAMES
from nightcatch.functions.text import map_code_to_label, number, trimmed, truncated
from nightcatch.operators.frames import empty_frame
from nightcatch.operators.lists import joined_lists
from nightcatch.protocol import Protocol
from nightcatch.quality import group_checks, link_checks, row_checks
from nightcatch.quality.catalogue import (
    SEVERITY_SQL,
    check_filter_expr,
    check_case_expr,
)
from nightcatch.quality.scope import (
    DETAIL_COLUMNS,
    ISSUE_KEY_COLUMNS,
    Flags,
    Scope,
    build_findings,
)
from nightcatch.sites import with_site_name
from nightcatch.sources.lake import Lake
from nightcatch.sources.layers import Version
from nightcatch.sources.sql_files import SqlFolder, read_sql_files, run_query
from nightcatch.sources.workspace import materialize_union, scratch_space

REPORT_TABLE = "validation_report"
STANDARD_MEASURES = resources.files(__package__) / "measures"

REPORT_SCHEMA = (
    "form string, check_name string, severity string, site string, mrccode string, field string, qualifier string,"
    " record_count bigint, detail string, hhid string, session_id string, clocation string"
)

# Detail columns that the report aggregates into delimited lists, mapped to their separators.
LIST_SEPARATORS = {"hhid": ", ", "session_id": ", ", "clocation": " & "}

# Maximum number of offending values, and of examples, included in a message.
MAX_QUOTED_VALUES = 5

_DESCRIPTION_SQL = f"""concat(
    record_count, ' ', replace({check_case_expr(lambda check: check.wording)}, '{{field}}', field),
    IF(qualifier = '', '.', concat(' (', qualifier, ').'))
)"""

CheckFamily = Callable[[Scope], list[Flags]]


def run_record_checks(scope: Scope) -> list[Flags]:
    """Run all row-level checks."""
    return row_checks.apply_rules(scope, row_checks.all_rules(scope.protocol))


def _build_check_groups(
    outlier_check: CheckFamily = group_checks.count_outliers,
    extra_person_checks: Sequence[CheckFamily] = (),
) -> list[CheckFamily]:
    """Group all checks by the tables they read. Each group runs as one query plan, sharing shuffles and lookups."""

    def combine_checks(*families: CheckFamily) -> CheckFamily:
        return lambda scope: [flags for family in families for flags in family(scope)]

    return [
        run_record_checks,
        group_checks.flag_duplicate_keys,
        combine_checks(
            link_checks.flag_household_person_mismatches,
            group_checks.flag_person_numbering,
            *extra_person_checks,
        ),
        combine_checks(
            link_checks.flag_orphans,
            link_checks.flag_parent_mismatches,
            link_checks.flag_child_count_mismatches,
        ),
        combine_checks(
            outlier_check,
            group_checks.flag_missing_nights,
            group_checks.flag_low_volume_files,
        ),
        combine_checks(
            group_checks.flag_sparse_columns,
            group_checks.flag_varying_sleeprooms,
            link_checks.flag_unknown_site_codes,
        ),
    ]


ALL_CHECKS = _build_check_groups()


def all_findings(
    scope: Scope,
    detail_columns: Sequence[str] = tuple(LIST_SEPARATORS),
    checks: Sequence[CheckFamily] = ALL_CHECKS,
) -> DataFrame:
    """Run the checks and return the materialized union of their findings.

    Shared summaries are computed once. Each check group then runs separately to keep the query plans small.
    """
    spark, scope = (
        scope.enrolled.sparkSession,
        replace(scope, details=detail_columns).with_stored_summaries(),
    )

    def run_check(check: CheckFamily) -> DataFrame:
        return build_findings(check(scope), detail_columns)

    return materialize_union(spark, [partial(run_check, check) for check in checks])


def report_findings(scope: Scope) -> DataFrame:
    """Compute the findings required by :func:`issue_report`."""

    def flag_outliers_without_details(scope: Scope) -> list[Flags]:
        return group_checks.count_outliers(replace(scope, details=()))

    return all_findings(
        scope,
        checks=_build_check_groups(
            flag_outliers_without_details,
            [link_checks.flag_persons_of_mismatched_nights],
        ),
    )


def silver_findings(silver: Version, sites: DataFrame, protocol: Protocol) -> DataFrame:
    """Run :func:`report_findings` on silver. The result is empty if there are no collections, assays or household nights."""
    row_counts = silver.sizes(FORMS_BY_NAME)
    if any(row_counts.get(form.name) for form in (COLLECTION, ASSAY, HOUSEHOLD)):
        return report_findings(Scope(silver.forms(), sites, protocol, sizes=row_counts))
    return empty_frame(
        silver.spark,
        StructType.fromDDL(
            " string, ".join([*ISSUE_KEY_COLUMNS, *LIST_SEPARATORS, "weight bigint"])
        ),
    )


def message_findings(scope: Scope) -> DataFrame:
    """Compute the findings required by :func:`issue_messages`."""

    def run_and_reduce(check: CheckFamily, scope: Scope) -> list[Flags]:
        return [
            (
                _reduce_flags_for_messages(flags)
                if flags.route and flags.route.key == "session_id"
                else flags
            )
            for flags in check(scope)
        ]

    return all_findings(
        scope,
        ["session_id", "uniqueid", "value"],
        [partial(run_and_reduce, check) for check in ALL_CHECKS],
    )


def count_issue_records(
    flags: Iterable[Flags], qualifier_expr: str | None = None
) -> DataFrame:
    """Compute the ``record_count`` of each issue.

    Args:
        qualifier_expr: SQL expression that selects the ``qualifier`` column, for checks that have one.
    """
    counts_df = (
        build_findings(flags)
        .groupBy(*ISSUE_KEY_COLUMNS)
        .agg(F.sum("weight").alias("record_count"))
    )
    select_exprs = [
        "form",
        "check_name",
        f"{SEVERITY_SQL} AS severity",
        "mrccode",
        "field",
        "record_count",
        qualifier_expr,
    ]
    return counts_df.selectExpr(*filter(None, select_exprs))


def report_entries(found: DataFrame) -> DataFrame:
    """Project each finding to its ``record_count`` and its entry, if any, for each ``LIST_SEPARATORS`` column."""
    lists_own_records = check_filter_expr(
        lambda check: check.lists_records and not check.lists_children
    )
    lists_records = f"{lists_own_records} OR weight = 0"
    lists_locations = check_filter_expr(lambda check: check.lists_locations)
    return (
        found.selectExpr(
            *ISSUE_KEY_COLUMNS,
            "weight AS record_count",
            f"IF({lists_records}, nullif({trimmed.sql('hhid')}, ''), NULL) AS hhid",
            f"IF({lists_records}, nullif({trimmed.sql('session_id')}, ''), NULL) AS session_id",
            f"IF({lists_locations}, {truncated.sql('clocation')}, NULL) AS code",
        )
        .withColumn("digits", F.expr("nvl2(code, format_string('%.0f', code), NULL)"))
        .withColumn(
            "clocation", map_code_to_label("digits", LOCATION_NAMES, otherwise="digits")
        )
    )


def issue_report(found: DataFrame, sites: DataFrame) -> DataFrame:
    """Return one row per issue with its count, description and full lists of households, sessions and locations."""
    issues_df = with_site_name(
        joined_lists(
            report_entries(found), ISSUE_KEY_COLUMNS, LIST_SEPARATORS, "record_count"
        ),
        sites,
    )
    return issues_df.selectExpr(
        "*", f"{SEVERITY_SQL} AS severity", f"{_DESCRIPTION_SQL} AS detail"
    ).select(*StructType.fromDDL(REPORT_SCHEMA).names)


def issue_summary(found: DataFrame, sites: DataFrame) -> DataFrame:
    """Return the report without its list columns, so row size does not grow with a site's data volume."""
    counts_df = with_site_name(
        found.groupBy(*ISSUE_KEY_COLUMNS).agg(F.sum("weight").alias("record_count")),
        sites,
    )
    columns = (
        name
        for name in StructType.fromDDL(REPORT_SCHEMA).names
        if name not in LIST_SEPARATORS
    )
    return counts_df.selectExpr(
        "*", f"{SEVERITY_SQL} AS severity", f"{_DESCRIPTION_SQL} AS detail"
    ).select(*columns)


def issue_breakdown(issues_df: DataFrame) -> DataFrame:
    """Count ``issue_rows`` by severity, location and check, as an overview for data managers.

    Upload warnings are grouped by country and community, and report issues by site.
    """
    location_columns = [
        name
        for name in ("country", "community", "mrccode", "site")
        if name in issues_df.columns
    ]
    return issues_df.groupBy("severity", *location_columns, "check_name").agg(
        F.count("*").alias("issue_rows")
    )


def issue_messages(found: DataFrame, sites: DataFrame) -> DataFrame:
    """Return one row per issue with a ``message`` giving its count, first offending values and example sessions.

    Outlier values are listed in descending order.

    Args:
        found: Findings with the detail columns ``session_id``, ``uniqueid`` and ``value``.
    """

    def collect_sorted_sql(kind: str) -> str:
        return f"sort_array(collect_list(struct(place, text)) FILTER (WHERE kind = '{kind}')).text AS {kind}s"

    example_expr = f"coalesce(nullif({trimmed.sql('session_id')}, ''), 'record ' || nullif({trimmed.sql('uniqueid')}, ''))"
    issues_df = (
        _first_examples(found, ISSUE_KEY_COLUMNS, example_expr)
        .groupBy(*ISSUE_KEY_COLUMNS)
        .agg(
            F.sum("weight").alias("record_count"),
            F.expr(collect_sorted_sql("value")),
            F.expr(collect_sorted_sql("example")),
        )
        .withColumns(
            {
                "offending_values": F.slice("values", 1, MAX_QUOTED_VALUES),
                "examples": F.slice("examples", 1, MAX_QUOTED_VALUES),
            }
        )
    )
    suffix_expr = f"""IF(size(`values`) > {MAX_QUOTED_VALUES}, '" and others.', '".')"""
    message_expr = f"""concat_ws(' ',
        {_DESCRIPTION_SQL},
        IF(size(`values`) > 0, concat('Found: "', array_join(offending_values, '", "'), {suffix_expr}), NULL),
        IF(size(examples) > 0, concat('See ', array_join(examples, ', '), '.'), NULL)
    )"""
    return with_site_name(issues_df, sites).selectExpr(
        "form",
        "check_name",
        f"{SEVERITY_SQL} AS severity",
        "site",
        "mrccode",
        "field",
        "qualifier",
        "record_count",
        "offending_values",
        "examples",
        f"{message_expr} AS message",
    )


def rebuild_report(
    lake: Lake,
    sites: DataFrame,
    protocol: Protocol,
    measures: SqlFolder = STANDARD_MEASURES,
) -> Version:
    """Validate silver, run the measure SQL files, and replace the report and measures in gold in a single commit."""
    with scratch_space(lake.spark):
        findings_df = silver_findings(lake.silver.current(), sites, protocol)
        with stage_report(lake, findings_df, sites, protocol, measures) as gold:
            return gold


@contextmanager
def stage_report(
    lake: Lake,
    found: DataFrame,
    sites: DataFrame,
    protocol: Protocol,
    measures: SqlFolder,
) -> Iterator[Version]:
    """Yield a staged gold version with the new report and measures, and commit it if the block succeeds.

    A measure SQL file can query any gold table as ``gold_NAME``, including the new report and earlier measures.
    The run date is available as ``as_of`` in ``this_run``.
    """
    spark = lake.spark
    with lake.gold.change() as gold:
        gold.replace(REPORT_TABLE, issue_report(found, sites), lake.site_key)
        table_loaders = {
            f"gold_{name}": partial(gold.read, name) for name in gold.tables
        }
        table_loaders["this_run"] = partial(
            spark.sql, f"SELECT DATE '{protocol.as_of}' AS as_of"
        )
        measure_tables = {}
        for name, query in read_sql_files(spark, measures).items():
            measure_tables[name] = run_query(spark, query, table_loaders)
            table_loaders[f"gold_{name}"] = partial(measure_tables.get, name)
        gold.replace_group("measures", measure_tables)
        yield gold


def _first_examples(
    found: DataFrame, group_columns: Sequence[str], example_expr: str
) -> DataFrame:
    """Return each group's row of ``kind`` 'total' and its top values and examples as ``text``, ranked by ``place``.

    Keeps ``MAX_QUOTED_VALUES + 1`` rows per kind so callers can detect truncation. The limit also bounds what each
    task emits per group.
    """
    unpivot_expr = f"stack(3, 'total', '', weight, 'value', value, 0L, 'example', {example_expr}, 0L) AS (kind, text, weight)"
    sort_descending = f"kind = 'value' AND NOT {check_filter_expr(lambda check: not check.quotes_largest)}"
    rank_window = Window.partitionBy(*group_columns, "kind").orderBy(
        F.expr(f"IF({sort_descending}, -{number.sql('text')}, 0)"), "text"
    )
    return (
        found.selectExpr(*group_columns, unpivot_expr)
        .where("text IS NOT NULL")
        .groupBy(*group_columns, "kind", "text")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("place", F.row_number().over(rank_window))
        .where(f"place <= {MAX_QUOTED_VALUES + 1}")
    )


def _reduce_flags_for_messages(flags: Flags) -> Flags:
    """Reduce each session's flags to the rows a message needs, before the site join fans out blank session IDs."""
    examples_df = _first_examples(
        flags.rows,
        [*ISSUE_KEY_COLUMNS, "session_id"],
        f"nullif({trimmed.sql('uniqueid')}, '')",
    )
    source_exprs = {
        "session_id": "session_id",
        "uniqueid": "IF(kind = 'example', text, NULL)",
    }
    source_exprs["value"] = "IF(kind = 'value', text, NULL)"
    detail_exprs = (
        f"string({source_exprs.get(name, 'NULL')}) AS {name}" for name in DETAIL_COLUMNS
    )
    return replace(
        flags, rows=examples_df.selectExpr(*ISSUE_KEY_COLUMNS, *detail_exprs, "weight")
    )
