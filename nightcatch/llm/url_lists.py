"""Point-in-time URL filtering: match each capture against the list as of its fetch time, using only DataFrame APIs.

A list is a change log. Starting at ``effective_at``, each entry sets the ``action`` of a ``pattern`` to ``block`` or
``allow``, or deletes the pattern with ``remove``. A pattern is a host, which also matches its subdomains, plus an
optional path, which also matches its subpaths. Among active patterns, the longest host wins, then the longest path.

Matching ignores the scheme, user, port, query, fragment, host case, a trailing dot in the host, and empty path segments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightcatch.llm.corpus import pack_other_columns
from nightcatch.operators.lookups import lookup_join
from nightcatch.sources.workspace import materialize

VERDICT_COLUMNS = ("host", "blocked", "pattern", "action", "valid_from", "valid_to")
# In ascending precedence, used to break ties between entries with the same pattern and timestamp.
ACTIONS = ("remove", "allow", "block")

_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?(?:[^/?#]*@)?(\[[^\]/]*+\]|[^:/?#\s]*+)[^/?#]*+([^?#\s]*+)"
_PERIOD_SECONDS = 30 * 24 * 3600


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Return each pattern's actions as ``[valid_from, valid_to)`` intervals, with a null ``valid_to`` if still active.

    Entries missing a host, a date or a known action are ignored. Every other entry closes the previous interval, so a
    pattern's intervals never overlap. The window is partitioned by pattern and time bucket to avoid sorting a
    pattern's full history in a single task.
    """
    labels, segments = _parse_url("pattern")
    changes = materialize(
        entries.where(
            F.col("action").isin(*ACTIONS)
            & F.col("effective_at").isNotNull()
            & (F.size(labels) > 0)
        )
        .groupBy(
            _build_pattern(labels, segments).alias("pattern"),
            F.size(labels).alias("host_depth"),
            F.size(segments).alias("path_depth"),
            F.col("effective_at").cast("timestamp").alias("valid_from"),
        )
        .agg(
            F.max_by(
                "action", F.array_position(F.lit(list(ACTIONS)), F.col("action"))
            ).alias("action")
        )
        .withColumn("period", _time_bucket("valid_from"))
    )
    first_in_next_period = F.lead(F.min("valid_from")).over(
        Window.partitionBy("pattern").orderBy("period")
    )
    next_in_period = F.lead("valid_from").over(
        Window.partitionBy("pattern", "period").orderBy("valid_from")
    )
    return (
        changes.join(
            changes.groupBy("pattern", "period").agg(
                first_in_next_period.alias("valid_to")
            ),
            ["pattern", "period"],
        )
        .withColumn("valid_to", F.coalesce(next_in_period, "valid_to"))
        .where("action != 'remove'")
        .drop("period")
    )


def classify_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Classify each capture's ``url`` using the entries that were active at its ``fetched_at``.

    Captures with no matching entry, no host or no timestamp are not blocked. Every row is classified, including
    duplicates. Other columns are preserved unless they share a name with an output column. An empty list blocks
    nothing. URLs can be any length, since they are only looked up at the host and path depths present in the list.

    Returns:
        The input rows with ``host``, ``blocked``, and the ``pattern``, ``action``, ``valid_from`` and ``valid_to`` of
        the best-matching interval, if any.
    """
    intervals = materialize(validity_intervals(entries))
    host_depths, path_depths = intervals.agg(
        F.collect_set("host_depth"), F.collect_set("path_depth")
    ).first()
    max_host_depth = max(host_depths, default=0)
    max_path_depth = max(path_depths, default=0)
    labels, segments = _parse_url("url")
    # Truncate to the deepest pattern: deeper parts cannot affect a match, so captures differing only there share a key.
    keyed_captures = captures.select(
        pack_other_columns(captures, *VERDICT_COLUMNS),
        F.nullif(F.array_join(labels, "."), F.lit("")).alias("host"),
        F.reverse(F.slice(F.reverse(labels), 1, max_host_depth)).alias("labels"),
        F.slice(segments, 1, max_path_depth).alias("segments"),
        F.col("fetched_at").cast("timestamp"),
    )
    join_keys = ["labels", "segments", "fetched_at"]
    candidate_pattern = _build_pattern(
        F.expr("slice(labels, -suffix, suffix)"), F.expr("slice(segments, 1, prefix)")
    )
    candidates = (
        keyed_captures.select(*join_keys)
        .distinct()
        .withColumn("suffix", _explode_depths(host_depths, "labels"))
        .withColumn("prefix", _explode_depths(path_depths, "segments"))
        .select(
            *join_keys,
            candidate_pattern.alias("pattern"),
            _time_bucket("fetched_at").alias("period"),
        )
    )
    longest_match = F.max(
        F.struct(
            "host_depth", "path_depth", "pattern", "action", "valid_from", "valid_to"
        )
    )
    best_matches = (
        _as_of_join(materialize(candidates), intervals)
        .groupBy(*join_keys)
        .agg(longest_match.alias("entry"))
    )
    return lookup_join(keyed_captures, best_matches, join_keys).select(
        "other.*",
        "host",
        F.col("entry.action").eqNullSafe("block").alias("blocked"),
        *(f"entry.{name}" for name in VERDICT_COLUMNS[2:]),
    )


def _as_of_join(candidates: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each candidate to the interval of its pattern that contains its ``fetched_at``.

    The join key includes the time bucket, so each candidate is compared only with nearby intervals rather than the
    pattern's full history.
    """
    overlaps = F.col("period").between(
        _time_bucket("valid_from"), F.coalesce(_time_bucket("valid_to"), "period")
    )
    intervals_by_period = (
        candidates.select("pattern", "period")
        .distinct()
        .join(intervals, "pattern")
        .where(overlaps)
    )
    return lookup_join(
        candidates, intervals_by_period, ["pattern", "period"], "inner"
    ).where("valid_from <= fetched_at AND (valid_to IS NULL OR fetched_at < valid_to)")


def _time_bucket(timestamp_col: str) -> Column:
    return F.floor(F.unix_seconds(timestamp_col) / _PERIOD_SECONDS)


def _parse_url(url_col: str) -> tuple[Column, Column]:
    """Split a URL into its host labels and path segments."""
    host = F.lower(F.regexp_extract(url_col, _URL_PATTERN, 1))
    path = F.regexp_extract(url_col, _URL_PATTERN, 2)
    return F.array_remove(F.split(host, r"\."), ""), F.array_remove(
        F.split(path, "/"), ""
    )


def _build_pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def _explode_depths(depths: list[int], array_col: str) -> Column:
    return F.explode(
        F.filter(
            F.lit(depths).cast("array<int>"), lambda depth: depth <= F.size(array_col)
        )
    )
