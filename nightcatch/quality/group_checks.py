"""Group-level data quality checks that compare records within a single form.

Each check partially aggregates its groups before the shuffle, then joins the result back if it needs row-level
detail. Full groups are never buffered in a window or collected into an array.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightcatch.forms import ASSAY, COLLECTION, HOUSEHOLD, MOSQUITO, PERSON, Form
from nightcatch.functions.text import (
    any_blank_sql,
    day,
    sql_literal,
    number,
    trimmed,
    truncated,
)
from nightcatch.operators.days import absences_by_week
from nightcatch.operators.frames import union_all
from nightcatch.operators.lookups import (
    filter_varying_groups,
    lookup_join,
    repeated_keys,
    filter_duplicate_rows,
)
from nightcatch.operators.sieve import (
    BloomFilter,
    find_duplicate_candidates,
    should_use_bloom_filter,
)
from nightcatch.quality.outliers import (
    PEER_GROUP_KEY,
    unpivot_catches,
    find_outlier_counts,
)
from nightcatch.quality.scope import Flags, Scope, flag_rows, summarize_person_sessions
from nightcatch.sources.workspace import materialize, materialize_with_metrics

# An archive that contributes at most this many collections suggests a tablet that is hardly used or not syncing.
LOW_VOLUME_RECORDS = 2


class _UniqueKey(NamedTuple):
    """A uniqueness constraint on the SQL expressions in ``parts``. Rows with a blank ``filled`` column are skipped."""

    check_name: str
    field: str
    parts: Sequence[str]
    filled: Sequence[str] = ()


_RECORD_ID_KEY = _UniqueKey(
    "duplicate_uniqueid", "uniqueid", ["uniqueid"], ["uniqueid"]
)
_TRIMMED_COLLECTION_KEY = [trimmed.sql(column) for column in COLLECTION.physical_key]
_UNIQUE_KEYS = {
    COLLECTION: [
        _UniqueKey(
            "duplicate_collection_key",
            "uniqueid",
            _TRIMMED_COLLECTION_KEY,
            COLLECTION.physical_key,
        ),
        _UniqueKey(
            "duplicate_session_datasource", "session_id", COLLECTION.logical_key
        ),
    ],
    MOSQUITO: [
        _RECORD_ID_KEY,
        _UniqueKey(
            "duplicate_barcode", "mosq_barcode", ["mosq_barcode"], ["mosq_barcode"]
        ),
    ],
    ASSAY: [_RECORD_ID_KEY],
    HOUSEHOLD: [
        _RECORD_ID_KEY,
        _UniqueKey("duplicate_hhid_per_date", "hhid", ["hhid", "dateofobservation"]),
    ],
    PERSON: [_RECORD_ID_KEY],
}


def flag_duplicate_keys(scope: Scope) -> list[Flags]:
    """Flag records with a duplicate ID or business key within their site.

    The keys of all forms are counted in a single aggregation. Only forms that contain duplicates are scanned again.
    """
    key_cols = ["form", "check_name", "key"]
    keyed_dfs = {form: _explode_unique_keys(scope, form) for form in _UNIQUE_KEYS}
    duplicate_keys_df, duplicate_counts = materialize_with_metrics(
        repeated_keys(
            find_duplicate_candidates(
                union_all(df.select(*key_cols) for df in keyed_dfs.values()), key_cols
            ),
            key_cols,
        ),
        *(f"count_if(form = {sql_literal(form.name)})" for form in keyed_dfs),
    )
    flags = []
    for (form, df), duplicate_count in zip(keyed_dfs.items(), duplicate_counts):
        if duplicate_count and should_use_bloom_filter(duplicate_keys_df):
            df = BloomFilter.of(
                duplicate_keys_df.where(F.col("form") == form.name),
                key_cols,
                duplicate_count,
            ).catch(df, key_cols)
        duplicates_df = (
            lookup_join(df, duplicate_keys_df, key_cols, "left_semi")
            if duplicate_count
            else df.limit(0)
        )
        if form is PERSON and duplicate_count:
            # A duplicate within a site is also a global duplicate, so only those persons need the site lookup.
            with_site_df = lookup_join(
                duplicates_df, scope.route(PERSON).sites, ["session_id"], "inner"
            )
            duplicates_df = filter_duplicate_rows(with_site_df, ["mrccode", "uniqueid"])
        flags.append(
            flag_rows(
                form, duplicates_df, scope.route(MOSQUITO) if form is MOSQUITO else None
            )
        )
    return flags


def _explode_unique_keys(scope: Scope, form: Form) -> DataFrame:
    """Explode each record into one row per applicable unique key."""
    site_cols = ["mrccode"] if "mrccode" in form.declared else []

    def build_key_struct_sql(key: _UniqueKey) -> str:
        labels_sql = f"{sql_literal(form.name)} AS form, {sql_literal(key.check_name)} AS check_name, {sql_literal(key.field)} AS field"
        struct_sql = f"struct({labels_sql}, {key.field} AS value, array({', '.join([*site_cols, *key.parts])}) AS key)"
        return (
            f"IF({any_blank_sql(key.filled)}, NULL, {struct_sql})"
            if key.filled
            else struct_sql
        )

    explode_sql = (
        f"inline(array({', '.join(map(build_key_struct_sql, _UNIQUE_KEYS[form]))}))"
    )
    return scope.rows(form).selectExpr("*", explode_sql).where("key IS NOT NULL")


def flag_sparse_columns(scope: Scope) -> list[Flags]:
    """Flag columns that are null in more than half of a site's records.

    Each record is encoded as a null bitmask with one bit per column, so all forms can share a single aggregation.
    """
    columns_by_form = {
        form: scope.rows(form).columns for form in (COLLECTION, MOSQUITO, HOUSEHOLD)
    }

    def build_null_bitmasks(form: Form) -> DataFrame:
        bitmask_sql = " + ".join(
            f"nvl2({column}, 0L, {1 << index}L)"
            for index, column in enumerate(columns_by_form[form])
        )
        return scope.rows(form).selectExpr(
            f"{sql_literal(form.name)} AS form", "mrccode", f"{bitmask_sql} AS gaps"
        )

    null_counts_sql = ", ".join(
        f"sum(bit_get(gaps, {index}))"
        for index in range(max(map(len, columns_by_form.values())))
    )
    column_names_sql = ", ".join(
        f"{sql_literal(form.name)}, array({', '.join(map(sql_literal, columns))})"
        for form, columns in columns_by_form.items()
    )
    sparse_df = (
        union_all(map(build_null_bitmasks, columns_by_form))
        .groupBy("form", "mrccode")
        .agg(F.expr("count(*) AS records"), F.expr(f"array({null_counts_sql}) AS gaps"))
        .selectExpr("form", "mrccode", "records", "posexplode(gaps) AS (place, weight)")
        .where("2 * weight > records")
    )
    # The mosquito site mapping also covers every site of the other two forms.
    issue_exprs = {
        "form": "form",
        "check_name": "'sparse_column'",
        "field": f"map({column_names_sql})[form][place]",
    }
    return [flag_rows(MOSQUITO, sparse_df, scope.route(MOSQUITO), **issue_exprs)]


def flag_low_volume_files(scope: Scope) -> list[Flags]:
    """Flag archives that contribute at most ``LOW_VOLUME_RECORDS`` collections to a site."""
    low_volume_df = (
        scope.rows(COLLECTION)
        .groupBy("mrccode", "file_name")
        .count()
        .where(f"count <= {LOW_VOLUME_RECORDS}")
    )
    return [
        flag_rows(
            COLLECTION,
            low_volume_df,
            check_name="'low_device_record_count'",
            field="'file_name'",
            value="file_name",
        )
    ]


def flag_missing_nights(scope: Scope) -> list[Flags]:
    """Flag each night on which a household that its site visited that week has no collection."""
    missing_df = absences_by_week(
        scope.rows(COLLECTION).withColumn("day", day("dateofcollection")),
        ["mrccode"],
        "hhid",
    )
    check_name = "'missing_collection_night'"
    return [
        flag_rows(
            COLLECTION,
            missing_df,
            check_name=check_name,
            field="'dateofcollection'",
            qualifier="day",
            value="hhid",
        )
    ]


def count_outliers(scope: Scope) -> list[Flags]:
    """Flag catch counts above the upper Tukey fence for their household and location."""
    catches_df = unpivot_catches(scope.rows(COLLECTION))
    outliers_df = find_outlier_counts(catches_df)
    if "session_id" in scope.details:
        outliers_df = lookup_join(
            catches_df, outliers_df, [*PEER_GROUP_KEY, "caught"], "left_semi"
        ).withColumn("frequency", F.lit(1))
    issue_exprs = {
        "qualifier": "location",
        "value": "format_number(caught, '0.######')",
        "weight": "frequency",
    }
    return [
        flag_rows(COLLECTION, outliers_df, check_name="'count_outlier'", **issue_exprs)
    ]


def flag_varying_sleeprooms(scope: Scope) -> list[Flags]:
    """Flag all nights of households whose number of sleeping rooms varies between visits."""
    inconsistent_df = filter_varying_groups(
        scope.rows(HOUSEHOLD), ["mrccode", "hhid"], number.sql("numsleeprooms")
    )
    check_name = "'sleeprooms_inconsistent_across_visits'"
    return [
        flag_rows(
            HOUSEHOLD,
            inconsistent_df,
            check_name=check_name,
            field="'numsleeprooms'",
            value="numsleeprooms",
        )
    ]


def flag_person_numbering(scope: Scope) -> list[Flags]:
    """Flag all persons in sessions that are not numbered sequentially from 1 to n.

    A session in which everyone has the same number passes: this indicates a stuck counter, which the gold layer fixes.
    """
    persons_df = scope.rows(PERSON)
    session_key = ["session_id"]
    bloom_filter = (
        _suspect_numbering_filter(persons_df)
        if should_use_bloom_filter(persons_df)
        else None
    )

    def filter_candidates(df: DataFrame) -> DataFrame:
        return bloom_filter.catch(df, session_key) if bloom_filter else df

    misnumbered_df = (
        filter_candidates(persons_df)
        .where("session_id != ''")
        .groupBy("session_id", truncated("individualnum").alias("serial"))
        .agg(F.count("*").alias("holders"))
        .groupBy("session_id")
        .agg(
            F.expr("min(serial) AS lowest"),
            F.expr("max(serial) AS highest"),
            F.expr("count(serial) AS serials"),
            F.expr("sum(holders) FILTER (WHERE serial IS NOT NULL) AS numbered"),
        )
        .where("serials > 0 AND NOT (serials = 1 AND numbered > 1)")
        .where("NOT (lowest = 1 AND highest = numbered AND serials = numbered)")
    )
    if summarize_person_sessions in scope.coarse:
        misnumbered_df = materialize(misnumbered_df)
    return [
        flag_rows(
            PERSON,
            lookup_join(
                filter_candidates(
                    scope.detailed(summarize_person_sessions, misnumbered_df)
                ),
                misnumbered_df,
                session_key,
                "left_semi",
            ),
            scope.route(PERSON),
            check_name="'individualnum_not_sequential'",
            field="'individualnum'",
            value="individualnum" if "value" in scope.details else "NULL",
        )
    ]


def _suspect_numbering_filter(persons_df: DataFrame) -> BloomFilter:
    """Build a Bloom filter of the sessions that may not be numbered 1 to n.

    Numbers are packed into a bitmask, so a session is shuffled as one row. Sessions with more persons than the
    bitmask can hold are always included.
    """
    bit_sql = "IF(serial BETWEEN 1 AND 63, shiftleft(1L, try_cast(serial AS INT)), 0L)"
    agg_exprs = (
        "count(*) AS persons",
        "max(serial) AS highest",
        f"bit_count(bit_or({bit_sql})) AS serials",
    )
    serials_df = persons_df.select(
        "session_id", truncated("individualnum").alias("serial")
    )
    sessions_df = serials_df.groupBy("session_id").agg(*map(F.expr, agg_exprs))
    return BloomFilter.of_computed(
        sessions_df.where("serials != persons OR highest != persons"), ["session_id"]
    )
