"""Keep the stored silver layer up to date, by a full rebuild or an incremental merge of new rows and edited rules."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightcatch.cleaning import by_key
from nightcatch.cleaning.by_key import GROUP, affected_rows
from nightcatch.cleaning.corrections import Corrections
from nightcatch.cleaning.silver import clean_form
from nightcatch.cleaning.tallies import TALLIES, sizes_after_merge
from nightcatch.forms import FORMS, FORMS_BY_NAME, Form
from nightcatch.functions.text import any_blank, sql_literal
from nightcatch.operators.frames import union_all
from nightcatch.operators.lookups import (
    lookup_join,
    semi_join,
    anti_join,
    repeated_keys,
)
from nightcatch.operators.sieve import find_duplicate_candidates
from nightcatch.session import run_concurrently, get_size_limit
from nightcatch.sites import SITE_CLUSTERING_KEYS
from nightcatch.sources.lake import Lake
from nightcatch.sources.layers import Transaction, Version, read_parquet_paths
from nightcatch.sources.workspace import scratch_space


class DuplicateKeyError(RuntimeError):
    """Raised when a silver table contains a complete physical key more than once."""


def rebuild_silver(
    lake: Lake, rules: DataFrame, resolved: Mapping[Form, Corrections] | None = None
) -> Version:
    """Clean all bronze forms and overwrite the entire silver layer.

    Args:
        resolved: The corrections resolved from ``rules``, if the caller has already computed them.
    """
    bronze = lake.bronze.current()
    raw, cluster_keys, sizes = bronze.forms(), {}, {}
    if lake.by_site:
        cluster_keys, sizes = SITE_CLUSTERING_KEYS, bronze.sizes(FORMS_BY_NAME)

    def rebuild_form(form: Form) -> None:
        silver.replace(
            form.name,
            clean_form(raw[form], corrections[form]),
            cluster_keys.get(form, ""),
            sizes.get(form.name, 0),
        )

    with scratch_space(lake.spark), lake.silver.change(from_scratch=True) as silver:
        corrections = resolved or Corrections.of_forms(FORMS, rules)
        _record_source_metadata(silver, bronze, _fingerprint_rules(rules))
        run_concurrently(lake.spark, rebuild_form, FORMS)
        verify_physical_keys(silver.forms(), rules)
    return silver


def update_silver(lake: Lake, rules: DataFrame) -> Version:
    """Update silver to match :func:`rebuild_silver`, cleaning only what new rows and edited rules can affect.

    Silver records which bronze files and rules it was built from, so a run that stopped after loading bronze can simply
    be retried. The first merge indexes bronze by key (:mod:`nightcatch.cleaning.by_key`); later merges scan neither
    bronze nor silver, not even for row counts (:mod:`nightcatch.cleaning.tallies`). A rebuilt bronze layer triggers a
    full rebuild, as do edited rules unless the previous update was an index-based merge.

    A batch with more rows than the index has partitions would read all of them. It is merged with a full scan of bronze
    instead, without copying bronze into the index; the index catches up on the next small batch.
    """
    bronze = lake.bronze.current()
    previous = lake.silver.current()
    fingerprint = _fingerprint_rules(rules)
    new_rows = _get_new_bronze_rows(previous, bronze)
    prev_fingerprint = previous.notes.get("rules", "")
    if new_rows is None or not (
        prev_fingerprint == fingerprint
        or _is_index_current(previous, lake.by_key.current(), bronze)
    ):
        return rebuild_silver(lake, rules)
    if prev_fingerprint == fingerprint and not new_rows:
        return previous

    full_scan = prev_fingerprint == fingerprint and _needs_full_scan(new_rows, bronze)

    def merge_form(form: Form) -> DataFrame:
        form_groups = replaced_groups[form]
        key = f"{by_key.group_key(form)} AS {GROUP}"
        df = lookup_join(
            clean_form(affected[form], corrections[form]).selectExpr("*", key),
            form_groups,
            [GROUP],
            "left_semi",
        )
        upserted = silver.upsert(form.name, df.drop(GROUP), [key], replaced=form_groups)
        # All of a record's bronze rows were cleaned together, so only externally written rows can duplicate their keys.
        unmodified = previous.notes.get("version") == previous.number
        return (
            upserted
            if unmodified
            else semi_join(silver.read(form.name), upserted, ["uniqueid"])
        )

    with scratch_space(lake.spark), lake.silver.change() as silver:
        corrections = Corrections.of_forms(FORMS, rules)
        if full_scan:
            replaced_groups, affected = by_key.affected_by_scan(
                bronze.forms(), new_rows, corrections
            )
        else:
            index = _update_key_index(
                lake, bronze, corrections, fingerprint, prev_fingerprint
            )
            changed_records = [
                by_key.records_of(form, df) for form, df in new_rows.items()
            ]
            if prev_fingerprint != fingerprint:
                changed_records.append(
                    by_key.records_ruled_otherwise(index, prev_fingerprint, fingerprint)
                )
            groups, affected = affected_rows(index, union_all(changed_records))
            replaced_groups = {
                form: groups.where(F.col("form") == form.name).select(GROUP)
                for form in affected
            }
        merged = dict(zip(affected, run_concurrently(lake.spark, merge_form, affected)))
        if merged:
            verify_physical_keys(merged, rules)
        silver.compact(get_size_limit(lake.spark, "uncompactedBatches"))
        sizes = (
            silver.sizes(FORMS_BY_NAME)
            if full_scan
            else sizes_after_merge(lake.by_key, previous, silver, groups, merged)
        )
        for name, size in sizes.items():
            silver.note_size(name, size)
        _record_source_metadata(silver, bronze, fingerprint)
        silver.notes["merged"] = not full_scan
    return silver


def verify_physical_keys(silver: Mapping[Form, DataFrame], rules: DataFrame) -> None:
    """Raise :class:`DuplicateKeyError` if any form has a duplicate complete physical key.

    A record rule that sets the location can give two rows of one id the same key. That is an error in the rules and
    should not block the commit, so it is left to the quality report.
    """
    keys = union_all(
        df.where(~any_blank(form.physical_key)).selectExpr(
            f"{sql_literal(form.name)} AS form",
            "uniqueid",
            (
                "clocation"
                if "clocation" in form.physical_key
                else "string(NULL) AS clocation"
            ),
        )
        for form, df in silver.items()
    )
    location_rules = rules.where(
        "kind = 'record' AND array_contains(correct_fields.field, 'clocation')"
    )
    candidates = find_duplicate_candidates(keys, keys.columns)
    duplicates = repeated_keys(candidates, keys.columns).withColumn(
        "located", F.isnotnull("clocation")
    )
    violations = anti_join(
        duplicates,
        location_rules.withColumn("located", F.lit(True)),
        ["form", "uniqueid", "located"],
    )
    if first := violations.orderBy("form", "uniqueid").first():
        raise DuplicateKeyError(
            f"Silver table {first.form} holds the key of {first.uniqueid!r} more than once."
        )


def _fingerprint_rules(rules: DataFrame) -> str:
    """Return a hash of all rules that ignores row order and the ``note`` column."""
    return str(
        rules.drop("note")
        .selectExpr("sum(CAST(xxhash64(to_json(struct(*))) AS DECIMAL(28)))")
        .first()[0]
    )


def _needs_full_scan(new_rows: Mapping[Form, DataFrame], bronze: Version) -> bool:
    """Return whether a batch's row count exceeds both the ``fewKeys`` limit and the key index's partition count."""
    batch_size = union_all(df.select() for df in new_rows.values()).count()
    if batch_size <= get_size_limit(bronze.spark, "fewKeys"):
        return False
    return batch_size * get_size_limit(bronze.spark, "folderRows") > sum(
        bronze.sizes(FORMS_BY_NAME).values()
    )


def _update_key_index(
    lake: Lake,
    bronze: Version,
    corrections: Mapping[Form, Corrections],
    fingerprint: str,
    silver_fingerprint: str,
) -> Version:
    """Update the key index. It commits before silver, so it also retains the digests of silver's current rules."""
    previous = lake.by_key.current()
    new_rows = _get_new_bronze_rows(previous, bronze)
    if new_rows == {} and previous.notes["rules"] == fingerprint:
        return previous
    with lake.by_key.change(from_scratch=new_rows is None) as index:
        if by_key.rules_table(fingerprint) not in index.tables:
            index.replace(
                by_key.rules_table(fingerprint), by_key.rule_digests(corrections)
            )
        if index.notes.get("rules", fingerprint) != fingerprint:
            changed_records = by_key.records_ruled_otherwise(
                index, index.notes["rules"], fingerprint
            )
            by_key.add_rows(
                index,
                by_key.copies_of(index, changed_records),
                corrections,
                regrouped=True,
            )
        by_key.add_rows(
            index, bronze.forms() if new_rows is None else new_rows, corrections
        )
        required = {
            by_key.COPIES,
            by_key.MEMBERS,
            TALLIES,
            *map(by_key.rules_table, (fingerprint, silver_fingerprint)),
        }
        index.tables = {
            name: table for name, table in index.tables.items() if name in required
        }
        index.compact(get_size_limit(lake.spark, "uncompactedBatches"))
        _record_source_metadata(index, bronze, fingerprint)
    return index


def _is_index_current(silver: Version, index: Version, bronze: Version) -> bool:
    """Return whether the index contains silver's rules and the groups they assign silver's rows to."""
    has_rules = by_key.rules_table(silver.notes["rules"]) in index.tables
    return (
        silver.notes.get("merged", False)
        and has_rules
        and _get_new_bronze_rows(index, bronze) is not None
    )


def _get_new_bronze_rows(
    derived: Version, bronze: Version
) -> dict[Form, DataFrame] | None:
    """Return the bronze rows a derived layer has not processed yet, or None if it was not built from this bronze."""
    processed = {
        form: set(derived.notes.get("bronze_paths", {}).get(form.name, []))
        for form in FORMS
    }
    if "bronze_paths" not in derived.notes or any(
        processed[form] - set(bronze.paths(form.name)) for form in FORMS
    ):
        return None
    new_paths = {
        form: [path for path in bronze.paths(form.name) if path not in processed[form]]
        for form in FORMS
    }
    return {
        form: read_parquet_paths(bronze.spark, paths, form.schema)
        for form, paths in new_paths.items()
        if paths
    }


def _record_source_metadata(
    derived: Transaction, bronze: Version, fingerprint: str
) -> None:
    paths = {form.name: bronze.paths(form.name) for form in FORMS}
    derived.notes.update(bronze_paths=paths, rules=fingerprint, version=derived.number)
