"""Resolve the ordered rules into one lookup table, so that applying them takes a single join however they chain.

A session rule renames a session, optionally only at one location, and may set other fields, including the location.
Rules apply in ascending ``rule_id`` order and each sees the results of earlier ones, so a rule list can contain chains,
swaps and reversals. The outcome for a row depends only on its session and location, so it can be precomputed from the
rules alone. The record rules and exclusions for one id also form a chain, in which the id never changes.

A *transition* describes what happens to rows that reach a rule with a given ``location`` or, if that is null, with any
location not in ``ruled_out``: they receive a ``patch`` of column values and continue to the rule ``next_rule_id``. Each
session or id also has an *entry* transition, which has a null ``rule_id`` and points to its first rule. A location is
tracked only along chains that lead to a rule that filters on it.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightcatch.forms import FORMS
from nightcatch.functions.text import sql_literal
from nightcatch.operators.frames import union_all
from nightcatch.sources.workspace import materialize_with_metrics

SESSION_FORMS = tuple(form for form in FORMS if "session_id" in form.declared)
LOCATION_FORMS = tuple(form for form in SESSION_FORMS if "clocation" in form.declared)
HAS_LOCATION = (
    f"form IN ({', '.join(sql_literal(form.name) for form in LOCATION_FORMS)})"
)
IS_ENTRY = "rule_id IS NULL"

# The patch key that marks a row as excluded. No form has a column with this name.
EXCLUDED = "excluded"

# Each pass multiplies the number of rules a transition spans by this factor, so a 1,000-rule chain takes five passes.
JUMP_FACTOR = 5

# The next-rule search works on blocks of 2**16 rule ids, which bounds the size of its window partitions.
BLOCK_BITS = 16

_NOWHERE = "CAST(array() AS ARRAY<STRING>)"
_UNCHANGED = "CAST(map() AS MAP<STRING, STRING>)"


def build_session_steps(rules: DataFrame) -> DataFrame:
    """Convert the session rules that can match a row into *steps*.

    Step ``rule_id`` matches the rows of ``form`` whose ``key_column`` equals ``key``, at ``location`` or, if that is
    null, at any location. It applies ``patch``, after which their key is ``new_key``.
    """
    form_names = ", ".join(sql_literal(form.name) for form in SESSION_FORMS)
    steps = rules.where(
        f"kind = 'session' AND form IN ({form_names}) AND session_id IS NOT NULL"
    ).selectExpr(
        "form",
        "rule_id",
        "'session_id' AS key_column",
        "session_id AS key",
        f"IF({HAS_LOCATION}, clocation, NULL) AS location",
        _apply_fixes_sql(
            "map('session_id', correct_session_id)", "fix.field IS NOT NULL"
        )
        + " AS patch",
    )
    return steps.withColumn("new_key", F.expr("patch['session_id']"))


def build_record_steps(rules: DataFrame) -> DataFrame:
    """Convert the record rules and exclusions that can match a row to the schema of :func:`build_session_steps`."""
    patch_sql = _apply_fixes_sql(_UNCHANGED, f"fix.field != '{EXCLUDED}'")
    return rules.where(
        "kind IN ('record', 'exclusion') AND uniqueid IS NOT NULL"
    ).selectExpr(
        "form",
        "rule_id",
        "'uniqueid' AS key_column",
        "uniqueid AS key",
        "string(NULL) AS location",
        f"IF(kind = 'exclusion', map('{EXCLUDED}', ''), {patch_sql}) AS patch",
        "uniqueid AS new_key",
    )


def matches_location_sql(transition: str, location: str) -> str:
    """Return SQL that tests whether a transition struct matches a location. Exactly one per rule or session does."""
    not_ruled_out = (
        f"array_contains({transition}.ruled_out, string({location})) IS NOT TRUE"
    )
    return f"IF({transition}.location IS NULL, {not_ruled_out}, {transition}.location <=> {location})"


def patched_location_sql(patch: str, location: str) -> str:
    """Return SQL for a row's location after the patch is applied."""
    return (
        f"IF(map_contains_key({patch}, 'clocation'), {patch}['clocation'], {location})"
    )


def resolve_chains(steps: DataFrame) -> DataFrame:
    """Return ``form``, ``key_column``, ``key`` and each resolved ``chain`` for the sessions and ids in the steps.

    A chain is a transition with the combined ``patch`` and the number of ``rules_applied``. Select the one for a row
    with :func:`matches_location_sql`.
    """
    *_, transitions = expand_transitions(steps)
    chain = "struct(location, ruled_out, patch, rules_applied) AS chain"
    return transitions.where(IS_ENTRY).selectExpr("form", "key_column", "key", chain)


def expand_transitions(steps: DataFrame) -> Iterator[DataFrame]:
    """Yield all transitions spanning one rule, then ``JUMP_FACTOR`` rules and so on, until every entry is resolved.

    Each pass extends and materializes only the transitions that still have a next rule.
    """
    resolved = []
    pending_count_sql = f"count_if({IS_ENTRY} AND next_rule_id IS NOT NULL)"
    transitions, (num_pending,) = materialize_with_metrics(
        _build_single_step_transitions(steps), pending_count_sql
    )
    yield transitions
    while num_pending:
        lookup = key_transitions_by_rule(union_all([*resolved, transitions]))
        pending = transitions.where("next_rule_id IS NOT NULL")
        for _ in range(JUMP_FACTOR - 1):
            pending = _extend_transitions(pending, lookup)
        resolved.append(transitions.where("next_rule_id IS NULL"))
        transitions, (num_pending,) = materialize_with_metrics(
            pending, pending_count_sql
        )
        yield union_all([*resolved, transitions])


def key_transitions_by_rule(transitions: DataFrame) -> DataFrame:
    """Return each transition as the struct ``ahead``, with its rule id as the join key ``at_rule``."""
    struct_sql = (
        "struct(location, ruled_out, patch, rules_applied, next_rule_id) AS ahead"
    )
    return transitions.selectExpr("rule_id AS at_rule", struct_sql)


def _extend_transitions(transitions: DataFrame, lookup: DataFrame) -> DataFrame:
    """Compose each transition with the next. One without a known location fans out by the next rule's locations."""
    has_location = "(location IS NOT NULL OR map_contains_key(patch, 'clocation'))"
    allowed = "array_contains(ruled_out, ahead.location) IS NOT TRUE"
    location_cond = f"IF({has_location}, {matches_location_sql('ahead', patched_location_sql('patch', 'location'))}, {allowed})"
    retained_patch = (
        "map_filter(patch, (name, _) -> NOT map_contains_key(ahead.patch, name))"
    )
    # Salt the null join key of resolved transitions to spread them across tasks and avoid skew.
    rule_cond = "coalesce(next_rule_id, xxhash64(key, rule_id)) = at_rule AND next_rule_id IS NOT NULL"
    return transitions.join(
        lookup, F.expr(f"{rule_cond} AND {location_cond}"), "left"
    ).selectExpr(
        "form",
        "key_column",
        "key",
        "rule_id",
        f"IF({has_location}, location, ahead.location) AS location",
        f"IF({has_location} OR ahead IS NULL, ruled_out, array_union(ruled_out, ahead.ruled_out)) AS ruled_out",
        f"IF(ahead IS NULL, patch, map_concat({retained_patch}, ahead.patch)) AS patch",
        "rules_applied + coalesce(ahead.rules_applied, 0) AS rules_applied",
        "ahead.next_rule_id",
    )


def _apply_fixes_sql(patch: str, predicate: str) -> str:
    """Return SQL that merges each ``fix`` in ``correct_fields`` matching ``predicate`` into a patch, in list order."""
    return f"""aggregate(
        filter(coalesce(correct_fields, array()), fix -> {predicate}),
        {patch},
        (so_far, fix) -> map_concat(map_filter(so_far, (name, _) -> name != fix.field), map(fix.field, fix.value))
    )"""


def _build_single_step_transitions(steps: DataFrame) -> DataFrame:
    """Build the entry transitions and each rule's transitions for the rows it matches and the rows it skips."""

    def transition_sql(
        key: str, location: str, ruled_out: str, patch: str, applied: int
    ) -> str:
        fields = f"{location} AS location, {ruled_out} AS ruled_out, {patch} AS patch, {applied} AS rules_applied"
        return f"struct({key} AS key, {fields})"

    matched = transition_sql("key", "location", _NOWHERE, "patch", 1)
    skipped = transition_sql("key", "string(NULL)", "array(location)", _UNCHANGED, 0)
    entry = transition_sql("stop", "string(NULL)", _NOWHERE, _UNCHANGED, 0)
    # A transition (`arrival`) ends at a key (`stop`). Its next rule is the first later rule on that key (`departure`).
    events = steps.selectExpr(
        "form",
        "key_column",
        "rule_id",
        f"shiftright(rule_id, {BLOCK_BITS}) AS block",
        f"""inline(array(
            struct(key AS stop, rule_id AS departure, IF(location IS NULL, NULL, {skipped}) AS arrival),
            struct(new_key AS stop, bigint(NULL) AS departure, {matched} AS arrival)
        ))""",
    )
    key_cols = ["form", "key_column", "stop"]
    later_blocks = (
        Window.partitionBy(*key_cols)
        .orderBy(F.desc("block"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    later_rules = later_blocks.partitionBy(*key_cols, "block").orderBy(
        F.desc_nulls_first("rule_id"), "departure"
    )
    # End each block with a sentinel row (null rule_id) that holds the first rule of the later blocks.
    # The sentinel of the block with the key's first rule also carries the entry transition.
    sentinels = (
        events.groupBy(*key_cols, "block")
        .agg(F.min("departure").alias("first_rule"))
        .withColumns(
            {
                "departure": F.min("first_rule").over(later_blocks),
                "opens": F.col("first_rule")
                == F.min("first_rule").over(Window.partitionBy(*key_cols)),
            }
        )
        .selectExpr(
            *key_cols,
            "block",
            "first_rule",
            "departure",
            f"IF(opens, {entry}, NULL) AS arrival",
        )
    )
    return (
        events.unionByName(sentinels, allowMissingColumns=True)
        .withColumn(
            "next_rule_id",
            F.coalesce("first_rule", F.min("departure").over(later_rules)),
        )
        .where("arrival IS NOT NULL")
        .select("form", "key_column", "rule_id", "arrival.*", "next_rule_id")
    )
