"""Row-level validation rules. All rules for a form are evaluated in a single scan."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from nightcatch.forms import (
    ASSAY,
    CATCH_COLUMNS,
    COLLECTION,
    FORMS,
    HOUR_COLUMNS,
    HOUSEHOLD,
    MOSQUITO,
    PERSON,
    Form,
)
from nightcatch.functions import hours
from nightcatch.functions.text import (
    day,
    instant,
    is_blank,
    sql_literal,
    number,
    trimmed,
)
from nightcatch.protocol import Protocol
from nightcatch.quality.scope import Flags, Scope, flag_rows

# Inclusive (min, max) range of valid codes for each coded field.
CODE_LISTS = {
    COLLECTION: {"datasource": (1, 2), "clocation": (1, 2)},
    MOSQUITO: {"chour": (1, 18), "grossspecies": (1, 9), "abdstatus": (0, 3)},
    ASSAY: {"mosqspecies": (1, 9)},
    PERSON: {"gender": (1, 2)},
}

# Inclusive (min, max) range of plausible values for each numeric field.
PLAUSIBLE_RANGES = {
    HOUSEHOLD: {
        "numsleeprooms": (0, 20),
        "numsleepareas": (0, 20),
        "numhangbednets": (0, 20),
        "numpeople": (1, 15),
    },
    PERSON: {"age": (0, 120)},
}

# Expected formats of tube barcodes and household IDs.
BARCODE_PATTERN = r"^H26-[A-Z0-9]+-([0-9]{4}|BUZ[0-9]+)\z"
HOUSEHOLD_ID_PATTERN = r"^[0-9]{9}\z"

# Aspirations by this method are done in the morning.
MORNING_COLLECTION_METHOD = "4"

# Indexes of the hour columns from 9 pm to 6 am, when an infant should be at home.
INFANT_SLEEP_HOURS = range(
    HOUR_COLUMNS.index("obs_9_10pm"), HOUR_COLUMNS.index("obs_5_6am") + 1
)

# Maximum allowed difference between an entered percentage and the computed one.
PERCENT_TOLERANCE = 0.1


@dataclass(frozen=True)
class RowRule:
    """A validation rule that flags a form's records when a SQL condition is true.

    Besides the form's columns, a condition can reference ``COLUMN_number``, ``COLUMN_day`` and ``COLUMN_time``, and
    for persons ``night``, their encoded hourly observations. Each is parsed once and shared by all rules.

    Attributes:
        value: SQL expression for the offending value to report. Defaults to the field itself.
    """

    form: Form
    check_name: str
    field: str
    condition: str
    value: str | None = None


def apply_rules(scope: Scope, rules: Iterable[RowRule]) -> list[Flags]:
    """Evaluate the rules, producing one flag per record and violated rule."""
    rules_by_form = defaultdict(list)
    for rule in rules:
        rules_by_form[rule.form].append(rule)
    return [
        _apply_form_rules(scope, form, form_rules)
        for form, form_rules in rules_by_form.items()
    ]


def required_field_rules() -> Iterator[RowRule]:
    """Yield rules that flag blank required fields."""
    for form in FORMS:
        for field in form.required:
            yield RowRule(
                form, "missing_required_field", field, is_blank.sql(field), value="NULL"
            )


def code_list_rules() -> Iterator[RowRule]:
    """Yield rules that flag numeric values outside a field's code list."""
    for form, code_ranges in CODE_LISTS.items():
        for field, (min_code, max_code) in code_ranges.items():
            is_invalid_code = f"{field}_number < {min_code} OR {field}_number > {max_code} OR {field}_number % 1 != 0"
            yield RowRule(form, f"invalid_{field}", field, is_invalid_code)
    for hour, field in enumerate(HOUR_COLUMNS, start=1):
        yield RowRule(
            PERSON,
            "invalid_obs_code",
            field,
            f"substr(night, {hour}, 1) = '{hours.UNKNOWN_CODE}'",
        )


def value_range_rules() -> Iterator[RowRule]:
    """Yield rules that flag negative catch counts and implausible household counts or ages."""
    for field in CATCH_COLUMNS:
        yield RowRule(COLLECTION, "negative_count", field, f"{field}_number < 0")
    for form, ranges in PLAUSIBLE_RANGES.items():
        for field, (min_value, max_value) in ranges.items():
            yield RowRule(
                form,
                f"invalid_{field}",
                field,
                f"{field}_number < {min_value} OR {field}_number > {max_value}",
            )


def id_format_rules() -> Iterator[RowRule]:
    """Yield rules that flag malformed session IDs, barcodes and household IDs."""
    yield RowRule(
        COLLECTION, "malformed_session_id", "session_id", "endswith(session_id, '-')"
    )
    is_invalid_barcode = f"mosq_barcode NOT RLIKE r'{BARCODE_PATTERN}' AND NOT {is_blank.sql('mosq_barcode')}"
    yield RowRule(
        MOSQUITO, "invalid_barcode_format", "mosq_barcode", is_invalid_barcode
    )
    is_invalid_hhid = f"{trimmed.sql('hhid')} NOT RLIKE r'{HOUSEHOLD_ID_PATTERN}' AND NOT {is_blank.sql('hhid')}"
    yield RowRule(HOUSEHOLD, "invalid_hhid_format", "hhid", is_invalid_hhid)


def date_and_duration_rules(protocol: Protocol) -> Iterator[RowRule]:
    """Yield rules that flag future or pre-study dates and negative or excessive durations."""
    for form, future_check_name in (
        (COLLECTION, "future_collection_date"),
        (HOUSEHOLD, "future_obs_date"),
    ):
        field = form.date_column
        yield RowRule(
            form, future_check_name, field, f"{field}_day > DATE '{protocol.as_of}'"
        )
        yield RowRule(
            form,
            "date_before_study_start",
            field,
            f"{field}_day < DATE '{protocol.study_start}'",
        )
    time_range_expr = "concat(starttime, ' to ', stoptime)"
    for form in (COLLECTION, MOSQUITO):
        yield RowRule(
            form,
            "impossible_duration",
            "stoptime",
            "stoptime_time < starttime_time",
            time_range_expr,
        )
    max_duration_micros = protocol.longest_catch_hours * 3600 * 10**6
    is_too_long = f"unix_micros(stoptime_time) - unix_micros(starttime_time) > {max_duration_micros}"
    yield RowRule(
        COLLECTION, "duration_too_long", "stoptime", is_too_long, time_range_expr
    )


def collection_hour_rules() -> Iterator[RowRule]:
    """Yield rules that flag mosquitoes caught outside the 6 pm to 6 am collection window."""
    yield RowRule(MOSQUITO, "chour_before_6pm", "chour", "chour_number IN (1, 2)")
    is_night_collection = f"{trimmed.sql('aspirations_method')} IS DISTINCT FROM '{MORNING_COLLECTION_METHOD}'"
    yield RowRule(
        MOSQUITO,
        "chour_after_6am",
        "chour",
        f"chour_number IN (15, 16, 17, 18) AND {is_night_collection}",
    )


def assay_consistency_rules() -> Iterator[RowRule]:
    """Yield rules that flag inconsistent counts and percentages in insecticide assays."""
    for count_field, exceeds_check_name, percent_field in (
        ("numdead", "dead_exceeds_tested", "pctmortality"),
        ("numkd", "kd_exceeds_tested", "pctkd"),
    ):
        ratio_expr = f"concat({count_field}, ' of ', numtested)"
        yield RowRule(
            ASSAY,
            exceeds_check_name,
            count_field,
            f"{count_field}_number > numtested_number",
            ratio_expr,
        )
        abs_error_expr = f"abs({percent_field}_number - try_divide({count_field}_number, numtested_number) * 100)"
        exceeds_tolerance = (
            f"numtested_number > 0 AND {abs_error_expr} > {PERCENT_TOLERANCE}D"
        )
        yield RowRule(
            ASSAY,
            "pct_inconsistency",
            percent_field,
            exceeds_tolerance,
            f"concat({percent_field}, '% for ', {ratio_expr})",
        )


def observation_pattern_rules() -> Iterator[RowRule]:
    """Yield rules that flag gaps and implausible patterns in a resident's hourly observations."""
    observed_hours_expr = f"replace(night, '{hours.MISSING}')"

    def all_observed_equal_sql(code: str) -> str:
        return f"contains(night, '{code}') AND replace({observed_hours_expr}, '{code}') = ''"

    for check_name, condition in (
        ("obs_missing_hours", f"night RLIKE '{hours.MISSING}[^{hours.MISSING}]'"),
        ("away_entire_night", all_observed_equal_sql(hours.AWAY)),
        ("asleep_entire_night", all_observed_equal_sql(hours.ASLEEP_WITHOUT_NET)),
        ("obs_transition_net_out_net", f"contains(night, '{hours.NET_OUT_NET}')"),
    ):
        yield RowRule(PERSON, check_name, "obs_*", condition, value="night")
    is_away_at_night = f"contains(substr(night, {INFANT_SLEEP_HOURS.start + 1}, {len(INFANT_SLEEP_HOURS)}), '{hours.AWAY}')"
    yield RowRule(
        PERSON, "infant_away_night", "age", f"age_number < 1 AND {is_away_at_night}"
    )


def all_rules(protocol: Protocol) -> list[RowRule]:
    """Return all row-level rules."""
    return [
        *required_field_rules(),
        *code_list_rules(),
        *value_range_rules(),
        *id_format_rules(),
        *date_and_duration_rules(protocol),
        *collection_hour_rules(),
        *assay_consistency_rules(),
        *observation_pattern_rules(),
    ]


def _apply_form_rules(scope: Scope, form: Form, rules: list[RowRule]) -> Flags:
    conditions_sql = " ".join(rule.condition for rule in rules)
    parsed_columns = {
        f"{column}_{suffix}": parser(column)
        for column in form.declared
        for suffix, parser in (("number", number), ("day", day), ("time", instant))
        if f"{column}_{suffix}" in conditions_sql
    }
    if form is PERSON:
        parsed_columns["night"] = hours.encode_night_hours()
    violated_indexes_sql = ", ".join(
        f"IF({rule.condition}, {index}, -1)" for index, rule in enumerate(rules)
    )
    violations_df = (
        scope.rows(form)
        .withColumns(parsed_columns)
        .selectExpr(
            "*", f"explode(array_remove(array({violated_indexes_sql}), -1)) AS broken"
        )
    )
    value_cases_sql = " ".join(
        f"WHEN {index} THEN {rule.value or rule.field}"
        for index, rule in enumerate(rules)
    )
    return flag_rows(
        form,
        violations_df,
        scope.route(form),
        check_name=f"array({', '.join(sql_literal(rule.check_name) for rule in rules)})[broken]",
        field=f"array({', '.join(sql_literal(rule.field) for rule in rules)})[broken]",
        value=f"CASE broken {value_cases_sql} END",
    )
