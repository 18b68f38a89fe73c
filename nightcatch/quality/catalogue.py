"""Registry of quality checks by name, with each check's severity, message template and reporting options."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from nightcatch.functions.text import sql_literal

ERROR = "ERROR"
WARNING = "WARNING"


@dataclass(frozen=True)
class Check:
    """Reporting options for a check's issues.

    Attributes:
        wording: Message template that follows the issue's count. ``{field}`` is replaced with the field name.
        lists_records: Whether the report lists the affected households and sessions.
        lists_locations: Whether the report lists their locations (indoor or outdoor).
        lists_children: Whether those values are taken from the flagged records' child records instead.
        quotes_largest: Whether the message shows the largest offending numbers instead of the first string values.
    """

    severity: str
    wording: str
    lists_records: bool = True
    lists_locations: bool = True
    lists_children: bool = False
    quotes_largest: bool = False


CHECKS = {
    "missing_column": Check(
        ERROR, "record(s) came in a table without the required column {field}"
    ),
    "missing_required_field": Check(
        ERROR, "record(s) leave {field} blank, though it is required"
    ),
    "sparse_column": Check(
        WARNING, "record(s), more than half of the site's, have nothing in {field}"
    ),
    "invalid_mrccode": Check(ERROR, "record(s) carry a site code that is not enrolled"),
    "invalid_datasource": Check(
        ERROR,
        "collection(s) give a method other than 1 (landing catch) or 2 (aspiration)",
    ),
    "invalid_clocation": Check(
        ERROR, "collection(s) give a location other than 1 (outdoor) or 2 (indoor)"
    ),
    "invalid_chour": Check(ERROR, "mosquito(es) have an hour code outside 1 to 18"),
    "invalid_grossspecies": Check(
        ERROR, "mosquito(es) have a species code outside 1 to 9"
    ),
    "invalid_abdstatus": Check(
        ERROR, "mosquito(es) have an abdominal status outside 0 to 3"
    ),
    "invalid_mosqspecies": Check(ERROR, "test(s) have a species code outside 1 to 9"),
    "invalid_gender": Check(ERROR, "person(s) have a gender code other than 1 or 2"),
    "invalid_obs_code": Check(
        ERROR, "person(s) have a code other than 1 to 5 or -6 in {field}"
    ),
    "negative_count": Check(
        ERROR, "collection(s) declare fewer than no mosquitoes in {field}"
    ),
    "invalid_numsleeprooms": Check(
        WARNING, "household night(s) give a number of sleeping rooms outside 0 to 20"
    ),
    "invalid_numsleepareas": Check(
        WARNING, "household night(s) give a number of sleeping areas outside 0 to 20"
    ),
    "invalid_numhangbednets": Check(
        WARNING, "household night(s) give a number of hanging nets outside 0 to 20"
    ),
    "invalid_numpeople": Check(
        WARNING, "household night(s) give a number of residents outside 1 to 15"
    ),
    "invalid_age": Check(ERROR, "person(s) have an age outside 0 to 120"),
    "malformed_session_id": Check(
        ERROR,
        "collection(s) have a session id that lost its suffix",
        lists_locations=False,
    ),
    "invalid_barcode_format": Check(
        ERROR, "mosquito(es) have a barcode of the wrong shape", lists_records=False
    ),
    "invalid_hhid_format": Check(
        ERROR, "household night(s) have a household id that is not nine digits"
    ),
    "future_collection_date": Check(
        ERROR, "collection(s) are dated on a day that has not come yet"
    ),
    "future_obs_date": Check(
        ERROR, "household night(s) are dated on a day that has not come yet"
    ),
    "date_before_study_start": Check(
        WARNING, "record(s) have a {field} from before the study began"
    ),
    "impossible_duration": Check(ERROR, "record(s) stop before they start"),
    "duration_too_long": Check(
        WARNING, "collection(s) last longer than one night's catch"
    ),
    "chour_before_6pm": Check(
        WARNING, "mosquito(es) were caught before the catch began at 6 pm"
    ),
    "chour_after_6am": Check(
        WARNING, "mosquito(es) were caught after the catch ended at 6 am"
    ),
    "dead_exceeds_tested": Check(
        ERROR, "test(s) count more dead mosquitoes than were tested"
    ),
    "kd_exceeds_tested": Check(
        ERROR, "test(s) count more knocked-down mosquitoes than were tested"
    ),
    "pct_inconsistency": Check(
        WARNING, "test(s) have a {field} that does not follow from their counts"
    ),
    "obs_missing_hours": Check(
        WARNING, "person(s) have an empty hour before their last observed one"
    ),
    "away_entire_night": Check(WARNING, "person(s) were away in every observed hour"),
    "asleep_entire_night": Check(
        WARNING, "person(s) slept without a net in every observed hour"
    ),
    "obs_transition_net_out_net": Check(
        WARNING, "person(s) went from their net to outdoors and back within an hour"
    ),
    "infant_away_night": Check(
        WARNING, "infant(s) were away from home between 9 pm and 6 am"
    ),
    "duplicate_uniqueid": Check(ERROR, "record(s) have the same id as another"),
    "duplicate_barcode": Check(
        ERROR, "mosquito(es) have the same barcode as another", lists_records=False
    ),
    "duplicate_collection_key": Check(
        ERROR, "collection(s) have the same id and location as another"
    ),
    "duplicate_hhid_per_date": Check(
        ERROR, "household night(s) have the same household and date as another"
    ),
    "duplicate_session_datasource": Check(
        WARNING, "collection(s) share session, method and location with another"
    ),
    "orphan_mosquito": Check(ERROR, "mosquito(es) belong to no collection of the site"),
    "orphan_assay": Check(ERROR, "test(s) belong to no test site"),
    "orphan_hbo_person": Check(ERROR, "person(s) belong to no household night"),
    "mosquito_clocation_null": Check(
        WARNING, "mosquito(es) lack their collection's location", lists_locations=False
    ),
    "mosquito_clocation_mismatch": Check(
        ERROR, "mosquito(es) name another location than their collection"
    ),
    "mosquito_hhid_null": Check(
        WARNING, "mosquito(es) lack their collection's household", lists_locations=False
    ),
    "mosquito_hhid_mismatch": Check(
        ERROR, "mosquito(es) name another household than their collection"
    ),
    "null_declared_count": Check(
        WARNING,
        "collection(s) do not say how many females were caught",
        lists_records=False,
    ),
    "ambiguous_session": Check(
        WARNING,
        "session(s) have several collections and no location to tell them apart",
    ),
    "unexpected_child_records": Check(
        ERROR, "collection(s) declare no females but have mosquito records"
    ),
    "missing_child_records": Check(
        WARNING, "collection(s) declare females but have no mosquito record yet"
    ),
    "count_mismatch": Check(
        ERROR,
        "collection(s) declare more or fewer females than they have mosquito records",
    ),
    "low_device_record_count": Check(
        WARNING, "archive(s) contribute only one or two collections"
    ),
    "missing_collection_night": Check(
        WARNING, "household(s) of that week lack a collection", lists_records=False
    ),
    "count_outlier": Check(
        WARNING,
        "catch(es) have a {field} far above the household's usual",
        lists_records=False,
        quotes_largest=True,
    ),
    "sleeprooms_inconsistent_across_visits": Check(
        WARNING, "night(s) are of households whose sleeping rooms vary"
    ),
    "individualnum_not_sequential": Check(
        WARNING, "person(s) are in a household night not numbered 1, 2, 3 and so on"
    ),
    "person_count_vs_numpeople": Check(
        ERROR,
        "household night(s) declare more or fewer residents than were entered",
        lists_children=True,
    ),
    "under_net_no_bednets": Check(
        ERROR, "person(s) slept under a net in a household where none hangs"
    ),
}


def check_case_expr(get_value: Callable[[Check], str]) -> str:
    """Build a SQL expression that maps the ``check_name`` column to ``get_value(check)``."""
    entries = ", ".join(
        f"{sql_literal(name)}, {sql_literal(get_value(check))}"
        for name, check in CHECKS.items()
    )
    return f"map({entries})[check_name]"


def check_filter_expr(predicate: Callable[[Check], bool]) -> str:
    """Build a SQL condition that tests whether the check in the ``check_name`` column satisfies ``predicate``."""
    return f"check_name NOT IN ({', '.join(sql_literal(name) for name, check in CHECKS.items() if not predicate(check))})"


SEVERITY_SQL = check_case_expr(lambda check: check.severity)
