"""Extract the date, integer and decimal casts from the gold layer's SQL files.

In a file that reads ``silver_FORM`` or ``numbered_FORM``, the following count as casts of that form:

* every call such as ``as_integer(COLUMN)`` on one of its declared columns;
* every other call that is a complete select expression, as in ``as_integer(left(hhid, 3)) AS NAME``, named by its alias.
  Its argument must be computable from a single row of the form; otherwise it is skipped and a warning is logged.

If a file overwrites some values regardless of their content, a comment line exempts them from being reported as rejects::

    -- Not judged where CONDITION: COLUMN, COLUMN
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from nightcatch.forms import FORMS, Form
from nightcatch.functions.text import TextParser, day, decimal, integer
from nightcatch.operators.frames import empty_frame

logger = logging.getLogger(__name__)

PARSERS = {"as_day": day, "as_integer": integer, "as_decimal": decimal}

_CALL_PATTERN = re.compile(rf"\b({'|'.join(PARSERS)})\s*\(", re.IGNORECASE)
_COLUMN_PATTERN = re.compile(r"\s*(?:\w+\.)?`?(\w+)`?\s*")
_ALIAS_PATTERN = re.compile(r"\s*AS\s+`?(\w+)`?\s*(?:,|FROM\b)", re.IGNORECASE)
_EXEMPTION_PATTERN = re.compile(
    r"^[ \t]*--[ \t]*Not judged where (.+):([\w, \t]+)\r?$",
    re.IGNORECASE | re.MULTILINE,
)
_COMMENT_OR_STRING_PATTERN = re.compile(
    r"""--[^\n]*|/\*.*?\*/|(?:\br'[^']*'|'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*")""",
    re.DOTALL,
)


@dataclass(frozen=True)
class Cast:
    """A cast that the gold layer applies to one field.

    Attributes:
        text: SQL expression for the input string. Null means there is nothing to parse.
        renumbered: Whether the field is the row's serial number within its session, and the SQL file replaces
            duplicate numbers with ``repeat_position``.
    """

    field: str
    reader: TextParser
    text: str
    renumbered: bool = False


@dataclass(frozen=True)
class _ParserCall:
    reader: TextParser
    argument: str
    alias: str | None
    start: int
    end: int


def extract_casts(
    spark: SparkSession, queries: Mapping[str, str]
) -> dict[Form, list[Cast]]:
    """Return the distinct casts that the SQL queries apply to each form.

    Raises:
        ValueError: If a file exempts a field that it does not cast, which is most likely a typo.
    """
    casts_by_form = {form: {} for form in FORMS}
    for name, query in queries.items():
        tokens = set(re.findall(r"\w+", _mask_comments_and_strings(query).lower()))
        forms = [
            form
            for form in FORMS
            if {f"silver_{form.name}", f"numbered_{form.name}"} & tokens
        ]
        exemptions = _parse_exemptions(query)
        cast_fields = set()
        for call in _find_parser_calls(query):
            casts = {
                form: cast
                for form in forms
                if (cast := _resolve_cast(spark, form, call))
            }
            if forms and not casts:
                logger.warning(
                    "%s.sql: what %s loses cannot be listed.",
                    name,
                    query[call.start : call.end],
                )
            for form, cast in casts.items():
                exempt_condition = " OR ".join(exemptions.get(cast.field, []))
                input_sql = (
                    f"IF({exempt_condition}, NULL, {cast.text})"
                    if exempt_condition
                    else cast.text
                )
                renumbered = (
                    cast.field == form.serial_column and "repeat_position" in tokens
                )
                casts_by_form[form].setdefault(
                    replace(cast, renumbered=renumbered), set()
                ).add(input_sql)
                cast_fields.add(cast.field)
        if unused_exemptions := sorted(set(exemptions) - cast_fields):
            raise ValueError(
                f"{name}.sql exempts {unused_exemptions}, which it does not read."
            )
    # Deduplicate identical casts across files: a reject is reported once, unless every file exempts it.
    return {
        form: [
            replace(cast, text=f"coalesce({', '.join(sorted(inputs))})")
            for cast, inputs in casts.items()
        ]
        for form, casts in casts_by_form.items()
    }


def _resolve_cast(spark: SparkSession, form: Form, call: _ParserCall) -> Cast | None:
    if (column := _COLUMN_PATTERN.fullmatch(call.argument)) and column[
        1
    ].lower() in form.declared:
        return Cast(column[1].lower(), call.reader, column[1].lower())
    if not call.alias:
        return None
    input_sql = f"string({_inline_parser_calls(call.argument)})"
    try:
        # Validate with a filter, because filters reject aggregates and window functions.
        empty_frame(spark, form.schema).where(f"{input_sql} IS NULL")
    except AnalysisException:
        return None
    return Cast(call.alias, call.reader, input_sql)


def _parse_exemptions(query: str) -> dict[str, list[str]]:
    conditions = {}
    for condition, fields in _EXEMPTION_PATTERN.findall(query):
        for field in re.findall(r"\w+", fields.lower()):
            conditions.setdefault(field, []).append(
                f"({_inline_parser_calls(condition)})"
            )
    return conditions


def _find_parser_calls(sql: str) -> Iterator[_ParserCall]:
    """Yield the parser calls in the SQL, outer calls before nested ones."""
    masked = _mask_comments_and_strings(sql)
    for call in _CALL_PATTERN.finditer(masked):
        depth, end = 1, call.end()
        while depth and end < len(masked):
            depth = depth + (masked[end] == "(") - (masked[end] == ")")
            end = end + 1
        alias = _ALIAS_PATTERN.match(masked, end)
        yield _ParserCall(
            PARSERS[call[1].lower()],
            sql[call.end() : end - 1],
            alias and alias[1].lower(),
            call.start(),
            end,
        )


def _inline_parser_calls(sql: str) -> str:
    """Replace parser calls with their lenient SQL, since the session's functions may be strict or not registered."""
    if not (call := next(_find_parser_calls(sql), None)):
        return sql
    inlined = call.reader.sql(f"string({_inline_parser_calls(call.argument)})")
    return f"{sql[: call.start]}({inlined}){_inline_parser_calls(sql[call.end :])}"


def _mask_comments_and_strings(sql: str) -> str:
    """Replace comments and string literals with spaces, preserving character offsets."""
    return _COMMENT_OR_STRING_PATTERN.sub(lambda match: " " * len(match[0]), sql)
