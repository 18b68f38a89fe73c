"""Parsers that convert manually entered text to typed values.

Spark's casts are too lenient for form data: they accept ``5d`` as a number and ``2026`` as a date. Each parser
validates the format first, returns null for invalid input, and never raises. None depends on the session's
time zone or ANSI mode.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The accepted formats. They end in \z because Java's $ also matches before a final line break.
INTEGER_PATTERN = r"^-?[0-9]++\z"
DECIMAL_PATTERN = r"^-?[0-9]++(?:\.[0-9]++)?\z"
NUMBER_PATTERN = r"^\p{IsWhite_Space}*+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)\p{IsWhite_Space}*+\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = r"[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]++)?"
TIMEZONE_PATTERN = r"(?:Z|[+-][0-9]{2}:[0-9]{2})"


class TextParser:
    """A text parser usable as a Column (``number("age")``) or as a SQL fragment (``number.sql("age")``)."""

    def __init__(self, sql: Callable[[str], str]):
        self.sql = sql
        functools.update_wrapper(self, sql)

    def __call__(self, text: str) -> Column:
        return F.expr(self.sql(text))


@TextParser
def trimmed(text: str) -> str:
    """Strip leading and trailing whitespace."""
    return f"btrim({text}, '{WHITE_SPACE}')"


@TextParser
def is_blank(text: str) -> str:
    """Check whether the text is null, empty or only whitespace."""
    return f"coalesce(trim(LEADING '{WHITE_SPACE}' FROM {text}) = '', true)"


@TextParser
def tidied(text: str) -> str:
    """Normalize a free-text name for comparison: trim it, lowercase ASCII letters, and replace null with ''."""
    return f"coalesce(translate({trimmed.sql(text)}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '')"


@TextParser
def number(text: str) -> str:
    """Parse a finite double, allowing surrounding whitespace, a sign, a decimal point and an exponent."""
    parsed = (
        f"CAST(nullif(regexp_extract({text}, r'{NUMBER_PATTERN}', 1), '') AS DOUBLE)"
    )
    return f"nanvl({parsed} + {parsed} * 0, NULL)"


@TextParser
def truncated(text: str) -> str:
    """Parse a number and truncate it toward zero. The result is a double to avoid overflow."""
    return f"({number.sql(text)} - {number.sql(text)} % 1)"


@TextParser
def integer(text: str) -> str:
    """Parse a 32-bit integer, allowing only digits and an optional minus sign."""
    return (
        f"CASE WHEN {text} RLIKE r'{INTEGER_PATTERN}' THEN try_cast({text} AS INT) END"
    )


@TextParser
def decimal(text: str) -> str:
    """Parse a double, allowing only digits, an optional minus sign and an optional fractional part."""
    return (
        f"CASE WHEN {text} RLIKE r'{DECIMAL_PATTERN}' THEN CAST({text} AS DOUBLE) END"
    )


@TextParser
def day(text: str) -> str:
    """Parse a valid ``YYYY-MM-DD`` date from the start of the text."""
    return f"CASE WHEN {text} RLIKE r'^(?!0000){DATE_PATTERN}' THEN try_cast(left({text}, 10) AS DATE) END"


@TextParser
def instant(text: str) -> str:
    """Parse a complete ISO date or datetime as a timestamp, assuming UTC if it has no time zone."""
    return f"""try_cast(CASE
        WHEN startswith({text}, '0000') THEN NULL
        WHEN {text} RLIKE r'{DATE_PATTERN}{TIME_PATTERN}\\z' THEN {text} || 'Z'
        WHEN {text} RLIKE r'{DATE_PATTERN}{TIME_PATTERN}{TIMEZONE_PATTERN}\\z' THEN {text}
        WHEN {text} RLIKE r'{DATE_PATTERN}\\z' THEN {text} || 'T00:00:00Z'
    END AS TIMESTAMP)"""


def sql_literal(text: str) -> str:
    """Quote text as a SQL string literal, also escaping Spark's variable substitution."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def any_blank_sql(columns: Iterable[str]) -> str:
    """Build a SQL predicate that is true if any of the columns is blank, which makes a key incomplete."""
    return f"({' OR '.join(map(is_blank.sql, columns))})"


def any_blank(columns: Iterable[str]) -> Column:
    """Check whether any of the columns is blank."""
    return F.expr(any_blank_sql(columns))


def map_code_to_label(
    code: str, labels: Mapping[str, str], otherwise: str = "NULL"
) -> Column:
    """Map a code to its label, falling back to the SQL expression ``otherwise`` for unmapped codes."""
    cases = " ".join(
        f"WHEN {sql_literal(key)} THEN {sql_literal(label)}"
        for key, label in labels.items()
    )
    return F.expr(f"CASE {code} {cases} ELSE {otherwise} END")
