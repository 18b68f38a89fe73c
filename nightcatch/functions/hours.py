"""Encode a resident's night as a short string, so that hourly patterns can be found with string matching."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from nightcatch.forms import HOUR_COLUMNS, NOT_APPLICABLE
from nightcatch.functions.text import number

# One symbol per hour. The five whereabouts codes are their own symbols.
UNDER_NET = "1"
OUTDOORS = "2"
ASLEEP_WITHOUT_NET = "3"
AWAKE_INDOORS = "4"
AWAY = "5"
NOT_OBSERVED = "n"
UNKNOWN_CODE = "x"
MISSING = "_"

WHEREABOUTS_CODES = (UNDER_NET, OUTDOORS, ASLEEP_WITHOUT_NET, AWAKE_INDOORS, AWAY)
NET_OUT_NET = UNDER_NET + OUTDOORS + UNDER_NET
NET_ASLEEP_NET = UNDER_NET + ASLEEP_WITHOUT_NET + UNDER_NET
SYMBOLS_BY_CODE = {
    **{code: code for code in WHEREABOUTS_CODES},
    NOT_APPLICABLE: NOT_OBSERVED,
}


def encode_night_hours(columns: Sequence[str] = HOUR_COLUMNS) -> Column:
    """Encode the hour columns as one symbol per hour, such as ``nn4211111_1111nnnn``.

    Values are interpreted as numbers, so ``' 01'`` means under a net. Only values that do not exactly match a code are
    parsed. A night with only exact codes and nulls takes a fast path that encodes all hours at once.
    """
    exact_cases = " ".join(
        f"WHEN '{code}' THEN '{symbol}'" for code, symbol in SYMBOLS_BY_CODE.items()
    )
    map_entries = ", ".join(
        f"{code}D, '{symbol}'" for code, symbol in SYMBOLS_BY_CODE.items()
    )
    parsed = number.sql("code")
    fallback = f"nvl2({parsed}, coalesce(try_element_at(map({map_entries}), {parsed}), '{UNKNOWN_CODE}'), '{MISSING}')"
    symbol = f"CASE code {exact_cases} ELSE {fallback} END"
    slow_path = (
        f"concat_ws('', transform(array({', '.join(columns)}), code -> {symbol}))"
    )
    # The pattern counts the commas, so a comma inside a value cannot be mistaken for a delimiter.
    joined = f"array_join(array({', '.join(columns)}, ''), ',', '{MISSING}')"
    pattern = rf"^(?:(?:[{''.join(WHEREABOUTS_CODES)}{MISSING}]|{NOT_APPLICABLE}),){{{len(columns)}}}+\z"
    fast_path = f"replace(replace({joined}, '{NOT_APPLICABLE}', '{NOT_OBSERVED}'), ',')"
    return F.expr(f"IF({joined} RLIKE r'{pattern}', {fast_path}, {slow_path})")
