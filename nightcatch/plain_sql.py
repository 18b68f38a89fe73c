"""What the queries return, stated in plain DuckDB SQL with no regard for scale. The tests compare the two.

The statements lie in the ``plain_sql`` folder of each package, one per file. They read the tables of a study folder
by name, may read one another by file name, and may apply the readers below to a column.
"""

from __future__ import annotations

import re
from pathlib import Path

_WHITESPACE_PATTERN = r"[\t-\r\x85\p{Z}]"
_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?"
_TIMEZONE_PATTERN = "(Z|[+-][0-9]{2}:[0-9]{2})"

# Each reader with @ for its argument. One may use those after it.
_PARSING_MACROS = {
    "is_blank": "coalesce(as_trimmed(@) = '', true)",
    "as_number": r"""CASE WHEN regexp_full_match(as_trimmed(@), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(try_cast(as_trimmed(@) AS DOUBLE)) THEN try_cast(as_trimmed(@) AS DOUBLE) END""",
    "as_trimmed": f"regexp_replace(@, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')",
    "as_integer": "CASE WHEN regexp_full_match(@, '-?[0-9]+') THEN try_cast(@ AS INTEGER) END",
    "as_decimal": "CASE WHEN regexp_full_match(@, '-?[0-9]+([.][0-9]+)?') THEN try_cast(@ AS DOUBLE) END",
    "as_day": f"CASE WHEN regexp_matches(@, '^{_DATE_PATTERN}') AND @ >= '0001' THEN try_cast(left(@, 10) AS DATE) END",
    "as_time": f"""CASE WHEN regexp_full_match(@, '{_DATE_PATTERN}({_TIME_PATTERN}{_TIMEZONE_PATTERN}?)?') AND @ >= '0001'
        THEN try_cast(regexp_replace(@, '{_TIMEZONE_PATTERN}$', '') AS TIMESTAMP)
            - coalesce(try_cast(regexp_extract(@, '[+]?(-?[0-9]{{2}}:[0-9]{{2}})$', 1) || ':00' AS INTERVAL)
                * regexp_matches(@, '[+-][0-9]{{2}}:[0-9]{{2}}$')::INTEGER, INTERVAL 0 SECOND) END""",
}


def load_statements(*more_folders: Path) -> dict[str, str]:
    """Every statement by name, each complete with those that it reads."""
    folders = [*Path(__file__).parent.glob("*/plain_sql"), *more_folders]
    files = [file for folder in folders for file in folder.glob("*.sql")]
    texts = {
        file.stem: _expand_macros(file.read_text(encoding="utf-8")) for file in files
    }
    reads = {
        name: sorted(set(re.findall(r"\w+", text)) & set(texts) - {name})
        for name, text in texts.items()
    }

    def needed(name: str) -> list[str]:
        return list(
            dict.fromkeys(
                [*(earlier for other in reads[name] for earlier in needed(other)), name]
            )
        )

    def complete(name: str) -> str:
        parts = ",\n".join(
            f"{part} AS MATERIALIZED (\n{texts[part]})" for part in needed(name)
        )
        return f"WITH {parts}\nSELECT * FROM {name}"

    return {name: complete(name) for name in texts}


def _expand_macros(text: str) -> str:
    text = re.sub(r"(?m)^\s*--.*\n", "", text)
    for name, body in _PARSING_MACROS.items():
        text = re.sub(
            rf"\b{name}\(([\w.]+)\)",
            lambda call, body=body: f"({body.replace('@', call[1])})",
            text,
        )
    return text
