"""Generate a small synthetic study of adversarial test data with frequent key collisions.

Values are sampled from small pools of valid and deliberately malformed strings, so that ties, blank keys,
chained correction rules and inconsistent spellings occur in every combination.
"""

from __future__ import annotations

import random
from datetime import timedelta
from pathlib import Path

from nightcatch.forms import ASSAY_SITE, COLLECTION, FORMS, HOUR_COLUMNS, MOSQUITO, Form
from tests.support import (
    LINEAGE,
    LOADED_AT,
    make_archive,
    make_archive_name,
    make_sqlite_bytes,
    write_study,
    make_zip,
)

BLANKS = [None, None, "", " ", "\t\n", "\N{NO-BREAK SPACE}"]
EDGE_CASE_NUMBERS = (
    "1.0| 2 |+3|04|-6|-9|-0|.5|5.|4.5|1e1|1\n|\N{EM SPACE}2|2147483647|2147483648|99999999999999999999|1e999|"
    "5d|3,5|NaN|Infinity|0x1|\N{FULLWIDTH DIGIT THREE}"
).split("|")
DAYS = [
    *(f"2026-05-{day:02d}" for day in (3, 4, 6, 9, 10, 14, 31)),
    "2026-06-01",
    "2026-09-14",
    "2026-09-15",
]
EDGE_CASE_DAYS = (
    "2026-05-04T16:00:00|2026-05-31T16:00:00|2026-05-04x|2026-06-31|2026-13-01|04/05/2026|2026-5-4| 2026-05-04|"
    "2026-04-12|2026-04-13|2026-10-15|2026-10-16|2026-12-31|2027-01-01|1200-01-01"
).split("|")
TIMES = [
    "2026-05-04 18:00:00",
    "2026-05-04T18:00:00",
    "2026-05-05 06:00:00",
    "2026-05-05T06:00:00.001",
]
EDGE_CASE_TIMES = (
    "2026-05-04T21:00:00+03:00|2026-05-04T18:00:00Z|2026-05-05T03:30:00-02:30|2026-05-05|2026-05-04 18:00|"
    "2026-05-04 24:00:00|2026-05-04 18:00:60|2026-02-30 10:00:00|2026-05-05 06:00:00\n|unknown"
).split("|")
SITES = ["10", "11", "9", "100"]
SESSIONS = [
    f"40000000{household}-2026-05-0{night}"
    for household in range(7)
    for night in range(4)
]
PLACES = [
    "Lakeside",
    " lakeside",
    "LAKESIDE",
    "Côte",
    "CÔTE",
    "Co\N{COMBINING CIRCUMFLEX ACCENT}te",
]
EDGE_CASE_PLACES = [
    '=a,"b"',
    "+x\r\ny",
    "-9",
    "@home\\",
    "\ttab",
    "\rline",
    " =x",
    "'=x",
    "#1",
]

# Maps each column to (valid values, edge cases). Unlisted columns default to small counts.
VALUE_POOLS = {
    "session_id": (SESSIONS, ["400000001-", "nodash", f" {SESSIONS[0]}"]),
    "mrccode": (SITES, ["10 ", "10.0", "77", "abc"]),
    "hhid": (
        [f"40000000{household}" for household in range(7)],
        [" 400000001", "4001", "4000000012"],
    ),
    "clocation": (["1", "2"], ["3", " 1", "2.0", "1.9", "10", "-0.5", "x"]),
    "datasource": (["1", "1", "2"], ["3", "1 ", "a/b", "é" * 300]),
    "aspirations_method": (["3", "4"], [" 4", "4.0"]),
    "chour": ([str(hour) for hour in range(20)], EDGE_CASE_NUMBERS),
    "age": (["0", "0.5", "1", "30", "120", "121"], EDGE_CASE_NUMBERS),
    "site_id": (["s1", "s2", "s3", "s4"], ["s9", "s1 "]),
    "numtested": (["2", "3", "4"], ["0", *EDGE_CASE_NUMBERS]),
    "swver": (["0.9", "1.3.0", "2.0"], ["10.1", "1"]),
    **dict.fromkeys(
        ["pctmortality", "pctkd"],
        (["50", "33.3", "33.2", "100.0", "50.1"], ["50%", *EDGE_CASE_NUMBERS]),
    ),
    **dict.fromkeys(
        ["dateofcollection", "dateofobservation", "assaydate"], (DAYS, EDGE_CASE_DAYS)
    ),
    **dict.fromkeys(["starttime", "stoptime", "lastmod"], (TIMES, EDGE_CASE_TIMES)),
    **dict.fromkeys(
        ["district", "subcounty", "village", "insecticidename"],
        (PLACES, EDGE_CASE_PLACES),
    ),
    **dict.fromkeys(
        HOUR_COLUMNS, (["1", "1", "1", "2", "3", "4", "5"], ["7", *EDGE_CASE_NUMBERS])
    ),
}


class StudyDataGenerator:
    """Seeded random generator of form rows, correction rules and device archives."""

    def __init__(self, seed: int, size: int = 400):
        self.random = random.Random(seed)
        self.size = size
        self.values = VALUE_POOLS | {
            "uniqueid": (
                [f"id{number}" for number in range(size * 2 // 3)],
                [" id1", "id1 ", "ID1"],
            ),
            "mosq_barcode": (
                [f"H26-AB1-{number:04d}" for number in range(size)],
                ["H26-X-BUZ1", "h26-X-0001", "H26-X-0001\n"],
            ),
        }

    def value(self, column: str) -> str | None:
        valid, edge_cases = self.values.get(
            column, (["0", "1", "1", "2", "2", "3", "4", "21"], EDGE_CASE_NUMBERS)
        )
        return self.random.choice(
            self.random.choices([valid, edge_cases, BLANKS], [8, 1, 1])[0]
        )

    def answers(self, form: Form) -> dict:
        row = {column: self.value(column) for column in form.declared}
        if "age" in row and self.random.random() < 0.2:
            hourly_pool = self.random.choice(
                [["3", "3.0", None], ["5", " 5"], [None, "x"]]
            )
            row |= {column: self.random.choice(hourly_pool) for column in HOUR_COLUMNS}
        if form is COLLECTION and self.random.random() < 0.2:
            row |= {"session_id": None, "mrccode": SITES[0], "hhid": "400000000"}
        if "mrccode" in row and self.random.random() < 0.01:
            row["mrccode"] = f"only in {form.name}"
        if form is MOSQUITO and self.random.random() < 0.01:
            row |= {
                "mrccode": self.random.choice(
                    ["only in hbo_household", "only in ento_mosquito"]
                ),
                "sitecode": None,
            }
        return row

    def rows(self, form: Form) -> list[dict]:
        rows = []
        for _ in range(self.size // 20 if form is ASSAY_SITE else self.size):
            lineage = {
                "file_name": self.file_name(),
                "extracted_at": LOADED_AT + timedelta(self.random.randrange(2)),
            }
            rows.append(self.answers(form) | lineage)
            if self.random.random() < 0.3:
                column = self.random.choice(form.declared)
                rows.append(
                    rows[-1]
                    | self.random.choice(
                        [{}, {column: self.value(column)}, {"run_uuid": "other"}]
                    )
                )
        return rows

    def file_name(self) -> str:
        name = make_archive_name(
            self.random.randrange(4),
            self.random.randint(1, 3),
            self.random.choice([None, "2.0", "2.4.1"]),
        )
        return self.random.choices(
            [name, name.upper(), f"{name}.tmp", name.replace("10-0", "02-3")],
            [8, 2, 1, 1],
        )[0]

    def rules(self, forms: list[Form], count: int) -> list[dict]:
        rules = []
        for rule_id in self.random.sample(range(-100_000, 300_000), count):
            form = self.random.choice(forms)
            fields = self.random.choices(
                [*form.declared, *form.logical_key * 3, "clocation", "file_name", None],
                k=3,
            )
            corrections = [
                {"field": field, "value": self.value(field)} for field in fields
            ]
            rules.append(
                {
                    "rule_id": rule_id,
                    "kind": self.random.choices(
                        ["session", "record", "exclusion", "Session"], [5, 4, 2, 1]
                    )[0],
                    "form": self.random.choices([form.name, "larvae"], [20, 1])[0],
                    "session_id": self.value("session_id"),
                    "clocation": self.random.choice([None, self.value("clocation")]),
                    "correct_session_id": self.value("session_id"),
                    "uniqueid": self.value("uniqueid"),
                    "correct_fields": self.random.choice(
                        [None, corrections[:1], corrections, [*corrections, None]]
                    ),
                }
            )
        return rules

    def content(self) -> bytes:
        tables = {"larvae": [{"dips": 1}] * self.random.randrange(2)}
        for form in self.random.sample(FORMS, 5):
            columns = self.random.sample(
                [*form.declared, "countrycode"],
                len(form.declared) + self.random.randint(-1, 1),
            )
            rows = [
                self.answers(form)
                | {"countrycode": self.random.choice([1, " 1", "1.0", 2, None])}
                for _ in range(8)
            ]
            tables[form.name] = [
                {column: row[column] for column in columns}
                for row in rows[: self.random.randrange(9)]
            ]
        valid = make_archive(**tables)
        nested = make_zip(
            {
                "a.log": b"",
                "../b/c.sqlite": make_sqlite_bytes(**tables),
                "d.sqlite": b"",
            }
        )
        corrupt = [
            b"",
            valid[:200],
            make_zip({"a.log": b""}),
            make_zip({"a.sqlite": b"not a database" * 20}),
        ]
        return self.random.choices([valid, nested, *corrupt], [12, 4, 1, 1, 1, 1])[0]


def write_adversarial_study(folder: Path, seed: int) -> str:
    generator = StudyDataGenerator(seed)
    choice = generator.random.choice
    timestamps = [LOADED_AT, LOADED_AT + timedelta(1)]
    archive_names = sorted(
        {
            generator.file_name().replace("_08_", choice(["_08_", "_09_", "_09_"]))
            for _ in range(30)
        }
    )
    run_log_rows = [
        {
            "run_id": f"run{run}",
            "started_at": LOADED_AT,
            "finished_at": LOADED_AT,
            "stage": stage,
            "success": choice([True, True, False]),
            "rows_written": run,
            "error_text": choice([None, "skipped", "skipped ", "disk full"]),
        }
        for run in range(8)
        for stage in ("silver", "gold")
    ]
    return write_study(
        folder,
        **{form.name: generator.rows(form) for form in FORMS},
        correction_rules=generator.rules(list(FORMS), 240),
        study_sites=[
            {"mrccode": code, "site": choice(PLACES), "aspiration": code != "11"}
            for code in [*SITES, "5", "abc"]
        ],
        site_clusters=[
            {
                "cluster_id": "north",
                "supervisor": "A. Madeup",
                "recipients": ["a@example.invalid"],
                "mrc_codes": ["10", "9", "10"],
            },
            {
                "cluster_id": "a/b c",
                "recipients": ["b@example.invalid", None],
                "mrc_codes": ["10", "", None],
            },
            {"cluster_id": "unheard", "recipients": [], "mrc_codes": ["11"]},
            {"cluster_id": "unknown", "mrc_codes": ["11"]},
            {
                "cluster_id": "idle",
                "recipients": ["c@example.invalid"],
                "mrc_codes": ["5"],
            },
            {"cluster_id": "empty", "recipients": ["c@example.invalid"]},
        ],
        device_archives=[
            LINEAGE
            | {
                "file_name": name,
                "community": choice(["", "A/B = 100%+"]),
                "last_modified": LOADED_AT,
                "content": generator.content(),
            }
            for name in [*archive_names, "_notes.txt"]
        ],
        run_log=[*run_log_rows, *run_log_rows[:3]],
        row_count_log=[
            {
                "run_id": f"run{run}",
                "counted_at": choice(timestamps),
                "layer": layer,
                "table_name": form.name,
                "row_count": choice([0, 300, 400]),
            }
            for run in range(4)
            for layer in generator.random.sample(
                ["bronze", "silver", "gold", "stable", "other"], 3
            )
            for form in FORMS[1:]
        ],
    )
