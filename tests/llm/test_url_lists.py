"""Tests for URL blocklists and allowlists. All URLs and credentials are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

from nightcatch.llm.url_lists import ACTIONS, classify_captures, validity_intervals
from tests.llm.texts import uses_python_udf, with_conflicting_columns
from tests.support import assert_same_rows, make_df, values

ENTRIES_SCHEMA = "pattern string, action string, effective_at timestamp"
CAPTURES_SCHEMA = "url string, fetched_at timestamp"


def timestamp_for_day(day: float) -> datetime:
    return datetime(2024, 1, 1, tzinfo=timezone.utc) + timedelta(day)


def test_builds_validity_intervals_from_effective_dates(spark):
    entries = [
        ("a.test", "block", timestamp_for_day(1)),
        ("A.test.", "block", timestamp_for_day(1)),
        ("a.test", "remove", timestamp_for_day(3)),
        ("a.test", "remove", timestamp_for_day(5)),
        ("a.test", "allow", timestamp_for_day(5)),
        ("a.test", "allow", timestamp_for_day(500)),
        ("https://a.test/x/", "block", timestamp_for_day(4)),
        (None, "block", timestamp_for_day(0)),
        ("", "block", timestamp_for_day(0)),
        ("a.test", "mute", timestamp_for_day(6)),
        ("a.test", None, timestamp_for_day(6)),
        ("a.test", "block", None),
    ]
    intervals = validity_intervals(make_df(spark, ENTRIES_SCHEMA, *entries))
    assert not uses_python_udf(intervals)
    assert_same_rows(
        intervals.select("pattern", "action", "valid_from", "valid_to"),
        [
            ("a.test", "block", timestamp_for_day(1), timestamp_for_day(3)),
            ("a.test", "allow", timestamp_for_day(5), timestamp_for_day(500)),
            ("a.test", "allow", timestamp_for_day(500), None),
            ("a.test/x", "block", timestamp_for_day(4), None),
        ],
    )


def test_classifies_capture_by_most_specific_entry_as_of_fetch_time(spark):
    entries = [
        ("bad.test", "block", timestamp_for_day(10)),
        ("bad.test", "remove", timestamp_for_day(200)),
        ("bad.test/ok", "allow", timestamp_for_day(50)),
    ]
    cases = [
        ("http://bad.test/", timestamp_for_day(9.999), False),
        ("http://bad.test/", timestamp_for_day(10), True),
        ("http://bad.test/", timestamp_for_day(10), True),
        ("http://bad.test/", timestamp_for_day(199.999), True),
        ("http://bad.test/", timestamp_for_day(200), False),
        (
            "HTTPS://user:secret@WWW.Bad.Test.:8080?next=/ok",
            timestamp_for_day(100),
            True,
        ),
        ("http://notbad.test/bad.test", timestamp_for_day(100), False),
        ("http://bad.test@fine.test/", timestamp_for_day(100), False),
        ("http://bad.test/ok/page#top", timestamp_for_day(20), True),
        ("http://bad.test//ok/page#top", timestamp_for_day(100), False),
        ("http://bad.test/okay", timestamp_for_day(100), True),
        (
            "http://" + "sub." * 20_000 + "bad.test" + "/deep" * 20_000,
            timestamp_for_day(100),
            True,
        ),
        ("http://[::1]:80/", timestamp_for_day(100), False),
        ("http://bad.test/", None, False),
        (None, timestamp_for_day(100), False),
        ("", timestamp_for_day(100), False),
        ("://%%", timestamp_for_day(100), False),
    ]
    captures = with_conflicting_columns(
        make_df(spark, CAPTURES_SCHEMA, *(case[:2] for case in cases))
    )
    classified = classify_captures(
        captures, with_conflicting_columns(make_df(spark, ENTRIES_SCHEMA, *entries))
    )
    assert not uses_python_udf(classified)
    assert_same_rows(
        classified.select("url", "fetched_at", "blocked", "other"),
        [(*case, "extra") for case in cases],
    )


def test_matches_deeply_nested_pattern_without_enumerating_every_depth(spark):
    deep_pattern = "sub." * 20_000 + "bad.test" + "/deep" * 20_000
    entries = make_df(
        spark,
        ENTRIES_SCHEMA,
        (deep_pattern, "block", timestamp_for_day(0)),
        ("bad.test", "allow", timestamp_for_day(0)),
    )
    captures = make_df(
        spark,
        CAPTURES_SCHEMA,
        (f"http://{deep_pattern}/page", timestamp_for_day(1)),
        (f"http://{deep_pattern}er", timestamp_for_day(2)),
    )
    assert [
        row[1]
        for row in values(classify_captures(captures, entries), "fetched_at", "action")
    ] == ["block", "allow"]


def test_random_histories_match_sequential_replay(spark):
    rng = random.Random(0)
    hosts = ["test", "a.test", "b.test", "x.a.test"]
    paths = ["", "/p", "/p/q", "/r"]
    entries = [
        (rng.choice(hosts), rng.choice(paths), rng.choice(ACTIONS), rng.randrange(150))
        for _ in range(200)
    ]
    captures = [
        (rng.choice(hosts), rng.choice(paths), rng.randrange(-5, 200))
        for _ in range(500)
    ]

    def lookup_as_of(host: str, path: str, fetch_day: int) -> tuple:
        sorted_entries = sorted(
            entries, key=lambda entry: (entry[3], ACTIONS.index(entry[2]))
        )
        state = {
            (entry_host, entry_path): action
            for entry_host, entry_path, action, effective_day in sorted_entries
            if effective_day <= fetch_day
        }
        matches = [
            (len(entry_host), len(entry_path), entry_host + entry_path, action)
            for (entry_host, entry_path), action in state.items()
            if action != "remove"
            and f".{host}".endswith(f".{entry_host}")
            and f"{path}/".startswith(f"{entry_path}/")
        ]
        return max(matches, default=(None,) * 4)[2:]

    classified = classify_captures(
        make_df(
            spark,
            CAPTURES_SCHEMA,
            *(
                (f"http://{host}{path}", timestamp_for_day(fetch_day))
                for host, path, fetch_day in captures
            ),
        ),
        make_df(
            spark,
            ENTRIES_SCHEMA,
            *(
                (host + path, action, timestamp_for_day(effective_day))
                for host, path, action, effective_day in entries
            ),
        ),
    )
    expected = [
        (
            f"http://{host}{path}",
            timestamp_for_day(fetch_day),
            *lookup_as_of(host, path, fetch_day),
        )
        for host, path, fetch_day in captures
    ]
    assert_same_rows(
        classified.select("url", "fetched_at", "pattern", "action"), expected
    )


def test_empty_list_blocks_nothing_and_empty_captures_return_no_rows(spark):
    classified = classify_captures(
        make_df(spark, CAPTURES_SCHEMA, ("http://a.test/", timestamp_for_day(1))),
        make_df(spark, ENTRIES_SCHEMA),
    )
    assert values(classified, "host", "blocked") == [("a.test", False)]
    assert classify_captures(
        make_df(spark, CAPTURES_SCHEMA),
        make_df(spark, ENTRIES_SCHEMA, ("a.test", "block", timestamp_for_day(0))),
    ).isEmpty()
