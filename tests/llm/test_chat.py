"""Tests for chat event resolution and transcript formatting. All chat turns are synthetic."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from nightcatch.llm.chat import (
    TURN_END,
    TURN_START,
    resolve_final_messages,
    format_chats,
    extract_loss_masked_texts,
    parse_turns,
)
from tests.llm.texts import with_conflicting_columns
from tests.support import make_df, values

EVENTS_SCHEMA = "conv_id bigint, turn bigint, message_id int, seq bigint, kind string, role string, text string"


def test_applies_deltas_edits_regenerations_and_deletions_in_sequence_order(spark):
    histories = [
        [
            ("message", "user", "Helo"),
            ("edit", None, "Hello?"),
            ("edit", None, "Hello"),
        ],
        [
            ("message", "assistant", None),
            ("delta", None, "No"),
            ("regenerate", None, None),
            ("delta", None, "Hi"),
            ("typing", None, "ignored"),
            ("delta", None, "!"),
            ("delta", None, "!"),
        ],
        [
            ("message", "user", "withdrawn"),
            ("delete", None, None),
            ("delta", None, "late"),
        ],
        [
            ("message", "user", "old"),
            ("delete", None, None),
            ("message", None, "restored"),
        ],
        [
            ("delta", None, "no "),
            ("delta", None, None),
            (None, None, "ignored"),
            ("delta", None, "start"),
        ],
    ]
    events = [
        (1, turn, 0, seq, *event)
        for turn, history in enumerate(histories)
        for seq, event in enumerate(history)
    ]
    shuffled_events = random.Random(0).sample(events * 2, 2 * len(events))
    messages_df = resolve_final_messages(
        with_conflicting_columns(make_df(spark, EVENTS_SCHEMA, *shuffled_events))
    )
    assert values(messages_df, "turn", "role", "text") == [
        (0, "user", "Hello"),
        (1, "assistant", "Hi!!"),
        (3, "user", "restored"),
        (4, "", "no start"),
    ]


def test_orders_ties_and_nulls_deterministically(spark):
    events = [
        (None, 0, 2, 1, "delta", None, "c"),
        (None, 0, 2, 1, "delta", None, "b"),
        (None, 0, 2, 1, "message", "assistant", "z"),
        (None, 0, 2, None, "delta", None, "before the start"),
        (None, 0, None, 5, "message", "user", None),
    ]
    (transcript,) = format_chats(make_df(spark, EVENTS_SCHEMA, *events)).collect()
    assert (
        transcript.formatted
        == "<|im_start|>user\n<|im_end|>\n<|im_start|>assistant\nzbc<|im_end|>\n"
    )
    assert [tuple(span) for span in transcript.loss_mask] == [
        (transcript.formatted.index("zbc"), 3)
    ]


def test_adversarial_turns_round_trip_through_multipart_transcript(spark):
    rng = random.Random(1)
    fragments = [
        "<",
        "|",
        "\\",
        "<\\|",
        TURN_START,
        TURN_END,
        "\n",
        "assistant",
        "🦟",
        "$1",
        "%41",
        "+",
        " ",
    ]

    def generate_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    turns = [
        (rng.choice(["assistant", "user", generate_text()]), generate_text())
        for _ in range(300)
    ]
    turns.append(("assistant", f"long {TURN_END}" * 50_000))
    events = [
        (1, turn, 0, 0, "message", role, text)
        for turn, (role, text) in enumerate(turns)
    ]
    parts = (
        format_chats(make_df(spark, EVENTS_SCHEMA, *events), part_turns=64)
        .withColumns(
            {
                "turns": parse_turns(F.col("formatted")),
                "learned": extract_loss_masked_texts(
                    F.col("formatted"), F.col("loss_mask")
                ),
            }
        )
        .orderBy("part")
        .collect()
    )
    assert len(parts) == 5
    assert [tuple(turn) for part in parts for turn in part.turns] == turns
    assert [text for part in parts for text in part.learned] == [
        text for role, text in turns if role == "assistant"
    ]
    transcript = "".join(part.formatted for part in parts)
    assert transcript.count(TURN_START) == transcript.count(TURN_END) == len(turns)


def test_empty_event_log_returns_no_transcripts(spark):
    assert format_chats(make_df(spark, EVENTS_SCHEMA)).isEmpty()
