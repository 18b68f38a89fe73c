"""Rebuild chat transcripts for training from event logs.

A log has one row per event: ``conv_id``, the message's ``turn`` and ``message_id``, the event's sequence number
``seq``, its ``kind``, and a ``role`` and ``text``.

==============  ========================================================================
``message``     starts the message with its role and any initial text
``delta``       appends streamed text
``edit``        replaces the text
``regenerate``  discards the current response and starts a new one for later deltas
``delete``      deletes the message, unless a later event recreates it
==============  ========================================================================

Conversations are split into *parts* with a fixed number of turns to bound the size of each task and column value.
Nearly all conversations fit in one part. Concatenating the parts of a longer one gives its full transcript.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The ChatML markers. A turn is TURN_START, the role, a line break, the text, TURN_END and a line break.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
TURNS_PER_PART = 256

_OVERWRITE_EVENT_KINDS = ("message", "edit", "regenerate", "delete")
_PART_KEY = ("conv_id", "part")
_MESSAGE_KEY = (*_PART_KEY, "turn", "message_id")


def resolve_final_messages(
    events_df: DataFrame, part_turns: int = TURNS_PER_PART
) -> DataFrame:
    """Replay each message's events in ``seq`` order and return its final state.

    Duplicate events are dropped. Ties on ``seq`` are broken by applying overwrites before deltas, then by text. A null
    text or role is treated as empty, a null ``seq`` or ``turn`` sorts first, and a null ID is a valid key. Unknown
    event kinds and extra columns are ignored. Deltas without a start event still produce a message.

    Returns:
        ``conv_id``, ``part``, ``turn``, ``message_id``, ``role`` and ``text``.
    """
    running_window = Window.partitionBy(*_MESSAGE_KEY).orderBy(
        "seq", F.col("kind") == "delta", "text", "kind", "role"
    )
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    version_count = F.count_if(F.col("kind") != "delta")
    ordered_texts = F.array_sort(F.collect_list(F.struct("place", "text")))["text"]
    return (
        events_df.where(F.col("kind").isin("delta", *_OVERWRITE_EVENT_KINDS))
        .select(
            "conv_id",
            "turn",
            "message_id",
            "seq",
            "kind",
            "role",
            F.coalesce("text", F.lit("")).alias("text"),
        )
        .withColumn("part", F.floor(F.col("turn") / part_turns))
        .repartition(*_PART_KEY)
        .distinct()
        .select(
            *_MESSAGE_KEY,
            "kind",
            "text",
            F.row_number().over(running_window).alias("place"),
            F.last("role", ignorenulls=True).over(full_window).alias("last_role"),
            (
                version_count.over(running_window) == version_count.over(full_window)
            ).alias("current"),
        )
        .where("current")
        .groupBy(*_MESSAGE_KEY, F.coalesce("last_role", F.lit("")).alias("role"))
        .agg(
            F.array_join(ordered_texts, "").alias("text"),
            F.bool_or(F.col("kind") == "delete").alias("deleted"),
        )
        .where("NOT deleted")
        .drop("deleted")
    )


def render_transcripts(
    messages_df: DataFrame, target_role: str = "assistant"
) -> DataFrame:
    """Render the output of :func:`resolve_final_messages` as ChatML, ordered by ``turn`` and ``message_id``.

    Texts and roles are escaped so they cannot be mistaken for markers, and :func:`parse_turns` restores both exactly.

    Returns:
        ``conv_id``, ``part``, the ``formatted`` text, and its ``loss_mask``: the zero-based ``start`` and ``length``,
        in code points, of each message text from ``target_role``.
    """
    header = F.concat(F.lit(TURN_START), F.url_encode("role"), F.lit("\n"))
    body = escape(F.col("text"))
    footer = f"{TURN_END}\n"
    running_window = (
        Window.partitionBy(*_PART_KEY)
        .orderBy("turn", "message_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    turns_df = messages_df.select(
        *_MESSAGE_KEY,
        "role",
        F.concat(header, body, F.lit(footer)).alias("written"),
        F.length(body).alias("length"),
    ).withColumn("end", F.sum(F.length("written")).over(running_window))
    span = F.struct(
        (F.col("end") - len(footer) - F.col("length")).cast("int").alias("start"),
        "length",
    )
    return turns_df.groupBy(*_PART_KEY).agg(
        F.array_join(
            F.array_sort(F.collect_list(F.struct("end", "written")))["written"], ""
        ).alias("formatted"),
        F.array_sort(F.collect_list(F.when(F.col("role") == target_role, span))).alias(
            "loss_mask"
        ),
    )


def format_chats(events_df: DataFrame, part_turns: int = TURNS_PER_PART) -> DataFrame:
    """Resolve an event log's final messages and render them as transcripts. An empty log yields no rows."""
    return render_transcripts(resolve_final_messages(events_df, part_turns))


def escape(text: Column) -> Column:
    """Insert a backslash after each ``<`` that is followed by ``|`` or by a backslash."""
    return F.regexp_replace(text, r"<(?=[|\\])", r"<\\")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.replace(text, F.lit("<\\"), F.lit("<"))


def parse_turns(transcript: Column) -> Column:
    """Parse a ChatML transcript into an array of ``role`` and ``text`` structs, one per turn."""

    def parse_turn(raw_turn: Column) -> Column:
        lines = F.split(F.substring_index(raw_turn, TURN_END, 1), "\n", 2)
        return F.struct(
            F.url_decode(lines[0]).alias("role"), unescape(lines[1]).alias("text")
        )

    return F.transform(
        F.filter(
            F.split(transcript, re.escape(TURN_START)), lambda _, index: index > 0
        ),
        parse_turn,
    )


def extract_loss_masked_texts(transcript: Column, loss_mask: Column) -> Column:
    """Return the unescaped text of each span in the loss mask."""
    return F.transform(
        loss_mask,
        lambda span: unescape(
            F.substring(transcript, span["start"] + 1, span["length"])
        ),
    )
