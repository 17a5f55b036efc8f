"""Format canonical turns as training text with loss masks, using built-in DataFrame functions.

Each turn is rendered as ``<|im_start|>role<|im_sep|>text<|im_end|>``. Roles and texts are escaped
by doubling backslashes and inserting a backslash after the first character of each control string.
This prevents special-token injection, and removing the escape characters restores the original.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START = "<|im_start|>"
ROLE_END = "<|im_sep|>"
TURN_END = "<|im_end|>"
# Special tokens used by this template, common tokenizers and other chat templates.
CONTROL_STRINGS = (
    TURN_START,
    ROLE_END,
    TURN_END,
    "<|endoftext|>",
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
)
POSITIONS_PER_PART = 1024


def escape(text: Column) -> Column:
    """Escape backslashes and control strings so the result contains no control string."""
    patterns = [
        f"{re.escape(token[0])}(?={re.escape(token[1:])})" for token in CONTROL_STRINGS
    ]
    return F.regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")


def unescape(text: Column) -> Column:
    """Reverse ``escape`` to restore the original text."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_chats(
    turns: DataFrame,
    trained_role: str = "assistant",
    positions_per_part: int | None = POSITIONS_PER_PART,
) -> DataFrame:
    """Format ``canonical_turns`` output as ``conv_id``, ``part``, ``text`` and ``loss_spans``.

    Each span holds the zero-based ``start`` and the ``length``, in code points, of one escaped
    ``trained_role`` text. A conversation produces one row unless it exceeds ``positions_per_part``,
    in which case it is split into parts built by separate tasks. Concatenating them in ``part``
    order gives the full text. None disables splitting, so each conversation must fit in one row.

    Turns are ordered by position (nulls last), then by place, role and text. Duplicate turns are
    kept, null roles and texts become empty strings, null ids form one conversation, and other
    columns are ignored.
    """
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    position = F.coalesce("position", F.lit((1 << 63) - 1))
    part = (
        F.floor(position / positions_per_part)
        if positions_per_part
        else F.lit(0).cast("long")
    )
    partition_keys = ["conv_id", "part"] if positions_per_part else ["conv_id"]
    segments = [
        F.lit(TURN_START),
        escape(F.col("role")),
        F.lit(ROLE_END),
        "body",
        F.lit(TURN_END),
    ]
    rendered_turns = (
        turns.select(
            "conv_id", part.alias("part"), position.alias("at"), "place", role, text
        )
        .repartition(*partition_keys)
        .withColumn("body", escape(F.col("text")))
        .withColumn("piece", F.concat(*segments))
    )

    turn_window = Window.partitionBy(*partition_keys).orderBy(
        "at", "place", "role", "text"
    )
    running_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    end, length = F.col("end"), F.length("body")
    span = F.struct(
        (end - length - len(TURN_END)).alias("start"), length.alias("length")
    )
    ordered_turns = F.sort_array(F.collect_list(F.struct(end, "piece")))["piece"]
    spans = F.sort_array(F.collect_list(F.when(F.col("role") == trained_role, span)))
    return (
        rendered_turns.withColumn(
            "end", F.sum(F.length("piece")).over(running_window).cast("int")
        )
        .groupBy("conv_id", "part")
        .agg(F.array_join(ordered_turns, "").alias("text"), spans.alias("loss_spans"))
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into the original ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        content = F.substring_index(turn, TURN_END, 1)
        role, text = (
            unescape(F.substring_index(content, ROLE_END, side)) for side in (1, -1)
        )
        return F.struct(role.alias("role"), text.alias("text"))

    return F.transform(
        F.array_remove(F.split(formatted, re.escape(TURN_START)), ""), parse_turn
    )


def loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Extract and unescape the text covered by each loss mask span."""
    return F.transform(
        loss_spans,
        lambda span: unescape(formatted.substr(span["start"] + 1, span["length"])),
    )
