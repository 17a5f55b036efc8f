"""Tests for chat layouts and the chat template. All conversations are synthetic."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql import functions as F

from skyledger.llm.chat_layouts import (
    LAYOUTS,
    FieldsSource,
    Layout,
    canonical_turns,
    classify_records,
)
from skyledger.llm.chat_template import (
    CONTROL_STRINGS,
    format_chats,
    loss_texts,
    parse_turns,
)
from tests.llm.support import get_executed_plan, table, with_conflicting_columns
from tests.support import assert_rows_equal, collect_tuples

EXCHANGE = [("user", "Q"), ("assistant", "A")]


def _create_records_df(spark, records):
    texts = [
        json.dumps(record) if isinstance(record, dict) else record for record in records
    ]
    rows = [(n, 0, text) for n, text in enumerate(texts)]
    return with_conflicting_columns(
        table(spark, "conv_id long, position long, record string", rows)
    )


def _create_turns_df(spark, rows):
    schema = "conv_id long, position long, role string, text string"
    return with_conflicting_columns(table(spark, schema, rows)).withColumn(
        "place", F.lit(0)
    )


def _role_text_pairs(turns):
    return turns and [(turn["role"], turn["text"]) for turn in turns]


def test_detects_layout_from_record_fields_and_extracts_turns(spark):
    messages = [{"role": role, "content": text} for role, text in EXCHANGE]
    multipart_messages = [
        {"role": "user", "content": [{"type": "text", "text": "Q"}, {"text": "?"}]},
        messages[1],
    ]
    speaker_messages = [{"from": "human", "value": "Q"}, {"from": "gpt", "value": "A"}]
    cases = [
        ({"role": "tool", "text": None}, "turn", [("tool", "")]),
        ({"completion": "A", "id": {"role": 1}, "prompt": "Q"}, "completion", EXCHANGE),
        ({"prompt": "Q", "response": "A", "system": ""}, "response", EXCHANGE),
        ({"request": {"prompt": "Q"}, "response": {"text": "A"}}, "request", EXCHANGE),
        ({"instruction": "Q", "output": "A"}, "instruction", EXCHANGE),
        (
            {"instruction": "Q", "input": "x", "output": 42, "system": "S"},
            "instruction",
            [("system", "S"), ("user", "Q\n\nx"), ("assistant", "42")],
        ),
        ({"messages": messages}, "messages", EXCHANGE),
        (
            {"messages": multipart_messages},
            "message_parts",
            [("user", "Q?"), ("assistant", "A")],
        ),
        ({"conversations": speaker_messages}, "speakers", EXCHANGE),
        ({"messages": speaker_messages}, None, None),
        ({"prompt": "Q"}, None, None),
        ("[1]", None, None),
        ('{"prompt": "cut', None, None),
        (None, None, None),
    ]
    classified_df = classify_records(
        _create_records_df(spark, [case[0] for case in cases])
    )
    rows = collect_tuples(classified_df.select("layout", "turns", "paths"))
    assert [(row[0], _role_text_pairs(row[1])) for row in rows] == [
        case[1:] for case in cases
    ]
    assert rows[9][2] == ["messages", "messages[].from", "messages[].value"]


def test_supports_custom_layouts_and_rejects_duplicates(spark):
    ticket_layout = Layout(
        "ticket",
        (FieldsSource("user", ("issue.body",)), FieldsSource("assistant", ("fix",))),
    )
    records_df = _create_records_df(
        spark, [{"issue": {"body": "Q"}, "fix": "A"}, {"other": 1}]
    )
    assert (
        collect_tuples(
            canonical_turns(records_df, [ticket_layout]).select("role", "text")
        )
        == EXCHANGE
    )
    with pytest.raises(ValueError, match="same fields"):
        classify_records(records_df, [*LAYOUTS, Layout("twin", LAYOUTS[0].sources)])


def test_oversized_turn_is_preserved_as_struct_and_raises_as_json(spark):
    text = F.repeat(F.lit("x"), 20_000_001)
    record = F.struct(F.lit("user").alias("role"), F.concat(text, "id").alias("text"))
    struct_df = (
        spark.range(1).select("id", "id", record).toDF("conv_id", "position", "record")
    )
    assert collect_tuples(
        canonical_turns(struct_df).select("role", F.length("text"))
    ) == [("user", 20_000_002)]
    with pytest.raises(Exception, match="too long"):
        canonical_turns(struct_df.withColumn("record", F.to_json("record"))).count()


def test_template_delimits_turns_and_marks_assistant_loss_spans(spark):
    formatted_df = format_chats(
        canonical_turns(
            _create_records_df(spark, [{"prompt": "Q", "response": "</s>"}])
        )
    )
    expected_text = "<|im_start|>user<|im_sep|>Q<|im_end|><|im_start|>assistant<|im_sep|><\\/s><|im_end|>"
    assert collect_tuples(formatted_df) == [
        (0, 0, expected_text, [{"start": 68, "length": 5}])
    ]
    assert "Python" not in get_executed_plan(formatted_df)


@pytest.mark.parametrize("positions_per_part", [8, None])
def test_format_chats_shuffles_once(spark, positions_per_part):
    formatted_df = format_chats(
        _create_turns_df(spark, [(1, 0, "user", "Q")]), "assistant", positions_per_part
    )
    assert get_executed_plan(formatted_df).count("Exchange") == 1


def test_adversarial_texts_round_trip(spark):
    rng = random.Random(0)
    fragments = [*CONTROL_STRINGS, *"\\<|>[\n$🙂a", "<|im_", "end|>", "\\1"]
    roles = ["user", "assistant", "assistant", "", "<|im_sep|>\\"]
    rows = [
        (
            n // 5,
            n % 5,
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randrange(8))),
        )
        for n in range(500)
    ]
    text = F.col("text")
    result_df = format_chats(_create_turns_df(spark, rows[::-1])).select(
        "conv_id", text, parse_turns(text), loss_texts(text, F.col("loss_spans"))
    )
    conversations = collect_tuples(result_df)
    assert len(conversations) == 100
    for conv_id, formatted_text, turns, loss_span_texts in conversations:
        expected_turns = [row[2:] for row in rows if row[0] == conv_id]
        assert _role_text_pairs(turns) == expected_turns
        assert loss_span_texts == [
            content for role, content in expected_turns if role == "assistant"
        ]
        assert [formatted_text.count(token) for token in CONTROL_STRINGS] == [5] * 3 + [
            0
        ] * 7


def test_orders_tied_and_null_positions_and_splits_long_conversations(spark):
    long_text = "x\\" * 200_000
    rows = [
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, 1, None, None),
        (1, 2, "assistant", long_text),
        (1, None, "user", "last"),
        (None, 0, "user", "no id"),
    ]
    formatted_df = format_chats(_create_turns_df(spark, rows), positions_per_part=2)
    parts = collect_tuples(
        formatted_df.select("conv_id", "part", parse_turns(F.col("text")))
    )
    expected = [
        (1, 0, [("user", "a"), ("user", "a"), ("user", "b"), ("", "")]),
        (1, 1, [("assistant", long_text)]),
        (1, 2**62, [("user", "last")]),
        (None, 0, [("user", "no id")]),
    ]
    assert_rows_equal([(*row[:2], _role_text_pairs(row[2])) for row in parts], expected)


def test_empty_input_returns_no_conversations(spark):
    assert not collect_tuples(
        format_chats(canonical_turns(_create_records_df(spark, [])))
    )
