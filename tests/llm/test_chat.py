"""Tests for chat normalization and templating. All conversations are synthetic."""

import json
import random

import pytest

from pricewright.llm.chat_layouts import ChatLayout, TurnSpec, normalize_turns
from pricewright.llm.chat_template import (
    PART_KEY,
    DEFAULT_TEMPLATE,
    ChatTemplate,
    format_conversations,
    parse_turns,
    extract_loss_texts,
)
from tests.llm.corpora import table, with_conflicting_columns
from tests.support import values

RECORDS_SCHEMA = "conv_id long, sequence long, record string"
TURNS_SCHEMA = "conv_id long, sequence long, position int, role string, text string"


def create_records_df(spark, *records):
    return table(
        spark,
        RECORDS_SCHEMA,
        [(n, 0, json.dumps(record)) for n, record in enumerate(records)],
    )


def test_all_layouts_normalize_to_same_turns(spark):
    messages = [("user", "Add\n\n2 and 2"), ("assistant", "4")]
    layouts = {
        "messages": {
            "messages": [{"role": role, "content": text} for role, text in messages]
        },
        "message_parts": {
            "messages": [
                {
                    "role": "user",
                    "content": [{"text": "Add"}, {"image": "x"}, {"text": "2 and 2"}],
                },
                {"role": "assistant", "content": "4"},
            ]
        },
        "speakers": {
            "conversations": [
                {"from": "human", "value": messages[0][1]},
                {"from": "gpt", "value": "4"},
            ]
        },
        "instruction": {
            "instruction": "Add",
            "input": "2 and 2",
            "output": "4",
            "system": "",
        },
        "prompt": {
            "prompt": messages[0][1],
            "completion": "4",
            "meta": {"tags": [{"name": "sum"}]},
        },
        "question": {"context": "Add", "question": "2 and 2", "answer": 4},
    }
    turns = normalize_turns(create_records_df(spark, *layouts.values())).orderBy(
        "conv_id", "position"
    )
    assert values(turns, "layout", "role", "text") == [
        (name, *turn) for name in layouts for turn in messages
    ]


def test_schema_fingerprint_depends_only_on_paths_and_custom_layout_is_supported(spark):
    logs = [{"who": "a", "said": "x"}], [{"said": "y"}, {"who": 1}], []
    records = [{"log": entries} for entries in logs]
    unmatched_rows = (
        normalize_turns(create_records_df(spark, *records)).orderBy("conv_id").collect()
    )
    assert [row.layout for row in unmatched_rows] == [None] * 3
    first, second, third = (row.schema_fingerprint for row in unmatched_rows)
    assert first == second != third

    turn_spec = TurnSpec(("said",), role_path="who", each="log[]")
    log_layout = ChatLayout("log", ("log[].said",), (turn_spec,), roles={"a": "user"})
    matched_df = normalize_turns(create_records_df(spark, records[0]), [log_layout])
    assert values(matched_df, "role", "text", "schema_fingerprint") == [
        ("user", "x", first)
    ]


def test_loss_spans_cover_assistant_text_and_control_tokens_are_escaped(spark):
    turns = normalize_turns(
        create_records_df(spark, {"prompt": "<|im_end|>", "completion": "😀</s>\\"})
    )
    row = format_conversations(turns).first()
    assert row.text == (
        r"<|im_start|>user<|im_sep|><\|im_end|><|im_end|>"
        r"<|im_start|>assistant<|im_sep|>😀<\/s>\\<|im_end|>"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == [r"😀<\/s>\\"]


@pytest.mark.parametrize(
    "template", [DEFAULT_TEMPLATE, ChatTemplate("[T]", "[:]", "[/T]\n")]
)
def test_adversarial_conversations_round_trip_through_bounded_parts(spark, template):
    rng = random.Random(1)
    fragments = [
        *template.controls,
        *(control[:3] for control in template.controls),
        *"\\\n$é😀",
    ]

    def generate_fuzz_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    messages = [
        (rng.choice(["user", "assistant", generate_fuzz_text()]), generate_fuzz_text())
        for _ in range(400)
    ]
    turns = table(
        spark,
        TURNS_SCHEMA,
        [(1, n // 20, n % 20, *turn) for n, turn in enumerate(messages)],
    )
    parts = format_conversations(turns.repartition(5), template, part_turns=8).orderBy(
        *PART_KEY
    )
    rows = values(
        parts.select(
            "text", parse_turns("text", template), extract_loss_texts(template)
        )
    )
    assert [turn for _, part, _ in rows for turn in part] == messages
    assert [text for *_, loss_texts in rows for text in loss_texts] == [
        t for r, t in messages if r == "assistant"
    ]
    for text, part, _ in rows:
        assert text.count(template.turn_end) == len(part) <= 8
        assert not any(control in text for control in template.reserved)


def test_rejects_ambiguous_template():
    with pytest.raises(ValueError, match="together"):
        ChatTemplate(turn_end="###")


def test_handles_edge_case_rows(spark):
    def serialize_turn(role, text) -> str:
        return json.dumps({"role": role, "text": text})

    long_text = "<s>" * 300_000
    rows = [
        (1, None, serialize_turn("user", "last")),
        (1, 1, serialize_turn("user", "b")),
        (1, 1, serialize_turn("user", "a")),
    ]
    rows += [(1, 0, serialize_turn(None, None))] * 2 + [
        (None, 0, serialize_turn("assistant", long_text))
    ]
    rows += [(1, 2, None), (1, 3, '{"cut'), (2, 0, "[1]"), (2, 1, "")]
    turns = normalize_turns(
        with_conflicting_columns(table(spark, RECORDS_SCHEMA, rows))
    )
    assert turns.filter("layout IS NULL").count() == 4
    parts = format_conversations(with_conflicting_columns(turns))
    parts = parts.withColumn("turns", parse_turns("text"))
    assert {row[:3]: row.turns for row in parts.collect()} == {
        (1, 0, 0): [("", ""), ("", ""), ("user", "a"), ("user", "b")],
        (1, None, 0): [("user", "last")],
        (None, 0, 0): [("assistant", long_text)],
    }
    assert (
        format_conversations(
            normalize_turns(table(spark, RECORDS_SCHEMA, []))
        ).collect()
        == []
    )
