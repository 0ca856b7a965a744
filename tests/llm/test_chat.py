"""Tests for chat layouts, escaping and loss masking. All chat turns are synthetic."""

import json
import random
import re

import pytest
from pyspark.sql.functions import col, inline, lit, repeat, struct, to_variant_object

from dialstar.llm.chat_layouts import (
    TURNS_PER_PART,
    ChatLayout,
    TurnList,
    collect_turns,
    profile_layouts,
    with_turns,
)
from dialstar.llm.chat_template import ChatTemplate, format_chats
from tests.llm.texts import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support.compare import collect_sorted_rows
from tests.support.plans import get_executed_plan
from tests.support.tables import create_dataframe

EXCHANGE = [("user", "Q"), ("assistant", "A")]


def records(spark, *items):
    texts = [json.dumps(item) if isinstance(item, dict) else item for item in items]
    return create_dataframe(spark, "id int, record string", list(enumerate(texts)))


def messages(turns) -> dict:
    return {"messages": [{"role": role, "content": text} for role, text in turns]}


def test_normalizes_each_layout_to_canonical_turns(spark):
    speakers = [
        {"from": "human", "value": "Q"},
        {"from": "gpt", "value": "A", "weight": 1},
    ]
    parts = [
        {"type": "text", "text": "Q"},
        {"type": "image"},
        {"type": "text", "text": "?"},
    ]
    cases = [
        (messages(EXCHANGE) | {"meta": {"licence": "none"}}, "messages", EXCHANGE),
        (messages([(None, None)]), "messages", [("", "")]),
        (messages([]), "messages", []),
        (
            messages([("user", parts), EXCHANGE[1]]),
            "message_parts",
            [("user", "Q?"), EXCHANGE[1]],
        ),
        (
            {"system": "S", "conversations": speakers},
            "speakers",
            [("system", "S"), *EXCHANGE],
        ),
        ({"output": "A", "instruction": "Q", "input": ""}, "instruction", EXCHANGE),
        (
            {"instruction": "Q", "context": "C", "response": "A"},
            "instruction_context",
            [("user", "Q\n\nC"), EXCHANGE[1]],
        ),
        ({"prompt": "Q", "completion": "A"}, "prompt_completion", EXCHANGE),
        (
            {"prompt": "Q", "response": None},
            "prompt_response",
            [EXCHANGE[0], ("assistant", "")],
        ),
        (
            {"question": "Q", "answer": 4},
            "question_answer",
            [EXCHANGE[0], ("assistant", "4")],
        ),
        ({"prompt": "Q", "answer": "A"}, None, None),
        ({"nested": {"prompt": "Q", "completion": "A"}}, None, None),
        ("{not JSON", None, None),
        ("[1]", None, None),
        (None, None, None),
    ]
    input_df = with_conflicting_columns(
        records(spark, *(case[0] for case in cases)), "layout", "formatted"
    )
    rows = format_chats(input_df).orderBy("id").collect()
    actual = [(row.layout, row.turns and list(map(tuple, row.turns))) for row in rows]
    assert actual == [case[1:] for case in cases]
    assert all((row.formatted is None) == (row.layout is None) for row in rows)
    assert format_chats(records(spark)).collect() == []


def test_profile_lists_field_paths_for_custom_layout(spark):
    unknown_record = {"dialog": [{"who": "bot", "says": "A"}], "meta": {"id": 1}}
    input_df = records(spark, unknown_record, unknown_record)
    paths = ["dialog", "dialog[].says", "dialog[].who", "meta", "meta.id"]
    assert collect_sorted_rows(profile_layouts(input_df)) == [(paths, None, 2)]
    turns = TurnList("dialog", "who", "says", role_names={"bot": "assistant"})
    converted = with_turns(
        input_df, layouts=[ChatLayout("dialog", ("dialog",), (turns,))]
    )
    assert [list(map(tuple, row.turns)) for row in converted.collect()] == [
        [EXCHANGE[1]]
    ] * 2


def test_template_delimits_turns_and_loss_spans_cover_only_assistant_text(spark):
    turns = [("user", r"\n </s>"), ("assistant", "😀<|end|>"), ("assistant", "")]
    row = format_chats(records(spark, messages(turns))).first()
    assert row.formatted == (
        r"<|start|>user<|message|>\n <\/s><|end|>"
        r"<|start|>assistant<|message|>😀<\|end|><|end|>"
        "<|start|>assistant<|message|><|end|>"
    )
    span_texts = [
        row.formatted[start : start + length] for start, length in row.loss_spans
    ]
    assert span_texts == [r"😀<\|end|>", ""]


def test_escaping_round_trips_and_prevents_turn_injection(spark):
    template, rng = ChatTemplate(), random.Random(0)
    fragments = [
        *template.control_strings,
        "\\",
        "\\",
        "<",
        "[",
        "/s>",
        "|end|>",
        "INST]",
        "\n",
        "$1",
    ]

    def make_fuzz_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    chats = [
        [(rng.choice(["assistant", make_fuzz_text()]), make_fuzz_text()) for _ in "ab"]
        for _ in range(300)
    ]
    chats.append([("assistant", text or "") for text in EDGE_CASE_TEXTS])
    formatted = format_chats(records(spark, *map(messages, chats)).repartition(2))
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(formatted))
    parsed_columns = template.parse("formatted"), template.trained_text(
        "formatted", "loss_spans"
    )
    for chat_id, text, turns, trained_text in formatted.select(
        "id", "formatted", *parsed_columns
    ).collect():
        chat = chats[chat_id]
        assert list(map(tuple, turns)) == chat
        assert trained_text == "".join(
            content for role, content in chat if role == "assistant"
        )
        assert [text.count(control) for control in template.control_strings] == (
            [len(chat)] * 3 + [0] * len(template.reserved)
        )


def test_rejects_markers_that_cannot_be_escaped_reversibly():
    with pytest.raises(ValueError, match="can begin inside"):
        ChatTemplate(turn_end="###")


def test_collect_turns_sorts_turns_and_limits_part_size(spark):
    rows = [
        (1, None, "user", "last"),
        (1, TURNS_PER_PART, "user", "later"),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
        (1, 1, "user", "a"),
        (1, 0, None, None),
        (None, 0, "user", "nobody's"),
    ]
    input_df = create_dataframe(
        spark, "conv_id long, turn long, role string, text string", rows
    )
    parts = collect_turns(
        with_conflicting_columns(input_df, "part", "messages")
    ).orderBy("conv_id", "part")
    assert [
        tuple(row) for row in parts.select("conv_id", col("messages.content")).collect()
    ] == [
        (None, ["nobody's"]),
        (1, ["", "a", "a", "b"]),
        (1, ["later"]),
        (1, ["last"]),
    ]


def test_variant_record_can_exceed_json_length_limit(spark):
    prompt = repeat(col("id").cast("string"), 21_000_000)
    fields = prompt.alias("prompt"), lit("A").alias("response")
    input_df = spark.range(1).select(to_variant_object(struct(*fields)).alias("record"))
    assert tuple(format_chats(input_df).select(inline("loss_spans")).first()) == (
        21_000_060,
        1,
    )
