"""All conversations in these tests are synthetic."""

import json
import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, size

from tallyloom.llm import chat, chat_layouts
from tests.llm.samples import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import collect_sorted_rows, table

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def expected_digests(turns):
    transcript = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    loss_text = "".join(text or "" for role, text in turns if role == "assistant")
    return (
        len(turns),
        sha256(transcript.encode()).hexdigest(),
        len(loss_text),
        sha256(loss_text.encode()).hexdigest(),
    )


def load_as_json(spark, tmp_path, records):
    path = tmp_path / "records.json"
    path.write_text(
        "\n".join(
            json.dumps({"conv_id": conv_id, **record})
            for conv_id, record in enumerate(records)
        )
    )
    return spark.read.json(str(path))


def test_chat_template_and_loss_mask(spark):
    rows = [(1, 1, "assistant", "😀 </turn> <\\turn> <b>"), (1, 0, "user", "Hi")]
    (row,) = chat.format_chats(table(spark, rows, TURNS_SCHEMA)).collect()
    escaped_reply = "😀 <\\/turn> <\\\\turn> <b>"
    assert (
        row.formatted
        == f"<turn>user<text>Hi</turn>\n<turn>assistant<text>{escaped_reply}</turn>\n"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        escaped_reply
    ]
    assert row.part is None


def test_random_delimiters_and_escapes_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        "<turn>",
        "<text>",
        "</turn>",
        "<",
        "\\",
        "turn>",
        "/",
        "\n",
        "$1",
        "é",
    ]

    def make_random_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    chats = [
        [
            (rng.choice(["assistant", None, make_random_text()]), make_random_text())
            for _ in range(5)
        ]
        for _ in range(200)
    ]
    chats.append(
        [
            ("assistant", text)
            for text in [*EDGE_CASE_TEXTS, "😀a" * 5_000, generate_text(0, 200_000)]
        ]
    )
    rows = [
        (conv_id, position, *turn)
        for conv_id, turns in enumerate(chats)
        for position, turn in enumerate(turns)
    ]
    formatted = chat.format_chats(
        with_conflicting_columns(
            table(spark, rows[::-1], TURNS_SCHEMA),
            "part",
            "formatted",
            "layout",
            "count",
        )
    )
    actual = collect_sorted_rows(chat.audit_chats(formatted))
    assert [row[1:5] for row in actual] == list(map(expected_digests, chats))


def test_turn_order_is_deterministic_with_ties_nulls_and_duplicates(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 5, "user", "b"),
        (None, 5, "user", "a"),
        (None, 5, "user", "a"),
    ]
    turns = chat.format_chats(table(spark, rows, TURNS_SCHEMA)).select(
        "conv_id", chat.parse_turns("formatted")["text"]
    )
    assert collect_sorted_rows(turns) == [(None, ["a", "a", "b", "last"])]
    assert (
        chat.audit_chats(chat.format_chats(table(spark, [], TURNS_SCHEMA))).collect()
        == []
    )


def test_max_turns_splits_conversation_and_preserves_digests(spark):
    rows = [
        (None, i // 100, ("user", "assistant")[i % 2], f"t{i % 7}") for i in range(500)
    ]
    turns = table(spark, [*rows, (1, 0, "user", "short")], TURNS_SCHEMA)
    parts = chat.format_chats(turns, max_turns=20)
    turn_counts = [row.formatted.count("<turn>") for row in parts.collect()]
    assert max(turn_counts) <= 20 and sum(turn_counts) == 501
    assert collect_sorted_rows(chat.audit_chats(parts)) == collect_sorted_rows(
        chat.audit_chats(chat.format_chats(turns))
    )


def test_max_bytes_splits_conversation_with_large_turns(spark):
    rows = [(1, i, "assistant", "é" * 150) for i in range(12)]
    turns = table(
        spark,
        [*rows, (2, 0, "user", "x" * 5_000), (2, 1, "user", "y"), (3, 0, None, None)],
        TURNS_SCHEMA,
    )
    parts = chat.format_chats(turns, max_bytes=1_000)
    part_stats = parts.groupBy("conv_id").agg(
        F.max(size(chat.parse_turns("formatted"))), count("part") > 1
    )
    assert collect_sorted_rows(part_stats) == [
        (1, 3, True),
        (2, 1, True),
        (3, 1, False),
    ]
    assert collect_sorted_rows(chat.audit_chats(parts)) == collect_sorted_rows(
        chat.audit_chats(chat.format_chats(turns))
    )


def test_detects_layout_per_record_in_mixed_table(spark, tmp_path):
    records = {
        "messages": {
            "messages": [
                {"role": "user", "content": "Q"},
                {"role": "assistant", "content": "A", "x": 1},
            ]
        },
        "from_value": {
            "conversations": [
                {"from": "human", "value": "Q"},
                {"from": "gpt", "value": "A"},
            ]
        },
        "instruction_output": {
            "instruction": "Q",
            "input": "",
            "output": "A",
            "origin": {"name": "extra"},
        },
        "instruction_response": {"instruction": "Q", "response": "A"},
        "prompt_completion": {"prompt": "Q", "completion": "A"},
        "prompt_response": {"response": "A", "prompt": "Q"},
        "question_answer": {"question": "Q", "answer": "A"},
    }
    mixed_df = load_as_json(spark, tmp_path, records.values())
    assert collect_sorted_rows(
        chat_layouts.detect_layouts(mixed_df), "conv_id", "layout"
    ) == list(enumerate(records))
    expected = [
        (conv_id, *turn)
        for conv_id in range(len(records))
        for turn in [(0, "user", "Q"), (1, "assistant", "A")]
    ]
    assert collect_sorted_rows(chat_layouts.normalize_turns(mixed_df)) == expected


def test_layouts_sharing_array_column_are_distinguished_by_nested_fields(
    spark, tmp_path
):
    role_content = {"role": "user", "content": "Q"}
    from_value = {"from": "human", "value": "Q"}
    records = {
        "messages": {"messages": [role_content]},
        "messages_from_value": {"messages": [from_value]},
        "role_content": {"conversations": [role_content]},
        "from_value": {"conversations": [from_value]},
        None: {"messages": [role_content, from_value]},
    }
    mixed_df = load_as_json(spark, tmp_path, records.values())
    assert collect_sorted_rows(
        chat_layouts.detect_layouts(mixed_df), "conv_id", "layout"
    ) == list(enumerate(records))
    assert (
        collect_sorted_rows(
            chat_layouts.normalize_turns(mixed_df.filter("conv_id < 4")), "role", "text"
        )
        == [("user", "Q")] * 4
    )


def test_optional_fields_and_nested_parts(spark, tmp_path):
    records = [
        {"system": "S", "instruction": "Add", "input": "1 2", "output": None},
        {
            "messages": [
                {
                    "role": "model",
                    "content": [{"text": "A"}, {"image": "x"}, {"text": "B"}],
                },
                None,
            ]
        },
        {"messages": []},
        {},
    ]
    assert collect_sorted_rows(
        chat_layouts.normalize_turns(load_as_json(spark, tmp_path, records))
    ) == [
        (0, 0, "system", "S"),
        (0, 1, "user", "Add\n\n1 2"),
        (0, 2, "assistant", ""),
        (1, 0, "assistant", "AB"),
        (1, 1, "", ""),
    ]


def test_unknown_custom_and_ambiguous_layouts(spark, tmp_path):
    records = load_as_json(spark, tmp_path, [{"qa": {"ask": "Q", "reply": "A"}}])
    with pytest.raises(ValueError, match="qa.ask"):
        chat.format_chats(records)
    custom_layout = chat_layouts.ChatLayout(
        "qa",
        (
            chat_layouts.FixedRoleTurn("user", ("qa.ask",)),
            chat_layouts.FixedRoleTurn("bot", ("qa.reply",)),
        ),
    )
    assert collect_sorted_rows(
        chat_layouts.normalize_turns(records, [custom_layout]), "role", "text"
    ) == [("bot", "A"), ("user", "Q")]

    ambiguous_df = load_as_json(
        spark,
        tmp_path,
        [{"prompt": "Q", "completion": "A", "question": "Q", "answer": "A"}],
    )
    assert collect_sorted_rows(chat_layouts.detect_layouts(ambiguous_df), "layout") == [
        (None,)
    ]
    with pytest.raises(Exception, match="no chat layout has the fingerprint"):
        chat_layouts.normalize_turns(ambiguous_df, strict=True).collect()
    assert collect_sorted_rows(
        chat_layouts.detect_layouts(ambiguous_df), "read_as"
    ) == [("prompt_completion",)]
    assert collect_sorted_rows(chat_layouts.normalize_turns(ambiguous_df)) == [
        (0, 0, "user", "Q"),
        (0, 1, "assistant", "A"),
    ]


def test_ignores_extra_columns_matching_other_layouts(spark):
    turns = table(
        spark,
        [
            (1, 0, "user", "Q"),
            (1, 1, "assistant", None),
            (2, None, None, "only a text"),
        ],
        TURNS_SCHEMA,
    )
    conflicting_df = with_conflicting_columns(
        turns, "prompt", "response", "system", "instruction", "output", "messages"
    )
    assert collect_sorted_rows(
        chat.format_chats(conflicting_df)
    ) == collect_sorted_rows(chat.format_chats(turns))
