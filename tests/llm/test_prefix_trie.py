"""All conversations in these tests are synthetic."""

import random

import pytest

from tallyloom.llm import prefix_trie
from tallyloom.llm.prefix_trie import build_prefix_trie
from tests.llm import plain
from tests.llm.samples import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import collect_sorted_rows, table

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def make_turns_df(spark, conversations):
    rows = [
        (conv_id, 3 * i - 5, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    random.Random(0).shuffle(rows)
    return table(spark, rows, TURNS_SCHEMA)


@pytest.mark.parametrize(
    "piece_turns, shard_pieces", [(1_024, 2_048), (1_024, 7), (3, 11), (1, 50)]
)
def test_trie_matches_python_reference_across_chunk_and_shard_sizes(
    spark, monkeypatch, piece_turns, shard_pieces
):
    monkeypatch.setattr(prefix_trie, "PIECE_TURNS", piece_turns)
    monkeypatch.setattr(prefix_trie, "SHARD_PIECES", shard_pieces)
    rng = random.Random(1)
    sample_turns = [("user", "a b"), ("assistant", "a b"), ("user", " c\td\ne ")]
    long_conversation = rng.choices(sample_turns, k=40)
    turn_sequences = [
        rng.choices(sample_turns, [8, 2, 1], k=rng.randint(0, 10)) for _ in range(200)
    ]
    turn_sequences += [long_conversation[:6]] * 100 + [
        long_conversation[:prefix_len] + sample_turns[:suffix_len]
        for prefix_len in (9, 30, 40)
        for suffix_len in range(3)
    ]
    conversations = dict(
        zip(rng.sample(range(-(2**40), 2**40), len(turn_sequences)), turn_sequences)
    )

    trie = build_prefix_trie(
        make_turns_df(spark, conversations),
        table(spark, zip(conversations), "conv_id bigint"),
    )
    assert collect_sorted_rows(trie.with_end_digests()) == plain.prefix_trie(
        conversations
    )
    endings = trie.endings.collect()
    assert sorted(conv_id for row in endings for conv_id in row.conv_ids) == sorted(
        conversations
    )
    assert all(
        conversations[conv_id] == conversations[row.conv_id][: row.depth]
        for row in endings
        for conv_id in row.conv_ids
    )
    assert max(len(row.conv_ids) for row in endings) <= shard_pieces


def test_handles_edge_case_rows(spark):
    rows = [
        *(
            (conv_id, 0, "user", text)
            for conv_id, text in enumerate(
                [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS], start=100
            )
        ),
        *((conv_id, 0, "user", generate_text(0, 200_000)) for conv_id in (1, 2)),
        *[(3, 0, None, None), (4, 0, "", ""), (5, 0, "ab", "c"), (6, 0, "a", "bc")],
        *[(7, 1, "user", "late"), (7, None, "user", "early"), (8, 0, "user", "early")],
        *[(9, 0, "user", "early")] * 2,
    ]
    turns_df = with_conflicting_columns(
        table(spark, [*rows, (None, 0, "user", "early")], TURNS_SCHEMA),
        "position",
        "depth",
        "total",
        "high",
    )
    assert collect_sorted_rows(
        build_prefix_trie(turns_df).with_end_digests()
    ) == plain.prefix_trie(plain.group_conversations(rows))


def test_tied_turns_are_ordered_consistently_across_conversations(spark):
    rows = [
        (1, 0, "user", "x"),
        (1, 0, "user", "y"),
        (2, 5, "user", "y"),
        (2, 5, "user", "x"),
    ]
    nodes_df = build_prefix_trie(table(spark, rows, TURNS_SCHEMA)).nodes
    assert collect_sorted_rows(nodes_df, "conv_id", "depth", "n_convs") == [
        (1, 0, 2),
        (1, 1, 2),
        (1, 2, 2),
    ]


def test_nodes_join_to_turns_and_leaves_exclude_duplicates_and_prefixes(spark):
    greeting = ("user", "Hi")
    answer = ("assistant", "Yes?")
    null_answer = ("assistant", None)
    turns_df = make_turns_df(
        spark,
        {
            1: [greeting],
            2: [greeting, answer],
            3: [greeting, answer],
            4: [greeting, null_answer],
        },
    )
    trie = build_prefix_trie(turns_df)
    assert collect_sorted_rows(trie.leaves()) == [(2,), (4,)]
    nodes_with_turns = collect_sorted_rows(
        trie.with_turns(turns_df), "conv_id", "depth", "role", "text"
    )
    assert nodes_with_turns == [
        (1, 0, None, None),
        (1, 1, *greeting),
        (2, 2, *answer),
        (4, 2, "assistant", ""),
    ]


def test_handles_empty_turns_table(spark):
    empty_df = table(spark, [], TURNS_SCHEMA)
    assert build_prefix_trie(empty_df).with_end_digests().collect() == []
    root_only_trie = build_prefix_trie(
        empty_df, table(spark, [(4,), (None,), (4,), (10,)], "conv_id bigint")
    )
    assert collect_sorted_rows(root_only_trie.with_end_digests()) == plain.prefix_trie(
        {4: [], 10: []}
    )
