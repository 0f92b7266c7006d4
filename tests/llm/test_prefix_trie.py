"""All chat turns in these tests are synthetic."""

import random

import pytest

from kerbline.llm.prefix_trie import (
    Trie,
    build_trie,
    build_conversation_trie,
    with_end_digests,
)
from kerbline.llm.turns import number_turns, with_turn_contents
from kerbline.operators.frames import create_small_dataframe
from tests.llm.corpora import with_conflicting_columns
from tests.llm.tries import (
    NODE_COLUMNS,
    TURN_SCHEMA,
    group_turns_by_conversation,
    reference_nodes,
)


def collect_nodes(trie: Trie) -> list[tuple]:
    return sorted(map(tuple, with_end_digests(trie).select(NODE_COLUMNS).collect()))


def make_branching_turns(n_conversations: int, max_turns: int) -> list[tuple]:
    """Generate conversations that each share a prefix with an earlier one and may then diverge."""
    rng = random.Random(max_turns)
    conversations = [["hello"] * max_turns]
    while len(conversations) < n_conversations:
        prefix = rng.choice(conversations)[: rng.randint(0, max_turns)]
        n_new_turns = rng.choice([0, 1, max_turns - len(prefix)])
        conversations.append(
            (prefix + rng.choices(["yes", "no", "é😀"], k=n_new_turns))[:max_turns]
        )
    return [
        (37 * i - 1000, 3 * turn - 5, ["user", "assistant"][turn % 2], text)
        for i, texts in enumerate(rng.sample(conversations, n_conversations))
        for turn, text in enumerate(texts)
    ]


@pytest.mark.parametrize(("longest", "piece_turns"), [(7, 1024), (32, 1024), (70, 4)])
def test_trie_matches_reference_implementation(
    spark, monkeypatch, longest, piece_turns
):
    monkeypatch.setattr("kerbline.llm.prefix_trie.PIECE_TURNS", piece_turns)
    monkeypatch.setattr("kerbline.llm.prefix_trie.ID_BITS", 8)
    monkeypatch.setattr("kerbline.llm.turns.STRETCH_BITS", 4)
    rows = make_branching_turns(150, longest)
    trie = build_conversation_trie(create_small_dataframe(spark, rows, TURN_SCHEMA))
    assert collect_nodes(trie) == reference_nodes(group_turns_by_conversation(rows))


def test_nodes_and_turn_contents_with_edge_case_rows_and_skew(spark, no_broadcasts):
    long_text = "x" * 2_000_000
    rows = [
        (1, None, None, None),
        (2, 5, "", ""),
        (3, 0, "a", "b:c"),
        (4, 0, "a:b", "c"),
    ]
    rows += [
        (5, 1, "user", "b"),
        (5, 1, "user", "a"),
        (5, None, "z", "z"),
        (5, 1, "bot", "c"),
    ] * 2
    rows += [
        (6, 0, "z", "z"),
        (6, 1, "z", "z"),
        (6, 2, "bot", "c"),
        (None, 0, "user", "lost"),
    ]
    rows += [
        (7, 0, "user", long_text + "a"),
        (8, 0, "user", long_text + "b"),
        (9, 0, "user", long_text + "a"),
    ]
    rows += [(conv_id, 0, "user", "hi") for conv_id in range(10, 10_000)]
    turns = with_conflicting_columns(create_small_dataframe(spark, rows, TURN_SCHEMA))
    numbered_turns = number_turns(turns)
    trie = build_trie(
        numbered_turns,
        create_small_dataframe(spark, [(0,), (0,), (1,), (None,)], "conv_id long"),
    )
    conversations = {0: [], **group_turns_by_conversation(rows)}
    assert collect_nodes(trie) == reference_nodes(conversations)
    nodes = with_turn_contents(trie.nodes, numbered_turns, turns).collect()
    assert len(nodes) == len(reference_nodes(conversations))
    for node in nodes:
        assert (node.role, node.text) == [(None, None), *conversations[node.conv_id]][
            node.depth
        ]


def test_empty_input_produces_no_nodes(spark):
    assert (
        collect_nodes(
            build_conversation_trie(create_small_dataframe(spark, [], TURN_SCHEMA))
        )
        == []
    )
