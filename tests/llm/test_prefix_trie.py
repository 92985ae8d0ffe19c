"""Nodes of the conversation trie against counting every beginning one by one."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from recordflow.llm import prefix_trie
from recordflow.llm.prefix_trie import Children, Node, gather_turns, prefix_nodes

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>"


def expected(conversations):
    """The result's rows from a list of (conv_id, turns), by listing all beginnings."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations:
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
        ends[turns].append(conv_id)
    rows = []
    for node, ids in members.items():
        below = [other for other in members if other[: len(node)] == node]
        parents = {other[:-1] for other in members if other}
        rows.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids),
                     sum(len(other) == len(node) + 1 for other in below), sum(other not in parents for other in below),
                     sum((len(members[other]) - 1) * len(other[-1][1]) for other in below if other),
                     sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()))
    return sorted(rows, key=str)


def invented(count, seed):
    """Conversations made up for the test: few different turns, so many begin alike."""
    draw = random.Random(seed)
    turns = [(role, text) for role in ("user", "assistant", "") for text in ("", "hé", "yes, " * 5)]
    return [(k * 7 % count, tuple(draw.choices(turns[: 2 + k % 8], k=draw.choice((0, 1, 2, 2, 3, 5))))) for k in range(count)]


@pytest.mark.parametrize("tree_turns", [1, 7, 100_000])
def test_nodes_equal_those_counted_one_by_one(spark, monkeypatch, tree_turns):
    monkeypatch.setattr(prefix_trie, "CHUNK_IDS", 3)
    conversations = invented(150, 1) + [(1000 + k, (("user", "same"),) * 2) for k in range(40)]
    found = prefix_nodes(spark.createDataFrame(conversations, SCHEMA), tree_turns)
    assert sorted(map(tuple, found.collect()), key=str) == expected(conversations)


def test_long_conversations_share_their_beginning(spark):
    long = tuple(("user", str(k % 9)) for k in range(400))
    conversations = [(3, long), (1, long[:399]), (2, long + (("user", "more"),)), (9, long)]
    found = prefix_nodes(spark.createDataFrame(conversations, SCHEMA), 500)
    assert sorted(map(tuple, found.collect()), key=str) == expected(conversations)


def test_turns_are_ordered_and_nulls_become_empty(spark):
    rows = [(1, 2, "user", "b"), (1, None, "user", "first"), (1, 1, None, None), (1, 2, "user", "a"), (None, 1, "user", "lost"), (2, 0, "x", "y")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").selectExpr("*", "1 as turns", "2 as key")
    found = {r.conv_id: [tuple(t) for t in r.turns] for r in gather_turns(turns).collect()}
    assert found == {1: [("user", "first"), ("", ""), ("user", "a"), ("user", "b")], 2: [("x", "y")]}


def test_missing_turns_and_repeated_rows(spark):
    rows = [(5, None), (5, None), (None, None), (7, [])]
    (root,) = prefix_nodes(spark.createDataFrame(rows, SCHEMA)).collect()
    assert (root.conv_id, root.n_convs, root.ends_sha256) == (5, 3, sha256(b"5,5,7").hexdigest())
    assert prefix_nodes(spark.createDataFrame([], SCHEMA)).count() == 0


def test_children_keep_their_places_while_the_layout_grows():
    children, nodes = Children(), {}
    for byte in random.Random(2).sample(range(256), 256):
        assert children.get(byte) is None
        nodes[byte] = Node(b"")
        children.add(byte, nodes[byte])
        assert all(children.get(b) is node for b, node in nodes.items())
        assert dict(children.items()) == nodes
