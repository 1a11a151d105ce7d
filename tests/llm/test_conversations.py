"""Shared beginnings of made-up conversations against a plain count of all prefixes."""

from __future__ import annotations

import hashlib
import random

import pytest

from cardwatch.llm import conversations

SCHEMA = "conv_id long, turn int, role string, text string, depth int, key string"


def expected_nodes(sequences):
    nodes = {}
    for i, turns in sequences.items():
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append(i)
    found = set()
    for node, members in nodes.items():
        below = [x for x in nodes if x[: len(node)] == node]
        children = sum(len(x) == len(node) + 1 for x in below)
        leaves = sum(not any(len(y) == len(x) + 1 and y[: len(x)] == x for y in below) for x in below)
        saved = sum((len(nodes[x]) - 1) * len(x[-1][1].split()) for x in below if x)
        ends = ",".join(str(i) for i in sorted(members) if len(sequences[i]) == len(node))
        parent = min(nodes[node[:-1]]) if node else None
        found.add((min(members), len(node), parent, len(members), children, leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return found


@pytest.fixture(scope="module")
def made_up():
    """Made-up chats: few different turns, so that most beginnings are shared; some have no turn, one has many."""
    draw = random.Random(5)
    words = ["hello there", "yes", "no I don't", "", "tell me more\tplease"]
    chats = {i: [(draw.choice(["user", "assistant"]), draw.choice(words)) for _ in range(draw.randint(0, 5))] for i in range(150)}
    chats |= {i: chats[3] for i in range(200, 260)}
    chats[300] = [("user", f"line {n}") for n in range(60)]
    return chats


@pytest.mark.parametrize(("block", "fan"), [(200_000, 256), (7, 2)])
def test_nodes_equal_a_plain_count(spark, made_up, block, fan):
    rows = [(i, n, role, text, 9, "x") for i, turns in made_up.items() for n, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(4)
    ids = spark.createDataFrame([(i,) for i in made_up], "conv_id long")
    found = conversations.prefix_trie(turns, ids, block_turns=block, fan=fan).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == expected_nodes(made_up)


def test_nulls_and_no_rows(spark):
    rows = [(1, 2, "user", "b"), (1, None, None, None), (None, 1, "user", "lost"), (2, None, "", ""), (2, 2, "user", "b"), (3, 1, "", None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    expected = expected_nodes({1: [("", ""), ("user", "b")], 2: [("", ""), ("user", "b")], 3: [("", "")]})
    assert set(map(tuple, conversations.prefix_trie(turns).collect())) == expected
    assert conversations.prefix_trie(turns.limit(0)).count() == 0


def test_the_median_first_keeps_the_tree_low():
    turn, parent, end = conversations.ternary_tree([[i, 0] for i in range(1000)])
    assert len(turn) == 2001 and all(p < i for i, p in enumerate(parent)) and len(set(end)) == 1000
