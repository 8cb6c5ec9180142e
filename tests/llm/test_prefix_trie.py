import hashlib
import random
from collections import defaultdict

import pytest

from paylens.llm.prefix_trie import in_order, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def plain(conversations):
    """The trie as a dictionary of beginnings, node by node."""
    members = defaultdict(list)
    for ident, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(ident)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def totals(node):
        below = [totals(child) for child in children[node]]
        saved = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        return sum(b[0] for b in below) or (not below), saved + sum(b[1] for b in below)

    out = set()
    for node, ids in members.items():
        ends = ",".join(str(i) for i in ids if len(conversations[i]) == len(node))
        leaves, saved = totals(node)
        out.add((ids[0], len(node), members[node[:-1]][0] if node else None, len(ids), len(children[node]), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


def rows_of(conversations):
    return [(ident, turn, role, text) for ident, turns in conversations.items() for turn, (role, text) in enumerate(turns)]


@pytest.mark.parametrize("span", [2, 4, 256])
def test_equals_plain_trie(spark, span):
    draw = random.Random(span)
    # Made-up turns of few different texts, so that conversations share beginnings of all lengths.
    conversations = {i * 3: tuple((draw.choice("ua"), draw.choice(["", "é", "yes please"])) for _ in range(draw.choice([0, 1, 2, 5, 9]))) for i in range(150)}
    conversations[1] = tuple(("u", "go on") for _ in range(23))
    conversations[2] = conversations[1][:17] + (("a", "stop"),)
    conversations |= {i: conversations[1] for i in range(1000, 1080)}  # a large group of copies
    turns = spark.createDataFrame(rows_of(conversations), SCHEMA)
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    out = [tuple(r) for r in prefix_trie(turns, ids, span).collect()]
    assert len(out) == len(set(out)) and set(out) == plain(conversations)


def test_odd_rows(spark):
    rows = [(1, 2, "u", "b"), (1, None, "u", "a"), (1, 2, "u", "b"), (2, 0, None, None), (3, 5, "", ""), (None, 0, "u", "x"), (4, 0, "u", "a" * 200_000)]
    turns = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], SCHEMA + ", depth int")
    out = {tuple(r) for r in prefix_trie(turns).collect()}
    a, b = ("u", "a"), ("u", "b")
    assert out == plain({1: (a, b, b), 2: (("", ""),), 3: (("", ""),), 4: (("u", "a" * 200_000),)})
    assert prefix_trie(turns.limit(0)).count() == 0
    assert [tuple(r) for r in prefix_trie(turns.limit(0), spark.range(5, 6).toDF("conv_id")).collect()] == [tuple(x) for x in plain({5: ()})]
    with pytest.raises(ValueError):
        prefix_trie(turns, span=3)


def test_places_in_a_conversation(spark):
    turns = spark.createDataFrame([(7, 3, "b", "y"), (7, 3, "a", "z"), (7, None, "c", "x"), (8, 0, "a", "a")], SCHEMA)
    assert {(r.conv_id, r.text, r["at"], r.turns) for r in in_order(turns).collect()} == {(7, "x", 0, 3), (7, "z", 1, 3), (7, "y", 2, 3), (8, "a", 0, 1)}
