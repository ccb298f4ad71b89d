"""The prefix trie against a plain one.  All conversations here are made up."""

from __future__ import annotations

import hashlib
import random

import pytest

from mercato.llm import prefix_trie


def plain_trie(conversations):
    """Rows of the trie over {conv_id: [(role, text), ...]}."""
    nodes, children = {}, {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append(conv)
    for node in nodes:
        if node:
            children.setdefault(node[:-1], []).append(node)

    def below(node):
        leaves, saved = (0 if node in children else 1), (len(nodes[node]) - 1) * (len(node[-1][1].split()) if node else 0)
        for child in children.get(node, ()):
            more = below(child)
            leaves, saved = leaves + more[0], saved + more[1]
        return leaves, saved

    return [
        (
            min(convs),
            len(node),
            min(nodes[node[:-1]]) if node else None,
            len(convs),
            len(children.get(node, ())),
            *below(node),
            hashlib.sha256(",".join(map(str, sorted(c for c in convs if len(conversations[c]) == len(node)))).encode()).hexdigest(),
        )
        for node, convs in nodes.items()
    ]


@pytest.mark.parametrize("part_turns", [7, 60, 250_000])
def test_nodes_equal_those_of_a_plain_trie(spark, part_turns):
    chosen = random.Random(part_turns)
    conversations = {i: [(chosen.choice(["user", ""]), chosen.choice(["a b", "c", ""])) for _ in range(chosen.randrange(6))] for i in range(80)}
    conversations |= {i: [("user", "same"), ("assistant", "as  this")] for i in range(100, 140)}
    conversations |= {i: [("user", "w w")] * (i - 140) for i in (150, 190, 191)}
    rows = [(c, t or None, r or None, x or None, -1) for c, turns in conversations.items() for t, (r, x) in enumerate(turns)]
    rows.append((None, 1, "user", "of no conversation", -1))
    chosen.shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth int")
    members = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = [tuple(r) for r in prefix_trie.build_trie(df, members, part_turns).collect()]
    assert sorted(map(str, got)) == sorted(map(str, plain_trie(conversations)))


def test_without_conversations_there_are_no_nodes(spark):
    assert prefix_trie.build_trie(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0
