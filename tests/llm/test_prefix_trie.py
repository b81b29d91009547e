"""The trie against a plain version, on small conversations made up for the test."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from epitally.llm.prefix_trie import close_positions, prefix_trie


def _plain(turns, ids):
    """All nodes from whole sequences: {prefix: members}, then sums over every subtree."""
    talks = {c: [] for c in ids}
    for conv, _, role, text in sorted((t for t in turns if t[0] is not None), key=lambda t: (t[0], t[1] is not None, t[1] or 0)):
        talks[conv].append((role or "", text or ""))
    members = {}
    for conv, said in talks.items():
        for depth in range(len(said) + 1):
            members.setdefault(tuple(said[:depth]), []).append(conv)
    rows = []
    for node, convs in members.items():
        under = [n for n in members if n[: len(node)] == node]
        inner = {n[:-1] for n in members if n}
        ends = ",".join(str(c) for c in sorted(convs) if tuple(talks[c]) == node)
        rows.append(
            (
                min(convs),
                len(node),
                min(members[node[:-1]]) if node else None,
                len(convs),
                sum(len(n) == len(node) + 1 for n in under),
                sum(n not in inner for n in under),
                sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in under if n),
                hashlib.sha256(ends.encode()).hexdigest(),
            )
        )
    return rows


def test_nodes_close_where_the_excess_falls():
    rnd = random.Random(5)
    text = "(" + "".join(rnd.choice(["()", "(())", "((()())())"]) for _ in range(99)) + ")"
    steps = np.array([1 if c == "(" else -1 for c in text])
    stack, expected = [], {}
    for at, c in enumerate(text):
        if c == "(":
            stack.append(at)
        else:
            expected[stack.pop()] = at
    opens = np.flatnonzero(steps == 1)
    assert close_positions(np.cumsum(steps), opens).tolist() == [expected[o] for o in opens.tolist()]


@pytest.mark.parametrize("shard", [1, 3, 7, 4096])
def test_trie_equals_plain_version(spark, shard):
    rnd = random.Random(3)
    turns = []
    for conv in range(60):
        said = [rnd.choice(["a", "b b", "", None, "c \n c\tc"]) for _ in range(rnd.choice([1, 2, 3, 5]))]
        if conv % 3 == 0:
            said = ["a", "same talk"]
        turns += [(conv, n if n else None, rnd.choice(["user", None]) if n > 2 else "user", t) for n, t in enumerate(said)]
    turns += [(100, 1, "user", "only one"), (None, 1, "user", "of no conversation")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    ids = [*range(60), 100, 200, 201]
    found = prefix_trie(df, spark.createDataFrame([(i,) for i in [*ids, 100]], "conv_id long"), shard)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(_plain(turns, ids), key=repr)


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
