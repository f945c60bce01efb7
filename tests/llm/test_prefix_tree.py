"""The prefix tree against one built turn by turn.  All turns are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from farebox.llm.prefix_tree import prefix_tree

TURNS = "conv_id long, turn long, role string, text string, depth int, saved int"


def tree_by_hand(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    out = set()
    for node, own in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[: len(n)] == n and len(m) > len(n) for m in members)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        out.add((min(own), len(node), parent, len(own), len(children), len(leaves), saved, digest))
    return out


def tree_of(spark, conversations, **more):
    rows = [(c, i, r, t, 1, 2) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    random.Random(3).shuffle(rows)
    got = prefix_tree(spark.createDataFrame(rows, TURNS).repartition(3), **more).collect()
    assert len(got) == len(set(got))
    return {tuple(r) for r in got}


def test_tree_of_mixed_conversations(spark):
    rng = random.Random(5)
    made = {}
    for conv in range(-3, 60):
        length = rng.choice([1, 2, 3, 7, 8, 9, 16, 17, 30])
        made[conv] = [("user" if i % 2 == 0 else "assistant", rng.choice(["yes", "no", "héé"][: 1 + (i % 5 == 0)])) for i in range(length)]
    assert tree_of(spark, made) == tree_by_hand(made)


def test_a_third_of_conversations_are_equal(spark):
    made = {c: [("user", "hi"), ("assistant", "hello"), ("user", str(c) if c % 3 else "bye")] for c in range(9000, 9300)}
    assert tree_of(spark, made) == tree_by_hand(made)


def test_nulls_ties_and_conversations_without_turns(spark):
    rows = [
        (1, None, None, "a", 0, 0),
        (1, 0, "user", None, 0, 0),
        (2, 5, "", "a", 0, 0),
        (2, 6, "user", "", 0, 0),
        (3, 1, "user", "same", 0, 0),
        (3, 1, "user", "same", 0, 0),
        (None, 1, "user", "no conversation", 0, 0),
    ]
    ids = spark.createDataFrame([(1,), (2,), (3,), (4,), (4,), (None,)], "conv_id long")
    got = {tuple(r) for r in prefix_tree(spark.createDataFrame(rows, TURNS), ids).collect()}
    want = {1: [("", "a"), ("user", "")], 2: [("", "a"), ("user", "")], 3: [("user", "same")] * 2, 4: []}
    assert got == tree_by_hand(want)


@pytest.mark.parametrize("listed", [False, True])
def test_no_conversations(spark, listed):
    none = spark.createDataFrame([], TURNS)
    assert prefix_tree(none, none.select("conv_id") if listed else None).count() == 0


def test_roles_and_texts_do_not_run_into_each_other(spark):
    made = {1: [("a", "b:c")], 2: [("a:b", "c")], 3: [("", "1:a")]}
    assert tree_of(spark, made) == tree_by_hand(made)
