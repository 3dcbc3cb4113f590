"""All conversations here are made up for the tests."""

import random
from hashlib import sha256
from itertools import product

import pytest

from starhouse.llm.conversation_repair import (
    NO_EDITS, apply_edits, cheapest_edits, comes_first, extend, repair_conversations)
from starhouse.llm.conversation_trie import conversation_trie

TURNS = "conv_id long, turn long, role string, text string, depth int, node string"


def plain_cheapest_edits(turns):
    """Every list of edits with up to three inserts in a row, tried one by one."""
    found = []

    def go(left, done, audit, cost, inserts):
        if not left:
            shape = done[1:] if done[:1] == "s" else done
            if not done or (shape and shape == "ua" * (len(shape) // 2)):
                found.append((cost, audit))
        if inserts < 3:
            for role in "ua":
                go(left, done + role, audit + "I", cost + 3, inserts + 1)
        if left:
            (role, fault), rest = left[0], left[1:]
            go(rest, done, audit + "D", cost + 4, 0)
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                go(rest, done + (role[:1] or "-"), audit + "K", cost + extra, 0)
                for to in "ua":
                    go(rest, done + to, audit + "R", cost + 3 + extra, 0)

    go(turns, "", "", 0, 0)
    return min(found)


@pytest.mark.parametrize("length", [0, 1, 2, 3])
def test_cheapest_edits_equal_trying_all(length):
    kinds = [("system", None), ("user", None), ("assistant", None), ("user", "blank"), ("assistant", "truncated"), ("tool", None)]
    cases = list(product(kinds, repeat=length))
    for turns in random.Random(1).sample(cases, min(len(cases), 40)):
        assert cheapest_edits(list(turns)) == plain_cheapest_edits(list(turns)), turns


def test_audits_sort_like_their_letters():
    rng = random.Random(2)
    made = []
    for _ in range(60):
        audit, letters = rng.choice(made) if made and rng.random() < 0.7 else (NO_EDITS, "")
        for letter in rng.choices("DIKR", k=rng.randrange(1, 9)):
            audit, letters = extend(audit, letter), letters + letter
        made.append((audit, letters))
    for (a, x), (b, y) in product(made, made):
        assert comes_first(a, b) == (x < y)


def test_long_conversation_is_repaired():
    turns = [("user" if n % 3 else "assistant", None) for n in range(20_000)]
    cost, audit = cheapest_edits(turns)
    roles = "".join(t["role"][0] for t in apply_edits([(r, "x") for r, _ in turns], audit))
    assert roles == "ua" * (len(roles) // 2)
    assert cost == 4 * audit.count("D") + 3 * (audit.count("I") + audit.count("R"))


def test_faults_of_odd_conversations(spark):
    rows = [(1, None, "user", "Hi."), (1, 1, "assistant", "Hello."), (1, 1, "assistant", "Hello."), (1, 4, None, None),
            (2, 0, "user", "no end"), (None, 3, "user", "Lost.")]
    turns = spark.createDataFrame([(*r, 0, "") for r in rows], TURNS)
    known = spark.createDataFrame([(1,), (3,), (3,)], "conv_id long")
    found = {r.conv_id: r for r in repair_conversations(turns, known).collect()}
    assert set(found) == {1, 2, 3, None}
    assert found[1][1:8] == (2, 1, 1, 0, 2, 8, "KKDD")
    assert found[2][1:8] == (0, 0, 0, 1, 0, 4, "D")
    assert found[3][1:8] == (0, 0, 0, 0, 0, 0, "") and found[3].repaired == []
    assert found[None].audit == "KI"
    assert repair_conversations(turns.limit(0)).count() == 0


def plain_trie(conversations):
    """Nodes of a trie held in a dictionary, with every sum taken over the node's whole subtree."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        parents = {n[:-1] for n in members if n}
        ends = sorted(c for c in convs if len(conversations[c]) == len(node))
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                     sum(n[:-1] == node for n in members if n), sum(n not in parents for n in below),
                     sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
                     sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(rows, key=str)


def test_trie_equals_a_plain_one(spark):
    rng = random.Random(3)
    conversations = {n * 700: [(rng.choice(("user", "")), rng.choice(("é", "ab", ""))) for _ in range(rng.randrange(5))]
                     for n in range(60)}
    rows = [(c, i or None, role or None, text or None, 7, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "Lost.", 0, "")], TURNS).repartition(5)
    known = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = conversation_trie(turns, known)
    assert sorted(map(tuple, found.collect()), key=str) == plain_trie(conversations)
    assert conversation_trie(turns.limit(0)).count() == 0
