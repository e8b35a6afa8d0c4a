"""The tree of conversation beginnings against one built in a dictionary."""

import hashlib
import random

import pytest

from traitcast.llm.conversation_tree import conversation_tree


def plain_tree(conversations):
    """Rows of the tree for {conv_id: [(role, text), ...]}."""
    members = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    children = {p: [] for p in members}
    for p in members:
        if p:
            children[p[:-1]].append(p)
    totals, rows = {}, set()
    for p in sorted(members, key=len, reverse=True):
        saved = (len(members[p]) - 1) * len(p[-1][1].encode()) if p else 0
        totals[p] = (sum(totals[c][0] for c in children[p]) or 1, saved + sum(totals[c][1] for c in children[p]))
        ends = ",".join(str(c) for c in sorted(members[p]) if len(conversations[c]) == len(p))
        rows.add((min(members[p]), len(p), min(members[p[:-1]]) if p else None, len(members[p]), len(children[p]), *totals[p],
                  hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.fixture(scope="module")
def made_up(spark):
    """Invented chats: copies, long shared openings, one very long chat, and chats without turns."""
    rng = random.Random(1)
    chats = {}
    for c in range(-3, 260):
        turns = [(rng.choice(["user", "bot", ""]), rng.choice(["", "é", "ja", "nein"])) for _ in range(rng.randint(0, 5))]
        chats[c] = [("user", "hello")] * (0 if c % 3 else 12) + turns if c % 7 else [("user", "copy"), ("bot", "same")]
    chats[500] = [("user", str(k % 3)) for k in range(300)]
    rows = [(c, None if k == 0 else k * (5000 if c % 2 else 1), r or None, t or None, "x") for c, turns in chats.items() for k, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", "x")], "conv_id long, turn long, role string, text string, depth string")
    return chats, turns, spark.createDataFrame([(c,) for c in [*chats, None]], "conv_id long")


@pytest.mark.parametrize("container_turns", [5, 60, 100_000])
def test_tree_equals_a_plain_one_at_every_container_size(made_up, container_turns):
    chats, turns, ids = made_up
    got = conversation_tree(turns, ids, container_turns).collect()
    want = plain_tree(chats)
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_empty_tables(made_up):
    _, turns, ids = made_up
    assert conversation_tree(turns.limit(0)).count() == 0
    assert [tuple(r)[:7] for r in conversation_tree(turns.limit(0), ids).collect()] == [(-3, 0, None, 264, 0, 1, 0)]
