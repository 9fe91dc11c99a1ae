"""The prefix trie against a dictionary of all prefixes."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from xylem.llm import prefix_trie as pt

TURNS = "conv_id long, turn long, role string, text string, depth string"


def brute_force(conversations):
    """The rows of the trie for a dict of conv_id to its list of (role, text)."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv_id)
        ends[tuple(turns)].append(conv_id)
    out = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:len(n)] == n and m != n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ids = ",".join(map(str, sorted(ends[node])))
        out.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children),
                    len(leaves), saved, hashlib.sha256(ids.encode()).hexdigest()))
    return sorted(out, key=str)


def made_up():
    """Made-up chats that branch from few openings, with equal ones and empty ones."""
    pick = random.Random(2)
    talks = {}
    for conv_id in range(-20, 130):
        n = pick.choice([0, 1, 2, 3, 5, 9])
        talks[conv_id] = [(pick.choice(["user", ""]), pick.choice(["hi", "", "ñandú", f"only {conv_id}"]))
                          for _ in range(n)]
    return talks


def as_frames(spark, talks):
    rows = [(c, i * 3 - 4, role or None, text or None, "a clashing column")
            for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, TURNS), spark.createDataFrame([(c,) for c in talks], "conv_id long")


@pytest.mark.parametrize("screened", [True, False])
def test_trie_equals_brute_force(spark, monkeypatch, screened):
    if not screened:    # a full sketch proves nothing: every beginning is grouped, and ids come in many pieces
        monkeypatch.setattr(pt, "estimates", lambda sketch, keys: keys * 0 + 2)
        monkeypatch.setattr(pt, "PIECE_IDS", 3)
    talks = made_up()
    assert sorted(map(tuple, pt.prefix_trie(*as_frames(spark, talks)).collect()), key=str) == brute_force(talks)


def test_order_of_turns_repeated_rows_and_missing_ids(spark):
    rows = [(4, None, "user", "first"), (4, 2, "user", "b"), (4, 2, "user", "b"), (4, 1, "user", "a"),
            (None, 1, "user", "belongs to nobody")]
    turns = spark.createDataFrame([(*r, None) for r in rows], TURNS)
    expected = brute_force({4: [("user", "first"), ("user", "a"), ("user", "b"), ("user", "b")]})
    assert sorted(map(tuple, pt.prefix_trie(turns).collect()), key=str) == expected
    assert pt.prefix_trie(spark.createDataFrame([], TURNS)).isEmpty()
