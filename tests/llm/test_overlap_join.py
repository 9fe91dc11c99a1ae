"""The similarity join against comparing all pairs of shingle sets."""

from __future__ import annotations

import random
import re

import numpy as np

from xylem.llm.overlap_join import ListIndex, similar_groups

DOCS = "doc_id long, text string, node string, part string"


def word_sets(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return set()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))}


def brute_force(rows, percent=85, size=4):
    """doc_id, set size and smallest reachable doc_id, by comparing every pair."""
    sets = [(i, word_sets(t, size)) for i, t in rows]
    group = {i: i for i, _ in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                x, y = sorted((root(i), root(j)))
                group[y] = x
    return sorted((i, len(s), root(i)) for i, s in sets)


def variants(seed=5):
    """Made-up texts: families of edited copies, a passage in many texts, short and odd ones."""
    pick = random.Random(seed)
    words = [f"w{i}" for i in range(3000)]
    passage = [pick.choice(words) for _ in range(60)]
    texts = []
    for family in range(12):
        base = [pick.choice(words) for _ in range(pick.randint(8, 300))]
        for _ in range(pick.randint(1, 12)):
            copy = list(base)
            for _ in range(pick.randint(0, max(1, len(base) // 40))):
                copy[pick.randrange(len(copy))] = pick.choice(words)
            texts.append(" ".join(copy))
    texts += [" ".join(passage + [pick.choice(words) for _ in range(pick.randint(5, 200))]) for _ in range(25)]
    texts += ["", None, " \t ", "one", "ONE", "one two three", "one two three", "é É", "a b c d", "a b c d e"]
    return [(i * 13 % 1009, t) for i, t in enumerate(texts)]


def groups(spark, rows, **settings):
    docs = spark.createDataFrame([(i, t, "a column named like an inner one", None) for i, t in rows], DOCS)
    return sorted(tuple(r) for r in similar_groups(docs, **settings).collect())


def test_groups_equal_comparing_all_pairs(spark):
    rows = variants()
    expected = brute_force(rows)
    assert groups(spark, rows) == expected
    # Blocks dealt over many small parts give the same groups.
    assert groups(spark, rows, part_shingles=300) == expected


def test_a_long_text_repeated_rows_and_missing_ids(spark):
    long = " ".join(f"t{i}" for i in range(60_000))
    rows = [(7, long), (3, long + " end"), (5, "a b c d e"), (5, "a b c d e"), (None, "a b c d e"), (None, "x y")]
    docs = spark.createDataFrame([(*r, None, None) for r in rows], DOCS)
    got = sorted(map(tuple, similar_groups(docs).collect()), key=str)
    assert got == sorted([(7, 59_997, 3), (3, 59_998, 3), (5, 2, 5), (5, 2, 5), (None, 2, 5), (None, 1, None)], key=str)
    assert similar_groups(spark.createDataFrame([], DOCS)).isEmpty()


def test_search_of_lists_finds_every_overlap():
    pick = np.random.default_rng(1)
    base = pick.integers(0, 1 << 40, 400, dtype=np.uint64)
    sets = []
    for i in range(150):
        changed = base.copy()
        changed[:pick.integers(0, 80)] += np.uint64(i + 1)
        sets.append(np.unique(changed[:pick.integers(300, 400)]))
    index = ListIndex(sets)
    for own in sets[::7]:
        common = np.array([len(np.intersect1d(own, s)) for s in sets])
        sizes = np.array([len(s) for s in sets])
        expected = np.flatnonzero(100 * common >= 85 * (len(own) + sizes - common))
        assert index.search(own, 0.85).tolist() == expected.tolist()
