"""The filter audit against applying every order of the filters one after the other."""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import permutations

import numpy as np

from xylem.llm.filter_audit import audit_filters, positional_counts

DOCS = "doc_id long, text string, source string, part string"
LABELS = "doc_id long, quality int, toxic int"


def fails(text, first):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": not first}


def brute_force(docs, labels):
    """The counts of every part, order and step, by filtering lists."""
    smallest = {}
    for doc_id, text, *_ in docs:
        smallest[text or ""] = min(smallest.get(text or "", doc_id), doc_id)
    good = {i for i, quality, _ in labels if quality == 1}
    toxic = {i for i, _, toxic in labels if toxic == 1}
    parts = defaultdict(list)
    for doc_id, text, source, *_ in docs:
        parts[source or ""].append((doc_id, fails(text or "", smallest[text or ""] == doc_id)))
    out = {}
    for part, rows in parts.items():
        shares = defaultdict(int)
        for order in map("".join, permutations("ABCDE")):
            left = rows
            for step, name in enumerate(order, 1):
                gone = [r for r in left if r[1][name]]
                kept = [r for r in left if not r[1][name]]
                shares[name] += len(gone)
                out[part, order, step] = [
                    len(kept), len(gone), sum(r[1][name] for r in rows) - len(gone),
                    sum(r[1][name] and sum(r[1].values()) == 1 for r in rows),
                    sum(r[0] in good for r in gone), sum(r[0] in toxic for r in gone)]
                left = kept
        for (p, order, step), row in out.items():
            if p == part:
                row.append(shares[order[step - 1]])
    return out


def counted(result):
    rows = result.collect()
    found = {(r["part"], r["filter_order"], r["step"]): list(r[3:]) for r in rows}
    assert len(found) == len(rows)
    return found


def test_audit_equals_applying_every_order(spark):
    long = " ".join(f"word{i}" for i in range(60))
    texts = [long, long, long + " #", "Only A few WORDS", long.upper(), "same " * 70, "", None, long + " % x",
             long.replace("1", "A"), "é" * 10, " \t\n", long, " ".join(["x"] * 60), " ".join(["Aa"] * 30 + [long])]
    docs = [(i * 7 % 100, t, ["web", None, "", "books"][i % 4], "a column with the name of an output")
            for i, t in enumerate(texts * 3)]
    labels = [(i, [0, 1, None][i % 3], [1, 0, 0, None][i % 4]) for i in range(0, 90, 2)]
    got = counted(audit_filters(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS)))
    assert got == brute_force(docs, labels)


def test_audit_of_real_shapes_of_text(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    labels = spark.read.parquet(f"{sf0001}/labels.parquet")
    expected = brute_force(docs.select("doc_id", "text", "source").collect(),
                           labels.select("doc_id", "quality", "toxic").collect())
    assert counted(audit_filters(docs, labels)) == expected


def test_repeated_rows_null_ids_and_empty_tables(spark):
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, 1)], LABELS)
    docs = [(1, "same", "s", ""), (1, "same", "s", ""), (None, "same", "s", ""), (None, None, "s", "")]
    first = audit_filters(spark.createDataFrame(docs, DOCS), labels).where("filter_order = 'EABCD' and step = 1").first()
    # One row of the repeated id is the first of its text; the row without an id comes after it.
    assert (first["kept"], first["removed"], first["good_lost"], first["toxic_lost"]) == (2, 2, 1, 1)
    assert audit_filters(spark.createDataFrame([], DOCS), labels).isEmpty()


def test_positional_counts_of_any_number_of_words():
    words = np.random.default_rng(3).integers(0, 1 << 32, 1000, dtype=np.uint32)
    for n in (0, 1, 2, 3, 4, 10, 999, 1000):
        expected = [int(((words[:n] >> b) & 1).sum()) for b in range(32)]
        assert positional_counts(words[:n]).tolist() == expected
