"""Corpus operators against brute-force versions on small made-up texts."""

from __future__ import annotations

import random
import sys
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from xylem.llm import (exact_dedup, fingerprints, language, licenses, mixing, near_dedup, packing,
                       repeats, secrets, sharding, tokens)


def prose(seed: int, n: int) -> str:
    """Made-up words for the test."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abdeilnorstu", k=rng.randint(2, 8))) for _ in range(n))


BASE = prose(1, 300)
ODD = [(None, None), (1, None), (2, ""), (3, "  \n"), (4, "A b"), (5, "a B"), (5, "a B"), (6, "É a"), (7, "é a"),
       (8, BASE), (9, BASE.upper()), (10, BASE + " end"), (11, prose(2, 5000)), (12, BASE)]


def test_exact_copies_keep_the_largest_id(documents):
    got = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.mark_copies(documents(ODD)).collect()}
    assert {(4, 5, 3, False), (5, 5, 3, True), (6, 6, 1, True), (7, 7, 1, True), (8, 12, 3, False),
            (12, 12, 3, True), (None, 2, 3, False), (2, 2, 3, True)} <= got
    assert sorted(r.doc_id for r in exact_dedup.drop_copies(documents(ODD)).collect()) == [2, 3, 5, 6, 7, 10, 11, 12]


@pytest.mark.parametrize("capacity", [1, 3, 1000])
def test_colliding_keys_are_chained_in_their_buckets(documents, monkeypatch, capacity):
    # Six keys for all texts, so that different texts collide.
    monkeypatch.setattr(exact_dedup, "text_key", lambda folded: F.shiftleft(F.pmod(F.xxhash64(folded), F.lit(6)), 61))
    pick = random.Random(4)
    rows = [(i, pick.choice("abAB") * pick.randint(0, 9)) for i in range(200)] + [(500 + i, "hot") for i in range(100)]
    groups = defaultdict(list)
    for d, t in rows:
        groups[t.lower()].append(d)
    got = {r.doc_id: (r.keep_id, r.group_size) for r in exact_dedup.mark_copies(documents(rows), capacity).collect()}
    assert got == {d: (max(groups[t.lower()]), len(groups[t.lower()])) for d, t in rows}


def test_overfull_buckets_are_split(spark):
    keys = spark.range(400).select(F.when(F.col("id") < 300, F.col("id") * (1 << 44)).otherwise(F.xxhash64("id")).alias("key"))
    bits, slots = exact_dedup.directory(keys, 40)
    held = keys.withColumn("slot", exact_dedup._slot(bits)).join(slots, "slot").groupBy("bucket").count().collect()
    assert sum(r["count"] for r in held) == 400 and max(r["count"] for r in held) <= 40 and bits > 7


def test_near_groups_equal_brute_force(documents):
    rng, rows = random.Random(3), list(ODD)
    for i in range(40):              # near copies with a few changed words
        words = BASE.split()
        for _ in range(i % 20):
            words[rng.randrange(300)] = f"w{i}"
        rows.append((100 + i, " ".join(words)))
    sets = {d: set(near_dedup.shingles(t).tolist()) for d, t in rows if d is not None}
    group = {d: d for d in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: r.component_id for r in near_dedup.near_groups(documents(rows)).collect()}
    assert {d: got[d] for d in sets} == group


def test_near_copies_are_dropped_by_text_where_ids_repeat(documents):
    other, third = prose(21, 80), prose(22, 80)
    rows = [(1, BASE), (1, other), (2, BASE + " end"), (2, third), (None, prose(23, 80)), (None, prose(24, 80)), (1, other)]
    got = near_dedup.drop_near_copies(documents(rows)).collect()
    assert sorted(r.text for r in got) == sorted([BASE, other, third, rows[4][1], rows[5][1]])


def test_near_copies_without_ids_are_grouped_like_brute_force(documents):
    first, second = prose(25, 200), prose(26, 200)
    texts = [first, first + " end", second, second + " end", second + " last", prose(27, 200)]
    rows = [(None, t) for t in texts] + [(None, first), (4, second + " other")]
    sets = [set(near_dedup.shingles(t).tolist()) for _, t in rows]
    alike = {t: {u for (_, u), other in zip(rows, sets) if 100 * len(own & other) >= 80 * len(own | other)}
             for (_, t), own in zip(rows, sets)}
    kept = [r.text for r in near_dedup.drop_near_copies(documents(rows)).collect()]
    assert len(kept) == 3 and rows[-1][1] in kept
    assert all(len(alike[t].intersection(kept)) == 1 for t in texts)


@pytest.mark.parametrize("pairs", [near_dedup.PAIRS_PER_TEXT, 3])
def test_a_crowd_of_variants_is_grouped_like_brute_force(documents, monkeypatch, pairs):
    monkeypatch.setattr(near_dedup, "PAIRS_PER_TEXT", pairs)    # 3: most texts are sent to several tasks
    rng, rows = random.Random(8), []
    for i in range(160):             # words dropped from or added to one text or an earlier variant
        words = (rows[rng.randrange(i)][1] if i % 5 == 4 else BASE).split()
        for _ in range(i % 9 * 2):
            at = rng.randrange(len(words))
            words[at:at + 1] = [] if rng.random() < 0.5 else [words[at], f"n{rng.randrange(10_000)}"]
        rows.append((i, " ".join(words)))
    sets = [near_dedup.shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            both = len(np.intersect1d(sets[a], sets[b]))
            if near_dedup.linked(both, len(sets[a]), len(sets[b]), 0.8) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    got = {r.doc_id: r.component_id for r in near_dedup.near_groups(documents(rows)).collect()}
    assert [got[i] for i in range(len(rows))] == group and len(set(group)) > 1


@pytest.mark.parametrize("limit", [repeats.GROUP_STRETCHES, 0])
def test_repeats_equal_brute_force(documents, monkeypatch, limit):
    monkeypatch.setattr(repeats, "GROUP_STRETCHES", limit)      # 0: every group is compared across tasks
    rows = [(1, prose(5, 60) + BASE), (2, prose(6, 60) + BASE[100:900] + prose(7, 40)), (3, "x" * 450), (4, None), (5, BASE)]
    texts = {d: (t or "").encode() for d, t in rows}
    seen = Counter(t[i:i + 400] for t in texts.values() for i in range(len(t) - 399))
    for r in repeats.remove_repeats(documents(rows)).collect():
        text, gone = texts[r.doc_id], set()
        for i in range(len(text) - 399):
            if seen[text[i:i + 400]] > 1:
                gone.update(range(i, i + 400))
        assert bytes(r.kept) == bytes(c for i, c in enumerate(text) if i not in gone)
        assert r.n_removed == len(gone)


def test_repeats_across_the_border_of_a_long_text(documents):
    long, border = prose(8, 260_000), repeats.SEGMENT
    shared = long[border - 700:border + 300]
    assert len(long) > border + 300
    got = {r.doc_id: r for r in repeats.remove_repeats(documents([(1, long), (2, "start " + shared)])).collect()}
    assert bytes(got[1].kept).decode() == long.replace(shared, "") and got[1].n_removed == 1000
    assert bytes(got[2].kept) == b"start "


def test_packing_is_an_exact_round_trip(documents):
    rows = [(d, t) for d, t in ODD if d is not None and d != 5]
    rows += [(901, "an end<|endoftext|>and a <|startoftext|> start"), (902, "<|EndOfText|> is no token < |")]
    model = Tokenizer.from_str(tokens.read_definition())
    pieces, windows = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(documents(rows), with_ids=True).collect():
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, dtype="<u4").tobytes()) and r.length == len(r.ids)
        pieces[r.doc_id].append((r.start, r.ids))
        windows[r.sequence_id].append((r.offset, r.length))
    for d, t in rows:
        ids = [i for _, part in sorted(pieces[d]) for i in part]
        assert ids == model.encode(t or "", add_special_tokens=False).ids + [1]
    for parts in windows.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= packing.WINDOW


def test_the_words_kept_for_encoding_take_little_memory(monkeypatch):
    # Made-up words, each with one made-up id.
    monkeypatch.setattr(tokens.TextEncoder, "_learn", lambda self, words: self.known.update(
        (w, zlib.crc32(w).to_bytes(4, "little")) for w in words))
    model = tokens.TextEncoder(tokens.read_definition())
    for start in range(0, 1_200_000, 100_000):
        words = [f"w{i:07d}" for i in range(start, start + 100_000)]
        got = model.encode([" ".join(words[i:i + 500]) for i in range(0, len(words), 500)])
        assert b"".join(got) == b"".join(zlib.crc32(w.encode()).to_bytes(4, "little") for w in words)
    held = sum(sys.getsizeof(x) for t in (model.known, model.older) for item in t.items() for x in item)
    assert held + sys.getsizeof(model.known) + sys.getsizeof(model.older) < 100_000_000


def test_mix_reaches_targets(documents):
    rows = [(i, prose(i, 5 + i % 40), "en", f"s{i % 4}") for i in range(400)] + [(999, None, None, None)]
    docs = documents(rows)
    sized = docs.select("doc_id", "source", mixing.word_count(docs.text).alias("size"))
    got = mixing.draw_copies(sized).collect()
    assert all(r.copies <= 2 for r in got) and len(got) == len(rows)
    taken, target = Counter(), {}
    for r in got:
        taken[r.source] += r.copies * r.size
        target[r.source] = r.target
    assert sum(target.values()) == pytest.approx(1.5 * sum(r.size for r in got))
    assert all(abs(taken[s] - t) <= 0.05 * t for s, t in target.items())
    assert mixing.mix_documents(docs).count() == sum(r.copies for r in got)


def test_one_more_shard_only_takes(documents):
    got = sharding.assign_shards(documents([(i, str(i)) for i in range(500)] + ODD)).collect()
    assert all(r.grown_shard in (r.shard, 16) for r in got)
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_licence_expressions_and_notices():
    parsed = licenses.postfix("MIT OR (GPL-2.0-only WITH Classpath-exception-2.0 AND BSD-3-Clause)")
    assert parsed == ["mit", "gpl-2.0-only", "classpath-exception-2.0", "with", "bsd-3-clause", "and", "or"]
    assert licenses.evaluate(parsed) and not licenses.evaluate(licenses.postfix("GPL-2.0-only AND MIT"))
    with pytest.raises(ValueError):
        licenses.postfix("MIT OR")
    text = "The MIT\nLicense, mit license.\nSPDX-License-Identifier: Apache-2.0 OR MIT"
    n, base, first, last, base_labels, labels, score, *_ = licenses.scan_text(text, licenses._automaton())
    assert (n, base, first, last, base_labels, labels, score) == (13, 2, 1, 3, "mit", "apache-2.0,mit", 1.0)


def test_secret_spans(documents):
    # Made-up credentials for the test.
    key = "Zq8Xv2LpT0rWm5KcY7bN3jHd"
    text = f"token = 'abc' password: hunter2hunter é {key} AKIA0000TEST0000 ordinary_name_2_of_field"
    ratio = secrets.fit_ratio(secrets.transitions(secrets.random_strings()),
                              secrets.transitions((prose(9, 4000) + " row_2_of_field " * 50).split()))
    row = secrets.scan_secrets(documents([(1, text), (2, None)]), ratio).orderBy("doc_id").collect()
    found = [(k, text[int(a):int(b)]) for k, a, b in (s.split(":") for s in row[0].spans.split(","))]
    assert found == [("assign", "password: hunter2hunter"), ("random", key), ("access", "AKIA0000TEST0000")]
    assert row[1].spans == ""


def test_languages(documents):
    def text(lang, seed):
        rng = random.Random(seed)
        parts = {"xx": ["the", "ing", "and", "tion"], "yy": ["ung", "sch", "ein", "für"]}[lang]
        return " ".join("".join(rng.choices(parts, k=3)) for _ in range(30))
    rows = [(i, text(lang, i), lang, None) for i in range(40) for lang in [("xx", "yy")[i % 2]]]
    model = language.fit_languages(documents(rows[:20]).select("text", "lang"))
    got = {r.doc_id: r for r in language.predict_languages(documents(rows[20:] + [(90, "12 !"), (91, None)]), model).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang, _ in rows[20:])
    assert got[90].lang_pred == got[91].lang_pred == "und" and got[91].score == 0


def test_strings_of_letters_alone_are_judged():
    # Made-up credentials for the test.
    rng, letters = random.Random(31), secrets.ALPHABET[:52]
    ordinary = prose(9, 4000) + " AbstractProxyFactoryBean get_all_fields row_2_of_field" * 100
    ratio = secrets.fit_ratio(secrets.transitions(secrets.random_strings()), secrets.transitions(ordinary.split()))
    keys = ["".join(rng.choices(letters, k=rng.randint(24, 48))) for _ in range(300)]
    assert sum(len(secrets.random_spans(k, ratio, [])) for k in keys) >= 290
    names = ["AbstractFactoryBeanProxyBean", "row_of_all_fields_of_all_rows", "".join(prose(10, 8).split()), letters]
    assert not any(secrets.random_spans(n, ratio, []) for n in names)


def test_long_texts_in_no_known_language_go(documents):
    def text(parts, seed, n):
        rng = random.Random(seed)
        return " ".join("".join(rng.choices(parts, k=3)) for _ in range(n))
    known = {"xx": ["the", "ing", "and", "tion"], "yy": ["ung", "sch", "ein", "für"]}
    rows = [(i, text(known[lang], i, 1 + i % 40), lang, None) for i in range(80) for lang in [("xx", "yy")[i % 2]]]
    odd = [(100 + i, text("abcdefghijklmnopqrstuvwxyz", i, 200), "xx", None) for i in range(2)]
    odd += [(110, "12 !", "xx", None), (111, None, "xx", None), (112, "", None, None)]
    kept = language.keep_known_languages(documents(rows + odd)).collect()
    assert sorted(r.doc_id for r in kept) == [r[0] for r in rows]


def test_fingerprints_follow_likeness(documents):
    got = {r.doc_id: r for r in fingerprints.fingerprint_edits(documents(ODD)).collect()}
    assert got[8].fingerprint == got[12].fingerprint != got[11].fingerprint
    assert got[12].near_next < 0.3 < got[10].n_chars and got[1].n_chars == 0
    assert fingerprints.fingerprint_edits(documents(ODD)).count() == len(ODD)


def test_likeness_is_shared_weight(documents):
    def words(first, last, times=1, name="w"):
        return " ".join(f"{name}{i}" for i in range(first, last) for _ in range(times))
    apart = [(900, words(0, 20_000)), (901, words(20_000, 40_000))]
    # Shared weight over joint weight is 1/2: words counted once and twice, and words in common.
    rows = [(3 * i + k, text) for i in range(12) for k, text in enumerate(
        [words(0, 300, 1, f"x{i}."), words(0, 300, 2, f"x{i}."), words(100, 400, 1, f"x{i}.")])]
    found = fingerprints.fingerprint_texts(documents(rows + apart), ["doc_id"]).collect()
    got = {r.doc_id: np.array(r.samples) for r in found}
    assert not np.any(got[900] == got[901])
    for k in (1, 2):
        assert np.mean([got[3 * i] == got[3 * i + k] for i in range(12)]) == pytest.approx(0.5, abs=0.1)


# Names that the operators use themselves, as further columns of a corpus.
CLASHING = ["a", "b", "bands", "copies", "copy", "depth", "digest", "folded", "fraction", "group_size", "held", "keep_id",
            "kept", "kept_digest", "kept_id", "key", "mark", "n", "n_bytes", "node", "part", "place", "prefix", "ranges",
            "rate", "row", "shard", "size", "slot", "source_size", "target", "term", "text_hash", "version", "word"]
OPERATORS = {
    "licences": licenses.scan_licenses, "shards": sharding.assign_shards, "packing": packing.pack_documents,
    "repeats": repeats.remove_repeats, "near copies": near_dedup.near_groups, "copies": exact_dedup.mark_copies,
    "fingerprints": fingerprints.fingerprint_edits,
    "secrets": lambda docs: secrets.scan_secrets(docs, secrets.fit_ratio(
        secrets.transitions(secrets.random_strings(50)), secrets.ordinary_transitions(docs))),
    "languages": lambda docs: language.predict_languages(docs, language.fit_languages(docs)),
}


def with_clashing_columns(docs):
    return docs.withColumns({name: F.lit(f"own {name}") for name in CLASHING})


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_take_empty_tables_and_clashing_columns(documents, name):
    operator = OPERATORS[name]
    assert operator(documents([])).count() == 0
    got = [r.doc_id for r in operator(with_clashing_columns(documents(ODD))).collect()]
    assert Counter(got).keys() == {d for d, _ in ODD} and len(got) >= len(ODD)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_empty_tables_and_clashing_columns(spark, documents, name, stage):
    assert stage(spark, documents([]), "").count() == 0
    docs = with_clashing_columns(documents([(d, t, "en", "s") for d, t in ODD]))
    got = stage(spark, docs, "")
    rows = got.collect()
    assert rows
    if stage is not corpus_pipeline.packing_stage:
        assert got.schema.names == docs.schema.names
        assert all(r[c] == f"own {c}" for r in rows for c in CLASHING)
