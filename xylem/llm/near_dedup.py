"""Near duplicates by fast similarity sketching, banding and exact verification.

A document is the set of its distinct word shingles.  Sketching hashes all
elements into bins, round after round, and keeps the earliest and smallest
value of each bin; after as many rounds as there are bins, every further round
fills one bin for certain, so that no coordinate stays empty.  Two sets agree
in a coordinate with a probability equal to their similarity, with the
concentration of independent samples.

Documents that agree in a whole band of coordinates are candidates.  Links are
confirmed on the full sets.  To find the groups without comparing all members
of a large bucket, each bucket is first compared with its most central member;
after that, only pairs of different groups are compared.  Most members of a
crowd of variants have a central member in common, their guide.  Those are
joined by what sets them apart from it: where ``x`` is not linked with the
guide, ``x`` and ``y`` can only be linked if they share enough of their
differences, so prefix filtering on the differences finds every link without
listing the pairs that are just below the threshold.

With 60 bands of 7, a pair of similarity 0.8 shares fewer than the two bands
that it needs with a probability of about one in 80,000, and a pair that only
has a passage in common (0.3) shares one with about one in a hundred.
"""

from __future__ import annotations

import math

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from xylem.llm.components import connected_components
from xylem.llm.corpus import FOLD, map_texts, pick, read_documents, stored
from xylem.operators.joins import join_lookup

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 60, 7
# Most central members of its buckets that a document is compared with first.
LEADERS = 3
# Bands that a pair of different groups must share to be compared.
SHARED_BANDS = 2
# Pairs of one document that are compared in one task; a document with more is sent to several.
PAIRS_PER_TEXT = 200
# Least similarity of a document to its guide for pairs to be found by their differences.
RELATED = 0.4

_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5,
                 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3],
                dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """The sorted distinct hashes of a text's word shingles.

    Words are runs of characters other than ASCII white space, with A-Z
    lower-cased.  A text with fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "replace").translate(FOLD).split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    digest = xxhash.xxh3_64_digest
    hashes = np.frombuffer(b"".join([digest(w) for w in words]), dtype=np.uint64)
    n = min(size, len(words))
    total = np.full(len(words) - n + 1, n, dtype=np.uint64)
    for i in range(n):
        total = mix(total + hashes[i:len(hashes) - n + 1 + i] * _ODD[i % len(_ODD)])
    return np.unique(total)


def sketch(elements: np.ndarray, bins: int) -> np.ndarray:
    """One value per bin; a bin is equal in two sketches with their sets' similarity."""
    out = np.full(bins, np.iinfo(np.uint64).max, dtype=np.uint64)
    step = max(1, math.ceil(1.5 * bins * math.log(bins) / len(elements)))
    first = 0
    while first < bins and out.max() == np.iinfo(np.uint64).max:
        # Later rounds hold larger values, so several can be done at once.
        rounds = np.arange(first, min(bins, first + step), dtype=np.uint64)
        h = mix(elements[None, :] + (rounds[:, None] + np.uint64(1)) * _ODD[0])
        place = ((h >> np.uint64(32)) * np.uint64(bins)) >> np.uint64(32)
        value = (rounds[:, None] << np.uint64(32)) | (h & np.uint64(0xFFFFFFFF))
        np.minimum.at(out, place.ravel().astype(np.int64), value.ravel())
        first += step
    for empty in np.flatnonzero(out == np.iinfo(np.uint64).max):
        h = mix(elements + np.array([bins + empty + 1], dtype=np.uint64) * _ODD[0]).min()
        out[empty] = np.uint64((bins + int(empty)) << 32) | (h >> np.uint64(32))
    return out


def band_keys(elements: np.ndarray, bands: int = BANDS, rows: int = BAND_ROWS) -> np.ndarray:
    """One 64-bit key per band of the sketch."""
    parts = sketch(elements, bands * rows).reshape(bands, rows)
    keys = np.arange(bands, dtype=np.uint64)
    for i in range(rows):
        keys = mix(keys * _ODD[1] + parts[:, i])
    return keys.astype(np.int64)


def sketch_documents(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, mark (hash of the text), n_shingles, node (hash of the set) and band keys."""
    def make():
        def work(rows):
            sets = [shingles(t, size) for t in rows["text"]]
            return {"doc_id": rows["doc_id"], "mark": rows["mark"], "n_shingles": [len(s) for s in sets],
                    "node": [int(xxhash.xxh3_64_intdigest(s.tobytes())) - (1 << 63) if len(s) else None
                             for s in sets],
                    "bands": [band_keys(s) if len(s) else None for s in sets]}
        return work

    return map_texts(docs, [F.col("doc_id").cast("long"), F.xxhash64("text").alias("mark"), "text"], make,
                     "doc_id long, mark long, n_shingles long, node long, bands array<long>")


def compare(pairs: DataFrame, heads: DataFrame, docs: DataFrame, size: int, judge, schema: str) -> DataFrame:
    """Run ``judge`` on the full shingle sets of every pair (a, b).

    It returns the values of ``schema`` after a and b, or None for no row.
    ``heads`` names one document per node, whose text is read again.  Where
    several rows have its id (or none) and its text, one of them is compared.
    """
    uses = pairs.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(
        F.ceil(F.count(F.lit(1)) / PAIRS_PER_TEXT).alias("parts"))
    uses = stored(uses, "near-uses")
    wanted = uses.join(heads, "node").select("node", "parts", F.col("doc_id").alias("id"), "mark")
    texts = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("mark"), "text")
             .join(wanted, "mark").where(F.col("doc_id").eqNullSafe(F.col("id")))
             .select("node", "parts", "text").dropDuplicates(["node"])
             .select("node", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), "text"))
    # Most texts have one part; the pairs of the others are dealt by their other side.
    crowded = uses.where("parts > 1")
    for side, other in (("a", "b"), ("b", "a")):
        pairs = join_lookup(pairs, crowded.withColumnRenamed("node", side), side, "left").withColumn(
            f"part_{side}", F.pmod(F.xxhash64(other), F.coalesce("parts", F.lit(1)))).drop("parts")
    names = [part.split()[0] for part in schema.split(", ")]

    def make():
        held: dict[int, np.ndarray] = {}

        def of(node, text):
            if node not in held:
                if len(held) >= 64:
                    held.clear()
                held[node] = shingles(text, size)
            return held[node]

        def work(rows):
            out: list[tuple] = []
            for a, b, text, other in zip(rows["a"], rows["b"], rows["text"], rows["other"]):
                found = judge(of(a, text), of(b, other))
                if found is not None:
                    out.append((a, b, *found))
            return {name: [row[i] for row in out] for i, name in enumerate(names)}
        return work

    joined = (pairs.join(texts.withColumnsRenamed({"node": "a", "part": "part_a"}), ["a", "part_a"])
              .join(texts.withColumnsRenamed({"node": "b", "part": "part_b", "text": "other"}), ["b", "part_b"]))
    return map_texts(joined, ["a", "b", "text", "other"], make, schema)


def linked(both: int, n: int, m: int, similarity: float) -> bool:
    """Whether sets of n and m elements with ``both`` in common are similar enough."""
    return 100 * both >= round(100 * similarity) * (n + m - both)


def confirm(pairs: DataFrame, heads: DataFrame, docs: DataFrame, similarity: float,
            size: int = SHINGLE_WORDS) -> DataFrame:
    """The pairs (a, b) whose full shingle sets have at least the given similarity."""
    def judge(left, right):
        both = len(np.intersect1d(left, right, assume_unique=True))
        return () if linked(both, len(left), len(right), similarity) else None

    return stored(compare(pairs, heads, docs, size, judge, "a long, b long").distinct(), "near-links")


def differences(own: np.ndarray, guide: np.ndarray, similarity: float) -> tuple | None:
    """What sets a shingle set apart from its guide, as far as a link can depend on it.

    Returns the size of the set, the number of differing shingles, whether the
    two are linked, how many differences count towards a partner that is not
    linked with the guide, and the first differences: added shingles before
    missing ones.  None if the two have little in common.

    Two sets differ in what only one of their differences holds.  With ``d``
    and ``e`` differences, a link between sets of ``n`` and ``m`` elements
    needs ``(d + e - r * (n + m)) / 2`` common ones, where r is
    (1 - similarity) / (1 + similarity); so the first common one lies early.
    """
    added = np.setdiff1d(own, guide, assume_unique=True)
    both, n, m = len(own) - len(added), len(own), len(guide)
    if both < RELATED * (n + m - both):
        return None
    apart = np.concatenate((added, np.setdiff1d(guide, own, assume_unique=True)))
    d, near = len(apart), linked(both, n, m, similarity)
    short = min(d, max(0, math.floor((d - (1 - similarity) / (1 + similarity) * (m - n)) / 2 + 1e-6) + 1))
    long = min(d, math.floor(n * (1 - similarity) / similarity + 1e-6) + 1)
    return n, d, near, short, apart[:short if near else max(short, long)].astype(np.int64)


def guided_pairs(apart: DataFrame, roots: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of different groups with one guide whose differences allow a link.

    ``apart`` has the columns a (node), b (guide) and those of ``differences``.
    """
    ratio = (1 - similarity) / (1 + similarity)
    rows = (apart.join(roots.withColumnRenamed("node", "a"), "a", "left")
            .select("b", F.col("a").alias("node"), F.coalesce("root", "a").alias("root"), "n", "d", "near", "short",
                    F.posexplode("first").alias("place", "shingle")))
    left = rows.where("not near")
    right = rows.where("place < short").select(
        "b", "shingle", *[F.col(c).alias(f"{c}_2") for c in ("node", "root", "n", "d", "place")])
    enough = (2 * F.least(F.col("d") - F.col("place"), F.col("d_2") - F.col("place_2"))
              >= F.col("d") + F.col("d_2") - F.lit(ratio) * (F.col("n") + F.col("n_2")) - F.lit(1e-6))
    return (left.join(right, ["b", "shingle"])
            .where((F.col("root") != F.col("root_2")) & enough
                   & (F.least("n", "n_2") >= similarity * F.greatest("n", "n_2")))
            .select(F.greatest("node", "node_2").alias("a"), F.least("node", "node_2").alias("b")).distinct())


def near_groups(docs: DataFrame, similarity: float = SIMILARITY, size: int = SHINGLE_WORDS) -> DataFrame:
    """Every document with the group of near duplicates it can be reached in.

    Returns doc_id, n_shingles, component_id (smallest doc_id of the group),
    kept (whether the document is that one), text_hash, and first_hash (that of
    the text that stands for the group, should its id have several).  Texts without words are linked
    with nothing.  Texts with equal sets are one node, so thousands of copies
    cost as much as one.  Repeated rows share their group; a null doc_id takes
    part and is never kept unless all ids of its group are null.
    """
    rows = stored(sketch_documents(docs, size), "sketches")
    nodes = stored(rows.where("node is not null").groupBy("node").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "mark")).alias("head"),
        F.any_value("n_shingles").alias("n"), F.any_value("bands").alias("bands"))
        .select("node", "head.doc_id", "head.mark", "n", "bands"), "near-nodes")
    heads = nodes.select("node", "doc_id", "mark")
    keys = nodes.select("node", "n", F.explode("bands").alias("key"))
    crowded = keys.groupBy("key").agg(F.count(F.lit(1)).alias("held")).where("held > 1")
    members = stored(keys.join(crowded, "key"), "near-buckets")

    # First, each bucket against its most central member.
    central = members.groupBy("node").agg(F.sum("held").alias("central"))
    leaders = members.join(central, "node").groupBy("key").agg(
        F.max(F.struct("central", "node", "n")).alias("leader"))
    alike = F.least("n", "m") >= similarity * F.greatest("n", "m")
    best = (members.join(leaders, "key").select("node", "n", F.col("leader.central").alias("central"),
                                                F.col("leader.node").alias("b"), F.col("leader.n").alias("m"))
            .where((F.col("node") != F.col("b")) & alike).groupBy("node")
            .agg(F.slice(F.sort_array(F.collect_set(F.struct("central", "b")), asc=False), 1, LEADERS).alias("best")))
    first = (best.select("node", F.explode("best.b").alias("b"))
             .select(F.greatest("node", "b").alias("a"), F.least("node", "b").alias("b")).distinct())
    first = stored(first, "near-pairs")
    links = confirm(first, heads, docs, similarity, size)

    # Then pairs of different groups: those with one guide by their differences from it.
    roots = connected_components(links)
    guides = best.select(F.col("node").alias("a"), F.col("best")[0]["b"].alias("b"))
    split = (guides.join(roots.select(F.col("node").alias("a"), F.col("root").alias("own")), "a", "left")
             .join(roots.select(F.col("node").alias("b"), F.col("root").alias("other")), "b", "left")
             .where(F.coalesce("own", "a") != F.coalesce("other", "b")).select("b").distinct())
    guided = stored(guides.join(split, "b").select("a", "b"), "near-guides")
    apart = stored(compare(guided, heads, docs, size, lambda own, guide: differences(own, guide, similarity),
                           "a long, b long, n long, d long, near boolean, short long, first array<long>"),
                   "near-differences")
    second = guided_pairs(apart, roots, similarity)

    # Other pairs by the number of bands that they share.
    placed = stored(members.join(roots, "node", "left")
                    .join(apart.select(F.col("a").alias("node"), F.col("b").alias("guide")), "node", "left")
                    .select("key", "node", "n", F.coalesce("root", "node").alias("root"), "guide"), "near-placed")
    mixed = placed.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    left = placed.join(mixed.select("key"), "key")
    right = left.select("key", F.col("node").alias("b"), F.col("n").alias("m"), F.col("root").alias("other"),
                        F.col("guide").alias("other_guide"))
    apart_guides = F.coalesce(F.col("guide") != F.col("other_guide"), F.lit(True))
    banded = (left.join(right, "key")
              .where((F.col("root") != F.col("other")) & (F.col("node") > F.col("b")) & alike & apart_guides)
              .groupBy(F.col("node").alias("a"), "b").agg(F.count(F.lit(1)).alias("shared"))
              .where(F.col("shared") >= SHARED_BANDS).select("a", "b"))
    second = second.unionByName(banded).join(first, ["a", "b"], "left_anti")
    second = stored(second, "near-pairs")
    if not second.isEmpty():
        links = links.unionByName(confirm(second, heads, docs, similarity, size))
        roots = connected_components(links)

    named = nodes.join(roots, "node", "left").select("node", "doc_id", "mark", F.coalesce("root", "node").alias("root"))
    smallest = named.groupBy("root").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "mark")).alias("first"))
    groups = named.join(smallest, "root").select("node", "first")
    component = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id"))
    return (rows.select("doc_id", "n_shingles", "node", "mark").join(groups, "node", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.col("doc_id").eqNullSafe(component).alias("kept"), F.col("mark").alias("text_hash"),
                    F.coalesce("first.mark", "mark").alias("first_hash")))


def drop_near_copies(docs: DataFrame, **settings) -> DataFrame:
    """One document of each group of near duplicates, with all columns of ``docs``."""
    kept = near_groups(docs, **settings).where("kept and text_hash = first_hash").select(
        F.col("doc_id").alias("kept_id"), F.col("text_hash").alias("kept_hash"))
    return pick(docs, F.xxhash64("text"), kept)


def near_copies(spark, data_dir: str) -> DataFrame:
    """Groups of near duplicates over the whole documents table, on four-word shingles."""
    return near_groups(read_documents(spark, data_dir), size=4)
