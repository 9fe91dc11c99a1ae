"""Similarity join of documents by word shingles, as a search for enough overlap.

Two documents link when their shingle sets have a Jaccard similarity of at
least ``similarity``.

1. Texts with equal sets become one node.
2. Nodes that agree in a whole band of a similarity sketch, directly or over
   others, form a block.  This only deals out the work: linked sets miss each
   other in all bands with a probability below one in a billion, and a passage
   that many documents share puts none of them in one block.
3. In a block, each set searches the inverted lists of the others for those
   that occur in enough of its lists (DivideSkip): occurrences in the short
   lists are merged, and only sets that reach the required number less the
   count of long lists are looked up there, by binary search.

A block's sets are dealt over parts of a bounded number of shingles.  Every
part is indexed by one task and searched by the sets of its own and later parts,
so a block of any size is held by no task, and pairs are never listed: a task
returns only links that join sets it has not joined yet.
"""

from __future__ import annotations

import math
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from xylem.llm.components import connected_components
from xylem.llm.corpus import prepare, read_documents, slices, stored
from xylem.llm.near_dedup import shingles, sketch_documents

SHINGLE_WORDS = 4
SIMILARITY = 0.85

# Shingles of a block that one task indexes.
PART_SHINGLES = 100_000
# Links that a task returns at a time.
ROWS_OUT = 10_000
PAIR = pa.schema([("a", pa.int64()), ("b", pa.int64())])
# Weight of the longest list in the choice of how many lists are probed instead of merged.
PROBE_WEIGHT = 2


def least_overlap(n: int, similarity: float) -> int:
    """Shingles that a set of ``n`` has at least in common with any set it links with."""
    return max(1, -(-round(100 * similarity) * n // 100))


class ListIndex:
    """Inverted lists of a few sets, searched for the sets that overlap enough."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets], dtype=np.int64)
        elements = np.concatenate(sets)
        owners = np.repeat(np.arange(len(sets)), self.sizes)
        order = np.argsort(elements, kind="stable")
        self.owners = owners[order]                       # ascending within a list
        self.keys, self.starts = np.unique(elements[order], return_index=True)
        self.lengths = np.diff(np.append(self.starts, len(elements)))
        # One sorted array of (list, owner) serves the binary search in every list.
        self.places = np.repeat(np.arange(len(self.keys)), self.lengths) * len(sets) + self.owners

    def search(self, query: np.ndarray, similarity: float) -> np.ndarray:
        """The positions of all sets that link with ``query``."""
        at = np.minimum(np.searchsorted(self.keys, query), len(self.keys) - 1)
        lists = at[self.keys[at] == query]
        required = least_overlap(len(query), similarity)
        if len(lists) < required:
            return np.empty(0, dtype=np.int64)
        lists = lists[np.argsort(self.lengths[lists], kind="stable")]
        longest = int(self.lengths[lists[-1]])
        n_long = min(required - 1, int(required / (PROBE_WEIGHT * math.log2(longest + 1) + 1)))
        short, long = lists[:len(lists) - n_long], lists[len(lists) - n_long:]

        # Merge the short lists: how often each set occurs in them.
        lengths = self.lengths[short]
        skipped = np.repeat(self.starts[short] - np.concatenate(([0], np.cumsum(lengths[:-1]))), lengths)
        found = np.bincount(self.owners[skipped + np.arange(len(skipped))], minlength=len(self.sizes))
        some = np.flatnonzero(found >= required - n_long)
        total = found[some]

        # Look the remaining sets up in the long lists, leaving out those that fall short.
        percent = round(100 * similarity)
        needed = -(-percent * (len(query) + self.sizes[some]) // (100 + percent))
        for first in range(0, n_long, 64):
            left = n_long - first
            fit = total + left >= needed
            some, total, needed = some[fit], total[fit], needed[fit]
            if not len(some):
                break
            wanted = (long[first:first + 64, None] * len(self.sizes) + some[None, :]).ravel()
            where = np.minimum(np.searchsorted(self.places, wanted), len(self.places) - 1)
            total = total + (self.places[where] == wanted).reshape(-1, len(some)).sum(axis=0)
        return some[total >= needed]


def deal_blocks(nodes: DataFrame, blocks: DataFrame, part_shingles: int) -> DataFrame:
    """node, block, part: the sets of every block over parts of about ``part_shingles`` shingles."""
    placed = nodes.join(blocks, "node")
    parts = placed.groupBy("block").agg(F.ceil(F.sum("n") / part_shingles).alias("parts"))
    return placed.join(parts, "block").select("node", "block", F.pmod(F.xxhash64("node"), "parts").alias("part"))


class Part:
    """The indexed sets of one part of a block, and which of them are joined already."""

    def __init__(self, members: list[tuple[int, np.ndarray]], similarity: float):
        self.names = [node for node, _ in members]
        self.index = ListIndex([own for _, own in members])
        self.group = np.arange(len(members))
        self.similarity = similarity

    def link(self, node: int, own: np.ndarray) -> list[tuple[int, int]]:
        """One link of ``node`` with each group of joined sets that holds a similar one."""
        found = self.index.search(own, self.similarity)
        if not len(found):
            return []
        groups, one = np.unique(self.group[found], return_index=True)
        if len(groups) > 1:
            self.group[np.isin(self.group, groups)] = groups[0]
        return [(node, self.names[i]) for i in found[one] if self.names[i] != node]


def search_blocks(dealt: DataFrame, texts: DataFrame, size: int, similarity: float) -> DataFrame:
    """Links (a, b) that join all linked sets of each block.

    The rows of a part come to the task that indexes it, followed by those of
    later parts, which only search.
    """
    columns = ["block", "at", "later", "node", "text"]
    rows = (dealt.join(texts, "node").withColumn("at", F.explode(F.sequence(F.lit(0).cast("long"), "part")))
            .withColumn("later", F.col("part") != F.col("at")).select(*columns)
            .repartition("block", "at").sortWithinPartitions("block", "at", "later"))

    def run(batches):
        def lines():
            for batch in batches:
                for part in slices(batch):
                    yield from zip(*(part[c].to_pylist() for c in columns))

        def links():
            for _, group in groupby(lines(), key=lambda line: line[:2]):
                members, part = [], None
                for *_, later, node, text in group:
                    own = shingles(text, size)
                    if not later:
                        members.append((node, own))
                        continue
                    if members:
                        part = part or Part(members, similarity)
                        yield part.link(node, own)
                if len(members) > 1:
                    part = part or Part(members, similarity)
                    for member in members:
                        yield part.link(*member)

        found = []
        for some in links():
            found += some
            if len(found) >= ROWS_OUT:
                yield pa.RecordBatch.from_pylist([{"a": a, "b": b} for a, b in found], schema=PAIR)
                found = []
        yield pa.RecordBatch.from_pylist([{"a": a, "b": b} for a, b in found], schema=PAIR)

    return rows.mapInArrow(run, "a long, b long")


def similar_groups(docs: DataFrame, similarity: float = SIMILARITY, size: int = SHINGLE_WORDS,
                   part_shingles: int = PART_SHINGLES) -> DataFrame:
    """Every document with the group of similar documents that links reach.

    Returns doc_id, n_shingles and component_id, the smallest doc_id of the
    group.  Words are runs of characters other than ASCII white space, with A-Z
    lower-cased; a text with fewer words than a shingle is one shingle.  A text
    without words is linked with nothing and is its own group.  Repeated rows
    share their group; a null doc_id takes part, and stands for a group only if
    all its ids are null.  An empty table gives an empty result.
    """
    prepare(docs.sparkSession)
    rows = stored(sketch_documents(docs, size), "shingle-sets")
    nodes = stored(rows.where("node is not null").groupBy("node").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "mark")).alias("head"),
        F.any_value("n_shingles").alias("n"), F.any_value("bands").alias("bands")), "set-nodes")
    keys = nodes.select("node", F.explode("bands").alias("key"))
    met = keys.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    near = keys.join(met, "key").where("node <> low").select(F.col("node").alias("a"), F.col("low").alias("b"))
    blocks = stored(connected_components(near).select("node", F.col("root").alias("block")), "set-blocks")

    heads = nodes.join(blocks, "node", "left_semi").select(
        "node", F.col("head.doc_id").alias("id"), F.col("head.mark").alias("head_mark"))
    own = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("mark"), "text")
    texts = (own.join(heads, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("mark") == F.col("head_mark")))
             .select("node", "text").dropDuplicates(["node"]))
    links = stored(search_blocks(deal_blocks(nodes.select("node", "n"), blocks, part_shingles), texts, size,
                                 similarity), "set-links")
    named = nodes.join(connected_components(links), "node", "left").select(
        "node", "head", F.coalesce("root", "node").alias("root"))
    firsts = named.groupBy("root").agg(F.min("head").alias("first"))
    groups = named.join(firsts, "root").select("node", F.col("first.doc_id").alias("first_id"))
    return rows.join(groups, "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("first_id"))
        .alias("component_id"))


def similar_documents(spark, data_dir: str) -> DataFrame:
    """Groups of similar documents over the whole documents table."""
    return similar_groups(read_documents(spark, data_dir))
