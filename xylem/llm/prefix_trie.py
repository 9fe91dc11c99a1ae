"""The prefix trie of conversations: which beginnings are shared, and what sharing saves.

A node is a distinct sequence of first turns; the root is the empty one.  A
turn is known by a digest of its role and text, and a node by the chained
digest of its turns, so texts are read once and never shuffled.

Most nodes belong to a single conversation.  A count-min sketch of all node
digests finds them: its estimate is never below the true count, so an estimate
of one proves that nobody else has this beginning, nor any longer one.  The
rest of such a conversation, its tail, is put out where it lies.  Only
beginnings that may be shared are shuffled and grouped exactly.

Sums over subtrees need no steps from level to level.  The smallest member of a
node stands for it and knows all beginnings above it, so every node adds its
own values to those.  Groupings combine on the map side, and the one list that
cannot be, the ids of all conversations that end in one node, is hashed in
order from pieces, with constant memory.
"""

from __future__ import annotations

import hashlib
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from xylem.llm.corpus import prepare, stored
from xylem.llm.counting import count_keys, estimates, width_for
from xylem.operators.joins import join_lookup

# Cells per node in each row of the sketch, and most cells of a row (one byte each).
CELLS_PER_NODE, MOST_CELLS, SKETCH_ROWS = 4, 1 << 24, 2
# Ids joined into one piece of text before the ids of a node are hashed in order.
PIECE_IDS = 10_000

NODES = "conv_id long, depth long, key binary, above binary, n_bytes long"
EMPTY_SHA256 = hashlib.sha256(b"").hexdigest()


def beginnings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation and number of first turns, from 0 to all of them.

    Columns: conv_id, depth, key (digest of the turns), above (key of one turn
    less) and n_bytes of the last turn's text.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    known = F.col("conv_id").isNotNull()
    narrow = turns.where(known).select(
        F.col("conv_id").cast("long"), F.lit(1).alias("kind"), "turn", role.alias("role"),
        F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("digest"),
        F.octet_length(text).cast("long").alias("n_bytes"))
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").unionByName(
        conversations.select("conv_id"))
    roots = ids.where(known).select(F.col("conv_id").cast("long")).distinct().withColumn("kind", F.lit(0))
    order = ["conv_id", "kind", F.col("turn").asc_nulls_first(), "role", "digest"]
    rows = narrow.unionByName(roots, allowMissingColumns=True).repartition("conv_id").sortWithinPartitions(*order)

    def chain(batches):
        depth, key = 0, b""
        for batch in batches:
            out = []
            for conv_id, kind, digest, n_bytes in zip(*(batch[c].to_pylist() for c in
                                                        ("conv_id", "kind", "digest", "n_bytes"))):
                above = key
                if kind:
                    depth, key = depth + 1, hashlib.md5(key + digest).digest()
                else:
                    depth, key, above = 0, bytes(16), None
                out.append((conv_id, depth, key, above, n_bytes or 0))
            columns = zip(*out) if out else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                columns, (pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64()))],
                names=["conv_id", "depth", "key", "above", "n_bytes"])

    return rows.select("conv_id", "kind", "digest", "n_bytes").mapInArrow(chain, NODES)


def _numbers(keys: pa.Array) -> np.ndarray:
    """The first eight bytes of every digest as a number."""
    return np.frombuffer(b"".join(k[:8] for k in keys.to_pylist()), dtype=np.uint64)


def with_estimates(rows: DataFrame, sketch: np.ndarray) -> DataFrame:
    """``rows`` with ``alone``: the sketch proves that one conversation has this beginning."""
    shared = rows.sparkSession.sparkContext.broadcast(sketch)

    def run(batches):
        for batch in batches:
            alone = estimates(shared.value, _numbers(batch["key"])) == 1
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(alone)], names=[*batch.schema.names, "alone"])

    return rows.mapInArrow(run, f"{NODES}, alone boolean")


def hash_ends(ends: DataFrame) -> DataFrame:
    """``key``, ``ends_sha256``: the hash of a node's conv_ids in ascending order, joined by commas.

    Ids are joined into pieces by many tasks, each over a range of (key,
    conv_id); the pieces of a node then pass one hasher in order.
    """
    pieces = "key binary, first long, ids binary"

    def join(batches):
        rows = (row for batch in batches for row in zip(batch["key"].to_pylist(), batch["conv_id"].to_pylist()))
        for key, group in groupby(rows, key=lambda row: row[0]):
            held = []
            for _, conv_id in group:
                held.append(conv_id)
                if len(held) == PIECE_IDS:
                    yield piece(key, held)
                    held = []
            if held:
                yield piece(key, held)

    def piece(key, ids):
        return pa.RecordBatch.from_pydict({"key": [key], "first": [ids[0]], "ids": [",".join(map(str, ids)).encode()]})

    def digest(batches):
        rows = (row for batch in batches for row in zip(batch["key"].to_pylist(), batch["ids"].to_pylist()))
        for key, group in groupby(rows, key=lambda row: row[0]):
            whole = hashlib.sha256(next(group)[1])
            for _, ids in group:
                whole.update(b"," + ids)
            yield pa.RecordBatch.from_pydict({"key": [key], "ends_sha256": [whole.hexdigest()]})

    ranged = ends.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
    return (ranged.mapInArrow(join, pieces).repartition("key").sortWithinPartitions("key", "first")
            .mapInArrow(digest, "key binary, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of all conversations.

    ``turns`` has conv_id, turn, role and text; turns are taken in the order of
    ``turn``, null first, then of role and text digest, and a repeated turn
    counts again.  A null role or text is empty.  ``conversations`` may name
    further conv_ids, which have no turns.  Turns without a conv_id belong to no
    conversation.  An empty table gives no rows.

    Returns conv_id (the smallest member; members start with the node's turns),
    depth, parent_conv_id (null for the root), n_convs (members), n_children,
    n_leaves (childless nodes in the subtree, itself included), saved_tokens
    (bytes of last turns that other members of the subtree's nodes repeat) and
    ends_sha256 (of the ids that end here).
    """
    prepare(turns.sparkSession)
    rows = stored(beginnings(turns, conversations), "beginnings")
    sketch = count_keys(rows.select("key"), lambda batch: _numbers(batch["key"]),
                        width_for(rows.count(), CELLS_PER_NODE, MOST_CELLS), SKETCH_ROWS, limit=2)
    whole = Window.partitionBy("conv_id")
    # The tail starts below the root, which stands for all conversations even if there is one.
    tail = F.min(F.when(F.col("alone") & (F.col("depth") > 0), F.col("depth"))).over(whole)
    rows = stored(with_estimates(rows, sketch).withColumns({"tail": tail, "last": F.max("depth").over(whole)})
                  .drop("alone"), "screened-beginnings")
    in_tail = F.coalesce(F.col("depth") >= F.col("tail"), F.lit(False))

    # Exact groups of the beginnings that may be shared.
    shared = rows.where(~in_tail)
    tails = F.count_if(F.col("tail") == F.col("depth") + 1)
    nodes = shared.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.any_value("depth").alias("depth"), F.any_value("above").alias("above"),
        F.any_value("n_bytes").alias("n_bytes"), F.count(F.lit(1)).alias("n_convs"), tails.alias("tails"))
    nodes = stored(nodes, "shared-nodes")
    children = nodes.where("above is not null").groupBy(F.col("above").alias("key")).agg(
        F.count(F.lit(1)).alias("below"))
    nodes = nodes.join(children, "key", "left").withColumn(
        "n_children", F.col("tails") + F.coalesce("below", F.lit(0)))

    # Each node adds its values to every beginning of its smallest member that is not longer.
    own = nodes.select("conv_id", "key", ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved"),
                       F.when(F.col("n_children") == 0, 1).otherwise(F.col("tails")).alias("leaves"))
    longer = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    sums = (shared.select("conv_id", "key", "depth").join(own, ["conv_id", "key"], "left")
            .select("key", F.sum("saved").over(longer).alias("saved"), F.sum("leaves").over(longer).alias("leaves"))
            .where("saved is not null").groupBy("key")
            .agg(F.sum("saved").alias("saved_tokens"), F.sum("leaves").alias("n_leaves")))
    ends = hash_ends(shared.where("depth = last").select("key", "conv_id"))
    grouped = nodes.join(sums, "key").join(ends, "key", "left").select(
        "conv_id", "depth", "above", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(EMPTY_SHA256)).alias("ends_sha256"))

    # Tails have one member; only their first node has a parent that others may share.
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    alone = rows.where(in_tail).select(
        "conv_id", "depth", "above", one.alias("n_convs"), (F.col("depth") < F.col("last")).cast("long").alias("n_children"),
        one.alias("n_leaves"), none.alias("saved_tokens"),
        F.when(F.col("depth") == F.col("last"), F.sha2(F.col("conv_id").cast("string"), 256))
        .otherwise(F.lit(EMPTY_SHA256)).alias("ends_sha256"), (F.col("depth") == F.col("tail")).alias("starts"))
    parents = nodes.where("n_children > 0").select(F.col("key").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    joined = join_lookup(grouped.unionByName(alone.where("starts").drop("starts")), parents, "above", "left")
    result = joined.unionByName(alone.where("not starts").drop("starts").withColumn("parent_conv_id", F.col("conv_id")))
    return result.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                         "ends_sha256")
