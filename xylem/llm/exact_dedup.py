"""Exact duplicates through an extendible-hash index kept in shared files.

Texts are equal when they are identical after lower-casing A-Z.  Each document
becomes a narrow entry: a 64-bit key and the SHA-256 digest of its folded text.
The leading bits of a key name a slot of the directory, and the slot its
bucket.  The directory doubles where a bucket holds more than ``capacity``
keys, and only overfull buckets are split.

Every bucket is a range of keys and is owned by one task.  There, entries with
the same key are chained: one link per digest, which stands for the bytes of a
text, so whole texts are never shuffled.  A document finds its group by its
slot, its bucket and its link in the chain.

Copies are folded into a few partial entries on the map side before they reach
the owner, so a text that makes up a third of the corpus costs one row per task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from xylem.llm.corpus import fold_case, pick, read_documents, stored
from xylem.operators.joins import join_lookup

# Keys per bucket before it is split.
BUCKET_CAPACITY = 50_000
# How many times the directory doubles at once.
DOUBLINGS = 3
# Leading bits of a key that the directory can use.
MOST_BITS = 63
# Partial entries that the copies of one text are folded into.
PARTIAL_ENTRIES = 8

LINK = ["bucket", "key", "digest"]


def text_key(folded: Column) -> Column:
    """The 64-bit key of a folded text."""
    return F.xxhash64(folded)


def entries(docs: DataFrame) -> DataFrame:
    """One narrow row per document: doc_id, and key and digest of its text."""
    text = fold_case(F.col("text"))
    return (docs.select("doc_id", text.alias("folded"))
            .select("doc_id", text_key(F.col("folded")).alias("key"), F.sha2("folded", 256).alias("digest")))


def _slot(bits: int) -> Column:
    return F.shiftrightunsigned("key", 64 - bits) if bits else F.lit(0).cast("long")


def directory(keys: DataFrame, capacity: int = BUCKET_CAPACITY) -> tuple[int, DataFrame]:
    """The bits of a slot, and the directory: every used ``slot`` with its ``bucket``.

    ``keys`` has one row per distinct key.  A bucket covers the slots that share
    its first ``depth`` bits and is named by the first of them.  Its depth is the
    smallest at which it holds at most ``capacity`` keys.
    """
    start = max(0, math.ceil(math.log2(max(1, keys.count() / capacity))))
    bits = start
    while True:
        bits = min(bits + DOUBLINGS, MOST_BITS)
        slots = stored(keys.groupBy(_slot(bits).alias("slot")).agg(F.count(F.lit(1)).alias("n")), "text-slots")
        if bits == MOST_BITS or slots.where(F.col("n") > capacity).isEmpty():
            break
    first = F.expr(f"shiftleft(shiftright(slot, {bits} - depth), {bits} - depth)")
    depths = slots.withColumn("depth", F.explode(F.sequence(F.lit(start), F.lit(bits)))).withColumn("bucket", first)
    held = F.sum("n").over(Window.partitionBy("depth", "bucket"))
    fits = depths.withColumn("held", held).where((F.col("held") <= capacity) | (F.col("depth") == bits))
    return bits, stored(fits.groupBy("slot").agg(F.min_by("bucket", "depth").alias("bucket")), "text-directory")


def build_index(placed: DataFrame) -> DataFrame:
    """The index of entries with their ``bucket``: one row per link, stored by bucket.

    Columns: bucket, key, digest, keep_id (largest doc_id; null only if every
    copy has a null id) and group_size.  No bucket is shared by two tasks.
    """
    part = F.pmod(F.xxhash64("doc_id"), F.lit(PARTIAL_ENTRIES)).alias("part")
    partial = placed.groupBy(*LINK, part).agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    owned = partial.drop("part").repartition("bucket")
    return stored(owned.groupBy(*LINK).agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
                  .sortWithinPartitions("bucket", "key"), "text-index")


def mark_copies(docs: DataFrame, capacity: int = BUCKET_CAPACITY) -> DataFrame:
    """Every document with its group of equal texts; the largest doc_id is kept.

    Returns doc_id, keep_id, group_size, kept, text_sha256.  A null text counts
    as empty.  A repeated row (same id and text) shares its group, and each
    repetition of the kept id is marked kept.  A null doc_id is never kept
    while the group has another id.  An empty table gives an empty result.
    """
    found = stored(entries(docs), "text-entries")
    bits, slots = directory(found.select("key").distinct(), capacity)
    placed = join_lookup(found.withColumn("slot", _slot(bits)), slots, "slot").drop("slot")
    return (placed.join(build_index(placed), LINK)
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.col("digest").alias("text_sha256")))


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents without copies of equal text: one row of each group stays.

    Where the kept id itself is repeated with the same text, one of its rows
    stays.  All columns of ``docs`` are returned.
    """
    kept = mark_copies(docs).where("kept").select(
        F.col("doc_id").alias("kept_id"), F.col("text_sha256").alias("kept_hash"))
    return pick(docs, F.sha2(fold_case(F.col("text")), 256), kept)


def exact_copies(spark, data_dir: str) -> DataFrame:
    """Groups of equal texts over the whole documents table."""
    return mark_copies(read_documents(spark, data_dir))
