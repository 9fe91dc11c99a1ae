"""Rendezvous hashing of record keys over weighted shards.

Every shard scores a key from a hash of the two, and the highest score takes
the record.  Scores of one shard do not depend on the others, so one more
shard only draws records to itself, and a shard's share follows its weight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from xylem.llm.corpus import read_documents, stored

N_SHARDS = 16


def shard_of(key: Column, weights: list[float]) -> Column:
    """The shard (from 0) of a record key; a null key has a fixed shard of its own.

    The score is ``-weight / ln(u)`` with ``u`` uniform in (0, 1) from the
    hash, which gives each shard its weight's share of the keys.
    """
    scores = []
    for shard, weight in enumerate(weights):
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 12)
        uniform = (bits + F.lit(0.5)) / F.lit(float(1 << 52))
        scores.append(F.struct((F.lit(-float(weight)) / F.ln(uniform)).alias("score"),
                               F.lit(shard).alias("shard")))
    return (F.greatest(*scores) if len(scores) > 1 else scores[0])["shard"]


def assign_shards(docs: DataFrame, n_shards: int = N_SHARDS,
                  weights: list[float] | None = None) -> DataFrame:
    """Each document's shard, its slot there, and its shard if there were one more.

    Returns doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, law,
    shard, slot (gapless from 0 within the shard) and grown_shard.  A null text
    counts as empty, repeated rows take a slot each, and all rows of one
    doc_id share a shard.

    Slots are numbered per input partition and then offset, so no task holds a
    whole shard.
    """
    weights = weights or [1.0] * n_shards
    text = F.coalesce("text", F.lit(""))
    placed = stored(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), shard_of(F.col("doc_id"), weights).alias("shard"),
        shard_of(F.col("doc_id"), [*weights, 1.0]).alias("grown_shard"),
        F.spark_partition_id().alias("part")), "shards")
    counts = placed.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size")
    return (placed.withColumn("place", F.row_number().over(within) - 1)
            .join(offsets, ["shard", "part"])
            .select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
                    (F.col("offset") + F.col("place")).cast("long").alias("slot"), "grown_shard"))


def write_shards(docs: DataFrame, path: str, n_shards: int = N_SHARDS,
                 weights: list[float] | None = None) -> None:
    """Write whole documents to ``path``, one folder ``shard=N`` per shard."""
    (docs.withColumn("shard", shard_of(F.col("doc_id"), weights or [1.0] * n_shards))
     .write.partitionBy("shard").parquet(path))


def document_shards(spark, data_dir: str) -> DataFrame:
    """Sixteen equal shards over the whole documents table."""
    return assign_shards(read_documents(spark, data_dir))
