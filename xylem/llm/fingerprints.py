"""Document fingerprints by consistent weighted sampling.

A document is a bag of words, each weighted by its count.  For every sample, a
word draws two gamma variables and a uniform one from its hash; they give a
value that falls as the word's weight grows, and the word with the smallest
value is the sample.  Two documents share a sample with a probability equal to
their generalised Jaccard similarity (shared weight over joint weight).

The draws come from a 64-bit hash of the word itself, so different words stay
apart however many a corpus has, and no table of words is needed.  Texts are
handled with built-in functions alone, and a document's words are counted and
sampled where its text lies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from xylem.llm.corpus import read_documents, stored

SAMPLES = 32
NO_ID = -(1 << 63)         # stands for a null doc_id, which comes last


def sampled(word: str, count: str, sample: int) -> Column:
    """The value of a hashed word that occurs ``count`` times, for one sample.

    With uniform ``u`` and ``v``, ``r = -ln(u * v)`` is a gamma variable of shape 2
    and ``b = -ln(v) / r`` a uniform one independent of it.  The value is
    ``c * exp(-r * (t - b + 1))``, where t is ``floor(ln(count) / r + b)``: that is
    ``c * u * (u * v) ** t``.  Most words have t = 0 and need no logarithm but that in c.
    """
    def uniforms(draw):       # two from the halves of one hash
        bits = F.xxhash64(word, F.lit(2 * sample + draw))
        return [(half + F.lit(0.5)) * F.lit(2.0 ** -32)
                for half in (F.shiftrightunsigned(bits, 32), bits.bitwiseAND(F.lit(0xFFFFFFFF)))]

    (u, v), (w, x) = uniforms(0), uniforms(1)
    t = F.floor(F.ln(F.col(count) / v) / -F.ln(u * v))
    return -F.ln(w * x) * u * F.when(F.col(count) * u < 1, F.lit(1.0)).otherwise(F.pow(u * v, t))


def fingerprint_texts(texts: DataFrame, keys: list[str], samples: int = SAMPLES) -> DataFrame:
    """``keys`` and ``samples`` (array of the smallest values) for every key whose text has words.

    ``keys`` must be distinct.  Where ``texts`` is already partitioned by one
    of them, words are counted and sampled without another shuffle.
    """
    words = F.explode(F.split("text", r"[\x20\x09-\x0D]+"))
    counted = (texts.select(*keys, words.alias("word")).where("word <> ''")
               .groupBy(*keys, F.xxhash64("word").alias("term")).agg(F.count(F.lit(1)).alias("times")))
    lowest = counted.groupBy(*keys).agg(*[F.min(sampled("term", "times", k)).alias(f"s{k}") for k in range(samples)])
    return lowest.select(*keys, F.array(*[f"s{k}" for k in range(samples)]).alias("samples"))


def likeness(left: str, right: str, samples: int = SAMPLES):
    """Share of equal samples of two fingerprints."""
    same = [F.when(F.col(left)[k] == F.col(right)[k], 1).otherwise(0) for k in range(samples)]
    return sum(same[1:], same[0]) / F.lit(float(samples))


def as_text(samples: str):
    """A fingerprint as hexadecimal text, eight digits for each sample."""
    return F.concat_ws("", F.transform(samples, lambda v: F.lpad(F.hex(F.hash(v).bitwiseAND(F.lit(0x7FFFFFFF))), 8, "0")))


def following(docs: DataFrame) -> DataFrame:
    """``key``, ``next_key``, ``half``: each doc_id with the next smaller one; the last has the first.

    ``half`` is the most characters that a document of this id may take over.
    Ids are split into ranges; only the ends of the ranges are looked at together.
    """
    ids = docs.groupBy("key").agg(F.max(F.floor(F.col("n_chars") / 2)).cast("int").alias("half"))
    ranged = stored(ids.repartitionByRange("key").withColumn("part", F.spark_partition_id()), "id-ranges")
    parts = ranged.groupBy("part").agg(F.max("key").alias("top"))
    order = Window.orderBy("part")
    every = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    below = parts.select("part", F.coalesce(F.lag("top").over(order), F.last("top").over(every)).alias("below"))
    within = Window.partitionBy("part").orderBy(F.col("key").desc())
    return (ranged.withColumn("next_in_part", F.lead("key").over(within)).join(F.broadcast(below), "part")
            .select("key", "half", F.coalesce("next_in_part", "below").alias("next_key")))


def edit_texts(docs: DataFrame) -> DataFrame:
    """Each distinct (id, text) with its edited text, partitioned by ``key``."""
    text = F.coalesce("text", F.lit(""))
    # Both joins below take the same columns by the same key, so texts are shuffled once.
    base = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("key"), text.alias("text"))
    chain = stored(following(base.select("key", F.length("text").alias("n_chars"))), "id-chain")
    starts = (base.select(F.col("key").alias("next_key"), "text").join(chain, "next_key")
              .groupBy("key", "next_key").agg(F.min(F.expr("left(text, half)")).alias("start")))
    half = F.floor(F.length("text") / 2).cast("int")
    same = Window.partitionBy("key", "text_hash")
    return (base.join(starts, "key").withColumn("text_hash", F.xxhash64("text"))
            .withColumn("doc_id", F.when(F.col("key") != NO_ID, F.col("key")))
            .withColumn("rows", F.count(F.lit(1)).over(same))
            .withColumn("copy", F.row_number().over(same.orderBy("next_key"))).where("copy = 1")
            .withColumn("edited", F.concat(F.substring("text", F.lit(1), F.length("text") - half),
                                           F.substring("start", F.lit(1), half)))
            .select("doc_id", "key", "next_key", "text_hash", "rows", "text", "edited"))


def fingerprint_edits(docs: DataFrame, samples: int = SAMPLES) -> DataFrame:
    """Fingerprints of every text and of its edited text, and how alike they are.

    The edited text replaces the second half by the start of the next document
    in descending doc_id (after the last one: the first).  A null text counts
    as empty.  A text without words is like another such text and no other.
    Where an id occurs with several texts, the next document is the one whose
    start sorts first; identical rows are returned as often as given.
    """
    texts = edit_texts(docs)
    rows = stored(texts.select("doc_id", "key", "next_key", "text_hash", "rows",
                               F.length("text").cast("long").alias("n_chars"),
                               F.sha2("edited", 256).alias("edited_sha256")), "edits")
    versions = texts.select("key", "text_hash", F.posexplode(F.array("text", "edited")).alias("version", "text"))
    found = stored(fingerprint_texts(versions, ["key", "text_hash", "version"], samples), "fingerprints")
    none = F.array(*[F.lit(0.0)] * samples)
    key = ["key", "text_hash"]
    own = found.where("version = 0").select(*key, F.col("samples").alias("own"))
    other = found.where("version = 1").select(*key, F.col("samples").alias("changed"))
    full = (rows.join(own, key, "left").join(other, key, "left")
            .withColumns({"own": F.coalesce("own", none), "changed": F.coalesce("changed", none)}))
    nexts = (rows.select(*key).join(own, key, "left").groupBy(F.col("key").alias("next_key"))
             .agg(F.min(F.coalesce("own", none)).alias("next")))
    return (full.join(nexts, "next_key").withColumn("row", F.explode(F.sequence(F.lit(1), F.col("rows").cast("int"))))
            .select("doc_id", "n_chars", "edited_sha256", as_text("own").alias("fingerprint"),
                    as_text("changed").alias("edited_fingerprint"), likeness("own", "changed", samples).alias("near_edited"),
                    likeness("own", "next", samples).alias("near_next")))


def edit_likeness(spark, data_dir: str) -> DataFrame:
    """Fingerprints of the whole documents table and of its edited texts."""
    return fingerprint_edits(read_documents(spark, data_dir))
