"""Mixing sources to target weights by repeating documents.

Words are summed per source, each source gets a target number of words, and a
document is emitted ``floor(rate)`` times plus one hash-seeded copy whose
probability is the fraction of the rate.  The draws of one block of documents
share a seed and are spaced evenly over the documents in order of size.  Of a
few seeded starts the best balanced one counts, so that small sources with a
few long documents also come close to their target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from xylem.llm.corpus import read_documents, stored
from xylem.operators.joins import join_lookup

WEIGHTS = (5, 2, 1)        # by source name in code-point order, repeating
SHARE = 1.5                # words of the mix, as a share of all words
MAX_REPEATS = 2.0          # a source is taken at most so many times
BLOCK_ROWS = 4_000         # documents whose draws are spaced together
STARTS = 8                 # seeded starts tried per block
SEED = 17


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = SHARE,
                   max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Target words per source: shares by weight, capped, the excess shared again.

    ``sizes`` has source, size, n_docs per source (a small table).  Sharing the
    excess until no source is above its cap gives every uncapped source the
    same words per weight.  Sources reach their caps in order of cap per
    weight, so that level follows from running sums in this order.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = (sizes.withColumn("rank", F.row_number().over(by_name) - 1)
              .withColumn("weight", F.element_at(cycle, (F.col("rank") % len(weights) + 1).cast("int")))
              .withColumn("cap", F.col("size") * F.lit(float(max_repeats))))
    all_rows = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = Window.orderBy(F.col("cap") / F.col("weight"), "rank").rowsBetween(
        Window.unboundedPreceding, -1)
    level = ((F.lit(share) * F.sum("size").over(all_rows) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / (F.sum("weight").over(all_rows) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    # The first source that its share does not fill sets the level for all after it.
    levels = (ranked.withColumn("level", level)
              .withColumn("open", F.col("cap") >= F.col("level") * F.col("weight")))
    final = F.min(F.when(F.col("open"), F.struct(F.col("cap") / F.col("weight"), "rank", "level"))).over(all_rows)["level"]
    return (levels.withColumn("final", final)
            .withColumn("target", F.least("cap", F.coalesce(F.col("final") * F.col("weight"), F.col("cap"))))
            .withColumn("rate", F.when(F.col("size") > 0, F.col("target") / F.col("size")).otherwise(0.0))
            .select("source", F.col("size").alias("source_size"), "n_docs", "target", "rate"))


def draw_copies(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` with size, source_size, target and ``copies``, the times each is emitted.

    Draws depend on doc_id, size, source and the seed alone, so reruns agree.
    A null text has size 0; a null source is a source of its own.  A repeated
    row is a document of its own.  Needs columns doc_id, source and size.
    """
    totals = docs.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n_docs"))
    # A struct equals another also where the source in it is null.
    targets = stored(source_targets(totals, **settings).select(F.struct("source").alias("of"), F.col("*")).drop("source"),
                     "source-targets")
    rated = join_lookup(docs.withColumn("of", F.struct("source")), targets, "of").drop("of")
    # A large source is dealt over blocks, so no task holds a whole source.
    blocks = F.ceil(F.col("n_docs") / F.lit(BLOCK_ROWS)).cast("long")
    rated = rated.withColumn("block", F.pmod(F.xxhash64("doc_id", F.lit(SEED)), blocks))
    order = Window.partitionBy("source", "block").orderBy(
        F.col("size").desc(), F.xxhash64("doc_id", F.lit(SEED + 1)), "doc_id")
    seed = F.pmod(F.xxhash64("source", "block", F.lit(SEED + 2)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    rated = (rated.withColumn("fraction", F.col("rate") - F.floor("rate"))
             .withColumn("place", F.row_number().over(order)))
    whole = Window.partitionBy("source", "block")
    wanted = F.sum(F.col("size") * F.col("fraction")).over(whole)
    tries = []
    for i in range(STARTS):
        start = seed + F.lit(i / STARTS)
        extra = (F.floor(start + F.col("place") * F.col("fraction"))
                 - F.floor(start + (F.col("place") - 1) * F.col("fraction")))
        off = F.abs(F.sum(F.col("size") * extra).over(whole) - wanted)
        tries.append(F.struct(off.alias("off"), F.lit(i).alias("try"), extra.alias("extra")))
    return (rated.withColumn("copies", (F.floor("rate") + F.least(*tries)["extra"]).cast("long"))
            .drop("n_docs", "rate", "block", "fraction", "place"))


def mix_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mixed corpus: each document as often as it is taken, with its own columns."""
    names = docs.columns
    whole = F.struct(*[F.col(c) for c in names]).alias("row")
    keyed = docs.select(F.col("doc_id"), F.col("source"), word_count(F.col("text")).alias("size"), whole)
    copies = draw_copies(keyed, **settings)
    return (copies.where("copies > 0")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
            .select("row.*"))


def mixed_sources(spark, data_dir: str) -> DataFrame:
    """Words that the mix takes from every document of the documents table."""
    docs = read_documents(spark, data_dir).select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return draw_copies(docs).select("doc_id", "size", "source_size", "target",
                                    (F.col("copies") * F.col("size")).alias("taken"), "source")
