"""How text filters interact: what each removes in every order they can be applied.

With five filters there are 32 subsets of them.  Each document becomes a 32-bit
word with one bit per subset: set if the document survives all filters of that
subset.  Adding up the words position by position gives the survivors of every
subset, and from these follow the counts of all 120 orders at every step, what
only one filter catches, and each filter's average share.

The counters are added with carry-save adders: three words at a time become a
sum word and a carry word, so most of the work is bitwise on whole arrays.

The last filter drops copies of an earlier text.  Copies share everything but
their id, so a text's smallest id is found by a grouping of narrow rows with
map-side combining, and no group of copies is ever gathered.  Words come in two
halves: subsets without the copy filter are counted over all documents, those
with it over the first document of each text.
"""

from __future__ import annotations

import hashlib
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from xylem.llm.corpus import map_texts, prepare, read_documents, stored

FILTERS = "ABCDE"
SUBSETS = 1 << len(FILTERS)
COPY = 1 << FILTERS.index("E")

MIN_WORDS = 50              # A: fewer words fail
MIN_DISTINCT_PERCENT = 65   # B: a smaller share of distinct words fails
MAX_UPPER_PERCENT = 5       # C: a larger share of capital letters fails
SYMBOLS = b"#$%&*|"         # D: any of these fails

CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
LABELS = ("everything", "good", "toxic")
# Words that a task holds before it adds them up.
HELD_WORDS = 1 << 17


def failures(text: str | None) -> int:
    """The filters A to D that a text fails, one bit each; null counts as empty."""
    raw = (text or "").encode("utf-8")
    words = raw.split()         # ASCII white space
    capitals = len(raw) - len(raw.translate(None, CAPITALS))
    return ((len(words) < MIN_WORDS)
            | (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words)) << 1
            | (100 * capitals > MAX_UPPER_PERCENT * len(text or "")) << 2
            | (len(raw.translate(None, SYMBOLS)) < len(raw)) << 3)


def survival_words() -> np.ndarray:
    """For each set of failed filters, the word of the subsets that a document survives."""
    return np.array([sum(1 << s for s in range(SUBSETS) if not s & failed) for failed in range(SUBSETS)],
                    dtype=np.uint32)


def positional_counts(words: np.ndarray) -> np.ndarray:
    """How many of the words have each of the 32 bits set, by carry-save addition."""
    total = np.zeros(32, dtype=np.int64)
    bits = np.arange(32, dtype=np.uint32)
    levels = [words]            # words of one level count for two of the level below
    for level, held in enumerate(levels):
        carried = []
        while len(held) > 2:
            third = len(held) // 3
            a, b, c = held[:third], held[third:2 * third], held[2 * third:3 * third]
            either = a ^ b
            carried.append((a & b) | (either & c))
            held = np.concatenate((either ^ c, held[3 * third:]))
        for word in held:
            total += ((word >> bits) & 1).astype(np.int64) << level
        if carried:
            levels.append(np.concatenate(carried))
    return total


def failed_filters(docs: DataFrame, part: str) -> DataFrame:
    """doc_id, part, digest of the text, and the filters among A to D that it fails."""
    def make():
        def work(rows):
            texts = rows["text"]
            return {"doc_id": rows["doc_id"], "part": rows["part"],
                    "digest": [hashlib.sha256((t or "").encode("utf-8")).digest() for t in texts],
                    "failed": [failures(t) for t in texts]}
        return work

    return map_texts(docs, [F.col("doc_id").cast("long"), F.coalesce(F.col(part), F.lit("")).alias("part"), "text"],
                     make, "doc_id long, part string, digest binary, failed int")


def count_survivors(rows: DataFrame) -> DataFrame:
    """Survivors of every subset per part: one array of 32 counts for each of ``LABELS``.

    ``rows`` has part, good, toxic, failed (filters) and first: whether the row
    counts for subsets with the copy filter instead of those without it.
    """
    prepare(rows.sparkSession)
    words = survival_words()
    with_copy = np.uint32(sum(1 << s for s in range(SUBSETS) if s & COPY))

    def run(batches):
        held, n = {}, 0

        def counted():
            found = {"part": [], "label": [], "alive": []}
            for (part, label), arrays in held.items():
                found["part"].append(part)
                found["label"].append(label)
                found["alive"].append(positional_counts(np.concatenate(arrays)))
            held.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(found["part"], pa.string()), pa.array(found["label"], pa.int32()),
                 pa.array(found["alive"], pa.list_(pa.int64()))], names=list(found))

        for batch in batches:
            own = words[batch["failed"].to_numpy()]
            first = batch["first"].to_numpy(zero_copy_only=False)
            own = np.where(first, own & with_copy, own & ~with_copy)
            kinds = [np.ones(len(own), dtype=bool), *(batch[c].to_numpy(zero_copy_only=False) for c in ("good", "toxic"))]
            parts = batch["part"].dictionary_encode()
            codes = parts.indices.to_numpy()
            for code, part in enumerate(parts.dictionary.to_pylist()):
                for label, kind in enumerate(kinds):
                    chosen = own[(codes == code) & kind]
                    if len(chosen):
                        held.setdefault((part, label), []).append(chosen)
            n += len(own)
            if n >= HELD_WORDS:
                yield counted()
                n = 0
        yield counted()

    counts = rows.select("part", "good", "toxic", "failed", "first").mapInArrow(
        run, "part string, label int, alive array<long>")
    sums = [F.array(*[F.coalesce(F.sum(F.when(F.col("label") == i, F.col("alive")[s])), F.lit(0))
                      for s in range(SUBSETS)]).alias(name) for i, name in enumerate(LABELS)]
    return counts.groupBy("part").agg(*sums)


def _shares(alive: Column) -> Column:
    """Per filter, what it removes in all orders together, from the survivors of every subset."""
    n = len(FILTERS)
    shares = []
    for bit in range(n):
        terms = []
        for size in range(n):
            orders = factorial(size) * factorial(n - 1 - size)
            before = [s for s in range(SUBSETS) if not s >> bit & 1 and s.bit_count() == size]
            removed = sum((alive[s] - alive[s | 1 << bit] for s in before[1:]),
                          alive[before[0]] - alive[before[0] | 1 << bit])
            terms.append(removed * orders)
        shares.append(sum(terms[1:], terms[0]))
    return F.array(*shares)


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """One row per part, order of the filters and step, with what the step's filter does there.

    ``labels`` has doc_id, quality and toxic.  A document counts as good or
    toxic if any of its labels says so; without a label, or with a null id, it
    is neither.  A null text is an empty one, a null part the empty string.  Of
    the documents with one text the smallest id is the first (null ids last);
    of rows that also share that id, only one.  An empty table gives no rows.
    """
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1)).alias("good"), F.max((F.col("toxic") == 1)).alias("toxic"))
    no = F.lit(False)
    rows = stored(failed_filters(docs, part).join(marks, "doc_id", "left").withColumns(
        {"good": F.coalesce("good", no), "toxic": F.coalesce("toxic", no)}), "filter-failures")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "part", "good", "toxic")
    firsts = (rows.groupBy("digest").agg(F.min_by(F.struct("part", "good", "toxic", "failed"), order).alias("row"))
              .select("row.*", F.lit(True).alias("first")))
    alive = count_survivors(rows.select("part", "good", "toxic", "failed", F.lit(False).alias("first"))
                            .unionByName(firsts))

    everything = F.col("everything")
    orders = ",".join("".join(p) for p in permutations(FILTERS))
    steps = (alive.withColumn("shares", _shares(everything))
             .withColumn("filter_order", F.explode(F.split(F.lit(orders), ",")))
             .withColumn("step", F.explode(F.array(*[F.lit(i + 1) for i in range(len(FILTERS))]))))
    place = [F.ascii(F.substring("filter_order", i + 1, 1)) - ord(FILTERS[0]) for i in range(len(FILTERS))]
    taken = [F.when(F.col("step") > i + 1, F.call_function("shiftleft", F.lit(1), p)).otherwise(0)
             for i, p in enumerate(place[:-1])]
    before = sum(taken[1:], taken[0])
    own = F.ascii(F.substring("filter_order", F.col("step"), F.lit(1))) - ord(FILTERS[0])
    bit = F.call_function("shiftleft", F.lit(1), F.col("own"))
    all_filters = SUBSETS - 1
    steps = steps.withColumn("before", before).withColumn("own", own).withColumn("after", F.col("before") + bit)

    def lost(counts: Column) -> Column:
        return F.get(counts, F.col("before")) - F.get(counts, F.col("after"))

    return steps.select(
        "part", "filter_order", "step",
        F.get(everything, F.col("after")).alias("kept"),
        lost(everything).alias("removed"),
        (everything[0] - F.get(everything, bit) - lost(everything)).alias("redundant"),
        (F.get(everything, F.lit(all_filters) - bit) - everything[all_filters]).alias("unique_fails"),
        lost(F.col("good")).alias("good_lost"), lost(F.col("toxic")).alias("toxic_lost"),
        F.get("shares", F.col("own")).alias("shapley"))


def filter_interactions(spark, data_dir: str) -> DataFrame:
    """The audit of five text filters over the whole documents table, per source."""
    return audit_filters(read_documents(spark, data_dir), spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet"))
