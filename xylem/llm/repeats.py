"""Removing passages that occur more than once, byte for byte.

A byte goes when a string of ``LENGTH`` bytes around it starts anywhere else in
the corpus.  Sorting the suffixes at all positions would cost many times the
corpus in disk space, so the work follows the reduce-sort-induce pattern of
induced suffix sorting on sampled suffixes:

* Reduce.  Every string of ``LENGTH`` bytes is represented by one position in
  it, where the hash of the next ``SEED`` bytes is smallest.  Equal strings are
  represented by equal places, about one for every 140 bytes of text.
* Sort.  The sampled suffixes are brought together by Spark's external shuffle,
  by their first bytes and then by the whole stretch that they represent.
* Induce.  A stretch that occurs twice settles all strings in it at once.
  Stretches that share only their first bytes are settled string by string.

Every stage is partitioned by content and spills to disk, so no shard has to
fit in memory.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from xylem.llm.corpus import map_texts, prepare, read_documents, stored
from xylem.llm.near_dedup import mix

LENGTH = 400
SEED = 32
# Positions looked at together in a very long text.
SEGMENT = 1 << 20
# Groups with more different stretches than this are compared across tasks.
GROUP_STRETCHES = 2_000
# Strings compared at a time in one task.
STRINGS_HELD = 2_000_000

_BASE = 0x9E3779B97F4A7C15
_PLACE = np.uint64(SEGMENT - 1)


class RollingHash:
    """Hashes of all substrings of a byte string of up to ``size`` bytes."""

    def __init__(self, size: int = SEGMENT + LENGTH):
        ones = np.ones(size + 1, dtype=np.uint64)
        ones[1:] = _BASE
        self.powers = np.multiply.accumulate(ones)
        ones[1:] = pow(_BASE, -1, 1 << 64)
        self.inverse = np.multiply.accumulate(ones)
        self.values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))

    def sums(self, data: np.ndarray) -> np.ndarray:
        out = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(self.values[data] * self.powers[:len(data)], out=out[1:])
        return out

    def between(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((sums[end] - sums[start]) * self.inverse[start])

    def every(self, sums: np.ndarray, length: int) -> np.ndarray:
        """Hashes of all substrings of one length."""
        n = len(sums) - length
        return mix((sums[length:] - sums[:n]) * self.inverse[:n])


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` adjacent values."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, dtype=values.dtype)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    after = np.minimum.accumulate(blocks, axis=1).ravel()
    before = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(before[:n], after[width - 1:width - 1 + n])


def stretches(data: np.ndarray, hashes: RollingHash, length: int = LENGTH):
    """(seed, whole, start, span) arrays: runs of strings represented by one place.

    Strings start at ``start`` to ``start + span``; ``seed`` hashes the bytes at
    their place and ``whole`` all their bytes and where the place lies.
    """
    parts = []
    for first in range(0, len(data) - length + 1, SEGMENT - length):
        piece = data[first:first + SEGMENT - 1]
        if len(piece) < length:
            break
        sums = hashes.sums(piece)
        seeds = hashes.every(sums, SEED)
        ranked = (seeds & ~_PLACE) | np.arange(len(seeds), dtype=np.uint64)
        place = (sliding_minimum(ranked, length - SEED + 1) & _PLACE).astype(np.int64)
        start = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
        last = np.concatenate((start[1:], [len(place)])) - 1
        at = place[start]
        whole = mix(hashes.between(sums, start, last + length) + ((at - start) * 1_000_003 + last - start).astype(np.uint64))
        parts.append((seeds[at], whole, start + first, last - start))
    return [np.concatenate(p) for p in zip(*parts)] if parts else [np.empty(0, np.int64)] * 4


def _documents(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("mark"), text.alias("text"))


def sample_suffixes(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """The stretches of every text: doc_id, mark, seed, whole, start, span."""
    def make():
        hashes = RollingHash()

        def work(rows):
            out: dict[str, list] = {k: [] for k in ("doc_id", "mark", "seed", "whole", "start", "span")}
            sizes = []
            for text in rows["text"]:
                found = stretches(np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8), hashes, length)
                sizes.append(len(found[0]))
                for name, column in zip(("seed", "whole", "start", "span"), found):
                    out[name].append(column.astype(np.int64))
            rows_of = np.repeat(np.arange(len(sizes)), sizes)
            ids = pa.array(rows["doc_id"], pa.int64()).take(pa.array(rows_of))
            return {"doc_id": ids, "mark": np.array(rows["mark"], dtype=np.int64)[rows_of],
                    **{k: np.concatenate(out[k]) for k in ("seed", "whole", "start", "span")}}
        return work

    return map_texts(_documents(docs), ["doc_id", "mark", "text"], make,
                     "doc_id long, mark long, seed long, whole long, start long, span long")


def _strings(rows: dict, hashes: RollingHash, length: int):
    """(row number, place in the stretch, hash with the seed) of all strings of stretches."""
    number, place, value = [], [], []
    for i, (seed, data) in enumerate(zip(rows["seed"], rows["data"])):
        found = hashes.every(hashes.sums(np.frombuffer(data, dtype=np.uint8)), length)
        number.append(np.full(len(found), i))
        place.append(np.arange(len(found)))
        value.append(mix(found + np.uint64(seed % (1 << 64))))
    return np.concatenate(number), np.concatenate(place), np.concatenate(value)


def settle_groups(data: DataFrame, length: int = LENGTH) -> DataFrame:
    """First and last repeated string of each stretch, for groups that one task can hold.

    ``data`` (seed, whole, data) is partitioned and sorted by seed and whole, so
    a group is complete when the next seed begins.
    """
    prepare(data.sparkSession)

    def run(batches):
        hashes = RollingHash()

        def settle(rows):
            number, place, value = _strings(rows, hashes, length)
            order = np.argsort(value, kind="stable")
            same = value[order][1:] == value[order][:-1]
            again = np.concatenate((same, [False])) | np.concatenate(([False], same))
            hit = np.sort(order[again])       # back in order of stretch and place
            found, first = np.unique(number[hit], return_index=True)
            last = np.concatenate((first[1:], [len(hit)])) - 1
            return pa.RecordBatch.from_pydict({
                "seed": pa.array([rows["seed"][i] for i in found], pa.int64()),
                "whole": pa.array([rows["whole"][i] for i in found], pa.int64()),
                "low": place[hit[first]] if len(hit) else pa.array([], pa.int64()),
                "high": place[hit[last]] if len(hit) else pa.array([], pa.int64())})

        held: dict[str, list] = {"seed": [], "whole": [], "data": []}
        strings = 0
        for batch in batches:
            for seed, whole, piece in zip(*(batch[c].to_pylist() for c in ("seed", "whole", "data"))):
                if held["seed"] and seed == held["seed"][-1] and whole == held["whole"][-1]:
                    continue                  # the stretch of a repeated row
                if strings > STRINGS_HELD and seed != held["seed"][-1]:
                    yield settle(held)
                    held, strings = {"seed": [], "whole": [], "data": []}, 0
                for name, value in (("seed", seed), ("whole", whole), ("data", piece)):
                    held[name].append(value)
                strings += len(piece) - length + 1
        if strings:
            yield settle(held)

    return (data.repartition("seed").sortWithinPartitions("seed", "whole")
            .mapInArrow(run, "seed long, whole long, low long, high long"))


def settle_large_groups(data: DataFrame, length: int = LENGTH) -> DataFrame:
    """The same for groups of any size: every string is a row of its own."""
    prepare(data.sparkSession)

    def run(batches):
        hashes = RollingHash()
        for batch in batches:
            for start in range(0, batch.num_rows, 1_000):
                rows = batch.slice(start, 1_000).to_pydict()
                number, place, value = _strings(rows, hashes, length)
                yield pa.RecordBatch.from_pydict({
                    "seed": np.array(rows["seed"], dtype=np.int64)[number],
                    "whole": np.array(rows["whole"], dtype=np.int64)[number],
                    "place": place, "value": value.astype(np.int64)})

    strings = data.mapInArrow(run, "seed long, whole long, place long, value long")
    again = strings.groupBy("seed", "value").agg(F.min("whole").alias("a"), F.max("whole").alias("b")).where("a < b")
    return (strings.join(again.select("seed", "value"), ["seed", "value"]).groupBy("seed", "whole")
            .agg(F.min("place").alias("low"), F.max("place").alias("high")))


def repeated_ranges(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """doc_id, mark and the sorted byte ranges of each text that has repeated strings."""
    samples = stored(sample_suffixes(docs, length), "sampled-suffixes")
    kinds = samples.groupBy("seed", "whole").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "mark", "start", "span")).alias("one"))
    kinds = stored(kinds.select("seed", "whole", "n", "one.*"), "stretches")
    mixed = kinds.groupBy("seed").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    unsettled = kinds.join(mixed, "seed").select(
        "seed", "whole", "kinds", F.col("doc_id").alias("id"), "mark", "start", "span")
    piece = f"substring(cast(text as binary), cast(start + 1 as int), cast(span + {length} as int))"
    data = stored(_documents(docs).join(unsettled, "mark").where(F.col("doc_id").eqNullSafe(F.col("id")))
                  .select("seed", "whole", "kinds", F.expr(piece).alias("data")), "unsettled-stretches")
    names = ["seed", "whole", "data"]
    settled = settle_groups(data.where(F.col("kinds") <= GROUP_STRETCHES).select(names), length)
    large = data.where(F.col("kinds") > GROUP_STRETCHES).select(names)
    settled = settled.unionByName(settle_large_groups(large.dropDuplicates(["seed", "whole"]), length))
    whole = kinds.where("n > 1").select("seed", "whole", F.lit(0).cast("long").alias("low"), F.col("span").alias("high"))
    found = whole.unionByName(settled).groupBy("seed", "whole").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    # Stored, so that the join below can split a stretch that very many texts share.
    found = stored(found, "repeated-stretches")
    return (samples.join(found, ["seed", "whole"]).groupBy("doc_id", "mark")
            .agg(F.sort_array(F.collect_set(F.struct((F.col("start") + F.col("low")).alias("a"),
                                                     (F.col("start") + F.col("high") + length).alias("b")))).alias("ranges")))


def merge_ranges(ranges) -> list[tuple[int, int]]:
    """Sorted ranges with those that overlap or touch joined."""
    out: list[tuple[int, int]] = []
    for a, b in ranges or ():
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Every document with what is left of its text once repeated strings are removed.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs),
    kept_sha256 and kept (the remaining bytes).  All occurrences go, the first
    one too.  Matches never cross documents; a null text counts as empty, and
    texts shorter than ``length`` bytes are left alone.  The texts of repeated
    rows are repeats of each other.
    """
    ranges = repeated_ranges(docs, length).select(F.col("doc_id").alias("id"), "mark", "ranges")
    texts = _documents(docs)
    joined = texts.join(ranges, (texts["mark"] == ranges["mark"]) & texts["doc_id"].eqNullSafe(ranges["id"]), "left")

    def make():
        def work(rows):
            out: dict[str, list] = {k: [] for k in ("n_bytes", "n_removed", "n_spans", "kept_sha256", "kept")}
            for text, found in zip(rows["text"], rows["ranges"]):
                data = text.encode("utf-8", "replace")
                spans = merge_ranges((r["a"], r["b"]) for r in found or ())
                ends = [0, *(x for span in spans for x in span), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(ends[::2], ends[1::2])) if spans else data
                for name, value in (("n_bytes", len(data)), ("n_removed", len(data) - len(kept)), ("n_spans", len(spans)),
                                    ("kept_sha256", hashlib.sha256(kept).hexdigest()), ("kept", kept)):
                    out[name].append(value)
            return {"doc_id": rows["doc_id"], **out}
        return work

    return map_texts(joined.select("doc_id", "text", "ranges"), ["doc_id", "text", "ranges"], make,
                     "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def repeated_bytes(spark, data_dir: str) -> DataFrame:
    """Bytes in repeated 400-byte strings over the whole documents table."""
    return remove_repeats(read_documents(spark, data_dir)).drop("kept")
