"""Packing documents into training windows with the sum-of-squares rule.

A document's tokens fill whole windows first.  What is left goes, online, to
the fill level that keeps the sum of squared counts of partly filled windows
smallest; the counts are tracked in an array with one entry per level.  Every
Spark task packs the documents of its own partition, so nothing is shuffled.
Windows still open at the end of a task are poured together, cutting documents
where a window is full, so at most one window per task needs padding.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from xylem.llm.corpus import prepare, read_documents, slices
from xylem.llm.tokens import encoder, read_definition

WINDOW = 2048
END_ID = 1                 # follows every document
# Open windows per task; when there are more, they are poured together early.
MAX_OPEN = 4096
# Windows handed on at a time; with their ids they take about 8 KB each.
WINDOWS_OUT = 250
TASK_BITS = 33             # sequence ids: the task's partition above, its own count below

PLACES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")

# A piece of a document: doc_id, start, ids (four bytes each), tokens of the document.
Piece = tuple[int, int, bytes, int]


class WindowPacker:
    """Places pieces into windows of ``size`` tokens; gives back windows that are done."""

    def __init__(self, size: int = WINDOW, max_open: int = MAX_OPEN):
        self.size, self.max_open = size, max_open
        self.levels = np.zeros(size + 1)         # open windows by fill level
        self.open: dict[int, list[list[Piece]]] = defaultdict(list)
        self.n_open = 0

    def add(self, doc_id: int, ids: bytes) -> Iterator[list[Piece]]:
        """Pack one document."""
        total, step = len(ids) // 4, 4 * self.size
        whole = len(ids) - len(ids) % step
        for at in range(0, whole, step):
            yield [(doc_id, at // 4, ids[at:at + step], total)]
        if whole < len(ids):
            yield from self._place((doc_id, whole // 4, ids[whole:], total))

    def level_for(self, length: int) -> int:
        """The level (0: a new window) whose use adds least to the sum of squares."""
        before, after = self.levels[:self.size - length + 1], self.levels[length:]
        change = after - before + 1.0            # half the change of the sum
        change[before == 0] = np.inf
        change[0] = after[0] + 0.5
        if before[-1]:
            change[-1] = 0.5 - before[-1]        # a full window leaves the array
        return int(np.argmin(change))

    def _place(self, piece: Piece) -> Iterator[list[Piece]]:
        length = len(piece[2]) // 4
        level = self.level_for(length)
        window: list[Piece] = []
        if level:
            window = self.open[level].pop()
            self.levels[level] -= 1
            self.n_open -= 1
        window.append(piece)
        if level + length == self.size:
            yield window
            return
        self.open[level + length].append(window)
        self.levels[level + length] += 1
        self.n_open += 1
        if self.n_open > self.max_open:
            yield from self.pour()

    def pour(self) -> Iterator[list[Piece]]:
        """Empty the open windows into full ones, cutting pieces; the last may stay short."""
        window: list[Piece] = []
        room = 4 * self.size
        for level in sorted(self.open, reverse=True):
            for doc_id, start, ids, total in (p for w in self.open[level] for p in w):
                while ids:
                    part, ids = ids[:room], ids[room:]
                    window.append((doc_id, start, part, total))
                    start += len(part) // 4
                    room -= len(part)
                    if not room:
                        yield window
                        window, room = [], 4 * self.size
        if window:
            yield window
        self.open.clear()
        self.levels[:] = 0
        self.n_open = 0


def pack_documents(docs: DataFrame, tokenizer: str | None = None, window: int = WINDOW,
                   with_ids: bool = False) -> DataFrame:
    """One row per piece of a document: where it starts and its place in a sequence.

    ``tokenizer`` is a tokenizer's JSON definition.  Every document is its token
    ids and then ``END_ID``; a null or empty text is that id alone.  Each id lies
    in exactly one piece, and a sequence holds at most ``window`` ids.  Repeated
    rows are packed each.  With ``with_ids`` the ids of the piece are returned too.
    """
    definition = tokenizer or read_definition()
    schema = PLACES + (", ids array<int>" if with_ids else "")
    prepare(docs.sparkSession)
    out = to_arrow_schema(StructType.fromDDL(schema))
    end = END_ID.to_bytes(4, "little")

    def rows(windows: list[tuple[int, list[Piece]]]) -> pa.RecordBatch:
        columns: list[list] = [[] for _ in range(7)]
        held = []
        for sequence, pieces in windows:
            offset = 0
            for doc_id, start, ids, total in pieces:
                length = len(ids) // 4
                for column, value in zip(columns, (doc_id, start, length, zlib.crc32(ids), total,
                                                   sequence, offset)):
                    column.append(value)
                offset += length
                held.append(ids)
        arrays = [pa.array(c, pa.int64()) for c in columns]
        if with_ids:
            ends = np.cumsum([0] + [len(i) // 4 for i in held]).astype(np.int32)
            values = pa.array(np.frombuffer(b"".join(held), dtype="<i4"))
            arrays.append(pa.ListArray.from_arrays(pa.array(ends), values).cast(out.field("ids").type))
        return pa.RecordBatch.from_arrays(arrays, schema=out)

    def run(batches):
        model, packer = encoder(definition), WindowPacker(window)
        sequence = TaskContext.get().partitionId() << TASK_BITS
        done: list[tuple[int, list[Piece]]] = []

        def windows():
            for batch in batches:
                for part in slices(batch):
                    texts = [t or "" for t in part["text"].to_pylist()]
                    for doc_id, ids in zip(part["doc_id"].to_pylist(), model.encode(texts)):
                        yield from packer.add(doc_id, ids + end)
            yield from packer.pour()

        for pieces in windows():
            done.append((sequence, pieces))
            sequence += 1
            if len(done) == WINDOWS_OUT:
                yield rows(done)
                done = []
        yield rows(done)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def packed_documents(spark, data_dir: str) -> DataFrame:
    """Pieces of every document of the documents table in windows of 2048 tokens."""
    return pack_documents(read_documents(spark, data_dir))
