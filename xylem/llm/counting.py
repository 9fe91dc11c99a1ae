"""Bounded count sketches of 64-bit keys, built by all tasks together.

A sketch is one or more rows of small saturating counters.  A key adds to one
cell of each row, so the smallest of its cells is never below its true count
(unless the counters are full).  Its size is fixed by the caller, whatever the
number of keys, which is what allows it to be sent to every task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from xylem.llm.corpus import prepare

# Cells that travel together when the sketches of tasks are merged.
PIECE = 1 << 16

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], dtype=np.uint64)


def width_for(keys: int, cells_per_key: float, largest: int) -> int:
    """A power of two near ``keys * cells_per_key`` cells, at most ``largest``."""
    width = PIECE
    while width < keys * cells_per_key and width < largest:
        width *= 2
    return width


def cells(keys: np.ndarray, width: int, row: int) -> np.ndarray:
    """The cell of each key in one row of a sketch."""
    mixed = (keys.astype(np.uint64) ^ (keys.astype(np.uint64) >> np.uint64(31))) * _ODD[row]
    return (mixed >> np.uint64(64 - (width.bit_length() - 1))).astype(np.int64)


def estimates(sketch: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """How often each key was counted at most, up to the limit of the counters."""
    found = [counts[cells(keys, len(counts), row)] for row, counts in enumerate(sketch)]
    return np.minimum.reduce(found)


def count_keys(df: DataFrame, keys_of, width: int, rows: int = 1, limit: int = 255) -> np.ndarray:
    """The sketch of all keys of ``df``, an array of ``rows`` times ``width`` bytes.

    ``keys_of`` turns an Arrow batch of ``df`` into an array of keys.  Every
    task counts its own keys; the counters are then added piece by piece, and
    only the finished sketch reaches the caller.
    """
    prepare(df.sparkSession)
    schema = "piece long, counts binary"

    def count(batches):
        held = np.zeros((rows, width), dtype=np.uint8)
        for batch in batches:
            keys = keys_of(batch)
            for row in range(rows):
                at, n = np.unique(cells(keys, width, row), return_counts=True)
                held[row, at] = np.minimum(held[row, at] + n, limit)
        for piece, part in enumerate(held.reshape(-1, PIECE)):
            if part.any():
                yield pa.RecordBatch.from_pydict({"piece": [piece], "counts": [part.tobytes()]})

    def merge(batches):
        piece, total = None, None
        for batch in batches:
            for at, part in zip(batch["piece"].to_pylist(), batch["counts"]):
                counts = np.frombuffer(part.as_buffer(), dtype=np.uint8).astype(np.uint16)
                if at == piece:
                    total = np.minimum(total + counts, limit)
                    continue
                if piece is not None:
                    yield pa.RecordBatch.from_pydict({"piece": [piece], "counts": [total.astype(np.uint8).tobytes()]})
                piece, total = at, counts
        if piece is not None:
            yield pa.RecordBatch.from_pydict({"piece": [piece], "counts": [total.astype(np.uint8).tobytes()]})

    merged = (df.mapInArrow(count, schema).repartition("piece").sortWithinPartitions("piece")
              .mapInArrow(merge, schema))
    sketch = np.zeros(rows * width // PIECE * PIECE, dtype=np.uint8).reshape(-1, PIECE)
    for line in merged.toLocalIterator():
        sketch[line["piece"]] = np.frombuffer(line["counts"], dtype=np.uint8)
    return sketch.reshape(rows, width)

