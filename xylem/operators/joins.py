"""Joins of a large table with a lookup whose size is checked first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup (in rows) that is broadcast to every task.  Lookups here have
# narrow rows, so this bounds a broadcast to some tens of megabytes.
BROADCAST_MAX_ROWS = 500_000
# Parts that the rows of one key are dealt over when the lookup is not broadcast.
SPREAD = 16


def join_lookup(big: DataFrame, small: DataFrame, on, how: str = "inner",
                max_rows: int | None = None) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only when it is proven small.

    The lookup is counted first (it is expected to be a small, already
    materialised table, so the count is cheap).  Within the bound it is
    broadcast and ``big`` is never shuffled.  Beyond it each key is dealt over
    ``SPREAD`` parts by a hash of the row, so a key that holds a large share of
    ``big`` does not end in one task, and later groupings shuffle by their own
    keys.  ``how`` must keep no unmatched rows of ``small``.
    """
    max_rows = BROADCAST_MAX_ROWS if max_rows is None else max_rows
    n = small.limit(max_rows + 1).count()
    if n <= max_rows:
        return big.join(F.broadcast(small), on, how)
    keys = [on] if isinstance(on, str) else list(on)
    dealt = big.withColumn("part", F.pmod(F.xxhash64(*big.columns), F.lit(SPREAD)).cast("int"))
    copies = small.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    return dealt.join(copies, [*keys, "part"], how).drop("part")
