"""Why the reported tree volume changed between two moments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from xylem.operators import measurements as ms, volumes as vol
from xylem.session import materialize

PARTS = ("before_m3", "replaced_m3", "corrected_m3", "new_m3", "after_m3")


def versions_at(rows: DataFrame, before: Column, after: Column) -> DataFrame:
    """Each record's version as of two moments.

    ``old`` is the version as of ``before``.  ``new`` is the one as of ``after``
    if anything about the record arrived in between, else null.
    """
    row, at = F.struct(*ms.MEASUREMENT_COLUMNS), F.col("received_at")
    found = rows.where(at <= after).groupBy("record_id").agg(
        F.min_by(row, F.when(at <= before, ms.version_order())).alias("old"),
        F.min_by(row, ms.version_order()).alias("new"), F.max(at).alias("last"))
    return found.select("record_id", "old", F.when(F.col("last") > before, F.col("new")).alias("new"))


def volume_change(rows: DataFrame, catalog: DataFrame, before: Column, after: Column) -> DataFrame:
    """Volume per state as of both moments, and the parts of corrected and of new records.

    ``rows`` holds all versions of all records.  Versions that stand at both
    moments are evaluated once.
    """
    versions, table = materialize(versions_at(rows, before, after)), vol.EquationTable(catalog)

    def volumes(side: str, other: str) -> DataFrame:
        """State and volume of the versions of one side, and whether the record has one on the other."""
        chosen = vol.tree_volume_choice(vol.Evaluation(versions.where(f"{side} is not null").select(f"{side}.*"), table).frame)
        return chosen.select("record_id", "estado", "volume_m3").join(
            versions.select("record_id", F.col(other).isNotNull().alias("both")), "record_id")

    def parts(side: DataFrame, **shares: Column) -> DataFrame:
        return side.select("estado", *[F.when(shares.get(p, F.lit(False)), F.col("volume_m3")).otherwise(0.0).alias(p)
                                       for p in PARTS])

    both, always = F.col("both"), F.lit(True)
    old = parts(volumes("old", "new"), before_m3=always, replaced_m3=both, after_m3=~both)
    new = parts(volumes("new", "old"), after_m3=always, corrected_m3=both, new_m3=~both)
    return old.unionByName(new).groupBy("estado").agg(*[F.sum(p).alias(p) for p in PARTS])
