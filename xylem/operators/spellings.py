"""One spelling per state, management unit, ecoregion and taxon of the catalog."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from xylem.operators.joins import join_lookup
from xylem.operators.tree_keys import folded
from xylem.session import materialize

# Catalog column -> the kind of key that says which spellings are one value.
COLUMNS = {"estado": "estado", "clave_umafor": "clave_umafor", "cveecon4": "cveecon4",
           "nombrecientifico_apg_raw": "taxon"}

RESULT = ("file_name", "workbook_id", "row_no", *COLUMNS, "nivel_asignacion", "clave_ecuacion", "fuente_clave",
          "ecuacion_normalizada", "dbh_min_cm", "dbh_max_cm", "alt_min_m", "alt_max_m")


def replaced_spellings(rows: DataFrame) -> DataFrame:
    """``column``, ``spelling``, ``standard`` and ``n_rows`` for every spelling to replace.

    Of the spellings of one value, that with the most rows is the standard;
    ties go to the first in byte order.
    """
    values = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("spelling")) for c in COLUMNS])
    used = (rows.select(F.explode(values).alias("v")).select("v.*").where("spelling is not null")
            .groupBy("column", "spelling").agg(F.count(F.lit(1)).alias("n_rows")))
    same = F.coalesce(*[F.when(F.col("column") == c, folded(kind, "spelling")) for c, kind in COLUMNS.items()])
    used = used.withColumn("value", same)
    standard = used.groupBy("column", "value").agg(
        F.min_by("spelling", F.struct(-F.col("n_rows"), "spelling")).alias("standard"))
    return (used.join(standard, ["column", "value"]).where("spelling <> standard")
            .select("column", "spelling", "standard", "n_rows"))


def harmonize(rows: DataFrame, replaced: DataFrame) -> DataFrame:
    """``rows`` in standard spellings, with ``n_changed``: how many of the four columns changed."""
    for column in COLUMNS:
        own = replaced.where(F.col("column") == column).select(
            F.col("spelling").alias(column), F.col("standard").alias(f"{column}_standard"))
        rows = join_lookup(rows, own, column, "left")
    changed = reduce(lambda x, y: x + y, [F.col(f"{c}_standard").isNotNull().cast("int") for c in COLUMNS])
    return rows.select(*[F.coalesce(f"{c}_standard", c).alias(c) if c in COLUMNS else c for c in RESULT],
                       changed.alias("n_changed"))


def harmonized_catalog(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Catalog rows (counted once per workbook and row) in standard spellings, and the replaced spellings."""
    rows = materialize(rows.dropDuplicates(["workbook_id", "row_no"]))
    replaced = materialize(replaced_spellings(rows))
    return harmonize(rows, replaced), replaced
