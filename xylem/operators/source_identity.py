"""One identity per bibliographic source across workbooks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from xylem.session import materialize

WB = "workbook_id"


def same_source(label) -> Column:
    """Letters and decimal digits of a label in lower case; equal for labels of one source."""
    return F.lower(F.regexp_replace(label, r"[^\p{L}\p{Nd}]", ""))


def merge_sources(references: DataFrame, main_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The sources with their use, and the sources behind each workbook's keys.

    A source is named by the first of its labels in byte order.  ``main_rows``
    are the catalog rows, counted once per workbook and row; a row counts for
    every source that its workbook lists under the row's key.
    """
    listed = materialize(references.select(WB, "fuente_clave", "fuente_referencia", same_source("fuente_referencia").alias("same"))
                         .where("same <> ''").distinct())
    named = listed.groupBy("same").agg(
        F.min("fuente_referencia").alias("source"), F.count_distinct("fuente_referencia").alias("n_labels"),
        F.count_distinct(WB).alias("n_workbooks"))
    keys = listed.select(WB, "fuente_clave", "same").distinct()
    used = main_rows.groupBy(WB, "fuente_clave").agg(F.count(F.lit(1)).alias("n"))
    rows = keys.join(used, [WB, "fuente_clave"]).groupBy("same").agg(F.sum("n").alias("n_rows"))
    named = materialize(named.join(rows, "same", "left"))
    return (named.select("source", "n_labels", "n_workbooks", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows")),
            keys.join(named.select("same", "source"), "same").select(WB, "fuente_clave", "source"))
