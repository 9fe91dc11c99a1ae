"""One library of equations from all workbooks, each once however it was written."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from xylem.functions import equations as eqn


def _by_value(number: Column) -> Column:
    """A decimal without zeros that don't change its value: 02.50 becomes 2.5."""
    whole = F.regexp_replace(number, "^0+(?=[0-9])", "")
    return F.regexp_replace(F.regexp_replace(whole, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")


def build_equation_library(rows: DataFrame, info: DataFrame) -> DataFrame:
    """Each distinct supported equation of ``rows`` with its use and diameter span.

    Equations are the same if they have the same tokens in the same order: white
    space, the two names of a function and the way a number is written don't
    matter; nothing is rearranged.  ``rows`` are catalog rows with their
    ``file_name``, counted once per workbook and row; ``info`` is that of
    ``equation_info``.
    """
    text = "ecuacion_normalizada"
    tokens = info.where("supported").select(
        text, eqn.plain_shape("shape").alias("form"),
        F.transform(F.regexp_extract_all(F.col(text), F.lit(eqn.NUMERIC_LITERAL), 0), _by_value).alias("numbers"))
    return (rows.dropDuplicates(["workbook_id", "row_no"]).join(tokens, text).groupBy("form", "numbers").agg(
        F.min(text).alias("equation"), F.count_distinct(text).alias("n_spellings"),
        F.count_distinct("file_name").alias("n_files"),
        F.count_distinct("nombrecientifico_apg_raw").alias("n_taxa"), F.count(F.lit(1)).alias("n_rows"),
        F.min("dbh_min_cm").alias("dbh_min_cm"), F.max("dbh_max_cm").alias("dbh_max_cm")).drop("form", "numbers"))
