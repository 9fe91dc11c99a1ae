"""The cell table: every cell of every sheet of every delivered workbook.

A workbook arrives as ``(workbook_id, sheet, row_no, col_no, value)`` rows,
either from a Parquet cell table or from the XLSX reader in
:mod:`xylem.sources.xlsx`.  Everything downstream addresses cells by
position, so blank or repeated header texts need no repair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from xylem.functions.text import trim_blank

# Sheet names as stored in the workbook.  Matching is exact: the same name in
# another Unicode normal form is a different sheet.
MAIN_SHEET = "Ecuaciones_asignadas"
LEVEL_SHEET = "NivelesdeAsignación"
SOURCE_SHEET = "Referencias"
NOTES_SHEET = "Notas_técnicas"
READ_SHEETS = (MAIN_SHEET, LEVEL_SHEET, SOURCE_SHEET)

CELL_SCHEMA = T.StructType([
    T.StructField("workbook_id", T.StringType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("row_no", T.LongType()),
    T.StructField("col_no", T.IntegerType()),
    T.StructField("value", T.StringType()),
])

# Widest spreadsheet row that sheet_table spreads into columns.
SHEET_TABLE_WIDTH = 11


def read_cell_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet cell table with its declared schema."""
    return spark.read.schema(CELL_SCHEMA).parquet(path)


def workbook_scan(cells: DataFrame, sheets=READ_SHEETS) -> DataFrame:
    """Cells of the read sheets as text, trimmed, blank cells as null.

    The sheet filter is pushed into the Parquet scan.  Inner text is kept as
    stored; only leading and trailing white space is removed.
    """
    return (cells
            .where(F.col("sheet").isin(*sheets))
            .select("workbook_id", "sheet", "row_no", "col_no",
                    trim_blank("value").alias("value")))


def sheet_table(scanned: DataFrame, width: int = SHEET_TABLE_WIDTH) -> DataFrame:
    """One row per (workbook, sheet, row) with columns ``c1 .. c{width}``.

    A row appears when it has at least one cell, blank rows included.  The
    spread is a hash aggregation on the row key with map-side combining, so
    no group grows beyond one spreadsheet row.
    """
    aggs = [F.max(F.when(F.col("col_no") == i, F.col("value"))).alias(f"c{i}")
            for i in range(1, width + 1)]
    return scanned.groupBy("workbook_id", "sheet", "row_no").agg(*aggs)
