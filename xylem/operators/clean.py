"""Clean lookups and equation rows, the lookup joins and the catalog rows.

The main sheet is mapped by position, never by header text.  Lookup joins are
left equi-joins on (workbook_id, key); a repeated lookup key multiplies rows,
as in the original spreadsheets' semantics.  With adaptive execution the
small lookup side is broadcast when its measured size allows, and otherwise
the sort-merge join splits skewed partitions of the fact side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from xylem.functions.text import (normalize_equation, parse_level, range_bounds,
                                  squish, to_numpy_expression)
from xylem.operators.joins import join_lookup
from xylem.sources.cells import LEVEL_SHEET, MAIN_SHEET, SOURCE_SHEET

WB = "workbook_id"

# Clean main-sheet columns by spreadsheet position (A = 1).
POSITIONAL_COLUMNS = (
    (1, "estado"),
    (2, "clave_umafor"),
    (3, "cveecon4"),
    (4, "nombrecientifico_apg_raw"),
    (5, "nivel_asignacion"),
    (6, "clave_ecuacion"),
    (7, "ecuacion_raw"),
    (8, "fuente_clave"),
    (9, "dbh_range_cm_raw"),
    (10, "height_range_m_raw"),
)
CLEAN_COLUMNS = tuple(name for _, name in POSITIONAL_COLUMNS)

RESPONSE_VARIABLE = "VRTAcc_m3"
STATUS_OK = "ok"
STATUS_MISSING = "missing_equation"

# Catalog columns after the lineage columns workbook_id and row_no.
CATALOG_COLUMNS = CLEAN_COLUMNS + (
    "response_variable", "ecuacion_normalizada", "ecuacion_numpy",
    "dbh_min_cm", "dbh_max_cm", "alt_min_m", "alt_max_m",
    "parse_status", "parse_notes", "nivel_asignacion_desc", "fuente_referencia",
)


def sheet_rows(scanned: DataFrame, valid_choice: DataFrame) -> DataFrame:
    """Rows of the three read sheets of valid workbooks, in one pass over the cells.

    Keeps only the cells each sheet needs (main-sheet columns 1-10 from row
    3; the chosen level and description columns from row 3; the chosen key
    and label columns from row 2) and spreads them per (workbook, sheet,
    row) in one hash aggregation.  The valid-workbook table is one small row
    per workbook, so the join filtering the cells is a broadcast join when
    its checked size allows.
    """
    col, row, sheet = F.col("col_no"), F.col("row_no"), F.col("sheet")
    keep = (((sheet == MAIN_SHEET) & (row >= 3) & (col <= 10))
            | ((sheet == LEVEL_SHEET) & (row >= 3)
               & ((col == F.col("level_col")) | (col == F.col("desc_col"))))
            | ((sheet == SOURCE_SHEET) & (row >= 2)
               & ((col == F.col("source_col")) | (col == F.col("label_col")))))
    cells = join_lookup(scanned, valid_choice, WB).where(keep)

    def pick(cond):
        return F.max(F.when(cond, F.col("value")))

    return cells.groupBy(WB, "sheet", "row_no").agg(
        *[pick(col == pos).alias(f"c{pos}") for pos, _ in POSITIONAL_COLUMNS],
        pick(col == F.col("level_col")).alias("level_text"),
        pick(col == F.col("desc_col")).alias("desc_text"),
        pick(col == F.col("source_col")).alias("key_text"),
        pick(col == F.col("label_col")).alias("label_text"))


def clean_levels(rows: DataFrame) -> DataFrame:
    """Assignment-level lookup per valid workbook: integer level, squished description."""
    return (rows.where(F.col("sheet") == LEVEL_SHEET)
            .select(WB, "row_no", parse_level("level_text").alias("nivel_asignacion"),
                    squish("desc_text").alias("nivel_asignacion_desc"))
            .where(F.col("nivel_asignacion").isNotNull()))


def clean_references(rows: DataFrame) -> DataFrame:
    """Source lookup per valid workbook: squished key (case kept) and label."""
    return (rows.where(F.col("sheet") == SOURCE_SHEET)
            .select(WB, "row_no", squish("key_text").alias("fuente_clave"),
                    squish("label_text").alias("fuente_referencia"))
            .where(F.col("fuente_clave").isNotNull() & (F.col("fuente_clave") != "")))


def clean_equation_rows(rows: DataFrame) -> DataFrame:
    """Main-sheet data rows mapped by position to the ten clean columns.

    Values are squished (null stays null); the level is parsed to int.
    Header texts play no part.
    """
    out = [F.col(WB), F.col("row_no")]
    for pos, name in POSITIONAL_COLUMNS:
        if name == "nivel_asignacion":
            out.append(parse_level(f"c{pos}").alias(name))
        else:
            out.append(squish(f"c{pos}").alias(name))
    return rows.where(F.col("sheet") == MAIN_SHEET).select(*out)


def join_levels(rows: DataFrame, levels: DataFrame) -> DataFrame:
    """Attach the level description of the same workbook (left join, repeats multiply)."""
    lk = levels.select(WB, "nivel_asignacion", "nivel_asignacion_desc",
                       F.col("row_no").alias("level_row_no"))
    return rows.join(lk, [WB, "nivel_asignacion"], "left").select(
        WB, "row_no", *CLEAN_COLUMNS, "nivel_asignacion_desc", "level_row_no")


def join_references(rows: DataFrame, refs: DataFrame) -> DataFrame:
    """Attach the source label of the same workbook, keys compared exactly."""
    lk = refs.select(WB, "fuente_clave", "fuente_referencia",
                     F.col("row_no").alias("ref_row_no"))
    return rows.join(lk, [WB, "fuente_clave"], "left").select(
        WB, "row_no", *CLEAN_COLUMNS, "fuente_referencia", "ref_row_no")


def join_lookups(rows: DataFrame, levels: DataFrame, refs: DataFrame) -> DataFrame:
    """Both lookup joins, keeping the lookup row numbers for lineage."""
    lv = levels.select(WB, "nivel_asignacion", "nivel_asignacion_desc",
                       F.col("row_no").alias("level_row_no"))
    rf = refs.select(WB, "fuente_clave", "fuente_referencia",
                     F.col("row_no").alias("ref_row_no"))
    return (rows.join(lv, [WB, "nivel_asignacion"], "left")
            .join(rf, [WB, "fuente_clave"], "left"))


def is_blank_row() -> F.Column:
    """The blank-row rule: no geography and no equation."""
    return (F.col("estado").isNull() & F.col("clave_umafor").isNull()
            & F.col("cveecon4").isNull() & F.col("ecuacion_raw").isNull())


def with_catalog_columns(joined: DataFrame) -> DataFrame:
    """Derived catalog columns: response, equation forms, bounds and status."""
    dbh = range_bounds("dbh_range_cm_raw")
    alt = range_bounds("height_range_m_raw")
    norm = normalize_equation("ecuacion_raw")
    return (joined
            .withColumn("__dbh", dbh).withColumn("__alt", alt)
            .withColumn("ecuacion_normalizada", norm)
            .select(
                WB, "row_no", *CLEAN_COLUMNS,
                F.lit(RESPONSE_VARIABLE).alias("response_variable"),
                "ecuacion_normalizada",
                to_numpy_expression("ecuacion_normalizada").alias("ecuacion_numpy"),
                F.col("__dbh.min").alias("dbh_min_cm"),
                F.col("__dbh.max").alias("dbh_max_cm"),
                F.col("__alt.min").alias("alt_min_m"),
                F.col("__alt.max").alias("alt_max_m"),
                F.when(F.col("ecuacion_raw").isNull(), F.lit(STATUS_MISSING))
                .otherwise(F.lit(STATUS_OK)).alias("parse_status"),
                F.lit(None).cast("string").alias("parse_notes"),
                "nivel_asignacion_desc", "fuente_referencia",
                *[c for c in ("level_row_no", "ref_row_no") if c in joined.columns]))


def catalog_rows(joined: DataFrame) -> DataFrame:
    """Catalog rows: joined rows minus blank rows, with all catalog columns."""
    return with_catalog_columns(joined.where(~is_blank_row())).select(
        WB, "row_no", *CATALOG_COLUMNS)


def ingest_diagnostics(valid: DataFrame, levels: DataFrame, refs: DataFrame,
                       joined: DataFrame) -> DataFrame:
    """Per valid workbook: lookup sizes and joined, missing, dropped and written counts.

    Counted on the joined rows before the blank-row filter, in one partial
    and final hash aggregation.
    """
    blank = is_blank_row()
    counts = joined.groupBy(WB).agg(
        F.count(F.lit(1)).alias("n_joined"),
        F.count_if(F.col("fuente_referencia").isNull()).alias("n_missing_reference"),
        F.count_if(F.col("nivel_asignacion_desc").isNull()).alias("n_missing_level_desc"),
        F.count_if(blank).alias("n_dropped_blank"))
    n_levels = levels.groupBy(WB).agg(F.count(F.lit(1)).alias("n_levels"))
    n_refs = refs.groupBy(WB).agg(F.count(F.lit(1)).alias("n_references"))
    zero = F.lit(0).cast("bigint")
    out = (valid.join(n_levels, WB, "left").join(n_refs, WB, "left")
           .join(counts, WB, "left"))
    return out.select(
        WB,
        F.coalesce("n_levels", zero).alias("n_levels"),
        F.coalesce("n_references", zero).alias("n_references"),
        F.coalesce("n_joined", zero).alias("n_joined"),
        F.coalesce("n_missing_reference", zero).alias("n_missing_reference"),
        F.coalesce("n_missing_level_desc", zero).alias("n_missing_level_desc"),
        F.coalesce("n_dropped_blank", zero).alias("n_dropped_blank"),
        (F.coalesce("n_joined", zero) - F.coalesce("n_dropped_blank", zero)).alias("n_written"))
