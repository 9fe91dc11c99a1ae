"""Data-quality profiles of the catalog and the measurements.

Every profile is a grouped aggregation; lists in the output (formulas,
spellings, row numbers) hold distinct values or the group's own members,
sorted in byte order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from xylem.functions.text import fold, range_bounds, squish
from xylem.operators.clean import CLEAN_COLUMNS, STATUS_MISSING, STATUS_OK, is_blank_row

WB = "workbook_id"


def equation_key_conflicts(catalog: DataFrame) -> DataFrame:
    """Equation keys carrying two or more distinct formulas within one workbook."""
    keyed = catalog.where(F.col("clave_ecuacion").isNotNull())
    return (keyed.groupBy(WB, "clave_ecuacion").agg(
        F.count_distinct("ecuacion_normalizada").alias("n_formulas"),
        F.array_sort(F.collect_set("ecuacion_normalizada")).alias("formulas"),
        F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_formulas") >= 2))


def duplicate_catalog_rows(rows: DataFrame) -> DataFrame:
    """Main-sheet rows entered more than once in a workbook (blank rows excluded)."""
    return (rows.where(~is_blank_row()).groupBy(WB, *CLEAN_COLUMNS).agg(
        F.min("row_no").alias("first_row_no"), F.count(F.lit(1)).alias("n_rows"),
        F.array_sort(F.collect_list("row_no")).alias("row_nos"))
        .where(F.col("n_rows") >= 2)
        .select(WB, "first_row_no", "n_rows", "row_nos"))


def lookup_key_fanout(levels: DataFrame, refs: DataFrame, rows: DataFrame) -> DataFrame:
    """Lookup keys listed more than once, with the clean rows they multiply."""
    lv = (levels.groupBy(WB, "nivel_asignacion").agg(F.count(F.lit(1)).alias("n_entries"))
          .where(F.col("n_entries") >= 2))
    lv_rows = rows.groupBy(WB, "nivel_asignacion").agg(F.count(F.lit(1)).alias("n_equation_rows"))
    a = lv.join(lv_rows, [WB, "nivel_asignacion"], "left").select(
        WB, F.lit("level").alias("lookup"),
        F.col("nivel_asignacion").cast("string").alias("key_value"), "n_entries",
        F.coalesce("n_equation_rows", F.lit(0).cast("bigint")).alias("n_equation_rows"))
    rf = (refs.groupBy(WB, "fuente_clave").agg(F.count(F.lit(1)).alias("n_entries"))
          .where(F.col("n_entries") >= 2))
    rf_rows = rows.groupBy(WB, "fuente_clave").agg(F.count(F.lit(1)).alias("n_equation_rows"))
    b = rf.join(rf_rows, [WB, "fuente_clave"], "left").select(
        WB, F.lit("source").alias("lookup"), F.col("fuente_clave").alias("key_value"),
        "n_entries",
        F.coalesce("n_equation_rows", F.lit(0).cast("bigint")).alias("n_equation_rows"))
    return a.unionByName(b)


def taxon_name_variants(rows: DataFrame, measurements: DataFrame) -> DataFrame:
    """Taxon names written in more than one way across catalog and measurements."""
    names = (rows.select(F.col("nombrecientifico_apg_raw").alias("name"),
                         F.lit(1).alias("c"), F.lit(0).alias("m"))
             .unionByName(measurements.select(F.col("taxon").alias("name"),
                                              F.lit(0).alias("c"), F.lit(1).alias("m")))
             .where(F.col("name").isNotNull()))
    per_spelling = names.groupBy("name").agg(F.sum("c").alias("c"), F.sum("m").alias("m"))
    return (per_spelling.groupBy(fold("name").alias("taxon_folded")).agg(
        F.count(F.lit(1)).alias("n_variants"),
        F.array_sort(F.collect_list("name")).alias("variants"),
        F.sum("c").cast("bigint").alias("n_catalog_rows"),
        F.sum("m").cast("bigint").alias("n_measurement_rows"))
        .where(F.col("n_variants") >= 2))


def umafor_state_conflicts(rows: DataFrame, current: DataFrame) -> DataFrame:
    """Management-unit codes recorded under two or more states."""
    pairs = (rows.select(squish("clave_umafor").alias("u"), fold("estado").alias("e"))
             .unionByName(current.select(squish("clave_umafor").alias("u"),
                                         fold("estado").alias("e")))
             .where(F.col("u").isNotNull() & F.col("e").isNotNull()))
    per_pair = pairs.groupBy("u", "e").agg(F.count(F.lit(1)).alias("n"))
    return (per_pair.groupBy(F.col("u").alias("clave_umafor")).agg(
        F.count(F.lit(1)).alias("n_states"),
        F.array_sort(F.collect_list("e")).alias("states"),
        F.sum("n").cast("bigint").alias("n_rows"))
        .where(F.col("n_states") >= 2))


def range_anomalies(main_rows: DataFrame) -> DataFrame:
    """Unparsed, open-ended or reversed ranges, once per main-sheet row."""
    parts = []
    for which, col in (("dbh", "dbh_range_cm_raw"), ("height", "height_range_m_raw")):
        b = range_bounds(col)
        lo, hi = b["min"], b["max"]
        anomaly = (F.when(lo.isNull() & hi.isNull(), F.lit("unparsed"))
                   .when(lo.isNull(), F.lit("open_min"))
                   .when(hi.isNull(), F.lit("open_max"))
                   .when(lo > hi, F.lit("reversed")))
        parts.append(main_rows.where(F.col(col).isNotNull()).select(
            WB, "row_no", F.lit(which).alias("which"), F.col(col).alias("range_raw"),
            anomaly.alias("anomaly")).where(F.col("anomaly").isNotNull()))
    return parts[0].unionByName(parts[1])


def source_usage_counts(catalog: DataFrame) -> DataFrame:
    """Catalog rows, distinct equations and label resolution per source key."""
    return catalog.groupBy(WB, "fuente_clave").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("ecuacion_normalizada").alias("n_equations"),
        F.max(F.col("fuente_referencia").isNotNull()).alias("resolved"))


def level_usage_counts(catalog: DataFrame) -> DataFrame:
    """Catalog rows, usable rows and description presence per level."""
    return catalog.groupBy(WB, "nivel_asignacion").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("parse_status") == STATUS_OK).alias("n_ok"),
        F.max(F.col("nivel_asignacion_desc").isNotNull()).alias("described"))


def equation_counts_by_workbook(catalog: DataFrame, info: DataFrame,
                                valid: DataFrame) -> DataFrame:
    """Per valid workbook: rows, equations, forms, unsupported and missing ones."""
    e = catalog.join(info.select("ecuacion_normalizada", "shape", "supported"),
                     "ecuacion_normalizada", "left")
    sup = F.coalesce(F.col("supported"), F.lit(False))
    counts = e.groupBy(WB).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("ecuacion_normalizada").alias("n_equations"),
        F.count_distinct(F.when(sup, F.col("shape"))).alias("n_shapes"),
        F.count_distinct(F.when(~sup & (F.col("parse_status") == STATUS_OK),
                                F.col("ecuacion_normalizada"))).alias("n_unsupported"),
        F.count_if(F.col("parse_status") == STATUS_MISSING).alias("n_missing"))
    zero = F.lit(0).cast("bigint")
    return valid.select(WB).join(counts, WB, "left").select(
        WB, *[F.coalesce(c, zero).alias(c) for c in
              ("n_rows", "n_equations", "n_shapes", "n_unsupported", "n_missing")])


def unsupported_equations(catalog: DataFrame, info: DataFrame) -> DataFrame:
    """Unsupported equations of ok catalog rows, with use counts."""
    ok = catalog.where(F.col("parse_status") == STATUS_OK)
    bad = info.where(~F.col("supported")).select("ecuacion_normalizada")
    return (ok.join(bad, "ecuacion_normalizada").groupBy("ecuacion_normalizada").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct(WB).alias("n_workbooks")))


def equation_shapes(catalog: DataFrame, info: DataFrame) -> DataFrame:
    """Supported equations with shape, coefficients and catalog use count."""
    used = catalog.groupBy("ecuacion_normalizada").agg(F.count(F.lit(1)).alias("n_rows"))
    return (info.where(F.col("supported")).join(used, "ecuacion_normalizada")
            .select("ecuacion_normalizada", "shape", "coefficients", "n_rows"))
