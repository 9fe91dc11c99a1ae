"""Profiling, equation-analysis and height-imputation jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xylem.functions import equations as eqn
from xylem.operators import grid, heights, measurements as ms, profiling as pf
from xylem.operators import volumes as vol
from xylem.operators.fallback import assign_by_level_fallback
from xylem.plans.ingest import CatalogIngest
from xylem.session import store
from xylem.sources import tables


def _ingest(spark: SparkSession, data_dir: str) -> CatalogIngest:
    return CatalogIngest(tables.cells(spark, data_dir))


def _info(ing: CatalogIngest) -> DataFrame:
    return eqn.equation_info(ing.catalog)


def equation_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equation keys with two or more formulas in one workbook."""
    return pf.equation_key_conflicts(_ingest(spark, data_dir).catalog)


def duplicate_catalog_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assignment rows entered more than once in a workbook."""
    return pf.duplicate_catalog_rows(_ingest(spark, data_dir).equation_rows)


def lookup_key_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup keys listed more than once per workbook."""
    ing = _ingest(spark, data_dir)
    return pf.lookup_key_fanout(ing.levels, ing.references, ing.equation_rows)


def taxon_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taxon names spelt in more than one way across catalog and measurements."""
    return pf.taxon_name_variants(_ingest(spark, data_dir).equation_rows,
                                  tables.measurements(spark, data_dir))


def umafor_state_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Management-unit codes recorded under two or more states."""
    current = ms.current_measurements(tables.measurements(spark, data_dir))
    return pf.umafor_state_conflicts(_ingest(spark, data_dir).equation_rows, current)


def range_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unparsed, open-ended or reversed applicability ranges."""
    return pf.range_anomalies(_ingest(spark, data_dir).main_rows())


def source_usage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows per source key and workbook."""
    return pf.source_usage_counts(_ingest(spark, data_dir).catalog)


def level_usage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows per level and workbook."""
    return pf.level_usage_counts(_ingest(spark, data_dir).catalog)


def equation_counts_by_workbook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid workbook: rows, equations, forms, unsupported and missing ones."""
    ing = _ingest(spark, data_dir)
    return pf.equation_counts_by_workbook(ing.catalog, _info(ing), ing.valid)


def unsupported_equations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equations outside the supported grammar, with use counts."""
    ing = _ingest(spark, data_dir)
    return pf.unsupported_equations(ing.catalog, _info(ing))


def equation_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supported equations split into shape and coefficients."""
    ing = _ingest(spark, data_dir)
    return pf.equation_shapes(ing.catalog, _info(ing))


def equation_response_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every supported catalog equation on the 160-point stand-in grid."""
    return grid.equation_response_grid(_info(_ingest(spark, data_dir)))


def equation_sanity_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equations with undefined, negative or decreasing volumes on the grid."""
    ing = _ingest(spark, data_dir)
    return grid.equation_sanity_flags(grid.equation_response_grid(_info(ing)), ing.catalog)


def impute_missing_heights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted heights for trees without one, from height-diameter curves."""
    current = ms.current_measurements(tables.measurements(spark, data_dir))
    return heights.impute_missing_heights(current)


def evaluate_with_imputed_heights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tree volumes with missing heights filled by the fitted curves."""
    current = store(ms.current_measurements(tables.measurements(spark, data_dir)).drop("measured_at", "received_at", "remarks"))
    filled = heights.with_imputed_heights(current, heights.impute_missing_heights(current))
    ev = vol.Evaluation(filled, _ingest(spark, data_dir).catalog, alt_col="alt_used", also=("imputed",))
    return ev.frame.select(*vol.EVALUATION_COLUMNS, F.col("alt_eval").alias("alt_used"), "imputed")


def assign_equation_by_level_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trees without an exact assignment given an equation from a coarser match."""
    current = ms.current_measurements(tables.measurements(spark, data_dir))
    return assign_by_level_fallback(current, _ingest(spark, data_dir).catalog)
