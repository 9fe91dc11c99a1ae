"""Named jobs over a data folder holding the input tables.

Each function takes ``(spark, data_dir)``, reads ``workbook_cells``,
``workbook_files`` and/or ``tree_measurements`` from that folder and returns
the job's result as a DataFrame.  Jobs that write tables put them in a fresh
folder under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xylem.functions.text import parse_level, squish
from xylem.operators import clean, measurements as ms, volumes as vol
from xylem.plans.ingest import CatalogIngest, run_ingest
from xylem.session import new_output_dir
from xylem.sources import tables
from xylem.sources.cells import sheet_table as _sheet_table
from xylem.sources.staging import read_staged_csv


def _ingest(spark: SparkSession, data_dir: str) -> CatalogIngest:
    return CatalogIngest(tables.cells(spark, data_dir))


# --------------------------------------------------------------------- ingest

def workbook_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cell of the three read sheets, trimmed, blanks as null."""
    return _ingest(spark, data_dir).scanned


def sheet_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each read sheet as rows with columns c1..c11."""
    return _sheet_table(_ingest(spark, data_dir).scanned)


def squish_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-null scanned cell with its squished text."""
    s = _ingest(spark, data_dir).scanned
    return s.where(F.col("value").isNotNull()).select(
        "workbook_id", "sheet", "row_no", "col_no", squish("value").alias("value_squished"))


def validate_workbook_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per workbook, every layout problem that rejects it."""
    return _ingest(spark, data_dir).problems


def reconstruct_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One header name per main-sheet column of well-formed main sheets."""
    return _ingest(spark, data_dir).layout.reconstruct_headers()


def drop_empty_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level-sheet columns holding data, with their header text."""
    return _ingest(spark, data_dir).layout.drop_empty_columns()


def detect_lookup_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per workbook: level, description, key and label columns of the lookups."""
    return _ingest(spark, data_dir).layout.detected


def pick_description_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per workbook: the most text-like description column and its score."""
    return _ingest(spark, data_dir).layout.picked


def clean_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assignment-level lookups of valid workbooks."""
    return _ingest(spark, data_dir).levels


def clean_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source lookups of valid workbooks."""
    return _ingest(spark, data_dir).references


def clean_equation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main-sheet rows of valid workbooks mapped by position and typed."""
    return _ingest(spark, data_dir).equation_rows


def normalize_equation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw equation with its canonical form."""
    from xylem.functions.text import normalize_equation as norm
    rows = _ingest(spark, data_dir).equation_rows
    return (rows.select("ecuacion_raw").where(F.col("ecuacion_raw").isNotNull()).distinct()
            .select("ecuacion_raw", norm("ecuacion_raw").alias("ecuacion_normalizada")))


def to_numpy_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct canonical equation with its array-library call form."""
    from xylem.functions.text import to_numpy_expression as tonp
    norm = normalize_equation(spark, data_dir).select("ecuacion_normalizada").distinct()
    return norm.select("ecuacion_normalizada",
                       tonp("ecuacion_normalizada").alias("ecuacion_numpy"))


def parse_applicability_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct range text with its parsed bounds."""
    from xylem.functions.text import range_bounds
    rows = _ingest(spark, data_dir).equation_rows
    texts = (rows.select(F.col("dbh_range_cm_raw").alias("range_raw"))
             .unionByName(rows.select(F.col("height_range_m_raw").alias("range_raw")))
             .where(F.col("range_raw").isNotNull()).distinct())
    return texts.select("range_raw", range_bounds("range_raw").alias("b")).select(
        "range_raw", F.col("b.min").alias("range_min"), F.col("b.max").alias("range_max"))


def join_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows with the level description of the same workbook."""
    ing = _ingest(spark, data_dir)
    return clean.join_levels(ing.equation_rows, ing.levels)


def join_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows with the source label of the same workbook."""
    ing = _ingest(spark, data_dir)
    return clean.join_references(ing.equation_rows, ing.references)


def ingest_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid workbook: lookup, joined, missing, dropped and written counts."""
    return _ingest(spark, data_dir).diagnostics


def ingest_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """All delivered workbooks as one clean equation catalog.

    Writes the staged CSV, the problems of rejected workbooks and the
    diagnostics, and returns the CSV read back.
    """
    paths = run_ingest(spark, tables.cells(spark, data_dir), new_output_dir(spark, "ingest"))
    return read_staged_csv(spark, paths["csv"])


def usable_equations_by_state_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state and level description: rows, usable rows and diameter span."""
    cat = _ingest(spark, data_dir).catalog
    return cat.groupBy("estado", "nivel_asignacion_desc").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("parse_status") == clean.STATUS_OK).alias("n_ok"),
        F.min("dbh_min_cm").alias("min_dbh_cm"),
        F.max("dbh_max_cm").alias("max_dbh_cm"))


# --------------------------------------------------------------- measurements

def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return ms.current_measurements(tables.measurements(spark, data_dir))


def current_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of every measurement record, merged into a stored table."""
    return ms.store_current(tables.measurements(spark, data_dir), new_output_dir(spark, "current"))


def intake_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current records that pass intake validation, stored beside those in quarantine."""
    accepted, _ = ms.store_intake(tables.measurements(spark, data_dir), new_output_dir(spark, "intake"))
    return accepted


def quarantined_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current records that fail intake validation, with every reason."""
    return ms.quarantined_measurements(_current(spark, data_dir))


def duplicate_measurement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records received more than once, as copies or corrected versions."""
    return ms.duplicate_measurement_report(tables.measurements(spark, data_dir))


def late_measurements_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of measurement: late arrivals and the longest delay."""
    return ms.late_measurements_report(_current(spark, data_dir))


def approx_distinct_plots_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state: records and an estimate of distinct plots."""
    return vol.approx_distinct_plots_by_state(_current(spark, data_dir))


# ------------------------------------------------------------------- volumes

def _evaluation(spark: SparkSession, data_dir: str) -> vol.Evaluation:
    return vol.Evaluation(_current(spark, data_dir), _ingest(spark, data_dir).catalog)


def evaluate_tree_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current tree evaluated with each catalog equation assigned to it."""
    return _evaluation(spark, data_dir).result()


def tree_volume_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """One volume per tree, from the most specific evaluable assignment."""
    return vol.tree_volume_choice(_evaluation(spark, data_dir).frame)


def volume_by_plot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chosen tree volumes totalled per sample plot."""
    current = _current(spark, data_dir)
    ev = vol.Evaluation(current, _ingest(spark, data_dir).catalog)
    return vol.volume_by_plot(current, vol.tree_volume_choice(ev.frame))


def volume_by_state_taxon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chosen tree volumes totalled and averaged per state and taxon."""
    return vol.volume_by_state_taxon(tree_volume_choice(spark, data_dir))


def top_taxa_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state, the five taxa with the largest total volume."""
    return vol.top_taxa_by_volume(volume_by_state_taxon(spark, data_dir), k=5)


def compare_equations_at_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disagreement between the volumes of different equations for one tree."""
    return vol.compare_equations_at_tree(_evaluation(spark, data_dir).frame)


def measurement_equation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state: trees with a matching equation and with an evaluable one."""
    return vol.measurement_equation_coverage(_evaluation(spark, data_dir).frame)


def trees_without_equation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of trees that match no catalog row."""
    ing = _ingest(spark, data_dir)
    ev = vol.Evaluation(_current(spark, data_dir), ing.catalog)
    return vol.trees_without_equation(ev.frame, ing.catalog)


def out_of_range_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tree-equation pairs outside the equation's applicability ranges."""
    return vol.out_of_range_trees(_evaluation(spark, data_dir).frame)


def approx_volume_quantiles_by_taxon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per taxon: approximate median and 90th percentile of chosen volume."""
    return vol.approx_volume_quantiles_by_taxon(tree_volume_choice(spark, data_dir))


def approx_diameter_quantiles_by_equation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalog row: diameters of the trees it serves against its stated range."""
    return vol.approx_diameter_quantiles_by_equation(_evaluation(spark, data_dir).frame)


__all__ = [n for n in dir() if not n.startswith("_") and n not in (
    "DataFrame", "SparkSession", "F", "parse_level", "squish", "clean", "ms", "vol",
    "CatalogIngest", "run_ingest", "new_output_dir", "read_staged_csv", "tables", "annotations")]
