"""Repairing, screening, valuing and revaluing trees, against small cases worked in Python."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from cells_builder import cell_frame, workbook
from xylem.operators import deliveries as dv, equation_library as lib, measurements as ms
from xylem.functions.equations import equation_info
from xylem.operators.clean import CLEAN_COLUMNS
from xylem.plans import delivery_jobs as dj
from xylem.plans.ingest import CatalogIngest


def row(equation, taxon="Pinus dura", estado="Durango", unit="0101", eco="13.2.1.1", level="1", dbh="5-100"):
    return [estado, unit, eco, taxon, level, "EQ", equation, "F1", dbh, "2-60"]


def tree(record, taxon="Pinus dura", estado="Durango", unit="0101", eco="13.2.1.1", diam=10.0, alt=20.0, wb="w"):
    at = dt.datetime(2020, 1, 1)
    return (record, wb, record % 3, 1, estado, unit, eco, taxon, diam, alt, at, at, None)


def trees(spark, rows):
    return spark.createDataFrame(rows, ms.MEASUREMENT_SCHEMA)


def day(n):
    return dt.datetime(2021, 1, n)


LOG = "workbook_id string, file_name string, received_at timestamp, content_sha256 string, is_valid boolean"


def test_history_has_a_row_for_each_unbroken_run(spark):
    kept, gone, back = row("diam"), row("alt"), row("diam * alt")
    catalog = CatalogIngest(cell_frame(spark, workbook("w1", [kept, gone, back, back]) + workbook("w2", [kept])
                                       + workbook("w3", [kept, back]) + workbook("x1", [gone]))).catalog
    log = spark.createDataFrame([("w1", "a", day(1), "", True), ("w2", "a", day(3), "", True), ("bad", "a", day(2), "", False),
                                 ("w3", "a", day(5), "", True), ("x1", "b", day(4), "", True)], LOG)
    got = {(r.file_name, r.ecuacion_raw, r.from_workbook_id, r.valid_from, r.to_workbook_id, r.valid_to)
           for r in dv.change_history(catalog, log).collect()}
    assert got == {("a", "diam", "w1", day(1), None, None), ("a", "alt", "w1", day(1), "w2", day(3)),
                   ("a", "diam * alt", "w1", day(1), "w2", day(3)), ("a", "diam * alt", "w3", day(5), None, None),
                   ("b", "alt", "x1", day(4), None, None)}


def test_open_history_rows_are_the_published_catalog(spark, sf0001):
    columns = ["file_name", *CLEAN_COLUMNS]
    open_rows = dj.catalog_change_history(spark, sf0001).where("to_workbook_id is null").select(*columns).collect()
    published = set(dj.upsert_catalog_by_file(spark, sf0001).select(*columns).collect())
    assert len(open_rows) == len(published) > 0 and set(open_rows) == published


def test_library_joins_spellings_of_one_equation(spark):
    texts = ["2.50*raiz(diam)", "2.5 * SQRT( Diam )", "02.5*sqrt(diam)", "sqrt(diam)*2.5", "2.51*sqrt(diam)", "log(diam)",
             "potencia(dap, 2.0)", "pow(diam,2)", None]
    rows = CatalogIngest(cell_frame(spark, workbook("w", [row(t, dbh=f"{i + 1}-50") for i, t in enumerate(texts)]))).catalog
    rows = rows.withColumn("file_name", F.lit("a"))
    # A repeated lookup key repeats catalog rows, which count once.
    got = {r.equation: tuple(r)[1:] for r in lib.build_equation_library(rows.unionAll(rows), equation_info(rows)).collect()}
    assert got == {"02.5*sqrt(diam)": (3, 1, 1, 3, 1.0, 50.0), "sqrt(diam)*2.5": (1, 1, 1, 1, 4.0, 50.0),
                   "2.51*sqrt(diam)": (1, 1, 1, 1, 5.0, 50.0), "potencia(diam, 2.0)": (2, 1, 1, 2, 7.0, 50.0)}
