"""Stranded trees, plot estimates, volume changes, fallback errors and merged sources, against plain versions."""

from __future__ import annotations

import random
from statistics import mean

import pytest
from pyspark.sql import functions as F
from test_tree_jobs import  trees
from xylem.operators.source_identity import merge_sources
from xylem.plans import delivery_jobs as dj
from xylem.plans.ingest import CatalogIngest
from xylem.sources import tables


def test_labels_of_one_source_are_merged(spark):
    references = spark.createDataFrame([
        ("a", 1, "F1", "Pérez, J. (1999)"), ("a", 2, "F1", "Other work"), ("a", 3, "F2", "PÉREZ J 1999"), ("b", 1, "F1", "pérez j. 1999"),
        ("b", 2, "F3", "Perez J 1999"), ("b", 3, "F4", " - "), ("b", 4, "F5", None)],
        "workbook_id string, row_no long, fuente_clave string, fuente_referencia string")
    used = spark.createDataFrame([("a", 3, "F1"), ("a", 4, "F2"), ("a", 5, "f1"), ("b", 3, "F1"), ("b", 4, "F4"), ("b", 5, None)],
                                 "workbook_id string, row_no long, fuente_clave string")
    sources, keys = merge_sources(references, used)
    assert {tuple(r) for r in sources.collect()} == {
        ("PÉREZ J 1999", 3, 2, 3), ("Other work", 1, 1, 1), ("Perez J 1999", 1, 1, 0)}
    assert {tuple(r) for r in keys.collect()} == {
        ("a", "F1", "PÉREZ J 1999"), ("a", "F1", "Other work"), ("a", "F2", "PÉREZ J 1999"), ("b", "F1", "PÉREZ J 1999"),
        ("b", "F3", "Perez J 1999")}


def test_an_unchanged_delivery_adds_no_source(spark, sf0001):
    ingest = CatalogIngest(tables.cells(spark, sf0001))
    again = ingest.references.withColumn("workbook_id", F.concat("workbook_id", F.lit("-again")))
    once, twice = (merge_sources(r, ingest.main_rows())[0] for r in (ingest.references, ingest.references.unionAll(again)))
    assert once.count() == twice.count() > 0
    assert dj.merge_source_references(spark, sf0001).count() == once.count()
