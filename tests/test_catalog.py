"""Catalog build invariants: ids, dimensions, CSV and Parquet round trips, layout."""

from __future__ import annotations

from collections import defaultdict

import pytest

from cells_builder import cell_frame, workbook
from xylem.operators import catalog as cat
from xylem.plans import catalog_jobs as cj
from xylem.plans.ingest import CatalogIngest
from xylem.session import new_output_dir
from xylem.sources.staging import MissingColumnsError, read_staged_csv, write_staged_csv


def _rows():
    # Made-up rows with quotes, commas, leading zeros, the text NA and accents.
    return [
        ["Durango", "0101", "13.2.1.1", "Pinus durangensis", "1", "EQ1", "Diam*Alt", "F1",
         "7.5-132.5", "NA"],
        ["Ñuble, \"Sur\"", "0102", "13.2.1.2", "Abies religiosa", "2", "EQ2", "POW(DN,2)*Ht",
         "F2", "5-", "N/A"],
        ["Durango", "101", None, "Quercus  rugosa", "x", "EQ3", None, "F9", "30-10", "-5"],
    ]


def test_ids_do_not_depend_on_partitioning(spark):
    catalog = CatalogIngest(cell_frame(spark, workbook("w1", _rows()) + workbook("w0", _rows()))).catalog
    a = {(r["workbook_id"], r["row_no"], r["fuente_referencia"]): r["equation_application_id"]
         for r in cat.assign_application_ids(catalog, n_partitions=1).collect()}
    b = {(r["workbook_id"], r["row_no"], r["fuente_referencia"]): r["equation_application_id"]
         for r in cat.assign_application_ids(catalog.repartition(7), n_partitions=5).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(1, len(a) + 1))
    assert a[("w0", 3, 'Autor, A. (2001). "Tablas de volumen"')] == 1


def test_csv_round_trip_is_lossless(spark):
    catalog = CatalogIngest(cell_frame(spark, workbook("w", _rows()))).catalog
    path = new_output_dir(spark, "test-csv") + "/csv"
    write_staged_csv(catalog, path)
    back = read_staged_csv(spark, path)
    assert [(f.name, f.dataType) for f in back.schema] == \
        [(f.name, f.dataType) for f in catalog.schema]
    assert sorted(back.collect()) == sorted(catalog.collect())
    codes = {r["clave_umafor"] for r in back.collect()}
    assert {"0101", "0102", "101"} <= codes


def test_staged_csv_missing_columns_fail(spark):
    catalog = CatalogIngest(cell_frame(spark, workbook("w", _rows()))).catalog
    path = new_output_dir(spark, "test-csv-missing") + "/csv"
    write_staged_csv(catalog.drop("parse_status", "fuente_clave"), path)
    with pytest.raises(MissingColumnsError) as err:
        read_staged_csv(spark, path)
    assert set(err.value.missing) == {"parse_status", "fuente_clave"}


def test_build_writes_all_tables(spark):
    ing = CatalogIngest(cell_frame(spark, workbook("w", _rows())))
    out = new_output_dir(spark, "test-build")
    write_staged_csv(ing.catalog, out + "/csv")
    paths = cj.build_catalog_tables(spark, out + "/csv", out + "/db", ing.levels, ing.references)
    fact = spark.read.parquet(paths[cat.FACT_TABLE])
    assert fact.count() == ing.catalog.count()
    meta = {r["key"]: r["value"] for r in spark.read.parquet(paths[cat.META_TABLE]).collect()}
    assert meta["n_equation_application"] == str(fact.count())
    assert meta["csv_path"] == out + "/csv" and len(meta["built_at"]) == 19
    levels = [r["nivel_asignacion"] for r in spark.read.parquet(paths[cat.LEVEL_TABLE]).collect()]
    assert levels == sorted(levels, key=lambda v: (v is None, v))
    problems = spark.read.parquet(paths["key_problems"]).collect()
    assert {(r["table_name"], r["key_value"]) for r in problems if r["check"] == "foreign_key"} \
        == {("fuente_clave", "F9")}


def test_no_two_clustered_files_share_a_geography(spark):
    common = ["Estado 3", "0100", "1.1.1.1", "Pinus sp", "1", "E", "diam*alt", "F1", "5-10", "2-3"]
    rows = [[f"Estado {i % 7}", f"{i:04d}", *common[2:]] for i in range(150)] + [common] * 150 + [[None, None, *common[2:]]] * 5
    catalog = cat.assign_application_ids(CatalogIngest(cell_frame(spark, workbook("w", rows))).catalog)
    path = new_output_dir(spark, "test-cluster") + "/fact"
    cat.write_clustered(catalog, path, n_files=4)
    from pyspark.sql import functions as F
    files = defaultdict(list)
    for r in spark.read.parquet(path).withColumn("f", F.input_file_name()).collect():
        files[r["f"]].append(tuple((r[c] is None, r[c]) for c in cat.GEOGRAPHY_KEY))
    assert len(files) >= 2 and sum(map(len, files.values())) == 305
    assert all(held == sorted(held, key=str) for held in files.values())
    spans = sorted(((held[0], held[-1]) for held in files.values()), key=str)
    assert all(str(before[1]) < str(after[0]) for before, after in zip(spans, spans[1:]))
