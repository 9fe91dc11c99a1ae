"""Reports on trees and equations, on one small catalog worked by hand."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cells_builder import cell_frame, workbook
from xylem.functions.equations import equation_info
from xylem.operators import grid, measurements as ms, profiling as pf, volumes as vol
from xylem.operators.spellings import harmonized_catalog
from xylem.operators.volume_tables import fit_volume_tables
from xylem.plans import catalog_jobs as cj, profile_jobs as pj, queries
from xylem.plans.ingest import CatalogIngest
from xylem.session import new_output_dir
from xylem.sources import tables
from xylem.sources.staging import write_staged_csv

PINE = ["Durango", "0101", "13.2.1.1", "Pinus dura"]


def row(keys, level, equation, dbh, source="F1"):
    return [*keys, level, "EQ", equation, source, dbh, "2-60"]


ROWS = [row(PINE, "1", "diam", "5-25"), row(PINE, "2", "2 * diam", "5-100"),                       # rows 3, 4
        row([*PINE[:3], "Abies alta"], "1", "log(diam)", "5-25"),                                  # 5
        row(["Jalisco", "0200", "9.9.9.9", "Quercus"], "1", "alt - 30", "5-25", source="F2"),      # 6
        row(PINE, "3", None, "5-100", source="F2")]                                                # 7


def tree(record, keys=PINE, diam=10.0, alt=20.0):
    at = dt.datetime(2020, 1, 1)
    return (record, "w", record // 3, 1, *keys, diam, alt, at, at, None)


@pytest.fixture(scope="module")
def ingest(spark):
    return CatalogIngest(cell_frame(spark, workbook("w", ROWS)))


@pytest.fixture(scope="module")
def current(spark):
    return spark.createDataFrame([
        tree(1), tree(2, diam=30.0), tree(3, [*PINE[:3], "Abies alta"]), tree(4, ["Jalisco", "0200", "9.9.9.9", "Quercus"], alt=50.0),
        tree(5, [*PINE[:3], "Pinus other"]), tree(6, diam=40.0, alt=None)], ms.MEASUREMENT_SCHEMA)


@pytest.fixture(scope="module")
def frame(current, ingest):
    return vol.Evaluation(current, ingest.catalog).frame


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_reports_on_trees(current, ingest, frame):
    choice = vol.tree_volume_choice(frame)
    assert rows(vol.compare_equations_at_tree(frame)) == [(1, 2, 10.0, 20.0, 2.0), (2, 2, 30.0, 60.0, 2.0)]
    assert rows(vol.measurement_equation_coverage(frame)) == [("Durango", 5, 4, 2, 0.8), ("Jalisco", 1, 1, 1, 1.0)]
    assert rows(vol.trees_without_equation(frame, ingest.catalog)) == [("w", *PINE[:3], "Pinus other", 1, False)]
    assert rows(vol.out_of_range_trees(frame)) == [(2, 3, 30.0, 20.0, False, True, False, False)]
    assert rows(vol.top_taxa_by_volume(vol.volume_by_state_taxon(choice), k=1)) == [
        ("Durango", 1, "Pinus dura", 40.0), ("Jalisco", 1, "Quercus", 20.0)]
    assert rows(vol.approx_volume_quantiles_by_taxon(choice)) == [("Pinus dura", 2, 10.0, 30.0), ("Quercus", 1, 20.0, 20.0)]
    assert rows(vol.approx_distinct_plots_by_state(current)) == [("Durango", 5, 3), ("Jalisco", 1, 1)]
    served = {r.row_no: r for r in vol.approx_diameter_quantiles_by_equation(frame).collect()}
    assert (served[3].n_trees, served[3].p05_diam_cm, served[3].p95_diam_cm) == (3, 10.0, 40.0)
    assert served[3].share_in_range == pytest.approx(1 / 3) and served[4].share_in_range == 1


def test_reports_on_equations(ingest):
    info = equation_info(ingest.catalog)
    assert rows(pf.equation_counts_by_workbook(ingest.catalog, info, ingest.valid)) == [("w", 5, 4, 3, 1, 1)]
    assert rows(pf.unsupported_equations(ingest.catalog, info)) == [("log(diam)", 1, 1)]
    points = grid.equation_response_grid(info)
    assert points.count() == 3 * 160 and points.where("ecuacion_normalizada = '2 * diam' and volume_m3 <> 2 * diam").isEmpty()
    flags = {r[0]: tuple(r)[1:] for r in grid.equation_sanity_flags(points, ingest.catalog).collect()}
    assert flags["alt - 30"] == (0, 5 * 20, False, 10.0, 1) and flags["diam"] == (0, 0, False, 100.0, 1)


def test_lookups_read_a_published_catalog(spark, ingest):
    out = new_output_dir(spark, "test-lookups")
    write_staged_csv(ingest.catalog, f"{out}/csv")
    cj.build_catalog_tables(spark, f"{out}/csv", f"{out}/db")

    def found(lookup, *values):
        return sorted(r.row_no for r in lookup(spark, "no data folder", *values, catalog=f"{out}/db").collect())

    assert found(cj.lookup_equations_by_taxon, " Pinus  dura ") == [3, 4, 7] and found(cj.lookup_equations_by_taxon, "pinus dura") == []
    assert found(cj.lookup_equations_by_geography, "Durango", "01") == [3, 4, 5, 7]
    assert found(cj.lookup_equations_by_geography, "Durango", "1") == found(cj.lookup_equations_by_geography, "Durango", None, "9.9.9.9") == []
    assert found(cj.lookup_equations_by_source, "F2") == [6, 7] and found(cj.lookup_equations_by_level, 1) == [3, 5, 6]


def test_volume_tables_recover_the_curve(spark):
    rows = [(i, "Durango", "Pinus", 0.5 * i ** 2.0, i != 30) for i in range(10, 31)] + [
        (i, "Durango", "Few", 1.0 * i, True) for i in range(40, 49)] + [(i, "Durango", "Constant", 3.0, True) for i in range(50, 65)]
    choice = spark.createDataFrame(rows, "record_id long, estado string, taxon string, volume_m3 double, in_range boolean")
    current = choice.select("record_id", F.col("record_id").cast("double").alias("diam_cm"))
    fitted = fit_volume_tables(choice, current).collect()
    assert [(r.taxon, r.n_fit, r.min_diam_cm, r.max_diam_cm) for r in fitted] == [("Pinus", 20, 10.0, 29.0)]
    assert (fitted[0].a, fitted[0].b, fitted[0].r2) == pytest.approx((math.log(0.5), 2.0, 1.0))


def test_catalog_keys_get_one_spelling(spark):
    texts = [["DURANGO", "101", "13.2.1.1.", "pinus dura"], PINE, [*PINE[:3], "PINUS DURA"], ["Jalisco", None, None, "Abies"]]
    catalog = CatalogIngest(cell_frame(spark, workbook("w", [row(k, "1", "diam", "5-25") for k in texts]))).catalog
    catalog = catalog.withColumn("file_name", F.lit("a"))
    once, replaced = harmonized_catalog(catalog.unionAll(catalog))
    got = {r.row_no: (r.estado, r.clave_umafor, r.cveecon4, r.nombrecientifico_apg_raw, r.n_changed) for r in once.collect()}
    taxon = "PINUS DURA"        # three spellings with one row each: the first in byte order
    assert got == {3: (*PINE[:3], taxon, 4), 4: (*PINE[:3], taxon, 1), 5: (*PINE[:3], taxon, 0), 6: ("Jalisco", None, None, "Abies", 0)}
    assert replaced.count() == 5
    again, _ = harmonized_catalog(once.drop("n_changed"))
    assert again.where("n_changed > 0").isEmpty()


def test_volumes_use_predicted_heights_only_where_none_was_measured(spark, sf0001):
    measured = {r.record_id: r.alt_m for r in ms.current_measurements(tables.measurements(spark, sf0001)).collect()}
    predicted = {r.record_id: r.alt_pred_m for r in pj.impute_missing_heights(spark, sf0001).collect()}
    got = pj.evaluate_with_imputed_heights(spark, sf0001).collect()
    assert {r.imputed for r in got} == {True, False}
    for r in got:
        assert r.imputed == (measured[r.record_id] is None and predicted.get(r.record_id) is not None)
        if r.imputed:
            assert r.alt_used == pytest.approx(predicted[r.record_id])
    plain = queries.evaluate_tree_volumes(spark, sf0001).select(*vol.EVALUATION_COLUMNS).collect()
    assert (Counter(str(tuple(r)) for r in plain if measured[r.record_id] is not None)
            == Counter(str(tuple(r)[:len(vol.EVALUATION_COLUMNS)]) for r in got if measured[r.record_id] is not None))
