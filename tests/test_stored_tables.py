"""Tables that jobs write: merging, crashes, sizes, and input without lineage columns."""

from __future__ import annotations

import datetime as dt

import pytest

from cells_builder import cell_frame, workbook
from xylem.operators import clean, joins, measurements as ms, volumes as vol
from xylem.plans import catalog_jobs as cj
from xylem.plans.ingest import CatalogIngest, run_ingest
from xylem.session import new_output_dir
from xylem.sources import tables
from xylem.sources.staging import read_staged_csv, write_staged_csv
from xylem.streaming.jobs import WorkbookStream

VOLUME = "exp(-10.01137401 + 1.97688779*ln(diam) + 1.02860759*ln(alt))"
ROW = ["Durango", "0101", "13.2.1.1", "Pinus durangensis", "1", "EQ1", VOLUME, "F1", "7.5-132.5", "5-40"]


def tree(record, diam, alt=20.0, day=1, taxon="Pinus durangensis", plot=1):
    at = dt.datetime(2020, 1, day)
    return (record, "w", plot, record, "Durango", "0101", "13.2.1.1", taxon, diam, alt, at, at, None)


def trees(spark, *rows):
    return spark.createDataFrame(list(rows), ms.MEASUREMENT_SCHEMA)


def test_intake_merges_and_moves_corrected_records(spark):
    out = new_output_dir(spark, "test-intake")
    ms.store_intake(trees(spark, tree(1, 30.0), tree(2, -1.0), tree(3, 10.0, day=5)), out)
    accepted, held = ms.store_intake(trees(spark, tree(1, None, day=2), tree(2, 8.0, day=2), tree(3, 9.0, day=4)), out)
    assert {(r.record_id, r.diam_cm) for r in accepted.collect()} == {(2, 8.0), (3, 10.0)}
    assert [(r.record_id, r.reasons) for r in held.collect()] == [(1, ["bad_diameter"])]


def test_an_older_delivery_never_replaces_a_newer_one(spark):
    second = [*ROW[:5], "EQ2", *ROW[6:]]
    cells = cell_frame(spark, workbook("new", [ROW]) + workbook("old", [second, second]) + workbook("other", [ROW])
                       + workbook("bad", [ROW], level_rows=False) + workbook("worse", [ROW], level_rows=False))
    store = WorkbookStream(spark, cells, new_output_dir(spark, "test-published"))

    def deliver(*lines):
        store.receive(spark.createDataFrame([(w, f, dt.datetime(2021, 1, day), 1, w, [], None, None)
                                             for w, f, day in lines], tables.FILES_SCHEMA))
        return sorted((r.file_name, r.workbook_id) for r in store.published().collect())

    assert deliver(("new", "a", 20), ("bad", "a", 25)) == [("a", "new")]
    assert deliver(("old", "a", 5), ("other", "b", 1), ("worse", "b", 2)) == [("a", "new"), ("b", "other")]
    assert {r.workbook_id for r in store.rejected().collect()} == {"bad", "worse"}


def test_ingest_writes_csv_and_export_writes_sizes(spark):
    out = new_output_dir(spark, "test-ingest")
    paths = run_ingest(spark, cell_frame(spark, workbook("w", [ROW]) + workbook("bad", [ROW], level_rows=False)), out)
    assert [r.workbook_id for r in read_staged_csv(spark, paths["csv"]).collect()] == ["w"]
    assert {r.workbook_id for r in spark.read.parquet(paths["problems"]).collect()} == {"bad"}
    cj.export_parquet_copies(spark, paths["csv"], out)
    sizes = {r.dataset: r.bytes for r in spark.read.parquet(f"{out}/sizes").collect()}
    assert set(sizes) == {"csv", "parquet_snappy", "parquet_zstd"} and min(sizes.values()) > 0


def test_staged_csv_without_lineage_builds(spark):
    catalog = CatalogIngest(cell_frame(spark, workbook("w", [ROW, ROW]))).catalog
    out = new_output_dir(spark, "test-lineage")
    write_staged_csv(catalog.drop("workbook_id", "row_no").coalesce(1), f"{out}/csv")
    fact = spark.read.parquet(cj.build_catalog_tables(spark, f"{out}/csv", f"{out}/db")["equation_application"])
    assert sorted((r.equation_application_id, r.workbook_id, r.row_no) for r in fact.collect()) == [
        (1, "staged", 1), (2, "staged", 2)]


def test_a_hot_workbook_is_dealt_over_tasks_past_the_broadcast_bound(spark, monkeypatch):
    ing = CatalogIngest(cell_frame(spark, workbook("w", [ROW] * 40)))
    expected = sorted(map(str, ing.rows.collect()))
    monkeypatch.setattr(joins, "BROADCAST_MAX_ROWS", 0)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = clean.sheet_rows(ing.scanned, ing.layout.valid_choice)
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(str, rows.collect())) == expected
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    keys = [line.split("hashpartitioning(")[1] for line in plan.splitlines() if "hashpartitioning(" in line]
    assert any(k.startswith("workbook_id") and "sheet" in k and "row_no" in k for k in keys)


def test_volumes_of_a_hand_worked_case(spark):
    second = [*ROW[:4], "2", "EQ2", "potencia(diam, 2) * alt / 10000", *ROW[7:]]
    log = [*ROW[:3], "Abies religiosa", "1", "EQ3", "log(diam)", *ROW[7:]]
    catalog = CatalogIngest(cell_frame(spark, workbook("w", [ROW, second, log]))).catalog
    current = trees(spark, tree(1, 30.0), tree(2, 200.0, plot=2), tree(3, 30.0, taxon="Abies religiosa"),
                    tree(4, 30.0, taxon="Quercus"), tree(5, 30.0, alt=None))
    frame = vol.Evaluation(current, catalog).frame
    got = {(r.record_id, r.row_no): r for r in frame.collect()}
    assert got[1, 3].volume_m3 == pytest.approx(0.8137065508) and got[1, 4].volume_m3 == pytest.approx(1.8)
    assert got[1, 3].in_range and not got[2, 3].in_range
    assert {k: r.eval_status for k, r in got.items() if r.eval_status != "ok"} == {
        (3, 5): "unsupported", (4, None): "no_equation", (5, 3): "domain_error", (5, 4): "domain_error"}
    plots = {r.plot_id: r for r in vol.volume_by_plot(current, vol.tree_volume_choice(frame)).collect()}
    assert (plots[1].n_trees, plots[1].n_with_volume) == (4, 1)
    assert plots[1].total_volume_m3 == pytest.approx(0.8137065508)
