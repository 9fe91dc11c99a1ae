"""Stream intake ends where batch intake ends, across stops, restarts and corrections."""

from __future__ import annotations

import datetime as dt

import pytest

from cells_builder import cell_frame, workbook
from xylem.operators import measurements as ms
from xylem.operators import volumes as vol
from xylem.plans.ingest import CatalogIngest
from xylem.session import new_output_dir
from xylem.streaming.jobs import MeasurementStream, WorkbookStream


def _t(day, hour=0):
    return dt.datetime(2020, 1, 1) + dt.timedelta(days=day, hours=hour)


def _rows():
    # Made-up field records: a correction received later, an exact repeat, a
    # record received years late, one failing intake and a correction that
    # cures it.
    base = ("w", 10, 1, "Durango", "0101", "13.2.1.1", "Pinus durangensis")
    r = []
    r.append((1,) + base[:2] + (1,) + base[3:] + (30.0, 20.0, _t(0), _t(1), None))
    r.append((1,) + base[:2] + (1,) + base[3:] + (31.0, 20.0, _t(0), _t(40), "corregido"))
    r.append((2,) + base[:2] + (2,) + base[3:] + (25.0, None, _t(0), _t(2), None))
    r.append((2,) + base[:2] + (2,) + base[3:] + (25.0, None, _t(0), _t(2), None))
    r.append((3,) + base[:2] + (3,) + base[3:] + (-4.0, 10.0, _t(0), _t(3), None))
    r.append((3,) + base[:2] + (3,) + base[3:] + (14.0, 10.0, _t(0), _t(900), None))
    r.append((4, None) + base[1:2] + (4,) + base[3:] + (20.0, 15.0, _t(0), _t(4), None))
    r.append((5,) + base[:2] + (5,) + base[3:6] + ("Abies religiosa", 22.0, 18.0, _t(1), _t(1000),
                                                  None))
    return r


ROW_SCHEMA = ms.MEASUREMENT_SCHEMA


def _write_batches(spark, folder, rows, groups):
    for i, idx in enumerate(groups):
        spark.createDataFrame([rows[j] for j in idx], ROW_SCHEMA).coalesce(1) \
            .write.mode("overwrite").parquet(f"{folder}/part={i:03d}")


def test_stream_matches_batch_after_restart(spark):
    rows = _rows()
    out = new_output_dir(spark, "test-stream")
    arrivals = f"{out}/arrivals"
    catalog = CatalogIngest(cell_frame(spark, workbook("w", [
        ["Durango", "0101", "13.2.1.1", "Pinus durangensis", "1", "E1", "0.0001*Diam*Diam*Alt",
         "F1", "5-50", "2-40"]]))).catalog
    job = MeasurementStream(spark, f"{out}/tables", catalog=catalog, max_additions=2)
    ckpt = f"{out}/checkpoint"

    def run():
        src = (spark.readStream.schema(ROW_SCHEMA).option("maxFilesPerTrigger", 1)
               .option("recursiveFileLookup", "true").parquet(arrivals))
        job.start(src, ckpt).awaitTermination()

    _write_batches(spark, arrivals, rows, [[0, 2], [3, 4]])
    run()
    first_accepted = {r["record_id"] for r in job.accepted().collect()}
    assert first_accepted == {1, 2}
    _write_batches(spark, arrivals, rows, [[0, 2], [3, 4], [1, 5, 6], [7], [3]])
    run()

    all_rows = spark.createDataFrame(rows, ROW_SCHEMA)
    current = ms.current_measurements(all_rows)
    want_acc = sorted(ms.accepted_measurements(current).collect())
    want_q = sorted(ms.quarantined_measurements(current).collect())
    assert sorted(job.accepted().collect()) == want_acc
    assert sorted(job.quarantined().collect()) == want_q
    assert {r["record_id"] for r in want_acc} == {1, 2, 3, 5}
    assert [r["reasons"] for r in want_q] == [["missing_workbook"]]
    # The correction of record 1 replaced its first version.
    assert [r["diam_cm"] for r in want_acc if r["record_id"] == 1] == [31.0]

    ev = vol.Evaluation(current, catalog)
    want_totals = sorted(vol.volume_by_state_taxon(vol.tree_volume_choice(ev.frame)).collect())
    got_totals = sorted(job.volume_totals().collect())
    assert [(r["estado"], r["taxon"], r["n_trees"]) for r in got_totals] == \
        [(r["estado"], r["taxon"], r["n_trees"]) for r in want_totals]
    for g, w in zip(got_totals, want_totals):
        assert abs(g["total_volume_m3"] - w["total_volume_m3"]) < 1e-9


def test_catalog_rows_are_not_broadcast_to_pick_those_in_force(spark):
    row = ["Durango", "0101", "13.2.1.1", "Pinus durangensis", "1", "E1", "diam", "F1", "5-50", "2-40"]
    job = WorkbookStream(spark, cell_frame(spark, workbook("w1", [row])), new_output_dir(spark, "test-published"))
    job.receive(spark.createDataFrame([("w1", "a", _t(1), "w1")],
                                      "workbook_id string, file_name string, received_at timestamp, content_sha256 string"))
    published = job.published()
    plan = published._jdf.queryExecution().executedPlan().toString()
    assert "BuildRight" in plan and "BuildLeft" not in plan and published.count() == 1
