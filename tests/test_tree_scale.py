"""Steps over all trees: how often they shuffle, sort or read them.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from cells_builder import cell_frame, workbook
from xylem.operators import  measurements as ms, volumes as vol
from xylem.plans.ingest import CatalogIngest
from xylem.session import new_output_dir
from xylem.streaming import jobs

KEYS = ["Durango", "0101", "13.2.1.1", "Pinus dura"]


def trees(spark, *alts):
    at = dt.datetime(2020, 1, 1)
    return spark.createDataFrame([(i, "w", 1, i, *KEYS, 10.0 + i, alt, at, at, None) for i, alt in enumerate(alts)],
                                 ms.MEASUREMENT_SCHEMA)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def table(spark):
    rows = [[*keys, "1", "E", equation, "F1", "5-50", "2-40"] for keys, equation in (
        (KEYS, "diam"), (KEYS, "2 * diam"), ([*KEYS[:2], "9.9.9.9", KEYS[3]], "diam"), ([*KEYS[:3], "Pinus alta"], "diam"))]
    return vol.EquationTable(CatalogIngest(cell_frame(spark, workbook("w", rows))).catalog)


def test_values_of_a_version_are_shuffled_once(spark):
    current = ms.current_measurements(trees(spark, 5.0, None))
    assert "min_by" not in plan(current) and sorted(current.collect()) == sorted(trees(spark, 5.0, None).collect())


def test_versions_are_sorted_only_after_their_shuffle(spark):
    before_shuffle = plan(ms.current_measurements(trees(spark, 5.0))).rpartition("Exchange")[2]
    assert before_shuffle and "Sort" not in before_shuffle


def test_reports_per_tree_need_no_shuffle_after_the_match(spark, table):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        frame = vol.Evaluation(ms.current_measurements(trees(spark, 5.0)), table).frame
        for report in (vol.tree_volume_choice, vol.compare_equations_at_tree):
            assert plan(report(frame)).count("Exchange") == plan(frame).count("Exchange")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_intake_alone_does_not_read_stored_versions(spark, monkeypatch):
    job = jobs.MeasurementStream(spark, new_output_dir(spark, "test-intake"))
    with monkeypatch.context() as patch:
        patch.setattr(jobs, "read_current", None)
        job.process_batch(trees(spark, 5.0), 0)
        job.process_batch(trees(spark, 5.0, 6.0), 1)
    assert job.accepted().count() == 2 and job.volume_totals().isEmpty()


def test_totals_store_only_records_that_arrive_again(spark, table, monkeypatch):
    sizes, real = [], jobs.store
    monkeypatch.setattr(jobs, "store", lambda df: (out := real(df), sizes.append(out.count()))[0])
    job = jobs.MeasurementStream(spark, new_output_dir(spark, "test-totals-once"))
    job.equations = table
    job.process_batch(trees(spark, 5.0), 0)
    job.process_batch(trees(spark, 5.0, 6.0), 1)
    assert sizes == [0, 1] and job.accepted().count() == 2


def test_intake_alone_adds_rows_as_they_arrive(spark, monkeypatch):
    job = jobs.MeasurementStream(spark, new_output_dir(spark, "test-intake-plain"))
    with monkeypatch.context() as patch:
        patch.setattr(ms, "current_measurements", None)
        job.process_batch(trees(spark, 5.0).union(trees(spark, 5.0)), 0)
    assert job.accepted().count() == 1
