"""Physical plans: filters reach the Parquet scans and columns are pruned."""

from __future__ import annotations

import contextlib
import io
import os

from xylem.operators import catalog as cat
from xylem.plans import queries
from xylem.plans.ingest import CatalogIngest
from xylem.session import new_output_dir
from xylem.sources import tables


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_sheet_filter_is_pushed_to_the_cell_scan(spark, sf0001):
    scanned = CatalogIngest(tables.cells(spark, sf0001)).scanned
    plan = _plan(scanned)
    assert "PushedFilters: [In(sheet" in plan


def test_geography_lookup_prunes_columns_and_pushes_filters(spark, sf0001):
    ing = CatalogIngest(tables.cells(spark, sf0001))
    path = os.path.join(new_output_dir(spark, "test-plans"), "fact")
    cat.write_clustered(cat.assign_application_ids(ing.catalog), path)
    fact = spark.read.parquet(path)
    found = cat.lookup_by_geography(fact, "Meseta Ventosa", "11")
    plan = _plan(found)
    assert "EqualTo(estado,Meseta Ventosa)" in plan
    assert "StringStartsWith(clave_umafor,11)" in plan
    read_schema = plan.split("ReadSchema:")[1].split("\n")[0]
    assert "ecuacion_numpy" not in read_schema and "fuente_referencia" not in read_schema


def test_tree_volumes_are_computed_without_python(spark, sf001):
    plan = _plan(queries.evaluate_tree_volumes(spark, sf001))
    assert "Python" not in plan and "Pandas" not in plan
