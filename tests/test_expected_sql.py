"""Every query with expected-result SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from compare import assert_same
from xylem.plans import catalog_jobs as cj
from xylem.plans import delivery_jobs as dj
from xylem.plans import profile_jobs as pj
from xylem.plans import queries as q
from xylem.plans.expected_sql import ORACLE_SQL

QUERIES = {
    "workbook_scan": q.workbook_scan,
    "squish_strings": q.squish_strings,
    "sheet_table": q.sheet_table,
    "validate_workbook_layout": q.validate_workbook_layout,
    "reconstruct_headers": q.reconstruct_headers,
    "drop_empty_columns": q.drop_empty_columns,
    "detect_lookup_columns": q.detect_lookup_columns,
    "pick_description_column": q.pick_description_column,
    "clean_levels": q.clean_levels,
    "clean_references": q.clean_references,
    "clean_equation_rows": q.clean_equation_rows,
    "normalize_equation": q.normalize_equation,
    "to_numpy_expression": q.to_numpy_expression,
    "parse_applicability_ranges": q.parse_applicability_ranges,
    "join_levels": q.join_levels,
    "join_references": q.join_references,
    "ingest_diagnostics": q.ingest_diagnostics,
    "ingest_workbooks": q.ingest_workbooks,
    "usable_equations_by_state_level": q.usable_equations_by_state_level,
    "assign_application_ids": cj.assign_application_ids,
    "extract_level_dimension": cj.extract_level_dimension,
    "extract_source_dimension": cj.extract_source_dimension,
    "check_foreign_keys": cj.check_foreign_keys,
    "check_primary_keys": cj.check_primary_keys,
    "csv_staging_roundtrip": cj.csv_staging_roundtrip,
    "export_catalog_parquet": cj.export_catalog_parquet,
    "source_usage_counts": pj.source_usage_counts,
    "level_usage_counts": pj.level_usage_counts,
    "equation_key_conflicts": pj.equation_key_conflicts,
    "duplicate_catalog_rows": pj.duplicate_catalog_rows,
    "lookup_key_fanout": pj.lookup_key_fanout,
    "range_anomalies": pj.range_anomalies,
    "taxon_name_variants": pj.taxon_name_variants,
    "umafor_state_conflicts": pj.umafor_state_conflicts,
    "current_measurements": q.current_measurements,
    "intake_measurements": q.intake_measurements,
    "quarantined_measurements": q.quarantined_measurements,
    "duplicate_measurement_report": q.duplicate_measurement_report,
    "late_measurements_report": q.late_measurements_report,
    "upsert_catalog_by_file": dj.upsert_catalog_by_file,
    "latest_deliveries": dj.latest_deliveries,
    "catalog_snapshot_as_of": dj.catalog_snapshot_as_of,
    "redelivery_diff": dj.redelivery_diff,
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_expected_sql(spark, sf001, name):
    assert_same(QUERIES[name](spark, sf001), sf001, ORACLE_SQL[name])


@pytest.mark.parametrize("name", ["validate_workbook_layout", "ingest_workbooks",
                                  "ingest_diagnostics", "current_measurements",
                                  "quarantined_measurements", "upsert_catalog_by_file",
                                  "redelivery_diff"])
def test_matches_expected_sql_on_odd_rows(spark, odd_dir, name):
    assert_same(QUERIES[name](spark, odd_dir), odd_dir, ORACLE_SQL[name])
