"""The ingest job: cell table -> clean equation catalog.

``CatalogIngest`` wires the layout discovery, the clean lookups, the
positional main-sheet mapping, the lookup joins, the diagnostics and the
derived catalog columns into one lazily built plan.  ``run_ingest`` executes
it and writes the staged CSV, the rejected-workbook problems and the
diagnostics.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from xylem.operators import clean
from xylem.operators.layout import WorkbookLayout
from xylem.sources.cells import read_cell_table
from xylem.sources.staging import write_staged_csv


class CatalogIngest:
    """Every intermediate table of the ingest, as DataFrames over one cell table."""

    def __init__(self, cells: DataFrame, materialize: bool = True):
        self.layout = WorkbookLayout(cells, materialize=materialize)

    @classmethod
    def from_path(cls, spark: SparkSession, cells_path: str) -> "CatalogIngest":
        return cls(read_cell_table(spark, cells_path))

    @property
    def scanned(self) -> DataFrame:
        return self.layout.scanned

    @property
    def problems(self) -> DataFrame:
        return self.layout.problems

    @property
    def valid(self) -> DataFrame:
        return self.layout.valid

    @cached_property
    def rows(self) -> DataFrame:
        """Spread rows of the three read sheets of valid workbooks (one pass)."""
        return clean.sheet_rows(self.scanned, self.layout.valid_choice)

    @cached_property
    def levels(self) -> DataFrame:
        return clean.clean_levels(self.rows)

    @cached_property
    def references(self) -> DataFrame:
        return clean.clean_references(self.rows)

    @cached_property
    def equation_rows(self) -> DataFrame:
        return clean.clean_equation_rows(self.rows)

    @cached_property
    def joined(self) -> DataFrame:
        """Clean rows with both lookups attached, blank rows still included."""
        return clean.join_lookups(self.equation_rows, self.levels, self.references)

    @cached_property
    def catalog(self) -> DataFrame:
        """The clean equation catalog (blank rows removed)."""
        return clean.catalog_rows(self.joined)

    @cached_property
    def catalog_with_lineage(self) -> DataFrame:
        """Catalog rows plus the lookup row numbers that produced them."""
        return clean.with_catalog_columns(self.joined.where(~clean.is_blank_row()))

    @cached_property
    def diagnostics(self) -> DataFrame:
        return clean.ingest_diagnostics(self.valid, self.levels, self.references, self.joined)

    def main_rows(self) -> DataFrame:
        """Catalog rows counted once per main-sheet row (lookup repeats collapsed)."""
        return self.catalog.dropDuplicates([clean.WB, "row_no"])


def run_ingest(spark: SparkSession, cells: DataFrame, out_dir: str) -> dict:
    """Run the ingest and write its outputs under ``out_dir``.

    Writes ``problems/`` (rejected workbooks and why), ``diagnostics/``
    (counts taken before blank rows are dropped) and ``catalog_csv/`` (the
    staged clean table).  Returns the output paths.
    """
    ing = CatalogIngest(cells)
    paths = {
        "problems": f"{out_dir}/problems",
        "diagnostics": f"{out_dir}/diagnostics",
        "csv": f"{out_dir}/catalog_csv",
    }
    ing.problems.write.mode("overwrite").parquet(paths["problems"])
    ing.diagnostics.write.mode("overwrite").parquet(paths["diagnostics"])
    write_staged_csv(ing.catalog, paths["csv"])
    return paths


def catalog_from_cells(cells: DataFrame) -> DataFrame:
    """Shortcut: the catalog rows of a cell table."""
    return CatalogIngest(cells).catalog


__all__ = ["CatalogIngest", "run_ingest", "catalog_from_cells"]
