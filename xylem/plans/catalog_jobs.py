"""Catalog build and export jobs: staged CSV -> star schema and Parquet copies.

``build_catalog_tables`` is the build: it reads the staged clean table with
its types (failing when required columns are missing), assigns ids, writes
the fact table laid out by geography, the two dimensions and, last, the
metadata table, so a build without ``db_meta`` is known to be incomplete.
Key problems are written beside the tables and only stop the build when
``strict`` is set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xylem.operators import catalog as cat
from xylem.plans.ingest import CatalogIngest
from xylem.session import new_output_dir
from xylem.sources import tables
from xylem.sources.staging import read_staged_csv, write_staged_csv

PARQUET_CODECS = {"parquet_snappy": "snappy", "parquet_zstd": "zstd"}


class KeyProblemsError(RuntimeError):
    """Raised by a strict build when primary or foreign key problems exist."""


def build_catalog_tables(spark: SparkSession, csv_path: str, out_dir: str,
                         clean_levels: DataFrame | None = None,
                         clean_refs: DataFrame | None = None,
                         strict: bool = False, built_at: str | None = None) -> dict:
    """Build the star schema from the staged CSV at ``csv_path`` into ``out_dir``.

    Every run replaces all four tables.  Returns the table paths.
    """
    staged = read_staged_csv(spark, csv_path)
    fact = cat.assign_application_ids(staged)
    paths = {name: f"{out_dir}/{name}" for name in
             (cat.FACT_TABLE, cat.LEVEL_TABLE, cat.SOURCE_TABLE, cat.META_TABLE)}
    paths["key_problems"] = f"{out_dir}/key_problems"
    # An earlier build in this folder is incomplete from here on: its metadata is emptied first.
    spark.createDataFrame([], "key string, value string").write.mode("overwrite").parquet(paths[cat.META_TABLE])
    cat.write_clustered(fact, paths[cat.FACT_TABLE])
    published = spark.read.parquet(paths[cat.FACT_TABLE])
    levels_dim = cat.extract_level_dimension(published)
    sources_dim = cat.extract_source_dimension(published)
    levels_dim.write.mode("overwrite").parquet(paths[cat.LEVEL_TABLE])
    sources_dim.write.mode("overwrite").parquet(paths[cat.SOURCE_TABLE])
    meta = cat.build_metadata(published, csv_path, built_at)
    problems = cat.check_primary_keys(
        published, spark.read.parquet(paths[cat.LEVEL_TABLE]),
        spark.read.parquet(paths[cat.SOURCE_TABLE]), meta,
        clean_levels if clean_levels is not None else _empty_lookup(spark, "nivel_asignacion int"),
        clean_refs if clean_refs is not None else _empty_lookup(spark, "fuente_clave string"))
    problems = problems.withColumn("check", F.lit("primary_key"))
    if clean_levels is not None and clean_refs is not None:
        fk = cat.check_foreign_keys(published, clean_levels, clean_refs)
        problems = problems.unionByName(
            fk.select(F.col("fk").alias("table_name"), "key_value",
                      F.lit("missing_parent").alias("problem"), "n_rows",
                      F.lit("foreign_key").alias("check")))
    problems.write.mode("overwrite").parquet(paths["key_problems"])
    if strict and spark.read.parquet(paths["key_problems"]).limit(1).count() > 0:
        raise KeyProblemsError(f"key problems found; see {paths['key_problems']}")
    # Written last: its rows mark a complete build.
    meta.write.mode("overwrite").parquet(paths[cat.META_TABLE])
    return paths


def _empty_lookup(spark: SparkSession, key_ddl: str) -> DataFrame:
    return spark.createDataFrame([], f"workbook_id string, {key_ddl}")


def export_parquet_copies(spark: SparkSession, csv_path: str, out_dir: str) -> dict:
    """Write Snappy and ZSTD Parquet copies of the staged CSV; return their paths.

    The bytes of the CSV and of each copy are written to ``sizes`` beside them.
    """
    staged = read_staged_csv(spark, csv_path)
    paths = {}
    for name, codec in PARQUET_CODECS.items():
        paths[name] = f"{out_dir}/{name}"
        staged.write.mode("overwrite").option("compression", codec).parquet(paths[name])
    cat.storage_footprint(spark, {"csv": csv_path, **paths}).write.mode("overwrite").parquet(f"{out_dir}/sizes")
    return paths


# ------------------------------------------------------------ named queries

class _Run:
    """One ingest plus the staged CSV written in a fresh output folder."""

    def __init__(self, spark: SparkSession, data_dir: str, name: str):
        self.spark = spark
        self.ingest = CatalogIngest(tables.cells(spark, data_dir))
        self.out = new_output_dir(spark, name)
        self.csv = f"{self.out}/catalog_csv"
        write_staged_csv(self.ingest.catalog, self.csv)

    def build(self, strict: bool = False) -> dict:
        return build_catalog_tables(self.spark, self.csv, f"{self.out}/catalog",
                                    self.ingest.levels, self.ingest.references, strict)

    def fact(self) -> DataFrame:
        return self.spark.read.parquet(self.build()[cat.FACT_TABLE])


def assign_application_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 1-based ids of the catalog rows in load order."""
    ing = CatalogIngest(tables.cells(spark, data_dir))
    return cat.assign_application_ids(ing.catalog).select(
        "equation_application_id", "workbook_id", "row_no", "nivel_asignacion_desc",
        "fuente_referencia")


def extract_level_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The assignment_level dimension of the catalog rows."""
    return cat.extract_level_dimension(CatalogIngest(tables.cells(spark, data_dir)).catalog)


def extract_source_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The source_reference dimension of the catalog rows."""
    return cat.extract_source_dimension(CatalogIngest(tables.cells(spark, data_dir)).catalog)


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null or repeated keys of the published tables and per-workbook lookups."""
    ing = CatalogIngest(tables.cells(spark, data_dir))
    fact = cat.assign_application_ids(ing.catalog)
    meta = cat.build_metadata(fact, "staged")
    return cat.check_primary_keys(fact, cat.extract_level_dimension(ing.catalog),
                                  cat.extract_source_dimension(ing.catalog), meta,
                                  ing.levels, ing.references)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows whose level or source key has no entry in the workbook's lookup."""
    ing = CatalogIngest(tables.cells(spark, data_dir))
    return cat.check_foreign_keys(ing.catalog, ing.levels, ing.references)


def build_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, stage, build the star schema and return the published fact table."""
    return _Run(spark, data_dir, "build_catalog").fact()


def build_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """The db_meta table written by a build."""
    run = _Run(spark, data_dir, "build_metadata")
    return spark.read.parquet(run.build()[cat.META_TABLE])


def clustered_fact_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table as written in geography order, read back."""
    run = _Run(spark, data_dir, "clustered_fact_layout")
    return run.fact()


def csv_staging_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog rows written as staged CSV and read back with their types."""
    run = _Run(spark, data_dir, "csv_staging_roundtrip")
    return read_staged_csv(spark, run.csv)


def export_catalog_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged table exported to Snappy and ZSTD Parquet; returns the Snappy copy."""
    run = _Run(spark, data_dir, "export_catalog_parquet")
    paths = export_parquet_copies(spark, run.csv, f"{run.out}/export")
    return spark.read.parquet(paths["parquet_snappy"])


def storage_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and files of the staged CSV, both Parquet copies and the fact table."""
    run = _Run(spark, data_dir, "storage_footprint")
    copies = export_parquet_copies(spark, run.csv, f"{run.out}/export")
    built = run.build()
    return cat.storage_footprint(spark, {"csv": run.csv, **copies,
                                         cat.FACT_TABLE: built[cat.FACT_TABLE]})


def most_common(df: DataFrame, column: str):
    """The most frequent non-null value of a column (ties to the smallest)."""
    row = (df.where(F.col(column).isNotNull()).groupBy(column).count()
           .orderBy(F.desc("count"), F.asc(column)).limit(1).collect())
    return row[0][column] if row else None


def _published_fact(spark: SparkSession, data_dir: str, name: str, catalog: str | None) -> DataFrame:
    """The fact table of the published ``catalog`` folder; without one, the tables of ``data_dir`` are ingested."""
    if catalog is not None:
        return spark.read.parquet(f"{catalog}/{cat.FACT_TABLE}")
    ing = CatalogIngest(tables.cells(spark, data_dir))
    path = f"{new_output_dir(spark, name)}/{cat.FACT_TABLE}"
    cat.write_clustered(cat.assign_application_ids(ing.catalog), path)
    return spark.read.parquet(path)


def lookup_equations_by_taxon(spark: SparkSession, data_dir: str,
                              taxon: str | None = None, catalog: str | None = None) -> DataFrame:
    """Equations of one taxon (default: the taxon with most catalog rows)."""
    fact = _published_fact(spark, data_dir, "lookup_by_taxon", catalog)
    taxon = taxon if taxon is not None else most_common(fact, "nombrecientifico_apg_raw")
    return cat.lookup_by_taxon(fact, taxon or "")


def lookup_equations_by_geography(spark: SparkSession, data_dir: str,
                                  estado: str | None = None, unit_prefix: str | None = None,
                                  cveecon4: str | None = None, catalog: str | None = None) -> DataFrame:
    """Equations within a state and unit prefix (default: the most common state,
    narrowed by the first two characters of its most common unit)."""
    fact = _published_fact(spark, data_dir, "lookup_by_geography", catalog)
    if estado is None:
        estado = most_common(fact, "estado") or ""
        if unit_prefix is None:
            unit = most_common(fact.where(F.col("estado") == estado), "clave_umafor")
            unit_prefix = unit[:2] if unit else None
    return cat.lookup_by_geography(fact, estado, unit_prefix, cveecon4)


def lookup_equations_by_source(spark: SparkSession, data_dir: str,
                               source: str | None = None, catalog: str | None = None) -> DataFrame:
    """Equations citing one source key (default: the most cited key)."""
    fact = _published_fact(spark, data_dir, "lookup_by_source", catalog)
    source = source if source is not None else most_common(fact, "fuente_clave")
    return cat.lookup_by_source(fact, source or "")


def lookup_equations_by_level(spark: SparkSession, data_dir: str,
                              level: int | None = None, catalog: str | None = None) -> DataFrame:
    """Equations assigned at one level (default: the most used level)."""
    fact = _published_fact(spark, data_dir, "lookup_by_level", catalog)
    level = level if level is not None else most_common(fact, "nivel_asignacion")
    return cat.lookup_by_level(fact, level if level is not None else 1)
