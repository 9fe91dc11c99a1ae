"""The published star schema: ids, dimensions, key checks, metadata, layout.

Ids are assigned without a global single-task window: rows are range
partitioned and sorted on the load-order key, each partition numbers its rows
locally, and per-partition offsets (one small row per partition) are added.
The sorted input is checkpointed first so every partition holds the same
rows however often a stage is recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from xylem.functions.text import squish

WB = "workbook_id"

FACT_TABLE = "equation_application"
LEVEL_TABLE = "assignment_level"
SOURCE_TABLE = "source_reference"
META_TABLE = "db_meta"

LOOKUP_COLUMNS = ("equation_application_id", "workbook_id", "row_no", "estado",
                  "clave_umafor", "cveecon4", "nombrecientifico_apg_raw",
                  "nivel_asignacion", "clave_ecuacion", "fuente_clave",
                  "ecuacion_normalizada", "dbh_min_cm", "dbh_max_cm", "alt_min_m",
                  "alt_max_m")

GEOGRAPHY_KEY = ("estado", "clave_umafor", "cveecon4")

# Bits of monotonically_increasing_id holding the record number within a
# partition (the partition id sits in the bits above).
_LOCAL_BITS = 33


def load_order() -> list:
    """The load order of catalog rows: workbook, row, then the lookup values."""
    return [F.col(WB).asc(), F.col("row_no").asc(),
            F.col("nivel_asignacion_desc").asc_nulls_first(),
            F.col("fuente_referencia").asc_nulls_first()]


def assign_application_ids(catalog: DataFrame, n_partitions: int | None = None,
                           checkpoint: bool = True) -> DataFrame:
    """Prepend a dense, 1-based ``equation_application_id`` in load order.

    The result does not depend on the number of partitions or tasks: rows
    equal in the whole order key take consecutive ids in either order.
    """
    spark = catalog.sparkSession
    n = n_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = load_order()
    ranged = catalog.repartitionByRange(n, *order).sortWithinPartitions(*order)
    if checkpoint:
        from xylem.session import checkpoint_root
        checkpoint_root(spark)
        ranged = ranged.checkpoint(eager=True)
    tagged = ranged.withColumn("__mid", F.monotonically_increasing_id())
    tagged = tagged.withColumn("__pid", F.shiftright("__mid", _LOCAL_BITS)) \
        .withColumn("__local", F.col("__mid") - F.shiftleft(F.col("__pid"), _LOCAL_BITS))
    sizes = tagged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    # One row per partition: a window over it is tiny by construction.
    offsets = sizes.select(
        "__pid",
        (F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("__off"))
    out = (tagged.join(F.broadcast(offsets), "__pid")
           .withColumn("equation_application_id",
                       (F.coalesce("__off", F.lit(0)) + F.col("__local") + 1).cast("bigint")))
    cols = ["equation_application_id"] + [c for c in catalog.columns]
    return out.select(*cols)


def extract_level_dimension(fact: DataFrame) -> DataFrame:
    """Distinct (level, description) pairs of the fact table, sorted by level."""
    return (fact.select("nivel_asignacion", "nivel_asignacion_desc").distinct()
            .orderBy(F.col("nivel_asignacion").asc_nulls_last(),
                     F.col("nivel_asignacion_desc").asc_nulls_last()))


def extract_source_dimension(fact: DataFrame) -> DataFrame:
    """Distinct (source key, label) pairs of the fact table, sorted by key bytes."""
    return (fact.select("fuente_clave", "fuente_referencia").distinct()
            .orderBy(F.col("fuente_clave").asc_nulls_last(),
                     F.col("fuente_referencia").asc_nulls_last()))


def build_metadata(fact: DataFrame, csv_path: str, built_at: str | None = None) -> DataFrame:
    """The three db_meta rows: build time (UTC), input location, fact row count."""
    ts = (F.lit(built_at) if built_at is not None
          else F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()),
                               "yyyy-MM-dd HH:mm:ss"))
    n = fact.agg(F.count(F.lit(1)).cast("string").alias("n"))
    rows = F.array(
        F.struct(F.lit("built_at").alias("key"), ts.alias("value")),
        F.struct(F.lit("csv_path").alias("key"), F.lit(csv_path).alias("value")),
        F.struct(F.lit("n_equation_application").alias("key"), F.col("n").alias("value")))
    return n.select(F.explode(rows).alias("r")).select("r.key", "r.value")


def _key_problems(df: DataFrame, table: str, key: F.Column) -> DataFrame:
    counted = df.groupBy(key.alias("key_value")).agg(F.count(F.lit(1)).alias("n_rows"))
    return counted.where(F.col("key_value").isNull() | (F.col("n_rows") > 1)).select(
        F.lit(table).alias("table_name"), "key_value",
        F.when(F.col("key_value").isNull(), F.lit("null_key"))
        .otherwise(F.lit("duplicate_key")).alias("problem"), "n_rows")


def check_primary_keys(fact: DataFrame, levels_dim: DataFrame, sources_dim: DataFrame,
                       meta: DataFrame, clean_levels: DataFrame,
                       clean_refs: DataFrame) -> DataFrame:
    """Null or repeated primary keys of the published tables and the lookups."""
    def lookup_key(c):
        return F.when(F.col(c).isNotNull(),
                      F.concat(F.col(WB), F.lit("|"), F.col(c).cast("string")))
    parts = [
        _key_problems(fact, FACT_TABLE, F.col("equation_application_id").cast("string")),
        _key_problems(levels_dim, LEVEL_TABLE, F.col("nivel_asignacion").cast("string")),
        _key_problems(sources_dim, SOURCE_TABLE, F.col("fuente_clave")),
        _key_problems(meta, META_TABLE, F.col("key")),
        _key_problems(clean_levels, "clean_levels", lookup_key("nivel_asignacion")),
        _key_problems(clean_refs, "clean_references", lookup_key("fuente_clave")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_foreign_keys(catalog: DataFrame, clean_levels: DataFrame,
                       clean_refs: DataFrame) -> DataFrame:
    """Catalog rows whose non-null level or source key is absent from its workbook's lookup."""
    lv = catalog.where(F.col("nivel_asignacion").isNotNull()).join(
        clean_levels.select(WB, "nivel_asignacion").distinct(),
        [WB, "nivel_asignacion"], "left_anti")
    rf = catalog.where(F.col("fuente_clave").isNotNull()).join(
        clean_refs.select(WB, "fuente_clave").distinct(), [WB, "fuente_clave"], "left_anti")
    a = lv.groupBy(WB, F.col("nivel_asignacion").cast("string").alias("key_value")) \
        .agg(F.count(F.lit(1)).alias("n_rows")).withColumn("fk", F.lit("nivel_asignacion"))
    b = rf.groupBy(WB, F.col("fuente_clave").alias("key_value")) \
        .agg(F.count(F.lit(1)).alias("n_rows")).withColumn("fk", F.lit("fuente_clave"))
    return a.unionByName(b).select(WB, "fk", "key_value", "n_rows")


def write_clustered(fact: DataFrame, path: str, n_files: int | None = None) -> None:
    """Write the fact table range-split and sorted by geography.

    Files cover ascending ranges of (estado, clave_umafor, cveecon4), nulls
    last, and a range ends only where the geography changes, so no two files
    share one.  Parquet min/max statistics then let a filter on state (and unit
    prefix) skip all other files.
    """
    spark = fact.sparkSession
    n = n_files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    geography = [F.col(c).asc_nulls_last() for c in GEOGRAPHY_KEY]
    (fact.repartitionByRange(n, *geography).sortWithinPartitions(*geography, "equation_application_id")
     .write.mode("overwrite").parquet(path))


def lookup_by_taxon(fact: DataFrame, taxon: str) -> DataFrame:
    """Fact rows of one taxon (exact match after squish)."""
    return fact.where(F.col("nombrecientifico_apg_raw") == squish(F.lit(taxon))) \
        .select(*LOOKUP_COLUMNS)


def lookup_by_geography(fact: DataFrame, estado: str, unit_prefix: str | None = None,
                        cveecon4: str | None = None) -> DataFrame:
    """Fact rows of a state, optionally narrowed by unit prefix and ecoregion."""
    cond = F.col("estado") == squish(F.lit(estado))
    if unit_prefix is not None:
        cond = cond & F.col("clave_umafor").startswith(squish(F.lit(unit_prefix)))
    if cveecon4 is not None:
        cond = cond & (F.col("cveecon4") == squish(F.lit(cveecon4)))
    return fact.where(cond).select(*LOOKUP_COLUMNS)


def lookup_by_source(fact: DataFrame, source: str) -> DataFrame:
    """Fact rows citing one source key (case-sensitive)."""
    return fact.where(F.col("fuente_clave") == squish(F.lit(source))).select(*LOOKUP_COLUMNS)


def lookup_by_level(fact: DataFrame, level: int) -> DataFrame:
    """Fact rows assigned at one level."""
    return fact.where(F.col("nivel_asignacion") == F.lit(int(level))).select(*LOOKUP_COLUMNS)


def storage_footprint(spark: SparkSession, datasets: dict[str, str]) -> DataFrame:
    """Bytes and data files per written dataset, from a file listing.

    Reads only file metadata (path and length) with the binary-file source;
    marker and checksum files, whose names start with ``_`` or ``.``, are not
    listed by Spark's file index.
    """
    out = None
    for name, path in datasets.items():
        listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                   .load(path).select("length"))
        part = listing.agg(F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("bytes"),
                           F.count(F.lit(1)).alias("n_files")) \
            .select(F.lit(name).alias("dataset"), "bytes", "n_files")
        out = part if out is None else out.unionByName(part)
    return out
