"""Tree measurements: current versions, intake validation, quarantine, reports.

Versions of a record are reduced to the minimum of an ordering struct.  Few
records arrive more than once, so rows are dealt by record before they are
sorted and reduced; sorting whole input splits first would spill and save nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from xylem.functions.text import squish
from xylem.sources.versions import publish, read_current

MEASUREMENT_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("workbook_id", T.StringType()),
    T.StructField("plot_id", T.LongType()),
    T.StructField("tree_no", T.IntegerType()),
    T.StructField("estado", T.StringType()),
    T.StructField("clave_umafor", T.StringType()),
    T.StructField("cveecon4", T.StringType()),
    T.StructField("taxon", T.StringType()),
    T.StructField("diam_cm", T.DoubleType()),
    T.StructField("alt_m", T.DoubleType()),
    T.StructField("measured_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("remarks", T.StringType()),
])
MEASUREMENT_COLUMNS = tuple(f.name for f in MEASUREMENT_SCHEMA.fields)

# Columns ordering otherwise tied versions of a record, after the rules above.
TIE_BREAK_COLUMNS = ("remarks", "workbook_id", "plot_id", "tree_no", "estado", "clave_umafor",
                     "cveecon4", "taxon", "measured_at")

# Intake check codes, in report order.
REASONS = ("missing_workbook", "missing_taxon", "bad_diameter", "bad_height")

DAY_MICROS = 86_400_000_000


def read_measurements(spark: SparkSession, path: str) -> DataFrame:
    """Read measurement files with their declared schema."""
    return spark.read.schema(MEASUREMENT_SCHEMA).parquet(path)


def version_order() -> F.Column:
    """Ordering struct whose minimum is the version to keep.

    Latest ``received_at`` first; then a non-null, larger diameter; then a
    larger height (null lowest); then remarks in byte order, null first.
    Rows still tied are ordered by their remaining columns (ascending, null
    first), so every run keeps the same version.
    """
    return F.struct(
        (-F.unix_micros("received_at")).alias("k1"),
        F.col("diam_cm").isNull().alias("k2"),
        (-F.col("diam_cm")).alias("k3"),
        F.col("alt_m").isNull().alias("k4"),
        (-F.col("alt_m")).alias("k5"),
        *[F.col(c).alias(f"t_{c}") for c in TIE_BREAK_COLUMNS],
    )


def current_measurements(rows: DataFrame) -> DataFrame:
    """One row per record_id: its current version, values as stored.

    The values are read back from the ordering struct, which holds them all, so
    each is shuffled once.  Rows are sorted only after the shuffle, in its small partitions.
    """
    back = {"record_id": F.col("record_id"), "received_at": F.timestamp_micros(-F.col("v.k1")),
            "diam_cm": -F.col("v.k3"), "alt_m": -F.col("v.k5"),
            **{c: F.col(f"v.t_{c}") for c in TIE_BREAK_COLUMNS}}
    return rows.repartition("record_id").groupBy("record_id").agg(F.min(version_order()).alias("v")).select(
        *[back[c].alias(c) for c in MEASUREMENT_COLUMNS])


def merge_current(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge new rows into a stored current table by record_id.

    The version rule is order independent, so merging batch by batch gives
    the same table as reducing all rows at once.
    """
    cols = list(MEASUREMENT_COLUMNS)
    return current_measurements(stored.select(*cols).unionByName(incoming.select(*cols)))


def _blank(c) -> F.Column:
    s = squish(c)
    return s.isNull() | (s == "")


def _not_finite(c) -> F.Column:
    return F.isnan(c) | (F.abs(c) == F.lit(float("inf")))


def intake_reasons() -> F.Column:
    """The failed intake checks of a record, in report order (empty when it passes)."""
    diam, alt = F.col("diam_cm"), F.col("alt_m")
    return F.array_compact(F.array(
        F.when(_blank("workbook_id"), F.lit(REASONS[0])),
        F.when(_blank("taxon"), F.lit(REASONS[1])),
        F.when(diam.isNull() | _not_finite(diam) | (diam <= 0), F.lit(REASONS[2])),
        F.when(alt.isNotNull() & (_not_finite(alt) | (alt <= 0)), F.lit(REASONS[3])),
    ))


def with_reasons(current: DataFrame) -> DataFrame:
    return current.withColumn("reasons", intake_reasons())


def accepted_measurements(current: DataFrame) -> DataFrame:
    """Current records that pass every intake check, values as stored."""
    return (with_reasons(current).where(F.size("reasons") == 0)
            .select(*MEASUREMENT_COLUMNS))


def quarantined_measurements(current: DataFrame) -> DataFrame:
    """Current records failing intake, with every failed check."""
    return (with_reasons(current).where(F.size("reasons") > 0)
            .select("record_id", "plot_id", "tree_no", "received_at", "reasons"))


def duplicate_measurement_report(rows: DataFrame) -> DataFrame:
    """Records received more than once: copies, distinct versions, receipt span."""
    whole = F.struct(*[F.col(c) for c in MEASUREMENT_COLUMNS])
    return (rows.groupBy("record_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(whole).alias("n_versions"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"))
        .where(F.col("n_rows") >= 2))


def late_measurements_report(current: DataFrame, late_days: int = 30) -> DataFrame:
    """Per UTC month of measurement: records, late arrivals and the longest delay."""
    delay = F.unix_micros("received_at") - F.unix_micros("measured_at")
    return (current.groupBy(F.date_format(F.to_utc_timestamp("measured_at", F.current_timezone()), "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(delay > F.lit(late_days * DAY_MICROS)).alias("n_late"),
        F.max(F.floor(delay / F.lit(DAY_MICROS))).cast("bigint").alias("max_delay_days")))


def store_current(incoming: DataFrame, path: str) -> DataFrame:
    """Merge measurement rows into the stored current table at ``path`` and return it."""
    stored = read_current(incoming.sparkSession, path, MEASUREMENT_SCHEMA)
    return publish(merge_current(stored, incoming), path)


def store_intake(incoming: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Merge measurement rows into the tables of ``out_dir``; return the accepted and quarantined ones.

    Both follow from the merged ``current`` table, so a correction moves its
    record from one to the other.
    """
    current = store_current(incoming, f"{out_dir}/current")
    return (publish(accepted_measurements(current), f"{out_dir}/accepted"),
            publish(quarantined_measurements(current), f"{out_dir}/quarantine"))
