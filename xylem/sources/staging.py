"""The staged clean table as CSV, and its typed read-back.

CSV is written UTF-8 with a header row; a field holding a comma, quote or
line break is enclosed in double quotes with inner quotes doubled; null is
an empty field.  It is read back with an explicit schema, never inferred, so
codes such as ``0101`` and the text ``NA`` survive the round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from xylem.functions.text import to_numpy_expression

S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()

# The catalog schema, lineage columns first.
CATALOG_SCHEMA = T.StructType([
    T.StructField("workbook_id", S), T.StructField("row_no", L),
    T.StructField("estado", S), T.StructField("clave_umafor", S),
    T.StructField("cveecon4", S), T.StructField("nombrecientifico_apg_raw", S),
    T.StructField("nivel_asignacion", I), T.StructField("clave_ecuacion", S),
    T.StructField("ecuacion_raw", S), T.StructField("fuente_clave", S),
    T.StructField("dbh_range_cm_raw", S), T.StructField("height_range_m_raw", S),
    T.StructField("response_variable", S), T.StructField("ecuacion_normalizada", S),
    T.StructField("ecuacion_numpy", S),
    T.StructField("dbh_min_cm", D), T.StructField("dbh_max_cm", D),
    T.StructField("alt_min_m", D), T.StructField("alt_max_m", D),
    T.StructField("parse_status", S), T.StructField("parse_notes", S),
    T.StructField("nivel_asignacion_desc", S), T.StructField("fuente_referencia", S),
])

# The twenty clean columns a staged table must carry (ecuacion_numpy can be
# derived when absent).
REQUIRED_COLUMNS = (
    "estado", "clave_umafor", "cveecon4", "nombrecientifico_apg_raw",
    "nivel_asignacion", "clave_ecuacion", "ecuacion_raw", "fuente_clave",
    "dbh_range_cm_raw", "height_range_m_raw", "response_variable",
    "ecuacion_normalizada", "dbh_min_cm", "dbh_max_cm", "alt_min_m", "alt_max_m",
    "parse_status", "parse_notes", "nivel_asignacion_desc", "fuente_referencia",
)

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8"}


class MissingColumnsError(ValueError):
    """Raised when a staged table lacks required columns."""

    def __init__(self, missing):
        self.missing = list(missing)
        super().__init__("staged table lacks required columns: " + ", ".join(self.missing))


# A plain or exponent number, as Spark itself writes them.
NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def write_staged_csv(df: DataFrame, path: str) -> None:
    """Write the clean table as staged CSV, replacing any previous copy."""
    (df.write.mode("overwrite").options(**CSV_OPTIONS)
     .option("nullValue", "").option("emptyValue", '""')
     .csv(path))


def read_staged_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read staged CSV back with its types.

    Every field is read as text (an empty field is null) and then bound by
    name to the catalog types, so a file whose columns are in another order,
    or which lacks ``ecuacion_numpy``, still reads correctly.  Missing
    required columns raise :class:`MissingColumnsError` listing them.
    """
    raw = (spark.read.options(**CSV_OPTIONS).option("inferSchema", "false")
           .option("mode", "PERMISSIVE").csv(path))
    return conform_schema(raw)


def conform_schema(raw: DataFrame) -> DataFrame:
    """Check the required columns and cast by name to the catalog schema.

    Rows of a file without lineage columns count as one workbook named
    ``staged``, numbered in file order (with gaps between its parts).
    """
    if "workbook_id" not in raw.columns:
        raw = raw.withColumn("workbook_id", F.lit("staged"))
    if "row_no" not in raw.columns:
        raw = raw.withColumn("row_no", F.monotonically_increasing_id() + 1)
    present = set(raw.columns)
    missing = [c for c in REQUIRED_COLUMNS if c not in present]
    if missing:
        raise MissingColumnsError(missing)
    def number(c):
        # Spark's cast also reads suffixes such as 5d, which are no numbers here.
        text = F.trim(c.cast("string"))
        return F.when(text.rlike(NUMBER), text)

    cols = []
    for field in CATALOG_SCHEMA.fields:
        if field.name == "ecuacion_numpy" and field.name not in present:
            cols.append(to_numpy_expression("ecuacion_normalizada").alias(field.name))
            continue
        c = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            cols.append(c.cast("string").alias(field.name))
        elif isinstance(field.dataType, T.IntegerType):
            # Through double, so '2.7' truncates to 2 instead of failing.
            cols.append(number(c).try_cast("double").try_cast("int").alias(field.name))
        else:
            cols.append(number(c).try_cast(field.dataType).alias(field.name))
    return raw.select(*cols)
