"""Locations of the input tables inside a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from xylem.operators.measurements import read_measurements
from xylem.sources.cells import read_cell_table

CELLS = "workbook_cells"
FILES = "workbook_files"
MEASUREMENTS = "tree_measurements"

FILES_SCHEMA = T.StructType([
    T.StructField("workbook_id", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("file_bytes", T.LongType()),
    T.StructField("content_sha256", T.StringType()),
    T.StructField("sheet_names", T.ArrayType(T.StringType())),
    T.StructField("uploaded_by", T.StringType()),
    T.StructField("note", T.StringType()),
])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_cell_table(spark, table_path(data_dir, CELLS))


def files(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(FILES_SCHEMA).parquet(table_path(data_dir, FILES))


def measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_measurements(spark, table_path(data_dir, MEASUREMENTS))
