"""Reading a corpus, running code over its texts, keeping intermediate tables.

A corpus is a DataFrame with at least ``doc_id`` and ``text``; the input table
also carries ``lang``, ``source`` and ``n_chars``.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from xylem.session import new_output_dir, ship_package

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Byte table of the same folding for code inside Python tasks.
FOLD = bytes.maketrans(UPPER.encode(), UPPER.lower().encode())

# Texts handed to Python code at a time hold about this many characters.
SLICE_CHARS = 2_000_000
# Most rows that Spark sends to a Python worker at a time, unless the session sets its own.
BATCH_ROWS = 500


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def fold_case(text: Column) -> Column:
    """Lower-case A-Z only, leaving every other character; null becomes empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Cuts the lineage: every later use reads the same rows, whichever executor
    is lost in between.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def pick(docs: DataFrame, text_hash: Column, kept: DataFrame) -> DataFrame:
    """One row of ``docs``, with all its columns, for each (kept_id, kept_hash) of ``kept``.

    ``text_hash`` is the hash of a row's text.  An id that occurs with several
    texts, or a null id, stands for each of them separately.
    """
    whole = F.struct(*docs.columns).alias("row")
    rows = docs.select(F.col("doc_id").alias("id"), text_hash.alias("hash"), whole)
    chosen = F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("hash") == F.col("kept_hash"))
    return rows.join(kept, chosen, "left_semi").dropDuplicates(["id", "hash"]).select("row.*")


def prepare(spark: SparkSession) -> None:
    """Make the session ready for Python code over texts: the package and small batches."""
    ship_package(spark)
    rows = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(rows) == "10000":
        spark.conf.set(rows, str(BATCH_ROWS))


def slices(batch: pa.RecordBatch, column: str = "text"):
    """Consecutive parts of an Arrow batch that hold a bounded amount of text each."""
    held, start = 0, 0
    for i, size in enumerate(pc.binary_length(batch[column]).to_pylist()):
        held += size or 0
        if held >= SLICE_CHARS:
            yield batch.slice(start, i + 1 - start)
            held, start = 0, i + 1
    if start < batch.num_rows:
        yield batch.slice(start)


def map_texts(docs: DataFrame, columns: list, make: Callable[[], Callable[[dict], dict]],
              schema: str) -> DataFrame:
    """Run Python code over the given columns (``text`` among them) of every document.

    ``make`` is called once per task and returns a function from a dict of
    input lists to a dict of output lists or arrays; ``schema`` is the DDL of
    the output.
    """
    prepare(docs.sparkSession)
    out = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches):
        work = make()
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_pydict(work(part.to_pydict()), schema=out)

    return docs.select(*columns).mapInArrow(run, schema)
