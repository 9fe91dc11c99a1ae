"""Continuous intake of measurements and workbook deliveries.

Both jobs are Structured Streaming queries whose sink is ``foreachBatch``.
Stream progress lives in the query's checkpoint location, so a restart
resumes after the last committed batch.  A batch only adds rows to its tables,
and a batch replayed after a failure changes no result.  When a table is made
up of many small additions, it is rewritten once as a whole.  No watermark is
used: a record is never dropped for lateness, because the version rule (latest
``received_at`` wins) does not depend on arrival order.

* :class:`MeasurementStream` adds the versions of records that arrive; the
  current, accepted and quarantined records follow from them.  With a catalog,
  volume totals are kept beside them: each batch takes off what its records
  counted before and adds what they count now.
* :class:`WorkbookStream` registers each logged delivery once, validates and
  ingests it; the published catalog holds the rows of the newest valid delivery
  of each file.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from xylem.operators import deliveries as dv
from xylem.operators import measurements as ms
from xylem.operators import volumes as vol
from xylem.operators.joins import join_lookup
from xylem.plans.ingest import CatalogIngest
from xylem.session import materialize, store
from xylem.sources.staging import CATALOG_SCHEMA
from xylem.sources.versions import add, publish, read_current, read_summary

# A table made up of more additions than this is rewritten as a whole.
MAX_ADDITIONS = 100

# Up to this many record ids are broadcast to find their stored versions.
MAX_SEEN = 2_000_000

TOTALS_SCHEMA = T.StructType([
    T.StructField("estado", T.StringType()), T.StructField("taxon", T.StringType()),
    T.StructField("n_trees", T.LongType()), T.StructField("total_volume_m3", T.DoubleType())])


def _of_records(rows: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows whose record_id is in ``ids``, or with ``left_anti`` is not; null is an id like any other."""
    return rows.join(ids.select(F.col("record_id").alias("id")), F.col("record_id").eqNullSafe(F.col("id")), how)


class MeasurementStream:
    """Streaming intake of tree measurements into current/accepted/quarantine tables.

    With a ``catalog``, which is fixed for the life of the stream, the trees that
    arrive are evaluated for the totals, together with the versions they replace.
    """

    def __init__(self, spark: SparkSession, out_dir: str, catalog: DataFrame | None = None,
                 max_additions: int = MAX_ADDITIONS):
        self.spark = spark
        self.path = f"{out_dir}/measurements"
        self.equations = None if catalog is None else vol.EquationTable(catalog)
        self.max_additions = max_additions

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        if self.equations is None:
            # Versions are reduced when read, so rows are added as they arrive, without a shuffle.
            if add(batch.select(*ms.MEASUREMENT_COLUMNS), self.path) > self.max_additions:
                publish(self.current(), self.path)
        elif add(ms.current_measurements(batch), self.path, self._new_totals) > self.max_additions:
            totals = self._totals()
            publish(self.current(), self.path, lambda _: totals)

    def _versions(self) -> DataFrame:
        return read_current(self.spark, self.path, ms.MEASUREMENT_SCHEMA)

    def _totals(self) -> DataFrame:
        return read_summary(self.spark, self.path, TOTALS_SCHEMA)

    def _new_totals(self, rows: DataFrame) -> DataFrame:
        """The totals once ``rows`` have arrived; rows that are already stored change nothing.

        Only records that have stored versions are compared with them.
        """
        versions = self._versions()
        seen = materialize(_of_records(versions.select("record_id"), rows).distinct())
        if seen.count() <= MAX_SEEN:
            seen = F.broadcast(seen)
        stored = store(_of_records(versions, seen))
        before = ms.current_measurements(stored)
        after = ms.current_measurements(stored.unionByName(_of_records(rows, seen)))

        def counted(records: DataFrame, sign: int) -> DataFrame:
            return vol.tree_volume_choice(vol.Evaluation(records, self.equations).frame).select(
                "estado", "taxon", F.lit(sign).cast("long").alias("n_trees"),
                (sign * F.col("volume_m3")).alias("total_volume_m3"))

        changes = counted(before, -1).unionByName(counted(after.unionByName(_of_records(rows, seen, "left_anti")), 1))
        return (self._totals().unionByName(changes)
                .groupBy("estado", "taxon").agg(F.sum("n_trees").alias("n_trees"),
                                                F.sum("total_volume_m3").alias("total_volume_m3"))
                .where("n_trees > 0"))

    def start(self, source: DataFrame, checkpoint: str, trigger: dict | None = None):
        """Start the stream over ``source`` (a streaming DataFrame of measurement rows)."""
        writer = (source.writeStream.foreachBatch(self.process_batch)
                  .option("checkpointLocation", checkpoint))
        writer = writer.trigger(**(trigger or {"availableNow": True}))
        return writer.start()

    def current(self) -> DataFrame:
        """The current version of every record."""
        return ms.current_measurements(self._versions())

    def accepted(self) -> DataFrame:
        return ms.accepted_measurements(self.current())

    def quarantined(self) -> DataFrame:
        return ms.quarantined_measurements(self.current())

    def volume_totals(self) -> DataFrame:
        """Trees, total and mean volume per state and taxon, as kept since the first batch."""
        totals = self.spark.createDataFrame([], TOTALS_SCHEMA) if self.equations is None else self._totals()
        return totals.withColumn("mean_volume_m3", F.col("total_volume_m3") / F.col("n_trees"))


# ``load`` names the run of a batch that wrote a row.  Rows of a run that died
# before it registered its deliveries have a load that the registry lacks.
LOAD = T.StructField("load", T.StringType())

REGISTRY_SCHEMA = T.StructType([
    T.StructField("workbook_id", T.StringType()), T.StructField("file_name", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("content_sha256", T.StringType()), T.StructField("is_valid", T.BooleanType()), LOAD])

PROBLEM_SCHEMA = T.StructType([
    T.StructField("workbook_id", T.StringType()), T.StructField("problem", T.StringType()), LOAD])

LOADED_SCHEMA = T.StructType([*CATALOG_SCHEMA.fields, LOAD])

# Above this many new deliveries in one batch, their cells are selected with
# a semi join instead of a pushed-down IN list.
_IN_LIST_LIMIT = 1000


class WorkbookStream:
    """Ingest of workbook deliveries, streamed or in one go, into a per-file published catalog.

    The registry remembers every delivery with its receipt time, so a delivery
    that arrives late never replaces a newer one.
    """

    def __init__(self, spark: SparkSession, cells: DataFrame, out_dir: str,
                 max_additions: int = MAX_ADDITIONS):
        self.spark = spark
        self.cells = cells
        self.out = out_dir
        self.max_additions = max_additions

    def _read(self, name: str, schema: T.StructType) -> DataFrame:
        return read_current(self.spark, f"{self.out}/{name}", schema)

    def _add(self, rows: DataFrame, name: str, schema: T.StructType, load: str) -> None:
        rows = rows.withColumn("load", F.lit(load)).select(*schema.names)
        if add(rows, f"{self.out}/{name}") > self.max_additions:
            publish(self._read(name, schema), f"{self.out}/{name}")

    def _cells_of(self, deliveries: DataFrame) -> DataFrame:
        ids = [r["workbook_id"] for r in deliveries.select("workbook_id")
               .limit(_IN_LIST_LIMIT + 1).collect()]
        if len(ids) <= _IN_LIST_LIMIT:
            return self.cells.where(F.col("workbook_id").isin(ids))
        return self.cells.join(deliveries.select("workbook_id"), "workbook_id", "left_semi")

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.receive(batch)

    def receive(self, log: DataFrame) -> None:
        """Ingest the deliveries of ``log`` that are not registered yet."""
        known = self._read("registry", REGISTRY_SCHEMA).select("workbook_id")
        new = materialize(dv.delivery_log(log).join(known, "workbook_id", "left_anti"))
        if new.isEmpty():
            return
        ing = CatalogIngest(self._cells_of(new))
        load = uuid.uuid4().hex
        self._add(ing.catalog, "catalog", LOADED_SCHEMA, load)
        self._add(ing.problems, "rejected", PROBLEM_SCHEMA, load)
        # Last, since this makes the rows above count.
        self._add(dv.with_validity(new, ing.valid), "registry", REGISTRY_SCHEMA, load)

    def start(self, source: DataFrame, checkpoint: str, trigger: dict | None = None):
        """Start the stream over ``source`` (a streaming DataFrame of log lines)."""
        writer = (source.writeStream.foreachBatch(self.process_batch)
                  .option("checkpointLocation", checkpoint))
        return writer.trigger(**(trigger or {"availableNow": True})).start()

    def published(self) -> DataFrame:
        """The published catalog: rows of the delivery in force for each file.

        The few deliveries go to the catalog rows.  Left to itself, Spark would broadcast a
        catalog whose files are small, though its rows take many times their size.
        """
        registry = self._read("registry", REGISTRY_SCHEMA)
        in_force = materialize(dv.current_deliveries(registry).select("file_name", "workbook_id").join(
            registry.select("workbook_id", "load"), "workbook_id"))
        return (join_lookup(self._read("catalog", LOADED_SCHEMA), in_force, ["workbook_id", "load"])
                .select("file_name", *CATALOG_SCHEMA.names))

    def rejected(self) -> DataFrame:
        """Problems of the deliveries that were set aside."""
        loads = self._read("registry", REGISTRY_SCHEMA).select("load").distinct()
        return self._read("rejected", PROBLEM_SCHEMA).join(loads, "load", "left_semi").drop("load")
