"""Workbook deliveries: which delivery of each file is in force, and history.

A file name can be delivered many times; the newest valid delivery (latest
``received_at``, ties to the greater ``workbook_id``) is in force.  A repeated
log line counts once.  All rules are aggregations keyed by file name or by
delivery, with ``max_by`` picking the winner map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from xylem.operators.clean import CLEAN_COLUMNS

WB = "workbook_id"


def delivery_log(files: DataFrame) -> DataFrame:
    """The delivery log with repeated lines counted once (one line per delivery)."""
    return files.dropDuplicates([WB])


def with_validity(log: DataFrame, valid: DataFrame) -> DataFrame:
    """Add ``is_valid``: the delivery has cells and no layout problem."""
    flagged = valid.select(WB).withColumn("is_valid", F.lit(True))
    return (log.join(flagged, WB, "left")
            .withColumn("is_valid", F.coalesce("is_valid", F.lit(False))))


def _newest(df: DataFrame, key: str = "file_name") -> DataFrame:
    order = F.struct("received_at", WB)
    return df.groupBy(key).agg(
        F.max_by(F.struct(WB, "received_at"), order).alias("w")).select(
        key, F.col(f"w.{WB}").alias(WB), F.col("w.received_at").alias("received_at"))


def current_deliveries(log: DataFrame, as_of=None) -> DataFrame:
    """Per file name, the valid delivery in force (optionally as of a moment)."""
    cand = log.where(F.col("is_valid"))
    if as_of is not None:
        cand = cand.where(F.col("received_at") <= F.lit(as_of).cast("timestamp"))
    return _newest(cand)


def upsert_catalog_by_file(catalog: DataFrame, current: DataFrame) -> DataFrame:
    """Catalog rows of the deliveries in force, with their file name."""
    cols = [c for c in catalog.columns]
    return catalog.join(current.select(WB, "file_name"), WB).select("file_name", *cols)


def catalog_snapshot_as_of(catalog: DataFrame, log: DataFrame, as_of) -> DataFrame:
    """Per file name, the delivery in force at ``as_of`` and its catalog row count."""
    cur = current_deliveries(log, as_of)
    counts = catalog.groupBy(WB).agg(F.count(F.lit(1)).alias("n_rows"))
    return (cur.join(counts, WB, "left")
            .select("file_name", WB, "received_at",
                    F.coalesce("n_rows", F.lit(0).cast("bigint")).alias("n_rows")))


def latest_deliveries(log: DataFrame) -> DataFrame:
    """Per file name: deliveries, contents, the newest delivery and the one in force."""
    summary = log.groupBy("file_name").agg(
        F.count_distinct(WB).alias("n_deliveries"),
        F.count_distinct("content_sha256").alias("n_contents"),
        F.max_by(F.struct(WB, "received_at", "is_valid"),
                 F.struct("received_at", WB)).alias("w"))
    cur = current_deliveries(log).select("file_name",
                                         F.col(WB).alias("current_workbook_id"))
    return (summary.join(cur, "file_name", "left").select(
        "file_name", "n_deliveries", "n_contents",
        F.col(f"w.{WB}").alias("latest_workbook_id"),
        F.col("w.received_at").alias("latest_received_at"),
        F.col("w.is_valid").alias("latest_valid"), "current_workbook_id"))


def consecutive_valid_pairs(log: DataFrame) -> DataFrame:
    """Consecutive valid deliveries of each file, in received order.

    The window is partitioned by file name over the delivery log, which holds
    one small row per delivery.
    """
    w = Window.partitionBy("file_name").orderBy("received_at", WB)
    valid = log.where(F.col("is_valid")).select("file_name", WB, "received_at",
                                                "content_sha256")
    return (valid.withColumn("old_workbook_id", F.lag(WB).over(w))
            .withColumn("old_sha", F.lag("content_sha256").over(w))
            .where(F.col("old_workbook_id").isNotNull())
            .select("file_name", "old_workbook_id", F.col(WB).alias("new_workbook_id"),
                    (F.col("old_sha") == F.col("content_sha256")).alias("same_content")))


def redelivery_diff(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """Multiset differences of clean rows between consecutive deliveries.

    Rows are compared on the ten clean columns with nulls equal.  Each
    delivery's rows are first counted per distinct row value; the counts of
    the new (+) and old (-) side of every pair are then summed per value, so
    only aggregated counts are shuffled.
    """
    counted = rows.groupBy(WB, *CLEAN_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    as_new = counted.join(pairs.select("file_name", "new_workbook_id", "old_workbook_id",
                                       F.col("new_workbook_id").alias(WB)), WB) \
        .select("file_name", "new_workbook_id", *CLEAN_COLUMNS,
                F.col("n").alias("n_new"), F.lit(0).cast("bigint").alias("n_old"))
    as_old = counted.join(pairs.select("file_name", "new_workbook_id",
                                       F.col("old_workbook_id").alias(WB)), WB) \
        .select("file_name", "new_workbook_id", *CLEAN_COLUMNS,
                F.lit(0).cast("bigint").alias("n_new"), F.col("n").alias("n_old"))
    per_value = as_new.unionByName(as_old).groupBy("file_name", "new_workbook_id",
                                                   *CLEAN_COLUMNS).agg(
        F.sum("n_new").alias("n_new"), F.sum("n_old").alias("n_old"))
    diff = per_value.groupBy("file_name", "new_workbook_id").agg(
        F.sum(F.greatest(F.col("n_new") - F.col("n_old"), F.lit(0))).alias("n_added"),
        F.sum(F.greatest(F.col("n_old") - F.col("n_new"), F.lit(0))).alias("n_removed"))
    zero = F.lit(0).cast("bigint")
    return (pairs.join(diff, ["file_name", "new_workbook_id"], "left")
            .select("file_name", "old_workbook_id", "new_workbook_id",
                    F.coalesce(F.col("n_added").cast("bigint"), zero).alias("n_added"),
                    F.coalesce(F.col("n_removed").cast("bigint"), zero).alias("n_removed"),
                    "same_content"))


def change_history(catalog: DataFrame, log: DataFrame) -> DataFrame:
    """When each assignment of a file came into force, and when it was withdrawn.

    An assignment is the ten clean columns of a catalog row, nulls equal.  The
    valid deliveries of a file are numbered in received order; an assignment has
    one row for each unbroken run of deliveries that hold it.  ``to_workbook_id``
    and ``valid_to`` are those of the first delivery after the run, null while
    the assignment is in force.
    """
    # One small row per delivery.
    order = Window.partitionBy("file_name").orderBy("received_at", WB)
    delivery = F.struct(WB, "received_at")
    numbered = log.where("is_valid").select("file_name", WB, delivery.alias("own"),
                                            F.row_number().over(order).alias("number"),
                                            F.lead(delivery).over(order).alias("next"))
    held = catalog.select(WB, *CLEAN_COLUMNS).distinct().join(numbered, WB)
    # Within a run, the number of the delivery and the place in the list grow together.
    place = F.row_number().over(Window.partitionBy("file_name", *CLEAN_COLUMNS).orderBy("number"))
    runs = held.withColumn("run", F.col("number") - place).groupBy("file_name", *CLEAN_COLUMNS, "run").agg(
        F.min_by("own", "number").alias("start"), F.max_by("next", "number").alias("end"))
    return runs.select("file_name", *CLEAN_COLUMNS, F.col(f"start.{WB}").alias("from_workbook_id"),
                       F.col("start.received_at").alias("valid_from"), F.col(f"end.{WB}").alias("to_workbook_id"),
                       F.col("end.received_at").alias("valid_to"))


def superseded(log: DataFrame) -> DataFrame:
    """Each delivery that is no longer in force, with its file and the delivery that is."""
    new = current_deliveries(log).select("file_name", F.col(WB).alias("new_workbook_id"))
    return log.select(WB, "file_name").join(new, "file_name").where(F.col(WB) != F.col("new_workbook_id"))
