"""Session settings and the shared working folder for written outputs."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

# Settings every job of the library relies on: adaptive execution (runtime
# broadcast of small lookups, skew splitting, partition coalescing) and UTC
# timestamps.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Keep the in-memory history of finished queries short: plans of the
    # ingest are large and the history is only used for monitoring.
    "spark.sql.ui.retainedExecutions": "20",
    "spark.ui.retainedJobs": "200",
    "spark.ui.retainedStages": "200",
}


def build_session(master: str | None = None, app_name: str = "xylem",
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name shared storage.  In local mode, when it
    is unset, a fresh folder is made under the system temporary directory and
    set, so single-machine runs work out of the box.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "so written tables and checkpoints survive executor loss")
        root = tempfile.mkdtemp(prefix="xylem-ckpt-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def materialize(df):
    """Checkpoint ``df`` to the shared checkpoint folder and return the result.

    The frame is persisted while the checkpoint is written, so its plan runs
    once; the returned frame reads the checkpoint and has no lineage back to
    the inputs, so a lost executor never forces the plan to run again.
    """
    checkpoint_root(df.sparkSession)
    df = df.persist()
    out = df.checkpoint(eager=True)
    df.unpersist()
    return out


def store(df):
    """Write ``df`` as Parquet below the checkpoint root and return the table read back.

    For large tables: compressed columns take a fraction of the disk that the
    rows of :func:`materialize` do, and later steps read only those they need.
    """
    path = new_output_dir(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run's outputs."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/xylem-out/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make the library importable by Python workers (for pandas UDFs).

    Zips the installed package once per session and adds it with
    ``addPyFile``, the public way to distribute Python code to executors.
    """
    key = id(spark.sparkContext)
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="xylem-pkg-")
    archive = os.path.join(folder, "xylem.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, _dirs, files in os.walk(pkg_dir):
            for fn in files:
                if fn.endswith(".py") or fn.endswith(".sql"):
                    full = os.path.join(dirpath, fn)
                    rel = os.path.relpath(full, os.path.dirname(pkg_dir))
                    zf.write(full, rel)
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(key)
