"""Jobs over the delivery log: catalog in force per file, history and diffs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xylem.functions.equations import equation_info
from xylem.operators import deliveries as dv
from xylem.operators import equation_library as lib
from xylem.operators.source_identity import merge_sources
from xylem.operators.spellings import harmonized_catalog
from xylem.plans.ingest import CatalogIngest
from xylem.session import new_output_dir
from xylem.sources import tables
from xylem.sources.versions import publish
from xylem.streaming.jobs import WorkbookStream


class DeliveryView:
    """The delivery log joined with each delivery's layout validity."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.ingest = CatalogIngest(tables.cells(spark, data_dir))
        self.log = dv.with_validity(dv.delivery_log(tables.files(spark, data_dir)),
                                    self.ingest.valid)

    def current(self, as_of=None) -> DataFrame:
        return dv.current_deliveries(self.log, as_of)


def upsert_catalog_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published catalog: rows of the delivery in force for each file name.

    Rejected deliveries are kept out, with their layout problems in a table of their own.
    """
    store = WorkbookStream(spark, tables.cells(spark, data_dir), new_output_dir(spark, "published"))
    store.receive(tables.files(spark, data_dir))
    return store.published()


def catalog_snapshot_as_of(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The delivery in force per file at ``as_of`` (default: the latest received_at)."""
    view = DeliveryView(spark, data_dir)
    if as_of is None:
        as_of = view.log.agg(F.max("received_at")).collect()[0][0]
    return dv.catalog_snapshot_as_of(view.ingest.catalog, view.log, as_of)


def latest_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery history per file name."""
    return dv.latest_deliveries(DeliveryView(spark, data_dir).log)


def redelivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows added and removed between consecutive valid deliveries of a file."""
    view = DeliveryView(spark, data_dir)
    pairs = dv.consecutive_valid_pairs(view.log)
    return dv.redelivery_diff(view.ingest.equation_rows, pairs)


def catalog_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each equation assignment of a workbook file came into force and was withdrawn."""
    view = DeliveryView(spark, data_dir)
    return dv.change_history(view.ingest.catalog, view.log)


def build_equation_library(spark: SparkSession, data_dir: str) -> DataFrame:
    """The equations in force of all workbook files, each distinct one once."""
    view = DeliveryView(spark, data_dir)
    rows = dv.upsert_catalog_by_file(view.ingest.catalog, view.current())
    return lib.build_equation_library(rows, equation_info(rows))


def harmonize_catalog_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog in force with one spelling per key value, published beside the replaced spellings."""
    view = DeliveryView(spark, data_dir)
    rows, replaced = harmonized_catalog(dv.upsert_catalog_by_file(view.ingest.catalog, view.current()))
    out = new_output_dir(spark, "harmonized")
    publish(replaced, f"{out}/replaced_spellings")
    return publish(rows, f"{out}/catalog")


def merge_source_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bibliographic source once across workbooks, published beside the keys that mean it."""
    ingest = CatalogIngest(tables.cells(spark, data_dir))
    sources, keys = merge_sources(ingest.references, ingest.main_rows())
    out = new_output_dir(spark, "sources")
    publish(keys, f"{out}/source_keys")
    return publish(sources, f"{out}/sources")
