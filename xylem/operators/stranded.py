"""A catalog for trees whose own workbook is missing, unknown or rejected.

Many deliveries hold the same equations for the same state, unit, ecoregion and
taxon.  They are joined into one ranked list per distinct set of equations, with
the number of deliveries behind it and the newest of them.  A tree is then
evaluated once per list and not once per delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from xylem.functions import equations as eqn
from xylem.functions.text import squish
from xylem.operators import volumes as vol
from xylem.operators.fallback import row_rank
from xylem.operators.tree_keys import KEYS
from xylem.session import materialize

WB = "workbook_id"
PLACE = ("new_workbook_id", "file_name", "row_no", "nivel_asignacion", "volume_m3")


def equation_lists(rows: DataFrame, current: DataFrame) -> DataFrame:
    """The usable equations of each distinct list, in the order in which a tree tries them.

    ``rows`` are those of an :class:`~xylem.operators.volumes.EquationTable`,
    ``current`` the deliveries in force.  One row per list and ``place`` in it,
    with n_files and the newest delivery's name, moment and own row.
    """
    usable = rows.where((F.col("parse_status") == vol.OK) & F.col("supported")).select(
        WB, "estado", "clave_umafor", "cveecon4", F.col("nombrecientifico_apg_raw").alias("taxon"),
        F.struct(row_rank().alias("rank"), "row_no", "nivel_asignacion", "shape", "coefficients").alias("line"))
    per_delivery = (usable.groupBy(WB, *KEYS).agg(F.array_sort(F.collect_list("line")).alias("lines"))
                    .join(current, WB))
    equations = F.transform("lines", lambda x: F.struct(x["shape"].alias("shape"), x["coefficients"].alias("coefficients")))
    newest = F.max_by(F.struct(WB, "file_name", "received_at", "lines"), F.struct("received_at", WB))
    lists = per_delivery.groupBy(*KEYS, equations.alias("equations")).agg(
        F.count(F.lit(1)).alias("n_files"), newest.alias("newest"))
    return lists.select(*KEYS, "n_files", F.col(f"newest.{WB}").alias("new_workbook_id"), "newest.file_name",
                        "newest.received_at", F.posexplode("newest.lines").alias("place", "line")).select(
        "*", "line.row_no", "line.nivel_asignacion", "line.shape", "line.coefficients").drop("line")


def place_trees(trees: DataFrame, catalog: DataFrame, current: DataFrame) -> DataFrame:
    """Every tree of ``trees`` with the newest delivery in force that gives it a volume.

    ``n_files`` counts the deliveries that do; where it is 0, the columns of the
    delivery and the volume are null.
    """
    table = vol.EquationTable(catalog.join(current.select(WB), WB, "left_semi"))
    lists = materialize(equation_lists(table.rows, current))
    keyed = trees.select("record_id", "diam_cm", "alt_m", *[squish(k).alias(k) for k in KEYS])
    valued = eqn.evaluate(keyed.join(lists, list(KEYS)), table.shapes, table.overflow,
                          diam="diam_cm", alt="alt_m", out="volume_m3").where("volume_m3 is not null")
    served = valued.groupBy("record_id", "new_workbook_id").agg(
        F.any_value("n_files").alias("n_files"), F.any_value("received_at").alias("received_at"),
        F.min_by(F.struct(*PLACE), "place").alias("choice"))
    placed = served.groupBy("record_id").agg(
        F.sum("n_files").alias("n_files"),
        F.max_by("choice", F.struct("received_at", "new_workbook_id")).alias("choice"))
    return trees.select("record_id", F.col(WB).alias("old_workbook_id")).join(placed, "record_id", "left").select(
        "record_id", "old_workbook_id", F.coalesce("n_files", F.lit(0)).cast("long").alias("n_files"),
        *[f"choice.{c}" for c in PLACE])
