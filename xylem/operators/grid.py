"""Equations compared on a fixed grid of stand-in trees.

Each supported equation is evaluated at the same 160 points (diameter 5 to
100 cm by 5, height 5 to 40 m by 5).  The grid is generated per equation
with ``explode`` over a literal array, so no join is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from xylem.functions import equations as eqn

GRID_DIAMETERS = tuple(float(d) for d in range(5, 101, 5))
GRID_HEIGHTS = tuple(float(h) for h in range(5, 41, 5))


def grid_points() -> F.Column:
    return F.array(*[F.struct(F.lit(d).alias("diam"), F.lit(h).alias("alt"))
                     for d in GRID_DIAMETERS for h in GRID_HEIGHTS])


def equation_response_grid(info: DataFrame, shape_cap: int = eqn.DEFAULT_SHAPE_CAP) -> DataFrame:
    """Volume of every supported equation at every grid point (null on a domain error)."""
    sup = info.where(F.col("supported"))
    shapes, overflow = eqn.plan_shapes(sup, cap=shape_cap)
    points = sup.select("ecuacion_normalizada", "shape", "coefficients",
                        F.explode(grid_points()).alias("p")) \
        .select("ecuacion_normalizada", "shape", "coefficients", "p.diam", "p.alt")
    valued = eqn.evaluate(points, shapes, overflow, out="volume_m3")
    return valued.select("ecuacion_normalizada", "diam", "alt", "volume_m3")


def equation_sanity_flags(grid: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per equation: domain errors, negative volumes, non-monotone diameter response."""
    w = Window.partitionBy("ecuacion_normalizada", "alt").orderBy("diam")
    stepped = grid.withColumn("prev", F.lag("volume_m3").over(w))
    decreasing = F.col("prev").isNotNull() & F.col("volume_m3").isNotNull() \
        & (F.col("volume_m3") < F.col("prev"))
    flags = stepped.groupBy("ecuacion_normalizada").agg(
        F.count_if(F.col("volume_m3").isNull()).alias("n_domain_errors"),
        F.count_if(F.col("volume_m3") < 0).alias("n_negative"),
        F.max(decreasing).alias("non_monotone"),
        F.max("volume_m3").alias("max_volume_m3"))
    used = catalog.groupBy("ecuacion_normalizada").agg(F.count(F.lit(1)).alias("n_rows"))
    return flags.join(used, "ecuacion_normalizada", "left").select(
        "ecuacion_normalizada", "n_domain_errors", "n_negative",
        F.coalesce("non_monotone", F.lit(False)).alias("non_monotone"), "max_volume_m3",
        F.coalesce("n_rows", F.lit(0).cast("bigint")).alias("n_rows"))
