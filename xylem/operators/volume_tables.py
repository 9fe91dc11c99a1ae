"""Local volume tables: volume from diameter alone, where heights were not measured."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from xylem.operators.heights import finite_positive

MIN_FIT_TREES = 10


def fit_volume_tables(choice: DataFrame, current: DataFrame, min_trees: int = MIN_FIT_TREES) -> DataFrame:
    """Per state and taxon, ln(volume) = a + b ln(diameter) by ordinary least squares.

    ``choice`` holds one volume per tree.  Only volumes from equations whose
    ranges contain the tree are used.  Groups with fewer than ``min_trees``
    trees, or with one diameter or volume throughout, have no table.
    """
    diameters = current.where(finite_positive("diam_cm")).select("record_id", "diam_cm")
    trees = choice.where("volume_m3 > 0 and in_range and estado is not null and taxon is not null").join(
        diameters, "record_id")
    y, x = F.ln("volume_m3"), F.ln("diam_cm")
    return (trees.groupBy("estado", "taxon").agg(
        F.count(F.lit(1)).alias("n_fit"), F.regr_intercept(y, x).alias("a"), F.regr_slope(y, x).alias("b"),
        F.regr_r2(y, x).alias("r2"), F.min("diam_cm").alias("min_diam_cm"), F.max("diam_cm").alias("max_diam_cm"),
        (F.min("volume_m3") < F.max("volume_m3")).alias("varied"))
        .where((F.col("n_fit") >= min_trees) & (F.col("min_diam_cm") < F.col("max_diam_cm")) & F.col("varied"))
        .drop("varied"))
