"""Trees whose height and diameter don't fit together for their taxon."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from xylem.functions.text import squish
from xylem.operators.heights import finite_positive
from xylem.operators.joins import join_lookup
from xylem.operators.medians import exact_medians
from xylem.session import materialize, store

MIN_TREES = 10
LEAST_SPREAD = 1e-9
MAX_SCORE = 3.5
# Makes the median deviation comparable with a standard deviation.
NORMAL_SHARE = 0.6745


def screen_outliers(current: DataFrame) -> DataFrame:
    """Trees far from the usual ratio of height to diameter of their taxon.

    The score is the distance of ln(height / diameter) from the taxon's median,
    measured in median deviations.  Negative scores are too thick or too short
    trees, positive ones too thin or too tall.  Trees without a taxon or with a
    missing or impossible size are left out, as are taxa with fewer than
    ``MIN_TREES`` trees or without any spread.
    """
    taxon = squish("taxon")
    trees = store(current.where((taxon != "") & finite_positive("diam_cm") & finite_positive("alt_m")).select(
        "record_id", taxon.alias("taxon"), "diam_cm", "alt_m", F.ln(F.col("alt_m") / F.col("diam_cm")).alias("x")))
    centre = exact_medians(trees, "taxon", "x", "record_id").where(F.col("n") >= MIN_TREES).select(
        "taxon", F.col("n").alias("n_taxon"), F.col("median").alias("median_x"))
    apart = join_lookup(trees, materialize(centre), "taxon").withColumn("apart", F.abs(F.col("x") - F.col("median_x")))
    spread = exact_medians(apart, "taxon", "apart", "record_id").where(F.col("median") >= LEAST_SPREAD).select(
        "taxon", F.col("median").alias("mad_x"))
    score = NORMAL_SHARE * (F.col("x") - F.col("median_x")) / F.col("mad_x")
    return (join_lookup(apart, materialize(spread), "taxon").withColumn("score", score)
            .where(F.abs("score") > MAX_SCORE)
            .select("record_id", "taxon", "diam_cm", "alt_m", "n_taxon", "median_x", "mad_x", "score"))
