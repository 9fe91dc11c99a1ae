"""Applying the catalog to trees: matching, evaluation, choice and rollups.

A tree matches the catalog rows of its workbook with the same squished
state, unit, ecoregion and taxon.  The match is a left equi-join of trees
(large) to catalog main rows (small); adaptive execution broadcasts the
catalog when its measured size allows and splits skewed tree partitions
(a hot taxon) otherwise.  Equations are evaluated as native expressions
(see :mod:`xylem.functions.equations`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from xylem.functions import equations as eqn
from xylem.functions.text import squish

WB = "workbook_id"

NO_EQUATION = "no_equation"
MISSING_EQUATION = "missing_equation"
UNSUPPORTED = "unsupported"
DOMAIN_ERROR = "domain_error"
OK = "ok"

# A tree and its match keys.  Trees meet the catalog by these keys, so a report per
# tree that groups by all of them needs no further shuffle.
TREE = ("record_id", WB, "t_estado", "t_umafor", "t_eco", "t_taxon")

EVALUATION_COLUMNS = ("record_id", "plot_id", "tree_no", "workbook_id", "row_no",
                      "clave_ecuacion", "nivel_asignacion", "volume_m3", "eval_status",
                      "in_range")


def catalog_main_rows(catalog: DataFrame) -> DataFrame:
    """Catalog rows once per (workbook_id, row_no); lookup repeats collapse."""
    return catalog.dropDuplicates([WB, "row_no"])


def prepared_catalog(catalog: DataFrame, info: DataFrame | None = None) -> DataFrame:
    """Catalog main rows with the equation shape, coefficients and support flag."""
    main = catalog_main_rows(catalog).select(
        WB, "row_no", "estado", "clave_umafor", "cveecon4", "nombrecientifico_apg_raw",
        "clave_ecuacion", "nivel_asignacion", "ecuacion_normalizada", "parse_status",
        "dbh_min_cm", "dbh_max_cm", "alt_min_m", "alt_max_m")
    if info is None:
        info = eqn.equation_info(main)
    return main.join(info, "ecuacion_normalizada", "left")


def tree_keys(trees: DataFrame, alt_col: str = "alt_m", also: tuple[str, ...] = ()) -> DataFrame:
    """Trees with their squished match keys, and the columns ``also`` as they are."""
    return trees.select(
        "record_id", "plot_id", "tree_no", WB,
        squish("estado").alias("t_estado"), squish("clave_umafor").alias("t_umafor"),
        squish("cveecon4").alias("t_eco"), squish("taxon").alias("t_taxon"),
        "diam_cm", F.col(alt_col).alias("alt_eval"), *also)


def in_bounds(x: F.Column, lo: F.Column, hi: F.Column) -> F.Column:
    """Inclusive bound check with null bounds open."""
    return (lo.isNull() | (x >= lo)) & (hi.isNull() | (x <= hi))


class EquationTable:
    """The catalog side of an evaluation, which many evaluations can share.

    Holds the prepared catalog rows, the equation shapes evaluated natively, and
    ``overflow``: whether there are others.
    """

    def __init__(self, catalog: DataFrame, shape_cap: int = eqn.DEFAULT_SHAPE_CAP, materialize: bool = True):
        cat = prepared_catalog(catalog).withColumns({
            "shape": eqn.canonical_shape("shape"), "coefficients": eqn.signed_coefficients("ecuacion_normalizada")})
        if materialize:
            # The catalog side is small next to the trees; checkpointing it
            # computes the ingest once for the shape plan and the join.
            from xylem.session import checkpoint_root
            checkpoint_root(cat.sparkSession)
            cat = cat.checkpoint(eager=True)
        self.rows = cat
        shapes, self.overflow = eqn.plan_shapes(cat.select("shape", "supported").where(
            F.col("shape").isNotNull()), usage=cat.select("shape"), cap=shape_cap)
        self.shapes = [s for s in shapes if eqn.is_native_shape(s)]


class Evaluation:
    """Trees matched to catalog rows and evaluated, kept with internal columns.

    ``frame`` holds one row per tree and matching main-sheet row (or one row
    with null row_no for a tree without match) plus the tree keys, measures
    and the row's bounds, which the reports below reuse, and the trees' columns
    named in ``also``.
    """

    def __init__(self, trees: DataFrame, catalog: DataFrame | EquationTable, alt_col: str = "alt_m",
                 shape_cap: int = eqn.DEFAULT_SHAPE_CAP, materialize: bool = True, also: tuple[str, ...] = ()):
        table = catalog if isinstance(catalog, EquationTable) else EquationTable(catalog, shape_cap, materialize)
        self.catalog = cat = table.rows
        shapes, overflow = table.shapes, table.overflow
        t = tree_keys(trees, alt_col, also)
        c = (cat.withColumn("shape_id", eqn.shape_ids(shapes, F.col("shape")))
             .withColumnRenamed(WB, "c_wb"))
        cond = ((t[WB] == c["c_wb"]) & (t["t_estado"] == c["estado"])
                & (t["t_umafor"] == c["clave_umafor"]) & (t["t_eco"] == c["cveecon4"])
                & (t["t_taxon"] == c["nombrecientifico_apg_raw"]))
        joined = t.join(c, cond, "left").drop("c_wb")
        valued = eqn.evaluate(joined, shapes, overflow, diam="diam_cm", alt="alt_eval",
                              out="__value", shape_id="shape_id")
        matched = F.col("row_no").isNotNull()
        status = (F.when(~matched, F.lit(NO_EQUATION))
                  .when(F.col("parse_status") == MISSING_EQUATION, F.lit(MISSING_EQUATION))
                  .when(~F.coalesce(F.col("supported"), F.lit(False)), F.lit(UNSUPPORTED))
                  .when(F.col("__value").isNull(), F.lit(DOMAIN_ERROR))
                  .otherwise(F.lit(OK)))
        d, a = F.col("diam_cm"), F.col("alt_eval")
        in_range = F.when(
            matched & d.isNotNull() & a.isNotNull(),
            in_bounds(d, F.col("dbh_min_cm"), F.col("dbh_max_cm"))
            & in_bounds(a, F.col("alt_min_m"), F.col("alt_max_m")))
        self.frame = valued.select(
            "record_id", "plot_id", "tree_no", WB, "row_no", "clave_ecuacion",
            "nivel_asignacion",
            F.when(status == OK, F.col("__value")).alias("volume_m3"),
            status.alias("eval_status"), in_range.alias("in_range"),
            "t_estado", "t_umafor", "t_eco", "t_taxon", "diam_cm", "alt_eval",
            "dbh_min_cm", "dbh_max_cm", "alt_min_m", "alt_max_m", *also)

    def result(self) -> DataFrame:
        return self.frame.select(*EVALUATION_COLUMNS)


def evaluate_tree_volumes(trees: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each current tree's volume by every catalog equation assigned to it."""
    return Evaluation(trees, catalog).result()


def tree_volume_choice(frame: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """One volume per tree: the ok row of the most specific level, then smallest row.

    ``also`` names further columns of the trees to keep.
    """
    ok = frame.where(F.col("eval_status") == OK)
    first = F.min(F.struct(F.col("nivel_asignacion").isNull().alias("no_level"), "nivel_asignacion", "row_no",
                           "plot_id", "volume_m3", "in_range", *also))
    return ok.groupBy(*TREE).agg(first.alias("c")).select(
        "record_id", "c.plot_id", F.col("t_estado").alias("estado"), F.col("t_taxon").alias("taxon"), WB,
        "c.row_no", "c.nivel_asignacion", "c.volume_m3", "c.in_range", *[F.col(f"c.{c}").alias(c) for c in also])


def volume_by_plot(current: DataFrame, choice: DataFrame) -> DataFrame:
    """Per sample plot: trees, trees with a chosen volume, and their total volume."""
    trees = current.groupBy("plot_id").agg(F.count(F.lit(1)).alias("n_trees"))
    vols = choice.groupBy("plot_id").agg(F.count(F.lit(1)).alias("n_with_volume"),
                                         F.sum("volume_m3").alias("total_volume_m3"))
    return (trees.join(vols, "plot_id", "left").select(
        "plot_id", "n_trees",
        F.coalesce("n_with_volume", F.lit(0).cast("bigint")).alias("n_with_volume"),
        F.coalesce("total_volume_m3", F.lit(0.0)).alias("total_volume_m3")))


def volume_by_state_taxon(choice: DataFrame) -> DataFrame:
    """Per (state, taxon): trees, total and mean chosen volume."""
    return (choice.groupBy("estado", "taxon").agg(
        F.count(F.lit(1)).alias("n_trees"), F.sum("volume_m3").alias("total_volume_m3"))
        .withColumn("mean_volume_m3", F.col("total_volume_m3") / F.col("n_trees")))


def top_taxa_by_volume(by_state_taxon: DataFrame, k: int = 5) -> DataFrame:
    """Per state, the k taxa with the largest total volume (ties by taxon)."""
    from pyspark.sql import Window
    w = Window.partitionBy("estado").orderBy(F.desc("total_volume_m3"), F.asc("taxon"))
    return (by_state_taxon.where(F.col("estado").isNotNull() & F.col("taxon").isNotNull())
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("estado", F.col("rank").cast("int").alias("rank"), "taxon",
                    "total_volume_m3"))


def compare_equations_at_tree(frame: DataFrame) -> DataFrame:
    """Trees with two or more ok volumes: their spread and max/min ratio."""
    return (frame.where(F.col("eval_status") == OK).groupBy(*TREE).agg(
        F.count(F.lit(1)).alias("n_equations"),
        F.min("volume_m3").alias("min_volume_m3"),
        F.max("volume_m3").alias("max_volume_m3"))
        .where(F.col("n_equations") >= 2).drop(*TREE[1:])
        .withColumn("ratio", F.when(F.col("min_volume_m3") > 0,
                                    F.col("max_volume_m3") / F.col("min_volume_m3"))))


def measurement_equation_coverage(frame: DataFrame) -> DataFrame:
    """Per squished state: trees, trees with a match, trees with an ok volume."""
    per_tree = frame.groupBy(*TREE).agg(
        F.max(F.col("row_no").isNotNull().cast("int")).alias("m"),
        F.max((F.col("eval_status") == OK).cast("int")).alias("e"))
    return (per_tree.groupBy(F.col("t_estado").alias("estado")).agg(
        F.count(F.lit(1)).alias("n_trees"),
        F.sum("m").cast("bigint").alias("n_matched"),
        F.sum("e").cast("bigint").alias("n_evaluated"))
        .withColumn("share_matched", F.col("n_matched") / F.col("n_trees")))


def trees_without_equation(frame: DataFrame, catalog: DataFrame) -> DataFrame:
    """Groups of trees with no catalog match, and whether their taxon is known."""
    gaps = (frame.where(F.col("eval_status") == NO_EQUATION)
            .groupBy(WB, F.col("t_estado").alias("estado"),
                     F.col("t_umafor").alias("clave_umafor"),
                     F.col("t_eco").alias("cveecon4"), F.col("t_taxon").alias("taxon"))
            .agg(F.count(F.lit(1)).alias("n_trees")))
    known = (catalog.where(F.col("nombrecientifico_apg_raw").isNotNull())
             .select(WB, F.col("nombrecientifico_apg_raw").alias("taxon")).distinct()
             .withColumn("catalog_has_taxon", F.lit(True)))
    return (gaps.join(known, [WB, "taxon"], "left")
            .select(WB, "estado", "clave_umafor", "cveecon4", "taxon", "n_trees",
                    F.coalesce("catalog_has_taxon", F.lit(False)).alias("catalog_has_taxon")))


def out_of_range_trees(frame: DataFrame) -> DataFrame:
    """Tree-equation pairs outside the row's stated applicability ranges."""
    d, a = F.col("diam_cm"), F.col("alt_eval")

    def broken(x, bound, below):
        return F.coalesce((x < bound) if below else (x > bound), F.lit(False))

    return (frame.where(F.col("in_range") == F.lit(False)).select(
        "record_id", "row_no", "diam_cm", F.col("alt_eval").alias("alt_m"),
        broken(d, F.col("dbh_min_cm"), True).alias("below_dbh"),
        broken(d, F.col("dbh_max_cm"), False).alias("above_dbh"),
        broken(a, F.col("alt_min_m"), True).alias("below_alt"),
        broken(a, F.col("alt_max_m"), False).alias("above_alt")))


def approx_volume_quantiles_by_taxon(choice: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per taxon: exact tree count, approximate median and 90th percentile volume."""
    q = F.percentile_approx("volume_m3", [0.5, 0.9], accuracy)
    return (choice.groupBy("taxon").agg(F.count(F.lit(1)).alias("n_trees"), q.alias("q"))
            .select("taxon", "n_trees", F.col("q")[0].alias("p50_m3"),
                    F.col("q")[1].alias("p90_m3")))


def approx_distinct_plots_by_state(current: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per squished state: exact record count and approximate distinct plots."""
    return current.groupBy(squish("estado").alias("estado")).agg(
        F.count(F.lit(1)).alias("n_trees"),
        F.approx_count_distinct("plot_id", rsd).alias("approx_plots"))


def approx_diameter_quantiles_by_equation(frame: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per catalog main row: served trees' diameter quantiles against its stated range."""
    served = frame.where(F.col("row_no").isNotNull() & F.col("diam_cm").isNotNull())
    inside = in_bounds(F.col("diam_cm"), F.col("dbh_min_cm"), F.col("dbh_max_cm"))
    q = F.percentile_approx("diam_cm", [0.05, 0.95], accuracy)
    return (served.groupBy(WB, "row_no").agg(
        F.count(F.lit(1)).alias("n_trees"), q.alias("q"),
        F.first("dbh_min_cm").alias("dbh_min_cm"), F.first("dbh_max_cm").alias("dbh_max_cm"),
        F.avg(inside.cast("double")).alias("share_in_range"))
        .select(WB, "row_no", "n_trees", F.col("q")[0].alias("p05_diam_cm"),
                F.col("q")[1].alias("p95_diam_cm"), "dbh_min_cm", "dbh_max_cm",
                "share_in_range"))
