"""Header and column discovery, and the layout checks that reject a workbook.

Discovery reads the cell table twice, whatever the number of workbooks:

1. :func:`column_profile` aggregates every (workbook, sheet, column) into one
   small row: extent, the squished row-1 and row-2 texts, and statistics of
   the data cells.  Sheet presence, the main-sheet checks, the rebuilt
   headers, the non-empty level columns, the chosen lookup columns and the
   description scores all derive from this profile
   (:func:`workbook_facts`, :func:`description_choice`).
2. :func:`level_check` pairs each level-sheet row's level and description
   cells, to reject workbooks whose descriptions are all numeric.

Everything known per workbook is gathered in :func:`layout_summary`; it is
small (one row per workbook) and :class:`WorkbookLayout` checkpoints it.
No step gathers a workbook into one task: groups are per column or per row.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from xylem.functions.text import UNSIGNED_DECIMAL, parse_level, squish, trim_blank
from xylem.operators.joins import join_lookup
from xylem.sources.cells import LEVEL_SHEET, MAIN_SHEET, READ_SHEETS, SOURCE_SHEET, workbook_scan

# Header keywords (lower case, accents kept) that locate lookup columns.
LEVEL_WORD = "nivel"
ASSIGN_WORD = "asign"
DESCRIPTION_WORD = "descrip"
SOURCE_WORD = "fuente"
LABEL_WORD = "refer"

# Problem codes, in report order.
PROBLEMS = (
    "missing_sheet",
    "main_too_few_rows",
    "main_not_10_columns",
    "main_blank_header",
    "level_column",
    "description_column",
    "numeric_descriptions",
    "source_columns",
)
MAIN_PROBLEMS = ("main_too_few_rows", "main_not_10_columns", "main_blank_header")

MAIN_COLUMNS = 10
MAIN_FIRST_DATA_ROW = 3
LEVEL_FIRST_DATA_ROW = 3
SOURCE_FIRST_DATA_ROW = 2

WB = "workbook_id"


def column_profile(cells: DataFrame) -> DataFrame:
    """One row per (workbook, sheet, column) of every sheet.

    ``h1``/``h2`` are the squished texts of rows 1 and 2 (null when blank);
    ``n_values``, ``sum_len`` and ``n_numeric`` describe the non-blank
    squished values of rows 3 and below.  The aggregation combines map-side,
    so its shuffle carries one partial row per column and task.
    """
    cleaned = cells.select(
        WB, "sheet", "row_no", "col_no",
        F.when(F.col("sheet").isin(*READ_SHEETS), trim_blank("value")).alias("v"))
    cleaned = cleaned.withColumn("sq", squish("v"))
    v, sq = F.col("v"), F.col("sq")
    data = (F.col("row_no") >= 3) & v.isNotNull()
    return cleaned.groupBy(WB, "sheet", "col_no").agg(
        F.max("row_no").alias("max_row"),
        F.max(F.when(F.col("row_no") == 1, sq)).alias("h1"),
        F.max(F.when(F.col("row_no") == 2, sq)).alias("h2"),
        F.count_if(data).alias("n_values"),
        F.sum(F.when(data, F.length(sq))).alias("sum_len"),
        F.count_if(data & sq.rlike(UNSIGNED_DECIMAL)).alias("n_numeric"))


def _sheet(profile: DataFrame, name: str) -> DataFrame:
    return profile.where(F.col("sheet") == name)


def reconstruct_headers(profile: DataFrame, main_ok: DataFrame) -> DataFrame:
    """One name per main-sheet column 1-10 from the two-row merged header.

    Columns 1-8 take their row-1 text and columns 9-10 their row-2 text.
    Only workbooks in ``main_ok`` give rows.
    """
    return (_sheet(profile, MAIN_SHEET).where(F.col("col_no").between(1, MAIN_COLUMNS))
            .join(main_ok, WB, "left_semi")
            .select(WB, "col_no", F.when(F.col("col_no") <= 8, F.col("h1"))
                    .otherwise(F.col("h2")).alias("header_name")))


def level_column_stats(profile: DataFrame) -> DataFrame:
    """Level-sheet columns: row-2 header and data statistics."""
    return _sheet(profile, LEVEL_SHEET).select(
        WB, "col_no", F.col("h2").alias("header"), "n_values", "sum_len", "n_numeric")


def drop_empty_columns(stats: DataFrame) -> DataFrame:
    """Level-sheet columns with at least one non-blank data cell, with their header."""
    return stats.where(F.col("n_values") > 0).select(WB, "col_no", "header")


def level_check(scanned: DataFrame, choice: DataFrame) -> DataFrame:
    """Per workbook: level-sheet rows whose level parses and whose description is text."""
    cells = (scanned.where((F.col("sheet") == LEVEL_SHEET)
                           & (F.col("row_no") >= LEVEL_FIRST_DATA_ROW))
             .transform(lambda df: join_lookup(df, choice.select(WB, "level_col", "desc_col"), WB))
             .where((F.col("col_no") == F.col("level_col"))
                    | (F.col("col_no") == F.col("desc_col"))))
    rows = cells.groupBy(WB, "row_no").agg(
        F.max(F.when(F.col("col_no") == F.col("level_col"), F.col("value"))).alias("lv"),
        F.max(F.when(F.col("col_no") == F.col("desc_col"), squish("value"))).alias("ds"))
    return rows.groupBy(WB).agg(F.count_if(
        parse_level("lv").isNotNull() & F.col("ds").isNotNull()
        & ~F.col("ds").rlike(UNSIGNED_DECIMAL)).alias("n_text_desc"))


def workbook_facts(profile: DataFrame) -> DataFrame:
    """Per workbook, in one aggregation over its column profile.

    Sheet presence, the main-sheet extent and filled header cells, the level
    column (from the non-empty level-sheet columns' headers) and the
    sources-sheet key and label columns.
    """
    sheet = F.col("sheet")
    main, level, source = sheet == MAIN_SHEET, sheet == LEVEL_SHEET, sheet == SOURCE_SHEET
    lh = F.lower(F.col("h2"))
    level_hdr = level & (F.col("n_values") > 0)
    nivel = level_hdr & lh.contains(LEVEL_WORD)
    both = nivel & lh.contains(ASSIGN_WORD)
    sh = F.lower(F.col("h1"))
    fuente = source & sh.contains(SOURCE_WORD)
    refer = source & sh.contains(LABEL_WORD)
    filled = main & ((F.col("col_no").between(1, 8) & F.col("h1").isNotNull())
                     | (F.col("col_no").isin(9, 10) & F.col("h2").isNotNull()))
    agg = profile.groupBy(WB).agg(
        F.max(main.cast("int")).alias("m"), F.max(level.cast("int")).alias("l"),
        F.max(source.cast("int")).alias("s"),
        F.max(F.when(main, F.col("max_row"))).alias("max_row"),
        F.max(F.when(main, F.col("col_no"))).alias("max_col"),
        F.count_if(filled).alias("n_header"),
        F.count_if(both).alias("n_both"), F.min(F.when(both, F.col("col_no"))).alias("c_both"),
        F.count_if(nivel).alias("n_nivel"), F.min(F.when(nivel, F.col("col_no"))).alias("c_nivel"),
        F.count_if(fuente).alias("n_source_headers"),
        F.min(F.when(fuente, F.col("col_no"))).alias("c_source"),
        F.count_if(refer).alias("n_label_headers"),
        F.min(F.when(refer, F.col("col_no"))).alias("c_label"))
    has_level = F.col("l") == 1
    return agg.select(
        WB, (F.col("m") == 1).alias("has_main"), has_level.alias("has_level"),
        (F.col("s") == 1).alias("has_source"), "max_row", "max_col", "n_header",
        F.when(has_level, F.when(F.col("n_both") == 1, F.col("c_both"))
               .when(F.col("n_nivel") == 1, F.col("c_nivel"))).alias("level_col"),
        "n_source_headers", "n_label_headers",
        F.when(F.col("n_source_headers") == 1, F.col("c_source")).alias("source_col"),
        F.when(F.col("n_label_headers") == 1, F.col("c_label")).alias("label_col"))


def description_choice(profile: DataFrame, facts: DataFrame) -> DataFrame:
    """Per workbook: description candidates and the winning column with its score.

    Candidates are the non-empty level-sheet columns, other than the level
    column, whose header contains the description keyword; the score is
    that of :func:`pick_description_column`.  One join with the small
    per-workbook facts and one aggregation.
    """
    cols = profile.where((F.col("sheet") == LEVEL_SHEET) & (F.col("n_values") > 0)
                         & F.lower(F.col("h2")).contains(DESCRIPTION_WORD))
    joined = join_lookup(cols, facts.select(WB, "level_col"), WB)
    cand = joined.where(F.col("level_col").isNull() | (F.col("col_no") != F.col("level_col")))
    n = F.col("n_values")
    score = F.col("sum_len") / n - F.lit(100.0) * (F.col("n_numeric") / n)
    agg = cand.groupBy(WB).agg(
        F.array_sort(F.collect_list("col_no")).alias("desc_candidates"),
        F.count(F.lit(1)).alias("n_cand"),
        F.max_by("col_no", F.struct(score, -F.col("col_no"))).alias("best_col"),
        F.max(score).alias("best"),
        F.first("level_col").alias("lc"))
    return agg.select(
        WB, "desc_candidates",
        F.when(F.col("lc").isNotNull(), F.col("best_col")).alias("desc_col"),
        F.when(F.col("lc").isNotNull() & (F.col("n_cand") > 1), F.col("best"))
        .cast("double").alias("score"))


def layout_summary(profile: DataFrame, scanned: DataFrame,
                   keep: Callable[[DataFrame], DataFrame] = lambda df: df) -> DataFrame:
    """One row per workbook: its sheets, chosen columns and layout problems.

    ``problems`` lists every check that rejects the workbook, in report
    order; a workbook with an empty list is valid.  ``keep`` may store the chosen
    columns, which are needed three times.
    """
    facts = workbook_facts(profile)
    desc = description_choice(profile, facts)
    wide = keep(facts.join(desc, WB, "left"))
    choice = wide.where(F.col("level_col").isNotNull() & F.col("desc_col").isNotNull()) \
        .select(WB, "level_col", "desc_col")
    text_desc = level_check(scanned, choice)
    wide = wide.join(text_desc, WB, "left")
    has_main, has_level, has_source = F.col("has_main"), F.col("has_level"), F.col("has_source")
    n_cand = F.coalesce(F.size("desc_candidates"), F.lit(0))
    checks = {
        "missing_sheet": ~(has_main & has_level & has_source),
        "main_too_few_rows": has_main & (F.col("max_row") < MAIN_FIRST_DATA_ROW),
        "main_not_10_columns": has_main & (F.col("max_col") != MAIN_COLUMNS),
        "main_blank_header": has_main & (F.col("n_header") < MAIN_COLUMNS),
        "level_column": has_level & F.col("level_col").isNull(),
        "description_column": has_level & (n_cand == 0),
        "numeric_descriptions": has_level & F.col("desc_col").isNotNull()
        & (F.coalesce("n_text_desc", F.lit(0)) == 0),
        "source_columns": has_source & ~((F.col("n_source_headers") == 1)
                                         & (F.col("n_label_headers") == 1)),
    }
    flags = F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name))
                                      for name, cond in checks.items()]))
    return wide.select(WB, "has_main", "has_level", "has_source", "level_col",
                       F.when(has_level, F.coalesce("desc_candidates",
                                                    F.array().cast("array<int>")))
                       .alias("desc_candidates"),
                       "source_col", "label_col", "desc_col", "score",
                       flags.alias("problems"))


def validate_workbook_layout(summary: DataFrame) -> DataFrame:
    """One row per (workbook, problem) for every layout problem that rejects it."""
    return summary.select(WB, F.explode("problems").alias("problem"))


class WorkbookLayout:
    """All layout discovery for a cell table.

    The column profile and the per-workbook summary are checkpointed: each
    is computed once, later plans read it as a leaf, and a lost executor
    never forces discovery to run again.  ``materialize=False`` keeps both as
    plain lazy plans.
    """

    def __init__(self, cells: DataFrame, materialize: bool = True):
        self.cells = cells
        self.scanned = workbook_scan(cells)
        self.materialize = materialize

    def _keep(self, df: DataFrame) -> DataFrame:
        if not self.materialize:
            return df
        from xylem.session import materialize
        return materialize(df)

    @cached_property
    def profile(self) -> DataFrame:
        return self._keep(column_profile(self.cells))

    @cached_property
    def summary(self) -> DataFrame:
        return self._keep(layout_summary(self.profile, self.scanned, self._keep))

    @cached_property
    def level_stats(self) -> DataFrame:
        return level_column_stats(self.profile)

    @cached_property
    def detected(self) -> DataFrame:
        """Workbooks with both lookup sheets and their chosen columns."""
        return (self.summary.where(F.col("has_level") & F.col("has_source"))
                .select(WB, "level_col", "desc_candidates", "source_col", "label_col"))

    @cached_property
    def picked(self) -> DataFrame:
        return (self.summary.where(F.col("desc_col").isNotNull() & F.col("has_source"))
                .select(WB, "desc_col", "score"))

    @cached_property
    def problems(self) -> DataFrame:
        return validate_workbook_layout(self.summary)

    @cached_property
    def valid(self) -> DataFrame:
        """Workbooks without any layout problem."""
        return self.summary.where(F.size("problems") == 0).select(WB)

    @cached_property
    def valid_choice(self) -> DataFrame:
        """Valid workbooks with their chosen lookup columns."""
        return self.summary.where(F.size("problems") == 0).select(
            WB, "level_col", "desc_col", "source_col", "label_col")

    @cached_property
    def main_ok(self) -> DataFrame:
        """Workbooks whose main sheet is present and well formed."""
        bad = F.array(*[F.lit(p) for p in MAIN_PROBLEMS])
        return (self.summary.where(F.col("has_main")
                                   & (F.size(F.array_intersect("problems", bad)) == 0))
                .select(WB))

    def reconstruct_headers(self) -> DataFrame:
        return reconstruct_headers(self.profile, self.main_ok)

    def drop_empty_columns(self) -> DataFrame:
        return drop_empty_columns(self.level_stats)
