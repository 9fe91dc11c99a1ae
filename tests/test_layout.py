"""Layout checks on small synthetic workbooks, including every rejection."""

from __future__ import annotations

from cells_builder import LEVEL, LEVEL_ROWS, MAIN_HEADER_1, SOURCE, SOURCE_ROWS, cell_frame, \
    sheet_cells, workbook
from xylem.plans.ingest import CatalogIngest

GOOD_ROW = ["Durango", "0101", "13.2.1.1", "Pinus durangensis", "1", "EQ1",
            "Exp(-10.01137401 + 1.97688779*Ln(Diam) + 1.02860759*Ln(Alt))", "F1",
            "7.5-132.5", "2.5 - 40"]


def problems(spark, cells):
    ing = CatalogIngest(cell_frame(spark, cells))
    return {(r["workbook_id"], r["problem"]) for r in ing.problems.collect()}


def test_valid_workbook_has_no_problem(spark):
    assert problems(spark, workbook("ok", [GOOD_ROW])) == set()


def test_each_rejection(spark):
    cells = []
    cells += workbook("few_rows", [])
    cells += workbook("nine_cols", [GOOD_ROW[:9]], header_1=MAIN_HEADER_1[:9],
                      header_2=[None] * 8 + ["Diámetro"])
    eleven = GOOD_ROW + ["extra"]
    cells += workbook("eleven_cols", [eleven])
    blank_header = list(MAIN_HEADER_1)
    blank_header[2] = "   "
    cells += workbook("blank_header", [GOOD_ROW], header_1=blank_header)
    no_level = [r[:] for r in LEVEL_ROWS]
    no_level[1][0] = "Clave"
    cells += workbook("no_level_header", [GOOD_ROW], level_rows=no_level)
    two_levels = [r + [r[0]] for r in LEVEL_ROWS]
    cells += workbook("two_level_headers", [GOOD_ROW], level_rows=two_levels)
    no_desc = [r[:] for r in LEVEL_ROWS]
    no_desc[1][2] = "Otra"
    no_desc[1][3] = "Texto"
    cells += workbook("no_description", [GOOD_ROW], level_rows=no_desc)
    numeric = [r[:3] for r in LEVEL_ROWS]
    cells += workbook("numeric_descriptions", [GOOD_ROW], level_rows=numeric)
    two_keys = [["Fuente", "Fuente bis", "Referencia"], ["F1", "F1", "x"]]
    cells += workbook("two_source_keys", [GOOD_ROW], source_rows=two_keys)
    no_label = [["Fuente", "Nota"], ["F1", "x"]]
    cells += workbook("no_label", [GOOD_ROW], source_rows=no_label)
    cells += workbook("missing_sheet", [GOOD_ROW], source_rows=False)
    # The level sheet name spelt with a decomposed accent is another sheet.
    decomposed = [(w, "NivelesdeAsignación" if s == LEVEL else s, r, c, v)
                  for (w, s, r, c, v) in workbook("decomposed", [GOOD_ROW])]
    cells += decomposed
    got = problems(spark, cells)
    assert ("few_rows", "main_too_few_rows") in got
    assert ("nine_cols", "main_not_10_columns") in got
    assert ("eleven_cols", "main_not_10_columns") in got
    assert ("blank_header", "main_blank_header") in got
    assert ("no_level_header", "level_column") in got
    assert ("two_level_headers", "level_column") in got
    assert ("no_description", "description_column") in got
    assert ("numeric_descriptions", "numeric_descriptions") in got
    assert ("two_source_keys", "source_columns") in got
    assert ("no_label", "source_columns") in got
    assert ("missing_sheet", "missing_sheet") in got
    assert ("decomposed", "missing_sheet") in got


def test_description_pick_skips_numeric_decoy(spark):
    ing = CatalogIngest(cell_frame(spark, workbook("wb", [GOOD_ROW])))
    (row,) = ing.layout.picked.collect()
    assert row["desc_col"] == 4 and row["score"] is not None


def test_lookup_repeats_multiply_rows(spark):
    levels = [r[:] for r in LEVEL_ROWS] + [["1", None, "1.0", "Otra descripción del nivel 1"]]
    sources = SOURCE_ROWS + [["F1", "Segunda etiqueta"], ["f1", "minúscula"], ["  ", "sin clave"]]
    rows = [GOOD_ROW, GOOD_ROW[:7] + ["f1"] + GOOD_ROW[8:],
            [None, None, None, "Solo taxón", None, None, None, None, None, None],
            [None] * 10]
    ing = CatalogIngest(cell_frame(spark, workbook("wb", rows, levels, sources)))
    cat = ing.catalog.collect()
    # Row 3: level 1 listed twice x source F1 listed twice = 4 rows.
    assert sum(1 for r in cat if r["row_no"] == 3) == 4
    # Row 4 cites 'f1', which only the lower-case key matches.
    assert {r["fuente_referencia"] for r in cat if r["row_no"] == 4} == {"minúscula"}
    # Rows with only a taxon or nothing are blank rows and are dropped.
    assert {r["row_no"] for r in cat} == {3, 4}
    (d,) = ing.diagnostics.collect()
    assert d["n_joined"] == d["n_dropped_blank"] + d["n_written"]
    assert d["n_written"] == len(cat) and d["n_dropped_blank"] == 2
    assert d["n_references"] == 4


def test_layout_is_per_workbook(spark):
    # Two workbooks with their level columns in different places resolve together.
    moved = [[r[3], r[1], r[2], r[0]] for r in LEVEL_ROWS]
    cells = workbook("a", [GOOD_ROW]) + workbook("b", [GOOD_ROW], level_rows=moved)
    ing = CatalogIngest(cell_frame(spark, cells))
    cols = {r["workbook_id"]: (r["level_col"], r["desc_candidates"])
            for r in ing.layout.detected.collect()}
    assert cols == {"a": (1, [3, 4]), "b": (4, [1, 3])}
    descs = {(r["workbook_id"], r["nivel_asignacion_desc"]) for r in ing.catalog.collect()}
    assert descs == {("a", "Ecuación propia del taxón"), ("b", "Ecuación propia del taxón")}
