"""Build small cell tables for tests: workbooks written as lists of rows."""

from __future__ import annotations

from xylem.sources.cells import CELL_SCHEMA

MAIN = "Ecuaciones_asignadas"
LEVEL = "NivelesdeAsignación"
SOURCE = "Referencias"

MAIN_HEADER_1 = ["Estado", "Clave UMAFOR", "CVEECON4", "NombreCientifico APG",
                 "Nivel de asignación", "Clave ecuación", "Ecuación", "Fuente",
                 "Rangos de aplicabilidad", None]
MAIN_HEADER_2 = [None] * 8 + ["Diámetro normal (cm)", "Altura total (m)"]
LEVEL_ROWS = [["Niveles de asignación", None, None, None],
              ["Nivel de asignación", None, "Descripción", "Descripción"],
              ["1", None, "1.0", "Ecuación propia del taxón"],
              ["2", None, "2.0", "Ecuación del género"],
              ["Nota", None, None, "Texto libre"]]
SOURCE_ROWS = [["Clave fuente", "Referencia"],
               ["F1", 'Autor, A. (2001). "Tablas de volumen"'],
               ["F2", "Autor, B. (1999)"]]


def sheet_cells(workbook_id, sheet, rows):
    """Cells of a sheet given as a list of rows (None for a blank cell)."""
    out = []
    for r, row in enumerate(rows, start=1):
        for c, value in enumerate(row, start=1):
            out.append((workbook_id, sheet, r, c, value))
    return out


def workbook(workbook_id, data_rows, level_rows=None, source_rows=None,
             header_1=None, header_2=None):
    """All cells of one workbook with the standard headers unless given."""
    main = [header_1 or MAIN_HEADER_1, header_2 or MAIN_HEADER_2] + data_rows
    cells = sheet_cells(workbook_id, MAIN, main)
    if level_rows is not False:
        cells += sheet_cells(workbook_id, LEVEL, level_rows or LEVEL_ROWS)
    if source_rows is not False:
        cells += sheet_cells(workbook_id, SOURCE, source_rows or SOURCE_ROWS)
    return cells


def cell_frame(spark, cells):
    return spark.createDataFrame(cells, CELL_SCHEMA)
