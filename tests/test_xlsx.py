"""The XLSX reader: shared and inline strings, numbers, gaps, sheet selection."""

from __future__ import annotations

import os

from xlsx_writer import xlsx_bytes
from xylem.session import new_output_dir
from xylem.sources.xlsx import read_xlsx_workbooks


def test_reads_folder_of_workbooks(spark):
    folder = new_output_dir(spark, "test-xlsx")
    os.makedirs(folder, exist_ok=True)
    main = {(1, 1): "Estado", (1, 2): " Clave  UMAFOR ", (3, 1): "Durango", (3, 2): "0101",
            (3, 3): 2.5, (4, 3): None, (5, 1): 'Texto "con" <marcas> & más'}
    levels = {(1, 1): "Niveles", (2, 1): "Nivel de asignación"}
    notes = {(1, 1): "Notas técnicas"}
    with open(os.path.join(folder, "wb-a.xlsx"), "wb") as fh:
        fh.write(xlsx_bytes({"Ecuaciones_asignadas": main, "NivelesdeAsignación": levels,
                             "Notas_técnicas": notes}))
    with open(os.path.join(folder, "wb-b.xlsx"), "wb") as fh:
        fh.write(xlsx_bytes({"Referencias": {(1, 1): "Fuente", (2, 1): "F1"}}, shared=False))
    cells = {(r["workbook_id"], r["sheet"], r["row_no"], r["col_no"]): r["value"]
             for r in read_xlsx_workbooks(spark, folder).collect()}
    assert cells[("wb-a", "Ecuaciones_asignadas", 1, 2)] == " Clave  UMAFOR "
    assert cells[("wb-a", "Ecuaciones_asignadas", 3, 2)] == "0101"
    assert cells[("wb-a", "Ecuaciones_asignadas", 3, 3)] == "2.5"
    assert cells[("wb-a", "Ecuaciones_asignadas", 5, 1)] == 'Texto "con" <marcas> & más'
    # Blank cells inside the used range (A1:C5) come out as nulls, rows 2 and 4 included.
    assert cells[("wb-a", "Ecuaciones_asignadas", 2, 3)] is None
    assert cells[("wb-a", "Ecuaciones_asignadas", 4, 1)] is None
    assert sum(1 for k in cells if k[:2] == ("wb-a", "Ecuaciones_asignadas")) == 15
    assert cells[("wb-b", "Referencias", 2, 1)] == "F1"
    assert not any(k[1] == "Notas_técnicas" for k in cells)
