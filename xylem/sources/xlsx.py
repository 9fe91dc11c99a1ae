"""Read a folder of XLSX workbooks into the cell table, many files at once.

The folder is listed and loaded with Spark's ``binaryFile`` source, one row
per file, and ``mapInArrow`` turns each file into cells inside the tasks, so
files are parsed in parallel across the cluster.  A file is read with the
standard ``zipfile`` module and its sheets with an incremental XML parser,
and cells leave the task in Arrow batches of bounded size.

Handled: sheet names and their relationship targets, shared strings
(including rich text runs), inline strings, formula cells with cached
values, booleans and numbers (kept as the text stored in the file), cells
without explicit references, and the used range: blank cells inside the
sheet's stated dimension come out as nulls, as in the cell table.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from xylem.sources.cells import CELL_SCHEMA, READ_SHEETS

_NS_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_NS_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_NS_PKG = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_REF = re.compile(r"^([A-Z]+)([0-9]+)$")

ARROW_SCHEMA = pa.schema([("workbook_id", pa.string()), ("sheet", pa.string()),
                          ("row_no", pa.int64()), ("col_no", pa.int32()),
                          ("value", pa.string())])
BATCH_CELLS = 8192


def column_number(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _split_ref(ref: str):
    m = _REF.match(ref or "")
    if not m:
        return None, None
    return int(m.group(2)), column_number(m.group(1))


def _text_of(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{_NS_MAIN}t"))


def _sheet_targets(zf: zipfile.ZipFile):
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    target = {r.get("Id"): r.get("Target") for r in rels.iter(f"{_NS_PKG}Relationship")}
    out = []
    for sh in wb.iter(f"{_NS_MAIN}sheet"):
        t = target.get(sh.get(f"{_NS_REL}id"))
        if t is None:
            continue
        path = t.lstrip("/") if t.startswith("/") else posixpath.normpath(posixpath.join("xl", t))
        out.append((sh.get("name"), path))
    return out


def _shared_strings(zf: zipfile.ZipFile):
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    out = []
    with zf.open("xl/sharedStrings.xml") as fh:
        for _ev, el in ET.iterparse(fh):
            if el.tag == f"{_NS_MAIN}si":
                out.append(_text_of(el))
                el.clear()
    return out


def iter_sheet_cells(fh, shared):
    """Yield (row_no, col_no, value) for one sheet, blanks in the used range as None."""
    max_col = max_row = None
    last_row = 0
    for ev, el in ET.iterparse(fh, events=("start", "end")):
        tag = el.tag
        if ev == "start" and tag == f"{_NS_MAIN}dimension":
            ref = (el.get("ref") or "").split(":")[-1]
            r, c = _split_ref(ref)
            if r is not None:
                max_row, max_col = r, c
        if ev != "end" or tag != f"{_NS_MAIN}row":
            continue
        row_no = int(el.get("r")) if el.get("r") else last_row + 1
        if max_col is not None:
            for gap in range(last_row + 1, row_no):
                for c in range(1, max_col + 1):
                    yield gap, c, None
        seen = {}
        next_col = 1
        for c_el in el.iter(f"{_NS_MAIN}c"):
            _r, col = _split_ref(c_el.get("r"))
            col = col or next_col
            next_col = col + 1
            kind = c_el.get("t")
            v = c_el.find(f"{_NS_MAIN}v")
            if kind == "inlineStr":
                is_el = c_el.find(f"{_NS_MAIN}is")
                value = _text_of(is_el) if is_el is not None else None
            elif v is None:
                value = None
            elif kind == "s":
                value = shared[int(v.text)]
            else:
                value = v.text
            seen[col] = value
        width = max(max_col or 0, max(seen) if seen else 0)
        for c in range(1, width + 1):
            if c in seen or max_col is not None:
                yield row_no, c, seen.get(c)
        last_row = row_no
        el.clear()
    if max_col is not None and max_row is not None:
        for gap in range(last_row + 1, max_row + 1):
            for c in range(1, max_col + 1):
                yield gap, c, None


def workbook_cells_of(content: bytes, workbook_id: str, sheets=None):
    """Yield cell tuples of one XLSX file's sheets (all sheets when ``sheets`` is None)."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        shared = _shared_strings(zf)
        for name, path in _sheet_targets(zf):
            if sheets is not None and name not in sheets:
                continue
            with zf.open(path) as fh:
                for row_no, col_no, value in iter_sheet_cells(fh, shared):
                    yield workbook_id, name, row_no, col_no, value


def _stem(path: str) -> str:
    base = posixpath.basename(path)
    return base[:-5] if base.lower().endswith(".xlsx") else base


def _parser(sheets):
    def parse(batches):
        buf = {k: [] for k in ARROW_SCHEMA.names}

        def flush():
            batch = pa.RecordBatch.from_pydict(buf, schema=ARROW_SCHEMA)
            for k in buf:
                buf[k] = []
            return batch

        for batch in batches:
            paths = batch.column("path").to_pylist()
            contents = batch.column("content")
            for i, path in enumerate(paths):
                for cell in workbook_cells_of(contents[i].as_py(), _stem(path), sheets):
                    for k, v in zip(ARROW_SCHEMA.names, cell):
                        buf[k].append(v)
                    if len(buf["row_no"]) >= BATCH_CELLS:
                        yield flush()
        if buf["row_no"]:
            yield flush()
    return parse


def read_xlsx_workbooks(spark: SparkSession, folder: str, sheets=READ_SHEETS) -> DataFrame:
    """Cells of every ``.xlsx`` file under ``folder``; workbook_id is the file name stem.

    ``sheets`` limits the sheets read (``None`` reads all of them).
    """
    from xylem.session import ship_package
    ship_package(spark)
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
             .option("recursiveFileLookup", "true").load(folder).select("path", "content"))
    wanted = None if sheets is None else tuple(sheets)
    return files.mapInArrow(_parser(wanted), CELL_SCHEMA)
