"""Write small XLSX files for tests (a minimal SpreadsheetML package)."""

from __future__ import annotations

import io
import zipfile
from xml.sax.saxutils import escape


def _col_letters(n: int) -> str:
    s = ""
    while n:
        n, r = divmod(n - 1, 26)
        s = chr(65 + r) + s
    return s


def xlsx_bytes(sheets: dict, shared: bool = True, dimension: bool = True) -> bytes:
    """``sheets`` maps a sheet name to {(row, col): value}; numbers stay numbers."""
    strings, index = [], {}
    parts = {}
    for i, (name, cells) in enumerate(sheets.items(), start=1):
        rows = {}
        for (r, c), v in cells.items():
            rows.setdefault(r, []).append((c, v))
        xml_rows = []
        for r in sorted(rows):
            cs = []
            for c, v in sorted(rows[r]):
                ref = f"{_col_letters(c)}{r}"
                if v is None:
                    cs.append(f'<c r="{ref}"/>')
                elif isinstance(v, (int, float)):
                    cs.append(f'<c r="{ref}"><v>{v}</v></c>')
                elif shared:
                    k = index.setdefault(v, len(strings))
                    if k == len(strings):
                        strings.append(v)
                    cs.append(f'<c r="{ref}" t="s"><v>{k}</v></c>')
                else:
                    cs.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">'
                              f'{escape(v)}</t></is></c>')
            xml_rows.append(f'<row r="{r}">{"".join(cs)}</row>')
        max_r = max((r for r, _ in cells), default=1)
        max_c = max((c for _, c in cells), default=1)
        dim = f'<dimension ref="A1:{_col_letters(max_c)}{max_r}"/>' if dimension else ""
        parts[f"xl/worksheets/sheet{i}.xml"] = (
            '<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="http://schemas.openxmlformats.'
            f'org/spreadsheetml/2006/main">{dim}<sheetData>{"".join(xml_rows)}</sheetData></worksheet>')
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" ' \
         'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    sheet_list = "".join(f'<sheet name="{escape(n)}" sheetId="{i}" r:id="rId{i}"/>'
                         for i, n in enumerate(sheets, start=1))
    parts["xl/workbook.xml"] = f'<?xml version="1.0" encoding="UTF-8"?><workbook {ns}>' \
                               f'<sheets>{sheet_list}</sheets></workbook>'
    rels = "".join(f'<Relationship Id="rId{i}" Type="http://schemas.openxmlformats.org/'
                   f'officeDocument/2006/relationships/worksheet" Target="worksheets/sheet{i}.xml"/>'
                   for i in range(1, len(sheets) + 1))
    parts["xl/_rels/workbook.xml.rels"] = (
        '<?xml version="1.0" encoding="UTF-8"?><Relationships xmlns="http://schemas.openxmlformats'
        f'.org/package/2006/relationships">{rels}</Relationships>')
    if shared:
        si = "".join(f'<si><t xml:space="preserve">{escape(s)}</t></si>' for s in strings)
        parts["xl/sharedStrings.xml"] = (
            '<?xml version="1.0" encoding="UTF-8"?><sst xmlns="http://schemas.openxmlformats.org/'
            f'spreadsheetml/2006/main">{si}</sst>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, body in parts.items():
            zf.writestr(name, body.encode("utf-8"))
    return buf.getvalue()
