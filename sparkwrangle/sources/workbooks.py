"""Minimal XLSX writing and reading with the standard library (values only, no styling).

Used inside tasks: a report group becomes one workbook file of several sheets, and a
workbook file becomes rows of ``(sheet, row_no, cells)``.
"""

from __future__ import annotations

import io
import zipfile
import zlib
from typing import Iterable, Iterator, Sequence
from xml.etree import ElementTree
from xml.sax.saxutils import escape

#: What reading raises when a file is empty, cut off or something else than a workbook.
NOT_A_WORKBOOK = (zipfile.BadZipFile, zlib.error, KeyError, ElementTree.ParseError)

_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _col_name(i: int) -> str:
    name = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        name = chr(65 + r) + name
    return name


def _cell(ref: str, v) -> str:
    if v is None:
        return ""
    if isinstance(v, bool):
        return f'<c r="{ref}" t="b"><v>{int(v)}</v></c>'
    if isinstance(v, (int, float)):
        return f'<c r="{ref}"><v>{repr(v)}</v></c>'
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(str(v))}</t></is></c>'


def _sheet_xml(rows: Iterable[Sequence]) -> str:
    out = [f'<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="{_NS}"><sheetData>']
    for r, row in enumerate(rows, start=1):
        cells = "".join(_cell(f"{_col_name(c)}{r}", v) for c, v in enumerate(row))
        out.append(f'<row r="{r}">{cells}</row>')
    out.append("</sheetData></worksheet>")
    return "".join(out)


def workbook_bytes(sheets: Sequence[tuple[str, Sequence[Sequence]]]) -> bytes:
    """An .xlsx file holding ``sheets`` as (name, rows) with plain cell values."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        overrides = "".join(
            f'<Override PartName="/xl/worksheets/sheet{i}.xml" ContentType="application/'
            f'vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
            for i in range(1, len(sheets) + 1))
        z.writestr("[Content_Types].xml", (
            '<?xml version="1.0" encoding="UTF-8"?><Types xmlns="http://schemas.openxmlformats.org/'
            'package/2006/content-types"><Default Extension="rels" ContentType="application/'
            'vnd.openxmlformats-package.relationships+xml"/><Default Extension="xml" '
            'ContentType="application/xml"/><Override PartName="/xl/workbook.xml" ContentType='
            '"application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
            f"{overrides}</Types>"))
        z.writestr("_rels/.rels", (
            '<?xml version="1.0" encoding="UTF-8"?><Relationships xmlns="http://schemas.'
            'openxmlformats.org/package/2006/relationships"><Relationship Id="rId1" Type="'
            f'{_REL}/officeDocument" Target="xl/workbook.xml"/></Relationships>'))
        names = "".join(f'<sheet name="{escape(n)}" sheetId="{i}" r:id="rId{i}"/>'
                        for i, (n, _) in enumerate(sheets, start=1))
        z.writestr("xl/workbook.xml", (
            f'<?xml version="1.0" encoding="UTF-8"?><workbook xmlns="{_NS}" xmlns:r="{_REL}">'
            f"<sheets>{names}</sheets></workbook>"))
        rels = "".join(f'<Relationship Id="rId{i}" Type="{_REL}/worksheet" '
                       f'Target="worksheets/sheet{i}.xml"/>' for i in range(1, len(sheets) + 1))
        z.writestr("xl/_rels/workbook.xml.rels", (
            '<?xml version="1.0" encoding="UTF-8"?><Relationships xmlns="http://schemas.'
            f'openxmlformats.org/package/2006/relationships">{rels}</Relationships>'))
        for i, (_, rows) in enumerate(sheets, start=1):
            z.writestr(f"xl/worksheets/sheet{i}.xml", _sheet_xml(rows))
    return buf.getvalue()


def _column_index(ref: str) -> int:
    n = 0
    for ch in ref.rstrip("0123456789"):
        n = n * 26 + ord(ch) - 64
    return n - 1


def _text(item) -> str:
    """Text of a string item: its own, or that of its formatted pieces (not reading aids)."""
    return "".join(t.text or "" for path in ("{*}t", "{*}r/{*}t") for t in item.iterfind(path))


def _cell_text(cell, shared: list[str]) -> str | None:
    inline, value = cell.find("{*}is"), cell.find("{*}v")
    if inline is not None:
        return _text(inline)
    if value is None or value.text is None:
        return None
    return shared[int(value.text)] if cell.get("t") == "s" else value.text


def read_workbook(content: bytes) -> Iterator[tuple[str, int, list[str | None]]]:
    """Rows with a value, of every sheet, as (sheet, row_no from 0, cell texts).

    Cells without a value are None and keep their place. Raises one of ``NOT_A_WORKBOOK``
    when the bytes are no workbook.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            shared = [_text(si) for si in ElementTree.fromstring(z.read("xl/sharedStrings.xml")).iterfind("{*}si")]
        targets = {r.get("Id"): r.get("Target")
                   for r in ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))}
        for sheet in ElementTree.fromstring(z.read("xl/workbook.xml")).iterfind("{*}sheets/{*}sheet"):
            target = targets[sheet.get(f"{{{_REL}}}id")]
            path = target[1:] if target.startswith("/") else f"xl/{target}"
            row_no = -1
            for _, row in ElementTree.iterparse(z.open(path)):
                if not row.tag.endswith("}row"):
                    continue
                row_no = int(row.get("r", row_no + 2)) - 1
                cells: list[str | None] = []
                for cell in row.iterfind("{*}c"):
                    at = _column_index(cell.get("r")) if cell.get("r") else len(cells)
                    cells += [None] * (at - len(cells)) + [_cell_text(cell, shared)]
                while cells and cells[-1] is None:
                    cells.pop()
                if cells:
                    yield sheet.get("name"), row_no, cells
                row.clear()
