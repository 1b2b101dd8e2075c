"""Builders of made-up leaderboard sheets and workbooks for tests."""

from __future__ import annotations

import io
import zipfile
from xml.sax.saxutils import escape


def body_row(rank, boat: str) -> list:
    """A made-up boat row: column A empty, then the 20 bronze cells."""
    return [None, rank, "FRA FRA\n79", boat + "\nBoat X", "14:30 FR", "46°30.00'N", "001°45.00'W",
            "245°", "12.5 kts", "11.0 kts", "6.5 nm", "240°", "12.0 kts", "11.5 kts", "45.0 nm",
            "230°", "11.0 kts", "10.5 kts", "250.0 nm", "2430.5 nm", "12.0 nm"]


def ordinary_sheet(n_boats: int = 3, marker: str = "Since 30 minutes", row3_text: str | None = None) -> list:
    title = [None, "Race - Ranking"] + [None] * 19
    header = [None, "Rank", "Nat", "Skipper", marker] + [None] * 16
    if row3_text is not None:
        header[2] = row3_text
    sub = [None] * 21
    rows = [title, [None, "Report"] + [None] * 19, [None] * 21, header, sub]
    rows += [body_row(str(i + 1), f"Skip{i} Per{i}") for i in range(n_boats)]
    rows += [[None, "footer"] + [None] * 19 for _ in range(4)]
    return rows


def to_rows(file_name: str, grid: list, race: str = "R") -> list:
    return [(file_name, race, i, row) for i, row in enumerate(grid)]


def _col_letters(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def xlsx_bytes(grid: list, inline: bool = False) -> bytes:
    """A minimal workbook whose first sheet holds ``grid``.

    Strings go to the shared table (or inline); digit strings become numbers.
    """
    shared: list[str] = []
    rows_xml = []
    for r, row in enumerate(grid):
        cells = []
        for c, v in enumerate(row):
            if v is None:
                continue
            ref = f"{_col_letters(c)}{r + 1}"
            if isinstance(v, (int, float)):
                cells.append(f'<c r="{ref}"><v>{v}</v></c>')
            elif inline:
                cells.append(f'<c r="{ref}" t="inlineStr"><is><t>{escape(v)}</t></is></c>')
            else:
                shared.append(v)
                cells.append(f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>')
        if cells:
            rows_xml.append(f'<row r="{r + 1}">{"".join(cells)}</row>')
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    sheet = f'<?xml version="1.0"?><worksheet {ns}><sheetData>{"".join(rows_xml)}</sheetData></worksheet>'
    sst = "".join(f'<si><t xml:space="preserve">{escape(s)}</t></si>' for s in shared)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rel_ns}><sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>',
        )
        z.writestr("xl/worksheets/sheet1.xml", sheet)
        z.writestr("xl/sharedStrings.xml", f"<sst {ns}>{sst}</sst>")
    return buf.getvalue()
