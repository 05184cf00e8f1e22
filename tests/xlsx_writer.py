"""A minimal .xlsx writer for tests: inline or shared strings, sparse cells."""

from __future__ import annotations

import zipfile
from xml.sax.saxutils import escape

_CT = """<?xml version="1.0" encoding="UTF-8" standalone="yes"?>
<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">
<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>
<Default Extension="xml" ContentType="application/xml"/>
<Override PartName="/xl/workbook.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>
{sheets}{sst}</Types>"""
_ROOT_RELS = """<?xml version="1.0" encoding="UTF-8" standalone="yes"?>
<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">
<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" Target="xl/workbook.xml"/>
</Relationships>"""
_NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def _ref(col: int, row: int) -> str:
    letters = ""
    col += 1
    while col:
        col, rem = divmod(col - 1, 26)
        letters = chr(65 + rem) + letters
    return f"{letters}{row}"


def write_xlsx(path, rows, sheet_names=("Лист1",), shared=False, numbers=False) -> None:
    """Write ``rows`` (lists of str or None) to the first sheet of a new workbook.

    ``shared`` stores texts in the shared-string table instead of inline;
    ``numbers`` stores texts that look like plain numbers as numeric cells.
    Extra sheet names become empty sheets.  The first sheet is listed second
    in the package so that readers must follow the relationships.
    """
    strings: list[str] = []
    index: dict[str, int] = {}
    body = []
    for r, row in enumerate(rows, start=1):
        cells = []
        for c, value in enumerate(row):
            if value is None:
                continue
            ref = _ref(c, r)
            if numbers and value.replace(".", "", 1).isdigit() and value == value.strip():
                cells.append(f'<c r="{ref}"><v>{value}</v></c>')
            elif shared:
                if value not in index:
                    index[value] = len(strings)
                    strings.append(value)
                cells.append(f'<c r="{ref}" t="s"><v>{index[value]}</v></c>')
            else:
                cells.append(
                    f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
                )
        body.append(f'<row r="{r}">{"".join(cells)}</row>')
    n = len(sheet_names)
    with zipfile.ZipFile(path, "w") as z:
        sheet_ct = "".join(
            f'<Override PartName="/xl/worksheets/sheet{i}.xml" '
            'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
            for i in range(1, n + 1)
        )
        sst_ct = (
            '<Override PartName="/xl/sharedStrings.xml" '
            'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sharedStrings+xml"/>'
            if shared
            else ""
        )
        z.writestr("[Content_Types].xml", _CT.format(sheets=sheet_ct, sst=sst_ct))
        z.writestr("_rels/.rels", _ROOT_RELS)
        # The first sheet lives in the last part, so part order differs from sheet order.
        parts = {0: n}
        for i in range(1, n):
            parts[i] = i
        sheets_xml = "".join(
            f'<sheet name="{escape(name)}" sheetId="{i + 1}" r:id="rId{i + 1}"/>'
            for i, name in enumerate(sheet_names)
        )
        z.writestr("xl/workbook.xml", f'<workbook {_NS} {_RNS}><sheets>{sheets_xml}</sheets></workbook>')
        rels = "".join(
            f'<Relationship Id="rId{i + 1}" '
            'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" '
            f'Target="worksheets/sheet{parts[i]}.xml"/>'
            for i in range(n)
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            f"{rels}</Relationships>",
        )
        for i in range(n):
            data = "".join(body) if i == 0 else ""
            z.writestr(f"xl/worksheets/sheet{parts[i]}.xml", f"<worksheet {_NS}><sheetData>{data}</sheetData></worksheet>")
        if shared:
            items = "".join(f'<si><t xml:space="preserve">{escape(s)}</t></si>' for s in strings)
            z.writestr("xl/sharedStrings.xml", f'<sst {_NS} count="{len(strings)}">{items}</sst>')
