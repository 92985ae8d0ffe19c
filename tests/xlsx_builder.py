"""Builds small .xlsx packages for tests with zipfile and hand-written XML."""

from __future__ import annotations

import io
import zipfile
from xml.sax.saxutils import escape

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

# Cell style 0 is General, 1 a built-in date format, 2 a custom date format, 3 two decimals.
STYLES = (
    f'<styleSheet xmlns="{MAIN}"><numFmts count="1"><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/></numFmts>'
    '<cellXfs count="4"><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="2"/></cellXfs>'
    "</styleSheet>"
)


def s(ref, text):
    """Inline string cell."""
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(text)}</t></is></c>'


def n(ref, value, style=0):
    return f'<c r="{ref}" s="{style}"><v>{value}</v></c>'


def b(ref, value):
    return f'<c r="{ref}" t="b"><v>{1 if value else 0}</v></c>'


def e(ref, text="#N/A"):
    return f'<c r="{ref}" t="e"><v>{text}</v></c>'


def f(ref, formula, cached, style=0):
    return f'<c r="{ref}" s="{style}"><f>{formula}</f><v>{cached}</v></c>'


def shared(ref, index):
    return f'<c r="{ref}" t="s"><v>{index}</v></c>'


def row(number, *cells):
    return f'<row r="{number}">{"".join(cells)}</row>'


def workbook(sheets, shared_strings=(), date1904=False) -> bytes:
    """``sheets``: list of (name, [row xml, ...]) in workbook order.

    Sheet parts are numbered in reverse so that part names do not follow
    workbook order.
    """
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        count = len(sheets)
        entries, rels = [], []
        for i, (name, rows) in enumerate(sheets):
            part = f"sheet{count - i}.xml"
            entries.append(f'<sheet name="{escape(name)}" sheetId="{i + 1}" r:id="rId{i + 10}"/>')
            rels.append(f'<Relationship Id="rId{i + 10}" Type="{RELS}/worksheet" Target="worksheets/{part}"/>')
            z.writestr(f"xl/worksheets/{part}", f'<worksheet xmlns="{MAIN}"><sheetData>{"".join(rows)}</sheetData></worksheet>')
        pr = '<workbookPr date1904="1"/>' if date1904 else "<workbookPr/>"
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{RELS}">{pr}<sheets>{"".join(entries)}</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{"".join(rels)}</Relationships>')
        z.writestr("xl/styles.xml", STYLES)
        sst = "".join(f"<si><t>{escape(t)}</t></si>" for t in shared_strings)
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{sst}</sst>')
        z.writestr("[Content_Types].xml", "<Types/>")
    return buf.getvalue()
