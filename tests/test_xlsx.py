"""Reading XLSX workbooks. Every text and station in them is made up for the tests."""

import os
import zipfile

import pytest
from odflow.sources.xlsx import read_first_sheet

OFFICE = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
RELS = '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{}</Relationships>'
SHEET = '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>{}</sheetData></worksheet>'


def write_book(path, rows, texts=None):
    """A workbook whose first sheet is not its first file, with a second sheet that no one should read."""
    parts = {
        "_rels/.rels": RELS.format(f'<Relationship Id="a" Type="{OFFICE}/officeDocument" Target="/xl/workbook.xml"/>'),
        "xl/workbook.xml": f'<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" xmlns:r="{OFFICE}"><sheets>'
                           '<sheet name="stations" sheetId="7" r:id="two"/><sheet name="other" sheetId="1" r:id="one"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": RELS.format(
            f'<Relationship Id="one" Type="{OFFICE}/worksheet" Target="worksheets/sheet1.xml"/>'
            f'<Relationship Id="two" Type="{OFFICE}/worksheet" Target="/xl/worksheets/sheet2.xml"/>'
            + (f'<Relationship Id="three" Type="{OFFICE}/sharedStrings" Target="sharedStrings.xml"/>' if texts else "")),
        "xl/worksheets/sheet1.xml": SHEET.format('<row r="1"><c r="A1"><v>999</v></c></row>'),
        "xl/worksheets/sheet2.xml": SHEET.format(rows),
    }
    if texts:
        parts["xl/sharedStrings.xml"] = f'<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">{texts}</sst>'
    with zipfile.ZipFile(path, "w") as book:
        for name, text in parts.items():
            book.writestr(name, text)


def test_cells_of_every_kind(spark, tmp_path):
    write_book(tmp_path / "a [1] 대여소.xlsx",
               '<row r="1"><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>0</v></c><c r="AB1"><v>5</v></c></row>'
               '<row r="4"><c r="A4"><v>102</v></c><c r="B4"><v>37.566499999999998</v></c><c r="C4" t="b"><v>1</v></c></row>'
               '<row><c t="inlineStr"><is><t></t></is></c><c t="str"><v>x_x000D__x005F_x000D_</v></c><c s="3"/></row>',
               "<si><t xml:space='preserve'> a &lt;b&gt;\n </t></si><si><r><t>One</t></r><r><t xml:space='preserve'> two</t></r><rPh><t>no</t></rPh></si>")
    rows = read_first_sheet(spark, str(tmp_path / "a [1] 대여소.xlsx"), width=3).collect()
    assert [tuple(r) for r in rows] == [(0, None, "One two", " a <b>\n "), (3, "102", "37.5665", "TRUE"), (4, "", "x\r_x000D_", None)]


def test_a_workbook_without_rows(spark, tmp_path):
    write_book(tmp_path / "empty.xlsx", "")
    assert read_first_sheet(spark, str(tmp_path / "empty.xlsx")).collect() == []
