"""The dictionary workbook's sheet reader, on a workbook the test writes."""

from __future__ import annotations

import os
import tempfile
import zipfile

from examstat.plans.model import municipality_names
from examstat.sources.workbook import read_lookup_sheet

WORKBOOK = """<?xml version="1.0" encoding="UTF-8"?>
<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"
 xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">
<sheets><sheet name="OUTRA" sheetId="1" r:id="rId1"/><sheet name="MUNICÍPIOS" sheetId="2" r:id="rId2"/></sheets>
</workbook>"""
RELS = """<?xml version="1.0" encoding="UTF-8"?>
<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">
<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/>
<Relationship Id="rId2" Type="worksheet" Target="worksheets/sheet2.xml"/>
</Relationships>"""
SHARED = """<?xml version="1.0" encoding="UTF-8"?>
<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">
<si><t>CO_MUNICIPIO</t></si><si><t>NOME_MUNICIPIO</t></si><si><r><t>SANTA BÁRBARA </t></r><r><t>D'OESTE</t></r></si>
</sst>"""
SHEET1 = """<?xml version="1.0" encoding="UTF-8"?>
<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>
<row r="1"><c r="A1" t="inlineStr"><is><t>other</t></is></c></row></sheetData></worksheet>"""
# Made-up municipality rows: a header, a shared-string name, an inline name,
# an omitted first column and a code listed twice.
SHEET2 = """<?xml version="1.0" encoding="UTF-8"?>
<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>
<row r="1"><c r="B1" t="s"><v>0</v></c><c r="C1" t="s"><v>1</v></c></row>
<row r="2"><c r="B2"><v>3547304</v></c><c r="C2" t="s"><v>2</v></c></row>
<row r="4"><c r="B4" t="inlineStr"><is><t>3515152</t></is></c><c r="C4" t="inlineStr"><is><t>EMBU-GUAÇU</t></is></c></row>
<row r="5"><c r="B5"><v>3547304</v></c><c r="C5" t="inlineStr"><is><t>SANTA BARBARA D'OESTE</t></is></c></row>
</sheetData></worksheet>"""


def _book(path: str) -> None:
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", WORKBOOK)
        z.writestr("xl/_rels/workbook.xml.rels", RELS)
        z.writestr("xl/sharedStrings.xml", SHARED)
        z.writestr("xl/worksheets/sheet1.xml", SHEET1)
        z.writestr("xl/worksheets/sheet2.xml", SHEET2)


def test_sheet_rows_and_names(spark):
    root = tempfile.mkdtemp(prefix="book-")
    os.makedirs(f"{root}/1. LEIA-ME")
    _book(f"{root}/1. LEIA-ME/Dicionario.xlsx")
    _book(f"{root}/1. LEIA-ME/~$Dicionario.xlsx")
    rows = read_lookup_sheet(spark, root, "Dicion*.xlsx", "MUNICÍPIOS").orderBy("nu_linha").collect()
    assert [(r["nu_linha"], r["celula_a"], r["celula_b"]) for r in rows] == [
        (1, None, "CO_MUNICIPIO"), (2, None, "3547304"), (4, None, "3515152"), (5, None, "3547304")]
    names = {r["co_municipio"]: r["nome"] for r in municipality_names(
        read_lookup_sheet(spark, root, "Dicion*.xlsx", "MUNICÍPIOS")).collect()}
    assert names == {3547304: "Santa Barbara D'Oeste", 3515152: "Embu-Guaçu"}


def test_missing_sheet_gives_no_rows(spark):
    root = tempfile.mkdtemp(prefix="book-")
    _book(f"{root}/Dicionario.xlsx")
    assert read_lookup_sheet(spark, root, "Dicion*.xlsx", "NADA").count() == 0
