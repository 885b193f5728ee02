"""Rows of one named sheet of the release's dictionary workbooks (.xlsx).

Workbooks are read as binary files and parsed in parallel, one workbook per
row of the binary-file table, by a small standard-library helper
(``zipfile`` + ``xml.etree``) run under ``mapInPandas``.  The helper handles
shared strings, inline strings, formula strings and omitted cells.  Output
rows carry the workbook path, the sheet row number and the cells as text,
with the first three as ``celula_a``, ``celula_b``, ``celula_c`` (the layout of
the municipality sheet).  Lock files (``~$...``) are skipped; a missing file
or sheet gives no rows.

This module pickles itself by value, so executors need not have the package.
"""

from __future__ import annotations

import io
import re
import sys
import zipfile
import xml.etree.ElementTree as ET

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAIN_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{MAIN_NS}t"))


def sheet_rows(content: bytes, sheet: str) -> list[tuple[int, list]]:
    """``(row number, cells)`` of sheet ``sheet`` in one workbook's bytes."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        names = set(book.namelist())
        workbook = ET.fromstring(book.read("xl/workbook.xml"))
        rel_id = None
        for s in workbook.iter(f"{MAIN_NS}sheet"):
            if s.get("name") == sheet:
                rel_id = s.get(f"{REL_NS}id")
        if rel_id is None:
            return []
        rels = ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.iter(f"{PKG_REL_NS}Relationship") if r.get("Id") == rel_id)
        path = target.lstrip("/") if target.startswith("/") else f"xl/{target}"
        shared = []
        if "xl/sharedStrings.xml" in names:
            shared = [_text(si) for si in ET.fromstring(book.read("xl/sharedStrings.xml")).iter(f"{MAIN_NS}si")]
        rows = []
        for row in ET.fromstring(book.read(path)).iter(f"{MAIN_NS}row"):
            cells: dict[int, str] = {}
            for c in row.iter(f"{MAIN_NS}c"):
                kind, v = c.get("t"), c.find(f"{MAIN_NS}v")
                if kind == "s" and v is not None:
                    value = shared[int(v.text)]
                elif kind == "inlineStr":
                    value = _text(c)
                else:
                    value = v.text if v is not None else None
                cells[_column_index(c.get("r"))] = value
            width = max(cells) + 1 if cells else 0
            rows.append((int(row.get("r")), [cells.get(i) for i in range(width)]))
        return rows


def _rows_of_books(sheet: str):
    def run(batches):
        for pdf in batches:
            out = []
            for path, content in zip(pdf["path"], pdf["content"]):
                if path.rsplit("/", 1)[-1].startswith("~$"):
                    continue
                for number, cells in sheet_rows(bytes(content), sheet):
                    out.append((path, number, cells))
            yield pd.DataFrame(out, columns=["arquivo", "nu_linha", "celulas"])
    return run


def read_lookup_sheet(spark: SparkSession, root: str, glob: str, sheet: str) -> DataFrame:
    """Rows of ``sheet`` in every workbook under ``root`` matching ``glob``."""
    books = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", True).load(root).select("path", "content"))
    rows = books.mapInPandas(_rows_of_books(sheet), "arquivo string, nu_linha bigint, celulas array<string>")
    return rows.select("arquivo", "nu_linha", "celulas",
                       *[F.try_element_at("celulas", F.lit(i + 1)).alias(f"celula_{c}")
                         for i, c in enumerate("abc")])


cloudpickle.register_pickle_by_value(sys.modules[__name__])
