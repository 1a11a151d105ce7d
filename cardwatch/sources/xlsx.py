"""Spreadsheet files (``.xlsx``) read on the executors.

Spark has no spreadsheet source, so workbooks are loaded with the ``binaryFile`` source (one row
per file) and decoded inside ``mapInPandas``: each task opens its workbooks with ``zipfile`` and
reads the named sheet's XML, with shared and inline strings, empty cells and date serial numbers.
Parallelism is per file, which suits daily sheets; the decoded rows are ordinary DataFrame rows
``(file_path, row_no, <columns>)`` with ``row_no`` the sheet row (2 = first row after the header).
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from datetime import date
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from cardwatch.session import ship_package

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
# Day zero of the spreadsheet date serial numbers (1900 date system, as written by common tools).
SERIAL_EPOCH = date(1899, 12, 30)


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - ord("A") + 1)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{MAIN}t"))


def sheet_rows(content: bytes, sheet: str) -> list[tuple[int, list[str | None]]]:
    """``(row number, cell values)`` of one sheet of a workbook, values as text (None when empty)."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        names = set(zf.namelist())
        shared = []
        if "xl/sharedStrings.xml" in names:
            root = ElementTree.fromstring(zf.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in root.iter(f"{MAIN}si")]
        book = ElementTree.fromstring(zf.read("xl/workbook.xml"))
        rel_id = None
        for s in book.iter(f"{MAIN}sheet"):
            if s.get("name") == sheet:
                rel_id = s.get(f"{REL}id")
        if rel_id is None:
            return []
        rels = ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.iter(f"{PKG_REL}Relationship") if r.get("Id") == rel_id)
        path = target.lstrip("/") if target.startswith("/") else f"xl/{target}"
        data = ElementTree.fromstring(zf.read(path))
    out = []
    for row in data.iter(f"{MAIN}row"):
        cells: dict[int, str | None] = {}
        for c in row.iter(f"{MAIN}c"):
            kind = c.get("t")
            v = c.find(f"{MAIN}v")
            if kind == "s" and v is not None:
                value = shared[int(v.text)]
            elif kind == "inlineStr":
                node = c.find(f"{MAIN}is")
                value = _text(node) if node is not None else None
            else:
                value = v.text if v is not None else None
            cells[_column_index(c.get("r"))] = value
        width = max(cells) + 1 if cells else 0
        out.append((int(row.get("r")), [cells.get(i) for i in range(width)]))
    return out


def _decoder(sheet: str, columns: list[str]):
    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            records = []
            for path, content in zip(pdf["path"], pdf["content"]):
                rows = sheet_rows(bytes(content), sheet)
                if not rows:
                    continue
                header = [(h or "").strip().lower() for h in rows[0][1]]
                positions = [header.index(c.lower()) if c.lower() in header else None for c in columns]
                for number, values in rows[1:]:
                    picked = [values[p] if p is not None and p < len(values) else None for p in positions]
                    if all(v is None for v in picked):
                        continue
                    records.append([path, number, *picked])
            yield pd.DataFrame(records, columns=["file_path", "row_no", *columns])

    return decode


def read_xlsx_sheet(spark: SparkSession, paths: str | list[str], sheet: str, columns: list[str], pattern: str = "*.xlsx") -> DataFrame:
    """Rows of the sheet named ``sheet`` from every workbook under ``paths`` (recursively).

    ``columns`` are matched to the header row by name (case-insensitive); values are text.
    """
    ship_package(spark)
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(paths)
        .select("path", "content")
    )
    schema = StructType(
        [StructField("file_path", StringType()), StructField("row_no", IntegerType())]
        + [StructField(c, StringType()) for c in columns]
    )
    return files.mapInPandas(_decoder(sheet, columns), schema)


def sheet_date(c: Column) -> Column:
    """A date from a cell: a date serial number, or text ``YYYY-MM-DD`` or ``DD.MM.YYYY``."""
    serial = F.when(c.rlike(r"^\d+(\.\d+)?$"), F.date_add(F.lit(SERIAL_EPOCH.isoformat()).cast("date"), F.floor(c.cast("double")).cast("int")))
    text = F.coalesce(F.try_to_date(c, "yyyy-MM-dd"), F.try_to_date(c, "dd.MM.yyyy"))
    return F.coalesce(serial, text)


def serial_of(d: date) -> int:
    return (d - SERIAL_EPOCH).days
