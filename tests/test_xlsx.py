"""Workbooks decoded on executors: shared and inline strings, empty cells, date serials."""

from __future__ import annotations

import zipfile
from datetime import date

from pyspark.sql import functions as F

from cardwatch.sources import sheets, xlsx

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def workbook(path, sheet_name, rows):
    """Writes a minimal workbook; the contents are made up for the test."""
    shared = []
    body = []
    for r, values in rows:
        cells = []
        for i, v in enumerate(values):
            ref = f"{chr(ord('A') + i)}{r}"
            if v is None:
                continue
            if isinstance(v, int):
                cells.append(f'<c r="{ref}"><v>{v}</v></c>')
            elif v.startswith("inline:"):
                cells.append(f'<c r="{ref}" t="inlineStr"><is><t>{v[7:]}</t></is></c>')
            else:
                shared.append(v)
                cells.append(f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>')
        body.append(f'<row r="{r}">{"".join(cells)}</row>')
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook {NS}><sheets><sheet name="{sheet_name}" sheetId="1" r:id="rId1"/></sheets></workbook>')
        zf.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>',
        )
        zf.writestr("xl/sharedStrings.xml", f'<sst {NS}>' + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>")
        zf.writestr("xl/worksheets/sheet1.xml", f"<worksheet {NS}><sheetData>{''.join(body)}</sheetData></worksheet>")


def test_terminal_and_blacklist_workbooks(spark, tmp_path):
    folder = tmp_path / "incoming" / "node01"
    folder.mkdir(parents=True)
    workbook(
        folder / "terminals_02032021.xlsx",
        "terminals",
        [
            (1, ["terminal_id", "terminal_type", "terminal_city", "terminal_address"]),
            (2, ["P0001 ", "POS", "inline:Town A", "Street 1"]),
            (3, ["P0002", "ATM", None, "Street 2"]),
            (4, ["P0001", "POS", "Town B", "Street 3"]),
        ],
    )
    workbook(
        folder / "passport_blacklist_02032021.xlsx",
        "blacklist",
        [(1, ["date", "passport"]), (2, [xlsx.serial_of(date(2021, 3, 1)), "1234 567890 "]),
         (3, [xlsx.serial_of(date(2021, 3, 3)), "2222 333333"])],
    )
    (folder / "terminals_02032021.xlsx.blackup").write_bytes((folder / "terminals_02032021.xlsx").read_bytes())

    rows = xlsx.read_xlsx_sheet(spark, str(tmp_path / "incoming"), "terminals", ["terminal_id", "terminal_type", "terminal_city", "terminal_address"])
    staged = {r["terminal_id"]: (r["terminal_city"], str(r["update_dt"])) for r in sheets.stage_terminals(rows).collect()}
    assert staged == {"P0001": ("Town B", "2021-03-02 00:00:00"), "P0002": (None, "2021-03-02 00:00:00")}

    bl = xlsx.read_xlsx_sheet(spark, str(tmp_path / "incoming"), "blacklist", ["date", "passport"])
    bl = bl.select("file_path", "row_no", xlsx.sheet_date(F.col("date")).alias("entry_date"), "passport")
    got = {(r["passport_num"], r["entry_dt"]) for r in sheets.stored_blacklist(bl).collect()}
    assert got == {("1234 567890", date(2021, 3, 1)), ("2222 333333", date(2021, 3, 3))}
