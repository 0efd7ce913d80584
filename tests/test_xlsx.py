"""Workbooks are built here from made-up cells, as the XLSX parts a spreadsheet writes."""

import datetime as dt
import io
import tracemalloc
import zipfile

import pandas as pd

from martlane.sources import xlsx

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
HEAD = ["ID_MARCA", "MARCA", "ID_LINHA", "LINHA", "DATA_VENDA", "QTD_VENDA"]


def _cell(ref, value, shared):
    if isinstance(value, tuple) and value[0] == "inline":
        return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{value[1]}</t></is></c>'
    if isinstance(value, tuple) and value[0] == "date":
        return f'<c r="{ref}" s="1"><v>{value[1]}</v></c>'
    if isinstance(value, tuple) and value[0] == "rich":
        return f'<c r="{ref}" t="inlineStr"><is><r><t>{value[1]}</t></r><r><t>{value[2]}</t></r></is></c>'
    if isinstance(value, str):
        if value not in shared:
            shared.append(value)
        return f'<c r="{ref}" t="s"><v>{shared.index(value)}</v></c>'
    return f'<c r="{ref}"><v>{value}</v></c>'


def workbook(rows, date1904=False, second_sheet=False) -> bytes:
    """rows: {row_number: {column_letter: value}}; absent cells are omitted."""
    shared: list[str] = []
    body = []
    for r in sorted(rows):
        cells = "".join(_cell(f"{c}{r}", v, shared) for c, v in sorted(rows[r].items()))
        body.append(f'<row r="{r}">{cells}</row>')
    sheet = f'<?xml version="1.0"?><worksheet {NS}><sheetData>{"".join(body)}</sheetData></worksheet>'
    sheets = '<sheet name="Vendas" sheetId="1" r:id="rId1"/>' + ('<sheet name="Notas" sheetId="2" r:id="rId9"/>' if second_sheet else "")
    pr = '<workbookPr date1904="1"/>' if date1904 else "<workbookPr/>"
    wb = f'<?xml version="1.0"?><workbook {NS}>{pr}<sheets>{sheets}</sheets></workbook>'
    rels = (
        '<?xml version="1.0"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/>'
        '<Relationship Id="rId9" Type="worksheet" Target="worksheets/sheet2.xml"/></Relationships>'
    )
    sst = f'<?xml version="1.0"?><sst {NS}>' + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>"
    styles = f'<?xml version="1.0"?><styleSheet {NS}><cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", wb)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/worksheets/sheet1.xml", sheet)
        z.writestr("xl/worksheets/sheet2.xml", f'<worksheet {NS}><sheetData><row r="1"><c r="A1"><v>9</v></c></row></sheetData></worksheet>')
        z.writestr("xl/sharedStrings.xml", sst)
        z.writestr("xl/styles.xml", styles)
    return buf.getvalue()


def _header(order=HEAD):
    return {chr(65 + i): h for i, h in enumerate(order)}


def _listing(spark, files):
    rows = [(p, dt.datetime(2020, 1, 1), len(c), bytearray(c)) for p, c in files.items()]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint, content binary")


def test_bind_sales_by_header(spark):
    files = {
        "landing/sales/2017/01/Store 000001 (1).xlsx": workbook(
            {
                1: _header(),
                2: {"A": 3, "B": "ALFA", "C": 1, "D": ("inline", "LOÇÃO "), "E": ("date", 42736), "F": 10},
                3: {"A": 3, "B": ("rich", "AL", "FA"), "E": ("date", 42737)},
                4: {"A": 3, "B": "ALFA", "C": 1, "D": "SOLAR", "E": ("date", 42736), "F": 10},
            },
            second_sheet=True,
        ),
        "b1904.xlsx": workbook({1: _header(), 2: {"A": 1, "E": ("date", 0), "F": -2}}, date1904=True),
        "reordered.xlsx": workbook(
            {1: _header(["QTD_VENDA", "OBS", "DATA_VENDA", "ID_MARCA"]), 2: {"A": 5, "B": "note", "C": ("date", 60000), "D": 7}}
        ),
        "header_only.xlsx": workbook({1: _header()}),
        "empty.xlsx": b"",
        "corrupt.xlsx": b"PK\x03\x04 not really a zip",
    }
    rows = xlsx.sheet_rows(_listing(spark, files))
    got = sorted(map(tuple, xlsx.bind_sales(rows).collect()), key=str)
    d = dt.date
    assert got == sorted(
        [
            ("landing/sales/2017/01/Store 000001 (1).xlsx", 2, 3, "ALFA", 1, "LOÇÃO ", d(2017, 1, 1), 10),
            ("landing/sales/2017/01/Store 000001 (1).xlsx", 3, 3, "ALFA", None, None, d(2017, 1, 2), None),
            ("landing/sales/2017/01/Store 000001 (1).xlsx", 4, 3, "ALFA", 1, "SOLAR", d(2017, 1, 1), 10),
            ("b1904.xlsx", 2, 1, None, None, None, d(1904, 1, 1), -2),
            ("reordered.xlsx", 2, 7, None, None, None, d(2064, 4, 8), 5),
        ],
        key=str,
    )
    failures = sorted(r["file"] for r in xlsx.decode_failures(rows).collect())
    assert failures == ["corrupt.xlsx", "empty.xlsx"]


def test_cells_kinds_and_inventory(spark):
    files = {
        "a.xlsx": workbook({1: _header(), 2: {"A": 1.5, "B": "x", "E": ("date", 42736), "F": 12.0}}, second_sheet=True),
        "h.xlsx": workbook({1: _header()}),
        "z.xlsx": b"",
        "c.xlsx": b"junk",
    }
    listing = _listing(spark, files)
    cells = {(r["header"], r["kind"], r["value"]) for r in xlsx.cells(xlsx.sheet_rows(listing)).collect()}
    assert cells == {
        ("ID_MARCA", "number", "1.5"),
        ("MARCA", "text", "x"),
        ("DATA_VENDA", "date", "2017-01-01"),
        ("QTD_VENDA", "number", "12"),
    }
    inv = {r["path"]: tuple(r)[2:] for r in xlsx.inventory(listing).collect()}
    assert inv["a.xlsx"] == ("ok", 2, 1, 1900, True)
    assert inv["h.xlsx"] == ("ok", 1, 0, 1900, True)
    assert inv["z.xlsx"] == ("empty", None, None, None, None)
    assert inv["c.xlsx"] == ("corrupt", None, None, None, None)


def test_serials():
    assert xlsx.serial_to_date(42736, False) == dt.date(2017, 1, 1)
    assert xlsx.serial_to_date(0, True) == dt.date(1904, 1, 1)
    assert xlsx.serial_to_date(1, False) == dt.date(1900, 1, 1)
    assert xlsx.number_text("12.0") == "12" and xlsx.number_text("0.1") == "0.1"


def test_malformed_sheet_fails_only_its_file(spark):
    good = workbook({1: _header(), 2: {"A": 1, "F": 2}})
    buf = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(good)) as src, zipfile.ZipFile(buf, "w") as dst:
        for item in src.namelist():
            data = src.read(item)
            if item == "xl/worksheets/sheet1.xml":
                data = data.replace(b'<v>2</v>', b'<v>not a number</v>')
            dst.writestr(item, data)
    listing = _listing(spark, {"good.xlsx": good, "bad.xlsx": buf.getvalue()})
    rows = xlsx.sheet_rows(listing)
    assert [r["source_file"] for r in xlsx.bind_sales(rows).collect()] == ["good.xlsx"]
    assert [r["file"] for r in xlsx.decode_failures(rows).collect()] == ["bad.xlsx"]
    status = {r["path"]: r["status"] for r in xlsx.inventory(listing).collect()}
    assert status == {"good.xlsx": "ok", "bad.xlsx": "corrupt"}


def test_read_workbooks_from_a_folder(spark, scratch):
    folder = f"{scratch}/landing/sales/2017/01"
    import os

    os.makedirs(folder)
    with open(f"{folder}/Store 000001 (1).xlsx", "wb") as fh:
        fh.write(workbook({1: _header(), 2: {"A": 3, "B": "ALFA", "E": ("date", 42736), "F": 10}}))
    with open(f"{folder}/notes.txt", "wb") as fh:
        fh.write(b"not a workbook")
    rows = [tuple(r)[1:] for r in xlsx.read_workbooks(spark, scratch).collect()]
    assert rows == [(2, 3, "ALFA", None, None, dt.date(2017, 1, 1), 10)]


def test_times_are_numbers_and_dates_are_dates(spark):
    styles = [0, 14, 18, 20, 21, 22, 45, 47, 164, 165]
    formats = '<numFmts><numFmt numFmtId="164" formatCode="hh:mm:ss"/><numFmt numFmtId="165" formatCode="yyyy-mm-dd hh:mm"/></numFmts>'
    xfs = "".join(f'<xf numFmtId="{k}"/>' for k in styles)
    cells = "".join(f'<c r="{chr(65 + i)}2" s="{i}"><v>43831.5</v></c>' for i in range(len(styles)))
    content = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(workbook({1: _header()}))) as old, zipfile.ZipFile(content, "w") as new:
        for name in old.namelist():
            new.writestr(name, old.read(name) if "sheet1" not in name and "styles" not in name else {
                "xl/styles.xml": f'<styleSheet {NS}>{formats}<cellXfs>{xfs}</cellXfs></styleSheet>',
                "xl/worksheets/sheet1.xml": f'<worksheet {NS}><sheetData><row r="2">{cells}</row></sheetData></worksheet>',
            }[name])
    (row,) = xlsx.sheet_rows(_listing(spark, {"a.xlsx": content.getvalue()})).collect()
    kinds = {style: cell.kind for style, cell in zip(styles, row.cells, strict=True)}
    assert {style for style, kind in kinds.items() if kind == "date"} == {14, 22, 165}
    assert {kind for style, kind in kinds.items() if style not in (14, 22, 165)} == {"number"}


def test_large_sheets_are_not_held_in_memory(monkeypatch):
    monkeypatch.setattr(xlsx, "HELD_ROWS", 100)
    monkeypatch.setattr(xlsx, "BATCH_ROWS", 100)
    peaks = []
    for n in (2_000, 16_000):
        content = workbook({1: _header()} | {k: {"A": k, "B": "ALFA"} for k in range(2, n + 1)})
        tracemalloc.start()
        batches = xlsx._decode_batches(iter([pd.DataFrame({"path": ["a.xlsx"], "content": [content]})]))
        assert sum(len(b) for b in batches) == n
        peaks.append(tracemalloc.get_traced_memory()[1] - 2 * len(content))
        tracemalloc.stop()
    assert peaks[1] < 2 * max(peaks[0], 500_000)


def test_a_large_sheet_that_breaks_off_adds_no_rows(monkeypatch):
    monkeypatch.setattr(xlsx, "HELD_ROWS", 10)
    whole = workbook({1: _header()} | {k: {"A": k} for k in range(2, 500)})
    cut = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(whole)) as old, zipfile.ZipFile(cut, "w") as new:
        for name in old.namelist():
            new.writestr(name, old.read(name)[:-60] if "sheet1" in name else old.read(name))
    (row,) = xlsx._checked_rows("a.xlsx", cut.getvalue())
    assert row["error"].startswith("WorkbookError") and row["cells"] is None
