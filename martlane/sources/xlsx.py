"""Workbook (XLSX) decoding on executors.

Spark has no XLSX reader, so each workbook in a binary file listing is
decoded by a small Python step inside ``mapInPandas``: one file is one unit
of work, and rows are yielded in batches so memory holds one workbook plus
one batch. Everything after the decode (binding by header, casting,
filtering) is Spark expressions.

The decoder reads the first sheet in workbook order through the workbook
relationships, resolves shared, inline and rich-text strings, places cells
by their ``r`` reference (blank cells are omitted in the file), marks
numbers styled with a date format as dates and converts their serials in
the workbook's 1900 or 1904 date system.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import zipfile
from collections.abc import Iterable, Iterator
from itertools import islice
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlane.schemas import SALES_HEADERS
from martlane.session import ship_once

_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# Built-in number formats that display dates (ECMA-376 Part 1, 18.8.30). Those
# that display only a time (18 to 21, 45 to 47) leave a cell a number.
BUILTIN_DATE_FORMATS = {14, 15, 16, 17, 22, 27, 30, 36, 50, 57}

EPOCH_1900 = dt.date(1899, 12, 30)
EPOCH_1904 = dt.date(1904, 1, 1)
BATCH_ROWS = 4096
HELD_ROWS = 20_000

CELL = T.StructType(
    [
        T.StructField("col", T.LongType()),
        T.StructField("header", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

# One row per sheet row of a decoded workbook (row 1, the header, included),
# or one row with ``error`` set for a workbook that cannot be decoded.
SHEET_ROWS = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("sheet_row", T.LongType()),
        T.StructField("date_system", T.LongType()),
        T.StructField("cells", T.ArrayType(CELL)),
        T.StructField("error", T.StringType()),
    ]
)

INVENTORY = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("length", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("sheets", T.LongType()),
        T.StructField("data_rows", T.LongType()),
        T.StructField("date_system", T.LongType()),
        T.StructField("headers_ok", T.BooleanType()),
    ]
)


class WorkbookError(ValueError):
    pass


def _col_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if "A" <= ch <= "Z":
            n = n * 26 + (ord(ch) - 64)
        else:
            break
    return n


def _text_of(elem) -> str:
    """Text of a string item: its <t>, or the <t> of each rich-text run.

    Phonetic runs (<rPh>) are not part of the cell text.
    """
    parts = []
    for child in elem:
        if child.tag == _NS + "t":
            parts.append(child.text or "")
        elif child.tag == _NS + "r":
            parts.extend(t.text or "" for t in child.findall(f"{_NS}t"))
    return "".join(parts)


def is_date_format(code: str) -> bool:
    """Whether a custom number format displays a date."""
    code = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code).lower()
    return any(ch in code for ch in "dy") or ("m" in code and "h" not in code and "s" not in code)


def number_text(v: str) -> str:
    """Shortest decimal text of a number; integers lose any '.0'."""
    x = float(v)
    if x.is_integer() and abs(x) < 2**63:
        return str(int(x))
    return repr(x)


def serial_to_date(serial: float, date1904: bool) -> dt.date:
    days = int(serial // 1)
    if date1904:
        return EPOCH_1904 + dt.timedelta(days=days)
    if days < 61:  # the 1900 system counts a 29 Feb 1900 that never existed
        return dt.date(1899, 12, 31) + dt.timedelta(days=days)
    return EPOCH_1900 + dt.timedelta(days=days)


class Workbook:
    """The parts of one workbook needed to read its first sheet."""

    def __init__(self, content: bytes):
        if not content:
            raise WorkbookError("empty file")
        try:
            self.zip = zipfile.ZipFile(io.BytesIO(content))
            names = set(self.zip.namelist())
            wb = ET.fromstring(self.zip.read("xl/workbook.xml"))
        except (zipfile.BadZipFile, KeyError, ET.ParseError) as exc:
            raise WorkbookError(f"not a readable workbook: {exc}") from exc
        pr = wb.find(f"{_NS}workbookPr")
        flag = (pr.get("date1904") or "").lower() if pr is not None else ""
        self.date1904 = flag in ("1", "true")
        self.sheets = wb.findall(f"{_NS}sheets/{_NS}sheet")
        if not self.sheets:
            raise WorkbookError("workbook has no sheets")
        rels = {}
        if "xl/_rels/workbook.xml.rels" in names:
            for r in ET.fromstring(self.zip.read("xl/_rels/workbook.xml.rels")).findall(f"{_PKG_NS}Relationship"):
                rels[r.get("Id")] = r.get("Target")
        target = rels.get(self.sheets[0].get(f"{_REL_NS}id"))
        if target is None:
            raise WorkbookError("first sheet has no relationship target")
        self.sheet_path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        if self.sheet_path not in names:
            raise WorkbookError(f"missing sheet part {self.sheet_path}")
        self.shared = []
        if "xl/sharedStrings.xml" in names:
            sst = ET.fromstring(self.zip.read("xl/sharedStrings.xml"))
            self.shared = [_text_of(si) for si in sst.findall(f"{_NS}si")]
        self.date_styles = set()
        if "xl/styles.xml" in names:
            st = ET.fromstring(self.zip.read("xl/styles.xml"))
            custom = {}
            for nf in st.findall(f"{_NS}numFmts/{_NS}numFmt"):
                custom[int(nf.get("numFmtId"))] = is_date_format(nf.get("formatCode") or "")
            for i, xf in enumerate(st.findall(f"{_NS}cellXfs/{_NS}xf")):
                fid = int(xf.get("numFmtId") or 0)
                if fid in BUILTIN_DATE_FORMATS or custom.get(fid, False):
                    self.date_styles.add(i)

    def rows(self) -> Iterator[tuple[int, list[tuple[int, str, str]]]]:
        """(row number, [(column, kind, value)]) for each row with a present cell."""
        with self.zip.open(self.sheet_path) as fh:
            row_no = 0
            try:
                held = None
                for event, elem in ET.iterparse(fh, events=("start", "end")):
                    if event == "start":
                        held = elem if elem.tag == _NS + "sheetData" else held
                        continue
                    if elem.tag != _NS + "row":
                        continue
                    r = elem.get("r")
                    row_no = int(r) if r else row_no + 1
                    cells, col = [], 0
                    for c in elem.findall(f"{_NS}c"):
                        ref = c.get("r")
                        col = _col_index(ref) if ref else col + 1
                        cell = self._cell(c)
                        if cell is not None:
                            cells.append((col, cell[0], cell[1]))
                    # The sheet lets go of each row, or memory would grow with their number.
                    (elem if held is None else held).clear()
                    if cells:
                        yield row_no, cells
            except ET.ParseError as exc:
                raise WorkbookError(f"sheet is not well-formed: {exc}") from exc

    def _cell(self, c) -> tuple[str, str] | None:
        t = c.get("t") or "n"
        if t == "inlineStr":
            is_ = c.find(f"{_NS}is")
            return ("text", _text_of(is_)) if is_ is not None else None
        v = c.find(f"{_NS}v")
        if v is None or v.text is None:
            return None
        if t == "s":
            return "text", self.shared[int(v.text)]
        if t in ("str", "e"):
            return "text", v.text
        if t == "b":
            return "bool", "true" if v.text.strip() in ("1", "true") else "false"
        if t == "d":
            return "date", v.text[:10]
        style = int(c.get("s") or 0)
        if style in self.date_styles:
            return "date", serial_to_date(float(v.text), self.date1904).isoformat()
        return "number", number_text(v.text)


def _sheet_rows(path: str, wb: Workbook) -> Iterator[dict]:
    """The rows of a workbook's first sheet as SHEET_ROWS has them."""
    headers: dict[int, str] = {}
    for row_no, row_cells in wb.rows():
        if row_no == 1:
            headers = {col: value for col, _, value in row_cells}
        cells = [{"col": col, "header": headers.get(col), "kind": kind, "value": value} for col, kind, value in row_cells]
        system = 1904 if wb.date1904 else 1900
        yield {"file": path, "sheet_row": row_no, "date_system": system, "cells": cells, "error": None}


def _checked_rows(path: str, content: bytes | None) -> Iterable[dict]:
    """All rows of a workbook, or one with the error if any of it can't be decoded.

    A sheet is read to its end before its first row is passed on, so a file
    that fails part-way adds none. Of a large sheet the rows are not kept
    meanwhile but read a second time.
    """
    try:
        if content is None:
            raise WorkbookError("content was not read (a name Spark's file sources skip)")
        wb = Workbook(bytes(content))
        rows = _sheet_rows(path, wb)
        held = list(islice(rows, HELD_ROWS))
        if next(rows, None) is None:
            return held
        for _ in rows:
            pass
        return _sheet_rows(path, wb)
    except Exception as exc:  # any decoding failure fails this file only
        error = f"{type(exc).__name__}: {exc}"
        return [{"file": path, "sheet_row": None, "date_system": None, "cells": None, "error": error}]


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Decode each workbook and pass its rows on in batches."""
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            rows = iter(_checked_rows(path, content))
            while some := list(islice(rows, BATCH_ROWS)):
                yield pd.DataFrame(some, columns=[f.name for f in SHEET_ROWS.fields])


def sheet_rows(listing: DataFrame) -> DataFrame:
    """Decode the first sheet of every workbook in a binary file listing.

    Columns: file, sheet_row, date_system, cells (col, header, kind, value),
    error. A workbook that cannot be decoded yields one row with ``error``
    set and no cells; check it with :func:`decode_failures`.
    """
    ship_once(listing.sparkSession)
    return listing.select("path", "content").mapInPandas(_decode_batches, SHEET_ROWS)


def decode_failures(rows: DataFrame) -> DataFrame:
    """(file, error) for each workbook that could not be decoded."""
    return rows.filter(F.col("error").isNotNull()).select("file", "error")


def cells(rows: DataFrame) -> DataFrame:
    """One row per present cell below the header: file, sheet_row, header, kind, value."""
    body = rows.filter(F.col("error").isNull() & (F.col("sheet_row") > 1))
    return body.select("file", "sheet_row", F.explode("cells").alias("c")).select(
        "file", "sheet_row", F.col("c.header").alias("header"), F.col("c.kind").alias("kind"), F.col("c.value").alias("value")
    )


def cell_by_header(header: str) -> Column:
    """The cell under ``header`` in a sheet row (NULL when omitted)."""
    return F.try_element_at(F.filter("cells", lambda c: c["header"] == F.lit(header)), F.lit(1))


def _as_date(cell: Column) -> Column:
    epoch = F.when(F.col("date_system") == 1904, F.lit(EPOCH_1904)).otherwise(F.lit(EPOCH_1900))
    serial = F.floor(cell["value"].try_cast("double")).cast("int")
    return (
        F.when(cell["kind"].isin("date", "text"), F.try_to_date(cell["value"], "yyyy-MM-dd"))
        .when(cell["kind"] == "number", F.date_add(epoch, serial))
    )


def _as_long(cell: Column) -> Column:
    return F.when(cell["kind"] == "number", cell["value"].try_cast("bigint")).when(
        cell["kind"] == "text", F.trim(cell["value"]).try_cast("bigint")
    )


def bind_sales(rows: DataFrame) -> DataFrame:
    """Sales lines bound by header name: source_file, sheet_row and six typed columns.

    Other columns are ignored and column order does not matter; omitted or
    blank cells are NULL and text is kept exactly.
    """
    body = rows.filter(F.col("error").isNull() & (F.col("sheet_row") > 1))
    h = SALES_HEADERS
    return body.select(
        F.col("file").alias("source_file"),
        "sheet_row",
        _as_long(cell_by_header(h["brand_id"])).alias("brand_id"),
        cell_by_header(h["brand"])["value"].alias("brand"),
        _as_long(cell_by_header(h["line_id"])).alias("line_id"),
        cell_by_header(h["line"])["value"].alias("line"),
        _as_date(cell_by_header(h["sale_date"])).alias("sale_date"),
        _as_long(cell_by_header(h["qty"])).alias("qty"),
    )


def _inventory_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    required = set(SALES_HEADERS.values())
    for pdf in batches:
        out = []
        for path, length, content in zip(pdf["path"], pdf["length"], pdf["content"]):
            rec = {"path": path, "length": length, "status": "ok", "sheets": None, "data_rows": None,
                   "date_system": None, "headers_ok": None}
            data = bytes(content) if content is not None else b""
            if not data:
                rec["status"] = "empty"
            else:
                try:
                    wb = Workbook(data)
                    header, n = set(), 0
                    for row_no, cells in wb.rows():
                        if row_no == 1:
                            header = {v for _, _, v in cells}
                        elif row_no > 1:
                            n += 1
                    rec.update(sheets=len(wb.sheets), data_rows=n, date_system=1904 if wb.date1904 else 1900,
                               headers_ok=required <= header)
                except Exception:  # any decoding failure marks this file only
                    rec["status"] = "corrupt"
            out.append(rec)
        yield pd.DataFrame(out, columns=[f.name for f in INVENTORY.fields])


def inventory(listing: DataFrame) -> DataFrame:
    """Per workbook: status (ok, empty, corrupt), sheets, data rows, date system, headers."""
    ship_once(listing.sparkSession)
    return listing.select("path", "length", "content").mapInPandas(_inventory_batches, INVENTORY)


def read_workbooks(spark, paths: str | list[str]) -> DataFrame:
    """Sales lines of the workbooks at ``paths`` (files or folders), bound by header.

    Reads the files with Spark's binaryFile source, which skips zero-byte
    files and names starting with '_' or '.'; use
    :func:`martlane.sources.landing.read_landing_folder` with
    :func:`sheet_rows` to have those reported. Each workbook is decoded on
    an executor; undecodable workbooks add no rows.
    """
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    return bind_sales(sheet_rows(listing.filter(F.col("path").endswith(".xlsx"))))
