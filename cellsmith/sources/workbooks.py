"""Spreadsheet workbooks (.xlsx) read and written with the standard library.

A workbook is a zip of XML parts. Readers list files with Spark's
``binaryFile`` source and parse each workbook inside a ``mapInPandas`` task,
so workbooks are read in parallel and only their rows leave the tasks. A
file that is not a readable workbook yields nothing instead of failing the
job. The writer streams rows into one sheet, a batch at a time, so a large
sheet never sits in memory whole.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from typing import Iterable
from xml.etree import ElementTree as ET
from xml.sax.saxutils import escape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "pr": "http://schemas.openxmlformats.org/package/2006/relationships"}
_REL_ID = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_XLSX_GLOB = "*.[xX][lL][sS][xX]"

SHEETS_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("sheet_index", T.IntegerType()),
    T.StructField("layer", T.StringType()),
])


# --- parsing -----------------------------------------------------------------------

def _sheet_parts(zf: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, part path) in workbook order."""
    workbook = ET.fromstring(zf.read("xl/workbook.xml"))
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.findall("pr:Relationship", _NS)}
    out = []
    for sheet in workbook.findall("m:sheets/m:sheet", _NS):
        target = targets.get(sheet.get(_REL_ID), "")
        target = target.lstrip("/")
        part = target if target.startswith("xl/") else f"xl/{target}"
        out.append((sheet.get("name"), part))
    return out


def sheet_names(content: bytes) -> list[str]:
    """Sheet names of a workbook in order; [] when it cannot be read."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as zf:
            return [name for name, _ in _sheet_parts(zf)]
    except (zipfile.BadZipFile, KeyError, ET.ParseError, ValueError):
        return []


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref or "A").group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    try:
        root = ET.fromstring(zf.read("xl/sharedStrings.xml"))
    except KeyError:
        return []
    return ["".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t"))
            for si in root.findall("m:si", _NS)]


def _cell_text(cell: ET.Element, shared: list[str]) -> str | None:
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        return "".join(t.text or "" for t in cell.iter(f"{{{_NS['m']}}}t"))
    v = cell.find("m:v", _NS)
    if v is None or v.text is None:
        return None
    if kind == "s":
        idx = int(v.text)
        return shared[idx] if 0 <= idx < len(shared) else None
    if kind == "e":
        return None
    if kind == "b":
        return "true" if v.text.strip() == "1" else "false"
    return v.text


def sheet_rows(content: bytes, sheet: str | None = None) -> Iterator[list[str | None]]:
    """Rows of a sheet (the first when none is named) as lists of cell text."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        parts = _sheet_parts(zf)
        chosen = [p for n, p in parts if sheet is None or n == sheet]
        if not chosen:
            return
        shared = _shared_strings(zf)
        root = ET.fromstring(zf.read(chosen[0]))
        for row in root.iter(f"{{{_NS['m']}}}row"):
            cells: dict[int, str | None] = {}
            for i, cell in enumerate(row.findall("m:c", _NS)):
                cells[_column_index(cell.get("r")) if cell.get("r") else i] = _cell_text(cell, shared)
            width = max(cells) + 1 if cells else 0
            yield [cells.get(i) for i in range(width)]


# --- Spark readers ------------------------------------------------------------------------

def _binary_files(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.format("binaryFile").option("pathGlobFilter", _XLSX_GLOB)
            .option("recursiveFileLookup", "true").load(path).select("path", "content"))


def list_sheets(spark: SparkSession, path: str, relative_to: str | None = None) -> DataFrame:
    """One row per sheet of every readable workbook under ``path``: file,
    sheet, 0-based sheet index and the 'file::sheet' layer name."""
    base = relative_to

    def parse(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for file_path, content in zip(batch["path"], batch["content"]):
                name = _relative(file_path, base)
                for i, sheet in enumerate(sheet_names(bytes(content))):
                    rows.append((name, sheet, i, f"{name}::{sheet}"))
            yield pd.DataFrame(rows, columns=["file_path", "sheet", "sheet_index", "layer"])

    return _binary_files(spark, path).mapInPandas(parse, SHEETS_SCHEMA)


def _relative(file_path: str, base: str | None) -> str:
    text = re.sub(r"^file:(//)?", "", file_path)
    if base:
        root = re.sub(r"^file:(//)?", "", base).rstrip("/") + "/"
        if text.startswith(root):
            return text[len(root):]
    return text


def read_workbooks(spark: SparkSession, path: str, sheet: str | None = None,
                   schema: T.StructType | str | None = None,
                   relative_to: str | None = None) -> DataFrame:
    """Rows of a named (or the first) sheet of every workbook under ``path``.

    The first sheet row is the header. Output columns are file_path,
    sheet, sheet_row (1-based data row) and the schema's columns, matched by
    header name; a cell that does not convert to its column's type becomes
    null. Without a schema every column is text and the columns are the
    headers of the first readable workbook found."""
    if schema is None:
        names = _first_header(spark, path, sheet)
        schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    elif isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    text_fields = [T.StructField(f.name, T.StringType()) for f in schema.fields]
    raw_schema = T.StructType([T.StructField("file_path", T.StringType()),
                               T.StructField("sheet", T.StringType()),
                               T.StructField("sheet_row", T.LongType()), *text_fields])
    wanted = [f.name for f in schema.fields]
    base = relative_to

    def parse(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file_path, content in zip(batch["path"], batch["content"]):
                name = _relative(file_path, base)
                sheets = sheet_names(bytes(content))
                if not sheets or (sheet is not None and sheet not in sheets):
                    continue
                chosen = sheet or sheets[0]
                rows = sheet_rows(bytes(content), chosen)
                try:
                    header = next(rows, None)
                except (KeyError, ET.ParseError, ValueError, zipfile.BadZipFile):
                    header = None  # the sheet is damaged, though the workbook isn't
                if header is None:
                    continue
                position = {h: i for i, h in enumerate(header) if h is not None}
                out = []
                for n, row in enumerate(rows, start=1):
                    values = [row[position[w]] if w in position and position[w] < len(row) else None
                              for w in wanted]
                    out.append([name, chosen, n, *values])
                    if len(out) >= 10_000:
                        yield pd.DataFrame(out, columns=["file_path", "sheet", "sheet_row", *wanted])
                        out = []
                if out:
                    yield pd.DataFrame(out, columns=["file_path", "sheet", "sheet_row", *wanted])

    raw = _binary_files(spark, path).mapInPandas(parse, raw_schema)
    typed = [F.col("`" + f.name + "`").try_cast(f.dataType).alias(f.name)
             if not isinstance(f.dataType, T.StringType) else F.col("`" + f.name + "`")
             for f in schema.fields]
    return raw.select("file_path", "sheet", "sheet_row", *typed)


def _first_header(spark: SparkSession, path: str, sheet: str | None) -> list[str]:
    def headers(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                try:
                    first = next(sheet_rows(bytes(content), sheet), None)
                except (zipfile.BadZipFile, KeyError, ET.ParseError, ValueError):
                    first = None
                if first:
                    yield pd.DataFrame({"h": [[h or "" for h in first]]})
                    return

    row = _binary_files(spark, path).mapInPandas(headers, "h array<string>").limit(1).first()
    return list(row["h"]) if row else []


# --- writing --------------------------------------------------------------------------------

_CONTENT_TYPES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    '<Default Extension="xml" ContentType="application/xml"/>'
    '<Override PartName="/xl/workbook.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
    '{sheets}</Types>')
_SHEET_TYPE = ('<Override PartName="/xl/worksheets/sheet{n}.xml" '
               'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>')
_ROOT_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/'
    'officeDocument" Target="xl/workbook.xml"/></Relationships>')


def _column_letters(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


_XML_BAD = re.compile("[\x00-\x08\x0b\x0c\x0e-\x1f￾￿]")


def _cell_xml(ref: str, value) -> str:
    if value is None or (isinstance(value, float) and pd.isna(value)):
        return ""
    if isinstance(value, bool):
        return f'<c r="{ref}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        return f'<c r="{ref}"><v>{value!r}</v></c>'
    text = _XML_BAD.sub("", str(value))
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(text)}</t></is></c>'


class WorkbookWriter:
    """Write a workbook with the given sheets, one row at a time."""

    def __init__(self, target, sheets: list[str]):
        self._zip = zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED)
        self._sheets = sheets
        self._current = None
        self._row = 0
        self._index = 0
        z = self._zip
        z.writestr("[Content_Types].xml", _CONTENT_TYPES.format(
            sheets="".join(_SHEET_TYPE.format(n=i + 1) for i in range(len(sheets)))))
        z.writestr("_rels/.rels", _ROOT_RELS)
        entries = "".join(f'<sheet name="{escape(n, {chr(34): "&quot;"})}" sheetId="{i + 1}" r:id="rId{i + 1}"/>'
                          for i, n in enumerate(sheets))
        z.writestr("xl/workbook.xml",
                   '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                   f'<workbook xmlns="{_NS["m"]}" xmlns:r="{_NS["r"]}"><sheets>{entries}</sheets></workbook>')
        rels = "".join(
            f'<Relationship Id="rId{i + 1}" Type="http://schemas.openxmlformats.org/officeDocument/2006/'
            f'relationships/worksheet" Target="worksheets/sheet{i + 1}.xml"/>' for i in range(len(sheets)))
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                   f'<Relationships xmlns="{_NS["pr"]}">{rels}</Relationships>')

    def start_sheet(self) -> None:
        self._finish_sheet()
        self._index += 1
        self._current = self._zip.open(f"xl/worksheets/sheet{self._index}.xml", "w", force_zip64=True)
        self._current.write(('<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                             f'<worksheet xmlns="{_NS["m"]}"><sheetData>').encode("utf-8"))
        self._row = 0

    def write_row(self, values: Iterable) -> None:
        self._row += 1
        cells = "".join(_cell_xml(f"{_column_letters(i)}{self._row}", v) for i, v in enumerate(values))
        self._current.write(f'<row r="{self._row}">{cells}</row>'.encode("utf-8"))

    def _finish_sheet(self) -> None:
        if self._current is not None:
            self._current.write(b"</sheetData></worksheet>")
            self._current.close()
            self._current = None

    def close(self) -> None:
        self._finish_sheet()
        while self._index < len(self._sheets):
            self.start_sheet()
            self._finish_sheet()
        self._zip.close()
