"""Spreadsheet workbooks (Office Open XML, ``.xlsx``) read in parallel on the executors.

Spark has no workbook source, so the files are listed with the ``binaryFile`` source and
each executor decodes its own files in ``mapInPandas``: a workbook is a zip archive whose first
``<sheet>`` entry names the worksheet to read. Only that sheet is decoded; its first row is the
header. Cells may hold numbers, shared strings, inline strings or booleans; a missing cell is
NULL. Nothing passes through the driver but the file listing.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import xml.etree.ElementTree as ET
from functools import cache
from xml.parsers import expat
from xml.sax.saxutils import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from panelforge.functions import parse_iso_date

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "pr": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_ROW, _CELL, _VALUE, _TEXT = [f"{_NS['m']} {name}" for name in ("row", "c", "v", "t")]

# A placed cell as most programs write it: column, row, type, and its value or inline text.
_PLAIN_CELL = re.compile(
    r'<c r="([A-Z]+)([0-9]+)"(?: s="[0-9]+")?(?: t="([A-Za-z]+)")?'
    r'(?:/>|>(?:<v>([^<]*)</v>|<is><t(?: xml:space="preserve")?>([^<]*)</t></is>)</c>)'
)

WORKBOOK_PANEL_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("record_id", T.LongType()),
        T.StructField("iso_code", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("continent", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("new_cases", T.DoubleType()),
        T.StructField("total_cases", T.DoubleType()),
        T.StructField("new_deaths", T.DoubleType()),
        T.StructField("total_deaths", T.DoubleType()),
    ]
)


@cache
def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _first_sheet_path(archive: zipfile.ZipFile) -> str:
    book = ET.fromstring(archive.read("xl/workbook.xml"))
    first = book.find("m:sheets/m:sheet", _NS)
    rel_id = first.get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("pr:Relationship", _NS):
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    raise ValueError("workbook has no first sheet")


def _shared_strings(archive: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in archive.namelist():
        return []
    root = ET.fromstring(archive.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")) for si in root.findall("m:si", _NS)]


def _cell_value(kind: str | None, value: str, shared: list[str]):
    if kind == "inlineStr":
        return value
    if not value:
        return None
    if kind == "s":
        return shared[int(value)]
    if kind == "b":
        return value == "1"
    if kind in ("str", "e"):
        return value
    return float(value)


def _plain_sheet_rows(sheet: bytes, shared: list[str]) -> list[list] | None:
    """Rows of a worksheet that has plain cells only, without parsing its XML; None if anything else is in it."""
    head = sheet[:200].lower()
    if b"\0" in head or b"encoding=" in head and b'encoding="utf-8"' not in head or any(mark in sheet for mark in (b"<!", b"&#", b"\r")):
        return None
    data = sheet[sheet.find(b"<sheetData>") : sheet.rfind(b"</sheetData>")].decode()
    cells = _PLAIN_CELL.findall(data)
    if not cells or len(cells) != data.count("<c"):
        return None
    found: list[dict[int, object]] = []
    current = None
    for letters, row, kind, value, text in cells:
        if row != current:
            current, values = row, {}
            found.append(values)
        if value and not kind:
            values[_column_index(letters)] = float(value)
        else:
            value = text if kind == "inlineStr" else value
            values[_column_index(letters)] = _cell_value(kind, unescape(value, {"&quot;": '"', "&apos;": "'"}) if "&" in value else value, shared)
    if len(found) != data.count("<row"):
        return None
    return [[values.get(i) for i in range(max(values) + 1)] for values in found]


def _sheet_rows(sheet: bytes, shared: list[str]) -> list[list]:
    """Rows of a worksheet, taken from the XML as it is parsed: no tree of its many cells is built."""
    parser = expat.ParserCreate(namespace_separator=" ")
    parser.buffer_text = True
    rows: list[list] = []
    values: dict[int, object] = {}
    kind, wanted, column, seen, text = None, _VALUE, 0, 0, []

    def start(name: str, attributes: dict[str, str]) -> None:
        nonlocal values, kind, wanted, column, seen, text
        if name == wanted:
            parser.CharacterDataHandler = text.append
        elif name == _CELL:
            kind, ref, text = attributes.get("t"), attributes.get("r"), []
            wanted = _TEXT if kind == "inlineStr" else _VALUE
            column = _column_index(ref.rstrip("0123456789")) if ref else seen
            seen += 1
        elif name == _ROW:
            values, seen = {}, 0

    def end(name: str) -> None:
        if name == wanted:
            parser.CharacterDataHandler = None
        elif name == _CELL:
            values[column] = _cell_value(kind, "".join(text), shared)
        elif name == _ROW:
            rows.append([values.get(i) for i in range(max(values) + 1)] if values else [])

    parser.StartElementHandler, parser.EndElementHandler = start, end
    parser.Parse(sheet, True)
    return rows


def read_first_sheet(content: bytes) -> list[list]:
    """Rows of the first worksheet of an ``.xlsx`` file as lists of cell values (None if empty)."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        sheet, shared = archive.read(_first_sheet_path(archive)), _shared_strings(archive)
    rows = _plain_sheet_rows(sheet, shared)
    return _sheet_rows(sheet, shared) if rows is None else rows


def scan_workbooks(spark: SparkSession, path: str, schema: T.StructType = WORKBOOK_PANEL_SCHEMA, parse_dates: bool = True) -> DataFrame:
    """Rows of the first sheet of every workbook under ``path``, one task per group of files.

    Columns are matched to the header by name; ``source_file`` is the workbook's file name.
    Text cells come back exactly as written, empty cells and columns that a workbook lacks as NULL. The
    ``date`` column, if present, is parsed (``YYYY-MM-DD`` naming a real day, else NULL) or left as text.
    """
    names = [f.name for f in schema.fields]
    kinds = {f.name: f.dataType for f in schema.fields}

    def decode(batches):
        for pdf in batches:
            for file_path, content in zip(pdf["path"], pdf["content"]):
                rows = read_first_sheet(bytes(content))
                if not rows:
                    continue
                header = [str(h) if h is not None else "" for h in rows[0]]
                where = {h: i for i, h in enumerate(header)}
                where["source_file"] = None
                base = posixpath.basename(file_path)
                columns = {}
                for n in names:
                    i = where.get(n)
                    values = [base if n == "source_file" else None] * (len(rows) - 1) if i is None else [r[i] if i < len(r) else None for r in rows[1:]]
                    if isinstance(kinds[n], T.StringType):
                        values = [v if v is None or isinstance(v, str) else _number_text(v) for v in values]
                    elif isinstance(kinds[n], T.LongType):
                        values = [None if v is None else int(v) for v in values]
                    columns[n] = pd.Series(values, dtype=_pandas_type(kinds[n]))
                yield pd.DataFrame(columns)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").option("recursiveFileLookup", "true").load(path)
    decoded = files.select("path", "content").mapInPandas(decode, schema)
    if "date" in names and parse_dates:
        decoded = decoded.withColumn("date", parse_iso_date("date"))
    return decoded


def _number_text(v) -> str:
    if isinstance(v, float) and v.is_integer():
        return str(int(v))
    return str(v)


def _pandas_type(t: T.DataType) -> str:
    if isinstance(t, T.LongType):
        return "Int64"
    if isinstance(t, T.DoubleType):
        return "float64"
    return "object"
