"""Round trips through the file and database sources, and the streaming jobs on staged files."""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F
from panelforge.sources.raw import coerce_types
from panelforge.sources.workbooks import _plain_sheet_rows, _sheet_rows, read_first_sheet, scan_workbooks
from panelforge.streaming import ingest, totals

RAW_ROWS = [
    # made-up raw rows for the tests: valid, bad date, lower-case code, aggregate, NULL code
    (1, "QAB", "2021-01-01", dt.datetime(2021, 1, 2), 5.0),
    (2, "QAB", "2021-02-30", dt.datetime(2021, 1, 3), 1.0),
    (3, "qab", "2021-01-01", dt.datetime(2021, 1, 3), 2.0),
    (4, "AGG_WRL", "2021-01-01", dt.datetime(2021, 1, 2), 9.0),
    (5, None, "2021-01-01", dt.datetime(2021, 1, 2), 4.0),
    (6, "QAB", "2021-01-01", dt.datetime(2021, 1, 5), 7.0),
    (7, "QAC-012345", "2021-01-01", dt.datetime(2021, 1, 1), None),
]


def _raw_frame(spark, rows):
    from panelforge.sources.raw import RAW_SCHEMA

    small = spark.createDataFrame(rows, "record_id long, iso_code string, date string, reported_at timestamp_ntz, new_cases double")
    return small.select(*[F.col(f.name) if f.name in small.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in RAW_SCHEMA.fields])


def test_coerce_types_turns_junk_into_null(spark):
    # made-up text cells, some deliberately corrupted
    df = spark.createDataFrame([(1, "QAB", "12.5"), (2, "QAB", "12,5"), (3, "QAB", "nan"), (4, "QAB", ""), (5, "QAB", "1e3")], "record_id long, iso_code string, p string")
    got = [r.p for r in coerce_types(df, ["p"], ["iso_code"]).orderBy("record_id").collect()]
    assert got == [12.5, None, None, None, 1000.0]


def _tiny_workbook(rows):
    cells = []
    for r, row in enumerate(rows, start=1):
        out = []
        for c, v in enumerate(row):
            ref = f"{chr(65 + c)}{r}"
            if v is None:
                continue
            if isinstance(v, str):
                out.append(f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>')
            else:
                out.append(f'<c r="{ref}"><v>{v}</v></c>')
        cells.append(f'<row r="{r}">{"".join(out)}</row>')
    sheet = '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>' + "".join(cells) + "</sheetData></worksheet>"
    other = '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>x</t></is></c></row></sheetData></worksheet>'
    book = (
        '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
        'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>'
        '<sheet name="a" sheetId="1" r:id="rId1"/><sheet name="b" sheetId="2" r:id="rId2"/></sheets></workbook>'
    )
    rels = (
        '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        '<Relationship Id="rId2" Type="worksheet" Target="worksheets/sheet2.xml"/>'
        '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>'
    )
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", book)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/worksheets/sheet1.xml", sheet)
        z.writestr("xl/worksheets/sheet2.xml", other)
    return buf.getvalue()


def test_workbooks_read_first_sheet_in_parallel(spark, tmp_path):
    header = ["record_id", "iso_code", "location", "continent", "date", "new_cases", "total_cases", "new_deaths", "total_deaths"]
    for i in range(3):
        rows = [header, [i * 10 + 1, "QAB", "Name ", None, "2021-01-01", 3, None, 0, 1], [i * 10 + 2, None, None, "Asia", "bad", None, 5, None, None]]
        (tmp_path / f"w{i}.xlsx").write_bytes(_tiny_workbook(rows))
    assert read_first_sheet(_tiny_workbook([["a"], [1]])) == [["a"], [1.0]]
    out = scan_workbooks(spark, str(tmp_path)).collect()
    assert len(out) == 6
    first = next(r for r in out if r.record_id == 1)
    assert (first.source_file, first.location, first.continent, first.date, first.new_cases, first.total_cases) == (
        "w0.xlsx",
        "Name ",
        None,
        dt.date(2021, 1, 1),
        3.0,
        None,
    )
    assert next(r for r in out if r.record_id == 2).date is None


def test_a_sheet_of_shared_rich_and_unplaced_cells_is_read_as_it_streams():
    sheet = (
        '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData><row><c t="s"><v>1</v></c><c t="b"><v>1</v></c></row>'
        '<row/><row r="3"><c r="AB3" t="inlineStr"><is><r><t>a&amp;</t></r> <r><t> b</t></r></is></c><c r="A3"><f>1+1</f><v>2</v></c><c r="B3" s="4"/></row></sheetData></worksheet>'
    )
    assert _sheet_rows(sheet.encode(), ["x", "y"]) == [["y", True], [], [2.0, *[None] * 26, "a& b"]]
    assert _plain_sheet_rows(sheet.encode(), ["x", "y"]) is None


def test_plain_sheets_read_the_same_without_parsing():
    cells = (
        '<row r="1"><c r="A1" t="inlineStr"><is><t xml:space="preserve"> é&amp;lt; &quot;</t></is></c><c r="C1" s="2" t="s"><v>1</v></c></row>'
        '<row r="2" spans="1:3"><c r="B2"><v>-1.5E-7</v></c><c r="D2" s="4"/><c r="E2" t="b"><v>0</v></c><c r="F2" t="str"><v>a&gt;b</v></c></row>'
    )
    sheet = '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><cols><col min="1" max="2"/></cols><sheetData>%s</sheetData></worksheet>'
    plain = (sheet % cells).encode()
    assert _plain_sheet_rows(plain, ["x", "y"]) == _sheet_rows(plain, ["x", "y"]) == [[' é&lt; "', None, "y"], [None, -1.5e-7, None, None, False, "a>b"]]
    for other in ('<row r="3"/>', '<row r="3"><c r="A3"><f>1+1</f><v>2</v></c></row>', "<!-- a note -->", '<row r="3"><c r="A3" t="str"><v>&#65;</v></c></row>'):
        assert _plain_sheet_rows((sheet % (cells + other)).encode(), ["x", "y"]) is None


def test_stream_validates_and_restarts(spark, tmp_path):
    landing = str(tmp_path / "landing")
    base = _raw_frame(spark, RAW_ROWS)
    base.filter("record_id <= 3").write.parquet(os.path.join(landing, "b0"))
    args = (spark, os.path.join(landing, "*"), str(tmp_path / "clean"), str(tmp_path / "quar"), str(tmp_path / "ckpt"))
    ingest.start_validated_ingest(*args).awaitTermination()
    base.filter("record_id > 3").write.parquet(os.path.join(landing, "b1"))
    ingest.start_validated_ingest(*args).awaitTermination()
    ingest.start_validated_ingest(*args).awaitTermination()
    clean = sorted(r.record_id for r in ingest.read_clean(spark, str(tmp_path / "clean")).collect())
    quarantined = {r.record_id: r.failed_rules for r in ingest.read_quarantine(spark, str(tmp_path / "quar")).collect()}
    assert clean == [1, 4, 6, 7]
    assert quarantined == {2: ["date_ok"], 3: ["code_ok"], 5: ["code_ok"]}


def test_first_arrival_totals_ignore_revisions(spark, tmp_path):
    landing = str(tmp_path / "landing")
    base = _raw_frame(spark, RAW_ROWS)
    base.filter("record_id = 6").write.parquet(os.path.join(landing, "b0"))
    args = (spark, os.path.join(landing, "*"), str(tmp_path / "firsts"), str(tmp_path / "ckpt"))
    totals.start_first_arrivals(*args).awaitTermination()
    base.filter("record_id <> 6").write.parquet(os.path.join(landing, "b1"))
    totals.start_first_arrivals(*args).awaitTermination()
    out = {r.date: (r.new_cases, r.n_entities) for r in totals.daily_totals(spark, str(tmp_path / "firsts")).collect()}
    # QAB counts row 1 (earliest reported_at) although row 6 arrived first in the stream;
    # 'qab' is its own code (2.0) and QAC-012345 counts with no cases
    assert out == {dt.date(2021, 1, 1): (7.0, 3)}
