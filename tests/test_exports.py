"""Landing-file decoding: CSV and workbook copies of the same lines agree."""

import datetime as dt
import io
import re
import tracemalloc
import zipfile

import pandas as pd
from pyspark.sql import functions as F

from tillroll.model import BUSINESS_COLUMNS
from tillroll.operators.cleaning import load_raw_lines
from tillroll.sources.exports import _decode_files, header_lookup, read_csv_invoices, read_export_lines, read_invoices, read_xlsx_invoices

ALIASES = {"InvoiceNo": "Invoice", "UnitPrice": "Price", "CustomerID": "Customer ID"}


def _cell(ref, value, kind=None, style=None):
    attrs = f' r="{ref}"' + (f' t="{kind}"' if kind else "") + (f' s="{style}"' if style else "")
    if kind == "inlineStr":
        return f"<c{attrs}><is><t>{value}</t></is></c>"
    return f"<c{attrs}><v>{value}</v></c>"


def make_workbook():
    """A made-up two-sheet workbook: shared and inline strings, a skipped cell,
    serial dates with a date format, numeric quantity, price and buyer."""
    shared = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice",
              "CustomerID", "Country", "500", "A1", "MUG, BLUE", "France"]
    sst = "".join(f"<si><t xml:space=\"preserve\">{s}</t></si>" for s in shared)
    header = "".join(_cell(f"{chr(65 + i)}1", i, "s") for i in range(8))
    row2 = (_cell("A2", 8, "s") + _cell("B2", 9, "s") + _cell("C2", 10, "s") + _cell("D2", "3")
            + _cell("E2", "44647.5", style="1") + _cell("F2", "2.5") + _cell("G2", "20731")
            + _cell("H2", 11, "s"))
    row3 = (_cell("A3", "501", "inlineStr") + _cell("B3", "B2", "inlineStr") + _cell("D3", "-1")
            + _cell("E3", "44648.25", style="1") + _cell("F3", "10") + _cell("H3", "UK", "inlineStr"))
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    files = {
        "xl/workbook.xml": f'<workbook {ns} {rel}><sheets><sheet name="Lines" sheetId="1" r:id="rId1"/>'
                           f'<sheet name="Notes" sheetId="2" r:id="rId2"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels":
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
            '<Relationship Id="rId2" Target="worksheets/sheet2.xml"/></Relationships>',
        "xl/styles.xml": f'<styleSheet {ns}><numFmts><numFmt numFmtId="164" formatCode="yyyy-mm-dd hh:mm:ss"/>'
                         f'</numFmts><cellXfs><xf numFmtId="0"/><xf numFmtId="164"/></cellXfs></styleSheet>',
        "xl/sharedStrings.xml": f"<sst {ns}>{sst}</sst>",
        "xl/worksheets/sheet1.xml": f'<worksheet {ns}><sheetData><row r="1">{header}</row>'
                                    f'<row r="2">{row2}</row><row r="3">{row3}</row></sheetData></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet {ns}><sheetData><row r="1">'
                                    f'{_cell("A1", "a note", "inlineStr")}</row></sheetData></worksheet>',
    }
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, text in files.items():
            z.writestr(name, text)
    return buf.getvalue()


# Made-up CSV exports: byte-order mark, CRLF, quoted comma, quote and line break,
# a reordered header with an extra column, and one without Description.
CSV_CURRENT = ('﻿Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country\r\n'
               '500,A1,"MUG, BLUE",3,2022-03-27 12:00:00,2.5,20731,France\r\n'
               '502,C3,"SAY ""HI""\nTWICE",1,2022-03-28 06:00:00,1.00,,UK\r\n').encode("utf-8")
CSV_REORDERED = ("Country,Channel,Customer ID,Invoice,InvoiceDate,StockCode,Quantity,Price\n"
                 "UK,web,7,600,2022-04-01 10:00:00,Z9,2,4.00\n").encode("utf-8")


def files_frame(spark, files):
    rows = [(p, dt.datetime(2024, 1, 1), len(c), bytearray(c)) for p, c in files]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length long, content binary")


def test_workbook_and_csv(spark):
    files = files_frame(spark, [("in/a.XLSX", make_workbook()), ("in/b.csv", CSV_CURRENT),
                                ("in/c.txt", CSV_REORDERED)])
    lines = read_export_lines(files, ALIASES)
    got = {(r.source_file, r.invoice): r for r in lines.collect()}
    wb = got[("in/a.XLSX", "500")]
    assert (wb.stock_code, wb.description, wb.quantity, wb.invoice_date, wb.price, wb.customer_id, wb.country) == (
        "A1", "MUG, BLUE", "3", "2022-03-27 12:00:00", "2.5", "20731", "France")
    skipped = got[("in/a.XLSX", "501")]
    assert skipped.description is None and skipped.customer_id is None
    assert skipped.invoice_date == "2022-03-28 06:00:00" and skipped.price == "10"
    assert "a note" not in {r.invoice for r in got.values()}
    csv_row = got[("in/b.csv", "500")]
    assert [csv_row[c] for c in BUSINESS_COLUMNS] == [wb[c] for c in BUSINESS_COLUMNS]
    assert got[("in/b.csv", "502")].description == 'SAY "HI"\nTWICE'
    extra = got[("in/c.txt", "600")]
    assert (extra.stock_code, extra.description, extra.customer_id) == ("Z9", None, "7")
    assert len(got) == 5
    loaded = load_raw_lines(lines)
    assert loaded.count() == 5


def test_workbook_without_references(spark):
    """Rows and cells may leave out their references; they then follow one another."""
    buf = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(make_workbook())) as old, zipfile.ZipFile(buf, "w") as new:
        for name in old.namelist():
            text = old.read(name).decode()
            if name.endswith("sheet1.xml"):
                text = re.sub(r' r="([A-H][12]|[123])"', "", text)
            new.writestr(name, text)
    files = files_frame(spark, [("a.xlsx", make_workbook()), ("b.xlsx", buf.getvalue())])
    rows = read_export_lines(files, ALIASES).drop("source_file").collect()
    assert len(rows) == 4 and len(set(rows)) == 2


def repeated_workbook(n):
    """The made-up workbook with its last row n times."""
    buf = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(make_workbook())) as old, zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as new:
        for name in old.namelist():
            text = old.read(name).decode()
            if name.endswith("sheet1.xml"):
                last = re.search(r'<row r="3">.*?</row>', text)[0]
                text = text.replace(last, "".join(re.sub(r'r="([A-H]?)3"', rf'r="\g<1>{i}"', last) for i in range(3, n + 3)))
            new.writestr(name, text)
    return buf.getvalue()


def test_long_sheets_take_no_more_memory():
    peaks = []
    for n in (20_000, 60_000):
        files = pd.DataFrame({"path": ["a.xlsx"], "content": [repeated_workbook(n)]})
        tracemalloc.start()
        assert sum(map(len, _decode_files(header_lookup(ALIASES))([files]))) == n + 1
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peaks[1] < 1.2 * peaks[0]


def test_damaged_cells_cost_only_themselves(spark):
    """Made-up damage: a date far out of range, a shared text that doesn't exist, and a number that is none."""
    damage = {"44647.5": "99999999999", '<c r="C2" t="s"><v>10<': '<c r="C2" t="s"><v>999<', "<v>2.5<": "<v>two<"}
    buf = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(make_workbook())) as whole, zipfile.ZipFile(buf, "w") as broken:
        for name in whole.namelist():
            text = whole.read(name).decode()
            for old, new in damage.items():
                text = text.replace(old, new)
            broken.writestr(name, text)
    rows = read_export_lines(files_frame(spark, [("a.xlsx", buf.getvalue())]), ALIASES).orderBy("line_no").collect()
    assert [(r.invoice, r.description, r.invoice_date, r.price, r.country, r.problem) for r in rows] == [
        ("500", "999", "99999999999", "two", "France", None), ("501", None, "2022-03-28 06:00:00", "10", "UK", None)]


def test_csv_landing_files_match_python_csv(spark, small_dir):
    """Every CSV landing file decodes to what Python's csv module reads."""
    import csv

    from tillroll.sources.exports import header_lookup
    from tillroll.sources.feeds import alias_map, read_table

    aliases = alias_map(read_table(spark, small_dir, "header_aliases"))
    files = read_table(spark, small_dir, "export_files")
    got = read_export_lines(files, aliases).where(~F.lower("source_file").endswith(".xlsx"))
    lookup = header_lookup(aliases)
    want = []
    for row in files.where(~F.lower("path").endswith(".xlsx")).collect():
        records = [r for r in csv.reader(io.StringIO(bytes(row.content).decode("utf-8-sig"), newline="")) if r]
        names = [lookup.get(h) for h in records[0]]
        for rec in records[1:]:
            values = dict.fromkeys(BUSINESS_COLUMNS)
            for name, value in zip(names, rec):
                if name is not None:
                    values[name] = value
            want.append(tuple(values[c] for c in BUSINESS_COLUMNS) + (row.path,))
    got_rows = [tuple(r[c] for c in BUSINESS_COLUMNS) + (r.source_file,) for r in got.collect()]
    def key(t):
        return tuple("" if v is None else v for v in t)

    assert sorted(got_rows, key=key) == sorted(want, key=key)
    assert len(want) > 0


def test_path_readers(spark, tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    (folder / "a.xlsx").write_bytes(make_workbook())
    (folder / "b.csv").write_bytes(CSV_CURRENT)
    (folder / "c.CSV").write_bytes(CSV_CURRENT)
    every = read_invoices(spark, str(folder), ALIASES)
    assert every.count() == 6
    assert read_xlsx_invoices(spark, str(folder), ALIASES).count() == 2
    csv_only = read_csv_invoices(spark, [str(folder / "b.csv"), str(folder / "c.CSV")], ALIASES)
    rows = sorted((r.invoice, r.description) for r in csv_only.collect())
    assert rows == [("500", "MUG, BLUE"), ("500", "MUG, BLUE"), ("502", 'SAY "HI"\nTWICE'),
                    ("502", 'SAY "HI"\nTWICE')]
    assert load_raw_lines(csv_only).count() == 4


def test_export_file_quality_adds_up(spark, small_dir):
    from tillroll.operators.quality import export_file_quality
    from tillroll.sources.feeds import alias_map, read_table

    aliases = alias_map(read_table(spark, small_dir, "header_aliases"))
    files = read_table(spark, small_dir, "export_files")
    lines = read_export_lines(files, aliases)
    report = {r.source_file: r for r in export_file_quality(files, lines).collect()}
    kept = load_raw_lines(lines).where("quantity IS NOT NULL AND price IS NOT NULL").groupBy("source_file").count()
    kept = {r.source_file: r["count"] for r in kept.collect()}
    read = {r.source_file: r["count"] for r in lines.groupBy("source_file").count().collect()}
    assert set(report) == set(read)
    for f, r in report.items():
        assert r.lines == read[f]
        assert r.lines == r.accepted + r.missing_field + r.bad_date + r.bad_quantity + r.bad_price
        assert r.accepted == kept.get(f, 0)


def test_report_names_empty_and_unreadable_files(spark):
    from tillroll.operators.quality import export_file_quality

    # Made-up damage: a workbook that is no archive, and text that is not UTF-8.
    files = files_frame(spark, [("a.xlsx", b"not a workbook"), ("b.csv", CSV_CURRENT), ("c.csv", b""),
                                ("d.csv", b"Invoice,Price\n"), ("e.csv", b"Invoice\n\xff\n")])
    lines = read_export_lines(files, ALIASES)
    report = {r.source_file: r for r in export_file_quality(files, lines).collect()}
    assert {f: r.lines for f, r in report.items()} == {"a.xlsx": 0, "b.csv": 2, "c.csv": 0, "d.csv": 0, "e.csv": 0}
    assert "BadZipFile" in report["a.xlsx"].problem and "UnicodeDecodeError" in report["e.csv"].problem
    assert report["b.csv"].problem is None and report["b.csv"].accepted == 2 and report["c.csv"].problem is None
    assert load_raw_lines(lines).count() == 2


def test_long_files_arrive_in_several_frames(spark):
    text = "Invoice,Price\n" + "".join(f"{i},1.0\n" for i in range(25_000))
    lines = read_export_lines(files_frame(spark, [("long.csv", text.encode())]), ALIASES)
    assert lines.agg(F.count("*"), F.count_distinct("invoice"), F.max("line_no")).first() == (25_000, 25_000, 25_001)
