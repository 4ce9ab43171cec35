"""Reading the landing folder: CSV exports and workbooks, by file suffix.

The landing folder arrives as a binary file listing (``path``,
``modification_time``, ``length``, ``content``), the shape Spark's
``binaryFile`` source produces. Files are decoded on the executors with
``mapInPandas``, one file at a time; a file cannot be split, so parallelism is
per file. Every cell comes out as text, under the engine's column names, and
the loader's usual cleaning applies afterwards.

* A path ending in ``.xlsx`` (any case) is a workbook: its first sheet, row 1
  as header, omitted cells NULL; numeric cells become their shortest decimal
  text, and date-formatted serial numbers become ``yyyy-MM-dd HH:mm:ss``.
* Anything else is UTF-8 CSV with a header row, standard double-quote quoting,
  an optional byte-order mark and LF or CRLF line ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.model import BUSINESS_COLUMNS, CANONICAL_HEADERS

EXPORT_COLUMNS = (*BUSINESS_COLUMNS, "source_file", "line_no", "problem")
EXPORT_SCHEMA = ", ".join(f"{c} string" for c in BUSINESS_COLUMNS) + ", source_file string, line_no long, problem string"

# Lines handed to Spark at a time.
FRAME_LINES = 10_000

# Built-in spreadsheet number formats that display dates or times.
DATE_FORMAT_IDS = frozenset([*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)])


def header_lookup(aliases: dict[str, str]) -> dict[str, str]:
    """Export header -> engine column, for canonical headers and their aliases."""
    canon = dict(CANONICAL_HEADERS)
    out = dict(canon)
    for alias, canonical in aliases.items():
        if canonical in canon:
            out[alias] = canon[canonical]
    return out


def _decode_files(lookup: dict[str, str]):
    """The per-partition decoder; self-contained so workers need only the
    standard library and pandas."""

    def decode(batches):
        import csv
        import datetime as dt
        import io
        import itertools
        import posixpath
        import re
        import zipfile
        import xml.etree.ElementTree as ET

        import pandas as pd

        ns = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
        rel_ns = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
        pkg_ns = "{http://schemas.openxmlformats.org/package/2006/relationships}"
        epoch = dt.datetime(1899, 12, 30)

        def number_text(raw):
            value = float(raw)
            if value.is_integer() and abs(value) < 1e16:
                return str(int(value))
            return repr(value)

        def serial_text(raw):
            seconds = round(float(raw) * 86400)
            return (epoch + dt.timedelta(seconds=seconds)).strftime("%Y-%m-%d %H:%M:%S")

        def is_date_code(code):
            code = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code)
            return re.search(r"[ydhs]", code, re.I) is not None or re.search(r"m", code, re.I) is not None

        def col_index(ref):
            letters = re.match(r"[A-Z]+", ref).group(0)
            n = 0
            for ch in letters:
                n = n * 26 + ord(ch) - 64
            return n - 1

        def text_of(node):
            return "".join(t.text or "" for t in node.iter(f"{ns}t"))

        def cell_text(c, shared, date_styles):
            kind, v = c.get("t", "n"), c.findtext(f"{ns}v")
            if kind == "inlineStr":
                node = c.find(f"{ns}is")
                return text_of(node) if node is not None else None
            if not v:
                return None
            if kind == "s":
                return shared[int(v)]
            if kind in ("str", "e"):
                return v
            if kind == "b":
                return "TRUE" if v == "1" else "FALSE"
            return serial_text(v) if int(c.get("s", "0")) in date_styles else number_text(v)

        def elements(file, name):
            """The file's elements of one name as they are read; each is let go before the next."""
            open_elements = []
            for event, element in ET.iterparse(file, ("start", "end")):
                if event == "start":
                    open_elements.append(element)
                    continue
                open_elements.pop()
                if element.tag == f"{ns}{name}":
                    yield element
                    open_elements[-1].remove(element)

        def workbook_rows(content):
            z = zipfile.ZipFile(io.BytesIO(content))
            names = set(z.namelist())
            book = ET.fromstring(z.read("xl/workbook.xml"))
            first = book.find(f"{ns}sheets/{ns}sheet")
            rid = first.get(f"{rel_ns}id")
            rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
            target = next(r.get("Target") for r in rels.iter(f"{pkg_ns}Relationship") if r.get("Id") == rid)
            sheet_path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(
                posixpath.join("xl", target))
            shared = []
            if "xl/sharedStrings.xml" in names:
                with z.open("xl/sharedStrings.xml") as file:
                    shared = [text_of(si) for si in elements(file, "si")]
            date_styles = set()
            if "xl/styles.xml" in names:
                styles = ET.fromstring(z.read("xl/styles.xml"))
                custom = {int(f.get("numFmtId")): f.get("formatCode", "")
                          for f in styles.iter(f"{ns}numFmt")}
                xfs = styles.find(f"{ns}cellXfs")
                for i, xf in enumerate(xfs.findall(f"{ns}xf") if xfs is not None else []):
                    fid = int(xf.get("numFmtId", "0"))
                    if fid in DATE_FORMAT_IDS or (fid in custom and is_date_code(custom[fid])):
                        date_styles.add(i)
            line_no = 0
            with z.open(sheet_path) as sheet:
                for row in elements(sheet, "row"):
                    # A row or cell without a reference follows the one before it.
                    line_no = int(row.get("r", line_no + 1))
                    cells, at = {}, -1
                    for c in row.iter(f"{ns}c"):
                        try:
                            value = cell_text(c, shared, date_styles)
                        except (ValueError, OverflowError, IndexError):  # a damaged cell costs only itself
                            value = c.findtext(f"{ns}v")
                        at = col_index(c.get("r")) if c.get("r") else at + 1
                        cells[at] = value
                    yield line_no, cells

        def csv_rows(content):
            csv.field_size_limit(2**31 - 1)  # a field may be as long as its file
            text = content.decode("utf-8-sig")
            reader = csv.reader(io.StringIO(text, newline=""))
            for i, record in enumerate(reader, start=1):
                if record:
                    yield i, dict(enumerate(record))

        def records(path, content):
            header = None
            try:
                for line_no, cells in workbook_rows(content) if path.lower().endswith(".xlsx") else csv_rows(content):
                    if header is None:
                        header = {i: lookup.get(name) for i, name in cells.items() if name is not None}
                        continue
                    rec = dict.fromkeys(EXPORT_COLUMNS)
                    for i, name in header.items():
                        if name is not None and rec[name] is None:
                            rec[name] = cells.get(i)
                    yield rec | {"source_file": path, "line_no": line_no}
            except Exception as error:  # whatever is wrong with one file, the others still load
                yield dict.fromkeys(EXPORT_COLUMNS) | {"source_file": path, "problem": f"{type(error).__name__}: {error}"}

        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                lines = records(path, content)
                while chunk := list(itertools.islice(lines, FRAME_LINES)):
                    frame = pd.DataFrame(chunk, columns=list(EXPORT_COLUMNS), dtype=object)
                    yield frame.astype({"line_no": "Int64"})

    return decode


def read_export_lines(files: DataFrame, aliases: dict[str, str]) -> DataFrame:
    """Raw text lines of every landing file, under the engine's column names.

    Each file is decoded in one task, which holds the file's bytes. The rows of
    a workbook are read one after another, so a large sheet takes no more memory
    than its file and its shared texts. Very large CSV exports belong in
    :func:`read_csv_invoices`, whose scan splits them. A file without
    ``Description`` yields NULL descriptions. A damaged file yields the lines
    before the damage, then one row without a line number that names the
    ``problem``; loading drops that row as incomplete.
    """
    lookup = header_lookup(aliases)
    return files.select("path", "content").mapInPandas(_decode_files(lookup), EXPORT_SCHEMA)


def read_csv_invoices(spark, paths, aliases: dict[str, str], multi_line: bool = True) -> DataFrame:
    """CSV exports that share one header, read with Spark's CSV source (every
    column as text, standard quoting) and mapped to the engine's columns.

    ``multi_line`` allows line breaks inside quoted fields; without it files are
    split into many tasks, which suits exports known to hold none. Files with
    differing headers belong in :func:`read_invoices`.
    """
    from tillroll.sources.feeds import map_columns

    raw = (spark.read.option("header", True).option("quote", '"').option("escape", '"')
           .option("multiLine", multi_line).option("enforceSchema", False).option("encoding", "UTF-8")
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .csv(paths).withColumn("source_file", F.col("_metadata.file_path")))
    # A byte-order mark, when present, ends up in the first header name.
    raw = raw.toDF(*[c.lstrip("\ufeff") for c in raw.columns])
    return map_columns(raw, aliases)


def read_invoices(spark, paths, aliases: dict[str, str]) -> DataFrame:
    """Any mix of CSV exports and workbooks under ``paths`` (files or folders),
    each decoded by its suffix and header: workbooks from their first sheet."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    return read_export_lines(files, aliases)


def read_xlsx_invoices(spark, paths, aliases: dict[str, str]) -> DataFrame:
    """Workbooks only (first sheet, row 1 as header)."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .option("pathGlobFilter", "*.[xX][lL][sS][xX]").load(paths))
    return read_export_lines(files, aliases)
