"""Large CSV exports, each read by many tasks, with line breaks inside quoted fields.

A file split can begin anywhere, also inside a quoted field, so a task can't tell by
itself where a record starts. The number of quotes before it can: after an odd number,
the text is inside quotes. One pass counts the quotes of each split, and a running sum
over a file's splits tells every task how its own split begins. Records that lie within a
split are parsed there. The few that cross into another split are put together from
their pieces and parsed after that.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.model import BUSINESS_COLUMNS
from tillroll.plans.storage import new_run_dir
from tillroll.sources.exports import header_lookup

LINES = ", ".join(f"{c} string" for c in BUSINESS_COLUMNS) + ", source_file string"
PIECES = "source_file string, layout long, split_start long, starts boolean, text string"
#: Stands for a carriage return outside quotes, which Python's csv module refuses.
_RETURN = "\ue00d"


class Piece(NamedTuple):
    """Lines of one split: whole records, or the part of a record that crosses the split's start or end."""

    source_file: str
    layout: int
    split_start: int
    whole: bool
    starts: bool
    lines: list[str]


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
    """Cuts the lines of whole splits, in file order, where records end."""
    split, waiting = None, []
    for batch in batches:
        splits = batch["split"].to_numpy()
        firsts = np.flatnonzero(np.concatenate(([True], splits[1:] != splits[:-1]))) if len(splits) else []
        for begin, end in zip(firsts, [*firsts[1:], len(splits)], strict=True):
            if splits[begin] != split:
                if waiting:
                    yield Piece(*about, False, not crossing, waiting)
                split, waiting = splits[begin], []
                about = [batch[name][begin].as_py() for name in ("source_file", "layout", "split_start")]
                inside = crossing = batch["opens_inside"][begin].as_py()
                begin += about[2] == 0  # the header
            lines = batch["value"].slice(begin, end - begin)
            state = (np.cumsum(pc.count_substring(lines, '"').to_numpy(zero_copy_only=False)) + inside) % 2
            inside = state[-1] if len(state) else inside
            closed, lines = np.flatnonzero(state == 0) + 1, lines.to_pylist()
            done = 0
            if crossing and len(closed):
                done = closed[0]
                yield Piece(*about, False, False, waiting + lines[:done])
                crossing, waiting = False, []
            if len(closed) and closed[-1] > done:
                yield Piece(*about, True, True, waiting + lines[done : closed[-1]])
                done, waiting = closed[-1], []
            waiting += lines[done:]
    if waiting:
        yield Piece(*about, False, not crossing, waiting)


def _records(lines: list[str]) -> list[list[str]]:
    csv.field_size_limit(2**31 - 1)
    try:
        return [record for record in csv.reader(f"{line}\n" for line in lines) if record]
    except csv.Error:
        marked = csv.reader(line.removesuffix("\r").replace("\r", _RETURN) + "\n" for line in lines)
        return [[field.replace(_RETURN, "\r") for field in record] for record in marked if record]


def _columns(source_file: str, places: dict[str, int], records: list[list[str]]) -> pa.RecordBatch:
    columns = []
    for name in BUSINESS_COLUMNS:
        at = places.get(name)
        columns.append(pa.array([r[at] if at is not None and at < len(r) else None for r in records], pa.string()))
    return pa.record_batch([*columns, pa.repeat(source_file, len(records))], [*BUSINESS_COLUMNS, "source_file"])


def _splits(text: DataFrame) -> DataFrame:
    """One row a split: whether it begins or ends inside quotes, and its file's header."""
    quotes = F.length("value") - F.length(F.translate("value", '"', ""))
    counted = (text.withColumn("at", F.monotonically_increasing_id()).groupBy("source_file", "split_start")
               .agg(F.sum(quotes).alias("quotes"), F.min_by("value", "at").alias("first_line")))
    whole = Window.partitionBy("source_file").orderBy("split_start")
    before = F.sum("quotes").over(whole) - F.col("quotes")
    header = F.regexp_replace(F.first("first_line").over(whole), "^\ufeff|\r$", "")
    return counted.select("source_file", "split_start", F.xxhash64("source_file", "split_start").alias("split"), header.alias("header"),
                          F.xxhash64(header).alias("layout"), (before % 2 == 1).alias("opens_inside"),
                          ((before + F.col("quotes")) % 2 == 1).alias("ends_inside"))


def read_csv_splits(spark: SparkSession, paths, aliases: dict[str, str]) -> DataFrame:
    """Text lines of CSV exports under the engine's column names, with their ``source_file``.

    Files are UTF-8 with a header line of their own, standard double-quote quoting, LF or CRLF
    line ends and an optional byte-order mark. Columns are found by header name or alias; those a
    file lacks are NULL. Neither the size of splits nor the length of a field changes the result.
    A quote that is never closed takes the rest of its file into one record. Each split adds one row
    to a broadcast table, far below a millionth of the data at usual split sizes.
    """
    text = (spark.read.option("lineSep", "\n").text(paths)
            .select("value", F.col("_metadata.file_path").alias("source_file"), F.col("_metadata.file_block_start").alias("split_start")))
    path = new_run_dir(spark, "csv-splits")
    _splits(text).write.parquet(path)
    splits = spark.read.parquet(path)
    names = header_lookup(aliases)
    layouts = {}
    for row in splits.select("layout", "header").distinct().toLocalIterator():
        found = [names.get(head) for head in next(csv.reader([row.header]), [])]
        layouts[row.layout] = {name: found.index(name) for name in set(found) - {None}}

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in _pieces(batches):
            if piece.whole:
                yield _columns(piece.source_file, layouts[piece.layout], _records(piece.lines))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in _pieces(batches):
            if not piece.whole:
                values = [piece.source_file, piece.layout, piece.split_start, piece.starts, "\n".join(piece.lines)]
                yield pa.record_batch([pa.array([v]) for v in values], ["source_file", "layout", "split_start", "starts", "text"])

    def parse_joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source_file, layout, record in zip(*[batch[c].to_pylist() for c in ("source_file", "layout", "record")], strict=True):
                yield _columns(source_file, layouts[layout], _records(record.split("\n")))

    # A broadcast join keeps the lines in file order, which the parser relies on.
    key = ["source_file", "split_start"]
    within = text.join(F.broadcast(splits.drop("header", "ends_inside")), key).mapInArrow(parse, LINES)
    crossed = splits.where("opens_inside OR ends_inside").drop("header", "ends_inside")
    pieces = text.join(F.broadcast(crossed), key).mapInArrow(cut, PIECES)
    number = F.sum(F.col("starts").cast("long")).over(Window.partitionBy("source_file").orderBy("split_start", "starts"))
    parts = F.array_sort(F.collect_list(F.struct("split_start", "starts", "text")))
    joined = (pieces.withColumn("number", number).groupBy("source_file", "layout", "number")
              .agg(F.array_join(F.transform(parts, lambda p: p["text"]), "\n").alias("record")))
    return within.union(joined.mapInArrow(parse_joined, LINES))
