"""Results that must be exact: quotients near a half cent, positions in a large order, strict formats, long fields, rebuilds."""

from datetime import datetime

from pyspark.sql import functions as F

from tillroll.functions.money import rounded_ratio
from tillroll.functions.parsing import parse_invoice_ts
from tillroll.plans.storage import write_table
from tillroll.sources.exports import read_export_lines


def test_quotients_are_rounded_once(spark):
    rows = [(1, 20_001, 0.0), (1, 20_000, 0.01), (-1, 20_000, -0.01), (1, 3, 33.33), (2, -3, -66.67), (5, 0, None), (0, 7, 0.0), (None, 7, None)]
    df = spark.createDataFrame(rows, "a long, b long, expected double")
    assert all(r.got == r.expected for r in df.withColumn("got", rounded_ratio(F.col("a"), F.col("b"), 100)).collect())


def test_a_final_line_break_is_not_part_of_a_date(spark):
    df = spark.createDataFrame([("2023-01-02",), ("2023-01-02\n",), ("1/2/2023\n",)], "t string")
    assert [r[0] for r in df.select(parse_invoice_ts(F.col("t"))).collect()] == [datetime(2023, 1, 2), None, None]


def test_a_long_field_loads(spark):
    content = f'Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country\n1,2,"{"x" * 200_000}",1,2023-01-02,1,5,France\n'
    files = spark.createDataFrame([("a.csv", bytearray(content.encode()))], "path string, content binary")
    names = ("Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", "Customer ID", "Country")
    assert len(read_export_lines(files, {n: n for n in names}).first().description) == 200_000


def test_a_full_write_leaves_nothing_behind_in_dynamic_mode(spark, tmp_path):
    path, mode = str(tmp_path / "t"), "spark.sql.sources.partitionOverwriteMode"
    part = lambda k: spark.createDataFrame([(1, k)], "v int, k int")
    spark.conf.set(mode, "dynamic")
    try:
        write_table(part(0).union(part(1)), path, ["k"])
        write_table(part(0), path, ["k"])
        assert spark.read.parquet(path).count() == 1
        write_table(part(2), path, ["k"], replace="dynamic")
        assert spark.read.parquet(path).count() == 2
    finally:
        spark.conf.unset(mode)
