"""Loading raw lines at size: compiled date parsing, and writing without a sort."""

from pyspark.sql import functions as F

from tests.test_plans import plan_of
from tillroll.functions.parsing import parse_invoice_ts
from tillroll.model import BUSINESS_COLUMNS
from tillroll.operators.cleaning import load_raw_lines
from tillroll.plans import storage, warehouse
from tillroll.sources import feeds


def test_invoice_times_are_parsed_by_compiled_code(spark):
    texts = {"2023-03-12 02:30:00": "2023-03-12 02:30:00", "2023-01-05T8:05:09.987654321012": "2023-01-05 08:05:09",
             "2023-01-05": "2023-01-05 00:00:00", "1/5/2023 8:05": "2023-01-05 08:05:00", "2023-02-30": None,
             "13/25/2022 9:00": None, "2023-01-05 24:00": None, "2023-01-05 7:05:60": None, "2023-1-5": None, "now": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    parsed = rows.select("t", parse_invoice_ts(F.col("t")).cast("string").alias("ts"))
    assert {r.t: r.ts for r in parsed.collect()} == texts
    # Spark interprets expressions with a lambda row by row.
    assert "lambda" not in plan_of(parsed)


def test_raw_lines_are_written_without_a_sort(spark, small_dir, monkeypatch):
    written = []
    write = warehouse.write_table

    def noted(df, path, partition_by=None, **more):
        written.append((path, bool(partition_by), "Union" in plan_of(df)))
        write(df, path, partition_by, **more)

    monkeypatch.setattr(warehouse, "write_table", noted)
    warehouse.build_star_schema(spark, feeds.read_feed_lines(spark, small_dir), storage.new_run_dir(spark, "test-raw"))
    # A union written by a partition column is sorted by it first.
    assert any(union for _, _, union in written)
    assert not any(by and union for _, by, union in written)


def test_filters_do_not_parse_an_invoice_time_again(spark):
    """Only lines with a readable time stay, and its text is parsed in one place of the plan."""
    columns = ", ".join(f"{c} string" for c in (*BUSINESS_COLUMNS, "source_file"))
    lines = spark.createDataFrame([("1", " A ", "é", "\t2 ", "2023-01-02 03:04:05.678", "1.5", "7.0", "NA", "f"),
                                   ("2", "B", None, "2", "2023-02-30", "1.5", None, None, "f"),
                                   ("3", "B", None, "2", "null", "1.5", None, None, "f")], columns).repartition(2)
    loaded = load_raw_lines(lines)
    assert [(r.invoice, r.stock_code, r.description, r.quantity, str(r.invoice_date), r.country) for r in loaded.collect()] == [
        ("1", "A", "é", 2, "2023-01-02 03:04:05", None)]
    assert loaded._jdf.queryExecution().optimizedPlan().toString().count("timestamp_ntz") == 1
