"""Lines counted once, RFM codes month by month, and invoices traced by product."""

from dataclasses import replace

from pyspark.sql import functions as F

from tests.conftest import rows_of
from tests.test_plans import plan_of
from tests.test_warehouse import scanned_rows
from tillroll.operators import customers, quality
from tillroll.plans import jobs

LINE = ("1", "A", "mug", "2", "2022-05-01", "1.50", "7", "UK")


def test_repeated_lines_are_shuffled_once(spark):
    """Made-up deliveries of one line: twice in one file, once in another."""
    schema = "invoice string, stock_code string, description string, quantity string, invoice_date string, price string, customer_id string, country string, source_file string"
    lines = spark.createDataFrame([(*LINE, "f"), (*LINE, "f"), (*LINE, "g"), ("2", *LINE[1:], "f")], schema)
    report = quality.duplicate_line_report(lines)
    assert [tuple(r) for r in report.collect()] == [(*LINE, 3, 2)]
    assert report.schema["files"].dataType.typeName() == "long"
    assert plan_of(quality.duplicate_line_report(lines)).count("Exchange") == 1


def test_booked_revenue_is_the_monthly_revenue(spark, small_dir):
    found = jobs.revenue_counted_once(spark, small_dir).collect()
    assert [(r.year_month, r.revenue_booked) for r in found] == [tuple(r) for r in jobs.monthly_revenue(spark, small_dir).collect()]
    assert sum(r.lines_booked for r in found) == jobs.fact_invoice_line(spark, small_dir).count()
    assert all(1 <= r.lines_once <= r.lines_booked for r in found) and any(r.lines_once < r.lines_booked for r in found)


def test_codes_equal_scoring_each_month_anew(spark, small_dir):
    star = jobs.stored_star(spark, small_dir)
    found = jobs.rfm_migration(spark, small_dir).collect()
    months = sorted({r.year_month for r in found})

    def codes(month):
        until = replace(star, fact=star.fact.where(F.col("year_month") <= month))
        return {r.customer_id: r.rfm_code for r in customers.rfm_quintile_scores(until).collect()}

    for before, month in ((months[4], months[5]), (months[-2], months[-1])):
        old, expected = codes(before), {}
        for customer, code in codes(month).items():
            key = (old.get(customer, "new"), code)
            expected[key] = expected.get(key, 0) + 1
        assert {(r.from_code, r.to_code): r.customers for r in found if r.year_month == month} == expected
    assert {r.from_code for r in found if r.year_month == months[0]} == {"new"}


def test_traces_are_complete_and_read_little(spark, small_dir):
    fact = jobs.stored_star(spark, small_dir).fact
    rare = fact.groupBy("product_id").agg(F.count_distinct("invoice_no").alias("n")).where("n BETWEEN 2 AND 4").orderBy("product_id").first().product_id
    for codes in ([], ["no such code"], [rare, rare], ["POST", rare]):
        found = jobs.trace_product_invoices(spark, small_dir, codes)
        invoices = fact.where(F.col("product_id").isin(codes)).select("invoice_no").distinct()
        expected = fact.join(invoices, "invoice_no", "left_semi").select(*found.columns[:-1], F.col("product_id").isin(codes))
        assert rows_of(found.collect()) == rows_of(expected.collect())
    assert scanned_rows(jobs.trace_product_invoices(spark, small_dir, [rare])) < fact.count() / 4
