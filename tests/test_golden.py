"""Hand-computed answers on a twelve-line export covering the model's
easy-to-get-wrong semantics (country fan-out, returns, UNKNOWN buyers)."""

import datetime as dt

import pytest

from tillroll.model import Slice
from tillroll.operators import customers, quality, revenue, sliced
from tillroll.operators.cleaning import load_raw_lines, stage_invoices
from tillroll.operators.star import star_from_lines
from tillroll.sources.feeds import map_columns

HEADER = ["Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", "Customer ID", "Country"]
# Made-up export lines for the test.
LINES = [
    ("1001", "A", "MUG", "2", "2010-01-05 09:00:00", "5.00", "1", "UK"),
    ("1001", " B ", " LAMP ", "1", "2010-01-05 09:00:00", "20.00", "1", "UK"),
    ("1002", "A", "BLUE MUG", "4", "2010-01-20 10:00:00", "5.00", "2", "France"),
    ("1002", "B", "LAMP", "1", "2010-01-20 10:00:00", "20.00", "2", "France"),
    ("1003", "A", "MUG", "1", "2010-02-10 11:00:00", "5.00", "1", "Spain"),
    ("C1004", "B", "LAMP", "-1", "2010-02-11 12:00:00", "20.00", "2", "France"),
    ("1005", "C", "", "3", "2010-02-15 08:00:00", "0.00", None, "UK"),
    ("1006", "D", "LAMP", "2", "2010-03-01 23:59:00", "7.50", None, " "),
    ("c1007", "A", "MUG", "0", "2011-01-03 09:00:00", "5.00", "1", "UK"),
    ("1008", "A", "MUG", "abc", "2010-01-06 09:00:00", "5.00", "3", "UK"),
    ("1009", "A", "MUG", "1", "not a date", "5.00", "3", "UK"),
    ("", "A", "MUG", "1", "2010-01-06 09:00:00", "5.00", "3", "UK"),
]


@pytest.fixture(scope="module")
def lines(spark):
    df = spark.createDataFrame(LINES, ", ".join(f"`{h}` string" for h in HEADER))
    df = df.withColumn("source_file", df["Invoice"].isNull().cast("string"))
    return map_columns(df, {})


@pytest.fixture(scope="module")
def golden(lines):
    return star_from_lines(lines)


def test_line_counts(lines):
    raw = load_raw_lines(lines)
    assert lines.count() == 12
    assert raw.count() == 10
    assert stage_invoices(raw).count() == 9


def test_dimensions(golden):
    assert sorted(tuple(r) for r in golden.dim_customer.collect()) == sorted(
        [("1", "UK"), ("1", "Spain"), ("2", "France"), ("UNKNOWN", "UK"), ("UNKNOWN", "UNKNOWN")])
    assert dict(tuple(r) for r in golden.dim_product.collect()) == {
        "A": "BLUE MUG", "B": "LAMP", "C": None, "D": "LAMP"}
    assert golden.dim_date.count() == 7


def test_monthly_and_country_revenue(golden):
    assert [tuple(r) for r in revenue.monthly_revenue(golden).collect()] == [
        ("2010-01", 70.0), ("2010-02", -15.0), ("2010-03", 15.0), ("2011-01", 0.0)]
    assert [tuple(r) for r in revenue.country_revenue(golden).collect()] == [
        ("UK", 50.0), ("Spain", 35.0), ("France", 20.0), ("UNKNOWN", 15.0)]
    assert [(r.product_id, r.revenue) for r in revenue.top_products(golden).collect()] == [
        ("A", 35.0), ("B", 20.0), ("D", 15.0), ("C", 0.0)]


def test_rfm_and_cohorts(golden):
    got = {r.customer_id: (r.recency_days, r.frequency, r.monetary) for r in customers.rfm(golden).collect()}
    assert got == {"1": (0, 3, 35.0), "2": (326, 2, 20.0), "UNKNOWN": (308, 2, 15.0)}
    activity = customers.cohort_activity(golden).collect()
    assert len(activity) == 7
    assert max(r.period for r in activity if r.customer_id == "1") == 12
    ret = {(r.cohort, r.period): r.retention for r in customers.cohort_retention(golden).collect()}
    assert ret == {("2010-01", 0): 1.0, ("2010-01", 1): 1.0, ("2010-02", 0): 1.0, ("2010-02", 1): 1.0}
    sizes = {r.cohort: r.cohort_size for r in customers.cohort_sizes(golden).collect()}
    assert sizes == {"2010-01": 2, "2010-02": 1}


def test_slices(golden):
    everything = Slice(dt.date(2010, 1, 1), dt.date(2011, 12, 31))
    assert tuple(sliced.slice_kpis(golden, everything).first()) == (120.0, 17.14, 100.0)
    assert [tuple(r) for r in sliced.slice_top_products(golden, everything).collect()] == [
        ("LAMP", 70.0), ("BLUE MUG", 50.0), (None, 0.0)]
    from_10th = Slice(dt.date(2010, 1, 10), dt.date(2011, 12, 31))
    ret = {(r.cohort, r.period): r.retention for r in sliced.slice_cohort_retention(golden, from_10th).collect()}
    assert ret[("2010-01", 1)] == 2.0
    from_feb = Slice(dt.date(2010, 2, 1), dt.date(2011, 12, 31))
    cohorts = {r.cohort for r in sliced.slice_cohort_retention(golden, from_feb).collect()}
    assert "2010-01" not in cohorts


def test_quality(golden):
    prof = quality.fact_profile(golden).first()
    assert (prof.row_count_fact, prof.min_date, prof.max_date, prof.total_revenue) == (
        9, dt.date(2010, 1, 5), dt.date(2011, 1, 3), 70.0)
    rq = dict(tuple(r) for r in quality.row_quality(golden).collect())
    assert rq == {"negative_revenue": 1, "qty_null_or_zero": 1, "unitprice_null_or_le0": 1,
                  "returns_lines": 2, "null_customer_id": 0, "null_product_id": 0}
    assert {r.value for r in quality.orphan_counts(golden).collect()} == {0}
