"""Edge cases of loading, staging and the analyses, on small made-up lines."""

import datetime as dt

import pytest

from tillroll.model import BUSINESS_COLUMNS, Slice, Star
from tillroll.operators import filters, quality, revenue, sliced
from tillroll.operators.cleaning import load_raw_lines, stage_invoices
from tillroll.operators.star import star_from_lines
from tillroll.sources.feeds import map_columns

SCHEMA = ", ".join(f"{c} string" for c in BUSINESS_COLUMNS) + ", source_file string"


def make_lines(spark, rows):
    return spark.createDataFrame([(*r, "f.csv") for r in rows], SCHEMA)


# Every line in this module is made up for the test.
def line(invoice="1", code="A", desc="MUG", qty="1", when="2022-01-05 10:00:00", price="2.00",
         customer="7", country="UK"):
    return (invoice, code, desc, qty, when, price, customer, country)


def test_padding_and_truncation(spark):
    # Made-up dirty values: tab, no-break and ideographic space padding.
    rows = [line(code="\tA ", desc="　MUG ", qty="2.7"), line(code="A", qty="-2.7"),
            line(qty=" 12 ", price="1e1"), line(qty="£3", price="1,25")]
    stg = stage_invoices(load_raw_lines(make_lines(spark, rows))).collect()
    assert [(r.stock_code, r.description, r.quantity) for r in stg[:2]] == [("A", "MUG", 2), ("A", "MUG", -2)]
    assert (stg[2].quantity, float(stg[2].unit_price)) == (12, 10.0)
    assert len(stg) == 3


def test_date_formats(spark):
    rows = [line(when="12/1/2010 8:26"), line(when="2022-03-04 05:06:07.891"), line(when="2022-03-04T05:06"),
            line(when="2023-02-30 10:00:00"), line(when="13/25/2022 9:00"), line(when="2022-03-27 01:30:00"),
            line(when="2022-03-04")]
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")
    try:
        got = [r.invoice_date for r in load_raw_lines(make_lines(spark, rows)).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == [dt.datetime(2010, 12, 1, 8, 26), dt.datetime(2022, 3, 4, 5, 6, 7),
                   dt.datetime(2022, 3, 4, 5, 6), dt.datetime(2022, 3, 27, 1, 30), dt.datetime(2022, 3, 4)]


def test_null_tokens_and_ids(spark):
    rows = [line(desc="NA", customer="20731.0", country="N/A"), line(customer="NA"), line(customer="  "),
            line(code="   ")]
    stg = stage_invoices(load_raw_lines(make_lines(spark, rows))).collect()
    assert stg[0].description is None and stg[0].customer_id == "20731" and stg[0].country is None
    assert stg[1].customer_id == "UNKNOWN"
    star = star_from_lines(make_lines(spark, rows))
    rq = dict(tuple(r) for r in quality.row_quality(star).collect())
    assert rq["null_customer_id"] == 1 and rq["null_product_id"] == 1


def test_header_aliases(spark):
    df = spark.createDataFrame(
        [("x", "1", "A", "2022-01-05 10:00:00", "2", "3.00", "7", "UK", "web", "f.csv")],
        "Channel string, InvoiceNo string, StockCode string, InvoiceDate string, Quantity string, "
        "UnitPrice string, CustomerID string, Country string, extra string, source_file string")
    mapped = map_columns(df, {"InvoiceNo": "Invoice", "UnitPrice": "Price", "CustomerID": "Customer ID"})
    assert mapped.columns[:8] == list(BUSINESS_COLUMNS)
    r = mapped.first()
    assert (r.invoice, r.price, r.customer_id, r.description) == ("1", "3.00", "7", None)
    with pytest.raises(ValueError):
        map_columns(df.drop("Quantity"), {})


def test_empty_and_inverted_slices(spark):
    star = star_from_lines(make_lines(spark, [line()]))
    for sl in (Slice(dt.date(2030, 1, 1), dt.date(2030, 2, 1)), Slice(dt.date(2022, 2, 1), dt.date(2022, 1, 1)),
               Slice(dt.date(2022, 1, 1), dt.date(2022, 2, 1), ("Nowhere",))):
        assert tuple(sliced.slice_revenue_aov(star, sl).first()) == (None, None)
        assert sliced.slice_repeat_rate(star, sl).first()[0] is None
        assert tuple(sliced.slice_kpis(star, sl).first()) == (0.0, 0.0, 0.0)
        assert sliced.slice_monthly_revenue(star, sl).count() == 0
        assert sliced.slice_rfm(star, sl).count() == 0
    empty = star_from_lines(make_lines(spark, []))
    prof = quality.fact_profile(empty).first()
    assert tuple(prof) == (0, None, None, None)
    assert revenue.monthly_revenue(empty).count() == 0


def test_top_k_ties(spark):
    rows = [line(code=c, price="5.00") for c in ("D", "B", "C", "A")]
    star = star_from_lines(make_lines(spark, rows))
    assert [r.product_id for r in revenue.top_products(star, n=2).collect()] == ["A", "B"]


def test_country_with_apostrophe(spark):
    rows = [line(customer="1", country="Côte d'Ivoire"), line(customer="1", country="UK"),
            line(customer="2", country="UK")]
    star = star_from_lines(make_lines(spark, rows))
    got = filters.filter_countries(star.fact, star.dim_customer, ["Côte d'Ivoire"]).collect()
    assert len(got) == 2 and {r.country for r in got} == {"Côte d'Ivoire"}
    everyone = filters.filter_countries(star.fact, star.dim_customer, [])
    assert everyone.count() == 5


def test_orphans_when_dimensions_lose_rows(spark):
    star = star_from_lines(make_lines(spark, [line(customer="1"), line(customer="2", code="B")]))
    trimmed = Star(stg=star.stg, dim_customer=star.dim_customer.where("customer_id = '1'"),
                   dim_product=star.dim_product.where("product_id = 'A'"),
                   dim_date=star.dim_date.limit(0), fact=star.fact.union(
                       star.fact.limit(1).selectExpr("date_key", "NULL AS customer_id", "product_id",
                                                     "invoice_no", "quantity", "unit_price", "line_revenue")))
    got = dict(tuple(r) for r in quality.orphan_counts(trimmed).collect())
    assert got == {"orphan_customer_dim": 2, "orphan_product_dim": 1, "orphan_date_dim": 3}
