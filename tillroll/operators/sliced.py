"""Dashboard analytics for a slice (a day range and a list of countries).

Sliced rows are the fact lines of the day range joined to the customer
dimension's selected countries, so a line counts once per selected country of
its customer. Instead of materialising that fan-out line by line, each analysis
aggregates the day range first and multiplies by the customer's *weight*, the
number of selected countries they were seen in. Sums of revenue x weight equal
sums over the fanned-out lines, and distinct counts are unaffected by it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import month_index, round_money, rounded_ratio
from tillroll.functions.skew import salted_join
from tillroll.model import Slice, Star
from tillroll.operators.customers import first_months, retention_from_activity
from tillroll.operators.filters import filter_dates, selected_customers
from tillroll.operators.revenue import fact_month
from tillroll.operators.star import DIM_CUSTOMER_SQL, DIM_PRODUCT_SQL, FACT_INVOICE_LINE_SQL


# The selection the dashboard jobs run with: it starts mid-month on purpose,
# and one of its countries contains an apostrophe.
DEFAULT_SLICE = Slice(dt.date(2022, 3, 15), dt.date(2023, 12, 31),
                      ("United Kingdom", "France", "Côte d'Ivoire", "Unspecified"))


def range_lines(star: Star, sl: Slice) -> DataFrame:
    return filter_dates(star.fact, sl.start, sl.end)


def customer_weights(star: Star, sl: Slice) -> DataFrame:
    """customer_id -> number of selected countries the customer was seen in."""
    return selected_customers(star.dim_customer, sl.countries).groupBy("customer_id").agg(
        F.count("*").alias("weight")
    )


def _weighted(per_customer: DataFrame, star: Star, sl: Slice, *cols: str) -> DataFrame:
    w = customer_weights(star, sl)
    return per_customer.join(w, "customer_id").withColumns(
        {c: F.col(c) * F.col("weight").cast("decimal(20,0)") for c in cols}
    )


def slice_customer_invoices(star: Star, sl: Slice) -> DataFrame:
    """Distinct (customer, invoice) of the sliced rows. The selected customers
    have one row each, so an inner join equals a semi join; it is salted so
    that a buyer with a large share of the invoices is spread over tasks."""
    pairs = range_lines(star, sl).select("customer_id", "invoice_no").distinct()
    return salted_join(pairs, customer_weights(star, sl).select("customer_id"), "customer_id")


def slice_revenue_aov(star: Star, sl: Slice) -> DataFrame:
    """Revenue and average order value (unrounded revenue / distinct invoices),
    both rounded to 2 places; NULL for an empty slice."""
    per_customer = range_lines(star, sl).groupBy("customer_id").agg(F.sum("line_revenue").alias("rev"))
    revenue = _weighted(per_customer, star, sl, "rev").agg(F.sum("rev").alias("rev"))
    invoices = slice_customer_invoices(star, sl).agg(F.count_distinct("invoice_no")).scalar()
    return revenue.withColumn("n", invoices).select(
        round_money(F.col("rev")).alias("revenue"),
        rounded_ratio(F.col("rev"), F.col("n")).alias("aov"),
    )


def slice_repeat_rate(star: Star, sl: Slice) -> DataFrame:
    """Percent of sliced customers with more than one distinct invoice; NULL
    when the slice is empty."""
    per_customer = slice_customer_invoices(star, sl).groupBy("customer_id").agg(F.count("*").alias("n"))
    return per_customer.agg(
        rounded_ratio(F.count_if(F.col("n") > 1), F.count("*"), scale_by=100).alias("repeat_rate_pct")
    )


def slice_kpis(star: Star, sl: Slice) -> DataFrame:
    """Revenue, AOV and repeat rate in one row, missing values reported as 0."""
    repeat = slice_repeat_rate(star, sl).select("repeat_rate_pct").scalar()
    return slice_revenue_aov(star, sl).withColumn("repeat_rate_pct", repeat).select(
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ("revenue", "aov", "repeat_rate_pct")]
    )


def slice_monthly_revenue(star: Star, sl: Slice) -> DataFrame:
    """Unrounded sliced revenue per month, ascending."""
    per_cm = range_lines(star, sl).groupBy("customer_id", fact_month(star).alias("year_month")).agg(
        F.sum("line_revenue").alias("rev")
    )
    return (_weighted(per_cm, star, sl, "rev").groupBy("year_month").agg(F.sum("rev").alias("rev"))
            .select("year_month", F.col("rev").cast("double").alias("revenue")).orderBy("year_month"))


def slice_top_countries(star: Star, sl: Slice, n: int = 10) -> DataFrame:
    """The n selected countries with the highest rounded sliced revenue."""
    per_customer = range_lines(star, sl).groupBy("customer_id").agg(F.sum("line_revenue").alias("rev"))
    dims = selected_customers(star.dim_customer, sl.countries)
    return (per_customer.join(dims, "customer_id").groupBy("country").agg(F.sum("rev").alias("rev"))
            .select("country", round_money(F.col("rev")).alias("revenue"))
            .orderBy(F.desc("revenue"), F.asc_nulls_last("country")).limit(n))


def slice_top_products(star: Star, sl: Slice, n: int = 10) -> DataFrame:
    """The n product names with the highest rounded sliced revenue; codes that
    share a name are merged and NULL names form one group."""
    per_cp = range_lines(star, sl).groupBy("customer_id", "product_id").agg(F.sum("line_revenue").alias("rev"))
    per_product = _weighted(per_cp, star, sl, "rev").groupBy("product_id").agg(F.sum("rev").alias("rev"))
    return (per_product.join(star.dim_product, "product_id", "left")
            .groupBy("product_name").agg(F.sum("rev").alias("rev"))
            .select("product_name", round_money(F.col("rev")).alias("revenue"))
            .orderBy(F.desc("revenue"), F.asc_nulls_last("product_name")).limit(n))


def slice_rfm(star: Star, sl: Slice, n: int = 2000) -> DataFrame:
    """Per sliced customer: days from their last sliced day to the slice end,
    distinct invoices and unrounded weighted spend; the n biggest spenders."""
    per_customer = range_lines(star, sl).groupBy("customer_id").agg(
        F.max("date_key").alias("last_day"),
        F.count_distinct("invoice_no").alias("frequency"),
        F.sum("line_revenue").alias("monetary"),
    )
    return (_weighted(per_customer, star, sl, "monetary")
            .orderBy(F.desc("monetary"), F.asc_nulls_last("customer_id")).limit(n)
            .select("customer_id",
                    F.datediff(F.lit(sl.end), F.col("last_day")).cast("int").alias("recency_days"),
                    "frequency", F.col("monetary").cast("double").alias("monetary"))
            .orderBy(F.desc("monetary"), F.asc_nulls_last("customer_id")))


def slice_cohort_retention(star: Star, sl: Slice, max_period: int = 11) -> DataFrame:
    """Retention within the slice, with cohorts fixed by each customer's first
    month over all history. Cohort size is the slice's own period-0 count, so
    cohorts without period-0 activity in range vanish and a range starting
    mid-month can give retention above 1."""
    cohorts = first_months(star.fact)
    sel = customer_weights(star, sl).select("customer_id")
    active = (range_lines(star, sl).select("customer_id", fact_month(star).alias("ym")).distinct()
              .join(sel, "customer_id", "left_semi"))
    activity = active.join(cohorts, "customer_id").withColumn(
        "period", (month_index(F.col("ym")) - month_index(F.col("cohort"))).cast("int")
    )
    return retention_from_activity(activity, max_period)


# ---------------------------------------------------------------------------
# Check SQL (DuckDB dialect) for DEFAULT_SLICE, written with the plain
# line-by-country join (no weights), for the tests.

def _sql_text(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


_COUNTRY_LIST = ", ".join(_sql_text(c) for c in DEFAULT_SLICE.countries)
_WITH = f"""WITH fact AS ({FACT_INVOICE_LINE_SQL}), dim_customer AS ({DIM_CUSTOMER_SQL}),
dim_product AS ({DIM_PRODUCT_SQL}),
sliced AS (
  SELECT f.*, d.country FROM fact f JOIN dim_customer d ON d.customer_id = f.customer_id
  WHERE f.date_key BETWEEN DATE '{DEFAULT_SLICE.start}' AND DATE '{DEFAULT_SLICE.end}'
    AND d.country IN ({_COUNTRY_LIST})
)"""

SLICE_REVENUE_AOV_SQL = f"""{_WITH}
SELECT CAST(round(sum(line_revenue), 2) AS DOUBLE) AS revenue,
  CAST(CASE WHEN count(DISTINCT invoice_no) = 0 THEN NULL
       ELSE sign(CAST(sum(line_revenue) * 10000 AS HUGEINT))
            * ((2 * abs(CAST(sum(line_revenue) * 10000 AS HUGEINT)) + 100 * count(DISTINCT invoice_no))
               // (200 * count(DISTINCT invoice_no))) / 100 END AS DOUBLE) AS aov
FROM sliced
"""

SLICE_REPEAT_RATE_SQL = f"""{_WITH},
per AS (SELECT customer_id, count(DISTINCT invoice_no) AS n FROM sliced GROUP BY customer_id)
SELECT CAST(CASE WHEN count(*) = 0 THEN NULL
  ELSE (20000 * count(*) FILTER (WHERE n > 1) + count(*)) // (2 * count(*)) / 100 END AS DOUBLE) AS repeat_rate_pct
FROM per
"""

SLICE_KPIS_SQL = f"""
SELECT COALESCE(a.revenue, 0.0) AS revenue, COALESCE(a.aov, 0.0) AS aov, COALESCE(b.repeat_rate_pct, 0.0) AS repeat_rate_pct
FROM ({SLICE_REVENUE_AOV_SQL}) a, ({SLICE_REPEAT_RATE_SQL}) b
"""

SLICE_MONTHLY_REVENUE_SQL = f"""{_WITH}
SELECT strftime(date_key, '%Y-%m') AS year_month, CAST(sum(line_revenue) AS DOUBLE) AS revenue
FROM sliced GROUP BY 1 ORDER BY 1
"""

SLICE_TOP_COUNTRIES_SQL = f"""{_WITH}
SELECT country, CAST(round(sum(line_revenue), 2) AS DOUBLE) AS revenue FROM sliced
GROUP BY country ORDER BY revenue DESC, country LIMIT 10
"""

SLICE_TOP_PRODUCTS_SQL = f"""{_WITH}
SELECT p.product_name, CAST(round(sum(s.line_revenue), 2) AS DOUBLE) AS revenue
FROM sliced s LEFT JOIN dim_product p USING (product_id)
GROUP BY p.product_name ORDER BY revenue DESC, p.product_name ASC NULLS LAST LIMIT 10
"""

SLICE_RFM_SQL = f"""{_WITH}
SELECT customer_id, CAST(date_diff('day', max(date_key), DATE '{DEFAULT_SLICE.end}') AS INT) AS recency_days,
  CAST(count(DISTINCT invoice_no) AS BIGINT) AS frequency, CAST(sum(line_revenue) AS DOUBLE) AS monetary
FROM sliced GROUP BY customer_id ORDER BY sum(line_revenue) DESC, customer_id LIMIT 2000
"""

SLICE_COHORT_RETENTION_SQL = f"""{_WITH},
coh AS (SELECT customer_id, date_trunc('month', min(date_key)) AS c FROM fact GROUP BY customer_id),
act AS (SELECT DISTINCT customer_id, date_trunc('month', date_key) AS m FROM sliced),
per AS (SELECT strftime(coh.c, '%Y-%m') AS cohort, date_diff('month', coh.c, act.m) AS period, act.customer_id
        FROM act JOIN coh USING (customer_id)),
n AS (SELECT cohort, period, count(DISTINCT customer_id) AS active FROM per WHERE period BETWEEN 0 AND 11 GROUP BY 1, 2)
SELECT n.cohort, CAST(n.period AS INT) AS period, CAST(n.active AS DOUBLE) / s.active AS retention
FROM n JOIN n s ON s.cohort = n.cohort AND s.period = 0 ORDER BY 1, 2
"""

FILTER_DATES_SQL = f"""{_WITH}
SELECT * FROM fact WHERE date_key BETWEEN DATE '{DEFAULT_SLICE.start}' AND DATE '{DEFAULT_SLICE.end}'
"""

FILTER_COUNTRIES_SQL = f"""{_WITH}
SELECT f.*, d.country FROM fact f JOIN dim_customer d ON d.customer_id = f.customer_id
WHERE d.country IN ({_COUNTRY_LIST})
"""
