"""Line filters and the dashboard's filter domains."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.skew import salted_join
from tillroll.model import FACT_COLUMNS, Star
from tillroll.operators.star import DIM_CUSTOMER_SQL, DIM_DATE_SQL, FACT_INVOICE_LINE_SQL


def sales_lines(fact: DataFrame) -> DataFrame:
    """Sales view: positive quantity and positive price (invoice prefix ignored)."""
    return fact.where((F.col("quantity") > 0) & (F.col("unit_price") > 0))


def return_lines(fact: DataFrame) -> DataFrame:
    """Returns view: negative quantity or a price of zero or less. A line with
    quantity 0 and a positive price is neither a sale nor a return."""
    return fact.where((F.col("quantity") < 0) | (F.col("unit_price") <= 0))


def filter_dates(fact: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Lines with ``start <= date_key <= end``.

    When the fact comes from the month-partitioned layout the same range is
    also applied to ``year_month``, which prunes whole month folders at the scan.
    """
    cond = F.col("date_key").between(F.lit(start), F.lit(end))
    if "year_month" in fact.columns:
        cond = cond & F.col("year_month").between(start.strftime("%Y-%m"), end.strftime("%Y-%m"))
    return fact.where(cond)


def selected_customers(dim_customer: DataFrame, countries) -> DataFrame:
    """dim_customer rows in the chosen countries; an empty list keeps all."""
    countries = list(countries or [])
    if not countries:
        return dim_customer
    return dim_customer.where(F.col("country").isin(countries))


def filter_countries(fact: DataFrame, dim_customer: DataFrame, countries) -> DataFrame:
    """Attach the customer dimension's countries to fact lines.

    One output row per line and per selected country its customer was ever
    seen in (not only the line's own country); lines of customers seen in none
    of the countries disappear. An empty list selects all countries.

    The join is salted: a buyer holding a large share of the lines (a
    marketplace account, or ``UNKNOWN``) is spread over many tasks instead of
    landing whole in one.
    """
    dims = selected_customers(dim_customer, countries)
    return salted_join(fact.select(*FACT_COLUMNS), dims, "customer_id").select(*FACT_COLUMNS, "country")


def date_bounds(star: Star) -> DataFrame:
    """First and last day with lines; both NULL on an empty model."""
    return star.dim_date.agg(F.min("date_key").alias("min_date"), F.max("date_key").alias("max_date"))


def country_options(star: Star) -> DataFrame:
    """Distinct non-NULL countries of the customer dimension, ascending."""
    return star.dim_customer.select("country").where(F.col("country").isNotNull()).distinct().orderBy("country")


# ---------------------------------------------------------------------------
# Check SQL (DuckDB dialect) over the feed tables, for the tests. The
# date and country filters use the dashboard jobs' default selection.

_WITH = f"WITH fact AS ({FACT_INVOICE_LINE_SQL}), dim_customer AS ({DIM_CUSTOMER_SQL}), dim_date AS ({DIM_DATE_SQL})"

SALES_LINES_SQL = f"{_WITH} SELECT * FROM fact WHERE quantity > 0 AND unit_price > 0"

RETURN_LINES_SQL = f"{_WITH} SELECT * FROM fact WHERE quantity < 0 OR unit_price <= 0"

DATE_BOUNDS_SQL = f"{_WITH} SELECT min(date_key) AS min_date, max(date_key) AS max_date FROM dim_date"

COUNTRY_OPTIONS_SQL = f"""{_WITH}
SELECT DISTINCT country FROM dim_customer WHERE country IS NOT NULL ORDER BY country COLLATE "binary"
"""
