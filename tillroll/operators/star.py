"""Star schema: customer, product and date dimensions and the line fact.

Each dimension is one aggregation over typed staging (partial aggregation on
the map side, then one shuffle on the dimension key); the fact is a projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.text import strip_spaces
from tillroll.operators.cleaning import STG_INVOICE_SQL
from tillroll.model import Star


def shown_country() -> F.Column:
    """The line's country without edge spaces; ``UNKNOWN`` if missing or blank."""
    return F.coalesce(F.nullif(strip_spaces(F.col("country")), F.lit("")), F.lit("UNKNOWN"))


def dim_customer(stg: DataFrame) -> DataFrame:
    """Distinct (customer, country) pairs; a NULL or blank country is ``UNKNOWN``.

    The grain is the pair, not the customer: a buyer seen under k countries has
    k rows, and every analysis that joins this dimension on the customer alone
    repeats that buyer's lines once per country.
    """
    return stg.select("customer_id", shown_country().alias("country")).distinct()


def dim_customer_history(stg: DataFrame) -> DataFrame:
    """Customers with the periods in which they had one country.

    A day's country is the one on most of its lines, the smallest among equals;
    days without a known country neither start nor end a period. Periods of a
    customer leave no gap, so each line joins exactly one of them by customer
    and day, and no revenue is repeated. The windows hold one row per customer
    and day, however many lines a customer has.
    """
    lines = stg.groupBy("customer_id", F.col("invoice_date").alias("day"), shown_country().alias("country")).count()
    best = F.min(F.when(F.col("country") != "UNKNOWN", F.struct(-F.col("count"), "country")))
    days = lines.groupBy("customer_id", "day").agg(best["country"].alias("country"))
    customer = Window.partitionBy("customer_id")
    by_day = customer.orderBy("day")
    earlier = F.last("country", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    seen = days.select("*", earlier.alias("earlier"), F.min("day").over(customer).alias("first_day"),
                       F.max("country").over(customer).isNull().alias("never_known"))
    starts = seen.where((F.col("never_known") & (F.col("day") == F.col("first_day")))
                        | (F.col("country").isNotNull() & ~F.col("country").eqNullSafe(F.col("earlier"))))
    periods = starts.select("customer_id", F.coalesce("country", F.lit("UNKNOWN")).alias("country"),
                            F.when(F.col("earlier").isNull(), F.col("first_day")).otherwise(F.col("day")).alias("valid_from"))
    following = F.lead("valid_from").over(customer.orderBy("valid_from"))
    return periods.withColumn("valid_to", F.date_sub(following, 1))


def dim_product(stg: DataFrame) -> DataFrame:
    """One row per stock code, named by its smallest description (code-point
    order; NULL only when every description of the code is NULL).

    Spark sorts a task's rows to find the smallest of a text column, so lines are
    first reduced to the different names of each code. The count keeps Spark from
    leaving that step out as redundant."""
    names = stg.groupBy(F.col("stock_code").alias("product_id"), "description").count().where("count > 0")
    return names.groupBy("product_id").agg(F.min("description").alias("product_name"))


def date_parts(day: F.Column) -> list[F.Column]:
    return [
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        F.dayofmonth(day).alias("day"),
        F.date_format(day, "yyyy-MM").alias("year_month"),
    ]


def dim_date(stg: DataFrame) -> DataFrame:
    """Days with at least one staged line, with their calendar parts."""
    days = stg.select(F.col("invoice_date").alias("date_key")).distinct()
    return days.select("date_key", *date_parts(F.col("date_key")))


def fact_invoice_line(stg: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per staged line with exact signed revenue = quantity x price.
    ``keep`` names extra staged columns to carry along."""
    revenue = (F.col("quantity").cast("decimal(20,0)") * F.col("unit_price")).cast("decimal(28,4)")
    return stg.select(
        F.col("invoice_date").alias("date_key"),
        "customer_id",
        F.col("stock_code").alias("product_id"),
        "invoice_no",
        "quantity",
        "unit_price",
        revenue.alias("line_revenue"),
        *keep,
    )


def star_from_staging(stg: DataFrame, stg_raw: DataFrame | None = None) -> Star:
    """Lazy star over a typed staging DataFrame (nothing is computed yet)."""
    return Star(
        stg=stg,
        dim_customer=dim_customer(stg),
        dim_product=dim_product(stg),
        dim_date=dim_date(stg),
        fact=fact_invoice_line(stg),
        stg_raw=stg_raw,
    )


# ---------------------------------------------------------------------------
# Check SQL (DuckDB dialect) for the model tables, built on the staging SQL.


DIM_CUSTOMER_SQL = f"""
SELECT DISTINCT customer_id, COALESCE(NULLIF(trim(country, ' '), ''), 'UNKNOWN') AS country
FROM ({STG_INVOICE_SQL}) s
"""

DIM_CUSTOMER_HISTORY_SQL = f"""
WITH lines AS (SELECT customer_id, invoice_date AS day, COALESCE(NULLIF(trim(country, ' '), ''), 'UNKNOWN') AS country
  FROM ({STG_INVOICE_SQL}) s),
known AS (SELECT customer_id, day, country FROM lines WHERE country <> 'UNKNOWN' GROUP BY customer_id, day, country
  QUALIFY row_number() OVER (PARTITION BY customer_id, day ORDER BY count(*) DESC, country) = 1),
changes AS (SELECT *, lag(country) OVER (PARTITION BY customer_id ORDER BY day) AS earlier FROM known
  QUALIFY earlier IS NULL OR earlier <> country),
firsts AS (SELECT customer_id, min(day) AS first_day FROM lines GROUP BY customer_id),
periods AS (SELECT f.customer_id, COALESCE(c.country, 'UNKNOWN') AS country,
    CASE WHEN c.earlier IS NULL THEN f.first_day ELSE c.day END AS valid_from
  FROM firsts f LEFT JOIN changes c USING (customer_id))
SELECT *, CAST(lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) - INTERVAL 1 DAY AS DATE) AS valid_to
FROM periods
"""

DIM_PRODUCT_SQL = f"""
SELECT stock_code AS product_id, min(description COLLATE "binary") AS product_name
FROM ({STG_INVOICE_SQL}) s GROUP BY stock_code
"""

DIM_DATE_SQL = f"""
SELECT DISTINCT invoice_date AS date_key, CAST(year(invoice_date) AS INT) AS year,
  CAST(month(invoice_date) AS INT) AS month, CAST(day(invoice_date) AS INT) AS day,
  strftime(invoice_date, '%Y-%m') AS year_month
FROM ({STG_INVOICE_SQL}) s
"""

FACT_INVOICE_LINE_SQL = f"""
SELECT invoice_date AS date_key, customer_id, stock_code AS product_id, invoice_no, quantity, unit_price,
  CAST(quantity * unit_price AS DECIMAL(28,4)) AS line_revenue
FROM ({STG_INVOICE_SQL}) s
"""


def star_from_lines(lines: DataFrame) -> Star:
    """Lazy star straight from raw lines under the engine's column names
    (loader rules, then staging, then the model), without storing anything."""
    from tillroll.operators.cleaning import load_raw_lines, stage_invoices

    raw = load_raw_lines(lines)
    return star_from_staging(stage_invoices(raw), raw)
