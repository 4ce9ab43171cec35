"""Revenue aggregates and rankings over all history.

Revenue is net: every fact line counts, returns and cancellations subtract.
Sums stay exact decimals until the final rounding. Rankings break ties by the
group keys ascending so that top-k cuts are deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import month_index, round_money, rounded_ratio, year_month
from tillroll.functions.ranking import prefix_sums
from tillroll.model import Star
from tillroll.operators.cleaning import PARSED_FEED_LINES_SQL, STG_INVOICE_SQL
from tillroll.operators.star import DIM_CUSTOMER_SQL, DIM_PRODUCT_SQL, FACT_INVOICE_LINE_SQL


def fact_month(star: Star) -> F.Column:
    """yyyy-MM of each fact line (the partition column when the layout has one)."""
    return F.col("year_month") if star.has_month_partitions() else year_month(F.col("date_key"))


def daily_revenue(star: Star) -> DataFrame:
    """Rounded net revenue per day with lines, in date order."""
    return (star.fact.groupBy("date_key").agg(F.sum("line_revenue").alias("revenue"))
            .select("date_key", round_money(F.col("revenue")).alias("revenue"))
            .orderBy("date_key"))


def monthly_revenue_exact(star: Star) -> DataFrame:
    """Exact (unrounded decimal) net revenue per month."""
    return star.fact.groupBy(fact_month(star).alias("year_month")).agg(
        F.sum("line_revenue").alias("revenue")
    )


def monthly_revenue(star: Star) -> DataFrame:
    """Rounded net revenue per calendar month, ascending by month."""
    return (monthly_revenue_exact(star)
            .select("year_month", round_money(F.col("revenue")).alias("revenue"))
            .orderBy("year_month"))


def monthly_series(star: Star, n: int | None = None) -> DataFrame:
    """Monthly revenue keyed by the first day of the month; only the n earliest
    months when n is given (the report's preview uses 3)."""
    out = monthly_revenue(star).select(
        F.to_date(F.concat(F.col("year_month"), F.lit("-01"))).alias("month_start"), "revenue"
    ).orderBy("month_start")
    if n is not None:
        if n <= 0:
            raise ValueError("n must be positive")
        out = out.limit(n)
    return out


def customer_revenue(fact: DataFrame) -> DataFrame:
    """Exact net revenue per customer (aggregated before any dimension join)."""
    return fact.groupBy("customer_id").agg(F.sum("line_revenue").alias("revenue"))


def country_revenue(star: Star) -> DataFrame:
    """Revenue per customer-dimension country.

    A customer's whole revenue counts in every country they were seen in, so the
    countries add up to more than the fact. Revenue is summed per customer first,
    so the join carries one row per customer instead of one per line.
    """
    per_customer = customer_revenue(star.fact)
    return (per_customer.join(star.dim_customer, "customer_id")
            .groupBy("country").agg(F.sum("revenue").alias("revenue"))
            .select("country", round_money(F.col("revenue")).alias("revenue"))
            .orderBy(F.desc("revenue"), F.asc_nulls_last("country")))


def top_countries(star: Star, n: int = 15) -> DataFrame:
    """The n countries with the highest revenue as :func:`country_revenue` counts it."""
    return country_revenue(star).limit(n)


def top_products(star: Star, n: int = 20) -> DataFrame:
    """The n stock codes with the highest rounded net revenue, with their names.
    Codes that share a name stay separate rows."""
    ranked = (star.fact.groupBy("product_id").agg(F.sum("line_revenue").alias("revenue"))
              .select("product_id", round_money(F.col("revenue")).alias("revenue"))
              .orderBy(F.desc("revenue"), F.asc_nulls_last("product_id")).limit(n))
    return (ranked.join(star.dim_product, "product_id", "left")
            .select("product_id", "product_name", "revenue")
            .orderBy(F.desc("revenue"), F.asc_nulls_last("product_id")))


def top_customers(star: Star, n: int = 20) -> DataFrame:
    """The n (customer, country) rows with the highest revenue, with the
    customer's distinct invoice count. Both figures ignore the country, so a
    customer seen in several countries fills several rows with equal numbers."""
    per_customer = star.fact.groupBy("customer_id").agg(
        F.sum("line_revenue").alias("revenue"), F.count_distinct("invoice_no").alias("orders")
    )
    return (per_customer.join(star.dim_customer, "customer_id")
            .select("customer_id", "country", round_money(F.col("revenue")).alias("revenue"), "orders")
            .orderBy(F.desc("revenue"), F.asc_nulls_last("customer_id"), F.asc_nulls_last("country"))
            .limit(n))


def line_country_revenue(star: Star) -> DataFrame:
    """Net revenue per country as recorded on each line (edge spaces removed,
    missing or blank as ``UNKNOWN``), so every line counts exactly once. Beside
    :func:`country_revenue` it shows how much the customer-dimension join
    repeats buyers seen under several countries."""
    country = F.coalesce(F.nullif(F.btrim(F.col("country"), F.lit(" ")), F.lit("")), F.lit("UNKNOWN"))
    revenue = (F.col("quantity").cast("decimal(20,0)") * F.col("unit_price")).cast("decimal(28,4)")
    return (star.stg.groupBy(country.alias("country")).agg(F.sum(revenue).alias("revenue"),
                                                           F.count("*").alias("lines"))
            .select("country", round_money(F.col("revenue")).alias("revenue"), "lines")
            .orderBy(F.desc("revenue"), F.asc_nulls_last("country")))


def country_monthly_revenue(star: Star) -> DataFrame:
    """Revenue per customer-dimension country and month (every line once per
    country of its customer). Lines are summed per (customer, month) first."""
    per_cm = star.fact.groupBy("customer_id", fact_month(star).alias("year_month")).agg(
        F.sum("line_revenue").alias("revenue")
    )
    return (per_cm.join(star.dim_customer, "customer_id")
            .groupBy("country", "year_month").agg(F.sum("revenue").alias("revenue"))
            .select("country", "year_month", round_money(F.col("revenue")).alias("revenue"))
            .orderBy("country", "year_month"))


def monthly_revenue_yoy(star: Star) -> DataFrame:
    """Monthly revenue beside the same month one year earlier, with the exact
    year-over-year change in percent (NULL without an earlier month or when
    its sum is 0)."""
    cur = monthly_revenue_exact(star).withColumn("_m", month_index(F.col("year_month")))
    prev = cur.select((F.col("_m") + 12).alias("_m"), F.col("revenue").alias("prev"))
    return (cur.join(prev, "_m", "left")
            .select("year_month",
                    round_money(F.col("revenue")).alias("revenue"),
                    round_money(F.col("prev")).alias("prev_year_revenue"),
                    rounded_ratio(F.col("revenue") - F.col("prev"), F.col("prev"), scale_by=100).alias("yoy_change_pct"))
            .orderBy("year_month"))


def revenue_change_drivers(star: Star) -> DataFrame:
    """Each month's revenue change on the year before, split into its causes.

    For products sold in both months, volume is the change in units at last
    year's mean price, and price is the rest. Products sold in only one of them
    are new or dropped; returns and other lines that aren't sales make up the
    remainder. The five add up to the change. The fact is read once: a month's
    sums per product also serve the month a year later.
    """
    is_sale = (F.col("quantity") > 0) & (F.col("unit_price") > 0)
    sums = star.fact.groupBy(month_index(fact_month(star)).alias("month"), "product_id").agg(
        F.sum("line_revenue").alias("all"), F.sum(F.when(is_sale, F.col("quantity"))).alias("q"),
        F.sum(F.when(is_sale, F.col("line_revenue"))).alias("r"))
    both = sums.withColumn("now", F.lit(True)).unionByName(
        sums.withColumn("month", F.col("month") + 12).withColumn("now", F.lit(False)))
    side = lambda c, now: F.coalesce(F.sum(F.when(F.col("now") == now, F.col(c))), F.lit(0))
    products = both.groupBy("month", "product_id").agg(
        *[side(c, now).alias(f"{c}{int(now)}") for c in ("all", "q", "r") for now in (False, True)],
        F.bool_or("now").alias("has_now"), F.bool_or(~F.col("now")).alias("has_before"))
    q0, q1, r0, r1 = (F.col(c).cast("double") for c in ("q0", "q1", "r0", "r1"))
    total = lambda c, where=F.lit(True): F.coalesce(F.sum(F.when(where, c)).cast("double"), F.lit(0.0))
    kept = (q0 > 0) & (q1 > 0)
    months = products.groupBy("month").agg(
        total(F.col("all1") - F.col("all0")).alias("revenue_change"),
        total((q1 - q0) * r0 / F.nullif(q0, F.lit(0.0)), kept).alias("volume_effect"),
        total(r1 - q1 * r0 / F.nullif(q0, F.lit(0.0)), kept).alias("price_effect"),
        total(F.col("r1"), q0 == 0).alias("new_products"),
        total(-F.col("r0"), q1 == 0).alias("dropped_products"),
        total(F.col("all1") - F.col("r1") - F.col("all0") + F.col("r0")).alias("other_effect"),
        F.bool_or("has_now").alias("has_now"), F.bool_or("has_before").alias("has_before"))
    name = F.format_string("%04d-%02d", F.floor((F.col("month") - 1) / 12), (F.col("month") - 1) % 12 + 1)
    return months.where("has_now and has_before").select(name.alias("year_month"), *months.columns[1:7]).orderBy("year_month")


def pareto_product_share(star: Star) -> DataFrame:
    """Cumulative revenue share of products ranked by positive net revenue.

    The running total is computed range-partitioned (see
    :func:`tillroll.functions.ranking.prefix_sums`), so no single task holds
    the whole product list.
    """
    per_product = (star.fact.groupBy("product_id").agg(F.sum("line_revenue").alias("net"))
                   .where(F.col("net") > 0))
    total = per_product.agg(F.sum("net")).scalar()
    ranked = prefix_sums(per_product, [F.desc("net"), F.asc_nulls_last("product_id")],
                         {"_cum": F.col("net")})
    return (ranked
            .select("product_id",
                    F.col("_pos").cast("bigint").alias("rank"),
                    round_money(F.col("net")).alias("revenue"),
                    (F.col("_cum").cast("double") / total.cast("double")).alias("cum_share"))
            .orderBy("rank"))


def product_price_changes(star: Star) -> DataFrame:
    """Per product and month with a positive price: the price on the most lines
    (the lowest of equals), the lowest and highest price, and the usual price of
    the product's latest earlier month, to see price changes and mispriced lines."""
    prices = (star.fact.where(F.col("unit_price") > 0)
              .groupBy("product_id", fact_month(star).alias("year_month"), "unit_price").agg(F.count("*").alias("_n")))
    monthly = prices.groupBy("product_id", "year_month").agg(
        F.max_by("unit_price", F.struct("_n", -F.col("unit_price"))).alias("modal_price"),
        F.min("unit_price").alias("min_price"), F.max("unit_price").alias("max_price"))
    earlier = Window.partitionBy("product_id").orderBy("year_month")
    return monthly.withColumn("previous_modal_price", F.lag("modal_price").over(earlier))


def revenue_restatement(raw_current: DataFrame) -> DataFrame:
    """What each invoice month's revenue was known to be at the end of every
    later month (UTC) in which lines for it arrived."""
    arrival_day = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int"))
    staged = raw_current.where(F.col("quantity").isNotNull() & F.col("price").isNotNull())
    added = (staged.groupBy(year_month(F.col("invoice_date")).alias("year_month"),
                            year_month(arrival_day).alias("report_month"))
             .agg(F.count("*").alias("lines_added"),
                  F.sum(F.col("quantity").try_cast("bigint").cast("decimal(20,0)") * F.col("price")).alias("_added")))
    so_far = Window.partitionBy("year_month").orderBy("report_month")
    return added.select("year_month", "report_month", "lines_added", round_money(F.col("_added")).alias("revenue_added"),
                        round_money(F.sum("_added").over(so_far)).alias("revenue_known"))


# ---------------------------------------------------------------------------
# Check SQL (DuckDB dialect) over the feed tables, for the tests.


_WITH = f"WITH fact AS ({FACT_INVOICE_LINE_SQL}), dim_customer AS ({DIM_CUSTOMER_SQL}), dim_product AS ({DIM_PRODUCT_SQL})"

DAILY_REVENUE_SQL = f"""{_WITH}
SELECT date_key, CAST(round(sum(line_revenue), 2) AS DOUBLE) AS revenue FROM fact GROUP BY date_key ORDER BY date_key
"""

MONTHLY_REVENUE_SQL = f"""{_WITH}
SELECT strftime(date_key, '%Y-%m') AS year_month, CAST(round(sum(line_revenue), 2) AS DOUBLE) AS revenue
FROM fact GROUP BY 1 ORDER BY 1
"""

MONTHLY_SERIES_SQL = f"""{_WITH}
SELECT CAST(date_trunc('month', date_key) AS DATE) AS month_start, CAST(round(sum(line_revenue), 2) AS DOUBLE) AS revenue
FROM fact GROUP BY 1 ORDER BY 1
"""

COUNTRY_REVENUE_SQL = f"""{_WITH},
per_customer AS (SELECT customer_id, sum(line_revenue) AS rev FROM fact GROUP BY customer_id)
SELECT d.country, CAST(round(sum(p.rev), 2) AS DOUBLE) AS revenue
FROM per_customer p JOIN dim_customer d USING (customer_id)
GROUP BY d.country ORDER BY revenue DESC, d.country
"""

TOP_COUNTRIES_SQL = f"""SELECT * FROM ({COUNTRY_REVENUE_SQL}) ORDER BY revenue DESC, country LIMIT 15"""

TOP_PRODUCTS_SQL = f"""{_WITH},
per_product AS (SELECT product_id, CAST(round(sum(line_revenue), 2) AS DOUBLE) AS revenue FROM fact GROUP BY product_id)
SELECT p.product_id, d.product_name, p.revenue
FROM per_product p LEFT JOIN dim_product d USING (product_id)
ORDER BY p.revenue DESC, p.product_id LIMIT 20
"""

TOP_CUSTOMERS_SQL = f"""{_WITH},
per_customer AS (SELECT customer_id, sum(line_revenue) AS rev, count(DISTINCT invoice_no) AS orders
                 FROM fact GROUP BY customer_id)
SELECT p.customer_id, d.country, CAST(round(p.rev, 2) AS DOUBLE) AS revenue, CAST(p.orders AS BIGINT) AS orders
FROM per_customer p JOIN dim_customer d USING (customer_id)
ORDER BY revenue DESC, p.customer_id, d.country LIMIT 20
"""

COUNTRY_MONTHLY_REVENUE_SQL = f"""{_WITH}
SELECT d.country, strftime(f.date_key, '%Y-%m') AS year_month, CAST(round(sum(f.line_revenue), 2) AS DOUBLE) AS revenue
FROM fact f JOIN dim_customer d USING (customer_id)
GROUP BY 1, 2 ORDER BY 1, 2
"""

MONTHLY_REVENUE_YOY_SQL = f"""{_WITH},
m AS (SELECT strftime(date_key, '%Y-%m') AS year_month, date_trunc('month', date_key) AS ms, sum(line_revenue) AS rev
      FROM fact GROUP BY 1, 2)
SELECT a.year_month, CAST(round(a.rev, 2) AS DOUBLE) AS revenue, CAST(round(b.rev, 2) AS DOUBLE) AS prev_year_revenue,
  CAST(CASE WHEN b.rev IS NULL OR b.rev = 0 THEN NULL
            ELSE round(CAST(a.rev - b.rev AS DECIMAL(38,8)) * 100 / b.rev, 2) END AS DOUBLE) AS yoy_change_pct
FROM m a LEFT JOIN m b ON b.ms = a.ms - INTERVAL 1 YEAR
ORDER BY a.year_month
"""

REVENUE_CHANGE_DRIVERS_SQL = f"""{_WITH},
lines AS (SELECT *, date_trunc('month', date_key) AS m, quantity > 0 AND unit_price > 0 AS sale FROM fact),
months AS (SELECT m, CAST(sum(line_revenue) AS DOUBLE) AS rev,
  CAST(COALESCE(sum(line_revenue) FILTER (NOT sale), 0) AS DOUBLE) AS other FROM lines GROUP BY m),
sold AS (SELECT m, product_id, CAST(sum(quantity) AS DOUBLE) AS q, CAST(sum(line_revenue) AS DOUBLE) AS r
  FROM lines WHERE sale GROUP BY ALL),
pairs AS (SELECT COALESCE(a.m, b.m + INTERVAL 1 YEAR) AS m, a.q AS q1, a.r AS r1, b.q AS q0, b.r AS r0
  FROM sold a FULL JOIN sold b ON a.product_id IS NOT DISTINCT FROM b.product_id AND a.m = b.m + INTERVAL 1 YEAR),
effects AS (SELECT m, sum((q1 - q0) * r0 / q0) AS volume, sum(r1 - q1 * r0 / q0) AS price,
  sum(r1) FILTER (q0 IS NULL) AS new, -sum(r0) FILTER (q1 IS NULL) AS dropped FROM pairs GROUP BY m)
SELECT strftime(a.m, '%Y-%m') AS year_month, a.rev - b.rev AS revenue_change, COALESCE(volume, 0) AS volume_effect,
  COALESCE(price, 0) AS price_effect, COALESCE(new, 0) AS new_products, COALESCE(dropped, 0) AS dropped_products,
  a.other - b.other AS other_effect
FROM months a JOIN months b ON a.m = b.m + INTERVAL 1 YEAR LEFT JOIN effects e ON e.m = a.m
ORDER BY 1
"""

PARETO_PRODUCT_SHARE_SQL = f"""{_WITH},
p AS (SELECT product_id, sum(line_revenue) AS net FROM fact GROUP BY product_id HAVING sum(line_revenue) > 0)
SELECT product_id,
  CAST(row_number() OVER (ORDER BY net DESC, product_id) AS BIGINT) AS rank,
  CAST(round(net, 2) AS DOUBLE) AS revenue,
  CAST(sum(net) OVER (ORDER BY net DESC, product_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
    / CAST(sum(net) OVER () AS DOUBLE) AS cum_share
FROM p ORDER BY rank
"""

LINE_COUNTRY_REVENUE_SQL = f"""
SELECT COALESCE(NULLIF(trim(country, ' '), ''), 'UNKNOWN') AS country,
  CAST(round(sum(CAST(quantity * unit_price AS DECIMAL(28,4))), 2) AS DOUBLE) AS revenue,
  CAST(count(*) AS BIGINT) AS lines
FROM ({STG_INVOICE_SQL}) s GROUP BY 1 ORDER BY revenue DESC, country
"""

PRODUCT_PRICE_CHANGES_SQL = f"""
WITH p AS (SELECT product_id, strftime(date_key, '%Y-%m') AS year_month, unit_price, count(*) AS n
           FROM ({FACT_INVOICE_LINE_SQL}) WHERE unit_price > 0 GROUP BY ALL),
m AS (SELECT product_id, year_month, first(unit_price ORDER BY n DESC, unit_price) AS modal_price,
             min(unit_price) AS min_price, max(unit_price) AS max_price FROM p GROUP BY ALL)
SELECT *, lag(modal_price) OVER (PARTITION BY product_id ORDER BY year_month) AS previous_modal_price FROM m
"""

REVENUE_RESTATEMENT_SQL = f"""
WITH arrived AS (SELECT source_file, line_no, received_at FROM invoice_lines GROUP BY ALL),
a AS (SELECT strftime(p.ts, '%Y-%m') AS year_month, strftime(i.received_at AT TIME ZONE 'UTC', '%Y-%m') AS report_month,
             count(*) AS n, sum(CAST(trunc(p.q_num) AS DECIMAL(20,0)) * p.p_num) AS r
      FROM ({PARSED_FEED_LINES_SQL}) p JOIN arrived i USING (source_file, line_no)
      WHERE p.feed = 'invoice_lines' AND NOT p.missing AND p.ts IS NOT NULL AND p.q_num IS NOT NULL
        AND p.p_num IS NOT NULL GROUP BY ALL)
SELECT year_month, report_month, CAST(n AS BIGINT) AS lines_added, CAST(round(r, 2) AS DOUBLE) AS revenue_added,
  CAST(round((SELECT sum(b.r) FROM a b WHERE b.year_month = a.year_month AND b.report_month <= a.report_month), 2)
       AS DOUBLE) AS revenue_known
FROM a
"""
