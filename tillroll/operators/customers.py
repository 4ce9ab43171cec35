"""Customer analytics: RFM, cohorts and retention, activity, segments.

``UNKNOWN`` (lines without a buyer) is an ordinary customer throughout. Every
per-customer step aggregates lines before it joins or windows, so a hot buyer
costs one row per customer, not its share of the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import month_index, round_money, year_month
from tillroll.functions.ranking import prefix_sums
from tillroll.model import Star
from tillroll.operators.cleaning import STG_INVOICE_SQL
from tillroll.operators.revenue import fact_month
from tillroll.operators.star import DIM_CUSTOMER_SQL, FACT_INVOICE_LINE_SQL
from tillroll.plans.storage import new_run_dir, write_table


def rfm_exact(fact: DataFrame) -> DataFrame:
    """Per customer: latest day, distinct invoices and exact net spend, with
    recency measured to the fact's latest day."""
    per_customer = fact.groupBy("customer_id").agg(
        F.max("date_key").alias("last_day"),
        F.count_distinct("invoice_no").alias("frequency"),
        F.sum("line_revenue").alias("monetary"),
    )
    last = fact.agg(F.max("date_key")).scalar()
    return per_customer.select(
        "customer_id",
        F.datediff(last, F.col("last_day")).alias("recency_days"),
        "frequency",
        "monetary",
    )


def _rfm_rows(star: Star) -> DataFrame:
    return rfm_exact(star.fact).select("customer_id", "recency_days", "frequency", round_money(F.col("monetary")).alias("monetary"))


def rfm(star: Star) -> DataFrame:
    """Recency, frequency and rounded net spend per customer, highest spend first."""
    return _rfm_rows(star).orderBy(F.desc("monetary"), F.asc_nulls_last("customer_id"))


def _written_rfm(star: Star) -> DataFrame:
    """The rows of :func:`rfm`, written once for analyses that read them several
    times. Each further reading would otherwise shuffle the fact's invoices again."""
    rows = _rfm_rows(star)
    path = new_run_dir(rows.sparkSession, "rfm")
    write_table(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def first_months(fact: DataFrame) -> DataFrame:
    """Each customer's first month (cohort) over the given lines."""
    return fact.groupBy("customer_id").agg(year_month(F.min("date_key")).alias("cohort"))


def cohort_activity(star: Star) -> DataFrame:
    """One row per active (customer, month) with the first month and the months
    elapsed since it. Lines are reduced to distinct (customer, month) before the
    per-customer window, so a group holds at most one row per month."""
    active = star.fact.select("customer_id", fact_month(star).alias("ym")).distinct()
    first = Window.partitionBy("customer_id")
    return (active.withColumn("cohort", F.min("ym").over(first))
            .select("customer_id", "cohort", "ym",
                    (month_index(F.col("ym")) - month_index(F.col("cohort"))).cast("int").alias("period")))


def cohort_sizes(star: Star) -> DataFrame:
    """Customers per first-purchase month."""
    return (cohort_activity(star).where(F.col("period") == 0)
            .groupBy("cohort").agg(F.count("*").alias("cohort_size")).orderBy("cohort"))


def retention_from_activity(activity: DataFrame, max_period: int) -> DataFrame:
    """Share of each cohort's period-0 customers active in each period."""
    counts = (activity.where(F.col("period").between(0, max_period))
              .groupBy("cohort", "period").agg(F.count_distinct("customer_id").alias("active")))
    sizes = counts.where(F.col("period") == 0).select("cohort", F.col("active").alias("size"))
    return (counts.join(sizes, "cohort")
            .select("cohort", "period", (F.col("active") / F.col("size")).alias("retention"))
            .orderBy("cohort", "period"))


def cohort_retention(star: Star, max_period: int = 11) -> DataFrame:
    """Retention of each monthly cohort in periods 0 to ``max_period``; empty
    periods have no row."""
    return retention_from_activity(cohort_activity(star), max_period)


def cohort_matrix(star: Star, max_period: int = 11) -> DataFrame:
    """Retention pivoted to one row per cohort, columns p0..p<max_period>;
    missing periods stay NULL."""
    periods = list(range(max_period + 1))
    wide = (cohort_retention(star, max_period).groupBy("cohort")
            .pivot("period", periods).agg(F.first("retention")))
    return wide.select("cohort", *[F.col(str(p)).cast("double").alias(f"p{p}") for p in periods]).orderBy("cohort")


def monthly_active_customers(star: Star) -> DataFrame:
    """Distinct customers, distinct invoices and lines per month."""
    return (star.fact.groupBy(fact_month(star).alias("year_month"))
            .agg(F.count_distinct("customer_id").alias("customers"),
                 F.count_distinct("invoice_no").alias("invoices"),
                 F.count("*").alias("lines"))
            .orderBy("year_month"))


def new_vs_returning_revenue(star: Star) -> DataFrame:
    """Each month's net revenue split between customers in their first month and
    customers seen in an earlier month, with the customer counts of each kind."""
    per_cm = star.fact.groupBy("customer_id", fact_month(star).alias("year_month")).agg(
        F.sum("line_revenue").alias("revenue")
    )
    cohorts = per_cm.groupBy("customer_id").agg(F.min("year_month").alias("cohort"))
    tagged = per_cm.join(cohorts, "customer_id").withColumn("is_new", F.col("cohort") == F.col("year_month"))
    zero = F.lit(0).cast("decimal(38,4)")
    return (tagged.groupBy("year_month")
            .agg(F.coalesce(F.sum(F.when(F.col("is_new"), F.col("revenue"))), zero).alias("new_revenue"),
                 F.coalesce(F.sum(F.when(~F.col("is_new"), F.col("revenue"))), zero).alias("returning_revenue"),
                 F.count_if(F.col("is_new")).alias("new_customers"),
                 F.count_if(~F.col("is_new")).alias("returning_customers"))
            .select("year_month", round_money(F.col("new_revenue")).alias("new_revenue"),
                    round_money(F.col("returning_revenue")).alias("returning_revenue"),
                    "new_customers", "returning_customers")
            .orderBy("year_month"))


def customer_multi_country(star: Star) -> DataFrame:
    """Customers with more than one row in the customer dimension, their sorted
    countries and their net revenue (which the country join repeats)."""
    multi = (star.dim_customer.groupBy("customer_id")
             .agg(F.count("*").alias("n_countries"), F.sort_array(F.collect_list("country")).alias("countries"))
             .where(F.col("n_countries") >= 2))
    spend = star.fact.groupBy("customer_id").agg(F.sum("line_revenue").alias("revenue"))
    return (multi.join(spend, "customer_id", "left")
            .select("customer_id", "n_countries", "countries", round_money(F.col("revenue")).alias("revenue"))
            .orderBy("customer_id"))


def _worse_counts(values: DataFrame, col: str, larger_is_worse: bool) -> DataFrame:
    """For each distinct value of ``col``: how many customers are strictly worse."""
    counts = values.groupBy(col).agg(F.count("*").alias("_n"))
    # Order from worst to best; the running count before a value is W.
    order = [F.desc(col)] if larger_is_worse else [F.asc(col)]
    ranked = prefix_sums(counts, order, {"_cum": F.col("_n")})
    return ranked.select(col, (F.col("_cum") - F.col("_n")).alias(f"_worse_{col}"))


def rfm_quintile_scores(star: Star) -> DataFrame:
    """Score each customer 1 to 5 (5 best) on recency, frequency and monetary:
    ``1 + floor(5 * W / N)`` where W counts customers strictly worse. Equal
    values score equally."""
    base = _written_rfm(star)
    n = base.agg(F.count("*")).scalar()
    r = _worse_counts(base, "recency_days", True)
    f = _worse_counts(base, "frequency", False)
    m = _worse_counts(base, "monetary", False)
    scored = base.join(r, "recency_days").join(f, "frequency").join(m, "monetary")

    def score(c):
        return (F.floor(F.col(f"_worse_{c}") * 5 / n) + 1).cast("int")

    return (scored.select("customer_id", score("recency_days").alias("r_score"),
                          score("frequency").alias("f_score"), score("monetary").alias("m_score"))
            .withColumn("rfm_code", F.concat_ws("", "r_score", "f_score", "m_score"))
            .orderBy("customer_id"))


def value_at_rank(values: DataFrame, col: str, rank: F.Column) -> F.Column:
    """The value at 0-based ``rank`` of ``col`` in ascending order, as a scalar
    subquery. The order statistic is found from running counts over the
    distinct values, so no task sorts all rows."""
    counts = values.groupBy(col).agg(F.count("*").alias("_n"))
    ranked = prefix_sums(counts, [F.asc(col)], {"_cum": F.col("_n")})
    return (ranked.where((F.col("_cum") - F.col("_n") <= rank) & (rank < F.col("_cum")))
            .agg(F.max(col)).scalar())


def monetary_p99_cap(star: Star, q: float = 0.99) -> DataFrame:
    """Each customer's RFM spend capped at the q-quantile of all customers'
    spend (linear interpolation between order statistics)."""
    base = _written_rfm(star)
    n = base.agg(F.count("*")).scalar()
    h = F.lit(q) * (n - 1)
    lo_rank = F.floor(h)
    hi_rank = F.least(lo_rank + 1, n - 1)
    lo = value_at_rank(base, "monetary", lo_rank)
    hi = value_at_rank(base, "monetary", hi_rank)
    cap = lo + (h - F.floor(h)) * (hi - lo)
    return (base.withColumn("cap", cap)
            .select("customer_id", "monetary", "cap", F.least("monetary", "cap").alias("monetary_capped"))
            .orderBy(F.desc("monetary"), "customer_id"))


def country_cohort_retention(star: Star, max_period: int = 11) -> DataFrame:
    """Cohort retention split by the country of each customer's first line. Of
    several first lines at the same time, a named country goes before a missing
    one, then the smallest name counts."""
    country = F.coalesce(F.nullif(F.col("country"), F.lit("")), F.lit("UNKNOWN"))
    first_line = F.struct("invoice_dt", country == "UNKNOWN", country)
    home = star.stg.groupBy("customer_id").agg(F.min_by(country, first_line).alias("country"))
    active = (cohort_activity(star).join(home, "customer_id")
              .groupBy("country", "cohort", "period").agg(F.count("*").alias("customers")))
    start = F.max(F.when(F.col("period") == 0, F.col("customers"))).over(Window.partitionBy("country", "cohort"))
    return (active.withColumn("retention", F.col("customers") / start)
            .where(F.col("period").between(0, max_period)))


# ---------------------------------------------------------------------------
# Check SQL (DuckDB dialect) over the feed tables, for the tests.

_WITH = f"WITH fact AS ({FACT_INVOICE_LINE_SQL}), dim_customer AS ({DIM_CUSTOMER_SQL})"

RFM_SQL = f"""{_WITH}
SELECT customer_id,
  CAST(date_diff('day', max(date_key), (SELECT max(date_key) FROM fact)) AS INT) AS recency_days,
  CAST(count(DISTINCT invoice_no) AS BIGINT) AS frequency,
  CAST(round(sum(line_revenue), 2) AS DOUBLE) AS monetary
FROM fact GROUP BY customer_id ORDER BY monetary DESC, customer_id
"""

COHORT_ACTIVITY_SQL = f"""{_WITH},
act AS (SELECT DISTINCT customer_id, date_trunc('month', date_key) AS m FROM fact),
coh AS (SELECT customer_id, min(m) AS c FROM act GROUP BY customer_id)
SELECT a.customer_id, strftime(c.c, '%Y-%m') AS cohort, strftime(a.m, '%Y-%m') AS ym,
  CAST(date_diff('month', c.c, a.m) AS INT) AS period
FROM act a JOIN coh c USING (customer_id)
"""

COHORT_SIZES_SQL = f"""
SELECT cohort, CAST(count(*) AS BIGINT) AS cohort_size FROM ({COHORT_ACTIVITY_SQL}) WHERE period = 0
GROUP BY cohort ORDER BY cohort
"""

COHORT_RETENTION_SQL = f"""
WITH a AS ({COHORT_ACTIVITY_SQL}),
n AS (SELECT cohort, period, count(*) AS active FROM a WHERE period BETWEEN 0 AND 11 GROUP BY 1, 2)
SELECT n.cohort, n.period, CAST(n.active AS DOUBLE) / s.active AS retention
FROM n JOIN n s ON s.cohort = n.cohort AND s.period = 0
ORDER BY 1, 2
"""

COHORT_MATRIX_SQL = f"""
SELECT cohort, {", ".join(f"max(CASE WHEN period = {k} THEN retention END) AS p{k}" for k in range(12))}
FROM ({COHORT_RETENTION_SQL}) GROUP BY cohort ORDER BY cohort
"""

MONTHLY_ACTIVE_CUSTOMERS_SQL = f"""{_WITH}
SELECT strftime(date_key, '%Y-%m') AS year_month, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
  CAST(count(DISTINCT invoice_no) AS BIGINT) AS invoices, CAST(count(*) AS BIGINT) AS lines
FROM fact GROUP BY 1 ORDER BY 1
"""

NEW_VS_RETURNING_REVENUE_SQL = f"""{_WITH},
first_month AS (SELECT customer_id, strftime(min(date_key), '%Y-%m') AS cohort FROM fact GROUP BY customer_id),
t AS (SELECT f.*, strftime(f.date_key, '%Y-%m') AS ym, fm.cohort FROM fact f JOIN first_month fm USING (customer_id))
SELECT ym AS year_month,
  CAST(round(COALESCE(sum(line_revenue) FILTER (WHERE cohort = ym), 0), 2) AS DOUBLE) AS new_revenue,
  CAST(round(COALESCE(sum(line_revenue) FILTER (WHERE cohort < ym), 0), 2) AS DOUBLE) AS returning_revenue,
  CAST(count(DISTINCT customer_id) FILTER (WHERE cohort = ym) AS BIGINT) AS new_customers,
  CAST(count(DISTINCT customer_id) FILTER (WHERE cohort < ym) AS BIGINT) AS returning_customers
FROM t GROUP BY ym ORDER BY ym
"""

CUSTOMER_MULTI_COUNTRY_SQL = f"""{_WITH},
m AS (SELECT customer_id, count(*) AS n, list_sort(list(country)) AS countries FROM dim_customer
      GROUP BY customer_id HAVING count(*) >= 2)
SELECT m.customer_id, CAST(m.n AS BIGINT) AS n_countries, m.countries,
  CAST(round((SELECT sum(line_revenue) FROM fact f WHERE f.customer_id = m.customer_id), 2) AS DOUBLE) AS revenue
FROM m ORDER BY m.customer_id
"""

RFM_QUINTILE_SCORES_SQL = f"""
WITH r AS ({RFM_SQL}), n AS (SELECT count(*) AS n FROM r),
s AS (
  SELECT a.customer_id,
    CAST(1 + floor(5.0 * (SELECT count(*) FROM r b WHERE b.recency_days > a.recency_days) / n.n) AS INT) AS r_score,
    CAST(1 + floor(5.0 * (SELECT count(*) FROM r b WHERE b.frequency < a.frequency) / n.n) AS INT) AS f_score,
    CAST(1 + floor(5.0 * (SELECT count(*) FROM r b WHERE b.monetary < a.monetary) / n.n) AS INT) AS m_score
  FROM r a, n)
SELECT customer_id, r_score, f_score, m_score,
  CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_code
FROM s ORDER BY customer_id
"""

MONETARY_P99_CAP_SQL = f"""
WITH r AS ({RFM_SQL}), c AS (SELECT quantile_cont(monetary, 0.99) AS cap FROM r)
SELECT customer_id, monetary, c.cap, least(monetary, c.cap) AS monetary_capped FROM r, c
ORDER BY monetary DESC, customer_id
"""

COUNTRY_COHORT_RETENTION_SQL = f"""
WITH act AS ({COHORT_ACTIVITY_SQL}),
lines AS (SELECT customer_id, invoice_dt, coalesce(nullif(country, ''), 'UNKNOWN') AS country FROM ({STG_INVOICE_SQL})),
home AS (SELECT customer_id, country FROM lines QUALIFY row_number() OVER (
           PARTITION BY customer_id ORDER BY invoice_dt, country = 'UNKNOWN', country COLLATE "binary") = 1),
n AS (SELECT country, cohort, period, count(*) AS customers FROM act JOIN home USING (customer_id) GROUP BY ALL)
SELECT n.country, n.cohort, n.period, CAST(n.customers AS BIGINT) AS customers,
  CAST(n.customers AS DOUBLE) / s.customers AS retention
FROM n JOIN n s ON s.country = n.country AND s.cohort = n.cohort AND s.period = 0 WHERE n.period BETWEEN 0 AND 11
"""
