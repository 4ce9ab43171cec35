"""Data-quality metrics over the model and over the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import round_money
from tillroll.model import BUSINESS_COLUMNS, Star
from tillroll.operators.cleaning import FEED_LINES_SQL
from tillroll.operators.star import DIM_CUSTOMER_SQL, DIM_DATE_SQL, DIM_PRODUCT_SQL, FACT_INVOICE_LINE_SQL


def table_row_counts(star: Star) -> DataFrame:
    """Row counts of the three dimensions and the fact."""
    parts = [
        ("dim_customer", star.dim_customer),
        ("dim_product", star.dim_product),
        ("dim_date", star.dim_date),
        ("fact_invoice_line", star.fact),
    ]
    out = None
    for name, df in parts:
        one = df.agg(F.count("*").alias("n_rows")).select(F.lit(name).alias("tbl"), "n_rows")
        out = one if out is None else out.unionByName(one)
    return out


def fact_profile(star: Star) -> DataFrame:
    """Fact row count, first and last day and rounded total net revenue."""
    return star.fact.agg(
        F.count("*").alias("row_count_fact"),
        F.min("date_key").alias("min_date"),
        F.max("date_key").alias("max_date"),
        round_money(F.sum("line_revenue")).alias("total_revenue"),
    )


def _blank(col: str) -> F.Column:
    return F.col(col).isNull() | (F.btrim(F.col(col), F.lit(" ")) == "")


def row_metrics() -> list[tuple[str, F.Column]]:
    """The six row-quality conditions, by metric name."""
    return [
    ("negative_revenue", F.col("line_revenue") < 0),
    ("qty_null_or_zero", F.col("quantity").isNull() | (F.col("quantity") == 0)),
    ("unitprice_null_or_le0", F.col("unit_price").isNull() | (F.col("unit_price") <= 0)),
    ("returns_lines", (F.col("quantity") < 0) | F.col("invoice_no").startswith("C")
     | F.col("invoice_no").startswith("c")),
    ("null_customer_id", _blank("customer_id")),
    ("null_product_id", _blank("product_id")),
    ]


def row_quality_wide(fact: DataFrame) -> DataFrame:
    """The six row-quality counts as one row, in a single scan."""
    return fact.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in row_metrics()])


def to_metric_rows(wide: DataFrame, value_type: str = "bigint") -> DataFrame:
    """Unpivot a one-row metrics DataFrame into (metric, value) rows."""
    cols = wide.columns
    return wide.select(*[F.col(c).cast(value_type).alias(c) for c in cols]).unpivot(
        [], cols, "metric", "value"
    )


def row_quality(star: Star) -> DataFrame:
    """Six row-quality counts over the fact, one row per metric, zeros included."""
    return to_metric_rows(row_quality_wide(star.fact))


def _orphans(fact: DataFrame, fact_key: str, dim: DataFrame, dim_key: str) -> DataFrame:
    # Count fact rows per key first: the anti join then sees one row per key.
    per_key = fact.groupBy(fact_key).agg(F.count("*").alias("_n"))
    keys = dim.select(F.col(dim_key).alias(fact_key)).distinct()
    return per_key.join(keys, fact_key, "left_anti").agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint"))


def orphan_counts_wide(star: Star) -> DataFrame:
    """The three orphan counts as one row (each a scalar subquery)."""
    c = _orphans(star.fact, "customer_id", star.dim_customer, "customer_id").scalar()
    p = _orphans(star.fact, "product_id", star.dim_product, "product_id").scalar()
    d = _orphans(star.fact, "date_key", star.dim_date, "date_key").scalar()
    spark = star.fact.sparkSession
    return spark.range(1).select(c.alias("orphan_customer_dim"), p.alias("orphan_product_dim"),
                                 d.alias("orphan_date_dim"))


def orphan_counts(star: Star) -> DataFrame:
    """Fact rows whose customer, product or day has no dimension row (a NULL
    key counts as an orphan)."""
    return to_metric_rows(orphan_counts_wide(star))


def data_quality_report(star: Star) -> DataFrame:
    """All thirteen quality metrics as (metric, value) text rows: fact size and
    span, the six row-quality counts, the three orphan counts and the total
    revenue with exactly two decimals. The fact is scanned once for the first
    ten; the orphan counts need their own anti joins."""
    one_scan = star.fact.agg(
        F.count("*").cast("string").alias("row_count_fact"),
        F.date_format(F.min("date_key"), "yyyy-MM-dd").alias("min_date"),
        F.date_format(F.max("date_key"), "yyyy-MM-dd").alias("max_date"),
        *[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in row_metrics()],
        F.round(F.sum("line_revenue"), 2).cast("decimal(38,2)").cast("string").alias("total_revenue"),
    )
    order = ["row_count_fact", "min_date", "max_date", *[name for name, _ in row_metrics()],
             "orphan_customer_dim", "orphan_product_dim", "orphan_date_dim", "total_revenue"]
    c = _orphans(star.fact, "customer_id", star.dim_customer, "customer_id").scalar()
    p = _orphans(star.fact, "product_id", star.dim_product, "product_id").scalar()
    d = _orphans(star.fact, "date_key", star.dim_date, "date_key").scalar()
    wide = one_scan.withColumns({"orphan_customer_dim": c, "orphan_product_dim": p,
                                 "orphan_date_dim": d}).select(*order)
    return to_metric_rows(wide, "string")


def export_file_quality(files: DataFrame, export_lines: DataFrame) -> DataFrame:
    """Per landing file, empty and unreadable ones included: lines read, lines
    that reach typed staging, lines rejected for each reason (first reason only)
    and what made the file unreadable, if anything, to spot a broken export
    before it reaches the model."""
    from tillroll.operators.cleaning import rejection_reasons

    reasons = ["missing_field", "bad_date", "bad_quantity", "bad_price"]
    read = F.col("line_no").isNotNull()
    counts = (rejection_reasons(export_lines).groupBy("source_file")
              .agg(F.count_if(read).alias("lines"), F.count_if(read & F.col("reason").isNull()).alias("accepted"),
                   *[F.count_if(read & (F.col("reason") == r)).alias(r) for r in reasons],
                   F.max("problem").alias("problem")))
    return (files.select(F.col("path").alias("source_file")).distinct().join(counts, "source_file", "left")
            .fillna(0, ["lines", "accepted", *reasons]).orderBy("source_file"))


def duplicate_line_report(feed_lines: DataFrame) -> DataFrame:
    """Business lines (eight raw text columns, NULL equal to NULL) that occur
    more than once across the feeds, with their copy and file counts.

    The files of a line are gathered, as there are at most as many as exports; a
    distinct count would shuffle the text of all lines a second time."""
    return (feed_lines.groupBy(*BUSINESS_COLUMNS)
            .agg(F.count("*").alias("copies"), F.size(F.collect_set("source_file")).cast("long").alias("files"))
            .where(F.col("copies") >= 2))


# ---------------------------------------------------------------------------
# Check SQL (DuckDB dialect) over the feed tables, for the tests.

_WITH = (f"WITH fact AS ({FACT_INVOICE_LINE_SQL}), dim_customer AS ({DIM_CUSTOMER_SQL}), "
         f"dim_product AS ({DIM_PRODUCT_SQL}), dim_date AS ({DIM_DATE_SQL})")

TABLE_ROW_COUNTS_SQL = f"""{_WITH}
SELECT 'dim_customer' AS tbl, CAST(count(*) AS BIGINT) AS n_rows FROM dim_customer
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'fact_invoice_line', count(*) FROM fact
"""

FACT_PROFILE_SQL = f"""{_WITH}
SELECT CAST(count(*) AS BIGINT) AS row_count_fact, min(date_key) AS min_date, max(date_key) AS max_date,
  CAST(round(sum(line_revenue), 2) AS DOUBLE) AS total_revenue FROM fact
"""

ROW_QUALITY_SQL = f"""{_WITH}
SELECT 'negative_revenue' AS metric, CAST(count(*) FILTER (WHERE line_revenue < 0) AS BIGINT) AS value FROM fact
UNION ALL SELECT 'qty_null_or_zero', count(*) FILTER (WHERE quantity IS NULL OR quantity = 0) FROM fact
UNION ALL SELECT 'unitprice_null_or_le0', count(*) FILTER (WHERE unit_price IS NULL OR unit_price <= 0) FROM fact
UNION ALL SELECT 'returns_lines', count(*) FILTER (WHERE quantity < 0 OR invoice_no ILIKE 'c%') FROM fact
UNION ALL SELECT 'null_customer_id', count(*) FILTER (WHERE customer_id IS NULL OR trim(customer_id, ' ') = '') FROM fact
UNION ALL SELECT 'null_product_id', count(*) FILTER (WHERE product_id IS NULL OR trim(product_id, ' ') = '') FROM fact
"""

ORPHAN_COUNTS_SQL = f"""{_WITH}
SELECT 'orphan_customer_dim' AS metric, CAST(count(*) AS BIGINT) AS value FROM fact f
  WHERE NOT EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_id = f.customer_id)
UNION ALL SELECT 'orphan_product_dim', count(*) FROM fact f
  WHERE NOT EXISTS (SELECT 1 FROM dim_product d WHERE d.product_id = f.product_id)
UNION ALL SELECT 'orphan_date_dim', count(*) FROM fact f
  WHERE NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.date_key = f.date_key)
"""

DATA_QUALITY_REPORT_SQL = f"""
SELECT 'row_count_fact' AS metric, CAST(row_count_fact AS VARCHAR) AS value FROM ({FACT_PROFILE_SQL})
UNION ALL SELECT 'min_date', strftime(min_date, '%Y-%m-%d') FROM ({FACT_PROFILE_SQL})
UNION ALL SELECT 'max_date', strftime(max_date, '%Y-%m-%d') FROM ({FACT_PROFILE_SQL})
UNION ALL SELECT metric, CAST(value AS VARCHAR) FROM ({ROW_QUALITY_SQL})
UNION ALL SELECT metric, CAST(value AS VARCHAR) FROM ({ORPHAN_COUNTS_SQL})
UNION ALL SELECT 'total_revenue', CAST(CAST(round(sum(line_revenue), 2) AS DECIMAL(38,2)) AS VARCHAR)
  FROM ({FACT_INVOICE_LINE_SQL})
"""

DUPLICATE_LINE_REPORT_SQL = f"""
WITH feed AS ({FEED_LINES_SQL})
SELECT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country,
  CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT source_file) AS BIGINT) AS files
FROM feed GROUP BY ALL HAVING count(*) >= 2
"""
