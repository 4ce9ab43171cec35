"""Named streaming jobs: each streams the current feed in a folder of input
tables to its end and returns the result that it keeps up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import cleaning, quality, revenue, star
from tillroll.plans.storage import new_run_dir
from tillroll.sources import feeds
from tillroll.streaming import feed

# Keeps a batch, and what a restart repeats, to a bounded number of files.
FILES_PER_BATCH = 1_000


def _stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current feed as a stream. The table may be a folder or one file. A file
    stream accepts a single file only by pattern, so the last letter becomes one."""
    path = feeds.table_path(data_dir, feeds.CURRENT_FEED)
    return feed.read_feed_stream(spark, f"{path[:-1]}[{path[-1]}]", FILES_PER_BATCH)


def stream_invoice_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.run_ingest(_stream(spark, data_dir), new_run_dir(spark, "ingest"))


def streaming_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.run_monthly_revenue(_stream(spark, data_dir), new_run_dir(spark, "monthly"))


def streaming_row_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.run_row_quality(_stream(spark, data_dir), new_run_dir(spark, "quality"))


def streaming_dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.run_dedup_lines(_stream(spark, data_dir), new_run_dir(spark, "dedup"))


def streaming_daily_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.run_daily_active_customers(_stream(spark, data_dir), new_run_dir(spark, "daily"))


# Check SQL (DuckDB dialect) for the tests: the batch definitions over the
# current feed alone.

_CURRENT_ONLY = """
SELECT 'invoice_lines' AS feed, invoice, stock_code, description, quantity, invoice_date, price,
       customer_id, country, source_file, line_no
FROM invoice_lines
"""


def _current(sql: str) -> str:
    return sql.replace(cleaning.FEED_LINES_SQL, _CURRENT_ONLY)


STREAM_INVOICE_INGEST_SQL = _current(cleaning.STG_INVOICE_SQL)
STREAMING_MONTHLY_REVENUE_SQL = _current(revenue.MONTHLY_REVENUE_SQL)
STREAMING_ROW_QUALITY_SQL = _current(quality.ROW_QUALITY_SQL)
STREAMING_DEDUP_LINES_SQL = "SELECT DISTINCT * FROM invoice_lines"
STREAMING_DAILY_ACTIVE_CUSTOMERS_SQL = _current(f"""
WITH fact AS ({star.FACT_INVOICE_LINE_SQL})
SELECT date_key, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
  CAST(count(DISTINCT invoice_no) AS BIGINT) AS invoices FROM fact GROUP BY date_key ORDER BY date_key
""")
