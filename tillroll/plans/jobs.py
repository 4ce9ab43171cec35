"""Named jobs: each runs one analysis from a folder of input tables.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the feed
snapshots ``invoice_lines``, ``invoice_lines_legacy``, ``export_files`` and
``header_aliases`` as Parquet, and returns a lazy DataFrame.

Model-level analyses read the stored star schema, which is built from the
feeds into the session's shared folder (see :mod:`tillroll.plans.storage`) and
reused until a feed file changes, the way a warehouse is built by a nightly job
and queried many times. Jobs that concern loading itself read the raw feeds
directly.
"""

from __future__ import annotations

import datetime as dt
import logging
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.model import Star
from tillroll.operators import star as star_ops
from tillroll.operators import (approx, baskets, cleaning, customers, deliveries, filters, invoices, learning,
                                migration, quality, recommendations, revenue, sliced)
from tillroll.plans import dashboard, publishing, retention, storage, tracing, warehouse
from tillroll.sources import exports, feeds

DEFAULT_SLICE = sliced.DEFAULT_SLICE

# Cut-off for the incremental refresh: lines that reached the feed before it
# form the existing model, the rest arrive as the increment.
REFRESH_CUTOFF = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)

log = logging.getLogger(__name__)

_lock = threading.Lock()
_built: dict[tuple[str, str], tuple[int, str]] = {}
_indexes: dict[str, str] = {}
_stars: dict[str, tuple[SparkSession, Star]] = {}


def _build_warehouse(spark: SparkSession, data_dir: str, digest: int) -> DataFrame:
    """Build the star into a new folder and remember it; returns its row counts."""
    root = storage.new_run_dir(spark, "warehouse")
    counts = warehouse.build_star_schema(spark, feeds.read_feed_lines(spark, data_dir), root)
    _built[spark.sparkContext.applicationId, data_dir.rstrip("/")] = (digest, root)
    return counts


def _feeds_digest(spark: SparkSession, data_dir: str) -> int:
    return storage.files_digest(spark, [feeds.table_path(data_dir, name) for name in
                                        (feeds.CURRENT_FEED, feeds.LEGACY_FEED, "header_aliases")])


def warehouse_root(spark: SparkSession, data_dir: str) -> str:
    """Folder of the stored star for ``data_dir``, built on first use and again
    whenever a feed file has changed."""
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"))
    digest = _feeds_digest(spark, data_dir)
    with _lock:
        if key not in _built or _built[key][0] != digest:
            _build_warehouse(spark, data_dir, digest)
        return _built[key][1]


def stored_star(spark: SparkSession, data_dir: str) -> Star:
    """The stored star for ``data_dir``. Its folder never changes once built, so
    a session lists the files of each table only once."""
    root = warehouse_root(spark, data_dir)
    if root not in _stars or _stars[root][0] is not spark:
        _stars[root] = (spark, warehouse.load_star(spark, root))
    return _stars[root][1]


def _write_and_read(spark: SparkSession, lines: DataFrame, name: str) -> DataFrame:
    """Write raw staged lines, log how many there are and return the stored rows."""
    path = f"{storage.new_run_dir(spark, name)}/stg_invoice_raw"
    storage.write_table(cleaning.load_raw_lines(lines), path)
    written = spark.read.schema(warehouse.RAW_STAGED_SCHEMA).parquet(path)
    log.info("%d rows written to %s", written.count(), path)
    return written


# Loading and modelling --------------------------------------------------------

def load_invoice_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both feeds into raw staged lines, write ``stg_invoice_raw``, log the
    number of rows and return them."""
    return _write_and_read(spark, feeds.read_feed_lines(spark, data_dir), "load")


def load_invoice_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every landing file (CSV or workbook by suffix) into raw staged
    lines, write them, log their number and return them. A file that can't be
    read adds nothing; ``export_file_quality`` names it."""
    aliases = feeds.alias_map(feeds.read_table(spark, data_dir, "header_aliases"))
    lines = exports.read_export_lines(feeds.read_table(spark, data_dir, "export_files"), aliases)
    return _write_and_read(spark, lines, "exports")


def stage_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_star(spark, data_dir).stg


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full rebuild of the six tables from both feeds; (tbl, n_rows)."""
    digest = _feeds_digest(spark, data_dir)
    with _lock:
        return _build_warehouse(spark, data_dir, digest)


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_star(spark, data_dir).dim_customer


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_star(spark, data_dir).dim_product


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_star(spark, data_dir).dim_date


def fact_invoice_line(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_star(spark, data_dir).fact_lines()


def quarantine_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows that never reach typed staging, with the first reason; written
    to a quarantine table and returned from it."""
    tagged = cleaning.rejection_reasons(feeds.read_feed_lines(spark, data_dir))
    rejected = tagged.where(F.col("reason").isNotNull()).select(
        "feed", "source_file", "line_no", "reason", "invoice", "quantity", "invoice_date", "price")
    path = f"{storage.new_run_dir(spark, 'quarantine')}/rejected_lines"
    storage.write_table(rejected, path)
    return spark.read.parquet(path)


def duplicate_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_line_report(feeds.read_feed_lines(spark, data_dir))


def write_fact_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    path = f"{storage.new_run_dir(spark, 'layout')}/fact_invoice_line"
    return warehouse.write_fact_layout(stored_star(spark, data_dir).fact_lines(), path)


def register_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.register_views(spark, stored_star(spark, data_dir))


def trace_product_invoices(spark: SparkSession, data_dir: str, product_ids=("POST",)) -> DataFrame:
    """Complete invoices that carried one of the products, looked up in the
    stored fact. The index is written on first use of each stored star."""
    root = warehouse_root(spark, data_dir)
    fact = warehouse.load_star(spark, root).fact
    with _lock:
        if root not in _indexes:
            path = storage.new_run_dir(spark, "index")
            tracing.write_invoice_index(fact, path)
            _indexes[root] = path
    return tracing.trace_product_invoices(spark, fact, _indexes[root], product_ids)


# An ad-hoc question over the published names: lines and revenue per month of
# the customers seen in one country, within a day range, with bound values.
COUNTRY_MONTHS_SQL = (
    "SELECT f.year_month, count(*) AS lines, CAST(round(sum(f.line_revenue), 2) AS DOUBLE) AS revenue "
    "FROM (SELECT *, date_format(date_key, 'yyyy-MM') AS year_month FROM fact_invoice_line) f "
    "JOIN dim_customer c ON f.customer_id = c.customer_id "
    "WHERE c.country = :country AND f.date_key BETWEEN :start AND :end "
    "GROUP BY f.year_month ORDER BY f.year_month"
)


def run_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """An ad-hoc query with bound named values over the published views."""
    warehouse.register_views(spark, stored_star(spark, data_dir))
    return warehouse.run_sql(
        spark, COUNTRY_MONTHS_SQL,
        {"country": DEFAULT_SLICE.countries[0], "start": DEFAULT_SLICE.start, "end": DEFAULT_SLICE.end},
    )


# The same question in DuckDB SQL over the feed tables, for the tests.
RUN_SQL_SQL = f"""
WITH fact AS ({star_ops.FACT_INVOICE_LINE_SQL}), dim_customer AS ({star_ops.DIM_CUSTOMER_SQL})
SELECT strftime(f.date_key, '%Y-%m') AS year_month, CAST(count(*) AS BIGINT) AS lines,
  CAST(round(sum(f.line_revenue), 2) AS DOUBLE) AS revenue
FROM fact f JOIN dim_customer c ON f.customer_id = c.customer_id
WHERE c.country = '{DEFAULT_SLICE.countries[0]}'
  AND f.date_key BETWEEN DATE '{DEFAULT_SLICE.start}' AND DATE '{DEFAULT_SLICE.end}'
GROUP BY 1 ORDER BY 1
"""


def incremental_star_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build from the legacy feed plus lines received before the cut-off, then
    add the later lines as an increment; returns the refreshed fact."""
    lines = feeds.read_feed_lines(spark, data_dir)
    early = (F.col("feed") == feeds.LEGACY_FEED) | (F.col("received_at") < F.lit(REFRESH_CUTOFF))
    root = storage.new_run_dir(spark, "refresh")
    warehouse.build_star_schema(spark, lines.where(early), root)
    star = warehouse.refresh_star(spark, lines.where(~early), root, load_id=1)
    return star.fact_lines()


def publish_star_version(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Publish the star as it stood ``days`` before the latest line arrived, then
    the one of today, and report what changed in each table."""
    lines = feeds.read_feed_lines(spark, data_dir)
    cutoff = lines.agg(F.max("received_at") - F.make_dt_interval(F.lit(days))).scalar()
    base = storage.new_run_dir(spark, "published")
    publishing.publish_star(spark, lines.where((F.col("feed") == feeds.LEGACY_FEED) | (F.col("received_at") < cutoff)), base)
    publishing.publish_star(spark, lines, base)
    return publishing.star_changes(publishing.published_star(spark, base, back=1), publishing.published_star(spark, base))


def dim_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer dimension with history and return it."""
    path = f"{storage.new_run_dir(spark, 'history')}/dim_customer_history"
    storage.write_table(star_ops.dim_customer_history(stored_star(spark, data_dir).stg), path)
    return spark.read.parquet(path)


def anonymise_inactive_customers(spark: SparkSession, data_dir: str, inactive_days: int = 730) -> DataFrame:
    """Build a star of its own, remove the identity of long inactive buyers from
    all its tables, and return its fact."""
    root = storage.new_run_dir(spark, "retention")
    warehouse.build_star_schema(spark, feeds.read_feed_lines(spark, data_dir), root)
    return retention.anonymise_inactive_customers(spark, root, inactive_days).fact_lines()


# Quality ----------------------------------------------------------------------

def table_row_counts(spark, data_dir):
    return quality.table_row_counts(stored_star(spark, data_dir))


def fact_profile(spark, data_dir):
    return quality.fact_profile(stored_star(spark, data_dir))


def row_quality(spark, data_dir):
    return quality.row_quality(stored_star(spark, data_dir))


def orphan_counts(spark, data_dir):
    return quality.orphan_counts(stored_star(spark, data_dir))


def data_quality_report(spark, data_dir):
    return quality.data_quality_report(stored_star(spark, data_dir))


# Filters ----------------------------------------------------------------------

def sales_lines(spark, data_dir):
    return filters.sales_lines(stored_star(spark, data_dir).fact_lines())


def return_lines(spark, data_dir):
    return filters.return_lines(stored_star(spark, data_dir).fact_lines())


def filter_dates(spark, data_dir):
    star = stored_star(spark, data_dir)
    return filters.filter_dates(star.fact, DEFAULT_SLICE.start, DEFAULT_SLICE.end).select(*star.fact_lines().columns)


def filter_countries(spark, data_dir):
    star = stored_star(spark, data_dir)
    return filters.filter_countries(star.fact, star.dim_customer, DEFAULT_SLICE.countries)


def date_bounds(spark, data_dir):
    return filters.date_bounds(stored_star(spark, data_dir))


def country_options(spark, data_dir):
    return filters.country_options(stored_star(spark, data_dir))


# Revenue ----------------------------------------------------------------------

def daily_revenue(spark, data_dir):
    return revenue.daily_revenue(stored_star(spark, data_dir))


def monthly_revenue(spark, data_dir):
    return revenue.monthly_revenue(stored_star(spark, data_dir))


def monthly_series(spark, data_dir):
    return revenue.monthly_series(stored_star(spark, data_dir))


def country_revenue(spark, data_dir):
    return revenue.country_revenue(stored_star(spark, data_dir))


def top_countries(spark, data_dir):
    return revenue.top_countries(stored_star(spark, data_dir))


def top_products(spark, data_dir):
    return revenue.top_products(stored_star(spark, data_dir))


def top_customers(spark, data_dir):
    return revenue.top_customers(stored_star(spark, data_dir))


def line_country_revenue(spark, data_dir):
    return revenue.line_country_revenue(stored_star(spark, data_dir))


def country_monthly_revenue(spark, data_dir):
    return revenue.country_monthly_revenue(stored_star(spark, data_dir))


def monthly_revenue_yoy(spark, data_dir):
    return revenue.monthly_revenue_yoy(stored_star(spark, data_dir))


def revenue_change_drivers(spark, data_dir):
    return revenue.revenue_change_drivers(stored_star(spark, data_dir))


def product_price_changes(spark, data_dir):
    return revenue.product_price_changes(stored_star(spark, data_dir))


def revenue_restatement(spark, data_dir):
    current = feeds.read_current_feed(spark, data_dir)
    return revenue.revenue_restatement(cleaning.load_raw_lines(current, keep=("received_at",)))


def revenue_counted_once(spark, data_dir):
    """Monthly revenue without repeated deliveries; the fact without them is
    written as ``fact_invoice_line_once``."""
    root = storage.new_run_dir(spark, "once")
    storage.write_table(deliveries.reconciled_lines(feeds.read_feed_lines(spark, data_dir)), f"{root}/reconciled_lines")
    reconciled = spark.read.parquet(f"{root}/reconciled_lines")
    warehouse.write_fact_layout(deliveries.fact_once(reconciled), f"{root}/fact_invoice_line_once")
    return deliveries.revenue_counted_once(reconciled)


def pareto_product_share(spark, data_dir):
    return revenue.pareto_product_share(stored_star(spark, data_dir))


# Customers --------------------------------------------------------------------

def rfm(spark, data_dir):
    return customers.rfm(stored_star(spark, data_dir))


def cohort_activity(spark, data_dir):
    return customers.cohort_activity(stored_star(spark, data_dir))


def cohort_sizes(spark, data_dir):
    return customers.cohort_sizes(stored_star(spark, data_dir))


def cohort_retention(spark, data_dir):
    return customers.cohort_retention(stored_star(spark, data_dir))


def country_cohort_retention(spark, data_dir):
    return customers.country_cohort_retention(stored_star(spark, data_dir))


def cohort_matrix(spark, data_dir):
    return customers.cohort_matrix(stored_star(spark, data_dir))


def monthly_active_customers(spark, data_dir):
    return customers.monthly_active_customers(stored_star(spark, data_dir))


def new_vs_returning_revenue(spark, data_dir):
    return customers.new_vs_returning_revenue(stored_star(spark, data_dir))


def customer_multi_country(spark, data_dir):
    return customers.customer_multi_country(stored_star(spark, data_dir))


def rfm_quintile_scores(spark, data_dir):
    return customers.rfm_quintile_scores(stored_star(spark, data_dir))


def rfm_migration(spark, data_dir):
    path = f"{storage.new_run_dir(spark, 'migration')}/monthly_states"
    storage.write_table(migration.monthly_states(stored_star(spark, data_dir)), path)
    return migration.rfm_migration(spark.read.parquet(path))


def monetary_p99_cap(spark, data_dir):
    return customers.monetary_p99_cap(stored_star(spark, data_dir))


# Baskets ----------------------------------------------------------------------

def product_pairs(spark, data_dir):
    return baskets.product_pairs(stored_star(spark, data_dir))


def product_recommendations(spark, data_dir):
    return baskets.product_recommendations(stored_star(spark, data_dir))


def frequent_itemsets(spark, data_dir):
    return baskets.frequent_itemsets(stored_star(spark, data_dir))


# Slices -----------------------------------------------------------------------

def slice_revenue_aov(spark, data_dir):
    return sliced.slice_revenue_aov(stored_star(spark, data_dir), DEFAULT_SLICE)


def slice_repeat_rate(spark, data_dir):
    return sliced.slice_repeat_rate(stored_star(spark, data_dir), DEFAULT_SLICE)


def slice_kpis(spark, data_dir):
    return sliced.slice_kpis(stored_star(spark, data_dir), DEFAULT_SLICE)


def slice_monthly_revenue(spark, data_dir):
    return sliced.slice_monthly_revenue(stored_star(spark, data_dir), DEFAULT_SLICE)


def slice_top_countries(spark, data_dir):
    return sliced.slice_top_countries(stored_star(spark, data_dir), DEFAULT_SLICE)


def slice_top_products(spark, data_dir):
    return sliced.slice_top_products(stored_star(spark, data_dir), DEFAULT_SLICE)


def slice_rfm(spark, data_dir):
    return sliced.slice_rfm(stored_star(spark, data_dir), DEFAULT_SLICE)


def slice_cohort_retention(spark, data_dir):
    return sliced.slice_cohort_retention(stored_star(spark, data_dir), DEFAULT_SLICE)


def dashboard_refresh(spark, data_dir):
    return dashboard.dashboard_refresh(stored_star(spark, data_dir), DEFAULT_SLICE)


def notebook_report(spark, data_dir):
    build_star_schema(spark, data_dir)
    return dashboard.notebook_report(stored_star(spark, data_dir))


# Orders, products, arrival ----------------------------------------------------

def invoice_summary(spark, data_dir):
    return invoices.invoice_summary(stored_star(spark, data_dir))


def product_name_variants(spark, data_dir):
    return invoices.product_name_variants(stored_star(spark, data_dir))


def returns_by_product(spark, data_dir):
    return invoices.returns_by_product(stored_star(spark, data_dir))


def match_returns_to_sales(spark, data_dir):
    return invoices.match_returns_to_sales(stored_star(spark, data_dir).stg)


def basket_size_profile(spark, data_dir):
    return invoices.basket_size_profile(stored_star(spark, data_dir))


def negative_lines_by_kind(spark, data_dir):
    return invoices.negative_lines_by_kind(stored_star(spark, data_dir))


def repeat_interval_profile(spark, data_dir):
    return invoices.repeat_interval_profile(stored_star(spark, data_dir))


def customer_country_history(spark, data_dir):
    return invoices.customer_country_history(stored_star(spark, data_dir))


def export_file_quality(spark, data_dir):
    aliases = feeds.alias_map(feeds.read_table(spark, data_dir, "header_aliases"))
    files = feeds.read_table(spark, data_dir, "export_files")
    return quality.export_file_quality(files, exports.read_export_lines(files, aliases))


def late_arrival_profile(spark, data_dir):
    current = feeds.read_current_feed(spark, data_dir)
    return invoices.late_arrival_profile(cleaning.load_raw_lines(current, keep=("received_at",)))


# Approximate and learned ------------------------------------------------------

def approx_monthly_active_customers(spark, data_dir):
    return approx.approx_monthly_active_customers(stored_star(spark, data_dir))


def approx_monetary_quantiles(spark, data_dir):
    return approx.approx_monetary_quantiles(stored_star(spark, data_dir))


def approx_top_products(spark, data_dir):
    return approx.approx_top_products(stored_star(spark, data_dir))


def approx_product_pairs(spark, data_dir):
    return approx.approx_product_pairs(stored_star(spark, data_dir))


def customer_kmeans_segments(spark, data_dir):
    return learning.customer_kmeans_segments(stored_star(spark, data_dir))


def customer_recommendations(spark, data_dir):
    return recommendations.customer_recommendations(stored_star(spark, data_dir))


def churn_propensity(spark, data_dir):
    return learning.churn_propensity(stored_star(spark, data_dir))


def next_month_revenue_forecast(spark, data_dir):
    return learning.next_month_revenue_forecast(stored_star(spark, data_dir))

