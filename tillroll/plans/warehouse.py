"""The stored star schema: full build, incremental refresh, layout and views.

Layout under a warehouse root::

    stg_invoice_raw/load_id=N/             raw staged lines, one folder per load
    stg_invoice/load_id=N/                 typed staging, one folder per load
    fact_invoice_line/year_month=M/load_id=N/   the fact, by month, then load
    dim_customer/load_id=N/                (customer, country) pairs first seen in load N
    dim_date/load_id=N/                    days first seen in load N
    dim_product/load_id=N/                 smallest description per code within load N

A full build writes load 0. An incremental refresh writes load N into only the
months it touches, with dynamic partition overwrite, so re-running a load
after a stop replaces its own folders and adds nothing twice. Readers merge the
loads: dimensions are distinct pairs/days and the product name is the smallest
across loads, which is exactly what a full rebuild would give.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.model import FACT_COLUMNS, FACT_SCHEMA, RAW_STAGED_SCHEMA, STAGED_SCHEMA, Star
from tillroll.operators import star as star_ops
from tillroll.operators.cleaning import RAW_STAGED_LINES_SQL, STG_INVOICE_SQL, load_raw_lines, stage_invoices
from tillroll.operators.star import DIM_CUSTOMER_SQL, DIM_DATE_SQL, DIM_PRODUCT_SQL, FACT_INVOICE_LINE_SQL
from tillroll.plans.storage import shared_dir, write_table
from tillroll.sources.csv_splits import read_csv_splits

log = logging.getLogger(__name__)

TABLES = ("stg_invoice_raw", "stg_invoice", "dim_customer", "dim_product", "dim_date", "fact_invoice_line")
VIEWS = ("v_sales", "v_returns", "v_daily_revenue", "v_monthly_revenue", "v_country_revenue",
         "v_top_products", "v_top_customers", "v_rfm", "v_cohort_pairs", "v_cohort_sizes",
         "v_cohort_retention", "v_product_pairs")

CUSTOMER_SCHEMA = "customer_id string, country string"
DATE_SCHEMA = "date_key date, year int, month int, day int, year_month string"

# The order of lines within a month of the stored fact.
FACT_ORDER = ["date_key", "customer_id", "product_id", "invoice_no"]

# Lines that one task sorts when the fact is clustered; more lines get more tasks.
LINES_PER_RANGE = 1_000_000

# Bloom filters let a lookup by customer, product or invoice skip row groups in every month.
LOOKUP_FILTERS = {f"parquet.bloom.filter.enabled#{c}": "true" for c in ("customer_id", "product_id", "invoice_no")} | {
    "parquet.bloom.filter.adaptive.enabled": "true"}


def _p(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def _in_ranges(lines: DataFrame, keys: list[str], partitions: int | None = None) -> DataFrame:
    """``lines`` range-partitioned by ``keys``.

    Without an explicit ``partitions`` there are ``spark.sql.shuffle.partitions``
    ranges, of which adaptive execution merges the small ones. Lines that would
    give those tasks more than ``LINES_PER_RANGE`` each get as many ranges as they
    need, so a task's memory doesn't grow with the table.
    """
    if partitions is None:
        needed = -(-lines.count() // LINES_PER_RANGE)
        partitions = needed if needed > lines.sparkSession.sparkContext.defaultParallelism else None
    return lines.repartitionByRange(partitions, *keys) if partitions else lines.repartitionByRange(*keys)


def _sorted_by_month(fact: DataFrame) -> DataFrame:
    """Fact lines with ``year_month``, each partition sorted by month, then :data:`FACT_ORDER`."""
    return fact.withColumn("year_month", F.date_format("date_key", "yyyy-MM")).sortWithinPartitions("year_month", *FACT_ORDER)


def clustered_fact(fact: DataFrame, partitions: int | None = None) -> DataFrame:
    """Fact lines with ``year_month``, range-partitioned and sorted by (month,
    day, customer, product, invoice).

    Ranges over all these columns spread a large month, and also one busy day of
    one customer, over many tasks. The sort makes the Parquet min/max statistics
    selective for dates and customers.
    """
    return _sorted_by_month(_in_ranges(fact.select(*FACT_COLUMNS), FACT_ORDER, partitions))


def clustered_fact_of_staging(stg: DataFrame) -> DataFrame:
    """:func:`clustered_fact` of typed staged lines. They are only turned into fact
    lines after the shuffle, as the ranges are found by reading all lines once more."""
    keys = ["invoice_date", "customer_id", "stock_code", "invoice_no"]
    return _sorted_by_month(star_ops.fact_invoice_line(_in_ranges(stg.select(*keys, "quantity", "unit_price"), keys)))


def write_fact_layout(fact: DataFrame, path: str, partitions: int | None = None) -> DataFrame:
    """Store the fact partitioned by ``year_month`` (replacing any earlier copy)
    and return the stored rows read back, with ``year_month``."""
    spark = fact.sparkSession
    write_table(clustered_fact(fact, partitions), path, partition_by=["year_month"], options=LOOKUP_FILTERS)
    return read_fact_layout(spark, path)


def read_fact_layout(spark: SparkSession, path: str) -> DataFrame:
    """The month-partitioned fact; a filter on ``year_month`` prunes folders."""
    return spark.read.schema(f"{FACT_SCHEMA}, year_month string").parquet(path)


def _write_load(df: DataFrame, path: str, load_id: int, partition_by: list[str], options=None) -> None:
    """Write one load's rows. Load 0 (a full build) replaces the whole table;
    a later load replaces only the partitions it writes."""
    tagged = df.withColumn("load_id", F.lit(load_id))
    write_table(tagged, path, partition_by=[*partition_by, "load_id"],
                replace="dynamic" if load_id else "static", options=options)


def _write_raw_load(raw: DataFrame, path: str, load_id: int) -> None:
    """:func:`_write_load` for raw lines, which come from several feeds at once.

    Spark sorts a union by its partition column before it writes it, so a task
    would hold its whole share of the lines. The load's folder is named here instead.
    """
    if load_id == 0:  # replaces the whole table, later loads included
        _write_load(raw.sparkSession.createDataFrame([], RAW_STAGED_SCHEMA), path, 0, [])
    write_table(raw, f"{path}/load_id={load_id}")


def _read_load(spark: SparkSession, path: str, schema: str, load_id: int) -> DataFrame:
    """The stored rows of one load."""
    return spark.read.schema(f"{schema}, load_id int").parquet(path).where(F.col("load_id") == load_id).drop("load_id")


def _only_full_build(table: DataFrame) -> bool:
    """True when every file of a stored table belongs to load 0 (a full build
    and no increments), in which case its rows need no merging across loads.
    Only the file listing is consulted."""
    return all("/load_id=0/" in f for f in table.inputFiles())


class StoredStar(Star):
    """The star under ``root``, every load merged. A table is opened when it is
    first asked for, so a query pays only for the tables that it reads."""

    def __init__(self, spark: SparkSession | None = None, root: str = "", **tables: DataFrame | None):
        self.__dict__.update(tables, _spark=spark, _root=root)

    def _open(self, name: str, schema: str) -> DataFrame:
        return self._spark.read.schema(f"{schema}, load_id int").parquet(_p(self._root, name))

    def _distinct(self, name: str, schema: str) -> DataFrame:
        stored = self._open(name, schema)
        return stored.drop("load_id") if _only_full_build(stored) else stored.drop("load_id").distinct()

    @cached_property
    def stg_raw(self) -> DataFrame:
        return self._open("stg_invoice_raw", RAW_STAGED_SCHEMA).drop("load_id")

    @cached_property
    def stg(self) -> DataFrame:
        return self._open("stg_invoice", STAGED_SCHEMA).drop("load_id")

    @cached_property
    def fact(self) -> DataFrame:
        return self._open("fact_invoice_line", f"{FACT_SCHEMA}, year_month string").drop("load_id")

    @cached_property
    def dim_customer(self) -> DataFrame:
        return self._distinct("dim_customer", CUSTOMER_SCHEMA)

    @cached_property
    def dim_date(self) -> DataFrame:
        return self._distinct("dim_date", DATE_SCHEMA)

    @cached_property
    def dim_product(self) -> DataFrame:
        stored = self._open("dim_product", "product_id string, product_name string")
        if _only_full_build(stored):
            return stored.drop("load_id")
        return stored.groupBy("product_id").agg(F.min("product_name").alias("product_name"))


def load_star(spark: SparkSession, root: str) -> Star:
    """The stored star, with every load merged."""
    return StoredStar(spark, root)


def _side_by_side(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Runs independent steps at the same time, so that the small ones don't leave the cluster idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        return [done.result() for done in [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]]


def _write_star_load(spark: SparkSession, feed_lines: DataFrame, root: str, load_id: int,
                     existing: Star | None) -> None:
    """Write the raw and typed staged rows of one load, their dimension deltas and
    their fact lines. Each table is built from the stored copy of the one before."""
    raw_path, stg_path = _p(root, "stg_invoice_raw"), _p(root, "stg_invoice")
    _write_raw_load(load_raw_lines(feed_lines), raw_path, load_id)
    staged = stage_invoices(_read_load(spark, raw_path, RAW_STAGED_SCHEMA, load_id))
    _write_load(staged, stg_path, load_id, [])
    stg = _read_load(spark, stg_path, STAGED_SCHEMA, load_id)
    new_star = star_ops.star_from_staging(stg)
    cust, days = new_star.dim_customer, new_star.dim_date
    if existing is not None:
        cust = cust.join(existing.dim_customer, ["customer_id", "country"], "left_anti")
        days = days.join(existing.dim_date.select("date_key"), "date_key", "left_anti")
    fact = clustered_fact_of_staging(stg)
    _side_by_side(
        spark,
        lambda: _write_load(fact, _p(root, "fact_invoice_line"), load_id, ["year_month"], LOOKUP_FILTERS),
        lambda: _write_load(cust, _p(root, "dim_customer"), load_id, []),
        lambda: _write_load(new_star.dim_product, _p(root, "dim_product"), load_id, []),
        lambda: _write_load(days, _p(root, "dim_date"), load_id, []),
    )


def build_star_schema(spark: SparkSession, feed_lines: DataFrame, root: str) -> DataFrame:
    """Full refresh from raw feed lines into ``root``, replacing every table.

    Returns (tbl, n_rows) for the six tables.
    """
    _write_star_load(spark, feed_lines, root, 0, None)
    star = load_star(spark, root)
    stored = (star.stg_raw, star.stg, star.dim_customer, star.dim_product, star.dim_date, star.fact)
    counts = _side_by_side(spark, *[table.count for table in stored])
    return spark.createDataFrame(list(zip(TABLES, counts)), "tbl string, n_rows bigint")


def build_star_from_csv(spark: SparkSession, paths, root: str, aliases: dict[str, str] | None = None) -> Star:
    """Full refresh of the star in ``root`` from the CSV exports under ``paths``
    (files or folders), however large each is. Logs the number of rows loaded."""
    counts = build_star_schema(spark, read_csv_splits(spark, paths, aliases or {}), root)
    for row in counts.collect():
        log.info("%s: %d rows", row.tbl, row.n_rows)
    return load_star(spark, root)


def refresh_star(spark: SparkSession, new_lines: DataFrame, root: str, load_id: int) -> Star:
    """Add newly arrived raw feed lines to the stored star as load ``load_id``.

    Only the months the new lines touch receive files; dimension rows already
    present are not written again; re-running the same load id after a stop
    replaces that load's own folders, so no line is added twice.
    """
    if load_id <= 0:
        raise ValueError("load ids of increments start at 1")
    existing = load_star(spark, root)
    existing = Star(stg=existing.stg, dim_customer=_other_loads(spark, root, "dim_customer", load_id, CUSTOMER_SCHEMA),
                    dim_product=existing.dim_product,
                    dim_date=_other_loads(spark, root, "dim_date", load_id, DATE_SCHEMA),
                    fact=existing.fact, stg_raw=existing.stg_raw)
    _write_star_load(spark, new_lines, root, load_id, existing)
    return load_star(spark, root)


def _other_loads(spark: SparkSession, root: str, name: str, load_id: int, schema: str) -> DataFrame:
    """A dimension without the rows of ``load_id`` itself (so a rerun of that
    load recomputes the same delta). Materialised first: the load's folder is
    about to be replaced."""
    shared_dir(spark)  # checkpoints go to the session's shared folder
    df = (spark.read.schema(f"{schema}, load_id int").parquet(_p(root, name))
          .where(F.col("load_id") != load_id).drop("load_id").distinct())
    return df.checkpoint(eager=True)


def register_views(spark: SparkSession, star: Star) -> DataFrame:
    """Publish the six model tables and the twelve analysis views as temporary
    views, replacing earlier ones; returns (name, kind) per published name."""
    from tillroll.operators import baskets, customers, filters, revenue

    tables = {"stg_invoice_raw": star.stg_raw, "stg_invoice": star.stg, "dim_customer": star.dim_customer,
              "dim_product": star.dim_product, "dim_date": star.dim_date, "fact_invoice_line": star.fact_lines()}
    views = {
        "v_sales": filters.sales_lines(star.fact_lines()),
        "v_returns": filters.return_lines(star.fact_lines()),
        "v_daily_revenue": revenue.daily_revenue(star),
        "v_monthly_revenue": revenue.monthly_revenue(star),
        "v_country_revenue": revenue.country_revenue(star),
        "v_top_products": revenue.top_products(star),
        "v_top_customers": revenue.top_customers(star),
        "v_rfm": customers.rfm(star),
        "v_cohort_pairs": customers.cohort_activity(star),
        "v_cohort_sizes": customers.cohort_sizes(star),
        "v_cohort_retention": customers.cohort_retention(star),
        "v_product_pairs": baskets.product_pairs(star),
    }
    published = []
    for name, df in tables.items():
        if df is not None:
            df.createOrReplaceTempView(name)
            published.append((name, "table"))
    for name, df in views.items():
        df.createOrReplaceTempView(name)
        published.append((name, "view"))
    return spark.createDataFrame(published, "name string, kind string")


def run_sql(spark: SparkSession, sql: str, args=None) -> DataFrame:
    """Run SQL over the published names with bound values: a list binds ``?``
    markers, a dict binds ``:name`` markers."""
    return spark.sql(sql, args=args)


# ---------------------------------------------------------------------------
# Check SQL (DuckDB dialect) over the feed tables, for the tests.

BUILD_STAR_SCHEMA_SQL = f"""
SELECT 'stg_invoice_raw' AS tbl, CAST(count(*) AS BIGINT) AS n_rows FROM ({RAW_STAGED_LINES_SQL})
UNION ALL SELECT 'stg_invoice', count(*) FROM ({STG_INVOICE_SQL})
UNION ALL SELECT 'dim_customer', count(*) FROM ({DIM_CUSTOMER_SQL})
UNION ALL SELECT 'dim_product', count(*) FROM ({DIM_PRODUCT_SQL})
UNION ALL SELECT 'dim_date', count(*) FROM ({DIM_DATE_SQL})
UNION ALL SELECT 'fact_invoice_line', count(*) FROM ({FACT_INVOICE_LINE_SQL})
"""

WRITE_FACT_LAYOUT_SQL = f"SELECT *, strftime(date_key, '%Y-%m') AS year_month FROM ({FACT_INVOICE_LINE_SQL})"

INCREMENTAL_STAR_REFRESH_SQL = FACT_INVOICE_LINE_SQL

REGISTER_VIEWS_SQL = "SELECT * FROM (VALUES " + ", ".join(
    [f"('{t}', 'table')" for t in TABLES] + [f"('{v}', 'view')" for v in VIEWS]) + ") AS t(name, kind)"
