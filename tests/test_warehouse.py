"""Stored star: idempotent rebuilds, month layout, incremental refresh."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import rows_of
from tillroll.operators.star import star_from_lines
from tillroll.plans import jobs, storage, warehouse
from tillroll.sources import feeds


@pytest.fixture(scope="module")
def lines(spark, small_dir):
    return feeds.read_feed_lines(spark, small_dir)


def scanned_rows(df):
    """Rows that the scans of a query without adaptive execution hand on."""
    df.sparkSession.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = df._jdf.queryExecution().executedPlan()
        plan.executeCollect()
    finally:
        df.sparkSession.conf.unset("spark.sql.adaptive.enabled")
    leaves = plan.collectLeaves()
    return sum(leaves.apply(i).metrics().apply("numOutputRows").value() for i in range(leaves.size()))


def snapshot(star):
    return {name: rows_of(getattr(star, name).collect()) for name in
            ("dim_customer", "dim_product", "dim_date", "stg_raw")} | {"fact": rows_of(star.fact_lines().collect())}


def test_build_is_idempotent(spark, lines):
    root = storage.new_run_dir(spark, "test-build")
    first = {r.tbl: r.n_rows for r in warehouse.build_star_schema(spark, lines, root).collect()}
    one = snapshot(warehouse.load_star(spark, root))
    second = {r.tbl: r.n_rows for r in warehouse.build_star_schema(spark, lines, root).collect()}
    assert first == second
    assert snapshot(warehouse.load_star(spark, root)) == one
    assert star_from_lines(lines).fact_lines().exceptAll(warehouse.load_star(spark, root).fact_lines()).isEmpty()
    assert set(first) == set(warehouse.TABLES)


def test_fact_layout_prunes_months(spark, lines):
    fact = star_from_lines(lines).fact_lines()
    path = f"{storage.new_run_dir(spark, 'test-layout')}/fact"
    stored = warehouse.write_fact_layout(fact, path)
    assert rows_of(stored.drop("year_month").collect()) == rows_of(fact.collect())
    one_month = stored.where(F.col("year_month") == "2022-05")
    plan = one_month._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "2022-05" in plan
    direct = spark.read.parquet(f"{path}/year_month=2022-05")
    assert direct.count() == one_month.count() == fact.where(
        F.date_format("date_key", "yyyy-MM") == "2022-05").count()
    warehouse.write_fact_layout(fact, path)
    assert warehouse.read_fact_layout(spark, path).count() == fact.count()


def test_incremental_refresh_equals_full_build(spark, lines):
    cutoff = F.lit(dt.datetime(2023, 6, 1))
    early = (F.col("feed") == feeds.LEGACY_FEED) | (F.col("received_at") < cutoff)
    root = storage.new_run_dir(spark, "test-refresh")
    warehouse.build_star_schema(spark, lines.where(early), root)
    late = lines.where(~early)
    refreshed = snapshot(warehouse.refresh_star(spark, late, root, load_id=1))
    whole = storage.new_run_dir(spark, "test-whole")
    warehouse.build_star_schema(spark, lines, whole)
    full = snapshot(warehouse.load_star(spark, whole))
    assert refreshed == full
    # Running the same increment again after a stop adds nothing twice.
    assert snapshot(warehouse.refresh_star(spark, late, root, load_id=1)) == full
    # A full build replaces the increments too.
    warehouse.build_star_schema(spark, lines, root)
    assert snapshot(warehouse.load_star(spark, root)) == full


def test_changed_feeds_change_answers(spark, lines, small_dir):
    data = storage.new_run_dir(spark, "test-feeds")
    for name in ("invoice_lines", "invoice_lines_legacy", "header_aliases"):
        feeds.read_table(spark, small_dir, name).write.parquet(f"{data}/{name}.parquet")
    before = jobs.fact_invoice_line(spark, data).count()
    assert jobs.warehouse_root(spark, data) == jobs.warehouse_root(spark, data)
    feeds.read_table(spark, small_dir, "invoice_lines").write.mode("append").parquet(f"{data}/invoice_lines.parquet")
    added = star_from_lines(lines.where(F.col("feed") == feeds.CURRENT_FEED)).fact.count()
    assert jobs.fact_invoice_line(spark, data).count() == before + added


def test_busy_day_spans_tasks_and_lookups_skip_row_groups(spark):
    """One made-up buyer orders everything on one day."""
    day = spark.range(40_000).select(
        F.lit(dt.date(2022, 5, 1)).alias("date_key"), F.lit("7").alias("customer_id"),
        F.concat(F.lit("P"), F.xxhash64("id").cast("string")).alias("product_id"),
        F.concat(F.lit("I"), F.xxhash64("id", "id").cast("string")).alias("invoice_no"), F.lit(1).cast("bigint").alias("quantity"),
        F.lit("1.0000").cast("decimal(18,4)").alias("unit_price"), F.lit("1.0000").cast("decimal(28,4)").alias("line_revenue"))
    path = f"{storage.new_run_dir(spark, 'test-busy')}/fact"
    stored = warehouse.write_fact_layout(day, path, partitions=8)
    assert len(stored.inputFiles()) == 8
    invoice = stored.first().invoice_no
    rows_read = scanned_rows(stored.where(F.col("invoice_no") == invoice))
    assert rows_read < 40_000 / 2


def test_refresh_renames_products(spark):
    schema = ("invoice string, stock_code string, description string, quantity string, invoice_date string, "
              "price string, customer_id string, country string, source_file string")
    # Two made-up lines of one product under different descriptions.
    old = spark.createDataFrame([("1", "A", "ZEBRA MUG", "1", "2022-01-01", "1.00", "7", "UK", "f")], schema)
    new = spark.createDataFrame([("2", "A", "APPLE MUG", "1", "2022-02-01", "1.00", "8", "FR", "g")], schema)
    root = storage.new_run_dir(spark, "test-rename")
    warehouse.build_star_schema(spark, old, root)
    star = warehouse.refresh_star(spark, new, root, load_id=1)
    assert star.dim_product.first().product_name == "APPLE MUG"
    assert star.dim_customer.count() == 2 and star.dim_date.count() == 2


def test_views_answer_sql(spark, lines):
    star = star_from_lines(lines)
    published = {r.name: r.kind for r in warehouse.register_views(spark, star).collect()}
    assert len(published) == 18 and published["v_rfm"] == "view"
    for name in published:
        spark.sql(f"SELECT * FROM {name} LIMIT 1").collect()
    got = warehouse.run_sql(spark, "SELECT count(*) FROM fact_invoice_line WHERE quantity > ?", [0]).first()[0]
    assert got == spark.table("v_sales").count() + star.fact.where("quantity > 0 AND unit_price <= 0").count()
    named = warehouse.run_sql(spark, "SELECT revenue FROM v_monthly_revenue WHERE year_month = :m", {"m": "2022-05"})
    assert named.count() == 1


def test_stored_fact_lines_are_computed_after_the_shuffle(spark, lines):
    star = star_from_lines(lines)
    stored = warehouse.clustered_fact_of_staging(star.stg)
    assert rows_of(stored.collect()) == rows_of(warehouse.clustered_fact(star.fact).collect())
    shuffled = stored._jdf.queryExecution().optimizedPlan().toString().split("RepartitionByExpression")[1]
    assert "line_revenue" not in shuffled and "year_month" not in shuffled
