"""Inactive buyers vanish from every table, also when a run stops midway."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import rows_of
from tillroll.operators import cleaning, star as star_ops
from tillroll.plans import retention, storage, warehouse
from tillroll.sources import feeds

DAYS = 300


@pytest.fixture(scope="module")
def lines(spark, small_dir):
    return feeds.read_feed_lines(spark, small_dir)


def tables(star):
    parts = {"raw": star.stg_raw, "stg": star.stg, "customers": star.dim_customer, "products": star.dim_product, "days": star.dim_date, "fact": star.fact_lines()}
    return {name: rows_of(table.collect()) for name, table in parts.items()}


def expected_tables(spark, lines):
    """The star as if the feeds had never named the inactive buyers."""
    raw = cleaning.load_raw_lines(lines)
    fact = star_ops.star_from_lines(lines).fact
    buyers = [r.customer_id for r in retention.inactive_buyers(fact, DAYS).collect()]
    assert buyers
    named = cleaning.buyer_number(F.col("customer_id"))
    raw = raw.withColumn("customer_id", F.when(~named.isin(buyers), F.col("customer_id")))
    return tables(star_ops.star_from_staging(cleaning.stage_invoices(raw), raw)), set(buyers)


def test_a_stopped_run_is_completed_by_the_next(spark, lines, monkeypatch):
    expected, buyers = expected_tables(spark, lines)
    root = storage.new_run_dir(spark, "test-retention")
    late = F.coalesce(F.col("received_at") >= "2024-01-01", F.lit(False))
    warehouse.build_star_schema(spark, lines.where(~late), root)
    warehouse.refresh_star(spark, lines.where(late), root, load_id=1)
    write = storage.write_table
    for stop_at in ("/new/stg_invoice", f"{root}/dim_customer", f"{root}/fact_invoice_line"):
        def stopping(df, path, *args, **kwargs):
            if path.endswith(stop_at):
                raise KeyboardInterrupt
            return write(df, path, *args, **kwargs)

        monkeypatch.setattr(storage, "write_table", stopping)
        with pytest.raises(KeyboardInterrupt):
            retention.anonymise_inactive_customers(spark, root, DAYS)
    monkeypatch.setattr(storage, "write_table", write)
    assert tables(retention.anonymise_inactive_customers(spark, root, DAYS)) == expected
    files = warehouse.load_star(spark, root).fact.inputFiles()
    again = retention.anonymise_inactive_customers(spark, root, DAYS)
    assert again.fact.inputFiles() == files
    everything = spark.read.schema("customer_id string").option("recursiveFileLookup", True).parquet(root)
    held = everything.select(cleaning.buyer_number(F.col("customer_id")).alias("id")).distinct().collect()
    assert not buyers & {r.id for r in held}


def test_staging_loads_are_replaced_without_a_sort(spark, lines, monkeypatch):
    root = storage.new_run_dir(spark, "test-replaced")
    warehouse.build_star_schema(spark, lines, root)
    written = {}
    write = storage.write_table

    def noted(df, path, partition_by=None, **more):
        written[path.removeprefix(f"{root}/")] = partition_by
        write(df, path, partition_by, **more)

    monkeypatch.setattr(storage, "write_table", noted)
    retention.anonymise_inactive_customers(spark, root, DAYS)
    # Written by a partition column, the rows would be sorted by it first.
    assert [written[f"{name}/load_id=0"] for name in ("stg_invoice_raw", "stg_invoice")] == [None, None]
