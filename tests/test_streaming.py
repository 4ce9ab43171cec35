"""Streaming jobs: results independent of batch boundaries and restarts."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import rows_of
from tillroll.operators import quality, revenue
from tillroll.operators.star import star_from_lines
from tillroll.plans.storage import new_run_dir
from tillroll.sources import feeds
from tillroll.streaming import feed, jobs


@pytest.fixture(scope="module")
def current(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/invoice_lines.parquet")


def land(current, folder, part, parts=4):
    """Write one arrival-ordered quarter of the feed into the landing folder."""
    q = F.ntile(parts).over(Window.orderBy("received_at", "source_file", "line_no"))
    current.withColumn("_q", q).where(F.col("_q") == part).drop("_q").coalesce(1).write.mode("append").parquet(folder)


def batch_star(spark, current):
    return star_from_lines(feeds.map_columns(current, {}))


def test_ingest_and_totals_survive_restarts(spark, current):
    landing, out = new_run_dir(spark, "t-landing"), new_run_dir(spark, "t-out")
    for part in (1, 2):
        land(current, landing, part)
        staged = feed.run_ingest(feed.read_feed_stream(spark, landing, 1), out)
        monthly = feed.run_monthly_revenue(feed.read_feed_stream(spark, landing, 1), out)
        rq = feed.run_row_quality(feed.read_feed_stream(spark, landing, 1), out)
    for part in (3, 4):
        land(current, landing, part)
    staged = feed.run_ingest(feed.read_feed_stream(spark, landing, 1), out)
    monthly = feed.run_monthly_revenue(feed.read_feed_stream(spark, landing, 1), out)
    rq = feed.run_row_quality(feed.read_feed_stream(spark, landing, 1), out)
    star = batch_star(spark, current)
    assert rows_of(staged.collect()) == rows_of(star.stg.collect())
    assert rows_of(monthly.collect()) == rows_of(revenue.monthly_revenue(star).collect())
    assert rows_of(rq.collect()) == rows_of(quality.row_quality(star).collect())
    # A rerun with nothing new changes nothing.
    again = feed.run_ingest(feed.read_feed_stream(spark, landing, 1), out)
    assert again.count() == star.stg.count()


def test_dedup_and_daily_active(spark, current):
    landing, out = new_run_dir(spark, "t-landing"), new_run_dir(spark, "t-out")
    for part in (1, 2, 3, 4):
        land(current, landing, part)
        # Writer retries may land again in a later file: replay part 1 each time.
        land(current, landing, 1)
        dedup = feed.run_dedup_lines(feed.read_feed_stream(spark, landing, 2), out)
        daily = feed.run_daily_active_customers(feed.read_feed_stream(spark, landing, 2), out)
    assert rows_of(dedup.collect()) == rows_of(current.distinct().collect())
    fact = batch_star(spark, current).fact
    want = fact.groupBy("date_key").agg(F.count_distinct("customer_id"), F.count_distinct("invoice_no"))
    assert rows_of(daily.collect()) == rows_of(want.collect())


@pytest.mark.parametrize("name", ["stream_invoice_ingest", "streaming_monthly_revenue", "streaming_row_quality",
                                  "streaming_dedup_lines", "streaming_daily_active_customers"])
def test_streamed_table_matches_check_sql(spark, small_dir, duck, name):
    got = getattr(jobs, name)(spark, small_dir)
    # Arrival times compare as numbers, whatever time zone either side shows them in.
    sql = getattr(jobs, f"{name.upper()}_SQL")
    if "received_at" in got.columns:
        got = got.withColumn("received_at", F.unix_micros("received_at"))
        sql = f"SELECT * REPLACE (epoch_us(received_at) AS received_at) FROM ({sql})"
    assert rows_of(got.collect()) == rows_of(duck.execute(sql).fetchall())


def test_table_may_be_a_folder(spark, current):
    data = new_run_dir(spark, "t-folder")
    current.repartition(3).write.parquet(f"{data}/invoice_lines.parquet")
    assert jobs.streaming_dedup_lines(spark, data).count() == current.select("source_file", "line_no").distinct().count()
