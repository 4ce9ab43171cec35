"""Structured Streaming over the current shop system's feed.

The feed arrives as Parquet files of raw invoice lines (the ``invoice_lines``
layout: eight text columns, ``source_file``, ``line_no``, ``received_at``). Each
job reads them as a stream with the declared schema and keeps its results
exactly once across restarts:

* staged, quarantined and first-seen rows go to file sinks, whose commit log
  makes replayed batches invisible;
* running totals are stateful aggregations (state kept in the checkpoint) whose
  changed rows are appended to a change log tagged with the batch id; readers
  take the latest value per key, so a replayed batch changes nothing;
* seen keys (file lines, a day's customers and invoices) are streaming
  ``dropDuplicates`` state. State lives in RocksDB on the executors' disks and in
  the checkpoint, not in their memory.

Late lines are never dropped: there is no watermark on invoice time, since the
totals are kept per month or day whatever the delay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.model import BUSINESS_COLUMNS
from tillroll.operators.cleaning import load_raw_lines, rejection_reasons, stage_invoices
from tillroll.operators.quality import row_metrics, to_metric_rows
from tillroll.operators.star import fact_invoice_line

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_SETTING = "spark.sql.streaming.stateStore.providerClass"

FEED_SCHEMA = (", ".join(f"{c} string" for c in BUSINESS_COLUMNS)
               + ", source_file string, line_no bigint, received_at timestamp")


def read_feed_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """A landing folder, or the files that match a pattern, as a stream of raw
    feed lines, oldest files first."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _await(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def _start(df: DataFrame, checkpoint: str, name: str, **sink) -> StreamingQuery:
    writer = df.writeStream.option("checkpointLocation", checkpoint).queryName(name)
    mode = sink.pop("output_mode", "append")
    batch_fn = sink.pop("foreach_batch", None)
    writer = writer.outputMode(mode).trigger(availableNow=True)
    writer = writer.foreachBatch(batch_fn) if batch_fn else writer.format("parquet").option("path", sink["path"])
    # A query keeps the settings it was started with.
    conf = df.sparkSession.conf
    before = conf.get(STATE_SETTING)
    conf.set(STATE_SETTING, ROCKSDB)
    try:
        return writer.start()
    finally:
        conf.set(STATE_SETTING, before)


# Ingest -----------------------------------------------------------------------

def quarantined(lines: DataFrame) -> DataFrame:
    """Rejected feed lines with their first reason and original text."""
    return (rejection_reasons(lines).where(F.col("reason").isNotNull())
            .select(F.lit("invoice_lines").alias("feed"), "source_file", "line_no", "reason",
                    "invoice", "quantity", "invoice_date", "price"))


def run_ingest(stream: DataFrame, out_root: str) -> DataFrame:
    """Validate and type every arriving line into ``stg_invoice`` (file sink),
    sending rejected lines to ``quarantine``; runs until the landing folder is
    caught up and returns the staged table."""
    spark = stream.sparkSession
    staged = stage_invoices(load_raw_lines(stream))
    _await([
        _start(staged, f"{out_root}/_checkpoints/stg_invoice", f"ingest_{abs(hash(out_root))}",
               path=f"{out_root}/stg_invoice"),
        _start(quarantined(stream), f"{out_root}/_checkpoints/quarantine", f"quarantine_{abs(hash(out_root))}",
               path=f"{out_root}/quarantine"),
    ])
    return spark.read.parquet(f"{out_root}/stg_invoice")


# Running totals ----------------------------------------------------------------

def _append_changes(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id)).write.mode("append").parquet(path)
    return write


def latest_values(spark: SparkSession, path: str, keys: list[str], values: list[str]) -> DataFrame:
    """Latest value per key from a change log (highest batch id wins)."""
    log = spark.read.parquet(path)
    latest = F.max_by(F.struct(*values), F.col("_batch")).alias("_v")
    grouped = log.groupBy(*keys).agg(latest) if keys else log.agg(latest)
    return grouped.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def staged_fact(stream: DataFrame) -> DataFrame:
    return fact_invoice_line(stage_invoices(load_raw_lines(stream)))


def run_monthly_revenue(stream: DataFrame, out_root: str) -> DataFrame:
    """Net revenue per invoice month, updated as lines arrive (late lines
    update the month they belong to); returns the current totals, rounded."""
    spark = stream.sparkSession
    totals = (staged_fact(stream).groupBy(F.date_format("date_key", "yyyy-MM").alias("year_month"))
              .agg(F.sum("line_revenue").alias("revenue")))
    changes = f"{out_root}/monthly_revenue_changes"
    _await([_start(totals, f"{out_root}/_checkpoints/monthly_revenue", f"monthly_{abs(hash(out_root))}",
                   output_mode="update", foreach_batch=_append_changes(changes))])
    cur = latest_values(spark, changes, ["year_month"], ["revenue"])
    return cur.select("year_month", F.round("revenue", 2).cast("double").alias("revenue")).orderBy("year_month")


def run_row_quality(stream: DataFrame, out_root: str) -> DataFrame:
    """The six row-quality counts over all arrived lines."""
    spark = stream.sparkSession
    wide = staged_fact(stream).agg(*[F.count_if(F.coalesce(c, F.lit(False))).alias(n) for n, c in row_metrics()])
    changes = f"{out_root}/row_quality_changes"
    _await([_start(wide, f"{out_root}/_checkpoints/row_quality", f"quality_{abs(hash(out_root))}",
                   output_mode="update", foreach_batch=_append_changes(changes))])
    names = [n for n, _ in row_metrics()]
    return to_metric_rows(latest_values(spark, changes, [], names))


# First-seen keys ---------------------------------------------------------------

def run_dedup_lines(stream: DataFrame, out_root: str) -> DataFrame:
    """Each exported file line once: a line whose (source_file, line_no) was
    already seen, in this run or an earlier one, is dropped."""
    path = f"{out_root}/feed_lines"
    _await([_start(stream.dropDuplicates(["source_file", "line_no"]), f"{out_root}/_checkpoints/dedup",
                   f"dedup_{abs(hash(out_root))}", path=path)])
    return stream.sparkSession.read.schema(FEED_SCHEMA).parquet(path)


def run_daily_active_customers(stream: DataFrame, out_root: str) -> DataFrame:
    """Exact distinct customers and invoices per invoice day over all arrived
    lines, counted from the first-seen customers and invoices of each day."""
    path = f"{out_root}/day_keys"
    seen = staged_fact(stream).select("date_key", F.explode(F.array(
        F.struct(F.lit("customer").alias("kind"), F.col("customer_id").alias("id")),
        F.struct(F.lit("invoice").alias("kind"), F.col("invoice_no").alias("id")))).alias("_k"))
    seen = seen.select("date_key", "_k.kind", "_k.id").dropDuplicates()
    _await([_start(seen, f"{out_root}/_checkpoints/daily_active", f"daily_{abs(hash(out_root))}", path=path)])
    keys = stream.sparkSession.read.schema("date_key date, kind string, id string").parquet(path)
    return keys.groupBy("date_key").agg(
        F.count_if(F.col("kind") == "customer").alias("customers"),
        F.count_if(F.col("kind") == "invoice").alias("invoices")).orderBy("date_key")
