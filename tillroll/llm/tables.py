"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.storage import new_run_dir

#: Rows sent to Python at a time. Spark's default of 10,000 whole texts takes hundreds of MB a task.
BATCH_ROWS = 1000
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs run within it send at most BATCH_ROWS rows to Python at a time; the session's own setting returns after."""
    before = spark.conf.get(BATCH_SETTING)
    if not 0 < int(before) <= BATCH_ROWS:
        spark.conf.set(BATCH_SETTING, str(BATCH_ROWS))
    try:
        yield
    finally:
        spark.conf.set(BATCH_SETTING, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows of df, written to the shared folder once and read from there.

    It cuts the lineage, survives lost executors, and gives Spark the table's true size, by
    which it chooses between broadcasting and shuffling in later joins (see `shuffled` for large ones).
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    with small_batches(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def shuffled(df: DataFrame) -> DataFrame:
    """df, marked so that a join with it shuffles both sides.

    Spark takes a stored table to be as large as its files. Numbers that repeat take little room there but
    many times as much in memory, so a table that grows with the corpus could be gathered in Spark's driver.
    """
    return df.hint("merge")
