"""Removing the identity of long inactive buyers from a stored star.

Several tables change, and a run can stop anywhere. So each run keeps a journal
beside the tables: first the list of buyers (which can't be found again once the fact
has changed), then every step that is finished. A table's new rows are written
whole to a folder of their own before they replace the old ones. A rerun skips
finished steps and repeats the one that stopped.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.model import FACT_SCHEMA, RAW_STAGED_SCHEMA, STAGED_SCHEMA, Star
from tillroll.operators.cleaning import UNKNOWN_BUYER, buyer_number
from tillroll.plans import storage, warehouse

STEPS = "step string"
CLUSTERED = ["year_month", "date_key", "customer_id", "product_id", "invoice_no"]


class Journal:
    """The finished steps of the latest run under a star's root, if that run isn't complete."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.path = spark, f"{root.rstrip('/')}/retention"
        try:
            steps = [r.step for r in spark.read.schema(STEPS).parquet(f"{self.path}/steps").collect()]
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            steps = []
        self.done = set() if "complete" in steps else set(steps)
        if not self.done:
            self._write("begun", "overwrite")

    def _write(self, step: str, mode: str) -> None:
        self.spark.createDataFrame([(step,)], STEPS).coalesce(1).write.mode(mode).parquet(f"{self.path}/steps")
        self.done.add(step)

    def finish(self, step: str) -> None:
        self._write(step, "append")


def inactive_buyers(fact: DataFrame, inactive_days: int) -> DataFrame:
    """Buyers whose last day lies more than ``inactive_days`` before the fact's last day."""
    last = fact.groupBy("customer_id").agg(F.max("date_key").alias("last_day")).where(F.col("customer_id") != UNKNOWN_BUYER)
    return last.where(F.datediff(fact.agg(F.max("date_key")).scalar(), F.col("last_day")) > inactive_days).select("customer_id")


def _without(table: DataFrame, buyers: DataFrame, key: Column, replacement: str | None) -> DataFrame:
    """``table`` with the buyer of each listed row replaced; all rows and columns stay."""
    listed = buyers.select(F.col("customer_id").alias("_buyer"))
    new = F.when(F.col("_buyer").isNull(), F.col("customer_id")).otherwise(F.lit(replacement))
    return table.withColumn("_key", key).join(listed, F.col("_key") == F.col("_buyer"), "left").select(
        *[new.alias(c) if c == "customer_id" else c for c in table.columns])


def _replace_loads(rows: DataFrame, path: str) -> None:
    """Replace each load of a staging table by its new rows, one after the other:
    written together, they would be sorted by load first, a task's whole share at a time."""
    for load_id in [r.load_id for r in rows.select("load_id").distinct().collect()]:
        storage.write_table(rows.where(F.col("load_id") == load_id).drop("load_id"), f"{path}/load_id={load_id}")


def anonymise_inactive_customers(spark: SparkSession, root: str, inactive_days: int = 730) -> Star:
    """Make every line of an inactive buyer in the star under ``root`` a line without a buyer.

    Sales, products and days stay as they are. A rerun completes a stopped run;
    after a complete one it finds nobody and changes nothing. Only months of the
    fact in which inactive buyers occur are rewritten.
    """
    journal = Journal(spark, root)
    buyers_path = f"{journal.path}/buyers"

    def read(name: str, schema: str) -> DataFrame:
        return spark.read.schema(f"{schema}, load_id int").parquet(f"{root}/{name}")

    fact = read("fact_invoice_line", f"{FACT_SCHEMA}, year_month string")
    if "listed" not in journal.done:
        storage.write_table(inactive_buyers(fact, inactive_days), buyers_path)
        journal.finish("listed")
    buyers = spark.read.schema("customer_id string").parquet(buyers_path)

    def new_fact() -> DataFrame:
        months = fact.join(buyers, "customer_id", "left_semi").select("year_month").distinct()
        touched = fact.join(F.broadcast(months), "year_month", "left_semi")
        return _without(touched, buyers, F.col("customer_id"), UNKNOWN_BUYER).repartitionByRange(*CLUSTERED).sortWithinPartitions(*CLUSTERED)

    def new_customers() -> DataFrame:
        renamed = _without(read("dim_customer", "customer_id string, country string"), buyers, F.col("customer_id"), UNKNOWN_BUYER)
        return renamed.groupBy("customer_id", "country").agg(F.min("load_id").alias("load_id"))

    tables = {
        "stg_invoice_raw": (["load_id"], lambda: _without(read("stg_invoice_raw", RAW_STAGED_SCHEMA), buyers, buyer_number(F.col("customer_id")), None)),
        "stg_invoice": (["load_id"], lambda: _without(read("stg_invoice", STAGED_SCHEMA), buyers, F.col("customer_id"), UNKNOWN_BUYER)),
        "dim_customer": (["load_id"], new_customers),
        "fact_invoice_line": (["year_month", "load_id"], new_fact),
    }
    if not buyers.isEmpty():
        for name, (folders, new_rows) in tables.items():
            staged = f"{journal.path}/new/{name}"
            if f"written {name}" not in journal.done:
                rows = new_rows()
                schema = rows.schema
                storage.write_table(rows, staged)
                journal.finish(f"written {name}")
            else:
                schema = spark.read.parquet(staged).schema
            if f"replaced {name}" not in journal.done:
                rows = spark.read.schema(schema).parquet(staged)
                if name.startswith("stg_"):
                    _replace_loads(rows, f"{root}/{name}")
                else:
                    # The fact's new rows cover some months only; those of the customers are whole.
                    how = {"replace": "dynamic", "options": warehouse.LOOKUP_FILTERS} if name == "fact_invoice_line" else {}
                    storage.write_table(rows, f"{root}/{name}", folders, **how)
                journal.finish(f"replaced {name}")
        # The list itself must not outlive the run.
        storage.write_table(spark.createDataFrame([], "customer_id string"), buyers_path)
    journal.finish("complete")
    return warehouse.load_star(spark, root)
