"""Products that customers have not bought yet, ranked by matrix factorisation."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.ranking import prefix_sums
from tillroll.model import Star
from tillroll.operators.filters import sales_lines
from tillroll.plans.storage import new_run_dir, shared_dir, write_table

# Products scored against a customer at a time; their factors go to every task.
BLOCK = 50_000


def purchases(star: Star) -> DataFrame:
    """Sales lines of customers with a number."""
    return sales_lines(star.fact).where(F.col("customer_id") != "UNKNOWN")


def _numbered(values: DataFrame, column: str, number: str) -> DataFrame:
    """Distinct values of a column with whole numbers from 0, given out without gathering them in one task."""
    found = prefix_sums(values.select(column).distinct(), [F.asc(column)], {})
    return found.select(column, (F.col("_pos") - 1).cast("int").alias(number))


def _best_of_block(customers: DataFrame, products: DataFrame, first: int, k: int) -> DataFrame:
    """(customer, product, score): each customer's k best products of one block that they haven't bought."""
    found = products.orderBy("id").toArrow()
    if not len(found):
        return customers.select("customer", F.lit(0).alias("product"), F.lit(0.0).alias("score")).limit(0)
    ids = found["id"].to_numpy()
    factors = np.array(found["features"].to_pylist(), np.float32)
    shared = customers.sparkSession.sparkContext.broadcast((ids, factors))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, factors = shared.value
        n = min(k, len(ids))
        for batch in batches:
            for begin in range(0, len(batch), 500):
                part = batch.slice(begin, 500)
                scores = np.array(part["features"].to_pylist(), np.float32) @ factors.T
                for row, bought in enumerate(part["bought"]):
                    own = bought.values.to_numpy()
                    at = np.minimum(np.searchsorted(ids, own), len(ids) - 1)
                    scores[row, at[ids[at] == own]] = -np.inf
                best = np.argpartition(-scores, n - 1, axis=1)[:, :n]
                values = np.take_along_axis(scores, best, axis=1)
                new = np.isfinite(values)
                who = np.repeat(part["customer"].to_numpy(), n).reshape(-1, n)
                yield pa.record_batch([pa.array(who[new]), pa.array(ids[best][new]), pa.array(values[new].astype(np.float64))],
                                      ["customer", "product", "score"])

    return customers.mapInArrow(score, "customer int, product int, score double")


def customer_recommendations(star: Star, cutoff: dt.date | None = None, k: int = 10, rank: int = 8, weight: float = 1.0,
                             regularisation: float = 0.1, seed: int = 7) -> DataFrame:
    """(customer_id, rank, product_id): k products for each customer who bought
    something up to ``cutoff`` (90 days before the last day by default), best first.

    Factors are learned from how many invoices a customer bought each product on,
    up to the cut-off. A customer only gets products that others bought by then
    and they did not, fewer than k if there are fewer. Products are scored in
    blocks, so neither the catalogue nor the pairs are ever held in one place.
    """
    spark = star.fact.sparkSession
    shared_dir(spark)  # the factorisation cuts its lineage by checkpoints there
    until = F.lit(cutoff) if cutoff is not None else F.date_sub(star.fact.agg(F.max("date_key")).scalar(), 90)
    bought = (purchases(star).where(F.col("date_key") <= until).groupBy("customer_id", "product_id")
              .agg(F.count_distinct("invoice_no").cast("float").alias("invoices")))
    root = new_run_dir(spark, "recommendations")
    write_table(bought, f"{root}/bought")
    bought = spark.read.parquet(f"{root}/bought")
    customers, products = _numbered(bought, "customer_id", "customer"), _numbered(bought, "product_id", "product")
    write_table(bought.join(customers, "customer_id").join(products, "product_id").select("customer", "product", "invoices"), f"{root}/ratings")
    ratings = spark.read.parquet(f"{root}/ratings")
    if ratings.isEmpty():
        return spark.createDataFrame([], "customer_id string, rank int, product_id string")
    model = ALS(rank=rank, maxIter=10, regParam=regularisation, implicitPrefs=True, alpha=weight, seed=seed,
                userCol="customer", itemCol="product", ratingCol="invoices").fit(ratings)
    own = ratings.groupBy("customer").agg(F.collect_list("product").alias("bought"))
    write_table(own.join(model.userFactors.withColumnRenamed("id", "customer"), "customer"), f"{root}/customers")
    known = spark.read.parquet(f"{root}/customers")
    n_products = ratings.agg(F.max("product")).first()[0] + 1
    blocks = [_best_of_block(known, model.itemFactors.where(F.col("id").between(first, first + BLOCK - 1)), first, k)
              for first in range(0, n_products, BLOCK)]
    order = Window.partitionBy("customer").orderBy(F.desc("score"), "product")
    best = reduce(DataFrame.union, blocks).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.join(customers, "customer").join(products, "product").select("customer_id", "rank", "product_id")
