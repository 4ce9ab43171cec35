"""Approximate analytics with stated error bounds.

* distinct customers per month: HyperLogLog++ (``approx_count_distinct``);
* spend quantiles: Greenwald-Khanna (``percentile_approx``), no global sort;
* heavy-hitter products: mergeable Misra-Gries summaries, one pass, memory
  bounded by the number of counters per task;
* pair counts: a first pass counts pairs in a fixed number of hash buckets, and only
  pairs in buckets that reach the support are counted one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import round_money
from tillroll.model import Star
from tillroll.operators import baskets as basket_ops
from tillroll.operators.customers import rfm_exact
from tillroll.operators.revenue import fact_month
from tillroll.plans.storage import shared_dir

QUANTILE_PROBABILITIES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_monthly_active_customers(star: Star, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per month (relative standard deviation
    ``rsd``; 1% keeps estimates well inside 5%) and exact line counts."""
    return (star.fact.groupBy(fact_month(star).alias("year_month"))
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_approx"),
                 F.count("*").alias("lines"))
            .orderBy("year_month"))


def approx_monetary_quantiles(star: Star, probabilities=QUANTILE_PROBABILITIES,
                              accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of RFM spend; rank error at most N / accuracy."""
    probs = list(probabilities)
    q = rfm_exact(star.fact).agg(F.percentile_approx(round_money(F.col("monetary")), probs, accuracy).alias("_q"))
    return (q.select(F.posexplode("_q").alias("_i", "value"))
            .select(F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("_i") + 1).alias("probability"),
                    F.col("value").cast("double").alias("value"))
            .orderBy("probability"))


def _misra_gries(counters: int):
    def summarise(batches):
        import pandas as pd

        summary = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch["product_id"].value_counts(dropna=False)
            summary = summary.add(counts, fill_value=0).astype("int64")
            if len(summary) > counters:
                cut = summary.nlargest(counters + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        yield pd.DataFrame({"product_id": summary.index.astype(object), "lines": summary.values})

    return summarise


def heavy_hitters(lines: DataFrame, counters: int = 999) -> DataFrame:
    """Misra-Gries estimates of line counts per product: each estimate lies in
    ``[c - L / (counters + 1), c]`` for a product with c of the L lines; products
    missing from the result have ``c <= L / (counters + 1)``."""
    local = lines.select("product_id").mapInPandas(_misra_gries(counters), "product_id string, lines long")
    merged = local.groupBy("product_id").agg(F.sum("lines").alias("lines"))
    # Merging summaries: subtract the (counters+1)-th largest summed counter.
    cut = (merged.orderBy(F.desc("lines")).limit(counters + 1)
           .agg(F.when(F.count("*") > counters, F.min("lines")).otherwise(F.lit(0))).scalar())
    return (merged.select("product_id", (F.col("lines") - cut).alias("lines_approx"))
            .where(F.col("lines_approx") > 0))


def approx_top_products(star: Star, report_share: float = 0.004, counters: int = 999) -> DataFrame:
    """Products on at least ``report_share`` of all lines by a Misra-Gries
    estimate: every product with 0.5% of the lines is returned, none under
    0.4%, and each estimate undercounts by at most 0.1% of the lines."""
    total = star.fact.agg(F.count("*")).scalar()
    return (heavy_hitters(star.fact, counters)
            .where(F.col("lines_approx") >= F.lit(report_share) * total)
            .select("product_id", F.col("lines_approx").cast("bigint").alias("lines_approx"))
            .orderBy(F.desc("lines_approx"), "product_id"))


def approx_product_pairs(star: Star, min_support: int = 50, buckets: int = 1 << 20) -> DataFrame:
    """Pairs of products on at least ``min_support`` common invoices, found by
    hash buckets.

    A pair can't be on more invoices than its bucket counts, so pairs in other
    buckets need no counter of their own. The first pass therefore shuffles at
    most ``buckets`` counts a task, however many different pairs there are, and
    so is the list of full buckets that goes to every task. Products are compared by 64-bit
    hashes: the counts are exact unless two frequent products share one.
    """
    shared_dir(star.fact.sparkSession)  # checkpoints go to the session's shared folder
    items = basket_ops.frequent_basket_items(basket_ops.baskets(star.fact), min_support)
    pairs = (basket_ops.basket_cells(items.select("invoice_no", F.xxhash64("product_id").alias("code"))).checkpoint()
             .select("same", "right", F.explode("left").alias("a")).select("same", "a", F.explode("right").alias("b"))
             .where(~F.col("same") | (F.col("a") < F.col("b")))
             .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
             .withColumn("bucket", F.pmod(F.col("a").bitwiseXOR(F.shiftrightunsigned("b", 20)), F.lit(buckets))))
    full = pairs.groupBy("bucket").agg(F.count("*").alias("n")).where(F.col("n") >= min_support).select("bucket")
    counted = (pairs.join(F.broadcast(full), "bucket", "left_semi").groupBy("a", "b").agg(F.count("*").alias("n"))
               .where(F.col("n") >= min_support))
    names = star.dim_product.select("product_id", F.xxhash64("product_id").alias("code"))
    first, second = (names.select(F.col("code").alias(c), F.col("product_id").alias(f"name_{c}")) for c in "ab")
    return (counted.join(first, "a").join(second, "b")
            .select(F.least("name_a", "name_b").alias("product_a"), F.greatest("name_a", "name_b").alias("product_b"),
                    F.col("n").cast("double").alias("together_approx"))
            .orderBy(F.desc("together_approx"), "product_a", "product_b"))
