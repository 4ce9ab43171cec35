"""Brute-force checks of the code paths written for skew and scale."""

import itertools
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F
from tillroll.operators import approx
from tillroll.plans import jobs


def test_heavy_hitters_bounds(spark):
    rng = random.Random(11)
    values = [f"p{min(int(rng.paretovariate(1.1)), 400)}" for _ in range(20000)]
    df = spark.createDataFrame([(v,) for v in values], "product_id string").repartition(6)
    counters = 49
    got = {r.product_id: r.lines_approx for r in approx.heavy_hitters(df, counters).collect()}
    exact = pd.Series(values).value_counts()
    bound = len(values) / (counters + 1)
    for p, c in exact.items():
        est = got.get(p, 0)
        assert c - bound <= est <= c


@pytest.mark.parametrize("name", ["customer_kmeans_segments", "next_month_revenue_forecast",
                                  "dashboard_refresh", "notebook_report"])
def test_unspecified_outputs_run(spark, small_dir, name):
    df = getattr(jobs, name)(spark, small_dir)
    assert df.count() > 0


def test_churn_quality(spark, data_root):
    import datetime as dt

    data = f"{data_root}/sf0.01"
    pred = jobs.churn_propensity(spark, data).toPandas()
    fact = jobs.stored_star(spark, data).fact_lines()
    end = fact.agg(F.max("date_key")).first()[0]
    cut = end - dt.timedelta(days=90)
    active = {r.customer_id for r in fact.where(F.col("date_key") > F.lit(cut)).select("customer_id").distinct()
              .collect()}
    pred["label"] = (~pred.customer_id.isin(active)).astype(float)
    ranks = pred.churn_probability.rank()
    pos = pred.label == 1
    n1, n0 = pos.sum(), (~pos).sum()
    auc = (ranks[pos].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)
    assert auc >= 0.70
    assert abs(pred.churn_probability.mean() - pred.label.mean()) <= 0.05
    assert pred.churn_probability.between(0, 1).all()


def test_salted_join_matches_plain_join(spark):
    from tillroll.functions.skew import hot_keys, salted_join

    rng = random.Random(9)
    # One made-up key holds half of the big side's rows; duplicates included.
    big = spark.createDataFrame([("hot" if rng.random() < 0.5 else f"k{rng.randint(0, 40)}", rng.randint(0, 5))
                                 for _ in range(4000)], "k string, v int")
    small = spark.createDataFrame([("hot", "a"), ("hot", "b"), ("k1", "c"), ("k2", "d"), ("zz", "e")],
                                  "k string, w string")
    assert [r.k for r in hot_keys(big, "k", 8).collect()] == ["hot"]
    got = sorted(tuple(r) for r in salted_join(big, small, "k", salts=5).select("k", "v", "w").collect())
    want = sorted(tuple(r) for r in big.join(small, "k").select("k", "v", "w").collect())
    assert got == want


def test_a_larger_fact_is_clustered_by_more_tasks(spark, monkeypatch):
    from tillroll.plans import warehouse

    monkeypatch.setattr(warehouse, "LINES_PER_RANGE", 100)
    fact = spark.range(2000).selectExpr("date_add(DATE'2024-01-01', CAST(id % 50 AS INT)) AS date_key", "CAST(id % 7 AS STRING) AS customer_id",
                                        "CAST(id % 11 AS STRING) AS product_id", "CAST(id AS STRING) AS invoice_no", "id AS quantity",
                                        "CAST(1 AS DECIMAL(18,4)) AS unit_price", "CAST(id AS DECIMAL(28,4)) AS line_revenue")
    lines = [r["count"] for r in warehouse.clustered_fact(fact).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(lines) == 2000 and max(lines) <= 200


def test_product_names_are_reduced_before_the_smallest_is_sought(spark):
    from tillroll.operators.star import dim_product

    stg = spark.createDataFrame([("A", "b"), ("A", "a"), ("A", "a"), ("A", None), ("B", None), (None, "c")], "stock_code string, description string")
    names = dim_product(stg)
    assert {tuple(r) for r in names.collect()} == {("A", "a"), ("B", None), (None, "c")}
    assert names._jdf.queryExecution().optimizedPlan().toString().count("Aggregate [") == 2


@pytest.mark.parametrize("name", ["rfm_quintile_scores", "monetary_p99_cap"])
def test_scores_read_the_fact_only_for_the_customers_that_are_written_once(spark, small_dir, name):
    read = getattr(jobs, name)(spark, small_dir).inputFiles()
    assert read and not [f for f in read if "/fact_invoice_line/" in f]
