"""Recommended products are new to the customer and as good as popularity."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from tillroll.model import Star
from tillroll.operators import recommendations
from tillroll.plans import jobs


def plain_list(past, k):
    buyers = Counter(product for _, product in past)
    ranked = sorted(buyers, key=lambda p: (-buyers[p], p))
    return {c: [p for p in ranked if (c, p) not in past][:k] for c in {c for c, _ in past}}


def test_hits_reach_those_of_popularity(spark, data_root):
    star = jobs.stored_star(spark, f"{data_root.rstrip('/')}/sf0.01")
    cutoff = star.fact.agg(F.date_sub(F.max("date_key"), 90)).first()[0]
    bought = {(r.customer_id, r.product_id, r.late) for r in recommendations.purchases(star).select(
        "customer_id", "product_id", (F.col("date_key") > cutoff).alias("late")).distinct().collect()}
    past, later = {b[:2] for b in bought if not b[2]}, {b[:2] for b in bought if b[2]}
    found = {}
    for r in recommendations.customer_recommendations(star).orderBy("customer_id", "rank").collect():
        found.setdefault(r.customer_id, []).append(r.product_id)
        assert r.rank == len(found[r.customer_id])
    plain = plain_list(past, 10)
    assert {c: len(p) for c, p in found.items()} == {c: len(p) for c, p in plain.items()}
    assert all(len(set(p)) == len(p) and not any((c, x) in past for x in p) for c, p in found.items())
    hits = [sum((c, x) in later for c, p in lists.items() for x in p) for lists in (found, plain)]
    assert hits[0] >= 0.7 * hits[1] - 5 and found != plain


def test_small_catalogues_in_blocks(spark, monkeypatch):
    """Made-up purchases of four products; only what was sold by the cut-off counts."""
    monkeypatch.setattr(recommendations, "BLOCK", 2)
    day = dt.date(2022, 5, 1)
    sales = [("1", "A"), ("1", "B"), ("2", "A"), ("2", "C"), ("3", "D"), ("3", "A"), ("3", "B"), ("3", "C"), ("UNKNOWN", "Z")]
    rows = [(day, c, p, f"i{c}", 1, 1, 1) for c, p in sales] + [(day + dt.timedelta(9), "4", "E", "i4", 1, 1, 1)]
    fact = spark.createDataFrame(rows, "date_key date, customer_id string, product_id string, invoice_no string, quantity long, unit_price long, line_revenue long")
    star = Star(stg=fact, dim_customer=fact, dim_product=fact, dim_date=fact, fact=fact)
    found = {(r.customer_id, r.product_id) for r in recommendations.customer_recommendations(star, cutoff=day).collect()}
    assert found == {("1", "C"), ("1", "D"), ("2", "B"), ("2", "D")}
    assert recommendations.customer_recommendations(star, cutoff=dt.date(2020, 1, 1)).count() == 0
