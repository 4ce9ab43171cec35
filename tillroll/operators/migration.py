"""How customers move between RFM codes from month to month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import round_money
from tillroll.functions.ranking import prefix_sums
from tillroll.model import Star
from tillroll.operators.revenue import fact_month

MEASURES = ("last_day", "frequency", "monetary")


def monthly_states(star: Star) -> DataFrame:
    """(ym, customer_id, last_day, frequency, monetary): every customer as known at
    each month's end, from their first month on.

    Lines are reduced to active customer-months first. A state is carried
    forward to the months in which nothing changes, so history is read once, not
    once a month.
    """
    orders = star.fact.groupBy("customer_id", "invoice_no", fact_month(star).alias("ym")).agg(
        F.max("date_key").alias("last_day"), F.sum("line_revenue").alias("spend"))
    first = F.min("ym").over(Window.partitionBy("customer_id", "invoice_no"))
    active = orders.withColumn("is_new", (F.col("ym") == first).cast("long")).groupBy("customer_id", "ym").agg(
        F.max("last_day").alias("last_day"), F.sum("is_new").alias("invoices"), F.sum("spend").alias("spend"))
    months = [r.ym for r in star.fact.select(fact_month(star).alias("ym")).distinct().orderBy("ym").collect()]
    all_months = F.array(*map(F.lit, months)).cast("array<string>")
    so_far = Window.partitionBy("customer_id").orderBy("ym")
    known = active.select(
        "customer_id", "ym", F.max("last_day").over(so_far).alias("last_day"), F.sum("invoices").over(so_far).alias("frequency"),
        round_money(F.sum("spend").over(so_far)).alias("monetary"), F.lead("ym").over(so_far).alias("until"))
    held = F.filter(all_months, lambda m: (m >= F.col("ym")) & (F.col("until").isNull() | (m < F.col("until"))))
    return known.select(F.explode(held).alias("month"), "customer_id", *MEASURES).withColumnRenamed("month", "ym")


def _cuts(states: DataFrame, measure: str) -> DataFrame:
    """For each month the smallest value of ``measure`` that earns each score: at most five rows' worth a month."""
    counts = states.groupBy("ym", measure).agg(F.count("*").alias("_n"))
    ranked = prefix_sums(counts, [F.asc("ym"), F.asc(measure)], {"_cum": F.col("_n")})
    months = ranked.groupBy("ym").agg(F.sum("_n").alias("_size"), F.max("_cum").alias("_last"))
    worse = F.col("_cum") - F.col("_n") - (F.col("_last") - F.col("_size"))
    scored = ranked.join(F.broadcast(months), "ym").withColumn("score", (F.floor(worse * 5 / F.col("_size")) + 1).cast("int"))
    least = scored.groupBy("ym", "score").agg(F.min(measure).alias("least"))
    return least.groupBy("ym").agg(F.collect_list(F.struct("score", "least")).alias(f"{measure}_cuts"))


def _score(measure: str) -> Column:
    reached = F.filter(f"{measure}_cuts", lambda cut: cut["least"] <= F.col(measure))
    return F.array_max(F.transform(reached, lambda cut: cut["score"]))


def rfm_migration(states: DataFrame) -> DataFrame:
    """Customers per month, code of the month before (``new`` in their first
    month) and code, from :func:`monthly_states` (stored, as it is read often).

    Each month is scored by itself: 1 + the fifths of all customers that are
    strictly worse. Scores come from a few cut values a month, so that no join
    gathers the many customers with equal values.
    """
    scored = states
    for measure in MEASURES:
        scored = scored.join(F.broadcast(_cuts(states, measure)), "ym")
    codes = scored.select("ym", "customer_id", F.concat_ws("", *map(_score, MEASURES)).alias("to_code"))
    before = F.lag("to_code").over(Window.partitionBy("customer_id").orderBy("ym"))
    return (codes.withColumn("from_code", F.coalesce(before, F.lit("new"))).groupBy(F.col("ym").alias("year_month"), "from_code", "to_code")
            .agg(F.count("*").alias("customers")).orderBy("year_month", "from_code", "to_code"))
