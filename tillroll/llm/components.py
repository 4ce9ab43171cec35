"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import shuffled, stored


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Connects each node's neighbours to the smallest node among them: the larger ones, or the smaller ones and itself."""
    both = edges.union(edges.select("b", "a")).toDF("a", "b") if large else edges
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    joined = both.join(shuffled(least), "a")
    if large:
        out = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        out = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", "least"))
    return out.where("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(id, component) for every node of edges (a, b) except those that are the smallest of their component.

    Alternates large-star and small-star steps until every node hangs on its component's smallest
    node. Each step is written to the shared folder; no neighbourhood is gathered in one place.
    """
    now = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "edges")
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return now.toDF("id", "component")
        before = state
        now = stored(_star(_star(now, large=True), large=False), "edges")
