"""Joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hot_keys(df: DataFrame, key: str, partitions: int) -> DataFrame:
    """Keys holding more than 1 / (2 * partitions) of the rows. There can be at
    most 2 * partitions of them, so the result is small by construction and
    safe to broadcast. Counting uses partial aggregation: one row per key per
    task crosses the shuffle."""
    total = df.agg(F.count("*")).scalar()
    return (df.groupBy(key).agg(F.count("*").alias("_rows"))
            .where(F.col("_rows") * F.lit(2 * partitions) > total)
            .select(key, F.lit(True).alias("_hot")))


def salted_join(big: DataFrame, small: DataFrame, key: str, salts: int | None = None) -> DataFrame:
    """Inner join of ``big`` and ``small`` on ``key`` in which the rows of each
    hot key of ``big`` are spread over ``salts`` buckets and that key's rows of
    ``small`` are copied into every bucket. Each pair of rows still meets
    exactly once, and no task receives a hot key's rows whole."""
    spark = big.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    salts = salts or n
    hot = F.broadcast(hot_keys(big, key, n))
    big_salted = (big.join(hot, key, "left")
                  .withColumn("_salt", F.when(F.col("_hot"), F.pmod(F.xxhash64(*big.columns), F.lit(salts)))
                              .otherwise(F.lit(0)).cast("int"))
                  .drop("_hot"))
    small_salted = (small.join(hot, key, "left")
                    .withColumn("_salt", F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1)))
                                                   .otherwise(F.array(F.lit(0)))))
                    .drop("_hot"))
    return big_salted.join(small_salted, [key, "_salt"]).drop("_salt")
