"""The best rows of each group, without gathering a large group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Each group is first ranked in this many parts.
SALTS = 64


def top(df: DataFrame, by: str, order: list[Column], k: int) -> DataFrame:
    """The first k rows of each value of `by`, with their `rank` from 1; order should leave no ties.

    At most SALTS * k rows of a group meet in one task.
    """
    part = Window.partitionBy(by, F.pmod(F.xxhash64(*df.columns), F.lit(SALTS))).orderBy(*order)
    whole = Window.partitionBy(by).orderBy(*order)
    first = df.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= k)
    return first.withColumn("rank", F.row_number().over(whole)).where(F.col("rank") <= k)
