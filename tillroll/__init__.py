"""tillroll: invoice-line analytics on Apache Spark.

Loads raw invoice exports (CSV feeds, workbooks, parquet snapshots), cleans and
types them, models them as a star schema stored in Parquet, and answers the
revenue, customer, basket, cohort and data-quality questions of a retail
analytics team as lazy Spark DataFrames.
"""

from tillroll.model import Slice, Star

__all__ = ["Slice", "Star"]
