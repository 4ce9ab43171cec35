"""Tracing products through the stored fact to complete invoices.

The fact is clustered by month, day and customer, which doesn't help to find a product
or an invoice. Two small tables beside it do: the invoices of each product, and the
months of each invoice, both sorted by what they are searched by. A trace reads the
first for the products, the second for their invoices, and then only those months of
the fact; within them, Bloom filters skip row groups when few invoices are wanted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.model import FACT_COLUMNS
from tillroll.operators.star import FACT_INVOICE_LINE_SQL
from tillroll.plans.storage import write_table

# Parquet compares a filter's values one by one with its Bloom filters up to this number.
FEW_INVOICES = 10


def write_invoice_index(fact: DataFrame, path: str) -> None:
    """Write both index tables of a month-partitioned fact under ``path``."""
    rows = fact.select("product_id", "invoice_no", "year_month")
    for name, keys in (("products", ["product_id", "invoice_no"]), ("invoices", ["invoice_no", "year_month"])):
        table = rows.select(*keys).distinct().repartitionByRange(*keys).sortWithinPartitions(*keys)
        write_table(table, f"{path}/{name}", options={f"parquet.bloom.filter.enabled#{keys[0]}": "true",
                                                      "parquet.bloom.filter.adaptive.enabled": "true"})


def trace_product_invoices(spark: SparkSession, fact: DataFrame, index: str, product_ids: Sequence[str]) -> DataFrame:
    """Every fact row of the invoices that carry one of ``product_ids`` (exact
    codes), with ``is_listed`` for the rows of those products themselves.

    ``fact`` is the stored fact that the index was written for. Repeated rows are
    kept. Unknown codes add nothing, and without codes there are no rows.
    """
    listed = list(dict.fromkeys(product_ids))
    invoices = (spark.read.parquet(f"{index}/products").where(F.col("product_id").isin(listed))
                .select("invoice_no").distinct())
    first = [r.invoice_no for r in invoices.limit(FEW_INVOICES + 1).collect()]
    months = spark.read.parquet(f"{index}/invoices")
    if len(first) <= FEW_INVOICES:
        months = [r.year_month for r in months.where(F.col("invoice_no").isin(first)).select("year_month").distinct().collect()]
        rows = fact.where(F.col("year_month").isin(months) & F.col("invoice_no").isin(first))
    else:
        rows = fact.join(months.join(invoices, "invoice_no", "left_semi"), ["year_month", "invoice_no"], "left_semi")
    return rows.select(*FACT_COLUMNS, F.col("product_id").isin(listed).alias("is_listed"))


# The trace of one product in DuckDB SQL over the feed tables, for the tests.
TRACE_PRODUCT_INVOICES_SQL = f"""
WITH fact AS ({FACT_INVOICE_LINE_SQL})
SELECT *, product_id = 'POST' AS is_listed FROM fact
WHERE invoice_no IN (SELECT invoice_no FROM fact WHERE product_id = 'POST')
"""
