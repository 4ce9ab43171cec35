"""Folds and labelled samples shared by the trained classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The row's fold, from 0 to folds - 1: crc32 of the id as text, modulo folds."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """(doc_id, text, label) of up to max_rows labelled documents, picked by a hash of the id.

    Rows without a label take no part. The bound keeps what a trainer on the driver holds small.
    """
    picked = (
        labels.where(F.col(label).isNotNull())
        .select(F.col("doc_id").cast("long"), F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return docs.select(F.col("doc_id").cast("long"), "text").join(picked, "doc_id")
