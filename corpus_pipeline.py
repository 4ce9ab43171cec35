"""Prepares a document corpus for training a language model.

Each stage takes (spark, docs, data_dir) and works on all documents that the stage
before it kept: texts without a language go, one document of each group of near
copies stays, documents that hold benchmark items go, personal data is replaced by
pseudonyms, and the rest is encoded to token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import bpe, decontamination, language, near_duplicates, pii
from tillroll.llm.tables import BATCH_ROWS, BATCH_SETTING, stored


def _without(docs: DataFrame, rejected: DataFrame, name: str) -> DataFrame:
    """docs without the rejected doc_ids."""
    return docs.join(stored(rejected.select("doc_id").distinct(), name), "doc_id", "left_anti").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops texts in no language: NULL and empty ones, and those without a letter."""
    model = language.train(docs)
    if model is None:  # no document has a label to learn from
        rejected = docs.where(F.col("text").isNull() | ~F.col("text").rlike(r"\p{L}"))
    else:
        rejected = language.identify(docs, model).where(F.col("lang_pred") == language.UNKNOWN)
    return _without(docs, rejected, "no-language")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies (0.8 of five-word shingles)."""
    groups = near_duplicates.similar_groups(docs, size=5, percent=80)
    return _without(docs, groups.where("doc_id <> component_id"), "near-copies")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return _without(docs, decontamination.find_items(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")), "leaks")


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces personal data by pseudonyms and updates the length of the text."""
    hidden = pii.pseudonymise(docs)
    return hidden.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else hidden


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """(doc_id, ids): every text as token ids.

    The caller writes the result, so the session goes on sending BATCH_ROWS rows at a time to Python.
    """
    spark.conf.set(BATCH_SETTING, str(BATCH_ROWS))
    return bpe.encode_texts(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", hide_personal_data),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents in data_dir, each stage's result written before the next begins."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
