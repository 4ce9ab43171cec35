"""Corpus jobs by name: each takes (spark, data_dir) and reads the Parquet tables in that folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (bpe, collocations, decontamination, language, near_duplicates, neighbours, pages, pii, quality, ranked_search,
                          repeated_passages, simhash, toxicity)
from tillroll.llm.sampling import fold
from tillroll.llm.tables import stored


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, and digests of their ids and of the text decoded from them."""
    return bpe.round_trip_digests(_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, by a model that a fifth of the labels is held out from."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = fold(F.col("doc_id"), 5) == 0
    scored = quality.score(docs, quality.train(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, by a model that a third of the labels is held out from."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = fold(F.col("doc_id"), 3) == 1
    scored = toxicity.score(docs, toxicity.train(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that links of at least 0.9 similarity in three-word shingles connect."""
    return near_duplicates.similar_groups(_table(spark, data_dir, "documents"), size=3, percent=90)


def unrepeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 35 words that occur more than once."""
    kept = repeated_passages.keep_unrepeated(_table(spark, data_dir, "documents"), size=35)
    return kept.select("doc_id", "n_words", "n_removed", "kept_sha256")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the share of it that they hold."""
    return decontamination.find_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal data replaced by pseudonyms under a key drawn for this call."""
    return pii.pseudonymise(_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every vector whose id is divisible by 100."""
    vectors = _table(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model that a quarter of the documents is held out from."""
    docs = _table(spark, data_dir, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    found = language.identify(docs, language.train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    found = _table(spark, data_dir, "pages")
    return pages.extract(found, stored(pages.induce_wrappers(found), "wrappers"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two and three words of each language."""
    return collocations.collocations(_table(spark, data_dir, "documents"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    return ranked_search.search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def similar_fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, and groups of those that differ in at most four bits."""
    return simhash.similar_fingerprints(_table(spark, data_dir, "documents"))
