"""Toxicity classifier: FTRL-proximal logistic regression.

Features are a text's distinct hashed words, word beginnings, word pairs and
skip-pairs (the next word but one). Each weight learns at a rate of its own, and
the L1 penalty keeps weights of features that don't matter at exactly zero, so
the model that goes to the tasks stays small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import words as W
from tillroll.llm.sampling import labelled_sample

BITS = 20
#: Bytes of a word's beginning that make a feature, so that inflected words share one.
STEM = 5
#: A frequent feature whose shares of the toxic and of the other texts differ by no more than this is left out.
EQUAL = 0.1

_SKIP = np.uint64(0xA24BAED4963EE407)


def features(chunk: W.Chunk) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Kinds of features in turn: their buckets and their rows in the chunk."""
    found = W.words(chunk, W.LETTERS)
    hashes, n = found.hashes, len(found.hashes)
    if not n:
        return
    shift = np.uint64(64 - BITS)
    row_of = np.repeat(np.arange(len(found.rows) - 1), np.diff(found.rows))
    yield (hashes >> shift).astype(np.int32), row_of
    stems = np.zeros(n, np.uint64)
    alive, codes, limit = np.ones(n, bool), W.LETTERS, len(chunk.data)
    row_end = chunk.offsets[1:][row_of]
    for k in range(STEM):
        at = found.starts + k
        alive &= at < row_end
        code = codes[chunk.data[np.minimum(at, limit - 1)]]
        alive &= code != 0
        stems = stems * np.uint64(0x9E3779B97F4A7C15) + np.where(alive, code, np.uint64(0))
    stems = W.mix(stems)
    yield (stems[alive] >> shift).astype(np.int32), row_of[alive]
    for gap in (1, 2):
        same = np.flatnonzero(row_of[gap:] == row_of[:-gap]) if n > gap else np.empty(0, np.int64)
        pair = W.mix(hashes[same] * _SKIP * np.uint64(2 * gap + 1) + hashes[same + gap])
        yield (pair >> shift).astype(np.int32), row_of[same]


class Ftrl:
    """Logistic regression over binary features by follow-the-regularised-leader with L1 and L2 penalties."""

    def __init__(self, alpha: float = 3.0, beta: float = 1.0, l1: float = 6.0, l2: float = 0.0):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z, self.n = np.zeros(1 << BITS), np.zeros(1 << BITS)
        self.bias = 0.0

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z = self.z[at]
        rate = (self.beta + np.sqrt(self.n[at])) / self.alpha + self.l2
        return np.where(np.abs(z) <= self.l1, 0.0, (np.sign(z) * self.l1 - z) / rate)

    def learn(self, at: np.ndarray, label: int) -> None:
        w = self.weights(at)
        error = 1 / (1 + np.exp(-np.clip(w.sum() + self.bias, -30, 30))) - label
        n = self.n[at]
        self.n[at] = n + error * error
        self.z[at] += error - (np.sqrt(n + error * error) - np.sqrt(n)) / self.alpha * w
        self.bias -= 0.02 * error


def fit(rows: list[tuple[int, np.ndarray]], epochs: int = 4) -> tuple[np.ndarray, np.ndarray, float]:
    """Buckets with a weight, their weights, and the bias, from (label, distinct buckets) rows.

    Features of a single text tell the classes apart by chance only, and so do those of over a fifth of
    all texts whose shares of both classes are within EQUAL.
    """
    texts, seen = np.zeros(2), np.zeros((2, 1 << BITS))
    for label, buckets in rows:
        texts[label] += 1
        seen[label, buckets] += 1
    clean, toxic = seen / np.maximum(texts, 1)[:, None]
    total = seen.sum(axis=0)
    telling = (total >= 2) & ((total <= 0.2 * len(rows)) | (np.abs(toxic - clean) > EQUAL))
    rows = [(label, buckets[telling[buckets]]) for label, buckets in rows]
    model, rng = Ftrl(), np.random.default_rng(3)
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            model.learn(rows[i][1], rows[i][0])
    weights = model.weights()
    kept = np.flatnonzero(weights)
    return kept.astype(np.int32), weights[kept].astype(np.float32), model.bias


def distinct_features(column: pa.Array) -> list[np.ndarray]:
    """The sorted distinct buckets of every text."""
    out = []
    for row in range(len(column)):
        found = [b for chunk in W.chunks(column.slice(row, 1)) for b, _ in features(chunk)]
        out.append(np.unique(np.concatenate(found)) if found else np.empty(0, np.int32))
    return out


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", max_rows: int = 8000) -> tuple[np.ndarray, np.ndarray, float]:
    """A model from at most max_rows labelled documents, whole texts each."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array(distinct_features(batch["text"]), pa.list_(pa.int32()))
            yield pa.record_batch([batch["doc_id"], batch["label"], found], ["doc_id", "label", "buckets"])

    sample = labelled_sample(docs, labels, label, max_rows).select("doc_id", "label", "text")
    found = sample.mapInArrow(gather, "doc_id long, label int, buckets array<int>").orderBy("doc_id").toArrow()
    return fit(list(zip(found["label"].to_pylist(), [x.values.to_numpy() for x in found["buckets"]], strict=True)))


def text_scores(column: pa.Array, table: np.ndarray, bias: float) -> np.ndarray:
    """The chance of toxicity of every text of an Arrow column. table: a weight for each bucket."""
    scores = []
    for chunk in W.chunks(column):
        rows = len(chunk.offsets) - 1
        hits = []
        for buckets, row_of in features(chunk):
            weighted = np.flatnonzero(table[buckets])
            hits.append(row_of[weighted] << BITS | buckets[weighted])
        distinct = np.unique(np.concatenate(hits)) if hits else np.empty(0, np.int64)
        total = np.bincount(distinct >> BITS, table[distinct & (1 << BITS) - 1], rows)
        scores.append(1 / (1 + np.exp(-np.clip(total + bias, -30, 30))))
    return np.concatenate(scores) if scores else np.empty(0)


def score(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, float], threshold: float = 0.7) -> DataFrame:
    """(doc_id, score, predicted) for every row of docs (doc_id, text).

    NULL texts and texts without letters have no features and get the model's bias as their score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets, weights, bias = shared.value
        table = np.zeros(1 << BITS, np.float32)
        table[buckets] = weights
        for batch in batches:
            scores = text_scores(batch["text"], table, bias)
            predicted = (scores >= threshold).astype(np.int32)
            yield pa.record_batch([batch["doc_id"], pa.array(scores), pa.array(predicted)], ["doc_id", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(apply, "doc_id long, score double, predicted int")
