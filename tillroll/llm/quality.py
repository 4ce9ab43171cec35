"""Quality classifier: supervised subword embeddings.

Every word and every run of 3 or 4 bytes inside a word is hashed to a bucket
with a learned vector. A text's vector is the mean over its features; a softmax
over it gives the class probabilities. Vectors and output weights are trained
together by stochastic gradient descent on a bounded labelled sample. As the mean
is linear, scoring needs one number per bucket: its vector's share of the
difference between the two classes' outputs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import words as W
from tillroll.llm.sampling import labelled_sample

BUCKETS = 1 << 16
GRAMS = (3, 4)
DIMENSIONS = 12
#: The bucket of a word that repeats the word before it.
REPEATED = 0

_BYTES = np.random.default_rng(7).integers(1, 2**32, 256, dtype=np.uint32)


class Model(NamedTuple):
    """weights: what each bucket adds to the log odds, before the mean; bias: the log odds of an empty text."""

    weights: np.ndarray
    bias: float


def features(chunk: W.Chunk) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Kinds of features in turn: the bucket of each, and the position in the text's bytes where it starts."""
    found = W.words(chunk, W.EXACT)
    if not len(found.hashes):
        return
    buckets = (found.hashes % np.uint64(BUCKETS - 1)).astype(np.int32) + 1
    yield buckets, found.starts
    first = np.zeros(len(buckets) + 1, bool)
    first[found.rows] = True
    again = np.flatnonzero((found.hashes[1:] == found.hashes[:-1]) & ~first[1:-1]) + 1
    yield np.full(len(again), REPEATED, np.int32), found.starts[again]
    inside = W.EXACT[chunk.data] != 0
    row_ends = np.zeros(len(inside) + 1, bool)
    row_ends[chunk.offsets] = True
    codes = _BYTES[chunk.data]
    for size in GRAMS:
        n = len(codes) - size + 1
        if n <= 0:
            continue
        whole, gram = inside[:n].copy(), codes[:n] * np.uint32(size)
        for k in range(1, size):
            whole &= inside[k : n + k]
            whole &= ~row_ends[k : n + k]
            gram = gram * np.uint32(0x01000193) + codes[k : n + k]
        at = np.flatnonzero(whole)
        gram = gram[at]
        gram ^= gram >> np.uint32(15)
        gram *= np.uint32(0x2C1B3C6D)
        yield (gram >> np.uint32(16)).astype(np.int32) % (BUCKETS - 1) + 1, at


def text_scores(column: pa.Array, model: Model) -> np.ndarray:
    """The probability of class 1 for each text of an Arrow column; NULL and blank texts get the bias alone."""
    scores = []
    for chunk in W.chunks(column):
        rows = len(chunk.offsets) - 1
        total, count = np.zeros(rows), np.zeros(rows)
        for buckets, at in features(chunk):
            ends = np.searchsorted(at, chunk.offsets)
            sums = np.concatenate(([0.0], np.cumsum(model.weights[buckets])))
            total += sums[ends[1:]] - sums[ends[:-1]]
            count += np.diff(ends)
        scores.append(1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + model.bias, -30, 30))))
    return np.concatenate(scores) if scores else np.empty(0)


def feature_counts(sample: DataFrame) -> DataFrame:
    """(doc_id, label, buckets, counts) for every sampled text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_buckets, all_counts = [], []
            for row in range(len(batch)):
                found = [b for chunk in W.chunks(batch["text"].slice(row, 1)) for b, _ in features(chunk)]
                buckets, counts = np.unique(np.concatenate(found or [np.empty(0, np.int32)]), return_counts=True)
                all_buckets.append(buckets)
                all_counts.append(counts.astype(np.int32))
            ints = pa.list_(pa.int32())
            yield pa.record_batch(
                [batch["doc_id"], batch["label"], pa.array(all_buckets, ints), pa.array(all_counts, ints)],
                ["doc_id", "label", "buckets", "counts"],
            )

    return sample.select("doc_id", "label", "text").mapInArrow(
        count, "doc_id long, label int, buckets array<int>, counts array<int>"
    )


def fit(rows: list[tuple[int, np.ndarray, np.ndarray]], epochs: int = 6, rate: float = 0.5) -> Model:
    """Trains on (label, buckets, counts) rows. Without rows of both classes every text scores their share."""
    labels = np.array([label for label, _, _ in rows])
    if len(set(labels)) < 2:
        share = np.clip(labels.mean() if len(labels) else 0.5, 0.001, 0.999)
        return Model(np.zeros(BUCKETS), float(np.log(share / (1 - share))))
    rng = np.random.default_rng(1)
    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS))
    output, bias = np.zeros((DIMENSIONS, 2)), np.zeros(2)
    steps, step = epochs * len(rows), 0
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            label, buckets, counts = rows[i]
            now = rate * (1 - step / steps)
            step += 1
            share = counts / max(1, counts.sum())
            hidden = share @ vectors[buckets]
            raw = hidden @ output + bias
            error = np.exp(raw - raw.max())
            error /= error.sum()
            error[label] -= 1
            back = output @ error
            output -= now * np.outer(hidden, error)
            bias -= now * error
            vectors[buckets] -= now * len(buckets) ** 0.5 * np.outer(share, back)
    return Model(vectors @ (output[:, 1] - output[:, 0]), float(bias[1] - bias[0]))


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = 2500) -> Model:
    """A model from at most max_rows labelled documents, whole texts each."""
    found = feature_counts(labelled_sample(docs, labels, label, max_rows)).orderBy("doc_id").toArrow()
    as_arrays = lambda name: [x.values.to_numpy() for x in found[name]]
    return fit(list(zip(found["label"].to_pylist(), as_arrays("buckets"), as_arrays("counts"), strict=True)))


def score(docs: DataFrame, model: Model, threshold: float = 0.3) -> DataFrame:
    """(doc_id, score, predicted) for every row of docs (doc_id, text); score is the chance of class 1.

    NULL and blank texts have no features and get the model's bias as their score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = text_scores(batch["text"], shared.value)
            predicted = (scores >= threshold).astype(np.int32)
            yield pa.record_batch([batch["doc_id"], pa.array(scores), pa.array(predicted)], ["doc_id", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(apply, "doc_id long, score double, predicted int")
