"""Language identification by unigram pieces, summed over all segmentations.

A fixed public vocabulary of byte pieces gives the units; each language has its
own piece probabilities, learned by expectation maximisation from labelled
texts. The chance of a word in a language is the sum over every way to cut it into
pieces, found by a forward pass over its bytes; a text's log likelihood is the sum
over its words. All distinct words of a batch go through the pass together.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm import words as W
from tillroll.llm.bpe import MULTILINGUAL_RANKS, read_ranks

#: Pieces longer than this are left out; longer words are scored in parts of WORD bytes.
PIECE = 8
WORD = 24
SLOTS = 1 << 20
UNKNOWN = "und"
#: Parts of a language that the training texts are first picked from.
PARTS = 64

_STEP = np.uint64(0x9E3779B97F4A7C15)


class Pieces(NamedTuple):
    """The vocabulary as an open hash table: slot to piece number + 1, and each piece's hash."""

    slots: np.ndarray
    hashes: np.ndarray


class Model(NamedTuple):
    languages: list[str]
    pieces: Pieces
    chances: np.ndarray  # by piece number + 1 and language; row 0 is no piece


def piece_table(tokens: list[bytes]) -> Pieces:
    """Lower-case pieces of up to PIECE bytes, and every single byte."""
    kept = sorted({bytes([b]) for b in range(256)} | {t.lower() for t in tokens if len(t) <= PIECE})
    slots, hashes = np.zeros(SLOTS, np.int32), np.zeros(len(kept) + 1, np.uint64)
    for number, token in enumerate(kept, 1):
        h = np.uint64(0)
        with np.errstate(over="ignore"):
            for byte in token:
                h = h * _STEP + np.uint64(byte + 1)
        hashes[number] = h
        slot = int(W.mix(np.array([h]))[0]) % SLOTS
        while slots[slot]:
            slot = (slot + 1) % SLOTS
        slots[slot] = number
    return Pieces(slots, hashes)


def _number_of(hashes: np.ndarray, pieces: Pieces) -> np.ndarray:
    """The number of the piece with each hash, 0 if there is none."""
    slot = (W.mix(hashes) & np.uint64(SLOTS - 1)).astype(np.int64)
    number = pieces.slots[slot]
    wrong = np.flatnonzero((number != 0) & (pieces.hashes[number] != hashes))
    while len(wrong):
        slot[wrong] = (slot[wrong] + 1) % SLOTS
        number[wrong] = pieces.slots[slot[wrong]]
        wrong = wrong[(number[wrong] != 0) & (pieces.hashes[number[wrong]] != hashes[wrong])]
    return number


def segments(letters: np.ndarray, pieces: Pieces) -> dict[tuple[int, int], np.ndarray]:
    """The piece at (start, end) of every word. letters: equally long words, one a row."""
    found = {}
    for begin in range(letters.shape[1]):
        h = np.zeros(len(letters), np.uint64)
        for end in range(begin + 1, min(begin + PIECE, letters.shape[1]) + 1):
            h = h * _STEP + (letters[:, end - 1].astype(np.uint64) + np.uint64(1))
            found[begin, end] = _number_of(h, pieces)
    return found


def forward(found: dict[tuple[int, int], np.ndarray], length: int, chances: np.ndarray) -> list[np.ndarray]:
    """For each position, the summed chance of all segmentations up to it, by word and language."""
    n = len(next(iter(found.values())))
    sums = [np.ones((n, chances.shape[1]))]
    for end in range(1, length + 1):
        total = np.zeros_like(sums[0])
        for begin in range(max(0, end - PIECE), end):
            total += sums[begin] * chances[found[begin, end]]
        sums.append(total)
    return sums


def _spelled(chunk: W.Chunk, starts: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Words cut to parts of up to WORD bytes, by length: the length, which words, and their lower-case letters.

    A word's first part begins with a space, as in the vocabulary.
    """
    lower = chunk.data.copy()
    upper = (lower >= 65) & (lower <= 90)
    lower[upper] += 32
    stops = np.flatnonzero(W.LETTERS[chunk.data] == 0)
    stops = np.union1d(stops, chunk.offsets[1:])
    sizes = stops[np.searchsorted(stops, starts, "right")] - starts
    which, at, lead = np.arange(len(starts)), starts, True
    while len(which):
        part = np.minimum(sizes, WORD)
        for length in np.unique(part):
            rows = np.flatnonzero(part == length)
            letters = lower[at[rows, None] + np.arange(length)]
            if lead:
                letters = np.concatenate((np.full((len(rows), 1), 32, np.uint8), letters), axis=1)
            yield letters.shape[1], which[rows], letters
        more = sizes > WORD
        which, at, sizes, lead = which[more], at[more] + WORD, sizes[more] - WORD, False


def word_scores(chunk: W.Chunk, starts: np.ndarray, model: Model) -> np.ndarray:
    """Log likelihood of the words at `starts`, by word and language."""
    scores = np.zeros((len(starts), len(model.languages)))
    for length, which, letters in _spelled(chunk, starts):
        scores[which] += np.log(np.maximum(forward(segments(letters, model.pieces), length, model.chances)[-1], 1e-300))
    return scores


def text_scores(column: pa.Array, model: Model) -> np.ndarray:
    """Log likelihood of every text of an Arrow column, by text and language."""
    out = []
    for chunk in W.chunks(column):
        found = W.words(chunk, W.LETTERS)
        if not len(found.hashes):
            out.append(np.zeros((len(chunk.offsets) - 1, len(model.languages))))
            continue
        _, at, which = np.unique(found.hashes, return_index=True, return_inverse=True)
        sums = np.cumsum(word_scores(chunk, found.starts[at], model)[which], axis=0)
        sums = np.concatenate((np.zeros((1, sums.shape[1])), sums))
        out.append(sums[found.rows[1:]] - sums[found.rows[:-1]])
    return np.concatenate(out) if out else np.empty((0, len(model.languages)))


def fit(texts: list[str], languages: list[str], pieces: Pieces, rounds: int = 4) -> Model:
    """Learns each language's piece probabilities from labelled texts by expectation maximisation."""
    names = sorted(set(languages))
    number = np.array([names.index(x) for x in languages])
    by_length: dict[int, list[tuple[dict, np.ndarray]]] = {}
    row = 0
    for chunk in W.chunks(pa.array(texts, pa.string())):
        found = W.words(chunk, W.LETTERS)
        rows = len(chunk.offsets) - 1
        spoken = np.repeat(number[row : row + rows], np.diff(found.rows))
        row += rows
        if not len(spoken):
            continue
        _, at, which = np.unique(found.hashes, return_index=True, return_inverse=True)
        counts = np.zeros((len(at), len(names)))
        np.add.at(counts, (which, spoken), 1)
        for length, rows_of, letters in _spelled(chunk, found.starts[at]):
            by_length.setdefault(length, []).append((segments(letters, pieces), counts[rows_of]))
    chances = np.full((len(pieces.hashes), len(names)), 1 / len(pieces.hashes))
    chances[0] = 0
    for _ in range(rounds):
        expected = np.full_like(chances, 0.01)
        for length, group in by_length.items():
            for found, counts in group:
                before = forward(found, length, chances)
                after = [np.zeros_like(before[0]) for _ in range(length)] + [counts / np.maximum(before[-1], 1e-300)]
                for begin in range(length - 1, -1, -1):
                    for end in range(begin + 1, min(begin + PIECE, length) + 1):
                        part = chances[found[begin, end]] * after[end]
                        after[begin] += part
                        used = part * before[begin]
                        for k in range(len(names)):
                            expected[:, k] += np.bincount(found[begin, end], used[:, k], len(expected))
        expected[0] = 0
        chances = expected / expected.sum(axis=0)
    return Model(names, pieces, chances)


def train(docs: DataFrame, ranks_path: str | None = None, max_rows: int = 400) -> Model | None:
    """A model from at most max_rows texts of each language of docs (doc_id, text, lang), picked by a hash of the id.

    Rows without text or language take no part; without any other row there is no model.
    """
    vocabulary = read_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS))
    ids = docs.where("text is not null and lang is not null").select("doc_id", "lang")
    # First within parts of a language: no task sorts all rows of a common one.
    first = lambda rows, *keys: (
        rows.withColumn("place", F.row_number().over(Window.partitionBy(*keys).orderBy("hash", "doc_id"))).where(F.col("place") <= max_rows)
    )
    hashed = ids.select("doc_id", "lang", F.xxhash64("doc_id").alias("hash"), F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).alias("part"))
    picked = first(first(hashed, "lang", "part"), "lang").select("doc_id")
    sample = docs.select("doc_id", "text", "lang").where("lang is not null").join(F.broadcast(picked), "doc_id")
    found = sample.orderBy("doc_id").toArrow()
    if not len(found):
        return None
    return fit(found["text"].to_pylist(), found["lang"].to_pylist(), piece_table(list(vocabulary)))


def identify(docs: DataFrame, model: Model | None) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of docs (doc_id, text).

    score is the language's share of the likelihood over all languages, from 0 to 1. A NULL text or one
    without any letter is `und` with score 0, and so is every text if there is no model.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            if model is None:
                names, best = np.full(len(batch), UNKNOWN, object), np.zeros(len(batch))
            else:
                logs = text_scores(batch["text"], model)
                chance = np.exp(logs - logs.max(axis=1, keepdims=True))
                best = chance.max(axis=1) / chance.sum(axis=1)
                names = np.array(model.languages, object)[logs.argmax(axis=1)]
                lettered = pc.fill_null(pc.match_substring_regex(batch["text"], r"\p{L}"), False).to_numpy(zero_copy_only=False)
                names[~lettered], best[~lettered] = UNKNOWN, 0.0
            yield pa.record_batch([batch["doc_id"], pa.array(names, pa.string()), pa.array(best)], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(apply, "doc_id long, lang_pred string, score double")
