"""Removes passages that occur more than once in a corpus.

A passage is a window of `size` words. Every window is represented by the
smallest hash among its GRAM-word runs, so equal windows have equal
representatives. Stretches of text with a representative that occurs once can't
repeat and are dropped early. The others are sent to the shard of their
representative, where an FM-index over the stretches finds, by backward search,
the windows that occur elsewhere.

Each task settles equal stretches among its own texts first and sends one of them
as a witness, so a passage with many copies reaches a shard a few times only. For
the most frequent representatives, single windows are compared by digest instead,
which spreads them over all shards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import words as W
from tillroll.llm.fm_index import FmIndex
from tillroll.llm.members import Members
from tillroll.llm.tables import stored

GRAM = 8
#: A representative with more occurrences is compared by window digests.
FREQUENT = 2000
#: Words in one index.
INDEX_WORDS = 1 << 20


def representatives(found: W.Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of neighbouring windows with one representative: its hash, the first window, the last window."""
    runs = W.joined(found.hashes, GRAM)
    count = len(found.hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64), *(np.empty(0, np.int64),) * 2
    best, width, span = np.arange(len(runs)), 1, size - GRAM + 1
    while width < span:
        step = min(width, span - width)
        left, right = best[: len(best) - step], best[step:]
        best, width = np.where(runs[right] < runs[left], right, left), width + step
    row = np.searchsorted(found.rows, np.arange(count), "right")
    inside = np.flatnonzero(np.arange(count) + size <= found.rows[row])
    if not len(inside):
        return np.empty(0, np.uint64), *(np.empty(0, np.int64),) * 2
    best = best[inside]
    new = np.concatenate(([True], (best[1:] != best[:-1]) | (inside[1:] != inside[:-1] + 1)))
    first = np.flatnonzero(new)
    last = np.concatenate((first[1:], [len(best)])) - 1
    return W.mix(runs[best[first]]), inside[first], inside[last]  # mixed, as the smallest of many hashes are small


def count_representatives(docs: DataFrame, size: int) -> DataFrame:
    """(hash, n): how many stretches of the corpus have each representative."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [representatives(W.words(c, W.EXACT), size)[0] for c in W.chunks(batch["text"])]
            hashes, counts = np.unique(np.concatenate([np.empty(0, np.uint64), *parts]), return_counts=True)
            yield pa.record_batch([pa.array(hashes.view(np.int64)), pa.array(counts.astype(np.int64))], ["hash", "n"])

    return docs.select("text").mapInArrow(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))


STRETCH = "shard long, doc_id long, at int, length int, words binary, settled boolean"


def stretches(docs: DataFrame, size: int, repeated: Members, frequent: Members) -> DataFrame:
    """Stretches that may repeat: shard, doc_id, first word, number of words, the words' codes.

    Settled rows are repeats found here already. Of each such repeat one row goes on as a witness,
    without a doc_id. Windows of frequent representatives are rows of their own, without words.
    """
    shared = docs.sparkSession.sparkContext.broadcast((repeated, frequent))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated, frequent = shared.value
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for chunk in W.chunks(batch["text"]):
                found = W.words(chunk, W.EXACT)
                hashes, first, last = representatives(found, size)
                kept = repeated.holds(hashes)
                hashes, first, last = hashes[kept], first[kept], last[kept]
                often = frequent.holds(hashes)
                windows = last - first + 1
                before = np.cumsum(windows[often]) - windows[often]
                single = np.repeat(first[often] - before, windows[often]) + np.arange(windows[often].sum())
                digests = W.joined(found.hashes, size)[single] if len(single) else np.empty(0, np.uint64)
                yield from _settled(ids, chunk, found, digests, digests, single, np.full(len(single), size), False)
                hashes, first, lengths = hashes[~often], first[~often], windows[~often] + size - 1
                yield from _settled(ids, chunk, found, hashes, _digests(found.hashes, first, lengths), first, lengths, True)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(send, STRETCH)


def _digests(hashes: np.ndarray, first: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A digest of each run of words."""
    out = lengths.astype(np.uint64)
    for k in range(int(lengths.max(initial=0))):
        more = np.flatnonzero(lengths > k)
        out[more] = W.mix(out[more] * np.uint64(0xD1342543DE82EF95) + hashes[first[more] + k])
    return out


def _settled(ids, chunk, found, shards, contents, first, lengths, with_words) -> Iterator[pa.RecordBatch]:
    """Rows for stretches of one chunk: equal contents once, and the ranges of words that repeat within the chunk."""
    if not len(first):
        return
    _, one, which, times = np.unique(contents, return_index=True, return_inverse=True, return_counts=True)
    row = np.searchsorted(found.rows, first, "right") - 1
    doc, at = ids[chunk.first_row + row], first - found.rows[row]

    def rows(which_rows, lengths, witness, words, settled) -> pa.RecordBatch:
        n = len(which_rows)
        key = doc[which_rows] if settled else shards[which_rows].view(np.int64)
        columns = [pa.array(key), pa.array(doc[which_rows], mask=witness), pa.array(at[which_rows].astype(np.int32)),
                   pa.array(lengths.astype(np.int32)), pa.array(words, pa.binary()), pa.array(np.full(n, settled))]
        return pa.record_batch(columns, ["shard", "doc_id", "at", "length", "words", "settled"])

    codes = (found.hashes >> np.uint64(32)).astype(np.uint32)
    words = [codes[first[i] : first[i] + lengths[i]].tobytes() if with_words else None for i in one]
    yield rows(one, lengths[one], times > 1, words, False)
    if len(again := np.flatnonzero(times[which] > 1)):
        ends = first[again] + lengths[again]
        new = np.concatenate(([True], (row[again[1:]] != row[again[:-1]]) | (first[again[1:]] > ends[:-1])))
        begin, last = np.flatnonzero(new), np.append(np.flatnonzero(new)[1:], len(again)) - 1
        yield rows(again[begin], ends[last] - first[again[begin]], np.zeros(len(begin), bool), [None] * len(begin), True)


def covered(texts: list[np.ndarray], size: int) -> list[tuple[int, int, int]]:
    """(text, first word, end) of the parts of distinct word sequences that windows found elsewhere among them cover.

    All texts are searched together, one symbol of each a step. A window is read from its end; where it
    stops being repeated, every window that holds the same words is skipped.
    """
    _, symbols = np.unique(np.concatenate(texts), return_inverse=True)
    lengths = np.array([len(t) for t in texts])
    begin = np.cumsum(lengths + 1) - lengths - 1
    whole = np.zeros(lengths.sum() + len(texts), np.int64)  # 0 stands between texts
    inside = np.ones(len(whole), bool)
    inside[begin + lengths] = False
    whole[inside] = symbols + 1
    index = FmIndex(whole, size)
    last = lengths - size
    window, upper = np.zeros(len(texts), np.int64), np.full(len(texts), -1)  # upper: the last window to try after a repeat, or -1
    at = window + size - 1
    low, high = np.zeros(len(texts), np.int64), np.full(len(texts), index.size)
    active, found = np.arange(len(texts)), []
    while len(active):
        low[active], high[active] = index.extend(whole[begin[active] + at[active]], low[active], high[active])
        trying = np.where(upper[active] >= 0, upper[active], window[active])
        unique, done = high[active] - low[active] < 2, at[active] == trying
        hit, miss = active[~unique & done], active[unique]
        at[active[~unique & ~done]] -= 1
        # A repeat. What lies between two repeats that overlap or touch is covered by them.
        far = upper[hit] >= 0
        start = np.where(far, upper[hit], window[hit])
        found.append(np.stack((hit, np.where(far, window[hit], start), start + size), axis=1))
        window[hit] = start
        upper[hit] = np.minimum(start + size, last[hit])
        # No repeat. After one, try the window before; otherwise, the first that leaves out the word reached.
        far = upper[miss] >= 0
        skipped = at[miss] + 1
        upper[miss[far]] -= 1
        window[miss[~far]] = skipped[~far]
        ended = np.concatenate((hit, miss))
        closed = ended[(upper[ended] >= 0) & (upper[ended] <= window[ended])]
        # All windows within reach of the last repeat are tried; go on behind it, if anything is left.
        window[closed] += size + 1
        upper[closed] = -1
        over = np.zeros(len(texts), bool)
        over[ended] = (upper[ended] < 0) & (window[ended] > last[ended])
        at[ended] = np.where(upper[ended] >= 0, upper[ended], window[ended]) + size - 1
        low[ended], high[ended] = 0, index.size
        active = active[~over[active]]
    return [tuple(map(int, x)) for x in np.concatenate(found)] if found else []


def find_repeats(sent: DataFrame, size: int) -> DataFrame:
    """(doc_id, begin, end) of repeated words, from stretches that meet all others of their shard.

    Words are compared by 32-bit codes: for a wrong match, all other words of a window must be equal
    and the codes of the one that differs must collide.
    """

    def settle(rows: list[tuple]) -> Iterator[tuple[int, int, int]]:
        by_content: dict[object, list[tuple]] = {}
        for row in rows:
            by_content.setdefault(row[4] or row[0], []).append(row)
        for same in by_content.values():
            if len(same) > 1:
                yield from ((doc, at, at + length) for _, doc, at, length, _ in same if doc is not None)
        texts = [same[0] for same in by_content.values() if same[0][4]]
        if len(texts) > 1:
            for text, begin, end in covered([np.frombuffer(t[4], np.uint32) for t in texts], size):
                _, doc, at, _, _ = texts[text]
                if doc is not None:
                    yield doc, at + begin, at + end

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, words, shard = [], 0, None
        for batch in batches:
            settled = batch.filter(batch["settled"])
            ends = pc.add(settled["at"], settled["length"])
            yield pa.record_batch([settled["doc_id"], settled["at"], ends], ["doc_id", "begin", "end"])
            batch = batch.filter(pc.invert(batch["settled"]))
            for row in zip(*(batch[name].to_pylist() for name in ("shard", "doc_id", "at", "length", "words")), strict=True):
                if words > INDEX_WORDS and row[0] != shard:
                    yield as_batch(settle(held))
                    held, words = [], 0
                shard = row[0]
                held.append(row)
                words += len(row[4] or b"") // 4 + 1
        yield as_batch(settle(held))

    def as_batch(found: Iterator[tuple[int, int, int]]) -> pa.RecordBatch:
        rows = np.array(list(found), np.int64).reshape(-1, 3)
        return pa.record_batch([pa.array(rows[:, 0]), pa.array(rows[:, 1].astype(np.int32)), pa.array(rows[:, 2].astype(np.int32))], ["doc_id", "begin", "end"])

    schema = "doc_id long, begin int, end int"
    return sent.repartition("shard").sortWithinPartitions("shard").mapInArrow(search, schema)


def repeated_parts(docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, parts): the word ranges (begin, end) of each text that windows with a copy elsewhere cover."""
    counts = stored(count_representatives(docs, size).where("n > 1"), "representatives")
    repeated, frequent = Members(counts.select("hash")), Members(counts.where(F.col("n") > FREQUENT).select("hash"))
    return find_repeats(stretches(docs, size, repeated, frequent), size).groupBy("doc_id").agg(F.collect_list(F.struct("begin", "end")).alias("parts"))


def keep_unrepeated(docs: DataFrame, size: int = 35) -> DataFrame:
    """(doc_id, n_words, n_removed, text, kept_sha256) for every row of docs (doc_id, text).

    Words are split at white space. Every word that lies in a window of `size` words which also
    starts elsewhere in the corpus is removed, at each place; text holds the others joined by
    single spaces. NULL counts as an empty text; a text of fewer than `size` words stays whole.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, parts in zip(batch["text"], batch["parts"], strict=True):
                words = (text.as_py() or "").encode().split()
                total = len(words)
                if found := parts.as_py():
                    gone = np.zeros(total + 1, np.int32)
                    np.add.at(gone, [p["begin"] for p in found], 1)
                    np.add.at(gone, [p["end"] for p in found], -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(gone)[:-1] == 0)]
                kept = b" ".join(words)
                rows.append((total, total - len(words), kept.decode(), hashlib.sha256(kept).hexdigest()))
            names = ["n_words", "n_removed", "text", "kept_sha256"]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.string(), pa.string()), strict=True)] if rows else []
            if rows:
                yield pa.record_batch([batch["doc_id"], *columns], ["doc_id", *names])

    own = docs.select(F.col("doc_id").cast("long"), "text")
    return own.join(repeated_parts(own, size), "doc_id", "left").select("doc_id", "text", "parts").mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, text string, kept_sha256 string"
    )
