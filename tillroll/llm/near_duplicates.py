"""Exact n-gram Jaccard join with adaptive multi-match prefixes.

Two documents link if the sets of their word shingles are similar enough. In one
order of all shingles, rarest first, linked documents must share at least l
shingles among the first n - overlap + l of each, for any l. A longer prefix with a
larger l costs more look-ups but leaves fewer pairs to verify; each document picks
its l by an estimate of both, from a frequency table over the whole corpus.

Documents with equal sets are joined as one. Within a group of near copies, links to
its smallest member are verified first; only pairs that still lie in different
components are looked at after that, so that a large group isn't paired out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm import words as W
from tillroll.llm.components import components
from tillroll.llm.members import Members
from tillroll.llm.tables import shuffled, small_batches, stored

#: The frequency table counts shingles by this many bits of their hash, in PARTS parts.
BITS, PARTS = 20, 16
MOST_MATCHES = 4


def shingle_frequencies(docs: DataFrame, size: int) -> np.ndarray:
    """How many texts hold a shingle with each hash prefix: 2^BITS counts, whatever the corpus's size."""
    width = (1 << BITS) // PARTS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BITS, np.int64)
        for batch in batches:
            for chunk in W.chunks(batch["text"]):
                sets = list(W.shingle_sets(W.words(chunk, W.FOLDED), size))
                total += np.bincount(np.concatenate(sets) >> np.uint64(64 - BITS), minlength=1 << BITS)
        yield packed(range(PARTS), total.reshape(PARTS, width))

    def packed(parts, counts) -> pa.RecordBatch:
        return pa.record_batch([pa.array(parts, pa.int32()), pa.array([c.tobytes() for c in counts], pa.binary())], ["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch["part"].to_pylist(), batch["counts"], strict=True):
                totals[part] = totals.get(part, 0) + np.frombuffer(counts.as_buffer(), np.int64)
        yield packed(list(totals), totals.values())

    schema = "part int, counts binary"
    with small_batches(docs.sparkSession):
        found = docs.select("text").mapInArrow(count, schema).repartition(PARTS, "part").mapInArrow(add, schema).toArrow()
    table = np.zeros((PARTS, width), np.int64)
    for part, counts in zip(found["part"].to_pylist(), found["counts"].to_pylist(), strict=True):
        table[part] = np.frombuffer(counts, np.int64)
    return np.minimum(table.reshape(-1), 2**31 - 1).astype(np.int32)


def prefix(shingles: np.ndarray, frequencies: np.ndarray, usual: float, percent: int) -> tuple[np.ndarray, int]:
    """A set's rarest shingles to look up, and how many of them a linked document must share.

    The estimated cost of l matches: every look-up, and verifying at most one in l of the documents found.
    """
    n = len(shingles)
    seen = frequencies[shingles >> np.uint64(64 - BITS)]
    least = n - -(-percent * n // 100)
    longest = min(n, least + MOST_MATCHES)
    if longest < n:
        first = np.argpartition(seen, longest - 1)
        bound = seen[first[longest - 1]]
        first = np.flatnonzero(seen <= bound)
    else:
        first = np.arange(n)
    order = first[np.lexsort((shingles[first], seen[first]))][:longest]
    found = np.cumsum(np.maximum(seen[order] - usual, 0) + 1)
    matches = np.arange(1, max(1, min(MOST_MATCHES, n - least)) + 1)
    costs = found[np.minimum(least + matches, longest) - 1] * (1 + n / 8 / matches)
    best = int(matches[np.argmin(costs)])
    return shingles[order[: min(n, least + best)]], best


def signatures(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """(doc_id, n, digest, digest2, prefix, matches): each text's set size, two digests of its set, and its prefix."""
    frequencies = shingle_frequencies(docs, size)
    shared = docs.sparkSession.sparkContext.broadcast(frequencies)
    usual = float(np.median(frequencies))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for chunk in W.chunks(batch["text"]):
                for shingles in W.shingle_sets(W.words(chunk, W.FOLDED), size):
                    digests = [W.mix(shingles + np.uint64(salt)).sum(dtype=np.uint64).view(np.int64) for salt in (1, 2)]
                    first, matches = prefix(shingles, shared.value, usual, percent) if len(shingles) else (shingles, 1)
                    rows.append((len(shingles), *digests, W.mix(first).view(np.int64), matches))
            n, a, b, firsts, matches = zip(*rows, strict=True) if rows else ((),) * 5
            yield pa.record_batch(
                [batch["doc_id"], pa.array(n, pa.int64()), pa.array(a, pa.int64()), pa.array(b, pa.int64()),
                 pa.array(firsts, pa.list_(pa.int64())), pa.array(matches, pa.int32())],
                ["doc_id", "n", "digest", "digest2", "prefix", "matches"],
            )

    schema = "doc_id long, n long, digest long, digest2 long, prefix array<long>, matches int"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, schema)


def lookups(signed: DataFrame, shared: Members) -> DataFrame:
    """(shingle, doc_id, n, at) for each prefix shingle that another document may have in its prefix."""
    table = signed.sparkSession.sparkContext.broadcast(shared)

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles, sizes = batch["prefix"].flatten(), batch["prefix"].value_lengths().to_numpy(zero_copy_only=False)
            row = np.repeat(np.arange(len(batch)), sizes)
            at = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            kept = np.flatnonzero(table.value.holds(shingles.to_numpy().view(np.uint64)))
            columns = [batch[name].take(pa.array(row[kept])) for name in ("doc_id", "n")]
            yield pa.record_batch([shingles.take(pa.array(kept)), *columns, pa.array(at[kept])], ["shingle", "doc_id", "n", "at"])

    return signed.select("doc_id", "n", "prefix").mapInArrow(explode, "shingle long, doc_id long, n long, at long")


def shingles_of(docs: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """(doc_id, shingles) with the whole sets of the texts in ids (id), and of a few others."""
    key = F.xxhash64(F.col("doc_id").cast("long"))
    wanted = docs.sparkSession.sparkContext.broadcast(Members(ids.select(F.xxhash64("id").alias("hash"))))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(wanted.value.holds(batch["key"].to_numpy().view(np.uint64))))
            sets = [s.view(np.int64) for c in W.chunks(batch["text"]) for s in W.shingle_sets(W.words(c, W.FOLDED), size)]
            yield pa.record_batch([batch["doc_id"], pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "shingles"])

    return docs.select(F.col("doc_id").cast("long"), "text", key.alias("key")).mapInArrow(read, "doc_id long, shingles array<long>")


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether the sizes, and what follows the first shared shingle in both orders, leave room for the required overlap."""
    col = lambda side, name: F.col(f"{side}.{name}")
    needed = F.ceil((col(a, "n") + col(b, "n")) * percent / (100 + percent) - 1e-9)
    rest = F.least(col(a, "n") - col(a, "at"), col(b, "n") - col(b, "at")) - 1
    return (rest + 1 >= needed) & (F.least(col(a, "n"), col(b, "n")) >= needed)


def matched(pairs: DataFrame, signed: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) that share as many shingles of their prefixes as the lower of their numbers of matches."""
    side = lambda name: signed.select(F.col("doc_id").alias(name), F.col("prefix").alias(f"of_{name}"), F.col("matches").alias(f"for_{name}"))
    both = pairs.distinct().join(side("a"), "a").join(side("b"), "b")
    return both.where(F.size(F.array_intersect("of_a", "of_b")) >= F.least("for_a", "for_b")).select("a", "b")


def verified(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose whole shingle sets are similar enough."""
    pairs = stored(pairs, "pairs")
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = stored(shingles_of(docs, ids, size), "shingles")
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    sized = pairs.join(left, "a").join(right, "b").select("a", "b", common.alias("common"), (F.size("of_a") + F.size("of_b")).alias("total"))
    return stored(sized.where(F.col("common") * 100 >= (F.col("total") - F.col("common")) * percent).select("a", "b"), "links")


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of docs (doc_id, text).

    Words are split at white space, A-Z in lower case. Documents link if their shingle sets'
    Jaccard similarity is at least percent / 100; component_id is the smallest doc_id that links lead
    to. A text shorter than `size` words is one shingle; NULL and blank texts have none and stay alone.
    """
    signed = stored(signatures(docs, size, percent), "signatures")
    key = ["n", "digest", "digest2"]
    copies = signed.where("n > 0").groupBy(key).agg(F.min("doc_id").alias("first"))
    distinct = signed.join(copies.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    repeated = distinct.select(F.explode("prefix").alias("hash")).groupBy("hash").count().where("count > 1").select("hash")
    found = stored(lookups(distinct, Members(stored(repeated, "repeated"))), "lookups")

    place = F.struct("doc_id", "n", "at")
    heads = found.groupBy("shingle").agg(F.min(place).alias("h"))
    to_head = found.select("shingle", place.alias("x")).join(shuffled(heads), "shingle").where(F.col("x.doc_id") > F.col("h.doc_id"))
    to_head = to_head.where(_may_link("x", "h", percent)).select(F.col("x.doc_id").alias("a"), F.col("h.doc_id").alias("b"))
    links = verified(matched(to_head, distinct), docs, size, percent)

    placed = found.join(shuffled(components(links)).withColumnRenamed("id", "doc_id"), "doc_id", "left")
    placed = stored(placed.withColumn("component", F.coalesce("component", "doc_id")), "lookups")
    split = placed.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("shingle")
    open_lookups = placed.join(shuffled(split), "shingle", "left_semi")
    a, b = open_lookups.alias("a"), open_lookups.alias("b")
    apart = (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.doc_id") < F.col("b.doc_id")) & (F.col("a.component") != F.col("b.component"))
    pairs = a.join(shuffled(b), apart & _may_link("a", "b", percent)).select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b"))
    whole = components(links.union(verified(matched(pairs, distinct), docs, size, percent)))

    by_copy = copies.join(whole.withColumnRenamed("id", "first"), "first", "left").select(*key, F.coalesce("component", "first").alias("component"))
    return signed.select("doc_id", *key).join(by_copy, key, "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")
    )
