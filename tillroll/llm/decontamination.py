"""Finds benchmark items inside documents by size-partitioned MinHash containment search.

An item is a set of shingles of SHINGLE words. Items are partitioned by size;
each partition keeps as many of an item's smallest hashes as any document that
holds the required share of it must hit at least once. Documents are streamed
against these sketches, however long they are, and each hit is verified by the
exact share of the item's shingles that the document holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import words as W

SHINGLE = 5
#: Items that go to the tasks at once; more items are searched for in further blocks.
BLOCK_ITEMS = 20_000
FILTER_BITS = 22


class Index:
    """Sketches and shingle sets of a block of items, by the shingle length (shorter items are one shingle)."""

    def __init__(self, ids: list[int], texts: pa.Array, share: float):
        self.ids, self.share, self.sets = ids, share, []
        by_size: dict[int, list[tuple[np.ndarray, int]]] = {}
        for chunk in W.folded_chunks(texts):
            found = W.words(chunk, W.alphanumeric())
            sizes = np.minimum(np.diff(found.rows), SHINGLE)
            for size, shingles in zip(sizes, W.shingle_sets(found, SHINGLE), strict=True):
                self.sets.append(shingles)
                if size:
                    largest = (1 << int(len(shingles)).bit_length()) - 1  # of the item's size partition
                    kept = int((1 - share) * largest + 1e-9) + 1
                    by_size.setdefault(int(size), []).append((shingles[:kept], len(self.sets) - 1))
        self.sketches = {}
        for size, sketches in by_size.items():
            hashes = np.concatenate([s for s, _ in sketches])
            items = np.repeat([i for _, i in sketches], [len(s) for s, _ in sketches])
            order = np.argsort(hashes, kind="stable")
            seen = np.zeros(1 << FILTER_BITS, bool)
            seen[hashes >> np.uint64(64 - FILTER_BITS)] = True
            self.sketches[size] = hashes[order], items[order], seen

    def search(self, texts: pa.Array) -> Iterator[tuple[int, int, float]]:
        """(row, item id, share of the item's shingles) for every item that a text holds."""
        for chunk in W.folded_chunks(texts):
            found = W.words(chunk, W.alphanumeric())
            for size, (hashes, items, seen) in self.sketches.items():
                runs = W.joined(found.hashes, size)
                hit = np.flatnonzero(seen[runs >> np.uint64(64 - FILTER_BITS)])
                row = np.searchsorted(found.rows, hit, "right") - 1
                inside = hit + size <= found.rows[row + 1]
                hit, row = hit[inside], row[inside]
                first, last = np.searchsorted(hashes, runs[hit], "left"), np.searchsorted(hashes, runs[hit], "right")
                pairs = {(int(r), int(i)) for r, a, b in zip(row, first, last, strict=True) for i in items[a:b]}
                whole: dict[int, np.ndarray] = {}
                for r, item in sorted(pairs):
                    if r not in whole:
                        whole = {r: runs[found.rows[r] : found.rows[r + 1] - size + 1]}
                    held = np.isin(self.sets[item], whole[r]).mean()
                    if held >= self.share - 1e-12:
                        yield chunk.first_row + r, self.ids[item], float(held)


def find_items(docs: DataFrame, items: DataFrame, share: float = 0.8) -> DataFrame:
    """(doc_id, item_id, containment) for each document that holds at least `share` of an item.

    docs has doc_id and text, items has item_id and text. NULL or blank texts on either side
    match nothing; an item of fewer than SHINGLE words must occur as it is. Case and punctuation
    don't matter in any script. Repeated items each count.
    """
    spark = docs.sparkSession
    known = items.select(F.col("item_id").cast("long"), "text").where("text is not null")
    blocks = max(1, -(-known.count() // BLOCK_ITEMS))
    schema = "doc_id long, item_id long, containment double"
    results = None
    for block in range(blocks):
        part = known.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").toArrow()
        index = spark.sparkContext.broadcast(Index(part["item_id"].to_pylist(), part["text"].combine_chunks(), share))

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = list(index.value.search(batch["text"]))
                rows = pa.array([r for r, _, _ in found], pa.int64())
                yield pa.record_batch(
                    [batch["doc_id"].take(rows), pa.array([i for _, i, _ in found], pa.int64()), pa.array([c for *_, c in found], pa.float64())],
                    ["doc_id", "item_id", "containment"],
                )

        hits = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, schema)
        results = hits if results is None else results.union(hits)
    return results
