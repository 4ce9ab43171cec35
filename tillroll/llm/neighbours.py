"""Nearest neighbours by vantage-point trees, one per shard of vectors.

A node splits its vectors at the median distance from a vantage point. By the
triangle inequality, a side whose distances are too far from the query's own
distance can't hold a nearer vector. The pruning factor scales that bound: at 1
the search is exact, above 1 it skips more sides and may miss some neighbours.
All queries of a block descend each tree together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEAF = 128
#: Vectors in a tree, and queries that go to the tasks at once.
SHARD, BLOCK = 20_000, 4000


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances of each row of a to each row of b, in double precision."""
    out = np.empty((len(a), len(b)))
    for i in range(0, len(a), 64):
        out[i : i + 64] = np.sqrt(np.square(a[i : i + 64, None] - b[None]).sum(axis=2))
    return out


class Tree:
    """A vantage-point tree over the rows of `points`."""

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        self.ids, self.points = ids, points
        self.root = self._build(np.arange(len(ids)), np.random.default_rng(5))

    def _build(self, rows: np.ndarray, rng: np.random.Generator):
        if len(rows) <= LEAF:
            return rows
        vantage = self.points[rng.choice(rows)]
        far = distances(vantage[None], self.points[rows])[0]
        order = np.argsort(far, kind="stable")
        rows, far, half = rows[order], far[order], len(rows) // 2
        sides = [(far[0], far[half - 1], self._build(rows[:half], rng)), (far[half], far[-1], self._build(rows[half:], rng))]
        return vantage, sides

    def search(self, queries: np.ndarray, own: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """Distances and ids of the k nearest of each query, not counting the id in `own`; infinite distances if there are fewer."""
        best = np.full((len(queries), k), np.inf)
        names = np.full((len(queries), k), -1, np.int64)

        def visit(node, active: np.ndarray) -> None:
            if isinstance(node, np.ndarray):
                far = distances(queries[active], self.points[node])
                far[self.ids[node][None] == own[active, None]] = np.inf
                near = np.flatnonzero((far <= best[active, -1:]).any(axis=1))
                active, far = active[near], np.hstack((best[active[near]], far[near]))
                all_ids = np.hstack((names[active], np.broadcast_to(self.ids[node], (len(active), len(node)))))
                order = np.lexsort((all_ids, far), axis=1)[:, :k]
                best[active], names[active] = np.take_along_axis(far, order, 1), np.take_along_axis(all_ids, order, 1)
                return
            vantage, sides = node
            at = distances(queries[active], vantage[None])[:, 0]
            inner = at <= (sides[0][1] + sides[1][0]) / 2
            for nearer_first in (True, False):
                for side, mine in ((0, inner == nearer_first), (1, inner != nearer_first)):
                    low, high, child = sides[side]
                    bound = np.maximum(np.maximum(low - at, at - high), 0) * factor
                    go = mine & (bound <= best[active, -1] + 1e-9)
                    if go.any():
                        visit(child, active[go])

        if len(self.ids) and len(queries):
            visit(self.root, np.arange(len(queries)))
        return best, names


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding as doubles) of the rows with a vector that isn't NULL, empty or zero and has only finite numbers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    found = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"))
    return found.where(F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0))


def _matrices(batch_ids: pa.Array, batch_vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors by their number of dimensions."""
    ids, vectors = batch_ids.to_numpy(zero_copy_only=False), [np.asarray(v.values) for v in batch_vectors]
    sizes = np.array([len(v) for v in vectors])
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        yield ids[rows], np.array([vectors[r] for r in rows])


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, factor: float = 1.0) -> DataFrame:
    """(query_id, rank, vec_id, score) with the k nearest vectors of each query by Euclidean distance.

    Both tables have vec_id and embedding; a query's own id is no neighbour of it. Equal distances
    go by the smaller vec_id. NULL, empty and zero vectors and those with NULL or non-finite numbers
    take no part; vectors are compared with those of their own number of dimensions only.
    """
    asked = usable(queries)
    blocks = max(1, -(-asked.count() // BLOCK))
    found = None
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).orderBy("vec_id").toArrow().combine_chunks()
        by_size = {m.shape[1]: (i, m) for i, m in _matrices(*(c.combine_chunks() for c in (part["vec_id"], part["embedding"])))} if len(part) else {}
        shared = vectors.sparkSession.sparkContext.broadcast(by_size)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            held: dict[int, list] = {}

            def flush(size: int) -> pa.RecordBatch:
                ids, points = (np.concatenate(x) for x in zip(*held.pop(size), strict=True))
                own, wanted = shared.value[size]
                best, names = Tree(ids, points).search(wanted, own, k, factor)
                query, place = np.nonzero(np.isfinite(best))
                return pa.record_batch([pa.array(own[query]), pa.array(names[query, place]), pa.array(best[query, place])], ["query_id", "vec_id", "score"])

            for batch in batches:
                for ids, points in _matrices(batch["vec_id"], batch["embedding"]):
                    size = points.shape[1]
                    if size in shared.value:
                        held.setdefault(size, []).append((ids, points))
                        if sum(len(i) for i, _ in held[size]) >= SHARD:
                            yield flush(size)
            for size in list(held):
                yield flush(size)

        hits = usable(vectors).mapInArrow(search, "query_id long, vec_id long, score double")
        found = hits if found is None else found.union(hits)
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
