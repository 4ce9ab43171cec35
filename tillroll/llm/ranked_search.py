"""Ranked lexical search by pipelined term partitioning.

The terms of the items are dealt to owners, those with the largest weights to the
first. A bundle of items passes the owners one after another and carries a sparse
accumulator: the score so far of every document that can still be among an item's
best. Each owner adds the contributions of its own terms in a cogroup of accumulator
and postings, by blocks of documents. After each owner, the best scores so far and the
most that later owners can add tell which documents have no chance any more; only
those are left out, so the final ranking is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import words as W
from tillroll.llm.tables import stored
from tillroll.llm.top import top

#: Terms are runs of letters and digits; bytes outside ASCII count as letters.
TERMS = W.byte_table(bytes(b for b in range(128) if not chr(b).isalnum()), fold_case=True)
#: Items that travel together. Their terms go to every task.
BUNDLE = 2000
OWNERS = 5

POSTINGS = "block long, doc_ids array<long>, lengths array<int>, docs array<int>, terms array<int>, counts array<int>"
GAINS = "owner int, block long, docs array<int>, terms array<int>, gains array<long>"
SCORES = "block long, items array<int>, docs array<int>, scores array<long>"


class Bundle:
    """The terms of some items: sorted hashes, and for each term the items that hold it and how often."""

    def __init__(self, texts: list[str | None]):
        found, holders = [], []
        for chunk in W.chunks(pa.array(texts, pa.string())):
            split = W.words(chunk, TERMS)
            found.append(split.hashes)
            holders.append(chunk.first_row + np.repeat(np.arange(len(split.rows) - 1), np.diff(split.rows)))
        self.size = len(texts)
        self.hashes, terms = np.unique(np.concatenate(found), return_inverse=True)
        held, self.repeats = np.unique(terms << 32 | np.concatenate(holders), return_counts=True)
        self.terms, self.items = held >> 32, held & 0xFFFFFFFF
        self.starts = np.searchsorted(self.terms, np.arange(len(self.hashes) + 1))


def postings(docs: DataFrame, bundle: Bundle) -> DataFrame:
    """One row a block of documents: their ids and lengths in terms, and (document, term, count) sorted by term."""
    known = docs.sparkSession.sparkContext.broadcast(bundle.hashes)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        hashes = known.value
        for number, batch in enumerate(batches):
            lengths, keys = [], []
            for chunk in W.chunks(batch["text"]):
                found = W.words(chunk, TERMS)
                sizes = np.diff(found.rows)
                lengths.append(sizes)
                doc = chunk.first_row + np.repeat(np.arange(len(sizes)), sizes)
                at = np.minimum(np.searchsorted(hashes, found.hashes), len(hashes) - 1)
                held = hashes[at] == found.hashes
                keys.append(at[held] << 32 | doc[held])
            if lengths:
                keys, counts = np.unique(np.concatenate(keys), return_counts=True)
                block = TaskContext.get().partitionId() << 32 | number
                columns = [batch["doc_id"].to_pylist(), np.concatenate(lengths), keys & 0xFFFFFFFF, keys >> 32, counts]
                yield pa.RecordBatch.from_pylist([dict(zip(["block", "doc_ids", "lengths", "docs", "terms", "counts"], [block, *columns], strict=True))], _arrow(POSTINGS))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(look_up, POSTINGS)


def _arrow(schema: str) -> pa.Schema:
    kinds = {"int": pa.int32(), "long": pa.int64(), "array<int>": pa.list_(pa.int32()), "array<long>": pa.list_(pa.int64())}
    return pa.schema([(name, kinds[kind]) for name, kind in (column.split(" ") for column in schema.split(", "))])


def _numbers(value: pa.Scalar) -> np.ndarray:
    return value.values.to_numpy(zero_copy_only=False)


def _per_term(table: DataFrame, value: str, combine: np.ufunc, terms: int) -> np.ndarray:
    """For each term, all its values in the arrays of `value` combined: one row a term and task is shuffled."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, np.int64)
        for batch in batches:
            combine.at(total, batch["terms"].flatten().to_numpy(), batch[value].flatten().to_numpy())
        seen = np.flatnonzero(total)
        yield pa.record_batch([pa.array(seen), pa.array(total[seen])], ["term", "value"])

    parts = table.mapInArrow(partial, "term long, value long").groupBy("term")
    found = (parts.sum("value") if combine is np.add else parts.max("value")).toArrow()
    out = np.zeros(terms, np.int64)
    out[found[0].to_numpy()] = found[1].to_numpy()
    return out


def gains(table: DataFrame, weights: np.ndarray, owners: np.ndarray, n_docs: int, n_terms: int) -> DataFrame:
    """What every posting adds to a score for one occurrence of its term in an item, a row for each owner and block."""
    shared = table.sparkSession.sparkContext.broadcast((weights, owners))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, owner = shared.value
        for batch in batches:
            rows = []
            for block, *arrays in zip(*[batch[name] for name in ("block", "lengths", "docs", "terms", "counts")], strict=True):
                lengths, docs, terms, counts = [_numbers(a).astype(np.int64) for a in arrays]
                length_factor = 25 + 75 * lengths * n_docs // n_terms
                gain = weight[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * length_factor[docs]))
                for number in np.unique(owner[terms]):
                    own = owner[terms] == number
                    rows.append({"owner": number, "block": block.as_py(), "docs": docs[own], "terms": terms[own], "gains": gain[own]})
            yield pa.RecordBatch.from_pylist(rows, _arrow(GAINS))

    return table.mapInArrow(deal, GAINS)


def deal_terms(bundle: Bundle, weights: np.ndarray, owners: int) -> np.ndarray:
    """Each term's owner. Terms go by falling weight, so that owners have about equal shares of the items' total weight."""
    order = np.argsort(-weights, kind="stable")
    shares = np.cumsum((np.bincount(bundle.terms, bundle.repeats, len(weights)) * weights)[order])
    out = np.empty(len(weights), np.int32)
    out[order] = np.minimum(shares * owners // max(1, shares[-1] + 1), owners - 1)
    return out


def pass_owner(scores: DataFrame, own: DataFrame, bundle: Bundle, rest: np.ndarray, bar: np.ndarray) -> DataFrame:
    """The accumulator after one owner: its gains added, and only documents kept that can still reach their item's bar.

    rest: the most that later owners can add to each item's scores.
    """
    shared = own.sparkSession.sparkContext.broadcast((bundle, np.maximum(bar - rest, 1)))

    def add(key: tuple[pa.Scalar, ...], so_far: pa.Table, own: pa.Table) -> pa.Table:
        bundle, least = shared.value
        sides = [[np.concatenate([_numbers(v) for v in side[name]] or [np.empty(0, np.int64)]) for name in names]
                 for side, names in ((so_far, ("items", "docs", "scores")), (own, ("docs", "terms", "gains")))]
        (items, docs, scores), (own_docs, terms, gain) = sides
        total = np.zeros((bundle.size, 1 + max(docs.max(initial=0), own_docs.max(initial=0))), np.int64)
        total[items, docs] = scores
        first = np.flatnonzero(np.diff(terms, prepend=-1))
        for begin, end in zip(first, [*first[1:], len(terms)], strict=True):
            held = slice(*bundle.starts[terms[begin] : terms[begin] + 2])
            total[np.ix_(bundle.items[held], own_docs[begin:end])] += np.outer(bundle.repeats[held], gain[begin:end])
        items, docs = np.nonzero(total >= least[:, None])
        return pa.Table.from_pylist([{"block": key[0].as_py(), "items": items, "docs": docs, "scores": total[items, docs]}], _arrow(SCORES))

    return scores.groupBy("block").cogroup(own.groupBy("block")).applyInArrow(add, SCORES)


def bars(scores: DataFrame, items: int, k: int) -> np.ndarray:
    """Each item's k-th best score so far, 0 if fewer documents have one: no final score below it can be among the best."""

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((items, k), np.int64)
        for batch in batches:
            item, score = batch["items"].flatten().to_numpy(), batch["scores"].flatten().to_numpy()
            item, score = np.concatenate([np.repeat(np.arange(items), k), item]), np.concatenate([found.reshape(-1), score])
            order = np.lexsort((-score, item))
            starts = np.searchsorted(item[order], np.arange(items))
            found = score[order][starts[:, None] + np.arange(k)]
        item, at = np.nonzero(found)
        yield pa.record_batch([pa.array(item), pa.array(found[item, at]), pa.array(at)], ["item", "score", "at"])

    parts = scores.mapInArrow(best, "item long, score long, at long")
    last = top(parts, "item", [F.desc("score")], k).where(F.col("rank") == k).select("item", "score").toArrow()
    out = np.zeros(items, np.int64)
    out[last["item"].to_numpy()] = last["score"].to_numpy()
    return out


def _search(docs: DataFrame, bundle: Bundle, k: int, owners: int) -> DataFrame:
    """(item, doc_id, score) of the k best documents of each item of a bundle, by the item's place in it."""
    spark = docs.sparkSession
    table = stored(postings(docs, bundle), "postings")
    with_terms = F.size(F.filter("lengths", lambda n: n > 0)).cast("long")
    n_terms = F.aggregate("lengths", F.lit(0).cast("long"), lambda total, n: total + n)
    n_docs, n_terms = table.agg(F.coalesce(F.sum(with_terms), F.lit(0)), F.coalesce(F.sum(n_terms), F.lit(0))).first()
    holders = _per_term(table.select("terms", F.array_repeat(F.lit(1), F.size("terms")).alias("one")), "one", np.add, len(bundle.hashes))
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in holders], np.int64)
    owner = deal_terms(bundle, weights, owners)
    dealt = stored(gains(table, weights, owner, n_docs, max(1, n_terms)), "gains")
    most = _per_term(dealt, "gains", np.maximum, len(bundle.hashes)) * 1.0
    scores, bar = spark.createDataFrame([], SCORES), np.zeros(bundle.size, np.int64)
    for number in range(owners):
        later = owner[bundle.terms] > number
        rest = np.bincount(bundle.items[later], (bundle.repeats * most[bundle.terms])[later], bundle.size).astype(np.int64)
        scores = stored(pass_owner(scores, dealt.where(F.col("owner") == number), bundle, rest, bar), "scores")
        bar = bars(scores, bundle.size, k)
    last = spark.sparkContext.broadcast(np.maximum(bar, 1))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            item, doc, score = [batch[name].flatten().to_numpy() for name in ("items", "docs", "scores")]
            block = np.repeat(batch["block"].to_numpy(), batch["items"].value_lengths().to_numpy())
            good = score >= last.value[item]
            yield pa.record_batch([pa.array(c[good].astype(np.int64)) for c in (block, item, doc, score)], ["block", "item", "doc", "score"])

    best = scores.mapInArrow(finish, "block long, item long, doc long, score long")
    named = best.join(table.select("block", "doc_ids"), "block")
    return named.select("item", F.get("doc_ids", F.col("doc").cast("int")).alias("doc_id"), "score")


def search(docs: DataFrame, items: DataFrame, k: int = 10, bundle: int = BUNDLE, owners: int = OWNERS) -> DataFrame:
    """(item_id, rank, doc_id, score): the k documents (doc_id, text) that fit each item (item_id, text) best.

    Terms are runs of letters and digits, A-Z in lower case. Scores are whole numbers; a term counts
    more the fewer documents hold it, the oftener it occurs, and the shorter the document is. Equal
    scores go by ascending doc_id. NULL and blank texts fit nothing; an item without a match has no
    row. Rows that repeat an id count as documents or items of their own.
    """
    spark = docs.sparkSession
    found = [spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")]
    for rows in batched(items.select("item_id", "text").where(F.col("text").isNotNull()).toLocalIterator(), bundle):
        terms = Bundle([r.text for r in rows])
        if len(terms.hashes):
            ids = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(rows)], "item long, item_id long")
            best = top(_search(docs, terms, k, owners), "item", [F.desc("score"), F.col("doc_id")], k)
            found.append(stored(best.join(ids, "item").select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score"), "best"))
    return reduce(DataFrame.union, found)
