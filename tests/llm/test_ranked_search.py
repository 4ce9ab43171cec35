"""Ranked search against scoring every document."""

import math
import re
from collections import Counter

import pytest

from tillroll.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs, items, k=10):
    counts = [(i, Counter(terms_of(t))) for i, t in docs]
    counts = [(i, c) for i, c in counts if c]
    n, total = len(counts), sum(c.total() for _, c in counts)
    held = Counter(term for _, c in counts for term in c)
    out = set()
    for item, text in items:
        scores = []
        for doc, c in counts:
            m = 25 + 75 * c.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms_of(text) if c[t])
            if score:
                scores.append((-score, doc))
        out |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)}
    return out


@pytest.mark.parametrize(("bundle", "owners"), [(2000, 5), (7, 3), (2000, 1)])
def test_results_equal_scoring_every_document(spark, texts, data_dir, bundle, owners):
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{data_dir}/benchmark.parquet").collect()][:20]
    docs = [(i, t) for i, t in texts.items() if i % 3]
    found = ranked_search.search(spark.createDataFrame(docs, "doc_id long, text string").repartition(5),
                                 spark.createDataFrame(items, "item_id long, text string"), bundle=bundle, owners=owners).collect()
    assert {tuple(r) for r in found} == plain_search(docs, items)


def test_odd_rows(spark):
    docs = [(4, "Apple tree", "x"), (2, "apple TREE", "x"), (3, None, "x"), (1, "...", "x"), (7, "größe apple-tree apple", "x"), (9, "word " * 40_000, "x"), (8, "", "x")]
    items = [(1, "apple apple größe", 0), (2, None, 0), (3, " ?", 0), (4, "missing", 0), (5, "Tree", 0), (6, "word", 0)]
    docs_table = spark.createDataFrame(docs, "doc_id long, text string, item_id string")
    items_table = spark.createDataFrame(items, "item_id long, text string, rank int")
    found = ranked_search.search(docs_table, items_table)
    assert {tuple(r) for r in found.collect()} == plain_search([d[:2] for d in docs], [i[:2] for i in items])
    assert ranked_search.search(docs_table.limit(0), items_table).count() == 0
    assert ranked_search.search(docs_table, items_table.limit(0)).count() == 0
