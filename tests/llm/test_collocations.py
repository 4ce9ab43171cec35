"""Phrases against counting all of them in plain Python."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tillroll.llm import collocations


def plain_collocations(rows, most_words, least_count, percent, k):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, most_words + 1):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = set()
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least_count}
        inside = Counter()
        for p, a in phrases.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    inside[p[i : i + size]] = max(a, inside[p[i : i + size]])
        found = []
        for p, a in phrases.items():
            score, cut = min((1_000_000 * a * a // (f[p[:c]] * f[p[c:]]), c) for c in range(1, len(p)))
            if 100 * inside[p] < percent * a:
                found.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        out |= {(lang, rank, p.decode(), -a, left, right, totals[lang], -s) for rank, (s, a, p, left, right) in enumerate(sorted(found)[:k], 1)}
    return out


@pytest.mark.parametrize(("most_words", "least_count", "k"), [(3, 10, 2000), (5, 3, 50), (2, 1, 40)])
def test_results_equal_counting_all_phrases(spark, data_root, most_words, least_count, k):
    docs = spark.read.parquet(f"{data_root.rstrip('/')}/sf0.001/documents.parquet")
    found = collocations.collocations(docs.repartition(3), most_words, least_count, k=k).collect()
    rows = [(r.text, r.lang) for r in docs.collect()]
    assert {tuple(r) for r in found} == plain_collocations(rows, most_words, least_count, 50, k)


def test_odd_rows(spark):
    rows = [(None, "en"), ("", None), (" \t", "en"), ("New York, new\tYORK  new york", "en"), ("new york", None), ("new york", None),
            ("new\nyork new", "en"), ("a " * 50_000, "de"), ("É é \xa0 É é \xa0", "fr"), ("x.y", "fr")]
    docs = spark.createDataFrame([(t, lang, 1, "x") for t, lang in rows], "text string, lang string, f int, phrase string")
    found = {tuple(r) for r in collocations.collocations(docs, least_count=2).collect()}
    assert found == plain_collocations(rows, 3, 2, 50, 2000)
    assert ("und", 1, "new york", 2, 2, 2, 4, 1_000_000) in found
    assert collocations.collocations(docs.limit(0)).count() == 0
    assert collocations.collocations(docs, least_count=10**6).count() == 0


def test_scores_of_huge_counts_are_exact(spark):
    a, left, right = 9_999_999_999_999, 10_000_000_000_001, 99_999_999_999_989
    groups = spark.createDataFrame([("en", "x", left), ("en", "y", right), ("en", "x y", a)], "lang string, phrase string, f long")
    assert collocations.scored(groups).select(F.col("score")).first()[0] == 1_000_000 * a * a // (left * right)
