"""Fingerprints and their groups against brute force."""

import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tillroll.llm import simhash


def plain_fingerprint(text, size=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum((2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit for bit in range(64))


def plain_components(bits, radius):
    left, out = set(bits), {}
    while left:
        reached, edge = set(), {left.pop()}
        while edge:
            reached |= edge
            edge = {b for b in left if any((a ^ b).bit_count() <= radius for a in edge)}
            left -= edge
        out |= dict.fromkeys(reached, frozenset(reached))
    return out


def test_fingerprints_equal_brute_force(spark, texts):
    odd = {-1: None, -2: "", -3: " \t\n", -4: "One", -5: "one two", -6: "É É é A a", -7: "w " * 70_000, -8: "x\x00y 你好 a b c"}
    some = odd | {i: t for i, t in texts.items() if i % 7 == 0}
    docs = spark.createDataFrame([(i, t, "x") for i, t in some.items()], "doc_id long, text string, bits string")
    found = {r.doc_id: r.fingerprint for r in simhash.similar_fingerprints(docs).collect()}
    assert found == {i: f"{plain_fingerprint(t):016x}" for i, t in some.items()}


def test_the_hash_is_the_one_of_spark(spark):
    row = spark.range(1).select(F.xxhash64(F.lit("a b ç d")).alias("h")).first()
    assert row.h % 2**64 == xxhash.xxh64_intdigest("a b ç d".encode(), 42)


@pytest.mark.parametrize("radius", [1, 3, 4])
def test_every_pair_within_the_radius_shares_a_key(radius):
    masks = simhash.covering_masks(radius)
    rng = np.random.default_rng(radius)
    for _ in range(3000):
        flipped = sum(1 << int(b) for b in rng.choice(64, radius, replace=False))
        assert any(flipped & mask == 0 for mask in masks)


@pytest.mark.parametrize(("most_paired", "radius"), [(200, 4), (1, 4), (1, 3)])
def test_groups_equal_brute_force(spark, monkeypatch, most_paired, radius):
    """Chains of made-up numbers that drift apart by a few bits a step, around a few centres."""
    monkeypatch.setattr(simhash, "MOST_PAIRED", most_paired)
    rng = np.random.default_rng(1)
    numbers = {0}
    for centre in rng.integers(0, 2**63, 12).tolist():
        for _ in range(25):
            numbers.add(centre)
            for bit in rng.choice(64, rng.integers(1, 7), replace=False):
                centre ^= 1 << int(bit)
    signed = [n - 2**64 if n >> 63 else n for n in numbers]
    found = simhash.links(spark.createDataFrame([(n,) for n in signed], "bits long"), radius).collect()
    component = {n: n for n in signed} | {r.id: r.component for r in found}
    groups = {}
    for n, c in component.items():
        groups.setdefault(c, set()).add(n % 2**64)
    expected = plain_components(numbers, radius)
    assert {frozenset(g) for g in groups.values()} == set(expected.values())
    assert 12 < len(groups) < len(numbers)


def test_copies_and_blank_texts_get_their_smallest_id(spark):
    rows = [(5, "a b c d e f"), (3, "A b c d e f"), (9, None), (7, " "), (8, "something else altogether here now"), (5, "a b c d e f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = simhash.similar_fingerprints(docs).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(3, 3), (5, 3), (5, 3), (7, 7), (8, 8), (9, 7)]
    assert simhash.similar_fingerprints(docs.limit(0)).count() == 0
