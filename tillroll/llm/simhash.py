"""SimHash fingerprints, and groups of texts whose fingerprints nearly agree.

Pairs are found by covering locality-sensitive hashing. Each of the 64 bits gets a
non-zero vector of radius + 1 binary digits. Every non-zero vector v makes one table,
keyed by the bits whose own vector has an odd product with v. Any `radius` bits leave
some v that is orthogonal to all their vectors, so two fingerprints that differ in no
more bits share a key in that table: no pair within the radius is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.skew import salted_join
from tillroll.llm.components import components
from tillroll.llm.tables import shuffled, stored

#: Shingles hashed at a time, so that a long text takes little memory.
SHINGLES = 1 << 16
#: Members of buckets up to this size are compared in pairs; larger buckets meet at points between them.
MOST_PAIRED = 200


def fingerprint(text: bytes, size: int) -> bytes:
    """Eight bytes; a bit is set if over half the hashes of the text's shingles of `size` words have it set."""
    words = text.lower().split()
    if not words:
        return bytes(8)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    size = min(size, len(words))
    starts = np.concatenate(([0], ends[: len(words) - size] + 1))
    ends = ends[size - 1 :]
    votes = np.zeros(64, np.int64)
    for first in range(0, len(starts), SHINGLES):
        spans = zip(starts[first : first + SHINGLES].tolist(), ends[first : first + SHINGLES].tolist(), strict=True)
        hashes = b"".join([xxhash.xxh64_digest(joined[a:b], 42) for a, b in spans])
        votes += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return np.packbits(votes * 2 > len(starts)).tobytes()


def fingerprints(docs: DataFrame, size: int = 4) -> DataFrame:
    """(doc_id, bits) for every row of docs (doc_id, text): the fingerprint as a 64-bit number.

    Words are split at white space, A-Z in lower case. A text of fewer than `size` words is one
    shingle; NULL and blank texts have fingerprint 0.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = b"".join(fingerprint(text.as_buffer().to_pybytes() if text.is_valid else b"", size) for text in batch["text"])
            yield pa.record_batch([batch["doc_id"], pa.array(np.frombuffer(found, ">i8").astype(np.int64))], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, "doc_id long, bits long")


def covering_masks(radius: int) -> list[int]:
    """2^(radius + 1) - 1 masks of 64 bits; any `radius` bits lie outside at least one of them."""
    vectors = (2 << radius) - 1
    own = [i % vectors + 1 for i in range(64)]
    return [sum((own[i] & v).bit_count() % 2 << i for i in range(64)) for v in range(1, vectors + 1)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _near(a: Column, b: Column, radius: int) -> Column:
    return F.bit_count(a.bitwiseXOR(b)) <= radius


def _meeting_points(members: DataFrame, masks: list[int], radius: int) -> DataFrame:
    """Links (a, b) that connect what lies within the radius in a bucket, at a cost in proportion to its members.

    Two numbers differ in at most `radius` bits exactly if one point lies within half the radius of
    each (rounded up for one of them). Every member names the points around it that differ in
    the bucket's free bits, and is linked to the smallest member that names the same point.
    """
    half = radius // 2
    flips = {}
    for v, mask in enumerate(masks):
        free = [1 << i for i in range(64) if not mask >> i & 1]
        near = {0}
        for _ in range(half + radius % 2):
            near |= {point ^ bit for point in near for bit in free}
        flips[v] = [(_signed(f), f.bit_count() <= half) for f in sorted(near)]
    spark = members.sparkSession
    around = spark.createDataFrame([(v, f, close) for v, fs in flips.items() for f, close in fs], "v int, flip long, close boolean")
    points = members.join(F.broadcast(around), "v").select("v", "bits", "close", F.col("bits").bitwiseXOR(F.col("flip")).alias("point"))
    least = points.where("close").groupBy("v", "point").agg(F.min("bits").alias("least"))
    return points.join(shuffled(least), ["v", "point"]).where("bits <> least").select(F.col("bits").alias("a"), F.col("least").alias("b")).distinct()


def links(distinct: DataFrame, radius: int) -> DataFrame:
    """(id, component) of the graph that links all numbers `bits` at most `radius` bits apart.

    Members of a bucket are first compared with its smallest one. Only buckets that still hold
    several components after that are looked at further.
    """
    masks = covering_masks(radius)
    keys = F.array(*[F.struct(F.lit(v).alias("v"), F.col("bits").bitwiseAND(F.lit(_signed(m))).alias("key")) for v, m in enumerate(masks)])
    rows = distinct.select("bits", F.explode(keys).alias("at")).select("bits", "at.v", "at.key")
    heads = rows.groupBy("v", "key").agg(F.min("bits").alias("head"), F.count("*").alias("size")).where("size > 1").drop("size")
    shared = stored(rows.join(shuffled(heads), ["v", "key"]), "buckets")
    to_head = shared.where((F.col("bits") != F.col("head")) & _near(F.col("bits"), F.col("head"), radius))
    edges = stored(to_head.select(F.col("bits").alias("a"), F.col("head").alias("b")).distinct(), "links")

    placed = shared.join(shuffled(components(edges)).withColumnRenamed("id", "bits"), "bits", "left")
    placed = stored(placed.select("v", "key", "bits", F.coalesce("component", "bits").alias("component")), "buckets")
    several = placed.groupBy("v", "key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("size"))
    undecided = stored(placed.join(shuffled(several.where("low < high").drop("low", "high")), ["v", "key"]), "buckets")
    small, large = undecided.where(F.col("size") <= MOST_PAIRED), undecided.where(F.col("size") > MOST_PAIRED)
    a, b = small.alias("a"), small.alias("b")
    apart = (F.col("a.v") == F.col("b.v")) & (F.col("a.key") == F.col("b.key")) & (F.col("a.bits") < F.col("b.bits"))
    apart &= (F.col("a.component") != F.col("b.component")) & _near(F.col("a.bits"), F.col("b.bits"), radius)
    pairs = a.join(shuffled(b), apart).select(F.col("a.bits").alias("a"), F.col("b.bits").alias("b"))
    return components(edges.union(pairs).union(_meeting_points(large.select("v", "bits"), masks, radius)))


def similar_fingerprints(docs: DataFrame, size: int = 4, radius: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of docs (doc_id, text).

    Texts link if their fingerprints differ in at most `radius` bits; component_id is the smallest
    doc_id that links lead to. Fingerprints are written as 16 hexadecimal digits. NULL and blank
    texts have fingerprint 0 and are linked like others. Rows that repeat a doc_id each give a row.
    """
    signed = stored(fingerprints(docs, size), "fingerprints")
    first = stored(signed.groupBy("bits").agg(F.min("doc_id").alias("first")), "distinct")
    whole = links(first.select("bits"), radius).withColumnRenamed("id", "bits")
    placed = first.join(shuffled(whole), "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    least = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    named = stored(placed.join(shuffled(least), "component").select("bits", "component_id"), "components")
    return salted_join(signed, named, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
