"""Phrases whose words stand together more often than the counts of their parts suggest.

Mined relation by relation. The occurrence relation holds, sorted by piece and
position, every word that is frequent enough to be part of a frequent phrase. To find
phrases that are one word longer, the occurrences of the phrases so far are
merge-joined with those of the words that follow them in the same piece, grouped and
counted over all documents; occurrences of rare groups are left out before the next
length. All pieces of a document lie in one block of the stored relation, so the merge
join needs no shuffle, and counts are added up in each task before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import words as W
from tillroll.llm.members import Members
from tillroll.llm.tables import stored
from tillroll.llm.top import top

PIECE_ENDS = b".,;:!?\x0a\x0b\x0c\x0d"
WORDS = W.byte_table(b" \t" + PIECE_ENDS, fold_case=True)
ENDS = np.isin(np.arange(256), list(PIECE_ENDS))
ENDS_TO_SPACES = bytes.maketrans(PIECE_ENDS, b" " * len(PIECE_ENDS))
UNKNOWN = "und"

#: One row holds the occurrences of words and of phrases in about W.CHUNK_BYTES of text.
RELATION = "words binary, phrases binary"


def occurrences(texts: pa.Array, langs: pa.Array) -> Iterator[tuple[W.Chunk, np.ndarray, np.ndarray, np.ndarray]]:
    """For each chunk of texts its words: places, ids and first bytes.

    Places rise through the chunk; only neighbours in one piece have places that follow each other. A
    word's id depends on the language, so that each language is counted by itself.
    """
    codes = {lang: np.uint64(xxhash.xxh64_intdigest(lang)) for lang in langs.unique().to_pylist()}
    own = np.array([codes[lang] for lang in langs.to_pylist()], np.uint64)
    for chunk in W.chunks(texts):
        found = W.words(chunk, WORDS)
        row = np.repeat(np.arange(len(found.rows) - 1), np.diff(found.rows))
        piece = np.cumsum(ENDS[chunk.data])[found.starts] + row
        places = np.arange(len(row)) + np.cumsum(np.diff(piece, prepend=0) > 0)
        yield chunk, places, W.mix(found.hashes + own[chunk.first_row + row]), found.starts


def merged(places: np.ndarray, words: np.ndarray, starts: np.ndarray, phrases: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge-joins phrases of `length` words with the words that follow them: start, phrase and next word of each match."""
    if not len(places):
        return starts[:0], phrases[:0], words
    at = np.minimum(np.searchsorted(places, starts + length), len(places) - 1)
    follows = places[at] == starts + length
    return starts[follows], phrases[follows], words[at[follows]]


def longer_id(phrase: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The id of a phrase with one more word."""
    return W.mix(phrase * np.uint64(3) + word)


def _members(groups: DataFrame):
    """The ids of groups for a semi-join in tasks. A few other ids pass too; exact counts leave them out later."""
    return groups.sparkSession.sparkContext.broadcast(Members(groups.select(F.col("id").alias("hash"))))


def word_counts(docs: DataFrame) -> DataFrame:
    """(lang, id, phrase, f): every word and its number of occurrences."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                own = batch.filter(pc.equal(batch["lang"], lang))
                for chunk, _, words, begins in occurrences(own["text"], own["lang"]):
                    text, ends = chunk.data.tobytes().lower().translate(ENDS_TO_SPACES), np.append(begins[1:], len(chunk.data))
                    ids, first, counts = np.unique(words, return_index=True, return_counts=True)
                    found = [text[a:b].rstrip() for a, b in zip(begins[first].tolist(), ends[first].tolist(), strict=True)]
                    columns = [pa.repeat(lang, len(ids)), pa.array(ids.view(np.int64)), pa.array(found, pa.binary()).cast(pa.string()), pa.array(counts)]
                    yield pa.record_batch(columns, ["lang", "id", "phrase", "f"])

    return docs.mapInArrow(count, "lang string, id long, phrase string, f long").groupBy("lang", "id", "phrase").agg(F.sum("f").alias("f"))


def _packed(places: np.ndarray, ids: np.ndarray) -> bytes:
    """Sorted occurrences in two or three bytes each: steps between places are small, and few ids make up most of a text."""
    columns = [pa.array(np.diff(places, prepend=0)), pa.array(ids).dictionary_encode()]
    batch, sink = pa.record_batch(columns, ["steps", "ids"]), pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpacked(packed: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    batch = pa.ipc.open_stream(packed.as_buffer()).read_next_batch()
    return np.cumsum(batch["steps"].to_numpy()), batch["ids"].dictionary_decode().to_numpy()


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for words, phrases in zip(*batch.columns, strict=True):
            known = _unpacked(words)
            yield *known, *(_unpacked(phrases) if phrases.is_valid else known)


def _relation(words: bytes, phrases: bytes | None) -> pa.RecordBatch:
    return pa.record_batch([pa.array([words], pa.binary()), pa.array([phrases], pa.binary())], ["words", "phrases"])


def word_relation(docs: DataFrame, frequent: DataFrame) -> DataFrame:
    """The occurrence relation of frequent words. Its phrases are those words too, and aren't stored again."""
    known = _members(frequent)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, places, words, _ in occurrences(batch["text"], batch["lang"]):
                held = known.value.holds(words)
                yield _relation(_packed(places[held], words[held]), None)

    return stored(docs.mapInArrow(keep, RELATION), "occurrences")


def phrase_counts(relation: DataFrame, length: int, least_count: int) -> DataFrame:
    """(id, head, word, f) of the frequent phrases that are one word longer than the relation's, which have `length` words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            _, heads, words = merged(*row, length)
            _, first, counts = np.unique(longer_id(heads, words), return_index=True, return_counts=True)
            yield pa.record_batch([pa.array(heads[first].view(np.int64)), pa.array(words[first].view(np.int64)), pa.array(counts)], ["head", "word", "f"])

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heads, words = [batch[name].to_numpy().view(np.uint64) for name in ("head", "word")]
            yield batch.append_column("id", pa.array(longer_id(heads, words).view(np.int64)))

    counted = relation.mapInArrow(count, "head long, word long, f long").groupBy("head", "word").agg(F.sum("f").alias("f"))
    return counted.where(F.col("f") >= least_count).mapInArrow(identify, "head long, word long, f long, id long")


def longer_relation(relation: DataFrame, length: int, frequent: DataFrame) -> DataFrame:
    """The relation with its phrases replaced by the frequent ones that are one word longer, and only the words that may follow them."""
    known = _members(frequent)

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for places, words, starts, phrases in _rows(batches):
            starts, heads, last = merged(places, words, starts, phrases, length)
            longer = longer_id(heads, last)
            held = known.value.holds(longer)
            starts, longer = starts[held], longer[held]
            next_ones = np.isin(places, starts + length + 1, assume_unique=True)
            yield _relation(_packed(places[next_ones], words[next_ones]), _packed(starts, longer))

    return stored(relation.mapInArrow(extend, RELATION), "occurrences")


def named(groups: DataFrame, shorter: DataFrame, words: DataFrame) -> DataFrame:
    """(lang, id, phrase, f) for groups (id, head, word, f), from the names of their heads and of single words."""
    heads = shorter.select(F.col("id").alias("head"), "lang", F.col("phrase").alias("first"))
    last = words.select(F.col("id").alias("word"), F.col("phrase").alias("last"))
    return groups.join(heads, "head").join(last, "word").select("lang", "id", F.concat_ws(" ", "first", "last").alias("phrase"), "f")


def scored(groups: DataFrame) -> DataFrame:
    """(lang, phrase, a, l, r, score) for the groups (lang, phrase, f) of several words.

    a is the phrase's count, l and r are those of the two parts of the cut with the lowest score.
    """
    n_words = F.size(F.split("phrase", " "))
    cuts = groups.where(n_words > 1).select("lang", "phrase", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), n_words - 1)).alias("cut"))
    cuts = cuts.selectExpr("*", "substring_index(phrase, ' ', cut) AS first", "substring(phrase, length(first) + 2) AS rest")
    first, rest = [groups.select("lang", F.col("phrase").alias(part), F.col("f").alias(count)) for part, count in (("first", "l"), ("rest", "r"))]
    # Exact up to counts of 10^14: no product has more than 38 digits.
    whole = "CAST({} AS DECIMAL(14, 0))".format
    score = f"CAST(1000000 AS DECIMAL(7, 0)) * ({whole('a')} * {whole('a')}) DIV ({whole('l')} * {whole('r')})"
    lowest = cuts.join(first, ["lang", "first"]).join(rest, ["lang", "rest"]).withColumn("score", F.expr(score))
    return lowest.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best")).select("lang", "phrase", "a", "best.l", "best.r", "best.score")


def not_part_of_longer(phrases: DataFrame, percent: int) -> DataFrame:
    """phrases (lang, phrase, a, ...) without those that mostly stand inside one longer phrase of the table.

    That is the case if the longer one has at least `percent` hundredths of their count.
    """
    words = F.split("phrase", " ")
    inner = phrases.select("lang", "a", words.alias("w"), F.explode(F.sequence(F.lit(2), F.size(words))).alias("size"))
    inner = inner.where(F.col("size") < F.size("w")).select("lang", "a", "w", "size", F.explode(F.expr("sequence(1, size(w) - size + 1)")).alias("at"))
    inner = inner.groupBy("lang", F.array_join(F.slice("w", F.col("at"), F.col("size")), " ").alias("phrase")).agg(F.max("a").alias("longer"))
    return phrases.join(inner, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * percent)).drop("longer")


def collocations(docs: DataFrame, most_words: int = 3, least_count: int = 10, percent: int = 50, k: int = 2000) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the k strongest phrases of each language in docs (text, lang).

    Pieces end at .,;:!? and line breaks, words at spaces and tabs; A-Z count as lower case. A phrase has
    2 to most_words words and at least least_count occurrences a. Cut in two parts that occur l and r times,
    it scores 1,000,000 * a * a / (l * r), rounded down; the cut with the lowest score counts. Phrases that
    mostly stand inside a longer one are left out (see not_part_of_longer). n is the language's number
    of words. A NULL lang counts as 'und'; NULL and blank texts have no words; repeated rows count again.
    """
    docs = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang"))
    all_words = stored(word_counts(docs), "words")
    words = all_words.where(F.col("f") >= least_count)
    levels, relation, frequent = [words], word_relation(docs, words), words
    for length in range(1, most_words):
        if length > 1:
            relation = longer_relation(relation, length - 1, frequent)
        frequent = stored(phrase_counts(relation, length, least_count), "phrases")
        levels.append(stored(named(frequent, levels[-1], words), "named"))
    candidates = stored(scored(reduce(DataFrame.union, levels).select("lang", "phrase", "f")), "scored")
    order = [F.desc("score"), F.desc("a"), F.col("phrase")]
    best = top(not_part_of_longer(candidates, percent), "lang", order, k)
    totals = all_words.groupBy("lang").agg(F.sum("f").alias("n"))
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
