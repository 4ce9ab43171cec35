"""Byte-level BPE encoding and decoding.

A rank vocabulary (bytes to rank, the `.tiktoken` format) is turned into a
sentencepiece BPE model: each byte becomes one character, each entry a piece
scored by its negative rank, and the normaliser leaves texts alone. Merging the
best-scored neighbours first is then the same as merging the lowest rank first.
Every match of the split pattern is encoded on its own; decoding maps ids back
to bytes.
"""

from __future__ import annotations

import base64
import hashlib
import os
import struct
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The split pattern published with the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
#: Pre-tokens whose ids a worker remembers before it starts afresh.
REMEMBERED = 100_000

#: One character per byte, none of them white space or special to sentencepiece.
BYTE_CHARS = [chr(0x100 + b) for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: base64 of the bytes, a space, the rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def _message(field: int, content: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(content)) + content


def _number(field: int, n: int) -> bytes:
    return _varint(field << 3) + _varint(n)


def build_model(ranks: dict[bytes, int]) -> bytes:
    """The serialised sentencepiece model. Piece 0 is the unknown piece; rank order gives the others."""
    def piece(text: str, score: float, kind: int) -> bytes:
        return _message(1, _message(1, text.encode()) + b"\x15" + struct.pack("<f", score) + _number(3, kind))

    pieces = [piece("<unk>", 0.0, 2)]
    for token, rank in sorted(ranks.items(), key=lambda item: item[1]):
        pieces.append(piece("".join(BYTE_CHARS[b] for b in token), -float(rank), 1))
    trainer = _number(3, 2) + _number(4, len(pieces))  # model type BPE, vocabulary size
    normalizer = _message(1, b"identity") + _number(3, 0) + _number(4, 0) + _number(5, 0)
    return b"".join(pieces) + _message(2, trainer) + _message(3, normalizer)


class Codec:
    """Encodes texts to ids and decodes ids to bytes."""

    def __init__(self, ranks: dict[bytes, int], model: bytes | None = None):
        self.ranks = ranks
        self.by_piece = sorted(ranks.values())
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model or build_model(ranks))
        self.split = regex.compile(PATTERN).findall
        self.known: dict[str, tuple[int, ...]] = {}

    def _learn(self, tokens: set[str]) -> None:
        rest = []
        for token in tokens:
            rank = self.ranks.get(token.encode())
            if rank is None:
                rest.append(token)
            else:
                self.known[token] = (rank,)
        chars = [token.encode().decode("latin-1").translate(BYTE_CHARS) for token in rest]
        for token, ids in zip(rest, self.pieces.encode(chars, num_threads=1), strict=True):
            self.known[token] = tuple([self.by_piece[i - 1] for i in ids])

    def encode(self, text: str) -> list[int]:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        tokens = self.split(text)
        if missing := set(tokens).difference(self.known):
            self._learn(missing)
        return list(chain.from_iterable(map(self.known.__getitem__, tokens)))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids))


def _ranks_path(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS)


def encode_texts(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """(doc_id, ids array<int>) for every row of docs (doc_id, text). A NULL text has no ids, as an empty one."""
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(_ranks_path(ranks_path)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(ranks.value)
        for batch in batches:
            ids = [codec.encode(text.as_py() or "") for text in batch["text"]]
            yield pa.record_batch([batch["doc_id"], pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """(doc_id, text) for every row of encoded (doc_id, ids); NULL ids give an empty text.

    Ids cut from the middle of a text may not be valid UTF-8; bad bytes become U+FFFD.
    """
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(_ranks_path(ranks_path)))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bytes_of = {rank: token for token, rank in ranks.value.items()}
        for batch in batches:
            texts = [b"".join(bytes_of[i] for i in ids.as_py() or ()).decode(errors="replace") for ids in batch["ids"]]
            yield pa.record_batch([batch["doc_id"], pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select(F.col("doc_id").cast("long"), "ids").mapInArrow(decode, "doc_id long, text string")


def round_trip_digests(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Encodes every text, decodes its ids again, and returns a digest of both.

    One row per row of docs: doc_id, n_tokens, ids_sha256 (of the decimal ids joined by
    commas) and decoded_sha256 (of the decoded bytes). NULL counts as an empty text.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(_ranks_path(ranks_path)))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(ranks.value)
        decimal = {rank: str(rank) for rank in ranks.value.values()}
        for batch in batches:
            counts, id_digests, text_digests = [], [], []
            for text in batch["text"]:
                ids = codec.encode(text.as_py() or "")
                counts.append(len(ids))
                id_digests.append(hashlib.sha256(",".join(map(decimal.__getitem__, ids)).encode()).hexdigest())
                text_digests.append(hashlib.sha256(codec.decode(ids)).hexdigest())
            yield pa.record_batch(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(id_digests, pa.string()), pa.array(text_digests, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(digest, schema)
