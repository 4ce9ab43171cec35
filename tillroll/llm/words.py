"""Vectorised word and shingle hashes over Arrow text columns.

Texts are read as UTF-8 bytes. A byte table says which bytes belong to words and
which bytes count as equal; everything else separates words. Where case and
punctuation of every script matter, texts are read as code points instead. Work is
done in chunks of about CHUNK_BYTES, so memory stays bounded whatever a batch holds;
a single longer text makes a chunk of its own.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20
WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"

_STEP = np.uint64(0x9E3779B97F4A7C15)
_JOIN = np.uint64(0xD1342543DE82EF95)


class Chunk(NamedTuple):
    """Some rows' texts: their bytes or code points end to end, and where each row starts and ends in them."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Hash and first place of every word; words of row r are rows[r]:rows[r + 1]."""

    hashes: np.ndarray
    starts: np.ndarray
    rows: np.ndarray


def byte_table(separators: bytes, fold_case: bool) -> np.ndarray:
    """A 64-bit code per byte, 0 for separators; A-Z share the codes of a-z if fold_case."""
    codes = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
    if fold_case:
        codes[65:91] = codes[97:123]
    codes[list(separators)] = 0
    return codes


#: Words as they are written, split at white space.
EXACT = byte_table(WHITE_SPACE, fold_case=False)
#: Words split at white space, without regard to the case of A-Z.
FOLDED = byte_table(WHITE_SPACE, fold_case=True)
#: Letters only, without regard to the case of A-Z.
LETTERS = byte_table(bytes(b for b in range(128) if not chr(b).isalpha()), fold_case=True)


@cache
def alphanumeric() -> np.ndarray:
    """A 64-bit code per code point, 0 for all but letters and digits."""
    codes = np.random.default_rng(20240229).integers(1, 2**63, sys.maxunicode + 1, dtype=np.uint64)
    codes[[not chr(c).isalnum() for c in range(len(codes))]] = 0
    return codes


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def chunks(column: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """The column's texts in chunks; NULL counts as an empty text."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return
    _, ends, content = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(content, np.uint8) if content else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        yield Chunk(row, data[offsets[row] : offsets[last]], offsets[row : last + 1] - offsets[row])
        row = last


def folded_chunks(column: pa.Array) -> Iterator[Chunk]:
    """The column's texts in chunks of code points, with case folded by Unicode's rules."""
    for first_row, data, offsets in chunks(column):
        content = data.tobytes()
        texts = [content[a:b].decode(errors="replace").casefold() for a, b in pairwise(offsets.tolist())]
        points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        yield Chunk(first_row, points, np.cumsum([0, *map(len, texts)]))


_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd step and their inverses modulo 2^64."""
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, CHUNK_BYTES + 1)
        step = np.full(size, _STEP)
        step[0] = 1
        back = np.full(size, np.uint64(pow(int(_STEP), -1, 1 << 64)))
        back[0] = 1
        _powers, _inverses = np.cumprod(step, dtype=np.uint64), np.cumprod(back, dtype=np.uint64)
    return _powers, _inverses


def words(chunk: Chunk, codes: np.ndarray) -> Words:
    """All words of a chunk; equal words have equal hashes wherever they stand."""
    _, data, offsets = chunk
    values = codes[data]
    inside = values != 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    row_starts = offsets[:-1][offsets[:-1] < len(data)]
    first[row_starts] = inside[row_starts]
    starts = np.flatnonzero(first)
    if not len(starts):
        return Words(np.empty(0, np.uint64), starts, np.zeros(len(offsets), np.int64))
    powers, inverses = _tables(len(data))
    values *= powers[: len(data)]
    hashes = mix(np.add.reduceat(values, starts) * inverses[starts])
    return Words(hashes, starts, np.searchsorted(starts, offsets))


def joined(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of `size` consecutive words, by its first word."""
    n = max(0, len(hashes) - size + 1)
    out = np.full(n, np.uint64(size))
    for k in range(size):
        out *= _JOIN
        out += hashes[k : n + k]
    return mix(out)


def shingle_sets(found: Words, size: int) -> Iterator[np.ndarray]:
    """Each row's distinct shingles of `size` words, sorted; a shorter text is one shingle, an empty one none."""
    runs = joined(found.hashes, size)
    for begin, end in zip(found.rows[:-1], found.rows[1:], strict=True):
        if end - begin >= size:
            run = np.sort(runs[begin : end - size + 1])
            yield run[np.concatenate(([True], run[1:] != run[:-1]))]
        elif end > begin:
            yield joined(found.hashes[begin:end], int(end - begin))
        else:
            yield runs[:0]
