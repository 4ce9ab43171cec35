"""A compressed full-text index over sequences of words, searched backwards."""

from __future__ import annotations

import numpy as np


class Bits:
    """A packed bit vector that counts the ones before a position."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros(-(-(len(bits) + 1) // 64) * 64, np.uint8)
        padded[: len(bits)] = bits
        self.blocks = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.blocks), dtype=np.int32)[:-1])).astype(np.int32)

    def rank(self, at: np.ndarray) -> np.ndarray:
        block = at >> 6
        mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[block] + np.bitwise_count(self.blocks[block] & mask)


class FmIndex:
    """Burrows-Wheeler transform of a sequence in a wavelet tree, one packed bit vector a level.

    symbols are numbers from 0 and end with 0, which stands between texts and is never searched for.
    Suffixes are sorted by their first `depth` symbols at least, enough for patterns of that length.
    """

    def __init__(self, symbols: np.ndarray, depth: int):
        n = len(symbols)
        order, ranks, width = np.argsort(symbols, kind="stable"), symbols.astype(np.int64), 1
        while width < depth:
            following = np.zeros(n, np.int64)
            following[: max(0, n - width)] = ranks[width:] + 1
            keys = ranks * (n + 1 + int(ranks.max(initial=0))) + following
            order = np.argsort(keys, kind="stable")
            changed = np.concatenate(([False], keys[order[1:]] != keys[order[:-1]]))
            ranks = np.empty(n, np.int64)
            ranks[order] = np.cumsum(changed)
            width *= 2
            if ranks[order[-1]] == n - 1:
                break
        self.size = n
        transformed = symbols[order - 1]
        self.starts = np.concatenate(([0], np.cumsum(np.bincount(symbols)))).astype(np.int64)
        self.levels, rest = [], transformed
        for shift in reversed(range(max(1, int(symbols.max(initial=0)).bit_length()))):
            ones = (rest >> shift & 1).astype(np.uint8)
            self.levels.append((shift, Bits(ones), n - int(ones.sum())))
            rest = np.concatenate((rest[ones == 0], rest[ones == 1]))
        self.firsts = np.searchsorted(self._sorted_keys(rest), self._sorted_keys(np.arange(len(self.starts) - 1)))

    def _sorted_keys(self, symbols: np.ndarray) -> np.ndarray:
        """Symbols by their reversed bits, the order in which the last level holds them."""
        keys = np.zeros(len(symbols), np.int64)
        for place, (shift, _, _) in enumerate(self.levels):
            keys |= (symbols >> shift & 1).astype(np.int64) << place
        return keys

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffix ranges of patterns with one more symbol in front."""
        both, wanted = np.concatenate((low, high)), np.concatenate((symbols, symbols))
        for shift, bits, zeros in self.levels:
            ones = bits.rank(both)
            both = np.where(wanted >> shift & 1, zeros + ones, both - ones)
        seen = self.starts[wanted] + both - self.firsts[wanted]
        return seen[: len(low)], seen[len(low) :]
