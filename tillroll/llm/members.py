"""Which hashes belong to a large set, as a bit table of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A table takes 8 bits an entry, and 2^MOST_BITS at most, so that it can go to every task.
MOST_BITS = 28
PARTS = 16


class Members:
    """Holds every hash that was put in, and some others: about one in eight, more once the table is full.

    Use it to leave out most rows early where a later step is exact.
    """

    def __init__(self, hashes: DataFrame):
        """hashes: one column `hash` of evenly spread 64-bit numbers."""
        self.bits = bits = min(MOST_BITS, max(16, (8 * hashes.count()).bit_length()))

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tables: dict[int, np.ndarray] = {}
            for batch in batches:
                slots = batch["hash"].to_numpy().view(np.uint64) >> np.uint64(64 - bits)
                parts = slots >> np.uint64(bits - 4)
                for part in np.unique(parts):
                    table = tables.setdefault(int(part), np.zeros((1 << bits) // PARTS, np.uint8))
                    table[slots[parts == part] & np.uint64(len(table) - 1)] = 1
            packed = [np.packbits(t).tobytes() for t in tables.values()]
            yield pa.record_batch([pa.array(list(tables), pa.int32()), pa.array(packed, pa.binary())], ["part", "table"])

        part = F.shiftrightunsigned("hash", 60)
        found = hashes.repartition(PARTS, part).mapInArrow(pack, "part int, table binary").toArrow()
        self.table = np.zeros((PARTS, (1 << bits) // PARTS // 8), np.uint8)
        for part, table in zip(found["part"].to_pylist(), found["table"].to_pylist(), strict=True):
            self.table[part] |= np.frombuffer(table, np.uint8)
        self.table = self.table.reshape(-1)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        slots = hashes >> np.uint64(64 - self.bits)
        return (self.table[slots >> np.uint64(3)] >> (np.uint8(7) - (slots & np.uint64(7)).astype(np.uint8)) & 1).astype(bool)
