"""Count and bit tables of a bounded size, merged over all tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: A table of members has at least so many bits for each, as long as it stays below the largest size (16 MB).
BITS_A_MEMBER = 16
LARGEST_TABLE = 1 << 27


def _merged(parts: DataFrame, none: np.ndarray, merge: np.ufunc) -> np.ndarray:
    """Merges a column of equally long arrays in two levels, each a stream through its tasks that holds one array."""

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = none.copy()
        for batch in batches:
            for x in batch.column(0):
                merge(total, np.frombuffer(x.as_buffer(), none.dtype), out=total)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["merged"])

    rows = parts.repartition(16).mapInArrow(combine, "merged binary").coalesce(1).mapInArrow(combine, "merged binary").collect()
    return np.frombuffer(rows[0].merged, none.dtype) if rows else none


def summed_counts(parts: DataFrame, size: int) -> np.ndarray:
    """Elementwise sum of a column of 64-bit count arrays of ``size`` entries."""
    return _merged(parts, np.zeros(size, np.int64), np.add)


def member_bits(keys: DataFrame) -> np.ndarray:
    """A packed bit table of a column of 64-bit hashes: each key has its bit set, and few others have."""
    size = min(LARGEST_TABLE, max(1 << 10, 1 << (BITS_A_MEMBER * keys.count()).bit_length()))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(size, bool)
        for batch in batches:
            bits[batch.column(0).to_numpy() & (size - 1)] = True
        yield pa.RecordBatch.from_arrays([pa.array([np.packbits(bits).tobytes()], pa.binary())], ["bits"])

    return _merged(keys.mapInArrow(mark, "bits binary"), np.zeros(size // 8, np.uint8), np.bitwise_or)


def may_be_member(keys: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """False for keys that aren't in the table of :func:`member_bits`; true for all that are, and a few more."""
    at = keys & (8 * len(bits) - 1)
    return (bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).astype(bool)
