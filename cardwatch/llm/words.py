"""Word and shingle hashes of many texts at once.

Functions here run inside tasks, on the Arrow batches that ``mapInArrow`` hands over. The texts of a
batch are treated as one byte array, so finding and hashing words costs a few numpy passes instead of
a Python step per word. A word's hash is a polynomial over its bytes modulo 2**64, read off a running
sum, then mixed; it depends on nothing but the word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
LOWER = np.where(_UPPER, _BYTES + 32, _BYTES).astype(np.uint8)
WHITE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
#: Bytes that belong to a word: anything but white space, or only letters, digits and non-ASCII text.
SPACED = ~WHITE
ALPHANUMERIC = ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 97) & (_BYTES <= 122)) | _UPPER | (_BYTES >= 128)

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240301).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values whose every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(which: str, n: int) -> np.ndarray:
    if len(_powers[which]) < n:
        steps = np.full(max(n, SLICE_BYTES) + 1, _BASE if which == "up" else _BASE_INVERSE, np.uint64)
        steps[0] = 1
        _powers[which] = np.multiply.accumulate(steps)
    return _powers[which][:n]


class Texts(NamedTuple):
    """``data[offsets[i]:offsets[i + 1]]`` are the UTF-8 bytes of text ``i``; a null text is empty."""

    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words of text ``i`` are numbers ``first[i]`` to ``first[i + 1]``; ``starts`` and ``ends`` are byte positions."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def flat_texts(column: pa.Array, lower: bool = True) -> Texts:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, where, data = column.buffers()
    if len(column) == 0 or data is None:
        return Texts(np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64))
    offsets = np.frombuffer(where, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
    return Texts(LOWER[raw] if lower else raw, offsets - offsets[0])


def find_words(texts: Texts, inside: np.ndarray, breaks: np.ndarray | None = None) -> Words:
    """Maximal runs of bytes for which ``inside`` holds; ``breaks`` marks bytes that begin a new word anyway."""
    data, offsets = texts
    n = len(data)
    if n == 0:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), none, none)
    in_word = np.zeros(n + 1, bool)
    in_word[:n] = inside[data]
    begins = np.ones(n + 1, bool)
    begins[1:] = ~in_word[:-1]
    begins[offsets] = True
    if breaks is not None:
        begins[:n] |= breaks
    starts = np.flatnonzero(in_word & begins)
    ends = np.flatnonzero(in_word[:n] & (begins[1:] | ~in_word[1:])) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power("up", n), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _power("down", n)[starts])
    return Words(hashes, np.searchsorted(starts, offsets), starts, ends)


def rolling_hashes(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hash of each run of ``k`` consecutive words, for every position that has ``k`` words from it on."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for j in range(k):
        total *= np.uint64(_BASE)
        total += hashes[j : j + n]
    return mix(total)


def shingles(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``k``-word shingles in order of position, and where those of each text begin.

    A text with fewer words than ``k``, but at least one, has its whole word sequence as one shingle.
    """
    counts = np.diff(words.first)
    sizes = np.where(counts >= k, counts - k + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    rolled = rolling_hashes(words.hashes, k)
    out = np.zeros(first[-1], np.uint64)
    long = np.repeat(counts >= k, sizes)
    out[long] = rolled[(np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], sizes))[long]]
    for i in np.flatnonzero((counts > 0) & (counts < k)):
        own = words.hashes[words.first[i] : words.first[i + 1]]
        out[first[i]] = rolling_hashes(own, len(own))[0] ^ np.uint64(len(own))
    return out, first


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts batches into slices of about ``size`` bytes of text, at least a row each, which bounds a task's memory."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(lengths, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)
