"""Token-id files in Simple-8b coding.

A 64-bit word holds a 4-bit selector and as many ids as fit side by side in the other 60 bits. Each
block of ids is coded on its own and its first word is listed, so encoding steps through all blocks at
once and decoding handles all words with one selector at once. An id that needs more than 60 bits
escapes: its word holds the low 60 bits and the rest follows in a list of its own.

A file is a row of groups, each of whole documents in ascending order of id. A group is, in
little-endian order: the magic number, then 64-bit counts (documents, documents without an id, ids
before the group in this file, ids, blocks, words, escapes), then the documents' ids and lengths, the
first word of each block, the words, the escapes' high bits, and padding that ends in a line feed.
Spark's text writer puts the groups into files, which makes a rerun of a lost task safe.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.llm.encoding import encoder, gather_runs, vocabulary_path
from cardwatch.llm.words import text_slices

MAGIC = np.frombuffer(b"S8B-ids1", "<u8")[0]
BLOCK = 256
#: Ids in a word by selector; selector 0 is the escape. The width of an id is 60 bits over their number.
COUNTS = np.array([1, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
WIDTHS = 60 // COUNTS
#: The selector for the largest count that isn't above n.
_SELECTOR = np.searchsorted(COUNTS[1:], np.arange(61), side="right")


def _widths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.uint8)


def encode_ids(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(words, first word of each block, high bits of the escapes)`` of unsigned 64-bit values."""
    values = values.astype(np.uint64)
    n = len(values)
    widths = _widths(values)
    best = np.where(widths <= 60, 1, 0).astype(np.uint8)  # ids in a word that starts here; 0: an escape
    widest, span = np.concatenate([widths, np.full(60, 255, np.uint8)]), 1
    for count, width in zip(COUNTS[2:], WIDTHS[2:]):
        while span < count:  # widest[i] covers span values from i on
            step = min(span, count - span)
            widest = np.maximum(widest[:-step], widest[step:])
            span += step
        best[np.flatnonzero(widest[:n] <= width)] = count
    begins = np.arange(0, n, BLOCK)
    ends = np.minimum(begins + BLOCK, n)
    at, live, steps = begins.copy(), np.arange(len(begins)), []
    while len(live):
        place = at[live]
        selector = np.where(best[place] == 0, 0, _SELECTOR[np.minimum(best[place], np.minimum(ends[live] - place, 60))])
        steps.append((live, place, selector))
        at[live] = place + COUNTS[selector]
        live = live[at[live] < ends[live]]
    if not steps:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.uint8)
    place, selector = (np.concatenate([s[k] for s in steps]) for k in (1, 2))
    order = np.argsort(place)
    place, selector = place[order], selector[order]
    words = selector.astype(np.uint64) << np.uint64(60)
    for s in range(1, len(COUNTS)):
        own = np.flatnonzero(selector == s)
        for k in range(COUNTS[s] if len(own) else 0):
            words[own] |= values[place[own] + k] << np.uint64(k * WIDTHS[s])
    escaped = values[place[selector == 0]]
    words[selector == 0] = escaped & np.uint64((1 << 60) - 1)
    return words, np.searchsorted(place, begins), (escaped >> np.uint64(60)).astype(np.uint8)


def decode_ids(words: np.ndarray, high: np.ndarray) -> np.ndarray:
    """All values of a row of words, of any number of blocks."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[selector]
    first = np.cumsum(counts) - counts
    values = np.zeros(counts.sum(), np.uint64)
    for s in range(len(COUNTS)):
        own = np.flatnonzero(selector == s)
        mask = np.uint64((1 << int(WIDTHS[s])) - 1)
        for k in range(COUNTS[s] if len(own) else 0):
            values[first[own] + k] = (words[own] >> np.uint64(k * WIDTHS[s])) & mask
    values[first[selector == 0]] |= high.astype(np.uint64) << np.uint64(60)
    return values


def _group(doc_ids: pa.Array, ids: np.ndarray, sizes: np.ndarray, before: int) -> bytes:
    words, first, high = encode_ids(ids)
    numbers = doc_ids.fill_null(0).to_numpy(zero_copy_only=False).astype("<i8")
    head = np.array([MAGIC, len(sizes), doc_ids.null_count, before, len(ids), len(first), len(words), len(high)], "<u8")
    parts = (head, numbers, sizes.astype("<u8"), first.astype("<u8"), words.astype("<u8"), high)
    data = b"".join(x.tobytes() for x in parts)
    return data + b"\0" * (7 - len(data) % 8)  # the writer's line feed completes the last 8 bytes


def _groups(content: memoryview) -> Iterator[tuple]:
    """``(numbers of the head, document ids, sizes, words, escapes)`` of each group of a file."""
    at = 0
    while at < len(content):
        head = np.frombuffer(content, "<u8", 8, at)
        if head[0] != MAGIC:
            raise ValueError(f"no group of token ids at byte {at}")
        _, docs, _, _, _, blocks, words, high = map(int, head)
        body = np.frombuffer(content, "<u8", 2 * docs + blocks + words, at + 64)
        end = at + 64 + body.nbytes
        yield head, body[:docs].view("<i8"), body[docs : 2 * docs].astype(np.int64), body[2 * docs + blocks :], np.frombuffer(content, np.uint8, high, end)
        at = end + high + 8 - high % 8


def write_token_files(docs: DataFrame, path: str, end_id: int = 2, vocabulary: str | None = None) -> None:
    """Encodes every whole text, appends ``end_id`` and writes the ids to ``path`` in ascending order of ``doc_id``.

    ``docs`` has an integer ``doc_id`` and ``text``; other columns are ignored. Ranges of ids go to
    files of their own, whose names sort as the ranges do. A null or empty text is the end id alone,
    rows with equal ids follow each other, and rows without an id come first. No rows give no groups.
    """
    where = vocabulary or vocabulary_path()

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, before = encoder(where), 0
        for batch in text_slices(batches):
            ids, first = words.encode(batch.column("text"))
            sizes = np.diff(first)
            own = np.full(len(ids) + len(sizes), end_id, np.uint32)
            own[gather_runs(first[:-1] + np.arange(len(sizes)), sizes)] = ids
            data = _group(batch.column("doc_id").cast(pa.int64()), own, sizes + 1, before)
            before += len(own)
            yield pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], ["value"])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(groups, "value binary").select(F.col("value").cast("string")).write.text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of each document: ``start`` counts the ids of all documents before it.

    ``ids`` holds little-endian 32-bit integers.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path"), batch.column("content")):
                total = sum(int(head[4]) for head, *_ in _groups(memoryview(content.as_buffer())))
                yield pa.RecordBatch.from_arrays([pa.array([name.as_py()]), pa.array([total])], ["path", "total"])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path"), batch.column("content")):
                for head, numbers, lengths, words, high in _groups(memoryview(content.as_buffer())):
                    ids = decode_ids(words, high).astype("<u4")
                    first = np.concatenate([[0], np.cumsum(lengths)])
                    raw = pa.BinaryArray.from_buffers(
                        pa.binary(), len(numbers), [None, pa.py_buffer((first * 4).astype(np.int32)), pa.py_buffer(ids)]
                    )
                    missing = np.arange(len(numbers)) < int(head[2])
                    columns = [
                        pa.array([name.as_py()] * len(numbers)), pa.array(numbers, mask=missing),
                        pa.array(first[:-1] + int(head[3])), pa.array(lengths), raw,
                    ]
                    yield pa.RecordBatch.from_arrays(columns, ["path", "doc_id", "within", "n_tokens", "ids"])

    totals = files.mapInArrow(sizes, "path string, total long")
    earlier = Window.orderBy("path").rowsBetween(Window.unboundedPreceding, -1)  # a row for each file
    bases = totals.select("path", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    rows = files.mapInArrow(documents, "path string, doc_id long, within long, n_tokens long, ids binary")
    # A row for each file: at most as many as the writer had partitions, so the ids needn't be shuffled.
    return rows.join(F.broadcast(bases), "path").select("doc_id", (F.col("base") + F.col("within")).alias("start"), "n_tokens", "ids")
