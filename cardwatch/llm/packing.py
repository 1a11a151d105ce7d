"""Packing examples into training sequences under several limits at once.

A sequence may hold so many tokens, so many segments and so many tokens that bear loss. Each example
is a vector of these three demands, and the next one placed is the one whose demand has the largest
dot product with the room that the sequence has left: it uses most of what is plentiful. Every example is one
segment, so that limit doesn't tell them apart; it bounds how much short ones can fill. Where no whole
example fits any more, the head of the largest is cut off to close the gap.

Every task packs the documents of its own partition, a bounded pool at a time, so no data is shuffled
and a lost task is simply packed again. The last documents of a task, and texts so short that as many as may
share a sequence don't fill it, go to sequences whose lengths are powers of two, which need no padding either.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.encoding import encoder, vocabulary_path
from cardwatch.llm.words import text_slices

#: Examples that a task holds open at a time.
POOL = 1024
ROWS_PER_BATCH = 2000


class Limits(NamedTuple):
    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048


class _Packer:
    """Places examples; ``pieces`` collects (example id, start, ids, example length, sequence, offset, loss tokens)."""

    def __init__(self, limits: Limits, cut: bool, first_sequence: int):
        self.limits, self.cut, self.sequence = limits, cut, first_sequence
        self.examples: list = [None] * POOL  # (id, ids)
        self.start = np.zeros(POOL, np.int64)  # tokens already placed
        self.size = np.zeros(POOL, np.int64)
        self.prompt = np.zeros(POOL, np.int64)  # tokens before the first that bears loss
        self.used = 0
        self.pieces: list[tuple] = []

    def _loss(self, start, prompt, size):
        return np.minimum(size - start, np.maximum(size - np.maximum(start, prompt), 0))

    def _place(self, i: int, length: int, offset: int) -> int:
        """Puts the next ``length`` tokens of example ``i`` at ``offset``; returns how many of them bear loss."""
        example, ids = self.examples[i]
        a = int(self.start[i])
        loss = max(0, a + length - max(a, int(self.prompt[i])))
        self.pieces.append((example, a, ids[a : a + length], len(ids), self.sequence, offset, loss))
        self.start[i] += length
        return loss

    def _room_for(self, i: int, tokens: int, loss: int) -> int:
        """Tokens of example ``i`` that fit when it may be cut."""
        a, prompt = int(self.start[i]), int(self.prompt[i])
        return min(tokens, int(self.size[i]) - a, max(prompt - a, 0) + loss)

    def add(self, example, ids: np.ndarray, prompt: int) -> None:
        i = self.used
        self.examples[i], self.start[i], self.size[i], self.prompt[i] = (example, ids), 0, len(ids), prompt
        self.used += 1
        while True:  # what fills a sequence alone
            rest = int(self.size[i] - self.start[i])
            length = self._room_for(i, self.limits.tokens, self.limits.loss_tokens)
            if length == rest and rest < self.limits.tokens:
                break
            self._place(i, length, 0)
            self.sequence += 1
            if length == rest:
                self.used -= 1
                return
        if self.used == POOL:
            self.fill(self.limits.tokens)

    def fill(self, tokens: int) -> None:
        """Fills one sequence of at most ``tokens`` from the pool."""
        n, limits = self.used, self.limits
        start, size, prompt = self.start[:n], self.size[:n], self.prompt[:n]
        demand = size - start
        loss_demand = self._loss(start, prompt, size)
        if self.cut and (most := int(np.sort(demand)[-limits.segments :].sum())) < tokens:
            tokens = 1 << (most.bit_length() - 1)
        room, segments, loss = tokens, limits.segments, limits.loss_tokens
        while room and segments:
            fits = (demand > 0) & (demand <= room) & (loss_demand <= loss)
            score = demand * (room / limits.tokens**2) + loss_demand * (loss / limits.loss_tokens**2)
            i = int(np.argmax(np.where(fits, score, -1.0)))
            length = int(demand[i])
            if not fits[i]:
                length = 0
            if self.cut and (segments == 1 or not length):  # the head of the largest may fill more
                largest = int(np.argmax(demand))
                if (part := self._room_for(largest, room, loss)) > length:
                    i, length = largest, part
            if not length:
                break
            loss -= self._place(i, length, tokens - room)
            room -= length
            segments -= 1
            demand[i] -= length
            loss_demand[i] = self._loss(self.start[i], self.prompt[i], self.size[i])
        self.sequence += 1
        left = np.flatnonzero(demand > 0)
        self.examples[: len(left)] = [self.examples[i] for i in left]
        for column in (self.start, self.size, self.prompt):
            column[: len(left)] = column[left]
        self.used = len(left)

    def finish(self) -> None:
        """Empties the pool. The rest that can't fill a sequence goes to sequences of 2**k tokens."""
        while self.used:
            rest = int((self.size[: self.used] - self.start[: self.used]).sum())
            whole = rest >= self.limits.tokens or not self.cut
            self.fill(self.limits.tokens if whole else 1 << (rest.bit_length() - 1))


def pack_documents(
    docs: DataFrame,
    limits: Limits = Limits(),
    end_id: int = 1,
    prompt: str | None = None,
    cut: bool = True,
    vocabulary: str | None = None,
) -> DataFrame:
    """A row per piece: ``doc_id, start, length, ids, doc_tokens, loss_tokens, sequence_id, offset``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. An example's ids are those of its
    text and then ``end_id``. With ``prompt``, the ids of that column come first and bear no loss. ``ids``
    is a piece's ids as little-endian 32-bit integers, ``start`` the example's ids before it and
    ``offset`` its place in the sequence. With ``cut=False`` only examples beyond a limit are cut.

    A null or empty text is an example of the end id alone. Equal rows are separate examples, a null
    ``doc_id`` stays null, and no rows give no pieces. Sequence ids are unique, not consecutive.
    """
    path = vocabulary or vocabulary_path()
    columns = ["doc_id", "text"] + ([F.col(prompt).alias("prompt")] if prompt else [])
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, start long, length long, ids binary, doc_tokens long, loss_tokens long, sequence_id long, offset long"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(limits, cut, TaskContext.get().partitionId() << 36)
        words = encoder(path)
        id_column = None

        def rows() -> pa.RecordBatch:
            example, start, ids, size, sequence, offset, loss = zip(*packer.pieces)
            packer.pieces.clear()
            numbers = (start, [len(x) for x in ids], [x.tobytes() for x in ids], size, loss, sequence, offset)
            kinds = (pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 4)
            names = ["doc_id", "start", "length", "ids", "doc_tokens", "loss_tokens", "sequence_id", "offset"]
            return pa.RecordBatch.from_arrays([pa.array(example, id_column), *map(pa.array, numbers, kinds)], names)

        for batch in text_slices(batches):
            id_column = batch.column("doc_id").type
            ids, first = words.encode(batch.column("text"))
            before, asked = words.encode(batch.column("prompt")) if prompt else (ids[:0], np.zeros(len(first), np.int64))
            for i, example in enumerate(batch.column("doc_id").to_pylist()):
                question = before[asked[i] : asked[i + 1]]
                own = np.concatenate([question, ids[first[i] : first[i + 1]], [end_id]]).astype("<u4")
                packer.add(example, own, len(question))
                if len(packer.pieces) >= ROWS_PER_BATCH:
                    yield rows()
        packer.finish()
        if packer.pieces:
            yield rows()

    return docs.select(*columns).mapInArrow(pack, schema)
