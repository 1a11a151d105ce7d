"""Token ids of many texts, encoding each distinct word only once.

The word-level vocabulary drops white space and never looks across it, so the ids of a text are the
ids of its words in a row. A word that a task has met before costs a lookup instead of an encoding.
Texts that contain a special token's opening go to the tokenizer whole.
"""

from __future__ import annotations

import os
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from cardwatch.llm.words import ALPHANUMERIC, LOWER, WHITE, Texts, find_words, flat_texts

VOCABULARY = "word_bpe_49k.json"
#: Words a task remembers before it starts afresh; bounds its memory, not what it encodes.
REMEMBERED_WORDS = 3_000_000

_ASCII_WORD = ALPHANUMERIC & (np.arange(256) < 128)
_ASCII_MARK = ~ALPHANUMERIC & ~WHITE & (np.arange(256) > 32) & (np.arange(256) < 127)


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def gather_runs(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions ``first[i], first[i] + 1, ...``, ``sizes[i]`` of them for each ``i`` in turn."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - (ends - sizes), sizes)


class WordEncoder:
    """Encodes with ``add_special_tokens=False``; holds the ids of words met so far."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core
        self.tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self.known = 0
        #: Sorted hashes of words, where their ids begin and how many they are; each level is over twice the next.
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.ids = np.zeros(1 << 16, np.uint32)
        self.used = 0

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Adds words by their sorted hashes. Levels merge as they fill up, so a word costs the same however many are known."""
        new = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        sizes = np.fromiter(map(len, new), np.int64, len(new))
        end = self.used + int(sizes.sum())
        if end > len(self.ids):
            self.ids = np.concatenate([self.ids[: self.used], np.zeros(2 * end - self.used, np.uint32)])
        self.ids[self.used : end] = np.fromiter(chain.from_iterable(new), np.uint32, end - self.used)
        level = (hashes, self.used + np.cumsum(sizes) - sizes, sizes)
        while self.levels and len(self.levels[-1][0]) <= 2 * len(level[0]):
            merged = [np.concatenate(pair) for pair in zip(self.levels.pop(), level)]
            order = np.argsort(merged[0], kind="stable")
            level = tuple(column[order] for column in merged)
        self.levels.append(level)
        self.used = end
        self.known += len(hashes)

    def _look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where the ids of each word begin, how many they are, and whether it is known."""
        first, sizes = np.zeros(len(hashes), np.int64), np.zeros(len(hashes), np.int64)
        found = np.zeros(len(hashes), bool)
        for known, begins, counts in self.levels:
            left = np.flatnonzero(~found)
            at = np.minimum(np.searchsorted(known, hashes[left]), len(known) - 1)
            same = known[at] == hashes[left]
            left, at = left[same], at[same]
            first[left], sizes[left], found[left] = begins[at], counts[at], True
        return first, sizes, found

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where those of each text begin (one more entry than texts). A null text has none."""
        raw = flat_texts(column, lower=False)
        texts = Texts(LOWER[raw.data], raw.offsets)
        breaks = np.zeros(len(raw.data), bool)
        breaks[1:] = _ASCII_MARK[raw.data[1:]] & _ASCII_WORD[raw.data[:-1]]
        words = find_words(texts, ~WHITE, breaks)
        distinct, sample, word = np.unique(words.hashes, return_index=True, return_inverse=True)
        if self.known > REMEMBERED_WORDS:
            self._forget()
        begins, counts, found = self._look_up(distinct)
        if not found.all():
            data = texts.data.tobytes()
            missing = sample[~found]
            self._learn(distinct[~found], [data[a:b].decode() for a, b in zip(words.starts[missing], words.ends[missing])])
            begins, counts, found = self._look_up(distinct)
        sizes = counts[word]
        ids = self.ids[gather_runs(begins[word], sizes)]
        first = np.concatenate([[0], np.cumsum(sizes)])[words.first].astype(np.int64)
        return self._with_special(raw, column, ids, first)

    def _with_special(self, raw: Texts, column: pa.Array, ids: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bars = np.flatnonzero((raw.data[:-1] == ord("<")) & (raw.data[1:] == ord("|")))
        if len(bars) == 0:
            return ids, first
        special = set((np.searchsorted(raw.offsets, bars, side="right") - 1).tolist())
        parts = [
            np.array(self.tokenizer.encode(column[i].as_py() or "", add_special_tokens=False).ids, np.uint32)
            if i in special
            else ids[first[i] : first[i + 1]]
            for i in range(len(first) - 1)
        ]
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)


@cache
def encoder(path: str) -> WordEncoder:
    """The encoder of this worker process; later tasks of the process find its words again."""
    return WordEncoder(path)
