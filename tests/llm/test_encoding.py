"""Encoding words that come in many small batches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from cardwatch.llm import encoding


def test_learning_a_word_costs_the_same_however_many_are_known(monkeypatch):
    texts = [[f"{chr(97 + i % 26)}{chr(97 + i // 26)}{'xyz'[j % 3] * (j + 1)} the" for j in range(9)] for i in range(200)]
    sorted_words = []
    argsort = np.argsort
    monkeypatch.setattr(np, "argsort", lambda x, **options: sorted_words.append(len(x)) or argsort(x, **options))
    words, tokenizer = encoding.WordEncoder(encoding.vocabulary_path()), Tokenizer.from_file(encoding.vocabulary_path())
    for batch in texts * 2:
        ids, first = words.encode(pa.array(batch))
        expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in batch]
        assert [ids[a:b].tolist() for a, b in zip(first, first[1:])] == expected
    assert words.known == 1801
    assert sum(sorted_words) < 12 * 1801


def test_words_are_learnt_again_once_the_store_was_emptied(monkeypatch):
    monkeypatch.setattr(encoding, "REMEMBERED_WORDS", 3)
    words = encoding.WordEncoder(encoding.vocabulary_path())
    batches = [pa.array(["one two three four"]), pa.array(["four five one"]), pa.array(["one two three four"])]
    ids = [words.encode(batch)[0].tolist() for batch in batches]
    assert ids[0] == ids[2] and len(ids[1]) == 3
