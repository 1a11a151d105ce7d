"""Token counts of the fields or sections of documents.

A document is encoded once and whole, as a model will see it. Tokens of a byte-level vocabulary have
known lengths, so a running sum gives each token's span, which is joined to the spans of the sections.
A token that crosses a boundary goes to one section by a stated rule, so the counts of a document's
sections always add up to its tokens.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from cardwatch.llm.words import text_slices

VOCABULARY = "byte_bpe_50k.tiktoken"
#: How the vocabulary's texts were split before merging: contractions, words, numbers, marks, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Which section gets a token that crosses a boundary: the one with most of its characters (the earlier
#: if equal), the one where it starts, or the one where it ends.
RULES = ("majority", "start", "end")


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


@cache
def byte_encoding(path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoding and the number of bytes of each token."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    sizes[list(ranks.values())] = [len(token) for token in ranks]
    return tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), sizes


def allot(starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray, rule: str = "majority") -> np.ndarray:
    """Number of the section for each token; section ``i`` spans ``bounds[i]`` to ``bounds[i + 1]``, without gaps.

    A character may take several tokens. All but the first then start at its end, in the last section at most.
    """
    first = np.minimum(np.searchsorted(bounds, starts, side="right") - 1, max(len(bounds) - 2, 0))
    last = np.maximum(first, np.searchsorted(bounds, ends, side="left") - 1)
    if rule != "majority":
        return first if rule == "start" else last
    chosen = first.copy()
    for i in np.flatnonzero(first != last):
        edges = np.clip(bounds[first[i] : last[i] + 2], starts[i], ends[i])
        chosen[i] += int(np.argmax(np.diff(edges)))
    return chosen


def _line_bounds(data: np.ndarray) -> np.ndarray:
    """Byte positions where lines begin, and the end; a line feed belongs to the line that it ends."""
    inner = np.flatnonzero(data == 10) + 1
    return np.concatenate([[0], inner[inner < len(data)], [len(data)]])


def section_tokens(docs: DataFrame, fields: list[str] | None = None, rule: str = "majority", vocabulary: str | None = None) -> DataFrame:
    """``doc_id, section, start_char, end_char, n_tokens``: a row for each section of each document.

    Without ``fields`` a document is its ``text`` and its sections are the lines, numbered from 0. With
    ``fields`` it is those string columns joined by line feeds, and each column, with the line feed that
    follows it, is a section. Positions count characters of the whole document.

    A null is an empty string. An empty document has one section without tokens, and an empty field is a
    section of its line feed alone. Each row of ``docs`` is counted for itself, repeated or not, and
    columns that aren't named are ignored.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    path = vocabulary or vocabulary_path()
    columns = fields or ["text"]

    def sections(texts: list[str]) -> tuple[bytes, np.ndarray]:
        if not fields:
            data = texts[0].encode()
            return data, _line_bounds(np.frombuffer(data, np.uint8))
        parts = [text.encode() for text in texts]
        sizes = [len(part) + 1 for part in parts[:-1]] + [len(parts[-1])]
        return b"\n".join(parts), np.concatenate([[0], np.cumsum(sizes)])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, token_bytes = byte_encoding(path)
        for batch in text_slices(batches, "c0"):
            bounds, tokens = [], []
            for texts in zip(*(batch.column(f"c{i}").to_pylist() for i in range(len(columns)))):
                data, edges = sections([text or "" for text in texts])
                characters = np.concatenate([[0], np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)])
                ends = np.cumsum(token_bytes[encoding.encode_ordinary(data.decode())])
                starts = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
                section = allot(characters[starts], characters[ends], characters[edges], rule)
                bounds.append(characters[edges])
                tokens.append(np.bincount(section, minlength=len(edges) - 1))
            sizes = np.array([len(x) for x in tokens])
            out = [
                batch.column("doc_id").take(pa.array(np.repeat(np.arange(len(sizes)), sizes))),
                pa.array(np.concatenate([np.arange(n) for n in sizes]).astype(np.int32)),
                pa.array(np.concatenate([x[:-1] for x in bounds])),
                pa.array(np.concatenate([x[1:] for x in bounds])),
                pa.array(np.concatenate(tokens)),
            ]
            yield pa.RecordBatch.from_arrays(out, ["doc_id", "section", "start_char", "end_char", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", *(docs[name].cast("string").alias(f"c{i}") for i, name in enumerate(columns)))
    return texts.mapInArrow(count, f"doc_id {kind}, section int, start_char long, end_char long, n_tokens long")
