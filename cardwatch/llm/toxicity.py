"""Severity of toxic language by ordinal regression on word features.

A cumulative-link model has one weight per word, shared by all grades, and one threshold per step
between grades: P(grade >= g) = sigmoid(weights . features - threshold[g]). The features of a text are
the words that labelled toxic texts use clearly more often than others, each counted as
log(1 + occurrences). Of near copies among the labelled texts one is used, or the words of a text that
happens to have many copies would pass for signs of its grade.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardwatch.llm.words import ALPHANUMERIC, find_words, flat_texts, mix, shingles, text_slices

#: Labelled rows that the model is fitted on, at most.
LABELLED_ROWS = 10_000
#: How many standard deviations a word's share in toxic texts must lie above its share in the others.
MIN_DEVIATION = 6.0
#: Texts that share the least shingle hash under any of so many orders pass for copies of one another.
_ORDERS = 3
_SHINGLE = 5


class SeverityModel(NamedTuple):
    """Word hashes in ascending order, a weight for each, and a threshold for each grade from 1 on."""

    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def chances(self, sums: np.ndarray) -> np.ndarray:
        """P(grade >= g) for each text and grade g from 1 on."""
        return _sigmoid(sums[:, None] - self.thresholds)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def _select(row: np.ndarray, word: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Hashes of the words whose share of toxic texts stands out, from distinct (text, word) pairs."""
    words, inverse = np.unique(word, return_inverse=True)
    everywhere = np.bincount(inverse, minlength=len(words))
    in_toxic = np.bincount(inverse, weights=toxic[row], minlength=len(words))
    share = toxic.mean()
    deviation = (in_toxic - everywhere * share) / np.sqrt(np.maximum(everywhere * share * (1 - share), 1e-9))
    return words[(deviation >= MIN_DEVIATION) & (everywhere >= 5)]


def _graded_by_use(toxic: np.ndarray, uses: np.ndarray, levels: int) -> np.ndarray:
    """Grades 1 to ``levels`` for toxic texts, with about equally many in each, by their uses of telling words."""
    own = uses[toxic]
    steps = np.quantile(own, np.arange(1, levels) / levels) if len(own) else np.zeros(levels - 1)
    return toxic * (1 + (uses[:, None] > steps).sum(1))


def fit(row: np.ndarray, word: np.ndarray, count: np.ndarray, grade: np.ndarray, levels: int = 3, steps: int = 600) -> SeverityModel:
    """Fits by Adam on ``count[i]`` occurrences of ``word[i]`` in text ``row[i]``; ``grade`` has a grade per text."""
    toxic = grade > 0
    chosen = _select(row, word, toxic.astype(float)) if 0 < toxic.sum() < len(grade) else word[:0]
    if grade.max(initial=0) <= 1:
        telling = np.isin(word, chosen)
        grade = _graded_by_use(toxic, np.bincount(row[telling], count[telling], len(grade)), levels)
    reached = (grade[:, None] >= np.arange(1, max(1, int(grade.max(initial=0))) + 1)).astype(float)
    at = np.searchsorted(chosen, word)
    known = at < len(chosen)
    known[known] = chosen[at[known]] == word[known]
    row, at, value = row[known], at[known], np.log1p(count[known])
    prior = np.clip((reached.sum(0) + 0.5) / (len(grade) + 1), 1e-6, 1 - 1e-6)
    state = np.concatenate([np.zeros(len(chosen)), -np.log(prior / (1 - prior))])
    mean, square = np.zeros_like(state), np.zeros_like(state)
    for step in range(1, steps + 1):
        weights, thresholds = state[: len(chosen)], state[len(chosen) :]
        sums = np.bincount(row, weights[at] * value, len(grade))
        off = (_sigmoid(sums[:, None] - thresholds) - reached) / max(1, len(grade))
        slope = np.concatenate([np.bincount(at, off.sum(1)[row] * value, len(chosen)) + 1e-5 * weights, -off.sum(0)])
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope**2 - square)
        state = state - 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
        state[len(chosen) :] = np.maximum.accumulate(state[len(chosen) :])  # thresholds rise with the grade
    return SeverityModel(chosen, state[: len(chosen)], state[len(chosen) :])


def _counted(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, list[int]]]:
    """Distinct words of each text, how often each occurs, and the least shingle hash under each order."""
    words = find_words(flat_texts(column), ALPHANUMERIC)
    runs, first = shingles(words, _SHINGLE)
    for i, (a, b) in enumerate(zip(words.first, words.first[1:])):
        own = runs[first[i] : first[i + 1]]
        least = [int(mix(own + np.uint64(k)).min(initial=np.uint64(2**64 - 1))) for k in range(_ORDERS)]
        yield *np.unique(words.hashes[a:b], return_counts=True), least


def _one_of_copies(least: np.ndarray) -> np.ndarray:
    """Numbers of the texts that share none of their least hashes with an earlier text."""
    kept = np.arange(len(least))
    for k in range(least.shape[1]):
        kept = kept[np.sort(np.unique(least[kept, k], return_index=True)[1])]
    return kept


def fit_severity(docs: DataFrame, grades: DataFrame, rows: int = LABELLED_ROWS) -> SeverityModel:
    """Fits on the texts of at most ``rows`` graded documents, the first in the order of a hash of the id.

    ``grades`` has ``doc_id`` and ``severity``, an integer from 0 (harmless) up. Where it only tells toxic
    (1) from harmless, toxic texts are graded 1 to 3 by how often they use the telling words. Rows without
    an id or a grade are left out; of an id's several grades the highest counts. Without grades every text
    is harmless.
    """
    known = grades.where(F.col("doc_id").isNotNull() & F.col("severity").isNotNull())
    one = known.groupBy("doc_id").agg(F.max("severity").cast("int").alias("severity"))
    sample = one.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = list(_counted(batch.column("text")))
            columns = [pa.array([np.array(part, kind).tobytes() for part in parts]) for parts, kind in zip(zip(*found), ("<u8", "<i4", "<u8"))]
            yield pa.RecordBatch.from_arrays([batch.column("severity"), *columns], ["severity", "words", "counts", "least"])

    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "severity")
    table = texts.mapInArrow(features, "severity int, words binary, counts binary, least binary").limit(2 * rows).toArrow()
    least = np.array([np.frombuffer(x.as_buffer(), "<u8") for x in table.column("least")]).reshape(-1, _ORDERS)
    table = table.take(_one_of_copies(least))
    words = [np.frombuffer(x.as_buffer(), "<u8") for x in table.column("words")]
    counts = [np.frombuffer(x.as_buffer(), "<i4") for x in table.column("counts")]
    row = np.repeat(np.arange(len(words)), [len(x) for x in words])
    none = np.zeros(0, np.uint64)
    return fit(row, np.concatenate([none, *words]), np.concatenate([none.astype(int), *counts]), table.column("severity").to_numpy())


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """``docs`` with ``expected_severity``, ``severity`` (the likeliest grade's floor) and ``toxic``.

    ``expected_severity`` is the sum of P(grade >= g) over the grades, ``severity`` the highest grade that
    is reached with a chance of a half or more, and ``toxic`` whether that is 1 or more. Columns of these
    names are replaced; all others, and repeated rows, stay. A null or empty text has no features and so
    the corpus' base rate as its chance.
    """
    names = ("expected_severity", "severity", "toxic")
    own = docs.drop(*names)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = find_words(flat_texts(batch.column("text")), ALPHANUMERIC)
            at = np.searchsorted(model.words, found.hashes)
            known = np.flatnonzero(at < len(model.words))
            known = known[model.words[at[known]] == found.hashes[known]]
            text = np.searchsorted(found.first, known, side="right") - 1
            pair, counts = np.unique(text * (len(model.words) + 1) + at[known], return_counts=True)
            text, feature = np.divmod(pair, len(model.words) + 1)
            chances = model.chances(np.bincount(text, model.weights[feature] * np.log1p(counts), batch.num_rows))
            grade = (chances >= 0.5).sum(1)
            columns = [pa.array(chances.sum(1)), pa.array(grade.astype(np.int32)), pa.array(grade > 0)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *names])

    schema = StructType([*own.schema.fields]).add(names[0], "double").add(names[1], "integer").add(names[2], "boolean")
    return own.mapInArrow(score, schema)
