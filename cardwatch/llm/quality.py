"""Importance resampling of documents towards a sample of good ones.

Two generative models count hashed n-grams (single words and marks, and pairs of neighbours): one over
documents labelled good, one over the whole corpus. The ratio of the two, summed over a document's
n-grams, is its log importance weight. Adding Gumbel noise and keeping the k largest sums draws k
documents without replacement in proportion to their weights.

Weights are taken against a break-even ratio per n-gram, the one that best parts labelled good from
labelled poor documents, so a long document doesn't outweigh a short one merely by its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardwatch.llm.counts import summed_counts
from cardwatch.llm.words import ALPHANUMERIC, LOWER, SPACED, Texts, find_words, flat_texts, rolling_hashes, text_slices
from cardwatch.session import materialize

BUCKETS = 1 << 16
_SHIFT = np.uint64(64 - 16)
#: Labelled rows that the good model and the break-even ratio are fitted on, at most.
LABELLED_ROWS = 20_000
#: Rows whose order is settled at once when the k-th largest is searched.
_SETTLED = 10_000


def _ngrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all words and marks, buckets of the pair that ends with each, and where texts begin.

    A word that repeats the one before it counts as one and the same pair, whatever the word. The first
    of a text has no pair; it counts twice itself.
    """
    raw = flat_texts(column, lower=False)
    letters = ALPHANUMERIC[raw.data]
    breaks = np.zeros(len(letters), bool)
    breaks[1:] = letters[1:] != letters[:-1]
    words = find_words(Texts(LOWER[raw.data], raw.offsets), SPACED, breaks)
    single = (words.hashes >> _SHIFT).astype(np.int64)
    pairs = single.copy()
    pairs[1:] = (rolling_hashes(words.hashes, 2) >> _SHIFT).astype(np.int64)
    pairs[1:][words.hashes[1:] == words.hashes[:-1]] = 0
    begins = words.first[:-1][np.diff(words.first) > 0]
    pairs[begins] = single[begins]
    return single, pairs, words.first


def labelled_sample(labels: DataFrame, column: str, rows: int = LABELLED_ROWS) -> DataFrame:
    """At most ``rows`` labelled ids, the first in the order of a hash; rows without an id or a label are left out."""
    known = labels.where(F.col("doc_id").isNotNull() & F.col(column).isNotNull())
    one = known.groupBy("doc_id").agg(F.max(column).alias("label"))
    return one.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)


def log_ratios(docs: DataFrame, sample: DataFrame) -> np.ndarray:
    """Log of each bucket's share in good documents over its share in all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS), np.int64)
        for batch in text_slices(batches):
            single, pairs, first = _ngrams(batch.column("text"))
            good = np.repeat(batch.column("label").fill_null(0).to_numpy(zero_copy_only=False) == 1, np.diff(first))
            for grams in (single, pairs):
                counts[0] += np.bincount(grams[good], minlength=BUCKETS)
                counts[1] += np.bincount(grams, minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array([counts.tobytes()], pa.binary())], ["counts"])

    marked = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id", "left").select("text", F.col("label").cast("int"))
    good, every = summed_counts(marked.mapInArrow(count, "counts binary"), 2 * BUCKETS).reshape(2, BUCKETS) + 1.0
    return np.log(good / good.sum()) - np.log(every / every.sum())


def break_even(ratios: np.ndarray, good: np.ndarray) -> float:
    """The mean log ratio that parts good from poor with the fewest errors, in the middle of its gap."""
    if good.all() or not good.any():
        return float(ratios.min(initial=0.0)) - 1.0
    order = np.argsort(ratios, kind="stable")
    ratios, good = ratios[order], good[order]
    errors = np.concatenate([[0], np.cumsum(good)]) + np.concatenate([np.cumsum(~good[::-1])[::-1], [0]])
    edges = np.concatenate([[ratios[0] - 1], (ratios[1:] + ratios[:-1]) / 2, [ratios[-1] + 1]])
    return float(edges[np.argmin(errors)])


def kth_largest(values: DataFrame, column: str, k: int) -> float:
    """The exact k-th largest value of a column, narrowed down by histograms; ``values`` is read several times."""
    low, high = values.agg(F.min(column), F.max(column)).first()
    if low is None or k <= 0:
        return float("inf")
    while True:
        inside = values.where(F.col(column).between(low, high))
        width = (high - low) / 1000
        if width == 0 or low + width == low:
            return low
        bins = inside.groupBy(F.least(F.floor((F.col(column) - low) / width), F.lit(999)).alias("bin"))
        found = bins.agg(F.count("*").alias("n"), F.min(column).alias("a"), F.max(column).alias("b"))
        for _, n, a, b in found.orderBy(F.desc("bin")).collect():  # 1000 rows at most
            if k <= n:
                break
            k -= n
        else:
            return low
        if n <= _SETTLED:
            rest = values.where(F.col(column).between(a, b)).select(column).orderBy(F.desc(column)).limit(k)
            return rest.agg(F.min(column)).first()[0]
        low, high = a, b


def _scored(docs: DataFrame, ratios: Broadcast, with_text: bool) -> DataFrame:
    """``docs``, perhaps without their text, with the sum of log ratios and the number of n-grams."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = ratios.value
        for batch in text_slices(batches):
            single, pairs, first = _ngrams(batch.column("text"))
            grams = np.diff(first)
            sums = np.bincount(np.repeat(np.arange(len(grams)), grams), table[single] + table[pairs], len(grams))
            kept = [name for name in batch.schema.names if with_text or name != "text"]
            columns = [*map(batch.column, kept), pa.array(sums), pa.array(2 * grams)]
            yield pa.RecordBatch.from_arrays(columns, [*kept, "_ratio", "_grams"])

    kept = [field for field in docs.schema if with_text or field.name != "text"]
    return docs.mapInArrow(score, StructType(kept).add("_ratio", "double").add("_grams", "long"))


def resample(docs: DataFrame, labels: DataFrame, k: int | None = None, temperature: float = 0.05) -> DataFrame:
    """``docs`` that were drawn, with all their columns and ``log_weight``, which replaces a column of that name.

    ``labels`` has ``doc_id`` and ``quality`` (1: good). ``k`` is the number of documents to draw, by
    default that of documents whose weight is above break-even. ``temperature`` scales the noise: 1 draws
    in proportion to the weights, 0 takes the largest. The noise depends on the id alone, so a rerun draws
    the same documents.

    A text without words is never drawn. Rows with equal id and text are drawn or left together; so are
    rows tied with the k-th. Without labels, or with labels of one kind,
    all documents that have words are above break-even.
    """
    spark = docs.sparkSession
    sample = materialize(spark, labelled_sample(labels, "quality"), "labelled")
    ratios = spark.sparkContext.broadcast(log_ratios(docs, sample))

    scores = materialize(spark, _scored(docs.select("doc_id", "text"), ratios, False), "importance")
    fitted = scores.where("_grams > 0").join(F.broadcast(sample), "doc_id").select(F.expr("_ratio / _grams"), F.col("label") == 1)
    rows = fitted.limit(2 * LABELLED_ROWS).collect()
    even = break_even(np.array([r[0] for r in rows]), np.array([r[1] for r in rows], bool))
    uniform = (F.abs(F.xxhash64("doc_id", F.lit(17))) % (1 << 40) + 0.5) / (1 << 40)
    weight = F.col("_ratio") - F.col("_grams") * even
    noisy = weight - temperature * F.log(-F.log(uniform))
    candidates = scores.where("_grams > 0").select(weight.alias("log_weight"), noisy.alias("drawn_by"))
    if k is None:
        k = candidates.where("log_weight > 0").count()
    least = kth_largest(candidates, "drawn_by", k)
    drawn = _scored(docs.drop("log_weight"), ratios, True).where((F.col("_grams") > 0) & (noisy >= least))
    return drawn.withColumn("log_weight", weight).drop("_ratio", "_grams")
