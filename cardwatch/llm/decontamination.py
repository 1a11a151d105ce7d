"""Benchmark items that stand in training documents.

A document is far longer than an item, so their similarity says little; what counts is the share of the
item's word shingles that the document contains. Of each item only a sketch is searched for: the shingles
with the least hashes. Items are parted by size, and each part's sketches are just long enough that no
document can contain the wanted share of an item and miss its whole sketch. Candidates are then verified
on the shingles themselves. Everything is a DataFrame expression; no Python runs on executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.session import materialize

SHINGLE = 5
_WORD = r"[\p{L}\p{N}]+"


def _words(text: str) -> Column:
    """Runs of letters and digits in lower case."""
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD), F.lit(0))


def _shingles(make) -> Column:
    """``make`` of each run of five words of the column ``words``; none if there are fewer."""
    places = F.sequence(F.lit(1), F.size("words") - SHINGLE + 1)
    return F.when(F.size("words") >= SHINGLE, F.transform(places, lambda i: make(F.slice("words", i, SHINGLE)))).otherwise(F.array())


def item_sketches(items: DataFrame, containment: float) -> DataFrame:
    """``hash, item_id, item_key``: of items with n shingles, 2**p <= n < 2**(p+1), the least hashes needed in part p."""
    words = items.select("item_id", F.xxhash64("item_id", "text").alias("item_key"), _words("text").alias("words")).distinct()
    hashes = words.select("item_id", "item_key", F.explode(F.array_distinct(_shingles(F.xxhash64))).alias("hash"))
    every = Window.partitionBy("item_key")
    sized = hashes.withColumn("n", F.count("*").over(every)).withColumn("rank", F.row_number().over(every.orderBy("hash")))
    largest = F.pow(2.0, F.floor(F.log2("n")) + 1) - 1
    return sized.where(F.col("rank") <= F.floor((1 - containment) * largest + 1e-9) + 1).select("hash", "item_id", "item_key")


def contained_items(docs: DataFrame, items: DataFrame, containment: float = 0.8) -> DataFrame:
    """``doc_id, item_id, n_shingles, containment, row_key``: each document with each item it contains.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns are ignored.
    A document contains an item if it has the share ``containment`` of the item's distinct five-word
    shingles, ``n_shingles`` in number. Case, punctuation and spacing make no difference.

    Nulls and texts of fewer than five words have no shingles and neither contain anything nor are found.
    Rows with equal id and text count as one, in both tables; ``row_key`` is the hash of a document's.
    """
    spark = docs.sparkSession
    sketches = materialize(spark, item_sketches(items, containment), "sketches")
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    highest = F.lit(sketches.agg(F.max("hash")).first()[0])

    hashed = texts.select("row_key", _words("text").alias("words")).select("row_key", _shingles(F.xxhash64).alias("hashes"))
    searched = hashed.select("row_key", F.explode(F.filter("hashes", lambda h: h <= highest)).alias("hash"))
    candidates = searched.join(sketches, "hash").select("row_key", "item_key").distinct()
    candidates = materialize(spark, candidates.groupBy("row_key").agg(F.collect_set("item_key").alias("item_keys")), "candidates")

    exact = _shingles(lambda run: F.array_join(run, " "))
    of_items = items.select("item_id", F.xxhash64("item_id", "text").alias("item_key"), _words("text").alias("words")).distinct()
    of_items = materialize(spark, of_items.select("item_id", "item_key", F.array_distinct(exact).alias("wanted")), "items")
    own = texts.join(candidates, "row_key").select("doc_id", "row_key", "item_keys", _words("text").alias("words")).distinct()
    pairs = own.select("doc_id", "row_key", exact.alias("shingles"), F.explode("item_keys").alias("item_key")).join(of_items, "item_key")
    share = F.size(F.array_intersect("wanted", "shingles")) / F.size("wanted")
    found = pairs.select("doc_id", "item_id", F.size("wanted").alias("n_shingles"), share.alias("containment"), "row_key")
    return found.where(F.col("containment") >= containment)
