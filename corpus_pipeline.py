"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)``, works on all documents that the stage before it kept, and
returns those that it keeps, with the columns of ``documents``; the last one returns packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.decontamination import contained_items
from cardwatch.llm.jaccard import jaccard_components
from cardwatch.llm.packing import Limits, pack_documents
from cardwatch.llm.passages import repeated_passages, without_passages
from cardwatch.llm.quality import resample
from cardwatch.session import materialize


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents drawn for their likeness to those labelled good."""
    return resample(docs, spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")).select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of near copies, that with the least id, and all that have no copy."""
    groups = jaccard_components(docs, k=5, percent=80)
    least = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key"))
    kept = groups.groupBy("group_key").agg(least.alias("least")).select("least.row_key")
    found = docs.withColumn("row_key", F.xxhash64("doc_id", "text")).join(kept, "row_key", "left_semi")
    return found.dropDuplicates(["row_key"]).select(*docs.columns)  # rows may repeat with id and text


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without passages that a document with a lesser id has too."""
    cut = without_passages(docs, repeated_passages(docs))
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    found = contained_items(docs, spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")).select("row_key").distinct()
    return docs.withColumn("row_key", F.xxhash64("doc_id", "text")).join(found, "row_key", "left_anti").select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents, packed into sequences of at most 2048 tokens."""
    return pack_documents(docs, Limits(tokens=2048, segments=64, loss_tokens=2048))


STAGES = [
    ("good documents", good_documents),
    ("distinct documents", distinct_documents),
    ("no repeated passages", without_repeats),
    ("no benchmark items", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the table ``documents`` of ``folder``; each result is stored before the next stage reads it."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(spark, stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
