"""Jobs over the corpus tables of one folder: ``(spark, folder) -> DataFrame``.

Each applies an operator of this package, with production settings, to a whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm import attribution, decontamination, idfiles, jaccard, licenses, packing, passages, quality, sharding, toxicity, vectors
from cardwatch.session import scratch_folder

#: Eight equal shards in two regions, and the same with a ninth in a region of its own.
SHARDS = {"a": {"a1": {0: 1, 1: 1}, "a2": {2: 1, 3: 1}}, "b": {"b1": {4: 1, 5: 1}, "b2": {6: 1, 7: 1}}}
MORE_SHARDS = SHARDS | {"c": {"c1": {8: 1}}}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def sampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents drawn by importance for their likeness to those labelled good: ``doc_id, log_weight``."""
    drawn = quality.resample(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "labels"))
    return drawn.select("doc_id", "log_weight")


def toxicity_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Severity of toxic language in each document: ``doc_id, expected_severity, severity, toxic``.

    Grade 0 is harmless; 1 to 3 are toxic, by how much toxic language the text has.
    """
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    grades = _table(spark, folder, "labels").select("doc_id", F.col("toxic").alias("severity"))
    model = toxicity.fit_severity(docs, grades)
    return toxicity.score_severity(docs, model).drop("text")


def line_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each line of each document."""
    return attribution.section_tokens(_table(spark, folder, "documents"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document stands in training sequences of at most 2048 tokens."""
    pieces = packing.pack_documents(_table(spark, folder, "documents"), packing.Limits(tokens=2048, segments=64, loss_tokens=2048))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "loss_tokens"
    )


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the token ids of all documents to files and returns what these hold of each."""
    path = scratch_folder(spark, "token-ids")
    idfiles.write_token_files(_table(spark, folder, "documents"), path)
    return idfiles.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and texts of each document."""
    return licenses.license_summary(licenses.license_spans(_table(spark, folder, "documents")))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.85 or more on four-word shingles."""
    found = jaccard.jaccard_components(_table(spark, folder, "documents"), k=4, percent=85)
    return found.select("doc_id", "n_shingles", "component_id")


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors of one label linked by a cosine of 0.98 or more."""
    return vectors.similar_vectors(_table(spark, folder, "embeddings"), threshold=0.98)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents contain."""
    found = decontamination.contained_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.drop("row_key")


def passages_elsewhere(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that documents repeat from others."""
    return passages.repeated_passages(_table(spark, folder, "documents"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of each document, its place there, and the shard it would have if there were one more."""
    docs = _table(spark, folder, "documents")
    text = F.coalesce("text", F.lit("")).cast("binary")
    place = sharding.chosen_shard(F.col("doc_id"), SHARDS)
    placed = docs.select(
        "doc_id",
        (F.length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        place["shard"].alias("shard"),
        sharding.chosen_shard(F.col("doc_id"), MORE_SHARDS)["shard"].alias("grown_shard"),
        place["region"].alias("region"),
        place["rack"].alias("rack"),
    )
    return sharding.with_slots(placed)
