"""Exact de-duplication with keyed streaming state.

Each text's digest is a key in a state store on disk. The state never expires: it keeps the smallest
document id seen with the digest, where that document's row lies, and how many rows had the digest.
Documents that hit an existing key are compared with the kept text byte by byte.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm.batches import free_name
from tillwatch.plans.workspace import fresh_path, stored
from tillwatch.streaming.totals import prefer_rocksdb_state

SPACES = r"[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """The text with each run of white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ")


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def first_of_each(keys: DataFrame, files_per_batch: int | None = None) -> DataFrame:
    """digest, keep (doc_id and row of the kept document), group_size, from a stream over `keys`.

    `keys` is written to a landing folder first. Each micro-batch reports the keys whose state it
    changed; the last report of a key holds.
    """
    spark = keys.sparkSession
    prefer_rocksdb_state(spark)
    landing, reports = fresh_path(spark, "digests"), fresh_path(spark, "digest-state")
    keys.write.parquet(landing)
    reader = spark.readStream.schema(keys.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    state = reader.parquet(landing).groupBy("digest").agg(F.min(F.struct("doc_id", "row")).alias("keep"), F.count(F.lit(1)).alias("group_size"))

    def report(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{reports}/batch={number}")

    stream = state.writeStream.outputMode("update").option("checkpointLocation", fresh_path(spark, "digest-stream"))
    stream.foreachBatch(report).trigger(availableNow=True).start().awaitTermination()
    schema = "digest string, keep struct<doc_id: bigint, row: bigint>, group_size bigint, batch int"
    last = spark.read.schema(schema).parquet(reports).groupBy("digest").agg(F.max(F.struct("batch", "group_size", "keep")).alias("last"))
    return last.select("digest", "last.keep", "last.group_size")


def group_copies(docs: DataFrame, digest: Callable[[Column], Column] = sha256, files_per_batch: int | None = None) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, digest, row.

    Of equal texts the smallest doc_id stays (a null one before all others; of repeated rows with
    one doc_id, one row). Null and empty texts are equal. Other columns are ignored. An empty table
    gives an empty result. `digest` may be weak: texts that only share it are told apart.
    """
    docs = docs.select(F.col("doc_id").cast("long"), normalised(F.col("text")).alias("text"))
    keys = stored(docs.select("doc_id", digest(F.col("text")).alias("digest"), F.monotonically_increasing_id().alias("row")), "document-digests")
    if keys.isEmpty():
        return keys.select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(0).cast("long").alias("group_size"), F.lit(True).alias("kept"), "digest", "row")
    members = stored(keys.join(first_of_each(keys, files_per_batch), "digest"), "document-groups")

    # Texts of documents that hit a key, and of the documents kept under those keys.
    hits = members.where("group_size > 1").select("doc_id", "digest", "keep").distinct()
    texts = stored(docs.withColumnRenamed("doc_id", "id").join(hits, F.col("id").eqNullSafe(F.col("doc_id"))).where(digest(F.col("text")) == F.col("digest")), "copied-texts")
    kept = texts.where(F.col("doc_id").eqNullSafe(F.col("keep.doc_id"))).groupBy("digest").agg(F.min("text").alias("kept_text"))
    other = stored(texts.join(kept, "digest").where("text != kept_text").select("doc_id", "digest", "text").distinct(), "digest-clashes")

    # Usually no rows: texts that share a digest with another text make groups of their own.
    clashes = members.join(other.withColumnRenamed("doc_id", "id"), F.col("id").eqNullSafe(F.col("doc_id")) & (members["digest"] == other["digest"])).select("row", "doc_id", other["digest"], "text")
    own = clashes.groupBy("digest", "text").agg(F.min(F.struct("doc_id", "row")).alias("own_keep"), F.count(F.lit(1)).alias("own_size"))
    own = clashes.join(own, ["digest", "text"]).select("row", "own_keep", "own_size")
    left = clashes.groupBy("digest").agg(F.count(F.lit(1)).alias("gone"))
    keep = F.coalesce("own_keep", "keep")
    return members.join(own, "row", "left").join(left, "digest", "left").select(
        "doc_id", keep["doc_id"].alias("keep_id"), F.coalesce("own_size", F.col("group_size") - F.coalesce("gone", F.lit(0))).alias("group_size"),
        (keep["row"] == F.col("row")).alias("kept"), "digest", "row")


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents without later copies of a text, with their own columns."""
    own, text = free_name(docs, "kept_id"), free_name(docs, "kept_digest")
    kept = group_copies(docs).where("kept").select(F.col("doc_id").alias(own), F.col("digest").alias(text))
    match = docs["doc_id"].eqNullSafe(F.col(own)) & (sha256(normalised(docs["text"])) == F.col(text))
    return docs.join(kept, match).dropDuplicates([own, text]).drop(own, text)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the document that stays of its group of equal texts."""
    groups = group_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))
