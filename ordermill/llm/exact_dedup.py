"""Exact duplicates, found with an extendible-hash index of the texts.

The index lies in shared files: a 64-bit hash, the normalised text and what the
choice of a survivor needs.  The leading bits of the hash name a bucket.  Where
a bucket holds more than its capacity, the directory doubles and the bucket is
split.  One task owns each bucket, that is one range of hashes: it chains texts
with the same hash and tells them apart by their bytes.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.llm.shared import join_groups, materialize, read_table, shared_files

WHITE_SPACE = " \n\t\r\x0b\x0c"
BUCKET_BYTES = 4 << 20
MAX_BUCKETS = 1 << 17
ROW_BYTES = 64
# How often a bucket can be split beyond the even directory.
SPLITS = 3


def without_white_space(text: Column) -> Column:
    text = F.coalesce(text, F.lit(""))
    for character in WHITE_SPACE:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def index_entries(documents: DataFrame, hash_bits: int = 64) -> DataFrame:
    """One index entry per document; fewer ``hash_bits`` make more texts share a hash."""
    return (documents
            .select("doc_id", F.length(F.coalesce("text", F.lit(""))).alias("points"),
                    without_white_space(F.col("text")).alias("body"))
            .withColumn("hash", F.shiftleft(F.xxhash64("body"), 64 - hash_bits))
            .withColumn("sha", F.sha2("body", 256))
            .withColumn("size", F.octet_length("body") + F.lit(ROW_BYTES)))


def bucket_directory(entries: DataFrame, total: int, capacity: int) -> tuple[DataFrame, int]:
    """The directory, one row per slot with its bucket, and the number of hash bits of a slot.

    A bucket is named by its first slot.  The directory has at most
    ``2 ** (SPLITS + 1) * total / capacity`` slots.
    """
    depth = max(0, math.ceil(math.log2(max(1, total) / capacity)))
    bits = depth + SPLITS
    slots = (entries.groupBy(slot_of("hash", bits).alias("slot")).agg(F.sum("size").alias("size"))
             .withColumn("depth", F.lit(depth)))
    for _ in range(SPLITS):
        bucket = Window.partitionBy("depth", first_slot(bits))
        overfull = F.sum("size").over(bucket) > capacity
        slots = slots.withColumn("depth", F.col("depth") + overfull.cast("int"))
    return slots.select("slot", first_slot(bits).alias("bucket")), bits


def slot_of(hash_column: str, bits: int) -> Column:
    return F.shiftrightunsigned(hash_column, 64 - bits) if bits else F.lit(0).cast("long")


def first_slot(bits: int) -> Column:
    width = F.expr(f"shiftleft(1L, {bits} - depth)")
    return F.col("slot") - F.pmod(F.col("slot"), width)


def text_groups(index: DataFrame, capacity: int) -> DataFrame:
    """Each distinct text once: ``hash, sha, keep_id, group_size``."""
    total = index.agg(F.sum("size")).first()[0] or 0
    capacity = max(capacity, total // MAX_BUCKETS)
    # More bits cannot split the copies of one text: at most total / capacity such texts are dealt out in pieces.
    heavy = (index.groupBy("hash").agg(F.sum("size").alias("held")).filter(F.col("held") > capacity)
             .select("hash", F.ceil(F.col("held") / capacity).alias("pieces")))
    heavy = materialize(heavy)
    light = index.select("hash", "size").join(F.broadcast(heavy), "hash", "left_anti")
    directory, bits = bucket_directory(light, total, capacity)
    # Of equal texts the longest original stays, then the smallest id.
    order = (F.col("points").cast("decimal(38,0)") * F.lit(Decimal(2 ** 64))
             - F.coalesce("doc_id", F.lit(2 ** 63 - 1)).cast("decimal(20,0)"))
    owned = (index.withColumn("slot", slot_of("hash", bits))
             .join(F.broadcast(heavy), "hash", "left")
             .join(F.broadcast(materialize(directory)), "slot", "left")
             .withColumn("piece", F.coalesce(F.pmod(F.xxhash64("doc_id", "points"), "pieces"), F.lit(0)))
             .withColumn("bucket", F.coalesce("bucket", "hash"))
             .select("bucket", "piece", "pieces", "hash", "body", "sha", "doc_id", order.alias("order"))
             .repartition("bucket", "piece")
             .groupBy("bucket", "piece", "hash", "body")
             .agg(F.first("sha").alias("sha"), F.first("pieces").alias("pieces"), F.count("*").alias("copies"),
                  F.max_by("doc_id", "order").alias("keep_id"), F.max("order").alias("order"))
             .select("hash", "sha", F.when(F.col("pieces") > 1, F.col("body")).alias("body"), "copies", "keep_id",
                     "order"))
    # The pieces of a heavy text meet again, by their bytes as well.
    return (owned.groupBy("hash", "sha", "body")
            .agg(F.max_by("keep_id", "order").alias("keep_id"), F.sum("copies").alias("group_size"))
            .drop("body"))


def exact_duplicates(documents: DataFrame, capacity: int = BUCKET_BYTES, hash_bits: int = 64) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when the same characters remain after deleting white space;
    a null counts as empty.  ``keep_id`` names the document that stays.  Rows
    that repeat an id with the same text are the same document and share the
    fate of the first.  A row without an id stays only if its group has no id.
    """
    with shared_files(index_entries(documents, hash_bits)) as index:
        groups = materialize(text_groups(index, capacity))
        matched = join_groups(index.select("doc_id", "hash", "sha"), groups, ["hash", "sha"], "group_size",
                              index.count())
        return materialize(matched.select(
            "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.col("sha").alias("text_sha256")))


def duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the copy that stays for it."""
    return exact_duplicates(read_table(spark, tables, "documents"))


DUPLICATE_DOCUMENTS_SQL = r"""
WITH bodies AS (
    SELECT doc_id, coalesce(text, '') AS text,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS body
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER (PARTITION BY body ORDER BY length(text) DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY body) AS group_size,
       doc_id = first_value(doc_id) OVER (PARTITION BY body ORDER BY length(text) DESC, doc_id) AS kept,
       sha256(body) AS text_sha256
FROM bodies
"""
