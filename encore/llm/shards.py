"""Even shards of a shuffled corpus, in two passes.

The first pass scatters records by seeded hashes: each picks its shard, and within the
shard one of several buckets that fit into a task's memory.  The second pass shuffles
each bucket and writes it.  Buckets are uniform samples of their shard, so their
shuffled contents one after another are a uniform shuffle of the whole.

A record's shard and bucket follow from the seed and the record.  Its place within the bucket
also depends on the task that shuffles the bucket, so it may change with the number of partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from encore.session import scratch_path

SHARDS = 24
BUCKET_BYTES = 4 << 20


def record_size(text: Column) -> Column:
    """UTF-8 bytes of a text, and eight for its header."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long")


def shard_of(key: Column, shards: int, seed: int) -> Column:
    """The shard that draws the largest hash for a key.

    One more shard takes the keys for which it draws the largest, and moves no others.
    """
    draws = [F.struct(F.xxhash64(F.lit(seed), F.lit(i), key).alias("draw"), F.lit(i).alias("shard")) for i in range(shards)]
    return F.greatest(*draws)["shard"]


def write_shards(
    docs: DataFrame, shards: int = SHARDS, seed: int = 17, id_col: str = "doc_id", text_col: str = "text",
    bucket_bytes: int = BUCKET_BYTES, path: str | None = None,
) -> DataFrame:
    """Write ``docs`` in shuffled shards and return the files' rows: shard, bucket, place, id and text.

    Every input row becomes one record, repeated rows and null or empty texts too; the id and the
    number of shards alone decide on the shard, and all rows with a null id share one.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    total = rows.agg(F.sum(record_size(F.col("text")))).first()[0] or 0
    buckets = max(1, -(-total // (shards * bucket_bytes)))
    path = path or scratch_path(docs.sparkSession, "shards")
    # rows of one id may be many, so the text's hash helps to pick the bucket
    scattered = rows.select(
        shard_of(F.col("doc_id"), shards, seed).alias("shard"),
        F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id", "text"), F.lit(buckets)).cast("int").alias("bucket"),
        F.struct("doc_id", "text").alias("record"),
    )
    # sorted first, so that a repeated task writes the same order; shuffle() is a Fisher-Yates shuffle
    shuffled = scattered.groupBy("shard", "bucket").agg(
        F.shuffle(F.array_sort(F.collect_list("record")), seed).alias("records")
    )
    shuffled.select("shard", "bucket", F.posexplode("records").alias("place", "record")).select(
        "shard", "bucket", "place", "record.*"
    ).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def shard_report(docs: DataFrame, shards: int = SHARDS, seed: int = 17) -> DataFrame:
    """Where each document lies in the written shards, and where it would with one shard more."""
    written = write_shards(docs, shards, seed)
    # texts are described first, so that they aren't shuffled once more
    places = written.select(
        "doc_id",
        record_size(F.col("text")).alias("size"),
        F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"),
        "shard",
        "bucket",
        "place",
    )
    sizes = written.groupBy("shard", "bucket").agg(F.count("*").alias("n"))
    before = W.partitionBy("shard").orderBy("bucket").rowsBetween(W.unboundedPreceding, -1)
    starts = sizes.select("shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    return places.join(starts, ["shard", "bucket"]).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        (F.col("start") + F.col("place")).alias("slot"),
        shard_of(F.col("doc_id"), shards + 1, seed).alias("grown_shard"),
    )
