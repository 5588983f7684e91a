"""Each operator on the tables of a folder: functions of a session and the folder's path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.llm import (
    bpe,
    decontaminate,
    jaccard_join,
    main_text,
    quality_rules,
    resampling,
    shards,
    token_files,
    toxicity,
    url_rules,
    vector_dedup,
    warc,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page's URL by the standard rules."""
    return url_rules.judge_urls(_table(spark, folder, "pages"), url_rules.standard_rules(spark))


def encode_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, and digests of its token ids and decoded text."""
    return bpe.encoding_digests(_table(spark, folder, "documents"))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the items."""
    return decontaminate.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return main_text.extract_main_text(_table(spark, folder, "pages"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document."""
    return toxicity.score_documents(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near-copies that each document belongs to."""
    return jaccard_join.group_near_copies(_table(spark, folder, "documents"))


def group_near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every vector."""
    return vector_dedup.group_near_vectors(_table(spark, folder, "embeddings"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in shuffled shards."""
    return shards.shard_report(_table(spark, folder, "documents"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """WARC record of every page, as read back from the archives."""
    return warc.archive_report(_table(spark, folder, "pages"))


def write_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Place and checksum of every document's ids, as read back from the files of ids."""
    return token_files.token_file_report(_table(spark, folder, "documents"))


def draw_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Weight of every document by how much it is written like the benchmark's texts, and the drawn tenth."""
    return resampling.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document's text, and whether the quality rules keep it."""
    return quality_rules.judge_documents(_table(spark, folder, "documents"))
