"""From raw documents to token ids: drop toxic texts, near-copies and benchmark leaks, then encode.

Each stage takes a session, the documents that the stage before it kept, and the folder of
the tables ``documents``, ``labels`` and ``benchmark``.  All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import bpe, decontaminate, jaccard_join, toxicity
from encore.session import cut


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the model, learned from the labelled ones, doesn't judge toxic."""
    model = toxicity.train(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
    score = _free_name(docs, "score")
    return toxicity.score_texts(docs, model, score_col=score).where(F.col(score) < toxicity.THRESHOLD).drop(score)


def _free_name(docs: DataFrame, name: str) -> str:
    """A column name that the documents don't have."""
    while name.lower() in map(str.lower, docs.columns):
        name = f"_{name}"
    return name


def _with_keys(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents, each row with a key of its own, and the key's column.

    Ids are keys unless some repeat or are missing.  Then rows are numbered instead, and written, so that
    numbers stay the same.
    """
    key = _free_name(docs, "row_key")
    rows, ids = docs.agg(F.count("*"), F.count_distinct("doc_id")).first()
    if rows == ids:
        return docs.withColumn(key, F.col("doc_id")), key
    return cut(docs.withColumn(key, F.monotonically_increasing_id()), "keyed"), key


def _without(keyed: DataFrame, dropped: DataFrame, key: str) -> DataFrame:
    """The rows whose key isn't among the dropped ones.

    These are written first, so that their size is known before the join is planned: while they are few,
    they go to every task and no text is shuffled.
    """
    return keyed.join(cut(dropped, "dropped"), key, "left_anti")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of near-copies, the one with the least id; rows without an id come last."""
    keyed, key = _with_keys(docs)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(key).alias("key"))
    groups = jaccard_join.group_near_copies(keyed.select(order.alias("place"), "text"), id_col="place")
    copies = groups.where("place.key <> component_id.key").select(F.col("place.key").alias(key))
    return _without(keyed, copies, key).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    keyed, key = _with_keys(docs)
    rows = keyed.select(key, "text")
    leaks = decontaminate.find_leaks(rows, spark.read.parquet(f"{folder}/benchmark.parquet"), id_col=key)
    return _without(keyed, leaks.select(key).distinct(), key).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with its language and source."""
    coded = bpe.encode_documents(docs, keep=("lang", "source"), decode=False)
    return coded.select("doc_id", "lang", "source", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near-copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages on the table ``documents``; what each keeps is written to shared storage for the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = cut(stage(spark, docs, folder), "stage")
    return STAGES[-1][1](spark, docs, folder)
