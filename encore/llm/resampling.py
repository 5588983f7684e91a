"""Importance resampling: a random draw of documents that favours those written like a target corpus.

Features are runs of words, each in the bucket that its CRC-32 picks.  A bucket gains by how much
more common it is in the target than in the documents, and a document weighs as much as its
features gain on average.  The highest sums of weight and seeded Gumbel noise are drawn, which is
a draw without replacement by weight.

Features are coded with a vocabulary of two parts.  The frequent words and pairs of words, its
head, are broadcast with their checksums; any other feature has its checksum taken when it is met,
that of a run from that of the run before its last word.  Both give the same buckets.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from encore.session import cut

BUCKETS = 10_000
PERCENT = 10
LEAST_WORDS = 20
SEED = 2024
#: Frequent words and pairs in the head of the vocabulary, and the longest that it takes, in bytes.
HEAD = 20_000
HEAD_BYTES = 40
#: Features that a task counts at once in search of the frequent ones; the rarest half goes when there are more.
COUNTED = 400_000
#: Bytes of a text that are split into words at once.
PIECE = 1 << 20
#: A-Z become a-z; other ASCII characters that are neither letters nor digits part words.
LETTERS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())


def _words(text: bytes, longest: int) -> Iterator[tuple[list[bytes], int]]:
    """The words of a text, some at a time, each time after the last few of those before, with their number."""
    text, at, kept = text.translate(LETTERS), 0, []
    while at < len(text):
        end = len(text)
        if end - at > PIECE:
            end = text.rfind(b" ", at, at + PIECE) + 1 or text.find(b" ", at + PIECE) + 1 or end
        words = kept + text[at:end].split()
        if len(words) > len(kept):
            yield words, len(kept)
        at, kept = end, words[max(0, len(words) - longest + 1) :] if longest > 1 else []


def _texts(column: pa.Array) -> Iterator[bytes]:
    for text in column.cast(pa.large_binary()):
        yield text.as_py() or b""


def _frequent(longest: int):
    """The most frequent words and pairs of a task's texts, with how often they occur."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in _texts(batch.column(0)):
                for words, kept in _words(text, longest):
                    counts.update(islice(words, kept, None))
                    if longest > 1:
                        counts.update(map(b" ".join, zip(islice(words, max(0, kept - 1), None), islice(words, max(1, kept), None))))
                    if len(counts) > COUNTED:
                        counts = Counter(dict(counts.most_common(COUNTED // 2)))
        found = [(f, n) for f, n in counts.most_common(HEAD) if len(f) <= HEAD_BYTES]
        yield pa.RecordBatch.from_arrays([pa.array([f for f, _ in found], pa.binary()), pa.array([n for _, n in found], pa.int64())], names=["feature", "n"])

    return run


def frequent_features(texts: DataFrame, longest: int = 1) -> list[bytes]:
    """At most HEAD frequent words and pairs of the column ``text``, counted over all of its rows."""
    counts = texts.select("text").mapInArrow(_frequent(longest), "feature binary, n bigint")
    top = counts.groupBy("feature").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "feature").limit(HEAD)
    return [bytes(r.feature) for r in top.collect()]


class _States(dict):
    """Checksums of words; what isn't in the head is summed when it is met."""

    def __missing__(self, word: bytes) -> int:
        return crc32(word)


class _PairStates(dict):
    """Checksums of pairs of words, from that of the first word where a pair isn't in the head."""

    def __init__(self, pairs: dict, words: _States):
        super().__init__(pairs)
        self.words = words

    def __missing__(self, pair: tuple[bytes, bytes]) -> int:
        return crc32(b" " + pair[1], self.words[pair[0]])


class Vocabulary:
    """Buckets of the features of texts."""

    def __init__(self, head: list[bytes], longest: int, buckets: int):
        self.longest, self.buckets = longest, buckets
        self.words = _States({f: crc32(f) for f in head if b" " not in f})
        self.pairs = _PairStates({tuple(f.split(b" ")): crc32(f) for f in head if b" " in f}, self.words)

    def bucket_runs(self, text: bytes) -> Iterator[tuple[int, np.ndarray]]:
        """How many words come next in a text, and the buckets of the features that end in them."""
        for words, kept in _words(text, self.longest):
            states = np.fromiter(map(self.words.__getitem__, words), np.int64, len(words))
            runs = [states[kept:]]
            for size in range(2, min(self.longest, len(words)) + 1):
                ends = words[size - 1 :]
                if size == 2:
                    states = np.fromiter(map(self.pairs.__getitem__, zip(words, ends)), np.int64, len(ends))
                else:
                    states = np.array([crc32(b" " + w, s) for w, s in zip(ends, states.tolist())], np.int64)
                runs.append(states[max(0, kept - size + 1) :])
            yield len(words) - kept, np.concatenate(runs) % self.buckets


def _count_buckets(vocabulary: Vocabulary):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(vocabulary.buckets, np.int64)
        for batch in batches:
            for text in _texts(batch.column(0)):
                for _, found in vocabulary.bucket_runs(text):
                    np.add.at(total, found, 1)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["bucket", "n"])

    return run


def bucket_totals(texts: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    counts = texts.select("text").mapInArrow(_count_buckets(vocabulary), "bucket bigint, n bigint")
    out = np.zeros(vocabulary.buckets)
    for row in counts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # a row for each bucket at most
        out[row.bucket] = row.n
    return out


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much more common each bucket is in the target, smoothed by one of each."""
    n = len(documents)
    return np.floor(1000 * np.log((target + 1) * (documents.sum() + n) / ((documents + 1) * (target.sum() + n)))).astype(np.int64)


def _weigh(vocabulary: Vocabulary, gains: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in _texts(batch.column("text")):
                n_words = n = total = 0
                for size, found in vocabulary.bucket_runs(text):
                    n_words, n, total = n_words + size, n + len(found), total + int(gains[found].sum())
                rows.append((n_words, n, total // n if n else 0))
            columns = np.array(rows, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns)], names=["doc_id", "n_words", "n_features", "weight"])

    return run


def weigh_documents(docs: DataFrame, target: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` of every row of ``docs`` (doc_id, text), by the texts of ``target``.

    Null and empty texts have no features and weigh 0.
    """
    vocabulary = Vocabulary(frequent_features(docs, longest), longest, buckets)
    gains = bucket_gains(bucket_totals(docs, vocabulary), bucket_totals(target, vocabulary))
    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, n_words bigint, n_features bigint, weight bigint"
    return docs.select("doc_id", "text").mapInArrow(_weigh(vocabulary, gains), schema)


def draw(weighed: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """Add ``score`` and ``rank`` to weighed documents; only the drawn ones have a rank.

    Drawn are the given percentage of the documents with enough words, the highest scores first and
    ties by the smaller id; rows that repeat an id rank one after another.
    """
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    uniform = (noise.cast("double") + 0.5) / 4294967296.0
    scored = weighed.withColumn("score", (F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))).cast("long"))
    scored = cut(scored.withColumn("_fit", F.col("n_words") >= least_words), "scored")
    # Scores are thousandths of logarithms, so there are few of them however many documents there are.
    sizes = scored.where("_fit").groupBy("score").agg(F.count("*").alias("n"))
    higher = W.orderBy(F.desc("score")).rowsBetween(W.unboundedPreceding, -1)
    places = sizes.select(
        F.col("score").alias("_of"), F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("_above"),
        F.floor(F.sum("n").over(W.partitionBy(F.lit(0))) * percent / 100).alias("_drawn"),
    )
    reached = scored.join(places, F.col("_fit") & (F.col("score") == F.col("_of")) & (F.col("_above") < F.col("_drawn")), "left")
    inside = F.row_number().over(W.partitionBy("_of").orderBy("doc_id"))
    ranked = reached.where("_of is not null").withColumn("rank", (F.col("_above") + inside).cast("long"))
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= F.col("_drawn"), F.col("rank")))
    others = reached.where("_of is null").withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(others).drop("_fit", "_of", "_above", "_drawn")


def resample(
    docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, longest: int = 1,
    buckets: int = BUCKETS, seed: int = SEED, id_col: str = "doc_id", text_col: str = "text", target_col: str = "text",
) -> DataFrame:
    """Weigh and score every document against the texts of ``target`` and rank those that are drawn."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return draw(weigh_documents(rows, target.select(F.col(target_col).alias("text")), longest, buckets), percent, least_words, seed)
