"""Near-duplicate vectors by cross-polytope hashing.

A fast pseudo-random rotation turns a vector, and the axis that it then lies closest to is
its hash; several hashes in a row name a bucket.  Each vector also goes to the buckets of
its second-closest axes.  Vectors that share a bucket are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.links import components
from encore.session import cut

COSINE = 0.93
#: Shorter vectors are filled up with zeros to so many numbers.
WIDTH = 64
#: Tables of buckets for vectors of WIDTH numbers, and how many more for each doubling, as near vectors then share a bucket less often.
TABLES, MORE_TABLES = 12, 4
#: Hashes in the name of a bucket; with each, 2 * d times as many buckets.
HASHES = 4
SEED = 5
#: Vectors of a bucket that are compared at once; larger buckets are compared in pairs of blocks.
BLOCK = 2048


def rotate(x: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Three rounds of random signs and a fast Hadamard transform; the width must be a power of two."""
    for s in signs:
        x = x * s
        half = 1
        while half < x.shape[1]:
            y = x.reshape(len(x), -1, 2, half)
            x = np.stack([y[:, :, 0] + y[:, :, 1], y[:, :, 0] - y[:, :, 1]], axis=2).reshape(len(x), -1)
            half *= 2
        x = x / np.sqrt(x.shape[1])
    return x


def buckets(x: np.ndarray) -> np.ndarray:
    """Names of the buckets of each unit vector: 1 + HASHES of them in each table."""
    width = max(WIDTH, 1 << (x.shape[1] - 1).bit_length())  # among few axes, near vectors are often closest to different ones
    x = np.pad(x, ((0, 0), (0, width - x.shape[1])))
    random, out, line = np.random.default_rng(SEED), [], np.arange(len(x))
    for table in range(TABLES + MORE_TABLES * (width // WIDTH).bit_length() - MORE_TABLES):
        first, second = [], []
        for _ in range(HASHES):
            y = rotate(x, random.choice([-1.0, 1.0], (3, x.shape[1])))
            size = np.abs(y)
            for found in (first, second):
                axis = size.argmax(1)
                found.append(2 * axis + (y[line, axis] < 0))
                size[line, axis] = -1
        for swapped in (None, *range(HASHES)):
            name = np.full(len(x), table, np.int64)
            for k in range(HASHES):
                name = name * (2 * x.shape[1]) + (second if k == swapped else first)[k]
            out.append(name)
    return np.stack(out, 1)


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_numpy()).astype(np.float64)
    x = x / np.abs(x).max(1, keepdims=True)  # so that squares of tiny or huge numbers stay in range
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _name_buckets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        for _, same in rows.groupby(rows["vector"].map(len)):
            yield pd.DataFrame({"id": same["id"], "label": same["label"], "names": list(buckets(_unit(same["vector"])))})


def compare(rows: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """Links within a bucket or between two of its blocks: how many of each vector are new, and one that leads to its group.

    Vectors may meet in several buckets; a link counts where they meet first.
    """
    ids, x, block = rows["id"].to_numpy(), _unit(rows["vector"]), rows["own"].to_numpy()
    a, b = np.nonzero(np.triu(x @ x.T >= cosine, 1))
    if rows["i"].iloc[0] != rows["j"].iloc[0]:
        across = block[a] != block[b]
        a, b = a[across], b[across]
    bucket = rows["bucket"].iloc[0]
    before = [np.asarray(n)[np.asarray(n) < bucket] for n in rows["met"]]
    names, flat = np.unique(np.concatenate(before), return_inverse=True)
    new = np.ones(len(a), bool)
    if len(names) and len(a):
        held = np.zeros((len(rows), len(names)), np.float32)
        held[np.repeat(np.arange(len(rows)), [len(n) for n in before]), flat] = 1
        new = ~((held @ held.T)[a, b] > 0)
    counts = np.bincount(np.concatenate([a[new], b[new]]), minlength=len(rows))
    lead = np.arange(len(rows))
    while True:  # the least row that links lead to
        now = lead.copy()
        np.minimum.at(now, a, lead[b])
        np.minimum.at(now, b, lead[a])
        now = now[now]
        if (now == lead).all():
            break
        lead = now
    keep = (counts > 0) | (lead != np.arange(len(rows)))
    return pd.DataFrame({"id": ids[keep], "lead": ids[lead[keep]], "n": counts[keep]})


def group_near_vectors(
    vectors: DataFrame, cosine: float = COSINE, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """Links and group of every vector, among vectors with the same label.

    Two vectors are linked if their cosine is at least ``cosine``.  Vectors that are null, empty, zero or
    hold null or non-finite numbers, and those without id or label, link with nothing, as do vectors of
    different length.  Repeated rows of an id count as one vector, and each gives a row of the result.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), F.col(label_col).alias("label"))
    sound = "id is not null and label is not null and exists(vector, x -> x <> 0) and forall(vector, x -> x is not null and abs(x) < double('inf'))"
    sound_rows = rows.where(sound).dropDuplicates(["id"])
    types = dict(rows.dtypes)
    named = sound_rows.mapInPandas(_name_buckets, f"id {types['id']}, label {types['label']}, names array<bigint>")
    places = named.select("id", F.explode("names").alias("name"), "label").select("id", F.xxhash64("label", "name").alias("bucket"))
    places = cut(places, "buckets")
    full = places.groupBy("bucket").agg(F.count("*").alias("n"), F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("members"))
    # buckets with the same vectors are compared once
    full = full.where("n > 1").groupBy("n", "members").agg(F.min("bucket").alias("bucket")).drop("members")
    shared = cut(places.join(full, "bucket").distinct(), "shared")
    met = shared.groupBy("id").agg(F.collect_list("bucket").alias("met"))  # at most one for each name
    dealt = (
        shared.join(met.join(sound_rows.select("id", "vector"), "id"), "id")
        .withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int"))
        .withColumn("own", F.pmod(F.hash("id"), "blocks"))
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .select("id", "vector", "met", "bucket", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    )

    def compared(bucket: pd.DataFrame) -> pd.DataFrame:
        parts = [compare(same.reset_index(drop=True), cosine) for _, same in bucket.groupby(bucket["vector"].map(len))]
        return pd.concat(parts)

    links = cut(dealt.groupBy("bucket", "i", "j").applyInPandas(compared, f"id {types['id']}, lead {types['id']}, n bigint"), "links")
    counts = links.groupBy("id").agg(F.sum("n").alias("n_links"))
    group = components(links.select(F.col("id").alias("a"), F.col("lead").alias("b"))).withColumnRenamed("node", "id")
    return rows.select("id").join(counts, "id", "left").join(group, "id", "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "id").cast("long").alias("component_id"),
        F.coalesce(F.coalesce("component", "id") == F.col("id"), F.lit(True)).alias("kept"),
    )
