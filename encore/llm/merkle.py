"""A Merkle tree over a table of documents, and the check of received rows against it.

Each source has a tree of its own, whose leaves are its rows in the order of their ids; the roots
of these trees, in the order of the sources, are the leaves of the last tree.  Every FAN nodes in
a row have one parent.  H(x) is the lower-case hexadecimal SHA-256 of x, and a node is H of its
children's digests, one after another.

Trees are cut into blocks of LEVELS levels, each built and stored by one task; the roots of the
blocks are the leaves of the next blocks, until one is left.  In a block nodes lie in van Emde Boas
order: the upper half of the levels comes first, then each subtree below it, all laid out in the
same way.  So a node and its siblings lie close together at every scale, and arithmetic finds
them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from encore.session import cut

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN = 16
LEVELS = 3
SPAN = FAN**LEVELS
BLOCK_SCHEMA = "tree bigint, block bigint, total bigint, n int, levels int, digest string, cells binary"
PATH_SCHEMA = "tree bigint, place bigint, lefts array<string>, rights array<string>"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf(values: list[Column]) -> Column:
    """H of a row's values, each as ``-`` if null, else as its number of bytes, a colon and the value."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _size(levels: int) -> int:
    """Nodes of a full tree with so many levels below its root."""
    return (FAN ** (levels + 1) - 1) // (FAN - 1)


def address(levels: int, depth: int, place: np.ndarray) -> np.ndarray:
    """Where the nodes at a depth below the root lie in a tree with so many levels below its root."""
    if levels == 0:
        return np.zeros_like(place)
    upper = (levels - 1) // 2  # levels below the root in the upper half; the lower half has the others
    if depth <= upper:
        return address(upper, depth, place)
    lower = levels - upper - 1
    subtree, inside = np.divmod(place, FAN ** (depth - upper - 1))
    return _size(upper) + subtree * _size(lower) + address(lower, depth - upper - 1, inside)


@cache
def _addresses(levels: int) -> list[np.ndarray]:
    return [address(levels, depth, np.arange(FAN**depth)) for depth in range(levels + 1)]


def _plant(rows: pd.DataFrame) -> pd.DataFrame:
    """Build the block over some leaves of a tree that has ``total`` of them."""
    rows = rows.sort_values("place")
    total, nodes, levels = int(rows["total"].iloc[0]), rows["digest"].tolist(), 0
    while levels < LEVELS and FAN**levels < total:
        levels += 1
    cells, filled = np.zeros((_size(levels), 32), np.uint8), 0
    for depth in range(levels, -1, -1):
        where = _addresses(levels)[depth][: len(nodes)]
        cells[where] = np.frombuffer(bytes.fromhex("".join(nodes)), np.uint8).reshape(-1, 32)
        filled = max(filled, int(where.max()) + 1)
        if depth:
            nodes = [digest("".join(nodes[i : i + FAN])) for i in range(0, len(nodes), FAN)]
    head = {"tree": rows["tree"].iloc[0], "block": rows["block"].iloc[0], "total": -(-total // SPAN)}
    return pd.DataFrame([{**head, "n": len(rows), "levels": levels, "digest": nodes[0], "cells": cells[:filled].tobytes()}])


def _paths(block) -> list[tuple[list[str], list[str]]]:
    """For each leaf of a block: the siblings to its left and right, level by level up to the root of all trees."""
    cells, counts = block.cells.hex(), [block.n]
    for _ in range(block.levels):
        counts.append(-(-counts[-1] // FAN))
    paths = [(list(block.lefts), list(block.rights))]
    for depth, count in enumerate(reversed(counts)):
        if depth:
            nodes = [cells[64 * a : 64 * a + 64] for a in _addresses(block.levels)[depth][:count].tolist()]
            above, paths = paths, []
            for i in range(count):
                first = i - i % FAN
                lefts, rights = above[i // FAN]
                paths.append((["".join(nodes[first:i]), *lefts], ["".join(nodes[i + 1 : first + FAN]), *rights]))
    return paths


def _lead_down(rows: pd.DataFrame) -> pd.DataFrame:
    block = next(rows.itertuples())
    paths = _paths(block)
    places = block.block * SPAN + np.arange(block.n)
    return pd.DataFrame({"tree": block.tree, "place": places, "lefts": [p[0] for p in paths], "rights": [p[1] for p in paths]})


def _prove(leaves: pd.DataFrame, blocks: pd.DataFrame) -> pd.DataFrame:
    paths = _paths(next(blocks.itertuples()))
    proofs, roots = [], []
    for place, node in zip(leaves["place"].tolist(), leaves["received"].tolist()):
        lefts, rights = paths[place % SPAN]
        proofs.append(digest("".join(x for pair in zip(lefts, rights) for x in pair)))
        for left, right in zip(lefts, rights):
            node = digest(left + node + right)
        roots.append(node)
    same = {"subroot": blocks["subroot"].iloc[0], "root": blocks["root"].iloc[0]}
    return leaves[["row", "digest"]].assign(**same, proof_sha256=proofs, folded_root=roots)


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Add ``place``, the rank from 0 of each row in an order without ties, by sorted parts and their sizes."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = cut(rows.repartitionByRange(parts, *order).withColumn("part", F.spark_partition_id()), "dealt")
    before = W.orderBy("part").rowsBetween(W.unboundedPreceding, -1)  # a row for each part
    starts = dealt.groupBy("part").agg(F.count("*").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    inside = F.row_number().over(W.partitionBy("part").orderBy(*order))
    return dealt.join(starts, "part").withColumn("place", (F.col("start") + inside - 1).cast("long")).drop("part", "start")


@dataclass
class Manifest:
    """A stored tree: ``leaves`` with their places, ``sources`` with their subroots, all ``blocks`` from
    the leaves up, those of the ``last`` tree, and the ``root`` (None without rows)."""

    leaves: DataFrame
    sources: DataFrame
    blocks: list[DataFrame]
    last: list[DataFrame]
    root: str | None


def _grow(nodes: DataFrame, most: int) -> list[DataFrame]:
    """Blocks over ``nodes`` (tree, place, digest, total) and over their roots, until each tree has one; ``most`` is the largest total."""
    stages = []
    while not stages or most > 1:
        keyed = nodes.withColumn("block", F.floor(F.col("place") / SPAN))
        stages.append(cut(keyed.groupBy("tree", "block").applyInPandas(_plant, BLOCK_SCHEMA), "blocks"))
        nodes, most = stages[-1].select("tree", F.col("block").alias("place"), "digest", "total"), -(-most // SPAN)
    return stages


def _down(blocks: DataFrame, paths: DataFrame) -> DataFrame:
    """Blocks with the path from each one's root to the root of all."""
    return blocks.join(paths.withColumnRenamed("place", "block"), ["tree", "block"])


def build(rows: DataFrame) -> Manifest:
    """Build and store the trees over ``rows``: row, source, doc_id, digest and what else is to stay with them.

    ``row`` is a number of the row's own, which orders rows that are equal in source, id and digest.
    """
    placed = _numbered(rows, "source", "doc_id", "digest", "row")
    firsts = placed.groupBy("source").agg(F.min("place").alias("first"), F.count("*").alias("total"))
    sources = cut(_numbered(firsts, "source").withColumnRenamed("place", "tree"), "sources")
    found = sources.agg(F.count("*"), F.max("total")).first()
    leaves = placed.join(sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    leaves = cut(leaves.withColumn("place", F.col("place") - F.col("first")).drop("first"), "leaves")
    blocks = _grow(leaves.select("tree", "place", "digest", "total"), found[1] or 0)
    subroots = blocks[-1].select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), "digest", F.lit(found[0]).cast("long").alias("total"))
    last = _grow(subroots, found[0])
    root = last[-1].first()
    subroot = blocks[-1].select("tree", F.col("digest").alias("subroot"))
    return Manifest(leaves, sources.select("source", "tree").join(subroot, "tree"), blocks, last, root.digest if root else None)


def check_received(manifest: Manifest) -> DataFrame:
    """Prove every leaf: row, digest, subroot, root, proof_sha256 and the ``folded_root`` that the leaf's
    ``received`` digest leads to with the stored siblings.  ``proof_sha256`` is H of these siblings."""
    spark = manifest.leaves.sparkSession
    paths = spark.sql("SELECT 0L AS tree, 0L AS place, CAST(array() AS array<string>) AS lefts, CAST(array() AS array<string>) AS rights")
    for blocks in reversed(manifest.last):
        paths = _down(blocks, paths).groupBy("tree", "block").applyInPandas(_lead_down, PATH_SCHEMA)
    paths = paths.select(F.col("place").alias("tree"), F.lit(0).cast("long").alias("place"), "lefts", "rights")
    for blocks in reversed(manifest.blocks[1:]):
        paths = _down(blocks, paths).groupBy("tree", "block").applyInPandas(_lead_down, PATH_SCHEMA)
    blocks = _down(manifest.blocks[0], paths).join(manifest.sources.drop("source"), "tree").withColumn("root", F.lit(manifest.root))
    leaves = manifest.leaves.select("tree", F.floor(F.col("place") / SPAN).alias("block"), "place", "row", "digest", "received")
    schema = "row bigint, digest string, subroot string, root string, proof_sha256 string, folded_root string"
    return leaves.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInPandas(_prove, schema)


def audit(docs: DataFrame, received: dict[str, str] | None = None, fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """Build the tree over ``docs`` and check the rows that were received against it.

    ``fields`` are what a leaf covers: first the id, then the source, then any others.  ``received``
    names, for fields that came back in a column of their own, that column; all others count as
    received unchanged.  Each row has one result: ``verified`` tells whether it leads to the root.
    Null ids and sources come first, repeated rows get neighbouring places, and an empty table has no
    root and no result.
    """
    back = received or {}
    kept = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(fields[0]).alias("doc_id"), F.col(fields[1]).alias("source"),
        leaf([F.col(f) for f in fields]).alias("digest"), leaf([F.col(back.get(f, f)) for f in fields]).alias("received"),
    )
    rows = cut(kept, "digests")
    proved = check_received(build(rows))
    return rows.select("row", "doc_id").join(proved, "row").select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", "proof_sha256", "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
