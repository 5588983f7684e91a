"""Climbing parent pointers (comment threads) with pointer doubling.

Each round every unfinished node jumps to where its current target had got to,
doubling the distance covered, so a chain of depth D finishes in about log2(D)
joins instead of D.  Nothing is collected: every round is a distributed self-join,
and lineage is cut by a table written to the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.session import checkpoint_root, cut

# Doubling steps planned between two materialisations of the state.
JUMPS_PER_CUT = 2


def climb(nodes: DataFrame, label: str | None = None, labels: tuple[str, ...] = ()) -> DataFrame:
    """For each node (``id``, ``parent``) find its root and its depth below the root.

    Returns id, root (NULL when the chain reaches a missing id or never ends), depth
    and, when ``label`` names a column of ``nodes``, ``best``: the least label over
    the node and all its ancestors.  Further ``labels`` get the same treatment in
    columns named after them, in the same pass.  Labels may be NULL and structs.
    """
    spark = nodes.sparkSession
    checkpoint_root(spark)
    lab = F.col(label) if label else F.lit(None).cast("int")
    state = nodes.select(
        "id",
        F.col("id").alias("top"),
        F.lit(0).cast("long").alias("depth"),
        F.col("parent").alias("next"),
        lab.alias("best"),
        *[F.col(x).alias(f"best_{i}") for i, x in enumerate(labels)],
        F.when(F.col("parent").isNull(), F.lit("root")).otherwise(F.lit("open")).alias("status"),
    ).transform(lambda d: cut(d, "climb"))
    extra = [f"best_{i}" for i in range(len(labels))]
    # Each step doubles the distance covered; what is still open after as many nodes as there are runs in a circle.
    longest, covered = nodes.count(), 1
    while covered <= 2 * longest and not state.filter(F.col("status") == "open").isEmpty():
        covered <<= JUMPS_PER_CUT
        for _ in range(JUMPS_PER_CUT):
            state = _jump(state, extra)
        state = state.transform(lambda d: cut(d, "climb"))
    return state.select(
        "id",
        F.when(F.col("status") == "root", F.col("top")).alias("root"),
        F.when(F.col("status") == "root", F.col("depth")).cast("int").alias("depth"),
        "best",
        *[F.col(f"best_{i}").alias(x) for i, x in enumerate(labels)],
    )


def _jump(state: DataFrame, extra: list[str]) -> DataFrame:
    """One doubling step: every open node jumps to where its target had got to."""
    tgt = state.select(
        F.col("id").alias("t_id"),
        F.col("top").alias("t_top"),
        F.col("depth").alias("t_depth"),
        F.col("next").alias("t_next"),
        F.col("best").alias("t_best"),
        *[F.col(x).alias(f"t_{x}") for x in extra],
        F.col("status").alias("t_status"),
    )
    opened = state.filter(F.col("status") == "open").join(tgt, F.col("next") == F.col("t_id"), "left")
    found = F.col("t_id").isNotNull()
    moved = opened.select(
        "id",
        F.when(found, F.col("t_top")).otherwise(F.col("top")).alias("top"),
        F.when(found, F.col("depth") + 1 + F.col("t_depth")).otherwise(F.col("depth")).alias("depth"),
        F.when(found, F.col("t_next")).alias("next"),
        F.when(found, F.least("best", "t_best")).otherwise(F.col("best")).alias("best"),
        *[F.when(found, F.least(x, f"t_{x}")).otherwise(F.col(x)).alias(x) for x in extra],
        F.when(found, F.col("t_status")).otherwise(F.lit("orphan")).alias("status"),
    )
    return state.filter(F.col("status") != "open").unionByName(moved)
