"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.session import cut


def _larger_to_least(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the least node around it; links go from larger to smaller."""
    least = links.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("m"))
    return links.join(least, "b", "left").select("a", F.coalesce("m", "b").alias("b"))


def _smaller_to_least(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the least of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    ties = links.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
    return ties.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node that it reaches, for every node of a link ``a``, ``b``.

    Links are turned into stars in alternating steps, until nothing changes; the number of steps
    grows with the logarithm of the number of nodes.  Each step is written to shared storage.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = cut(links, "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        before = state
        links = cut(_smaller_to_least(_larger_to_least(links)), "links")
