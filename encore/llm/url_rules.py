"""Allow and block rules for URLs, by a sort-merge range join.

A host written from its last label to its first puts all subdomains of a domain into one
interval of the sorted order, and such intervals only ever nest.  URLs and rules are dealt
out by ranges of that order; each task sweeps its range once and keeps the stack of rules
whose interval is open.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RULE_SCHEMA = "host string, path string, verdict string"
#: Verdict, host and path of the standard rule set.
STANDARD_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
#: URLs whose keys are looked at for each range, to find even borders.
KEYS_PER_RANGE = 40
LAST = "\U0010ffff"


def standard_rules(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(h, p, v) for v, h, p in STANDARD_RULES], RULE_SCHEMA)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty if it is null or has no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, pattern, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))


def reversed_host(host: Column) -> Column:
    """``a.example.org`` as ``org.example.a.``; all hosts under a domain start with the domain's key."""
    return F.when(host == "", "").otherwise(F.concat(F.array_join(F.reverse(F.split(host, "[.]")), "."), F.lit(".")))


def _sweep(default: str):
    """Rows come by range and key, rules before URLs; each URL gets the longest open rule that its path fits."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, stack = None, []  # stack: key, and the rules' (path, text, verdict), of every open interval
        for rows in batches:
            found = []
            for p, key, path, text, verdict in zip(rows["range"], rows["key"], rows["path"], rows["rule"], rows["verdict"]):
                if p != part:
                    part, stack = p, []
                while stack and not key.startswith(stack[-1][0]):
                    stack.pop()
                if text is not None:
                    if not stack or stack[-1][0] != key:
                        stack.append((key, []))
                    stack[-1][1].append((path, text, verdict))
                    found.append(None)
                else:
                    fits = [(len(t), v, t) for _, rules in stack for start, t, v in rules if path.startswith(start)]
                    found.append(max(fits) if fits else (0, default, None))
            here = rows[rows["rule"].isna()]
            best = [f for f in found if f]
            if best:
                yield here[["id", "host", "path"]].assign(rule=[f[2] for f in best], verdict=[f[1] for f in best])

    return run


def judge_urls(urls: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = "allow") -> DataFrame:
    """Host, path, rule and verdict of every URL.

    A rule fits its host and all subdomains if the URL's path starts with the rule's.  The rule
    with the longest text wins; of equal texts, ``block``.  A URL that no rule fits, such as a null
    or malformed one, gets ``default`` and a null rule.  Repeated rows are judged each; a rule
    with an empty host fits every host.
    """
    spark = urls.sparkSession
    host, path = host_and_path(F.col(url_col))
    pages = urls.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    pages = pages.withColumn("key", reversed_host(F.col("host")))
    # equal URLs may fill several ranges, so their rows are told apart
    place = F.concat_ws("\x00", "key", "path", F.hash("id").cast("string"))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    share = min(1.0, KEYS_PER_RANGE * ranges / max(1, urls.count()))
    seen = sorted(r[0] for r in pages.select(place).sample(share, seed=7).collect())
    borders = sorted({seen[len(seen) * i // ranges] for i in range(1, ranges)}) if seen else []

    @F.pandas_udf("int")
    def range_of(keys: pd.Series) -> pd.Series:
        return keys.map(lambda k: bisect_right(borders, k)).astype("int32")

    rules = rules.select(
        reversed_host(F.coalesce("host", F.lit(""))).alias("key"),
        F.coalesce("path", F.lit("")).alias("path"),
        F.concat(F.coalesce("host", F.lit("")), F.coalesce("path", F.lit(""))).alias("rule"),
        "verdict",
    )
    # a rule goes to every range that its interval touches
    opened = rules.withColumn("range", F.explode(F.sequence(range_of("key"), range_of(F.concat("key", F.lit(LAST))))))
    rows = pages.withColumn("range", range_of(place)).unionByName(opened, allowMissingColumns=True)
    swept = (
        rows.repartitionByRange(ranges, "range")
        .sortWithinPartitions("range", "key", F.col("rule").isNull())
        .mapInPandas(_sweep(default), f"id {dict(pages.dtypes)['id']}, host string, path string, rule string, verdict string")
    )
    return swept.withColumnRenamed("id", id_col)
