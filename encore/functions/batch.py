"""Applying a log of write requests in bulk as if they ran one at a time.

``serial_accept`` decides which requests win their unique keys under serial
semantics; ``assign_ids`` hands out new, increasing ids; ``WriteResult`` carries
a write job's per-request result, its rejections and the new table states.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.session import checkpoint_root, cut


@dataclass
class WriteResult:
    """Outcome of a bulk write job.

    ``result`` has one row per request; ``rejected`` lists (request_id, reason) for
    refused requests; ``tables`` maps table names to their new full states and
    ``appended`` to the rows added to them.
    """

    result: DataFrame
    rejected: DataFrame
    tables: dict[str, DataFrame] = field(default_factory=dict)
    appended: dict[str, DataFrame] = field(default_factory=dict)


def order_key() -> F.Column:
    """Serial order of requests: by time, then by id."""
    return F.struct("requested_at", "request_id")


def serial_accept(cands: DataFrame, claims: str = "claims") -> DataFrame:
    """request_id of every candidate that serial execution would accept.

    ``cands`` holds request_id, requested_at and an array of key strings the request
    would take (a username, an e-mail, ...).  Processing requests one by one, a
    request is accepted when no earlier accepted request took one of its keys.

    The same answer comes out of rounds: a pending request that is the earliest
    pending holder of every one of its keys is accepted (nothing before it can
    still take those keys); every pending request sharing a key with it is later,
    so it is rejected.  With a single key per request one round settles all;
    each further round is only needed for chains across two or more keys.  Each
    round is a partially aggregated group-by and two joins; lineage is cut with a
    table written to the shared checkpoint folder.  Requests whose keys no other
    request claims are accepted before any round.
    """
    checkpoint_root(cands.sparkSession)
    base = cands.select("request_id", order_key().alias("ord"), F.array_distinct(F.col(claims)).alias("claims"))
    free = base.filter(F.size("claims") == 0).select("request_id")
    exploded = base.filter(F.size("claims") > 0).select("request_id", "ord", F.explode("claims").alias("claim"))
    # Keys claimed by a single request conflict with nothing; only shared keys matter.
    shared = exploded.groupBy("claim").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).select("claim")
    contested = exploded.join(shared, "claim", "left_semi")
    uncontested = exploded.select("request_id").distinct().join(contested.select("request_id"), "request_id", "left_anti")
    free = free.unionByName(uncontested)
    pending = contested.transform(lambda d: cut(d, "serial"))
    winners_all = [free]
    while not pending.isEmpty():  # the earliest pending request always wins
        first = pending.groupBy("claim").agg(F.min("ord").alias("m"))
        winners = (
            pending.join(first, "claim")
            .groupBy("request_id")
            .agg(F.min((F.col("ord") == F.col("m")).cast("int")).alias("w"))
            .filter(F.col("w") == 1)
            .select("request_id")
        ).transform(lambda d: cut(d, "serial"))
        taken = pending.join(winners, "request_id", "left_semi").select("claim").distinct()
        losers = pending.join(taken, "claim", "left_semi").select("request_id").distinct()
        pending = pending.join(winners, "request_id", "left_anti").join(losers, "request_id", "left_anti").transform(lambda d: cut(d, "serial"))
        winners_all.append(winners)
    out = winners_all[0]
    for w in winners_all[1:]:
        out = out.unionByName(w)
    return out


def scalar(df: DataFrame, default: int = 0) -> int:
    """A one-value aggregate brought to the driver (e.g. the largest stored id)."""
    row = df.first()
    value = row[0] if row is not None else None
    return int(value) if value is not None else default


def max_id(df: DataFrame, col: str = "id") -> int:
    return scalar(df.agg(F.max(col)))


def assign_ids(rows: DataFrame, start: int, out: str = "new_id", time_col: str = "requested_at", tie_col: str = "request_id") -> DataFrame:
    """Add ``out``: ids start+1, start+2, ... in (time_col, tie_col) order.

    No global window: rows are counted per minute, minute offsets come from a
    running sum within each day plus a running sum over the (few) days, and each
    row's id is its minute's offset plus its rank inside the minute.  The same
    input always gets the same ids.
    """
    minute = F.date_trunc("minute", F.col(time_col)).cast("timestamp_ntz")
    tagged = rows.withColumn("_minute", minute)
    per_minute = tagged.groupBy("_minute").agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "_day", F.to_date("_minute")
    )
    in_day = Window.partitionBy("_day").orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    per_minute = per_minute.withColumn("_within", F.coalesce(F.sum("_n").over(in_day), F.lit(0)))
    per_day = per_minute.groupBy("_day").agg(F.sum("_n").alias("_dn"))
    days = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    per_day = per_day.withColumn("_before", F.coalesce(F.sum("_dn").over(days), F.lit(0)))
    offsets = per_minute.join(per_day, "_day").select("_minute", (F.col("_before") + F.col("_within")).alias("_off"))
    rank = F.row_number().over(Window.partitionBy("_minute").orderBy(time_col, tie_col))
    return (
        tagged.join(offsets, "_minute")
        .withColumn(out, (F.lit(start) + F.col("_off") + rank).cast("bigint"))
        .drop("_minute", "_off")
    )

