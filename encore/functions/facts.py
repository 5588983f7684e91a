"""Judging a log of requests that depend on each other, whatever their kind, as if they ran one at a time.

What requests ask for and change is put as facts, each of which holds until some moment: a name is
taken for good, an account is banned until a ban ends, a playlist exists until it is deleted.  A
request names the facts that must hold, or must not, at its own time, and those whose moment it
moves if it is accepted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.session import cut

#: A request's use of a fact.  ``held``: it must hold (true) or not (false), null if it only changes it.
#: Of the uses that share a rule one must be as asked; every rule must be met.  A rule is named by a
#: digit, for the order of reasons, the reason, and after a space what else tells it apart.
USE = "struct<rule:string,fact:string,held:boolean,until:timestamp_ntz>"


def fact(kind: str, *parts: Column) -> Column:
    """Name of a fact; free text must come last."""
    return F.concat(F.lit(kind), *[x for p in parts for x in (F.lit(":"), F.coalesce(p.cast("string"), F.lit("")))])


def use(rule: str | Column, name: Column, held: bool | None = True, until: Column | None = None) -> Column:
    rule = F.lit(rule) if isinstance(rule, str) else rule
    return F.struct(rule.alias("rule"), name.alias("fact"), F.lit(held).alias("held"), (F.lit(None) if until is None else until).alias("until")).cast(USE)


def _as_asked(value: Column) -> Column:
    return F.coalesce(value > F.col("requested_at"), F.lit(False)) == F.col("held")


def refusals(uses: DataFrame, stored: DataFrame) -> DataFrame:
    """request_id and reason of every request that a serial run would refuse.

    ``uses`` has request_id, requested_at and the fields of USE; ``stored`` has the ``fact``s that
    hold before the first request, and ``until`` when.  Facts that no request changes are looked up
    once.  The others are judged in rounds, each by what the last one accepted: outcomes depend on
    earlier requests alone, so after each round more of the log is settled for good, and when a
    round changes nothing all of it is.  Rounds are as many as the longest chain of requests
    of which each changes the next one's outcome.
    """
    before = stored.join(uses.select("fact").distinct(), "fact", "left_semi").groupBy("fact").agg(F.max("until").alias("stored"))
    changed = uses.where("until IS NOT NULL").select("fact", F.lit(True).alias("moves")).distinct()
    known = cut(uses.join(before, "fact", "left").join(changed, "fact", "left"), "uses")
    settled = known.where("moves IS NULL").groupBy("request_id", "rule").agg(F.max(_as_asked(F.col("stored"))).alias("met"))
    moving = known.where("moves")
    asked = moving.where("held IS NOT NULL").select("request_id", "rule").distinct()
    failed = settled.where("NOT met").join(asked, ["request_id", "rule"], "left_anti").groupBy("request_id").agg(F.min("rule").alias("rule"))
    failed = cut(failed, "refused")
    held = F.when(F.col("met"), None).otherwise(F.col("held")).alias("held")
    open_uses = moving.join(settled, ["request_id", "rule"], "left").join(failed.select("request_id"), "request_id", "left_anti")
    open_uses = cut(open_uses.select("request_id", "requested_at", "rule", "fact", held, "until", "stored"), "open-uses")
    # what a request asks for comes before what it changes itself
    order = Window.partitionBy("fact").orderBy("requested_at", "request_id", F.col("until").isNotNull())
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    refused, state = failed.limit(0), (0, None)
    while True:
        judged = open_uses.join(refused.select("request_id", F.lit(True).alias("out")), "request_id", "left")
        last = F.last(F.when(F.col("out").isNull(), F.col("until")), ignorenulls=True).over(earlier)
        judged = judged.withColumn("met", _as_asked(F.coalesce(last, F.col("stored"))))
        rules = judged.where("held IS NOT NULL").groupBy("request_id", "rule").agg(F.max("met").alias("met"))
        refused = cut(rules.where("NOT met").groupBy("request_id").agg(F.min("rule").alias("rule")), "refused")
        now = refused.agg(F.count(F.lit(1)), F.sum(F.xxhash64("request_id").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    reason = F.substring_index(F.substring("rule", 2, 1000), " ", 1)
    return failed.unionByName(refused).select("request_id", reason.alias("reason"))
