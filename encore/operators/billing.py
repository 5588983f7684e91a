"""Premium periods and prepaid cards: audits over stored billing state."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.status import grace

AS_OF = "2026-01-01 00:00:00"


def _ts(s: str) -> F.Column:
    return F.lit(s).cast("timestamp_ntz")


def active_subscriptions(t, as_of: str = AS_OF) -> DataFrame:
    """Periods ending after ``as_of``, queued ones included, latest end first."""
    return (
        t.subscriptions.filter(F.col("end_time") > _ts(as_of))
        .select(
            F.col("consumers_users_id").alias("consumer_id"),
            F.col("id").alias("subscription_id"),
            "start_time",
            "end_time",
        )
        .orderBy(F.desc("end_time"), "subscription_id")
    )


def subscription_revenue_by_month(t) -> DataFrame:
    """Subscriptions sold, exact revenue and paying consumers per month of period start."""
    return t.subscriptions.groupBy(F.year("start_time").alias("year"), F.month("start_time").alias("month")).agg(
        F.count(F.lit(1)).alias("subscriptions"),
        F.sum("price").cast("decimal(22,2)").alias("revenue"),
        F.count_distinct("consumers_users_id").alias("consumers"),
    )


def card_balance_audit(t, as_of: str = AS_OF) -> DataFrame:
    """Cards that expired before the date of ``as_of`` with credit left on them."""
    return t.prepaid_cards.filter(
        (F.col("expiration") < F.to_date(_ts(as_of))) & (F.col("credit") > 0)
    ).select(F.col("id").alias("card_id"), "number", "credit", "expiration")


def premium_lapse_report(t, as_of: str = AS_OF) -> DataFrame:
    """Consumers whose last period (plus the grace minute) ended at or before ``as_of``."""
    consumers = t.users.filter(F.col("consumer").isNotNull()).select(F.col("id").alias("consumer_id"))
    last = t.subscriptions.groupBy(F.col("consumers_users_id").alias("consumer_id")).agg(
        F.max("end_time").alias("last_end"), F.count(F.lit(1)).alias("periods")
    )
    at = _ts(as_of)
    return (
        last.join(consumers, "consumer_id", "left_semi")
        .filter(F.col("last_end") + grace() <= at)
        .select(
            "consumer_id",
            "last_end",
            F.expr(f"timestampdiff(DAY, last_end, TIMESTAMP_NTZ'{as_of}')").cast("int").alias("lapsed_days"),
            "periods",
        )
    )


def subscription_overlap_audit(t) -> DataFrame:
    """Pairs of one consumer's periods [start, end) that share time.

    A sweep over each consumer's periods in start order splits them into clusters
    of transitively overlapping periods (a new cluster starts when a period begins
    at or after every earlier end).  Pairs are only formed inside a cluster, so the
    self-join never pairs periods that are far apart in time.
    """
    s = t.subscriptions.select(
        F.col("consumers_users_id").alias("consumer_id"), F.col("id").alias("sid"), "start_time", "end_time"
    )
    order = Window.partitionBy("consumer_id").orderBy("start_time", "sid")
    prev_end = F.max("end_time").over(order.rowsBetween(Window.unboundedPreceding, -1))
    clustered = s.withColumn(
        "new_cluster", F.when(prev_end.isNull() | (F.col("start_time") >= prev_end), 1).otherwise(0)
    ).withColumn("cluster", F.sum("new_cluster").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    multi = clustered.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("consumer_id", "cluster"))).filter(
        F.col("n") > 1
    )
    a = multi.select("consumer_id", "cluster", F.col("sid").alias("first_id"), F.col("start_time").alias("s1"), F.col("end_time").alias("e1"))
    b = multi.select("consumer_id", "cluster", F.col("sid").alias("second_id"), F.col("start_time").alias("s2"), F.col("end_time").alias("e2"))
    pairs = a.join(b, ["consumer_id", "cluster"]).filter(
        (F.col("first_id") < F.col("second_id")) & (F.col("s1") < F.col("e2")) & (F.col("s2") < F.col("e1"))
    )
    return pairs.select(
        "consumer_id",
        "first_id",
        "second_id",
        F.expr("timestampdiff(SECOND, greatest(s1, s2), least(e1, e2))").cast("bigint").alias("overlap_seconds"),
    )


def premium_churn_by_month(t, as_of: str = AS_OF) -> DataFrame:
    """Premium members at each month's first instant, and how many were gained, won back and lost during it.

    A subscription, with its minute of grace, is laid out over the firsts of months that it covers,
    and overlapping ones of a consumer count once.  Who is gained or lost then shows between a
    consumer's neighbouring firsts.  The last month is the last one that ended by ``as_of``.
    """
    start, end = F.col("start_time"), F.col("end_time") + grace() - F.expr("INTERVAL 0.000001 SECOND")
    opening = F.trunc(F.to_date(start), "MM")
    first = F.when(start == opening.cast("timestamp_ntz"), opening).otherwise(F.add_months(opening, 1))
    last = F.trunc(F.to_date(end), "MM")
    firsts = F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 1 MONTH")))
    members = t.subscriptions.select(F.col("consumers_users_id").alias("consumer"), F.explode(firsts).alias("day")).distinct()
    own = Window.partitionBy("consumer").orderBy("day")
    moves = members.withColumns({"before": F.lag("day").over(own), "after": F.lead("day").over(own)})
    came = ~(F.col("before") == F.add_months("day", -1)).eqNullSafe(True)
    left = ~(F.col("after") == F.add_months("day", 1)).eqNullSafe(True)
    counts = moves.groupBy("day").agg(
        F.count(F.lit(1)).alias("at_start"), F.count_if(left).alias("lost"), F.count_if(came).alias("came"),
        F.count_if(came & F.col("before").isNotNull()).alias("back"),
    )
    span = t.subscriptions.agg(F.trunc(F.to_date(F.min("start_time")), "MM").alias("from"))
    until = F.add_months(F.trunc(F.to_date(_ts(as_of)), "MM"), -1)
    months = span.select(F.explode(F.when(F.col("from") <= until, F.sequence("from", until, F.expr("INTERVAL 1 MONTH")))).alias("day"))
    arrivals = counts.select(F.add_months("day", -1).alias("day"), F.col("came").alias("gained"), F.col("back").alias("returned"))
    joined = months.join(counts.select("day", "at_start", "lost"), "day", "left").join(arrivals, "day", "left").na.fill(0)
    return joined.select(
        F.year("day").alias("year"), F.month("day").alias("month"), "at_start", "gained", "returned", "lost",
        F.when(F.col("at_start") > 0, F.col("lost") / F.col("at_start")).alias("churn_rate"),
    )
