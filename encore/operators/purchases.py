"""Subscription purchases: period chaining, card allocation and settlement.

Chained periods: each period starts at the later of the request time and the
consumer's latest end, and lasts 1, 3 or 6 calendar months with the time of day
kept and the day clamped to the month's end, each period added to the previous
end.  Clamping only ever lowers the day, so within a chain the k-th end is the
chain's base advanced by the running month total, on the least of the base day
and every month-end passed on the way: a running sum and a running min, i.e.
two window functions.  A chain restarts when a request comes after the previous
end; restarts are found in rounds (the first one per chain each round), so a
consumer's requests are never folded one by one on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions import rules as R
from encore.functions.batch import WriteResult, assign_ids, max_id
from encore.functions.status import banned_at, with_caller
from encore.session import checkpoint_root, cut
from encore.sources.requests import parse_requests

# Premium periods: name -> (months, price).
PERIODS = {"month": (1, 7), "quarter": (3, 21), "semester": (6, 42)}
MAX_CARDS = 10_000
ALLOCATION_SCHEMA = "request_id bigint, card_id bigint, amount_used decimal(12,2)"


def _v() -> F.Column:
    """The parsed request body."""
    return F.col("body_v")


def _at() -> F.Column:
    """The request time, which stands in for the clock."""
    return F.col("requested_at")


def _months(period: F.Column) -> F.Column:
    return F.create_map(*[x for k, (m, _) in PERIODS.items() for x in (F.lit(k), F.lit(m))])[period]


def _price(period: F.Column) -> F.Column:
    return F.create_map(*[x for k, (_, p) in PERIODS.items() for x in (F.lit(k), F.lit(p))])[period].cast("decimal(12,2)")


def purchase_requests(t, parsed=None, status=None) -> DataFrame:
    """POST /subscription requests with caller flags, period, months, price and the
    purchase rule outcome in ``purchase_reason`` (NULL when it is a purchase)."""
    p = parsed if parsed is not None else parse_requests(t.requests)
    reqs = with_caller(p.filter(F.col("route") == "POST /subscription"), t, status)
    period = R.string(_v(), "period")
    reqs = reqs.withColumn("_period", period).withColumn("months", _months(period)).withColumn("price", _price(period))
    rules = [
        ("role", F.col("is_consumer")),
        ("banned", ~banned_at(_at())),
        ("period", F.col("months").isNotNull()),
    ]
    return reqs.withColumn("purchase_reason", R.first_failure(rules)).withColumn("consumer_id", F.col("actor_id"))


def _chain_once(p: DataFrame) -> DataFrame:
    """Ends of every request under the current segmentation (column ``seg``)."""
    w = Window.partitionBy("consumer_id", "seg").orderBy("requested_at", "request_id")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    first_t = F.first("requested_at").over(upto)
    first_prev = F.first("prev_end").over(upto)
    is_first_seg = F.first("seg_no").over(upto) == 0
    base = F.when(is_first_seg & first_prev.isNotNull(), F.greatest(first_t, first_prev)).otherwise(first_t)
    p = p.withColumn("_base", base).withColumn("_m", F.sum("months").over(upto))
    month_end_day = F.dayofmonth(F.last_day(F.add_months(F.trunc(F.col("_base").cast("date"), "MM"), F.col("_m"))))
    p = p.withColumn("_day", F.least(F.dayofmonth("_base"), F.min(month_end_day).over(upto)))
    shifted = F.col("_base") + F.make_ym_interval(F.lit(0), F.col("_m"))
    p = p.withColumn("_shift", shifted)
    end = F.col("_shift") + F.make_dt_interval(F.col("_day") - F.dayofmonth("_shift"))
    p = p.withColumn("end_time", end)
    p = p.withColumn("start_time", F.coalesce(F.lag("end_time").over(w), F.col("_base")))
    return p.drop("_base", "_m", "_day", "_shift")


def chain_periods(purchases: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """start_time and end_time for ``purchases`` (request_id, requested_at, consumer_id,
    months, price), chained per consumer after the stored periods and each other."""
    checkpoint_root(purchases.sparkSession)
    prev = subscriptions.groupBy(F.col("consumers_users_id").alias("consumer_id")).agg(F.max("end_time").alias("prev_end"))
    p = purchases.select("request_id", "requested_at", "consumer_id", "months", "price").join(prev, "consumer_id", "left")
    order = Window.partitionBy("consumer_id").orderBy("requested_at", "request_id")
    p = p.withColumn("_start", (F.row_number().over(order) == 1).cast("int")).transform(lambda d: cut(d, "rounds"))
    while True:  # every turn but the last marks at least one more restart
        seg_no = F.sum("_start").over(order.rowsBetween(Window.unboundedPreceding, 0)) - 1
        p = p.withColumn("seg_no", seg_no).withColumn("seg", F.col("seg_no"))
        p = _chain_once(p).transform(lambda d: cut(d, "rounds"))
        late = (F.col("_start") == 0) & (F.col("requested_at") > F.col("start_time"))
        first_late = F.min(F.when(late, F.struct("requested_at", "request_id"))).over(
            Window.partitionBy("consumer_id", "seg")
        )
        marked = p.withColumn(
            "_restart", F.coalesce(F.struct("requested_at", "request_id") == first_late, F.lit(False))
        )
        if marked.filter("_restart").isEmpty():
            break
        p = marked.withColumn("_start", F.when(F.col("_restart"), 1).otherwise(F.col("_start"))).drop(
            "_restart", "seg_no", "seg", "start_time", "end_time"
        ).transform(lambda d: cut(d, "rounds"))
    return p.select("request_id", "consumer_id", "start_time", "end_time", "price")


def subscription_periods(t, parsed=None, status=None) -> DataFrame:
    """Start, end and price of every purchase request, chained per consumer after the
    stored periods and the earlier requests; cards are not looked at."""
    buys = purchase_requests(t, parsed, status).filter(F.col("purchase_reason").isNull())
    return chain_periods(buys, t.subscriptions)


def _with_cards(reqs: DataFrame, cards: DataFrame) -> DataFrame:
    """Add card rule outcome ``card_reason`` and the exploded card ids of each request."""
    nums = R.string_array(_v(), "cards")
    reqs = reqs.withColumn("_cards", nums)
    stored = cards.select(F.col("number").alias("_number"), F.col("id").alias("card_id"), "credit")
    listed = reqs.filter(F.col("_cards").isNotNull()).select("request_id", F.explode("_cards").alias("_number"))
    found = listed.join(stored, "_number", "left")
    unknown = found.filter(F.col("card_id").isNull()).select("request_id").distinct().withColumn("_unknown", F.lit(True))
    reqs = reqs.join(unknown, "request_id", "left").withColumn(
        "card_reason",
        R.first_failure(
            [
                ("cards", R.list_ok(F.col("_cards"), 1, MAX_CARDS)),
                ("card_repeated", R.list_ok(F.col("_cards"), 1, MAX_CARDS, distinct=True)),
                ("unknown_card", F.col("_unknown").isNull()),
            ]
        ),
    )
    return reqs, found.filter(F.col("card_id").isNotNull()).select("request_id", "card_id", "credit")


def _allocate(cards: DataFrame, price: DataFrame) -> DataFrame:
    """Per (request, card): amount_used, cards drained in ascending id; and shortfall."""
    w = Window.partitionBy("request_id").orderBy("card_id")
    before = F.coalesce(F.sum("credit").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    total = F.sum("credit").over(Window.partitionBy("request_id"))
    return (
        cards.join(price, "request_id")
        .withColumn("amount_used", F.least(F.col("credit"), F.greatest(F.col("price") - before, F.lit(0))).cast("decimal(12,2)"))
        .withColumn("shortfall", F.greatest(F.col("price") - total, F.lit(0)).cast("decimal(12,2)"))
    )


def allocate_card_payments(t, parsed=None, status=None) -> DataFrame:
    """How much each card pays toward each purchase, judged alone on stored credit."""
    reqs = purchase_requests(t, parsed, status).filter(F.col("purchase_reason").isNull())
    reqs, cards = _with_cards(reqs, t.prepaid_cards)
    ok = reqs.filter(F.col("card_reason").isNull()).select("request_id", "price")
    return _allocate(cards, ok).select("request_id", "card_id", "amount_used", "shortfall")


def settle_subscriptions(t, parsed=None, status=None) -> WriteResult:
    """Settle every purchase of the log in order, carrying card credit between requests.

    Credit only falls, so in each round a pending purchase is refused as soon as its
    cards together hold less than its price.  Of the others, one is accepted when the
    cards that it is first in line for, taken from its lowest card id without a gap,
    cover the price; empty cards hold nobody up.  The earliest pending purchase is
    first in line everywhere, so each round settles at least one.  Periods are then
    chained over the accepted requests only.
    """
    checkpoint_root(t.spark)
    reqs = purchase_requests(t, parsed, status)
    reqs, cards = _with_cards(reqs, t.prepaid_cards)
    reqs = cut(reqs.withColumn("reason", F.coalesce("purchase_reason", "card_reason")), "purchases")
    cands = reqs.filter(F.col("reason").isNull()).select("request_id", "price", F.struct("requested_at", "request_id").alias("ord"))
    pending = cut(cards.join(cands, "request_id").select("request_id", "ord", "price", "card_id"), "rounds")
    balance = cut(cards.select("card_id", "credit").distinct(), "rounds")
    paid_parts = []
    own = Window.partitionBy("request_id")
    upto = own.orderBy("card_id").rowsBetween(Window.unboundedPreceding, 0)
    before = own.orderBy("card_id").rowsBetween(Window.unboundedPreceding, -1)
    while not pending.isEmpty():
        held = pending.join(balance, "card_id").withColumn("_total", F.sum("credit").over(own)).filter(F.col("_total") >= F.col("price"))
        held = cut(held, "rounds")
        first = held.groupBy("card_id").agg(F.min("ord").alias("_first"))
        blocked = (F.col("credit") > 0) & (F.col("ord") != F.col("_first"))
        lined = held.join(first, "card_id").withColumn("_blocked", F.max(blocked).over(upto))
        lined = lined.withColumn("_usable", F.when(F.col("_blocked"), 0).otherwise(F.col("credit")))
        lined = lined.withColumn("_before", F.coalesce(F.sum("_usable").over(before), F.lit(0))).withColumn("_covered", F.sum("_usable").over(own))
        used = F.least("_usable", F.greatest(F.col("price") - F.col("_before"), F.lit(0))).cast("decimal(12,2)")
        paid = cut(lined.filter(F.col("_covered") >= F.col("price")).select("request_id", "card_id", used.alias("amount_used")), "rounds")
        paid_parts.append(paid)
        spent = paid.groupBy("card_id").agg(F.sum("amount_used").alias("_spent"))
        left = (F.col("credit") - F.coalesce("_spent", F.lit(0))).cast("decimal(12,2)")
        balance = cut(balance.join(spent, "card_id", "left").select("card_id", left.alias("credit")), "rounds")
        pending = cut(held.join(paid.select("request_id").distinct(), "request_id", "left_anti").select(pending.columns), "rounds")
    settled = t.spark.createDataFrame([], ALLOCATION_SCHEMA)
    for part in paid_parts:
        settled = settled.unionByName(part)
    outcome = settled.select("request_id", F.lit(1).alias("_ok")).distinct()
    judged = reqs.join(outcome, "request_id", "left").withColumn(
        "reason", F.when(F.col("reason").isNull() & F.col("_ok").isNull(), F.lit("insufficient_credit")).otherwise(F.col("reason"))
    ).withColumn("accepted", F.col("reason").isNull())
    accepted = judged.filter("accepted").select("request_id", "requested_at", "consumer_id", "months", "price")
    periods = chain_periods(accepted, t.subscriptions)
    periods = assign_ids(periods.join(accepted.select("request_id", "requested_at"), "request_id"), max_id(t.subscriptions), "subscription_id")
    result = judged.join(periods.select("request_id", "start_time", "end_time", "subscription_id"), "request_id", "left").select(
        "request_id",
        "accepted",
        "consumer_id",
        "start_time",
        "end_time",
        F.when(F.col("accepted"), F.col("price")).alias("price"),
    )
    new_subs = periods.select(
        F.col("subscription_id").alias("id"), "start_time", "end_time", "price", F.col("consumer_id").alias("consumers_users_id")
    )
    payments = settled.join(periods.select("request_id", "subscription_id", "requested_at"), "request_id")
    payments = assign_ids(
        payments.withColumn("_tie", F.struct("request_id", "card_id")), 0, "payment_id", tie_col="_tie"
    ).select(
        F.col("payment_id").alias("id"),
        "amount_used",
        F.col("requested_at").alias("payment_time"),
        F.col("subscription_id").alias("subscriptions_id"),
        F.col("card_id").alias("prepaid_cards_id"),
    )
    new_cards = (
        t.prepaid_cards.join(balance.select(F.col("card_id").alias("id"), F.col("credit").alias("_left")), "id", "left")
        .withColumn("credit", F.coalesce("_left", "credit"))
        .drop("_left")
    )
    rejected = judged.filter(~F.col("accepted")).select("request_id", "reason")
    return WriteResult(
        result,
        rejected,
        {"subscriptions": t.subscriptions.unionByName(new_subs), "prepaid_cards": new_cards},
        {"subscriptions": new_subs, "card_payments": payments},
    )
