"""Request-log audits: quarantine, authorization, traffic and quota breaches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.rules import path_id
from encore.functions.status import account_status, role_at, with_caller
from encore.sources.requests import TEXT_PARAMETER_ROUTES, client_address, parse_requests

# Route policy: which roles may call each route.  Premium consumers also count as
# consumers.  Sign-up and login need no login at all.
CONSUMER_ROUTES = (
    "PUT /<>", "GET /report/<>", "GET /top10", "POST /subscription", "GET /subscription_info",
    "POST /comment/<>", "POST /comment/<>/<>", "DELETE /playlist/<>",
)
PREMIUM_ROUTES = ("POST /playlist",)
ARTIST_ROUTES = ("POST /song", "POST /album")
ADMIN_ROUTES = ("POST /publisher", "POST /card", "POST /artist", "POST /ban", "PUT /unban/<>")
CONSUMER_OR_ADMIN_ROUTES = (
    "GET /song/<>", "GET /artist/<>", "GET /playlist/<>", "GET /song_info/<>", "GET /artist_info/<>",
    "GET /playlist_info/<>", "GET /comment/<>", "GET /comment_info/<>", "DELETE /comment/<>",
)
OPEN_ROUTES = ("PUT /user", "POST /consumer")


def _policy() -> F.Column:
    """route -> array of roles allowed, as a literal map evaluated inside codegen."""
    entries: list[F.Column] = []
    groups = (
        (CONSUMER_ROUTES, ("consumer", "premium consumer")),
        (PREMIUM_ROUTES, ("premium consumer",)),
        (ARTIST_ROUTES, ("artist",)),
        (ADMIN_ROUTES, ("administrator",)),
        (CONSUMER_OR_ADMIN_ROUTES, ("consumer", "premium consumer", "administrator")),
    )
    for routes, roles in groups:
        for r in routes:
            entries += [F.lit(r), F.array(*[F.lit(x) for x in roles])]
    return F.create_map(*entries)


def quarantine_reason() -> F.Column:
    """First reason a parsed request is unfit for processing, NULL if it is fit."""
    text_first = F.col("route").isin(*TEXT_PARAMETER_ROUTES)
    ids = F.when(text_first, F.slice(F.col("params"), 2, 1_000_000)).otherwise(F.col("params"))
    bad_id = F.exists(F.coalesce(ids, F.array().cast("array<string>")), lambda p: path_id(p).isNull())
    return (
        F.when(~F.col("json_ok"), "bad_json")
        .when(F.size("missing_fields") > 0, "missing_fields")
        .when(bad_id, "bad_id")
    )


def quarantine_bad_requests(t, parsed: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Split requests into (quarantined: request_id, route, reason) and passed requests."""
    p = parsed if parsed is not None else parse_requests(t.requests)
    tagged = p.withColumn("reason", quarantine_reason())
    bad = tagged.filter(F.col("reason").isNotNull()).select("request_id", "route", "reason")
    good = tagged.filter(F.col("reason").isNull()).drop("reason")
    return bad, good


def authorize_requests(t, parsed: DataFrame | None = None, status: DataFrame | None = None) -> DataFrame:
    """Decision for every request: 'allowed', 'banned' or 'denied' by the caller's role
    at request time under the route policy."""
    p = parsed if parsed is not None else parse_requests(t.requests)
    with_role = with_caller(p.select("request_id", "requested_at", "actor_id", "route"), t, status).withColumn(
        "role", F.when(F.col("actor_id").isNotNull(), role_at(F.col("requested_at")))
    )
    allowed = F.coalesce(F.array_contains(F.element_at(_policy(), F.col("route")), F.col("role")), F.lit(False))
    decision = (
        F.when(F.col("route").isin(*OPEN_ROUTES), "allowed")
        .when(F.col("role").isNull(), "denied")
        .when(F.col("role") == "banned", "banned")
        .when(allowed, "allowed")
        .otherwise("denied")
    )
    return with_role.select("request_id", "route", "role", decision.alias("decision"))


def request_outcome_summary(t) -> DataFrame:
    """Per route: requests, quarantined, refused as banned, denied, and passed on."""
    p = parse_requests(t.requests)
    status = account_status(t)
    bad, _ = quarantine_bad_requests(t, p)
    auth = authorize_requests(t, p, status)
    joined = auth.join(bad.select("request_id", F.lit(True).alias("q")), "request_id", "left")
    q = F.coalesce(F.col("q"), F.lit(False))

    def n(c: F.Column) -> F.Column:
        return F.sum(F.when(c, 1).otherwise(0)).cast("bigint")

    return joined.groupBy("route").agg(
        F.count(F.lit(1)).alias("requests"),
        n(q).alias("quarantined"),
        n(~q & (F.col("decision") == "banned")).alias("banned"),
        n(~q & (F.col("decision") == "denied")).alias("denied"),
        n(~q & (F.col("decision") == "allowed")).alias("passed"),
    )


def route_traffic_summary(t) -> DataFrame:
    """Per route and day: requests, distinct callers, distinct client addresses and
    bodies that are not one JSON object."""
    p = parse_requests(t.requests)
    return p.groupBy("route", F.to_date("requested_at").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("actor_id").alias("callers"),
        F.count_distinct(client_address()).alias("clients"),
        F.sum(F.when(~F.col("json_ok"), 1).otherwise(0)).cast("bigint").alias("bad_bodies"),
    )


# Request quotas per client address: window size -> allowed requests.
SIGNUP_QUOTA = {"second": 2, "minute": 5, "hour": 10, "day": 15}
LOGIN_QUOTA = {"second": 2, "minute": 10, "hour": 20, "day": 30}
DEFAULT_QUOTA = {"second": 3, "hour": 500}


def quota_windows(time_col: str = "requested_at") -> F.Column:
    """Array of (window_size, window_start, quota) structs that apply to a request."""

    def entries(quota: dict[str, int]) -> F.Column:
        return F.array(
            *[
                F.struct(
                    F.lit(size).alias("window_size"),
                    F.date_trunc(size, F.col(time_col)).cast("timestamp_ntz").alias("window_start"),
                    F.lit(q).alias("quota"),
                )
                for size, q in quota.items()
            ]
        )

    return (
        F.when(F.col("route") == "POST /consumer", entries(SIGNUP_QUOTA))
        .when(F.col("route") == "PUT /user", entries(LOGIN_QUOTA))
        .otherwise(entries(DEFAULT_QUOTA))
    )


def rate_limit_audit(t) -> DataFrame:
    """Clients (remote addresses) over a route's quota in a calendar window.

    Each request is expanded to the few windows its route has quotas for and
    counted with map-side partial aggregation, so a flooding client costs one
    partial row per window per task.
    """
    p = parse_requests(t.requests).filter(F.col("remote_addr").isNotNull())
    counted = (
        p.select(F.col("remote_addr").alias("client"), "route", F.explode(quota_windows()).alias("w"))
        .groupBy("client", "route", F.col("w.window_size").alias("window_size"), F.col("w.window_start").alias("window_start"), F.col("w.quota").alias("quota"))
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    return counted.filter(F.col("requests") > F.col("quota")).select(
        "client", "route", "window_size", "window_start", "requests", "quota", (F.col("requests") - F.col("quota")).alias("excess")
    )
