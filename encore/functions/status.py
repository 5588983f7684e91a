"""Account status over time: bans, premium periods and roles.

A ban is active at ``t`` when its end is NULL or after ``t``; start times are not
looked at.  So "banned at t" is ``banned_until > t`` with ``banned_until`` the
latest ban end per user (NULL ends count as the far future).  Likewise "premium at
t" is ``premium_until > t`` with ``premium_until`` the latest subscription end plus
one minute of grace.  Both are one aggregate per user, so testing many request
times against them is a single equi-join instead of a range join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def far_future() -> Column:
    """Stands for the end of a permanent ban."""
    return F.lit("9999-12-31 23:59:59").cast("timestamp_ntz")


def grace() -> Column:
    """Premium lasts one minute past the end of the last period."""
    return F.expr("INTERVAL 1 MINUTE")


def ban_horizon(bans: DataFrame) -> DataFrame:
    """users_id, banned_until: the instant every current ban of the user has ended."""
    return bans.groupBy("users_id").agg(
        F.max(F.coalesce(F.col("end_time"), far_future())).alias("banned_until")
    )


def premium_horizon(subscriptions: DataFrame) -> DataFrame:
    """consumers_users_id, premium_until: latest period end plus the one-minute grace."""
    return subscriptions.groupBy("consumers_users_id").agg((F.max("end_time") + grace()).alias("premium_until"))


def account_status(t) -> DataFrame:
    """One row per users row with role flags, names and the two horizons.

    Columns: user_id, is_consumer, is_artist, is_admin, display_name, stage_name,
    publishers_id, banned_until, premium_until.
    """
    users = t.users.select(
        F.col("id").alias("user_id"),
        F.col("consumer").isNotNull().alias("is_consumer"),
        F.col("artist").isNotNull().alias("is_artist"),
        F.coalesce(F.col("administrator"), F.lit(False)).alias("is_admin"),
        F.col("consumer.display_name").alias("display_name"),
        F.col("artist.stage_name").alias("stage_name"),
        F.col("artist.publishers_id").alias("publishers_id"),
    )
    bans = ban_horizon(t.bans).withColumnRenamed("users_id", "user_id")
    subs = premium_horizon(t.subscriptions).withColumnRenamed("consumers_users_id", "user_id")
    return users.join(bans, "user_id", "left").join(subs, "user_id", "left")


def banned_at(at: Column, banned_until: str = "banned_until") -> Column:
    return F.coalesce(F.col(banned_until) > at, F.lit(False))


def premium_at(at: Column, premium_until: str = "premium_until") -> Column:
    return F.coalesce(F.col(premium_until) > at, F.lit(False))


def role_at(at: Column) -> Column:
    """First matching role at ``at`` on a frame carrying the account_status columns."""
    return (
        F.when(banned_at(at), "banned")
        .when(F.col("is_consumer") & premium_at(at), "premium consumer")
        .when(F.col("is_consumer"), "consumer")
        .when(F.col("is_artist"), "artist")
        .when(F.col("is_admin"), "administrator")
    )


def with_caller(requests: DataFrame, t, status: DataFrame | None = None) -> DataFrame:
    """Attach the caller's account status (prefixed ``caller_``-free names) to requests.

    Requests without an actor or with an unknown actor get NULL flags, which every
    rule treats as "not allowed".
    """
    st = status if status is not None else account_status(t)
    st = st.withColumnRenamed("user_id", "actor_id")
    return requests.join(st, "actor_id", "left").na.fill(
        {"is_consumer": False, "is_artist": False, "is_admin": False}
    )


def user_roles(t, as_of: str = "2026-01-01 00:00:00") -> DataFrame:
    """Role of every account at ``as_of``: banned, premium consumer, consumer, artist,
    administrator, first match wins; NULL when none applies."""
    at = F.lit(as_of).cast("timestamp_ntz")
    return account_status(t).select("user_id", role_at(at).alias("role"))
