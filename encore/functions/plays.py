"""The play log as the reports count it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def consumer_ids(t) -> DataFrame:
    """Ids of accounts that hold a consumer record."""
    return t.users.filter(F.col("consumer").isNotNull()).select(F.col("id").alias("consumers_users_id"))


def counted_plays(t) -> DataFrame:
    """Streams rows counted by every listening report.

    One row per distinct play id whose song exists and whose account is a consumer.
    The existence tests are semi-joins against the two dimension tables (broadcast
    by AQE when small, sort-merge with skew splitting otherwise); repeats are dropped
    after them, with map-side partial de-duplication before the shuffle.  Copies of
    a play are equal in every column, so de-duplicating on all columns is the same
    as on ``id``, and it lets Catalyst push a caller's filters (e.g. a time range)
    through the de-duplication into the Parquet scan.
    """
    songs = t.songs.select(F.col("id").alias("songs_id"))
    return (
        t.streams.join(songs, "songs_id", "left_semi")
        .join(consumer_ids(t), "consumers_users_id", "left_semi")
        .distinct()
    )


def distinct_plays(t) -> DataFrame:
    """One row per distinct play id, nothing else filtered (copies are equal rows)."""
    return t.streams.distinct()
