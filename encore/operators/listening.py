"""Listening reports over the play log.

All reports start from ``counted_plays``: one row per distinct play id of an
existing song by a consumer.  Aggregates use partial (map-side) aggregation, so
a hot song or listener only ever sends one partial row per task into the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.plays import counted_plays, distinct_plays
from encore.operators.accounts import strip_space

AS_OF = "2026-01-01 00:00:00"


def _month_start(year_month: str) -> F.Column:
    return F.to_timestamp(F.lit(year_month + "-01"), "yyyy-M-dd").cast("timestamp_ntz")


def _genre_report(plays: DataFrame, songs: DataFrame) -> DataFrame:
    genres = songs.select(F.col("id").alias("songs_id"), "genre")
    return (
        plays.join(genres, "songs_id")
        .groupBy(
            F.col("consumers_users_id").alias("consumer_id"),
            F.year("stream_time").alias("year"),
            F.month("stream_time").alias("month"),
            "genre",
        )
        .agg(F.count(F.lit(1)).alias("playbacks"))
        .withColumn("year_month", F.concat_ws("-", F.col("year").cast("string"), F.col("month").cast("string")))
        .select("consumer_id", "year", "month", "year_month", "genre", "playbacks")
    )


def _month_allowed(year_month: str, as_of: str) -> bool:
    y, m = (int(x) for x in year_month.split("-")[:2])
    ay, am = (int(x) for x in as_of[:7].split("-"))
    return (y, m) <= (ay, am)


def monthly_genre_report(t, year_month: str = "2025-01", as_of: str = AS_OF) -> DataFrame:
    """Plays per consumer, calendar month and genre from the first instant of
    ``year_month`` onward (no upper bound), as the service's monthly report counts
    them.  A month after that of ``as_of`` gives no rows.  The time filter is pushed
    into the Parquet scan of streams."""
    start = _month_start(year_month)
    allowed = F.lit(_month_allowed(year_month, as_of))
    plays = counted_plays(t).filter(allowed & (F.col("stream_time") >= start))
    return _genre_report(plays, t.songs)


def monthly_genre_report_trailing_12m(t, year_month: str = "2025-01", as_of: str = AS_OF) -> DataFrame:
    """The same report over the twelve calendar months before ``year_month``."""
    start = _month_start(year_month)
    lo = F.add_months(start, -12).cast("timestamp_ntz")
    allowed = F.lit(_month_allowed(year_month, as_of))
    plays = counted_plays(t).filter(allowed & (F.col("stream_time") >= lo) & (F.col("stream_time") < start))
    return _genre_report(plays, t.songs)


def song_consumer_counts(plays: DataFrame) -> DataFrame:
    """consumer, song, plays and last play time per (consumer, song)."""
    return plays.groupBy("consumers_users_id", "songs_id").agg(
        F.count(F.lit(1)).alias("stream_count"), F.max("stream_time").alias("last_play")
    )


def rank_top10(counts: DataFrame) -> DataFrame:
    """Top ten of each consumer from per-(consumer, song) counts.

    Gate: at least ten distinct songs.  Ties by lower song id.  The rank filter
    plans as a ``WindowGroupLimit`` before the window, so each consumer ships at
    most ten candidates per partition.
    """
    by_consumer = Window.partitionBy("consumers_users_id")
    ranked = Window.partitionBy("consumers_users_id").orderBy(F.desc("stream_count"), F.asc("songs_id"))
    return (
        counts.withColumn("distinct_songs", F.count(F.lit(1)).over(by_consumer))
        .withColumn("last_updated", F.max("last_play").over(by_consumer))
        .filter(F.col("distinct_songs") >= 10)
        .withColumn("position", F.row_number().over(ranked))
        .filter(F.col("position") <= 10)
        .select(
            F.col("consumers_users_id").alias("consumer_id"),
            F.col("position").cast("smallint").alias("position"),
            "songs_id",
            "stream_count",
            "last_updated",
        )
    )


def top10_songs(t) -> DataFrame:
    """Each listener's all-time ten most played songs with counts, for listeners
    with at least ten distinct songs; last_updated is their latest counted play."""
    return rank_top10(song_consumer_counts(counted_plays(t)))


def top10_tables(top10: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The header table (consumer, last_updated) and the entries table."""
    header = top10.filter(F.col("position") == 1).select(
        F.col("consumer_id").alias("consumers_users_id"), "last_updated"
    )
    entries = top10.select(
        "position", "stream_count", "songs_id", F.col("consumer_id").alias("top_10s_consumers_users_id")
    )
    return header, entries


def top10_view(t, top10: DataFrame | None = None) -> DataFrame:
    """Each listener's top ten with song titles and artist stage names."""
    top = top10 if top10 is not None else top10_songs(t)
    songs = t.songs.select(F.col("id").alias("song_id"), "title", "artists_users_id")
    artists = t.users.filter(F.col("artist").isNotNull()).select(
        F.col("id").alias("artists_users_id"), F.col("artist.stage_name").alias("artist_name")
    )
    return (
        top.withColumnRenamed("songs_id", "song_id")
        .join(songs, "song_id", "left")
        .join(artists, "artists_users_id", "left")
        .select("consumer_id", "last_updated", "position", "stream_count", "song_id", "title", "artist_name")
    )


def song_play_counts(t) -> DataFrame:
    """All-time plays, distinct listeners and first/last play of every song."""
    stats = counted_plays(t).groupBy("songs_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("consumers_users_id").alias("listeners"),
        F.min("stream_time").alias("first_play"),
        F.max("stream_time").alias("last_play"),
    )
    return (
        t.songs.select(F.col("id").alias("songs_id"))
        .join(stats, "songs_id", "left")
        .select(
            F.col("songs_id").alias("song_id"),
            F.coalesce("plays", F.lit(0)).alias("plays"),
            F.coalesce("listeners", F.lit(0)).alias("listeners"),
            "first_play",
            "last_play",
        )
    )


def artist_play_counts(t) -> DataFrame:
    """Plays of each artist's own songs and of songs they feature on, with catalogue
    size and distinct listeners of their own songs.

    Plays are first reduced to one count per song, so the guest-spot fan-out
    (song x collaborators) happens on the small per-song table, never on plays.
    """
    plays = counted_plays(t)
    per_song = plays.groupBy("songs_id").agg(F.count(F.lit(1)).alias("plays"))
    songs = t.songs.select(F.col("id").alias("songs_id"), "artists_users_id", "collaborator_ids")
    own = (
        songs.join(per_song, "songs_id", "left")
        .groupBy(F.col("artists_users_id").alias("artist_id"))
        .agg(F.count(F.lit(1)).alias("songs"), F.sum(F.coalesce("plays", F.lit(0))).alias("own_plays"))
    )
    guest = (
        songs.select("songs_id", "artists_users_id", F.explode(F.array_distinct("collaborator_ids")).alias("artist_id"))
        .filter(F.col("artist_id") != F.col("artists_users_id"))
        .join(per_song, "songs_id")
        .groupBy("artist_id")
        .agg(F.sum("plays").alias("guest_plays"))
    )
    listeners = (
        plays.join(songs.select("songs_id", F.col("artists_users_id").alias("artist_id")), "songs_id")
        .groupBy("artist_id")
        .agg(F.count_distinct("consumers_users_id").alias("listeners"))
    )
    artists = t.users.filter(F.col("artist").isNotNull()).select(F.col("id").alias("artist_id"))
    return (
        artists.join(own, "artist_id", "left")
        .join(guest, "artist_id", "left")
        .join(listeners, "artist_id", "left")
        .select(
            "artist_id",
            F.coalesce("songs", F.lit(0)).cast("bigint").alias("songs"),
            F.coalesce("own_plays", F.lit(0)).cast("bigint").alias("own_plays"),
            F.coalesce("guest_plays", F.lit(0)).cast("bigint").alias("guest_plays"),
            F.coalesce("listeners", F.lit(0)).cast("bigint").alias("listeners"),
        )
    )


def normalised_genre(c: F.Column) -> F.Column:
    """Genre spelling folded: surrounding white space removed, lower-cased."""
    return F.lower(strip_space(c))


def genre_month_trends(t) -> DataFrame:
    """Monthly plays, listeners and share of the month's plays per normalised genre."""
    genres = t.songs.select(F.col("id").alias("songs_id"), normalised_genre(F.col("genre")).alias("genre"))
    monthly = (
        counted_plays(t)
        .join(genres, "songs_id")
        .groupBy(F.year("stream_time").alias("year"), F.month("stream_time").alias("month"), "genre")
        .agg(F.count(F.lit(1)).alias("plays"), F.count_distinct("consumers_users_id").alias("listeners"))
    )
    month_total = F.sum("plays").over(Window.partitionBy("year", "month"))
    return monthly.withColumn("share", F.col("plays").cast("double") / month_total).select(
        "year", "month", "genre", "plays", "listeners", "share"
    )


def approx_song_listeners(t) -> DataFrame:
    """Distinct listeners per song and calendar month, within a 5% relative error.

    A HyperLogLog sketch cannot promise the bound for every group (small groups
    can miss by one listener in five), so the count is exact: plays are first
    reduced to distinct (song, month, listener) triples with map-side partial
    aggregation, then counted per (song, month).  Both steps are plain shuffled
    aggregations, so a hot song is spread over its listeners, never one task.
    """
    triples = counted_plays(t).select(
        F.col("songs_id").alias("song_id"),
        F.year("stream_time").alias("year"),
        F.month("stream_time").alias("month"),
        "consumers_users_id",
    ).distinct()
    return triples.groupBy("song_id", "year", "month").agg(F.count(F.lit(1)).cast("double").alias("approx_listeners"))


def daily_active_listeners(t) -> DataFrame:
    """Distinct listeners, plays and first-time listeners per calendar day of play."""
    plays = counted_plays(t).withColumn("day", F.to_date("stream_time"))
    daily = plays.groupBy("day").agg(
        F.count_distinct("consumers_users_id").alias("listeners"), F.count(F.lit(1)).alias("plays")
    )
    first_days = (
        plays.groupBy("consumers_users_id")
        .agg(F.min("day").alias("day"))
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("new_listeners"))
    )
    return daily.join(first_days, "day", "left").select(
        "day", "listeners", "plays", F.coalesce("new_listeners", F.lit(0)).alias("new_listeners")
    )


def top_songs_by_month(t, k: int = 10) -> DataFrame:
    """The ``k`` most played songs of each calendar month, ties by lower song id."""
    monthly = (
        counted_plays(t)
        .groupBy(F.year("stream_time").alias("year"), F.month("stream_time").alias("month"), F.col("songs_id").alias("song_id"))
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    w = Window.partitionBy("year", "month").orderBy(F.desc("plays"), F.asc("song_id"))
    return (
        monthly.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("year", "month", "rank", "song_id", "plays")
    )


def listener_genre_affinity(t) -> DataFrame:
    """Each listener's most played normalised genre and its share of their plays."""
    genres = t.songs.select(F.col("id").alias("songs_id"), normalised_genre(F.col("genre")).alias("genre"))
    per = (
        counted_plays(t)
        .join(genres, "songs_id")
        .groupBy(F.col("consumers_users_id").alias("consumer_id"), "genre")
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    total = F.sum("plays").over(Window.partitionBy("consumer_id"))
    best = Window.partitionBy("consumer_id").orderBy(F.desc("plays"), F.asc("genre"))
    return (
        per.withColumn("total", total)
        .withColumn("rn", F.row_number().over(best))
        .filter(F.col("rn") == 1)
        .select("consumer_id", "genre", "plays", (F.col("plays") / F.col("total")).cast("double").alias("share"))
    )


def late_play_audit(t, late_seconds: int = 3600) -> DataFrame:
    """Per arrival day: plays received, those more than an hour late, worst delay."""
    plays = distinct_plays(t).withColumn("delay", F.expr("timestampdiff(MICROSECOND, stream_time, received_at)"))
    return plays.groupBy(F.to_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.sum(F.when(F.col("delay") > late_seconds * 1_000_000, 1).otherwise(0)).cast("bigint").alias("late_plays"),
        F.expr("max(delay) div 1000000").alias("max_delay_seconds"),
    )


def dedupe_play_events(t) -> DataFrame:
    """One row per play id with the number of stored copies; nothing else filtered."""
    return t.streams.groupBy("id", "stream_time", "songs_id", "consumers_users_id", "received_at").agg(
        F.count(F.lit(1)).alias("copies")
    )
