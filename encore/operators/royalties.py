"""What record labels earn: each month's subscription revenue shared by plays, exact to the cent."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.plays import counted_plays


def royalty_statements(t) -> DataFrame:
    """Plays and amount of each label's artists in each month with plays.

    Every share is rounded down to a cent, and the cents left over go to the largest dropped
    remainders, ties to the lower label and artist, so a month's amounts sum to its revenue.
    Plays are counted by song before labels and artists are looked up, so a popular song sends one
    row from each task.
    """
    monthly = [F.year("stream_time").alias("year"), F.month("stream_time").alias("month")]
    by_song = counted_plays(t).groupBy(*monthly, "songs_id").agg(F.count(F.lit(1)).alias("plays"))
    songs = t.songs.select(F.col("id").alias("songs_id"), F.col("publishers_id").alias("publisher_id"), F.col("artists_users_id").alias("artist_id"))
    plays = by_song.join(songs, "songs_id").groupBy("year", "month", "publisher_id", "artist_id").agg(F.sum("plays").alias("plays"))
    revenue = t.subscriptions.groupBy(F.year("start_time").alias("year"), F.month("start_time").alias("month")).agg(
        (F.sum("price") * 100).cast("decimal(18,0)").alias("cents")
    )
    month = Window.partitionBy("year", "month")
    owed = plays.join(revenue, ["year", "month"], "left").select(
        *plays.columns,
        F.coalesce("cents", F.lit(0).cast("decimal(18,0)")).alias("cents"),
        F.sum("plays").over(month).cast("decimal(18,0)").alias("all_plays"),
    )
    whole = owed.selectExpr(
        *plays.columns, "cents", "cents * CAST(plays AS decimal(18,0)) div all_plays AS share", "cents * CAST(plays AS decimal(18,0)) % all_plays AS dropped"
    )
    place = F.row_number().over(month.orderBy(F.desc("dropped"), "publisher_id", "artist_id"))
    extra = (place <= F.col("cents") - F.sum("share").over(month)).cast("int")
    return whole.select(*plays.columns, ((F.col("share") + extra).cast("decimal(20,0)") / 100).cast("decimal(22,2)").alias("amount"))
