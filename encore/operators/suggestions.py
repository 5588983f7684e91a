"""What to play next: songs that follow each other, and songs that a listener would probably like."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.plays import counted_plays
from encore.session import cut

TOP = 10
#: Listeners are described by how their songs fall into this many buckets of artists, and as many of genres.
BUCKETS = 48
#: Groups of listeners with similar taste.
TASTES = 24
#: A taste's preference for a song counts as many listeners more, who play it as often as everybody does.
PRIOR = 5.0


def next_song_suggestions(t, gap: str = "30 minutes") -> DataFrame:
    """The ten songs that listeners most often play right after each song, at most ``gap`` later.

    Plays are ordered within a listener's day, not within all of their plays, so a listener who never
    stops is spread over tasks.  The first play of a day also stands at the end of the day before it,
    as what may follow the last one there.  ``gap`` is a day at most.
    """
    at = F.struct(F.col("stream_time").alias("time"), F.col("id"), F.col("songs_id").alias("song"))
    plays = counted_plays(t).select("consumers_users_id", F.to_date("stream_time").alias("day"), at.alias("at"), F.lit(False).alias("border"))
    firsts = plays.groupBy("consumers_users_id", "day").agg(F.min("at").alias("at"))
    firsts = firsts.select("consumers_users_id", F.date_sub("day", 1).alias("day"), "at", F.lit(True).alias("border"))
    order = Window.partitionBy("consumers_users_id", "day").orderBy("at")
    pairs = plays.unionByName(firsts).withColumn("next", F.lead("at").over(order))
    follows = pairs.where(~F.col("border") & (F.col("next.song") != F.col("at.song")) & (F.col("next.time") - F.col("at.time") <= F.expr(f"INTERVAL {gap}")))
    times = follows.groupBy(F.col("at.song").alias("song_id"), F.col("next.song").alias("next_song_id")).agg(F.count(F.lit(1)).alias("times"))
    own = Window.partitionBy("song_id")
    ranked = times.select(
        "song_id", F.row_number().over(own.orderBy(F.desc("times"), "next_song_id")).alias("position"), "next_song_id", "times",
        (F.col("times") / F.sum("times").over(own)).alias("share"),
    )
    return ranked.where(F.col("position") <= TOP)


def _tastes(played: DataFrame, songs: DataFrame, seed: int) -> DataFrame:
    """The group of similar listeners that each one belongs to, by the artists and genres of their songs."""
    kinds = songs.select(
        F.col("id").alias("songs_id"), F.pmod(F.xxhash64("artists_users_id"), F.lit(BUCKETS)).alias("artist"),
        F.pmod(F.xxhash64(F.lower(F.trim("genre"))), F.lit(BUCKETS)).alias("genre"),
    )
    shares = [F.sum((F.col(kind) == i).cast("double")) for kind in ("artist", "genre") for i in range(BUCKETS)]
    described = played.join(kinds, "songs_id").groupBy("consumer_id").agg(array_to_vector(F.array(*shares)).alias("counts"))
    described = cut(Normalizer(inputCol="counts", outputCol="features").transform(described), "listeners")
    return KMeans(k=TASTES, seed=seed, maxIter=10).fit(described).transform(described).select("consumer_id", F.col("prediction").alias("taste"))


def song_recommendations(t, until: str | None = None, seed: int = 7) -> DataFrame:
    """Ten songs that each listener hasn't played and would probably like.

    Listeners are clustered by the artists and genres they play.  A song's score is the share of a
    cluster's listeners who play it, drawn towards the share among all listeners where the cluster is
    small.  Each cluster ranks all songs once.  A listener with n songs finds ten new ones among the
    first n + 10, so only so many are looked at, not every pair of listener and song.
    """
    plays = counted_plays(t)
    plays = plays.where(F.col("stream_time") < F.lit(until).cast("timestamp_ntz")) if until else plays
    played = cut(plays.select(F.col("consumers_users_id").alias("consumer_id"), "songs_id").distinct(), "played")
    if played.isEmpty():
        return t.spark.createDataFrame([], "consumer_id long, position int, song_id long, score double")
    tastes = cut(_tastes(played, t.songs, seed), "tastes")
    sizes = tastes.groupBy("taste").agg(F.count(F.lit(1)).alias("size"))
    listeners = tastes.count()
    overall = played.groupBy("songs_id").agg((F.count(F.lit(1)) / listeners).alias("usual"))
    inside = played.join(tastes, "consumer_id").groupBy("taste", "songs_id").agg(F.count(F.lit(1)).alias("n"))
    every = overall.withColumn("taste", F.explode(F.sequence(F.lit(0), F.lit(TASTES - 1)))).join(sizes, "taste")
    score = (F.coalesce("n", F.lit(0)) + PRIOR * F.col("usual")) / (F.col("size") + PRIOR)
    scored = every.join(inside, ["taste", "songs_id"], "left").select("taste", "songs_id", score.alias("score"))
    place = F.row_number().over(Window.partitionBy("taste").orderBy(F.desc("score"), "songs_id"))
    ranked = cut(scored.withColumn("place", place), "ranked-songs")
    depths = played.groupBy("consumer_id").agg((F.count(F.lit(1)) + TOP).alias("depth")).join(tastes, "consumer_id")
    places = depths.select("consumer_id", "taste", F.explode(F.sequence(F.lit(1), F.col("depth").cast("int"))).alias("place"))
    fresh = places.join(ranked, ["taste", "place"]).join(played, ["consumer_id", "songs_id"], "left_anti")
    position = F.row_number().over(Window.partitionBy("consumer_id").orderBy("place"))
    found = fresh.select("consumer_id", position.alias("position"), F.col("songs_id").alias("song_id"), "score")
    return found.where(F.col("position") <= TOP)
