"""Comment threads: listings, profiles and thread statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.trees import climb


def song_root_comments(t) -> DataFrame:
    """For every song, the ascending ids of its top-level comments (NULL if none)."""
    roots = (
        t.comments.filter(F.col("comments_id").isNull())
        .groupBy(F.col("songs_id").alias("song_id"))
        .agg(F.array_sort(F.collect_list("id")).alias("comment_ids"))
    )
    return t.songs.select(F.col("id").alias("song_id")).join(roots, "song_id", "left")


def comment_info(t) -> DataFrame:
    """Every comment with its author's display name and its direct replies' ids."""
    replies = (
        t.comments.filter(F.col("comments_id").isNotNull())
        .groupBy(F.col("comments_id").alias("comment_id"))
        .agg(F.array_sort(F.collect_list("id")).alias("reply_ids"))
    )
    authors = t.users.filter(F.col("consumer").isNotNull()).select(
        F.col("id").alias("consumers_users_id"), F.col("consumer.display_name").alias("author_name")
    )
    return (
        t.comments.select(F.col("id").alias("comment_id"), "content", "post_time", "consumers_users_id")
        .join(authors, "consumers_users_id", "left")
        .join(replies, "comment_id", "left")
        .select("comment_id", "content", "post_time", "author_name", "reply_ids")
    )


def comment_activity_by_song(t) -> DataFrame:
    """Comments, top-level comments and distinct authors per song and calendar month."""
    return t.comments.groupBy(
        F.col("songs_id").alias("song_id"), F.year("post_time").alias("year"), F.month("post_time").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("comments"),
        F.sum(F.when(F.col("comments_id").isNull(), 1).otherwise(0)).cast("bigint").alias("top_level"),
        F.count_distinct("consumers_users_id").alias("authors"),
    )


def comment_thread_sizes(t) -> DataFrame:
    """Per top-level comment: replies at any depth, deepest reply level and latest post.

    Roots and depths come from pointer doubling over parent ids, so a chain of a
    few hundred replies costs a handful of joins.  Replies whose chain reaches a
    missing id belong to no thread.
    """
    nodes = t.comments.select("id", F.col("comments_id").alias("parent"))
    placed = climb(nodes).filter(F.col("root").isNotNull())
    stats = (
        placed.join(t.comments.select("id", "post_time"), "id")
        .groupBy(F.col("root").alias("root_id"))
        .agg(
            (F.count(F.lit(1)) - 1).alias("replies"),
            F.max("depth").cast("int").alias("depth"),
            F.max("post_time").alias("last_post_time"),
        )
    )
    roots = t.comments.filter(F.col("comments_id").isNull()).select(F.col("id").alias("root_id"), F.col("songs_id").alias("song_id"))
    return roots.join(stats, "root_id").select("root_id", "song_id", "replies", "depth", "last_post_time")
