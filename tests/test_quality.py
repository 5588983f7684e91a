"""Data-quality jobs find planted faults; the distinct-listener estimate stays in bounds."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from encore.functions.plays import counted_plays
from encore.operators import listening, quality
from encore.sources.tables import Tables
from tests.builders import admin, artist, consumer, song, tables, ts


def test_check_keys_finds_duplicates_and_nulls(spark):
    t = tables(
        spark,
        users=[consumer(1), consumer(2), artist(3, "A"), admin(9)],
        songs=[song(1, "Same", 3), song(2, "Same", 3), (3, None, "X", "Rock", 100, None, False, 3, 1, [])],
        streams=[(5, ts("2025-01-01 00:00:00"), 1, 1, ts("2025-01-01 00:00:00"))] * 2,
    )
    got = {(r.table_name, r.key_name, r.key_value, r.rows) for r in quality.check_keys(t).collect()}
    assert ("songs", "title,artists_users_id", "Same|3", 2) in got
    assert ("songs", "ismn", None, 1) in got
    assert ("songs", "release_date", None, 1) in got
    assert ("streams", "id", "5", 2) in got


def test_check_foreign_keys_counts_orphans(spark):
    t = tables(
        spark,
        users=[consumer(1), artist(3, "A"), admin(9)],
        songs=[song(1, "S", 3, collaborators=[77, 77, 1])],
        comments=[(1, "c", ts("2025-01-01 00:00:00"), 404, 1, 1)],
        prepaid_cards=[(1, "0000000000000001", Decimal("15"), None, 1)],
    )
    got = {(r.table_name, r.column_name, r.orphan_key, r.rows) for r in quality.check_foreign_keys(t).collect()}
    assert ("songs", "collaborator_ids", 77, 2) in got
    assert ("songs", "collaborator_ids", 1, 1) in got
    assert ("comments", "comments_id", 404, 1) in got
    assert ("prepaid_cards", "administrators_users_id", 1, 1) in got
    assert ("songs", "publishers_id", 1, 1) in got


def test_approx_listeners_within_five_percent(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.01")
    approx = listening.approx_song_listeners(t)
    exact = counted_plays(t).groupBy(
        F.col("songs_id").alias("song_id"), F.year("stream_time").alias("year"), F.month("stream_time").alias("month")
    ).agg(F.count_distinct("consumers_users_id").alias("exact"))
    joined = exact.join(approx, ["song_id", "year", "month"], "full_outer")
    assert joined.filter(F.col("exact").isNull() | F.col("approx_listeners").isNull()).count() == 0
    worst = joined.select(F.max(F.abs(F.col("approx_listeners") - F.col("exact")) / F.col("exact")).alias("e")).first().e
    assert worst <= 0.05


def test_thread_sizes_match_brute_force(spark, data_dir):
    from encore.operators import comments as C

    t = Tables(spark, f"{data_dir}/sf0.01")
    rows = t.comments.select("id", "comments_id", "songs_id", "post_time").collect()
    parent = {r.id: r.comments_id for r in rows}
    info = {r.id: r for r in rows}
    expected = {}
    for r in rows:
        node, depth, seen = r.id, 0, set()
        while parent.get(node) is not None and node not in seen:
            seen.add(node)
            node, depth = parent[node], depth + 1
        if node not in info or parent.get(node) is not None:
            continue
        cur = expected.setdefault(node, [info[node].songs_id, -1, 0, info[node].post_time])
        cur[1] += 1
        cur[2] = max(cur[2], depth)
        cur[3] = max(cur[3], r.post_time)
    got = {r.root_id: [r.song_id, r.replies, r.depth, r.last_post_time] for r in C.comment_thread_sizes(t).collect()}
    assert got == expected
