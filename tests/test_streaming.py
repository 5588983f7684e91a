"""Streaming jobs end equal to their batch versions across micro-batches and a restart."""

from __future__ import annotations

import glob
import shutil
import tempfile

from pyspark.sql import functions as F

from encore.operators.listening import top10_songs
from encore.sources.tables import SCHEMAS, Tables
from encore.streaming import jobs as streaming
from tests.builders import consumer, song, ts
from tests.compare import assert_same_rows


def _write_file(spark, rows, name, root, file_name):
    tmp = tempfile.mkdtemp(prefix="encore-part-")
    spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(tmp)
    part = glob.glob(f"{tmp}/part-*.parquet")[0]
    shutil.copy(part, f"{root}/{file_name}")


def test_top10_and_daily_counts_survive_restart(spark):
    root = tempfile.mkdtemp(prefix="encore-stream-")
    users = [consumer(u) for u in range(1, 4)] + [(9, "a", "h", "s", "a@x.y", None, ("A", 1, 9), False)]
    songs = [song(s, f"S{s}", 9) for s in range(1, 15)]
    _write_file(spark, users, "users", root, "users.parquet")
    _write_file(spark, songs, "songs", root, "songs.parquet")
    first, second = [], []
    pid = 1
    for c in (1, 2):
        for s in range(1, 13):
            for _ in range(s % 4 + 1):
                first.append((pid, ts("2025-03-01 10:00:00"), s, c, ts("2025-03-01 10:00:01")))
                pid += 1
    # Second file: repeats of ids already seen, late plays, an unknown song and a non-consumer.
    second += first[:5]
    second += [(pid + i, ts("2025-02-01 08:00:00"), 13, 1, ts("2025-03-05 00:00:00")) for i in range(6)]
    second += [(pid + 10, ts("2025-03-02 00:00:00"), 99, 1, ts("2025-03-02 00:00:01"))]
    second += [(pid + 11, ts("2025-03-02 00:00:00"), 3, 9, ts("2025-03-02 00:00:01"))]
    _write_file(spark, first, "streams", root, "streams-1.parquet")
    top_run = streaming.StreamRun.fresh(spark, "t-top10")
    day_run = streaming.StreamRun.fresh(spark, "t-daily")
    streaming.top10_incremental(spark, root, top_run)
    streaming.daily_song_plays_stream(spark, root, day_run)
    _write_file(spark, second, "streams", root, "streams-2.parquet")
    top = streaming.top10_incremental(spark, root, top_run)
    daily = streaming.daily_song_plays_stream(spark, root, day_run)
    all_rows = spark.createDataFrame(first + second, SCHEMAS["streams"])
    t = Tables(spark, None, streams=all_rows, users=spark.createDataFrame(users, SCHEMAS["users"]), songs=spark.createDataFrame(songs, SCHEMAS["songs"]))
    assert_same_rows(top.collect(), top10_songs(t).collect(), "top10")
    counted = all_rows.dropDuplicates(["id"]).filter((F.col("songs_id") <= 14) & (F.col("consumers_users_id") <= 3))
    expected = counted.groupBy(F.col("songs_id").alias("song_id"), F.to_date("stream_time").alias("day")).count()
    assert_same_rows(daily.collect(), expected.collect(), "daily")


def test_quota_stream_and_play_ingest_equal_batch(spark, data_dir):
    from encore.functions.plays import counted_plays
    from encore.operators.traffic import rate_limit_audit

    root = f"{data_dir}/sf0.01"
    t = Tables(spark, root)
    assert_same_rows(streaming.rate_limit_audit_stream(spark, root).collect(), rate_limit_audit(t).collect(), "quota stream")
    cols = ["id", "stream_time", "songs_id", "consumers_users_id", "received_at"]
    assert_same_rows(streaming.ingest_play_events(spark, root).collect(), counted_plays(t).select(*cols).collect(), "plays")


def test_top10_state_has_no_row_for_each_play(spark):
    root = tempfile.mkdtemp(prefix="encore-stream-")
    listeners = [32, 33, 95]  # the first two share a row
    _write_file(spark, [consumer(u) for u in listeners], "users", root, "users.parquet")
    _write_file(spark, [song(s, f"S{s}", 9) for s in range(1, 13)], "songs", root, "songs.parquet")
    plays = [(1000 * u + 12 * k + s, ts("2025-03-01 10:00:00.000001"), s, u, ts("2025-03-01 10:00:01")) for u in listeners for s in range(1, 13) for k in range(s)]
    _write_file(spark, plays, "streams", root, "streams-1.parquet")
    run = streaming.StreamRun.fresh(spark, "t-top10-state")
    top = streaming.top10_incremental(spark, root, run)
    assert_same_rows(top.collect(), top10_songs(Tables(spark, root, streams=spark.createDataFrame(plays, SCHEMAS["streams"]))).collect(), "top10")
    operators = [row.operatorId for row in spark.read.format("state-metadata").load(run.checkpoint).select("operatorId").distinct().collect()]
    held = sum(spark.read.format("statestore").option("operatorId", i).load(run.checkpoint).count() for i in operators)
    assert held == 2
