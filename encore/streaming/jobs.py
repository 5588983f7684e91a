"""Structured Streaming versions of the play and request-log jobs.

Sources are the Parquet folders of the tables, read as file streams with the
declared schemas.  Every sink goes through ``foreachBatch`` and writes the
micro-batch into its own ``batch_id=N`` folder with overwrite, so a batch that is
replayed after a failure replaces its own output: together with the checkpointed
offsets and state this gives exactly-once results, and a stop followed by a
restart from the same checkpoint ends in the same final tables.  Jobs that keep
running totals (update mode) write a change log; the current table is the latest
row per key across batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from encore.functions.plays import consumer_ids
from encore.operators.logins import NO_ADDRESS, verify_logins
from encore.operators.traffic import quota_windows
from encore.session import scratch_path
from encore.sources.requests import parse_requests
from encore.sources.tables import SCHEMAS, Tables, read_table


def table_stream(spark: SparkSession, root: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """A table below ``root``, one file or a folder of part files, as a stream with the declared schema."""
    files = f"{root.rstrip('/')}/{name}*.parquet"
    spark.read.schema(SCHEMAS[name]).parquet(files)  # a stream from a missing path would just be empty
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(files)


@dataclass
class StreamRun:
    """Where a streaming job keeps its checkpoint and its outputs."""

    checkpoint: str
    output: str

    @staticmethod
    def fresh(spark: SparkSession, label: str) -> "StreamRun":
        base = scratch_path(spark, label)
        return StreamRun(f"{base}/checkpoint", f"{base}/output")


def _batch_writer(path: str):
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def _run(query_builder, run: StreamRun, once: bool = True):
    q = query_builder.option("checkpointLocation", run.checkpoint)
    q = q.trigger(availableNow=True) if once else q
    handle = q.start()
    if once:
        handle.awaitTermination()
    return handle


def _latest(changes: DataFrame, keys: list[str]) -> DataFrame:
    """Current state of a change log: the row of the latest batch for each key."""
    w = Window.partitionBy(*keys)
    return changes.withColumn("_last", F.max("batch_id").over(w)).filter(F.col("batch_id") == F.col("_last")).drop("_last", "batch_id")


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema + ", batch_id int")


# ---------------------------------------------------------------- plays


def ingest_play_events(spark: SparkSession, root: str, run: StreamRun | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Stream the play log into a clean plays table and a quarantine.

    Repeats are dropped by id across micro-batches (streaming de-duplication keeps
    the seen ids in the state store; no watermark, so copies are caught however late).
    Each surviving play is checked against the static songs and consumers and goes
    either to ``plays`` or, once, to ``quarantine`` with its reason.  Returns the
    plays table.
    """
    run = run or StreamRun.fresh(spark, "ingest_play_events")
    songs = read_table(spark, root, "songs").select(F.col("id").alias("songs_id"), F.lit(True).alias("_song"))
    consumers = consumer_ids(_Tables(spark, root)).withColumn("_consumer", F.lit(True))
    plays = (
        table_stream(spark, root, "streams", files_per_trigger)
        .dropDuplicates(["id"])
        .join(songs, "songs_id", "left")
        .join(consumers, "consumers_users_id", "left")
        .withColumn(
            "reason",
            F.when(F.col("_song").isNull(), "unknown_song").when(F.col("_consumer").isNull(), "not_a_consumer"),
        )
    )
    cols = ["id", "stream_time", "songs_id", "consumers_users_id", "received_at"]

    def write(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        df.filter(F.col("reason").isNull()).select(*cols).write.mode("overwrite").parquet(f"{run.output}/plays/batch_id={batch_id}")
        df.filter(F.col("reason").isNotNull()).select(*cols, "reason").write.mode("overwrite").parquet(
            f"{run.output}/quarantine/batch_id={batch_id}"
        )
        df.unpersist()

    _run(plays.writeStream.outputMode("append").foreachBatch(write), run)
    return _read_or_empty(spark, f"{run.output}/plays", "id bigint, stream_time timestamp_ntz, songs_id bigint, consumers_users_id bigint, received_at timestamp_ntz").select(*cols)


class _Tables:
    """Minimal table set for static lookups inside streaming jobs."""

    def __init__(self, spark: SparkSession, root: str):
        self.users = read_table(spark, root, "users")
        self.songs = read_table(spark, root, "songs")


def _counted(spark: SparkSession, root: str, plays: DataFrame) -> DataFrame:
    """Streamed plays of existing songs by consumers.

    The songs and consumers of a partition are hashed, so that plays needn't be sorted to look them up.
    """
    songs = read_table(spark, root, "songs").select(F.col("id").alias("songs_id"))
    consumers = consumer_ids(_Tables(spark, root))
    return plays.join(songs.hint("shuffle_hash"), "songs_id", "left_semi").join(consumers.hint("shuffle_hash"), "consumers_users_id", "left_semi")


def daily_song_plays_stream(spark: SparkSession, root: str, run: StreamRun | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Per-song daily play counts kept current from the play stream.

    Counts are running totals in the state store (update mode, no watermark), so a
    play arriving weeks late still raises its own day.  Returns the current table.
    """
    run = run or StreamRun.fresh(spark, "daily_song_plays_stream")
    counts = (
        _counted(spark, root, table_stream(spark, root, "streams", files_per_trigger).dropDuplicates(["id"]))
        .groupBy(F.col("songs_id").alias("song_id"), F.to_date("stream_time").alias("day"))
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    _run(counts.writeStream.outputMode("update").foreachBatch(_batch_writer(f"{run.output}/changes")), run)
    changes = _read_or_empty(spark, f"{run.output}/changes", "song_id bigint, day date, plays bigint")
    return _latest(changes, ["song_id", "day"]).select("song_id", "day", "plays")


#: Listeners whose ids differ in so many last bits alone are kept together.
LISTENER_BITS = 5
#: What is kept for them: ids of their plays; listener, song and number of plays of each pair; each listener's last play.
TOP10_STATE = {"plays": "<i8", "listeners": "u1", "songs": "<i8", "counts": "<u4", "last": "<i8"}
TOP10_ROWS = "consumer_id bigint, position smallint, songs_id bigint, stream_count bigint, last_updated bigint"
EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _microseconds(time: str) -> Column:
    """A time without zone as microseconds since 1970, whatever the session's time zone."""
    minutes = (F.unix_date(F.to_date(time)).cast("long") * 24 + F.hour(time)) * 60 + F.minute(time)
    return minutes * 60_000_000 + (F.expr(f"extract(SECOND FROM {time})") * 1_000_000).cast("long")


def _refresh_top10(key: tuple, plays: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add new plays to the counts of some listeners and give the top tens of those who have new ones and ten songs.

    A play whose id was seen before changes nothing.  Ties go to the lower song id.
    """
    listeners = 1 << LISTENER_BITS
    if state.exists:
        seen, owner, song, n, last = (np.frombuffer(held, kind) for held, kind in zip(state.get, TOP10_STATE.values()))
    else:
        seen, owner, song, n, last = (np.zeros(0, kind) for kind in TOP10_STATE.values())
        last = np.full(listeners, np.iinfo(np.int64).min)
    batches = list(plays)
    new = {c: np.concatenate([batch[c].to_numpy() for batch in batches]) for c in ("id", "consumers_users_id", "songs_id", "played")}
    ids, rows = np.unique(new["id"], return_index=True)
    fresh = ~np.isin(ids, seen, assume_unique=True)
    ids, rows = ids[fresh], rows[fresh]
    if not len(rows):
        return
    touched = new["consumers_users_id"][rows] & (listeners - 1)
    last = last.copy()
    np.maximum.at(last, touched, new["played"][rows])

    owner, song = np.concatenate([owner, touched]), np.concatenate([song, new["songs_id"][rows]])
    n = np.concatenate([n, np.ones(len(rows), np.int64)]).astype(np.int64)
    order = np.lexsort((song, owner))
    owner, song, n = owner[order], song[order], n[order]
    first = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (song[1:] != song[:-1])]))
    owner, song, n = owner[first], song[first], np.add.reduceat(n, first)
    held = (np.concatenate([seen, ids]), owner, song, n, last)
    state.update(tuple(x.astype(kind).tobytes() for x, kind in zip(held, TOP10_STATE.values())))

    listed = np.bincount(owner, minlength=listeners) >= 10
    listed &= np.bincount(touched, minlength=listeners) > 0
    owner, song, n = (x[listed[owner]] for x in (owner, song, n))
    order = np.lexsort((song, -n, owner))  # listeners stay where they were, as they are sorted
    position = np.arange(len(owner)) - np.searchsorted(owner, owner) + 1
    top, position = order[position <= 10], position[position <= 10]
    if len(top):
        consumer = (key[0] << LISTENER_BITS) + owner[top].astype(np.int64)
        yield pd.DataFrame({"consumer_id": consumer, "position": position, "songs_id": song[top], "stream_count": n[top], "last_updated": last[owner[top]]})


def top10_incremental(spark: SparkSession, root: str, run: StreamRun | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Every listener's top ten kept current from the play stream.

    The state store keeps each listener's counts by song and the ids of the plays behind them, packed
    for a few listeners at a time.  A micro-batch refreshes the listeners with new plays alone: their
    counts grow and their new top tens are written for that batch, while all other lists stay as
    they are.  Returns the current top-10 table.
    """
    run = run or StreamRun.fresh(spark, "top10_incremental")
    plays = _counted(spark, root, table_stream(spark, root, "streams", files_per_trigger)).select(
        F.shiftright("consumers_users_id", LISTENER_BITS).alias("listeners"), "id", "consumers_users_id", "songs_id", _microseconds("stream_time").alias("played")
    )
    held = ", ".join(f"{name} binary" for name in TOP10_STATE)
    tops = plays.groupBy("listeners").applyInPandasWithState(_refresh_top10, TOP10_ROWS, held, "update", GroupStateTimeout.NoTimeout)
    _run(tops.writeStream.outputMode("update").foreachBatch(_batch_writer(f"{run.output}/top10")), run)
    written = _read_or_empty(spark, f"{run.output}/top10", TOP10_ROWS)
    since = F.make_dt_interval(secs=(F.col("last_updated").cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)"))
    return _latest(written, ["consumer_id"]).withColumn("last_updated", F.expr(EPOCH) + since)


# ---------------------------------------------------------------- logins


def new_address_logins_stream(spark: SparkSession, root: str, run: StreamRun | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Each account's first successful login from every client address, from the request log as a stream.

    The state store keeps the earliest login of each account and address for good, so a login that
    arrives late may still take its place and repeated rows change nothing.  A micro-batch writes the
    accounts and addresses that it touched.  Returns the current table.
    """
    run = run or StreamRun.fresh(spark, "new_address_logins_stream")
    static = Tables(spark, root)
    parsed = parse_requests(table_stream(spark, root, "requests", files_per_trigger), dedupe=False)
    logins = verify_logins(static, parsed).where((F.col("outcome") == "ok") & (F.col("ip") != NO_ADDRESS))
    first = logins.groupBy("user_id", "ip").agg(F.min(F.struct("requested_at", "request_id")).alias("first"))
    rows = first.select("user_id", "ip", "first.request_id", F.col("first.requested_at").alias("login_time"))
    _run(rows.writeStream.outputMode("update").foreachBatch(_batch_writer(f"{run.output}/logins")), run)
    written = _read_or_empty(spark, f"{run.output}/logins", "user_id bigint, ip string, request_id bigint, login_time timestamp_ntz")
    return _latest(written, ["user_id", "ip"])


# ---------------------------------------------------------------- request quotas


def rate_limit_audit_stream(spark: SparkSession, root: str, run: StreamRun | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """The quota audit over the request log as a stream on event time.

    The watermark allows one day of lateness; a window's state is dropped once the
    stream has passed the end of its calendar day by more than that.  Every quota
    window (second to day) lies inside one calendar day, so grouping also by the
    day window lets the state store evict it.  Repeated request ids are dropped
    with (request_id, event time) as the key, which the watermark also bounds.
    Counts are emitted in update mode to a change log; the final table keeps the
    latest count per window and the rows over quota.
    """
    run = run or StreamRun.fresh(spark, "rate_limit_audit_stream")
    reqs = (
        table_stream(spark, root, "requests", files_per_trigger)
        .withColumn("event_time", F.col("requested_at").cast("timestamp"))
        .withWatermark("event_time", "1 day")
        .dropDuplicates(["request_id", "event_time"])
        .filter(F.col("remote_addr").isNotNull())
    )
    routed = parse_requests(reqs, dedupe=False)
    counts = (
        routed.select(
            F.col("remote_addr").alias("client"), "route", "event_time", F.explode(quota_windows()).alias("w")
        )
        .groupBy(
            "client",
            "route",
            F.window("event_time", "1 day").alias("day_window"),
            F.col("w.window_size").alias("window_size"),
            F.col("w.window_start").alias("window_start"),
            F.col("w.quota").alias("quota"),
        )
        .agg(F.count(F.lit(1)).alias("requests"))
        .drop("day_window")
    )
    _run(counts.writeStream.outputMode("update").foreachBatch(_batch_writer(f"{run.output}/changes")), run)
    changes = _read_or_empty(
        spark, f"{run.output}/changes", "client string, route string, window_size string, window_start timestamp_ntz, quota int, requests bigint"
    )
    current = _latest(changes, ["client", "route", "window_size", "window_start"])
    return current.filter(F.col("requests") > F.col("quota")).select(
        "client", "route", "window_size", "window_start", "requests", "quota", (F.col("requests") - F.col("quota")).alias("excess")
    )
