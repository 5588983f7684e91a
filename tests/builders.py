"""Small hand-made tables for edge-case tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import SparkSession

from encore.sources.tables import SCHEMAS, TABLE_NAMES, Tables


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def tables(spark: SparkSession, **rows) -> Tables:
    """A table set where every table not given is empty."""
    frames = {name: spark.createDataFrame(rows.get(name, []), SCHEMAS[name]) for name in TABLE_NAMES}
    return Tables(spark, None, **frames)


def consumer(uid: int, name: str = "c") -> tuple:
    return (uid, f"user{uid}", "h", "s", f"user{uid}@example.com", (name, dt.date(1990, 1, 1), dt.date(2020, 1, 1)), None, False)


def artist(uid: int, stage: str, publisher: int = 1) -> tuple:
    return (uid, f"user{uid}", "h", "s", f"user{uid}@example.com", None, (stage, publisher, 900), False)


def admin(uid: int) -> tuple:
    return (uid, f"user{uid}", "h", "s", f"user{uid}@example.com", None, None, True)


def song(sid: int, title: str, artist_id: int, duration: int = 200, collaborators=()) -> tuple:
    return (sid, f"979{sid:010d}", title, "Rock", duration, dt.date(2020, 1, 1), False, artist_id, 1, list(collaborators))


def request(rid: int, at: str, actor, method: str, path: str, body=None, remote="10.0.0.1", forwarded=None) -> tuple:
    text = body if isinstance(body, str) or body is None else json.dumps(body)
    return (rid, ts(at), actor, method, path, remote, forwarded, text)
