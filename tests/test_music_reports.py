"""Reports and suggestions against plain loops, on small tables made up for the tests."""

from __future__ import annotations

import collections
import datetime as dt
import random
import statistics
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from encore.functions.plays import counted_plays
from encore.operators import billing, ingest, royalties, suggestions
from encore.sources.tables import Tables
from tests.builders import admin, artist, consumer, song, tables
from tests.serial_service import Service
from tests.test_batch import START, random_log

YEAR = dt.datetime(2025, 1, 1)


@pytest.fixture(scope="module")
def music(spark):
    draw = random.Random(4)
    songs = [(*song(i, f"S{i}", 20 + i % 5)[:8], i % 3 + 1, []) for i in range(1, 13)]
    plays, at = [], YEAR + dt.timedelta(days=27, hours=20)
    for i in range(1, 900):
        at += dt.timedelta(minutes=draw.choice([0, 1, 10, 29, 30, 31, 400]))
        plays.append((i, at, draw.choice([7, 7, 7, *range(1, 15)]), draw.choice([1, 1, 2, 3, 20]), at))
    periods = []
    for i in range(1, 60):
        start = draw.choice([dt.datetime(2025, draw.randrange(1, 13), 1), YEAR + dt.timedelta(minutes=draw.randrange(500_000))])
        end = draw.choice([start + dt.timedelta(days=draw.choice([3, 31, 90])), dt.datetime(2025, 12, 1), dt.datetime(2025, 11, 30, 23, 59)])
        periods.append((i, start, max(start, end), Decimal(draw.choice([700, 2100, 4201])) / 100, draw.randrange(1, 9)))
    return tables(
        spark,
        users=[admin(900), *[consumer(i) for i in range(1, 4)], *[artist(i, f"A{i}") for i in range(20, 25)]],
        songs=songs,
        albums=[(1, "a", 20, [2, 1, 99, 2]), (2, "b", 99, []), (3, "c", 21, [98])],
        streams=[*plays, *plays[::9]],
        subscriptions=periods,
    )


def plain_plays(t):
    listeners = {u.id for u in t.users.collect() if u.consumer}
    songs = {s.id: s for s in t.songs.collect()}
    return songs, sorted({tuple(p) for p in t.streams.collect() if p.songs_id in songs and p.consumers_users_id in listeners}, key=lambda p: (p[1], p[0]))


def test_royalties_are_shared_to_the_cent(music):
    songs, plays = plain_plays(music)
    cents, want = collections.Counter(), {}
    for s in music.subscriptions.collect():
        cents[s.start_time.year, s.start_time.month] += int(s.price * 100)
    counts = collections.defaultdict(collections.Counter)
    for _, at, sid, _, _ in plays:
        counts[at.year, at.month][songs[sid].publishers_id, songs[sid].artists_users_id] += 1
    for month, own in counts.items():
        shares = {k: divmod(cents[month] * n, own.total()) for k, n in own.items()}
        over = cents[month] - sum(q for q, _ in shares.values())
        lucky = sorted(shares, key=lambda k: (-shares[k][1], k))[:over]
        want |= {(*month, *k): (own[k], Decimal(q + (k in lucky)) / 100) for k, (q, _) in shares.items()}
    got = {(r.year, r.month, r.publisher_id, r.artist_id): (r.plays, r.amount) for r in royalties.royalty_statements(music).collect()}
    assert got == want and len(counts) == 3
    for month in counts:
        assert sum(a for k, (_, a) in got.items() if k[:2] == month) == Decimal(cents[month]) / 100


def test_next_songs_equal_a_plain_loop(music):
    _, plays = plain_plays(music)
    follows, last = collections.defaultdict(collections.Counter), {}
    for _, at, sid, listener, _ in plays:
        if listener in last and at - last[listener][0] <= dt.timedelta(minutes=30) and sid != last[listener][1]:
            follows[last[listener][1]][sid] += 1
        last[listener] = at, sid
    want = {
        (a, i): (b, n, n / own.total())
        for a, own in follows.items()
        for i, (b, n) in enumerate(sorted(own.items(), key=lambda x: (-x[1], x[0]))[:10], 1)
    }
    got = suggestions.next_song_suggestions(music).collect()
    assert {(r.song_id, r.position): (r.next_song_id, r.times, r.share) for r in got} == want


def test_churn_equals_a_plain_count(music):
    periods = music.subscriptions.collect()

    def members(at):
        return {s.consumers_users_id for s in periods if s.start_time <= at < s.end_time + dt.timedelta(minutes=1)}

    firsts = [dt.datetime(2025, m, 1) for m in range(min(s.start_time for s in periods).month, 13)] + [dt.datetime(2026, 1, 1)]
    want, seen = {}, set()
    for a, b in zip(firsts, firsts[1:]):
        now, then = members(a), members(b)
        want[a.year, a.month] = (len(now), len(then - now), len((then - now) & seen), len(now - then), len(now - then) / len(now) if now else None)
        seen |= now
    got = {(r.year, r.month): tuple(r)[2:] for r in billing.premium_churn_by_month(music).collect()}
    assert got == want
    assert any(w[2] for w in want.values()) and any(w[3] for w in want.values())


def test_recommendations_keep_their_laws_and_beat_chance(spark, data_dir):
    t, until = Tables(spark, f"{data_dir}/sf0.01"), "2025-12-01"
    plays = counted_plays(t).select("consumers_users_id", "songs_id", (F.col("stream_time") >= until).alias("new")).distinct().collect()
    before, after = collections.defaultdict(set), collections.defaultdict(set)
    for p in plays:
        (after if p.new else before)[p.consumers_users_id].add(p.songs_id)
    songs, lists = set().union(*before.values()), collections.defaultdict(list)
    for r in sorted(suggestions.song_recommendations(t, until).collect(), key=lambda r: r.position):
        lists[r.consumer_id].append(r)
    assert lists.keys() == {c for c in before if songs - before[c]}
    hits = chance = 0
    for listener, rows in lists.items():
        own, fresh = [r.song_id for r in rows], songs - before[listener]
        assert [r.position for r in rows] == list(range(1, min(10, len(fresh)) + 1))
        assert len(set(own)) == len(own) and set(own) <= fresh
        assert all(a.score >= b.score for a, b in zip(rows, rows[1:]))
        discovered = after[listener] & fresh
        hits += len(discovered & set(own))
        chance += len(discovered) * len(own) / len(fresh)
    assert hits > 1.5 * chance


def small_service(spark, log):
    return tables(
        spark,
        publishers=[(1, "p", "l0@example.com")],
        users=[admin(900), admin(901), *[consumer(i) for i in range(1, 10)], *[artist(i, "s") for i in range(20, 24)]],
        songs=[song(i, f"T{i}", 20 + i % 2) for i in range(1, 7)],
        subscriptions=[(i, YEAR, START + dt.timedelta(hours=90 * i), Decimal(7), i) for i in range(1, 10)],
        requests=log,
    )


@pytest.mark.parametrize("job, path", [("add_albums", "/api/album"), ("add_playlists", "/api/playlist"), ("register_artists", "/api/artist")])
def test_single_write_jobs_equal_a_serial_run(spark, job, path):
    log = [r for r in random_log(random.Random(21), 900) if r[4] == path and r[3] == "POST"]
    t = small_service(spark, log)
    service = Service(t)
    want = {r.request_id: service.apply(r) for r in sorted(t.requests.collect(), key=lambda r: r.request_id)}
    assert {r.request_id: r.accepted for r in getattr(ingest, job)(t).result.collect()} == want
    assert len(set(want.values())) == 2
