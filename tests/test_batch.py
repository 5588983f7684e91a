"""A whole log of write requests ends as if they had run one at a time.  All requests are made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from encore.plans.batch import apply_request_batch
from tests.builders import admin, artist, consumer, request, song, tables, ts
from tests.serial_service import Service

START = dt.datetime(2026, 1, 1)


def random_log(draw: random.Random, n: int) -> list[tuple]:
    """Requests over few names and ids, among them ids that only the log itself creates."""
    log = []

    def account():
        return {"username": f"new{draw.randrange(9)}", "password": "Abcdef1!", "email": f"new{draw.randrange(9)}@example.com"}

    for rid in range(1, n + 1):
        at = str(START + dt.timedelta(hours=rid))
        listener, maker, staff = draw.randrange(1, 10), draw.randrange(20, 24), draw.choice([900, 900, 901, 3])
        song_id, comment_id, title = draw.randrange(1, 12), draw.randrange(1, 22), f"T{draw.randrange(6)}"
        ismn, guests = f"97900000000{draw.randrange(10, 30)}", draw.sample([20, 21, 22, 5], draw.randrange(2))
        if draw.random() < 0.2:
            listener = draw.choice([902, 903])
        kind = draw.randrange(16)
        cards = draw.sample([f"{c:016d}" for c in range(8)], draw.choice([1, 2]))
        name = {"name": f"P{draw.randrange(4)}", "private": draw.random() < 0.5, "song_list": draw.sample(range(1, 12), 2)}
        track = [ismn, title, "Rock", 100, "2020-01-01", False, guests]
        end = draw.choice([None, (START + dt.timedelta(hours=rid + 30)).isoformat()])
        log.append(
            [
                request(rid, at, None, "POST", "/api/consumer", {**account(), "birthday": "1990-01-01", "display_name": "d"}),
                request(rid, at, staff, "POST", "/api/artist", {**account(), "stage_name": "s", "publisher": draw.randrange(1, 5)}),
                request(rid, at, staff, "POST", "/api/publisher", {"name": "l", "email": f"l{draw.randrange(4)}@example.com"}),
                request(rid, at, maker, "POST", "/api/song", dict(zip(("ismn", "title", "genre", "duration", "release_date", "explicit", "collaborator_list"), track))),
                request(rid, at, maker, "POST", "/api/album", {
                    "title": title, "release_date": "2025-01-01", "existing_song_list": [1, 3] if maker == 21 else [2, 4], "new_song_list": [track] if rid % 2 else []}),
                request(rid, at, listener, "POST", "/api/playlist", name),
                request(rid, at, listener, "DELETE", f"/api/playlist/{draw.choice([listener, draw.randrange(1, 9)])}"),
                request(rid, at, staff, "POST", "/api/card", {"number": f"{draw.randrange(8):016d}", "credit": draw.choice([15, 25])}),
                request(rid, at, listener, "POST", "/api/subscription", {"period": draw.choice(["month", "quarter"]), "cards": cards}),
                request(rid, at, listener, "POST", f"/api/comment/{song_id}", {"content": "c"}),
                request(rid, at, listener, "POST", f"/api/comment/{song_id}/{comment_id}", {"content": "c"}),
                request(rid, at, draw.choice([listener, 900]), "DELETE", f"/api/comment/{comment_id}"),
                request(rid, at, staff, "POST", "/api/ban", {"user_id": draw.choice([listener, maker, 900]), "reason": "r", "end_time": end}),
                request(rid, at, staff, "PUT", f"/api/unban/{draw.choice([listener, maker, 901])}"),
                request(rid, at, listener, "PUT", f"/api/{song_id}"),
                request(rid, at, listener, "POST", "/api/subscription", {"period": "month", "cards": cards}),
            ][kind]
        )
    return log


def test_log_equals_a_serial_run(spark):
    draw = random.Random(11)
    moment = ts("2025-06-01 00:00:00")
    t = tables(
        spark,
        publishers=[(1, "p", "l0@example.com")],
        users=[admin(900), admin(901), *[consumer(i) for i in range(1, 9)], *[artist(i, "s") for i in range(20, 23)]],
        songs=[song(i, f"T{i}", 20 + i % 2) for i in range(1, 7)],
        playlists=[(i, f"P{i}", i % 2 == 0, i, [1]) for i in range(1, 5)],
        prepaid_cards=[(i + 1, f"{i:016d}", Decimal(15), dt.date(2027, 1, 1), 900) for i in range(4)],
        subscriptions=[(i, moment, START + dt.timedelta(hours=40 * i), Decimal(7), i) for i in range(1, 5)],
        comments=[(i, "c", moment, i // 2 or None, 1, i % 8 + 1) for i in range(1, 16)],
        bans=[(1, "r", moment, None, False, 901, 900), (2, "r", moment, START + dt.timedelta(hours=50), False, 5, 900)],
        requests=random_log(draw, 200),
    )
    service = Service(t)
    want = [r.request_id for r in sorted(t.requests.collect(), key=lambda r: (r.requested_at, r.request_id)) if not service.apply(r)]
    done = apply_request_batch(t)
    assert sorted(r.request_id for r in done.rejected.collect()) == want
    for name, rows in service.tables.items():
        got = {r.id: r.asDict(recursive=True) for r in done.tables[name].collect()}
        compared = [c for c in next(iter(rows.values())) if c not in ("consumer", "artist", "administrator")] if rows else []
        last = list(rows.values())[-1] if rows else {}
        compared = [c for c in compared if c in last]
        assert {i: [r[c] for c in compared] for i, r in got.items()} == {i: [r[c] for c in compared] for i, r in rows.items()}, name
    assert all(service.tables.values()) and len(want) < 160
