"""Bulk results equal those of handling one request after another."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from encore.functions.trees import climb
from encore.operators import ingest, purchases
from encore.sources.requests import parse_requests
from encore.streaming import jobs as streaming
from tests.builders import admin, consumer, request, song, tables, ts


def stamp(i: int) -> str:
    return str(dt.datetime(2026, 1, 1) + dt.timedelta(seconds=i))


@pytest.mark.parametrize("n_cards,n_buys", [(1, 120), (5, 60)])
def test_purchases_equal_a_serial_run(spark, n_cards, n_buys):
    draw = random.Random(n_cards)
    cards = {i: Decimal(draw.choice([0, 15, 25, 50, 50])) + 600 * (n_cards == 1) for i in range(1, n_cards + 1)}
    number = {i: f"{i:016d}" for i in cards}
    buys = []
    for i in range(1, n_buys + 1):
        used = draw.sample(sorted(cards), draw.randint(1, min(3, n_cards)))
        buys.append((i, draw.choice([("month", 7), ("quarter", 21), ("semester", 42)]), used))
    t = tables(
        spark,
        users=[consumer(1), admin(9)],
        prepaid_cards=[(i, number[i], c, dt.date(2030, 1, 1), 9) for i, c in cards.items()],
        requests=[
            request(i, stamp(i), 1, "POST", "/api/subscription", {"period": p[0], "cards": [number[c] for c in used]})
            for i, p, used in buys
        ],
    )
    expected = {}
    for i, (_, price), used in buys:
        expected[i] = sum(cards[c] for c in used) >= price
        due = Decimal(price if expected[i] else 0)
        for c in sorted(used):
            paid = min(due, cards[c])
            cards[c] -= paid
            due -= paid
    done = purchases.settle_subscriptions(t)
    assert {r.request_id: r.accepted for r in done.result.collect()} == expected
    assert {r.id: r.credit for r in done.tables["prepaid_cards"].collect()} == cards


def test_deletions_equal_a_serial_run(spark):
    draw = random.Random(4)
    parent = {i: draw.randrange(1, i) if i > 1 and draw.random() < 0.9 else None for i in range(1, 60)}
    asked = [(i, draw.randrange(1, 60)) for i in range(1, 40)]
    t = tables(
        spark,
        users=[consumer(1), admin(9)],
        songs=[song(1, "S", 2)],
        comments=[(i, "c", ts("2025-01-01 00:00:00"), p, 1, 1) for i, p in parent.items()],
        requests=[request(i, stamp(i), 9, "DELETE", f"/api/comment/{c}") for i, c in asked],
    )
    expected, gone = set(), set()
    for i, c in asked:
        if c in gone:
            continue
        for x in parent:
            up = x
            while up is not None and up != c:
                up = parent[up]
            if up == c and x not in gone:
                gone.add(x)
                expected.add((i, x))
    assert {(r.request_id, r.comment_id) for r in ingest.delete_comment_threads(t).result.collect()} == expected


def test_a_circle_of_parents_has_no_root(spark):
    nodes = spark.createDataFrame([(1, 2), (2, 1), (3, 1), (4, None), (5, 4)], "id long, parent long")
    got = {r.id: (r.root, r.depth) for r in climb(nodes).collect()}
    assert got == {1: (None, None), 2: (None, None), 3: (None, None), 4: (4, 0), 5: (4, 1)}


def test_one_json_object_with_any_space_around_it(spark):
    bodies = ['{"a": 1} {"b": 2}', ' \n{"a": 1}\r\n', '{"a": 1},{"b": 2}', '[{"a": 1}]', '{"a": 1', "{}", None]
    t = tables(spark, requests=[request(i, stamp(i), 1, "POST", "/api/card", b) for i, b in enumerate(bodies)])
    got = {r.request_id: r.json_ok for r in parse_requests(t.requests).collect()}
    assert [got[i] for i in range(len(bodies))] == [False, True, False, False, False, True, True]


def test_streams_read_tables_stored_as_folders(spark, tmp_path):
    plays = [(i, ts("2025-01-01 10:00:00"), 7, 1, ts("2025-01-01 10:00:00")) for i in range(6)]
    t = tables(spark, users=[consumer(1)], songs=[song(7, "S", 2)], streams=plays)
    for name in ("users", "songs", "streams"):
        getattr(t, name).repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    assert streaming.ingest_play_events(spark, str(tmp_path)).count() == 6
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        streaming.table_stream(spark, str(tmp_path), "requests")
