"""Boundary cases of the jobs on small hand-made tables."""

from __future__ import annotations

import hashlib
import itertools
import json
from decimal import Decimal

from pyspark.sql import functions as F

from encore.functions.status import user_roles
from encore.operators import ingest, purchases, traffic, validation
from tests.builders import admin, consumer, request, song, tables, ts


def test_roles_at_grace_minute_and_ban(spark):
    subs = [
        (1, ts("2025-11-01 00:00:00"), ts("2025-12-31 23:59:01"), Decimal("7.00"), 1),
        (2, ts("2025-11-01 00:00:00"), ts("2025-12-31 23:59:00"), Decimal("7.00"), 2),
        (3, ts("2025-11-01 00:00:00"), ts("2026-03-01 00:00:00"), Decimal("7.00"), 3),
    ]
    bans = [(1, "spam", ts("2025-01-01 00:00:00"), None, False, 3, 9)]
    t = tables(spark, users=[consumer(1), consumer(2), consumer(3), admin(9)], subscriptions=subs, bans=bans)
    roles = {r.user_id: r.role for r in user_roles(t, "2026-01-01 00:00:00").collect()}
    assert roles == {1: "premium consumer", 2: "consumer", 3: "banned", 9: "administrator"}


def _buy(rid, at, actor, period, cards):
    return request(rid, at, actor, "POST", "/api/subscription", {"period": period, "cards": cards})


def test_month_end_chaining(spark):
    t = tables(
        spark,
        users=[consumer(1)],
        requests=[_buy(1, "2024-01-31 10:00:00", 1, "month", []), _buy(2, "2024-01-31 10:00:00", 1, "month", [])],
    )
    got = {r.request_id: (r.start_time, r.end_time) for r in purchases.subscription_periods(t).collect()}
    assert got[1] == (ts("2024-01-31 10:00:00"), ts("2024-02-29 10:00:00"))
    assert got[2] == (ts("2024-02-29 10:00:00"), ts("2024-03-29 10:00:00"))


def test_chain_restarts_after_lapse(spark):
    subs = [(1, ts("2023-01-01 00:00:00"), ts("2023-02-01 00:00:00"), Decimal("7.00"), 1)]
    t = tables(
        spark,
        users=[consumer(1)],
        subscriptions=subs,
        requests=[_buy(1, "2024-01-10 08:00:00", 1, "month", []), _buy(2, "2024-05-20 09:30:00", 1, "quarter", [])],
    )
    got = {r.request_id: (r.start_time, r.end_time) for r in purchases.subscription_periods(t).collect()}
    assert got[1] == (ts("2024-01-10 08:00:00"), ts("2024-02-10 08:00:00"))
    assert got[2] == (ts("2024-05-20 09:30:00"), ts("2024-08-20 09:30:00"))


def _cards(*credits):
    import datetime as dt

    return [(i + 1, f"{i + 1:016d}", Decimal(c), dt.date(2030, 1, 1), 9) for i, c in enumerate(credits)]


def test_card_allocation_drains_in_id_order(spark):
    t = tables(
        spark,
        users=[consumer(1), admin(9)],
        prepaid_cards=_cards("15", "25", "50"),
        requests=[_buy(1, "2024-01-01 00:00:00", 1, "quarter", ["0000000000000003", "0000000000000001", "0000000000000002"])],
    )
    got = {r.card_id: (r.amount_used, r.shortfall) for r in purchases.allocate_card_payments(t).collect()}
    assert got == {1: (Decimal("15.00"), Decimal("0.00")), 2: (Decimal("6.00"), Decimal("0.00")), 3: (Decimal("0.00"), Decimal("0.00"))}


def test_settlement_carries_credit_between_requests(spark):
    card = ["0000000000000001"]
    t = tables(
        spark,
        users=[consumer(1), consumer(2), admin(9)],
        prepaid_cards=_cards("25"),
        requests=[
            _buy(1, "2024-01-01 00:00:00", 1, "semester", card),
            _buy(2, "2024-01-02 00:00:00", 2, "quarter", card),
            _buy(3, "2024-01-03 00:00:00", 1, "month", card),
        ],
    )
    res = purchases.settle_subscriptions(t)
    got = {r.request_id: r.accepted for r in res.result.collect()}
    assert got == {1: False, 2: True, 3: False}
    left = res.tables["prepaid_cards"].filter(F.col("id") == 1).first().credit
    assert left == Decimal("4.00")
    pays = res.appended["card_payments"].collect()
    assert [(p.prepaid_cards_id, p.amount_used) for p in pays] == [(1, Decimal("21.00"))]


def test_deep_thread_deletion(spark):
    base = ts("2024-01-01 00:00:00")
    chain = [(1, "root", base, None, 1, 5)] + [(i, "re", base, i - 1, 1, 5) for i in range(2, 152)]
    other = [(500, "other", base, None, 1, 5), (501, "re", base, 500, 1, 5)]
    t = tables(
        spark,
        users=[consumer(5), admin(9)],
        songs=[song(1, "S", 2)],
        comments=chain + other,
        requests=[
            request(1, "2024-02-01 00:00:00", 9, "DELETE", "/api/comment/1"),
            request(2, "2024-02-02 00:00:00", 9, "DELETE", "/api/comment/50"),
            request(3, "2024-02-03 00:00:00", 5, "DELETE", "/api/comment/501"),
        ],
    )
    res = ingest.delete_comment_threads(t)
    rows = res.result.collect()
    by_req = {}
    for r in rows:
        by_req.setdefault(r.request_id, set()).add(r.comment_id)
    assert by_req[1] == set(range(1, 152))
    assert by_req[3] == {501}
    assert 2 not in by_req
    assert {r.id for r in res.tables["comments"].collect()} == {500}


def test_quarantine_reasons_and_quota(spark):
    reqs = [
        request(1, "2026-01-01 00:00:00", 1, "POST", "/api/consumer", '{"username": "x"'),
        request(2, "2026-01-01 00:00:00", 1, "POST", "/api/card", {"number": "1"}),
        request(3, "2026-01-01 00:00:00", 1, "PUT", "/api/1.5"),
        request(4, "2026-01-01 00:00:00", 1, "GET", "/api/song/%"),
        request(5, "2026-01-01 00:00:00", 1, "GET", "/api/comment_info/0"),
    ]
    t = tables(spark, requests=reqs)
    bad, good = traffic.quarantine_bad_requests(t)
    assert {(r.request_id, r.reason) for r in bad.collect()} == {(1, "bad_json"), (2, "missing_fields"), (3, "bad_id"), (5, "bad_id")}
    audit = {(r.route, r.window_size, r.requests, r.excess) for r in traffic.rate_limit_audit(t).collect()}
    assert audit == set()
    burst = tables(spark, requests=[request(i, "2026-01-01 00:00:00", 1, "GET", "/api/top10") for i in range(1, 5)])
    audit = {(r.route, r.window_size, r.requests, r.excess) for r in traffic.rate_limit_audit(burst).collect()}
    assert audit == {("GET /top10", "second", 4, 1)}


def test_bans_see_earlier_accepted_bans_and_unbans_end_active_ones(spark):
    def ban(rid, at, target, end):
        return request(rid, at, 9, "POST", "/api/ban", {"user_id": target, "reason": "spam", "end_time": end})

    t = tables(
        spark,
        users=[consumer(1), consumer(2), admin(9), admin(8)],
        bans=[(1, "old", ts("2025-01-01 00:00:00"), ts("2026-01-10 00:00:00"), False, 2, 9)],
        requests=[
            ban(1, "2026-01-01 00:00:00", 1, "2026-01-05T00:00:00"),
            ban(2, "2026-01-03 00:00:00", 1, None),
            ban(3, "2026-01-06 00:00:00", 1, None),
            ban(4, "2026-01-06 00:00:01", 8, None),
            ban(5, "2026-01-06 00:00:02", 2, "2026-1-20T0:00:00"),
            request(6, "2026-01-04 00:00:00", 9, "PUT", "/api/unban/2"),
            request(7, "2026-01-05 00:00:00", 9, "PUT", "/api/unban/2"),
        ],
    )
    got = {r.request_id: (r.accepted, r.end_time) for r in ingest.apply_bans(t).result.collect()}
    assert got == {
        1: (True, ts("2026-01-05 00:00:00")),
        2: (False, None),
        3: (True, None),
        4: (False, None),
        5: (False, None),
    }
    res = ingest.apply_unbans(t)
    assert {r.request_id: (r.applied, r.bans_ended) for r in res.result.collect()} == {6: (True, 1), 7: (True, 0)}
    ended = res.tables["bans"].filter(F.col("id") == 1).first()
    assert ended.end_time == ts("2026-01-04 00:00:00") and ended.manual_unban


def test_album_fields_include_every_new_track(spark):
    track = ["1234567890123", "Tide", "pop", 200, "2025-01-31", False, [4]]
    changed = lambda at, value: [*track[:at], value, *track[at + 1 :]]
    lists = [
        ([1], [track], None), ([], [track, changed(0, "1234567890124")], None), ([1, 2], [], None), ([1], [], "tracks"), ([], [track], "tracks"),
        (list(range(1, 10_001)), [track], "tracks"), ([1], [track, track[:6]], "new_song_list"), ([1], [7], "new_song_list"), ([1], "none", "new_song_list"), ([], [track, track], "new_song_list"),
        *(([1], [track, changed(at, bad)], "new_song_list") for at, bad in enumerate(["123", "", 5, 3601, "2027-01-01", 1, [4, 4]])),
    ]
    body = lambda old, new: json.dumps({"title": "Sea", "release_date": "2025-02-01", "existing_song_list": old, "new_song_list": new})
    t = tables(spark, requests=[request(i, "2026-01-01 00:00:00", 2, "POST", "/api/album", body(old, new)) for i, (old, new, _) in enumerate(lists)])
    got = {r.request_id: (r.valid, r.first_failure) for r in validation.validate_request_fields(t).collect()}
    assert got == {i: (failure is None, failure) for i, (_, _, failure) in enumerate(lists)}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _sent_to_all_tasks(plan: str) -> list[str]:
    """The part of the plan below each broadcast."""
    lines = plan.split("\n")
    parts = []
    for i, line in enumerate(lines):
        if "BroadcastExchange" in line:
            depth = line.index("BroadcastExchange")
            below = itertools.takewhile(lambda x: not x[: depth + 1].strip(" :+-"), lines[i + 1 :])
            parts.append("\n".join(below))
    return parts
