"""Serial-order acceptance and id assignment checked against brute force."""

from __future__ import annotations

import datetime as dt
import random

from encore.functions.batch import assign_ids, serial_accept


def test_serial_accept_equals_one_by_one(spark):
    rng = random.Random(7)
    base = dt.datetime(2026, 1, 1)
    rows = []
    for rid in range(1, 121):
        at = base + dt.timedelta(seconds=rng.randrange(40))
        claims = [f"u:{rng.randrange(12)}", f"e:{rng.randrange(12)}"]
        if rid % 11 == 0:
            claims = []
        rows.append((rid, at, claims))
    df = spark.createDataFrame(rows, "request_id long, requested_at timestamp_ntz, claims array<string>")
    got = {r.request_id for r in serial_accept(df).collect()}
    taken: set[str] = set()
    expected = set()
    for rid, at, claims in sorted(rows, key=lambda r: (r[1], r[0])):
        if not taken.intersection(claims):
            expected.add(rid)
            taken.update(claims)
    assert got == expected


def test_assign_ids_laws(spark):
    rng = random.Random(3)
    base = dt.datetime(2026, 1, 1)
    rows = [(rid, base + dt.timedelta(seconds=rng.randrange(3 * 86400))) for rid in range(1, 301)]
    df = spark.createDataFrame(rows, "request_id long, requested_at timestamp_ntz")
    first = {r.request_id: r.new_id for r in assign_ids(df, 1000, "new_id").collect()}
    again = {r.request_id: r.new_id for r in assign_ids(df, 1000, "new_id").collect()}
    assert first == again
    assert len(set(first.values())) == len(rows) and min(first.values()) > 1000
    order = [rid for rid, _ in sorted(rows, key=lambda r: (r[1], r[0]))]
    assert [first[r] for r in order] == sorted(first.values())
