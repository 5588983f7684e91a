"""Account sign-up and card issue on small hand-made request logs."""

from __future__ import annotations

import datetime as dt
import hashlib
from decimal import Decimal

from encore.operators import ingest
from tests.builders import admin, consumer, request, tables


def _signup(rid, at, username, email, password="Good#Pass1", birthday="1990-2-3"):
    # Made-up sign-up bodies for the test.
    body = {"username": username, "password": password, "email": email, "birthday": birthday, "display_name": "N"}
    return request(rid, at, None, "POST", "/api/consumer", body)


def test_cards_expire_a_year_later_and_accept_text_credit(spark):
    def card(rid, at, number, credit):
        return request(rid, at, 9, "POST", "/api/card", {"number": number, "credit": credit})

    t = tables(
        spark,
        users=[admin(9)],
        requests=[
            card(1, "2024-02-29 12:00:00", "1234567890123456", "25"),
            card(2, "2024-03-01 12:00:00", "1234567890123456", 50),
            card(3, "2024-03-02 12:00:00", "1234567890123457", 20),
            card(4, "2024-03-03 12:00:00", "123456789012345", 15),
        ],
    )
    rows = {r.request_id: r for r in ingest.issue_cards(t).result.collect()}
    assert rows[1].accepted and rows[1].credit == Decimal("25.00") and rows[1].expiration == dt.date(2025, 2, 28)
    assert [rows[k].accepted for k in (2, 3, 4)] == [False, False, False]
    assert rows[2].number is None and rows[2].card_id is None
