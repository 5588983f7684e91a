"""The service's per-field rules applied to every logged request body.

Each route with a body has an ordered list of field rules; a request's result is
the first rule it breaks.  Only the request itself is looked at (types, lengths,
formats, ranges, list bounds, password and e-mail patterns); checks against
stored tables belong to the write jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions import rules as R
from encore.operators.ingest import song_rules
from encore.sources.requests import parse_requests


def _v() -> Column:
    return F.col("body_v")


def _at() -> Column:
    return F.col("requested_at")


def _text(key: str) -> tuple[str, Column]:
    return key, R.text_ok(R.string(_v(), key))


def _date(key: str) -> tuple[str, Column]:
    d = R.parse_date(R.string(_v(), key))
    return key, d.isNotNull() & R.date_not_after(d, _at())


def _account() -> list[tuple[str, Column]]:
    pw, mail = R.string(_v(), "password"), R.string(_v(), "email")
    return [
        _text("username"),
        ("password", R.text_ok(pw) & R.password_ok(pw)),
        ("email", R.text_ok(mail) & R.email_ok(mail)),
    ]


def _track_ok(track: Column) -> Column:
    """A new track of an album: a list of the seven values of a song, each by its rule."""
    values = F.try_variant_get(track, "$", "array<variant>")
    ismn, title, genre, duration, release, explicit, collaborators = (F.get(values, i) for i in range(7))
    ok = F.coalesce(F.size(values) == 7, F.lit(False))
    for _, rule in song_rules(
        R.vstring(ismn), R.vstring(title), R.vstring(genre), R.vinteger(duration), R.parse_date(R.vstring(release)), R.vboolean(explicit), R.vint_array(collaborators), ""
    ):
        ok = ok & rule
    return ok


def route_rules() -> dict[str, list[tuple[str, Column]]]:
    """Ordered field rules per route template."""
    v = _v()
    credit = F.coalesce(R.integer(v, "credit"), R.string(v, "credit").try_cast("bigint"))
    credit_ok = F.coalesce(credit.isin(15, 25, 50) & (R.is_int(v, "credit") | R.string(v, "credit").isin("15", "25", "50")), F.lit(False))
    new_tracks = R.array_items(v, "new_song_list")
    tracks = F.size(R.array_items(v, "existing_song_list")) + F.size(new_tracks)
    end = R.parse_datetime(R.string(v, "end_time"))
    return {
        "PUT /user": [_text("username_or_email"), _text("password")],
        "POST /consumer": _account() + [_date("birthday"), _text("display_name")],
        "POST /artist": _account() + [_text("stage_name"), ("publisher", R.is_int(v, "publisher"))],
        "POST /song": [
            ("ismn", R.digits(R.string(v, "ismn"), 13)),
            _text("title"),
            _text("genre"),
            ("duration", F.coalesce(R.integer(v, "duration").between(1, 3600), F.lit(False))),
            _date("release_date"),
            ("explicit", R.is_bool(v, "explicit")),
            ("collaborator_list", R.list_ok(R.int_array(v, "collaborator_list"), 0, 10, distinct=True)),
        ],
        "POST /album": [
            _text("title"),
            _date("release_date"),
            ("existing_song_list", R.list_ok(R.int_array(v, "existing_song_list"), 0, 10_000, distinct=True)),
            ("new_song_list", R.list_ok(F.transform(new_tracks, lambda track: F.to_json(track)), 0, 10_000, distinct=True) & F.coalesce(F.forall(new_tracks, _track_ok), F.lit(False))),
            ("tracks", F.coalesce(tracks.between(2, 10_000), F.lit(False))),
        ],
        "POST /playlist": [
            _text("name"),
            ("private", R.is_bool(v, "private")),
            ("song_list", R.list_ok(R.int_array(v, "song_list"), 1, 10_000, distinct=True)),
        ],
        "POST /card": [("number", R.digits(R.string(v, "number"), 16)), ("credit", credit_ok)],
        "POST /subscription": [
            ("period", F.coalesce(R.string(v, "period").isin("month", "quarter", "semester"), F.lit(False))),
            ("cards", R.list_ok(R.string_array(v, "cards"), 1, 10_000, distinct=True)),
        ],
        "POST /publisher": [_text("name"), ("email", R.email_ok(R.string(v, "email")) & R.text_ok(R.string(v, "email")))],
        "POST /ban": [
            ("user_id", R.is_int(v, "user_id")),
            _text("reason"),
            ("end_time", R.is_null_value(v, "end_time") | F.coalesce(end > _at(), F.lit(False))),
        ],
        "POST /comment/<>": [_text("content")],
        "POST /comment/<>/<>": [_text("content")],
    }


def validate_request_fields(t, parsed: DataFrame | None = None) -> DataFrame:
    """request_id, route, valid and the first failing field of every request with a body
    route; 'body' when the body is not one JSON object."""
    p = parsed if parsed is not None else parse_requests(t.requests)
    rules = route_rules()
    failure = F.lit(None).cast("string")
    for route, rs in rules.items():
        failure = F.when(F.col("route") == route, R.first_failure([("body", F.col("body_v").isNotNull())] + rs)).otherwise(failure)
    return (
        p.filter(F.col("route").isin(*rules))
        .select("request_id", "route", failure.alias("first_failure"))
        .withColumn("valid", F.col("first_failure").isNull())
        .select("request_id", "route", "valid", "first_failure")
    )
