"""Bulk write jobs: the service's write requests applied to whole tables at once.

Every job reads the de-duplicated request log, keeps its route, checks the caller
(role and bans at request time) and the body's field rules, then settles unique
keys in serial request order (``serial_accept``).  It returns a ``WriteResult``:
one result row per request, the rejected requests with their first failing rule,
and the appended rows and new states of the tables it writes.  Acceptance is
decided before anything is written, so nothing has to be rolled back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions import rules as R
from encore.functions.batch import WriteResult, assign_ids, max_id, serial_accept
from encore.functions.status import account_status, banned_at, far_future, premium_at, with_caller
from encore.functions.trees import climb
from encore.operators.logins import PEPPER, password_hash
from encore.session import cut
from encore.sources.requests import parse_requests



def _v() -> F.Column:
    """The parsed request body."""
    return F.col("body_v")


def _at() -> F.Column:
    """The request time, which stands in for the clock."""
    return F.col("requested_at")


def _requests(t, route: str, parsed: DataFrame | None, status: DataFrame | None) -> DataFrame:
    p = parsed if parsed is not None else parse_requests(t.requests)
    return with_caller(p.filter(F.col("route") == route), t, status)


def _not_banned() -> F.Column:
    return ~banned_at(_at())


def _flag(keys: DataFrame, name: str) -> DataFrame:
    """Distinct keys with a true flag column, for 'already stored' left joins."""
    return keys.distinct().withColumn(name, F.lit(True))


def _settle(reqs: DataFrame, rules: list[tuple[str, F.Column]], claims: F.Column | None = None) -> DataFrame:
    """Add ``reason`` (first failing rule, or 'taken' when an earlier accepted request
    holds a unique key) and ``accepted``.  Written once, as results, ids and new rows all derive from it."""
    judged = reqs.withColumn("reason", R.first_failure(rules))
    if claims is not None:
        valid = judged.filter(F.col("reason").isNull()).withColumn("claims", claims)
        winners = serial_accept(valid).withColumn("_won", F.lit(True))
        judged = judged.join(winners, "request_id", "left").withColumn(
            "reason", F.when(F.col("reason").isNull() & F.col("_won").isNull(), F.lit("taken")).otherwise(F.col("reason"))
        ).drop("_won")
    return cut(judged.withColumn("accepted", F.col("reason").isNull()), "judged")


def _rejected(judged: DataFrame) -> DataFrame:
    return judged.filter(~F.col("accepted")).select("request_id", "reason")


def _with_new_ids(judged: DataFrame, start: int, out: str) -> DataFrame:
    """Ids for accepted requests in request order; NULL for the rest."""
    ids = assign_ids(judged.filter("accepted").select("request_id", "requested_at"), start, out)
    return judged.join(ids.select("request_id", out), "request_id", "left")


def account_salt() -> F.Column:
    """32 lower-case hex characters derived from the request, so task retries agree."""
    return F.substring(F.sha2(F.concat_ws("|", F.lit("salt"), F.col("request_id").cast("string"), F.col("requested_at").cast("string")), 256), 1, 32)


def _account_fields(t) -> tuple[list[tuple[str, F.Column]], DataFrame, DataFrame]:
    """Rules shared by every account registration, and stored username/e-mail flags."""
    username, password, email = R.string(_v(), "username"), R.string(_v(), "password"), R.string(_v(), "email")
    rules = [
        ("body", F.col("body_v").isNotNull()),
        ("username", R.text_ok(username)),
        ("password", R.text_ok(password) & R.password_ok(password)),
        ("email", R.text_ok(email) & R.email_ok(email)),
        ("username_taken", F.col("_u_taken").isNull()),
        ("email_taken", F.col("_e_taken").isNull()),
    ]
    names = _flag(t.users.select(F.col("username").alias("_username")), "_u_taken")
    mails = _flag(t.users.select(F.col("email").alias("_email")), "_e_taken")
    return rules, names, mails


def _with_account(reqs: DataFrame, names: DataFrame, mails: DataFrame) -> DataFrame:
    return (
        reqs.withColumn("_username", R.string(_v(), "username"))
        .withColumn("_email", R.string(_v(), "email"))
        .withColumn("_password", R.string(_v(), "password"))
        .join(names, "_username", "left")
        .join(mails, "_email", "left")
    )


def _account_claims() -> F.Column:
    return F.array(F.concat(F.lit("u:"), F.col("_username")), F.concat(F.lit("e:"), F.col("_email")))


def _account_rows(judged: DataFrame, start: int, pepper: str) -> DataFrame:
    out = _with_new_ids(judged, start, "user_id")
    salt = F.when(F.col("accepted"), account_salt())
    return out.withColumn("password_salt", salt).withColumn(
        "password_hash", F.when(F.col("accepted"), password_hash(F.col("_password"), F.col("password_salt"), pepper))
    )


def _user_table_rows(acc: DataFrame, consumer: F.Column, artist: F.Column, admin: F.Column) -> DataFrame:
    return acc.select(
        F.col("user_id").alias("id"),
        F.col("_username").alias("username"),
        "password_hash",
        "password_salt",
        F.col("_email").alias("email"),
        consumer.alias("consumer"),
        artist.alias("artist"),
        admin.alias("administrator"),
    )


def _null_consumer() -> F.Column:
    return F.lit(None).cast("struct<display_name:string,birthday:date,register_date:date>")


def _null_artist() -> F.Column:
    return F.lit(None).cast("struct<stage_name:string,publishers_id:bigint,administrators_users_id:bigint>")


def register_consumers(t, parsed=None, status=None, pepper: str = PEPPER) -> WriteResult:
    """Bulk sign-up of listener accounts (POST /consumer, no login needed)."""
    rules, names, mails = _account_fields(t)
    reqs = _with_account(_requests(t, "POST /consumer", parsed, status), names, mails)
    birthday = R.parse_date(R.string(_v(), "birthday"))
    display = R.string(_v(), "display_name")
    rules = rules[:4] + [
        ("birthday", birthday.isNotNull() & R.date_not_after(birthday, _at())),
        ("display_name", R.text_ok(display)),
    ] + rules[4:]
    judged = _settle(reqs.withColumn("_birthday", birthday).withColumn("_display", display), rules, _account_claims())
    out = _account_rows(judged, max_id(t.users), pepper).withColumn(
        "register_date", F.when(F.col("accepted"), F.to_date(_at()))
    )
    acc = out.filter("accepted")
    consumer = F.struct(
        F.col("_display").alias("display_name"), F.col("_birthday").alias("birthday"), F.col("register_date").alias("register_date")
    )
    new_users = _user_table_rows(acc, consumer, _null_artist(), F.lit(False))
    result = out.select("request_id", "accepted", "user_id", "password_salt", "password_hash", "register_date")
    return WriteResult(result, _rejected(judged), {"users": t.users.unionByName(new_users)}, {"users": new_users})


def register_artists(t, parsed=None, status=None, pepper: str = PEPPER) -> WriteResult:
    """Bulk creation of artist accounts by administrators (POST /artist)."""
    rules, names, mails = _account_fields(t)
    reqs = _with_account(_requests(t, "POST /artist", parsed, status), names, mails)
    stage = R.string(_v(), "stage_name")
    publisher = R.integer(_v(), "publisher")
    pubs = _flag(t.publishers.select(F.col("id").alias("_publisher")), "_pub_ok")
    reqs = reqs.withColumn("_stage", stage).withColumn("_publisher", publisher).join(pubs, "_publisher", "left")
    rules = [("role", F.col("is_admin")), ("banned", _not_banned())] + rules[:4] + [
        ("stage_name", R.text_ok(stage)),
        ("publisher", F.col("_pub_ok").isNotNull()),
    ] + rules[4:]
    judged = _settle(reqs, rules, _account_claims())
    out = _account_rows(judged, max_id(t.users), pepper)
    acc = out.filter("accepted")
    artist = F.struct(
        F.col("_stage").alias("stage_name"), F.col("_publisher").alias("publishers_id"), F.col("actor_id").alias("administrators_users_id")
    )
    new_users = _user_table_rows(acc, _null_consumer(), artist, F.lit(False))
    result = out.select("request_id", "accepted", "user_id", "password_salt", "password_hash")
    return WriteResult(result, _rejected(judged), {"users": t.users.unionByName(new_users)}, {"users": new_users})


def register_admins(t, signups: DataFrame, pepper: str = PEPPER) -> WriteResult:
    """Bulk creation of administrator accounts.

    ``signups`` holds request_id, requested_at, username, password and email; the
    account rules and uniqueness are those of every registration.
    """
    body = F.to_variant_object(F.struct("username", "password", "email"))
    reqs = signups.withColumn("body_v", body)
    rules, names, mails = _account_fields(t)
    judged = _settle(_with_account(reqs, names, mails), rules, _account_claims())
    out = _account_rows(judged, max_id(t.users), pepper)
    acc = out.filter("accepted")
    new_users = _user_table_rows(acc, _null_consumer(), _null_artist(), F.lit(True))
    result = out.select("request_id", "accepted", "user_id", "password_salt", "password_hash")
    return WriteResult(result, _rejected(judged), {"users": t.users.unionByName(new_users)}, {"users": new_users})


def add_publishers(t, parsed=None, status=None) -> WriteResult:
    """Bulk-add record labels requested by administrators (POST /publisher)."""
    reqs = _requests(t, "POST /publisher", parsed, status)
    name, email = R.string(_v(), "name"), R.string(_v(), "email")
    stored = _flag(t.publishers.select(F.col("email").alias("_email")), "_taken")
    reqs = reqs.withColumn("_name", name).withColumn("_email", email).join(stored, "_email", "left")
    rules = [
        ("role", F.col("is_admin")),
        ("banned", _not_banned()),
        ("body", F.col("body_v").isNotNull()),
        ("name", R.text_ok(name)),
        ("email", R.text_ok(email) & R.email_ok(email)),
        ("email_taken", F.col("_taken").isNull()),
    ]
    judged = _settle(reqs, rules, F.array(F.col("_email")))
    out = _with_new_ids(judged, max_id(t.publishers), "publisher_id")
    new = out.filter("accepted").select(F.col("publisher_id").alias("id"), F.col("_name").alias("name"), F.col("_email").alias("email"))
    return WriteResult(
        out.select("request_id", "accepted", "publisher_id"),
        _rejected(judged),
        {"publishers": t.publishers.unionByName(new)},
        {"publishers": new},
    )


def issue_cards(t, parsed=None, status=None) -> WriteResult:
    """Bulk-issue prepaid cards (POST /card): unique 16-digit numbers, credit 15, 25
    or 50 (JSON integer or its decimal text), valid one year from the request date."""
    reqs = _requests(t, "POST /card", parsed, status)
    number = R.string(_v(), "number")
    credit = F.coalesce(R.integer(_v(), "credit"), F.when(R.string(_v(), "credit").isin("15", "25", "50"), R.string(_v(), "credit").cast("bigint")))
    stored = _flag(t.prepaid_cards.select(F.col("number").alias("_number")), "_taken")
    reqs = reqs.withColumn("_number", number).withColumn("_credit", credit).join(stored, "_number", "left")
    rules = [
        ("role", F.col("is_admin")),
        ("banned", _not_banned()),
        ("body", F.col("body_v").isNotNull()),
        ("number", R.digits(number, 16)),
        ("credit", F.coalesce(F.col("_credit").isin(15, 25, 50), F.lit(False))),
        ("number_taken", F.col("_taken").isNull()),
    ]
    judged = _settle(reqs, rules, F.array(F.col("_number")))
    out = _with_new_ids(judged, max_id(t.prepaid_cards), "card_id").select(
        "request_id",
        "accepted",
        F.when(F.col("accepted"), F.col("_number")).alias("number"),
        F.when(F.col("accepted"), F.col("_credit").cast("decimal(12,2)")).alias("credit"),
        F.when(F.col("accepted"), F.add_months(F.to_date(_at()), 12)).alias("expiration"),
        "card_id",
        "actor_id",
    )
    new = out.filter("accepted").select(
        F.col("card_id").alias("id"), "number", "credit", "expiration", F.col("actor_id").alias("administrators_users_id")
    )
    return WriteResult(
        out.drop("actor_id"), _rejected(judged), {"prepaid_cards": t.prepaid_cards.unionByName(new)}, {"prepaid_cards": new}
    )


# ---------------------------------------------------------------- songs and albums


def song_rules(ismn, title, genre, duration, release, explicit, collabs, prefix: str) -> list[tuple[str, F.Column]]:
    """Field rules of one song; ``collabs`` is array<bigint> or NULL when mistyped."""
    return [
        (f"{prefix}ismn", R.digits(ismn, 13)),
        (f"{prefix}title", R.text_ok(title)),
        (f"{prefix}genre", R.text_ok(genre)),
        (f"{prefix}duration", F.coalesce(duration.between(1, 3600), F.lit(False))),
        (f"{prefix}release_date", release.isNotNull() & R.date_not_after(release, _at())),
        (f"{prefix}explicit", explicit.isNotNull()),
        (f"{prefix}collaborator_list", R.list_ok(collabs, 0, 10, distinct=True)),
    ]


def _collaborators_ok(items: DataFrame, key: list[str], t) -> DataFrame:
    """key + _collab_ok: every listed collaborator is an artist other than the caller."""
    artists = t.users.filter(F.col("artist").isNotNull()).select(F.col("id").alias("_cid"), F.lit(True).alias("_is_artist"))
    exploded = items.select(*key, "actor_id", F.explode("_collabs").alias("_cid"))
    bad = (
        exploded.join(artists, "_cid", "left")
        .filter(F.col("_is_artist").isNull() | (F.col("_cid") == F.col("actor_id")))
        .select(*key)
        .distinct()
        .withColumn("_collab_bad", F.lit(True))
    )
    return items.join(bad, key, "left").withColumn("_collab_ok", F.col("_collab_bad").isNull()).drop("_collab_bad")


def _song_claims(ismn: F.Column, title: F.Column) -> F.Column:
    return F.array(F.concat(F.lit("i:"), ismn), F.concat(F.lit("t:"), F.col("actor_id").cast("string"), F.lit(":"), title))


def _stored_song_flags(t) -> tuple[DataFrame, DataFrame]:
    ismns = _flag(t.songs.select(F.col("ismn").alias("_ismn")), "_ismn_taken")
    titles = _flag(
        t.songs.select(F.col("artists_users_id").alias("actor_id"), F.col("title").alias("_title")), "_title_taken"
    )
    return ismns, titles


def add_songs(t, parsed=None, status=None) -> WriteResult:
    """Bulk-add songs uploaded by artists (POST /song), with their collaborators."""
    reqs = _requests(t, "POST /song", parsed, status)
    reqs = reqs.select(
        "*",
        R.string(_v(), "ismn").alias("_ismn"),
        R.string(_v(), "title").alias("_title"),
        R.string(_v(), "genre").alias("_genre"),
        R.integer(_v(), "duration").alias("_duration"),
        R.parse_date(R.string(_v(), "release_date")).alias("_release"),
        R.boolean(_v(), "explicit").alias("_explicit"),
        R.int_array(_v(), "collaborator_list").alias("_collabs"),
    )
    ismns, titles = _stored_song_flags(t)
    reqs = _collaborators_ok(reqs.join(ismns, "_ismn", "left").join(titles, ["actor_id", "_title"], "left"), ["request_id"], t)
    rules = [
        ("role", F.col("is_artist")),
        ("banned", _not_banned()),
        ("body", F.col("body_v").isNotNull()),
        *song_rules(F.col("_ismn"), F.col("_title"), F.col("_genre"), F.col("_duration"), F.col("_release"), F.col("_explicit"), F.col("_collabs"), ""),
        ("collaborators", F.col("_collab_ok")),
        ("ismn_taken", F.col("_ismn_taken").isNull()),
        ("title_taken", F.col("_title_taken").isNull()),
    ]
    judged = _settle(reqs, rules, _song_claims(F.col("_ismn"), F.col("_title")))
    out = _with_new_ids(judged, max_id(t.songs), "song_id")
    acc = out.filter("accepted")
    new_songs = acc.select(
        F.col("song_id").alias("id"),
        F.col("_ismn").alias("ismn"),
        F.col("_title").alias("title"),
        F.col("_genre").alias("genre"),
        F.col("_duration").cast("smallint").alias("duration"),
        F.col("_release").alias("release_date"),
        F.col("_explicit").alias("explicit"),
        F.col("actor_id").alias("artists_users_id"),
        F.col("publishers_id"),
        F.col("_collabs").alias("collaborator_ids"),
    )
    collaborations = acc.select(F.col("song_id").alias("songs_id"), F.explode("_collabs").alias("artists_users_id"))
    return WriteResult(
        out.select("request_id", "accepted", "song_id"),
        _rejected(judged),
        {"songs": t.songs.unionByName(new_songs)},
        {"songs": new_songs, "collaborations": collaborations},
    )


def add_albums(t, parsed=None, status=None) -> WriteResult:
    """Bulk-create albums (POST /album) from the caller's existing songs followed by
    new songs, each new song checked by the song rules; tracks keep list order."""
    reqs = _requests(t, "POST /album", parsed, status)
    reqs = reqs.select(
        "*",
        R.string(_v(), "title").alias("_title"),
        R.parse_date(R.string(_v(), "release_date")).alias("_release"),
        R.int_array(_v(), "existing_song_list").alias("_existing"),
        R.array_items(_v(), "new_song_list").alias("_new_items"),
    )
    # New songs, one row per (request, position); each must be a 7-element array.
    items = reqs.filter(F.col("_new_items").isNotNull()).select(
        "request_id", "actor_id", "requested_at", F.posexplode("_new_items").alias("_pos", "_item")
    )
    parts = F.try_variant_get(F.col("_item"), "$", "array<variant>")

    def el(i: int) -> F.Column:
        return F.get(parts, i)

    items = items.select(
        "request_id",
        "actor_id",
        "requested_at",
        "_pos",
        F.coalesce(F.size(parts) == 7, F.lit(False)).alias("_shape_ok"),
        R.vstring(el(0)).alias("_ismn"),
        R.vstring(el(1)).alias("_title"),
        R.vstring(el(2)).alias("_genre"),
        R.vinteger(el(3)).alias("_duration"),
        R.parse_date(R.vstring(el(4))).alias("_release"),
        R.vboolean(el(5)).alias("_explicit"),
        R.vint_array(el(6)).alias("_collabs"),
    )
    ismns, titles = _stored_song_flags(t)
    items = _collaborators_ok(
        items.join(ismns, "_ismn", "left").join(titles, ["actor_id", "_title"], "left"), ["request_id", "_pos"], t
    )
    item_rules = [("new_song_shape", F.col("_shape_ok"))] + song_rules(
        F.col("_ismn"), F.col("_title"), F.col("_genre"), F.col("_duration"), F.col("_release"), F.col("_explicit"), F.col("_collabs"), "new_song_"
    ) + [
        ("new_song_collaborators", F.col("_collab_ok")),
        ("new_song_ismn_taken", F.col("_ismn_taken").isNull()),
        ("new_song_title_taken", F.col("_title_taken").isNull()),
    ]
    items = items.withColumn("_item_reason", R.first_failure(item_rules))
    per_req = items.groupBy("request_id").agg(
        F.min(F.struct(F.col("_item_reason").isNull().alias("ok"), F.col("_pos"), F.col("_item_reason"))).alias("_first_bad"),
        F.count(F.lit(1)).alias("_n_new"),
        F.count_distinct("_ismn").alias("_n_ismn"),
        F.count_distinct("_title").alias("_n_titles"),
        F.collect_set(F.concat(F.lit("i:"), F.col("_ismn"))).alias("_ismn_claims"),
        F.collect_set(F.concat(F.lit("t:"), F.col("actor_id").cast("string"), F.lit(":"), F.col("_title"))).alias("_title_claims"),
    )
    # Existing songs: each must be the caller's own.
    own = t.songs.select(F.col("id").alias("_sid"), F.col("artists_users_id").alias("_owner"))
    existing = reqs.filter(F.col("_existing").isNotNull()).select("request_id", "actor_id", F.explode("_existing").alias("_sid"))
    foreign = (
        existing.join(own, "_sid", "left")
        .filter(F.col("_owner").isNull() | (F.col("_owner") != F.col("actor_id")))
        .select("request_id")
        .distinct()
        .withColumn("_foreign", F.lit(True))
    )
    stored_albums = _flag(t.albums.select(F.col("artists_users_id").alias("actor_id"), F.col("title").alias("_title")), "_album_taken")
    reqs = reqs.join(per_req, "request_id", "left").join(foreign, "request_id", "left").join(stored_albums, ["actor_id", "_title"], "left")
    n_new = F.coalesce(F.col("_n_new"), F.lit(0))
    tracks = F.size("_existing") + n_new
    rules = [
        ("role", F.col("is_artist")),
        ("banned", _not_banned()),
        ("body", F.col("body_v").isNotNull()),
        ("title", R.text_ok(F.col("_title"))),
        ("release_date", F.col("_release").isNotNull() & R.date_not_after(F.col("_release"), _at())),
        ("existing_song_list", R.list_ok(F.col("_existing"), 0, 10_000, distinct=True)),
        ("existing_song_owner", F.col("_foreign").isNull()),
        ("new_song_list", F.col("_new_items").isNotNull()),
        ("new_song", F.coalesce(F.col("_first_bad.ok"), F.lit(True))),
        ("new_song_ismn_repeated", F.coalesce(F.col("_n_ismn") == F.col("_n_new"), F.lit(True))),
        ("new_song_title_repeated", F.coalesce(F.col("_n_titles") == F.col("_n_new"), F.lit(True))),
        ("tracks", F.coalesce(tracks.between(2, 10_000), F.lit(False))),
        ("album_taken", F.col("_album_taken").isNull()),
    ]
    claims = F.concat(
        F.array(F.concat(F.lit("a:"), F.col("actor_id").cast("string"), F.lit(":"), F.col("_title"))),
        F.coalesce(F.col("_ismn_claims"), F.array().cast("array<string>")),
        F.coalesce(F.col("_title_claims"), F.array().cast("array<string>")),
    )
    judged = _settle(reqs, rules, claims).withColumn(
        "reason", F.when(F.col("reason") == "new_song", F.col("_first_bad._item_reason")).otherwise(F.col("reason"))
    )
    out = _with_new_ids(judged, max_id(t.albums), "album_id").withColumn("tracks", F.when(F.col("accepted"), tracks.cast("int")))
    acc_ids = out.filter("accepted").select("request_id", "album_id", "requested_at", "actor_id", "publishers_id", "_title", "_existing")
    new_items = items.join(acc_ids.select("request_id", "publishers_id"), "request_id")
    new_songs_ids = assign_ids(new_items.select("request_id", "_pos", "requested_at").withColumn("_tie", F.struct("request_id", "_pos")), max_id(t.songs), "song_id", tie_col="_tie")
    new_items = new_items.join(new_songs_ids.select("request_id", "_pos", "song_id"), ["request_id", "_pos"])
    new_songs = new_items.select(
        F.col("song_id").alias("id"),
        F.col("_ismn").alias("ismn"),
        F.col("_title").alias("title"),
        F.col("_genre").alias("genre"),
        F.col("_duration").cast("smallint").alias("duration"),
        F.col("_release").alias("release_date"),
        F.col("_explicit").alias("explicit"),
        F.col("actor_id").alias("artists_users_id"),
        "publishers_id",
        F.col("_collabs").alias("collaborator_ids"),
    )
    new_list = new_items.groupBy("request_id").agg(F.array_sort(F.collect_list(F.struct("_pos", "song_id"))).alias("_ns"))
    albums = acc_ids.join(new_list, "request_id", "left").select(
        F.col("album_id").alias("id"),
        F.col("_title").alias("title"),
        F.col("actor_id").alias("artists_users_id"),
        F.concat(F.col("_existing"), F.coalesce(F.transform("_ns", lambda x: x["song_id"]), F.array().cast("array<bigint>"))).alias("song_ids"),
    )
    collaborations = new_items.select(F.col("song_id").alias("songs_id"), F.explode("_collabs").alias("artists_users_id"))
    return WriteResult(
        out.select("request_id", "accepted", "tracks", "album_id"),
        _rejected(judged),
        {"albums": t.albums.unionByName(albums), "songs": t.songs.unionByName(new_songs)},
        {"albums": albums, "songs": new_songs, "collaborations": collaborations},
    )


# ---------------------------------------------------------------- playlists


def add_playlists(t, parsed=None, status=None) -> WriteResult:
    """Bulk-create playlists requested by premium listeners (POST /playlist)."""
    reqs = _requests(t, "POST /playlist", parsed, status)
    reqs = reqs.select(
        "*",
        R.string(_v(), "name").alias("_name"),
        R.boolean(_v(), "private").alias("_private"),
        R.int_array(_v(), "song_list").alias("_songs"),
    )
    songs = t.songs.select(F.col("id").alias("_sid"), F.lit(True).alias("_known"))
    unknown = (
        reqs.filter(F.col("_songs").isNotNull())
        .select("request_id", F.explode("_songs").alias("_sid"))
        .join(songs, "_sid", "left")
        .filter(F.col("_known").isNull())
        .select("request_id")
        .distinct()
        .withColumn("_unknown", F.lit(True))
    )
    stored = _flag(t.playlists.select(F.col("consumers_users_id").alias("actor_id"), F.col("name").alias("_name")), "_taken")
    reqs = reqs.join(unknown, "request_id", "left").join(stored, ["actor_id", "_name"], "left")
    rules = [
        ("role", F.col("is_consumer")),
        ("banned", _not_banned()),
        ("premium", premium_at(_at())),
        ("body", F.col("body_v").isNotNull()),
        ("name", R.text_ok(F.col("_name"))),
        ("private", F.col("_private").isNotNull()),
        ("song_list", R.list_ok(F.col("_songs"), 1, 10_000)),
        ("song_repeated", R.list_ok(F.col("_songs"), 1, 10_000, distinct=True)),
        ("unknown_song", F.col("_unknown").isNull()),
        ("name_taken", F.col("_taken").isNull()),
    ]
    claims = F.array(F.concat(F.col("actor_id").cast("string"), F.lit(":"), F.col("_name")))
    judged = _settle(reqs, rules, claims)
    out = _with_new_ids(judged, max_id(t.playlists), "playlist_id").withColumn(
        "tracks", F.when(F.col("accepted"), F.size("_songs"))
    )
    new = out.filter("accepted").select(
        F.col("playlist_id").alias("id"),
        F.col("_name").alias("name"),
        F.col("_private").alias("private"),
        F.col("actor_id").alias("consumers_users_id"),
        F.col("_songs").alias("song_ids"),
    )
    return WriteResult(
        out.select("request_id", "accepted", "tracks", "playlist_id"),
        _rejected(judged),
        {"playlists": t.playlists.unionByName(new)},
        {"playlists": new},
    )


def delete_playlists(t, parsed=None, status=None) -> WriteResult:
    """Apply playlist deletions by their owners (DELETE /playlist/<id>); a private
    playlist only while its owner is premium.  Track lists go with the playlist."""
    reqs = _requests(t, "DELETE /playlist/<>", parsed, status).withColumn("playlist_id", R.path_number(F.col("arg1")))
    lists = t.playlists.select(F.col("id").alias("playlist_id"), F.col("consumers_users_id").alias("_owner"), F.col("private").alias("_private"))
    reqs = reqs.join(lists, "playlist_id", "left")
    rules = [
        ("unknown_playlist", F.col("_owner").isNotNull()),
        ("not_owner", F.coalesce(F.col("_owner") == F.col("actor_id"), F.lit(False))),
        ("role", F.col("is_consumer")),
        ("banned", _not_banned()),
        ("premium", ~F.coalesce(F.col("_private"), F.lit(False)) | premium_at(_at())),
    ]
    judged = _settle(reqs, rules, F.array(F.col("playlist_id").cast("string")))
    gone = judged.filter("accepted").select(F.col("playlist_id").alias("id"))
    return WriteResult(
        judged.select("request_id", "playlist_id", "accepted"),
        _rejected(judged),
        {"playlists": t.playlists.join(gone, "id", "left_anti")},
    )


# ---------------------------------------------------------------- plays


def record_plays(t, parsed=None, status=None) -> WriteResult:
    """Turn play requests (PUT /<song_id>) into new play rows with fresh stream ids."""
    p = parsed if parsed is not None else parse_requests(t.requests)
    plays = p.filter(
        (F.col("method") == "PUT") & F.col("path").rlike("^/api/[^/]+$") & (F.col("path") != "/api/user")
    ).withColumn("arg1", F.regexp_extract(F.col("path"), "^/api/([^/]+)$", 1))
    reqs = with_caller(plays, t, status).withColumn("song_id", R.path_number(F.col("arg1")))
    songs = t.songs.select(F.col("id").alias("song_id"), F.lit(True).alias("_known"))
    reqs = reqs.join(songs, "song_id", "left")
    rules = [
        ("role", F.col("is_consumer")),
        ("banned", _not_banned()),
        ("bad_id", R.path_id(F.col("arg1")).isNotNull()),
        ("unknown_song", F.col("_known").isNotNull()),
    ]
    judged = _settle(reqs, rules)
    out = _with_new_ids(judged, max_id(t.streams), "stream_id").select(
        "request_id",
        F.col("actor_id").alias("consumer_id"),
        "song_id",
        "accepted",
        F.when(F.col("accepted"), _at()).alias("stream_time"),
        "stream_id",
    )
    new = out.filter("accepted").select(
        F.col("stream_id").alias("id"),
        "stream_time",
        F.col("song_id").alias("songs_id"),
        F.col("consumer_id").alias("consumers_users_id"),
        F.col("stream_time").alias("received_at"),
    )
    return WriteResult(out, _rejected(judged), {"streams": t.streams.unionByName(new)}, {"streams": new})


# ---------------------------------------------------------------- comments


def add_comments(t, parsed=None, status=None) -> WriteResult:
    """Bulk-add top-level comments on existing songs (POST /comment/<song_id>)."""
    reqs = _requests(t, "POST /comment/<>", parsed, status).withColumn("song_id", R.path_number(F.col("arg1")))
    songs = t.songs.select(F.col("id").alias("song_id"), F.lit(True).alias("_known"))
    reqs = reqs.join(songs, "song_id", "left").withColumn("_content", R.string(_v(), "content"))
    rules = [
        ("role", F.col("is_consumer")),
        ("banned", _not_banned()),
        ("unknown_song", F.col("_known").isNotNull()),
        ("body", F.col("body_v").isNotNull()),
        ("content", R.text_ok(F.col("_content"))),
    ]
    judged = _settle(reqs, rules)
    out = _with_new_ids(judged, max_id(t.comments), "comment_id")
    new = out.filter("accepted").select(
        F.col("comment_id").alias("id"),
        F.col("_content").alias("content"),
        F.col("requested_at").alias("post_time"),
        F.lit(None).cast("bigint").alias("comments_id"),
        F.col("song_id").alias("songs_id"),
        F.col("actor_id").alias("consumers_users_id"),
    )
    return WriteResult(
        out.select("request_id", "song_id", "accepted", "comment_id"),
        _rejected(judged),
        {"comments": t.comments.unionByName(new)},
        {"comments": new},
    )


def add_replies(t, parsed=None, status=None) -> WriteResult:
    """Bulk-add replies to stored comments (POST /comment/<song_id>/<parent_id>)."""
    reqs = (
        _requests(t, "POST /comment/<>/<>", parsed, status)
        .withColumn("song_id", R.path_number(F.col("arg1")))
        .withColumn("parent_id", R.path_number(F.col("arg2")))
    )
    songs = t.songs.select(F.col("id").alias("song_id"), F.lit(True).alias("_known"))
    parents = t.comments.select(F.col("id").alias("parent_id"), F.lit(True).alias("_parent"))
    reqs = reqs.join(songs, "song_id", "left").join(parents, "parent_id", "left").withColumn("_content", R.string(_v(), "content"))
    rules = [
        ("role", F.col("is_consumer")),
        ("banned", _not_banned()),
        ("bad_id", F.col("song_id").isNotNull() & F.col("parent_id").isNotNull()),
        ("unknown_song", F.col("_known").isNotNull()),
        ("unknown_parent", F.col("_parent").isNotNull()),
        ("body", F.col("body_v").isNotNull()),
        ("content", R.text_ok(F.col("_content"))),
    ]
    judged = _settle(reqs, rules)
    out = _with_new_ids(judged, max_id(t.comments), "comment_id")
    new = out.filter("accepted").select(
        F.col("comment_id").alias("id"),
        F.col("_content").alias("content"),
        F.col("requested_at").alias("post_time"),
        F.col("parent_id").alias("comments_id"),
        F.col("song_id").alias("songs_id"),
        F.col("actor_id").alias("consumers_users_id"),
    )
    return WriteResult(
        out.select("request_id", "song_id", "parent_id", "accepted", "comment_id"),
        _rejected(judged),
        {"comments": t.comments.unionByName(new)},
        {"comments": new},
    )


def delete_comment_threads(t, parsed=None, status=None) -> WriteResult:
    """Apply comment deletions (DELETE /comment/<id>): each removes the comment and
    every reply below it, whoever wrote them.

    A request is accepted exactly when it is the earliest valid request at or above
    its comment: whatever could have removed the comment before it is itself at or
    above it.  So one climb over the parent ids, carrying the earliest request, gives
    both the accepted requests and the request that deletes each comment.
    """
    reqs = _requests(t, "DELETE /comment/<>", parsed, status).withColumn("comment_id", R.path_number(F.col("arg1")))
    stored = t.comments.select(F.col("id").alias("comment_id"), F.col("consumers_users_id").alias("_author"))
    reqs = reqs.join(stored, "comment_id", "left")
    rules = [
        ("unknown_comment", F.col("_author").isNotNull()),
        ("banned", _not_banned()),
        ("not_allowed", F.col("is_admin") | (F.col("is_consumer") & F.coalesce(F.col("_author") == F.col("actor_id"), F.lit(False)))),
    ]
    judged = reqs.withColumn("reason", R.first_failure(rules))
    cands = judged.filter(F.col("reason").isNull()).select("request_id", "comment_id", F.struct("requested_at", "request_id").alias("ord"))
    edges = t.comments.select("id", F.col("comments_id").alias("parent"))
    labels = cands.groupBy(F.col("comment_id").alias("id")).agg(F.min("ord").alias("first"))
    first = climb(edges.join(labels, "id", "left"), "first").filter(F.col("best").isNotNull())
    deleted = cut(first.select(F.col("best.request_id").alias("request_id"), F.col("id").alias("comment_id")), "deleted")
    accepted = cands.join(deleted, ["request_id", "comment_id"], "left_semi")
    won = accepted.select("request_id", F.lit(True).alias("_won"))
    final = judged.join(won, "request_id", "left").withColumn(
        "reason", F.when(F.col("reason").isNull() & F.col("_won").isNull(), F.lit("already_deleted")).otherwise(F.col("reason"))
    ).withColumn("accepted", F.col("reason").isNull())
    return WriteResult(
        deleted,
        _rejected(final),
        {"comments": t.comments.join(deleted.select(F.col("comment_id").alias("id")), "id", "left_anti")},
    )


# ---------------------------------------------------------------- bans


def apply_bans(t, parsed=None, status=None) -> WriteResult:
    """Apply administrators' ban requests (POST /ban): timed or permanent bans on
    users who are neither administrators nor banned at request time.

    Bans accepted earlier in the batch also count.  Rounds settle this: the
    earliest pending request per target is accepted, and later pending requests
    for that target that fall inside an accepted ban are rejected.
    """
    reqs = _requests(t, "POST /ban", parsed, status)
    has_all = R.has(_v(), "user_id") & R.has(_v(), "reason") & R.has(_v(), "end_time")
    end_text = R.string(_v(), "end_time")
    end_ts = R.parse_datetime(end_text)
    reqs = reqs.select(
        "*",
        R.integer(_v(), "user_id").alias("user_id"),
        R.string(_v(), "reason").alias("_reason"),
        R.is_null_value(_v(), "end_time").alias("_permanent"),
        end_ts.alias("_end"),
    )
    st = account_status(t).select(
        F.col("user_id"), F.col("is_admin").alias("_target_admin"), F.col("banned_until").alias("_target_until"), F.lit(True).alias("_exists")
    )
    reqs = reqs.join(st, "user_id", "left")
    rules = [
        ("role", F.col("is_admin")),
        ("banned", _not_banned()),
        ("body", F.col("body_v").isNotNull() & has_all),
        ("user_id", F.col("user_id").isNotNull() & F.col("_exists").isNotNull()),
        ("target_admin", ~F.coalesce(F.col("_target_admin"), F.lit(False))),
        ("already_banned", ~banned_at(_at(), "_target_until")),
        ("reason", R.text_ok(F.col("_reason"))),
        ("end_time", F.col("_permanent") | F.coalesce(F.col("_end") > _at(), F.lit(False))),
    ]
    judged = reqs.withColumn("reason", R.first_failure(rules))
    until = F.when(F.col("_permanent"), far_future()).otherwise(F.col("_end"))
    pending = judged.filter(F.col("reason").isNull()).select("request_id", "user_id", "requested_at", F.struct("requested_at", "request_id").alias("ord"), until.alias("_until"))
    accepted = pending.filter(F.lit(False))
    while not pending.isEmpty():  # each round accepts the earliest request for every target left
        first = pending.groupBy("user_id").agg(F.min("ord").alias("_m"))
        winners = pending.join(first, "user_id").filter(F.col("ord") == F.col("_m")).drop("_m").transform(lambda d: cut(d, "rounds"))
        horizon = winners.groupBy("user_id").agg(F.max("_until").alias("_h"))
        rest = pending.join(winners.select("request_id"), "request_id", "left_anti").join(horizon, "user_id", "left")
        pending = rest.filter(~F.coalesce(F.col("requested_at") < F.col("_h"), F.lit(False))).drop("_h").transform(lambda d: cut(d, "rounds"))
        accepted = accepted.unionByName(winners)
    won = accepted.select("request_id", F.lit(True).alias("_won"))
    final = judged.join(won, "request_id", "left").withColumn(
        "reason", F.when(F.col("reason").isNull() & F.col("_won").isNull(), F.lit("already_banned")).otherwise(F.col("reason"))
    ).withColumn("accepted", F.col("reason").isNull())
    out = _with_new_ids(final, max_id(t.bans), "ban_id")
    result = out.select("request_id", "user_id", "accepted", F.when(F.col("accepted"), F.col("_end")).alias("end_time"), "ban_id")
    new = out.filter("accepted").select(
        F.col("ban_id").alias("id"),
        F.col("_reason").alias("reason"),
        F.col("requested_at").alias("start_time"),
        F.col("_end").alias("end_time"),
        F.lit(False).alias("manual_unban"),
        F.col("user_id").alias("users_id"),
        F.col("actor_id").alias("administrators_users_id"),
    )
    return WriteResult(result, _rejected(final), {"bans": t.bans.unionByName(new)}, {"bans": new})


def apply_unbans(t, parsed=None, status=None) -> WriteResult:
    """Apply unban requests (PUT /unban/<user_id>): end every ban of the user active at
    request time and mark it as a manual unban; rows are kept.

    Once a request ends a user's active bans at time t they end at t, so later
    requests for that user find none: only the user's earliest applying request
    ends anything, and it ends the bans still active at its time.
    """
    reqs = _requests(t, "PUT /unban/<>", parsed, status).withColumn("user_id", R.path_number(F.col("arg1")))
    users = t.users.select(F.col("id").alias("user_id"), F.lit(True).alias("_exists"))
    reqs = reqs.join(users, "user_id", "left")
    rules = [
        ("role", F.col("is_admin")),
        ("banned", _not_banned()),
        ("unknown_user", F.col("_exists").isNotNull()),
    ]
    judged = _settle(reqs, rules).withColumnRenamed("accepted", "applied")
    first = (
        judged.filter("applied")
        .groupBy("user_id")
        .agg(F.min(F.struct("requested_at", "request_id")).alias("_first"))
        .select(F.col("user_id").alias("users_id"), F.col("_first.requested_at").alias("_t"), F.col("_first.request_id").alias("_rid"))
    )
    bans = t.bans.join(first, "users_id", "left")
    ends = F.col("_t").isNotNull() & F.coalesce(F.col("end_time") > F.col("_t"), F.col("end_time").isNull())
    ended = bans.filter(ends)
    counts = ended.groupBy(F.col("_rid").alias("request_id")).agg(F.count(F.lit(1)).cast("int").alias("bans_ended"))
    new_bans = bans.select(
        "id",
        "reason",
        "start_time",
        F.when(ends, F.col("_t")).otherwise(F.col("end_time")).alias("end_time"),
        F.when(ends, F.lit(True)).otherwise(F.col("manual_unban")).alias("manual_unban"),
        "users_id",
        "administrators_users_id",
    )
    result = judged.join(counts, "request_id", "left").select(
        "request_id", "user_id", "applied", F.coalesce("bans_ended", F.lit(0)).alias("bans_ended")
    )
    rejected = judged.filter(~F.col("applied")).select("request_id", "reason")
    return WriteResult(result, rejected, {"bans": new_bans})
