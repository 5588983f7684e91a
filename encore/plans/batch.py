"""The whole log of write requests applied in order against all tables, as the service would one by one."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions import rules as R
from encore.functions.batch import WriteResult, assign_ids, max_id
from encore.functions.facts import USE, fact, refusals, use
from encore.functions.status import far_future, grace
from encore.functions.trees import climb
from encore.operators.ingest import account_salt
from encore.operators.logins import PEPPER, password_hash
from encore.operators.purchases import settle_subscriptions
from encore.operators.validation import validate_request_fields
from encore.session import cut
from encore.sources.requests import parse_requests
from encore.sources.tables import SCHEMAS

PLAYLIST_ROUTES = ("POST /playlist", "DELETE /playlist/<>")
#: Routes that add rows to a table, which get its next ids in the order of the log.
ADDS = {
    "publishers": ("POST /publisher",),
    "users": ("POST /consumer", "POST /artist"),
    "songs": ("POST /song", "POST /album"),
    "albums": ("POST /album",),
    "playlists": ("POST /playlist",),
    "prepaid_cards": ("POST /card",),
    "comments": ("POST /comment/<>", "POST /comment/<>/<>"),
    "bans": ("POST /ban",),
    "streams": ("PUT /<>",),
}
ROUTES = sorted({r for routes in ADDS.values() for r in routes} | {"POST /subscription", "DELETE /playlist/<>", "DELETE /comment/<>", "PUT /unban/<>"})
#: Facts that come with the id of a row which the log adds.
BORN = "request_id long, requested_at timestamp_ntz, route string, rule string, fact string, held boolean, until timestamp_ntz"


def _text(key: str) -> Column:
    return R.string(F.col("body_v"), key)


def _tracks() -> Column:
    """The songs that a request brings: the song itself, or an album's new tracks, as structs in order."""

    def track(ismn, title, genre, duration, release, explicit, collaborators) -> Column:
        return F.struct(
            ismn.alias("ismn"), title.alias("title"), genre.alias("genre"), duration.cast("smallint").alias("duration"),
            R.parse_date(release).alias("release_date"), explicit.alias("explicit"), collaborators.alias("collaborator_ids"),
        )

    def listed(item: Column) -> Column:
        x = [F.get(F.try_variant_get(item, "$", "array<variant>"), i) for i in range(7)]
        return track(R.vstring(x[0]), R.vstring(x[1]), R.vstring(x[2]), R.vinteger(x[3]), R.vstring(x[4]), R.vboolean(x[5]), R.vint_array(x[6]))

    v = F.col("body_v")
    single = track(
        _text("ismn"), _text("title"), _text("genre"), R.integer(v, "duration"), _text("release_date"),
        R.boolean(v, "explicit"), R.int_array(v, "collaborator_list"),
    )
    return F.when(F.col("route") == "POST /song", F.array(single)).when(
        F.col("route") == "POST /album", F.transform(R.array_items(v, "new_song_list"), listed)
    )


def _uses() -> Column:
    """What facts a request needs and changes, by its route."""
    me, at, always = F.col("actor_id"), F.col("requested_at"), far_future()
    first, second = F.col("id1"), F.col("id2")
    target = R.integer(F.col("body_v"), "user_id")
    none = F.array().cast(f"array<{USE}>")

    def caller(*roles: str) -> list[Column]:
        return [*[use("0role", fact(r, me)) for r in roles], use("1banned", fact("banned", me), False)]

    def each(items: Column, rule: str, kind: str, *before: Column) -> Column:
        return F.coalesce(F.transform(items, lambda x: use(F.concat(F.lit(rule + " "), x.cast("string")), fact(kind, *before, x))), none)

    account = [use("5username_taken", fact("username", _text("username")), False, always), use("6email_taken", fact("email", _text("email")), False, always)]
    tracks = F.col("tracks")
    songs = F.flatten(
        F.transform(
            tracks,
            lambda s: F.array(use("6ismn_taken", fact("ismn", s["ismn"]), False, always), use("7title_taken", fact("title", me, s["title"]), False, always)),
        )
    )
    guests = F.flatten(F.transform(tracks, lambda s: s["collaborator_ids"]))
    repeated = (F.size(F.array_distinct(F.transform(tracks, lambda s: s["ismn"]))) < F.size(tracks)) | (
        F.size(F.array_distinct(F.transform(tracks, lambda s: s["title"]))) < F.size(tracks)
    )
    impossible = F.when(F.array_contains(guests, me) | repeated, F.array(use("5tracks", F.lit("never")))).otherwise(none)
    catalogue = F.concat(F.coalesce(songs, none), F.coalesce(impossible, none), each(guests, "4collaborators", "artist"))
    own_name = fact("playlist-name", me, F.coalesce(_text("name"), F.col("list_name")))
    banned_until = F.coalesce(R.parse_datetime(_text("end_time")), always)
    gates = F.coalesce(F.transform(F.array_remove("gates", F.when(F.col("route") == "DELETE /comment/<>", first).otherwise(0)), lambda g: use(F.concat(F.lit("5unknown_comment "), g.cast("string")), fact("comment", g))), none)
    routes = {
        "POST /publisher": F.array(*caller("admin"), use("5email_taken", fact("label-email", _text("email")), False, always)),
        "POST /consumer": F.array(*account),
        "POST /artist": F.array(*caller("admin"), use("4publisher", fact("publisher", R.integer(F.col("body_v"), "publisher"))), *account),
        "POST /song": F.concat(F.array(*caller("artist")), catalogue),
        "POST /album": F.concat(
            F.array(*caller("artist"), use("8album_taken", fact("album", me, _text("title")), False, always)),
            catalogue,
            each(R.int_array(F.col("body_v"), "existing_song_list"), "3existing_song_owner", "own-song", me),
        ),
        "POST /playlist": F.concat(
            F.array(*caller("consumer"), use("2premium", fact("premium", me)), use("5name_taken", own_name, False, always)),
            each(R.int_array(F.col("body_v"), "song_list"), "4unknown_song", "song"),
        ),
        "DELETE /playlist/<>": F.array(
            *caller("consumer"), use("3playlist", fact("playlist", first, me), True, at), use("4premium", fact("private", first), False),
            use("4premium", fact("premium", me)), use("5name", own_name, None, at),
        ),
        "POST /card": F.array(*caller("admin"), use("5number_taken", fact("card", _text("number")), False, always)),
        "POST /subscription": F.concat(F.array(*caller("consumer")), each(R.string_array(F.col("body_v"), "cards"), "4unknown_card", "card")),
        "POST /comment/<>": F.array(*caller("consumer"), use("4unknown_song", fact("song", first))),
        "POST /comment/<>/<>": F.concat(
            F.array(*caller("consumer"), use("4unknown_song", fact("song", first)), use("5unknown_parent", fact("comment", second))), gates
        ),
        "DELETE /comment/<>": F.concat(
            F.array(
                *caller("consumer", "admin"), use("4unknown_comment", fact("comment", first), True, at),
                use("6not_allowed", fact("admin", me)), use("6not_allowed", fact("author", first, me)),
            ),
            gates,
        ),
        "POST /ban": F.array(
            *caller("admin"), use("4user_id", fact("user", target)), use("5target_admin", fact("admin", target), False),
            use("6already_banned", fact("banned", target), False, banned_until),
        ),
        "PUT /unban/<>": F.array(*caller("admin"), use("4unknown_user", fact("user", first)), use("5bans", fact("banned", first), None, at)),
        "PUT /<>": F.array(*caller("consumer"), use("4unknown_song", fact("song", first))),
    }
    return F.coalesce(*[F.when(F.col("route") == route, uses) for route, uses in routes.items()])


def _facts(t) -> DataFrame:
    """The facts that rows of the tables stand for, with the request that added a row where there is a column ``request_id``."""
    forever = far_future()

    def of(df: DataFrame, until: Column, *names: Column) -> DataFrame:
        made = F.col("request_id") if "request_id" in df.columns else F.lit(None).cast("long")
        return df.select(made.alias("request_id"), F.explode(F.array_compact(F.array(*names))).alias("fact"), until.alias("until"))

    i, owner = F.col("id"), F.col("consumers_users_id")
    when = F.when
    frames = [
        of(
            t.users, forever, fact("user", i), fact("username", F.col("username")), fact("email", F.col("email")),
            when(F.col("consumer").isNotNull(), fact("consumer", i)), when(F.col("artist").isNotNull(), fact("artist", i)),
            when(F.col("administrator"), fact("admin", i)),
        ),
        of(t.publishers, forever, fact("publisher", i), fact("label-email", F.col("email"))),
        of(
            t.songs, forever, fact("song", i), fact("own-song", F.col("artists_users_id"), i), fact("ismn", F.col("ismn")),
            fact("title", F.col("artists_users_id"), F.col("title")),
        ),
        of(t.albums, forever, fact("album", F.col("artists_users_id"), F.col("title"))),
        of(t.playlists, forever, fact("playlist", i, owner), when(F.col("private"), fact("private", i)), fact("playlist-name", owner, F.col("name"))),
        of(t.prepaid_cards, forever, fact("card", F.col("number"))),
        of(t.comments, forever, fact("comment", i), fact("author", i, owner)),
        of(t.bans, F.coalesce("end_time", forever), fact("banned", F.col("users_id"))),
        of(t.subscriptions, F.col("end_time") + grace(), fact("premium", owner)),
    ]
    return reduce(DataFrame.unionByName, frames)


def _gates(log: DataFrame, comments: DataFrame) -> DataFrame:
    """For each comment that requests name: those at or above it that some request wants to delete."""
    edges = comments.select("id", F.col("comments_id").alias("parent"))
    wanted = cut(log.where("route = 'DELETE /comment/<>'").select(F.col("id1").alias("id")).distinct().join(edges, "id"), "gates")
    if wanted.isEmpty():
        return wanted.select("id", F.array("id").alias("gates")).limit(0)
    # a comment that may be deleted ends the climb, so each one finds the nearest such comment at or above it
    marked = wanted.select("id", F.lit(True).alias("gate"))
    nodes = edges.join(marked, "id", "left").select("id", F.when(F.col("gate").isNull(), F.col("parent")).alias("parent"))
    nearest = climb(nodes).select("id", F.col("root").alias("gate")).join(marked.select(F.col("id").alias("gate")), "gate", "left_semi")
    nearest = cut(nearest, "gates")
    above = wanted.join(nearest.withColumnRenamed("id", "parent"), "parent").select(F.col("id").alias("gate"), F.col("gate").alias("next"))
    named = log.select(F.explode(F.array("id1", "id2")).alias("id")).distinct()
    found = [cut(nearest.join(named, "id", "left_semi").select("id", "gate"), "gates")]
    while not found[-1].isEmpty():
        found.append(cut(found[-1].join(above, "gate").select("id", F.col("next").alias("gate")), "gates"))
    return reduce(DataFrame.unionByName, found).groupBy("id").agg(F.collect_set("gate").alias("gates"))


def _with_lookups(log: DataFrame, t) -> DataFrame:
    """The log with the name of the playlist that a request deletes, and the gates of the comment it names."""
    lists = t.playlists.select(F.col("id").alias("id1"), F.col("name").alias("list_name"))
    comment = F.when(F.col("route") == "POST /comment/<>/<>", F.col("id2")).when(F.col("route") == "DELETE /comment/<>", F.col("id1"))
    gates = _gates(log.where(F.col("route").contains("/comment/")), t.comments).withColumnRenamed("id", "named")
    deletes = log.where("route = 'DELETE /playlist/<>'").join(lists, "id1", "left").select("request_id", "list_name")
    return log.withColumn("named", comment).join(gates, "named", "left").join(deletes, "request_id", "left").drop("named")


def _new_cards(t, accepted: DataFrame) -> DataFrame:
    credit = F.coalesce(R.integer(F.col("body_v"), "credit"), _text("credit").try_cast("long"))
    return assign_ids(accepted.where("route = 'POST /card'"), max_id(t.prepaid_cards), "id").select(
        "request_id", "id", _text("number").alias("number"), credit.cast("decimal(12,2)").alias("credit"),
        F.add_months(F.to_date("requested_at"), 12).alias("expiration"), F.col("actor_id").alias("administrators_users_id"),
    )


def _additions(t, accepted: DataFrame, pepper: str) -> dict[str, DataFrame]:
    """The rows that accepted requests add to each table, with the ``request_id``."""

    def numbered(name: str) -> DataFrame:
        rows = accepted.where(F.col("route").isin(*ADDS[name]))
        if name != "songs":
            return assign_ids(rows, max_id(getattr(t, name)), "id")
        items = rows.select("request_id", "requested_at", "actor_id", F.posexplode("tracks").alias("place", "track"))
        items = items.withColumn("tie", F.struct("request_id", "place"))
        return assign_ids(items, max_id(t.songs), "id", tie_col="tie")

    v, me, at = F.col("body_v"), F.col("actor_id"), F.col("requested_at")
    listener = F.when(
        F.col("route") == "POST /consumer",
        F.struct(_text("display_name").alias("display_name"), R.parse_date(_text("birthday")).alias("birthday"), F.to_date(at).alias("register_date")),
    )
    artist = F.when(
        F.col("route") == "POST /artist",
        F.struct(_text("stage_name").alias("stage_name"), R.integer(v, "publisher").alias("publishers_id"), me.alias("administrators_users_id")),
    )
    users = numbered("users").withColumn("password_salt", account_salt()).select(
        "request_id", "id", _text("username").alias("username"), password_hash(_text("password"), F.col("password_salt"), pepper).alias("password_hash"),
        "password_salt", _text("email").alias("email"), listener.alias("consumer"), artist.alias("artist"), F.lit(False).alias("administrator"),
    )
    users = cut(users, "new-users")
    labels = t.users.select("id", "artist").unionByName(users.select("id", "artist")).where("artist IS NOT NULL")
    labels = labels.select(F.col("id").alias("actor_id"), "artist.publishers_id")
    songs = cut(
        numbered("songs").join(labels, "actor_id", "left").select("request_id", "place", "id", "track.*", me.alias("artists_users_id"), "publishers_id"), "new-songs"
    )
    new_tracks = songs.groupBy("request_id").agg(F.array_sort(F.collect_list("id")).alias("new_ids"))
    return {
        "publishers": numbered("publishers").select("request_id", "id", _text("name").alias("name"), _text("email").alias("email")),
        "users": users,
        "songs": songs.drop("place"),
        "albums": numbered("albums").join(new_tracks, "request_id", "left").select(
            "request_id", "id", _text("title").alias("title"), me.alias("artists_users_id"),
            F.concat(R.int_array(v, "existing_song_list"), F.coalesce("new_ids", F.array().cast("array<bigint>"))).alias("song_ids"),
        ),
        "playlists": numbered("playlists").select(
            "request_id", "id", _text("name").alias("name"), R.boolean(v, "private").alias("private"), me.alias("consumers_users_id"),
            R.int_array(v, "song_list").alias("song_ids"),
        ),
        "prepaid_cards": _new_cards(t, accepted),
        "comments": numbered("comments").select(
            "request_id", "id", _text("content").alias("content"), at.alias("post_time"), F.col("id2").alias("comments_id"),
            F.col("id1").alias("songs_id"), me.alias("consumers_users_id"),
        ),
        "bans": numbered("bans").select(
            "request_id", "id", _text("reason").alias("reason"), at.alias("start_time"), R.parse_datetime(_text("end_time")).alias("end_time"),
            F.lit(False).alias("manual_unban"), R.integer(v, "user_id").alias("users_id"), me.alias("administrators_users_id"),
        ),
        "streams": numbered("streams").select(
            "request_id", "id", at.alias("stream_time"), F.col("id1").alias("songs_id"), me.alias("consumers_users_id"), at.alias("received_at")
        ),
    }


def _judge(t, log: DataFrame, known, born: DataFrame) -> tuple[DataFrame, WriteResult, DataFrame]:
    """Refused requests with reasons, the settled purchases, and the facts that requests ask about.

    Only playlists ask for premium, and nothing else asks about playlists; so all other
    requests are judged first, then purchases are settled, and playlists come last.
    """
    base = cut(_facts(t).select("fact", "until"), "facts")
    uses = _with_lookups(log, known).select("request_id", "requested_at", "route", F.explode(_uses()).alias("use")).select(
        "request_id", "requested_at", "route", "use.*"
    )
    columns = ["request_id", "requested_at", "rule", "fact", "held", "until"]
    uses = cut(uses.unionByName(born.select(*columns, "route")), "uses")
    on_lists = F.col("route").isin(*PLAYLIST_ROUTES)
    refused = cut(refusals(uses.where(~on_lists).select(columns), base), "refused")
    buyers = log.where("route = 'POST /subscription'").join(refused, "request_id", "left_anti")
    # callers and cards are judged already, so the purchases see the cards of the whole log and no bans
    cards = t.prepaid_cards.unionByName(_new_cards(t, log.join(refused, "request_id", "left_anti")).drop("request_id"))
    bought = settle_subscriptions(known.with_frames(bans=t.bans.limit(0), prepaid_cards=cut(cards, "cards")), parsed=buyers)
    refused = cut(refused.unionByName(bought.rejected.select("request_id", "reason")), "refused")
    terms = bought.result.where("accepted").join(log.select("request_id", "requested_at"), "request_id").select(
        "request_id", "requested_at", F.lit("9premium").alias("rule"), fact("premium", F.col("consumer_id")).alias("fact"),
        F.lit(None).cast("boolean").alias("held"), (F.col("end_time") + grace()).alias("until"),
    )
    moves = uses.join(refused, "request_id", "left_anti").withColumn("held", F.when(on_lists, F.col("held"))).select(columns)
    refused = cut(refused.unionByName(refusals(moves.unionByName(terms), base)), "refused")
    return refused, bought, uses.where("held IS NOT NULL").select("fact").distinct()


def apply_request_batch(t, pepper: str = PEPPER) -> WriteResult:
    """Apply every write request of the log in the order of time and id; returns the rejections and all tables' new states.

    ``result`` and ``rejected`` list the refused requests with their route and reason.  Requests are
    judged against the tables as all earlier requests left them: names taken, accounts and songs
    added, bans set and lifted, credit spent, comments and playlists deleted.  Requests that name
    rows which the log itself adds are judged again until these rows' ids stay the same.
    """
    parsed = parse_requests(t.requests).where(F.col("route").isin(*ROUTES))
    parsed = parsed.withColumns({"id1": R.path_number(F.col("arg1")), "id2": R.path_number(F.col("arg2")), "tracks": _tracks()})
    parsed = cut(parsed.drop("params"), "batch")
    invalid = validate_request_fields(t, parsed).where("NOT valid").select("request_id", F.col("first_failure").alias("reason"))
    invalid = cut(invalid, "invalid")
    log = cut(parsed.join(invalid, "request_id", "left_anti"), "batch")
    born = t.spark.createDataFrame([], BORN)
    known, before = t, None
    while True:
        refused, bought, asked = _judge(t, log, known, born)
        accepted = cut(log.join(refused, "request_id", "left_anti"), "accepted")
        added = {name: cut(rows, f"added-{name}") for name, rows in _additions(t, accepted, pepper).items()}
        fresh = t.with_frames(subscriptions=t.subscriptions.limit(0), **added)
        born = _facts(fresh).where("request_id IS NOT NULL").join(asked, "fact", "left_semi")
        born = born.where(~F.col("fact").rlike("^(banned|card|username|email|label-email|ismn|title|album|playlist-name):"))
        born = cut(born.join(log.select("request_id", "requested_at", "route"), "request_id").select(
            "request_id", "requested_at", "route", F.lit("9row").alias("rule"), "fact", F.lit(None).cast("boolean").alias("held"), "until"
        ), "born")
        now = born.agg(F.count(F.lit(1)), F.sum(F.xxhash64("request_id", "fact").cast("decimal(38,0)"))).first()
        if now[0] == 0 or now == before:
            break
        before = now
        known = t.with_frames(**{n: getattr(t, n).unionByName(rows.drop("request_id")) for n, rows in added.items()})
    rejected = parsed.select("request_id", "route").join(invalid.unionByName(refused), "request_id")
    return WriteResult(rejected, rejected, _states(t, accepted, added, bought), {n: r.select(SCHEMAS[n].names) for n, r in added.items() if n == "streams"})


def _states(t, accepted: DataFrame, added: dict[str, DataFrame], bought: WriteResult) -> dict[str, DataFrame]:
    """New states of the tables: stored and added rows without the deleted ones, with bans lifted and credit spent."""
    states = {n: getattr(t, n).unionByName(rows.select(SCHEMAS[n].names)) for n, rows in added.items()}
    lists = accepted.where("route = 'DELETE /playlist/<>'").select(F.col("id1").alias("id"))
    states["playlists"] = states["playlists"].join(lists, "id", "left_anti")
    cuts = accepted.where("route = 'DELETE /comment/<>'").groupBy(F.col("id1").alias("id")).agg(F.min("request_id").alias("by"))
    nodes = states["comments"].select("id", F.col("comments_id").alias("parent")).join(cuts, "id", "left")
    states["comments"] = states["comments"].join(climb(nodes, "by").where("best IS NOT NULL").select("id"), "id", "left_anti")
    lifted = accepted.where("route = 'PUT /unban/<>'").select(F.col("id1").alias("users_id"), F.struct("requested_at", "request_id").alias("lifted"))
    starts = added["bans"].select("id", F.struct(F.col("start_time").alias("requested_at"), "request_id").alias("set"))
    ended = states["bans"].join(lifted, "users_id").join(starts, "id", "left").where(
        "(end_time IS NULL OR end_time > lifted.requested_at) AND (set IS NULL OR set < lifted)"
    ).groupBy("id").agg(F.min("lifted.requested_at").alias("ended"))
    states["bans"] = states["bans"].join(ended, "id", "left").withColumns(
        {"end_time": F.coalesce("ended", "end_time"), "manual_unban": F.col("manual_unban") | F.col("ended").isNotNull()}
    ).select(SCHEMAS["bans"].names)
    credit = bought.tables["prepaid_cards"].select("number", F.col("credit").alias("left"))
    cards = states["prepaid_cards"].join(credit, "number", "left")
    states["prepaid_cards"] = cards.withColumn("credit", F.coalesce("left", "credit")).select(SCHEMAS["prepaid_cards"].names)
    return states | {"subscriptions": bought.tables["subscriptions"]}
