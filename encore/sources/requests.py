"""The service's HTTP request log as a parsed, de-duplicated table.

Each request becomes: its route template (method, a space and the path after
'/api' with every parameter replaced by '<>'), its first two raw parameters, the
body parsed into a VARIANT, whether the body is one JSON object and which required
keys it lacks.  Repeated rows (same request_id) count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Fixed words that start a route; any other first segment is a parameter (a play).
ROUTE_WORDS = (
    "user",
    "consumer",
    "artist",
    "song",
    "album",
    "playlist",
    "card",
    "subscription",
    "publisher",
    "ban",
    "comment",
    "unban",
    "report",
    "top10",
    "song_info",
    "artist_info",
    "playlist_info",
    "comment_info",
    "subscription_info",
)

# Required body keys per route template.
REQUIRED_KEYS: dict[str, tuple[str, ...]] = {
    "PUT /user": ("username_or_email", "password"),
    "POST /consumer": ("username", "password", "email", "birthday", "display_name"),
    "POST /artist": ("username", "password", "email", "stage_name", "publisher"),
    "POST /song": ("ismn", "title", "genre", "duration", "release_date", "explicit", "collaborator_list"),
    "POST /album": ("title", "release_date", "existing_song_list", "new_song_list"),
    "POST /playlist": ("name", "private", "song_list"),
    "POST /card": ("number", "credit"),
    "POST /subscription": ("period", "cards"),
    "POST /publisher": ("name", "email"),
    "POST /ban": ("user_id", "reason", "end_time"),
}

# Parameters that are free text rather than ids: search keywords and the report month.
TEXT_PARAMETER_ROUTES = ("GET /song/<>", "GET /artist/<>", "GET /playlist/<>", "GET /report/<>")


def unique_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id.

    Repeated rows are exact copies, so de-duplicating on all columns equals
    de-duplicating on request_id, and a job's route filter (on method and path)
    can then be pushed below the shuffle instead of running after it.
    """
    return requests.distinct()


def parse_requests(requests: DataFrame, dedupe: bool = True) -> DataFrame:
    """The request log with route, arg1, arg2, body_v (VARIANT), json_ok, missing_fields.

    All work is per row (projections only), so this stays inside one codegen stage
    after the de-duplicating shuffle.  Of repeated keys in an object the last one counts,
    which the session is set to.
    """
    requests.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    df = unique_requests(requests) if dedupe else requests
    rest = F.regexp_extract(F.col("path"), r"^/api/?(.*)$", 1)
    segs = F.split(rest, "/")
    first = F.element_at(segs, 1)
    is_word = first.isin(*ROUTE_WORDS)
    n = F.size(segs)
    params = F.when(is_word, F.slice(segs, 2, F.greatest(n - 1, F.lit(0)))).otherwise(segs)
    head = F.when(is_word, first).otherwise(F.lit("<>"))
    route = F.concat(F.col("method"), F.lit(" /"), head, F.repeat(F.lit("/<>"), n - 1))
    body = F.col("body")
    # The parser stops after the first value.  So the body is read as the first item of a list, and
    # its own digest, which it can't hold itself, must come second and last.
    digest = F.md5(body)
    listed = F.try_parse_json(F.concat(F.lit("["), body, F.lit(',"'), digest, F.lit('"]')))
    v = F.try_variant_get(listed, "$[0]", "variant")
    alone = F.try_variant_get(listed, "$[1]", "string").eqNullSafe(digest) & F.try_variant_get(listed, "$[2]", "variant").isNull()
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False)) & alone
    json_ok = body.isNull() | is_object
    keys = F.json_object_keys(body)
    missing = F.lit([]).cast("array<string>")
    for r, req in REQUIRED_KEYS.items():
        need = F.array(*[F.lit(k) for k in req])
        missing = F.when(
            (F.col("route") == r) & F.col("_is_object"), F.array_sort(F.array_except(need, F.coalesce(keys, F.array().cast("array<string>"))))
        ).otherwise(missing)
    return (
        df.withColumn("route", route)
        .withColumn("params", params)
        .withColumn("arg1", F.get(F.col("params"), 0))
        .withColumn("arg2", F.get(F.col("params"), 1))
        .withColumn("_is_object", F.coalesce(is_object, F.lit(False)))
        .withColumn("json_ok", json_ok)
        .withColumn("body_v", F.when(F.col("_is_object"), v))
        .withColumn("missing_fields", missing)
        .drop("_is_object")
    )


def parse_request_log(requests: DataFrame) -> DataFrame:
    """request_id, requested_at, actor_id, route, arg1, arg2, json_ok, missing_fields."""
    return parse_requests(requests).select(
        "request_id", "requested_at", "actor_id", "route", "arg1", "arg2", "json_ok", "missing_fields"
    )


def requests_on(parsed: DataFrame, route: str) -> DataFrame:
    """Requests of one route template."""
    return parsed.filter(F.col("route") == route)


def client_address() -> F.Column:
    """The client's address: forwarded_for, else remote_addr (NULL when both are)."""
    return F.coalesce(F.col("forwarded_for"), F.col("remote_addr"))
