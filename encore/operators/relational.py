"""The raw tables loaded into the service's own relational tables, under all their keys and references.

The result is that of loading row by row, in the order of the tables below and of ids within a
table: a row is set aside if a required value is missing, if it refers to a row that wasn't loaded,
or if a loaded row holds one of its keys.  A row that is set aside doesn't hold its keys, so the
next row may take them, and what refers to it is set aside as well.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.batch import serial_accept
from encore.functions.trees import climb
from encore.session import cut

#: Raw rows among which one task looks for copies and repeated ids.
ROWS_PER_TASK = 250_000


@dataclass(frozen=True)
class Relation:
    """A relational table: which rows of a raw table it takes, its keys, and which column refers to which table."""

    name: str
    raw: str
    columns: tuple[str, ...]
    keys: tuple[tuple[str, ...], ...]
    references: tuple[tuple[str, str], ...] = ()
    where: str = "true"
    optional: tuple[str, ...] = ()


def _members(name: str, columns: tuple[str, ...], *references: tuple[str, str], where: str) -> Relation:
    """Accounts with a role: one row for each, which refers to the account."""
    return Relation(name, "users", ("id AS users_id", *columns), (("users_id",),), (("users_id", "users"), *references), where)


def _items(name: str, raw: str, items: str, owner: str, item: str, target: str) -> Relation:
    """A row for each element of a list, with its place from 1."""
    columns = (f"id AS {owner}", f"posexplode({items}) AS (position, {item})")
    return Relation(name, raw, columns, ((owner, item),), ((owner, raw), (item, target)))


RELATIONS = (
    Relation("publishers", "publishers", ("id", "name", "email"), (("id",), ("email",))),
    Relation("users", "users", ("id", "username", "password_hash", "password_salt", "email"), (("id",), ("username",), ("email",))),
    _members("administrators", (), where="administrator"),
    _members("consumers", ("consumer.*",), where="consumer IS NOT NULL"),
    _members(
        "artists", ("artist.*",), ("publishers_id", "publishers"), ("administrators_users_id", "administrators"),
        where="artist IS NOT NULL",
    ),
    Relation(
        "songs", "songs", ("id", "ismn", "title", "genre", "duration", "release_date", "explicit", "artists_users_id", "publishers_id"),
        (("id",), ("ismn",), ("title", "artists_users_id")), (("artists_users_id", "artists"), ("publishers_id", "publishers")),
    ),
    _items("collaborations", "songs", "collaborator_ids", "songs_id", "artists_users_id", "artists"),
    Relation(
        "albums", "albums", ("id", "title", "artists_users_id"), (("id",), ("title", "artists_users_id")), (("artists_users_id", "artists"),)
    ),
    _items("album_orders", "albums", "song_ids", "albums_id", "songs_id", "songs"),
    Relation(
        "playlists", "playlists", ("id", "name", "private", "consumers_users_id"), (("id",), ("name", "consumers_users_id")),
        (("consumers_users_id", "consumers"),),
    ),
    _items("playlist_orders", "playlists", "song_ids", "playlists_id", "songs_id", "songs"),
    Relation("streams", "streams", ("*",), (("id",),), (("songs_id", "songs"), ("consumers_users_id", "consumers"))),
    Relation("subscriptions", "subscriptions", ("*",), (("id",),), (("consumers_users_id", "consumers"),)),
    Relation("prepaid_cards", "prepaid_cards", ("*",), (("id",), ("number",)), (("administrators_users_id", "administrators"),)),
    Relation(
        "comments", "comments", ("*",), (("id",),), (("songs_id", "songs"), ("consumers_users_id", "consumers")), optional=("comments_id",)
    ),
    Relation("bans", "bans", ("*",), (("id",),), (("users_id", "users"), ("administrators_users_id", "administrators")), optional=("end_time",)),
)


def _candidates(raw: DataFrame, relation: Relation) -> DataFrame:
    """The rows that a table would get, copies of a raw row once, with ``_order`` for the order of loading.

    Rows are dealt out by id, which serves the search for copies and for repeated ids alike.  A task
    holds its rows in memory for that, so it gets about ROWS_PER_TASK of them, however large the table.
    Different rows of one id, which the raw tables shouldn't hold, load in the order of a hash.
    """
    place = F.struct(F.col("id").alias("_id"), F.xxhash64(*raw.columns).alias("_tie"))
    tasks = raw.count() // ROWS_PER_TASK + 1
    dealt = raw.repartition(tasks, "id") if tasks > 1 else raw.repartition("id")
    rows = dealt.distinct().where(relation.where).select("*", place.alias("_place"))
    names = [c for c in relation.columns if c != "*"] or raw.columns
    rows = rows.selectExpr(*names, "_place")
    if "position" not in rows.columns:
        return rows.withColumnRenamed("_place", "_order")
    rows = rows.withColumn("position", F.col("position") + 1)
    return rows.withColumn("_order", F.struct("_place._id", "_place._tie", "position")).drop("_place")


def _checked(rows: DataFrame, relation: Relation, loaded: dict[str, DataFrame]) -> DataFrame:
    """Add ``reason`` to rows that miss a value or refer to nothing loaded."""
    required = [c for c in rows.columns if c not in ("_order", *relation.optional)]
    reasons = [F.when(F.col(c).isNull(), F.lit(f"missing {c}")) for c in required]
    for i, (column, target) in enumerate(relation.references):
        held = loaded[target]
        held = held.select(F.col(held.columns[0]).alias("_ref"), F.lit(True).alias(f"_held{i}"))  # the first column is the key
        rows = rows.join(held, F.col(column) == F.col("_ref"), "left").drop("_ref")
        reasons.append(F.when(F.col(f"_held{i}").isNull(), F.lit(f"unknown {column}")))
    return rows.withColumn("reason", F.coalesce(*reasons)).drop(*[f"_held{i}" for i in range(len(relation.references))])


def _unknown_parents(checked: DataFrame) -> DataFrame:
    """Comments whose parent wasn't loaded before them get a ``reason``.

    A parent must have a smaller id and be loaded itself, so what counts is whether the chain of
    parents ends in a comment without one.  Where several rows share an id, any of them may be the one that is
    loaded: as long as that loads another id, the row whose parent is known takes the place of the first.
    """
    rows = cut(checked, "comments")
    fit = rows.where("reason IS NULL AND (comments_id IS NULL OR comments_id < id)").select("id", "comments_id", "_order")
    chosen = fit.groupBy("id").agg(F.min_by("comments_id", "_order").alias("parent"))
    several = fit.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("id")
    others = cut(fit.join(several, "id", "left_semi"), "repeated-comments")
    while True:
        known = cut(climb(chosen).where("root IS NOT NULL").select("id"), "loaded-comments")
        parents = known.select(F.col("id").alias("comments_id"), F.lit(True).alias("_known"))
        better = (
            others.join(known, "id", "left_anti").join(parents, "comments_id", "left").where("comments_id IS NULL OR _known")
            .groupBy("id").agg(F.min_by("comments_id", "_order").alias("parent"))
        )
        better = cut(better, "repeated-comments")
        if better.isEmpty():
            break
        chosen = cut(chosen.join(better, "id", "left_anti").unionByName(better), "comment-parents")
    parents = known.select(F.col("id").alias("_parent"), F.lit(True).alias("_known"))
    lost = F.col("comments_id").isNotNull() & (F.col("_known").isNull() | (F.col("comments_id") >= F.col("id")))
    joined = rows.join(parents, F.col("comments_id") == F.col("_parent"), "left")
    return joined.withColumn("reason", F.coalesce("reason", F.when(lost, F.lit("unknown comments_id")))).drop("_parent", "_known")


def _without_taken_keys(checked: DataFrame, relation: Relation) -> DataFrame:
    """Rows whose key a loaded row of the table holds get a ``reason``; rows with one already don't count."""
    if len(relation.keys) == 1:
        rank = F.row_number().over(Window.partitionBy(*relation.keys[0], F.col("reason").isNull()).orderBy("_order"))
        ranked = checked.withColumn("_rank", rank)
        taken = F.when(F.col("_rank") > 1, F.lit("taken " + ",".join(relation.keys[0])))
        return ranked.withColumn("reason", F.coalesce("reason", taken)).drop("_rank")
    rows = cut(checked.withColumn("_row", F.monotonically_increasing_id()), relation.name)
    claims = [F.to_json(F.struct(F.lit(i).alias("key"), *key)) for i, key in enumerate(relation.keys)]
    fit = rows.where("reason IS NULL").select(F.col("_row").alias("request_id"), F.col("_order").alias("requested_at"), F.array(*claims).alias("claims"))
    won = serial_accept(fit).select(F.col("request_id").alias("_row"), F.lit(True).alias("_won"))
    taken = F.when(F.col("_won").isNull(), F.lit("taken key"))
    return rows.join(won, "_row", "left").withColumn("reason", F.coalesce("reason", taken)).drop("_row", "_won")


def build_service_tables(t, folder: str) -> DataFrame:
    """Load the sixteen relational tables below ``folder`` and count each one's loaded and rejected rows.

    Every table has a folder of its name, with the rows in ``state=loaded`` and ``state=rejected``;
    the latter have a ``reason``.  Rows are read once and written once.
    """
    spark, loaded, counts = t.spark, {}, []
    for relation in RELATIONS:
        checked = _checked(_candidates(getattr(t, relation.raw), relation), relation, loaded)
        if relation.name == "comments":
            checked = _unknown_parents(checked)
        judged = _without_taken_keys(checked, relation).drop("_order")
        path = f"{folder}/{relation.name}"
        state = F.when(F.col("reason").isNull(), F.lit("loaded")).otherwise(F.lit("rejected"))
        judged.withColumn("state", state).write.partitionBy("state").parquet(path)
        stored = spark.read.schema(judged.schema.add("state", "string")).parquet(path)
        loaded[relation.name] = stored.where("state = 'loaded'").drop("state", "reason")
        counts.append(
            stored.groupBy().agg(
                F.lit(relation.name).alias("table_name"),
                F.count_if(F.col("state") == "loaded").alias("loaded"),
                F.count_if(F.col("state") == "rejected").alias("rejected"),
            )
        )
    out = counts[0]
    for one in counts[1:]:
        out = out.unionByName(one)
    return out
