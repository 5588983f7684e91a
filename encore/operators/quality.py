"""Data-quality jobs: key and NOT NULL violations, orphan references."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.sources.tables import SCHEMAS

# Primary and unique keys checked on the stored tables (table, columns).
KEYS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("publishers", ("id",)),
    ("publishers", ("email",)),
    ("users", ("id",)),
    ("users", ("username",)),
    ("users", ("email",)),
    ("songs", ("id",)),
    ("songs", ("ismn",)),
    ("songs", ("title", "artists_users_id")),
    ("albums", ("id",)),
    ("albums", ("title", "artists_users_id")),
    ("playlists", ("id",)),
    ("playlists", ("name", "consumers_users_id")),
    ("subscriptions", ("id",)),
    ("prepaid_cards", ("id",)),
    ("prepaid_cards", ("number",)),
    ("comments", ("id",)),
    ("bans", ("id",)),
    ("streams", ("id",)),
)
# Columns that may hold NULL; every other column of the checked tables is required.
OPTIONAL = {("comments", "comments_id"), ("bans", "end_time"), ("users", "consumer"), ("users", "artist")}
CHECKED_TABLES = ("publishers", "users", "songs", "albums", "playlists", "streams", "subscriptions", "prepaid_cards", "comments", "bans")

# Foreign keys: (table, column as written, expression, is a list, target set).
REFERENCES: tuple[tuple[str, str, str, bool, str], ...] = (
    ("songs", "artists_users_id", "artists_users_id", False, "artists"),
    ("albums", "artists_users_id", "artists_users_id", False, "artists"),
    ("songs", "collaborator_ids", "collaborator_ids", True, "artists"),
    ("streams", "consumers_users_id", "consumers_users_id", False, "consumers"),
    ("playlists", "consumers_users_id", "consumers_users_id", False, "consumers"),
    ("subscriptions", "consumers_users_id", "consumers_users_id", False, "consumers"),
    ("comments", "consumers_users_id", "consumers_users_id", False, "consumers"),
    ("prepaid_cards", "administrators_users_id", "administrators_users_id", False, "administrators"),
    ("bans", "administrators_users_id", "administrators_users_id", False, "administrators"),
    ("users", "artist.administrators_users_id", "artist.administrators_users_id", False, "administrators"),
    ("bans", "users_id", "users_id", False, "users"),
    ("songs", "publishers_id", "publishers_id", False, "publishers"),
    ("users", "artist.publishers_id", "artist.publishers_id", False, "publishers"),
    ("streams", "songs_id", "songs_id", False, "songs"),
    ("comments", "songs_id", "songs_id", False, "songs"),
    ("albums", "song_ids", "song_ids", True, "songs"),
    ("playlists", "song_ids", "song_ids", True, "songs"),
    ("comments", "comments_id", "comments_id", False, "comments"),
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_keys(t) -> DataFrame:
    """Key values held by two or more rows, and NULL counts of required columns.

    Each key is one partially aggregated group-by; rows with a NULL in the key are
    not duplicates of each other (they are reported as NULLs).  The NULL counts of a
    table are one pass computing every column's count together.
    """
    out = []
    for table, cols in KEYS:
        df = getattr(t, table)
        value = F.concat_ws("|", *[F.col(c).cast("string") for c in cols])
        present = F.lit(True)
        for c in cols:
            present = present & F.col(c).isNotNull()
        out.append(
            df.filter(present)
            .groupBy(*cols)
            .agg(F.count(F.lit(1)).alias("rows"))
            .filter(F.col("rows") > 1)
            .select(
                F.lit(table).alias("table_name"),
                F.lit(",".join(cols)).alias("key_name"),
                value.alias("key_value"),
                "rows",
            )
        )
    for table in CHECKED_TABLES:
        required = [f.name for f in SCHEMAS[table].fields if (table, f.name) not in OPTIONAL]
        counts = getattr(t, table).agg(
            *[F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).cast("bigint").alias(c) for c in required]
        )
        stacked = counts.select(
            F.explode(F.array(*[F.struct(F.lit(c).alias("key_name"), F.col(c).alias("rows")) for c in required])).alias("x")
        ).select(
            F.lit(table).alias("table_name"),
            F.col("x.key_name").alias("key_name"),
            F.lit(None).cast("string").alias("key_value"),
            F.col("x.rows").alias("rows"),
        )
        out.append(stacked.filter(F.col("rows") > 0))
    return _union(out)


def _targets(t) -> dict[str, DataFrame]:
    u = t.users
    return {
        "artists": u.filter(F.col("artist").isNotNull()).select(F.col("id").alias("ref")),
        "consumers": u.filter(F.col("consumer").isNotNull()).select(F.col("id").alias("ref")),
        "administrators": u.filter(F.col("administrator")).select(F.col("id").alias("ref")),
        "users": u.select(F.col("id").alias("ref")),
        "publishers": t.publishers.select(F.col("id").alias("ref")),
        "songs": t.songs.select(F.col("id").alias("ref")),
        "comments": t.comments.select(F.col("id").alias("ref")),
    }


def check_foreign_keys(t) -> DataFrame:
    """Orphan references: (table, column, value) with no row in the referenced set,
    counted over stored rows or list elements.  NULL references pass."""
    targets = _targets(t)
    out = []
    for table, name, expr, is_list, target in REFERENCES:
        col = F.col(expr)
        refs = getattr(t, table).select((F.explode(col) if is_list else col).alias("ref")).filter(F.col("ref").isNotNull())
        out.append(
            refs.join(targets[target], "ref", "left_anti")
            .groupBy("ref")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table).alias("table_name"), F.lit(name).alias("column_name"), F.col("ref").alias("orphan_key"), "rows")
        )
    return _union(out)
