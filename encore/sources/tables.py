"""Declared schemas of the eleven raw tables and a typed, lazily loading table set.

Nothing is inferred: each table is scanned with the schema below, and a file whose
columns are missing or of another type fails the scan instead of yielding NULLs.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyarrow import fs
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TS = T.TimestampNTZType()
MONEY = T.DecimalType(12, 2)
ID = T.LongType()


def _f(name: str, dtype: T.DataType, nullable: bool = True) -> T.StructField:
    return T.StructField(name, dtype, nullable)


SCHEMAS: dict[str, T.StructType] = {
    "publishers": T.StructType([_f("id", ID), _f("name", T.StringType()), _f("email", T.StringType())]),
    "users": T.StructType(
        [
            _f("id", ID),
            _f("username", T.StringType()),
            _f("password_hash", T.StringType()),
            _f("password_salt", T.StringType()),
            _f("email", T.StringType()),
            _f(
                "consumer",
                T.StructType(
                    [_f("display_name", T.StringType()), _f("birthday", T.DateType()), _f("register_date", T.DateType())]
                ),
            ),
            _f(
                "artist",
                T.StructType(
                    [_f("stage_name", T.StringType()), _f("publishers_id", ID), _f("administrators_users_id", ID)]
                ),
            ),
            _f("administrator", T.BooleanType()),
        ]
    ),
    "songs": T.StructType(
        [
            _f("id", ID),
            _f("ismn", T.StringType()),
            _f("title", T.StringType()),
            _f("genre", T.StringType()),
            _f("duration", T.ShortType()),
            _f("release_date", T.DateType()),
            _f("explicit", T.BooleanType()),
            _f("artists_users_id", ID),
            _f("publishers_id", ID),
            _f("collaborator_ids", T.ArrayType(ID)),
        ]
    ),
    "albums": T.StructType(
        [_f("id", ID), _f("title", T.StringType()), _f("artists_users_id", ID), _f("song_ids", T.ArrayType(ID))]
    ),
    "playlists": T.StructType(
        [
            _f("id", ID),
            _f("name", T.StringType()),
            _f("private", T.BooleanType()),
            _f("consumers_users_id", ID),
            _f("song_ids", T.ArrayType(ID)),
        ]
    ),
    "streams": T.StructType(
        [
            _f("id", ID),
            _f("stream_time", TS),
            _f("songs_id", ID),
            _f("consumers_users_id", ID),
            _f("received_at", TS),
        ]
    ),
    "subscriptions": T.StructType(
        [_f("id", ID), _f("start_time", TS), _f("end_time", TS), _f("price", MONEY), _f("consumers_users_id", ID)]
    ),
    "prepaid_cards": T.StructType(
        [
            _f("id", ID),
            _f("number", T.StringType()),
            _f("credit", MONEY),
            _f("expiration", T.DateType()),
            _f("administrators_users_id", ID),
        ]
    ),
    "comments": T.StructType(
        [
            _f("id", ID),
            _f("content", T.StringType()),
            _f("post_time", TS),
            _f("comments_id", ID),
            _f("songs_id", ID),
            _f("consumers_users_id", ID),
        ]
    ),
    "bans": T.StructType(
        [
            _f("id", ID),
            _f("reason", T.StringType()),
            _f("start_time", TS),
            _f("end_time", TS),
            _f("manual_unban", T.BooleanType()),
            _f("users_id", ID),
            _f("administrators_users_id", ID),
        ]
    ),
    "requests": T.StructType(
        [
            _f("request_id", ID),
            _f("requested_at", TS),
            _f("actor_id", ID),
            _f("method", T.StringType()),
            _f("path", T.StringType()),
            _f("remote_addr", T.StringType()),
            _f("forwarded_for", T.StringType()),
            _f("body", T.StringType()),
        ]
    ),
}

TABLE_NAMES = tuple(SCHEMAS)


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def _strip(dtype: T.DataType) -> str:
    """Type text without nullability, for comparing declared and stored types."""
    return dtype.simpleString()


def verify_schema(spark: SparkSession, path: str, name: str) -> None:
    """Fail when a Parquet file at ``path`` misses a declared column or types it differently.

    Extra stored columns are allowed and never scanned.  A folder of files costs two jobs, however
    many there are: Spark merges the files' schemas, which fails where types differ, and tasks
    look for the declared columns in each footer.  In storage that only Spark can open, a column
    counts as present if any file has it.
    """
    whole = spark.read.parquet(path)
    files = whole.inputFiles()
    if len(files) > 1:
        try:
            whole = spark.read.option("mergeSchema", "true").parquet(path)
        except (PySparkException, Py4JJavaError) as error:
            raise SchemaMismatch(f"{name}: the files in {path} differ in a column's type: {error}") from error
    _compare(name, path, whole.schema)
    if len(files) > 1 and _opens(files[0]):
        slices = min(len(files), spark.sparkContext.defaultParallelism * 4)
        listed = spark.createDataFrame([(f,) for f in files], "file string").repartition(slices)
        missing = listed.mapInArrow(_missing_columns(_leaf_paths(SCHEMAS[name])), "file string, column string").first()
        if missing:
            raise SchemaMismatch(f"{name}: column {missing.column} is missing in {missing.file}")


def _opens(file: str) -> bool:
    try:
        fs.FileSystem.from_uri(file)
    except pa.ArrowException:
        return False
    return True


def _leaf_paths(schema: T.StructType) -> list[str]:
    """Columns, and the fields of those that are structs, as Parquet footers name them."""
    out = []
    for field in schema.fields:
        inner = _leaf_paths(field.dataType) if isinstance(field.dataType, T.StructType) else []
        out += [f"{field.name}.{x}" for x in inner] or [field.name]
    return out


def _missing_columns(declared: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for file in batch.column("file").to_pylist():
                system, path = fs.FileSystem.from_uri(file)
                with system.open_input_file(path) as source:
                    stored = pq.ParquetFile(source).schema
                    paths = [stored.column(i).path + "." for i in range(len(stored))]
                found += [(file, c) for c in declared if not any(p.startswith(c + ".") for p in paths)]
            yield pa.RecordBatch.from_pydict({"file": [f for f, _ in found], "column": [c for _, c in found]}, batch_schema)

    batch_schema = pa.schema([("file", pa.string()), ("column", pa.string())])
    return run


def _compare(name: str, path: str, schema: T.StructType) -> None:
    stored = {f.name: f.dataType for f in schema.fields}
    for field in SCHEMAS[name].fields:
        if field.name not in stored:
            raise SchemaMismatch(f"{name}: column {field.name} is missing in {path}")
        if _strip(stored[field.name]) != _strip(field.dataType):
            raise SchemaMismatch(
                f"{name}: column {field.name} is {_strip(stored[field.name])}, expected {_strip(field.dataType)}"
            )


def read_table(spark: SparkSession, root: str, name: str, verify: bool = True) -> DataFrame:
    """Scan one table below ``root`` (``<root>/<name>.parquet``) with its declared schema."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    if verify:
        verify_schema(spark, path, name)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


class Tables:
    """The service's tables, scanned on first use and kept for the session.

    Jobs take a ``Tables`` and reach tables as attributes (``t.streams``).  Frames can
    also be handed in directly, which is how tests feed small hand-made tables.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, **frames: DataFrame):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(frames)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        frames = self.__dict__.get("_frames", {})
        if name in frames:
            return frames[name]
        if name not in SCHEMAS:
            raise AttributeError(name)
        if self.root is None:
            raise KeyError(f"table {name} was not given and no root folder is set")
        df = read_table(self.spark, self.root, name)
        frames[name] = df
        return df

    def with_frames(self, **frames: DataFrame) -> "Tables":
        """A copy in which the named tables are replaced, e.g. by new table states."""
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.root, **merged)

    def register(self, prefix: str = "") -> None:
        """Register every table as a temporary view under its own name for SQL users."""
        for name in TABLE_NAMES:
            getattr(self, name).createOrReplaceTempView(prefix + name)


def load_music_tables(t: Tables) -> DataFrame:
    """Row count of every raw table, each scanned with its declared schema.

    A missing table or column or a mistyped column raises before any row is produced.
    Every table is registered as a temporary view by its name for later SQL jobs.
    Counts come from Parquet metadata-friendly ``count`` aggregates, one per table.
    """
    frames = []
    for name in TABLE_NAMES:
        df = getattr(t, name)
        df.createOrReplaceTempView(name)
        frames.append(df.groupBy().count().select(F.lit(name).alias("table_name"), F.col("count").alias("row_count")))
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out
