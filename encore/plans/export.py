"""Writing table states as Parquet and nested read results as JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def export_tables(frames: dict[str, DataFrame], path: str, fmt: str = "parquet") -> dict[str, str]:
    """Write every frame below ``path`` (one folder per name) and return the folders.

    ``fmt`` is 'parquet' for table states or 'json' for nested results; JSON keeps
    NULL fields (``ignoreNullFields=false``) so a reader sees every key.  Each frame
    is written by its own distributed job; nothing passes through the driver.
    """
    out = {}
    for name, df in frames.items():
        target = f"{path.rstrip('/')}/{name}"
        writer = df.write.mode("errorifexists")
        if fmt == "json":
            writer.option("ignoreNullFields", "false").json(target)
        elif fmt == "parquet":
            writer.parquet(target)
        else:
            raise ValueError(f"unknown format {fmt}")
        out[name] = target
    return out


def export_report(spark: SparkSession, written: dict[str, tuple[str, str, DataFrame]]) -> DataFrame:
    """name, format, path, rows_written, rows_read_back for exported frames.

    Each output is read back from storage and counted, proving the round trip; only
    the per-table counts (one small row per table) reach the driver.
    """
    rows = []
    for name, (fmt, target, df) in written.items():
        back = spark.read.json(target) if fmt == "json" else spark.read.parquet(target)
        rows.append((name, fmt, target, df.count(), back.count()))
    return spark.createDataFrame(
        rows, "name string, format string, path string, rows_written bigint, rows_read_back bigint"
    )
