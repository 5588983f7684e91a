"""Writing what a job produces beside its result: added rows, changed tables and rejections."""

from __future__ import annotations

from pyspark.sql import DataFrame

from encore.functions.batch import WriteResult


def store_frames(frames: dict[str, DataFrame], folder: str) -> None:
    """Write each frame as Parquet to the subfolder of its name."""
    for name, frame in frames.items():
        frame.write.mode("errorifexists").parquet(f"{folder}/{name}")


def store_result(result: DataFrame, folder: str) -> DataFrame:
    """Write a result to ``result`` and read it back, so that what is derived from it isn't computed again."""
    store_frames({"result": result}, folder)
    return result.sparkSession.read.parquet(f"{folder}/result")


def store(written: WriteResult, folder: str) -> DataFrame:
    """Write the outcome of a write job and return its result.

    ``result`` has the row of each request, ``rejected`` the refused ones with the reason,
    ``added/<table>`` the new rows of a table and ``changed/<table>`` the whole new state of a
    table that lost or altered rows.  A table that only grows isn't written again.
    """
    changed = {name: frame for name, frame in written.tables.items() if name not in written.appended}
    store_frames(
        {
            "rejected": written.rejected,
            **{f"added/{name}": frame for name, frame in written.appended.items()},
            **{f"changed/{name}": frame for name, frame in changed.items()},
        },
        folder,
    )
    return store_result(written.result, folder)
