"""Bit sets of fixed size that say which hashes may be in a table.

A set is gathered by Spark segment by segment and takes CELLS / 8 bytes however many
hashes went in, so it can be sent to every task.  It never misses a hash that went in;
what it lets through by chance is for an exact join to drop.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELLS = 1 << 24
SEGMENT = 1 << 16


def broadcast_cells(hashes: DataFrame, column: str) -> Broadcast:
    """The set of a column of 64-bit hashes, as packed bits."""

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(SEGMENT, bool)
        bits[rows["at"].to_numpy()] = True
        return pd.DataFrame({"segment": rows["segment"].iloc[:1], "bits": [np.packbits(bits).tobytes()]})

    cell = F.col("cell")
    first, second = F.col(column).bitwiseAND(CELLS - 1), F.shiftrightunsigned(column, 32).bitwiseAND(CELLS - 1)
    cells = hashes.select(F.explode(F.array(first, second)).alias("cell")).select((cell / SEGMENT).cast("int").alias("segment"), (cell % SEGMENT).cast("int").alias("at"))
    packed = cells.distinct().groupBy("segment").applyInPandas(pack, "segment int, bits binary")
    whole = np.zeros(CELLS // 8, np.uint8)
    for row in packed.collect():  # at most CELLS / SEGMENT rows
        at = row.segment * SEGMENT // 8
        whole[at : at + SEGMENT // 8] = np.frombuffer(row.bits, np.uint8)
    return hashes.sparkSession.sparkContext.broadcast(whole)


def may_hold(cells: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the unsigned 64-bit hashes may be in the set."""
    found = np.ones(len(hashes), bool)
    for part in (hashes, hashes >> np.uint64(32)):
        cell = (part & np.uint64(CELLS - 1)).astype(np.int64)
        found &= (cells[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8)) & 1 == 1
    return found
