"""Documents that hold a benchmark item, found by spaced-seed hashing.

A seed is the hash of five words at fixed places of a window; the places between them do
not count, so an altered word spoils few of the seeds around it.  Seeds that documents
share with items say where an item may lie, and there it is compared word by word, also
with what stands a few words further on or back, as words may have been added or dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.cells import broadcast_cells, may_hold
from encore.llm.word_hashes import PLACE, PUNCTUATION, chunks, scramble, words
from encore.session import cut

#: Places of the five words that each seed looks at.
MASKS = ((0, 1, 2, 3, 4), (0, 1, 3, 6, 7), (0, 2, 5, 6, 9), (0, 3, 4, 8, 10))
#: The same for items of LEAST_WORDS to SHORT - 1 words: one of these is left wherever a fifth of the words is altered.
SHORT_MASKS = ((0, 1, 2), (0, 1, 3))
LEAST_WORDS, SHORT = 5, 15
SIMILARITY = 0.8
#: So many words of an item count as a leak by themselves, however long it is.
LONG_RUN = 30
#: Words that may have been added or dropped before or after a hit, at most; a fifth of the item's words if that is less.
SHIFT = 10


def seeds_of(hashes: np.ndarray, bounds: np.ndarray, of_items: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each mask, the index of the first word and the hash of every seed that lies in one text.

    Of items, only short ones have seeds of SHORT_MASKS.  A text of fewer than LEAST_WORDS words has one more, for all of them.
    """
    sizes = np.diff(bounds)
    last, size = np.repeat(bounds[1:], sizes), np.repeat(sizes, sizes)
    for n in range(1, LEAST_WORDS):
        at = bounds[:-1][sizes == n]
        yield at, scramble(sum((hashes[at + k] * PLACE[k] for k in range(n)), np.full(len(at), 100 + n, np.uint64)))
    for number, mask in enumerate(MASKS + SHORT_MASKS):
        n = max(0, len(hashes) - mask[-1])
        fits = np.arange(n) + mask[-1] < last[:n]
        if number >= len(MASKS):
            fits &= size[:n] >= LEAST_WORDS
            if of_items:
                fits &= size[:n] < SHORT
        at = np.flatnonzero(fits)
        value = np.full(n, number, np.uint64)
        for k, place in enumerate(mask):
            value += hashes[place : place + n] * PLACE[k]
        yield at, scramble(value)[at]


def _seeded(id_type: str, cells=None):
    """Rows of id, word hashes and seeds; with ``cells``, only of texts that may share a seed, and only those seeds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, ends in chunks(batch.column("text")):
                hashes, bounds = words(data, ends, PUNCTUATION)
                at, seeds = [], []
                for where, value in seeds_of(hashes, bounds, of_items=cells is None):
                    if cells is not None:
                        held = may_hold(cells.value, value)
                        where, value = where[held], value[held]
                    at.append(where)
                    seeds.append(value)
                at, seeds = np.concatenate(at), np.concatenate(seeds)
                order = np.argsort(at, kind="stable")
                at, seeds = at[order], seeds[order]
                cut_at = np.searchsorted(at, bounds)
                keep = np.flatnonzero(np.diff(cut_at))
                if not len(keep):
                    continue
                signed = hashes.view(np.int64)
                found = [
                    {"seed": s, "at": a - int(bounds[i])}
                    for i in keep.tolist()
                    for s, a in zip(seeds[cut_at[i] : cut_at[i + 1]].view(np.int64).tolist(), at[cut_at[i] : cut_at[i + 1]].tolist())
                ]
                sizes = np.concatenate([[0], np.cumsum(np.diff(cut_at)[keep])]).astype(np.int32)
                kept = pa.array(keep + row)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").take(kept),
                        pa.array([signed[bounds[i] : bounds[i + 1]] for i in keep], pa.list_(pa.int64())),
                        pa.ListArray.from_arrays(sizes, pa.array(found, pa.struct([("seed", pa.int64()), ("at", pa.int32())]))),
                    ],
                    names=["id", "words", "seeds"],
                )

    return run, f"id {id_type}, words array<bigint>, seeds array<struct<seed: bigint, at: int>>"


def aligned(near: np.ndarray, item: np.ndarray) -> tuple[np.ndarray, int]:
    """Which words of the item stand in ``near`` in the same order, and how far the first of them is moved.

    ``near`` holds what stands where the item may lie, with a few more words on both sides; a word may be
    moved by as many.
    """
    shift = (len(near) - len(item)) // 2
    equal = np.lib.stride_tricks.sliding_window_view(near, 2 * shift + 1) == item[:, None]
    best = np.zeros((len(item) + 1, 2 * shift + 1), np.int32)  # most words in order so far, by how far the last may be moved
    for i, row in enumerate(equal):
        longest = best[i] + row
        np.maximum(longest[:-1], best[i, 1:], out=longest[:-1])
        np.maximum.accumulate(longest, out=best[i + 1])
    found, moved = np.zeros(len(item), bool), shift
    i, k = len(item), 2 * shift
    while i and best[i, k]:
        if k and best[i, k - 1] == best[i, k]:
            k -= 1
        elif k < 2 * shift and best[i - 1, k + 1] == best[i, k]:
            i, k = i - 1, k + 1
        else:
            i, moved = i - 1, k
            found[i] = best[i + 1, k] > best[i, k]
    return found, moved - shift


def _compare(similarity: float):
    """Number of equal words where an item may lie, null if that is no leak, and how far the item is moved."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for lead, here, item in zip(rows["lead"], rows["here"], rows["item_words"]):
            near = np.zeros(len(item) + 2 * SHIFT, np.int64)
            near[lead : lead + len(here)] = here
            n_equal, moved = int((near[SHIFT:-SHIFT] == item).sum()), 0
            if n_equal < similarity * len(item):
                least = similarity * min(len(item), LONG_RUN)
                n_equal = None
                if np.isin(item, here).sum() >= least:
                    spare = SHIFT - min(SHIFT, len(item) // 5)
                    found, moved = aligned(near[spare : len(near) - spare], item)
                    total = np.concatenate([[0], np.cumsum(found)])
                    if total[-1] >= similarity * len(item) or len(item) > LONG_RUN and (total[LONG_RUN:] - total[:-LONG_RUN]).max() >= least:
                        n_equal = int(total[-1])
            out.append((n_equal, moved))
        return pd.DataFrame({"n_equal": pd.array([n for n, _ in out], "Int32"), "moved": np.array([m for _, m in out], np.int32)})

    return run


def find_leaks(
    docs: DataFrame, items: DataFrame, similarity: float = SIMILARITY, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """One row for each document and benchmark item that it holds.

    Words are runs of letters and digits, whatever their case.  A document holds an item if, somewhere,
    at least ``similarity`` of the item's words, or of any LONG_RUN of them in a row, stand in their order,
    none moved by more than SHIFT words or a fifth of the item's length.  ``start`` is the word at which the item begins (negative if its
    beginning is cut off), ``n_words`` its length and ``n_equal`` the words that agree.  Items of fewer than LEAST_WORDS words can't be told from
    common phrases, so only a text of the same words and no others holds them; null or empty texts hold nothing; rows with a null id are left out.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null")
    items = items.select(F.col(item_col).alias("id"), F.col(item_text_col).alias("text")).where("id is not null").distinct()
    tests = cut(items.mapInArrow(*_seeded(dict(items.dtypes)["id"])), "items")
    test_seeds = tests.select(F.col("id").alias("item"), F.explode("seeds").alias("s")).select("item", "s.seed", F.col("s.at").alias("item_at"))
    cells = broadcast_cells(test_seeds, "seed")
    hits = cut(docs.mapInArrow(*_seeded(dict(docs.dtypes)["id"], cells)), "hits")
    places = (
        hits.select("id", F.explode("seeds").alias("s"))
        .select("id", "s.*")
        .join(test_seeds, "seed")
        .select("id", "item", (F.col("at") - F.col("item_at")).alias("start"))
        .distinct()
    )
    compared = (
        places.join(hits.select("id", "words"), "id")
        .join(tests.select(F.col("id").alias("item"), F.col("words").alias("item_words")), "item")
        .withColumn("n_words", F.size("item_words"))
        .withColumn("lead", F.greatest(SHIFT - F.col("start"), F.lit(0)))
        .withColumn("here", F.expr(f"slice(words, greatest(start - {SHIFT}, 0) + 1, n_words + {2 * SHIFT} - lead)"))
        .withColumn("found", F.pandas_udf(_compare(similarity), "n_equal int, moved int")(F.struct("lead", "here", "item_words")))
        .select("id", "item", "n_words", "found.n_equal", (F.col("start") + F.col("found.moved")).alias("start"))
    )
    best = (
        compared.where("n_equal is not null")
        .groupBy("id", "item")
        .agg(F.max(F.struct("n_equal", -F.col("start"), "n_words")).alias("b"))
    )
    return best.select(
        F.col("id").alias(id_col), F.col("item").alias(item_col), (-F.col("b.col2")).alias("start"),
        F.col("b.n_words").alias("n_words"), F.col("b.n_equal").alias("n_equal"),
    )
