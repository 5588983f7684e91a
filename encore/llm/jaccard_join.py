"""Groups of near-copies: an exact Jaccard join on word shingles by T-occurrence search.

A text that is similar enough to another occurs on at least T of the inverted lists of that
text's shingles.  So it occurs on one of the shortest lists, whichever T - 1 lists are set
aside; only those short lists are merged, and what they yield is probed for in the long
ones.  Across the cluster, short lists tell which texts may be linked at all and deal these
out into groups.  Groups too large for one task, which shared passages chain together, are
dealt out again by themselves, where those passages stand out as common.  Each group is then
searched with its own inverted lists.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from encore.llm.cells import broadcast_cells, may_hold
from encore.llm.links import components
from encore.llm.storage import lean
from encore.llm.word_hashes import WHITE_SPACE, chunks, scramble, shingles, words
from encore.session import cut

WORDS = 5
PERCENT = 80
#: Short lists that linked texts share, at least, as a part of their size; each text gives as many more lists.
MET_PART = 10
#: The same where large groups are dealt out again.
MET_PART_LARGE = 4
#: A shingle is common if so many texts hold it among COMMON_WINDOW shingles in a row; common ones count as long lists.
COMMON_TEXTS = 3
COMMON_WINDOW = 1_000_000
#: Shingles of the texts that one task searches; larger groups are searched in pairs of blocks.
BLOCK_SHINGLES = 2_000_000
#: Packed sets that are looked at together.
PACKED_ROWS = 1_000


def _least_overlap(n: int) -> int:
    """The fewest shingles that a text of n shares with any text it is linked to."""
    return -(-PERCENT * n // 100)


def _sets(column: pa.Array) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Sets of shingles of a run of rows at a time, from texts or from packed sets, with the row that a run starts at."""
    if pa.types.is_binary(column.type):
        for row in range(0, len(column), PACKED_ROWS):
            yield row, [np.frombuffer(x, np.uint64) for x in column.slice(row, PACKED_ROWS).to_pylist()]
        return
    for row, data, ends in chunks(column):
        hashes, bounds = words(data, ends, WHITE_SPACE)
        yield row, shingles(hashes, bounds, WORDS)


def _node(own: np.ndarray) -> tuple[int, int]:
    """Two hashes of a whole set."""
    n = np.uint64(len(own))
    return tuple(int(scramble(np.array([x.sum(dtype=np.uint64) + n])).view(np.int64)[0]) for x in (own, scramble(own ^ n)))


def _common(window: list[np.ndarray]) -> pa.Array:
    """Shingles that many of the sets hold."""
    values, counts = np.unique(np.concatenate(window), return_counts=True)
    return pa.array(values[counts >= COMMON_TEXTS].view(np.int64))


def _common_around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The common shingles of packed sets, window by window."""
    window, held = [], 0
    for batch in batches:
        for _, sets in _sets(batch.column("shingles")):
            window += sets
            held += sum(map(len, sets))
            if held >= COMMON_WINDOW:
                yield pa.RecordBatch.from_arrays([_common(window)], names=["common"])
                window, held = [], 0
    if window:
        yield pa.RecordBatch.from_arrays([_common(window)], names=["common"])


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each text, and one for each shingle that is common around it."""
    names = ["id", "n", "node", "check", "common"]
    window, held, id_type = [], 0, None

    def common() -> pa.RecordBatch:
        found = _common(window)
        empty = [pa.nulls(len(found), t) for t in (id_type, pa.int64(), pa.int64(), pa.int64())]
        return pa.RecordBatch.from_arrays([*empty, found], names=names)

    for batch in batches:
        id_type = batch.column("id").type
        for row, sets in _sets(batch.column("text")):
            nodes = np.array([_node(s) for s in sets], np.int64).reshape(-1, 2)
            columns = [pa.array([len(s) for s in sets], pa.int64()), pa.array(nodes[:, 0]), pa.array(nodes[:, 1])]
            ids = batch.column("id").slice(row, len(sets))
            yield pa.RecordBatch.from_arrays([ids, *columns, pa.nulls(len(sets), pa.int64())], names=names)
            window += sets
            held += sum(map(len, sets))
            if held >= COMMON_WINDOW:
                yield common()
                window, held = [], 0
    if window:
        yield common()


def _shortest(own: np.ndarray, late: np.ndarray, part: int) -> np.ndarray:
    """The shingles of a set whose lists count as short; common ones come last."""
    return np.concatenate([own[~late], own[late]])[: len(own) - _least_overlap(len(own)) + -(-len(own) // part)]


def _packed_lists(cells):
    """Every entry of the short lists of packed sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, sets in _sets(batch.column("shingles")):
                lists = [_shortest(own, may_hold(cells.value, own), MET_PART_LARGE) for own in sets]
                nodes = np.repeat([_node(own)[0] for own in sets], [len(x) for x in lists])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(lists).view(np.int64)), pa.array(nodes)], names=["list", "node"])

    return run


def _short_lists(cells):
    """Entries of the short lists: shingle and text.

    Texts that meet on a list within one chunk are tied by an entry pair of their own, so a list gets one
    entry from each chunk, however many texts share the shingle.  ``met`` counts the lists on which a text
    has met another in its chunk; null marks an entry whose text has yet to meet one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, sets in _sets(batch.column("text")):
                lists, nodes = [], []
                common = may_hold(cells.value, np.concatenate(sets))
                at = 0
                for own in sets:
                    late, at = common[at : at + len(own)], at + len(own)
                    if len(own):
                        lists.append(_shortest(own, late, MET_PART))
                        nodes.append(np.full(len(lists[-1]), _node(own)[0]))
                if not lists:
                    continue
                lists, nodes = np.concatenate(lists), np.concatenate(nodes)
                order = np.lexsort((nodes, lists))
                lists, nodes = lists[order], nodes[order]
                fresh = np.concatenate([[True], (lists[1:] != lists[:-1]) | (nodes[1:] != nodes[:-1])])
                lists, nodes = lists[fresh], nodes[fresh]
                first = np.flatnonzero(np.concatenate([[True], lists[1:] != lists[:-1]]))
                size = np.diff(np.concatenate([first, [len(lists)]]))
                leader, shared = np.repeat(nodes[first], size), np.repeat(size > 1, size)
                ties = np.unique(np.stack([nodes, leader], 1)[nodes != leader], axis=0)
                pair = scramble(ties[:, 0].view(np.uint64) + scramble(ties[:, 1].copy().view(np.uint64)))
                tied, met = np.unique(nodes[shared], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate([lists[first], pair, pair, tied.view(np.uint64)]).view(np.int64)),
                        pa.array(np.concatenate([nodes[first], ties[:, 0], ties[:, 1], tied])),
                        pa.array(
                            np.concatenate([np.zeros(len(first) + 2 * len(ties), np.int64), met]),
                            mask=np.concatenate([size == 1, np.zeros(2 * len(ties) + len(tied), bool)]),
                        ),
                    ],
                    names=["list", "node", "met"],
                )

    return run


def _sets_of(cells):
    """The sets of the texts whose id may be wanted."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = may_hold(cells.value, batch.column("place").to_numpy().view(np.uint64))
            texts = batch.column("text").filter(pa.array(wanted))
            for _, sets in _sets(texts):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_node(s)[0] for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())],
                    names=["node", "shingles"],
                )

    return run


def search(sets: list[np.ndarray]) -> np.ndarray:
    """The group of each set, as the index of one of its members; sets are linked at PERCENT similarity."""
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    group = np.arange(len(sets))
    values, flat = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes[order])
    by_list = np.argsort(flat, kind="stable")
    entries = owner[by_list]  # of each list in turn; texts are numbered by size
    lengths = np.bincount(flat, minlength=len(values))
    starts = np.concatenate([[0], np.cumsum(lengths)])
    bounds = np.concatenate([[0], np.cumsum(sizes[order])])
    for i in range(len(sets)):
        own = flat[bounds[i] : bounds[i + 1]]
        n, least = len(own), _least_overlap(len(own))
        own = own[np.argsort(lengths[own], kind="stable")]
        if np.count_nonzero(lengths[own] > 1) < least:
            continue
        short, long = own[: n - least + 1], np.sort(own[n - least + 1 :])
        merged = np.concatenate([entries[starts[x] : starts[x + 1]] for x in short[lengths[short] > 1]] or [own[:0]])
        near, counts = np.unique(merged[merged < i], return_counts=True)
        for j, met in zip(near.tolist(), counts.tolist()):
            other = flat[bounds[j] : bounds[j + 1]]  # sorted, as lists are numbered by shingle
            if group[i] == group[j] or 100 * len(other) < PERCENT * n:
                continue
            at = np.minimum(np.searchsorted(other, long), len(other) - 1)
            shared = met + np.count_nonzero(other[at] == long)
            if 100 * shared >= PERCENT * (n + len(other) - shared):
                group[group == group[i]] = group[j]
    out = np.empty(len(sets), np.int64)
    out[order] = order[group]
    return out


def _search_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows come sorted by task; yields a link from every text to another of its group."""
    rest = None
    for batch in batches:
        rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        last = (rest[["group", "i", "j"]] == rest[["group", "i", "j"]].iloc[-1]).all(axis=1)
        yield from _found(rest[~last])
        rest = rest[last]
    if rest is not None:
        yield from _found(rest)


def _found(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    key = rows[["group", "i", "j"]].to_numpy()
    edges = [0, *(np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1).tolist(), len(rows)]
    nodes, sets = rows["node"].to_numpy(), [np.frombuffer(x, np.uint64) for x in rows["shingles"]]
    a, b = [], []
    for start, end in zip(edges, edges[1:]):
        if end - start > 1:
            group = search(sets[start:end])
            a.append(nodes[start:end])
            b.append(nodes[start:end][group])
    if a:
        links = pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)})
        yield links[links["a"] != links["b"]]


def _least_met(part: int) -> Column:
    """Short lists that a text shares, at least, with any that it is linked to; that one may be smaller."""
    return F.ceil(F.ceil(F.col("n") * PERCENT / 100) / part)


def _deal_out(rows: DataFrame, common: DataFrame, named: DataFrame) -> DataFrame:
    """The texts that may be linked to others, by their short lists.

    ``component`` names a group that holds every text that this one may be linked to, ``near`` the text
    that stands for most of the short lists on which it meets others.
    """
    lists = rows.mapInArrow(lean(_short_lists(broadcast_cells(common, "common"))), "list bigint, node bigint, met bigint")
    around = W.partitionBy("list")
    entries = lists.select("*", F.min("node").over(around).alias("leader"), F.max("node").over(around).alias("last"))
    met = F.coalesce("met", (F.col("leader") != F.col("last")).cast("long"))
    entries = entries.where("leader <> last or met > 0").groupBy("node", "leader").agg(F.sum(met).alias("met"))
    entries = cut(entries, "entries")
    groups = components(entries.select(F.col("node").alias("a"), F.col("leader").alias("b")))
    meetings = entries.groupBy("node").agg(F.sum("met").alias("met"), F.max_by("leader", "met").alias("near"))
    found = named.join(meetings, "node").where(F.col("met") >= _least_met(MET_PART)).join(groups, "node")
    return cut(found.select("node", "n", "least", "component", "near"), "dealt")


def _deal_out_large(sets: DataFrame, common: DataFrame, named: DataFrame) -> DataFrame:
    """As ``_deal_out``, but texts that share little don't hold a group together.

    Each text leaves the leaders with whom it shares fewest lists, up to less than half of the lists that
    it shares with any text it is linked to.  Two linked texts so keep at least one list in common.
    """
    lists = sets.mapInArrow(lean(_packed_lists(broadcast_cells(common, "common"))), "list bigint, node bigint")
    around = W.partitionBy("list")
    entries = lists.select("node", F.min("node").over(around).alias("leader"), F.max("node").over(around).alias("last"))
    entries = cut(entries.where("leader <> last").groupBy("node", "leader").agg(F.count("*").alias("met")), "entries")
    own, least = W.partitionBy("node"), _least_met(MET_PART_LARGE)
    kept = (
        entries.join(named.select("node", "n", "least"), "node")
        .withColumn("all_met", F.sum("met").over(own))
        .withColumn("up_to", F.sum("met").over(own.orderBy("met", "leader").rowsBetween(W.unboundedPreceding, 0)))
        .where((F.col("all_met") >= least) & (F.col("up_to") > F.floor((least - 1) / 2)))
    )
    kept = cut(kept, "kept")
    groups = components(kept.select(F.col("node").alias("a"), F.col("leader").alias("b")))
    texts = kept.groupBy("node", "n", "least").agg(F.max_by("leader", "met").alias("near"))
    return texts.join(groups, "node").select("node", "n", "least", "component", "near")


def _sizes(dealt: DataFrame) -> DataFrame:
    blocks = F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int")
    return dealt.groupBy("component").agg(blocks.alias("blocks"), F.count("*").alias("texts"), F.sum("n").alias("shingles"))


def _split_large(dealt: DataFrame, sets: DataFrame, named: DataFrame) -> DataFrame:
    """Deal out the groups that are too large for one task by themselves, as long as that makes them smaller.

    Texts are first brought next to those that they share most with, so that a passage counts as
    common in a window wherever its texts stood in the table.
    """
    before = None
    while True:
        large = _sizes(dealt).where("blocks > 1")
        held = large.agg(F.sum("shingles")).first()[0]
        if not held or before and held > 0.9 * before:
            return dealt
        before = held
        inside = dealt.join(large.select("component"), "component", "left_semi")
        near = cut(sets.join(inside.select("node", "near"), "node").repartitionByRange("near", "node").sortWithinPartitions("near", "node"), "large")
        common = cut(near.select("shingles").mapInArrow(lean(_common_around), "common bigint"), "common")
        again = _deal_out_large(near.select("shingles"), common, named)
        dealt = cut(dealt.join(large.select("component"), "component", "left_anti").unionByName(again), "dealt")


def group_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Number of shingles and group of every document; a group is named by its least id.

    Two documents are linked if their sets of five-word shingles have a Jaccard similarity of at least
    0.8; groups are what links connect.  Words are runs without white space, with A-Z in lower case; a
    text of one to four words has one shingle.  Null texts and texts without words have none and stay
    alone.  Every input row gives a row; rows with a null id can link others but never name a group.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = dict(rows.dtypes)["id"]
    described = cut(rows.mapInArrow(lean(_describe), f"id {id_type}, n bigint, node bigint, check bigint, common bigint"), "shingles")
    texts = described.where("n is not null").drop("common")
    named = texts.where("n > 0").groupBy("node", "check", "n").agg(F.min("id").alias("least"))

    dealt = _deal_out(rows.select("text"), described.where("common is not null"), named)
    dealt = dealt.join(_sizes(dealt).where("texts > 1"), "component", "left_semi")
    place = rows.select(F.xxhash64("id").alias("place"), "text")
    places = broadcast_cells(dealt.select(F.xxhash64("least").alias("place")), "place")
    # the few sets that weren't asked for drop out where sets are joined to the texts dealt out
    sets = cut(place.mapInArrow(lean(_sets_of(places)), "node bigint, shingles binary"), "sets")
    dealt = _split_large(dealt, sets, named)

    tasks = (
        dealt.join(_sizes(dealt).where("texts > 1"), "component")
        .withColumn("own", F.pmod(F.hash("node"), "blocks"))
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .select("node", F.col("component").alias("group"), F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    )
    dealt_sets = sets.join(tasks, "node")
    links = dealt_sets.repartition("group", "i", "j").sortWithinPartitions("group", "i", "j").mapInPandas(_search_groups, "a bigint, b bigint")
    linked = components(links)

    group = named.join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = group.groupBy("component").agg(F.min("least").alias("name"))
    group = group.join(names, "component").select("node", "check", "n", "name")
    return texts.join(group, ["node", "check", "n"], "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("name", "id").alias("component_id")
    )
