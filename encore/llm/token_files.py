"""Token ids in binary files of patched frame-of-reference blocks.

A block holds BLOCK ids.  It stores their minimum, their distances from it packed at the
width that fits PACKED_SHARE of them, and the others in a list of exceptions.  A file ends
with where each block starts and with the id and length of every document, so that any
document can be read alone.

    file:    blocks, starts (u64 each), documents (Arrow stream), u64 number of ids,
             u64 bytes of the documents, u32 number of blocks, MAGIC
    block:   u32 minimum, u8 width, u16 number of exceptions, packed distances,
             exceptions' places (u16 each), exceptions' distances (u32 each)
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from encore.llm.bpe import default_path, encoder, text_chunks
from encore.llm.storage import open_folder
from encore.session import cut, scratch_path

BLOCK = 1024
PACKED_SHARE = 0.95
MAGIC = b"PFORIDS1"
HEAD, HEAD_BYTES = "<IBH", 7
TAIL, TAIL_BYTES = "<QQI8s", 28
END_OF_TEXT = 1
#: Blocks that are packed or unpacked together.
RUN = 512


def pack(ids: np.ndarray) -> list[bytes]:
    """Blocks of ids; the last one may be filled up with copies of its last id."""
    grid = np.pad(ids, (0, -len(ids) % BLOCK), mode="edge").reshape(-1, BLOCK)
    low = grid.min(1)
    far = grid - low[:, None]
    fitted = np.partition(far, int(PACKED_SHARE * (BLOCK - 1)), axis=1)[:, int(PACKED_SHARE * (BLOCK - 1))]
    widths = np.ceil(np.log2(fitted.astype(np.float64) + 1)).astype(int)
    out: list[bytes] = [b""] * len(grid)
    for width in np.unique(widths).tolist():
        rows = np.flatnonzero(widths == width)
        own = far[rows]
        size = 16 if width <= 16 else 32
        bits = np.unpackbits(own.astype(f">u{size // 8}").view(np.uint8).reshape(len(rows), BLOCK, -1), axis=2)
        packed = np.packbits(bits[:, :, size - width :].reshape(len(rows), -1), axis=1)
        row, place = np.nonzero(own >= 1 << width)
        cuts = np.searchsorted(row, np.arange(len(rows) + 1))
        places, values = place.astype("<u2"), own[row, place].astype("<u4")
        for k, i in enumerate(rows.tolist()):
            a, b = cuts[k], cuts[k + 1]
            head = struct.pack(HEAD, int(low[i]), width, b - a)
            out[i] = head + packed[k].tobytes() + places[a:b].tobytes() + values[a:b].tobytes()
    return out


def unpack(blocks: list[bytes]) -> np.ndarray:
    heads = [struct.unpack_from(HEAD, b) for b in blocks]
    widths = np.array([h[1] for h in heads])
    out = np.empty((len(blocks), BLOCK), np.uint32)
    for width in np.unique(widths).tolist():
        rows = np.flatnonzero(widths == width)
        size, end = 16 if width <= 16 else 32, HEAD_BYTES + BLOCK * width // 8
        packed = np.frombuffer(b"".join(blocks[i][HEAD_BYTES : end] for i in rows), np.uint8).reshape(len(rows), -1)
        bits = np.zeros((len(rows), BLOCK, size), np.uint8)
        if width:
            bits[:, :, size - width :] = np.unpackbits(packed, axis=1).reshape(len(rows), BLOCK, width)
        out[rows] = np.packbits(bits, axis=2).view(f">u{size // 8}")[:, :, 0]
        for i in rows.tolist():
            if n := heads[i][2]:
                places = np.frombuffer(blocks[i], "<u2", n, end)
                out[i, places] = np.frombuffer(blocks[i], "<u4", n, end + 2 * n)
    return (out + np.array([h[0] for h in heads], np.uint32)[:, None]).ravel()


def _writer(folder: str, tokenizer: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(tokenizer)
        system, path = open_folder(folder)
        part = TaskContext.get().partitionId()
        # a repeated task writes a file of its own; only files that the written list names are ever read
        name = f"{path}/ids-{part:06d}-{uuid.uuid4().hex}"
        end = struct.pack("<I", end_id)
        starts, at, waiting, total, documents = [], 0, bytearray(), 0, []
        with system.open_output_stream(name) as out:

            def flush(size: int) -> None:
                nonlocal at
                for i in range(0, size, 4 * BLOCK * RUN):
                    for block in pack(np.frombuffer(bytes(waiting[i : min(size, i + 4 * BLOCK * RUN)]), "<u4")):
                        out.write(block)
                        starts.append(at)
                        at += len(block)
                del waiting[:size]

            for batch in batches:
                sizes = []
                for _, texts in text_chunks(batch.column("text")):
                    for ids, _ in coder.encode(texts, decode=False):
                        waiting += ids + end
                        sizes.append(len(ids) // 4 + 1)
                    flush(len(waiting) // (4 * BLOCK) * 4 * BLOCK)
                documents.append(pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sizes, pa.int64())], names=["id", "n"]))
                total += sum(sizes)
            if not documents:
                return
            flush(len(waiting))
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, documents[0].schema) as stream:
                for rows in documents:
                    stream.write_batch(rows)
            listed = sink.getvalue()
            out.write(np.array(starts, "<u8").tobytes())
            out.write(listed)
            out.write(struct.pack(TAIL, total, listed.size, len(starts), MAGIC))
        yield pa.RecordBatch.from_pydict({"part": [part], "file": [name], "n_ids": [total]})

    return run


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str | None = None, end_id: int = END_OF_TEXT, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Write the ids of all documents in ascending order of their id; returns the list of files.

    ``end_id`` is put after each document.  A null text counts as empty and has the end id alone;
    null ids come first, repeated ids one after another.  The list has ``file``, ``n_ids`` and
    ``start``, the number of ids in all files before it.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    written = (
        rows.repartitionByRange(parts, "id")
        .sortWithinPartitions("id")
        .mapInArrow(_writer(folder, tokenizer or default_path(), end_id), "part bigint, file string, n_ids bigint")
    )
    before = W.orderBy("part").rowsBetween(W.unboundedPreceding, -1)  # a row for each file
    return cut(written, "token-files").withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def _reader(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = open_folder(folder)
        for batch in batches:
            for name, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist()):
                with system.open_input_file(name) as file:
                    size = file.size()
                    total, listed, blocks, magic = struct.unpack(TAIL, file.read_at(TAIL_BYTES, size - TAIL_BYTES))
                    if magic != MAGIC:
                        raise ValueError(f"{name} is not a file of token ids")
                    listed_at = size - TAIL_BYTES - listed
                    index_at = listed_at - 8 * blocks
                    starts = [*np.frombuffer(file.read_at(8 * blocks, index_at), "<u8").tolist(), index_at]
                    ready, done = np.zeros(0, np.uint32), 0
                    for rows in pa.ipc.open_stream(file.read_at(listed, listed_at)):
                        for first in range(0, len(rows), 256):
                            some = rows.slice(first, 256)
                            sizes = some.column("n").to_numpy()
                            pieces, have, need = [ready], len(ready), int(sizes.sum())
                            while have < need:
                                edges = starts[done : done + RUN + 1]
                                data = file.read_at(edges[-1] - edges[0], edges[0])
                                pieces.append(unpack([data[a - edges[0] : b - edges[0]] for a, b in zip(edges, edges[1:])]))
                                have, done = have + len(pieces[-1]), done + len(edges) - 1
                            ready = np.concatenate(pieces)
                            ends = np.cumsum(sizes)
                            ids = [ready[e - n : e].astype("<u4").tobytes() for e, n in zip(ends.tolist(), sizes.tolist())]
                            yield pa.RecordBatch.from_arrays(
                                [some.column("id"), pa.array(start + ends - sizes), pa.array(ids, pa.binary())], names=["id", "start", "ids"]
                            )
                            start, ready = start + need, ready[need:]

    return run


def read_token_files(files: DataFrame, folder: str, id_type: str = "bigint") -> DataFrame:
    """``id``, ``start`` and ``ids`` (with the end id) of every document in the listed files."""
    parts = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.select("file", "start").repartition(parts, "file").mapInArrow(_reader(folder), f"id {id_type}, start bigint, ids binary")


def token_file_report(docs: DataFrame, tokenizer: str | None = None, folder: str | None = None) -> DataFrame:
    """Write all documents' ids, read the files back, and say where each document lies and what its ids' checksum is."""
    folder = folder or scratch_path(docs.sparkSession, "token-ids")
    back = read_token_files(write_token_files(docs, folder, tokenizer), folder, dict(docs.dtypes)["doc_id"])
    return back.select(
        F.col("id").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
