"""WARC archives of pages, with repeated payloads stored once, and a parallel reader.

An archive can be read from any point, but a page may itself hold what looks like the
start of a record.  So tasks take every such place in their range for a candidate and
tell where its record would end; only candidates that a chain of records from the start
of the file reaches are records.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.cells import broadcast_cells, may_hold
from encore.llm.storage import open_folder
from encore.session import cut, scratch_path

VERSION = b"WARC/1.1\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
#: Ends a header, and a record.
END = b"\r\n\r\n"
SPLIT_BYTES = 16 << 20
#: Bytes read past a range at first, as its last header may end there; longer headers are read on.
HEADER_BYTES = 1 << 16
#: Bytes of records read at once.
READ_BYTES = 1 << 20
#: No length with more digits fits a file.
DIGITS = 18
FIELD = re.compile(rb"([A-Za-z-]+): ([^\r\n]*)\r\n")


def _record(page, url: str | None, payload: bytes, digest: bytes, response, date: str) -> bytes:
    revisit = response is not None and response != page
    lines = [
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if page is None else page}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(digest).decode()}",
        f"WARC-Payload-Length: {len(payload)}",
        "Content-Type: application/http;msgtype=response",
    ]
    if url:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if revisit:
        lines += [f"WARC-Refers-To: <urn:page:{response}>", f"WARC-Profile: {PROFILE}"]
    block = HTTP_HEAD if revisit else HTTP_HEAD + payload
    head = "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""])
    return VERSION + head.encode() + block + b"\r\n\r\n"


def write_warc(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", id_col: str = "page_id") -> DataFrame:
    """Write a record for every row of ``pages`` (id, ``url``, ``html``); returns ``file`` and ``size`` of the archives.

    The payload is the html in UTF-8, empty if null.  Of equal payloads, the one with the largest id is
    stored as a response, and the others refer to it; rows with a null id are always stored in full.
    Only pages whose payload may be repeated are shuffled; the others are written where they are read.
    """
    rows = pages.select(F.col(id_col).alias("id"), "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("digest", F.unhex(F.sha1("payload")))
    kept = rows.where("id is not null").groupBy("digest").agg(F.max("id").alias("response"), F.count("*").alias("pages"))
    repeated = cut(kept.where("pages > 1").select("digest", "response"), "repeated")
    place = F.xxhash64("digest")
    cells = broadcast_cells(repeated.select(place.alias("place")), "place")

    @F.pandas_udf("boolean")
    def may_repeat(places: pd.Series) -> pd.Series:
        return pd.Series(may_hold(cells.value, places.to_numpy().view(np.uint64)))

    marked = rows.withColumn("shared", may_repeat(place))
    single = marked.where("not shared").withColumn("response", F.col("id"))
    shared = marked.where("shared").join(repeated, "digest", "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        # a repeated task writes an archive of its own; only those that the written list names are ever read
        name, size = f"{path}/pages-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc", 0
        with system.open_output_stream(name) as out:
            for batch in batches:
                for page, url, payload, digest, response in zip(*(batch.column(c) for c in ("id", "url", "payload", "digest", "response"))):
                    page = page.as_py()
                    other = None if page is None else response.as_py()
                    record = _record(page, url.as_py(), payload.as_py(), digest.as_py(), other, date)
                    size += out.write(record) or len(record)
        if size:
            yield pa.RecordBatch.from_pydict({"file": [name], "size": [size]})

    return cut(single.unionByName(shared).drop("shared").mapInArrow(write, "file string, size bigint"), "archives")


def _number(field: bytes | None) -> int | None:
    """A header's count of bytes; null if it is missing, no number or beyond any file's size."""
    return int(field) if field and field.isdigit() and len(field) <= DIGITS else None


def _candidates(folder: str):
    """Every place in a range of an archive where a record may start, and where that record would end.

    Only headers are read here: a page may hold any number of false ones, of any stated length.
    """
    schema = "file string, part int, at bigint, next bigint, leaves bigint"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, _ = open_folder(folder)
        for batch in batches:
            for name, size, part in zip(batch["file"], batch["size"], batch["part"]):
                low, high = part * SPLIT_BYTES, min(size, (part + 1) * SPLIT_BYTES)
                found = []
                with system.open_input_file(name) as file:
                    base = max(0, low - len(END))
                    data = file.read_at(min(size, high + HEADER_BYTES) - base, base)
                    at = data.find(VERSION, low - base)
                    while 0 <= at < high - base:
                        if base + at and data[at - len(END) : at] != END:  # every record but the first follows the end of another
                            at = data.find(VERSION, at + 1)
                            continue
                        end = data.find(END, at)
                        while end < 0 and base + len(data) < size:
                            read = len(data)
                            data += file.read_at(min(read, size - base - read), base + read)
                            end = data.find(END, max(at, read - len(END)))
                        fields = dict(FIELD.findall(data, at, end + 2)) if end > 0 else {}
                        length = _number(fields.get(b"Content-Length"))
                        if length is not None and b"WARC-Record-ID" in fields:
                            after = base + end + len(END) + length + len(END)
                            if after <= size:
                                found.append((base + at, after))
                        at = data.find(VERSION, at + 1)
                if not found:
                    continue
                # where the chain from each candidate leaves this range
                leaves: dict[int, int] = {}
                for start, after in reversed(found):
                    leaves[start] = after if after >= high else leaves.get(after, -1)
                rows = pd.DataFrame(found, columns=["at", "next"])
                yield rows.assign(file=name, part=part, leaves=[leaves[a] for a in rows["at"]])[[f.split()[0] for f in schema.split(", ")]]

    return run, schema


def _content(record: bytes) -> tuple:
    """Page, type, page referred to, and the payload's digest and length: of what is stored, or else as stated."""
    head, _, block = record.partition(END)
    fields = dict(FIELD.findall(head + b"\r\n"))
    page = lambda key: fields.get(key, b"").removeprefix(b"<urn:page:").removesuffix(b">").decode() or None
    kind = fields.get(b"WARC-Type", b"").decode()
    if kind == "revisit":
        stated = fields.get(b"WARC-Payload-Digest", b"").removeprefix(b"sha1:").decode()
        return page(b"WARC-Record-ID"), kind, page(b"WARC-Refers-To"), stated, _number(fields.get(b"WARC-Payload-Length"))
    payload = memoryview(block)[block.find(END) + len(END) : -len(END)]
    return page(b"WARC-Record-ID"), kind, None, base64.b32encode(hashlib.sha1(payload).digest()).decode(), len(payload)


def _records(folder: str):
    """Reads the records on the chain from where each range is entered; candidates come by range and place."""
    schema = "file string, at bigint, id string, type string, refers_to string, digest string, length bigint"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, _ = open_folder(folder)
        key = due = name = file = None
        base, data = 0, b""
        for rows in batches:
            found = []
            for path, part, at, after, entered in zip(rows["file"], rows["part"], rows["at"], rows["next"], rows["entered"]):
                if (path, part) != key:
                    key, due = (path, part), entered
                if at != due:
                    continue
                due = after
                if path != name:
                    if file:
                        file.close()
                    name, file, data = path, system.open_input_file(path), b""
                if not base <= at <= after <= base + len(data):
                    base, data = at, file.read_at(max(after - at, READ_BYTES), at)
                found.append((path, at, *_content(data[at - base : after - base])))
            if found:
                yield pd.DataFrame(found, columns=[f.split()[0] for f in schema.split(", ")])
        if file:
            file.close()

    return run, schema


def read_warc(archives: DataFrame, folder: str) -> DataFrame:
    """``file``, place (``at``), ``id``, ``type``, ``refers_to``, ``digest`` and ``length`` of every record in the listed archives."""
    parts = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = archives.withColumn("part", F.explode(F.sequence(F.lit(0), ((F.col("size") - 1) / SPLIT_BYTES).cast("int"))))
    found = cut(ranges.repartition(parts, "file", "part").mapInPandas(*_candidates(folder)), "candidates")
    jumps = found.select("file", "at", "leaves")
    entered, known = cut(jumps.where("at = 0").select("file", "at"), "entries"), 0
    while (n := entered.count()) > known:
        known = n
        reached = entered.join(jumps, ["file", "at"]).select("file", F.col("leaves").alias("at"))
        entered = cut(entered.union(reached.where("at >= 0")).distinct(), "entries")
        further = jumps.select("file", F.col("at").alias("leaves"), F.col("leaves").alias("beyond"))
        jumps = cut(jumps.join(further, ["file", "leaves"], "left").select("file", "at", F.coalesce("beyond", "leaves").alias("leaves")), "jumps")
    # the end of a file is no entry
    entries = entered.join(found, ["file", "at"], "left_semi").select("file", (F.col("at") / SPLIT_BYTES).cast("int").alias("part"), F.col("at").alias("entered"))
    # a record may begin past the range that the one before it ends in, but each range is entered once
    ordered = found.join(entries, ["file", "part"]).repartition(parts, "file", "part").sortWithinPartitions("file", "part", "at")
    return ordered.mapInPandas(*_records(folder))


def archive_report(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write all pages as WARC records, read the archives back, and describe each page's record."""
    folder = folder or scratch_path(pages.sparkSession, "warc")
    id_type = dict(pages.dtypes)["page_id"]
    return read_warc(write_warc(pages, folder), folder).select(
        F.col("id").cast(id_type).alias("page_id"), F.col("length").alias("payload_bytes"), F.col("digest").alias("payload_digest"),
        F.col("type").alias("record_type"), F.col("refers_to").cast(id_type).alias("refers_to"),
    )
