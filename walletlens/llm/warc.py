"""WARC archives in seekable Zstandard bundles.

A bundle is one file. Its records lie in independent Zstandard frames, so a
reader can decompress any frame alone. Behind them come a skippable frame with
the record index (record id, frame, offset inside the decompressed frame,
length) and the seek table of the Zstandard seekable format.

Bundles are written by Spark's own file writer and read by its binary-file
reader, so they can lie in any store that Spark reaches, and a repeated or lost
task leaves no half-written bundle behind.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import struct
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlens.llm.common import salted_lookup

_SKIPPABLE = 0x184D2A5E
_INDEX = 0x184D2A50
# The seekable format ends every file with these bytes.
_SEEK_MAGIC = b"\xb1\xea\x92\x8f"

RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, payload binary"
INDEX = "page_id long, path string, frame int, offset long, length long"


def link_repeats(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``page_id``, ``sha1`` and ``refers_to`` of the pages whose payload another page holds too.

    Of equal payloads of at least ``min_bytes`` bytes, the largest page id is
    referred to. Rows without a page id are never linked.
    """
    hashed = pages.where(F.col("page_id").isNotNull() & (F.length("payload") >= min_bytes)).select(
        "page_id", F.sha1("payload").alias("sha1")
    )
    groups = (
        hashed.groupBy("sha1")
        .agg(F.max("page_id").alias("refers_to"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    linked = salted_lookup(hashed, groups, "sha1", F.col("page_id")).where("refers_to != page_id")
    return linked.distinct()


def write_archive(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    bundle_bytes: int = 16 << 20,
    frame_bytes: int = 1 << 20,
    captured: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write one WARC record per row of ``pages`` (page_id, url, html) to bundles in ``folder``.

    A null html is an empty payload. Pages whose payload a page with a larger
    id repeats become revisit records without a body. Repeated rows each get
    their record; an empty table gives an empty folder. Other columns are
    ignored.
    """
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"),
    )
    links = link_repeats(rows, min_revisit_bytes)
    rows = rows.withColumn("sha1", F.sha1("payload")).join(links, ["page_id", "sha1"], "left")

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bundle, frame = _Bundle(), []
        number = size = 0
        for batch in frames:
            for row in zip(batch["page_id"], batch["url"], batch["payload"], batch["refers_to"], strict=True):
                page_id, refers_to = (None if pd.isna(x) else int(x) for x in (row[0], row[3]))
                frame.append((page_id, _record(page_id, row[1], row[2], refers_to, captured)))
                size += len(frame[-1][1])
                if size >= frame_bytes:
                    bundle.add(frame)
                    frame, size = [], 0
                if bundle.size >= bundle_bytes:
                    yield pd.DataFrame({"part": [number], "value": [bundle.finish()]})
                    bundle, number = _Bundle(), number + 1
        if frame:
            bundle.add(frame)
        if bundle.size:
            yield pd.DataFrame({"part": [number], "value": [bundle.finish()]})

    bundles = rows.mapInPandas(pack, "part int, value binary")
    # One row is one file; the writer's line end is the seek table's magic number.
    bundles.withColumn("value", F.col("value").cast("string")).select("value").write.option("maxRecordsPerFile", 1).option(
        "lineSep", _SEEK_MAGIC.decode("latin-1")
    ).option("encoding", "ISO-8859-1").text(folder)


class _Bundle:
    def __init__(self) -> None:
        self.frames: list[bytes] = []
        self.table: list[tuple[int, int]] = []
        self.index: list[tuple[int | None, int, int, int]] = []
        self.size = 0

    def add(self, records: list[tuple[int | None, bytes]]) -> None:
        offset = 0
        for page_id, record in records:
            self.index.append((page_id, len(self.frames), offset, len(record)))
            offset += len(record)
        data = zstandard.ZstdCompressor(level=3).compress(b"".join(r for _, r in records))
        self.frames.append(data)
        self.table.append((len(data), offset))
        self.size += len(data)

    def finish(self) -> bytes:
        """The file's bytes but for the closing magic number."""
        packed = zstandard.ZstdCompressor().compress(json.dumps(self.index).encode())
        index = struct.pack("<II", _INDEX, len(packed)) + packed
        entries = [*self.table, (len(index), 0)]
        seek = b"".join(struct.pack("<II", *e) for e in entries) + struct.pack("<IB", len(entries), 0)
        return b"".join([*self.frames, index, struct.pack("<II", _SKIPPABLE, len(seek) + 4), seek])


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, captured: str) -> bytes:
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url) if isinstance(url, str) else ""
    body = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": captured,
        "WARC-Target-URI": target or "about:blank",
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "X-Payload-Length": str(len(payload)),
    }
    if refers_to is not None:
        fields["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    fields["Content-Type"] = "application/http; msgtype=response"
    fields["Content-Length"] = str(len(body))
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + body + b"\r\n\r\n"


def _seek_table(data: bytes) -> list[tuple[int, int, int]]:
    """Start, compressed and decompressed size of each frame."""
    if data[-4:] != _SEEK_MAGIC:
        raise ValueError("not a seekable bundle")
    count, _ = struct.unpack("<IB", data[-9:-4])
    entries = list(struct.iter_unpack("<II", data[-9 - 8 * count : -9]))
    out, start = [], 0
    for packed, plain in entries:
        out.append((start, packed, plain))
        start += packed
    return out


def _index(data: bytes, table: list[tuple[int, int, int]]) -> list[list]:
    start, size, _ = table[-1]
    return json.loads(zstandard.ZstdDecompressor().decompress(data[start + 8 : start + size]))


def _parse(record: bytes) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    body = rest[: int(fields["Content-Length"])]
    payload = body.partition(b"\r\n\r\n")[2]
    number = lambda name: int(x) if (x := fields.get(name, "")[10:-1]) else None
    if fields["WARC-Type"] == "response":
        size, digest = len(payload), _digest(payload)
        if f"sha1:{digest}" != fields["WARC-Payload-Digest"]:
            raise ValueError(f"payload of {fields['WARC-Record-ID']} does not match its digest")
    else:
        size, digest, payload = int(fields["X-Payload-Length"]), fields["WARC-Payload-Digest"][5:], None
    return number("WARC-Record-ID"), size, digest, fields["WARC-Type"], number("WARC-Refers-To"), fields["WARC-Target-URI"], payload


def _bundles(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.format("binaryFile").load(folder).select("path", "content")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Where each record lies: bundle path, frame number, offset and length inside the frame."""

    def entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, data in zip(batch["path"], batch["content"], strict=True):
                found = pd.DataFrame(_index(data, _seek_table(data)), columns=["page_id", "frame", "offset", "length"])
                yield found.assign(path=path, page_id=found["page_id"].astype("Int64"))[["page_id", "path", "frame", "offset", "length"]]

    return _bundles(spark, folder).mapInPandas(entries, INDEX)


def read_archive(spark: SparkSession, folder: str, page_ids: list[int] | None = None, payloads: bool = True) -> DataFrame:
    """The records in ``folder``; with ``page_ids``, only those, decompressing no other frame.

    The payload of a revisit record is null: it lies in the record it refers to.
    """
    wanted = None if page_ids is None else set(page_ids)
    columns = [c.split()[0] for c in RECORDS.split(", ")]

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for data in batch["content"]:
                table = _seek_table(data)
                by_frame: dict[int, list[tuple[int, int]]] = {}
                for page_id, frame, offset, length in _index(data, table):
                    if wanted is None or page_id in wanted:
                        by_frame.setdefault(frame, []).append((offset, length))
                for frame, places in by_frame.items():
                    start, size, _ = table[frame]
                    plain = zstandard.ZstdDecompressor().decompress(data[start : start + size])
                    found = pd.DataFrame([_parse(plain[o : o + n]) for o, n in places], columns=columns)
                    if not payloads:
                        found["payload"] = None
                    yield found.astype({"page_id": "Int64", "refers_to": "Int64"})

    return _bundles(spark, folder).mapInPandas(records, RECORDS)
