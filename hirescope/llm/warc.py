"""Web pages in WARC archives, with a reader that survives damage.

The writer makes one gzip member for each record. Among pages with equal payloads one is stored as
a response; the others are revisits that refer to it. The reader checks each member and record.
Where a check fails it searches for the next place where a valid record begins (a gzip member or,
in plain archives, a version line), reports the bytes between as a gap, and goes on.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.session import scratch_path

from .storage import create, one_task_each, open_to_read

MIN_REVISIT_BYTES = 100
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ_BYTES = 1 << 16
VERSION = re.compile(rb"WARC/1\.[01]\r\n")
MEMBER = b"\x1f\x8b\x08"


@dataclass
class Record:
    headers: dict[str, str]
    http: dict[str, str]
    payload: bytes


@dataclass
class Gap:
    """Bytes of an archive that hold no readable record."""

    start: int
    end: int
    reason: str


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """A response with the payload, or a revisit with only its HTTP headers."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    name = "" if page_id is None else page_id
    headers = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<urn:page:{name}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", quote(url or "", safe=":/?#[]@!$&'()*+,;=%~")),
        ("WARC-Payload-Digest", f"sha256:{digest}"),
        ("WARC-Block-Digest", f"sha256:{hashlib.sha256(block).hexdigest()}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if refers_to is not None:
        headers += [("WARC-Refers-To", f"<urn:page:{refers_to}>"), ("WARC-Profile", PROFILE)]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(b":") for line in lines.split(b"\r\n")[1:] if line)
    return {k.decode().lower(): v.strip().decode("utf-8", "replace") for k, _, v in pairs}


def parse(data: bytes, at: int = 0) -> tuple[Record, int]:
    """The record at ``at`` and where it ends. Raises ValueError if a check fails."""
    head = data.find(b"\r\n\r\n", at)
    if not VERSION.match(data, at) or head < 0:
        raise ValueError("no version line")
    headers = _fields(data[at:head])
    length = headers.get("content-length", "")
    end = head + 4 + int(length) if length.isdigit() else -1
    if end < 0 or data[end : end + 4] != b"\r\n\r\n":
        raise ValueError("wrong length")
    block = data[head + 4 : end]
    digest = headers.get("warc-block-digest")
    if digest and digest != f"sha256:{hashlib.sha256(block).hexdigest()}":
        raise ValueError("wrong digest")
    http, _, payload = block.partition(b"\r\n\r\n")
    return Record(headers, _fields(http), payload), end + 4


def _member(data: bytes, more) -> tuple[bytes, int]:
    """The plain bytes of the gzip member that ``data`` begins with, and its size."""
    unpack = zlib.decompressobj(31)
    out, size = [], 0
    while True:
        out.append(unpack.decompress(data))
        size += len(data) - len(unpack.unused_data)
        if unpack.eof:
            return b"".join(out), size
        data = more()
        if not data:
            raise ValueError("cut off")


def read_archive(file: BinaryIO) -> Iterator[Record | Gap]:
    """All readable records of an archive and the gaps between them, in order. One record at a time
    is held in memory; after damage, the bytes up to the next readable record."""
    buffer, at, bad, reason = b"", 0, None, ""
    while True:
        if len(buffer) < READ_BYTES:
            buffer += file.read(READ_BYTES)
        if not buffer:
            break
        try:
            if buffer[:3] == MEMBER:
                ahead: list[bytes] = []

                def more() -> bytes:
                    ahead.append(file.read(READ_BYTES))
                    return ahead[-1]

                try:
                    data, size = _member(buffer, more)
                    found, end = parse(data)
                    if end != len(data):
                        raise ValueError("more than one record in a member")
                finally:
                    buffer += b"".join(ahead)
            else:
                if not VERSION.match(buffer):
                    raise ValueError("no record begins here")
                while True:
                    try:
                        found, size = parse(buffer)
                        break
                    except ValueError as e:
                        # A record may reach beyond what has been read.
                        extra = file.read(len(buffer)) if str(e) != "wrong digest" else b""
                        if not extra:
                            raise
                        buffer += extra
        except (ValueError, zlib.error) as e:
            if bad is None:
                bad, reason = at, str(e)
            # Begin again at the next place that looks like the start of a record.
            skip = 0
            while not skip:
                places = [buffer.find(MEMBER, 1), (VERSION.search(buffer, 1) or re.match(b"", b"")).start() or -1]
                skip = min((p for p in places if p > 0), default=0)
                if not skip:
                    kept = buffer[-9:]
                    extra = file.read(READ_BYTES)
                    at += len(buffer) - len(kept)
                    buffer = kept + extra
                    if not extra:
                        skip = len(buffer)
            buffer, at = buffer[skip:], at + skip
            continue
        if bad is not None:
            yield Gap(bad, at, reason)
            bad = None
        yield found
        buffer, at = buffer[size:], at + size
    if bad is not None:
        yield Gap(bad, at, reason)


def write_archives(pages: DataFrame, folder: str | None = None, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Writes a record for each page and returns the list of archives (``uri``, ``n_records``).

    The payload is the page in UTF-8, empty for NULL. Of pages with equal payloads of at least
    ``MIN_REVISIT_BYTES`` bytes the one with the smallest id is stored; the others are revisits.
    Repeated rows of that page are all stored, as are pages whose equals have no id."""
    spark = pages.sparkSession
    folder = folder or scratch_path(spark, "warc")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(
        F.col(f"`{page_id}`").cast("long").alias("id"), F.col(f"`{url}`").cast("string").alias("url"),
        F.coalesce(F.col(f"`{html}`"), F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha2("html", 256))
    large = F.octet_length("html") >= MIN_REVISIT_BYTES
    first = rows.where(large).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    rows = rows.join(first.where("n > 1 and first is not null").drop("n"), "digest", "left")
    rows = rows.withColumn("refers_to", F.when(~F.col("id").eqNullSafe(F.col("first")), F.col("first")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, n = None, 0
        for batch in batches:
            for i in range(len(batch)):
                row = {c: batch[c][i].as_py() for c in ("id", "url", "html", "digest", "refers_to")}
                if out is None:
                    out, uri = create(f"{folder}/files", ".warc.gz")
                data = record(row["id"], row["url"], row["html"].encode(), row["digest"], row["refers_to"], date)
                pack = zlib.compressobj(3, wbits=31)
                out.write(pack.compress(data) + pack.flush())
                n += 1
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict({"uri": [uri], "n_records": [n]})

    rows.mapInArrow(write, "uri string, n_records long").write.parquet(f"{folder}/list")
    return spark.read.parquet(f"{folder}/list")


RECORDS = (
    "uri string, page_id long, url string, record_type string, refers_to long, payload_bytes long, "
    "payload_digest string, html string, gap_start long, gap_end long, gap_reason string"
)


def _page(name: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", name or "")
    return int(found[1]) if found else None


def read_archives(archives: DataFrame) -> DataFrame:
    """A row for each record of the listed archives (column ``uri``), one task an archive, and one
    for each gap, with ``gap_start``, ``gap_end`` and ``gap_reason`` and no page. The size and
    digest of a response are those of the payload read, those of a revisit stand in its headers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (u for batch in batches for u in batch["uri"].to_pylist()):
            rows, size = [], 0
            with open_to_read(uri) as file:
                for x in read_archive(file):
                    if isinstance(x, Gap):
                        rows.append({"uri": uri, "gap_start": x.start, "gap_end": x.end, "gap_reason": x.reason})
                    else:
                        kind = x.headers.get("warc-type")
                        response = kind == "response"
                        rows.append({
                            "uri": uri, "page_id": _page(x.headers.get("warc-record-id")), "url": x.headers.get("warc-target-uri"),
                            "record_type": kind, "refers_to": _page(x.headers.get("warc-refers-to")),
                            "payload_bytes": len(x.payload) if response else int(x.http.get("content-length", 0)),
                            "payload_digest": hashlib.sha256(x.payload).hexdigest() if response
                            else x.headers.get("warc-payload-digest", "").removeprefix("sha256:"),
                            "html": x.payload.decode("utf-8", "replace") if response else None})
                        size += len(x.payload)
                    if size > 1 << 22 or len(rows) >= 5000:
                        yield pa.RecordBatch.from_pylist(rows, schema=SCHEMA)
                        rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=SCHEMA)

    return one_task_each(archives.select("uri")).mapInArrow(read, RECORDS)


SCHEMA = pa.schema([tuple((name, pa.int64() if kind == "long" else pa.string())) for name, kind in (c.split() for c in RECORDS.split(", "))])
