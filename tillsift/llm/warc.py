"""Writing web pages to WARC archives and reading archives in parallel.

Each record is a gzip member of its own.  A reading task takes a byte range of
a file, looks for gzip members in it, accepts those that decode to a WARC
header, and owns the records that start inside its range.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsift.llm.shared import open_store, stored

MAGIC = b"\x1f\x8b\x08"
READ_BYTES = 1 << 20


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int, url: str | None, payload: bytes, digest: str, size: int, refers_to: int | None, date: str) -> bytes:
    """One response record, or a revisit record that holds only the HTTP header."""
    body = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode() + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}"]
    if url:
        head.append("WARC-Target-URI: " + quote(url, safe=":/?#[]@!$&'()*+,;=%~"))
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    head += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n", 6, mtime=0)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as WARC files in a shared folder.

    Of pages with equal html the one with the smallest page_id is written in
    full, the others as revisits of it; null html is an empty payload.
    Returns ``path``, ``bytes`` and ``records`` of the files.  A repeated task
    writes a new file, and only the files listed here belong to the archive.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("html"))
    digests = stored(rows.select("page_id", F.sha1("html").alias("digest")), "digests")
    firsts = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"))
    revisits = digests.join(firsts, "digest").filter("page_id <> refers_to").select("page_id", "refers_to")
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = open_store(folder)
        path, size, count = f"{root}/{uuid.uuid4().hex}.warc.gz", 0, 0
        first = next((b for b in batches if len(b)), None)
        if first is None:
            return
        system.create_dir(root, recursive=True)
        with system.open_output_stream(path, compression=None) as out:
            while first is not None:
                for row in first.to_pylist():
                    html, refers_to = row["html"], row["refers_to"]
                    member = _record(row["page_id"], row["url"], html if refers_to is None else b"", payload_digest(html), len(html), refers_to, date)
                    out.write(member)
                    size, count = size + len(member), count + 1
                first = next(batches, None)
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{path.rpartition('/')[2]}"], "bytes": [size], "records": [count]})

    return stored(rows.join(revisits, "page_id", "left").mapInArrow(write, "path string, bytes bigint, records bigint"), "archives")


def _members(source, start: int, end: int) -> Iterator[bytes]:
    """Decoded WARC records whose gzip member starts in [start, end)."""
    size, at, buffer, base = source.size(), start, b"", start
    while at < end:
        found = buffer.find(MAGIC, at - base)
        if found < 0 or base + found + len(MAGIC) > base + len(buffer):
            keep = max(at, base + len(buffer) - len(MAGIC) + 1)
            buffer, base = buffer[keep - base :], keep
            more = source.read_at(min(READ_BYTES, size - base - len(buffer)), base + len(buffer)) if base + len(buffer) < size else b""
            if not more:
                return
            buffer, at = buffer + more, base
            continue
        at = base + found
        if at >= end:
            return
        record, used = _decode(source, at, size)
        if record is None:
            at += 1
            continue
        yield record
        at += used
        if at > base + len(buffer):
            buffer, base = b"", at


def _decode(source, at: int, size: int) -> tuple[bytes | None, int]:
    """The record that starts at a byte and its packed length, or None if no record starts there."""
    decoder, parts, place, step = zlib.decompressobj(31), [], at, 4096
    try:
        while not decoder.eof and place < size:
            packed = source.read_at(min(step, size - place), place)
            parts.append(decoder.decompress(packed))
            place += len(packed)
            if len(parts) == 1 and not parts[0].startswith(b"WARC/1."):
                return None, 0
            step = READ_BYTES
    except zlib.error:
        return None, 0
    return (b"".join(parts), place - len(decoder.unused_data) - at) if decoder.eof else (None, 0)


def _fields(head: bytes) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])}


def read_archives(spark: SparkSession, files: DataFrame, split_bytes: int = 32 << 20) -> DataFrame:
    """Read the records of archive ``files`` (path, bytes), split into byte ranges.

    Returns ``record_id``, ``record_type``, ``refers_to``, ``url``,
    ``payload`` (null for a revisit), ``payload_bytes`` and
    ``payload_digest``, both of the full payload.  A response whose payload
    does not match its digest raises an error.
    """
    starts = files.select("path", "bytes", F.explode(F.sequence(F.lit(0), F.greatest(F.col("bytes") - 1, F.lit(0)), F.lit(split_bytes))).alias("start"))
    ranges = starts.select("path", "start", F.least(F.col("start") + split_bytes, "bytes").alias("end"))
    schema = "record_id string, record_type string, refers_to string, url string, payload binary, payload_bytes bigint, payload_digest string"
    names = [part.split()[0] for part in schema.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            system, path = open_store(row["path"])
            rows, held = [], 0
            with system.open_input_file(path) as source:
                for record in _members(source, row["start"], row["end"]):
                    head, _, rest = record.partition(b"\r\n\r\n")
                    fields = _fields(head)
                    http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
                    digest = fields["warc-payload-digest"].removeprefix("sha1:")
                    if fields["warc-type"] == "revisit":
                        payload, length = None, int(_fields(http)["content-length"])
                    elif payload_digest(payload) != digest:
                        raise ValueError(f"{path}: record {fields['warc-record-id']} does not match its digest")
                    else:
                        length = len(payload)
                    rows.append((fields["warc-record-id"], fields["warc-type"], fields.get("warc-refers-to"), fields.get("warc-target-uri"), payload, length, digest))
                    held += len(payload or b"")
                    if held > 16 << 20 or len(rows) >= 5000:
                        yield _batch(rows, names)
                        rows, held = [], 0
            if rows:
                yield _batch(rows, names)

    tasks = max(1, min(ranges.count(), spark.sparkContext.defaultParallelism * 4))
    return ranges.repartition(tasks).mapInArrow(read, schema)


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = (pa.string(),) * 4 + (pa.binary(), pa.int64(), pa.string())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)
