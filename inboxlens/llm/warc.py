"""Write web pages to WARC archives and read archives back in byte ranges."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inboxlens.llm.common import make_folder, open_input, open_output, saved
from inboxlens.session import scratch_path

MAGIC = b"\x1f\x8b\x08"  # how a gzip member with the only known method begins
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ_BYTES = 1 << 18
FIELDS = ["record_id", "record_type", "target_uri", "refers_to", "payload_digest", "payload_bytes"]


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None = None,
           date: str = "1970-01-01T00:00:00Z") -> bytes:
    """One gzip member: the page as an HTTP response, or a revisit with its headers only."""
    revisit = refers_to is not None
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
             .encode() + (b"" if revisit else payload))
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{page_id}>",
             f"WARC-Date: {date}", f"WARC-Target-URI: {re.sub(r'\s+', '%20', url or 'about:blank')}",
             f"WARC-Payload-Digest: sha1:{_digest(payload)}"]
    if revisit:
        lines += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    lines += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def write_archives(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Write a record per row of (page_id, url, html) and list the archives: (path, length).

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the smallest
    id is a response and the others are revisits that refer to it. A null html is an empty
    payload. Repeated rows of that smallest id are all responses. Archives of attempts that
    failed are not listed.
    """
    folder = scratch_path(pages.sparkSession, "archives")
    make_folder(folder)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    digests = saved(pages.where(F.length(payload) >= least_bytes).select("page_id", F.sha2(payload, 256).alias("same")),
                    "digests")
    first = digests.groupBy("same").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("rows"))
    revisits = (digests.join(first.where("rows > 1").select("same", "refers_to"), "same")
                .where("page_id > refers_to").select("page_id", "refers_to").distinct())

    def write(batches):
        path = f"{folder}/{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz"
        length, stream = 0, None
        for batch in batches:
            for page_id, url, html, refers_to in zip(*batch.columns):
                stream = stream or open_output(path)
                data = record(page_id.as_py(), url.as_py(), (html.as_py() or "").encode(), refers_to.as_py())
                length += stream.write(data)
        if stream:
            stream.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "length": pa.array([length], pa.int64())})

    rows = pages.select("page_id", "url", "html").join(revisits, "page_id", "left")
    return saved(rows.mapInArrow(write, "path string, length long"), "archive-list")


def _members(stream, start: int, end: int) -> Iterator[bytes]:
    """The content of every record whose gzip member starts in a byte range.

    Bytes that look like the start of a member may be compressed data. They count only if
    what they decode to begins like a WARC record. After a record, the next one follows.
    """
    stream.seek(start)
    at, data = start, stream.read(min(READ_BYTES, end - start) + len(MAGIC) - 1)
    while at < end:
        skip = data.find(MAGIC)
        if skip < 0:
            at, data = at + max(0, len(data) - len(MAGIC) + 1), data[len(data) - len(MAGIC) + 1:]
            more = stream.read(READ_BYTES)
            if not more:
                return
            data += more
            continue
        at, data = at + skip, data[skip:]
        if at >= end:
            return
        member, parts, found, given = zlib.decompressobj(31), [], b"", data
        try:
            while not member.eof:
                parts.append(member.decompress(given))
                if len(found) < 7:
                    found = b"".join(parts)[:7]
                    if found != b"WARC/1."[:len(found)]:
                        raise zlib.error("not a record")
                if not member.eof and not (given := stream.read(READ_BYTES)):
                    if len(found) < 7:
                        raise zlib.error("not a record")
                    raise EOFError(f"a record at byte {at} is cut off")
        except zlib.error:
            # The bytes after the false start are looked through again.
            at += 1
            stream.seek(at)
            data = stream.read(READ_BYTES)
            continue
        yield b"".join(parts)
        data = member.unused_data
        at = stream.tell() - len(data)


def parse_record(content: bytes) -> tuple[dict[str, str], bytes]:
    """The headers of a record, with those of its HTTP block as ``http-...``, and its payload."""
    head, _, rest = content.partition(b"\r\n\r\n")
    headers = _headers(head)
    block = rest[:int(headers["content-length"])]
    if headers.get("content-type", "").startswith("application/http"):
        head, _, block = block.partition(b"\r\n\r\n")
        headers |= {f"http-{name}": value for name, value in _headers(head).items()}
    return headers, block


def _headers(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def read_archives(archives: DataFrame, range_bytes: int = 16 << 20, with_payload: bool = True) -> DataFrame:
    """Read the records of gzipped WARC archives, given as (path, length).

    Archives are cut into byte ranges, each read by a task that owns the records starting in
    it, so that a large archive is read by many tasks. Returns one row per record: record_id,
    record_type, target_uri, refers_to, payload_digest, payload_bytes (of the full payload, also
    for revisits) and, with ``with_payload``, payload. A response whose payload does not have
    the digest in its header raises an error.
    """
    names = FIELDS + ["payload"] * with_payload

    def read(batches):
        for batch in batches:
            for path, start, end in zip(*(column.to_pylist() for column in batch.columns)):
                with open_input(path) as stream:
                    rows, size = [], 0
                    for headers, payload in map(parse_record, _members(stream, start, end)):
                        digest = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
                        kind = headers["warc-type"]
                        if kind == "response" and digest not in (None, _digest(payload)):
                            raise ValueError(f"{path}: {headers['warc-record-id']} has another digest")
                        length = headers.get("http-content-length") if kind == "revisit" else len(payload)
                        rows.append((headers["warc-record-id"].strip("<>"), kind, headers.get("warc-target-uri"),
                                     headers["warc-refers-to"].strip("<>") if "warc-refers-to" in headers else None,
                                     digest, int(length or 0), payload)[:len(names)])
                        size += len(payload) * with_payload
                        if len(rows) >= 1000 or size > 1 << 24:
                            yield table(rows)
                            rows, size = [], 0
                    if rows:
                        yield table(rows)

    def table(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.string()] * 5 + [pa.int64(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)], names=names)

    start = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(range_bytes)))
    ranges = archives.select("path", "length", start.alias("start")).select(
        "path", "start", F.least(F.col("start") + range_bytes, "length").alias("end"))
    count = archives.agg(F.sum(F.ceil(F.col("length") / range_bytes))).first()[0]
    schema = ", ".join(f"{name} {'long' if name == 'payload_bytes' else 'string'}" for name in FIELDS)
    return ranges.repartition(max(1, count or 1)).mapInArrow(read, schema + ", payload binary" * with_payload)
