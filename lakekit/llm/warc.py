"""Web archives (WARC 1.1): writing pages as records and reading them back.

Long records are cut into segments, so that no record, and no archive file, grows with the
longest page. Reading groups the segments by the record they continue, puts them in order,
verifies the total length and takes the payload out of its chunked transfer framing.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = b"WARC/1.1\r\n"
BREAK = b"\r\n\r\n"
SEGMENT_BYTES = 32 << 10
ARCHIVE_BYTES = 8 << 20
CHUNK_BYTES = 8 << 10
#: Payloads below this size are stored again rather than referred to.
REVISIT_FROM = 100


def frame_chunks(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """The payload in HTTP chunked transfer coding."""
    chunks = (payload[i : i + size] for i in range(0, len(payload), size))
    return b"".join(b"%x\r\n%b\r\n" % (len(c), c) for c in chunks) + b"0\r\n\r\n"


def decode_chunks(body: bytes) -> bytes | None:
    """The payload of a chunked body, or None if the framing is damaged."""
    out, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        try:
            size = int(body[at:end].split(b";")[0], 16) if end >= 0 else -1
        except ValueError:
            return None
        if size == 0:
            return b"".join(out)
        if size < 0 or body[end + 2 + size : end + 4 + size] != b"\r\n":
            return None
        out.append(body[end + 2 : end + 2 + size])
        at = end + 4 + size


def _record(fields: dict[str, object], block: bytes) -> bytes:
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return VERSION + head.encode() + b"Content-Length: %d\r\n\r\n" % len(block) + block


def page_records(key: str | None, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str, segment_bytes: int) -> Iterator[bytes]:
    """The records of one page: a revisit, or a response and its continuations."""
    name = f"urn:page:{'' if key is None else key}"
    record_id = f"<{name}#{uuid.uuid4().hex}>"
    url = None if url is None else " ".join(url.split())
    fields = {"WARC-Type": "response", "WARC-Record-ID": record_id, "WARC-Date": date, "WARC-Target-URI": url, "WARC-Payload-Digest": f"sha256:{digest}"}
    if refers_to is not None:
        fields |= {"WARC-Type": "revisit", "WARC-Refers-To": f"<urn:page:{refers_to}>"}
        fields |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", "Content-Type": "application/http;msgtype=response"}
        yield _record(fields, b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n" % len(payload))
        return
    message = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n" + frame_chunks(payload)
    fields["Content-Type"] = "application/http;msgtype=response"
    if len(message) <= segment_bytes:
        yield _record(fields, message)
        return
    parts = [message[i : i + segment_bytes] for i in range(0, len(message), segment_bytes)]
    yield _record(fields | {"WARC-Segment-Number": 1}, parts[0])
    for number, part in enumerate(parts[1:], 2):
        more = {"WARC-Type": "continuation", "WARC-Record-ID": f"<{name}#{uuid.uuid4().hex}>", "WARC-Date": date, "WARC-Segment-Origin-ID": record_id, "WARC-Segment-Number": number}
        yield _record(more | {"WARC-Segment-Total-Length": len(message) if number == len(parts) else None}, part)


def mark_revisits(pages: DataFrame) -> DataFrame:
    """Add ``digest`` and ``refers_to``: of equal payloads of ``REVISIT_FROM`` bytes or more,
    all but the page with the smallest key refer to that one."""
    hashed = pages.withColumn("digest", F.sha2("payload", 256))
    groups = hashed.filter(F.octet_length("payload") >= REVISIT_FROM).groupBy("digest").agg(F.min("key").alias("first"), F.count("*").alias("copies"))
    copies = hashed.select("key", "digest").join(groups.filter("copies > 1"), "digest").filter("key <> first")
    # Payloads are dealt by key, since copies of one page may be a third of all rows. Only
    # rows that share a key need the hash to tell them apart.
    mark = F.xxhash64("digest").alias("mark")
    copies = copies.select("key", mark, F.col("first").alias("refers_to")).distinct()
    return hashed.withColumn("mark", mark).join(copies, ["key", "mark"], "left").drop("mark")


def write_archives(pages: DataFrame, path: str, key_col: str = "page_id", url_col: str = "url", payload_col: str = "html", date: str = "2025-01-01T00:00:00Z", segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write pages as gzipped WARC files of about ``ARCHIVE_BYTES`` into a new folder.

    A null payload is an empty one. Every row becomes a record, repeated rows too; a page
    without a key can't be referred to. An empty table gives archives without records.
    """
    picked = pages.select(F.col(key_col).alias("key"), F.col(url_col).cast("string").alias("url"), F.coalesce(F.col(payload_col).cast("binary"), F.lit(b"")).alias("payload"))
    ready = mark_revisits(picked).select(F.col("key").cast("string"), "url", "payload", "digest", F.col("refers_to").cast("string"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("key", "url", "payload", "digest", "refers_to"))):
                for record in page_records(*(x.as_py() for x in row), date, segment_bytes):
                    waiting.append(record)
                    size += len(record)
                    if size >= ARCHIVE_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array([BREAK.join(waiting)], pa.binary())], ["archive"])
                        waiting, size = [], 0
        if waiting:
            yield pa.RecordBatch.from_arrays([pa.array([BREAK.join(waiting)], pa.binary())], ["archive"])

    # One row is one file; the line separator closes its last record.
    archives = ready.mapInArrow(pack, "archive binary").select(F.col("archive").cast("string"))
    archives.write.option("lineSep", BREAK.decode()).option("compression", "gzip").option("maxRecordsPerFile", 1).text(path)


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of an archive."""
    at = 0
    while at < len(data):
        end = data.find(BREAK, at)
        if not data.startswith(VERSION, at) or end < 0:
            raise ValueError(f"no WARC record at byte {at}")
        fields = dict(line.split(": ", 1) for line in data[at + len(VERSION) : end].decode().split("\r\n"))
        start = end + len(BREAK)
        at = start + int(fields["Content-Length"])
        yield fields, data[start:at]
        at += len(BREAK)


RECORD_FIELDS = {"origin": "string", "type": "string", "url": "string", "digest": "string", "refers_to": "string", "segment": "int", "total": "long", "block": "binary"}


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives in a folder, one per row, segments as they are stored."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.string()] * 5 + [pa.int32(), pa.int64(), pa.binary()]
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for f, block in parse_records(zlib.decompress(content.as_py(), wbits=31)):
                    total = f.get("WARC-Segment-Total-Length")
                    rows.append(
                        (
                            f.get("WARC-Segment-Origin-ID", f["WARC-Record-ID"]), f["WARC-Type"], f.get("WARC-Target-URI"), f.get("WARC-Payload-Digest", "").partition(":")[2] or None,
                            f.get("WARC-Refers-To"), int(f.get("WARC-Segment-Number", 0)), total and int(total), block,
                        )
                    )
                if rows:  # an empty part of a table leaves an archive without records
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], list(RECORD_FIELDS))

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(parse, ", ".join(f"{k} {v}" for k, v in RECORD_FIELDS.items()))


def reassemble(records: DataFrame) -> DataFrame:
    """One row per page: key, type, url, digest and length as declared, refers_to, payload.

    Segments are grouped by the record they continue. The payload is null for revisits, and
    for responses whose segments don't add up or whose framing is damaged.
    """
    about, part = ["type", "url", "digest", "refers_to"], F.struct("segment", "block")
    # Most records are whole and needn't be shuffled.
    single = records.filter("segment = 0").select("origin", *about, "total", F.array(part).alias("segments"))
    first = F.col("type") != "continuation"
    grouped = records.filter("segment > 0").groupBy("origin").agg(
        *(F.max(F.when(first, F.col(c))).alias(c) for c in about),
        F.max("total").alias("total"),
        F.collect_list(part).alias("segments"),
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads, lengths = [], []
            for kind, total, segments in zip(*(batch.column(c) for c in ("type", "total", "segments"))):
                parts = sorted(segments.as_py(), key=lambda s: s["segment"])
                numbers = [s["segment"] for s in parts]
                message = b"".join(s["block"] for s in parts)
                whole = len(message) == total.as_py() and numbers == list(range(1, len(parts) + 1)) if numbers != [0] else True
                head, _, body = message.partition(BREAK)
                http = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:] if b": " in line)
                payload = None
                if whole and kind.as_py() == "response":
                    payload = decode_chunks(body) if http.get(b"Transfer-Encoding") == b"chunked" else body
                payloads.append(payload)
                lengths.append(len(payload) if payload is not None else int(http[b"Content-Length"]) if b"Content-Length" in http else None)
            kept = [batch.column(c) for c in ("origin", "type", "url", "digest", "refers_to")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(lengths, pa.int64()), pa.array(payloads, pa.binary())], ["origin", "type", "url", "digest", "refers_to", "length", "payload"])

    schema = "origin string, type string, url string, digest string, refers_to string, length long, payload binary"
    pages = single.unionByName(grouped).mapInArrow(decode, schema)

    def key(name: str) -> F.Column:
        return F.nullif(F.regexp_extract(name, r"^<urn:page:([^#>]*)", 1), F.lit(""))

    return pages.select(key("origin").alias("key"), "type", "url", "digest", "length", key("refers_to").alias("refers_to"), "payload")
