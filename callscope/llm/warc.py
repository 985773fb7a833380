"""Write web pages to WARC archives and read archives back, segmented records included.

Files are written and read by Spark's text source with the record mark ``WARC/1.1`` as line
separator, so they work on any file system Spark knows and large files are read in splits. The
writer breaks up that mark where a page's own bytes hold it, by starting a new transfer chunk, and
encodes one character of it in urls.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MARK = "WARC/1.1"
VERSION = f"{MARK}\r\n".encode()
END = b"\r\n\r\n"
CHUNK_BYTES = 1 << 16
SEGMENT_BYTES = 1 << 15
RECORD = ("record_id string, origin_id string, segment int, total_bytes long, type string, uri string, "
          "refers_to string, digest string, payload_bytes long, block binary")


def payload_digest(payload: Column) -> Column:
    """Bare upper-case base32 SHA-1 of a binary column, the digest form of WARC headers."""
    def run(values: pa.Array) -> pa.Array:
        return pa.array([base64.b32encode(hashlib.sha1(v.as_buffer() or b"").digest()).decode() for v in values],
                        pa.string())
    return F.arrow_udf(run, "string")(payload)


def chunked(payload: bytes) -> bytes:
    """Chunked transfer framing. A chunk also ends inside each ``WARC/1.1`` of the payload, whatever
    follows it, since the framing itself adds line breaks."""
    cuts = {0, len(payload), *range(0, len(payload), CHUNK_BYTES),
            *(m.start() + 4 for m in re.finditer(re.escape(MARK.encode()), payload))}
    cuts = sorted(cuts)
    chunks = (payload[a:b] for a, b in zip(cuts, cuts[1:]))
    return b"".join(b"%x\r\n%s\r\n" % (len(c), c) for c in chunks) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload within chunked transfer framing; a missing end or a short chunk is an error."""
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].partition(b";")[0], 16)
        if not size:
            return b"".join(parts)
        if len(body) < end + 4 + size or body[end + 2 + size:end + 4 + size] != b"\r\n":
            raise ValueError("a transfer chunk is cut short")
        parts.append(body[end + 2:end + 2 + size])
        at = end + 4 + size


def header(fields: dict[str, object]) -> bytes:
    return "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None).encode() + b"\r\n"


def record_id(page: str | None, digest: str) -> str:
    """Id of a page's record. Rows that repeat a page_id with other content get ids of their own."""
    return f"<urn:page:{page or ''}:{digest}>"


def header_uri(url: str) -> str:
    """``url`` with what would end its header line, or the record, percent-encoded."""
    return re.sub(r"[\r\n]", lambda m: f"%{ord(m[0]):02X}", url).replace(MARK, MARK.replace(".", "%2E"))


def segments(page: str | None, uri: str, payload: bytes, digest: str, refers_to: str | None) -> Iterator[bytes]:
    """The records of one page without their leading version line: a response in as many
    segments as its length asks for, or a revisit that holds the response's headers only."""
    response = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
    about = {"WARC-Type": "revisit" if refers_to else "response", "WARC-Target-URI": uri or None,
             "WARC-Payload-Digest": f"sha1:{digest}", "WARC-Payload-Length": len(payload)}
    if refers_to:
        about |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  "WARC-Refers-To": record_id(refers_to, digest)}
        block = response
    else:
        block = response + chunked(payload)
    origin, cuts = record_id(page, digest), range(0, len(block), SEGMENT_BYTES)
    for number, at in enumerate(cuts, 1):
        part = block[at:at + SEGMENT_BYTES]
        fields = {"WARC-Record-ID": origin} | about
        if number > 1:
            fields = {"WARC-Type": "continuation", "WARC-Record-ID": f"{origin[:-1]}:{number}>", "WARC-Segment-Origin-ID": origin}
        if len(cuts) > 1:
            fields["WARC-Segment-Number"] = number
            if number == len(cuts):
                fields["WARC-Segment-Total-Length"] = len(block)
        yield header(fields | {"Content-Type": "application/http;msgtype=response", "Content-Length": len(part)}) + part + END


def write_archives(pages: DataFrame, path: str) -> None:
    """Write ``pages`` (page_id, url, payload binary, digest, refers_to) as WARC files under ``path``.

    Rows with ``refers_to``, the page_id of an equal payload, become revisit records. ``page_id`` may
    be NULL, and rows may repeat.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, size = [], 0
            for page, uri, payload, digest, refers_to in zip(*(c for c in batch.columns)):
                for record in segments(page.as_py(), header_uri(uri.as_py() or ""), payload.as_py() or b"", digest.as_py(), refers_to.as_py()):
                    held.append(record)
                    size += len(record)
                if size > 1 << 24:
                    yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], ["record"])
                    held, size = [], 0
            yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], ["record"])

    rows = pages.select(F.col("page_id").cast("string"), F.col("url").cast("string"), "payload", "digest",
                        F.col("refers_to").cast("string"))
    records = rows.mapInArrow(run, "record binary")
    # Text files start with their first line, so the version line also goes before that one.
    records.select(F.col("record").cast("string").alias("value")).write.option("lineSep", VERSION.decode()).text(path)


def parsed(record: bytes) -> tuple | None:
    """Header fields and block of one record; None for what precedes the first record."""
    head, found, rest = record.partition(END)
    if not found:
        return None
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode("utf-8", "replace").split("\r\n"))}
    size = int(fields["content-length"])
    if len(rest) < size:
        raise ValueError(f"record {fields.get('warc-record-id')} is cut short")
    number = lambda name: int(fields[name]) if name in fields else None
    name = fields.get("warc-record-id")
    return (name, fields.get("warc-segment-origin-id", name), number("warc-segment-number"),
            number("warc-segment-total-length"), fields.get("warc-type"), fields.get("warc-target-uri"),
            fields.get("warc-refers-to"), fields.get("warc-payload-digest"), number("warc-payload-length"), rest[:size])


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of the WARC files under ``path``, one row per record or segment. Whole records
    have no segment number."""
    names = [part.split()[0] for part in RECORD.split(", ")]
    kinds = [pa.string(), pa.string(), pa.int32(), pa.int64(), *[pa.string()] * 4, pa.int64(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [r for r in map(parsed, batch[0].to_pylist()) if r]
            columns = zip(*rows) if rows else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    lines = spark.read.option("lineSep", VERSION.decode()).text(path)
    return lines.select(F.col("value").cast("binary").alias("value")).mapInArrow(run, RECORD)


def reassembled(records: DataFrame) -> DataFrame:
    """One row per logical record, with its payload: (record_id, type, uri, refers_to, digest,
    payload_bytes, payload).

    Segments of any size are grouped by their origin and put in order of segment number. The last
    one must state their total length, or the job fails. Whole records, which most are, take no
    part in that shuffle. A record that is there several times, each time with all its segments,
    gives as many rows. Revisits have no payload.
    """
    out = "record_id string, type string, uri string, refers_to string, digest string, payload_bytes long, payload binary"

    def payload(block: bytes) -> bytes:
        head, _, body = block.partition(END)
        return unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body

    def rows(parts: list[dict], copies: list[int]) -> list[dict]:
        first, last = parts[0], parts[-1]
        block = b"".join(p["block"] for p in parts)
        whole = first["segment"] is None
        if not whole and ([p["segment"] for p in parts] != list(range(1, len(parts) + 1)) or last["total_bytes"] != len(block)
                          or len(set(copies)) > 1):
            raise ValueError(f"segments of {first['origin_id']} are missing or repeated")
        content = None if first["type"] == "revisit" else payload(block)
        return [{k: first[k] for k in ("record_id", "type", "uri", "refers_to", "digest")} | {
            "payload_bytes": first["payload_bytes"] if content is None else len(content), "payload": content}] * copies[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, {"long": pa.int64(), "binary": pa.binary()}.get(t, pa.string()))
                            for n, t in (c.split() for c in out.split(", "))])
        parts: list[dict] = []
        copies: list[int] = []
        for batch in batches:
            done: list[dict] = []
            for row in batch.to_pylist():
                if parts and row["segment"] is not None and (row["origin_id"], row["segment"]) == (parts[-1]["origin_id"], parts[-1]["segment"]):
                    copies[-1] += 1
                    continue
                if parts and (row["segment"] is None or parts[0]["origin_id"] != row["origin_id"]):
                    done += rows(parts, copies)
                    parts, copies = [], []
                parts.append(row)
                copies.append(1)
            yield pa.RecordBatch.from_pylist(done, schema)
        if parts:
            yield pa.RecordBatch.from_pylist(rows(parts, copies), schema)

    split = F.col("segment").isNotNull()
    grouped = records.where(split).repartition("origin_id").sortWithinPartitions("origin_id", "segment")
    return records.where(~split).mapInArrow(run, out).union(grouped.mapInArrow(run, out))
