"""WARC archives of web pages, written and read back as Spark jobs.

The writer stores each page as an HTTP response in chunked transfer framing.
A page whose payload another page has too is a revisit of the one with the
largest page_id.  A record longer than a segment is continued in further
records, which may lie in other files.  The reader groups the segments of a
record by the identifier of its origin, orders them by segment number, checks
that none is missing and that the total length is right, and decodes the
chunked framing.

Archives are gzip files with one member for each record.  The field
``Page-Id`` (and ``Refers-To-Page``) carries the page_id.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from palimpsest.llm.storage import new_folder, open_file, write_new
from palimpsest.operators.sizing import broadcast_if_small, checkpointed

FILE_BYTES = 32 << 20
SEGMENT_BYTES = 8 << 10
_DATE = "2000-01-01T00:00:00Z"
_SEGMENT = pa.schema({
    "origin": pa.string(), "segment": pa.int32(), "total": pa.int64(), "record_type": pa.string(),
    "page_id": pa.int64(), "refers_to": pa.int64(), "digest": pa.string(), "block": pa.binary()})
_PAGE = pa.schema({
    "page_id": pa.int64(), "record_type": pa.string(), "refers_to": pa.int64(),
    "payload_bytes": pa.int64(), "payload_digest": pa.string(), "payload": pa.binary()})


def digest32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes, size: int = 4096) -> bytes:
    """``payload`` in chunked transfer framing."""
    parts = [payload[i:i + size] for i in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%s\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(framed: bytes) -> bytes:
    """The payload of a chunked body; ValueError where it is cut or malformed."""
    out, at = [], 0
    while True:
        end = framed.find(b"\r\n", at)
        if end < 0:
            raise ValueError("chunk size line is cut")
        size = int(framed[at:end].split(b";")[0], 16)
        if size == 0:
            return b"".join(out)
        data = framed[end + 2:end + 2 + size]
        if len(data) < size or framed[end + 2 + size:end + 4 + size] != b"\r\n":
            raise ValueError("chunk is cut")
        out.append(data)
        at = end + 4 + size


def page_records(page_id, url, payload: bytes, digest: str, refers_to, segment_bytes: int):
    """The WARC records of one page, each as bytes."""
    origin = f"<urn:uuid:{uuid.uuid4()}>"
    fields = [("WARC-Target-URI", quote(url or "", safe="%/:=&?~#+!$,;'@()*[]|")),
              ("WARC-Payload-Digest", f"sha1:{digest}")]
    if page_id is not None:
        fields.append(("Page-Id", page_id))
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if refers_to is None:
        kind, block = "response", head + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    else:
        kind, block = "revisit", head + b"Content-Length: %d\r\n\r\n" % len(payload)
        fields += [("Refers-To-Page", refers_to),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    parts = [block[i:i + segment_bytes] for i in range(0, len(block), segment_bytes)]
    for number, part in enumerate(parts, 1):
        own = [("WARC-Type", kind if number == 1 else "continuation"), ("WARC-Date", _DATE),
               ("WARC-Record-ID", origin if number == 1 else f"<urn:uuid:{uuid.uuid4()}>"),
               ("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(part))]
        own += fields if number == 1 else [("WARC-Segment-Origin-ID", origin)]
        if len(parts) > 1:
            own.append(("WARC-Segment-Number", number))
            if number == len(parts):
                own.append(("WARC-Segment-Total-Length", len(block)))
        lines = "".join(f"{k}: {v}\r\n" for k, v in own)
        yield f"WARC/1.1\r\n{lines}\r\n".encode() + part + b"\r\n\r\n"


def read_records(stream):
    """(fields with lower-case names, block) of every record in ``stream``."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8").partition(":")
            fields[name.lower()] = value.strip()
        size = int(fields["content-length"])
        block = stream.read(size)
        if len(block) < size:
            raise ValueError("record is cut")
        yield fields, block


def joined(parts: list[dict]) -> dict:
    """The page of one record from its segments in order; ValueError if they don't fit."""
    first, last, block = parts[0], parts[-1], b"".join(p["block"] for p in parts)
    numbers = [p["segment"] for p in parts]  # 0 for a record that isn't segmented
    if numbers not in ([0], list(range(1, len(parts) + 1))):
        raise ValueError(f"segments are missing: {numbers}")
    if numbers != [0] and last["total"] != len(block):
        raise ValueError(f"total length is {len(block)}, not {last['total']}")
    head, _, body = block.partition(b"\r\n\r\n")
    page = {k: first[k] for k in ("page_id", "record_type", "refers_to")}
    digest = first["digest"].removeprefix("sha1:")
    if page["record_type"] == "revisit":
        size = int(re.search(rb"(?i)\r\ncontent-length: *(\d+)", head)[1])
        return page | {"payload_bytes": size, "payload_digest": digest, "payload": None}
    payload = unchunked(body) if re.search(rb"(?i)\r\ntransfer-encoding: *chunked", head) else body
    if digest32(payload) != digest:
        raise ValueError(f"payload has digest {digest32(payload)}, not {digest}")
    return page | {"payload_bytes": len(payload), "payload_digest": digest, "payload": payload}


def write_archives(pages: DataFrame, min_bytes: int = 0, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Write a record for every row of (page_id, url, html); (path) of the archives.

    A null html is an empty payload.  Payloads of less than ``min_bytes``
    are stored each time.  Rows that share payload and the largest page_id
    are all responses, as are pages without page_id that have no equal page
    with one.
    """
    folder = new_folder(pages.sparkSession, "warc")
    body = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", body.alias("payload"))
    pages = pages.withColumn("sha1", F.unhex(F.sha1("payload")))
    equal = (pages.where(F.octet_length("payload") >= min_bytes).groupBy("sha1")
             .agg(F.max("page_id").alias("keeper"), F.count("*").alias("n")).where("n > 1").select("sha1", "keeper"))
    rows = pages.join(broadcast_if_small(equal), "sha1", "left").select(
        "page_id", "url", "payload", "sha1",
        F.when(F.col("keeper").isNotNull() & ~F.col("keeper").eqNullSafe(F.col("page_id")), F.col("keeper")).alias("refers_to"))

    def write(batches):
        held, size = [], 0
        for batch in batches:
            for page_id, url, payload, sha1, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                for record in page_records(page_id, url, payload, base64.b32encode(sha1).decode(),
                                           refers_to, segment_bytes):
                    held.append(gzip.compress(record, 1))
                    size += len(held[-1])
                    if size >= FILE_BYTES:
                        yield pa.RecordBatch.from_pydict({"path": [write_new(folder, ".warc.gz", held)]})
                        held, size = [], 0
        if held:
            yield pa.RecordBatch.from_pydict({"path": [write_new(folder, ".warc.gz", held)]})

    return checkpointed(rows.mapInArrow(write, "path string"))


def read_archives(archives: DataFrame) -> DataFrame:
    """One row for each page in the archives at ``path``, segments joined.

    Columns: page_id, record_type, refers_to, payload_bytes, payload_digest
    (both of the full payload, for revisits too) and payload (null for
    revisits).  A record with a missing segment, a wrong total length or a
    wrong digest raises ValueError.
    """
    def number(text):
        return None if text is None else int(text)

    def segments(batches):
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows, size = [], 0
                with gzip.open(io.BufferedReader(open_file(path), 1 << 20)) as stream:
                    for f, block in read_records(stream):
                        rows.append({
                            "origin": f.get("warc-segment-origin-id", f["warc-record-id"]),
                            "segment": int(f.get("warc-segment-number", 0)),
                            "total": number(f.get("warc-segment-total-length")),
                            "record_type": f["warc-type"], "page_id": number(f.get("page-id")),
                            "refers_to": number(f.get("refers-to-page")),
                            "digest": f.get("warc-payload-digest"), "block": block})
                        size += len(block)
                        if size > FILE_BYTES // 4:
                            yield pa.RecordBatch.from_pylist(rows, _SEGMENT)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, _SEGMENT)

    def payloads(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pylist([joined(r["parts"]) for r in batch.to_pylist()], _PAGE)

    part = F.struct("segment", "total", "record_type", "page_id", "refers_to", "digest", "block")
    return (archives.mapInArrow(segments, from_arrow_schema(_SEGMENT)).groupBy("origin")
            .agg(F.sort_array(F.collect_list(part)).alias("parts")).select("parts")
            .mapInArrow(payloads, from_arrow_schema(_PAGE)))
