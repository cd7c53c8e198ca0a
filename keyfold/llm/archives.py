"""Web archives (WARC 1.1): write pages as records, and put segmented records together again.

A page is an HTTP response with its payload in chunked transfer framing. Pages
with equal payloads are stored once; the others are revisit records that refer to
the stored one. A record longer than a segment is continued by further records that name
the first one, and these may lie in any archive. Reading groups them by that origin, orders them by
number, checks the total length and removes the chunk framing.

Spark's text writer makes the files: it writes the bytes of each record as they are, and the line
separator is the two line ends that close a record.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm.tables import join_spread, ship_package, stored

END = b"\r\n\r\n"
#: Payloads from this length on are stored once.
SHARED_BYTES = 1000
SEGMENT_BYTES, CHUNK_BYTES = 16 << 10, 8 << 10
#: Records in a file; with segments of bounded length this bounds what a reading task holds.
FILE_RECORDS = 2048
_OK = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def chunked(payload: bytes) -> bytes:
    parts = [payload[i:i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%s\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def dechunked(body: bytes) -> bytes:
    """Remove chunked transfer framing; ValueError if it is cut short."""
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        part = body[line + 2:line + 2 + size]
        if len(part) < size or body[line + 2 + size:line + 4 + size] != b"\r\n":
            raise ValueError("a chunk is cut short")
        parts.append(part)
        at = line + 4 + size


def payload_of(block: bytes) -> bytes:
    """The payload of an HTTP response."""
    head, _, body = block.partition(END)
    return dechunked(body) if re.search(rb"(?i)\r\ntransfer-encoding:\s*chunked", head) else body


def _record(kind: str, record: str, block: bytes, **fields: object) -> bytes:
    head = {"WARC-Type": kind, "WARC-Record-ID": f"<{record}>", "WARC-Date": "1970-01-01T00:00:00Z",
            **{k.replace("_", "-"): v for k, v in fields.items() if v is not None},
            "Content-Type": "application/http;msgtype=response", "Content-Length": len(block)}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + block


def page_records(page: object, url: str | None, payload: bytes, digest: str, stored_as: object) -> Iterator[bytes]:
    """The records of a page, without the line ends that close them. `stored_as`: the page that holds an equal payload."""
    name = f"urn:page:{page}:{digest}"
    fields = {"WARC_Target_URI": url and re.sub(r"[\r\n]", lambda m: f"%{ord(m[0]):02X}", url),
              "WARC_Payload_Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()}
    if stored_as is not None and stored_as != page:
        yield _record("revisit", name, _OK + b"Content-Length: %d" % len(payload) + END, WARC_Profile=_REVISIT,
                      WARC_Refers_To=f"<urn:page:{stored_as}:{digest}>", **fields)
        return
    block = _OK + b"Transfer-Encoding: chunked" + END + chunked(payload)
    parts = [block[i:i + SEGMENT_BYTES] for i in range(0, len(block), SEGMENT_BYTES)]
    if len(parts) == 1:
        yield _record("response", name, block, **fields)
        return
    yield _record("response", name, parts[0], WARC_Segment_Number=1, **fields)
    for i, part in enumerate(parts[1:], 2):
        yield _record("continuation", f"{name}:{i}", part, WARC_Segment_Number=i, WARC_Segment_Origin_ID=f"<{name}>",
                      WARC_Segment_Total_Length=len(block) if i == len(parts) else None)


def write_archives(pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url",
                   html_column: str = "html") -> None:
    """Write a record for every row; NULL html is empty.

    Of equal payloads of SHARED_BYTES or more, the row with the largest id is stored in full. Rows that repeat both id and
    payload are written alike.
    """
    ship_package(pages.sparkSession)
    rows = pages.select(F.col(id_column).alias("page"), F.col(url_column).cast("string").alias("url"),
                        F.coalesce(F.col(html_column).cast("string"), F.lit("")).cast("binary").alias("payload")).withColumn(
        "digest", F.sha1("payload"))
    shared = stored(rows.where(F.octet_length("payload") >= SHARED_BYTES).groupBy("digest").agg(
        F.max("page").alias("stored_as"), F.count("*").alias("n")).where("n > 1"), "shared_payloads")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 256):
                found = [r for row in zip(*(batch.column(c).slice(i, 256).to_pylist() for c in (
                    "page", "url", "payload", "digest", "stored_as"))) for r in page_records(*row)]
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], names=["record"])

    # a page that much of the web repeats is dealt to many tasks
    (join_spread(rows, shared, "digest").select("page", "url", "payload", "digest", "stored_as")
     .mapInArrow(records, "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", END.decode()).option("compression", "gzip")
     .option("maxRecordsPerFile", FILE_RECORDS).text(path))


def parse_archive(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record."""
    if data[:2] == b"\x1f\x8b":
        data = gzip.decompress(data)
    at = 0
    while at < len(data):
        end = data.index(END, at)
        first, *lines = data[at:end].decode().split("\r\n")
        if not first.startswith("WARC/"):
            raise ValueError(f"no record at byte {at}")
        fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        size = int(fields["content-length"])
        block = data[end + 4:end + 4 + size]
        if len(block) < size:
            raise ValueError(f"the record at byte {at} is cut short")
        yield fields, block
        at = end + 8 + size


_FIELDS = "record string, kind string, refers_to string, payload_digest string, payload_bytes bigint"


def _checked(digest: str, payload: bytes) -> str:
    found = hashlib.sha1(payload).hexdigest()
    if digest != found:
        raise ValueError(f"the payload has the digest {found}, not {digest}")
    return found


def read_pages(spark: SparkSession, path: str, payloads: bool = False) -> DataFrame:
    """All pages in the archives of a folder: record (the page's name), kind, refers_to, digest and length of the full payload,
    and the payload itself if wanted (NULL for revisits).

    Fails if a segment is missing, or a length or digest is wrong.
    """
    ship_package(spark)

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for fields, block in parse_archive(content.as_py()):
                    kind, number = fields["warc-type"], int(fields.get("warc-segment-number", 0))
                    origin = fields.get("warc-segment-origin-id", fields["warc-record-id"]).strip("<>")
                    digest = base64.b32decode(fields["warc-payload-digest"][5:]).hex() if "warc-payload-digest" in fields else None
                    size = payload = None
                    if kind == "revisit":
                        size = int(re.search(rb"(?i)\r\ncontent-length:\s*(\d+)", block)[1])
                    elif not number:
                        payload = payload_of(block)
                        size, digest = len(payload), _checked(digest, payload)
                    rows.append((origin, kind, fields.get("warc-refers-to", "").strip("<>") or None, digest, size, number,
                                 int(fields.get("warc-segment-total-length", 0)), block if number else payload if payloads else None))
                kinds = (pa.string(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int32(), pa.int64(), pa.binary())
                names = ["record", "kind", "refers_to", "payload_digest", "payload_bytes", "number", "total", "block"]
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names=names)

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, digest, total, parts in zip(*(batch.column(c) for c in ("record", "payload_digest", "total", "parts"))):
                parts = parts.as_py()
                block = b"".join(p["block"] for p in parts)
                if [p["number"] for p in parts] != list(range(1, len(parts) + 1)) or len(block) != total.as_py():
                    raise ValueError(f"segments of {name} are missing")
                payload = payload_of(block)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name.as_py()]), pa.array([_checked(digest.as_py(), payload)]), pa.array([len(payload)]),
                     pa.array([payload if payloads else None], pa.binary())], names=["record", "payload_digest", "payload_bytes", "payload"])

    records = stored(spark.read.format("binaryFile").load(path).select("content").mapInArrow(
        parsed, f"{_FIELDS}, number int, total bigint, block binary"), "archive_records")
    # a page's segments are as long as the page; rows that repeat a page repeat its segments
    segments = records.where("number > 0").groupBy("record").agg(
        F.max("payload_digest").alias("payload_digest"), F.max("total").alias("total"),
        F.sort_array(F.collect_set(F.struct("number", "block"))).alias("parts"))
    whole = segments.mapInArrow(joined, "record string, payload_digest string, payload_bytes bigint, payload binary")
    copies = records.where("number = 1").select("record")
    return records.where("number = 0").select("record", "kind", "refers_to", "payload_digest", "payload_bytes",
                                              F.col("block").alias("payload")).unionByName(
        copies.join(whole, "record").select("record", F.lit("response").alias("kind"), F.lit(None).cast("string").alias("refers_to"),
                                            "payload_digest", "payload_bytes", "payload"))


def page_of(name: Column | str) -> Column:
    """The id of the page that a record is named after."""
    return F.regexp_extract(name, "^urn:page:(.*):[0-9a-f]{40}$", 1)
