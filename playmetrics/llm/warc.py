"""Writing web pages as WARC archives, and a reader that salvages damaged ones.

Every record is a gzip member of its own. Pages with equal payloads are stored once: the others are ``revisit``
records that refer to it. The reader takes plain and gzip archives. Where a record fails its checks, it searches for
the next valid member or version line, goes on from there, and logs the bytes it left out.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmetrics.llm.shared import read, staged
from playmetrics.session import scratch_path

MAGIC = b"\x1f\x8b\x08"
VERSION = re.compile(rb"WARC/1\.[01]\r\n")
URI = "<urn:page:{}>"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Spark's text writer puts a separator after each row. An empty gzip member (RFC 1952) is one that readers pass over.
EMPTY_MEMBER = bytes([0x1F, 0x8B, 8, 0, 0, 0, 0, 0, 0, 3, 3, 0, 0, 0, 0, 0, 0, 0, 0, 0])
RECORD = ("file string, place long, length long, record_id string, record_type string, uri string, refers_to string, "
          "payload_bytes long, payload_digest string, payload binary, fault string")


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(key: int | None, uri: str | None, payload: bytes, original: int | None, date: str) -> bytes:
    """One WARC record. ``original`` is the page that holds the same payload, for a revisit."""
    kind = "response" if original is None else "revisit"
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
            .encode())
    block = http + (payload if original is None else b"")
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", uri or "about:blank")
    refers = [] if original is None else [f"WARC-Refers-To: {URI.format(original)}", f"WARC-Profile: {PROFILE}"]
    head = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: {URI.format('' if key is None else key)}",
            f"WARC-Date: {date}", f"WARC-Target-URI: {target}", *refers,
            f"WARC-Payload-Digest: sha1:{digest(payload)}", f"WARC-Block-Digest: sha1:{digest(block)}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write(pages: DataFrame, path: str, date: str = "2026-01-01T00:00:00Z", least: int = 0,
          per_file: int = 2000) -> None:
    """Write ``page_id, url, html`` rows to a new folder of archives of at most ``per_file`` records.

    Of pages with equal payloads of at least ``least`` bytes the one with the largest id is the response. A null html
    is an empty payload, a null url is written as about:blank. A page without an id is always a response.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("same"))
    repeated = (pages.where(F.length("payload") >= least).groupBy("same")
                .agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n"))
    # Staged, the repeated payloads enter the join as they are, so Spark can split one that very many pages share.
    pages = pages.join(staged(repeated, "repeated-payloads"), "same", "left").select(
        "page_id", "url", "payload", F.when(F.col("page_id") != F.col("original"), F.col("original")).alias("original"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                rows = batch.slice(at, 256).to_pylist()
                members = [zlib.compress(record(r["page_id"], r["url"], r["payload"], r["original"], date), 6, 31)
                           for r in rows]
                yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], names=["value"])

    (pages.mapInArrow(work, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", EMPTY_MEMBER.decode("latin-1")).option("encoding", "ISO-8859-1")
     .option("maxRecordsPerFile", per_file).text(path))


def _member(data: memoryview, at: int) -> tuple[bytes, int] | None:
    """The content of the gzip member at a place, and where it ends; None unless its checksum and length hold."""
    unpack, out, start = zlib.decompressobj(31), [], at
    try:
        while not unpack.eof and at < len(data):
            out.append(unpack.decompress(data[at: at + 65536]))
            at = min(at + 65536, len(data))
    except zlib.error:
        return None
    end = at - len(unpack.unused_data)
    return (b"".join(out), end) if unpack.eof and end > start else None


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n") if ":" in line)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _record(data: bytes, at: int) -> tuple[dict, int] | None:
    """The record at a place and where it ends; None unless version, length, closing lines and digests are right."""
    if not VERSION.match(data, at) or (stop := data.find(b"\r\n\r\n", at)) < 0:
        return None
    fields = _fields(data[at:stop])
    length = fields.get("content-length", "")
    if not (length.isascii() and length.isdigit()):
        return None
    start = stop + 4
    end = start + int(length)
    if data[end: end + 4] != b"\r\n\r\n":
        return None
    block = data[start:end]
    known = fields.get("warc-block-digest", "")
    if known.startswith("sha1:") and known[5:].upper() != digest(block):
        return None
    return _described(fields, block), end + 4


def _described(fields: dict[str, str], block: bytes) -> dict:
    kind, known = fields.get("warc-type", ""), fields.get("warc-payload-digest", "").removeprefix("sha1:").upper()
    http, body = {}, block
    if fields.get("content-type", "").startswith("application/http"):
        lines, _, body = block.partition(b"\r\n\r\n")
        http = _fields(lines)
    revisit = kind == "revisit"
    size = http.get("content-length", "")
    return {"record_id": fields.get("warc-record-id"), "record_type": kind, "uri": fields.get("warc-target-uri"),
            "refers_to": fields.get("warc-refers-to"),
            "payload_bytes": (int(size) if size.isascii() and size.isdigit() else None) if revisit else len(body),
            "payload_digest": (known or None) if revisit else digest(body), "payload": None if revisit else body}


def salvage(data: memoryview) -> Iterator[dict]:
    """Every sound record of an archive in order, and a row with ``fault`` for each stretch of bytes left out."""
    at, bad = 0, None
    whole = bytes(data) if len(data) else b""
    while at < len(data):
        found: list[dict] = []
        end = 0
        if whole.startswith(MAGIC, at):
            if (member := _member(data, at)) is not None:
                content, end = member
                inner = 0
                while inner < len(content) and (got := _record(content, inner)) is not None:
                    found.append(got[0])
                    inner = got[1]
                if inner < len(content):
                    # Sound bytes that hold something else than records: look for records further on in the member.
                    for row in _after(content, inner):
                        found.append(row)
                    if not any("record_type" in row for row in found):
                        found, end = [], 0
        elif (got := _record(whole, at)) is not None:
            found, end = [got[0]], got[1]
        if end:
            if bad is not None:
                yield {"place": bad, "length": at - bad, "fault": "unreadable"}
                bad = None
            for row in found:
                yield {"place": at, "length": end - at} | row
            at = end
            continue
        bad = at if bad is None else bad
        line = VERSION.search(whole, at + 1)
        nexts = [x for x in (whole.find(MAGIC, at + 1), line.start() if line else -1) if x >= 0]
        at = min(nexts, default=len(data))
    if bad is not None:
        yield {"place": bad, "length": len(data) - bad, "fault": "unreadable"}


def _after(content: bytes, at: int) -> Iterator[dict]:
    """Records behind a fault inside one member, and the fault itself."""
    while at < len(content):
        line = VERSION.search(content, at + 1)
        stop = line.start() if line else len(content)
        yield {"fault": "unreadable within a member"}
        at = stop
        while at < len(content) and (got := _record(content, at)) is not None:
            yield got[0]
            at = got[1]


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records under a folder, and the quarantined gaps: rows with ``fault``, their place and length."""
    names = [f.split()[0] for f in RECORD.split(", ")]
    kinds = {"long": pa.int64(), "binary": pa.binary(), "string": pa.string()}
    schema = pa.schema([(f.split()[0], kinds[f.split()[1]]) for f in RECORD.split(", ")])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(*batch.columns, strict=True):
                rows: list[dict] = []
                for row in salvage(memoryview(content.as_buffer())):
                    rows.append(dict.fromkeys(names) | row | {"file": name.as_py()})
                    if len(rows) == 256:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(work, RECORD)


def archived_pages(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Archive every page, read the archives back, and list what they hold per page."""
    path = path or scratch_path(spark, "warc")
    write(read(spark, root, "pages"), path)
    key = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    return read_archives(spark, path).where("fault IS NULL").select(
        key(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        key(F.col("refers_to")).alias("refers_to"))
