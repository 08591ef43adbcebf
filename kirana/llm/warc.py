"""Web archives in WARC format: writing pages, and reading records back whole.

The writer stores one response per page as an HTTP message, large bodies in
chunked transfer framing, and cuts long records into segments: a first record
and ``continuation`` records that name it.  A page with the same payload as
another one becomes a ``revisit`` that refers to it.  Spark's text writer puts
the records into gzip files, so a lost task leaves nothing half written.

The reader takes unsegmented records from the files as they are.  Segments are
grouped by the record they continue, put in order and joined; numbers from one
on and the total length named by the last segment must fit, or the record is
reported as incomplete, without payload.  Only segments are shuffled.

Defined cases: a null payload is empty; a record stored several times is read
as often; a null URL is left out of the record.  An archive that breaks off is
read as far as it goes, and a record that is cut or names no length is reported
as incomplete; one cut within its header has no fields to report.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote_from_bytes

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm import arrow_text as at
from kirana.llm.storage import stored
from kirana.session import workspace

SEGMENT_BYTES, CHUNK_BYTES, CHUNKED_FROM = 32_768, 8_192, 4_096
REVISIT_FROM_BYTES = 1000
FIELDS = ("record_id string, record_type string, url string, refers_to string, payload binary, "
          "payload_bytes long, payload_digest string, complete boolean")


def chunked(body: bytes, size: int = CHUNK_BYTES) -> bytes:
    """A body in chunked transfer framing."""
    parts = [body[i:i + size] for i in range(0, len(body), size)]
    return b"".join(b"%x\r\n%s\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def dechunked(data: bytes) -> bytes | None:
    """The body inside chunked transfer framing, or None if the framing is broken."""
    parts, at_ = [], 0
    while (line := data.find(b"\r\n", at_)) >= 0:
        try:
            size = int(data[at_:line].split(b";")[0], 16)
        except ValueError:
            return None
        if not size:
            return b"".join(parts)
        parts.append(data[line + 2:line + 2 + size])
        at_ = line + 4 + size
        if len(parts[-1]) < size or data[at_ - 2:at_] != b"\r\n":
            return None
    return None


def _record(fields: dict[str, object], block: bytes) -> bytes:
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n%sContent-Length: %d\r\n\r\n%s\r\n\r\n" % (head.encode(), len(block), block)


def page_records(record_id: str, url: str | None, payload: bytes, refers_to: str | None,
                 segment_bytes: int = SEGMENT_BYTES) -> bytes:
    """The record of one page, followed by its continuation records if it is long."""
    long = len(payload) >= CHUNKED_FROM and refers_to is None
    framing = b"Transfer-Encoding: chunked" if long else b"Content-Length: %d" % len(payload)
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n%s\r\n\r\n" % framing
    if refers_to is None:
        block += chunked(payload) if long else payload
    parts = [block[i:i + segment_bytes] for i in range(0, len(block), segment_bytes)]
    safe_url = None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda m: quote_from_bytes(m[0].encode()), url)
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<{record_id}>",
              "WARC-Target-URI": safe_url, "WARC-Refers-To": refers_to and f"<{refers_to}>",
              "WARC-Payload-Digest": f"sha1:{hashlib.sha1(payload).hexdigest()}",
              "Content-Type": "application/http; msgtype=response",
              "WARC-Segment-Number": 1 if len(parts) > 1 else None}
    out = [_record(fields, parts[0])]
    for number, part in enumerate(parts[1:], 2):
        out.append(_record({"WARC-Type": "continuation", "WARC-Record-ID": f"<{record_id}:{number}>",
                            "WARC-Segment-Origin-ID": f"<{record_id}>", "WARC-Segment-Number": number,
                            "WARC-Segment-Total-Length": len(block) if number == len(parts) else None}, part))
    return b"".join(out)


def write_warc(pages: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write ``pages(record_id, url, payload, refers_to)`` as gzip archives into a new folder."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in at.slices(batches, "payload"):
            rows = zip(*(batch.column(c).to_pylist() for c in ("record_id", "url", "payload", "refers_to")), strict=True)
            # The text writer ends each row with the line feed that is left out here.
            yield pa.RecordBatch.from_arrays([pa.array(
                [page_records(i, url, payload or b"", to, segment_bytes)[:-1] for i, url, payload, to in rows], pa.binary())], ["value"])

    (pages.select("record_id", "url", "payload", "refers_to").mapInArrow(run, "value binary")
     .select(F.col("value").cast("string")).write.option("compression", "gzip").text(path))


def unzipped(data: bytes) -> bytes:
    """The content of all gzip members, as far as they can be read."""
    parts = []
    while data[:2] == b"\x1f\x8b":
        member = zlib.decompressobj(wbits=31)
        try:
            parts.append(member.decompress(data))
        except zlib.error:
            break
        data = member.unused_data
    return b"".join(parts)


def records(data: bytes) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Header fields (names in lower case) and block (None: incomplete) of every record of an archive."""
    data = unzipped(data) if data[:2] == b"\x1f\x8b" else data
    at_ = data.find(b"WARC/")
    while at_ >= 0 and (end := data.find(b"\r\n\r\n", at_)) >= 0:
        lines = data[at_:end].decode("utf-8", "replace").split("\r\n")[1:]
        fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        length = fields.get("content-length", "")
        size = int(length) if length.isascii() and length.isdigit() else 0
        block = data[end + 4:end + 4 + size]
        yield fields, block if length and len(block) == size else None
        at_ = data.find(b"WARC/", end + 4 + size)


def _decoded(fields: dict[str, str], block: bytes | None, with_payload: bool) -> dict:
    """One result row from a record's header fields and its whole block (None: incomplete)."""
    name = lambda key: fields[key].strip("<>") if key in fields else None
    row = {"record_id": name("warc-record-id"), "record_type": fields.get("warc-type"), "url": fields.get("warc-target-uri"),
           "refers_to": name("warc-refers-to"), "complete": False}
    head, _, body = (block or b"").partition(b"\r\n\r\n")
    http = {k.strip().lower(): v.strip() for k, _, v in (x.partition(b":") for x in head.split(b"\r\n")[1:])}
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    if block is not None and row["record_type"] == "revisit":
        row |= {"payload_bytes": int(http.get(b"content-length", 0)), "payload_digest": digest, "complete": True}
    elif block is not None:
        payload = dechunked(body) if http.get(b"transfer-encoding") == b"chunked" else body
        found = None if payload is None else hashlib.sha1(payload).hexdigest()
        if found is not None and digest in ("", found):
            row |= {"payload": payload if with_payload else None, "payload_bytes": len(payload), "payload_digest": found, "complete": True}
    return row


def read_warc(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Every page record of the archives in a folder, reassembled, decoded and checked.

    An archive is read by one task, so files should be of moderate size.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    schema = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("url", pa.string()), ("refers_to", pa.string()),
                        ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("complete", pa.bool_())])

    def archives(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict[str, str], bytes]]:
        for batch in batches:
            for content in batch.column("content"):
                yield from records(content.as_py())

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for fields, block in archives(batches):
            if fields.get("warc-type") in ("response", "revisit") and "warc-segment-number" not in fields:
                rows.append(_decoded(fields, block, with_payload))
                size += len(block or b"")
                if size > 4 << 20:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fields, block in archives(batches):
            if "warc-segment-number" in fields and block is not None:
                origin = fields.get("warc-segment-origin-id", fields["warc-record-id"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([origin]), pa.array([int(fields["warc-segment-number"])], pa.int32()),
                     pa.array([list(fields.items())], pa.map_(pa.string(), pa.string())), pa.array([block], pa.binary())],
                    ["origin", "number", "fields", "block"])

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for parts in batch.column("parts"):
                parts = sorted(parts.as_py(), key=lambda p: p["number"])
                numbered = {p["number"]: p for p in parts}
                last = dict(parts[-1]["fields"])
                block = b"".join(numbered[i]["block"] for i in sorted(numbered))
                fits = list(numbered) == list(range(1, len(numbered) + 1)) and last.get("warc-segment-total-length") == str(len(block))
                yield pa.RecordBatch.from_pylist([_decoded(dict(p["fields"]), block if fits else None, with_payload)
                                                  for p in parts if p["number"] == 1], schema)

    long = (files.mapInArrow(segments, "origin string, number int, fields map<string,string>, block binary")
            .groupBy("origin").agg(F.collect_list(F.struct("number", "fields", "block")).alias("parts"))
            .select("parts").mapInArrow(joined, FIELDS))
    return files.mapInArrow(whole, FIELDS).unionByName(long)


def archive_pages_job(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, equal large payloads once, and list the records that the archives hold."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select(
        "page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")).withColumn("digest", F.sha1("payload"))
    equal = stored(pages.where(F.length("payload") >= REVISIT_FROM_BYTES).groupBy("digest")
                   .agg(F.max("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first"), "equal_pages")
    name = lambda page: F.concat_ws(":", F.lit("urn:page"), F.coalesce(page.cast("string"), F.lit("")), "digest")
    archive = workspace(spark, "llm/archive")
    write_warc(pages.join(equal, "digest", "left").select(
        name(F.col("page_id")).alias("record_id"), "url", "payload",
        F.when(F.coalesce("page_id", F.lit(-2**63)) < F.col("first"), name(F.col("first"))).alias("refers_to")), archive)
    page = lambda record: F.try_element_at(F.split(record, ":"), F.lit(3)).try_cast("long")
    return read_warc(spark, archive, with_payload=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))
