"""WARC archives: a writer that stores equal payloads once, and a reader that splits files.

A gzipped WARC file is a chain of gzip members, one per record, without an index. The reader gives
every task a byte range. The task looks for the magic number of a gzip member, takes it for one only
if it decodes to the start of a WARC record, and reads all records that start inside its range, the
last one to its end. So one huge file is read by as many tasks as a folder of small ones.

A crawl also stores archives it found, and a range can start in the middle of one. A first pass
therefore notes how far the records of each range reach, and the second starts behind those of earlier ranges.
"""

from __future__ import annotations

import base64
import hashlib
import re
import time
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyho.llm.files import byte_ranges, new_file, open_store, spread
from tallyho.session import shared_dir
from tallyho.sources.tables import new_run_id, table_path

MAGIC = b"\x1f\x8b\x08"
#: Smallest payload that is stored once and referred to by its repeats.
REVISIT_BYTES = 0
FILE_BYTES = 256_000_000
RANGE_BYTES = 8_000_000
BATCH_BYTES = 4_000_000
COMPRESSION = 5
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "path string, offset bigint, record_id string, type string, uri string, payload_digest string, payload_bytes bigint, refers_to string, payload binary"
_FIELDS = pa.schema([("path", pa.string()), ("offset", pa.int64()), ("record_id", pa.string()), ("type", pa.string()), ("uri", pa.string()),
                     ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("refers_to", pa.string()), ("payload", pa.binary())])


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(record_id: str, payload: bytes, uri: str | None, refers_to: str | None, date: str) -> bytes:
    """One gzip member: the payload as an HTTP response, or a revisit record that only describes it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to else http + payload
    fields = [("WARC-Type", "revisit" if refers_to else "response"), ("WARC-Record-ID", f"<{record_id}>"), ("WARC-Date", date)]
    if uri is not None:  # white space and control characters would break the header
        fields.append(("WARC-Target-URI", quote(uri, safe="%!#$&'()*+,/:;=?@[]~")))
    if refers_to:
        fields += [("WARC-Refers-To", f"<{refers_to}>"), ("WARC-Profile", PROFILE)]
    fields += [("WARC-Payload-Digest", f"sha1:{digest(payload)}"), ("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(body)))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    packer = zlib.compressobj(COMPRESSION, wbits=31)
    return packer.compress(head.encode() + body + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, revisit_bytes: int = REVISIT_BYTES) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as gzipped WARC files into ``folder``; returns their (path, length).

    Payloads are the html in UTF-8, empty for null. Of pages with equal payloads of at least
    ``revisit_bytes`` bytes the one with the smallest page_id is a response record and the others are
    revisits of it; rows that repeat that page_id are responses too. Payloads without any page_id are responses.
    """
    shared_dir(pages.sparkSession)
    date = time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime())
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("same", F.sha1(F.col("html").cast("binary")))
    # The first page of each payload; a payload that many pages share is a hot key, which adaptive execution splits.
    first = rows.where(F.octet_length("html") >= revisit_bytes).groupBy("same").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    rows = rows.join(first.where("n > 1").drop("n"), "same", "left").select("page_id", "url", "html", F.when(F.col("page_id") != F.col("first"), F.col("first")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = uri = None
        size = 0
        done = lambda: pa.RecordBatch.from_pydict({"path": [uri], "length": [size]})
        for batch in batches:
            for page, url, html, refers in zip(*(batch.column(c) for c in range(4))):
                if out is None:
                    store, path, uri = new_file(folder, ".warc.gz")
                    out, size = store.open_output_stream(path, compression=None), 0
                name = lambda i: "urn:page:" if i is None else f"urn:page:{i}"
                refers = refers.as_py()
                size += out.write(record_bytes(name(page.as_py()), html.as_py().encode(), url.as_py(), refers if refers is None else name(refers), date))
                if size >= FILE_BYTES:
                    out.close()
                    out = None
                    yield done()
        if out is not None:
            out.close()
            yield done()

    return rows.mapInArrow(write, "path string, length bigint").checkpoint()


class _Range:
    """The bytes of a file from ``start`` on, read as far as they are asked for."""

    def __init__(self, file, start: int, stop: int, length: int):
        self.file, self.start, self.length = file, start, length
        self.data = bytearray(file.read_at(min(stop + len(MAGIC), length) - start, start))

    def take(self, offset: int, size: int) -> bytes:
        missing = min(offset + size, self.length) - self.start - len(self.data)
        if missing > 0:
            self.data += self.file.read_at(max(missing, min(1 << 20, self.length - self.start - len(self.data))), self.start + len(self.data))
        return bytes(self.data[offset - self.start:offset - self.start + size])


def _member(part: _Range, offset: int) -> tuple[bytes, int] | None:
    """The decoded gzip member at ``offset`` and where it ends; None if none is there or it is not a WARC record."""
    unpack, out, at = zlib.decompressobj(31), [], offset
    try:
        while not unpack.eof:
            piece = part.take(at, 1 << 14)
            if not piece:
                return None  # cut off
            out.append(unpack.decompress(piece))
            at += len(piece)
            if len(out) == 1 and not out[0].startswith(b"WARC/"):
                return None
    except zlib.error:
        return None
    return b"".join(out), at - len(unpack.unused_data)


def _members(r: dict) -> Iterator[tuple[int, bytes, int]]:
    """Offset, decoded record and end of each record that starts in range ``r`` (path, length, start, stop)."""
    store, path = open_store(r["path"])
    with store.open_input_file(path) as file:
        part, at = _Range(file, r["start"], r["stop"], r["length"]), r["start"]
        while 0 <= (at := part.data.find(MAGIC, at - r["start"])) and (at := at + r["start"]) < r["stop"]:
            if found := _member(part, at):
                yield at, *found
                at = found[1]
            else:
                at += 1


def record_ranges(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """(path, length, start, stop): ``files`` cut into ranges that start outside the records of earlier ranges.

    What lies inside a record ends with it, so the farthest end of all earlier ranges is that of a real record,
    even if some of them started in a stored archive.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = [max((end for _, _, end in _members(r)), default=0) for r in batch.to_pylist()]
            yield batch.append_column("reach", pa.array(ends, pa.int64()))

    shared_dir(files.sparkSession)
    ranges = byte_ranges(files, range_bytes).select("path", "length", "start", "stop")
    measured = ranges.mapInArrow(measure, "path string, length bigint, start bigint, stop bigint, reach bigint")
    earlier = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    start = F.greatest("start", F.max("reach").over(earlier))
    return spread(measured.select("path", "length", start.alias("start"), "stop").where("start < stop").checkpoint())


def _parse(record: bytes, payloads: bool) -> dict:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])}
    body = rest[:int(fields.get("content-length") or len(rest))]
    kind = fields.get("warc-type")
    length = None
    if fields.get("content-type", "").startswith("application/http"):
        http, _, body = body.partition(b"\r\n\r\n")
        length = re.search(rb"(?im)^content-length:\s*(\d+)", http)
    whole = kind != "revisit"
    link = lambda name: fields[name].strip("<>") if name in fields else None
    return {"record_id": link("warc-record-id"), "type": kind, "uri": fields.get("warc-target-uri"), "refers_to": link("warc-refers-to"),
            "payload_digest": digest(body) if whole else fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
            "payload_bytes": len(body) if whole else length and int(length[1]), "payload": body if whole and payloads else None}


def read_archives(files: DataFrame, payloads: bool = True, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The records of gzipped WARC ``files`` (path, length), as described by RECORD.

    Digest (bare base32 SHA-1) and length are those of the stored payload; for revisit records, whose
    payload is elsewhere, those their headers state. Without ``payloads`` that column is null. Gzip
    members that hold no WARC record are skipped, and so is a record cut off by the end of its file. Records
    inside another record's payload are part of that payload.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for r in (r for batch in batches for r in batch.to_pylist()):
            for at, record, _ in _members(r):
                rows.append({"path": r["path"], "offset": at} | _parse(record, payloads))
                size += len(record) if payloads else 500
                if size >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _FIELDS)
                    rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, _FIELDS)

    return record_ranges(files, range_bytes).mapInArrow(read, RECORD)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page written to WARC archives and read back: payload length and digest, record type and the page it refers to."""
    files = write_archives(spark.read.parquet(table_path(root, "pages")), f"{shared_dir(spark)}/archives/{new_run_id()}")
    page = lambda c: F.nullif(F.substring_index(c, ":", -1), F.lit("")).cast("bigint")
    return read_archives(files, payloads=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"), page("refers_to").alias("refers_to"))
