"""Web archives (WARC 1.1): written from page tables and read back record by record.

Each record is one gzip member. Spark's own file writer stores the members, so archives
can lie in any store that Spark reaches and a lost executor leaves no half-written file.
Archives are cut by bytes, so that a task can hold one. The reader goes through an archive
once, inflating piece by piece, frames each record by its Content-Length and verifies its
digests.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.workers import prepare_workers, stored

PIECE = 1 << 16
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "urn:page:"
#: A gzip member ends with the highest byte of its record's size, in units of this many bytes.
SIZE_UNIT = 1 << 24
#: Bytes that a record has besides its page and address, at most.
HEAD_BYTES = 4096


def base32_sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_bytes(page_id: int | None, url: str | None, payload: bytes, original: int | None,
                 revisit: bool, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit of ``original`` without it."""
    head = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = head if revisit else head + payload
    target = re.sub(r"[\x00-\x20\x7f<>]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank")
    fields = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", f"<{RECORD_ID}{_text(page_id)}>"),
              ("WARC-Target-URI", target), ("WARC-Date", date),
              ("WARC-Payload-Digest", f"sha1:{base32_sha1(payload)}"),
              ("WARC-Block-Digest", f"sha1:{base32_sha1(block)}")]
    if revisit:
        fields += [("WARC-Refers-To", f"<{RECORD_ID}{_text(original)}>"), ("WARC-Profile", PROFILE)]
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n" + block + b"\r\n\r\n"


def _text(page_id: int | None) -> str:
    return "" if page_id is None else str(page_id)


def write_warc(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
               min_revisit_bytes: int = 0, archive_bytes: int = 32 << 20, date: str = "1970-01-01T00:00:00Z",
               level: int = 6) -> None:
    """Write one record for each page; ``path`` becomes a folder of archives.

    Among pages with equal payloads of at least ``min_revisit_bytes`` bytes the one with the
    largest id is the response and the others revisit it. Rows that repeat this id with the
    same payload are responses as well; rows without an id revisit one with an id. A null
    page has an empty payload. An archive ends with the record that takes it to ``archive_bytes``.
    """
    prepare_workers(pages.sparkSession)
    html = F.coalesce(F.col(html_col), F.lit(""))
    pages = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"),
                         html.alias("html"), F.sha1(html).alias("digest"))
    # Stored, so that Spark can split the pages that share one payload over many tasks.
    shared = stored(pages.filter(F.octet_length("html") >= min_revisit_bytes).groupBy("digest")
                    .agg(F.max("id").alias("original"), F.count("*").alias("n")).filter("n > 1").drop("n"), "shared-payloads")
    marked = pages.join(shared, "digest", "left").withColumn(
        "revisit", F.coalesce(F.col("original") != F.coalesce("id", F.col("original") - 1), F.lit(False)))

    marked = marked.select("id", "url", "html", "original", "revisit")
    bound = F.octet_length("html") + 3 * F.coalesce(F.octet_length("url"), F.lit(0)) + HEAD_BYTES
    _write_members(marked.filter(bound < SIZE_UNIT), path, 0, archive_bytes, date, level, "overwrite")
    # Spark ends each value with one fixed text, for which the last byte of the members serves. Larger
    # records have other last bytes, so they are written by size; there are at most 127 sizes.
    large = marked.filter(bound >= SIZE_UNIT)
    size = F.arrow_udf(lambda rows: pa.array([len(_record(r.as_py(), date)) // SIZE_UNIT for r in rows], pa.int32()), "int")
    large = stored(large.withColumn("size", size(F.struct(*large.columns))), "large-pages")
    for row in large.select("size").distinct().collect():
        _write_members(large.filter(F.col("size") == row["size"]).drop("size"), path, row["size"], archive_bytes, date, level, "append")


def _write_members(pages: DataFrame, path: str, last: int, archive_bytes: int, date: str, level: int, mode: str) -> None:
    """Write pages whose gzip members all end with the byte ``last``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        written = 0
        for batch in batches:
            for k in range(len(batch)):
                member = gzip.compress(_record(batch.slice(k, 1).to_pylist()[0], date), level, mtime=0)
                yield pa.RecordBatch.from_arrays([pa.array([written // archive_bytes]), pa.array([member[:-1]], pa.binary())],
                                                 ["archive", "member"])
                written += len(member)

    (pages.mapInArrow(run, "archive long, member binary").select("archive", F.col("member").cast("string").alias("value"))
     .write.mode(mode).partitionBy("archive").option("lineSep", chr(last)).text(path))


def _record(page: dict, date: str) -> bytes:
    return record_bytes(page["id"], page["url"], (page["html"] or "").encode(), page["original"], page["revisit"], date)


class Record(NamedTuple):
    fields: dict[str, str]
    http: dict[str, str]
    payload: bytes
    payload_bytes: int
    payload_digest: str
    intact: bool


class _Stream:
    """Bytes of one gzip member, inflated as they are asked for."""

    def __init__(self, archive: memoryview, at: int):
        self.archive, self.at = archive, at
        self.inflate = zlib.decompressobj(wbits=31)
        self.ready = bytearray()

    def more(self) -> bool:
        while not self.inflate.eof:
            feed = self.inflate.unconsumed_tail
            if not feed:
                feed = self.archive[self.at:self.at + PIECE]
                if not len(feed):
                    raise ValueError(f"archive ends within the gzip member before byte {self.at}")
                self.at += len(feed)
            piece = self.inflate.decompress(feed, PIECE)
            if self.inflate.eof:
                self.at -= len(self.inflate.unused_data)
            if piece:
                self.ready += piece
                return True
        return False

    def take(self, size: int) -> bytes:
        while len(self.ready) < size and self.more():
            pass
        if len(self.ready) < size:
            raise ValueError(f"record ends {size - len(self.ready)} bytes early, before byte {self.at}")
        out = bytes(self.ready[:size])
        del self.ready[:size]
        return out

    def head(self) -> list[str]:
        """Lines up to the next empty line."""
        while (end := self.ready.find(b"\r\n\r\n")) < 0:
            if not self.more():
                raise ValueError(f"no end of headers before byte {self.at}")
        return self.take(end + 4)[:-4].decode().split("\r\n")


def _fields(lines: list[str]) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}


def read_records(archive: bytes | pa.Buffer) -> Iterator[Record]:
    """All records of one archive, in order; a damaged archive raises ValueError."""
    view, at = memoryview(archive), 0
    while at < len(view):
        stream = _Stream(view, at)
        if stream.more():
            version, *lines = stream.head()
            if not version.startswith("WARC/"):
                raise ValueError(f"no WARC record at byte {at}")
            fields = _fields(lines)
            block = stream.take(int(fields["content-length"]))
            if stream.take(4) != b"\r\n\r\n":
                raise ValueError(f"record at byte {at} is longer than its Content-Length")
            head, _, payload = block.partition(b"\r\n\r\n")
            http = _fields(head.decode("latin-1").split("\r\n")[1:])
            stated = fields.get("warc-payload-digest", "").removeprefix("sha1:")
            intact = fields.get("warc-block-digest", "").removeprefix("sha1:") in ("", base32_sha1(block))
            if fields["warc-type"] == "revisit":
                yield Record(fields, http, b"", int(http.get("content-length", 0)), stated, intact)
            else:
                digest = base32_sha1(payload)
                yield Record(fields, http, payload, len(payload), digest, intact and stated in ("", digest))
            while stream.more():
                pass
        at = stream.at


def read_warc(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """The records under a folder of archives.

    Columns: ``page_id``, ``url``, ``record_type``, ``payload_bytes`` and ``payload_digest`` (of
    the full payload, for revisits too), ``refers_to``, ``intact`` (both digests hold) and,
    unless left out, ``payload``, which is empty for revisits.
    """
    prepare_workers(spark)
    schema = ("page_id long, url string, record_type string, payload_bytes long, payload_digest string, "
              "refers_to long, intact boolean" + ", payload binary" * with_payload)

    def page(uri: str | None) -> int | None:
        number = (uri or "").strip("<>").removeprefix(RECORD_ID)
        return int(number) if number else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch["content"]:
                rows, size = [], 0
                for r in read_records(archive.as_buffer()):
                    rows.append({"page_id": page(r.fields["warc-record-id"]), "url": r.fields.get("warc-target-uri"),
                                 "record_type": r.fields["warc-type"], "payload_bytes": r.payload_bytes,
                                 "payload_digest": r.payload_digest, "refers_to": page(r.fields.get("warc-refers-to")),
                                 "intact": r.intact} | ({"payload": r.payload} if with_payload else {}))
                    size += r.payload_bytes + 200
                    if size > PIECE * 64:
                        yield pa.RecordBatch.from_pylist(rows, kind)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, kind)

    kind = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                      ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64()),
                      ("intact", pa.bool_())] + [("payload", pa.binary())] * with_payload)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInArrow(run, schema)
