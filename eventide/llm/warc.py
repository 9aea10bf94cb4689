"""Web archives (WARC 1.1): writing pages as records, and reading archives that may be damaged.

The writer stores equal payloads once: the page with the smallest id becomes a
``response``, every later one a ``revisit`` that refers to it. Each record is a gzip
member of its own, as archive tools expect.

The reader checks every record: its gzip checksum, its stated length and its payload
digest. After a failed check it searches for the next gzip member or version line that
reads well, goes on from there, and reports the bytes in between as a gap.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import scratch_path, table_path

VERSION = b"WARC/1.1"
RECORDS_PER_ARCHIVE = 5000
GZIP_LEVEL = 4
ROWS_PER_BATCH = 500
SLICE_BYTES = 1 << 14
_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
_EMPTY_MEMBER = gzip.compress(b"", mtime=0)

ARCHIVE_SCHEMA = """archive string, offset long, length long, problem string, record_type string, record_id string,
    refers_to string, target_uri string, payload_digest string, payload_bytes long, payload binary"""


class Damaged(ValueError):
    """The bytes at this place are no valid record."""


class Record(NamedTuple):
    headers: dict[str, str]
    payload_digest: str
    payload_bytes: int
    payload: bytes


def payload_digest(payload: bytes) -> str:
    """SHA-1 of the payload in upper-case base32, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def page_record(record_id: str, uri: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One record, uncompressed. With ``refers_to`` it is a revisit: HTTP headers without their payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if refers_to else payload)
    headers = [("WARC-Type", "revisit" if refers_to else "response"), ("WARC-Record-ID", f"<{record_id}>"),
               ("WARC-Date", date), ("Content-Type", "application/http;msgtype=response"),
               ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}")]
    if uri is not None:
        headers.append(("WARC-Target-URI", re.sub(r"[\r\n]+", " ", uri)))
    if refers_to:
        headers += [("WARC-Refers-To", f"<{refers_to}>"),
                    ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    headers.append(("Content-Length", str(len(block))))
    head = b"".join(f"{name}: {value}\r\n".encode() for name, value in headers)
    return VERSION + b"\r\n" + head + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str, records_per_archive: int = RECORDS_PER_ARCHIVE) -> None:
    """Write a record for every row of ``pages`` (``page_id, url, html``) under ``path``.

    A null html is an empty payload; a null url leaves the target out. Rows that repeat
    both the smallest id and the payload are each a response. A page without an id refers
    to the smallest id of its payload, or is a response if no such page has one.

    Spark's text writer commits the files, so a lost executor leaves no partial archive
    behind. It ends each row with a separator, here a zero byte: that is the last byte of
    a gzip member of under 16 MiB, whose place the separator takes. A longer member is
    followed by an empty one, which always ends so.
    """
    html = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", html.alias("payload")).withColumn("digest", F.sha1("payload"))
    first = rows.groupBy("digest").agg(F.min("page_id").alias("first_id"))
    date = F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")

    @F.pandas_udf("binary")
    def member(ids: pd.Series, urls: pd.Series, payloads: pd.Series, firsts: pd.Series, dates: pd.Series) -> pd.Series:
        out = []
        for page, url, payload, refers_to, day in zip(ids, urls, payloads, firsts, dates):
            packed = gzip.compress(page_record(page, url, payload, refers_to, day), GZIP_LEVEL, mtime=0)
            out.append((packed if packed[-1] == 0 else packed + _EMPTY_MEMBER)[:-1])
        return pd.Series(out, dtype=object)

    urn = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("none")))
    refers_to = F.when(F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id")), urn("first_id"))
    (rows.join(first, "digest")
     .select(member(urn("page_id"), "url", "payload", refers_to, date).cast("string").alias("value"))
     .write.option("lineSep", "\0").option("compression", "none")
     .option("maxRecordsPerFile", records_per_archive).text(path))


def read_record(data: bytes, at: int) -> tuple[Record | None, int]:
    """The record that starts at ``at`` and the place after it; None for an empty gzip member."""
    if data.startswith(b"\x1f\x8b", at):
        plain, end = _inflate(data, at)
        if not plain:
            return None, end
        record, used = _read_plain(plain, 0)
        if used != len(plain):
            raise Damaged("the member holds more than its record")
        return record, end
    return _read_plain(data, at)


def _inflate(data: bytes, at: int) -> tuple[bytes, int]:
    """The content of the gzip member at ``at`` and the place after it; read in slices, as
    what a decompressor leaves unused is copied."""
    inflate, parts = zlib.decompressobj(31), []
    while not inflate.eof:
        piece = data[at:at + SLICE_BYTES]
        if not piece:
            raise Damaged("gzip: the member is cut short")
        try:
            parts.append(inflate.decompress(piece))
        except zlib.error as error:
            raise Damaged(f"gzip: {error}") from error
        at += len(piece)
    return b"".join(parts), at - len(inflate.unused_data)


def _read_plain(data: bytes, at: int) -> tuple[Record, int]:
    if not data.startswith(b"WARC/1.", at):
        raise Damaged("no version line")
    head_end = data.find(b"\r\n\r\n", at)
    if head_end < 0:
        raise Damaged("the headers have no end")
    if _START.search(data, at + 1, head_end):
        raise Damaged("the headers run into another record")
    headers = _headers(data[at:head_end])
    length = headers.get("content-length", "")
    if not length.isdecimal():
        raise Damaged("no content length")
    start, end = head_end + 4, head_end + 4 + int(length)
    if data[end:end + 4] != b"\r\n\r\n":
        raise Damaged("the record does not end where it should")
    payload, stated = data[start:end], headers.get("warc-payload-digest", "").removeprefix("sha1:")
    size = len(payload)
    if headers.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        size = len(payload)
        if headers.get("warc-type") == "revisit":
            size = int(_headers(http).get("content-length", "0"))
    if headers.get("warc-type") != "revisit":
        digest = payload_digest(payload)
        if stated and stated != digest:
            raise Damaged("the payload does not match its digest")
        stated = digest
    return Record(headers, stated, size, payload), end + 4


def _headers(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def salvage(data: bytes) -> Iterator[tuple[int, int, Record | None, str | None]]:
    """Every record and every gap of an archive, as ``(offset, length, record, problem)``.

    Records and gaps cover the archive without overlap. The problem of a gap is the first
    check that failed in it.
    """
    at, gap, problem = 0, -1, None
    while at < len(data):
        try:
            record, end = read_record(data, at)
        except Damaged as error:
            if gap < 0:
                gap, problem = at, str(error)
            found = _START.search(data, at + 1)
            at = found.start() if found else len(data)
            continue
        if gap >= 0:
            yield gap, at - gap, None, problem
            gap = -1
        if record:
            yield at, end - at, record, None
        at = end
    if gap >= 0:
        yield gap, len(data) - gap, None, problem


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Records and gaps of all archives under ``path``, compressed or not.

    A row with a ``problem`` is a gap: ``offset`` and ``length`` say which bytes could not
    be read, and its record columns are null. ``payload`` is null if ``payloads`` is false.
    An archive is read by one task, so its size should stay well below an executor's memory.
    """
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [part.split()[0] for part in ARCHIVE_SCHEMA.split(",")]
        for batch in batches:
            for archive, data in zip(batch["path"], batch["content"]):
                rows = []
                for offset, length, record, problem in salvage(data):
                    if record is None:
                        rows.append((archive, offset, length, problem, *[None] * 7))
                    else:
                        get = record.headers.get
                        rows.append((archive, offset, length, None, get("warc-type"), _bare(get("warc-record-id")),
                                     _bare(get("warc-refers-to")), get("warc-target-uri"), record.payload_digest,
                                     record.payload_bytes, record.payload if payloads else None))
                    if len(rows) == ROWS_PER_BATCH:
                        yield pd.DataFrame(rows, columns=names)
                        rows = []
                yield pd.DataFrame(rows, columns=names)

    return (spark.read.format("binaryFile").load(path).select("path", "content")
            .mapInPandas(parse, ARCHIVE_SCHEMA))


def _bare(identifier: str | None) -> str | None:
    return identifier.strip("<>") if identifier else None


def run_page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to archives and return what reading them back gives, one row per page."""
    path = scratch_path(spark, "archives")
    write_archives(spark.read.parquet(table_path(tables_dir, "pages")), path)
    records = read_archives(spark, path, payloads=False).where("problem is null")
    page = lambda c: F.regexp_extract(c, r"^urn:page:(-?\d+)$", 1).try_cast("long")
    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          page("refers_to").alias("refers_to"))
