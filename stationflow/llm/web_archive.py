"""WARC archives: a writer that stores equal pages once, and a salvage reader.

The writer makes records with string functions and lets Spark's text sink put
them into files, a blank line after each as the format asks. The reader checks
every record; where a check fails, it goes on at the next gzip member or
version line that holds a sound record and reports the bytes in between.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.session import stored, table, work_dir

#: Payloads of fewer bytes are always stored in full.
LEAST_SHARED = 1000
RECORDS_PER_FILE = 2000

_EOL = "\r\n"
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_GZIP = b"\x1f\x8b\x08"
_START = re.compile(rb"WARC/1\.[01]\r\n|\x1f\x8b\x08")
_FEED = 1 << 14
_READ_SCHEMA = ("archive string, at long, bytes long, problem string, record_id string, record_type string, uri string, "
                "refers_to string, payload_digest string, payload_bytes long, payload binary")


class Record(NamedTuple):
    """A sound record; ``payload_bytes`` is the full payload's length, for revisits too."""
    start: int
    end: int
    headers: dict[str, str]
    payload: bytes
    payload_bytes: int


class Gap(NamedTuple):
    """Bytes that hold no sound record, and the first check that failed there."""
    start: int
    end: int
    problem: str


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split(_EOL))
    return {name.strip().lower(): value.strip() for name, colon, value in pairs if colon}


def _sha1_digest(value: str) -> bytes | None:
    """The digest that ``value`` spells in base32 (32 characters) or hexadecimal, if it does."""
    try:
        return base64.b32decode(value, casefold=True) if len(value) == 32 else bytes.fromhex(value)
    except ValueError:
        return None


def _plain_record(data: bytes, at: int) -> Record | str:
    """The record that begins at ``at``, or the check that it fails."""
    version = _VERSION.match(data, at)
    if not version:
        return "no version line"
    head_end = data.find(b"\r\n\r\n", version.end() - 2)
    if head_end < 0:
        return "unfinished header"
    headers = _headers(data[version.end():head_end])
    if not headers.get("content-length", "").isdecimal():
        return "no content length"
    begin = head_end + 4
    end = begin + int(headers["content-length"])
    if end > len(data):
        return "cut short"
    if data[end:end + 4] != b"\r\n\r\n":
        return "wrong content length"
    payload, size = data[begin:end], end - begin
    if headers.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        length = _headers(http).get("content-length", "")
        size = int(length) if length.isdecimal() else len(payload)
    digest = headers.get("warc-payload-digest", "")
    if headers.get("warc-type") != "revisit" and digest.startswith("sha1:") and \
            hashlib.sha1(payload).digest() != _sha1_digest(digest[5:]):
        return "wrong payload digest"
    return Record(at, end + 4, headers, payload, size)


def _member(data: bytes, at: int) -> tuple[int, bytes] | None:
    """End and content of the whole gzip member at ``at``."""
    unzip, content = zlib.decompressobj(31), []
    with memoryview(data) as stored_bytes:
        # Fed bit by bit, as the decompressor copies what follows the member.
        while not unzip.eof and at < len(data):
            try:
                content.append(unzip.decompress(stored_bytes[at:at + _FEED]))
            except zlib.error:
                return None
            at = min(at + _FEED, len(data))
    return (at - len(unzip.unused_data), b"".join(content)) if unzip.eof else None


def read_records(data: bytes) -> Iterator[Record | Gap]:
    """All records of an archive's bytes and the gaps between them, in order.

    Records may be plain or in gzip members; offsets count stored bytes, so
    the records of one member share its place.
    """
    at, gap, problem = 0, None, ""
    while at < len(data):
        if data.startswith(_GZIP, at):
            member = _member(data, at)
            inner = list(read_records(member[1])) if member else []
            sound = any(isinstance(x, Record) for x in inner)
            found = [x._replace(start=at, end=member[0]) for x in inner] if sound else "broken gzip member"
            end = member[0] if sound else at
        else:
            found = _plain_record(data, at)
            if isinstance(found, Record):
                found, end = [found], found.end
        if isinstance(found, list):
            if gap is not None:
                yield Gap(gap, at, problem)
                gap = None
            yield from found
            at = end
            continue
        if gap is None:
            gap, problem = at, found
        following = _START.search(data, at + 1)
        at = following.start() if following else len(data)
    if gap is not None:
        yield Gap(gap, len(data), problem)


def _line(name: str, value: Column) -> Column:
    """A header line, or nothing when the value is null; line breaks in it become spaces."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\r\n]+", " "), F.lit(_EOL)), F.lit(""))


def write_archives(pages: DataFrame, path: str, least_shared: int = LEAST_SHARED) -> None:
    """Write a record for every row of ``pages`` (``id, url, html``) under ``path``.

    Of payloads that are equal and have ``least_shared`` bytes or more, that
    with the greatest id is a response; the others are revisits, which name it
    and hold no payload. A null page is an empty one, a null url is left out.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"),
                        F.octet_length(html).alias("size"))
    shared = stored(rows.filter(F.col("size") >= least_shared).groupBy("digest")
                    .agg(F.max("id").alias("kept"), F.count("*").alias("n")).filter("n > 1").drop("n"), "shared-payloads")
    revisit = F.col("kept").isNotNull() & ~F.col("kept").eqNullSafe(F.col("id"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_EOL}Content-Type: text/html; charset=utf-8{_EOL}"), _line("Content-Length", F.col("size")),
                    F.lit(_EOL))
    body = F.when(revisit, "").otherwise(F.col("html"))
    record = F.concat(
        F.lit(f"WARC/1.1{_EOL}"),
        _line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(">"))),
        _line("WARC-Target-URI", F.col("url")),
        _line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        _line("WARC-Refers-To", F.when(revisit, F.concat(F.lit("<urn:page:"), F.col("kept").cast("string"), F.lit(">")))),
        _line("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit(f"Content-Type: application/http; msgtype=response{_EOL}"),
        _line("Content-Length", F.octet_length(http) + F.octet_length(body)), F.lit(_EOL), http, body)
    (rows.join(shared, "digest", "left").select(record.alias("value"))
     .write.option("lineSep", _EOL * 2).option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record and every gap of the archives under ``path``.

    A record has a null ``problem``; a gap has only ``archive, at, bytes`` and
    the ``problem`` found there. Without ``payloads`` that column is null.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("archive", pa.string()), ("at", pa.int64()), ("bytes", pa.int64()), ("problem", pa.string()),
                            ("record_id", pa.string()), ("record_type", pa.string()), ("uri", pa.string()), ("refers_to", pa.string()),
                            ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])
        for batch in batches:
            for archive, content in zip(*(batch.column(c) for c in ("path", "content"))):
                rows = []
                for x in read_records(content.as_py()):
                    row = {"archive": archive.as_py(), "at": x.start, "bytes": x.end - x.start}
                    if isinstance(x, Gap):
                        rows.append(row | {"problem": x.problem})
                    else:
                        h = x.headers
                        rows.append(row | {
                            "record_id": h.get("warc-record-id"), "record_type": h.get("warc-type"), "uri": h.get("warc-target-uri"),
                            "refers_to": h.get("warc-refers-to"), "payload_digest": h.get("warc-payload-digest"),
                            "payload_bytes": x.payload_bytes, "payload": x.payload if payloads else None})
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(run, _READ_SCHEMA)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all ``pages`` to WARC files and list what is read back.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to``.
    """
    path = work_dir(spark, "warc")
    write_archives(table(spark, tables_dir, "pages").select(F.col("page_id").alias("id"), "url", "html"), path)

    def page(urn: str) -> Column:
        return F.regexp_extract(urn, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    return (read_archives(spark, path, payloads=False).filter("problem is null")
            .select(page("record_id").alias("page_id"), "payload_bytes", F.substring("payload_digest", 6, 40).alias("payload_digest"),
                    "record_type", page("refers_to").alias("refers_to")))
