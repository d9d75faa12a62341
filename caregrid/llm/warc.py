"""Writing web pages as WARC archives, and reading archives that may be damaged.

Archives are written by Spark's own text writer, so they land complete or not at all on any storage
that Spark can write. The reader takes what it can get: where a record fails a check, it looks for the
next place at which a valid one begins, goes on from there and reports the bytes in between.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregrid.llm.words import in_slices
from caregrid.session import ship_package

_MEMBER, _VERSION = b"\x1f\x8b\x08", b"WARC/1."
_VERSION_LINE = re.compile(re.escape(_VERSION))
_START = re.compile(re.escape(_MEMBER) + b"|" + re.escape(_VERSION))
#: Compressed bytes that are read at a time.
_STEP = 65_536


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """A response record, or a revisit of the page ``refers_to`` with the same payload, which is then left out."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
            "WARC-Date: 1970-01-01T00:00:00Z",
            # A target is one word; what would break the line is written as its code.
            "WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url or "urn:none"),
            f"WARC-Payload-Digest: sha1:{sha1_base32(payload)}", f"WARC-Block-Digest: sha1:{sha1_base32(block)}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join([*head, "", ""]).encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str, records_per_file: int = 5000) -> None:
    """Write a record for every row (``page_id``, ``url``, ``html``), each a gzip member of its own.

    Of rows with equal html, those with the largest page_id are responses and the others revisit it.
    Null html is an empty payload; a null page_id is never referred to unless all ids are null, and then nothing is.
    """
    ship_package(pages.sparkSession)
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                         F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    digest = F.sha2("html", 256)
    shared = (pages.groupBy(digest.alias("same")).agg(F.max("page_id").alias("last"), F.count("*").alias("n"))
              .where("n > 1").select("same", "last"))
    refers_to = F.when(F.coalesce(F.col("page_id") != F.col("last"), F.col("last").isNotNull()), F.col("last"))
    rows = (pages.join(shared.hint("merge"), digest == F.col("same"), "left")
            .select("page_id", "url", refers_to.alias("refers_to"), "html"))

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "html"):
            found = []
            for row in batch.to_pylist():
                member = gzip.compress(warc_record(row["page_id"], row["url"], row["html"].encode(), row["refers_to"]), 4, mtime=0)
                # A member ends with its length, so with a zero byte unless it is long; an empty member then adds one.
                member += b"" if member.endswith(b"\0") else gzip.compress(b"", mtime=0)
                found.append(member[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["member"])

    # The writer takes text but passes bytes on unchanged; the zero byte that ends a member is its line end.
    (rows.mapInArrow(members, "member binary").select(F.col("member").cast("string"))
     .write.option("lineSep", "\0").option("maxRecordsPerFile", records_per_file).text(path))


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(b":") for line in lines.split(b"\r\n")[1:] if b":" in line)
    return {name.strip().lower().decode("latin-1"): value.strip().decode("utf-8", "replace") for name, _, value in pairs}


def _record(data: bytes, at: int) -> tuple[int, dict[str, str], bytes]:
    """The record at a place: where it ends, its headers and its block. Raises ValueError if a check fails."""
    if not data.startswith(_VERSION, at):
        raise ValueError("no version line")
    body = data.find(b"\r\n\r\n", at) + 4
    if body < 4:
        raise ValueError("headers without an end")
    headers = _headers(data[at:body])
    if not {"warc-type", "warc-record-id"} <= headers.keys():
        raise ValueError("a required header is missing")
    length = headers.get("content-length", "")
    if not length.isdecimal():
        raise ValueError("no content length")
    end = body + int(length)
    if end > len(data):
        raise ValueError("cut off")
    block = data[body:end]
    if not data.startswith(b"\r\n\r\n", end) and end != len(data):
        raise ValueError("content length and record end differ")
    digest = headers.get("warc-block-digest", "")
    if digest.startswith("sha1:") and digest[5:] != sha1_base32(block):
        raise ValueError("block digest differs")
    return min(end + 4, len(data)), headers, block


def _member(data: bytes, at: int) -> tuple[int, bytes, str | None]:
    """The gzip member at a place: where it ends, what it holds and, if it isn't whole, why.

    Of a member that isn't whole, this is where its fault shows and what came out before.
    """
    view, opened, held, place = memoryview(data), zlib.decompressobj(31), [], at
    try:
        while not opened.eof and place < len(data):
            held.append(opened.decompress(view[place:place + _STEP]))
            place = min(place + _STEP, len(data))
        return place - len(opened.unused_data), b"".join(held), None if opened.eof else "cut off"
    except zlib.error:
        # A step that fails gives nothing, so it is taken again byte by byte.
        opened = zlib.decompressobj(31)
        opened.decompress(view[at:place])
        try:
            while True:
                held.append(opened.decompress(view[place:place + 1]))
                place += 1
        except zlib.error:
            return place, b"".join(held), "damaged member"


def salvage(data: bytes, members: bool = True) -> Iterator[tuple[int, int, dict[str, str] | None, bytes, str | None]]:
    """Read the records of an archive, whether its members are compressed or not.

    Yields (start, end, headers, block, None) for each record and (start, end, None, b"", reason)
    for each gap; together they cover every byte but blank lines. In a compressed member, places are the member's.
    A member that isn't whole is a gap, and the records that came out of it are given too. Where its bytes
    are damaged, only a block digest shows that a record isn't, so those without one are left out.
    ``members`` says whether to look for compressed members.
    """
    at, gap, reason = 0, None, None
    # The records of the last member that wasn't whole, and where its fault showed.
    given, fault_at = set(), 0
    while at < len(data):
        found, fault = [], None
        if members and data.startswith(_MEMBER, at):
            end, held, fault = _member(data, at)
            found = [(at, end, *rest) for _, _, *rest in salvage(held, False)]
            if fault:
                found = [x for x in found if x[2] and (fault == "cut off" or x[2].get("warc-block-digest", "").startswith("sha1:"))]
                given, fault_at = {x[2]["warc-record-id"] for x in found}, end
        elif data.startswith(b"\r\n", at):
            end = at + 2
        else:
            try:
                end, headers, block = _record(data, at)
                # What a member stores uncompressed can be met again in the search after its fault.
                if at >= fault_at or headers["warc-record-id"] not in given:
                    found = [(at, end, headers, block, None)]
            except ValueError as error:
                fault = str(error)
        if fault:
            if gap is None:
                gap, reason = at, fault
            yield from found
            next_start = (_START if members else _VERSION_LINE).search(data, at + 1)
            at = next_start.start() if next_start else len(data)
            continue
        if gap is not None and found:
            yield gap, at, None, b"", reason
            gap = None
        yield from found
        at = end
    if gap is not None:
        yield gap, len(data), None, b"", reason


RECORDS = ("path string, start long, end long, gap string, warc_type string, record_id string, target_uri string, "
           "refers_to string, payload_digest string, payload_bytes long, payload binary")


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Read all archives in a folder: one row per record or, where ``gap`` says why, per unreadable stretch.

    The payload is what follows the HTTP headers. For a revisit it is null, and ``payload_bytes`` and
    ``payload_digest`` are those of the page it refers to; for any other record they are taken from the payload itself.
    A task holds one archive at a time, so archives should stay below 2 GB.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in RECORDS.split(", ")]
        types = [pa.string(), pa.int64(), pa.int64(), *[pa.string()] * 6, pa.int64(), pa.binary()]
        for batch in batches:
            for file, content in zip(batch.column(0), batch.column(1), strict=True):
                rows = []
                for start, end, headers, block, reason in salvage(content.as_py()):
                    if headers is None:
                        rows.append((file.as_py(), start, end, reason, *[None] * 7))
                        continue
                    http, blank, payload = block.partition(b"\r\n\r\n")
                    if not headers.get("content-type", "").startswith("application/http"):
                        http, payload = b"", block
                    if headers.get("warc-type") == "revisit":
                        size = _headers(http).get("content-length", "")
                        digest = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
                        size, payload = int(size) if size.isdecimal() else None, None
                    else:
                        size, digest = len(payload), sha1_base32(payload)
                    rows.append((file.as_py(), start, end, None, headers.get("warc-type"), headers.get("warc-record-id"),
                                 headers.get("warc-target-uri"), headers.get("warc-refers-to"), digest, size,
                                 payload if with_payload else None))
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), types, strict=True)], names)

    ship_package(spark)
    files = spark.read.format("binaryFile").load(path)
    return files.select("path", "content").mapInArrow(read, RECORDS)
