"""Write pages to WARC archives, and read archives back even where they are damaged."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payloads from this size are stored once; later pages with the same one refer to it.
SHARED_FROM = 100
#: Bytes of an archive file, about.
FILE_BYTES = 32 << 20
_END = b"\r\n\r\n"
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_MEMBER = b"\x1f\x8b\x08"
#: Compressed bytes that are read at once.
_STEP = 1 << 16


def _lines(*lines: Column | str) -> Column:
    """Header lines; a null one is left out."""
    return F.concat_ws("\r\n", *(F.lit(x) if isinstance(x, str) else x for x in lines))


def with_copies(pages: DataFrame, key: str = "page_id", payload: str = "html") -> DataFrame:
    """Add ``digest`` (SHA-256 of the payload) and ``refers_to``, the smallest key with the same payload if it is another."""
    body = F.coalesce(F.col(payload), F.lit(""))
    rows = pages.withColumn("digest", F.sha2(body, 256))
    firsts = rows.where(F.octet_length(body) >= SHARED_FROM).groupBy("digest").agg(F.min(key).alias("first"), F.count("*").alias("n"))
    firsts = firsts.where("n > 1").select(F.col("digest").alias("same"), "first")
    found = rows.join(firsts, F.col("digest") == F.col("same"), "left")
    return found.withColumn("refers_to", F.when(F.col("first") != F.col(key), F.col("first"))).drop("same", "first")


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", payload: str = "html") -> None:
    """Write one record per page to a new folder of WARC files.

    A page whose payload (UTF-8; null is empty) has at least 100 bytes and equals
    that of a page with a smaller key becomes a ``revisit`` record that names that page and
    has no payload of its own; all others are ``response`` records.
    """
    pages = pages.select(key, url, payload)
    size, n = pages.agg(F.sum(F.octet_length(payload)), F.count("*")).first()
    rows = with_copies(pages, key, payload)
    body, again = F.coalesce(F.col(payload), F.lit("")), F.col("refers_to").isNotNull()
    http = F.concat(
        _lines("HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", F.concat(F.lit("Content-Length: "), F.octet_length(body))),
        F.lit("\r\n\r\n"),
    )
    block = F.concat(http, F.when(again, "").otherwise(body))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.col(c), F.lit(">"))
    record = F.concat(
        _lines(
            "WARC/1.1",
            F.when(again, "WARC-Type: revisit").otherwise("WARC-Type: response"),
            F.concat(F.lit("WARC-Record-ID: "), F.coalesce(name(key), F.lit("<urn:page:>"))),
            F.concat(F.lit("WARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
            F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace(url, r"[\x00-\x20\x7F]", "%20")),
            F.concat(F.lit("WARC-Payload-Digest: sha256:"), "digest"),
            F.concat(F.lit("WARC-Refers-To: "), name("refers_to")),
            F.when(again, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
            "Content-Type: application/http;msgtype=response",
            F.concat(F.lit("Content-Length: "), F.octet_length(block)),
        ),
        F.lit("\r\n\r\n"),
        block,
    )
    per_file = max(1, FILE_BYTES * n // max(size or 0, n, 1))
    rows.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", per_file).option("compression", "gzip").text(path)


def _digest_fails(expected: str, data: bytes) -> bool:
    kind, _, value = expected.partition(":")
    if kind.lower() not in ("sha1", "sha256", "md5"):
        return False
    found = hashlib.new(kind.lower(), data).digest()
    return value.lower() != found.hex() and value.upper() != base64.b32encode(found).decode()


def _record(data: bytes, start: int) -> tuple[int, dict[str, str], bytes] | str:
    """End, headers and payload of the plain record at ``start``, or what is wrong with it."""
    if not _VERSION.match(data, start):
        return "no version line"
    top = data.find(_END, start)
    if top < 0:
        return "header without end"
    fields = (x.partition(":") for x in data[start:top].decode("utf-8", "replace").split("\r\n")[1:])
    headers = {k.strip().lower(): v.strip() for k, _, v in fields}
    if not headers.get("content-length", "").isdecimal():
        return "no length"
    begin = top + len(_END)
    end = begin + int(headers["content-length"])
    if data[end : end + len(_END)] != _END:
        return "record does not end where its length says"
    payload = data[begin:end]
    if headers.get("warc-block-digest") and _digest_fails(headers["warc-block-digest"], payload):
        return "block differs from its digest"
    if headers.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(_END)
        if length := re.search(rb"(?i)\r\ncontent-length: *(\d+)", http):
            headers["payload-length"] = length[1].decode()
    if headers.get("warc-type") != "revisit" and headers.get("warc-payload-digest"):
        if _digest_fails(headers["warc-payload-digest"], payload):
            return "payload differs from its digest"
    return end + len(_END), headers, payload


def _member(data: bytes, start: int) -> tuple[int, list] | str:
    """End and records of the gzip member at ``start``, or what is wrong with it.

    Of a damaged member, the sound records before the damage are kept; it ends where the next one may begin.
    """
    member, parts, at, wrong = zlib.decompressobj(31), [], start, "member is cut off"
    try:
        while at < len(data) and not member.eof:
            parts.append(member.decompress(data[at : at + _STEP]))
            at += _STEP
    except zlib.error as e:
        wrong = str(e)
    if member.eof and not any(parts):  # an archive without records
        return min(at, len(data)) - len(member.unused_data), []
    found = list(records(b"".join(parts)))
    if all(headers is None for _, _, headers, _ in found):
        return wrong if not member.eof else "member without a sound record"
    if member.eof:
        return min(at, len(data)) - len(member.unused_data), found
    following = data.find(_MEMBER, start + 1)
    return following if following > 0 else len(data), found


def records(data: bytes) -> Iterator[tuple[int, int, dict[str, str] | None, bytes | str]]:
    """Offset, length, headers and payload of every sound record; for every gap no headers, and what was wrong.

    Takes plain and gzipped records, also mixed.  After a record that fails a
    check the search goes on at the next version line or gzip member, so a
    damaged record costs only its own bytes.
    """
    at, gap, wrong = 0, None, ""
    next_at = {b"WARC/1.": -1, _MEMBER: -1}
    while at < len(data):
        if data.startswith(_MEMBER, at):
            found = _member(data, at)
        else:
            found = _record(data, at)
            if not isinstance(found, str):
                found = found[0], [(0, found[0] - at, *found[1:])]
        if isinstance(found, str):
            gap, wrong = (at, found) if gap is None else (gap, wrong)
            for mark, place in next_at.items():
                if place <= at:
                    place = data.find(mark, at + 1)
                    next_at[mark] = len(data) if place < 0 else place
            at = min(next_at.values())
            continue
        if gap is not None:
            yield gap, at - gap, None, wrong
            gap = None
        end, inner = found
        # Records of one member, and gaps in it, share the member's place.
        yield from ((at, end - at, headers, payload) for _, _, headers, payload in inner)
        at = end
    if gap is not None:
        yield gap, len(data) - gap, None, wrong


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Every record of the archives in a folder, and every damaged stretch that was skipped.

    Columns: file, offset, length, record_type, record_id, target_uri,
    refers_to, payload_bytes and payload_digest (of the full payload, also for
    revisits), payload if wanted, and ``problem``: null for a record, else why the bytes were quarantined.
    """
    names = ["file", "offset", "length", "record_type", "record_id", "target_uri", "refers_to", "payload_bytes", "payload_digest"]
    types = [pa.string(), pa.int64(), pa.int64(), *[pa.string()] * 4, pa.int64(), pa.string()]
    names, types = [*names, "problem", "payload"], [*types, pa.string(), pa.binary()]
    kept = len(names) - (not with_payload)

    def row(file: str, offset: int, length: int, headers: dict[str, str] | None, payload: bytes | str) -> tuple:
        if headers is None:
            return (file, offset, length, *[None] * 6, payload, None)
        again = headers.get("warc-type") == "revisit"
        size = int(headers.get("payload-length", len(payload))) if again else len(payload)
        digest = headers.get("warc-payload-digest", "").partition(":")[2] if again else hashlib.sha256(payload).hexdigest()
        fields = (headers.get(x) for x in ("warc-type", "warc-record-id", "warc-target-uri", "warc-refers-to"))
        return (file, offset, length, *fields, size, digest, None, payload)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column(0), batch.column(1), strict=True):
                held, size = [], 0
                for found in records(content.as_py()):
                    held.append(row(file.as_py(), *found)[:kept])
                    size += len(found[3])
                    if size > FILE_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*held), types)], names[:kept])
                        held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*held), types)], names[:kept])

    sql = {pa.string(): "string", pa.int64(): "long", pa.binary(): "binary"}
    schema = ", ".join(f"{n} {sql[t]}" for n, t in zip(names[:kept], types))
    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(read, schema)
