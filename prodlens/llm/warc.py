"""Web archives: writes pages as WARC records, and reads archives back even where they are damaged.

The writer makes one gzip member per record, as the format asks, through Spark's own file writer, so
archives land on any store and a lost task leaves no half-written file behind. The reader checks every
member, record length and payload digest. After a failed check it looks for the next member or version line that
starts a valid record, goes on there, and reports the bytes between as a gap.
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

from prodlens.sources.workspace import remove_run_dir, run_dir

LEAST_DEDUPLICATED = 100  # bytes; a revisit record would save nothing for shorter payloads
MOST_BROADCAST = 100_000  # repeated digests, some 10 MB
RECORDS_PER_FILE = 20_000
_VERSION = re.compile(rb"WARC/\d\.\d\r?\n")
_START = re.compile(rb"\x1f\x8b\x08|" + _VERSION.pattern)
_CUT_OFF = "member is cut off"
_EMPTY_MEMBER = zlib.compressobj(1, zlib.DEFLATED, 31).flush()
_RECORD = "file string, offset bigint, length bigint, problem string, headers map<string,string>, http_headers map<string,string>, payload binary"


def _member(record: bytes) -> bytes:
    pack = zlib.compressobj(2, zlib.DEFLATED, 31)
    member = pack.compress(record) + pack.flush()
    # The file writer ends each record with a zero byte, which a member of under 16 MB ends with anyway.
    return (member if member[-1] == 0 else member + _EMPTY_MEMBER)[:-1]


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for page, url, html, digest, first in zip(*(c.to_pylist() for c in batch.columns)):
            body = (html or "").encode()
            block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(body)
            block += b"" if first is not None else body
            link = f"WARC-Refers-To: <urn:page:{first}>\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n" if first is not None else ""
            head = (f"WARC/1.1\r\nWARC-Type: {'response' if first is None else 'revisit'}\r\nWARC-Record-ID: <urn:page:{'' if page is None else page}>\r\n{link}"
                    f"WARC-Target-URI: {' '.join((url or '').split())}\r\nWARC-Payload-Digest: sha256:{digest}\r\n"
                    f"Content-Type: application/http; msgtype=response\r\nContent-Length: {len(block)}\r\n\r\n")
            out.append(_member(head.encode() + block + b"\r\n\r\n"))
        yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["record"])


def write_warc(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Writes one record per row to gzipped archives in the new folder ``path``.

    Rows with equal payloads of at least 100 bytes are stored once, as the response of the smallest id;
    the others become revisits of it. Rows that share that id, and payloads without any id, are all
    responses. A null page has an empty payload. An empty table gives no records.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), F.sha2(F.coalesce(F.col(html_col), F.lit("")), 256).alias("digest"))
    repeated = (rows.where(F.octet_length("html") >= LEAST_DEDUPLICATED).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n"))
                .where("n > 1 and first is not null").select("digest", "first"))
    if repeated.limit(MOST_BROADCAST + 1).count() <= MOST_BROADCAST:
        repeated = F.broadcast(repeated)
    first = F.when(~F.col("first").eqNullSafe(F.col("id")), F.col("first"))
    records = rows.join(repeated, "digest", "left").select("id", "url", "html", "digest", first).mapInArrow(_records, "record binary")
    (records.select(F.col("record").cast("string")).write.option("lineSep", "\0").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").splitlines()[1:])
    return {name.strip().lower(): value.strip() for name, colon, value in pairs if colon}


def _matches(digest: str, content: bytes) -> bool | None:
    """Whether content has the digest of a WARC header; None for missing and unknown kinds."""
    kind, _, value = digest.partition(":")
    if kind.lower() not in ("sha1", "sha256", "md5"):
        return None
    made = hashlib.new(kind, content, usedforsecurity=False)
    return value.lower() == made.hexdigest() or value.upper() == base64.b32encode(made.digest()).decode()


def _record(data: bytes, at: int, trusted: bool = True) -> tuple[int, dict[str, str], dict[str, str], bytes]:
    """End, headers, HTTP headers and payload of the uncompressed record at ``at``; ValueError says what is wrong.

    Bytes that can't be trusted need a digest that matches.
    """
    if not _VERSION.match(data, at):
        raise ValueError("no version line")
    if (split := data.find(b"\r\n\r\n", at)) < 0:
        raise ValueError("headers do not end")
    headers = _headers(data[at:split])
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("no content length")
    end = split + 4 + int(headers["content-length"])
    if data[end : end + 4] != b"\r\n\r\n":
        raise ValueError("record does not end where its length says")
    block, http = data[split + 4 : end], {}
    checks = [_matches(headers.get("warc-block-digest", ""), block)]
    if headers.get("content-type", "").startswith("application/http"):
        head, _, block = block.partition(b"\r\n\r\n")
        http = _headers(head)
    if headers.get("warc-type") != "revisit":  # a revisit names the digest of a payload that it doesn't hold
        checks.append(_matches(headers.get("warc-payload-digest", ""), block))
    if False in checks:
        raise ValueError("content does not match its digest")
    if not trusted and True not in checks:
        raise ValueError("damaged member, and no digest to check the record by")
    return end + 4, headers, http, block


def _unpacked(data: bytes, at: int) -> tuple[bytes, int, str]:
    """Content of the gzip member at ``at``, the end of what was read, and what is wrong with the rest, if anything."""
    member, parts = zlib.decompressobj(31), []
    while not member.eof:
        if at >= len(data):
            return b"".join(parts), at, _CUT_OFF
        before, piece = member.copy(), data[at : at + (1 << 14)]
        try:
            parts.append(member.decompress(piece))
        except zlib.error as error:
            for i in range(len(piece)):  # up to the very byte that can't be right
                try:
                    parts.append(before.decompress(piece[i : i + 1]))
                except zlib.error:
                    break
            return b"".join(parts), at + i, str(error)
        at += len(piece)
    return b"".join(parts), at - len(member.unused_data), ""


def _inside(plain: bytes, trusted: bool) -> Iterator[tuple[str | None, dict[str, str], dict[str, str], bytes | None]]:
    """(problem, headers, HTTP headers, payload) of the records in unpacked bytes, and of the gaps between them."""
    at, gap, why = 0, -1, ""
    while at < len(plain):
        try:
            end, *record = _record(plain, at, trusted)
        except ValueError as error:
            if gap < 0:
                gap, why = at, str(error)
            start = _VERSION.search(plain, at + 1)
            at = start.start() if start else len(plain)
        else:
            if gap >= 0:
                yield f"{why}, unpacked bytes {gap} to {at}", {}, {}, None
                gap = -1
            yield None, *record
            at = end
    if gap >= 0:
        yield f"{why}, unpacked bytes {gap} to {at}", {}, {}, None


def salvage(data: bytes) -> Iterator[tuple[int, int, str | None, dict[str, str], dict[str, str], bytes | None]]:
    """(offset, length, problem, headers, HTTP headers, payload) of each record of an archive file;
    gaps have a problem and no payload.

    Records and gaps inside a gzip member have the offset of the member. Of a damaged member the sound records
    are kept, and a gap runs from its start to the next member or record that is valid.
    """
    at, gap, why = 0, -1, ""
    while at < len(data):
        found, end, problem, damaged = [], at, "", False
        if data[at : at + 2] == b"\x1f\x8b":
            plain, end, problem = _unpacked(data, at)
            damaged = bool(problem)
            found = list(_inside(plain, problem in ("", _CUT_OFF)))
            if damaged or all(x[0] for x in found):
                problem = problem or (found[0][0] if found else "")
                found = [x for x in found if not x[0]]
        else:
            try:
                end, *record = _record(data, at)
                found = [(None, *record)]
            except ValueError as error:
                problem, damaged = str(error), True
        if gap >= 0 and (found or not problem):
            yield gap, at - gap, why, {}, {}, None
            gap = -1
        for record in found:
            yield at, end - at, *record
        if problem and gap < 0:
            gap, why = at, problem
        if damaged:
            start = _START.search(data, at + 1)
            end = start.start() if start else len(data)
        at = end
    if gap >= 0:
        yield gap, len(data) - gap, why, {}, {}, None


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("problem", pa.string()),
                        ("headers", pa.map_(pa.string(), pa.string())), ("http_headers", pa.map_(pa.string(), pa.string())), ("payload", pa.binary())])
    for batch in batches:
        for name, data in zip(batch.column(0), batch.column(1)):
            rows, size = [], 0
            for offset, length, problem, headers, http, payload in salvage(data.as_py()):
                rows.append((name.as_py(), offset, length, problem, list(headers.items()), list(http.items()), payload))
                size += len(payload or b"")
                if size > 8 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records and gaps of the archives in a folder, gzipped by record or plain.

    One row per record: file, offset, length, headers, http_headers (names in lower case) and payload.
    A row with a ``problem`` and no payload is a gap: bytes that held no valid record. Sound records of a
    damaged gzip member are kept if their digest proves them, or if the member is only cut off. An empty file has
    no rows. A task holds one archive in memory at a time, so an archive can have up to 2 GB.
    """
    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(_read, _RECORD)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives all pages, reads the archives back and lists what they hold for each page."""
    path = run_dir(spark, "warc")
    write_warc(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    page = lambda header: F.expr(f"try_cast(substr(headers['{header}'], 11, length(headers['{header}']) - 11) as bigint)")
    listed = read_warc(spark, path).where("problem is null").select(
        page("warc-record-id").alias("page_id"), F.col("http_headers")["content-length"].cast("bigint").alias("payload_bytes"),
        F.substring(F.col("headers")["warc-payload-digest"], 8, 64).alias("payload_digest"), F.col("headers")["warc-type"].alias("record_type"),
        page("warc-refers-to").alias("refers_to")).checkpoint()
    remove_run_dir(spark, path)
    return listed
