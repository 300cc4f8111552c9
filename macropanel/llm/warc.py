"""Write web pages as WARC files and read them back, salvaging damaged files.

Pages with the same payload are stored once, under the largest page id; the others
become revisit records that refer to it. Files are written by Spark's text sink, so
they land on any file system that Spark can write to. Each record is a gzip member of
its own, so damage to one leaves the others readable; such files end in ``.txt``, as
the sink does not know that their lines are compressed.

The reader checks every record: its version line, its length, the line breaks after
it and, for stored payloads, the digest. After a failed check it looks for the next
version line (in compressed files also for the next gzip member), goes on from
there, and reports the bytes it skipped as a gap. A file whose start is damaged is read
from its first whole gzip member or version line on.

A null html is an empty payload. Rows without a page id are always stored, and rows
that repeat the id a payload is stored under are stored again.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from macropanel.llm.components import checkpointed
from macropanel.session import checkpoint_root

RECORDS_PER_FILE = 2_000
WARC_DATE = "2024-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
RECORD_FIELDS = (
    "file string, offset bigint, length bigint, problem string, headers map<string,string>, payload_bytes bigint, payload binary"
)
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_GZIP = b"\x1f\x8b\x08"


def base32_sha1(data: Column) -> Column:
    """The SHA-1 of a binary column in base 32, as WARC digests are written."""
    digest = F.sha1(data)
    letters = []
    for at in range(0, 40, 5):
        bits = F.conv(F.substring(digest, at + 1, 5), 16, 10).cast("int")
        letters += [F.substring(F.lit(_BASE32), F.shiftright(bits, by).bitwiseAND(F.lit(31)) + 1, F.lit(1)) for by in (15, 10, 5, 0)]
    return F.concat(*letters)


def warc_records(pages: DataFrame) -> DataFrame:
    """One record per page as the text column ``value``, without its last line break."""
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("html"), base32_sha1(payload.cast("binary")).alias("digest"))
    copies = checkpointed(
        rows.groupBy("digest")
        .agg(F.max("page_id").alias("stored_id"), F.count("*").alias("n"))
        .where("n > 1")
        .select("digest", "stored_id")
    )
    rows = rows.join(copies, "digest", "left")
    revisit = F.coalesce(F.col("page_id") != F.col("stored_id"), F.lit(False))
    crlf = "\r\n"
    name = lambda page_id: F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{crlf}Content-Type: text/html; charset=utf-8{crlf}Content-Length: "),
        F.octet_length("html"),
        F.lit(crlf * 2),
    )
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    uri = F.regexp_replace("url", r"[\x00-\x20]+", "%20")
    return rows.select(
        F.concat(
            F.lit(f"WARC/1.1{crlf}WARC-Type: "),
            F.when(revisit, "revisit").otherwise("response"),
            F.lit(f"{crlf}WARC-Record-ID: "),
            name(F.col("page_id")),
            F.lit(f"{crlf}WARC-Date: {WARC_DATE}"),
            F.coalesce(F.concat(F.lit(f"{crlf}WARC-Target-URI: "), uri), F.lit("")),
            F.lit(f"{crlf}WARC-Payload-Digest: sha1:"),
            F.col("digest"),
            F.when(revisit, F.concat(F.lit(f"{crlf}WARC-Profile: {REVISIT_PROFILE}{crlf}WARC-Refers-To: "), name(F.col("stored_id")))).otherwise(""),
            F.lit(f"{crlf}Content-Type: application/http; msgtype=response{crlf}Content-Length: "),
            F.octet_length(block),
            F.lit(crlf * 2),
            block,
            F.lit(crlf),
        ).alias("value")
    )


@F.arrow_udf(BinaryType())
def gzip_member(records: pa.Array) -> pa.Array:
    """Each record as a gzip member without its last byte, which is always zero.

    That byte is the top one of the record's size. Records of 16 MB and more, where it
    may differ, are followed by an empty member.
    """

    def packed(record: str) -> bytes:
        data = record.encode() + b"\r\n"
        member = zlib.compress(data, wbits=31)
        return (member if len(data) < 1 << 24 else member + zlib.compress(b"", wbits=31))[:-1]

    return pa.array([packed(record.as_py()) for record in records], pa.binary())


def write_warc(pages: DataFrame, path: str, compression: str = "gzip", records_per_file: int = RECORDS_PER_FILE) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as WARC files in a new folder."""
    options = {"lineSep": "\r\n", "compression": compression, "maxRecordsPerFile": records_per_file}
    records = warc_records(pages)
    if compression == "gzip":
        records = records.select(gzip_member("value").cast("string").alias("value"))
        options |= {"lineSep": "\0", "compression": "none"}
    records.write.options(**options).text(path)


def _inflate(packed: memoryview) -> tuple[int, bytes, str | None]:
    """The size, plain bytes and problem of the gzip member at the start; all bytes before damage are kept."""
    member, plain = zlib.decompressobj(31), []
    for begin in range(0, len(packed), 1 << 16):
        piece, before = packed[begin : begin + (1 << 16)], member.copy()
        try:
            plain.append(member.decompress(piece))
        except zlib.error as error:
            try:
                for at in range(len(piece)):
                    plain.append(before.decompress(piece[at : at + 1]))
            except zlib.error:
                pass
            return len(packed), b"".join(plain), f"damaged gzip member: {error}"
        if member.eof:
            return begin + len(piece) - len(member.unused_data), b"".join(plain), None
    return len(packed), b"".join(plain), "truncated gzip member"


def _first_member(data: bytes) -> int:
    """Where the first gzip member that holds a record starts, or -1."""
    at = data.find(_GZIP)
    while at >= 0:
        try:
            if _VERSION.match(zlib.decompressobj(31).decompress(memoryview(data)[at : at + (1 << 16)], 64)):
                break
        except zlib.error:
            pass
        at = data.find(_GZIP, at + 1)
    return at


def unpack(data: bytes) -> Iterator[tuple[int, int, bytes, str | None]]:
    """Yield (offset, length, plain bytes, problem) of a file's gzip members, or of a plain file as it is."""
    at = 0
    if not data.startswith(_GZIP):
        at = -1 if _VERSION.match(data) else _first_member(data)
        if at < 0:
            yield 0, len(data), data, None
            return
        yield 0, at, b"", "no gzip member"
    while at < len(data):
        size, plain, problem = _inflate(memoryview(data)[at:])
        if problem:
            following = data.find(_GZIP, at + 1)
            size = (following if following > 0 else len(data)) - at
        yield at, size, plain, problem
        at += size


def _record(data: bytes, at: int) -> tuple[int, dict[str, str], int, bytes] | str:
    """The record at ``at`` as (end, headers, payload size, payload), or what is wrong with it."""
    if not _VERSION.match(data, at):
        return "no version line"
    head = data.find(b"\r\n\r\n", at)
    if head < 0:
        return "unfinished header"
    lines = data[at:head].decode("utf-8", "replace").split("\r\n")[1:]
    headers = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    if not re.fullmatch("[0-9]{1,18}", headers.get("content-length", "")):
        return "no valid length"
    end = head + 4 + int(headers["content-length"])
    if data[end : end + 4] != b"\r\n\r\n":
        return "wrong length"
    http, _, payload = data[head + 4 : end].partition(b"\r\n\r\n")
    size = len(payload)
    if headers.get("warc-type") == "revisit":
        stated = re.search(rb"(?i)\r\ncontent-length:\s*([0-9]{1,18})", http)
        size = int(stated[1]) if stated else 0
    elif (digest := headers.get("warc-payload-digest", "")).startswith("sha1:"):
        if base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest[5:]:
            return "wrong payload digest"
    return end + 4, headers, size, payload


def salvage(data: bytes) -> Iterator[tuple[int, int, str | None, dict[str, str] | None, int | None, bytes | None]]:
    """Records and gaps of one file: (offset, length, problem, headers, payload size, payload).

    Offsets of records in compressed files count in the member's plain bytes.
    """
    for member, packed, plain, damage in unpack(data):
        at = 0
        while at < len(plain):
            found = _record(plain, at)
            if isinstance(found, str):
                following = _VERSION.search(plain, at + 1)
                end = following.start() if following else len(plain)
                yield at, end - at, found, None, None, None
            else:
                end, headers, size, payload = found
                yield at, end - at, None, headers, size, payload
            at = end
        if damage:
            yield member, packed, damage, None, None, None


def read_warc(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """All records and gaps of the files in a folder; gaps have a ``problem`` and no ``headers``."""
    names = ["file", "offset", "length", "problem", "headers", "payload_bytes", "payload"]
    kinds = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.map_(pa.string(), pa.string()), pa.int64(), pa.binary()]
    schema = pa.schema(list(zip(names, kinds, strict=True)))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch["path"], batch["content"], strict=True):
                rows, held = [], 0
                for offset, length, problem, headers, size, payload in salvage(content.as_py()):
                    fields = list(headers.items()) if headers is not None else None
                    rows.append((file.as_py(), offset, length, problem, fields, size, payload if with_payload else None))
                    held += length
                    if held > 1 << 24:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], schema=schema)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], schema=schema)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(parse, RECORD_FIELDS)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and report, from the archives, how each one is stored."""
    path = f"{checkpoint_root(spark)}/warc/{uuid.uuid4().hex}"
    write_warc(spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html"), path)
    header = lambda name: F.col("headers").getItem(name)
    page = lambda name: F.regexp_extract(header(name), "<urn:page:(-?[0-9]+)>", 1).try_cast("long")
    return read_warc(spark, path, with_payload=False).where("problem is null").select(
        page("warc-record-id").alias("page_id"),
        "payload_bytes",
        F.substring(header("warc-payload-digest"), 6, 32).alias("payload_digest"),
        header("warc-type").alias("record_type"),
        page("warc-refers-to").alias("refers_to"),
    )
