"""Web pages as WARC archives: written without repeating payloads, read back even when damaged.

Pages with the same payload are stored once, as a ``response``; the others become ``revisit`` records
that refer to it.  Archives are ordinary WARC 1.1 files written through Spark, so they can lie in any
file system that Spark writes to.

The reader also takes archives of gzip members, with one record or many in each.  Where a record fails
its checks (length, end mark, digests, or the member's own), it looks for the next version line or member
that starts a valid record, carries on there, and reports the bytes in between as a gap.  Of a damaged
member it keeps the records before the damage whose digests prove them whole.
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

from cartwheel.session import new_table_dir

RECORD_END = b"\r\n\r\n"
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_MEMBER = b"\x1f\x8b\x08"
#: Zipped bytes to unpack at a time; where they are damaged, all that they hold is lost.
_UNZIP_BYTES = 1 << 12
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

#: What the reader returns of each record or gap.
READ_FIELDS = {
    "archive": pa.string(), "offset": pa.int64(), "length": pa.int64(), "member_offset": pa.int64(),
    "problem": pa.string(),
    "record_type": pa.string(), "record_id": pa.string(), "refers_to": pa.string(),
    "target_uri": pa.string(), "payload_digest": pa.string(), "payload_bytes": pa.int64(),
    "payload": pa.binary(),
}
_SQL_TYPES = {pa.string(): "string", pa.int64(): "long", pa.binary(): "binary"}


def write_archives(pages: DataFrame, path: str, minimum_bytes: int = 0,
                   date: str = "1970-01-01T00:00:00Z", records_per_file: int = 10_000) -> None:
    """Store a record for every row of ``pages`` (page_id, url, html), its payload the html in UTF-8.

    Of pages with equal payloads of at least ``minimum_bytes`` the one with the largest page_id is the
    response.  Rows that repeat its page_id as well are responses too; a null page_id is smaller than
    any other.  Null html is an empty payload.  Other columns are ignored.
    """
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    # Only payloads that repeat matter.  Written first, their number is known when Spark plans the join,
    # and the payloads themselves are shuffled only where too many repeat to be broadcast.
    repeated_path = new_table_dir(pages.sparkSession, "repeated-payloads")
    (rows.where(F.length("payload") >= minimum_bytes).groupBy("digest")
     .agg(F.max("page_id").alias("response_id"), F.count("*").alias("pages")).where("pages > 1")
     .write.parquet(repeated_path))
    repeated = pages.sparkSession.read.parquet(repeated_path).select("digest", "response_id")
    records = (rows.join(repeated, "digest", "left")
               .select("page_id", "url", "payload",
                       F.when(~F.col("page_id").eqNullSafe(F.col("response_id")),
                              F.col("response_id")).alias("refers_to"))
               .mapInArrow(_composer(date), "record binary"))
    # Spark's text writer stores the bytes as they are and ends each row with the record's end mark.
    (records.select(F.col("record").cast("string")).write
     .option("lineSep", RECORD_END.decode()).option("maxRecordsPerFile", records_per_file).text(path))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record below ``path``, and every gap: a row whose ``problem`` says what was wrong there.

    offset and length are in bytes of the archive.  For what lies in a gzip member they tell where the member
    is, and member_offset where in its content the record or gap starts; length is null where the member is
    damaged, which is a gap as well.  A revisit has the digest and size of the payload it refers to and a null
    payload.  A gap has only its place and problem.  Spark reads files of up to 2 GiB.
    """
    files = spark.read.format("binaryFile").load(path).where("length > 0").select("path", "content")
    return files.mapInArrow(_read_files, ", ".join(f"{name} {_SQL_TYPES[kind]}"
                                                   for name, kind in READ_FIELDS.items()))


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def compose(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None,
            date: str) -> bytes:
    """One record, without its end mark."""
    block = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
             f"Content-Length: {len(payload)}\r\n\r\n").encode()
    fields = {"WARC-Type": "response", "WARC-Record-ID": _record_id(page_id), "WARC-Date": date}
    if url is not None:
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    if refers_to is None:
        block += payload
    else:
        fields |= {"WARC-Type": "revisit", "WARC-Refers-To": _record_id(refers_to),
                   "WARC-Profile": _PROFILE}
    fields |= {"WARC-Payload-Digest": f"sha1:{_digest(payload)}",
               "WARC-Block-Digest": f"sha1:{_digest(block)}",
               "Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    return "\r\n".join(["WARC/1.1", *(f"{k}: {v}" for k, v in fields.items()), "", ""]).encode() + block


def _composer(date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                some = batch.slice(first, 500).select(["page_id", "url", "payload", "refers_to"])
                records = [compose(*row, date) for row in zip(*(c.to_pylist() for c in some.columns))]
                yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], names=["record"])
    return run


class Damaged(ValueError):
    """A record that fails one of its checks."""


def parse_record(data: bytes, start: int, proven: bool = False) -> tuple[dict, int]:
    """The record that starts at ``start``, and where its end mark ends; if ``proven``, it must have a digest."""
    if not _VERSION.match(data, start):
        raise Damaged("no version line")
    head = data.find(RECORD_END, start)
    if head < 0:
        raise Damaged("header without end")
    lines = data[start:head].decode("utf-8", "replace").split("\r\n")[1:]
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    if not fields.get("content-length", "").isdecimal():
        raise Damaged("no length")
    end = head + 4 + int(fields["content-length"])
    if data[end:end + 4] != RECORD_END:
        raise Damaged("no end mark at the stated length")
    block = data[head + 4:end]
    if proven and not fields.get("warc-block-digest"):
        raise Damaged("no digest to prove it whole")
    if fields.get("warc-block-digest", "") not in ("", f"sha1:{_digest(block)}"):
        raise Damaged("block digest differs")
    http, _, payload = block.partition(RECORD_END)
    stated = re.search(rb"(?im)^content-length:\s*(\d+)", http)
    revisit = fields.get("warc-type") == "revisit"
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    if not revisit and digest not in (None, _digest(payload)):
        raise Damaged("payload digest differs")
    return {"record_type": fields.get("warc-type"), "record_id": fields.get("warc-record-id"),
            "refers_to": fields.get("warc-refers-to"), "target_uri": fields.get("warc-target-uri"),
            "payload_digest": digest, "payload": None if revisit else payload,
            "payload_bytes": int(stated[1]) if revisit and stated else len(payload)}, end + 4


def unzip_member(data: bytes, start: int) -> tuple[bytes, int | None]:
    """What the gzip member that starts at ``start`` holds, and its end; null if it is damaged or cut off."""
    member, content, position = zlib.decompressobj(31), [], start
    try:
        while position < len(data) and not member.eof:
            content.append(member.decompress(memoryview(data)[position:position + _UNZIP_BYTES]))
            position += _UNZIP_BYTES
    except zlib.error:
        return b"".join(content), None
    return b"".join(content), min(position, len(data)) - len(member.unused_data) if member.eof else None


def salvage(data: bytes) -> Iterator[dict]:
    """All valid records of an archive in order, and a gap wherever bytes belong to none."""
    position, gap, problem = 0, None, None
    while position < len(data):
        if data.startswith(_MEMBER, position):
            content, end = unzip_member(data, position)
            found = [row | {"offset": position, "length": end and end - position, "member_offset": row["offset"]}
                     for row in _records(content, proven=end is None) if end or "problem" not in row]
            why = "member fails its checks"
            if end and not found:
                end, why = None, "member without content"
        else:
            found, end, why = [], None, None
            try:
                record, end = parse_record(data, position)
                found = [record | {"offset": position, "length": end - position}]
            except Damaged as error:
                why = str(error)
        if end is None and gap is None:
            gap, problem = position, why
        if end is not None and gap is not None:
            yield {"offset": gap, "length": position - gap, "problem": problem}
            gap = None
        yield from found
        position = end or _next_start(data, position + 1)
    if gap is not None:
        yield {"offset": gap, "length": len(data) - gap, "problem": problem}


def _records(content: bytes, proven: bool) -> Iterator[dict]:
    """The valid records and the gaps in a member's content."""
    position, gap, problem = 0, None, None
    while position < len(content):
        try:
            record, end = parse_record(content, position, proven)
        except Damaged as error:
            if gap is None:
                gap, problem = position, str(error)
            later = _VERSION.search(content, position + 1)
            position = later.start() if later else len(content)
            continue
        if gap is not None:
            yield {"offset": gap, "problem": problem}
            gap = None
        yield record | {"offset": position}
        position = end
    if gap is not None:
        yield {"offset": gap, "problem": problem}


def _next_start(data: bytes, position: int) -> int:
    """Where the next version line or gzip member may start; the archive's end if there is none."""
    later = _VERSION.search(data, position)
    member = data.find(_MEMBER, position, later.start() if later else len(data))
    return member if member >= 0 else later.start() if later else len(data)


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(READ_FIELDS)
    for batch in batches:
        for row in range(batch.num_rows):
            archive, some = batch["path"][row].as_py(), []
            for found in salvage(batch["content"][row].as_py()):
                some.append(found | {"archive": archive})
                if len(some) == 500:
                    yield pa.RecordBatch.from_pylist(some, schema)
                    some = []
            yield pa.RecordBatch.from_pylist(some, schema)
