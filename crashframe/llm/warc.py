"""Web pages as compressed WARC archives, written and read in parallel.

Writing: every record is a gzip member of its own.  Pages with equal payloads
share one response record; the others become revisit records that refer to
it.  Files are committed by Spark, so a lost task leaves no partial archive.

Reading: archives are cut into byte ranges without any index.  A task looks
for the gzip magic number in its range, accepts a place only if a WARC header
can be decoded there, and reads on from member to member.  It owns the records
that start inside its range, and reads beyond the range to finish the last.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashframe.llm.batches import map_rows
from crashframe.operators.keyed import with_group_value
from crashframe.session import new_work_dir

#: Shorter payloads are repeated rather than referred to.
MIN_REVISIT_BYTES = 1000
RANGE_BYTES = 32 * 1024 * 1024
READ_BYTES = 1024 * 1024
BATCH_BYTES = 8 * 1024 * 1024
MAGIC = b"\x1f\x8b\x08"
RECORD_ID = "<urn:x-page:{}>"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_FIELDS = {"page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(),
                 "payload_bytes": pa.int64(), "payload_digest": pa.string(), "payload": pa.binary()}


def build_record(page_id: int | None, url: str | None, payload: bytes, response_id: int | None, date: str) -> bytes:
    """One record as a gzip member: a response, or a revisit of ``response_id``."""
    revisit = response_id is not None
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": RECORD_ID.format("" if page_id is None else page_id),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": PROFILE if revisit else None,
        "WARC-Refers-To": RECORD_ID.format(response_id) if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def parse_record(data: bytes) -> dict:
    """The fields of a record; a revisit has the payload's size and digest, but no payload."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = _fields(head)
    block = rest[:int(fields["content-length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = fields["warc-type"] == "revisit"
    if revisit:
        size = int(_fields(http)["content-length"])
        digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
    else:
        size, digest = len(payload), hashlib.sha1(payload).hexdigest()
    return {"page_id": _page_id(fields["warc-record-id"]), "url": fields.get("warc-target-uri"),
            "record_type": fields["warc-type"], "refers_to": _page_id(fields.get("warc-refers-to", "")),
            "payload_bytes": size, "payload_digest": digest, "payload": None if revisit else payload}


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(": ") for line in head.decode().split("\r\n")[1:])
    return {name.lower(): value for name, _, value in lines}


def _page_id(record_id: str) -> int | None:
    found = re.search(r"(-?\d+)>$", record_id)
    return int(found[1]) if found else None


def write_archives(pages: DataFrame, folder: str, date: str | None = None) -> None:
    """Write a record for every page to compressed archives in a new ``folder``.

    Of pages with equal payloads of at least ``MIN_REVISIT_BYTES``, the one
    with the largest ``page_id`` is the response.  A null ``html`` is an empty
    payload; rows without a ``page_id`` are never referred to.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("html"),
                        F.sha1(payload.cast("binary")).alias("digest"))
    known = with_group_value(rows, ["digest"], F.col("page_id"), "response_id", ["page_id"], largest=True)
    refers = (F.octet_length("html") >= MIN_REVISIT_BYTES) & (F.col("page_id") != F.col("response_id"))

    def build(batch: pa.RecordBatch) -> pa.RecordBatch:
        members = [build_record(*row, date) for row in zip(
            batch.column(0).to_pylist(), batch.column(1).to_pylist(),
            (html.encode() for html in batch.column(2).to_pylist()), batch.column(3).to_pylist())]
        # The writer ends each row with a zero byte, which is also how the member of a record below 16 MB ends.
        rows = [m[:-1] if m.endswith(b"\0") else m for m in members]
        return pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], ["member"])

    members = map_rows(known.select("page_id", "url", "html", F.when(refers, F.col("response_id"))), build, "member binary")
    members.select(F.col("member").cast("string").alias("value")).write.option("lineSep", "\0").text(folder)


def record_ranges(spark: SparkSession, folder: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The byte ranges (``path``, ``start``, ``end``) of all archives in a folder, one to a task."""
    files = spark.read.format("binaryFile").load(folder).where("length > 0").select("path", "length")
    ranges = files.select("path", F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_bytes))).alias("start"))
    return ranges.withColumn("end", F.col("start") + range_bytes).repartition(max(1, ranges.count()))


def first_member(file: pa.NativeFile, start: int, end: int) -> int | None:
    """Where the first record at or after ``start`` and before ``end`` begins."""
    for at in range(start, end, READ_BYTES):
        stop = min(at + READ_BYTES, end)
        file.seek(at)
        data = file.read(stop - at + len(MAGIC) - 1)
        found = data.find(MAGIC)
        while found >= 0:
            file.seek(at + found)
            try:
                if zlib.decompressobj(31).decompress(file.read(4096), 5) == b"WARC/":
                    return at + found
            except zlib.error:
                pass
            found = data.find(MAGIC, found + 1)
    return None


def members(file: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    """Contents of the gzip members that begin between ``start`` and ``end``."""
    at = first_member(file, start, end)
    if at is None:
        return
    file.seek(at)
    data = file.read(READ_BYTES)
    while data and at < end:
        unpacker, parts = zlib.decompressobj(31), []
        while data and not unpacker.eof:
            at += len(data)
            parts.append(unpacker.decompress(data))
            data = unpacker.unused_data if unpacker.eof else file.read(READ_BYTES)
        if not unpacker.eof:
            raise EOFError("an archive ends within a record")
        at -= len(data)
        yield b"".join(parts)
        while True:  # zero bytes may pad the space between members
            rest = data.lstrip(b"\0")
            at += len(data) - len(rest)
            data = rest or file.read(READ_BYTES)
            if rest or not data:
                break


def read_archives(spark: SparkSession, folder: str, range_bytes: int = RANGE_BYTES, payloads: bool = True) -> DataFrame:
    """All records of the archives in ``folder``; ``payload`` is left out on request."""
    names = [name for name in RECORD_FIELDS if payloads or name != "payload"]
    schema = pa.schema([(name, RECORD_FIELDS[name]) for name in names])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", row["path"]))
                with store.open_input_file(path) as file:
                    rows, size = [], 0
                    for data in members(file, row["start"], row["end"]):
                        rows.append(parse_record(data))
                        size += len(data)
                        if size > BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    kinds = {pa.int64(): "long", pa.string(): "string", pa.binary(): "binary"}
    return record_ranges(spark, folder, range_bytes).mapInArrow(
        read, ", ".join(f"{name} {kinds[RECORD_FIELDS[name]]}" for name in names))


def archive_report(pages: DataFrame) -> DataFrame:
    """Write all pages to archives in the shared work folder and list the records read back."""
    spark = pages.sparkSession
    folder = new_work_dir(spark, "warc")
    write_archives(pages, folder)
    return read_archives(spark, folder, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
