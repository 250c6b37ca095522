"""WARC archives in seekable Zstandard files, written and read as Spark jobs.

Each task writes one archive: records grouped into independent compressed
frames, then an index that maps record identifiers to a frame and an offset
inside it, then the seek table of the public seekable format.  A reader fetches
one record by the two tables and one frame; any Zstandard tool reads the whole.

Spark's text sink writes the rows as they are and commits them safely on any
file system.  It ends every row with one byte, which the format provides for:
that byte is the last of the seek table's closing number and the content of a
one-byte skippable frame after every other frame.
"""

from __future__ import annotations

import base64
import hashlib
import json
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearwise.sinks.workspace import materialize

#: Bytes of a frame before packing, and frames of an archive; readers hold one archive at a time.
FRAME_BYTES, FRAMES = 1 << 20, 512
ROW_END = "\u008f"
_ENDING = struct.pack("<II", 0x184D2A50, 1)
_INDEX_MAGIC, _SEEK_MAGIC, _CLOSING = 0x184D2A5D, 0x184D2A5E, 0x8F92EAB1
_CAPTURED = "1970-01-01T00:00:00Z"
_READ = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
         "refers_to long, payload binary")
_READ_TYPES = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
    ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
    ("payload", pa.binary())])


def _identifier(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page(identifier: str) -> int | None:
    number = identifier.rpartition(":")[2].rstrip(">")
    return int(number) if number else None


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, response: bool,
                refers_to: int | None, captured: str = _CAPTURED) -> bytes:
    """One response record, or a revisit that keeps only the HTTP header."""
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http + payload if response else http
    head = ["WARC/1.1", f"WARC-Type: {'response' if response else 'revisit'}",
            f"WARC-Record-ID: {_identifier(page_id)}", f"WARC-Date: {captured}",
            "Content-Type: application/http; msgtype=response",
            f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", f"Content-Length: {len(block)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if not response:
        head += [f"WARC-Refers-To: {_identifier(refers_to)}", "WARC-Profile: "
                 "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of an uncompressed frame."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode().split("\r\n")[1:]
        fields = dict(line.split(": ", 1) for line in lines)
        stop = end + 4 + int(fields["Content-Length"])
        yield fields, data[end + 4:stop]
        at = stop + 4


class ArchiveWriter:
    """Collects records and gives back archive rows, each without its last byte."""

    def __init__(self, frame_bytes: int = FRAME_BYTES, level: int = 3):
        self.frame_bytes, self.packer = frame_bytes, zstandard.ZstdCompressor(level=level)
        self.records, self.size, self.frame = [], 0, 0
        self.entries: list[tuple[int, int]] = []
        self.index: dict[str, tuple[int, int]] = {}

    def add(self, page_id: int | None, record: bytes) -> bytes | None:
        """Take a record; a full frame comes back."""
        self.index.setdefault(_identifier(page_id), (len(self.entries), self.size))
        self.records.append(record)
        self.size += len(record)
        return self.flush() if self.size >= self.frame_bytes else None

    def flush(self) -> bytes:
        packed = self.packer.compress(b"".join(self.records))
        self.entries += [(len(packed), self.size), (len(_ENDING) + 1, 0)]
        self.records, self.size = [], 0
        return packed + _ENDING

    def finish(self) -> Iterator[bytes]:
        """The last frame, then the record index and the seek table."""
        if self.records:
            yield self.flush()
        index = self.packer.compress(json.dumps(self.index).encode())
        index = struct.pack("<II", _INDEX_MAGIC, len(index)) + index
        self.entries.append((len(index), 0))
        table = b"".join(struct.pack("<II", *e) for e in self.entries)
        footer = struct.pack("<IBI", len(self.entries), 0, _CLOSING)
        yield index + struct.pack("<II", _SEEK_MAGIC, len(table) + 9) + table + footer[:-1]


class Archive:
    """Reads frames, or single records by identifier, from the bytes of an archive."""

    def __init__(self, data: bytes):
        count, _, closing = struct.unpack("<IBI", data[-9:])
        if closing != _CLOSING:
            raise ValueError("the archive has no seek table")
        table = len(data) - 9 - 8 * count
        self.data, at, self.frames = data, 0, []
        for packed, size in struct.iter_unpack("<II", data[table:-9]):
            self.frames.append((at, packed, size))
            at += packed

    def frame(self, number: int) -> bytes:
        at, packed, size = self.frames[number]
        return zstandard.ZstdDecompressor().decompress(self.data[at:at + packed], max_output_size=size)

    def __iter__(self) -> Iterator[tuple[dict[str, str], bytes]]:
        for number, (_, _, size) in enumerate(self.frames):
            if size:
                yield from parse_records(self.frame(number))

    def record(self, page_id: int | None) -> tuple[dict[str, str], bytes]:
        """The first record of a page, from its own frame only."""
        at, packed, _ = self.frames[-1]
        index = json.loads(zstandard.ZstdDecompressor().decompress(self.data[at + 8:at + packed]))
        number, offset = index[_identifier(page_id)]
        return next(parse_records(self.frame(number)[offset:]))


def write_archives(pages: DataFrame, path: str, frame_bytes: int = FRAME_BYTES, frames: int = FRAMES) -> None:
    """Write a record for each row of ``page_id, url, html`` into new archives under ``path``.

    The payload is the html in UTF-8, empty for null.  Of records with equal
    payloads the one with the largest page_id is the response and the others
    refer to it; rows that repeat that page_id are responses too.  Null page_ids
    refer to the response, or are all responses where a payload has no other.
    An empty table writes archives without records.  An archive ends after
    ``frames`` frames, its index included, and the next one begins.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.unhex(F.sha1("payload")))
    # Stored before the join, so that a frequent payload's rows can be spread over tasks.
    first = materialize(rows.groupBy("digest").agg(F.max("page_id").alias("first_id")), "payloads")
    rows = rows.join(first, "digest").select("page_id", "url", "payload", "first_id")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, written = ArchiveWriter(frame_bytes), 0
        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                page_id, url, payload, first_id = (value.as_py() for value in row)
                response = first_id is None or page_id == first_id
                done = writer.add(page_id, warc_record(page_id, url, payload, response, first_id))
                if done:
                    written += 1
                    yield pa.record_batch([[done]], ["row"])
                if written == frames - 1:
                    yield pa.record_batch([[*writer.finish()]], ["row"])
                    writer, written = ArchiveWriter(frame_bytes), 0
        for done in writer.finish():
            yield pa.record_batch([[done]], ["row"])

    (rows.mapInArrow(pack, "row binary").select(F.col("row").cast("string"))
     .write.option("maxRecordsPerFile", frames).option("encoding", "ISO-8859-1").option("lineSep", ROW_END).text(path))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record under ``path``, with its payload (null for revisits)."""
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                archive = Archive(content.as_py())
                for number, (_, _, size) in enumerate(archive.frames):
                    if size:
                        yield _table(parse_records(archive.frame(number)))

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInArrow(unpack, _READ)


def _table(records: Iterator[tuple[dict[str, str], bytes]]) -> pa.RecordBatch:
    out = []
    for fields, block in records:
        http, _, payload = block.partition(b"\r\n\r\n")
        response = fields["WARC-Type"] == "response"
        length = int(http.rpartition(b"Content-Length: ")[2])
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        if response and (len(payload) != length or payload_digest(payload) != digest):
            raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
        out.append((_page(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), length, digest,
                    fields["WARC-Type"], None if response else _page(fields["WARC-Refers-To"]),
                    payload if response else None))
    return pa.record_batch([pa.array(column, kind) for column, kind in
                            zip(zip(*out, strict=True), _READ_TYPES.types, strict=True)], schema=_READ_TYPES)
