"""WARC archives as a Spark data source.

``spark.read.format("warc")`` and ``df.write.format("warc")`` work on folders of
``.warc.gz`` and ``.warc`` files, after :func:`register`.  Each record is a gzip
member of its own, whose header carries the member's length.  The reader plans
partitions of whole files and takes over filters on record headers; it unpacks
a record's headers first and jumps over the payload of a record that no filter
lets through.  Members without the length are unpacked to find the next one.

Columns: record_id, record_type, target_uri, date, payload_digest (base32
SHA-1), payload_bytes, refers_to (a record_id) and payload.  A revisit has the
size and digest of the payload it stands for, and a null payload.  Line breaks
in a header's value are written as ``%0D`` and ``%0A``.
"""

from __future__ import annotations

import io
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_uppercase, digits

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    IsNotNull,
    StringStartsWith,
    WriterCommitMessage,
)

from playlytics.llm.tables import BITMAP_CELLS, is_set, number_of_bitmaps, written

SCHEMA = (
    "record_id string, record_type string, target_uri string, date string, "
    "payload_digest string, payload_bytes long, refers_to string, payload binary"
)
_ARROW = pa.schema(
    [(c, pa.string()) for c in ("record_id", "record_type", "target_uri", "date", "payload_digest")]
    + [("payload_bytes", pa.int64()), ("refers_to", pa.string()), ("payload", pa.binary())]
)
#: Columns that come from one header each.
HEADERS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "date": "WARC-Date",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

#: Bytes after which a writer begins a new file, and that a reading task takes on before it gets no further file.
FILE_BYTES = 256 << 20
#: Compressed bytes that are unpacked to find the end of a record's headers.
HEAD_BYTES = 1024


def register(spark: SparkSession) -> None:
    """Make the ``warc`` format known to a session, and let Spark hand it filters."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


class WarcSource(DataSource):
    """Options: ``path``, and ``payload``; ``false`` leaves all payloads out."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() != "false")

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to; write them to a new folder")
        return WarcWriter(self.options["path"])


# Reading ------------------------------------------------------------------------


@dataclass
class Files(InputPartition):
    """Files that one task reads."""

    paths: list[str]


class WarcReader(DataSourceReader):
    def __init__(self, path: str, payload: bool):
        self.path, self.payload, self.filters = path, payload, []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            if isinstance(f, EqualTo | In | IsNotNull | StringStartsWith) and f.attribute[0] in HEADERS:
                self.filters.append(f)
            else:
                yield f

    def partitions(self) -> list[Files]:
        store, root = fs.FileSystem.from_uri(self.path)
        found = store.get_file_info(fs.FileSelector(root, recursive=True))
        files = sorted((f.path, f.size) for f in found if f.is_file and f.base_name.endswith((".warc", ".warc.gz")) and not f.base_name.startswith("_"))
        out, room = [Files([])], FILE_BYTES
        for path, size in files:
            if out[-1].paths and size > room:
                out, room = [*out, Files([])], FILE_BYTES
            out[-1].paths.append(path)
            room -= size
        return out

    def _wanted(self, row: dict[str, str | None]) -> bool:
        for f in self.filters:
            value = row[f.attribute[0]]
            if value is None:
                return False
            if isinstance(f, EqualTo) and value != f.value or isinstance(f, In) and value not in f.value:
                return False
            if isinstance(f, StringStartsWith) and not value.startswith(f.value):
                return False
        return True

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(self.path)
        rows, size = [], 0
        for path in partition.paths:
            with store.open_input_file(path) as raw:
                file = io.BufferedReader(raw, 1 << 20)
                for record in (packed_records if path.endswith(".gz") else plain_records)(file):
                    headers = parsed_headers(record.head)
                    row = {c: headers.get(h.lower()) for c, h in HEADERS.items()}
                    if not self._wanted(row):
                        continue
                    size += self._complete(row, record, headers)
                    rows.append(row)
                    if size > 1 << 24 or len(rows) == 4096:
                        yield pa.RecordBatch.from_pylist(rows, _ARROW)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, _ARROW)

    def _complete(self, row: dict, record: Record, headers: dict[str, str]) -> int:
        """Add the payload's size and the payload to ``row``; returns the bytes held."""
        row["payload_digest"] = row["payload_digest"] and row["payload_digest"].rpartition(":")[2]
        row["payload"] = None
        is_http = headers.get("content-type", "").startswith("application/http")
        revisit = row["record_type"] == "revisit"
        if not is_http:
            row["payload_bytes"] = None if revisit else int(headers["content-length"])
            if self.payload and not revisit:
                row["payload"] = record.body()
        elif self.payload and not revisit:
            row["payload"] = record.body().partition(b"\r\n\r\n")[2]
            row["payload_bytes"] = len(row["payload"])
        else:
            stated = parsed_headers(record.body_start()).get("content-length")
            row["payload_bytes"] = None if stated is None else int(stated)
        return len(row["payload"] or b"")


def parsed_headers(head: bytes) -> dict[str, str]:
    """Header values by lower-cased name."""
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, colon, value in lines if colon}


class Record:
    """The headers of one record, and its body, which is read only on demand."""

    head: bytes

    def body(self) -> bytes:
        """The whole body."""
        raise NotImplementedError

    def body_start(self) -> bytes:
        """The body up to its first empty line: the HTTP headers."""
        raise NotImplementedError


class _Packed(Record):
    """A record in a gzip member of its own."""

    def __init__(self, file: io.BufferedReader):
        self.file, self.unpacker, self.out = file, zlib.decompressobj(-15), b""
        self.head = self._until_empty_line(0)
        self.begin = len(self.head) + 4

    def _until_empty_line(self, begin: int) -> bytes:
        while (end := self.out.find(b"\r\n\r\n", begin)) < 0 and not self.unpacker.eof and (data := self.file.read(HEAD_BYTES)):
            self.out += self.unpacker.decompress(data)
        return self.out[begin:] if end < 0 else self.out[begin:end]

    def body_start(self) -> bytes:
        return self._until_empty_line(self.begin)

    def body(self) -> bytes:
        parts = [self.out]
        while not self.unpacker.eof and (data := self.file.read(1 << 16)):
            parts.append(self.unpacker.decompress(data))
        self.out = b"".join(parts)
        return self.out[self.begin : self.begin + int(parsed_headers(self.head)["content-length"])]

    def end(self) -> int:
        """Where the next member begins, which takes unpacking the rest of this one."""
        while not self.unpacker.eof and (data := self.file.read(1 << 16)):
            self.unpacker.decompress(data)
        return self.file.tell() - len(self.unpacker.unused_data) + 8


class _Plain(Record):
    def __init__(self, file: io.BufferedReader, head: bytes):
        self.file, self.head, self.begin = file, head, file.tell()
        self.size = int(parsed_headers(head)["content-length"])

    def body(self) -> bytes:
        self.file.seek(self.begin)
        return self.file.read(self.size)

    def body_start(self) -> bytes:
        self.file.seek(self.begin)
        return _read_head(self.file, self.size)


def _read_head(file: io.BufferedReader, most: int | None = None) -> bytes:
    """Lines up to an empty one, without it."""
    lines, size = [], 0
    while (line := file.readline()) not in (b"\r\n", b"\n", b"") and (most is None or size < most):
        lines.append(line)
        size += len(line)
    return b"".join(lines)


def plain_records(file: io.BufferedReader) -> Iterator[Record]:
    """The records of an uncompressed file."""
    while file.peek(1):
        if head := _read_head(file):
            record = _Plain(file, head)
            yield record
            file.seek(record.begin + record.size)


def packed_records(file: io.BufferedReader) -> Iterator[Record]:
    """The records of a file with a gzip member for each."""
    at = 0
    while len(start := file.read(10)) == 10:
        flags, length = start[3], None
        if flags & 4:
            extra = file.read(struct.unpack("<H", file.read(2))[0])
            if extra[:4] == b"sl\x08\x00":
                length = struct.unpack("<I", extra[4:8])[0]
        for flag in (8, 16):  # a file name and a comment, each up to a zero byte
            while flags & flag and file.read(1) not in (b"\0", b""):
                pass
        file.read(2 if flags & 2 else 0)
        record = _Packed(file)
        yield record
        at = at + length if length else record.end()
        file.seek(at)


# Writing ------------------------------------------------------------------------


@dataclass
class Written(WriterCommitMessage):
    """Files that one task has finished, under their temporary names."""

    paths: list[str]


class WarcWriter(DataSourceArrowWriter):
    """Each task writes files with a leading underscore, which readers pass over.
    They get their names when all tasks are done, so a task that runs twice leaves no record twice."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, root = fs.FileSystem.from_uri(self.path)
        store.create_dir(root, recursive=True)
        paths, file = [], None
        for batch in iterator:
            for row in batch.to_pylist():
                if file is None:
                    paths.append(f"{root}/_{uuid.uuid4().hex}.warc.gz")
                    file = store.open_output_stream(paths[-1], compression=None)
                file.write(packed(record_bytes(row)))
                if file.tell() >= FILE_BYTES:
                    file.close()
                    file = None
        if file is not None:
            file.close()
        return Written(paths)

    def commit(self, messages: list[Written | None]) -> None:
        store, _ = fs.FileSystem.from_uri(self.path)
        for path in (p for m in messages if m for p in m.paths):
            folder, _, name = path.rpartition("/")
            store.move(path, f"{folder}/{name[1:]}")

    def abort(self, messages: list[Written | None]) -> None:
        store, _ = fs.FileSystem.from_uri(self.path)
        for path in (p for m in messages if m for p in m.paths):
            store.delete_file(path)


def record_bytes(row: dict) -> bytes:
    """One record: headers, and an HTTP response whose body is the payload."""
    payload = row["payload"] or b""
    size = row["payload_bytes"] if row["payload_bytes"] is not None else len(payload)
    body = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode() + payload
    digest = row["payload_digest"] and f"sha1:{row['payload_digest']}"
    values = {h: row[c] for c, h in HEADERS.items()} | {
        "WARC-Payload-Digest": digest,
        "WARC-Profile": SAME_PAYLOAD if row["record_type"] == "revisit" else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(body)),
    }
    lines = [f"{h}: {v.replace('\r', '%0D').replace('\n', '%0A')}" for h, v in values.items() if v is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + body + b"\r\n\r\n"


def packed(record: bytes) -> bytes:
    """A gzip member; its extra field holds its own length and that of the record, where they fit."""
    packer = zlib.compressobj(6, zlib.DEFLATED, -15)
    data = packer.compress(record) + packer.flush()
    end = struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)
    length = 10 + 14 + len(data) + len(end)
    if max(length, len(record)) >> 32:
        return b"\x1f\x8b\x08\x00" + bytes(5) + b"\xff" + data + end
    return b"\x1f\x8b\x08\x04" + bytes(5) + b"\xff" + struct.pack("<H2sHII", 12, b"sl", 8, length, len(record)) + data + end


# Pages --------------------------------------------------------------------------


def base32_sha1(data: Column) -> Column:
    """The SHA-1 of binary data in upper-case base32: 5 hexadecimal digits make 4 of base 32."""
    part = lambda i: F.lpad(F.lower(F.conv(F.substring(F.sha1(data), 5 * i + 1, 5), 16, 32)), 4, "0")
    counting = digits + ascii_uppercase[:22].lower()
    return F.translate(F.concat(*(part(i) for i in range(8))), counting, ascii_uppercase + "234567")


def page_records(pages: DataFrame, date: str, least_bytes: int = 0) -> DataFrame:
    """A record for each row of ``pages`` (page_id, url, html), in UTF-8.

    Of the pages with the same payload of at least ``least_bytes``, the one with
    the smallest page_id is a response and the others are revisits to it.  Null
    html is an empty payload.  Pages without an id are responses with a random
    record_id, and repeated rows of a response are responses too.

    Only pages whose payload may occur twice are shuffled with it: a bitmap of
    repeated digests tells them apart where they lie.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"))
    rows = rows.withColumns({"payload_digest": base32_sha1(F.col("payload")), "payload_bytes": F.octet_length("payload").cast("long")})
    groups = rows.where((F.col("payload_bytes") >= least_bytes) & F.col("page_id").isNotNull()).groupBy("payload_digest").agg(
        F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id")
    )
    repeated = written(groups.where("first_id < last_id").drop("last_id"), "warc")
    bitmaps = number_of_bitmaps(repeated.count() * 16)
    place = {"bitmap": F.pmod(F.xxhash64("payload_digest"), F.lit(bitmaps)), "cell": F.pmod(F.xxhash64("payload_digest", F.lit(1)), F.lit(BITMAP_CELLS))}
    marks = repeated.withColumns(place).groupBy("bitmap").agg(F.bitmap_construct_agg("cell").alias("cells"))
    maybe = F.coalesce(is_set(F.col("cells"), F.col("cell")), F.lit(False))
    marked = rows.withColumns(place).join(F.broadcast(marks), "bitmap", "left").withColumn("maybe", maybe)
    once = marked.where("not maybe").withColumn("first_id", F.lit(None).cast(repeated.schema["first_id"].dataType))
    again = marked.where("maybe").join(repeated, "payload_digest", "left")
    columns = [*rows.columns, "first_id"]
    found = once.select(columns).union(again.select(columns))
    revisit = F.coalesce(F.col("first_id") < F.col("page_id"), F.lit(False))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.col(c).cast("string"), F.lit(">"))
    return found.select(
        F.coalesce(name("page_id"), F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">"))).alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"),
        F.lit(date).alias("date"),
        "payload_digest",
        "payload_bytes",
        F.when(revisit, name("first_id")).alias("refers_to"),
        F.when(~revisit, F.col("payload")).alias("payload"),
    )


def page_of(record_id: Column) -> Column:
    """The page_id in a record_id; null for records of other origin."""
    return F.regexp_extract(record_id, "^<urn:page:(-?[0-9]+)>$", 1).try_cast("long")


def write_pages(pages: DataFrame, path: str, date: str, least_bytes: int = 0) -> None:
    """Write ``pages`` as archives; see :func:`page_records`."""
    register(pages.sparkSession)
    page_records(pages, date, least_bytes).write.format("warc").mode("append").save(path)


def read_warc(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """The records of the archives under ``path``; without ``payload``, that column is null and nothing of it is unpacked."""
    register(spark)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)
