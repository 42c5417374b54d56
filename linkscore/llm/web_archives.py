"""WARC archives as a Spark data source, written and read in parallel.

``spark.read.format("warc").load(folder)`` gives one row per record.  Files are
planned into partitions by size.  Filters on ``record_type``, ``record_id``,
``target_uri`` and ``payload_digest`` are pushed down: the reader decompresses
only a record's headers, and skips the rest of it unless the record is wanted.

Each record is a gzip member whose header names the member's length, so that a
skip is a seek.  Archives of other writers, which may lack it, are read through:
compressed or not (``.warc.gz``, ``.warc``), with any number of records in a gzip
member.  A record that is cut short is an error.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    WriterCommitMessage,
)

from linkscore.session import scratch_path
from linkscore.sources.tables import read_table

SCHEMA = ("record_id string, record_type string, target_uri string, payload_digest string, "
          "refers_to string, payload_length long, payload binary")
PARTITION_BYTES = 128 << 20
# One task reads a whole file.
FILE_BYTES = PARTITION_BYTES
HEAD_BYTES = 16 << 10
BATCH_BYTES = 16 << 20
MANIFEST = "_manifest.json"
HEADERS = {"record_type": "WARC-Type", "record_id": "WARC-Record-ID", "target_uri": "WARC-Target-URI",
           "payload_digest": "WARC-Payload-Digest", "refers_to": "WARC-Refers-To"}


def file_system(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of a path or address, and the path within it."""
    return pyarrow.fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def member(data: bytes) -> bytes:
    """``data`` as a gzip member whose ``sl`` field holds its compressed and full length."""
    packer = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = packer.compress(data) + packer.flush()
    length = 12 + 12 + len(body) + 8
    extra = b"sl" + struct.pack("<HII", 8, length, len(data) & 0xFFFFFFFF)
    return (b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + struct.pack("<H", len(extra)) + extra + body
            + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF))


def record(record_id: str, uri: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """A response with its payload, or a revisit with the response's HTTP headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{record_id}>",
             f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest(payload)}"]
    if uri:
        lines.append("WARC-Target-URI: " + re.sub(r"\s", "%20", uri))
    if refers_to:
        lines += [f"WARC-Refers-To: <{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def headers(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name; the angle brackets around addresses are left out."""
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip().removeprefix("<").removesuffix(">")
            for name, _, value in (line.partition(":") for line in lines)}


@dataclass
class Written(WriterCommitMessage):
    files: list[str]


@dataclass
class Files(InputPartition):
    paths: list[str]


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, path: str):
        self.path = path

    def write(self, batches: Iterator[pa.RecordBatch]) -> Written:
        store, folder = file_system(self.path)
        store.create_dir(folder)
        date, files, out, size = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"), [], None, 0
        for batch in batches:
            for row in batch.to_pylist():
                if out is None or size >= FILE_BYTES:
                    if out is not None:
                        out.close()
                    # A retried task writes new files; only those of the committed attempt are listed.
                    files.append(f"records-{uuid.uuid4().hex}.warc.gz")
                    out, size = store.open_output_stream(f"{folder}/{files[-1]}", compression=None), 0
                data = member(record(row["record_id"], row["target_uri"], row["payload"] or b"", row["refers_to"], date))
                out.write(data)
                size += len(data)
        if out is not None:
            out.close()
        return Written(files)

    def commit(self, messages: list[Written | None]) -> None:
        store, folder = file_system(self.path)
        store.create_dir(folder)
        with store.open_output_stream(f"{folder}/{MANIFEST}") as out:
            out.write(json.dumps([name for message in messages if message for name in message.files]).encode())

    def abort(self, messages: list[Written | None]) -> None:
        """Files of a failed write stay unlisted, so no reader sees them."""


class WarcReader(DataSourceReader):
    def __init__(self, path: str):
        self.path = path
        self.wanted: dict[str, set[str]] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for one in filters:
            values = {EqualTo: lambda f: {f.value}, In: lambda f: set(f.value)}.get(type(one), lambda f: None)(one)
            if values is None or one.attribute[0] not in HEADERS or len(one.attribute) > 1:
                yield one
            else:
                name = one.attribute[0]
                self.wanted[name] = self.wanted.get(name, values) & values

    def partitions(self) -> list[Files]:
        store, folder = file_system(self.path)
        found = {f.base_name: f for f in store.get_file_info(pyarrow.fs.FileSelector(folder)) if f.is_file}
        if MANIFEST in found:
            with store.open_input_stream(found[MANIFEST].path) as listed:
                names = json.loads(listed.read())
        else:
            names = [name for name in found if name.endswith((".warc.gz", ".warc"))]
        planned, size = [Files([])], 0
        for name in sorted(names):
            if size and size + found[name].size > PARTITION_BYTES:
                planned.append(Files([]))
                size = 0
            planned[-1].paths.append(found[name].path)
            size += found[name].size
        return planned

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        store, _ = file_system(self.path)
        rows, size = [], 0
        for path in partition.paths:
            for row in self.records(store, path):
                rows.append(row)
                size += len(row["payload"] or b"")
                if size >= BATCH_BYTES or len(rows) >= 10_000:
                    yield pa.RecordBatch.from_pylist(rows, ARROW)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, ARROW)

    def records(self, store: pyarrow.fs.FileSystem, path: str) -> Iterator[dict]:
        with store.open_input_file(path) as source:
            at, end = 0, source.size()
            try:
                while at < end:
                    source.seek(at)
                    start = source.read(HEAD_BYTES)
                    if start[3:4] != b"\x04" or start[12:14] != b"sl":
                        source.seek(at)
                        yield from self.in_sequence(gzip.GzipFile(fileobj=source) if start[:2] == b"\x1f\x8b" else io.BufferedReader(source))
                        return
                    length = struct.unpack_from("<I", start, 16)[0]
                    head, whole, _ = zlib.decompressobj(31).decompress(start, HEAD_BYTES).partition(b"\r\n\r\n")
                    if not whole or self.wants(described(headers(head))):
                        data = start[:length] + source.read(max(length - len(start), 0))
                        yield from self.in_sequence(io.BytesIO(gzip.decompress(data)))
                    at += length
            except EOFError as error:
                raise ValueError(f"{path}: a record is cut short") from error
            if at > end:
                raise ValueError(f"{path}: a record is cut short")

    def wants(self, row: dict) -> bool:
        return all(row[name] in values for name, values in self.wanted.items())

    def in_sequence(self, stream: io.BufferedIOBase) -> Iterator[dict]:
        """The wanted records of a stream that holds one after the other."""
        while line := stream.readline():
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError(f"expected a record, found {line[:40]!r}")
            head = [line]
            while (line := stream.readline()).strip():
                head.append(line)
            if not line:
                raise EOFError
            fields = headers(b"".join(head))
            row, length = described(fields), int(fields.get("content-length", 0))
            if self.wants(row):
                block = stream.read(length)
                whole = len(block) == length
                row |= content(block, fields, row["record_type"])
            else:
                whole = not length or stream.seek(length - 1, io.SEEK_CUR) and len(stream.read(1)) == 1
            if not whole:
                raise EOFError
            if self.wants(row):
                yield row


def described(fields: dict[str, str]) -> dict:
    """The columns that a record's header fields give."""
    row = {column: fields.get(name.lower()) for column, name in HEADERS.items()}
    return row | {"payload_digest": (row["payload_digest"] or "").removeprefix("sha1:") or None}


def content(block: bytes, fields: dict[str, str], record_type: str | None) -> dict:
    """The payload of a record: its block without the HTTP headers, if it has any."""
    if not fields.get("content-type", "").startswith("application/http"):
        return {"payload_length": len(block), "payload": block}
    http, _, payload = block.partition(b"\r\n\r\n")
    if record_type == "revisit":
        length = headers(http).get("content-length")
        return {"payload_length": int(length) if length else None, "payload": None}
    return {"payload_length": len(payload), "payload": payload}


ARROW = pa.schema([(name, {"long": pa.int64(), "binary": pa.binary()}.get(kind, pa.string()))
                   for name, kind in (column.split() for column in SCHEMA.split(", "))])


class WarcDataSource(DataSource):
    """Options: ``path``, the folder of the archives."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"])

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make the format ``warc`` known and let Spark push filters into it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def write_pages(pages: DataFrame, path: str) -> None:
    """Write ``pages(page_id, url, html)`` as archives in the new folder ``path``.

    A null html is an empty payload.  Of pages with equal payloads the one with
    the largest id is the response and the others revisit it.  Rows without an
    id are left out; rows that repeat an id are written once.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    pages = pages.where("page_id is not null").select("page_id", "url", html.alias("html"))
    digests = pages.select("page_id", F.sha1("html").alias("sha1"))
    copied = digests.groupBy("sha1").agg(F.max("page_id").alias("response"), F.min("page_id").alias("least")).where("least < response")
    revisits = digests.join(copied.drop("least"), "sha1").where("page_id < response").select("page_id", "response")
    name = lambda column: F.concat(F.lit("urn:page:"), F.col(column).cast("string"))
    (pages.join(revisits.dropDuplicates(["page_id"]), "page_id", "left").dropDuplicates(["page_id"])
     .select(name("page_id").alias("record_id"), F.col("url").alias("target_uri"),
             F.encode("html", "UTF-8").alias("payload"), name("response").alias("refers_to"))
     .write.format("warc").mode("append").save(path))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, read the archives back and list their records."""
    register(spark)
    path = scratch_path(spark, "archives")
    write_pages(read_table(spark, tables_dir, "pages"), path)
    number = lambda column: F.regexp_extract(column, "^urn:page:(-?[0-9]+)$", 1).cast("long")
    return spark.read.format("warc").load(path).select(
        number("record_id").alias("page_id"), F.coalesce(F.length("payload").cast("long"), "payload_length").alias("payload_bytes"),
        "payload_digest", "record_type", number("refers_to").alias("refers_to"))
