"""Web archives (WARC) as a Spark data source written in Python, for reading and writing.

Reading plans one partition per archive file. Filters on header columns are
pushed into the reader, which parses a record's headers first and decodes its
payload only if the record passes and the schema asks for the payload.

The writer compresses every record by itself and notes the compressed length in
the gzip header, so that the reader jumps over payloads it does not need.
Archives from elsewhere, compressed or plain, are read through.
"""

from __future__ import annotations

import base64
import datetime
import posixpath
import uuid
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo,
                                    In, InputPartition, WriterCommitMessage)

from sitepulse.config import scratch_path
from sitepulse.llm.tables import read

COLUMNS = ("page_id long, url string, record_type string, refers_to long, "
           "payload_digest string, payload_bytes long, payload binary")
ID = "<urn:page:%d>"
CHUNK = 1 << 16
HEADERS_END = b"\r\n\r\n"


class Archive:
    """Records of one open archive file, headers first."""

    def __init__(self, file):
        self.file, self.kept = file, b""

    def _take(self, size: int) -> bytes:
        while len(self.kept) < size and (more := self.file.read(max(CHUNK, size - len(self.kept)))):
            self.kept += more
        taken, self.kept = self.kept[:size], self.kept[size:]
        return taken

    def _skip(self, size: int) -> None:
        in_hand = min(size, len(self.kept))
        self.kept = self.kept[in_hand:]
        if size > in_hand:
            self.file.seek(size - in_hand, 1)

    def records(self, wanted) -> Iterator[tuple[dict, bytes | None]]:
        """Headers of every record that ``wanted`` accepts, and its block if it returns True.

        ``wanted`` gets the headers and returns None to pass the record over,
        False for its headers alone, or True for its block too.
        """
        while start := self._take(12):
            if start[:2] == b"\x1f\x8b":
                yield from self._compressed(start, wanted)
            else:
                yield from self._plain(start, wanted)

    def _plain(self, start: bytes, wanted):
        head = start
        while HEADERS_END not in head:
            if not (more := self._take(CHUNK)):
                return
            head += more
        head, _, rest = head.partition(HEADERS_END)
        self.kept = rest + self.kept
        if not head.strip():
            return
        headers = parse_headers(head)
        size, answer = int(headers.get("content-length", 0)), wanted(headers)
        if answer:
            yield headers, self._take(size)
        else:
            self._skip(size)
            if answer is False:
                yield headers, None
        self._skip(4)

    def _compressed(self, start: bytes, wanted):
        jump = None
        if start[3] == 4:
            extra = self._take(int.from_bytes(start[10:12], "little"))
            if extra[:4] == b"SL\x04\x00":
                jump = int.from_bytes(extra[4:8], "little")
            unpack = zlib.decompressobj(-15)
        else:
            self.kept = start + self.kept
            unpack = zlib.decompressobj(31)
        head, packed, used = b"", b"", 0
        while HEADERS_END not in head and not unpack.eof:
            packed = packed or self._take(min(CHUNK, jump - used) if jump else CHUNK)
            if not packed:
                return
            used += len(packed)
            head += unpack.decompress(packed, CHUNK)
            packed = unpack.unconsumed_tail
            used -= len(packed)
        head, _, block = head.partition(HEADERS_END)
        headers = parse_headers(head)
        answer = wanted(headers)
        if answer or jump is None:
            parts = [block]
            while not unpack.eof:
                if not packed and not (packed := self._take(min(CHUNK, jump - used) if jump else CHUNK)):
                    break
                used += len(packed)
                parts.append(unpack.decompress(packed, CHUNK))
                packed = unpack.unconsumed_tail
                used -= len(packed)
            self.kept = unpack.unused_data + packed + self.kept
            block = b"".join(parts)
        else:
            self.kept = packed + self.kept
            self._skip(jump - used)
        if start[3] == 4:
            self._skip(8)
        if answer is not None:
            yield headers, block[:int(headers.get("content-length", 0))] if answer else None


def arrow_uri(uri: str) -> str:
    """The name that pyarrow has for a folder: s3a and s3n are Hadoop's names for s3."""
    scheme, colon, rest = uri.partition("://")
    return "s3://" + rest if colon and scheme in ("s3a", "s3n") else uri


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the folder's path in it."""
    return fs.FileSystem.from_uri(arrow_uri(uri))


def parse_headers(head: bytes) -> dict[str, str]:
    """Header names in lower case to values, without the version line."""
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def header_columns(headers: dict[str, str]) -> dict:
    """The columns that a record's own headers give."""
    def page(name: str) -> int | None:
        number = headers.get(name, "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number.lstrip("-").isdigit() else None

    return {"page_id": page("warc-record-id"), "url": headers.get("warc-target-uri"),
            "record_type": headers.get("warc-type"), "refers_to": page("warc-refers-to"),
            "payload_digest": headers.get("warc-payload-digest", "").removeprefix("sha1:") or None,
            "payload_bytes": int(headers.get("x-payload-length", headers.get("content-length", 0)))}


class WarcReader(DataSourceReader):
    def __init__(self, schema, path: str):
        self.names = [f.name for f in schema]
        self.schema, self.path, self.allowed = schema, path, []

    def pushFilters(self, filters) -> Iterable:
        """Keep equality and membership tests on header columns; leave the others to Spark."""
        for test in filters:
            if isinstance(test, (EqualTo, In)) and len(test.attribute) == 1 and test.attribute[0] != "payload":
                values = test.value if isinstance(test, In) else (test.value,)
                self.allowed.append((test.attribute[0], frozenset(values)))
            else:
                yield test

    def partitions(self) -> list[InputPartition]:
        files, root = file_system(self.path)
        return [InputPartition(i.path) for i in files.get_file_info(fs.FileSelector(root))
                if i.is_file and not i.base_name.startswith(("_", "."))]

    def read(self, partition: InputPartition | None) -> Iterator[pa.RecordBatch]:
        if partition is None:
            return
        found: dict = {}

        def wanted(headers):
            nonlocal found
            found = header_columns(headers)
            if any(found[name] is None or found[name] not in values for name, values in self.allowed):
                return None
            return "payload" in self.names

        files, _ = file_system(self.path)
        rows, size = [], 0
        with files.open_input_file(partition.value) as file:
            for _, block in Archive(file).records(wanted):
                rows.append([found[n] if n != "payload" else block for n in self.names])
                size += len(block or b"") + 100
                if size > 8 << 20:
                    yield self._batch(rows)
                    rows, size = [], 0
        yield self._batch(rows)

    def _batch(self, rows) -> pa.RecordBatch:
        kinds = {"long": pa.int64(), "bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}
        columns = list(zip(*rows, strict=True)) if rows else [()] * len(self.names)
        return pa.RecordBatch.from_arrays(
            [pa.array(c, kinds[f.dataType.simpleString()]) for c, f in zip(columns, self.schema, strict=True)],
            self.names)


class WarcWriter(DataSourceArrowWriter):
    """Each task writes a file under a name that readers pass over; the commit renames it."""

    def __init__(self, path: str):
        self.path = path
        self.date = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        files, root = file_system(self.path)
        name = f"part-{uuid.uuid4().hex}.warc.gz"
        with files.open_output_stream(posixpath.join(root, f"_{name}"), compression=None) as out:
            for batch in iterator:
                for row in batch.to_pylist():
                    out.write(packed_record(row, self.date))
        message = WriterCommitMessage()
        message.name = name
        return message

    def commit(self, messages) -> None:
        files, root = file_system(self.path)
        for message in messages:
            if message is not None:
                files.move(posixpath.join(root, f"_{message.name}"), posixpath.join(root, message.name))

    def abort(self, messages) -> None:
        files, root = file_system(self.path)
        for message in messages:
            if message is not None:
                files.delete_file(posixpath.join(root, f"_{message.name}"))


def packed_record(row: dict, date: str) -> bytes:
    """One record as a gzip member whose header holds the length of its compressed data."""
    block = row["payload"] or b"" if row["refers_to"] is None else b""
    lines = ["WARC/1.0", f"WARC-Type: {row['record_type']}", f"WARC-Date: {date}",
             f"WARC-Record-ID: {ID % row['page_id'] if row['page_id'] is not None else uuid.uuid4().urn}",
             f"WARC-Payload-Digest: sha1:{row['payload_digest']}", f"X-Payload-Length: {row['payload_bytes']}",
             "Content-Type: text/html; charset=utf-8", f"Content-Length: {len(block)}"]
    if row["url"] is not None:
        lines.append("WARC-Target-URI: " + quote(row["url"], safe="%/:=&?~#+!$,;'@()*[]"))
    if row["refers_to"] is not None:
        lines += [f"WARC-Refers-To: {ID % row['refers_to']}",
                  "WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"]
    data = "\r\n".join(lines).encode() + HEADERS_END + block + HEADERS_END
    pack = zlib.compressobj(1, zlib.DEFLATED, -15)
    packed = pack.compress(data) + pack.flush()
    return (b"\x1f\x8b\x08\x04\0\0\0\0\0\xff\x08\0SL\x04\0" + len(packed).to_bytes(4, "little") + packed
            + zlib.crc32(data).to_bytes(4, "little") + (len(data) & 0xFFFFFFFF).to_bytes(4, "little"))


class WarcSource(DataSource):
    """``spark.read.format("warc")`` and ``df.write.format("warc")`` for a folder of archives."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return COLUMNS

    def reader(self, schema) -> WarcReader:
        return WarcReader(schema, self.options["path"])

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to; choose a new folder or mode append")
        files, root = file_system(self.options["path"])
        files.create_dir(root, recursive=True)
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make the ``warc`` format known to the session and let filters reach it."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


def base32_digest(text) -> F.Column:
    """SHA-1 in upper-case base32: its 40 hex digits, five at a time, as four of 32."""
    digits = F.sha1(text)
    return F.translate(F.concat(*[
        F.lpad(F.conv(F.substring(digits, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def archive_records(pages: DataFrame, smallest_revisit: int = 0) -> DataFrame:
    """A record for every page: the html as payload, or a reference to an equal payload.

    Of pages with equal payloads of at least ``smallest_revisit`` bytes, that with
    the largest page_id is the response and the others are revisits. Null html is
    an empty payload. A page without id is a response of its own. Repeated rows get a
    record each, and so do different payloads of one page_id. An empty table gives
    no records.
    """
    html = F.coalesce("html", F.lit("")).cast("binary")
    described = pages.select("page_id", "url", html.alias("payload"), base32_digest(html).alias("payload_digest"),
                             F.octet_length(html).cast("long").alias("payload_bytes"))
    digests = described.select("page_id", "payload_digest").where(
        F.col("page_id").isNotNull() & (F.col("payload_bytes") >= smallest_revisit))
    shared = (digests.groupBy("payload_digest").agg(F.max("page_id").alias("refers_to"),
                                                    F.min("page_id").alias("least"))
              .where("least < refers_to").drop("least"))
    revisits = digests.join(shared, "payload_digest").where("page_id < refers_to").distinct()
    return described.join(revisits, ["page_id", "payload_digest"], "left").select(
        "page_id", "url", F.when(F.col("refers_to").isNull(), "response").otherwise("revisit").alias("record_type"),
        "refers_to", "payload_digest", "payload_bytes", "payload")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as web archives and read their records back, without payloads."""
    register(spark)
    path = scratch_path(spark, "archives")
    archive_records(read(spark, folder, "pages")).write.format("warc").mode("append").save(path)
    records = spark.read.format("warc").schema(COLUMNS.removesuffix(", payload binary")).load(path)
    return records.where(F.col("record_type").isin("response", "revisit")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
