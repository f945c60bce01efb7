"""WARC archives as a Spark data source, for reading and writing.

Reading plans tasks by files: small files share one, by their sizes.  Of each
record the WARC header is parsed first.  Conditions on its fields are checked
there, and the content of an unwanted record is neither decoded nor copied: plain
files are read on from behind it, and so are compressed ones whose gzip members
say how long they are (their `sl` field), as those written here do.

    read_archives(spark, folder, record_type=["response"])
    spark.read.format("warc").load(folder).where("record_type = 'response'")

The second form needs `spark.sql.python.filterPushdown.enabled` and the option
`pushdown` for the condition to reach the reader; without, Spark applies it.

Folders are opened by pyarrow, so they lie on local or shared disks, hdfs://,
s3:// or gs://.
"""

from __future__ import annotations

import base64
import json
import struct
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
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

from farebox.llm.batches import text_blocks
from farebox.operators.enrich import small_side
from farebox.sources.workspace import work_dir

#: Columns and the header fields that they hold.
FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "recorded_at": "warc-date",
    "target_uri": "warc-target-uri",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}
SCHEMA = ", ".join(f"{c} string" for c in FIELDS) + ", payload_length bigint, payload binary"
#: Bytes of archives that one task reads, unless a single file has more.
TASK_BYTES = 64 << 20
READ_BYTES = 1 << 18
HEAD_BYTES = 4096
#: Payloads from this size on are stored once.
REVISIT_BYTES = 1000


def _place(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path there."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def bare_digest(value: str | None) -> str | None:
    """A SHA-1 digest in hexadecimal, whichever way the header writes it."""
    kind, _, digest = (value or "").rpartition(":")
    if kind.lower() != "sha1":
        return None
    return base64.b32decode(digest.upper()).hex() if len(digest) == 32 else digest.lower()


class _Content:
    """Reads on through a plain or compressed file, no further than asked."""

    def __init__(self, file: pa.NativeFile):
        self.file, self.have = file, bytearray()
        self.raw = file.read(HEAD_BYTES)
        self.packed = self.raw[:2] == b"\x1f\x8b"
        self.member = None

    def _open_member(self) -> None:
        if len(self.raw) < 64:
            self.raw += self.file.read(READ_BYTES)
        start = self.file.tell() - len(self.raw)
        self.member, self.inflated = zlib.decompressobj(31), 0
        self.ends = self.holds = None
        if self.raw[3:4] and self.raw[3] & 4 and self.raw[12:16] == b"sl\x08\x00":
            size, self.holds = struct.unpack("<II", self.raw[16:24])
            self.ends = start + size

    def more(self, size: int) -> bool:
        """Take in up to `size` bytes, if there are any."""
        if not self.packed:
            new, self.raw = self.raw or self.file.read(size), b""
            self.have += new
            return bool(new)
        while True:
            if not self.raw:
                self.raw = self.file.read(READ_BYTES)
                if not self.raw:
                    return False
            if self.member is None:
                self._open_member()
            new = self.member.decompress(self.raw, size)
            self.inflated += len(new)
            self.have += new
            self.raw = self.member.unconsumed_tail
            if self.member.eof:
                self.raw, self.member = self.member.unused_data, None
            if new:
                return True

    def head(self) -> bytes | None:
        """The lines up to an empty one; None at the end of the file."""
        at = 0
        while (end := self.have.find(b"\r\n\r\n", max(0, at - 3))) < 0:
            at = len(self.have)
            if not self.more(HEAD_BYTES):
                if self.have.strip():
                    raise ValueError("the archive ends within a header")
                return None
        out = bytes(self.have[:end])
        del self.have[: end + 4]
        return out

    def take(self, size: int) -> bytes:
        while len(self.have) < size:
            if not self.more(max(HEAD_BYTES, min(READ_BYTES, size - len(self.have)))):
                raise ValueError("the archive ends within a record")
        out = bytes(self.have[:size])
        del self.have[:size]
        return out

    def skip(self, size: int) -> None:
        at_hand = min(size, len(self.have))
        del self.have[:at_hand]
        size -= at_hand
        if size and not self.packed:
            at_hand = min(size, len(self.raw))
            self.raw = self.raw[at_hand:]
            self.file.seek(self.file.tell() + size - at_hand)
        elif size and self.member and self.ends and self.holds - self.inflated == size:
            self.file.seek(self.ends)
            self.raw, self.member = b"", None
        else:
            while size:
                step = min(size, READ_BYTES)
                self.take(step)
                size -= step


def _fields(lines: bytes) -> dict[str, str]:
    """Header fields by lower-case name; a line that starts with white space
    goes on with the one before."""
    out, name = {}, ""
    for line in lines.decode("utf-8", "replace").split("\r\n")[1:]:
        if line[:1] in (" ", "\t") and name:
            out[name] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            out[name] = value.strip()
    return out


def records(file: pa.NativeFile, wanted: Callable[[dict[str, str]], bool], payloads: bool = True) -> Iterator[tuple]:
    """A row of SCHEMA for each record whose header is `wanted`.  Of HTTP messages
    the payload is what follows their own header; without one, `payload_length`
    is what that header says."""
    content = _Content(file)
    while (head := content.head()) is not None:
        head = head.lstrip(b"\r\n")
        if not head.startswith(b"WARC/"):
            raise ValueError(f"no WARC record starts with {head[:40]!r}")
        fields = _fields(head)
        left = int(fields["content-length"])
        row = {c: fields.get(f) for c, f in FIELDS.items()} | {"payload_digest": bare_digest(fields.get("warc-payload-digest"))}
        if not wanted(row):
            content.skip(left + 4)
            continue
        http = {}
        if left and fields.get("content-type", "").replace(" ", "").startswith("application/http"):
            head = content.head()
            http, left = _fields(head), left - len(head) - 4
        payload, length = None, left
        if row["record_type"] == "revisit":
            length = int(http["content-length"]) if http.get("content-length", "").isdigit() else None
        elif payloads:
            payload, left = content.take(left), 0
        content.skip(left + 4)
        yield (*row.values(), length, payload)


class _Files(InputPartition):
    def __init__(self, paths: list[str]):
        self.paths = paths


class ArchiveReader(DataSourceReader):
    """`only`: for some columns, the values that are wanted."""

    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.only: dict[str, list] = json.loads(options.get("only", "{}"))
        self.payloads = options.get("payloads", "true").lower() != "false"
        unknown = set(self.only) - set(FIELDS)
        if unknown:
            raise ValueError(f"records can be chosen by {sorted(FIELDS)}, not by {sorted(unknown)}")

    def partitions(self) -> list[_Files]:
        system, path = _place(self.path)
        found = system.get_file_info(path)
        if found.type == fs.FileType.NotFound:
            raise FileNotFoundError(self.path)
        files = [found] if found.is_file else system.get_file_info(fs.FileSelector(path, recursive=True))
        tasks: list[_Files] = []
        size = TASK_BYTES
        for file in sorted((f for f in files if f.is_file), key=lambda f: f.path):
            if any(part[:1] in "._" for part in file.path[len(path) :].split("/") if part):
                continue
            if size + file.size > TASK_BYTES:
                tasks.append(_Files([]))
                size = 0
            tasks[-1].paths.append(file.path)
            size += file.size
        return tasks or [_Files([])]

    def read(self, partition: _Files) -> Iterator[tuple]:
        system, _ = _place(self.path)
        only = {c: set(v) for c, v in self.only.items()}
        for path in partition.paths:
            with system.open_input_file(path) as file:
                yield from records(file, lambda row: all(row[c] in v for c, v in only.items()), self.payloads)


class ConditionReader(ArchiveReader):
    """Also takes conditions from the query."""

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for one in filters:
            column = one.attribute[0] if isinstance(one, (EqualTo, In)) else None
            if column not in FIELDS:
                yield one
                continue
            values = [one.value] if isinstance(one, EqualTo) else list(one.value)
            self.only[column] = [v for v in values if v in self.only.get(column, values)]


@dataclass
class _Written(WriterCommitMessage):
    paths: list[str]


def _member(record: bytes) -> bytes:
    """A gzip member that says how long it is, packed and unpacked."""
    packer = zlib.compressobj(6, zlib.DEFLATED, -15)
    data = packer.compress(record) + packer.flush()
    size = 10 + 2 + 12 + len(data) + 8
    known = b""
    if max(size, len(record)) < 1 << 32:
        known = struct.pack("<H2sHII", 12, b"sl", 8, size, len(record))
    head = b"\x1f\x8b\x08" + (b"\x04" if known else b"\x00") + bytes(4) + b"\x00\xff"
    return head + known + data + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)


def record_bytes(row: dict) -> bytes:
    """A record as it stands in an archive."""
    payload = row["payload"] or b""
    length = row["payload_length"] if row["payload_length"] is not None else len(payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode()
    digest = row["payload_digest"] and "sha1:" + base64.b32encode(bytes.fromhex(row["payload_digest"])).decode()
    lines = ["WARC/1.1"]
    for column, name in FIELDS.items():
        value = digest if column == "payload_digest" else row[column]
        if value is not None:
            name = "-".join({"warc": "WARC", "uri": "URI", "id": "ID"}.get(p, p.title()) for p in name.split("-"))
            lines.append(f"{name}: {' '.join(value.split())}")
    if row["record_type"] == "revisit":
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(http) + len(payload)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + http + payload + b"\r\n\r\n"


class ArchiveWriter(DataSourceArrowWriter):
    """Every task writes a file of its own; they get their place at the end, so
    that tasks which fail or run twice leave nothing behind."""

    def __init__(self, path: str):
        self.path, self.own = path.rstrip("/"), f"_writing-{uuid.uuid4().hex}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _Written:
        system, path = _place(self.path)
        system.create_dir(f"{path}/{self.own}", recursive=True)
        name, file = f"part-{uuid.uuid4().hex}.warc.gz", None
        try:
            for batch in iterator:
                for block in text_blocks([batch], column="payload"):
                    for row in block.to_pylist():
                        file = file or system.open_output_stream(f"{path}/{self.own}/{name}", compression=None)
                        file.write(_member(record_bytes(row)))
        finally:
            if file:
                file.close()
        return _Written([name] if file else [])

    def commit(self, messages: list[_Written | None]) -> None:
        system, path = _place(self.path)
        for message in messages:
            for name in message.paths if message else []:
                system.move(f"{path}/{self.own}/{name}", f"{path}/{name}")
        self.abort(messages)

    def abort(self, messages: list[_Written | None]) -> None:
        system, path = _place(self.path)
        if system.get_file_info(f"{path}/{self.own}").type == fs.FileType.Directory:
            system.delete_dir(f"{path}/{self.own}")


class ArchiveSource(DataSource):
    """The format `warc`."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> ArchiveReader:
        kind = ConditionReader if self.options.get("pushdown", "false").lower() == "true" else ArchiveReader
        return kind(self.options)

    def writer(self, schema, overwrite: bool) -> ArchiveWriter:
        if overwrite:
            raise ValueError("archives are added to a folder, never replaced; use mode('append')")
        return ArchiveWriter(self.options["path"])


def read_archives(spark: SparkSession, path: str, payloads: bool = True, **only: list[str]) -> DataFrame:
    """Records of all archives below `path`, or those whose columns have one of
    the given values.  Without `payloads`, none is decoded."""
    spark.dataSource.register(ArchiveSource)
    return spark.read.format("warc").options(only=json.dumps(only), payloads=payloads).load(path)


def write_archives(records: DataFrame, path: str) -> None:
    """Add a compressed archive for each task's rows (columns of SCHEMA)."""
    records.sparkSession.dataSource.register(ArchiveSource)
    records.write.format("warc").mode("append").save(path)


def page_records(pages: DataFrame, revisit_bytes: int = REVISIT_BYTES) -> DataFrame:
    """A record for each row of `pages` (page_id, url, html).

    Of pages with the same payload, of `revisit_bytes` or more, the one with the
    largest page_id keeps it and the others refer to it.  A null html is an empty
    payload.  Rows that share the largest page_id all keep theirs, and so do rows
    without page_id if no other page has the same payload.
    """
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    sized = pages.select("page_id", "url", payload.alias("payload")).withColumns(
        {"payload_digest": F.sha1("payload"), "payload_length": F.octet_length("payload").cast("long")}
    )
    kept = (
        sized.where(F.col("payload_length") >= revisit_bytes)
        .groupBy("payload_digest")
        .agg(F.max("page_id").alias("kept_id"), F.count("*").alias("pages"))
        .where("pages > 1 AND kept_id IS NOT NULL")
        .drop("pages")
    )
    again = F.col("kept_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("kept_id"))
    name = "<urn:page:{}>"
    return sized.join(small_side(kept), "payload_digest", "left").select(
        F.when(again, "revisit").otherwise("response").alias("record_type"),
        F.format_string(name.format("%s"), F.coalesce(F.col("page_id").cast("string"), F.lit("none"))).alias("record_id"),
        F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("recorded_at"),
        F.col("url").alias("target_uri"),
        F.when(again, F.format_string(name.format("%s"), F.col("kept_id").cast("string"))).alias("refers_to"),
        "payload_digest",
        "payload_length",
        F.when(~again, F.col("payload")).alias("payload"),
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What the archives of all pages hold, read back from them."""
    path = work_dir(spark, "page-archives")
    write_archives(page_records(spark.read.parquet(f"{sf_dir}/pages.parquet")), path)

    def page(name: str):
        return F.regexp_extract(name, r"urn:page:(-?\d+)", 1).try_cast("long")

    return read_archives(spark, path, record_type=["response", "revisit"]).select(
        page("record_id").alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("long"), "payload_length").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )
