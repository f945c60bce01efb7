"""Archives written and read back.  All pages are made up."""

from __future__ import annotations

import gzip
import hashlib
import os

import pytest
from pyarrow import fs

from farebox.llm import warc

PAGES = "page_id long, url string, html string, payload int, record_type string"


def records_of(pages):
    """What page_records should say: (page, bytes, digest, type, refers to)."""
    out = []
    for page_id, _, html, *_ in pages:
        payload = (html or "").encode()
        same = [p[0] for p in pages if p[2] == html and p[0] is not None] if len(payload) >= 1000 else []
        again = bool(same) and page_id != max(same)
        out.append((page_id, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if again else "response", max(same) if again else None))
    return sorted(out, key=str)


def test_pages_come_back(spark, tmp_path):
    long = "é" * 600
    pages = [(i, f"http://x/{i}", f"<p>{i}</p>" * (i * 40), 1, "x") for i in range(20)]
    pages += [(100 + i, "http://y", long, 1, "x") for i in range(30)]
    pages += [(200, None, None, 1, "x"), (201, "a\r\nb", "", 1, "x"), (202, "", "short", 1, "x"), (203, "", "short", 1, "x")]
    pages += [(204, "big", "0123456789" * 300_000, 1, "x"), (None, "u", long, 1, "x"), (None, "u", "w" * 2000, 1, "x")]
    pages += [(300, "twice", "t" * 1500, 1, "x")] * 2
    table = spark.createDataFrame(pages, PAGES).repartition(3)
    os.mkdir(tmp_path / "given")
    table.write.parquet(str(tmp_path / "given/pages.parquet"))
    got = warc.archived_pages(spark, str(tmp_path / "given"))
    assert sorted((tuple(r) for r in got.collect()), key=str) == records_of(pages)


def test_no_pages(spark, tmp_path):
    os.mkdir(tmp_path / "given")
    spark.createDataFrame([], PAGES).write.parquet(str(tmp_path / "given/pages.parquet"))
    assert warc.archived_pages(spark, str(tmp_path / "given")).count() == 0


def row(kind, uri, payload=b"", **more):
    plain = dict.fromkeys(warc.FIELDS) | {"payload_length": None, "payload": payload}
    return plain | {"record_type": kind, "target_uri": uri} | more


@pytest.fixture
def archive(tmp_path):
    """The same records in a plain file, in one gzip member, and in one each,
    with and without their lengths."""
    some = [warc.record_bytes(row("response" if i % 2 else "request", f"u{i}", bytes([i]) * 300_000)) for i in range(6)]
    files = {
        "plain.warc": b"".join(some),
        "whole.warc.gz": gzip.compress(b"".join(some)),
        "each.warc.gz": b"".join(gzip.compress(r) for r in some),
        "known.warc.gz": b"".join(warc._member(r) for r in some),
    }
    for name, data in files.items():
        (tmp_path / name).write_bytes(data)
    return tmp_path


@pytest.mark.parametrize("name", ["plain.warc", "whole.warc.gz", "each.warc.gz", "known.warc.gz"])
def test_unwanted_content_is_skipped(archive, name):
    with fs.LocalFileSystem().open_input_file(str(archive / name)) as file:
        got = list(warc.records(file, lambda r: r["record_type"] == "response"))
    assert [(r[3], r[6], r[7]) for r in got] == [(f"u{i}", 300_000, bytes([i]) * 300_000) for i in (1, 3, 5)]
    with fs.LocalFileSystem().open_input_file(str(archive / name)) as file:
        got = list(warc.records(file, lambda r: True, payloads=False))
    assert [(r[3], r[6], r[7]) for r in got] == [(f"u{i}", 300_000, None) for i in range(6)]


class Counted:
    """A file that counts the bytes read from it."""

    def __init__(self, file):
        self.file, self.size, self.seek, self.tell = file, 0, file.seek, file.tell

    def read(self, size):
        data = self.file.read(size)
        self.size += len(data)
        return data


def test_skipping_reads_headers_only(tmp_path):
    data = b"".join(warc.record_bytes(row("request", f"u{i}", os.urandom(2 << 20))) for i in range(5))
    (tmp_path / "a.warc").write_bytes(data)
    with fs.LocalFileSystem().open_input_file(str(tmp_path / "a.warc")) as file:
        counted = Counted(file)
        assert not list(warc.records(counted, lambda r: False))
    assert counted.size < 100_000


def test_conditions_reach_the_reader(spark, archive):
    conf = "spark.sql.python.filterPushdown.enabled"
    before = spark.conf.get(conf)
    spark.conf.set(conf, "true")
    try:
        spark.dataSource.register(warc.ArchiveSource)
        read = spark.read.format("warc").option("pushdown", "true").load(str(archive))
        got = read.where("record_type = 'response' AND target_uri IN ('u1', 'u2') AND payload_length > 5")
        assert got.count() == 4
        plan = got._jdf.queryExecution().executedPlan().toString()
        assert "> 5" in plan and "response" not in plan and "u1" not in plan  # left to Spark, and not
    finally:
        spark.conf.set(conf, before)
    assert warc.read_archives(spark, str(archive), record_type=["response"], target_uri=["u1", "u2"]).count() == 4


def test_broken_archives_fail(tmp_path):
    whole = warc.record_bytes(row("response", "u", b"x" * 100))
    for data in (whole[:-60], b"HTTP/1.1 200 OK\r\n\r\n", whole + b"WARC/1.1\r\nWARC-Type: x"):
        (tmp_path / "b.warc").write_bytes(data)
        with fs.LocalFileSystem().open_input_file(str(tmp_path / "b.warc")) as file, pytest.raises(ValueError):
            list(warc.records(file, lambda r: True))


def test_digests_of_other_writers():
    assert warc.bare_digest("sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ") == hashlib.sha1(b"").hexdigest()
    assert warc.bare_digest("sha1:" + hashlib.sha1(b"").hexdigest().upper()) == hashlib.sha1(b"").hexdigest()
    assert warc.bare_digest("md5:abc") is None and warc.bare_digest(None) is None
