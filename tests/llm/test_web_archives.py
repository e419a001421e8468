"""Pages survive the way into archives and back, chunk by chunk."""

import base64
import gzip
import hashlib

from pyspark.sql import SparkSession

from airlog.llm import web_archives


def _digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def test_round_trip(spark: SparkSession, monkeypatch):
    monkeypatch.setattr(web_archives, "CHUNK_BYTES", 1000)
    monkeypatch.setattr(web_archives, "ARCHIVE_BYTES", 3000)
    pages = {1: None, 2: "", 3: "<p>über</p>", 4: "\r\n\r\nWARC/1.1\r\n" * 500, 5: "x" * 1000, 6: "<p>über</p>", 7: "é" * 4321}
    rows = [(i, f"http://example.com/{i}\r\nX: y", html, "clash") for i, html in pages.items()]
    table = spark.createDataFrame(rows, "page_id int, url string, html string, chunk string")
    payloads: dict[str, bytes] = {}
    last = {}
    for r in sorted(web_archives.read_archives(web_archives.write_archives(table)).collect(), key=lambda r: (r.record, r.chunk)):
        payloads[r.record] = payloads.get(r.record, b"") + bytes(r.data or b"")
        assert len(r.data or b"") <= 1000 and (r.record_type == "revisit" or r.payload_bytes == len(payloads[r.record]))
        if r.last:
            last[int(r.record)] = r
    assert {i: (r.record_type, r.refers_to) for i, r in last.items()} == {
        1: ("revisit", "2"), 2: ("response", None), 3: ("revisit", "6"), 4: ("response", None), 5: ("response", None), 6: ("response", None), 7: ("response", None)}
    for i, html in pages.items():
        assert last[i].intact and last[i].payload_digest == _digest(html) and last[i].payload_bytes == len((html or "").encode())
        assert last[i].record_type == "revisit" or payloads[str(i)] == (html or "").encode()


def test_an_empty_table_gives_no_archive(spark: SparkSession):
    none = spark.createDataFrame([], "page_id int, url string, html string")
    assert web_archives.read_archives(web_archives.write_archives(none)).count() == 0


def test_archives_of_other_writers(spark: SparkSession, tmp_path):
    """A made-up archive with a description of itself, a page without a digest, and a revisit without headers."""
    http = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n<p>page</p>"
    records = [("warcinfo", "", b"software: x\r\n\r\nmore"), ("response", "WARC-Target-URI: http://a/\r\n", http), ("request", "", b"GET / HTTP/1.1\r\n\r\n"),
               ("revisit", "WARC-Refers-To: <urn:uuid:1>\r\nWARC-Payload-Digest: sha1:ABC\r\n", b""), ("response", "WARC-Payload-Digest: sha1:ABC\r\n", http)]
    with gzip.open(tmp_path / "other.warc.gz", "wb") as file:
        for i, (kind, headers, block) in enumerate(records):
            file.write(f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:uuid:{i}>\r\n{headers}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n")
    files = spark.createDataFrame([(f"file://{tmp_path}/other.warc.gz",)], "path string")
    found = {r.record: r for r in web_archives.read_archives(files).collect()}
    assert {i: (r.record_type, r.refers_to, r.data and bytes(r.data), r.intact) for i, r in found.items()} == {
        "urn:uuid:1": ("response", None, b"<p>page</p>", True), "urn:uuid:3": ("revisit", "urn:uuid:1", None, True), "urn:uuid:4": ("response", None, b"<p>page</p>", False)}
