"""Web pages as WARC archives, with every payload handled in chunks.

A payload travels as rows of record id and chunk number, in order, so neither the
writer nor the reader ever holds a whole record.  Both carry a running length and
digest from chunk to chunk; the last chunk of a record has the final ones.  A payload
that several pages share is stored once, and the other pages revisit it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlog.llm import shared_files
from airlog.llm.storage import stored
from airlog.session import new_work_dir

CHUNK_BYTES = 1_000_000
#: An archive that has grown beyond this is closed at the end of its record.
ARCHIVE_BYTES = 500_000_000
#: Payload bytes that the reader gathers before it hands on its rows.
BATCH_BYTES = 8_000_000

FILES = "path string, records bigint"
CHUNKS = ("record string, url string, record_type string, refers_to string, chunk bigint, last boolean, "
          "data binary, payload_bytes bigint, payload_digest string, intact boolean")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _roles(pages: DataFrame, id_column: str, url_column: str, html_column: str) -> DataFrame:
    """Each page with its payload and digest, and the id of the page that stores this payload, if another one does."""
    payload = F.encode(F.coalesce(F.col(html_column), F.lit("")), "utf-8")
    rows = pages.select(F.col(id_column).cast("string").alias("record"), F.col(id_column).alias("id"),
                        F.coalesce(F.col(url_column), F.lit("")).alias("url"), payload.alias("payload"))
    digests = stored(rows.select("id", F.sha1("payload").alias("sha1")), "digests")
    shared = (digests.groupBy("sha1").agg(F.max("id").alias("holder"), F.count(F.lit(1)).alias("pages"))
              .where("pages > 1").select("sha1", "holder"))
    joined = rows.withColumn("sha1", F.sha1("payload")).join(shared, "sha1", "left")
    revisits = F.col("holder").isNotNull() & ~F.col("id").eqNullSafe(F.col("holder"))
    return joined.select("record", "url", "sha1", F.length("payload").alias("size"),
                         F.when(revisits, F.col("holder").cast("string")).alias("refers_to"),
                         F.when(revisits, F.lit(b"")).otherwise(F.col("payload")).alias("payload"))


def _chunks(rows: DataFrame) -> DataFrame:
    """The payloads cut into chunks; an empty payload is one empty chunk."""
    last = F.greatest(F.ceil(F.length("payload") / CHUNK_BYTES) - 1, F.lit(0)).cast("int")
    cut = F.transform(F.sequence(F.lit(0), last), lambda i: F.substring("payload", i * CHUNK_BYTES + 1, F.lit(CHUNK_BYTES)))
    return rows.select("record", "url", "sha1", "size", "refers_to", last.alias("last"), F.posexplode(cut).alias("chunk", "data"))


def _one_line(value: str) -> str:
    return " ".join(value.split())


def _headers(row: dict) -> bytes:
    """The WARC and HTTP headers that precede a record's payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['size']}\r\n\r\n".encode()
    revisit = row["refers_to"] is not None
    digest = base64.b32encode(bytes.fromhex(row["sha1"])).decode()
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
             f"WARC-Record-ID: <urn:page:{_one_line(row['record'] or '')}>", f"WARC-Target-URI: {_one_line(row['url'])}",
             "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{digest}",
             "Content-Type: application/http; msgtype=response",
             f"Content-Length: {len(http) + (0 if revisit else row['size'])}"]
    if revisit:
        lines += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <urn:page:{_one_line(row['refers_to'])}>"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + http


def write_archives(pages: DataFrame, folder: str | None = None, id_column: str = "page_id", url_column: str = "url",
                   html_column: str = "html") -> DataFrame:
    """Write a record for every page into gzipped archives below ``folder``; the result lists them.

    ``folder`` is a URI that all executors can reach; the default is a new one in the
    shared work folder.  Of pages with equal payloads the one with the largest id is a
    ``response`` record, and the others ``revisit`` it.  Pages that repeat its id too
    are responses of their own.  A NULL payload counts as empty, a page without an id
    revisits the others, and an empty table gives no archive.  A task that is run
    again writes new files, and only the files of the run that succeeded are listed.
    """
    folder = (folder or new_work_dir(pages.sparkSession, "archives")).rstrip("/")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, path, records = None, "", 0
        for batch in batches:
            for row in batch.to_pylist():
                if row["chunk"] == 0:
                    if out is None:
                        path, records = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0
                        out = shared_files.create(path)
                    # Every record is a gzip member of its own, so readers can start at any of them.
                    member = zlib.compressobj(1, zlib.DEFLATED, 31)
                    out.write(member.compress(_headers(row)))
                out.write(member.compress(row["data"]))
                if row["chunk"] == row["last"]:
                    out.write(member.compress(b"\r\n\r\n") + member.flush())
                    records += 1
                    if out.tell() > ARCHIVE_BYTES:
                        out.close()
                        out = None
                        yield pa.RecordBatch.from_pylist([{"path": path, "records": records}])
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pylist([{"path": path, "records": records}])

    rows = _chunks(_roles(pages, id_column, url_column, html_column))
    return stored(rows.mapInArrow(write, FILES), "archive-files")


@dataclass
class _Batch:
    """Rows on their way out of the reader."""

    rows: list[dict] = field(default_factory=list)
    size: int = 0

    def add(self, row: dict) -> None:
        self.rows.append(row)
        self.size += 1000 + len(row["data"] or b"")

    def take(self) -> pa.RecordBatch:
        schema = pa.schema([("record", pa.string()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
                            ("chunk", pa.int64()), ("last", pa.bool_()), ("data", pa.binary()), ("payload_bytes", pa.int64()),
                            ("payload_digest", pa.string()), ("intact", pa.bool_())])
        made = pa.RecordBatch.from_pylist(self.rows, schema)
        self.rows, self.size = [], 0
        return made


def _fields(stream: BinaryIO) -> tuple[dict[str, str], int]:
    """Header lines up to the empty one, by lower-case name, and their length in bytes."""
    found, size = {}, 0
    while line := stream.readline():
        size += len(line)
        if not line.strip():
            break
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found, size


def _name(identifier: str) -> str | None:
    """A record's identifier without its brackets, and a page's id alone."""
    return identifier.removeprefix("<").removesuffix(">").removeprefix("urn:page:") or None


def _records(stream: gzip.GzipFile, with_data: bool) -> Iterator[dict]:
    """The chunks of every page's record in an archive, each with the length and digest of the payload so far."""
    while stream.readline():
        warc, _ = _fields(stream)
        left = int(warc["content-length"])
        stated = warc.get("warc-payload-digest", "")
        stated = stated.removeprefix("sha1:") if stated.startswith("sha1:") else None
        row = {"record": _name(warc["warc-record-id"]), "url": warc.get("warc-target-uri"), "record_type": warc["warc-type"]}
        if row["record_type"] == "revisit":
            http, _ = _fields(io.BytesIO(stream.read(left)))
            size = http.get("content-length")
            yield row | {"refers_to": _name(warc.get("warc-refers-to", "")), "chunk": 0, "last": True, "data": None,
                         "payload_bytes": int(size) if size else None, "payload_digest": stated, "intact": True}
        elif row["record_type"] != "response":
            while left and (data := stream.read(min(left, CHUNK_BYTES))):
                left -= len(data)
        else:
            left -= _fields(stream)[1]
            digest, size, chunk = hashlib.sha1(), 0, 0
            while True:
                data = stream.read(min(left, CHUNK_BYTES))
                digest.update(data)
                size, left = size + len(data), left - len(data)
                last = left == 0 or not data
                value = base64.b32encode(digest.digest()).decode()
                yield row | {"refers_to": None, "chunk": chunk, "last": last, "data": data if with_data else None,
                             "payload_bytes": size, "payload_digest": value, "intact": (left == 0 and stated in (None, value)) if last else None}
                if last:
                    break
                chunk += 1
        stream.readline(), stream.readline()


def read_archives(files: DataFrame, with_data: bool = True) -> DataFrame:
    """The records of the archives in ``files`` (column ``path``) as a table of chunks.

    Columns: ``record`` and ``refers_to`` (page ids as text), ``url``, ``record_type``,
    ``chunk`` and ``last``, ``data`` (NULL for revisits and without ``with_data``), and
    ``payload_bytes`` and ``payload_digest`` up to and including the chunk.  The last
    chunk also tells whether the payload is complete and has the digest in the record's
    header, if there is one (``intact``).  Records that are no pages, such as
    ``warcinfo``, are passed over; a revisit may leave its payload's size open.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                out = _Batch()
                with shared_files.read(path) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    for row in _records(stream, with_data):
                        out.add(row)
                        if out.size > BATCH_BYTES:
                            yield out.take()
                yield out.take()

    return files.select("path").repartition(max(1, files.count())).mapInArrow(read, CHUNKS)
