"""Web archives (WARC 1.1) written from page tables and read back in chunks.

Pages with equal payloads are stored once: later ones become ``revisit``
records that refer to the first. The reader turns archives into a table of
chunks: a payload of any size arrives as rows of ``record_id`` and
``chunk_no`` that carry the digest so far, so no task holds a whole payload.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm.files import reading, writing
from barflow.llm.tokens import text_bytes
from barflow.session import work_dir
from barflow.sources.tables import read_table

#: Shorter payloads are always stored, as a reference would take as much room.
SHORTEST_SHARED = 100
CHUNK_BYTES = 1 << 20

CHUNK_SCHEMA = ("record_id string, page_id long, record_type string, target_uri string, refers_to long, "
                "payload_length long, chunk_no long, chunk binary, bytes_so_far long, "
                "digest_so_far string, is_last boolean")


def with_revisits(pages: DataFrame) -> DataFrame:
    """Adds ``payload_digest``, and ``refers_to`` and ``refers_to_url`` of the page with the smallest id and an equal payload.

    The latter are null for that page itself, for payloads under 100 bytes
    and for pages without an id.
    """
    digest = F.sha2(F.coalesce(F.col("html"), F.lit("")), 256)
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                         "html", digest.alias("payload_digest"))
    shared = F.coalesce(F.octet_length("html") >= SHORTEST_SHARED, F.lit(False)) & F.col("page_id").isNotNull()
    first = (pages.where(shared).groupBy("payload_digest")
             .agg(F.min(F.struct("page_id", "url")).alias("first"), F.count("*").alias("pages")).where("pages > 1").drop("pages"))
    later = F.col("page_id") > F.col("first.page_id")
    found = pages.where(shared).join(first, "payload_digest", "left").select(
        *pages.columns, F.when(later, F.col("first.page_id")).alias("refers_to"),
        F.when(later, F.col("first.url")).alias("refers_to_url"))
    # Short payloads, such as all empty ones, have nothing to meet for.
    return found.unionByName(pages.where(~shared), allowMissingColumns=True)


def _uri(url: str | None) -> str:
    return "".join(c if c.isprintable() else " " for c in url or "").strip()


def _record(page_id: int | None, url: str | None, html: bytes, digest: str, refers_to: int | None, refers_to_url: str | None,
            date: str) -> bytes:
    """One record. A revisit keeps the response's header, which tells the payload's length.

    Page ids stand in headers of their own, as record ids must be unique even where pages repeat.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + html
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:uuid:{uuid.uuid4()}>", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http;msgtype=response",
            f"Content-Length: {len(block)}"]
    # Both kinds of record need a target; a page without an address is named by its id.
    head.append(f"WARC-Target-URI: {_uri(url) or f'urn:page:{page_id}'}")
    if page_id is not None:
        head.append(f"Page-ID: {page_id}")
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To-Target-URI: {_uri(refers_to_url) or f'urn:page:{refers_to}'}",
                 f"WARC-Refers-To-Date: {date}", f"Refers-To-Page-ID: {refers_to}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Writes pages (as ``with_revisits`` gives them) as gzip archives, a member per record, and lists them.

    All records bear the time at which this was called. Every row becomes a record, repeated ones too. Each attempt of a task
    writes a new file and only listed files count.
    """

    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, records = f"{uuid.uuid4().hex}.warc.gz", 0
        with writing(folder, name) as out:
            for batch in batches:
                columns = [batch.column(c).to_pylist() for c in ("page_id", "url", "payload_digest", "refers_to", "refers_to_url")]
                for (page_id, url, digest, *refers_to), html in zip(zip(*columns), text_bytes(batch.column("html"))):
                    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
                    out.write(packer.compress(_record(page_id, url, html, digest, *refers_to, date)) + packer.flush())
                    records += 1
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [records]})

    return pages.select("page_id", "url", "html", "payload_digest", "refers_to", "refers_to_url").mapInArrow(
        write, "path string, records long")


class _Unpacked:
    """The bytes of a row of gzip members, a piece at a time."""

    def __init__(self, source: BinaryIO) -> None:
        self._source, self._unpacker, self._packed, self._ready = source, None, b"", b""

    def _more(self, most: int) -> bool:
        """Unpacks up to ``most`` further bytes; false at the end of the file."""
        while True:
            if not self._packed and not (self._unpacker and self._unpacker.unconsumed_tail):
                self._packed = self._source.read(CHUNK_BYTES)
                if not self._packed:
                    return False
            if self._unpacker is None:
                self._unpacker = zlib.decompressobj(31)
            got = self._unpacker.decompress(self._unpacker.unconsumed_tail + self._packed, most)
            self._packed = b""
            if self._unpacker.eof:
                self._packed, self._unpacker = self._unpacker.unused_data, None
            if got:
                self._ready += got
                return True

    def line(self) -> bytes:
        """The next line without its end; empty at the end of the file too."""
        while b"\n" not in self._ready and self._more(1 << 16):
            pass
        line, _, self._ready = self._ready.partition(b"\n")
        return line.rstrip(b"\r")

    def read(self, most: int) -> bytes:
        if not self._ready and not self._more(most):
            return b""
        got, self._ready = self._ready[:most], self._ready[most:]
        return got

    def at_end(self) -> bool:
        return not self._ready and not self._more(1 << 16)


def _headers(source: _Unpacked) -> dict[str, str]:
    found = {}
    while line := source.line():
        name, _, value = line.decode(errors="replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def _number(text: str | None) -> int | None:
    return int(text) if text else None


def archive_chunks(source: BinaryIO, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple]:
    """The rows of ``CHUNK_SCHEMA`` for one archive. A record without payload has one, empty chunk.

    A revisit's digest and length are those its header gives for the payload it refers to.
    """
    data = _Unpacked(source)
    while not data.at_end():
        if not data.line().startswith(b"WARC/"):
            continue  # the empty lines between records
        head = _headers(data)
        left = int(head["content-length"])
        length = left
        if head.get("content-type", "").startswith("application/http"):
            http: list[bytes] = []
            while left > 0 and (not http or http[-1].strip()):
                http.append(data.line())
                left -= len(http[-1]) + 2
            length = next((int(x.split(b":")[1]) for x in http if x.lower().startswith(b"content-length:")), left)
        kind = head.get("warc-type", "")
        record = (head.get("warc-record-id", "").strip("<>"), _number(head.get("page-id")), kind, head.get("warc-target-uri"),
                  _number(head.get("refers-to-page-id")), length)
        if kind == "revisit":
            digest = head.get("warc-payload-digest", "").removeprefix("sha256:")
            yield *record, 0, b"", length, digest, True
            continue
        sha, number, read = hashlib.sha256(), 0, 0
        while True:
            parts, room = [], min(chunk_bytes, left)
            while room and (part := data.read(room)):
                parts.append(part)
                room -= len(part)
            if room:
                raise ValueError("the archive ends within a record")
            chunk = b"".join(parts)
            sha.update(chunk)
            read, left = read + len(chunk), left - len(chunk)
            yield *record, number, chunk, read, sha.hexdigest(), not left
            number += 1
            if not left:
                break


def read_archives(files: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """All records of the archives in column ``path``, as rows of chunks."""
    names = [part.split()[0] for part in CHUNK_SCHEMA.split(", ")]
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary(), "boolean": pa.bool_()}
    schema = pa.schema([(n, kinds[part.split()[1]]) for n, part in zip(names, CHUNK_SCHEMA.split(", "))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            with reading(path) as source:
                rows, held = [], 0
                for row in archive_chunks(source, chunk_bytes):
                    rows.append(row)
                    held += len(row[7]) + 200
                    if held >= 4 * chunk_bytes:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    tasks = files.sparkSession.sparkContext.defaultParallelism * 4
    return files.select("path").repartition(tasks, "path").mapInArrow(read, CHUNK_SCHEMA)


def archived_pages_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives all pages, reads the archives back and lists what each record holds."""
    folder = work_dir(spark, "archives")
    files = write_archives(with_revisits(read_table(spark, tables_dir, "pages")), f"{folder}/warc")
    files.write.parquet(f"{folder}/files")
    chunks = read_archives(spark.read.parquet(f"{folder}/files"))
    return chunks.where("is_last").select(
        "page_id", F.col("payload_length").alias("payload_bytes"), F.col("digest_so_far").alias("payload_digest"), "record_type",
        "refers_to")
