"""Token-id files of patched frame-of-reference blocks.

Ids are cut into blocks of 256. A block stores its smallest id, and every id
as the distance from it in as many bits as most of the block's ids need; the
few that need more keep their upper bits in a list of exceptions. An index of
block starts lets a reader decode any range of ids without the rest.

A file is a row of segments, each written and read on its own, so neither
side holds more than a segment in memory::

    header      magic, ids, blocks, documents, exceptions, payload words
    documents   doc_id (int64), whether it has one (uint8), ids (uint64)
    blocks      smallest id (uint32), bits (uint8), exceptions before it (uint64),
                start in the payload, in words (uint64)
    exceptions  place in the block (uint8), upper bits (uint32)
    payload     the packed distances, in 32-bit words
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barflow.llm.files import reading, writing
from barflow.llm.tokens import default_tokenizer, text_bytes, text_encoder
from barflow.session import work_dir
from barflow.sources.tables import read_table

BLOCK = 256
#: Share of a block's ids whose distance fits its width.
FITTING = 0.9
#: Ids after which a segment is closed.
SEGMENT_IDS = 4_000_000
END_ID = 2

_MAGIC = 0x31524F46504B4F54
_HEADER = np.dtype([("magic", "<u8"), ("ids", "<u8"), ("blocks", "<u8"), ("docs", "<u8"),
                    ("exceptions", "<u8"), ("words", "<u8")])
_PARTS = (("doc_ids", "<i8", "docs"), ("has_id", "u1", "docs"), ("doc_lengths", "<u8", "docs"),
          ("smallest", "<u4", "blocks"), ("bits", "u1", "blocks"), ("first_exception", "<u8", "blocks"),
          ("first_word", "<u8", "blocks"), ("places", "u1", "exceptions"),
          ("upper", "<u4", "exceptions"), ("payload", "<u4", "words"))


class Blocks(NamedTuple):
    """Packed ids; the arrays are those of a segment in the file."""

    ids: int
    smallest: np.ndarray
    bits: np.ndarray
    first_exception: np.ndarray
    first_word: np.ndarray
    places: np.ndarray
    upper: np.ndarray
    payload: np.ndarray


def pack_ids(ids: np.ndarray) -> Blocks:
    """Packs ``uint32`` ids; the last block is filled up with its last id."""
    blocks = -(-len(ids) // BLOCK)
    full = np.empty(blocks * BLOCK, np.uint32)
    full[:len(ids)] = ids
    full[len(ids):] = ids[-1] if len(ids) else 0
    full = full.reshape(blocks, BLOCK)
    smallest = full.min(axis=1) if blocks else np.zeros(0, np.uint32)
    far = full - smallest[:, None]
    nth = int(FITTING * BLOCK)
    limit = np.partition(far, nth, axis=1)[:, nth] if blocks else np.zeros(0, np.uint32)
    bits = np.ceil(np.log2(limit.astype(np.float64) + 1)).astype(np.uint8)
    over = (far.astype(np.uint64) >> bits[:, None].astype(np.uint64)).astype(np.uint32)
    block, place = np.nonzero(over)
    first_exception = np.searchsorted(block, np.arange(blocks)).astype(np.uint64)
    first_word = np.concatenate([[0], np.cumsum(bits.astype(np.uint64) * (BLOCK // 32))])
    payload = np.zeros(int(first_word[-1]), np.uint32)
    for width in np.unique(bits[bits > 0]).tolist():
        rows = np.flatnonzero(bits == width)
        low = far[rows] & np.uint32((1 << width) - 1)
        words = _pack_width(low.reshape(len(rows) * (BLOCK // 32), 32), width)
        at = first_word[rows].astype(np.int64)[:, None] + np.arange(BLOCK // 32 * width)
        payload[at] = words.reshape(len(rows), -1)
    return Blocks(len(ids), smallest, bits, first_exception, first_word[:-1].astype(np.uint64),
                  place.astype(np.uint8), over[block, place], payload)


def _pack_width(values: np.ndarray, width: int) -> np.ndarray:
    """Packs rows of 32 values into rows of ``width`` words."""
    columns = np.ascontiguousarray(values.T)
    words = np.zeros((width + 1, len(values)), np.uint32)
    for i in range(32):
        word, shift = divmod(i * width, 32)
        words[word] |= columns[i] << np.uint32(shift)
        if shift + width > 32:
            words[word + 1] |= columns[i] >> np.uint32(32 - shift)
    return words[:width].T


def _unpack_width(words: np.ndarray, width: int) -> np.ndarray:
    columns = np.ascontiguousarray(words.T)
    values = np.empty((32, len(words)), np.uint32)
    mask = np.uint32((1 << width) - 1)
    for i in range(32):
        word, shift = divmod(i * width, 32)
        value = columns[word] >> np.uint32(shift)
        if shift + width > 32:
            value = value | columns[word + 1] << np.uint32(32 - shift)
        values[i] = value & mask
    return values.T


def unpack_ids(packed: Blocks, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Ids from ``start`` to before ``stop``; only the blocks that hold them are decoded."""
    stop = packed.ids if stop is None else min(stop, packed.ids)
    if start >= stop:
        return np.zeros(0, np.uint32)
    first, last = start // BLOCK, -(-stop // BLOCK)
    bits, first_word = packed.bits[first:last], packed.first_word[first:last]
    out = np.zeros((last - first, BLOCK), np.uint32)
    for width in np.unique(bits[bits > 0]).tolist():
        rows = np.flatnonzero(bits == width)
        at = first_word[rows].astype(np.int64)[:, None] + np.arange(BLOCK // 32 * width)
        out[rows] = _unpack_width(packed.payload[at].reshape(-1, width), width).reshape(-1, BLOCK)
    ends = np.append(packed.first_exception, len(packed.places))[first:last + 1].astype(np.int64)
    block = np.repeat(np.arange(last - first), np.diff(ends))
    own = slice(ends[0], ends[-1])
    out[block, packed.places[own]] |= packed.upper[own] << bits[block].astype(np.uint32)
    out += packed.smallest[first:last, None]
    return out.reshape(-1)[start - first * BLOCK:stop - first * BLOCK]


def write_segment(out: BinaryIO, doc_ids: list[int | None], ids: list[bytes]) -> None:
    """Appends documents, given as their ids in little-endian ``uint32`` bytes."""
    packed = pack_ids(np.frombuffer(b"".join(ids), "<u4"))
    parts = packed._asdict() | {
        "doc_ids": np.array([x or 0 for x in doc_ids], "<i8"),
        "has_id": np.array([x is not None for x in doc_ids], "u1"),
        "doc_lengths": np.array([len(x) // 4 for x in ids], "<u8")}
    out.write(np.array([(_MAGIC, packed.ids, len(packed.bits), len(ids), len(packed.places),
                         len(packed.payload))], _HEADER).tobytes())
    for name, kind, _ in _PARTS:
        out.write(np.ascontiguousarray(parts[name], kind).tobytes())


def read_segments(source: BinaryIO) -> Iterator[tuple[list[int | None], np.ndarray, Blocks]]:
    """Each segment's document ids, their lengths, and the packed ids."""
    while head := source.read(_HEADER.itemsize):
        header = np.frombuffer(head, _HEADER)[0]
        if header["magic"] != _MAGIC:
            raise ValueError("not a token-id file")
        parts = {}
        for name, kind, count in _PARTS:
            parts[name] = np.frombuffer(source.read(int(header[count]) * np.dtype(kind).itemsize), kind)
        doc_ids = [x if has else None for x, has in zip(parts.pop("doc_ids").tolist(), parts.pop("has_id"))]
        yield doc_ids, parts.pop("doc_lengths").astype(np.int64), Blocks(int(header["ids"]), **parts)


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = END_ID) -> DataFrame:
    """Writes all documents' ids, in ascending ``doc_id`` order, and lists the files.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null
    text is an empty one: its end id alone. Rows without a ``doc_id`` come
    first, and rows that share one follow each other. One file per task:
    ``part`` (their order), ``path``, ``docs``, ``ids``. Files get a new name
    in each attempt, and only listed ones count, so a lost task just runs again.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        end = end_id.to_bytes(4, "little")
        part, name = TaskContext.get().partitionId(), f"{uuid.uuid4().hex}.ids"
        docs_written = ids_written = held = 0
        doc_ids: list[int | None] = []
        ids: list[bytes] = []
        with writing(folder, name) as out:
            for batch in batches:
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), text_bytes(batch.column("text"))):
                    doc_ids.append(doc_id)
                    ids.append(encoder.encode(text) + end)
                    held += len(ids[-1]) // 4
                    if held >= SEGMENT_IDS:
                        write_segment(out, doc_ids, ids)
                        docs_written, ids_written, held = docs_written + len(ids), ids_written + held, 0
                        doc_ids, ids = [], []
            if ids:
                write_segment(out, doc_ids, ids)
        yield pa.RecordBatch.from_pydict({
            "part": [part], "path": [f"{folder}/{name}"], "docs": [docs_written + len(ids)],
            "ids": [ids_written + held]})

    # The text's hash keeps rows that share an id from going to one task.
    order = ("doc_id", "tie")
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("tie"))
            .repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text")
            .mapInArrow(write, "part long, path string, docs long, ids long"))


def read_token_files(files: DataFrame) -> DataFrame:
    """Reads listed files back: per document ``doc_id, start, ids`` (the ids as bytes).

    ``start`` counts the ids of all documents before it, over all files.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("first_id").to_pylist()):
                with reading(path) as source:
                    for doc_ids, lengths, packed in read_segments(source):
                        ends = np.cumsum(lengths)
                        offsets = pa.py_buffer(np.append(0, 4 * ends).astype("<i8"))
                        ids = pa.Array.from_buffers(pa.large_binary(), len(doc_ids),
                                                    [None, offsets, pa.py_buffer(unpack_ids(packed))])
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(doc_ids, pa.int64()), pa.array(start + ends - lengths),
                             ids.cast(pa.binary())], ["doc_id", "start", "ids"])
                        start += packed.ids

    # One row per file, so the running sum is over a short list.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("first_id"))
    return (placed.repartition(files.sparkSession.sparkContext.defaultParallelism * 4, "path")
            .mapInArrow(read, "doc_id long, start long, ids binary"))


def token_files_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the ids of all documents to files, reads them back and lists each document's place."""
    folder = work_dir(spark, "token-ids")
    files = write_token_files(read_table(spark, tables_dir, "documents"), default_tokenizer(), f"{folder}/ids")
    files.write.parquet(f"{folder}/files")
    back = read_token_files(spark.read.parquet(f"{folder}/files"))
    return back.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                       F.crc32("ids").alias("ids_crc32"))
