"""Packing tokenized documents into training sequences of several context sizes.

Documents are routed to a tier by length: the largest context size that they
fill at least in part. Each tier is packed on its own, from long to short;
the gap that a document leaves in its window is filled with whole documents
of shorter tiers, and only what no whole document fits is filled by cutting
one. So every window is full and no token is padding.

A Spark task packs its own documents a batch at a time and keeps no state
between batches, so memory is bounded by a batch, no row is shuffled, and a
lost task gives the same sequences when it runs again.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm.tokens import default_tokenizer, text_bytes, text_encoder
from barflow.llm.words import some_at_a_time
from barflow.sources.tables import read_table

#: Context sizes, each a power of two, from long to short.
TIERS = (2048, 1024, 512, 256)
#: Sequences that one optimiser step reads together.
STEP_SEQUENCES = 64
END_ID = 1

PIECE_SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
                "sequence_id long, offset long, context long, step_group long")


@dataclass
class Sequence:
    """One window: pieces as (document, start, length), and what is still free."""

    context: int
    free: int
    pieces: list[tuple[int, int, int]] = field(default_factory=list)

    def add(self, doc: int, start: int, length: int) -> None:
        self.pieces.append((doc, start, length))
        self.free -= length


class _Pool:
    """Remaining document parts, kept sorted by length for best-fit look-ups."""

    def __init__(self) -> None:
        self.parts: list[tuple[int, int, int]] = []  # (length, document, start)

    def put(self, length: int, doc: int, start: int) -> None:
        if length:
            insort(self.parts, (length, doc, start))

    def fitting(self, room: int) -> tuple[int, int, int] | None:
        """Takes out the longest part of at most ``room`` tokens."""
        at = bisect_right(self.parts, (room, float("inf"), 0))
        return self.parts.pop(at - 1) if at else None

    def shortest(self) -> tuple[int, int, int]:
        return self.parts.pop(0)


def pack(lengths: list[int], tiers: tuple[int, ...] = TIERS) -> list[Sequence]:
    """Windows that hold every token of the documents once, all of them full.

    The tokens left at the end, fewer than the longest tier, go into a few
    windows whose sizes are powers of two. Empty documents get none.
    """
    pools = {tier: _Pool() for tier in tiers}
    done: list[Sequence] = []

    def route(length: int, doc: int, start: int) -> None:
        """To the tier whose window it fills by more than half, or the shortest one."""
        tier = next((t for t in tiers if length > t // 2), tiers[-1])
        pools[tier].put(length, doc, start)

    for doc, length in enumerate(lengths):
        whole = length - length % tiers[0]
        for start in range(0, whole, tiers[0]):
            done.append(Sequence(tiers[0], 0, [(doc, start, tiers[0])]))
        route(length - whole, doc, whole)
    left = sum(length for pool in pools.values() for length, _, _ in pool.parts)

    def fill(window: Sequence) -> None:
        nonlocal left
        left -= window.free
        while window.free:
            part = next((p for t in tiers if (p := pools[t].fitting(window.free))), None)
            if part is None:  # every part is too long: cut the shortest
                length, doc, start = next(pools[t] for t in reversed(tiers)
                                          if pools[t].parts).shortest()
                route(length - window.free, doc, start + window.free)
                part = (window.free, doc, start)
            length, doc, start = part
            window.add(doc, start, length)
        done.append(window)

    for tier in tiers:
        while pools[tier].parts and left >= tier:
            window = Sequence(tier, tier)
            length, doc, start = pools[tier].parts.pop()
            taken = min(length, tier)
            window.add(doc, start, taken)
            left -= taken
            route(length - taken, doc, start + taken)
            fill(window)
    while left:
        size = 1 << (left.bit_length() - 1)
        fill(Sequence(size, size))
    return done


def step_groups(windows: list[Sequence], per_step: int = STEP_SEQUENCES) -> list[int]:
    """A group for each window, so that the groups' token counts are nearly equal.

    Windows are dealt from long to short, forwards and backwards in turn.
    """
    groups = max(1, -(-len(windows) // per_step))
    out = [0] * len(windows)
    for place, window in enumerate(sorted(range(len(windows)), key=lambda i: -windows[i].context)):
        turn, at = divmod(place, groups)
        out[window] = at if turn % 2 == 0 else groups - 1 - at
    return out


def pack_documents(docs: DataFrame, tokenizer: str, tiers: tuple[int, ...] = TIERS,
                   end_id: int = END_ID) -> DataFrame:
    """Pieces of packed documents, one row each, with their token ids.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null
    text is an empty one and is packed as its end id alone. Rows that share a
    ``doc_id``, or have none, are packed as documents of their own. Ids are
    little-endian ``uint32``. ``sequence_id`` and ``step_group`` are unique
    across tasks; ``offset`` is a piece's place in its sequence.
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        end = end_id.to_bytes(4, "little")
        task = TaskContext.get().partitionId() << 40
        sequence = group = 0
        for batch in batches:
            doc_ids = batch.column("doc_id").to_pylist()
            ids = [encoder.encode(text) + end for part in some_at_a_time([batch])
                   for text in text_bytes(part.column("text"))]
            lengths = [len(x) // 4 for x in ids]
            windows = pack(lengths, tiers)
            groups = step_groups(windows)
            rows = []
            for number, window in enumerate(windows):
                offset = 0
                for doc, start, length in window.pieces:
                    rows.append((doc_ids[doc], start, length, ids[doc][4 * start:4 * (start + length)],
                                 lengths[doc], task + sequence + number, offset,
                                 window.context, task + group + groups[number]))
                    offset += length
            sequence += len(windows)
            group += max(groups, default=-1) + 1
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, pa.binary() if name == "ids" else pa.int64())
                     for name, column in zip(_PIECE_COLUMNS, zip(*rows))], _PIECE_COLUMNS)

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(pack_batches, PIECE_SCHEMA))


_PIECE_COLUMNS = [part.split()[0] for part in PIECE_SCHEMA.split(", ")]


def packed_documents_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packs all documents and lists where each piece lies, with a checksum of its ids."""
    pieces = pack_documents(read_table(spark, tables_dir, "documents"), default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset", "context", "step_group")
