"""Counting documents and tokens in flat token files that have no index.

A flat file holds token ids of equal width, one after the other, and ends
each document with a separator id. Tasks search blocks of the files, so a
single long file is read by many tasks. A document that crosses a block's
edge is put together by a running scan over one small row per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow.llm.files import file_size, reading

#: Ids that a task searches at once.
BLOCK_IDS = 4_000_000


def file_blocks(files: DataFrame, id_bytes: int, block_ids: int = BLOCK_IDS) -> DataFrame:
    """``path, block, first`` for every block of the files in column ``path``.

    An empty file has no block. A size that isn't a multiple of the id width is an error.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                ids, rest = divmod(file_size(path), id_bytes)
                if rest:
                    raise ValueError(f"{path} ends within an id of {id_bytes} bytes")
                first = pa.array(range(0, ids, block_ids), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path] * len(first), pa.string()), pa.array(range(len(first)), pa.int64()), first],
                    ["path", "block", "first"])

    return files.select("path").where("path IS NOT NULL").distinct().mapInArrow(
        cut, "path string, block long, first long")


def document_lengths(files: DataFrame, end_id: int, id_bytes: int = 2,
                     block_ids: int = BLOCK_IDS) -> DataFrame:
    """Every document in the flat files: ``path, document, start, n_tokens``.

    ``document`` counts from 0 within a file, ``start`` is the place of its
    first id there, and ``n_tokens`` counts its ids without the separator.
    Ids after the last separator are a document too (``closed`` is false), as
    a writer that was cut short leaves them. Files listed twice count once.
    """
    kind = f"<u{id_bytes}"

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with reading(row["path"]) as source:
                    source.seek(row["first"] * id_bytes)
                    ids = np.frombuffer(source.read(block_ids * id_bytes), kind)
                stops = np.flatnonzero(ids == end_id) + row["first"]
                # Where the first document starts is for an earlier block to say.
                starts = pa.array([None] * min(1, len(stops)) + (stops[:-1] + 1).tolist(), pa.int64())
                documents = pa.StructArray.from_arrays([starts, pa.array(stops, pa.int64())], ["start", "stop"])
                whole = pa.ListArray.from_arrays(pa.array([0, len(stops)], pa.int32()), documents)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["path"]]), pa.array([row["block"]]),
                     pa.array([row["first"] + len(ids)]), whole], ["path", "block", "stop", "documents"])

    blocks = file_blocks(files, id_bytes, block_ids)
    tasks = files.sparkSession.sparkContext.defaultParallelism * 4
    found = (blocks.repartition(tasks, "path", "block")
             .mapInArrow(search, "path string, block long, stop long, "
                                 "documents array<struct<start: long, stop: long>>"))
    return stitched(found.checkpoint())


def stitched(found: DataFrame) -> DataFrame:
    """Documents from the separators found in each block, joined across the blocks' edges."""
    in_file = Window.partitionBy("path").orderBy("block")
    before = in_file.rowsBetween(Window.unboundedPreceding, -1)
    # The scan moves a few numbers per block; the documents stay with theirs.
    edges = (found.select("path", "block", "stop", F.size("documents").alias("closed"),
                          (F.try_element_at("documents", F.lit(-1))["stop"] + 1).alias("next_start"))
             .select("path", "block", "stop", "closed", "next_start",
                     F.coalesce(F.last("next_start", ignorenulls=True).over(before), F.lit(0)).alias("open_since"),
                     F.coalesce(F.sum("closed").over(before), F.lit(0)).alias("documents_before"),
                     F.lead("block").over(in_file).isNull().alias("is_last")))
    start = F.coalesce("item.start", "open_since")
    closed = (found.select("path", "block", F.posexplode("documents").alias("at", "item"))
              # Spark can't tell how many documents a block holds, and might send these to every task instead.
              .join(F.broadcast(edges.select("path", "block", "open_since", "documents_before")), ["path", "block"])
              .select("path", (F.col("documents_before") + F.col("at")).alias("document"), start.alias("start"),
                      (F.col("item.stop") - start).alias("n_tokens"), F.lit(True).alias("closed")))
    open_start = F.coalesce("next_start", "open_since")
    cut_short = (edges.where("is_last").where(open_start < F.col("stop"))
                 .select("path", (F.col("documents_before") + F.col("closed")).alias("document"),
                         open_start.alias("start"), (F.col("stop") - open_start).alias("n_tokens"),
                         F.lit(False).alias("closed")))
    return closed.unionByName(cut_short)
