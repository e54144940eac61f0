"""Consecutive surrogate ids without a global sort or a single-task numbering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.session import shared_root

_ROW_BITS = 33  # monotonically_increasing_id: partition index above bit 33


def with_consecutive_ids(df: DataFrame, start: int, name: str = "id") -> tuple[DataFrame, int]:
    """Number the rows ``start + 1 .. start + n`` in no particular order.

    The frame is checkpointed first: how a scan is split into partitions
    depends on the number of cores, which may change between counting rows
    and writing them, while a checkpoint's partitions stay. Then each
    partition's row count (one small row per partition) gives the partition's
    offset, and a row's id is ``start + offset + its position``. Data rows are
    never shuffled or sorted; the only broadcast is the per-partition offset
    table, whose size is bounded by the partition count. Returns the numbered
    frame and the highest id issued (``start`` when empty).
    """
    shared_root(df.sparkSession)
    mid = df.checkpoint().withColumn("_mid", F.monotonically_increasing_id())
    part = F.shiftright("_mid", _ROW_BITS)
    # One row per partition: bounded by the partition count, not the data.
    counts = sorted(tuple(r) for r in mid.groupBy(part.alias("_p")).count().collect())
    offsets, total = [], 0
    for p, c in counts:
        offsets.append((p, total))
        total += c
    spark = df.sparkSession
    offset_df = spark.createDataFrame(offsets, "_p long, _off long")
    pos = F.col("_mid") - F.shiftleft(F.col("_p"), _ROW_BITS)
    numbered = (mid.withColumn("_p", part).join(F.broadcast(offset_df), "_p")
                .withColumn(name, (F.lit(start) + F.col("_off") + pos + 1).cast("long"))
                .drop("_mid", "_p", "_off"))
    return numbered, start + total
