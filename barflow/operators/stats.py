"""Exact order statistics computed by counting, without gathering a group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def exact_lower_median(df: DataFrame, keys: list[str], value: str,
                       widths: tuple[int, ...], weight: str | None = None) -> DataFrame:
    """Exact lower median (the value at rank ceil(n/2)) of an integer column per group.

    Each pass counts rows per (group, bucket of the current width) among the
    rows still in play, finds the bucket holding the target rank with a
    running sum over those (few) bucket counts, and narrows to it. The last
    width must be 1, at which point the bucket is the value itself. Every pass
    is a map-side-combined aggregation, so no group, however large, is held
    by one task; only bucket counts are shuffled. A row stands for as many
    as its column ``weight`` says, or for one.
    """
    if widths[-1] != 1:
        raise ValueError("the last bucket width must be 1")
    times = F.col(weight) if weight else F.lit(1)
    target = (df.groupBy(*keys).agg(F.sum(times).alias("_n"))
              .select(*keys, F.ceil(F.col("_n") / 2).cast("long").alias("_rank")))
    rows = df.select(*keys, F.col(value).cast("long").alias("_v"), times.alias("_times"))
    lo = target.select(*keys, F.lit(None).cast("long").alias("_lo"),
                       F.lit(None).cast("long").alias("_hi"), "_rank")
    for width in widths:
        inside = (rows.join(lo, keys)
                  .filter(F.col("_lo").isNull()
                          | ((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")))))
        bucket = ((F.col("_v") - F.pmod(F.col("_v"), F.lit(width))) / F.lit(width)).cast("long")
        buckets = (inside.groupBy(*keys, bucket.alias("_b"))
                   .agg(F.sum("_times").alias("_c")))
        w = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
        cum = buckets.join(lo.select(*keys, "_rank"), keys).withColumn("_cum", F.sum("_c").over(w))
        chosen = (cum.filter(F.col("_cum") >= F.col("_rank"))
                  .groupBy(*keys).agg(F.min_by(F.struct("_b", "_c", "_cum"), "_b").alias("s"),
                                      F.first("_rank").alias("_r")))
        lo = chosen.select(*keys, (F.col("s._b") * width).cast("long").alias("_lo"),
                           (F.col("s._b") * width + width - 1).cast("long").alias("_hi"),
                           (F.col("_r") - (F.col("s._cum") - F.col("s._c"))).alias("_rank"))
        lo = lo.checkpoint()
    return lo.select(*keys, F.col("_lo").alias("median"))


def exclusive_running_max(df: DataFrame, order_col: str, value_col: str,
                          ranges: int | None = None) -> DataFrame:
    """Add ``prior_max``: the largest ``value_col`` among rows with a smaller ``order_col``.

    ``order_col`` must be unique per row. A distributed prefix scan: rows are
    range-partitioned by ``order_col`` into ``ranges`` ordered ranges; each
    range's maximum (one row per range) gives, by a running maximum over the
    ranges, what precedes the range, and a window inside each range adds the
    part before the row. No task holds more than one range.
    """
    spark = df.sparkSession
    n = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, order_col)
              .withColumn("_range", F.spark_partition_id())).checkpoint()
    per_range = ranged.groupBy("_range").agg(F.max(value_col).alias("_range_max"))
    # One row per range: bounded by the range count.
    before = per_range.select(
        "_range", F.max("_range_max").over(
            Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_before"))
    inside = Window.partitionBy("_range").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, -1)
    return (ranged.withColumn("_inside", F.max(value_col).over(inside))
            .join(F.broadcast(before), "_range")
            .withColumn("prior_max", F.greatest("_before", "_inside"))
            .drop("_range", "_before", "_inside"))
