"""Median-based scores that ignore a few wild values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SERIES = ("source", "symbol")


def outlier_flags(returns: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Returns whose distance from the series median exceeds ``threshold`` median deviations.

    Both medians are exact (the mean of the two middle values for an even
    count) and computed as window aggregates over one series; a series holds
    one return per hour at most, so a partition is bounded by its time span.
    Output: ``source, symbol, datetime, log_return, score``.
    """
    w = Window.partitionBy(*SERIES)
    with_m = returns.withColumn("_m", F.median("log_return").over(w))
    dev = F.abs(F.col("log_return") - F.col("_m"))
    with_mad = with_m.withColumn("_dev", dev).withColumn("_mad", F.median("_dev").over(w))
    return (with_mad.filter((F.col("_mad") > 0) & (F.col("_dev") > threshold * F.col("_mad")))
            .select(*SERIES, "datetime", "log_return",
                    (F.col("_dev") / F.col("_mad")).alias("score")))
