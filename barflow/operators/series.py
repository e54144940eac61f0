"""Per-series shape: gaps, coverage, a gap-filled grid, drawdown and bands.

Windows here are partitioned by series (source, symbol). After current-bar
merging a series holds at most one row per hour of its span, so a window
partition is bounded by elapsed time, not by the size of the raw table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barflow.functions import epoch_hours, epoch_micros, finite, positive_finite
from barflow.functions.bars import hours_after

SERIES = ("source", "symbol")


def _by_time() -> Window:
    return Window.partitionBy(*SERIES).orderBy("datetime")


def hourly_gaps(current: DataFrame) -> DataFrame:
    """Runs of missing hours between consecutive current bars of each series."""
    h = epoch_hours("datetime")
    nxt = F.lead("datetime").over(_by_time())
    return (current.select(*SERIES, "datetime", nxt.alias("next_dt"))
            .filter(F.col("next_dt").isNotNull())
            .withColumn("missing_hours", epoch_hours("next_dt") - h - 1)
            .filter(F.col("missing_hours") > 0)
            .select(*SERIES, hours_after("datetime", 1).alias("gap_start"),
                    hours_after("next_dt", -1).alias("gap_end"),
                    F.col("missing_hours").cast("long")))


def coverage(current: DataFrame) -> DataFrame:
    """First and last bar, bar count, expected hours and their ratio per series."""
    agg = current.groupBy(*SERIES).agg(F.min("datetime").alias("first_bar"),
                                       F.max("datetime").alias("last_bar"),
                                       F.count(F.lit(1)).alias("bars"))
    expected = (epoch_hours("last_bar") - epoch_hours("first_bar") + 1).cast("long")
    return agg.select(*SERIES, "first_bar", "last_bar", "bars", expected.alias("expected"),
                      (F.col("bars") / expected).alias("coverage"))


def gap_filled_grid(current: DataFrame) -> DataFrame:
    """Every hour from a series' first to last bar with a finite close, forward-filled.

    Each kept bar emits itself and the missing hours up to the next kept bar,
    carrying its close; no join against a calendar is needed.
    """
    kept = current.filter(finite("close")).select(*SERIES, "datetime", "close")
    nxt = F.lead("datetime").over(_by_time())
    spans = kept.withColumn("until", F.coalesce(hours_after(nxt, -1), F.col("datetime")))
    hours = F.explode(F.sequence(F.lit(0), (epoch_hours("until") - epoch_hours("datetime"))
                                 .cast("int")))
    return (spans.select(*SERIES, "datetime", "close", hours.alias("k"))
            .select(*SERIES, hours_after("datetime", F.col("k")).alias("datetime"), "close",
                    (F.col("k") > 0).alias("filled")))


def max_drawdown(current: DataFrame) -> DataFrame:
    """Largest fall of close below its running peak per series, with peak and trough times.

    One window pass keeps, for each bar, the running peak and the earliest
    time it was reached (max of ``(close, -time)``); one aggregation in the
    same partitioning then picks the deepest drawdown, earliest on ties.
    """
    kept = current.filter(positive_finite("close")).select(*SERIES, "datetime", "close")
    running = Window.partitionBy(*SERIES).orderBy("datetime").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    t = epoch_micros("datetime")
    peak = F.max(F.struct(F.col("close").alias("c"), (-t).alias("neg_t"),
                          F.col("datetime").alias("at"))).over(running)
    b = kept.withColumn("pk", peak).withColumn("dd", 1 - F.col("close") / F.col("pk.c"))
    deepest = F.min_by(F.struct(F.col("datetime").alias("trough"),
                                F.col("pk.at").alias("peak")),
                       F.struct(-F.col("dd"), F.col("datetime")))
    return (b.groupBy(*SERIES)
            .agg(F.count(F.lit(1)).alias("bars"), F.max("dd").alias("max_drawdown"),
                 deepest.alias("d"))
            .select(*SERIES, "bars", "max_drawdown", F.col("d.peak").alias("peak_time"),
                    F.col("d.trough").alias("trough_time")))


def bollinger_bands(current: DataFrame, bars: int = 20, width: float = 2.0) -> DataFrame:
    """Mean and population sd of the last ``bars`` finite closes, from the ``bars``-th on."""
    kept = current.filter(finite("close")).select(*SERIES, "datetime", "close")
    w = _by_time().rowsBetween(-(bars - 1), 0)
    b = kept.select(*SERIES, "datetime", F.row_number().over(_by_time()).alias("k"),
                    F.avg("close").over(w).alias("middle"),
                    F.stddev_pop("close").over(w).alias("sd"))
    return (b.filter(F.col("k") >= bars)
            .select(*SERIES, "datetime", "middle",
                    (F.col("middle") + width * F.col("sd")).alias("upper"),
                    (F.col("middle") - width * F.col("sd")).alias("lower")))
