"""Resampling current hourly bars into daily and monthly bars and profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.functions import finite


def ohlcv_of(period: Column, bars: DataFrame, keys: tuple[str, ...] = ("source", "symbol"),
             name: str = "day") -> DataFrame:
    """Aggregate bars into one OHLCV bar per ``keys`` and ``period``.

    Open is the open of the earliest bar whose open is finite, close the close
    of the latest bar whose close is finite, high/low the extreme finite
    values, volume the sum of finite volumes (0 when none), bars the count.
    NaN, NULL and infinite inputs are skipped. A single aggregation with a
    map-side partial step.
    """
    def only_finite(c: str) -> Column:
        return F.when(finite(c), F.col(c))

    return (bars.withColumn(name, period)
            .groupBy(*keys, name)
            .agg(F.min_by("open", F.when(finite("open"), F.col("datetime"))).alias("open"),
                 F.max(only_finite("high")).alias("high"),
                 F.min(only_finite("low")).alias("low"),
                 F.max_by("close", F.when(finite("close"), F.col("datetime"))).alias("close"),
                 F.coalesce(F.sum(only_finite("volume")), F.lit(0.0)).alias("volume"),
                 F.count(F.lit(1)).cast("int").alias("bars")))


def daily_ohlcv(current: DataFrame) -> DataFrame:
    """Daily bars per (source, symbol) by calendar day of the bar time."""
    return ohlcv_of(F.to_date("datetime"), current, name="day")


def monthly_summary(current: DataFrame) -> DataFrame:
    """Monthly bars per (source, symbol); month is the first day of the month."""
    return ohlcv_of(F.trunc(F.to_date("datetime"), "MM"), current, name="month")


def daily_vwap(current: DataFrame) -> DataFrame:
    """Daily volume-weighted average typical price per symbol across sources."""
    kept = current.filter(finite("high") & finite("low") & finite("close")
                          & finite("volume") & (F.col("volume") >= 0))
    tp = (F.col("high") + F.col("low") + F.col("close")) / 3
    return (kept.groupBy("symbol", F.to_date("datetime").alias("day"))
            .agg(F.sum("volume").alias("volume"),
                 F.sum(tp * F.col("volume")).alias("_pv"),
                 F.count_distinct("source").cast("int").alias("sources"))
            .select("symbol", "day", "volume",
                    F.when(F.col("volume") != 0, F.col("_pv") / F.col("volume")).alias("vwap"),
                    "sources"))


def volume_profile_by_hour(current: DataFrame) -> DataFrame:
    """Mean volume by hour of day (0-23) per symbol across sources."""
    kept = current.filter(finite("volume") & (F.col("volume") >= 0))
    return (kept.groupBy("symbol", F.hour("datetime").alias("hour_of_day"))
            .agg(F.count(F.lit(1)).alias("bars"), F.avg("volume").alias("mean_volume")))
