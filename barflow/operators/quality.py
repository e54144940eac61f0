"""Defect counts, quarantine rules and version conflicts of raw bars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.functions import any_of, epoch_micros, finite, is_whole_hour, normalize_symbol
from barflow.functions.bars import MICROS_PER_HOUR
from barflow.operators.current import keyed_bars
from barflow.operators.stats import exact_lower_median
from barflow.schemas import MEASURES

RAW_COLUMNS = ["datetime", *MEASURES, "symbol", "source", "loaded_at"]


def _is_nan(c: str) -> Column:
    return F.col(c).isNotNull() & F.isnan(c)


def _is_inf(c: str) -> Column:
    return F.abs(F.col(c)) == F.lit(float("inf"))


def blank_symbol(c: str = "symbol") -> Column:
    return F.coalesce(normalize_symbol(c) == "", F.lit(True))


def quality_report(raw: DataFrame) -> DataFrame:
    """Per source: rows and the count of each defect; a row counts in every defect it has.

    ``exact_copies`` is rows minus distinct rows (NULL equals NULL, NaN equals
    NaN). Raw is read once and grouped by all columns, which Spark
    pre-aggregates per task, so repeated loads shrink before the shuffle; each
    distinct row then counts as often as it occurs.
    """
    missing = any_of(F.col(m).isNull() | F.isnan(m) for m in MEASURES)
    infinite = any_of(F.coalesce(_is_inf(m), F.lit(False)) for m in MEASURES)
    defects = {
        "missing_datetime": F.col("datetime").isNull(),
        "off_hour": F.col("datetime").isNotNull() & ~is_whole_hour("datetime"),
        "missing_symbol": blank_symbol(),
        "missing_measure": missing,
        "infinite_measure": infinite,
        "high_below_low": ~F.isnan("high") & ~F.isnan("low") & (F.col("high") < F.col("low")),
        "negative_volume": F.col("volume") < 0,
    }
    return (raw.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .groupBy("source").agg(
                F.sum("copies").alias("rows"),
                *[F.sum(F.when(found, F.col("copies")).otherwise(0)).alias(name)
                  for name, found in defects.items()],
                F.sum(F.col("copies") - 1).alias("exact_copies")))


def quarantine_reason(raw: DataFrame) -> DataFrame:
    """All raw columns plus ``reason``: the first rule a row breaks, NULL when usable.

    Rules in order: no_datetime, off_hour, no_symbol, bad_price (open, high,
    low or close not a finite number above 0), bad_volume (not finite or
    below 0), inconsistent (high below low, or open/close outside low..high).
    """
    bad_price = any_of(~F.coalesce(finite(m) & (F.col(m) > 0), F.lit(False))
                       for m in ("open", "high", "low", "close"))
    bad_volume = ~F.coalesce(finite("volume") & (F.col("volume") >= 0), F.lit(False))
    lo, hi = F.col("low"), F.col("high")
    inconsistent = ((hi < lo) | (F.col("open") < lo) | (F.col("open") > hi)
                    | (F.col("close") < lo) | (F.col("close") > hi))
    reason = (F.when(F.col("datetime").isNull(), "no_datetime")
              .when(~is_whole_hour("datetime"), "off_hour")
              .when(blank_symbol(), "no_symbol")
              .when(bad_price, "bad_price")
              .when(bad_volume, "bad_volume")
              .when(inconsistent, "inconsistent"))
    return raw.select(*RAW_COLUMNS, reason.alias("reason"))


def conflicting_bars(raw: DataFrame) -> DataFrame:
    """Bars delivered with two or more different (open, high, low, close, volume) tuples.

    Two aggregations: versions per key first (collapsing repeated loads of
    the same version per task), then versions and rows per key.
    """
    keyed = raw.filter(F.col("datetime").isNotNull() & ~blank_symbol()).withColumn(
        "symbol", normalize_symbol("symbol"))
    num_close = F.when(F.col("close").isNotNull() & ~F.isnan("close"), F.col("close"))
    versions = (keyed.groupBy("source", "symbol", "datetime", *MEASURES)
                .agg(F.count(F.lit(1)).alias("rows"),
                     F.min(num_close).alias("min_close"), F.max(num_close).alias("max_close")))
    return (versions.groupBy("source", "symbol", "datetime")
            .agg(F.count(F.lit(1)).alias("versions"), F.sum("rows").alias("rows"),
                 F.min("min_close").alias("min_close"), F.max("max_close").alias("max_close"))
            .filter(F.col("versions") >= 2))


def late_arrivals(raw: DataFrame, late_hours: float = 48.0) -> DataFrame:
    """Per source: bars, late bars (over ``late_hours``), maximum and lower-median lateness.

    Lateness is loaded_at minus the end of the bar's hour (the bar time read
    as UTC), in hours. Raw is read once, into the number of bars of each
    lateness; the exact median comes from counting passes over those (see
    :func:`barflow.operators.stats.exact_lower_median`), never from gathering a
    source's rows in one task.
    """
    lateness_us = (F.unix_micros("loaded_at") - epoch_micros("datetime") - F.lit(MICROS_PER_HOUR))
    b = (raw.filter(F.col("datetime").isNotNull()).groupBy("source", lateness_us.alias("us"))
         .agg(F.count(F.lit(1)).alias("bars")).checkpoint())
    late = F.col("us") > F.lit(int(late_hours * MICROS_PER_HOUR))
    stats = b.groupBy("source").agg(
        F.sum("bars").alias("bars"),
        F.sum(F.when(late, F.col("bars")).otherwise(0)).alias("late_bars"),
        (F.max("us") / F.lit(MICROS_PER_HOUR)).alias("max_lateness_hours"))
    med = exact_lower_median(b, ["source"], "us", widths=(MICROS_PER_HOUR, 1_000_000, 1), weight="bars")
    return (stats.join(med, "source")
            .select("source", "bars", "late_bars", "max_lateness_hours",
                    (F.col("median") / F.lit(MICROS_PER_HOUR)).alias("median_lateness_hours")))


def symbol_variants(raw: DataFrame) -> DataFrame:
    """Each stored ticker text, its normalized form, rows and distinct sources."""
    return (raw.filter(F.col("symbol").isNotNull())
            .groupBy(F.col("symbol").alias("variant"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("source").alias("sources"))
            .select("variant", normalize_symbol("variant").alias("normalized"), "rows", "sources"))


__all__ = ["conflicting_bars", "keyed_bars", "late_arrivals", "quality_report",
           "quarantine_reason", "symbol_variants"]
