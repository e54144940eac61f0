"""Streams of raw bars: current-bar upserts, price alerts and watermarked daily bars."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barflow.functions.bars import hours_after
from barflow.operators.current import keyed_bars
from barflow.operators.resample import daily_ohlcv
from barflow.operators.returns import hourly_log_returns
from barflow.operators.stats import exclusive_running_max
from barflow.plans.raw import current_table, upsert_current, with_month
from barflow.schemas import MEASURES, RAW_BARS
from barflow.sinks import KeyedTable, LoadedTable
from barflow.streaming.common import arrivals, batch_tag, drain

ALERTS = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("datetime", T.TimestampNTZType()),
    T.StructField("log_return", T.DoubleType()),
    T.StructField("month", T.DateType()),
])


def upsert_stream(spark: SparkSession, source: str, name: str, folder: str,
                  files_per_batch: int | None = None) -> KeyedTable:
    """Keeps the current version of every bar in ``<name>_current`` while raw rows arrive.

    Each micro-batch rewrites only the months it touches. Merging a batch
    twice changes nothing, so one that was stopped is simply merged again.
    """
    table = current_table(spark, f"{name}_current", f"{folder}/current")

    def process(batch: DataFrame, batch_id: int) -> None:
        upsert_current(table, batch)

    drain(arrivals(spark, source, RAW_BARS, files_per_batch), process, f"{folder}/progress")
    return table


def _months_on(month: str, months: int) -> str:
    """The first day of the month so many months later, as text."""
    count = int(month[:4]) * 12 + int(month[5:7]) - 1 + months
    return f"{count // 12:04d}-{count % 12 + 1:02d}-01"


def price_alert_stream(spark: SparkSession, source: str, name: str, folder: str, threshold: float = 0.05,
                       files_per_batch: int | None = None) -> KeyedTable:
    """Alerts on hourly log returns above ``threshold`` in size, kept correct as versions change.

    After each micro-batch is merged into the current bars, alerts are
    computed anew for the months it touched and the month after each, whose
    first return depends on the last bar before. An alert whose bar was
    replaced by a version with a small return disappears; a new large one
    appears. Only these months' bars are read.
    """
    current = current_table(spark, f"{name}_current", f"{folder}/current")
    alerts = KeyedTable(spark, f"{name}_alerts", f"{folder}/alerts", ALERTS, part="month")

    def process(batch: DataFrame, batch_id: int) -> None:
        touched = upsert_current(current, batch)
        months = sorted({_months_on(month, on) for month in touched for on in (0, 1)})
        bars = current.read_parts(sorted({_months_on(month, on) for month in touched for on in (-1, 0, 1)}))
        fresh = with_month(hourly_log_returns(bars).where(F.abs("log_return") > threshold))
        alerts.replace_parts(fresh.where(F.col("month").cast("string").isin(months)), months)

    drain(arrivals(spark, source, RAW_BARS, files_per_batch), process, f"{folder}/progress")
    return alerts


# -- watermarked daily bars ---------------------------------------------------

FIRST_SEEN = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("datetime", T.TimestampNTZType()),
    *[T.StructField(m, T.DoubleType()) for m in MEASURES],
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("month", T.DateType()),
])

# The latest bar time of some loads.
LOAD_MAXIMA = T.StructType([
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("max_datetime", T.TimestampNTZType()),
])

COUNTS = T.StructType([
    T.StructField("load_date", T.DateType()),
    T.StructField("kept_rows", T.LongType()),
    T.StructField("late_rows", T.LongType()),
])

DAILY = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("day", T.DateType()),
    *[T.StructField(m, T.DoubleType()) for m in MEASURES],
    T.StructField("bars", T.IntegerType()),
])


def earliest_version(rows: DataFrame) -> DataFrame:
    """One row per bar key: the first loaded version (ties: greatest close, volume, ...)."""
    first = F.max(F.struct((-F.unix_micros("loaded_at")).alias("neg_t"),
                           "close", "volume", "open", "high", "low",
                           F.col("loaded_at").alias("at")))
    return (rows.groupBy("source", "symbol", "datetime").agg(first.alias("w"))
            .select("source", "symbol", "datetime", *[F.col(f"w.{m}").alias(m) for m in MEASURES],
                    F.col("w.at").alias("loaded_at"),
                    F.trunc(F.to_date("datetime"), "MM").alias("month")))


def row_watermarks(rows: DataFrame, state: DataFrame, delay_hours: int) -> DataFrame:
    """Each row's watermark: the latest bar time among rows loaded strictly earlier, minus delay.

    ``state`` summarizes everything seen before this batch in at most two
    rows of ``loaded_at, max_datetime`` (see :func:`compact_state`). The
    batch is reduced to one row per load time and the running maximum over
    load times is a distributed prefix scan, so no task holds a whole batch.
    """
    per_load = rows.groupBy("loaded_at").agg(F.max("datetime").alias("max_datetime"))
    loads = state.unionByName(per_load).groupBy("loaded_at").agg(
        F.max("max_datetime").alias("max_datetime"))
    marks = exclusive_running_max(loads, "loaded_at", "max_datetime").select(
        "loaded_at", hours_after(F.col("prior_max"), -delay_hours).alias("watermark"))
    return rows.join(marks, "loaded_at", "left")


def compact_state(state: DataFrame, rows: DataFrame) -> DataFrame:
    """At most two rows summarizing all loads so far, for the next batch's watermarks.

    With ``last`` the latest load time seen: one row at ``last`` holding the
    latest bar time loaded exactly then, and one row one microsecond earlier
    holding the latest bar time loaded before ``last``. Later batches load at
    ``last`` or after, so this answers every "loaded strictly earlier" question.
    Both values come from one aggregation returning a single row.
    """
    loads = state.unionByName(rows.select("loaded_at", F.col("datetime").alias("max_datetime")))
    us = F.unix_micros("loaded_at")
    last = loads.agg(F.max(us)).first()[0]
    spark = loads.sparkSession
    if last is None:
        return spark.createDataFrame([], LOAD_MAXIMA)
    at_last = us == F.lit(last)
    summary = loads.agg(F.max(F.when(at_last, F.col("max_datetime"))).alias("m_last"),
                        F.max(F.when(~at_last, F.col("max_datetime"))).alias("m_before"))
    return (summary.select(F.timestamp_micros(F.lit(last)).alias("loaded_at"),
                           F.col("m_last").alias("max_datetime"))
            .unionByName(summary.select(F.timestamp_micros(F.lit(last - 1)).alias("loaded_at"),
                                        F.col("m_before").alias("max_datetime")))
            .filter(F.col("max_datetime").isNotNull()))


def _closing_mark(state: DataFrame, delay_hours: int) -> str | None:
    """The bar time before which no more rows can count, as text, or None.

    More rows of the latest load may come, and their watermark comes from the loads before it.
    """
    before = state.orderBy("loaded_at").collect()[:-1]
    return before and str(before[-1]["max_datetime"] - timedelta(hours=delay_hours)) or None


class WatermarkedDays:
    """The tables behind a stream of daily bars: bars by first version, counts, closed days and progress."""

    def __init__(self, spark: SparkSession, name: str, folder: str, delay_hours: int = 48) -> None:
        self.delay_hours = delay_hours
        self.first = KeyedTable(spark, f"{name}_first_seen", f"{folder}/first_seen", FIRST_SEEN, part="month")
        self.counts, self.daily, self._loads = [
            LoadedTable(spark, f"{name}_{kind}", f"{folder}/{kind}", schema)
            for kind, schema in (("counts", COUNTS), ("daily", DAILY), ("loads", LOAD_MAXIMA))]

    def add(self, batch: DataFrame, tag: str) -> None:
        """Takes a batch of raw rows. One that was stopped halfway can be added again."""
        if tag in self._loads.loads():
            return
        keyed = keyed_bars(batch).checkpoint()
        state = compact_state(self._loads.read(), keyed.limit(0)).checkpoint()
        late = F.coalesce(F.col("datetime") < F.col("watermark"), F.lit(False))
        marked = row_watermarks(keyed, state, self.delay_hours).withColumn("late", late).checkpoint()
        self.first.upsert(with_month(marked.where("NOT late")), earliest_version)
        # A row counts for the UTC date of its load.
        day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros("loaded_at") / 86_400_000_000).cast("int"))
        self.counts.append(marked.groupBy(day.alias("load_date")).agg(
            F.count("*").alias("kept_rows"), F.count_if("late").alias("late_rows")), tag)
        after = compact_state(state, keyed).checkpoint()
        self._emit(_closing_mark(state, self.delay_hours), _closing_mark(after, self.delay_hours), tag)
        self._loads.append(after, tag)

    def finish(self) -> None:
        """Emits the days that are still open, as no more rows will come."""
        state = compact_state(self._loads.read(), self.first.read().limit(0))
        self._emit(_closing_mark(state, self.delay_hours), None, "end-of-input")

    def _emit(self, done: str | None, upto: str | None, load: str) -> None:
        """Appends the days that end after ``done`` and not after ``upto``; reads only their months."""
        if upto is None and load != "end-of-input":
            return
        months = [month for month in self.first.parts()
                  if (done is None or month >= done[:8] + "01") and (upto is None or month <= upto)]
        end = F.date_add(F.to_date("datetime"), 1).cast("timestamp_ntz")
        bars = self.first.read_parts(months)
        bars = bars.where(end > F.lit(done).cast("timestamp_ntz")) if done else bars
        bars = bars.where(end <= F.lit(upto).cast("timestamp_ntz")) if upto else bars
        self.daily.append(daily_ohlcv(bars), load)


def daily_bars_stream(spark: SparkSession, source: str, name: str, folder: str, delay_hours: int = 48,
                      files_per_batch: int | None = None, end_of_input: bool = False) -> WatermarkedDays:
    """Daily bars from the raw stream, each day closed behind a watermark of ``delay_hours``.

    A row is late, and dropped, when its bar time is before its watermark
    (the latest bar time among rows loaded strictly earlier, minus the delay).
    The first loaded version of each bar counts. A day is emitted to
    ``<name>_daily`` once no row can count for it any more. A stream cannot
    know that its input has ended; ``end_of_input`` says so and emits the days
    still open. ``<name>_counts`` has rows and late rows by load date, which
    add up over batches. Files must arrive in order of their load times; one
    load time may span several.
    """
    days = WatermarkedDays(spark, name, folder, delay_hours)

    def process(batch: DataFrame, batch_id: int) -> None:
        days.add(batch, batch_tag(spark, batch_id))

    drain(arrivals(spark, source, RAW_BARS, files_per_batch), process, f"{folder}/progress")
    if end_of_input:
        days.finish()
    return days


def late_counts(days: WatermarkedDays) -> DataFrame:
    """``load_date, kept_rows, late_rows``: what each day's load brought, and lost to the watermark."""
    return days.counts.read().groupBy("load_date").agg(
        F.sum("kept_rows").alias("kept_rows"), F.sum("late_rows").alias("late_rows"))
