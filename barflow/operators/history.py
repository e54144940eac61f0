"""Bars as they were known at past moments, and bars without a name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barflow.functions import is_whole_hour, positive_finite
from barflow.functions.bars import hours_after
from barflow.operators.current import WINNER_ORDER, current_bars, keyed_bars
from barflow.operators.quality import RAW_COLUMNS, blank_symbol
from barflow.schemas import MEASURES

KEY = ("source", "symbol", "datetime")


def version_history(raw: DataFrame) -> DataFrame:
    """Every version of each bar with the time it was valid: ``valid_from`` to before ``valid_to``.

    A bar's loads are taken in order of ``loaded_at``; of several at one time
    the winner among current bars counts. A load starts a new version if any
    measure differs from the load before (NULL equals NULL, NaN equals NaN and
    0 equals -0), so a mere reload starts none. ``valid_to`` is NULL for the
    latest version. A window holds the loads of one bar only.
    """
    loads = (keyed_bars(raw).groupBy(*KEY, "loaded_at").agg(F.max(F.struct(*WINNER_ORDER[1:])).alias("w"))
             .select(*KEY, "loaded_at", *[F.col(f"w.{m}").alias(m) for m in MEASURES]))
    in_order = Window.partitionBy(*KEY).orderBy("loaded_at")
    values = F.struct(*[F.col(m) + F.lit(0.0) for m in MEASURES])  # -0 becomes 0
    starts = (loads.withColumn("values", values).withColumn("before", F.lag("values").over(in_order))
              .where(~F.col("values").eqNullSafe(F.col("before"))))
    return starts.select(*KEY, F.row_number().over(in_order).alias("version"), *MEASURES,
                         F.col("loaded_at").alias("valid_from"), F.lead("loaded_at").over(in_order).alias("valid_to"))


#: How far an opening price may be from the close before, as a share of that close.
NEAR = 0.01
# Prices that near lie in the same step of their logarithm or in one beside it.
_STEP = 0.0101


def recover_symbols(raw: DataFrame) -> DataFrame:
    """The raw rows without a symbol, with the number of assets they could be and, if it is one, its symbol.

    A candidate has a current bar one hour before in the same source, whose
    close is at most 1% of itself away from the row's open. Closes are found
    by source, hour and step of the price's logarithm, so a row meets those
    near its price only. Equal rows are looked up once.
    """
    rows = raw.where(blank_symbol())
    step = lambda price: F.floor(F.ln(price) / _STEP)
    asked = (rows.where(F.col("datetime").isNotNull() & is_whole_hour("datetime") & positive_finite("open"))
             .select("source", "datetime", "open").distinct())
    closes = current_bars(raw).where(positive_finite("close")).select(
        "source", "symbol", hours_after("datetime", 1).alias("datetime"), "close",
        F.explode(F.transform(F.array(F.lit(-1), F.lit(0), F.lit(1)), lambda by: step(F.col("close")) + by)).alias("step"))
    found = (asked.withColumn("step", step(F.col("open"))).join(closes, ["source", "datetime", "step"])
             .where(F.abs(F.col("open") - F.col("close")) <= NEAR * F.col("close"))
             .groupBy("source", "datetime", "open").agg(F.count("*").cast("int").alias("found"), F.min("symbol").alias("only")))
    return rows.drop("symbol").join(found, ["source", "datetime", "open"], "left").select(
        *[c if c != "symbol" else F.when(F.col("found") == 1, F.col("only")).alias("symbol") for c in RAW_COLUMNS],
        F.coalesce("found", F.lit(0)).alias("candidates"))


def point_in_time_features(raw: DataFrame) -> DataFrame:
    """Daily features of each series from only what was loaded by 06:00 UTC of the day ``as_of``.

    The known bars are the current ones among rows loaded by then, of the 7
    days before, with a finite close above 0. A series has a row for each day
    that follows one with a known bar: ``close`` and ``return_7d`` (of the
    latest known bar, and since the earliest), ``bars_7d``, ``volatility_7d``
    (of returns between known bars one hour apart) and ``next_return``, from
    ``close`` to the day's own last close as all loads have it.
    """
    bars = keyed_bars(raw)
    # A load counts from the first day whose 06:00 it doesn't miss.
    six = 6 * 3_600_000_000
    loaded = F.date_add(F.lit("1970-01-01").cast("date"),
                        F.ceil((F.unix_micros("loaded_at") - six) / F.lit(86_400_000_000)).cast("int"))
    day = F.to_date("datetime")
    known = (bars.withColumns({"_from": F.greatest(F.date_add(day, 1), loaded), "_to": F.date_add(day, 7)})
             .where("_from <= _to").withColumn("as_of", F.explode(F.sequence("_from", "_to")))
             .groupBy(*KEY, "as_of").agg(F.max(F.struct(*WINNER_ORDER))["close"].alias("close")).where(positive_finite("close")))
    by_time = Window.partitionBy("source", "symbol", "as_of").orderBy("datetime")
    hourly = F.lag("datetime").over(by_time) == hours_after("datetime", -1)
    features = (known.withColumn("move", F.when(hourly, F.ln(F.col("close") / F.lag("close").over(by_time))))
                .groupBy("source", "symbol", "as_of").agg(
                    F.max_by("close", "datetime").alias("close"), F.count("*").cast("int").alias("bars_7d"),
                    F.min_by("close", "datetime").alias("first"), F.max("datetime").alias("latest"),
                    F.stddev_samp("move").alias("volatility_7d"))
                .where(F.to_date("latest") == F.date_sub("as_of", 1)))
    following = (current_bars(raw).where(positive_finite("close")).groupBy("source", "symbol", day.alias("as_of"))
                 .agg(F.max_by("close", "datetime").alias("next")))
    return features.join(following, ["source", "symbol", "as_of"], "left").select(
        "source", "symbol", "as_of", "close", "bars_7d", F.ln(F.col("close") / F.col("first")).alias("return_7d"),
        "volatility_7d", F.ln(F.col("next") / F.col("close")).alias("next_return"))
