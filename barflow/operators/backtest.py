"""A trading rule tested on every asset series, and the market to compare it with."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barflow.functions import finite, positive_finite
from barflow.operators.returns import SERIES, hourly_log_returns, series_hours

#: Share of wealth that a change between cash and the asset costs.
COST = 0.001


def crossover_backtest(current: DataFrame) -> DataFrame:
    """Holding an asset while its 24-hour average is above its 168-hour one, against holding it always.

    At each bar but the last, the rule wants the asset or cash, starting from
    cash; every change costs ``COST`` of the wealth. Wealth is a product of
    price moves while the asset is held and of costs, so its logarithm is a
    running sum, and no bar has to wait for the wealth of the one before. One
    row per series: ``bars, switches, wealth, hold_wealth, max_drawdown``,
    the last over the wealth at each bar after its switch.
    """
    kept = current.where(positive_finite("close"))
    by_time = Window.partitionBy(*SERIES).orderBy("datetime")
    so_far = by_time.rowsBetween(Window.unboundedPreceding, 0)
    short, long = [F.avg("close").over(series_hours(hours - 1)) for hours in (24, 168)]
    bars = (kept.select(*SERIES, "datetime", "close", (short - long > 1e-9 * long).alias("wants"))
            .withColumns({"before": F.lag("close").over(by_time), "last": F.lead("close").over(by_time).isNull()})
            .withColumn("held", F.coalesce(F.lag("wants").over(by_time), F.lit(False)))
            .withColumn("switch", (~F.col("last") & (F.col("wants") != F.col("held"))).cast("long")))
    move = F.when(F.col("held"), F.ln(F.col("close") / F.col("before"))).otherwise(0.0)
    growth = F.sum(move + F.col("switch") * math.log(1 - COST)).over(so_far)
    wealth = bars.withColumn("growth", growth).withColumn("top", F.max("growth").over(so_far))
    return wealth.groupBy(*SERIES).agg(
        F.count("*").alias("bars"), F.sum("switch").alias("switches"),
        F.exp(F.max_by("growth", "datetime")).alias("wealth"),
        (F.max_by("close", "datetime") / F.min_by("close", "datetime")).alias("hold_wealth"),
        F.max(1 - F.exp(F.col("growth") - F.col("top"))).alias("max_drawdown"))


#: Assets in the market index.
MEMBERS = 20


def market_index(current: DataFrame) -> DataFrame:
    """An hourly index of the most traded assets: ``datetime, members, index_return, level``.

    An asset's value traded in a month is the median of close times volume
    over its bars of all sources, times their number. The 20 greatest are the
    next month's members, weighted by their share. An hour's return is the
    weighted sum of the members' returns, each the median over sources; the
    level starts from 1000. Medians hold one asset's month or hour, and the
    last window one short row per hour.
    """
    month = lambda c: F.trunc(F.to_date(c), "MM")
    traded = (current.where(positive_finite("close") & finite("volume") & (F.col("volume") >= 0))
              .groupBy("symbol", F.add_months(month("datetime"), 1).alias("month"))
              .agg((F.median(F.col("close") * F.col("volume")) * F.count("*")).alias("value")).where("value > 0"))
    greatest = Window.partitionBy("month").orderBy(F.desc("value"), "symbol")
    members = (traded.withColumn("place", F.row_number().over(greatest)).where(F.col("place") <= MEMBERS)
               .withColumn("weight", F.col("value") / F.sum("value").over(Window.partitionBy("month"))))
    moves = (hourly_log_returns(current).groupBy("symbol", "datetime").agg(F.median("log_return").alias("log_return"))
             .withColumn("month", month("datetime")))
    hours = (moves.join(members.select("symbol", "month", "weight"), ["symbol", "month"]).groupBy("datetime")
             .agg(F.count("*").cast("int").alias("members"), F.sum(F.col("weight") * F.col("log_return")).alias("index_return")))
    so_far = Window.orderBy("datetime").rowsBetween(Window.unboundedPreceding, 0)
    return hours.withColumn("level", 1000 * F.exp(F.sum("index_return").over(so_far)))
