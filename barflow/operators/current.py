"""Current bars: one version per (source, symbol, hour), the latest load winning.

Many reports read the raw table through this view. It is one hash
aggregation keyed by (source, symbol, datetime) with a partial (map-side)
step, so repeated loads of a popular asset collapse before the shuffle, and
no key can grow beyond the versions of a single bar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.functions import is_whole_hour, normalize_symbol
from barflow.schemas import MEASURES

# Winner order: latest loaded_at, then greatest close, volume, open, high, low.
# Spark orders NaN above every number and NULL below everything, as required.
WINNER_ORDER = ("loaded_at", "close", "volume", "open", "high", "low")
CURRENT_COLUMNS = ["source", "symbol", "datetime", *MEASURES, "loaded_at"]


def keyed_bars(raw: DataFrame) -> DataFrame:
    """Raw rows that can be keyed: on a whole hour, with a non-blank symbol.

    The symbol is normalized (trimmed, upper-cased); other columns unchanged.
    """
    sym = normalize_symbol("symbol")
    return (raw.filter(F.col("datetime").isNotNull() & is_whole_hour("datetime")
                       & (sym != ""))
            .withColumn("symbol", sym))


def merge_latest(rows: DataFrame) -> DataFrame:
    """One row per (source, symbol, datetime): the winning version of each bar.

    ``rows`` must already be keyed (see :func:`keyed_bars`). The rule is
    order-insensitive and idempotent, so merging batches in any order, or a
    batch twice, gives the same table.
    """
    win = F.max(F.struct(*WINNER_ORDER)).alias("w")
    return (rows.groupBy("source", "symbol", "datetime").agg(win)
            .select("source", "symbol", "datetime",
                    *[F.col(f"w.{m}").alias(m) for m in MEASURES],
                    F.col("w.loaded_at").alias("loaded_at")))


def current_bars(raw: DataFrame) -> DataFrame:
    """Current version of every bar of the raw table."""
    return merge_latest(keyed_bars(raw))
