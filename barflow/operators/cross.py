"""Comparisons across series: source disagreement, daily ranking, co-movement."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barflow.functions import epoch_hours, positive_finite
from barflow.operators.graph import connected_components
from barflow.udfs import ship_package

SERIES = ("source", "symbol")


def cross_source_spread(current: DataFrame) -> DataFrame:
    """Per (symbol, hour) kept in two or more sources: their close range and relative spread."""
    kept = current.filter(positive_finite("close"))
    return (kept.groupBy("symbol", "datetime")
            .agg(F.count(F.lit(1)).cast("int").alias("sources"),
                 F.min("close").alias("min_close"), F.max("close").alias("max_close"))
            .filter(F.col("sources") >= 2)
            .withColumn("spread", (F.col("max_close") - F.col("min_close")) / F.col("min_close")))


def top_movers(daily: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` largest daily returns of each day, ties by symbol then source.

    ``row_number() <= k`` lets Spark keep only the top ``k`` per day inside
    each task before the shuffle (a window group limit), so a day's full list
    of series is never gathered in one place.
    """
    kept = daily.filter(positive_finite("open") & positive_finite("close"))
    ret = (F.col("close") / F.col("open") - 1).alias("daily_return")
    w = Window.partitionBy("day").orderBy(F.col("daily_return").desc(), "symbol", "source")
    return (kept.select("day", "source", "symbol", ret)
            .withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select("day", "rank", "source", "symbol", "daily_return"))


# -- pairwise correlation ---------------------------------------------------

_PAIR_SUMS = ("source string, symbol_a string, symbol_b string, n long, sa double, "
              "sb double, saa double, sbb double, sab double")


def _block_pair_sums(pdf: pd.DataFrame) -> pd.DataFrame:
    """Sums of products over one block of hours, for every pair of symbols of two groups.

    Where both groups are the same one, each pair counts once.
    """
    wide = pdf.pivot(index="h", columns="symbol", values="x")
    symbols = np.array(wide.columns, dtype=object)
    group = pdf.drop_duplicates("symbol").set_index("symbol")["part"].reindex(wide.columns).to_numpy()
    first, second = pdf["one"].iloc[0], pdf["two"].iloc[0]
    left, right = np.flatnonzero(group == first), np.flatnonzero(group == second)
    x = wide.to_numpy(dtype=float)
    m = ~np.isnan(x)
    x0, mf = np.where(m, x, 0.0), m.astype(float)
    xa, xb, ma, mb = x0[:, left], x0[:, right], mf[:, left], mf[:, right]
    n = ma.T @ mb
    sums = {"sa": xa.T @ mb, "sb": ma.T @ xb, "saa": (xa * xa).T @ mb, "sbb": ma.T @ (xb * xb), "sab": xa.T @ xb}
    keep = n > 0
    if first == second:
        keep &= left[:, None] < right
    ia, ib = np.nonzero(keep)
    out = pd.DataFrame({"source": pdf["source"].iloc[0], "symbol_a": symbols[left[ia]], "symbol_b": symbols[right[ib]],
                        "n": n[ia, ib].astype(np.int64), **{name: of[ia, ib] for name, of in sums.items()}})
    # The smaller symbol of a pair comes first.
    turned = out["symbol_a"] > out["symbol_b"]
    for a, b in (("symbol_a", "symbol_b"), ("sa", "sb"), ("saa", "sbb")):
        out[a], out[b] = out[a].where(~turned, out[b]), out[b].where(~turned, out[a])
    return out


def return_correlation(returns: DataFrame, min_hours: int = 100,
                       block_hours: int = 168, group_symbols: int = 500) -> DataFrame:
    """Pearson correlation of hourly returns for each pair of symbols of a source.

    Only hours where both symbols have a return count; pairs with fewer than
    ``min_hours`` such hours are dropped. Rather than joining every return
    with every other return of the same hour, each task takes one block of
    hours of two groups of about ``group_symbols`` symbols of a source, lays
    their returns out as hours x symbols matrices and adds up the pair sums
    with matrix products; Spark then sums the blocks per pair. So a task's
    size doesn't grow with the number of symbols. Returns are first centred on their series mean (correlation does
    not change) so the sums stay accurate.
    """
    ship_package()
    mu = F.avg("log_return").over(Window.partitionBy(*SERIES))
    x = (returns.withColumn("mu", mu)
         .select("source", "symbol", epoch_hours("datetime").alias("h"),
                 (F.col("log_return") - F.col("mu")).alias("x"),
                 F.floor(epoch_hours("datetime") / block_hours).alias("block")).checkpoint())
    widest = x.groupBy("source").agg(F.count_distinct("symbol").alias("n")).agg(F.max("n")).first()[0] or 0
    groups = max(1, math.ceil(widest / group_symbols))
    part = F.pmod(F.xxhash64("symbol"), F.lit(groups)).cast("int")
    # Each return meets every group of its source once, its own included.
    x = (x.withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
         .withColumn("one", F.least("part", "other")).withColumn("two", F.greatest("part", "other")).drop("other"))
    sums = (x.groupBy("source", "block", "one", "two").applyInPandas(_block_pair_sums, _PAIR_SUMS)
            .groupBy("source", "symbol_a", "symbol_b")
            .agg(*[F.sum(c).alias(c) for c in ("n", "sa", "sb", "saa", "sbb", "sab")])
            .filter(F.col("n") >= min_hours))
    n = F.col("n").cast("double")
    var_a = n * F.col("saa") - F.col("sa") * F.col("sa")
    var_b = n * F.col("sbb") - F.col("sb") * F.col("sb")
    cov = n * F.col("sab") - F.col("sa") * F.col("sb")
    # A variance within rounding of zero means the returns were constant.
    tiny_a = var_a <= 1e-12 * n * F.col("saa")
    tiny_b = var_b <= 1e-12 * n * F.col("sbb")
    corr = F.when(tiny_a | tiny_b, F.lit(None).cast("double")).otherwise(
        F.least(F.lit(1.0), F.greatest(F.lit(-1.0), cov / F.sqrt(var_a * var_b))))
    return sums.select("source", "symbol_a", "symbol_b", F.col("n").cast("long"),
                       corr.alias("correlation"))


def connected_groups(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph per source.

    ``nodes``: ``source, symbol``; ``edges``: ``source, symbol_a, symbol_b``.
    Output: ``source, symbol, group_id`` (the smallest symbol of the
    component) and ``size``.
    """
    node = lambda symbol: F.struct("source", F.col(symbol).alias("symbol"))
    found = (connected_components(edges.select(node("symbol_a").alias("a"), node("symbol_b").alias("b")))
             .select("node.source", "node.symbol", F.col("component.symbol").alias("group_id")))
    grouped = (nodes.join(found, ["source", "symbol"], "left")
               .withColumn("group_id", F.coalesce("group_id", "symbol")).checkpoint())
    sizes = grouped.groupBy("source", "group_id").agg(F.count(F.lit(1)).cast("int").alias("size"))
    return grouped.join(sizes, ["source", "group_id"]).select("source", "symbol", "group_id", "size")


def correlated_groups(returns: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Groups of symbols per source linked by return correlation of at least ``threshold``."""
    returns = returns.checkpoint()
    corr = return_correlation(returns)
    edges = corr.filter(F.col("correlation") >= threshold).select("source", "symbol_a", "symbol_b")
    nodes = returns.select(*SERIES).distinct()
    return connected_groups(nodes, edges)
