"""Approximate answers from mergeable sketches, and reproducible sampling."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.functions import finite, normalize_symbol
from barflow.operators.quality import blank_symbol


def approx_close_quantiles(current: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """5th, 50th and 95th percentile of finite closes per symbol across sources.

    ``percentile_approx`` keeps a mergeable summary per task, so a popular
    symbol is never gathered in one place; its rank error is at most
    n / ``accuracy``, well inside one percent of n at the default.
    """
    kept = current.filter(finite("close"))
    q = F.percentile_approx("close", [0.05, 0.5, 0.95], accuracy)
    return (kept.groupBy("symbol").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("symbol", "n", F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p95")))


def approx_distinct_hours(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct (symbol, hour) pairs per source, from a HyperLogLog++ sketch."""
    kept = raw.filter(F.col("datetime").isNotNull() & ~blank_symbol())
    pair = F.struct(normalize_symbol("symbol"), F.col("datetime"))
    return (kept.groupBy("source")
            .agg(F.approx_count_distinct(pair, rsd).cast("long").alias("distinct_pairs")))


def heavy_hitters(raw: DataFrame, share: float = 0.01) -> DataFrame:
    """Symbols holding at least ``share`` of all raw rows, with their row counts.

    The counts are exact: a grouping by symbol with map-side partial counts
    shuffles one row per symbol per task, even when one symbol holds a third
    of the table. ``N`` is a row count, which Parquet answers from file
    metadata without reading the rows.
    """
    total = raw.count()
    return (raw.groupBy(F.when(~blank_symbol(), normalize_symbol("symbol")).alias("symbol"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .filter(F.col("symbol").isNotNull() & (F.col("rows") >= F.lit(share * total)))
            .select("symbol", "rows"))


def bernoulli_sample(raw: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Each row kept independently with probability ``fraction``; same seed, same sample.

    For a file scan, a row's draw is a hash of the seed and the row's place
    in its file (``_metadata.file_name``, ``_metadata.row_index``), so the
    sample does not depend on how the files are split into tasks, and
    identical rows are still drawn independently. Other inputs fall back to
    Spark's seeded sampler, which is reproducible for a fixed partitioning.
    """
    try:
        place = raw.select(F.col("_metadata.file_name"), F.col("_metadata.row_index")).columns
    except AnalysisException:
        place = None
    if place is None:
        return raw.sample(withReplacement=False, fraction=fraction, seed=seed)
    h = F.xxhash64(F.col("_metadata.file_name"), F.col("_metadata.row_index"), F.lit(seed))
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    return raw.filter(u < F.lit(fraction))
