"""Jobs over the whole history of the raw table: versions, features, backtests and an index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barflow.operators import backtest, history
from barflow.operators.current import current_bars
from barflow.plans.sql import CURRENT_BARS_SQL, RETURNS_SQL, blank, norm
from barflow.schemas import MEASURES
from barflow.sources.tables import raw_bars

_SAME = " AND ".join(f"{m} IS NOT DISTINCT FROM lag({m}) OVER w" for m in MEASURES)

BAR_VERSION_HISTORY_SQL = f"""
WITH k AS (
  SELECT source, {norm()} AS symbol, datetime, loaded_at, {', '.join(f'{m} + 0 AS {m}' for m in MEASURES)},
         row_number() OVER (PARTITION BY source, {norm()}, datetime, loaded_at
           ORDER BY close DESC NULLS LAST, volume DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST,
                    low DESC NULLS LAST) AS rn
  FROM raw_bars WHERE datetime IS NOT NULL AND date_trunc('hour', datetime) = datetime AND NOT {blank()}),
s AS (SELECT *, row_number() OVER w > 1 AND {_SAME} AS reload FROM k WHERE rn = 1
      WINDOW w AS (PARTITION BY source, symbol, datetime ORDER BY loaded_at))
SELECT source, symbol, datetime, CAST(row_number() OVER w AS INTEGER) AS version, {', '.join(MEASURES)},
       loaded_at AS valid_from, lead(loaded_at) OVER w AS valid_to
FROM s WHERE NOT reload WINDOW w AS (PARTITION BY source, symbol, datetime ORDER BY loaded_at)
"""


def bar_version_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every bar with the time it was valid."""
    return history.version_history(raw_bars(spark, tables_dir))


RECOVER_MISSING_SYMBOLS_SQL = f"""
WITH cur AS ({CURRENT_BARS_SQL}),
c AS (SELECT source, symbol, datetime + INTERVAL 1 HOUR AS datetime, close FROM cur WHERE isfinite(close) AND close > 0),
m AS (SELECT row_number() OVER () AS id, * EXCLUDE (symbol) FROM raw_bars WHERE {blank()}),
f AS (SELECT m.id, count(*) AS candidates, min(c.symbol) AS symbol
      FROM m JOIN c ON m.source = c.source AND m.datetime = c.datetime AND isfinite(m.open) AND m.open > 0
                    AND abs(m.open - c.close) <= 0.01 * c.close GROUP BY m.id)
SELECT datetime, open, high, low, close, volume, CASE WHEN candidates = 1 THEN f.symbol END AS symbol, source, loaded_at,
       CAST(coalesce(candidates, 0) AS INTEGER) AS candidates
FROM m LEFT JOIN f USING (id)
"""


def recover_missing_symbols_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which asset each raw bar without a symbol belongs to, by the closes of the hour before."""
    return history.recover_symbols(raw_bars(spark, tables_dir))


POINT_IN_TIME_FEATURES_SQL = f"""
WITH k AS (
  SELECT source, {norm()} AS symbol, datetime, open, high, low, close, volume, loaded_at AT TIME ZONE 'UTC' AS arrived
  FROM raw_bars WHERE datetime IS NOT NULL AND date_trunc('hour', datetime) = datetime AND NOT {blank()}),
v AS (SELECT k.*, CAST(datetime AS DATE) + CAST(n AS INTEGER) AS as_of FROM k, range(1, 8) r(n)
      WHERE arrived <= CAST(CAST(datetime AS DATE) + CAST(n AS INTEGER) AS TIMESTAMP) + INTERVAL 6 HOUR),
w AS (SELECT *, row_number() OVER (PARTITION BY source, symbol, datetime, as_of
        ORDER BY arrived DESC, close DESC NULLS LAST, volume DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST,
                 low DESC NULLS LAST) AS rn FROM v),
b AS (SELECT source, symbol, as_of, datetime, close,
             CASE WHEN lag(datetime) OVER p = datetime - INTERVAL 1 HOUR THEN ln(close / lag(close) OVER p) END AS move
      FROM w WHERE rn = 1 AND isfinite(close) AND close > 0
      WINDOW p AS (PARTITION BY source, symbol, as_of ORDER BY datetime)),
f AS (SELECT source, symbol, as_of, arg_max(close, datetime) AS close, CAST(count(*) AS INTEGER) AS bars_7d,
             arg_min(close, datetime) AS first, max(datetime) AS latest, stddev_samp(move) AS volatility_7d
      FROM b GROUP BY 1, 2, 3),
n AS (SELECT source, symbol, CAST(datetime AS DATE) AS as_of, arg_max(close, datetime) AS next
      FROM ({CURRENT_BARS_SQL}) WHERE isfinite(close) AND close > 0 GROUP BY 1, 2, 3)
SELECT source, symbol, as_of, close, bars_7d, ln(close / first) AS return_7d, volatility_7d, ln(next / close) AS next_return
FROM f LEFT JOIN n USING (source, symbol, as_of) WHERE CAST(latest AS DATE) = as_of - 1
"""


def point_in_time_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily features of each series from only what had been loaded by that morning."""
    return history.point_in_time_features(raw_bars(spark, tables_dir))


def crossover_backtest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A moving-average crossover rule with trading costs on every series."""
    return backtest.crossover_backtest(current_bars(raw_bars(spark, tables_dir)))


MARKET_INDEX_SQL = f"""
WITH r AS (SELECT symbol, datetime, median(log_return) AS log_return FROM ({RETURNS_SQL}) GROUP BY 1, 2),
t AS (SELECT symbol, CAST(date_trunc('month', datetime) AS DATE) AS month, median(close * volume) * count(*) AS value
      FROM ({CURRENT_BARS_SQL}) WHERE isfinite(close) AND close > 0 AND isfinite(volume) AND volume >= 0
      GROUP BY 1, 2 HAVING value > 0),
p AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY value DESC, symbol) AS place FROM t),
m AS (SELECT symbol, month, value / sum(value) OVER (PARTITION BY month) AS weight FROM p WHERE place <= 20),
h AS (SELECT datetime, CAST(count(*) AS INTEGER) AS members, sum(weight * log_return) AS index_return
      FROM r JOIN m ON r.symbol = m.symbol AND m.month = date_trunc('month', r.datetime) - INTERVAL 1 MONTH GROUP BY 1)
SELECT *, 1000 * exp(sum(index_return) OVER (ORDER BY datetime)) AS level FROM h
"""


def market_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An hourly index of the 20 most traded assets, reweighted monthly."""
    return backtest.market_index(current_bars(raw_bars(spark, tables_dir)))
