"""Reports over current bars: resampling, returns, indicators and cross-series views.

Every job reads the raw bar table, derives current bars (the latest-loaded
version of each bar) and applies one operator. The ``*_SQL`` constants state
the same results in DuckDB SQL over the named tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.functions import positive_finite
from barflow.operators import cross, recursive, resample, returns, series, sketches
from barflow.operators.current import current_bars
from barflow.plans.sql import CURRENT_BARS_SQL, RETURNS_SQL
from barflow.sources.tables import raw_bars


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_bars(raw_bars(spark, tables_dir))


def _returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return returns.hourly_log_returns(_current(spark, tables_dir))


BAR_MERGE_LATEST_SQL = CURRENT_BARS_SQL


def _ohlcv_sql(period: str, name: str) -> str:
    return f"""
WITH cur AS ({CURRENT_BARS_SQL})
SELECT source, symbol, {period} AS {name},
  arg_min(open, datetime) FILTER (WHERE isfinite(open)) AS open,
  max(high) FILTER (WHERE isfinite(high)) AS high,
  min(low) FILTER (WHERE isfinite(low)) AS low,
  arg_max(close, datetime) FILTER (WHERE isfinite(close)) AS close,
  coalesce(sum(volume) FILTER (WHERE isfinite(volume)), 0) AS volume,
  CAST(count(*) AS INTEGER) AS bars
FROM cur GROUP BY 1, 2, 3
"""


DAILY_OHLCV_SQL = _ohlcv_sql("CAST(datetime AS DATE)", "day")
MONTHLY_SUMMARY_SQL = _ohlcv_sql("CAST(date_trunc('month', datetime) AS DATE)", "month")


def daily_ohlcv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily OHLCV bars per source and asset from current hourly bars."""
    return resample.daily_ohlcv(_current(spark, tables_dir))


def monthly_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly OHLCV bars and bar counts per source and asset."""
    return resample.monthly_summary(_current(spark, tables_dir))


DAILY_VWAP_SQL = f"""
WITH cur AS ({CURRENT_BARS_SQL})
SELECT symbol, CAST(datetime AS DATE) AS day, sum(volume) AS volume,
  CASE WHEN sum(volume) <> 0 THEN sum((high + low + close) / 3 * volume) / sum(volume) END AS vwap,
  CAST(count(DISTINCT source) AS INTEGER) AS sources
FROM cur
WHERE isfinite(high) AND isfinite(low) AND isfinite(close) AND isfinite(volume) AND volume >= 0
GROUP BY 1, 2
"""


def daily_vwap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily volume-weighted average price per asset across sources."""
    return resample.daily_vwap(_current(spark, tables_dir))


VOLUME_PROFILE_BY_HOUR_SQL = f"""
WITH cur AS ({CURRENT_BARS_SQL})
SELECT symbol, CAST(hour(datetime) AS INTEGER) AS hour_of_day, count(*) AS bars,
       avg(volume) AS mean_volume
FROM cur WHERE isfinite(volume) AND volume >= 0 GROUP BY 1, 2
"""


def volume_profile_by_hour_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean traded volume by hour of day per asset."""
    return resample.volume_profile_by_hour(_current(spark, tables_dir))


HOURLY_LOG_RETURNS_SQL = RETURNS_SQL


def hourly_log_returns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly log returns between current bars exactly one hour apart."""
    return _returns(spark, tables_dir)


ROLLING_VOLATILITY_24H_SQL = f"""
WITH r AS ({RETURNS_SQL})
SELECT source, symbol, datetime, CAST(count(log_return) OVER w AS INTEGER) AS n,
       stddev_samp(log_return) OVER w AS volatility
FROM r
WINDOW w AS (PARTITION BY source, symbol ORDER BY datetime
             RANGE BETWEEN INTERVAL 23 HOURS PRECEDING AND CURRENT ROW)
"""


def rolling_volatility_24h_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing 24-hour realized volatility per asset series."""
    return returns.rolling_volatility(_returns(spark, tables_dir), hours=24)


MOVING_AVERAGES_SQL = f"""
WITH cur AS ({CURRENT_BARS_SQL}),
k AS (SELECT source, symbol, datetime, close FROM cur WHERE isfinite(close))
SELECT source, symbol, datetime,
  CAST(count(close) OVER w24 AS INTEGER) AS n_24, avg(close) OVER w24 AS sma_24,
  CAST(count(close) OVER w168 AS INTEGER) AS n_168, avg(close) OVER w168 AS sma_168
FROM k
WINDOW w24 AS (PARTITION BY source, symbol ORDER BY datetime
               RANGE BETWEEN INTERVAL 23 HOURS PRECEDING AND CURRENT ROW),
       w168 AS (PARTITION BY source, symbol ORDER BY datetime
                RANGE BETWEEN INTERVAL 167 HOURS PRECEDING AND CURRENT ROW)
"""


def moving_averages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """24-hour and 168-hour simple moving averages of close per asset series."""
    return returns.moving_averages(_current(spark, tables_dir))


def ewma_volatility_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exponentially weighted (decay 0.94) volatility of hourly returns per series."""
    return recursive.ewma_volatility(_returns(spark, tables_dir))


def rsi_14_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """14-period Wilder RSI per asset series."""
    return recursive.rsi(_current(spark, tables_dir), period=14)


def macd_signal_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MACD line, signal and histogram (spans 12, 26, 9) per asset series."""
    return recursive.macd_signal(_current(spark, tables_dir))


def sigma_clipped_returns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return mean and sd per series after iterative 3-sigma clipping."""
    return recursive.sigma_clipped_returns(_returns(spark, tables_dir))


LATEST_PRICE_SQL = f"""
WITH cur AS ({CURRENT_BARS_SQL})
SELECT source, symbol, max(datetime) AS datetime, arg_max(close, datetime) AS close,
       arg_max(loaded_at, datetime) AS loaded_at
FROM cur WHERE isfinite(close) AND close > 0 GROUP BY 1, 2
"""


def latest_price_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most recent usable close of each asset in each source."""
    kept = _current(spark, tables_dir).filter(positive_finite("close"))
    last = F.max_by(F.struct("datetime", "close", "loaded_at"), "datetime")
    return (kept.groupBy("source", "symbol").agg(last.alias("b"))
            .select("source", "symbol", "b.datetime", "b.close", "b.loaded_at"))


CROSS_SOURCE_SPREAD_SQL = f"""
WITH cur AS ({CURRENT_BARS_SQL})
SELECT symbol, datetime, CAST(count(*) AS INTEGER) AS sources, min(close) AS min_close,
       max(close) AS max_close, (max(close) - min(close)) / min(close) AS spread
FROM cur WHERE isfinite(close) AND close > 0 GROUP BY 1, 2 HAVING count(*) >= 2
"""


def cross_source_spread_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly close disagreement of the same asset across sources."""
    return cross.cross_source_spread(_current(spark, tables_dir))


TOP_MOVERS_DAILY_SQL = f"""
WITH d AS ({DAILY_OHLCV_SQL}),
m AS (SELECT day, source, symbol, close / open - 1 AS daily_return FROM d
      WHERE isfinite(open) AND open > 0 AND isfinite(close) AND close > 0),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY daily_return DESC, symbol, source)
             AS rnk FROM m)
SELECT day, CAST(rnk AS INTEGER) AS rank, source, symbol, daily_return FROM r WHERE rnk <= 5
"""


def top_movers_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's five largest daily gains among asset series."""
    return cross.top_movers(resample.daily_ohlcv(_current(spark, tables_dir)), k=5)


MAX_DRAWDOWN_SQL = f"""
WITH cur AS ({CURRENT_BARS_SQL}),
k AS (SELECT source, symbol, datetime, close FROM cur WHERE isfinite(close) AND close > 0),
d AS (SELECT *, 1 - close / peak AS dd FROM (
        SELECT *, max(close) OVER (PARTITION BY source, symbol ORDER BY datetime
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
        FROM k)),
s AS (SELECT source, symbol, count(*) AS bars, max(dd) AS max_drawdown FROM d GROUP BY 1, 2),
t AS (SELECT d.source, d.symbol, min(d.datetime) AS trough_time
      FROM d JOIN s ON d.source = s.source AND d.symbol = s.symbol AND d.dd = s.max_drawdown
      GROUP BY 1, 2),
tp AS (SELECT t.source, t.symbol, t.trough_time, d.peak AS trough_peak
       FROM t JOIN d ON d.source = t.source AND d.symbol = t.symbol AND d.datetime = t.trough_time),
pt AS (SELECT k.source, k.symbol, min(k.datetime) AS peak_time
       FROM k JOIN tp ON k.source = tp.source AND k.symbol = tp.symbol
       WHERE k.close = tp.trough_peak AND k.datetime <= tp.trough_time GROUP BY 1, 2)
SELECT s.source, s.symbol, s.bars, s.max_drawdown, pt.peak_time, t.trough_time
FROM s JOIN t USING (source, symbol) JOIN pt USING (source, symbol)
"""


def max_drawdown_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Worst peak-to-trough decline of close per asset series."""
    return series.max_drawdown(_current(spark, tables_dir))


BOLLINGER_BANDS_SQL = f"""
WITH cur AS ({CURRENT_BARS_SQL}),
k AS (SELECT source, symbol, datetime, close FROM cur WHERE isfinite(close)),
w AS (SELECT source, symbol, datetime,
        row_number() OVER (PARTITION BY source, symbol ORDER BY datetime) AS rn,
        avg(close) OVER w20 AS middle, stddev_pop(close) OVER w20 AS sd
      FROM k WINDOW w20 AS (PARTITION BY source, symbol ORDER BY datetime
                            ROWS BETWEEN 19 PRECEDING AND CURRENT ROW))
SELECT source, symbol, datetime, middle, middle + 2 * sd AS upper, middle - 2 * sd AS lower
FROM w WHERE rn >= 20
"""


def bollinger_bands_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """20-bar, two-sd Bollinger bands of close per asset series."""
    return series.bollinger_bands(_current(spark, tables_dir))


HOURLY_GAP_REPORT_SQL = f"""
WITH cur AS ({CURRENT_BARS_SQL}),
c AS (SELECT source, symbol, datetime,
             lead(datetime) OVER (PARTITION BY source, symbol ORDER BY datetime) AS nx FROM cur)
SELECT source, symbol, datetime + INTERVAL 1 HOUR AS gap_start, nx - INTERVAL 1 HOUR AS gap_end,
       CAST(date_diff('hour', datetime, nx) - 1 AS BIGINT) AS missing_hours
FROM c WHERE nx IS NOT NULL AND nx > datetime + INTERVAL 1 HOUR
"""


def hourly_gap_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing hours between consecutive current bars of each series."""
    return series.hourly_gaps(_current(spark, tables_dir))


COVERAGE_CALENDAR_SQL = f"""
WITH cur AS ({CURRENT_BARS_SQL})
SELECT source, symbol, min(datetime) AS first_bar, max(datetime) AS last_bar, count(*) AS bars,
  CAST(date_diff('hour', min(datetime), max(datetime)) + 1 AS BIGINT) AS expected,
  count(*) / (date_diff('hour', min(datetime), max(datetime)) + 1) AS coverage
FROM cur GROUP BY 1, 2
"""


def coverage_calendar_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How completely each series covers the hours of its own time range."""
    return series.coverage(_current(spark, tables_dir))


GAP_FILLED_HOURLY_GRID_SQL = f"""
WITH cur AS ({CURRENT_BARS_SQL}),
k AS (SELECT source, symbol, datetime, close FROM cur WHERE isfinite(close)),
span AS (SELECT source, symbol, min(datetime) AS f, max(datetime) AS l FROM k GROUP BY 1, 2),
grid AS (SELECT source, symbol, unnest(generate_series(f, l, INTERVAL 1 HOUR)) AS datetime
         FROM span)
SELECT g.source, g.symbol, g.datetime,
  last_value(k.close IGNORE NULLS) OVER (PARTITION BY g.source, g.symbol ORDER BY g.datetime
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS close,
  k.close IS NULL AS filled
FROM grid g LEFT JOIN k
  ON g.source = k.source AND g.symbol = k.symbol AND g.datetime = k.datetime
"""


def gap_filled_hourly_grid_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regular hourly close series with missing hours filled by the last close."""
    return series.gap_filled_grid(_current(spark, tables_dir))


PRICE_OUTLIER_FLAGS_SQL = f"""
WITH r AS ({RETURNS_SQL}),
m AS (SELECT source, symbol, median(log_return) AS m FROM r GROUP BY 1, 2),
a AS (SELECT r.source, r.symbol, r.datetime, r.log_return, abs(r.log_return - m.m) AS dev
      FROM r JOIN m USING (source, symbol)),
mad AS (SELECT source, symbol, median(dev) AS mad FROM a GROUP BY 1, 2)
SELECT a.source, a.symbol, a.datetime, a.log_return, a.dev / mad.mad AS score
FROM a JOIN mad USING (source, symbol) WHERE mad.mad > 0 AND a.dev > 10 * mad.mad
"""


def price_outlier_flags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly returns far from their series median in units of the median deviation."""
    from barflow.operators.robust import outlier_flags

    return outlier_flags(_returns(spark, tables_dir))


RETURN_CORRELATION_SQL = f"""
WITH r AS ({RETURNS_SQL}),
p AS (SELECT a.source, a.symbol AS symbol_a, b.symbol AS symbol_b, a.log_return AS x,
             b.log_return AS y
      FROM r a JOIN r b ON a.source = b.source AND a.datetime = b.datetime AND a.symbol < b.symbol)
SELECT source, symbol_a, symbol_b, count(*) AS n,
  CASE WHEN stddev_pop(x) = 0 OR stddev_pop(y) = 0 THEN NULL ELSE corr(x, y) END AS correlation
FROM p GROUP BY 1, 2, 3 HAVING count(*) >= 100
"""


def return_correlation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairwise return correlation of assets within each source."""
    return cross.return_correlation(_returns(spark, tables_dir))


def correlated_symbol_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected groups of assets whose returns correlate at 0.8 or more."""
    return cross.correlated_groups(_returns(spark, tables_dir), threshold=0.8)


def approx_close_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 5th, 50th and 95th close percentiles per asset."""
    return sketches.approx_close_quantiles(_current(spark, tables_dir))

