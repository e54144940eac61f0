"""Pieces shared by the reference SQL of the jobs (DuckDB dialect).

The reference SQL states what a job returns in plain SQL over the named
tables; the test suite runs it in DuckDB and compares it with the Spark job.
"""

# Characters trimmed from tickers: space, tab, LF, VT, FF, CR.
WHITE_SPACE = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"


def norm(col: str = "symbol") -> str:
    """Normalized ticker: trimmed of white space and upper-cased."""
    return f"upper(trim({col}, {WHITE_SPACE}))"


def blank(col: str = "symbol") -> str:
    """True when a ticker is NULL, empty or only white space."""
    return f"coalesce(trim({col}, {WHITE_SPACE}), '') = ''"


# Current bars: the latest-loaded version of each (source, symbol, hour).
CURRENT_BARS_SQL = f"""
SELECT source, symbol, datetime, open, high, low, close, volume, loaded_at FROM (
  SELECT source, {norm()} AS symbol, datetime, open, high, low, close, volume, loaded_at,
         row_number() OVER (
           PARTITION BY source, {norm()}, datetime
           ORDER BY loaded_at DESC, close DESC NULLS LAST, volume DESC NULLS LAST,
                    open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST) AS rn
  FROM raw_bars
  WHERE datetime IS NOT NULL AND date_trunc('hour', datetime) = datetime AND NOT {blank()}
) WHERE rn = 1
"""

# Hourly log returns between current bars exactly one hour apart.
RETURNS_SQL = f"""
WITH cur AS ({CURRENT_BARS_SQL}),
k AS (SELECT source, symbol, datetime, close FROM cur WHERE isfinite(close) AND close > 0)
SELECT a.source, a.symbol, a.datetime, ln(a.close / b.close) AS log_return
FROM k a JOIN k b
  ON a.source = b.source AND a.symbol = b.symbol AND b.datetime = a.datetime - INTERVAL 1 HOUR
"""
