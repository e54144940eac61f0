"""Indicators defined by a recursion along each series.

Exponential averages, Wilder smoothing and iterative clipping depend on the
previous output, which no built-in window function expresses without
overflowing weights on long series. Each runs as ``applyInPandas`` over one
series at a time (grouped and shuffled by Spark); a series holds at most one
row per hour of its span, so a group is bounded by time, not by data volume.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from barflow.functions import finite, positive_finite
from barflow.udfs import ship_package

SERIES = ("source", "symbol")


def _ewma_vol(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("datetime")
    var = (pdf["log_return"] ** 2).ewm(alpha=0.06, adjust=False).mean()
    return pd.DataFrame({"source": pdf["source"], "symbol": pdf["symbol"],
                         "datetime": pdf["datetime"], "ewma_vol": np.sqrt(var.to_numpy())})


def ewma_volatility(returns: DataFrame) -> DataFrame:
    """Square root of the variance v_t = 0.94 v_(t-1) + 0.06 r_t^2, v_0 = r_0^2."""
    ship_package()
    return (returns.select(*SERIES, "datetime", "log_return")
            .groupBy(*SERIES)
            .applyInPandas(_ewma_vol, "source string, symbol string, "
                                      "datetime timestamp_ntz, ewma_vol double"))


def _macd(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("datetime")
    close = pdf["close"]
    macd = (close.ewm(span=12, adjust=False).mean()
            - close.ewm(span=26, adjust=False).mean())
    signal = macd.ewm(span=9, adjust=False).mean()
    return pd.DataFrame({"source": pdf["source"], "symbol": pdf["symbol"],
                         "datetime": pdf["datetime"], "macd": macd.to_numpy(),
                         "signal": signal.to_numpy(), "hist": (macd - signal).to_numpy()})


def macd_signal(current: DataFrame) -> DataFrame:
    """MACD (span 12 minus span 26 average of close), its span-9 signal and histogram."""
    ship_package()
    return (current.filter(finite("close")).select(*SERIES, "datetime", "close")
            .groupBy(*SERIES)
            .applyInPandas(_macd, "source string, symbol string, datetime timestamp_ntz, "
                                  "macd double, signal double, hist double"))


def _rsi(pdf: pd.DataFrame, period: int = 14) -> pd.DataFrame:
    pdf = pdf.sort_values("datetime")
    close = pdf["close"].to_numpy()
    out = pd.DataFrame({"source": pd.Series(dtype=object), "symbol": pd.Series(dtype=object),
                        "datetime": pd.Series(dtype="datetime64[us]"),
                        "rsi": pd.Series(dtype=float)})
    if len(close) <= period:
        return out
    change = np.diff(close)
    gain, loss = np.maximum(change, 0.0), np.maximum(-change, 0.0)

    def wilder(x: np.ndarray) -> np.ndarray:
        seed = x[:period].mean()
        seq = pd.Series(np.concatenate([[seed], x[period:]]))
        return seq.ewm(alpha=1.0 / period, adjust=False).mean().to_numpy()

    g, lo = wilder(gain), wilder(loss)
    with np.errstate(divide="ignore", invalid="ignore"):
        rsi = 100.0 - 100.0 / (1.0 + g / lo)
    rsi = np.where(lo == 0, np.where(g > 0, 100.0, 50.0), rsi)
    rows = pdf.iloc[period:]
    return pd.DataFrame({"source": rows["source"].to_numpy(), "symbol": rows["symbol"].to_numpy(),
                         "datetime": rows["datetime"].to_numpy(), "rsi": rsi})


def rsi(current: DataFrame, period: int = 14) -> DataFrame:
    """Relative strength index with Wilder smoothing, from the (period+1)-th kept bar on."""
    ship_package()
    return (current.filter(positive_finite("close")).select(*SERIES, "datetime", "close")
            .groupBy(*SERIES)
            .applyInPandas(lambda pdf: _rsi(pdf, period),
                           "source string, symbol string, datetime timestamp_ntz, rsi double"))


def _sigma_clip(pdf: pd.DataFrame) -> pd.DataFrame:
    r = pdf["log_return"].to_numpy(dtype=float)
    n = len(r)
    kept = r
    rounds = 0
    while len(kept) >= 3:
        mean, sd = kept.mean(), kept.std()
        keep = np.abs(kept - mean) <= 3 * sd
        rounds += 1
        if keep.all():
            break
        kept = kept[keep]
    mean = kept.mean() if len(kept) else np.nan
    sd = kept.std() if len(kept) else np.nan
    return pd.DataFrame({"source": [pdf["source"].iloc[0]], "symbol": [pdf["symbol"].iloc[0]],
                         "n": [n], "kept": [len(kept)], "mean": [mean], "sd": [sd],
                         "iterations": [rounds]})


def sigma_clipped_returns(returns: DataFrame) -> DataFrame:
    """Mean and population sd of each series' returns after repeated 3-sigma clipping."""
    ship_package()
    return (returns.select(*SERIES, "log_return").groupBy(*SERIES)
            .applyInPandas(_sigma_clip, "source string, symbol string, n long, kept long, "
                                        "mean double, sd double, iterations int"))

