"""Queries without reference SQL, checked against direct numpy/pandas computations.

The brute-force inputs (current bars and returns) come from the reference
SQL, which the reference-SQL tests check against the Spark jobs.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from barflow.plans import bars, curated, raw
from barflow.plans.sql import CURRENT_BARS_SQL, RETURNS_SQL
from tests.conftest import duck

SCALE = "sf0.01"


@pytest.fixture(scope="module")
def folder(tables):
    return tables[SCALE]


@pytest.fixture(scope="module")
def returns_pdf(folder):
    return duck(folder).sql(RETURNS_SQL).df().sort_values(["source", "symbol", "datetime"])


@pytest.fixture(scope="module")
def current_pdf(folder):
    return duck(folder).sql(CURRENT_BARS_SQL).df().sort_values(["source", "symbol", "datetime"])


def spark_pdf(df, keys=("source", "symbol", "datetime")):
    return df.toPandas().sort_values(list(keys)).reset_index(drop=True)


def test_ewma_volatility(spark, folder, returns_pdf):
    want = []
    for (s, y), g in returns_pdf.groupby(["source", "symbol"]):
        var = None
        for t, r in zip(g["datetime"], g["log_return"]):
            var = r * r if var is None else 0.94 * var + 0.06 * r * r
            want.append((s, y, t, math.sqrt(var)))
    got = spark_pdf(bars.ewma_volatility_job(spark, folder))
    want = pd.DataFrame(want, columns=got.columns).sort_values(["source", "symbol", "datetime"])
    assert len(got) == len(want)
    np.testing.assert_allclose(got["ewma_vol"], want["ewma_vol"].to_numpy(), rtol=1e-9)


def wilder_rsi(closes):
    ch = np.diff(closes)
    g, lo = np.maximum(ch, 0), np.maximum(-ch, 0)
    out = []
    ag, al = g[:14].mean(), lo[:14].mean()
    for k in range(14, len(ch) + 1):
        if k > 14:
            ag = (13 * ag + g[k - 1]) / 14
            al = (13 * al + lo[k - 1]) / 14
        out.append(50.0 if ag == 0 and al == 0 else 100.0 if al == 0 else
                   100 - 100 / (1 + ag / al))
    return out


def test_rsi_14(spark, folder, current_pdf):
    kept = current_pdf[np.isfinite(current_pdf["close"]) & (current_pdf["close"] > 0)]
    want = []
    for (s, y), g in kept.groupby(["source", "symbol"]):
        if len(g) > 14:
            want += list(zip([s] * (len(g) - 14), [y] * (len(g) - 14),
                             g["datetime"].iloc[14:], wilder_rsi(g["close"].to_numpy())))
    got = spark_pdf(bars.rsi_14_job(spark, folder))
    want = pd.DataFrame(want, columns=got.columns).sort_values(["source", "symbol", "datetime"])
    assert len(got) == len(want)
    np.testing.assert_allclose(got["rsi"], want["rsi"].to_numpy(), rtol=1e-9, atol=1e-9)


def ema(xs, span):
    a, out, m = 2 / (span + 1), [], None
    for x in xs:
        m = x if m is None else a * x + (1 - a) * m
        out.append(m)
    return np.array(out)


def test_macd_signal(spark, folder, current_pdf):
    kept = current_pdf[np.isfinite(current_pdf["close"])]
    rows = []
    for (s, y), g in kept.groupby(["source", "symbol"]):
        c = g["close"].to_numpy()
        macd = ema(c, 12) - ema(c, 26)
        sig = ema(macd, 9)
        rows.append(pd.DataFrame({"source": s, "symbol": y, "datetime": g["datetime"],
                                  "macd": macd, "signal": sig, "hist": macd - sig}))
    want = pd.concat(rows).sort_values(["source", "symbol", "datetime"])
    got = spark_pdf(bars.macd_signal_job(spark, folder))
    assert len(got) == len(want)
    for c in ("macd", "signal", "hist"):
        np.testing.assert_allclose(got[c], want[c].to_numpy(), rtol=1e-7, atol=1e-9)


def test_sigma_clipped_returns(spark, folder, returns_pdf):
    want = {}
    for (s, y), g in returns_pdf.groupby(["source", "symbol"]):
        r = g["log_return"].to_numpy()
        kept, rounds = r, 0
        while len(kept) >= 3:
            m, sd = kept.mean(), kept.std()
            rounds += 1
            keep = np.abs(kept - m) <= 3 * sd
            if keep.all():
                break
            kept = kept[keep]
        want[(s, y)] = (len(r), len(kept), kept.mean(), kept.std(), rounds)
    got = bars.sigma_clipped_returns_job(spark, folder).collect()
    assert len(got) == len(want)
    for row in got:
        n, k, m, sd, it = want[(row["source"], row["symbol"])]
        assert (row["n"], row["kept"], row["iterations"]) == (n, k, it)
        assert math.isclose(row["mean"], m, rel_tol=1e-9, abs_tol=1e-15)
        assert math.isclose(row["sd"], sd, rel_tol=1e-9, abs_tol=1e-15)


def test_correlations_do_not_depend_on_symbol_groups(spark, folder):
    from barflow.operators.cross import return_correlation

    returns = bars.hourly_log_returns_job(spark, folder)
    whole, split = ({(r["source"], r["symbol_a"], r["symbol_b"]): (r["n"], r["correlation"])
                     for r in return_correlation(returns, group_symbols=size).collect()} for size in (500, 3))
    assert whole and whole.keys() == split.keys()
    for pair, (n, correlation) in whole.items():
        assert pair[1] < pair[2]
        assert split[pair] == (n, pytest.approx(correlation, abs=1e-9))


def test_correlated_groups_are_components(spark, folder):
    from barflow.plans.bars import RETURN_CORRELATION_SQL

    con = duck(folder)
    nodes = con.sql(f"SELECT DISTINCT source, symbol FROM ({RETURNS_SQL})").fetchall()
    edges = con.sql(f"SELECT source, symbol_a, symbol_b FROM ({RETURN_CORRELATION_SQL}) "
                    "WHERE correlation >= 0.8").fetchall()
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for s, a, b in edges:
        parent[find((s, a))] = find((s, b))
    comps = {}
    for n in nodes:
        comps.setdefault(find(n), []).append(n)
    want = {n: (min(m[1] for m in c), len(c)) for c in comps.values() for n in c}
    got = {(r["source"], r["symbol"]): (r["group_id"], r["size"])
           for r in bars.correlated_symbol_groups_job(spark, folder).collect()}
    assert got == want


def test_approx_close_quantiles_within_rank_error(spark, folder, current_pdf):
    kept = current_pdf[np.isfinite(current_pdf["close"])]
    got = {r["symbol"]: r for r in bars.approx_close_quantiles_job(spark, folder).collect()}
    assert set(got) == set(kept["symbol"])
    for sym, g in kept.groupby("symbol"):
        v = np.sort(g["close"].to_numpy())
        n = len(v)
        assert got[sym]["n"] == n
        for q, col in ((0.05, "p05"), (0.5, "p50"), (0.95, "p95")):
            exact = max(1, math.ceil(q * n))
            tol = max(1, 0.01 * n)
            ranks = np.nonzero(v == got[sym][col])[0] + 1
            assert len(ranks) and np.min(np.abs(ranks - exact)) <= tol


def test_approx_distinct_hours_within_five_percent(spark, folder):
    from barflow.plans.sql import blank, norm

    exact = dict(duck(folder).sql(
        f"SELECT source, count(DISTINCT ({norm()}, datetime)) FROM raw_bars "
        f"WHERE datetime IS NOT NULL AND NOT {blank()} GROUP BY 1").fetchall())
    got = {r["source"]: r["distinct_pairs"] for r in raw.approx_distinct_hours_job(spark, folder).collect()}
    assert set(got) == set(exact)
    for s, n in exact.items():
        assert abs(got[s] - n) <= 0.05 * n


def test_sample_is_reproducible_and_proportional(spark, tables):
    folder = tables["sf0.1"]
    a = raw.sampled_bar_audit_job(spark, folder)
    rows_a = sorted(str(tuple(r)) for r in a.collect())
    rows_b = sorted(str(tuple(r)) for r in raw.sampled_bar_audit_job(spark, folder).collect())
    assert rows_a == rows_b and len(rows_a) > 0
    m = dict(duck(folder).sql("SELECT source, count(*) FROM raw_bars GROUP BY 1").fetchall())
    k = {r["source"]: r["count"] for r in a.groupBy("source").count().collect()}
    for s, total in m.items():
        assert abs(k.get(s, 0) - 0.01 * total) <= 4 * math.sqrt(0.01 * total) + 1


def test_transform_curated_ids_and_pairs(spark, folder):
    out = curated.transform_curated_job(spark, folder)
    rows = out.collect()
    top = duck(folder).sql("SELECT max(id) FROM curated_prices").fetchall()[0][0]
    ids = sorted(r["id"] for r in rows)
    assert ids == list(range(top + 1, top + 1 + len(rows)))
    pairs = sorted(((r["date"], r["price_usd"]) for r in rows), key=str)
    want = duck(folder).sql(
        "SELECT datetime, CASE WHEN isfinite(close) THEN "
        "CAST(CAST(close AS VARCHAR) AS DECIMAL(38,18)) END FROM raw_bars").fetchall()
    assert pairs == sorted(want, key=str)


def test_sample_does_not_depend_on_task_splits(spark, tables):
    folder = tables["sf0.01"]
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "32k")
        small = sorted(str(tuple(r)) for r in raw.sampled_bar_audit_job(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    large = sorted(str(tuple(r)) for r in raw.sampled_bar_audit_job(spark, folder).collect())
    assert small == large and small
