"""Backtests, provider revisions, backfills and version histories against plain loops. All rows are made up."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from barflow.operators.backtest import crossover_backtest
from barflow.operators.current import current_bars
from barflow.operators.history import version_history
from barflow.plans.daily import archive_revision_report_job, revisions
from barflow.plans.load import BACKFILLED, backfill_missing_bars
from barflow.schemas import CURRENT_BARS, MEASURES, RAW_BARS
from barflow.sinks import LoadedTable, job_tables
from tests.test_archive_chain import accepted_archive_rows

START = dt.datetime(2024, 1, 1)


def _backtest(bars):
    """Wealth by the rule, one bar after the other."""
    wealth, held, switches, top, drawdown = 1.0, False, 0, 0.0, 0.0
    for i, (when, close) in enumerate(bars):
        if held:
            wealth *= close / bars[i - 1][1]
        mean = lambda hours: math.fsum(own := [c for t, c in bars[:i + 1] if t > when - dt.timedelta(hours=hours)]) / len(own)
        if i < len(bars) - 1:
            wants = mean(24) - mean(168) > 1e-9 * mean(168)
            if wants != held:
                wealth, held, switches = wealth * 0.999, wants, switches + 1
        top = max(top, wealth)
        drawdown = max(drawdown, 1 - wealth / top)
    return len(bars), switches, wealth, bars[-1][1] / bars[0][1], drawdown


def test_backtest_equals_a_plain_loop(spark):
    rng, series = random.Random(4), {}
    for name, size in (("A", 500), ("B", 1), ("C", 2), ("D", 300), ("FLAT", 100)):
        price, hour, series[name] = 10.0, 0, []
        for _ in range(size):
            hour += rng.choice([1, 1, 1, 2, 30])
            price *= 1 if name == "FLAT" else math.exp(rng.gauss(0, 0.05))
            series[name].append((START + dt.timedelta(hours=hour), price))
    rows = [("s", name, when, c, c, c, c, 1.0, START) for name, bars in series.items() for when, c in bars]
    rows += [("s", "A", START, *[math.nan] * 5, START), ("s", "E", START, 1.0, 1.0, 1.0, -1.0, 1.0, START)]
    found = {r["symbol"]: tuple(r)[2:] for r in crossover_backtest(spark.createDataFrame(rows, CURRENT_BARS)).collect()}
    assert found.keys() == series.keys()
    for name, bars in series.items():
        assert found[name] == pytest.approx(_backtest(bars), rel=1e-9, abs=1e-12), name


def test_versions_valid_at_a_moment_are_the_bars_current_then(spark, tables):
    raw = spark.read.parquet(f"{tables['sf0.001']}/raw_bars.parquet")
    versions = version_history(raw).checkpoint()
    columns = ["source", "symbol", "datetime", *[(F.col(m) + 0.0).alias(m) for m in MEASURES]]
    for day in ("2024-02-01", "2024-12-24 07:11:00", "2026-03-01"):
        then = F.lit(day).cast("timestamp")
        valid = versions.where((F.col("valid_from") <= then) & (F.col("valid_to").isNull() | (F.col("valid_to") > then)))
        known = current_bars(raw.where(F.col("loaded_at") <= then))
        key = lambda rows: Counter(str(tuple(r)) for r in rows.select(columns).collect())
        assert key(valid) == key(known)


def test_revisions_equal_a_plain_comparison(spark):
    rng = random.Random(6)
    values = [1.0, 2.0, 0.0, -0.0, math.nan]
    archives = [(i, rng.choice("fg"), START + dt.timedelta(days=rng.randrange(5))) for i in range(9)]
    records = [(i, member, n, rng.random() < 0.9, START + dt.timedelta(hours=rng.randrange(4)), rng.choice(values))
               for i, _, _ in archives for member in rng.sample(["a.csv", "b.csv"], rng.randrange(3)) for n in range(1, 6)]
    typed = spark.createDataFrame([(i, m, n, ok, when, 1.0, 1.0, 1.0, c, 1.0) for i, m, n, ok, when, c in records],
                                  "run_id long, path string, record int, valid boolean, datetime timestamp_ntz, open double, "
                                  "high double, low double, close double, volume double")
    state = {i: {} for i, _, _ in archives}
    for i, member, _, ok, when, close in records:
        if ok:
            state[i][member, when] = "nan" if close != close else close + 0.0
    expected, last = {}, {}
    for i, feed, _ in sorted(archives, key=lambda a: (a[2], a[0])):
        if feed in last:
            old, new = state[last[feed]], state[i]
            for member in {m for m, _ in old | new}:
                both = [key for key in old.keys() & new.keys() if key[0] == member]
                same = sum(old[key] == new[key] for key in both)
                expected[i, last[feed], member] = (sum(k[0] == member for k in new.keys() - old.keys()),
                                                   sum(k[0] == member for k in old.keys() - new.keys()), len(both) - same, same)
        last[feed] = i
    frame = spark.createDataFrame(archives, "archive_id long, feed string, fetched_at timestamp")
    assert {tuple(r)[:3]: tuple(r)[3:] for r in revisions(frame, typed).collect()} == expected


def test_revision_report_covers_all_later_downloads(spark, tables):
    folder = tables["sf0.1"]
    found = archive_revision_report_job(spark, folder).collect()
    accepted = accepted_archive_rows(folder)
    for row in found:
        if row["archive_id"] in accepted:
            bars = {r[0] for member, r in accepted[row["archive_id"]] if member == row["member"]}
            assert row["added"] + row["revised"] + row["unchanged"] == len(bars)


def test_backfill_adds_each_missing_bar_once(spark):
    head, line = "datetime,symbol,open,high,low,close,volume\n", "2024-01-01 0{}:00:00,{},2,3,1,{},5\n".format
    at = [dt.datetime(2024, 1, 2, hour) for hour in range(3)]
    files = [(1, 7, "landing/f/2024-01-02/a.csv", at[1], head + line(0, " x", 2) + line(1, "X", 2.1) + line(1, "x", 2.2)),
             (2, 7, "landing/f/2024-01-02/b.csv", at[1], head + line(1, "x", 2.3) + line(2, "x", 9) + line(3, "", 2)),
             (3, 7, "landing/f/2024-01-02/c.csv", at[0], head + line(1, "x", 2.4)),
             (4, 7, "landing/f/2024-01-02/bad.csv", at[2], head + line(4, "x", 2) + "x\n"),
             (5, 8, "landing/g/2024-01-02/a.csv", at[2], head.replace("symbol", "Symbol") + line(1, "x", 2)),
             (6, 8, "landing/g/2024-01-02/b.csv", at[2], head + line(0, "x", 2))]
    landing = spark.createDataFrame([(*row[:4], row[4].encode()) for row in files],
                                    "file_id long, run_id long, path string, modified_at timestamp, content binary")
    raw = spark.createDataFrame([(START, *[math.nan] * 5, "X ", "f", at[0])], RAW_BARS)
    name, folder = job_tables(spark, "test_backfill")
    added = LoadedTable(spark, f"{name}_added", folder, BACKFILLED)
    found = backfill_missing_bars(landing, raw, added).collect()
    assert sorted((r["source"], r["symbol"], r["datetime"].hour, r["close"], r["file_id"]) for r in found) == [
        ("f", "X", 1, 2.3, 2), ("g", "X", 0, 2.0, 6)]
    assert backfill_missing_bars(landing, raw, added).count() == 0 and added.read().count() == 2
