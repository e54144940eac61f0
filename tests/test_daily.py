"""The daily archive-to-curated job and the resumption of interrupted loads."""

from __future__ import annotations

import datetime as dt
import io
import math
import random
import zipfile
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from barflow.plans.daily import NEW_ROWS, daily_bar_load_job, load_new_bars, rows_not_held, run_daily_load
from barflow.plans.load import SEEN_FILES, load_landed_runs, load_late_files, load_raw_decimal, resume_loads
from barflow.schemas import CURATED, LOAD_RUNS, LOADED_BARS, RAW_BARS, RAW_DECIMAL, REJECTED
from barflow.sinks import LoadedTable, job_tables
from barflow.sources.archives import UNPACKED
from barflow.sources.landing import loadable_files
from tests.conftest import duck


def test_daily_load_appends_good_archives_and_renumbers(spark, tables):
    folder = tables["sf0.001"]
    out = daily_bar_load_job(spark, folder).collect()
    con = duck(folder)
    raw_rows = con.sql("SELECT count(*) FROM raw_bars").fetchall()[0][0]
    top = con.sql("SELECT max(id) FROM curated_prices").fetchall()[0][0]
    ids = [r["id"] for r in out]
    assert len(set(ids)) == len(ids) and min(ids) > top
    assert len(out) > raw_rows
    # The original raw rows are all there, as (date, price) pairs.
    pairs = {}
    for r in out:
        pairs[(r["date"], r["price_usd"])] = pairs.get((r["date"], r["price_usd"]), 0) + 1
    want = con.sql("SELECT datetime, CASE WHEN isfinite(close) THEN "
                   "CAST(CAST(close AS VARCHAR) AS DECIMAL(38,18)) END, count(*) "
                   "FROM raw_bars GROUP BY 1, 2").fetchall()
    assert all(pairs.get((d, p), 0) >= n for d, p, n in want)


def run_tables(spark, raw_schema=LOADED_BARS, **others):
    name, folder = job_tables(spark, "test_daily")
    return [LoadedTable(spark, f"{name}_{kind}", f"{folder}/{kind}", schema)
            for kind, schema in {"raw": raw_schema, "rejected": REJECTED, **others}.items()]


def test_resume_loads_each_pending_run_once(spark, tables):
    folder = tables["sf0.1"]
    raw, rejected, attempts = run_tables(spark, log=LOAD_RUNS)
    # One landed run is unknown to the log, as if its scheduler had lost it.
    landing = spark.read.parquet(f"{folder}/landing_files.parquet")
    log = spark.read.parquet(f"{folder}/load_runs.parquet").where("run_id <> 1")
    attempts.append(log, "log")
    first = resume_loads(attempts, landing, raw, rejected).collect()
    done = {r[0] for r in log.where("task = 'load_raw' AND state = 'success'").select("run_id").collect()}
    pending = {r[0] for r in landing.select("run_id").collect()} - done
    loaded = {int(load.removeprefix("run-")) for load in raw.loads()}
    assert {r["run_id"] for r in first} <= loaded <= pending and 1 in pending
    assert pending - loaded == {r[0] for r in rejected.read().collect()}
    new = attempts.read().join(log, "attempt_id", "left_anti").collect()
    assert {r["run_id"] for r in new} == loaded and {(r["task"], r["state"]) for r in new} == {("load_raw", "success")}
    assert None not in {r["feed"] for r in new} | {r["run_date"] for r in new}
    assert resume_loads(attempts, landing, raw, rejected).collect() == []
    assert raw.read().count() == len(first)


def test_late_files_are_loaded_once_per_run(spark):
    good = b"datetime,open,high,low,close,volume\n2024-01-01 00:00:00,1,2,0.5,1.5,10\n"
    at = [dt.datetime(2024, 1, 2, hour) for hour in range(6)]
    attempt = lambda number, run, state, start: (number, run, "f", dt.date(2024, 1, 2), "load_raw", 1, state, start, start, None)
    log = spark.createDataFrame([attempt(1, 1, "success", at[1]), attempt(2, 1, "success", at[2]), attempt(3, 2, "success", at[1]),
                                 attempt(4, 3, "failed", at[1])], LOAD_RUNS)
    files = [(1, 1, "a.csv", at[2], good), (2, 1, "b.csv", at[3], good), (3, 1, "c.txt", at[3], good),
             (4, 2, "a.csv", at[3], good), (5, 2, "b.csv", at[3], b"broken"), (6, 3, "a.csv", at[3], good)]
    landing = lambda rows: spark.createDataFrame([(i, run, f"landing/f/2024-01-02/{name}", when, data) for i, run, name, when, data
                                                  in rows], "file_id long, run_id long, path string, modified_at timestamp, content binary")
    raw, rejected, seen = run_tables(spark, seen=SEEN_FILES)
    load = lambda rows: sorted(r["path"][-5:] for r in load_late_files(log, landing(rows), raw, seen, rejected).collect())
    assert load(files) == ["b.csv"]
    assert {(r[0], r[1]) for r in rejected.read().collect()} == {(2, "missing_column")}
    assert load(files) == []
    # A further late file is judged and loaded by itself.
    assert load([*files, (7, 1, "d.csv", at[5], good)]) == ["d.csv"]
    assert raw.read().count() == 2 and {r["file_id"] for r in seen.read().collect()} == {2, 7}


def test_decimal_loads_go_on_above_the_highest_id(spark, tables):
    landing = loadable_files(spark.read.parquet(f"{tables['sf0.01']}/landing_files.parquet"))
    raw, rejected = run_tables(spark, RAW_DECIMAL)
    doubles, _ = run_tables(spark)
    runs = [int(load.removeprefix("run-")) for load in load_raw_decimal(landing, raw, rejected)]
    load_landed_runs(landing, doubles, rejected)
    assert runs == sorted(runs) and {f"run-{run}" for run in runs} <= doubles.loads().keys()
    spans = raw.read_loads().groupBy("load").agg(F.min("id"), F.max("id"), F.count("*"), F.countDistinct("id")).collect()
    spans = sorted((int(load.removeprefix("run-")), low, high, rows, ids) for load, low, high, rows, ids in spans)
    top = 0
    for _, low, high, rows, ids in spans:
        assert low == top + 1 and high == top + rows and rows == ids
        top = high
    exact = lambda c: None if c is None or not math.isfinite(c) else Decimal(repr(c)).quantize(Decimal("1e-18"), ROUND_HALF_UP)
    kept = doubles.read().where(F.col("run_id").isin(runs))
    assert Counter((r["datetime"], exact(r["close"])) for r in kept.collect()) == Counter(
        (r["datetime"], r["close"]) for r in raw.read().collect())
    assert load_raw_decimal(landing, raw, rejected) == []
    # A run with an absurd price is rejected; the next one continues.
    csv = "datetime,open,high,low,close,volume\n2024-01-01,1,2,0.5,{},10\n"
    more = spark.createDataFrame([(1, 901, "a", csv.format("1e20").encode()), (2, 902, "b", csv.format("inf").encode())],
                                 "file_id long, run_id long, path string, content binary")
    assert load_raw_decimal(more, raw, rejected) == ["run-902"] and raw.last_id() == top + 1
    assert (901, "too_large", "a") in [tuple(r) for r in rejected.read().collect()]


def test_only_missing_copies_are_loaded(spark):
    rng = random.Random(3)
    values = [0.0, -0.0, math.nan, 1.5, math.inf]
    bar = lambda: (rng.choice("fg"), dt.datetime(2024, 1, 1, rng.randrange(2)), rng.choice(values), 1.0, 1.0, 1.0, rng.choice([1.0, math.nan]))
    held, runs = [bar() for _ in range(40)] + [("f", None, None, 1.0, 1.0, 1.0, 1.0)], {run: [bar() for _ in range(60)] for run in (5, 2, 9)}
    columns = "source string, datetime timestamp_ntz, open double, high double, low double, close double, volume double"
    rows = spark.createDataFrame([(run, *row) for run, own in runs.items() for row in own], f"archive_id long, {columns}")
    same = lambda row: tuple("nan" if x != x else x + 0.0 if isinstance(x, float) else x for x in row)
    found = Counter((r[0], same(tuple(r)[1:])) for r in rows_not_held(rows, spark.createDataFrame(held, columns), [5, 2, 9]).collect())
    raw, expected = Counter(map(same, held)), Counter()
    for run, own in runs.items():
        for row, times in Counter(map(same, own)).items():
            if times > raw[row]:
                expected[run, row] = times - raw[row]
                raw[row] = times
    assert found == expected


def test_incremental_load_appends_nothing_twice(spark, tables):
    archives = spark.read.parquet(f"{tables['sf0.01']}/price_archives.parquet")
    bars = spark.read.parquet(f"{tables['sf0.01']}/raw_bars.parquet")
    added, rejected, landing = run_tables(spark, NEW_ROWS, landing=UNPACKED)
    assert load_new_bars(archives, bars, added, landing, rejected)
    count = added.read().count()
    again = archives.withColumn("archive_id", F.col("archive_id") + 1000)
    assert load_new_bars(again, bars, added, landing, rejected) and added.read().count() == count > 0


def test_further_archives_cost_no_further_jobs(spark):
    def load(count):
        archives = []
        for number in range(1, count + 1):
            data = io.BytesIO()
            with zipfile.ZipFile(data, "w") as out:
                out.writestr("a.csv", f"datetime,open,high,low,close,volume,symbol\n2024-01-01,1,2,0.5,{number},10,x\n")
            archives.append((number, "f", f"f/{number}.zip", dt.datetime(2024, 1, 2, number), data.getvalue()))
        archives = spark.createDataFrame(archives, "archive_id long, feed string, archive_path string, fetched_at timestamp, payload binary")
        raw, rejected, curated, landing = run_tables(spark, RAW_BARS, curated=CURATED, landing=UNPACKED)
        spark.sparkContext.setJobGroup(f"load of {count}", "")
        try:
            run_daily_load(archives, raw, curated, landing, rejected)
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        rows = curated.read().collect()
        assert sorted(r["price_usd"] for r in rows) == list(range(1, count + 1)) and len({r["id"] for r in rows}) == count
        assert curated.loads().keys() == raw.loads().keys() == {f"archive-{number}" for number in range(1, count + 1)}
        assert curated.last_id() == max(r["id"] for r in rows)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"load of {count}"))

    assert 0 < load(6) <= load(3)
