"""Stream jobs: exactly-once results across stops, equal to the batch jobs."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barflow.operators.current import CURRENT_COLUMNS
from barflow.plans.landing import landing_file_validation_job
from barflow.plans.load import load_with_quarantine_job
from barflow.plans.raw import bar_merge_latest_job
from barflow.plans.sql import RETURNS_SQL
from barflow.schemas import RAW_BARS
from barflow.sinks import job_tables
from barflow.streaming.bars import WatermarkedDays, late_counts, price_alert_stream, upsert_stream
from barflow.streaming.landing import ingest_landing_stream
from tests.conftest import assert_same_rows, duck


def land_in_order(df, order_col, folder, pieces):
    """Write ``df`` as ``pieces`` files in ``order_col`` order; return per-file writers."""
    # One small test table: a single ordered window is fine here.
    n = F.ntile(pieces).over(Window.orderBy(order_col))
    tagged = df.withColumn("_piece", n).checkpoint()
    return [lambda p=p: tagged.filter(F.col("_piece") == p).drop("_piece").coalesce(1)
            .write.mode("append").parquet(folder) for p in range(1, pieces + 1)]


def test_landing_stream_with_restart_equals_batch_load(spark, tables):
    folder = tables["sf0.001"]
    table = spark.read.parquet(f"{folder}/landing_files.parquet")
    name, root = job_tables(spark, "test_stream_landing")
    run = lambda: ingest_landing_stream(spark, f"{root}/in", table.schema, name, root, files_per_batch=1)
    writers = land_in_order(table, "modified_at", f"{root}/in", 3)
    writers[0]()
    run()
    writers[1]()
    writers[2]()
    raw = run()
    # A third start finds nothing new and appends nothing.
    run()
    assert_same_rows(raw.read().collect(), load_with_quarantine_job(spark, folder).collect())
    bad = landing_file_validation_job(spark, folder).filter(~F.col("status").isin("ok", "header_only")).count()
    assert spark.table(f"{name}_quarantine").count() == bad


def test_upsert_and_alert_streams_equal_batch_results(spark, tables):
    folder = tables["sf0.001"]
    table = spark.read.parquet(f"{folder}/raw_bars.parquet")
    name, root = job_tables(spark, "test_stream_bars")
    upsert = lambda: upsert_stream(spark, f"{root}/in", f"{name}_u", f"{root}/upsert", files_per_batch=1)
    alert = lambda: price_alert_stream(spark, f"{root}/in", f"{name}_a", f"{root}/alerts", files_per_batch=1)
    writers = land_in_order(table, "loaded_at", f"{root}/in", 3)
    for w in writers[:2]:
        w()
    upsert(), alert()
    writers[2]()
    current, alerts = upsert(), alert()
    assert_same_rows(current.read().select(*CURRENT_COLUMNS).collect(),
                     bar_merge_latest_job(spark, folder).collect())
    want = duck(folder).sql(f"SELECT * FROM ({RETURNS_SQL}) WHERE abs(log_return) > 0.05")
    assert_same_rows(alerts.read().select("source", "symbol", "datetime", "log_return").collect(),
                     want.fetchall())


def test_replayed_batch_after_a_crash_appends_nothing(spark, tables):
    import os

    folder = tables["sf0.001"]
    table = spark.read.parquet(f"{folder}/landing_files.parquet")
    name, root = job_tables(spark, "test_stream_replay")
    for write in land_in_order(table, "modified_at", f"{root}/in", 2):
        write()
    run = lambda: ingest_landing_stream(spark, f"{root}/in", table.schema, name, root, files_per_batch=1)
    before = sorted(str(tuple(r)) for r in run().read().collect())
    # Simulate a crash after the table commit of the last batch but before the
    # stream recorded that batch as done: drop the stream's own last commit mark.
    commits = f"{root}/progress/commits"
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(f"{commits}/{last}")
    if os.path.exists(f"{commits}/.{last}.crc"):
        os.remove(f"{commits}/.{last}.crc")
    again = run()
    assert os.path.exists(f"{commits}/{last}")  # the batch was run again
    assert sorted(str(tuple(r)) for r in again.read().collect()) == before


def _plain_days(rows):
    """Kept versions and late rows by load date, from the rule applied row by row."""
    first, counts = {}, {}
    for source, symbol, when, close, loaded in sorted(rows, key=lambda r: (r[4], -r[3])):
        earlier = [r[2] for r in rows if r[4] < loaded]
        late = bool(earlier) and when < max(earlier) - dt.timedelta(hours=48)
        kept = counts.setdefault(loaded.date(), [0, 0])
        kept[0] += 1
        kept[1] += late
        if not late:
            first.setdefault((source, symbol, when), close)
    return first, counts


@pytest.mark.parametrize("cuts", [[], [30], [7, 8, 31, 50], list(range(5, 60, 5))])
def test_watermarked_days_do_not_depend_on_batches(spark, cuts):
    rng = random.Random(1)
    start = dt.datetime(2024, 1, 30)
    rows = []
    for i in range(60):
        # Three rows share each load time, so cuts part them; some come days late.
        loaded = start + dt.timedelta(hours=9 * (i // 3))
        rows.append(("s", rng.choice("AB"), loaded - dt.timedelta(hours=rng.choice([1, 2, 3, 50, 120])), float(i), loaded))
    name, folder = job_tables(spark, "test_days")
    days = WatermarkedDays(spark, name, folder)
    ends = [0, *cuts, len(rows)]
    for number, (low, high) in enumerate(zip(ends, ends[1:])):
        batch = spark.createDataFrame([(when, c, c, c, c, 1.0, symbol, source, loaded) for source, symbol, when, c, loaded
                                       in rows[low:high]], RAW_BARS)
        days.add(batch, f"batch-{number}")
        days.add(batch, f"batch-{number}")
    early = days.daily.read().count()
    days.finish()
    first, counts = _plain_days(rows)
    expected = {}
    for (source, symbol, when), close in sorted(first.items()):
        expected.setdefault((source, symbol, when.date()), []).append(close)
    found = {(r["source"], r["symbol"], r["day"]): r for r in days.daily.read().collect()}
    assert found.keys() == expected.keys() and days.daily.read().count() == len(expected) > early > 0
    for key, closes in expected.items():
        assert (found[key]["open"], found[key]["close"], found[key]["bars"]) == (closes[0], closes[-1], len(closes))
    assert {r["load_date"]: [r["kept_rows"], r["late_rows"]] for r in late_counts(days).collect()} == counts
