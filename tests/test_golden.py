"""The daily job end to end on a small archive built for the test."""

from __future__ import annotations

import datetime as dt
import io
import math
import zipfile
from decimal import Decimal

from pyspark.sql import types as T

from barflow.plans.daily import ensure_tables, run_daily_load
from barflow.schemas import REJECTED
from barflow.sinks import LoadedTable, job_tables
from barflow.sources.archives import UNPACKED

A = b"datetime,open,high,low,close,volume\n" \
    b"2024-01-01 00:00:00,100.0,110.0,95.0,105.5,12.5\n" \
    b"2024-01-01 01:00:00,105.5,108.0,101.0,102.25,8\n"
B = b"symbol,close,datetime,volume,low,high,open\n" \
    b"ZZZ,0.00001234,2024-01-01 00:00:00,900,0.00001,0.00002,0.000015\n" \
    b"AAA,102.25,2024-01-01 01:00:00,8,101.0,108.0,105.5\n"
C = b"datetime,open,high,low,close,volume\n2024-01-01 02:00:00,102.25,103.0,100.0,,NA\n"

ARCHIVES = T.StructType([
    T.StructField("archive_id", T.LongType()), T.StructField("feed", T.StringType()),
    T.StructField("archive_path", T.StringType()), T.StructField("fetched_at", T.TimestampType()),
    T.StructField("payload", T.BinaryType()),
])


def golden_zip() -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in [("a.csv", A), ("b.csv", B), ("c.csv", C), ("notes.txt", A),
                           ("UPPER.CSV", A), ("sub/d.csv", A), ("k=1/e.csv", A)]:
            zf.writestr(name, data)
    return buf.getvalue()


def test_two_daily_runs(spark):
    name, root = job_tables(spark, "test_golden")
    raw, curated = ensure_tables(spark, name.replace(".", "_"), root)
    kept = [LoadedTable(spark, f"{name}_{kind}", f"{root}/{kind}", schema)
            for kind, schema in (("landing", UNPACKED), ("rejected", REJECTED))]
    when = dt.datetime(2024, 1, 2)
    first = spark.createDataFrame([(1, "feed", "downloads/1.zip", when, golden_zip())], ARCHIVES)
    run_daily_load(first, raw, curated, *kept)
    rows = curated.read().collect()
    assert sorted(r["id"] for r in rows) == [1, 2, 3, 4, 5]
    assert sorted((r["date"], r["price_usd"]) for r in rows if r["price_usd"] is not None) == [
        (dt.datetime(2024, 1, 1, 0), Decimal("0.000012340000000000")),
        (dt.datetime(2024, 1, 1, 0), Decimal("105.500000000000000000")),
        (dt.datetime(2024, 1, 1, 1), Decimal("102.250000000000000000")),
        (dt.datetime(2024, 1, 1, 1), Decimal("102.250000000000000000")),
    ]
    assert [r["date"] for r in rows if r["price_usd"] is None] == [dt.datetime(2024, 1, 1, 2)]
    missing = [r for r in raw.read().collect() if r["datetime"] == dt.datetime(2024, 1, 1, 2)]
    assert math.isnan(missing[0]["close"]) and math.isnan(missing[0]["volume"])
    second = spark.createDataFrame([(2, "feed", "downloads/1.zip", when, golden_zip()),
                                    (3, "feed", "downloads/3.zip", when, b"<html>")], ARCHIVES)
    run_daily_load(second, raw, curated, *kept)
    assert raw.read().count() == 10 and raw.loads().keys() == {"archive-1", "archive-2"}
    # The second run added its own rows; the first one's kept their ids.
    assert sorted(r["id"] for r in curated.read().collect()) == list(range(1, 11))
    assert {r["id"] for r in curated.read_loads().where("load = 'archive-1'").collect()} == {1, 2, 3, 4, 5}
    assert [tuple(r) for r in kept[1].read().collect()] == [(3, "not_zip", None)]
    run_daily_load(second, raw, curated, *kept)
    assert raw.read().count() == curated.read().count() == 10
