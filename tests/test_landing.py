"""Landed CSV files: listing, scanning, typing, file statuses and loads.

All file contents below are made up for the tests.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import math
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import types as T

from barflow.operators.validation import classify_files, header_bindings, type_records
from barflow.plans.landing import csv_scan_job
from barflow.plans.load import QUARANTINE, load_files, load_landed_runs
from barflow.schemas import LOADED_BARS, REJECTED
from barflow.sinks import LoadedTable, job_tables
from barflow.sources.landing import _records_batches, discover_csv, loadable_files, scan_files, scan_headers, scan_records

LANDING = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("content", T.BinaryType()),
])

GOOD = b"datetime,open,high,low,close,volume\n2024-01-01 00:00:00,1,2,0.5,1.5,10\n"


def landing(spark, files):
    """``files``: list of (file_id, run_id, relative name, bytes)."""
    now = dt.datetime(2024, 1, 2)
    rows = [(fid, run, f"landing/feed/2024-01-02/{name}", now, content)
            for fid, run, name, content in files]
    return spark.createDataFrame(rows, LANDING)


def test_discover_lists_only_top_level_lowercase_csv(spark):
    df = landing(spark, [(1, 1, "a.csv", GOOD), (2, 1, "_b.csv", GOOD), (3, 1, ".c.csv", GOOD),
                         (4, 1, "D.CSV", GOOD), (5, 1, "notes.txt", GOOD),
                         (6, 1, "old/e.csv", GOOD), (7, 1, "k=1/f.csv", GOOD),
                         (8, 1, "empty.csv", b"")])
    got = {r["path"].rsplit("/", 1)[-1]: r["size_bytes"] for r in discover_csv(df).collect()}
    assert got == {"a.csv": len(GOOD), "_b.csv": len(GOOD), ".c.csv": len(GOOD), "empty.csv": 0}


def brute_force_records(content: bytes):
    """Reference parse with the csv module over the whole text."""
    text = content.decode("utf-8")
    if text.startswith("\ufeff"):
        text = text[1:]
    recs = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
    if not recs:
        return []
    header, out = recs[0], []
    names = ("datetime", "open", "high", "low", "close", "volume")
    for n, r in enumerate(recs[1:], start=1):
        cells = []
        for name in names:
            p = header.index(name) if name in header else None
            cells.append(r[p] if p is not None and p < len(r) else None)
        out.append((n, *cells, max(0, len(r) - len(header))))
    return out


ODD_FILES = [
    # Byte-order mark, CRLF, blank lines, reordered columns, extra quoted note.
    b"\xef\xbb\xbfclose,datetime,note,open,high,low,volume\r\n\r\n"
    b"1.5,2024-01-01 00:00:00,\"a \"\"x\"\", b\",1,2,0.5,10\r\n\r\n"
    b"2.5,2024-01-01 01:00:00,\"line one\nline two\",2,3,1,NA\r\n",
    # Repeated close column: the first counts. Short row and long row.
    b"datetime,open,high,low,close,volume,close\n2024-01-01 00:00:00,1,2,0.5,1.5,10,99\n"
    b"2024-01-01 01:00:00,1,2\n2024-01-01 02:00:00,1,2,0.5,1.5,10,7,8\n",
    # No final newline, header only after blank lines.
    b"\n\ndatetime,open,high,low,close,volume",
    b"datetime,open,high,low,close,volume\n2024-01-01 00:00:00,1,2,0.5,1.5,10",
]


def test_scan_matches_brute_force(spark):
    df = landing(spark, [(i, 1, f"f{i}.csv", c) for i, c in enumerate(ODD_FILES)])
    got = sorted(tuple(r) for r in scan_records(df.select("file_id", "content")).collect())
    want = sorted((i, *rec) for i, c in enumerate(ODD_FILES) for rec in brute_force_records(c))
    assert got == want
    first = [r for r in got if r[0] == 0]
    assert first[0][2:8] == ("2024-01-01 00:00:00", "1", "2", "0.5", "1.5", "10")
    assert [r[-1] for r in got if r[0] == 1] == [0, 0, 1]


def test_header_bindings_are_exact(spark):
    df = landing(spark, [(1, 1, "a.csv", b"datetime,open,high,low,Close,volume\n"),
                         (2, 1, "b.csv", b""),
                         (3, 1, "c.csv", b"volume,close,low,high,open,datetime,x\n")])
    rows = {r["file_id"]: r for r in header_bindings(scan_headers(df)).collect()}
    assert rows[1]["close_pos"] is None and rows[1]["bound"] is False
    assert rows[2]["datetime_pos"] is None and rows[2]["bound"] is False
    assert (rows[3]["datetime_pos"], rows[3]["volume_pos"], rows[3]["bound"]) == (5, 0, True)


@pytest.mark.parametrize("text,expected", [
    ("2024-01-01 05:00:00", dt.datetime(2024, 1, 1, 5)),
    ("2024-01-01T05:00:00", dt.datetime(2024, 1, 1, 5)),
    ("2024-01-01 05:00:00.123456", dt.datetime(2024, 1, 1, 5, 0, 0, 123456)),
    ("2024-01-01 05:00:00+03:00", dt.datetime(2024, 1, 1, 5)),
    ("2024-01-01 05:00:00Z", dt.datetime(2024, 1, 1, 5)),
    ("2024-01-01", dt.datetime(2024, 1, 1)),
    ("2024-03-10 02:30:00", dt.datetime(2024, 3, 10, 2, 30)),
    ("", None), ("2024", None), ("1704067200", None), ("2024-13-01 00:00:00", None),
    ("01/02/2024 05:00", None),
])
def test_datetime_typing(spark, text, expected):
    rec = spark.createDataFrame(
        [(1, 1, text, "1", "1", "1", "1", "1", 0)],
        "file_id long, record int, datetime string, open string, high string, low string, "
        "close string, volume string, extra_fields int")
    row = type_records(rec).first()
    assert row["valid"] is (expected is not None)
    assert row["datetime"] == expected


def test_datetime_is_wall_clock_in_any_session_zone(spark):
    rec = spark.createDataFrame(
        [(1, 1, "2024-03-10 02:30:00", "1", "1", "1", "1", "1", 0)],
        "file_id long, record int, datetime string, open string, high string, low string, "
        "close string, volume string, extra_fields int")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert type_records(rec).first()["datetime"] == dt.datetime(2024, 3, 10, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize("cell,value", [
    (None, "nan"), ("", "nan"), ("NA", "nan"), ("N/A", "nan"), ("-nan", "nan"), ("<NA>", "nan"),
    ("#N/A N/A", "nan"), ("None", "nan"), ("1.#QNAN", "nan"),
    ("inf", math.inf), ("-inf", -math.inf), ("Infinity", math.inf), ("+Infinity", math.inf),
    ("1e-19", 1e-19), ("1.", 1.0), (".5", 0.5), ("-2.5E3", -2500.0),
    ("abc", None), ("1,5", None), ("0x10", None), ("1d", None), ("INF", None),
])
def test_measure_typing(spark, cell, value):
    rec = spark.createDataFrame(
        [(1, 1, "2024-01-01 00:00:00", cell, "1", "1", "1", "1", 0)],
        "file_id long, record int, datetime string, open string, high string, low string, "
        "close string, volume string, extra_fields int")
    row = type_records(rec).first()
    if value is None:
        assert row["valid"] is False and row["open"] is None
    elif value == "nan":
        assert row["valid"] is True and math.isnan(row["open"])
    else:
        assert row["valid"] is True and row["open"] == value


STATUS_FILES = [
    (1, 1, "zero.csv", b""),
    (2, 1, "missing.csv", b"datetime,open,high,low,Close,volume\n2024-01-01,1,1,1,1,1\n"),
    (3, 1, "long.csv", b"datetime,open,high,low,close,volume\n2024-01-01,1,1,1,1,1,9\n"
                       b"2024,1,1,1,1,1\n"),
    (4, 1, "baddt.csv", b"datetime,open,high,low,close,volume\n2024,1,1,1,1,abc\n"),
    (5, 1, "badnum.csv", b"datetime,open,high,low,close,volume\n2024-01-01,abc,1,1,1,1\n"),
    (6, 1, "header.csv", b"datetime,open,high,low,close,volume\n"),
    (7, 1, "ok.csv", GOOD),
]


def test_file_status_is_first_failing_check(spark):
    files = loadable_files(landing(spark, STATUS_FILES))
    got = {r["file_id"]: (r["status"], r["records"], r["bad_records"])
           for r in classify_files(type_records(scan_files(files, carry=("run_id", "path")))).collect()}
    assert got == {1: ("zero_byte", 0, 0), 2: ("missing_column", 1, 0),
                   3: ("long_row", 2, 2), 4: ("bad_datetime", 1, 1), 5: ("bad_number", 1, 1),
                   6: ("header_only", 0, 0), 7: ("ok", 1, 0)}


def load_tables(spark, schema):
    name, folder = job_tables(spark, "test_landing")
    return [LoadedTable(spark, f"{name}_{kind}", f"{folder}/{kind}", s) for kind, s in (("raw", LOADED_BARS), ("bad", schema))]


def test_run_is_all_or_nothing(spark):
    files = loadable_files(landing(spark, [
        (1, 1, "a.csv", GOOD), (2, 1, "b.csv", b"datetime,open,high,low,close,volume\n"),
        (3, 2, "a.csv", GOOD), (4, 2, "bad.csv", b"datetime,open,high,low,close,volume\nx,1,1,1,1,1\n"),
        (5, 3, "a.csv", GOOD), (6, 3, "a2.csv", GOOD)]))
    raw, rejected = load_tables(spark, REJECTED)
    assert load_landed_runs(files, raw, rejected) == [1, 3]
    assert sorted(r["run_id"] for r in raw.read().collect()) == [1, 3, 3]
    assert raw.loads() == {"run-1": 0, "run-3": 0}
    assert [tuple(r) for r in rejected.read().collect()] == [(2, "bad_datetime", "landing/feed/2024-01-02/bad.csv")]
    load_landed_runs(files, raw, rejected)
    assert raw.read().count() == 3


def test_quarantine_loads_good_files_of_bad_runs(spark):
    files = loadable_files(landing(spark, [
        (3, 2, "a.csv", GOOD), (4, 2, "bad.csv", b"datetime,open,high,low,close,volume\nx,1,1,1,1,1\n")]))
    raw, quarantine = load_tables(spark, QUARANTINE)
    load_files(files, raw, quarantine)
    assert [r["path"].rsplit("/", 1)[-1] for r in raw.read().collect()] == ["a.csv"]
    assert [(r["file_id"], r["status"]) for r in quarantine.read().collect()] == [(4, "bad_datetime")]


def test_column_order_does_not_change_the_load(spark):
    a = b"datetime,open,high,low,close,volume\n2024-01-01 00:00:00,1,2,0.5,1.5,10\n"
    b = b"volume,close,low,high,open,datetime\n10,1.5,0.5,2,1,2024-01-01 00:00:00\n"
    found = []
    for content in (a, b):
        raw, rejected = load_tables(spark, REJECTED)
        load_landed_runs(loadable_files(landing(spark, [(1, 1, "x.csv", content)])), raw, rejected)
        found.append([tuple(r) for r in raw.read().collect()])
    assert found[0] == found[1] and len(found[0]) == 1


def test_scan_of_real_tables_matches_brute_force(spark, tables):
    folder = tables["sf0.001"]
    got = sorted(tuple(r) for r in csv_scan_job(spark, folder).collect())
    files = [r for r in spark.read.parquet(f"{folder}/landing_files.parquet").collect()]
    want = []
    for f in files:
        rel = f["path"].split("/", 3)[3] if f["path"].count("/") >= 3 else ""
        if "/" in rel or not rel.endswith(".csv"):
            continue
        want += [(f["file_id"], *rec) for rec in brute_force_records(bytes(f["content"]))]
    assert got == sorted(want)


def test_hour_arithmetic_ignores_daylight_saving(spark):
    from pyspark.sql import functions as F

    from barflow.functions import epoch_hours, is_whole_hour

    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.sql("SELECT timestamp_ntz'2024-03-10 01:00:00' AS a, "
                       "timestamp_ntz'2024-03-10 02:30:00' AS b, "
                       "timestamp_ntz'2024-03-10 03:00:00' AS c")
        row = df.select((epoch_hours("c") - epoch_hours("a")).alias("h"),
                        is_whole_hour("b").alias("b_whole"),
                        is_whole_hour("c").alias("c_whole")).first()
        assert (row["h"], row["b_whole"], row["c_whole"]) == (2, False, True)
        assert df.select(F.hour("b")).first()[0] == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_a_scan_copies_one_file_of_a_batch_at_a_time():
    size = 1 << 20
    header, name = b"datetime,open,high,low,close,volume\n", "x" * size
    files = pa.RecordBatch.from_pydict({"file_id": list(range(40)), "content": [header + name.encode() + b"\n"] * 40})
    tracemalloc.start()
    try:
        for batch in _records_batches(iter([files]), schema=None, bind=("open",)):
            assert batch.num_rows == 80
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 20 * size
