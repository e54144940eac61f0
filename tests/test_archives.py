"""ZIP archive checks and unpacking. All archives are made up for the tests."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

from pyspark.sql import types as T

from barflow.sources.archives import check_archives, unpack_archives

ARCHIVES = T.StructType([
    T.StructField("archive_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("archive_path", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("payload", T.BinaryType()),
])

CSV = b"datetime,open,high,low,close,volume\n2024-01-01 00:00:00,1,2,0.5,1.5,10\n"


def zip_of(members) -> bytes:
    """A ZIP of the given members; a repeated name is stored twice on purpose."""
    import warnings

    warnings.simplefilter("ignore", UserWarning)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members:
            if name.endswith("/"):
                zf.writestr(zipfile.ZipInfo(name), b"")
            else:
                zf.writestr(name, data)
    return buf.getvalue()


def frame(spark, payloads):
    when = dt.datetime(2024, 1, 1)
    return spark.createDataFrame(
        [(i, "feed", f"downloads/{i}.zip", when, p) for i, p in enumerate(payloads, start=1)],
        ARCHIVES)


def test_archive_statuses(spark):
    good = zip_of([("a.csv", CSV), ("dir/", b""), ("dir/b.csv", CSV), ("C.CSV", CSV),
                   ("a.csv", CSV + CSV), ("_x.csv", CSV), ("notes.md", b"x")])
    payloads = [good, b"", b"<!doctype html><html>error</html>", good[: len(good) // 2],
                zip_of([("../outside.csv", CSV)]), zip_of([("/abs.csv", CSV)])]
    got = {r["archive_id"]: (r["status"], r["members"], r["csv_members"])
           for r in check_archives(frame(spark, payloads)).collect()}
    assert got == {1: ("ok", 5, 2), 2: ("empty", None, None), 3: ("not_zip", None, None),
                   4: ("damaged", None, None), 5: ("unsafe_path", None, None),
                   6: ("unsafe_path", None, None)}


def test_expand_keeps_later_duplicate_and_skips_rejected(spark):
    good = zip_of([("a.csv", CSV), ("dir/", b""), ("dir/b.csv", CSV), ("a.csv", CSV + CSV)])
    rows = unpack_archives(frame(spark, [good, b"<html>", zip_of([("../x.csv", CSV)])])).collect()
    assert {r["archive_id"]: r["status"] for r in rows if r["member"] is None} == {1: "ok", 2: "not_zip", 3: "unsafe_path"}
    got = {(r["archive_id"], r["member"]): bytes(r["content"]) for r in rows if r["member"] is not None}
    assert got == {(1, "a.csv"): CSV + CSV, (1, "dir/b.csv"): CSV}
