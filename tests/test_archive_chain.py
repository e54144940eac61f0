"""The archive-to-raw chain against a plain-Python reading of the same archives."""

from __future__ import annotations

import csv
import datetime as dt
import io
import math
import re
import zipfile
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest

from barflow.plans.daily import daily_bar_load_job
from barflow.sinks import job_tables
from barflow.streaming.landing import ingest_archive_stream
from tests.conftest import duck

NA = {"", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
      "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"}
DT = re.compile(r"(\d{4}-\d{2}-\d{2})(?:[ T](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?"
                r"(?:Z|[+-]\d{2}:\d{2})?)?")
NUM = re.compile(r"[+-]?(?:(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?|inf|Infinity)")
NAMES = ("datetime", "open", "high", "low", "close", "volume")


def parse_dt(text):
    m = DT.fullmatch(text or "")
    if not m:
        return None
    try:
        day = dt.date.fromisoformat(m.group(1))
        if m.group(2) is None:
            return dt.datetime(day.year, day.month, day.day)
        frac = int((m.group(5) or "0").ljust(6, "0"))
        return dt.datetime(day.year, day.month, day.day, int(m.group(2)), int(m.group(3)),
                           int(m.group(4)), frac)
    except ValueError:
        return None


def parse_num(text):
    if text is None or text in NA:
        return math.nan
    if NUM.fullmatch(text):
        return float(text)
    return "bad"


def file_rows(content: bytes):
    """Typed rows of one CSV, or None when the file makes its run fail."""
    if not content:
        return None
    text = content.decode("utf-8", errors="replace")
    text = text[1:] if text.startswith("\ufeff") else text
    recs = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
    header = recs[0]
    if any(n not in header for n in NAMES):
        return None
    pos = [header.index(n) for n in NAMES]
    out = []
    for r in recs[1:]:
        if len(r) > len(header):
            return None
        cells = [r[p] if p < len(r) else None for p in pos]
        when = parse_dt(cells[0])
        nums = [parse_num(c) for c in cells[1:]]
        if when is None or "bad" in nums:
            return None
        out.append((when, *nums))
    return out


def accepted_archive_rows(folder):
    """Rows per accepted archive, in download order: {archive_id: [(member, row), ...]}."""
    archives = duck(folder).sql(
        "SELECT archive_id, payload FROM price_archives ORDER BY fetched_at, archive_id").fetchall()
    result = {}
    for aid, payload in archives:
        payload = bytes(payload) if payload is not None else b""
        if not payload.startswith(b"PK\x03\x04"):
            continue
        try:
            with zipfile.ZipFile(io.BytesIO(payload)) as zf:
                members = [(i.filename, zf.read(i)) for i in zf.infolist() if not i.is_dir()]
        except Exception:
            continue
        if any(n.startswith("/") or ".." in n.split("/") for n, _ in members):
            continue
        latest = dict(members)
        rows, ok = [], True
        for name, data in latest.items():
            if "/" in name or not name.endswith(".csv"):
                continue
            typed = file_rows(data)
            if typed is None:
                ok = False
                break
            rows += [(name, r) for r in typed]
        if ok:
            result[aid] = rows
    return result


def same_value(a, b):
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return a == b


def test_archive_stream_equals_plain_reading(spark, tables):
    folder = tables["sf0.01"]
    want = Counter()
    for aid, rows in accepted_archive_rows(folder).items():
        for member, r in rows:
            want[str((aid, member, *r))] += 1
    table = spark.read.parquet(f"{folder}/price_archives.parquet")
    name, root = job_tables(spark, "test_archive_stream")
    table.orderBy("fetched_at").coalesce(1).write.parquet(f"{root}/in")
    raw = ingest_archive_stream(spark, f"{root}/in", table.schema, name, root)
    got = Counter(str(tuple(r)) for r in raw.read().collect())
    assert got == want and sum(want.values()) > 0


def to_decimal(close):
    if close is None or math.isnan(close) or math.isinf(close):
        return None
    return Decimal(repr(close)).quantize(Decimal("1e-18"), rounding=ROUND_HALF_UP)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_daily_load_curated_equals_plain_reading(spark, tables, scale):
    folder = tables[scale]
    con = duck(folder)
    want = Counter((d, to_decimal(c)) for d, c in con.sql(
        "SELECT datetime, close FROM raw_bars").fetchall())
    for rows in accepted_archive_rows(folder).values():
        want.update((r[0], to_decimal(r[4])) for _, r in rows)
    got_rows = daily_bar_load_job(spark, folder).collect()
    got = Counter((r["date"], r["price_usd"]) for r in got_rows)
    assert got == want
    top = con.sql("SELECT max(id) FROM curated_prices").fetchall()[0][0]
    ids = [r["id"] for r in got_rows]
    assert len(set(ids)) == len(ids) and min(ids) > top
