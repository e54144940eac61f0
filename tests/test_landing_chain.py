"""Landed-file jobs against a plain-Python reading of the same files."""

from __future__ import annotations

import csv
import io
from collections import Counter

import pytest

from barflow.plans.landing import landing_file_validation_job
from barflow.plans.load import load_raw_bars_job, load_with_quarantine_job
from tests.conftest import duck
from tests.test_archive_chain import NAMES, parse_dt, parse_num


def classify(content: bytes):
    """``(status, records, bad_records, rows)`` of one landed CSV, by the stated rules."""
    if not content:
        return "zero_byte", 0, 0, []
    text = content.decode("utf-8", errors="replace")
    text = text[1:] if text.startswith("\ufeff") else text
    recs = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
    header, data = (recs[0], recs[1:]) if recs else ([], [])
    if any(n not in header for n in NAMES):
        return "missing_column", len(data), None, []
    pos = [header.index(n) for n in NAMES]
    long_row = bad_dt = bad_num = False
    bad, rows = 0, []
    for r in data:
        cells = [r[p] if p < len(r) else None for p in pos]
        when = parse_dt(cells[0])
        nums = [parse_num(c) for c in cells[1:]]
        is_long = len(r) > len(header)
        long_row |= is_long
        bad_dt |= when is None
        bad_num |= "bad" in nums
        if is_long or when is None or "bad" in nums:
            bad += 1
        else:
            rows.append((when, *nums))
    status = ("long_row" if long_row else "bad_datetime" if bad_dt else
              "bad_number" if bad_num else "header_only" if not data else "ok")
    return status, len(data), bad, rows


@pytest.fixture(scope="module")
def landed(tables):
    files = duck(tables["sf0.1"]).sql(
        "SELECT file_id, run_id, path, content FROM landing_files").fetchall()
    out = []
    for fid, run, path, content in files:
        rel = path.split("/", 3)[3] if path.count("/") >= 3 else ""
        if "/" in rel or not rel.endswith(".csv"):
            continue
        out.append((fid, run, path, *classify(bytes(content))))
    return out


def test_file_statuses(spark, tables, landed):
    got = {r["file_id"]: (r["status"], r["records"], r["bad_records"])
           for r in landing_file_validation_job(spark, tables["sf0.1"]).collect()}
    want = {fid: (status, records, bad) for fid, _, _, status, records, bad, _ in landed}
    for fid, (status, records, bad) in want.items():
        g = got[fid]
        assert g[0] == status and g[1] == records, (fid, g, status)
        if bad is not None:
            assert g[2] == bad
    assert set(got) == set(want)


def test_run_and_file_loads(spark, tables, landed):
    bad_runs = {run for _, run, _, status, *_ in landed if status not in ("ok", "header_only")}
    per_run, per_file = Counter(), Counter()
    for _, run, path, status, _, _, rows in landed:
        for row in rows:
            if run not in bad_runs:
                per_run[str((run, path, *row))] += 1
            if status == "ok":
                per_file[str((run, path, *row))] += 1
    got_run = Counter(str(tuple(r)) for r in load_raw_bars_job(spark, tables["sf0.1"]).collect())
    got_file = Counter(str(tuple(r)) for r in
                       load_with_quarantine_job(spark, tables["sf0.1"]).collect())
    assert got_run == per_run and got_file == per_file and sum(per_file.values()) > 0
