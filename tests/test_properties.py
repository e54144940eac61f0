"""Property: a load does not depend on column order, quoting, line endings or file split.

The bars are generated for the test.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from barflow.plans.load import judge_runs, stage_files
from barflow.sources.landing import loadable_files

COLUMNS = ["datetime", "open", "high", "low", "close", "volume"]
LANDING = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("run_id", T.LongType()),
    T.StructField("path", T.StringType()), T.StructField("modified_at", T.TimestampType()),
    T.StructField("content", T.BinaryType()),
])

measure = st.one_of(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False,
                              allow_infinity=False),
                    st.sampled_from(["NA", "", "nan", "inf", "-inf", "1e-19"]))
bar = st.tuples(st.integers(min_value=0, max_value=20_000), measure, measure, measure,
                measure, measure)


def cell(v) -> str:
    return repr(float(v)) if isinstance(v, float) else v


def expected(v):
    if isinstance(v, float):
        return v
    return {"NA": math.nan, "": math.nan, "nan": math.nan, "inf": math.inf,
            "-inf": -math.inf, "1e-19": 1e-19}[v]


def render(rows, order, extra, quote_all, newline) -> bytes:
    buf = io.StringIO()
    w = csv.writer(buf, lineterminator=newline,
                   quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL)
    w.writerow([*order, *(["note"] if extra else [])])
    base = dt.datetime(2024, 1, 1)
    for h, *ms in rows:
        values = dict(zip(COLUMNS, [str(base + dt.timedelta(hours=h)), *map(cell, ms)]))
        w.writerow([values[c] for c in order] + (['say "hi", then\nleave'] if extra else []))
    return buf.getvalue().encode("utf-8")


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(bar, min_size=0, max_size=12), order=st.permutations(COLUMNS),
       extra=st.booleans(), quote_all=st.booleans(), crlf=st.booleans(),
       pieces=st.integers(min_value=1, max_value=3))
def test_load_is_invariant(spark, rows, order, extra, quote_all, crlf, pieces):
    chunks = [rows[i::pieces] for i in range(pieces)]
    now = dt.datetime(2024, 2, 1)
    files = [(i, 1, f"landing/f/2024-02-01/part{i}.csv", now,
              render(c, list(order), extra, quote_all, "\r\n" if crlf else "\n"))
             for i, c in enumerate(chunks)]
    got, statuses = stage_files(loadable_files(spark.createDataFrame(files, LANDING)))
    assert judge_runs(statuses)[0] == [1]
    base = dt.datetime(2024, 1, 1)
    want = sorted(str((base + dt.timedelta(hours=h), *[expected(m) for m in ms]))
                  for h, *ms in rows)
    have = sorted(str(tuple(r)) for r in got.select("datetime", "open", "high", "low", "close", "volume").collect())
    assert have == want
