"""Shared fixtures: one local Spark session, the test tables and DuckDB over them."""

from __future__ import annotations

import math
import os
import sys
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

TABLES = ("raw_bars", "landing_files", "price_archives", "curated_prices", "load_runs")


def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1; must be given, there is no default."""
    value = os.environ.get("TEST_DATA_DIR")
    if not value:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return value.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[4]").appName("barflow-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def tables():
    """Map of scale name to its folder, plus 'odd' when present."""
    base = data_dir()
    out = {name: f"{base}/{name}" for name in ("sf0.001", "sf0.01", "sf0.1")}
    if os.path.isdir(f"{base}/odd"):
        out["odd"] = f"{base}/odd"
    return out


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _norm(v):
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        import datetime as dt

        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, type(x).__name__,
                  (f"{x:.6g}" if isinstance(x, float) else str(x))) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return a == b or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def assert_same_rows(actual, expected) -> None:
    """Equal as multisets of rows; doubles equal up to summation-order rounding."""
    a = sorted((tuple(_norm(x) for x in r) for r in actual), key=_key)
    b = sorted((tuple(_norm(x) for x in r) for r in expected), key=_key)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    for x, y in zip(a, b):
        assert len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y)), f"{x} != {y}"
