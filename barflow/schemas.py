"""Schemas and fixed vocabularies of the price-bar tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The six columns every price-bar CSV must carry, matched by exact header name.
REQUIRED_COLUMNS = ("datetime", "open", "high", "low", "close", "volume")
MEASURES = ("open", "high", "low", "close", "volume")

# Cell texts that mean "missing" and become NaN (the default missing-value
# tokens of the pandas CSV reader, which the original loader relied on).
NA_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None",
    "n/a", "nan", "null",
)

RAW_BARS = T.StructType([
    T.StructField("datetime", T.TimestampNTZType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

# Rows a load appends: the run, the file, and the typed bar.
LOADED_BARS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("datetime", T.TimestampNTZType()),
    *[T.StructField(m, T.DoubleType()) for m in MEASURES],
])

CURATED = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("date", T.TimestampNTZType()),
    T.StructField("price_usd", T.DecimalType(38, 18)),
])

# Text cells of one CSV record, bound by header name.
CSV_RECORDS = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("record", T.IntegerType()),
    *[T.StructField(c, T.StringType()) for c in REQUIRED_COLUMNS],
    T.StructField("extra_fields", T.IntegerType()),
])

CSV_HEADERS = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("header", T.ArrayType(T.StringType())),
])

CURRENT_BARS = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("datetime", T.TimestampNTZType()),
    *[T.StructField(m, T.DoubleType()) for m in MEASURES],
    T.StructField("loaded_at", T.TimestampType()),
])

# The second form of the raw table: generated ids and exact decimals.
RAW_DECIMAL = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("datetime", T.TimestampNTZType()),
    *[T.StructField(m, T.DecimalType(38, 18)) for m in MEASURES],
])

# What a load must not append, and why. ``detail`` names the file, if it isn't the whole run.
REJECTED = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("detail", T.StringType()),
])

LOAD_RUNS = T.StructType([
    T.StructField("attempt_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("task", T.StringType()),
    T.StructField("try_number", T.IntegerType()),
    T.StructField("state", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("ended_at", T.TimestampType()),
    T.StructField("snapshot_path", T.StringType()),
])
