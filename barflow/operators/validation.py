"""Checks a load applies to landed CSV files before appending anything.

Given the text cells and headers that :mod:`barflow.sources.landing` reads,
these operators bind columns, type records and classify whole files. All of it is built-in Spark:
one aggregation per file id, no Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.functions import all_of, any_of, parse_datetime_text, parse_measure_text
from barflow.schemas import MEASURES, REQUIRED_COLUMNS

# File statuses a load accepts; every other status rejects the file.
ACCEPTED_STATUSES = ("ok", "header_only")


def header_bindings(headers: DataFrame) -> DataFrame:
    """Where each required column binds in each header (0-based, exact name).

    ``headers``: ``file_id, header`` (NULL header for an empty file). Output:
    ``file_id, <name>_pos`` for the six names, and ``bound`` when all six exist.
    """
    pos = {
        name: (F.array_position(F.col("header"), F.lit(name)) - 1).cast("int")
        for name in REQUIRED_COLUMNS
    }
    cols = [F.when(pos[n] >= 0, pos[n]).alias(f"{n}_pos") for n in REQUIRED_COLUMNS]
    bound = F.coalesce(all_of(pos[n] >= 0 for n in REQUIRED_COLUMNS), F.lit(False))
    return headers.select("file_id", *cols, bound.alias("bound"))


def type_records(records: DataFrame) -> DataFrame:
    """Type each record: a wall-clock ``datetime`` and five double measures.

    Absent cells and NA tokens give NaN; a record is invalid when its datetime
    or any measure does not parse, or when it is longer than its header. All
    typed values of an invalid record are NULL. Output keeps ``file_id,
    record`` and adds ``valid`` plus the flags ``bad_datetime``/``bad_number``.
    """
    dt = parse_datetime_text("datetime")
    keep = [c for c in records.columns
            if c not in (*REQUIRED_COLUMNS, "extra_fields", "file_id", "record")]
    typed = records.select(
        *keep, "file_id", "record", "extra_fields",
        dt.alias("_dt"),
        *[parse_measure_text(m).alias(f"_{m}") for m in MEASURES],
    )
    bad_dt = F.col("_dt").isNull()
    bad_num = any_of(F.col(f"_{m}").isNull() for m in MEASURES)
    valid = ~bad_dt & ~bad_num & (F.coalesce("extra_fields", F.lit(0)) == 0)
    return typed.select(
        *keep, "file_id", "record",
        valid.alias("valid"),
        F.when(valid, F.col("_dt")).alias("datetime"),
        *[F.when(valid, F.col(f"_{m}")).alias(m) for m in MEASURES],
        (F.col("extra_fields") > 0).alias("long_row"),
        bad_dt.alias("bad_datetime"),
        bad_num.alias("bad_number"),
    )


def classify_files(typed: DataFrame) -> DataFrame:
    """``file_id, run_id, path, status, records, bad_records`` of each file.

    ``typed`` is what :func:`type_records` makes of whole files as
    ``scan_files`` reads them, carrying ``run_id`` and ``path``. The status is
    the first check that a file fails (zero_byte, missing_column, long_row,
    bad_datetime, bad_number), else header_only or ok. ``records`` counts data
    records and ``bad_records`` the invalid ones.
    """
    data = F.col("record") > 0
    header = F.first("header", ignorenulls=True)
    files = typed.groupBy("file_id").agg(
        F.first("run_id").alias("run_id"), F.first("path").alias("path"), header.alias("header"),
        F.count_if(data).alias("records"), F.count_if(data & ~F.col("valid")).alias("bad_records"),
        *[F.bool_or(data & F.col(c)).alias(c) for c in ("long_row", "bad_datetime", "bad_number")])
    bound = all_of(F.array_contains("header", name) for name in REQUIRED_COLUMNS)
    status = (F.when(F.col("header").isNull(), "zero_byte").when(~bound, "missing_column")
              .when(F.col("long_row"), "long_row").when(F.col("bad_datetime"), "bad_datetime")
              .when(F.col("bad_number"), "bad_number").when(F.col("records") == 0, "header_only").otherwise("ok"))
    return files.select("file_id", "run_id", "path", status.alias("status"), "records", "bad_records")


def header_variants(headers: DataFrame) -> DataFrame:
    """Distinct header texts (fields joined with ','), files using each, and whether it binds."""
    text = F.coalesce(F.array_join("header", ","), F.lit(""))
    binds = F.coalesce(all_of(F.array_contains("header", n) for n in REQUIRED_COLUMNS),
                       F.lit(False))
    return (headers.select(text.alias("header"), binds.alias("binds"))
            .groupBy("header").agg(F.count(F.lit(1)).alias("files"), F.first("binds").alias("binds"))
            .select("header", "files", "binds"))
