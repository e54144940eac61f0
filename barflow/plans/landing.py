"""Reports over landed CSV files: listing, scanning, typing and validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barflow.operators.validation import header_bindings, header_variants, type_records
from barflow.plans.load import QUARANTINE, failing_files, stage_files
from barflow.sinks import LoadedTable, job_tables
from barflow.sources.landing import discover_csv, loadable_files, scan_headers, scan_records
from barflow.sources.tables import landing_files

# Loadable files: relative name (after the third '/') is a '.csv' with no '/'.
CSV_DISCOVER_SQL = """
SELECT run_id, path, CAST(octet_length(content) AS BIGINT) AS size_bytes
FROM landing_files
WHERE regexp_extract(path, '^[^/]*/[^/]*/[^/]*/(.*)$', 1) LIKE '%.csv'
  AND regexp_extract(path, '^[^/]*/[^/]*/[^/]*/(.*)$', 1) NOT LIKE '%/%'
"""


def csv_discover_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the landed CSV files a load reads, with their sizes."""
    return discover_csv(landing_files(spark, tables_dir))


def csv_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text cells of every data record of every loadable landed CSV."""
    return scan_records(loadable_files(landing_files(spark, tables_dir)))


def ohlcv_select_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the six required columns bind in each loadable file's header."""
    return header_bindings(scan_headers(loadable_files(landing_files(spark, tables_dir))))


def ohlcv_cast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed record typed to a wall-clock timestamp and five doubles."""
    typed = type_records(scan_records(loadable_files(landing_files(spark, tables_dir))))
    return typed.select("file_id", "record", "valid", "datetime",
                        "open", "high", "low", "close", "volume")


def landing_file_validation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status (first failed check, else header_only/ok) of each loadable file; failing ones go to quarantine."""
    name, folder = job_tables(spark, "landing_file_validation")
    _, statuses = stage_files(loadable_files(landing_files(spark, tables_dir)))
    quarantine = LoadedTable(spark, f"{name}_quarantine", f"{folder}/quarantine", QUARANTINE)
    quarantine.append(failing_files(statuses), "first")
    return statuses.select("file_id", "run_id", "status", "records", "bad_records")


def header_variant_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct headers among loadable files, their use and whether they bind."""
    return header_variants(scan_headers(loadable_files(landing_files(spark, tables_dir))))
