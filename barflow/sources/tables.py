"""Reading the named Parquet tables a deployment keeps in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``; filters and projections push into the scan."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def raw_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_bars")


def landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landing_files")


def price_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "price_archives")


def curated_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "curated_prices")


def load_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "load_runs")
