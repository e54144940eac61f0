"""Reading a table from a relational database in parallel over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_read_options(url: str, table: str, partition_column: str | None = None,
                      lower_bound=None, upper_bound=None, num_partitions: int | None = None,
                      fetch_size: int = 10_000, **options) -> dict[str, str]:
    """Reader options for a parallel, type-faithful JDBC scan.

    Zone-less database timestamps are read as ``TIMESTAMP_NTZ`` so their
    wall-clock value never moves with the session time zone. With a
    partition column, Spark issues ``num_partitions`` range queries; rows
    below the lower bound or NULL go to the first range and rows above the
    upper bound to the last, so bounds only shape the split and never drop
    or repeat a row.
    """
    opts = {"url": url, "dbtable": table, "fetchsize": str(fetch_size),
            "preferTimestampNTZ": "true"}
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partition column needs bounds and a partition count")
        opts.update({"partitionColumn": partition_column, "lowerBound": str(lower_bound),
                     "upperBound": str(upper_bound), "numPartitions": str(num_partitions)})
    opts.update({k: str(v) for k, v in options.items()})
    return opts


def scan_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              num_partitions: int | None = None, **options) -> DataFrame:
    """Read ``table`` over JDBC, split into ``num_partitions`` parallel range reads.

    When ``partition_column`` is given without bounds, its minimum and
    maximum are first fetched with one small aggregate query pushed to the
    database. ``options`` are passed to the reader (user, password, driver).
    """
    lower = options.pop("lower_bound", None)
    upper = options.pop("upper_bound", None)
    if partition_column is not None and (lower is None or upper is None):
        bounds = (spark.read.format("jdbc")
                  .options(**jdbc_read_options(
                      url, f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi"
                           f" FROM {table}) b", **options))
                  .load().first())
        lower, upper = bounds["lo"], bounds["hi"]
        if lower is None:
            partition_column = None
    opts = jdbc_read_options(url, table, partition_column, lower, upper,
                             num_partitions if partition_column else None, **options)
    return spark.read.format("jdbc").options(**opts).load()
