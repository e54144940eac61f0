"""Streams of landed files and downloaded archives into the raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barflow.plans.daily import accepted_archives
from barflow.plans.load import QUARANTINE, load_files
from barflow.schemas import LOADED_BARS, MEASURES, REJECTED
from barflow.sinks import LoadedTable
from barflow.sources.archives import UNPACKED
from barflow.sources.landing import loadable_files
from barflow.streaming.common import arrivals, batch_tag, drain

ARCHIVE_BARS = T.StructType([
    T.StructField("archive_id", T.LongType()),
    T.StructField("member", T.StringType()),
    T.StructField("datetime", T.TimestampNTZType()),
    *[T.StructField(m, T.DoubleType()) for m in MEASURES],
])


def ingest_landing_stream(spark: SparkSession, source: str, schema: T.StructType, name: str, folder: str,
                          files_per_batch: int | None = None) -> LoadedTable:
    """Loads landed files as they arrive: good ones to ``<name>_raw``, bad ones to ``<name>_quarantine``.

    ``source`` is a folder of Parquet files of landed-file rows (``file_id,
    run_id, path, modified_at, content``). Each file is judged on its own. The
    tables' files and the stream's progress lie below ``folder``.
    """
    raw = LoadedTable(spark, f"{name}_raw", f"{folder}/raw", LOADED_BARS)
    quarantine = LoadedTable(spark, f"{name}_quarantine", f"{folder}/quarantine", QUARANTINE)

    def process(batch: DataFrame, batch_id: int) -> None:
        load_files(loadable_files(batch), raw, quarantine, batch_tag(spark, batch_id))

    drain(arrivals(spark, source, schema, files_per_batch), process, f"{folder}/progress")
    return raw


def ingest_archive_stream(spark: SparkSession, source: str, schema: T.StructType, name: str, folder: str,
                          files_per_batch: int | None = None) -> LoadedTable:
    """Loads downloaded archives as they arrive, each archive as one load of ``<name>_raw``.

    ``source`` is a folder of Parquet files of archive rows (``archive_id,
    feed, archive_path, fetched_at, payload``). An archive that fails its
    checks, or holds a loadable CSV that fails, appends nothing and is
    listed in ``<name>_rejected`` with its reason.
    """
    raw = LoadedTable(spark, f"{name}_raw", f"{folder}/raw", ARCHIVE_BARS)
    landing = LoadedTable(spark, f"{name}_landing", f"{folder}/landing", UNPACKED)
    rejected = LoadedTable(spark, f"{name}_rejected", f"{folder}/rejected", REJECTED)

    def process(batch: DataFrame, batch_id: int) -> None:
        runs, typed = accepted_archives(batch, landing, rejected, batch_tag(spark, batch_id))
        rows = typed.select(F.col("run_id").alias("archive_id"), F.col("path").alias("member"), "datetime", *MEASURES,
                            F.concat(F.lit("archive-"), F.col("run_id").cast("string")).alias("load"))
        raw.append_each(rows, [f"archive-{run}" for run in runs])

    drain(arrivals(spark, source, schema, files_per_batch), process, f"{folder}/progress")
    return raw
