"""Running a file stream with a per-batch function until the input is drained."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def arrivals(spark: SparkSession, folder: str, schema: T.StructType,
             files_per_batch: int | None = None) -> DataFrame:
    """A stream of the rows of Parquet files arriving in ``folder``, oldest file first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def batch_tag(spark: SparkSession, batch_id: int) -> str:
    """A name for a micro-batch that no other stream, and no restart from an empty checkpoint, uses."""
    stream = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    return f"{stream or 'batch'}-{batch_id}"


def drain(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str,
          name: str | None = None) -> None:
    """Process everything available now, batch by batch, then stop.

    Restarting with the same ``checkpoint`` resumes after the last committed
    batch; a batch that was running when the job stopped is run again with
    the same id.
    """
    writer = (stream.writeStream.foreachBatch(process)
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    writer.start().awaitTermination()
