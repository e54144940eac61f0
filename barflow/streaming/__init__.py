"""Structured Streaming versions of the ingest and upsert jobs.

Each stream reads a folder where rows of a table arrive as Parquet files
(landed files, downloaded archives or raw bars), in arrival order, and hands
every micro-batch to ``foreachBatch``. The batch is processed with the same
operators as the batch jobs. Its rows are a load named after the batch, or are
merged in a way that allows repetition, so a batch that is run again after a
stop changes nothing. Progress lives in the query's checkpoint folder.
"""
