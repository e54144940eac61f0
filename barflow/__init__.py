"""barflow: load, curate and analyse hourly market price bars with Spark.

The package turns downloaded ZIP archives of price-bar CSV files into a raw
bar table, rebuilds a curated price table from it without ever exposing a
half-written result, and runs quality, resampling and time-series analytics
over the current version of every bar.

Layout:

* ``sources``   -- readers: named tables, landed CSV files, ZIP archives, JDBC.
* ``functions`` -- column expressions shared by many jobs (typing, symbols,
  time arithmetic, finite checks).
* ``operators`` -- DataFrame-to-DataFrame building blocks (validation,
  current bars, resampling, returns, indicators, sketches, models).
* ``sinks``     -- catalog tables that change in one step, and a JDBC writer.
* ``plans``     -- the jobs a data team runs, each taking ``(spark, tables_dir)``.
* ``streaming`` -- Structured Streaming versions of the ingest and upsert jobs.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
