"""Jobs over the raw bar table: quality, quarantine, dedup, upsert, export, sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barflow.operators import quality, sketches
from barflow.operators.current import CURRENT_COLUMNS, current_bars, keyed_bars, merge_latest
from barflow.plans.sql import CURRENT_BARS_SQL, blank, norm
from barflow.schemas import CURRENT_BARS, RAW_BARS
from barflow.sinks import KeyedTable, LoadedTable, job_tables, replace_export
from barflow.sources.tables import raw_bars

RAW_APPEND_SQL = "SELECT * FROM raw_bars UNION ALL SELECT * FROM raw_bars"


def raw_append_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the raw rows twice to a new raw table, as a rerun of a load does; read it back.

    Each append is one commit and nothing deduplicates, so a rerun doubles
    every row (use ``raw_dedup_rebuild_job`` to undo that).
    """
    name, folder = job_tables(spark, "raw_append")
    table = LoadedTable(spark, f"{name}_raw", f"{folder}/raw", RAW_BARS)
    rows = raw_bars(spark, tables_dir)
    table.append(rows, "load-1")
    table.append(rows, "load-2")
    table.append(rows, "load-1")  # a replay of the first load is skipped
    return table.read()


RAW_BAR_QUALITY_REPORT_SQL = f"""
WITH c AS (
  SELECT source, count(*) AS rows,
    count(*) FILTER (WHERE datetime IS NULL) AS missing_datetime,
    count(*) FILTER (WHERE datetime IS NOT NULL AND date_trunc('hour', datetime) <> datetime)
      AS off_hour,
    count(*) FILTER (WHERE {blank()}) AS missing_symbol,
    count(*) FILTER (WHERE open IS NULL OR isnan(open) OR high IS NULL OR isnan(high)
                        OR low IS NULL OR isnan(low) OR close IS NULL OR isnan(close)
                        OR volume IS NULL OR isnan(volume)) AS missing_measure,
    count(*) FILTER (WHERE isinf(open) OR isinf(high) OR isinf(low) OR isinf(close)
                        OR isinf(volume)) AS infinite_measure,
    count(*) FILTER (WHERE NOT isnan(high) AND NOT isnan(low) AND high < low) AS high_below_low,
    count(*) FILTER (WHERE volume < 0) AS negative_volume
  FROM raw_bars GROUP BY source),
d AS (SELECT source, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM raw_bars) GROUP BY 1)
SELECT c.*, c.rows - d.distinct_rows AS exact_copies FROM c JOIN d USING (source)
"""


def raw_bar_quality_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Defect counts of the raw table per source."""
    return quality.quality_report(raw_bars(spark, tables_dir))


BAR_QUARANTINE_SQL = f"""
SELECT datetime, open, high, low, close, volume, symbol, source, loaded_at,
  CASE
    WHEN datetime IS NULL THEN 'no_datetime'
    WHEN date_trunc('hour', datetime) <> datetime THEN 'off_hour'
    WHEN {blank()} THEN 'no_symbol'
    WHEN NOT (coalesce(isfinite(open) AND open > 0, false)
              AND coalesce(isfinite(high) AND high > 0, false)
              AND coalesce(isfinite(low) AND low > 0, false)
              AND coalesce(isfinite(close) AND close > 0, false)) THEN 'bad_price'
    WHEN NOT coalesce(isfinite(volume) AND volume >= 0, false) THEN 'bad_volume'
    WHEN high < low OR open < low OR open > high OR close < low OR close > high
      THEN 'inconsistent'
  END AS reason
FROM raw_bars
"""


def split_quarantine(raw: DataFrame, clean: LoadedTable, held: LoadedTable, load: str) -> None:
    """Appends usable rows to ``clean`` and the others, with their reason, to ``held``."""
    tagged = quality.quarantine_reason(raw)
    clean.append(tagged.where("reason IS NULL"), load)
    held.append(tagged.where("reason IS NOT NULL"), load)


def bar_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag every raw row with the first rule it breaks; keep clean and quarantined tables."""
    name, folder = job_tables(spark, "bar_quarantine")
    schema = T.StructType([*RAW_BARS.fields, T.StructField("reason", T.StringType())])
    clean, held = [LoadedTable(spark, f"{name}_{kind}", f"{folder}/{kind}", schema) for kind in ("clean", "quarantine")]
    split_quarantine(raw_bars(spark, tables_dir), clean, held, "first")
    return clean.read().unionByName(held.read())


RAW_DEDUP_REBUILD_SQL = "SELECT DISTINCT * FROM raw_bars"


def dedup_raw(raw: LoadedTable) -> None:
    """Replaces the raw table by one copy of each distinct row, in one step.

    Rows equal in every column (NULL equals NULL, NaN equals NaN) are copies;
    Spark's grouping treats both that way. Duplicates are dropped per task
    before the shuffle, so repeated loads shrink early.
    """
    raw.replace(raw.read().dropDuplicates().withColumn("load", F.lit("distinct")), ["distinct"])


def raw_dedup_rebuild_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the raw table without repeated rows, replacing it in one step."""
    name, folder = job_tables(spark, "raw_dedup")
    table = LoadedTable(spark, f"{name}_raw", f"{folder}/raw", RAW_BARS)
    table.append(raw_bars(spark, tables_dir), "first")
    dedup_raw(table)
    return table.read()


def with_month(bars: DataFrame) -> DataFrame:
    return bars.withColumn("month", F.trunc(F.to_date("datetime"), "MM"))


def upsert_current(table: KeyedTable, raw_batch: DataFrame) -> list[str]:
    """Merges a batch of raw rows into the current-bar table (latest load wins); returns the months it touched."""
    return table.upsert(with_month(keyed_bars(raw_batch)), lambda rows: with_month(merge_latest(rows)))


def current_table(spark: SparkSession, name: str, folder: str) -> KeyedTable:
    """A current-bar table keyed by (source, symbol, datetime), upserted month by month."""
    schema = T.StructType([*CURRENT_BARS.fields, T.StructField("month", T.DateType())])
    return KeyedTable(spark, name, folder, schema, part="month")


def bar_merge_latest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert all raw rows into a keyed current-bar table and read it back."""
    name, folder = job_tables(spark, "bar_merge_latest")
    table = current_table(spark, f"{name}_current", f"{folder}/current")
    upsert_current(table, raw_bars(spark, tables_dir))
    return table.read().select(*CURRENT_COLUMNS)


CONFLICTING_BAR_REPORT_SQL = f"""
WITH k AS (SELECT source, {norm()} AS symbol, datetime, open, high, low, close, volume
           FROM raw_bars WHERE datetime IS NOT NULL AND NOT {blank()}),
v AS (SELECT source, symbol, datetime, open, high, low, close, volume, count(*) AS rows
      FROM k GROUP BY ALL)
SELECT source, symbol, datetime, count(*) AS versions, CAST(sum(rows) AS BIGINT) AS rows,
       min(close) FILTER (WHERE NOT isnan(close)) AS min_close,
       max(close) FILTER (WHERE NOT isnan(close)) AS max_close
FROM v GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""


def conflicting_bar_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars delivered with more than one differing set of values."""
    return quality.conflicting_bars(raw_bars(spark, tables_dir))


LATE_ARRIVAL_REPORT_SQL = """
WITH l AS (SELECT source, epoch_us(loaded_at) - epoch_us(datetime) - 3600000000 AS us
           FROM raw_bars WHERE datetime IS NOT NULL),
r AS (SELECT source, us, row_number() OVER (PARTITION BY source ORDER BY us) AS k,
             count(*) OVER (PARTITION BY source) AS n FROM l)
SELECT source, count(*) AS bars, count(*) FILTER (WHERE us > 172800000000) AS late_bars,
       CAST(max(us) AS DOUBLE) / 3600000000 AS max_lateness_hours,
       CAST(max(us) FILTER (WHERE k = CAST(ceil(n / 2) AS BIGINT)) AS DOUBLE) / 3600000000
         AS median_lateness_hours
FROM r GROUP BY source
"""


def late_arrival_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late bars reach the raw table, per source."""
    return quality.late_arrivals(raw_bars(spark, tables_dir))


SYMBOL_NORMALIZATION_REPORT_SQL = f"""
SELECT symbol AS variant, {norm()} AS normalized, count(*) AS rows,
       count(DISTINCT source) AS sources
FROM raw_bars WHERE symbol IS NOT NULL GROUP BY symbol
"""


def symbol_normalization_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticker spellings and the normalized symbols they map to."""
    return quality.symbol_variants(raw_bars(spark, tables_dir))


HEAVY_HITTER_SYMBOLS_SQL = f"""
WITH s AS (SELECT CASE WHEN NOT {blank()} THEN {norm()} END AS symbol FROM raw_bars),
t AS (SELECT count(*) AS n FROM s)
SELECT symbol, count(*) AS rows FROM s, t WHERE symbol IS NOT NULL
GROUP BY symbol, t.n HAVING count(*) >= 0.01 * t.n
"""


def heavy_hitter_symbols_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assets holding at least 1% of raw rows, with their row counts."""
    return sketches.heavy_hitters(raw_bars(spark, tables_dir), share=0.01)


def approx_distinct_hours_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct asset-hour pairs delivered per source."""
    return sketches.approx_distinct_hours(raw_bars(spark, tables_dir))


def sampled_bar_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A reproducible 1% Bernoulli sample of raw rows for manual audit."""
    return sketches.bernoulli_sample(raw_bars(spark, tables_dir), fraction=0.01, seed=17)


RAW_PARTITIONED_EXPORT_SQL = f"""
WITH cur AS ({CURRENT_BARS_SQL})
SELECT source, symbol, CAST(date_trunc('month', datetime) AS DATE) AS month, datetime,
       open, high, low, close, volume, loaded_at
FROM cur
"""

EXPORT_COLUMNS = ["source", "symbol", "month", "datetime", "open", "high", "low", "close",
                  "volume", "loaded_at"]


def symbol_folder_key(symbol: F.Column) -> F.Column:
    """A folder-safe partition value for a ticker.

    Plain tickers (letters, digits, '.', '-', '_', at most 64 characters) are
    used as they are; anything else (spaces, non-ASCII letters, long junk
    text) becomes a hash, so no partition name exceeds file-system limits.
    The exact ticker always stays in the data files.
    """
    plain = symbol.rlike(r"^[A-Za-z0-9._-]{1,64}$")
    return F.when(plain, symbol).otherwise(
        F.concat(F.lit("x-"), F.sha2(symbol.cast("binary"), 256).substr(1, 32)))


def export_rows(current: DataFrame) -> DataFrame:
    return current.withColumn("month", F.trunc(F.to_date("datetime"), "MM")).select(*EXPORT_COLUMNS)


def export_partitioned(current: DataFrame, name: str, folder: str) -> None:
    """Publishes current bars as Parquet partitioned by ticker and month, in place of the old export."""
    keyed = (export_rows(current).withColumn("symbol_key", symbol_folder_key(F.col("symbol")))
             .withColumn("month_key", F.col("month")))
    # Rows are clustered by folder first (adaptive execution splits a large one
    # over several tasks), so that a folder gets a few files, not one per task.
    replace_export(keyed.hint("rebalance", "symbol_key", "month_key"), name, folder, ["symbol_key", "month_key"])


def raw_partitioned_export_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish current bars partitioned by asset and month; return them read back."""
    name, folder = job_tables(spark, "raw_export")
    export_partitioned(current_bars(raw_bars(spark, tables_dir)), f"{name}_export", folder)
    return spark.table(f"{name}_export").select(*EXPORT_COLUMNS)
