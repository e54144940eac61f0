"""The curated price table: its projection, rebuilds, diffs and snapshot bookkeeping.

Curated holds one row per raw bar: the bar's hour as ``date`` and its close
as an exact decimal ``price_usd``, under surrogate ids that never repeat
across refreshes. A refresh adds the rows of new raw loads, or rebuilds the
table where it doesn't follow from the raw one. Either way the change appears
in one step, and a failed refresh changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.functions.bars import to_price_decimal
from barflow.operators.ids import with_consecutive_ids
from barflow.schemas import CURATED
from barflow.sinks import LoadedTable, job_tables, point_table
from barflow.sources.tables import curated_prices, load_runs, raw_bars

CURATED_PROJECT_SQL = "SELECT datetime AS date, close AS price_usd FROM raw_bars"


def curate(raw: DataFrame) -> DataFrame:
    """The transform's projection: ``date`` = datetime, ``price_usd`` = close, as doubles."""
    return raw.select(F.col("datetime").alias("date"), F.col("close").alias("price_usd"))


def curated_project_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw bar's hour and close as date and price_usd, nothing else changed."""
    return curate(raw_bars(spark, tables_dir))


def curated_rows(raw: DataFrame) -> DataFrame:
    """``date, price_usd`` of the curated table for every raw row, price as DECIMAL(38,18)."""
    return raw.select(F.col("datetime").alias("date"),
                      to_price_decimal("close").alias("price_usd"))


def _numbered(raw: DataFrame, curated: LoadedTable) -> tuple[DataFrame, int]:
    """Curated rows with ids above all that were ever given out, the ``load`` of each, and the highest id now."""
    rows = raw.select(F.col("datetime").alias("date"), to_price_decimal("close").alias("price_usd"), "load")
    return with_consecutive_ids(rows, curated.last_id())


def rebuild_curated(raw: DataFrame, loads: list[str], curated: LoadedTable) -> None:
    """Replaces all of curated by the rows of ``raw``, whose column ``load`` names their loads, in one step.

    The highest id is kept even if there are no rows.
    """
    numbered, top = _numbered(raw, curated)
    curated.replace(numbered, loads or ["none"], top)


def refresh_curated(raw: LoadedTable, curated: LoadedTable) -> list[str]:
    """Brings curated up to date with ``raw``, in one step; returns the raw loads whose rows it wrote.

    If all of curated came from loads that raw still has, only the rows of
    newer loads are added, else the table is rebuilt from all of raw.
    """
    have, known = raw.loads(), curated.loads()
    if not known or not known.keys() <= have.keys():
        rebuild_curated(raw.read_loads(), list(have), curated)
        return list(have)
    new = [load for load in have if load not in known]
    if new:
        folder, top = stage_curated(raw.read_loads().where(F.col("load").isin(new)), curated)
        curated.show(folder, new, dict.fromkeys(new, top))
    return new


def stage_curated(raw: DataFrame, curated: LoadedTable) -> tuple[str, int]:
    """Writes the curated rows of any number of raw loads, and shows none of them yet; returns their folder and highest id.

    Each load can then be shown by itself, with that id, which keeps later ones above all that were given out.
    """
    numbered, top = _numbered(raw, curated)
    return curated.stage(numbered), top


PRICE_TO_DECIMAL_SQL = """
SELECT datetime, close,
       CASE WHEN isfinite(close) THEN CAST(CAST(close AS VARCHAR) AS DECIMAL(38, 18)) END
         AS price_usd
FROM raw_bars
"""


def price_to_decimal_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw close beside its exact DECIMAL(38,18) price (NULL for NaN and infinities)."""
    return raw_bars(spark, tables_dir).select(
        "datetime", "close", to_price_decimal("close").alias("price_usd"))


def keep_previous(curated: LoadedTable, rows: DataFrame) -> None:
    """Fills a new curated table with the rows of an earlier one, whose ids it goes on from."""
    curated.append(rows, "previous", rows.agg(F.max("id")).first()[0] or 0)


def transform_curated_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild curated from the whole raw table under new ids; return it."""
    name, folder = job_tables(spark, "transform_curated")
    curated = LoadedTable(spark, f"{name}_curated", f"{folder}/curated", CURATED)
    keep_previous(curated, curated_prices(spark, tables_dir))
    rebuild_curated(raw_bars(spark, tables_dir).withColumn("load", F.lit("first")), ["first"], curated)
    return curated.read()


# New pairs cast through text: the shortest decimal text of the double.
CURATED_SNAPSHOT_DIFF_SQL = """
WITH n AS (SELECT datetime AS date,
                  CASE WHEN isfinite(close)
                       THEN CAST(CAST(close AS VARCHAR) AS DECIMAL(38, 18)) END AS price_usd
           FROM raw_bars),
u AS (SELECT date, price_usd, 1 AS o, 0 AS n FROM curated_prices
      UNION ALL SELECT date, price_usd, 0, 1 FROM n)
SELECT date, price_usd, CAST(sum(o) AS BIGINT) AS old_count, CAST(sum(n) AS BIGINT) AS new_count
FROM u GROUP BY 1, 2 HAVING sum(o) <> sum(n)
"""


def snapshot_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """(date, price_usd) pairs whose count differs between two curated states.

    One aggregation over both sides tagged by origin; grouping treats NULL
    as equal to NULL, and no join is needed.
    """
    tagged = (old.select("date", "price_usd", F.lit(1).alias("o"), F.lit(0).alias("n"))
              .unionByName(new.select("date", "price_usd", F.lit(0).alias("o"), F.lit(1).alias("n"))))
    return (tagged.groupBy("date", "price_usd")
            .agg(F.sum("o").cast("long").alias("old_count"), F.sum("n").cast("long").alias("new_count"))
            .filter(F.col("old_count") != F.col("new_count")))


def curated_snapshot_diff_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a refresh would change in curated, as differing pair counts."""
    return snapshot_diff(curated_prices(spark, tables_dir),
                         curated_rows(raw_bars(spark, tables_dir)))


REATTACH_LATEST_SNAPSHOT_SQL = """
SELECT snapshot_path, run_id, feed, run_date, ended_at FROM load_runs
WHERE task = 'transform' AND state = 'success' AND snapshot_path IS NOT NULL
  AND ended_at IS NOT NULL
ORDER BY ended_at DESC, attempt_id DESC LIMIT 1
"""


def latest_snapshot(attempts: DataFrame) -> DataFrame:
    """The snapshot of the latest-ending successful transform attempt (ties: larger id).

    A global ``max_by`` aggregation: each task keeps one candidate, so the
    final step compares one row per task. Empty when no attempt qualifies.
    """
    ok = attempts.filter((F.col("task") == "transform") & (F.col("state") == "success")
                         & F.col("snapshot_path").isNotNull() & F.col("ended_at").isNotNull())
    best = F.max_by(F.struct("snapshot_path", "run_id", "feed", "run_date", "ended_at"),
                    F.struct("ended_at", "attempt_id"))
    return (ok.agg(best.alias("b")).filter(F.col("b").isNotNull())
            .select("b.snapshot_path", "b.run_id", "b.feed", "b.run_date", "b.ended_at"))


def reattach_curated(spark: SparkSession, attempts: DataFrame, table: str,
                     base_dir: str = "") -> DataFrame:
    """Point catalog table ``table`` at the latest successful snapshot; return that choice.

    Older snapshot folders are left in place for readers still using them.
    A relative snapshot path is resolved against ``base_dir``.
    """
    chosen = latest_snapshot(attempts).first()
    if chosen is not None:
        path = chosen["snapshot_path"]
        if base_dir and not path.startswith("/") and "://" not in path:
            path = f"{base_dir.rstrip('/')}/{path}"
        point_table(spark, table, path, CURATED)
    return latest_snapshot(attempts)


def reattach_latest_snapshot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Point the catalog's curated table at the snapshot readers should see after a restart."""
    name, _ = job_tables(spark, "reattach")
    return reattach_curated(spark, load_runs(spark, tables_dir), f"{name}_curated", base_dir=tables_dir)


RUN_HISTORY_REPORT_SQL = """
WITH r AS (
  SELECT run_id, any_value(feed) AS feed, any_value(run_date) AS run_date,
         bool_or(state = 'running') AS stopped,
         count(DISTINCT task) FILTER (WHERE state = 'success' AND task IN
           ('prepare', 'download', 'extract', 'load_raw', 'transform')) = 5 AS complete
  FROM load_runs GROUP BY run_id),
f AS (
  SELECT feed, count(*) AS runs,
         count(*) FILTER (WHERE NOT stopped AND complete) AS complete_runs,
         count(*) FILTER (WHERE NOT stopped AND NOT complete) AS failed_runs,
         count(*) FILTER (WHERE stopped) AS stopped_runs,
         max(run_date) FILTER (WHERE NOT stopped AND complete) AS last_complete_date
  FROM r GROUP BY feed),
t AS (SELECT feed, count(*) FILTER (WHERE try_number > 1) AS retries FROM load_runs GROUP BY feed)
SELECT f.feed, f.runs, f.complete_runs, f.failed_runs, f.stopped_runs, t.retries,
       f.last_complete_date
FROM f JOIN t USING (feed)
"""

TASKS = ("prepare", "download", "extract", "load_raw", "transform")


def run_history(attempts: DataFrame) -> DataFrame:
    """Per feed: runs, complete/failed/stopped runs, retries and the last complete day."""
    ok_task = F.when((F.col("state") == "success") & F.col("task").isin(*TASKS), F.col("task"))
    runs = (attempts.groupBy("run_id")
            .agg(F.first("feed").alias("feed"), F.first("run_date").alias("run_date"),
                 F.bool_or(F.col("state") == "running").alias("stopped"),
                 (F.count_distinct(ok_task) == len(TASKS)).alias("complete"),
                 F.count_if(F.col("try_number") > 1).alias("retries")))
    done = ~F.col("stopped") & F.col("complete")
    return (runs.groupBy("feed")
            .agg(F.count(F.lit(1)).alias("runs"),
                 F.count_if(done).alias("complete_runs"),
                 F.count_if(~F.col("stopped") & ~F.col("complete")).alias("failed_runs"),
                 F.count_if("stopped").alias("stopped_runs"),
                 F.sum("retries").cast("long").alias("retries"),
                 F.max(F.when(done, F.col("run_date"))).alias("last_complete_date")))


def run_history_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary of each feed's daily runs from the task log."""
    return run_history(load_runs(spark, tables_dir))
