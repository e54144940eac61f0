"""Loading landed CSV files into the raw bar table.

A load reads and types every loadable file once, keeps the typed rows in the
shared checkpoint folder and judges the files from them. Acceptance is decided
either per run (one bad file rejects its whole run) or per file (bad files go
to quarantine, good ones load). Each accepted run becomes one load of the raw
table, which appears whole or not at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from barflow.functions.bars import normalize_symbol, to_price_decimal
from barflow.operators.current import keyed_bars
from barflow.operators.quality import quarantine_reason
from barflow.operators.validation import ACCEPTED_STATUSES, classify_files, type_records
from barflow.schemas import LOAD_RUNS, LOADED_BARS, MEASURES, RAW_DECIMAL, REJECTED
from barflow.session import shared_root
from barflow.sinks import LoadedTable, job_tables
from barflow.sources.landing import is_loadable_name, loadable_files, scan_files
from barflow.sources.tables import landing_files, load_runs, raw_bars

LOADED_COLUMNS = ["run_id", "path", "datetime", *MEASURES]


def run_name(run: Column) -> Column:
    """The name of a run's load."""
    return F.concat(F.lit("run-"), run.cast("string"))


def stage_files(files: DataFrame, carry: tuple[str, ...] = (), extra: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Reads and types loadable files once; returns their records and their statuses.

    ``files``: ``file_id, run_id, path, content`` and the columns to ``carry``. Both results are kept in the
    checkpoint folder, so that no file is read again for what follows.
    """
    shared_root(files.sparkSession)
    typed = type_records(scan_files(files, carry=("run_id", "path", *carry), extra=extra)).checkpoint()
    return typed.where("record > 0"), classify_files(typed).checkpoint()


def judge_runs(statuses: DataFrame) -> tuple[list[int], DataFrame]:
    """The accepted runs in order of their ids, and the files that rejected the others as ``REJECTED`` rows.

    A run is accepted if all of its loadable files are ``ok`` or ``header_only``.
    """
    good = F.col("status").isin(*ACCEPTED_STATUSES)
    accepted = statuses.groupBy("run_id").agg(F.bool_and(good).alias("good")).where("good").orderBy("run_id")
    # One id per run, each of which is a load of its own.
    return ([row["run_id"] for row in accepted.select("run_id").collect()],
            statuses.where(~good).select("run_id", "status", F.col("path").alias("detail")))


def load_landed_runs(files: DataFrame, raw: LoadedTable, rejected: LoadedTable) -> list[int]:
    """Appends every run without a failing file to ``raw``, each as one load; returns the accepted runs.

    ``rejected`` gets the failing files of the others.
    Runs that ``raw`` holds already are skipped.
    """
    typed, statuses = stage_files(files)
    runs, failing = judge_runs(statuses)
    rejected.append(failing)
    raw.append_each(typed.withColumn("load", run_name(F.col("run_id"))), [f"run-{run}" for run in runs])
    return runs


def load_raw_bars_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load each run's landed CSVs as one all-or-nothing append; return the appended rows."""
    name, folder = job_tables(spark, "load_raw_bars")
    raw = LoadedTable(spark, f"{name}_raw", f"{folder}/raw", LOADED_BARS)
    rejected = LoadedTable(spark, f"{name}_rejected", f"{folder}/rejected", REJECTED)
    load_landed_runs(loadable_files(landing_files(spark, tables_dir)), raw, rejected)
    return raw.read()


QUARANTINE = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("status", T.StringType()),
])


def failing_files(statuses: DataFrame) -> DataFrame:
    """The files that no load may append."""
    return statuses.where(~F.col("status").isin(*ACCEPTED_STATUSES)).select(QUARANTINE.fieldNames())


def load_files(files: DataFrame, raw: LoadedTable, quarantine: LoadedTable, batch: str | None = None) -> None:
    """Appends every good file to ``raw``, whatever else its run holds, and bad ones to ``quarantine``.

    Both get the load ``batch`` if it is named, the raw table last; a batch that it holds is skipped.
    """
    if batch in raw.loads():
        return
    typed, statuses = stage_files(files)
    quarantine.append(failing_files(statuses), batch)
    raw.append(typed.join(statuses.where("status = 'ok'"), "file_id", "left_semi"), batch)


def load_with_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load landed CSVs file by file: good files append, bad files go to quarantine."""
    name, folder = job_tables(spark, "load_with_quarantine")
    raw = LoadedTable(spark, f"{name}_raw", f"{folder}/raw", LOADED_BARS)
    load_files(loadable_files(landing_files(spark, tables_dir)), raw,
               LoadedTable(spark, f"{name}_quarantine", f"{folder}/quarantine", QUARANTINE))
    return raw.read()


# -- runs that were interrupted --------------------------------------------------

def runs_needing_load(attempts: DataFrame, landing: DataFrame) -> DataFrame:
    """``run_id`` of landed runs with no successful ``load_raw`` attempt."""
    done = attempts.filter((F.col("task") == "load_raw") & (F.col("state") == "success"))
    return (landing.select("run_id").distinct()
            .join(done.select("run_id"), "run_id", "left_anti"))


def resume_loads(attempts: LoadedTable, landing: DataFrame, raw: LoadedTable, rejected: LoadedTable) -> DataFrame:
    """Finishes the raw loads that never committed, each run at most once; returns the rows this call appended.

    The runs to load are those without a successful ``load_raw`` attempt. Each
    accepted one is appended as one load, and then gets such an attempt, also
    if it had no rows or was unknown to the log. After a stop between the two,
    the next call finds the load in ``raw`` and only records the attempt.
    """
    log = attempts.read()
    pending = runs_needing_load(log, landing).checkpoint()
    before = raw.loads()
    runs = load_landed_runs(loadable_files(landing.join(pending, "run_id", "left_semi")), raw, rejected)
    # A landed path tells its feed and run date: landing/<feed>/<run date>/<name>.
    landed = (landing.join(pending, "run_id", "left_semi").groupBy("run_id").agg(F.min("path").alias("path"))
              .select("run_id", F.split_part("path", F.lit("/"), F.lit(2)).alias("feed"),
                      F.split_part("path", F.lit("/"), F.lit(3)).try_cast("date").alias("run_date")))
    tries = log.where("task = 'load_raw'").groupBy("run_id").agg(F.max("try_number").alias("tries"))
    start = log.agg(F.coalesce(F.max("attempt_id"), F.lit(0))).first()[0]
    number = {f"run-{run}": start + i for i, run in enumerate(runs, 1)}
    # One row per resumed run.
    ids = attempts.spark.createDataFrame([(run, number[f"run-{run}"]) for run in runs], "run_id long, attempt_id long")
    now = F.current_timestamp()
    done = ids.join(landed, "run_id").join(tries, "run_id", "left").select(
        "attempt_id", "run_id", "feed", "run_date", F.lit("load_raw").alias("task"),
        (F.coalesce("tries", F.lit(0)) + 1).cast("int").alias("try_number"), F.lit("success").alias("state"),
        now.alias("started_at"), now.alias("ended_at"), F.lit(None).cast("string").alias("snapshot_path"))
    if runs:
        attempts.append(done, f"resumed-{start}")
    new = [load for load in raw.loads() if load not in before]
    return raw.read_loads().where(F.col("load").isin(new)).drop("load")


def resume_interrupted_runs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load exactly the runs whose load_raw task never succeeded; return the appended rows."""
    name, folder = job_tables(spark, "resume_interrupted_runs")
    attempts = LoadedTable(spark, f"{name}_load_runs", f"{folder}/load_runs", LOAD_RUNS)
    attempts.append(load_runs(spark, tables_dir), "log")
    raw = LoadedTable(spark, f"{name}_raw", f"{folder}/raw", LOADED_BARS)
    return resume_loads(attempts, landing_files(spark, tables_dir), raw,
                        LoadedTable(spark, f"{name}_rejected", f"{folder}/rejected", REJECTED))


# -- files that came after their run was loaded ---------------------------------------

SEEN_FILES = T.StructType([*QUARANTINE.fields, T.StructField("load_name", T.StringType())])


def late_files(attempts: DataFrame, landing: DataFrame) -> DataFrame:
    """Loadable files that were modified after their run's last successful ``load_raw`` attempt had started."""
    loaded = (attempts.where("task = 'load_raw' AND state = 'success' AND started_at IS NOT NULL")
              .groupBy("run_id").agg(F.max("started_at").alias("load_time")))
    return (landing.where(is_loadable_name(F.col("path"))).join(loaded, "run_id")
            .where(F.col("modified_at") > F.col("load_time")).select("file_id", "run_id", "path", "content"))


def load_late_files(attempts: DataFrame, landing: DataFrame, raw: LoadedTable, seen: LoadedTable,
                    rejected: LoadedTable) -> DataFrame:
    """Appends files that a run's own load came too early for; returns the rows this call appended.

    The late files of a run are one load, all or nothing. ``seen`` records the
    loaded ones, which are never loaded again, also if further files of the run
    come later. Failing files are reported in ``rejected`` with their reason.
    """
    done = seen.read().select("file_id")
    typed, statuses = stage_files(late_files(attempts, landing).join(done, "file_id", "left_anti"))
    runs, failing = judge_runs(statuses)
    rejected.append(failing)
    # The same files always make a load of the same name.
    names = (statuses.groupBy("run_id").agg(F.hex(F.xxhash64(F.sort_array(F.collect_list("file_id")))).alias("files"))
             .select("run_id", F.concat_ws("-", F.lit("late"), "run_id", "files").alias("name")))
    accepted = set(runs)
    name_of = {row["run_id"]: row["name"] for row in names.orderBy("run_id").collect() if row["run_id"] in accepted}
    rows = typed.join(names.withColumnRenamed("name", "load"), "run_id")
    new = raw.append_each(rows, list(name_of.values()))
    if name_of:
        own = raw.spark.createDataFrame(list(name_of.items()), "run_id long, load_name string")
        loaded = statuses.join(own, "run_id").select("file_id", "run_id", "path", "status", "load_name")
        seen.append(loaded)
    return raw.read_loads().where(F.col("load").isin(new)).drop("load")


def load_late_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the files that reached a run's directory after its raw load had started; return their rows."""
    name, folder = job_tables(spark, "load_late_files")
    raw = LoadedTable(spark, f"{name}_raw", f"{folder}/raw", LOADED_BARS)
    return load_late_files(load_runs(spark, tables_dir), landing_files(spark, tables_dir), raw,
                           LoadedTable(spark, f"{name}_seen", f"{folder}/seen", SEEN_FILES),
                           LoadedTable(spark, f"{name}_rejected", f"{folder}/rejected", REJECTED))


# -- the raw table with ids and exact decimals ------------------------------------------

def load_raw_decimal(files: DataFrame, raw: LoadedTable, rejected: LoadedTable) -> list[str]:
    """Appends runs to a raw table of schema ``RAW_DECIMAL``, in order of their ids; returns the new loads.

    Runs are accepted as by ``load_landed_runs``, but one with a finite measure
    of 1e20 or more is rejected too (``too_large``). Ids go on above the highest
    one given out: a run's rows follow those of the runs before it, without a
    sort or a count of rows, as a record's place in its file is known.
    """
    typed, statuses = stage_files(files)
    known = raw.loads()
    large = typed.where(" OR ".join(f"abs({m}) >= 1e20 AND abs({m}) < double('Infinity')" for m in MEASURES))
    large = large.select("file_id").distinct().withColumn("large", F.lit(True))
    accepted = F.col("status").isin(*ACCEPTED_STATUSES)
    statuses = statuses.join(large, "file_id", "left").withColumn(
        "status", F.when(accepted & F.col("large"), "too_large").otherwise(F.col("status"))).drop("large").checkpoint()
    runs, failing = judge_runs(statuses)
    rejected.append(failing)
    records = {row[0]: row[1] for row in statuses.groupBy("run_id").agg(F.sum("records")).collect()}
    first, last_ids = [], {}
    top = max(known.values(), default=0)
    for run in runs:
        if f"run-{run}" not in known:
            first.append((run, top))
            top += records[run]
            last_ids[f"run-{run}"] = top
    if not first:
        return []
    # One row per run, then one per file.
    starts = raw.spark.createDataFrame(first, "run_id long, run_start long")
    before = Window.partitionBy("run_id").orderBy("file_id").rowsBetween(Window.unboundedPreceding, -1)
    files_from = statuses.join(starts, "run_id").select(
        "file_id", (F.col("run_start") + F.coalesce(F.sum("records").over(before), F.lit(0))).alias("start"))
    rows = typed.join(files_from, "file_id").select(
        (F.col("start") + F.col("record")).alias("id"), "datetime", *[to_price_decimal(m).alias(m) for m in MEASURES],
        run_name(F.col("run_id")).alias("load"))
    return raw.append_each(rows, list(last_ids), last_ids)


def load_raw_decimal_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load landed CSVs into a new raw table with ids and exact decimals; return it."""
    name, folder = job_tables(spark, "load_raw_decimal")
    raw = LoadedTable(spark, f"{name}_raw", f"{folder}/raw", RAW_DECIMAL)
    load_raw_decimal(loadable_files(landing_files(spark, tables_dir)), raw,
                     LoadedTable(spark, f"{name}_rejected", f"{folder}/rejected", REJECTED))
    return raw.read()


# -- bars that raw lacks although a file with them has landed -----------------------------

BACKFILLED = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("datetime", T.TimestampNTZType()),
    *[T.StructField(m, T.DoubleType()) for m in MEASURES],
    T.StructField("file_id", T.LongType()),
])


def backfill_missing_bars(landing: DataFrame, raw: DataFrame, added: LoadedTable) -> DataFrame:
    """Appends to ``added``, as one load, the usable bars of good files for which neither it nor ``raw`` has any version.

    The files need a column ``symbol``; their source is the feed in their
    path. Of several records for one bar, that of the file modified last
    counts, then of the greatest file id, then the later record. Returns the
    rows of this call.
    """
    typed, statuses = stage_files(loadable_files(landing), extra=("symbol",))
    good = statuses.where("status = 'ok'").join(landing.select("file_id", "modified_at"), "file_id").select("file_id", "modified_at")
    records = typed.join(good, "file_id").withColumn("source", F.split_part("path", F.lit("/"), F.lit(2)))
    usable = (quarantine_reason(records.withColumn("loaded_at", F.struct("modified_at", "file_id", "record")))
              .where("reason IS NULL").withColumn("symbol", normalize_symbol("symbol")))
    key = ["source", "symbol", "datetime"]
    held = keyed_bars(raw).select(key).unionByName(added.read().select(key))
    missing = (usable.join(held, key, "left_anti").groupBy(key)
               .agg(F.max_by(F.struct(*MEASURES, "loaded_at.file_id"), "loaded_at").alias("row")).select(*key, "row.*"))
    before = added.loads()
    added.append(missing)
    new = [load for load in added.loads() if load not in before]
    return added.read_loads().where(F.col("load").isin(new)).drop("load")


def backfill_missing_bars_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append every usable landed bar that raw lacks; return the appended rows."""
    name, folder = job_tables(spark, "backfill_missing_bars")
    added = LoadedTable(spark, f"{name}_added", f"{folder}/added", BACKFILLED)
    return backfill_missing_bars(landing_files(spark, tables_dir), raw_bars(spark, tables_dir), added)
