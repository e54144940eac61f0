"""The daily job: archives to raw to curated, plus the archive reports.

Each downloaded archive is one run. All archives of a batch are unpacked, read
and judged in one pass. Then, in download order, each run that passed every
check becomes one load of raw, and curated follows in one step. A failed run
is reported with its reason and changes nothing; later runs still load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from barflow.plans.curated import keep_previous, refresh_curated, stage_curated
from barflow.plans.load import judge_runs, stage_files
from barflow.schemas import CURATED, MEASURES, RAW_BARS, RAW_DECIMAL, REJECTED
from barflow.session import shared_root
from barflow.sinks import LoadedTable, job_tables
from barflow.sources.archives import UNPACKED, check_archives, is_loadable_member, unpack_archives
from barflow.sources.tables import curated_prices, price_archives, raw_bars


def archive_validation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Soundness, safety and loadable-CSV count of every downloaded archive."""
    return check_archives(price_archives(spark, tables_dir))


def unpack(archives: DataFrame, landing: LoadedTable, rejected: LoadedTable, batch: str | None = None) -> list[int]:
    """Unpacks every sound archive into a load of its own in ``landing``; returns their ids, in download order.

    Archives are read once and their files written once. ``rejected`` gets the
    others with their status.
    """
    load = F.concat(F.lit("archive-"), F.col("archive_id").cast("string"))
    folder = landing.stage(unpack_archives(archives).withColumn("load", load), spread=False)
    found = archives.sparkSession.read.schema(UNPACKED).parquet(folder).where("member IS NULL").select("archive_id", "status")
    rejected.append(found.where("status <> 'ok'").select(
        F.col("archive_id").alias("run_id"), "status", F.lit(None).cast("string").alias("detail")), batch)
    # One id per download.
    sound = (archives.select("archive_id", "fetched_at").join(found.where("status = 'ok'"), "archive_id")
             .orderBy("fetched_at", "archive_id").collect())
    landing.show(folder, [f"archive-{row['archive_id']}" for row in sound])
    return [row["archive_id"] for row in sound]


def archive_expand_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpack each archive into a directory of its own; list the files each leaves."""
    name, folder = job_tables(spark, "archive_expand")
    landing = LoadedTable(spark, f"{name}_landing", f"{folder}/landing", UNPACKED)
    unpack(price_archives(spark, tables_dir), landing, LoadedTable(spark, f"{name}_rejected", f"{folder}/rejected", REJECTED))
    return landing.read().where("member IS NOT NULL").select(
        "archive_id", "member", F.octet_length("content").cast("long").alias("size_bytes"))


def archive_csv_files(unpacked: DataFrame) -> DataFrame:
    """The CSV files that a load of unpacked archives reads; each archive is a run."""
    return unpacked.where(is_loadable_member(F.col("member"))).select(
        F.monotonically_increasing_id().alias("file_id"), F.col("archive_id").alias("run_id"),
        F.col("member").alias("path"), "feed", "content")


def accepted_archives(archives: DataFrame, landing: LoadedTable, rejected: LoadedTable,
                      batch: str | None = None) -> tuple[list[int], DataFrame]:
    """The archives that may be loaded, in download order, and the typed records of their CSV files.

    The records carry ``run_id`` (the archive), ``path`` (the file's name in
    it), ``feed`` and ``symbol``. An archive with a failing file is reported
    in ``rejected`` with the file and its reason. A report of a named ``batch`` is made once.
    """
    sound = unpack(archives, landing, rejected, batch and f"{batch}-unpacked")
    own = landing.read_loads().where(F.col("load").isin([f"archive-{run}" for run in sound]))
    typed, statuses = stage_files(archive_csv_files(own), carry=("feed",), extra=("symbol",))
    runs, failing = judge_runs(statuses)
    rejected.append(failing, batch and f"{batch}-read")
    # An archive without a CSV file is accepted and adds nothing.
    judged = {row[0] for row in statuses.select("run_id").distinct().collect()}
    accepted = set(runs).union(set(sound) - judged)
    return [run for run in sound if run in accepted], typed


def run_daily_load(archives: DataFrame, raw: LoadedTable, curated: LoadedTable, landing: LoadedTable,
                   rejected: LoadedTable) -> None:
    """Loads a batch of downloaded archives into ``raw`` and ``curated``, one run per archive, in download order.

    After each run's rows have appeared in raw, curated gets them too. Failed
    runs are listed in ``rejected``. Archives that raw holds are skipped. The
    rows of all runs are written together, so that a further run costs no
    Spark job of its own, only the steps that show its rows.
    """
    runs, typed = accepted_archives(archives, landing, rejected)
    known = raw.loads()
    loads = [f"archive-{run}" for run in runs if f"archive-{run}" not in known]
    staged = raw.stage(typed.select("datetime", *MEASURES, "symbol", F.col("feed").alias("source"),
                                    F.current_timestamp().alias("loaded_at"),
                                    F.concat(F.lit("archive-"), F.col("run_id").cast("string")).alias("load")))
    if not loads:
        return
    # The first run also brings curated up to date with what raw held before.
    raw.show(staged, loads[:1])
    refresh_curated(raw, curated)
    if loads[1:]:
        rows = raw.spark.read.schema(T.StructType([*RAW_BARS.fields, T.StructField("load", T.StringType())])).parquet(staged)
        folder, top = stage_curated(rows.where(F.col("load").isin(loads[1:])), curated)
        for load in loads[1:]:
            raw.show(staged, [load])
            curated.show(folder, [load], {load: top})


def ensure_tables(spark: SparkSession, database: str, folder: str, exact: bool = False) -> tuple[LoadedTable, LoadedTable]:
    """The tables ``raw`` and ``curated`` of a database, which are created, empty, where absent.

    The database is created too. Existing tables are left as they are.
    With ``exact``, raw has generated ids and exact decimals instead of
    doubles, and is called ``raw_decimal``.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    raw = ("raw_decimal", RAW_DECIMAL) if exact else ("raw", RAW_BARS)
    return (LoadedTable(spark, f"{database}.{raw[0]}", f"{folder}/{raw[0]}", raw[1]),
            LoadedTable(spark, f"{database}.curated", f"{folder}/curated", CURATED))


def daily_bar_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the daily load over all downloaded archives; return curated after the last run."""
    name, folder = job_tables(spark, "daily_bar_load")
    raw, curated = ensure_tables(spark, name.replace(".", "_"), folder)
    raw.append(raw_bars(spark, tables_dir), "first")
    keep_previous(curated, curated_prices(spark, tables_dir))
    run_daily_load(price_archives(spark, tables_dir), raw, curated,
                   LoadedTable(spark, f"{name}_landing", f"{folder}/landing", UNPACKED),
                   LoadedTable(spark, f"{name}_rejected", f"{folder}/rejected", REJECTED))
    return curated.read()


ENSURE_TABLES_SQL = "SELECT * FROM raw_bars"


def ensure_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the namespace and tables twice, with rows loaded in between; read raw back from the catalog."""
    name, folder = job_tables(spark, "ensure_tables")
    database = name.replace(".", "_")
    raw, _ = ensure_tables(spark, database, folder)
    raw.append(raw_bars(spark, tables_dir), "first")
    ensure_tables(spark, database, folder)
    return spark.table(f"{database}.raw")


# -- loading only what raw lacks -------------------------------------------------------

NEW_ROWS = T.StructType([T.StructField("archive_id", T.LongType()), T.StructField("source", T.StringType()),
                         T.StructField("datetime", T.TimestampNTZType()),
                         *[T.StructField(m, T.DoubleType()) for m in MEASURES]])


def rows_not_held(rows: DataFrame, raw: DataFrame, order: list[int]) -> DataFrame:
    """The rows of several runs that raw lacks when the runs are loaded in ``order``.

    Rows are equal if ``source, datetime`` and the measures are, NaN equal to
    NaN and 0 to -0. Where a run (``archive_id``) holds a row k times, and raw
    with earlier runs' rows holds it m times, k - m of them remain. As raw then
    holds the most that it or any run so far had, m is a running maximum, over
    one row per run for each distinct bar.
    """
    key = ["source", "datetime", *MEASURES]
    places = F.broadcast(rows.sparkSession.createDataFrame(list(enumerate(order)), "place long, archive_id long"))
    feeds = [row[0] for row in rows.select("source").distinct().collect()]
    # Grouping makes equal numbers the same: 0 and -0, and every NaN.
    held = raw.where(F.col("source").isin(feeds)).groupBy(key).agg(F.count("*").alias("k")).select(
        *key, "k", F.lit(-1).cast("long").alias("place"), F.lit(None).cast("long").alias("archive_id"))
    brought = rows.join(places, "archive_id").groupBy(*key, "place", "archive_id").agg(F.count("*").alias("k"))
    before = Window.partitionBy(key).orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    lacking = F.col("k") - F.coalesce(F.max("k").over(before), F.lit(0))
    return (held.unionByName(brought).withColumn("lacking", lacking).where("archive_id IS NOT NULL AND lacking > 0")
            .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("lacking")))).select("archive_id", *key))


def load_new_bars(archives: DataFrame, raw: DataFrame, added: LoadedTable, landing: LoadedTable,
                  rejected: LoadedTable) -> list[str]:
    """Appends to ``added`` what each archive has and neither ``raw`` nor ``added`` holds yet; returns the new loads."""
    runs, typed = accepted_archives(archives, landing, rejected)
    held = raw.select("source", "datetime", *MEASURES).unionByName(added.read().select("source", "datetime", *MEASURES))
    rows = typed.select(F.col("run_id").alias("archive_id"), F.col("feed").alias("source"), "datetime", *MEASURES)
    new = rows_not_held(rows, held, runs).withColumn("load", F.concat(F.lit("archive-"), F.col("archive_id").cast("string")))
    return added.append_each(new, [f"archive-{run}" for run in runs])


def incremental_bar_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load each archive without what raw already holds; return the appended rows."""
    name, folder = job_tables(spark, "incremental_bar_load")
    shared_root(spark)
    added = LoadedTable(spark, f"{name}_added", f"{folder}/added", NEW_ROWS)
    load_new_bars(price_archives(spark, tables_dir), raw_bars(spark, tables_dir), added,
                  LoadedTable(spark, f"{name}_landing", f"{folder}/landing", UNPACKED),
                  LoadedTable(spark, f"{name}_rejected", f"{folder}/rejected", REJECTED))
    return added.read()


# -- what a provider changed -----------------------------------------------------------

def revisions(archives: DataFrame, typed: DataFrame) -> DataFrame:
    """How the bars of each archive differ from the one before of the same feed, by member file.

    ``archives``: ``archive_id, feed, fetched_at`` of the archives to compare;
    ``typed``: their typed records. Bars are told by member and ``datetime``,
    the last valid record of each counting. Every bar takes part as a new one
    in its own archive's comparison and as an old one in the next's, so both
    sides meet in a grouping, without a join.
    """
    in_order = Window.partitionBy("feed").orderBy("fetched_at", "archive_id")
    pairs = archives.select("archive_id", F.lag("archive_id").over(in_order).alias("previous_id"),
                            F.lead("archive_id").over(in_order).alias("next_id"))
    bars = (typed.where("valid").groupBy(F.col("run_id").alias("archive_id"), F.col("path").alias("member"), "datetime")
            .agg(F.max_by(F.struct(*[(F.col(m) + F.lit(0.0)).alias(m) for m in MEASURES]), "record").alias("values")))
    tagged = bars.join(pairs, "archive_id")
    new = tagged.where("previous_id IS NOT NULL").select("archive_id", "previous_id", "member", "datetime",
                                                         F.col("values").alias("new"), F.lit(None).alias("old"))
    old = tagged.where("next_id IS NOT NULL").select(F.col("next_id").alias("archive_id"), F.col("archive_id").alias("previous_id"),
                                                     "member", "datetime", F.lit(None).alias("new"), F.col("values").alias("old"))
    both = new.unionByName(old).groupBy("archive_id", "previous_id", "member", "datetime").agg(
        F.first("new", ignorenulls=True).alias("new"), F.first("old", ignorenulls=True).alias("old"))
    there, was, same = F.col("new").isNotNull(), F.col("old").isNotNull(), F.col("new") == F.col("old")
    return both.groupBy("archive_id", "previous_id", "member").agg(
        F.count_if(~was).alias("added"), F.count_if(~there).alias("removed"),
        F.count_if(there & was & ~same).alias("revised"), F.count_if(there & was & same).alias("unchanged"))


def archive_revision_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars added, removed and revised by each download of a feed's history."""
    name, folder = job_tables(spark, "archive_revision_report")
    archives = price_archives(spark, tables_dir)
    landing = LoadedTable(spark, f"{name}_landing", f"{folder}/landing", UNPACKED)
    sound = unpack(archives, landing, LoadedTable(spark, f"{name}_rejected", f"{folder}/rejected", REJECTED))
    typed, _ = stage_files(archive_csv_files(landing.read()), carry=("feed",))
    kept = spark.createDataFrame([(archive,) for archive in sound], "archive_id long")
    return revisions(archives.join(kept, "archive_id", "left_semi"), typed)
