"""Catalog tables whose changes are visible as a whole or not at all.

Spark writes every change to a new folder first. One catalog statement then
shows it: a load becomes a partition, a rebuilt table replaces the one that a
view reads from, and an upserted part of a keyed table moves to its new folder.
A failed job has shown nothing, and what it left is never read.

One writer for each table is assumed. Tables outlive a session only in a
catalog that does, such as a Hive metastore; Spark's built-in one forgets them.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barflow.session import work_dir

JOB_DATABASE = "barflow_jobs"


def job_tables(spark: SparkSession, name: str) -> tuple[str, str]:
    """A catalog prefix and a new folder for the tables of one run of a job."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {JOB_DATABASE}")
    folder = work_dir(spark, name)
    return f"{JOB_DATABASE}.{folder.rsplit('/', 1)[-1].replace('-', '_')}", folder


def text(value: str) -> str:
    """A quoted SQL string."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def columns(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)


class LoadedTable:
    """A table that grows by named loads.

    ``name`` is a view on a table partitioned by load. A load of a known name
    is skipped, so that a job can be run again after a failure. Each load also
    keeps the highest surrogate id given out by then, for tables with ids.
    """

    def __init__(self, spark: SparkSession, name: str, folder: str, schema: T.StructType) -> None:
        self.spark, self.name, self.folder, self.schema = spark, name, folder.rstrip("/"), schema
        if not spark.catalog.tableExists(name):
            self._show(self._new_table())

    def _new_table(self) -> str:
        table = f"{self.name}_{uuid.uuid4().hex[:8]}"
        self.spark.sql(f"CREATE TABLE {table} ({columns(self.schema)}, load STRING, last_id BIGINT) USING parquet "
                       f"PARTITIONED BY (load, last_id) LOCATION {text(self._new_folder())}")
        return table

    def _new_folder(self) -> str:
        return f"{self.folder}/{uuid.uuid4().hex[:12]}"

    def _show(self, table: str) -> None:
        names = ", ".join(f"`{name}`" for name in self.schema.fieldNames())
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name} TBLPROPERTIES ('table' = {text(table)}) AS "
                       f"SELECT {names} FROM {table}")

    def _table(self) -> str:
        return self.spark.sql(f"SHOW TBLPROPERTIES {self.name} ('table')").first()["value"]

    def loads(self) -> dict[str, int]:
        """The names of all loads, each with the highest id given out by then; one small row per load."""
        rows = self.spark.sql(f"SHOW PARTITIONS {self._table()}").collect()
        found = [re.fullmatch(r"load=(.*)/last_id=(\d+)", row["partition"]).groups() for row in rows]
        return {load: int(last_id) for load, last_id in found}

    def last_id(self) -> int:
        return max(self.loads().values(), default=0)

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def read_loads(self) -> DataFrame:
        """All rows with the name of their ``load``."""
        return self.spark.table(self._table()).drop("last_id")

    def attach(self, load: str, folder: str, last_id: int = 0) -> None:
        """Makes the Parquet files of a folder a load, without copying them. A single file doesn't count as one."""
        self._add(self._table(), {load: folder}, {load: last_id})

    def _add(self, table: str, folders: dict[str, str], last_ids: dict[str, int]) -> None:
        for load in folders:
            if not re.fullmatch(r"[\w.-]+", load):
                raise ValueError(f"a load's name has only letters, digits and ._-: {load!r}")
        if folders:
            self.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS " + " ".join(
                f"PARTITION (load = {text(load)}, last_id = {last_ids.get(load, 0)}) LOCATION {text(folder)}"
                for load, folder in folders.items()))

    def append(self, rows: DataFrame, load: str | None = None, last_id: int = 0) -> bool:
        """Adds ``rows`` as one load, of a new name unless one is given; false if there is one of that name."""
        load = load or f"new-{uuid.uuid4().hex[:12]}"
        if load in self.loads():
            return False
        folder = self._new_folder()
        rows.select(*self.schema.fieldNames()).write.parquet(folder)
        self.attach(load, folder, last_id)
        return True

    def append_each(self, rows: DataFrame, loads: list[str], last_ids: dict[str, int] | None = None) -> list[str]:
        """Adds the rows of each of ``loads``, told by the column ``load``, in that order; returns the new ones.

        All are written by one job. Each then appears by itself, with or
        without rows. Rows of other loads are left out.
        """
        known = self.loads()
        new = [load for load in loads if load not in known]
        if new:
            # One short row per load, of which the catalog gets one partition each anyway.
            wanted = F.broadcast(self.spark.createDataFrame([(load,) for load in new], "load string"))
            folder = self.stage(rows.join(wanted, "load", "left_semi"))
            for load in new:
                self.show(folder, [load], last_ids)
        return new

    def stage(self, rows: DataFrame, spread: bool = True) -> str:
        """Writes rows with a column ``load`` to a new folder, by load, and shows none of them yet.

        ``spread`` deals them out anew, so that each load gets a few files of a good size.
        """
        folder = self._new_folder()
        rows = rows.select(*self.schema.fieldNames(), "load")
        (rows.hint("rebalance", "load") if spread else rows).write.partitionBy("load").parquet(folder)
        return folder

    def show(self, folder: str, loads: list[str], last_ids: dict[str, int] | None = None) -> None:
        """Adds staged loads, with or without rows, in one step. Known ones stay as they are."""
        self._add(self._table(), {load: f"{folder}/load={load}" for load in loads}, last_ids or {})

    def replace(self, rows: DataFrame, loads: list[str], last_id: int = 0) -> None:
        """Puts ``rows`` of the given loads in place of all others, in one step."""
        table, folder = self._new_table(), self.stage(rows)
        self._add(table, {load: f"{folder}/load={load}" for load in loads}, dict.fromkeys(loads, last_id))
        self._show(table)


class KeyedTable:
    """A table with one row per key, kept in parts such as the months of bars.

    An upsert rewrites the parts that it touches. Each of them moves to its
    new rows in one step. ``part`` names the column that says a row's part; it
    depends on the key only and is never null.
    """

    def __init__(self, spark: SparkSession, name: str, folder: str, schema: T.StructType, part: str) -> None:
        self.spark, self.name, self.folder, self.schema, self.part = spark, name, folder.rstrip("/"), schema, part
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns(schema)}, _part STRING) USING parquet "
                  f"PARTITIONED BY (_part) LOCATION {text(self.folder)}")

    def read(self) -> DataFrame:
        return self.spark.table(self.name).drop("_part")

    def read_parts(self, parts: list[str]) -> DataFrame:
        """The rows of some parts, without a look at the others."""
        return self.spark.table(self.name).where(F.col("_part").isin(parts)).drop("_part")

    def replace_parts(self, rows: DataFrame, parts: list[str]) -> None:
        """Makes ``rows`` the whole content of the given parts."""
        folder = f"{self.folder}/{uuid.uuid4().hex[:12]}"
        (rows.select(*self.schema.fieldNames(), F.col(self.part).cast("string").alias("_part"))
         .hint("rebalance", "_part").write.partitionBy("_part").parquet(folder))
        known = self.parts()
        for part in parts:
            place, key = text(f"{folder}/_part={part}"), f"PARTITION (_part = {text(part)})"
            self.spark.sql(f"ALTER TABLE {self.name} {key} SET LOCATION {place}" if part in known else
                           f"ALTER TABLE {self.name} ADD {key} LOCATION {place}")

    def upsert(self, batch: DataFrame, merge) -> list[str]:
        """Merges ``batch`` into the table with ``merge(rows) -> one row per key``; returns the parts it touched.

        The order of batches must not matter to ``merge``, nor a row that comes
        twice. Then a batch that was stopped can be merged again.
        """
        batch = merge(batch.select(*self.schema.fieldNames())).select(*self.schema.fieldNames()).checkpoint()
        parts = [row[0] for row in batch.select(F.col(self.part).cast("string")).distinct().collect()]
        old = self.parts().intersection(parts)
        self.replace_parts(merge(self.read_parts(list(old)).unionByName(batch)) if old else batch, parts)
        return parts

    def parts(self) -> set[str]:
        """The parts that have been written so far."""
        return {row["partition"].partition("=")[2] for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()}


def point_table(spark: SparkSession, name: str, folder: str, schema: T.StructType) -> None:
    """Makes ``name`` a table over the Parquet files of ``folder``, creating it if absent."""
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION {text(folder)}")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"CREATE TABLE {name} ({columns(schema)}) USING parquet LOCATION {text(folder)}")


def replace_export(rows: DataFrame, name: str, folder: str, by: list[str]) -> None:
    """Writes Parquet partitioned by the columns ``by`` for other readers, and makes the view ``name`` show it.

    Readers see the whole old export until they see the whole new one.
    """
    path = f"{folder}/{uuid.uuid4().hex[:12]}"
    rows.write.partitionBy(*by).parquet(path)
    rows.sparkSession.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{path}`")
