"""What must hold after failures, restarts and changes of the cluster's size."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from barflow.operators.graph import connected_components
from barflow.operators.ids import with_consecutive_ids
from barflow.session import work_dir
from barflow.sinks import LoadedTable, job_tables
from barflow.sources.archives import _unsafe
from barflow.sources.landing import _split_records


def test_a_failed_load_shows_nothing_and_can_be_repeated(spark):
    name, folder = job_tables(spark, "retry")
    table = LoadedTable(spark, f"{name}_t", folder, spark.createDataFrame([], "v string").schema)
    bad = spark.range(3).select(F.when(F.col("id") == 2, F.raise_error(F.lit("made up"))).otherwise(
        F.lit("x")).alias("v"))
    for write in (lambda: table.append(bad, "a"), lambda: table.append_each(bad.withColumn("load", F.lit("a")), ["a"]),
                  lambda: table.replace(bad.withColumn("load", F.lit("a")), ["a"])):
        with pytest.raises(PySparkException):
            write()
        assert table.read().count() == 0 and table.loads() == {}
    table.append(spark.range(3).select(F.lit("x").alias("v")), "a")
    assert table.read().count() == 3


def test_ids_stay_whole_when_files_are_split_anew(spark):
    folder = f"{work_dir(spark, 'ids')}/rows"
    spark.range(100_000, numPartitions=3).write.parquet(folder)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    numbered, top = with_consecutive_ids(spark.read.parquet(folder).withColumnRenamed("id", "n"), 10)
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
        found = numbered.agg(F.min("id"), F.max("id"), F.countDistinct("id"), F.countDistinct("n")).first()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert tuple(found) == (11, 100_010, 100_000, 100_000) and top == 100_010


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(150).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    links = chain.unionByName(spark.createDataFrame([(501, 500), (500, 501), (7, 7)], "a long, b long"))
    found = {row["node"]: row["component"] for row in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(151), 0), 500: 500, 501: 500}


def test_a_lone_carriage_return_does_not_end_a_record():
    assert list(_split_records(b"a,b\r\n1\r2,3\n")) == [["a", "b"], ["1\r2", "3"]]


def test_only_drives_and_parents_make_a_member_unsafe():
    assert not _unsafe("k:1.csv") and _unsafe("c:/x.csv") and _unsafe("../x/") and _unsafe("/x.csv")
