"""Delivering rows to a relational table in one transaction.

Spark's JDBC writer commits each partition on its own, so a failed job can
leave a target half written, and its overwrite mode drops the table (losing
generated ids and constraints). Here every partition writes to a private
staging table in parallel; only when all writes succeeded does one
transaction on the driver move the rows into the target (after deleting the
old rows, in replace mode). The database generates ids as usual, and a
failure anywhere leaves the target as it was.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def quote(name: str) -> str:
    """A double-quoted SQL identifier."""
    return '"' + name.replace('"', '""') + '"'


def publish_statements(target: str, staging: str, columns: list[str], mode: str) -> list[str]:
    """The SQL run in the publishing transaction, in order."""
    if mode not in ("append", "replace"):
        raise ValueError("mode must be 'append' or 'replace'")
    cols = ", ".join(quote(c) for c in columns)
    statements = [f"DELETE FROM {target}"] if mode == "replace" else []
    statements.append(f"INSERT INTO {target} ({cols}) SELECT {cols} FROM {staging}")
    return statements


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append",
               batch_size: int = 10_000, **options) -> None:
    """Write ``df`` to ``table`` (append or replace) as one database transaction.

    Only the columns of ``df`` are inserted, so an identity ``id`` column of
    the target keeps being generated by the database. ``options`` (user,
    password, driver) go to both the parallel writer and the connection.
    Needs the classic (JVM-backed) Spark session for the final transaction.
    """
    spark = df.sparkSession
    staging = f"{table}_stage_{uuid.uuid4().hex[:12]}"
    (df.write.format("jdbc")
     .options(url=url, dbtable=staging, batchsize=str(batch_size), **options)
     .mode("errorifexists").save())
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k in ("user", "password"):
        if k in options:
            props.setProperty(k, str(options[k]))
    if "driver" in options:
        jvm.java.lang.Class.forName(options["driver"])
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        try:
            for sql in publish_statements(table, staging, df.columns, mode):
                stmt.executeUpdate(sql)
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            stmt.close()
        conn.setAutoCommit(True)
        drop = conn.createStatement()
        drop.executeUpdate(f"DROP TABLE {staging}")
        drop.close()
    finally:
        conn.close()
