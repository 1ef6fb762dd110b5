"""Snapshots of all tables under one target folder, replaced as a whole.

Each snapshot is written to a new version folder ``<target>/<version>/<table>.parquet``
with version names that sort by time. Readers take the newest version whose tables
are all complete (Spark writes ``_SUCCESS`` last), so a new snapshot replaces the
earlier one for every reader at once, and a half-written one is never read. Nothing
is deleted: earlier versions are left for the owner of the folder to expire.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.schemas import ALL_TABLES
from wardflow.sources.tables import Tables, read_table, table_path


def new_version() -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"v{stamp}-{uuid.uuid4().hex[:8]}"


def write_snapshot(tables: Tables, target: str) -> tuple[str, DataFrame]:
    """Write every table into a new version under ``target``.

    Returns the version folder and one row per table: table_name, rows_written,
    counted from the written files.
    """
    spark = next(iter(tables.values())).sparkSession
    folder = f"{target.rstrip('/')}/{new_version()}"
    parts = []
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(table_path(folder, name))
        parts.append(
            spark.read.schema(df.schema).parquet(table_path(folder, name))
            .agg(F.count(F.lit(1)).alias("rows_written"))
            .select(F.lit(name).alias("table_name"), "rows_written")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return folder, out


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def latest_version(spark: SparkSession, target: str, tables: tuple[str, ...]) -> str | None:
    """The newest version folder under ``target`` in which every table is complete."""
    fs, root, jvm = _hadoop_fs(spark, target)
    if not fs.exists(root):
        return None
    names = sorted((s.getPath().getName() for s in fs.listStatus(root) if s.isDirectory()), reverse=True)
    for name in names:
        folder = f"{target.rstrip('/')}/{name}"
        if all(fs.exists(jvm.org.apache.hadoop.fs.Path(f"{table_path(folder, t)}/_SUCCESS")) for t in tables):
            return folder
    return None


def read_snapshot(spark: SparkSession, target: str, tables: tuple[str, ...]) -> Tables:
    """The tables of the newest complete snapshot under ``target``, typed and schema-checked."""
    folder = latest_version(spark, target, tables)
    if folder is None:
        raise FileNotFoundError(f"no complete snapshot under {target}")
    return {name: read_table(spark, folder, name) for name in tables}


SNAPSHOT_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows_written FROM {t}" for t in ALL_TABLES
)
