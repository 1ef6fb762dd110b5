"""Typed loading and writing of the hospital tables.

Tables live one per folder (or single file) named ``<table>.parquet`` under a base
path. Loading checks the stored schema against the declared one and fails on any
difference instead of coercing; values are never changed on the way in.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardflow.schemas import ALL_TABLES, SCHEMAS

Tables = dict[str, DataFrame]

#: Files whose footers Spark reads at the same time.
FOOTERS_AT_ONCE = 16


class SchemaMismatchError(ValueError):
    """Raised when a stored table does not have the declared columns and types."""


def table_path(base: str, table: str) -> str:
    return f"{base.rstrip('/')}/{table}.parquet"


def _same_shape(found: StructType, declared: StructType) -> bool:
    if len(found.fields) != len(declared.fields):
        return False
    return all(
        f.name == d.name and f.dataType == d.dataType
        for f, d in zip(found.fields, declared.fields)
    )


def read_table(
    spark: SparkSession, base: str, table: str, verify: bool = True, every_file: bool = False
) -> DataFrame:
    """Read one table with its declared schema.

    ``verify`` compares a file footer's schema (metadata only, no data scan) with the
    declared schema and raises :class:`SchemaMismatchError` on any difference in
    names, order or types. With ``every_file`` each file's own footer is compared, so a column that a single
    file lacks, adds or renames fails too. One job merges them all first, which finds most faults at once; only a
    lacking column needs a look at each file, a few at a time. Spark reads the footers, wherever the files lie.
    """
    declared = SCHEMAS[table]
    path = table_path(base, table)

    def check(file: str, merged: bool = False) -> None:
        found = spark.read.option("mergeSchema", merged).parquet(file).schema
        if not _same_shape(found, declared):
            raise SchemaMismatchError(
                f"{file}: expected {declared.simpleString()}, found {found.simpleString()}"
            )

    if verify:
        check(path, merged=every_file)
    if verify and every_file:
        with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
            list(pool.map(check, spark.read.schema(declared).parquet(path).inputFiles()))
    return spark.read.schema(declared).parquet(path)


def load_tables(
    spark: SparkSession,
    base: str,
    tables: tuple[str, ...] | list[str] = ALL_TABLES,
    register_views: bool = False,
    every_file: bool = False,
) -> Tables:
    """Typed scan of the given tables; optionally registers each as a temp view under its name."""
    loaded = {name: read_table(spark, base, name, every_file=every_file) for name in tables}
    if register_views:
        for name, df in loaded.items():
            df.createOrReplaceTempView(name)
    return loaded


def table_counts(tables: Tables) -> DataFrame:
    """One row per table: total rows and rows counted once per distinct combination of values.

    One grouping by all columns (partially aggregated before the shuffle) yields both
    numbers: the groups are the distinct rows and their sizes add up to all rows.
    Grouping compares nulls as equal.
    """
    parts = [
        df.groupBy(*df.columns)
        .count()
        .agg(
            F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("row_count"),
            F.count(F.lit(1)).alias("distinct_row_count"),
        )
        .select(F.lit(name).alias("table_name"), "row_count", "distinct_row_count")
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def write_tables(tables: Tables, base: str, mode: str = "overwrite") -> None:
    """Write each table to ``<base>/<table>.parquet``; ``overwrite`` replaces an earlier copy whole."""
    for name, df in tables.items():
        df.write.mode(mode).parquet(table_path(base, name))


def write_and_read(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` once as Parquet at a fresh ``path`` and return it read back.

    Later steps then read the written files instead of recomputing the plan, and the
    lineage is cut at this point.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


LOAD_HOSPITAL_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS row_count, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_row_count"
    for t in ALL_TABLES
)
