"""Parallel extract of hospital tables from a relational database over JDBC.

A single connection reading a whole table does not scale; Spark splits the read into
``num_partitions`` range queries on a numeric or date key column between the given
bounds, one per task, and the rows are cast to the declared schema so that the
extract has the same types as the Parquet tables. Filters and column selections on
the result are pushed down into the database queries by Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.schemas import SCHEMAS
from wardflow.sources.tables import SchemaMismatchError

# A key column per table to split the extract on: numeric or date-like, roughly uniform.
# Patient has only a text key; it is split by the leading digit of the ssn instead.
SPLIT_COLUMNS = {
    "employee": "employee_id",
    "doctor": "employee_id",
    "patient": None,
    "admission": "start_date",
    "admission_number": "start_date",
    "examination": "start_date",
    "room_stay": "admission_start_date",
    "room_service": "room_number",
    "equipment_unit": "type_id",
    "technician_type": "employee_id",
    "room_access": "employee_id",
    "admission_change": "seq",
}


def text_key_predicates(column: str) -> list[str]:
    """One predicate per leading digit of a text key, plus one for everything else."""
    parts = [f"{column} >= '{d}' AND {column} < '{d + 1}'" for d in range(9)]
    parts.append(f"{column} >= '9' AND {column} < ':'")
    parts.append(f"{column} IS NULL OR {column} < '0' OR {column} >= ':'")
    return parts


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    db_table: str | None = None,
    lower_bound: object | None = None,
    upper_bound: object | None = None,
    num_partitions: int = 8,
    partition_column: str | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``db_table`` (default: ``table``) in parallel and cast it to ``table``'s schema.

    With bounds, the read is split on ``partition_column`` (default from
    :data:`SPLIT_COLUMNS`); rows outside the bounds are still read, by the first and
    last partitions. Column names must match the declared ones (case-insensitive).
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", db_table or table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if lower_bound is not None and upper_bound is not None:
        reader = (
            reader.option("partitionColumn", partition_column or SPLIT_COLUMNS[table])
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    if table == "patient" and lower_bound is None:
        raw = spark.read.jdbc(
            url,
            db_table or table,
            predicates=text_key_predicates("ssn"),
            properties=properties or {},
        )
    else:
        raw = reader.load()
    found = {c.lower(): c for c in raw.columns}
    declared = SCHEMAS[table]
    missing = [f.name for f in declared.fields if f.name.lower() not in found]
    if missing:
        raise SchemaMismatchError(f"{db_table or table}: missing columns {missing}")
    return raw.select(
        *[F.col(found[f.name.lower()]).cast(f.dataType).alias(f.name) for f in declared.fields]
    )
