"""Load rooms and equipment types, then the tables that refer to them, against the accepted ones.

Each table is written once under ``<run>/outcome/<table>``, partitioned by status: ``status=accepted`` is the table to
use, and ``status=rejected`` is the quarantine, where each row has the outcome that it met.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions.columns import byte_length
from wardflow.operators import ingest as I
from wardflow.operators.quality import with_presence
from wardflow.schemas import SCHEMAS
from wardflow.session import new_run_dir
from wardflow.sources.tables import load_tables, write_and_read

#: Widths in bytes of UTF-8.
TYPE_WIDTHS = {"model": 100, "operational_instructions": 2000, "description": 1000}
#: What a row can refer to, and the rule that it fails where the number is on no accepted row.
PARENTS = {"room_number": ("room", "unknown_room"), "type_id": ("equipment_type", "unknown_type")}


def ingest_rooms(new: DataFrame) -> DataFrame:
    """Rooms: a positive number, occupied or not, each once."""
    room, occupied = F.col("room_number"), F.col("occupied")
    rules = [("not_null", occupied.isNull()), ("domain", (room <= 0) | ~occupied.isin(0, 1))]
    columns = SCHEMAS["room"].names
    return I.finish(I.validate(I.tag_rows(new), rules, [I.KeyRule("primary_key", ("room_number",))], columns), columns)


def ingest_equipment_types(new: DataFrame) -> DataFrame:
    """Equipment types: texts within their widths, each type once."""
    too_long = F.lit(False)
    for column, width in TYPE_WIDTHS.items():
        too_long = too_long | F.coalesce(byte_length(column) > width, F.lit(False))
    columns = SCHEMAS["equipment_type"].names
    return I.finish(I.validate(I.tag_rows(new), [("length", too_long)], [I.KeyRule("primary_key", ("type_id",))], columns), columns)


def reject_unknown(outcome: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """Accepted rows that name a room or type outside ``parents`` (column: table) are rejected; a missing number names none."""
    for column, parent in parents.items():
        rule = PARENTS[column][1]
        flagged = with_presence(outcome, parent, {column: column}, "known")
        unknown = F.col("rule").isNull() & F.col(column).isNotNull() & ~F.col("known")
        outcome = flagged.withColumn("rule", F.when(unknown, rule).otherwise(F.col("rule"))).drop("known")
    return outcome.withColumn("status", F.when(F.col("rule").isNull(), I.ACCEPTED).otherwise(I.REJECTED))


def load_rooms_and_types(spark: SparkSession, tables_dir: str, run: str | None = None) -> DataFrame:
    """Load the seven tables; returns their rows counted by table_name, outcome, room_number and type_id."""
    run = run or new_run_dir(spark, "load_rooms_and_types")
    children = ("room_service", "room_access", "technician_type", "equipment_unit", "room_stay")
    t = load_tables(spark, tables_dir, ("room", "equipment_type", *children, "employee", "admission"))
    outcomes = {}

    def keep(table: str, outcome: DataFrame) -> DataFrame:
        outcomes[table] = write_and_read(outcome, f"{run}/outcome/{table}", partition_by=["status"])
        return outcomes[table].where(F.col("status") == I.ACCEPTED)

    accepted = {
        "room_number": keep("room", ingest_rooms(t["room"])),
        "type_id": keep("equipment_type", ingest_equipment_types(t["equipment_type"])),
    }
    checked = {
        "room_service": I.ingest_room_services(t["room_service"]),
        "room_access": I.ingest_room_access(t["room_access"], t["employee"]),
        "technician_type": I.ingest_technician_types(t["technician_type"], t["employee"]),
        "equipment_unit": I.ingest_equipment_units(t["equipment_unit"], t["technician_type"]),
        "room_stay": I.ingest_room_stays(t["room_stay"], t["admission"], t["room_service"]).drop("emergency_followup"),
    }
    for table, outcome in checked.items():
        keep(table, reject_unknown(outcome, {c: p for c, p in accepted.items() if c in SCHEMAS[table].names}))

    summary = None
    for table, outcome in outcomes.items():
        numbers = [F.col(c) if c in SCHEMAS[table].names else F.lit(None).cast("bigint").alias(c) for c in PARENTS]
        named = outcome.select(F.lit(table).alias("table_name"), F.coalesce("rule", "status").alias("outcome"), *numbers)
        counts = named.groupBy(*named.columns).agg(F.count("*").alias("row_count"))
        summary = counts if summary is None else summary.unionByName(counts)
    return summary


# ---------------------------------------------------------------- reference SQL (DuckDB)


def _counted(table: str, sql: str) -> str:
    columns = SCHEMAS[table].names
    unknown = " ".join(
        f"WHEN {c} NOT IN (SELECT {c} FROM good_{parent} WHERE {c} IS NOT NULL) THEN '{rule}'"
        for c, (parent, rule) in PARENTS.items() if c in columns
    )
    room, kind = (c if c in columns else "CAST(NULL AS BIGINT)" for c in PARENTS)
    return f"""SELECT '{table}' AS table_name, CASE WHEN rule IS NOT NULL THEN rule {unknown} ELSE 'accepted' END AS outcome,
  {room} AS room_number, {kind} AS type_id, count(*) AS row_count FROM ({sql}) GROUP BY ALL"""


LOAD_ROOMS_AND_TYPES_SQL = """
WITH checked_room AS (
  SELECT *, CASE WHEN occupied IS NULL THEN 'not_null' WHEN room_number <= 0 OR occupied NOT IN (0, 1) THEN 'domain' END AS bad
  FROM room
),
out_room AS (
  SELECT room_number, CASE WHEN bad IS NOT NULL THEN bad
    WHEN row_number() OVER (PARTITION BY room_number, bad ORDER BY occupied) > 1 THEN 'primary_key' ELSE 'accepted' END AS outcome
  FROM checked_room
),
checked_type AS (
  SELECT *, CASE WHEN strlen(model) > 100 OR strlen(operational_instructions) > 2000 OR strlen(description) > 1000
    THEN 'length' END AS bad
  FROM equipment_type
),
out_type AS (
  SELECT type_id, CASE WHEN bad IS NOT NULL THEN bad
    WHEN row_number() OVER (PARTITION BY type_id, bad ORDER BY model) > 1 THEN 'primary_key' ELSE 'accepted' END AS outcome
  FROM checked_type
),
good_room AS (SELECT room_number FROM out_room WHERE outcome = 'accepted'),
good_equipment_type AS (SELECT type_id FROM out_type WHERE outcome = 'accepted')
SELECT 'room' AS table_name, outcome, room_number, CAST(NULL AS BIGINT) AS type_id, count(*) AS row_count FROM out_room GROUP BY ALL
UNION ALL
SELECT 'equipment_type', outcome, NULL, type_id, count(*) FROM out_type GROUP BY ALL
UNION ALL
""" + "\nUNION ALL\n".join(
    _counted(table, sql)
    for table, sql in {
        "room_service": I.INGEST_ROOM_SERVICES_SQL,
        "room_access": I.INGEST_ROOM_ACCESS_SQL,
        "technician_type": I.INGEST_TECHNICIAN_TYPES_SQL,
        "equipment_unit": I.INGEST_EQUIPMENT_UNITS_SQL,
        "room_stay": I.INGEST_ROOM_STAYS_SQL,
    }.items()
)
