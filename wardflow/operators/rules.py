"""Business rules that rewrite rows: numbering, insurance share, follow-ups, inspections.

Each rule is a set-based transform over whole tables (or a batch of incoming rows),
replacing per-row triggers with one join or aggregate per batch.
"""

from __future__ import annotations

import calendar
import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.columns import add_calendar_months, ntz_literal
from wardflow.operators.analytics import EMERGENCY, rooms_with_service
from wardflow.operators.numbering import number_rows
from wardflow.schemas import PERCENT

Tables = dict[str, DataFrame]

ADMISSION_COLUMNS = [
    "visit_cost",
    "percent_insurance",
    "start_date",
    "future_visit_date",
    "end_date",
    "ssn",
]

DEFAULT_INSURANCE_PERCENT = Decimal("65.00")
INSPECTION_AS_OF = dt.datetime(2025, 1, 15, 0, 0, 0)
INSPECTION_MONTHS = 2
FOLLOWUP_MONTHS = 2


# ---------------------------------------------------------------- admission numbers


def largest_number(admission_number: DataFrame) -> int:
    """The largest stored admission number, 0 when there is none (a one-value aggregate)."""
    value = admission_number.agg(F.max("admission_num")).first()[0]
    return int(value) if value is not None else 0


def numbered_keys(admission_number: DataFrame) -> DataFrame:
    """Admission keys that already carry a non-null number."""
    return (
        admission_number.filter(F.col("admission_num").isNotNull())
        .select("start_date", "ssn")
        .distinct()
    )


def number_new_keys(keys: DataFrame, after: int) -> DataFrame:
    """Number distinct (start_date, ssn) keys ``after+1, after+2, ...`` by start, then ssn as text."""
    return number_rows(keys, ["start_date", "ssn"], first=after + 1, name="admission_num").select(
        "admission_num", "start_date", "ssn"
    )


def assign_admission_numbers(t: Tables) -> DataFrame:
    """Numbers for every admission key without one, continuing after the largest stored number.

    The numbering is gapless and distinct and depends only on the key order, not on
    how the data is split.
    """
    new_keys = (
        t["admission"]
        .select("start_date", "ssn")
        .distinct()
        .join(numbered_keys(t["admission_number"]), ["start_date", "ssn"], "left_anti")
    )
    return number_new_keys(new_keys, largest_number(t["admission_number"]))


def inspection_plan(t: Tables, as_of: dt.datetime = INSPECTION_AS_OF, months: int = INSPECTION_MONTHS) -> DataFrame:
    """Who can inspect each overdue unit: employees who work with its type and may enter its room.

    One row per distinct unit inspected strictly before the cutoff, with status and technicians, sorted. The status says what
    is lacking: 'no_technician' for the type, 'no_room' for a unit in storage, 'no_access' to the room; else it is 'ready'.
    A unit without an inspection time is not overdue. Technicians are found once for each type and room, not for each unit.
    """
    unit = ["serial_number", "type_id", "room_number", "last_inspection_time"]
    overdue = t["equipment_unit"].where(F.col("last_inspection_time") < ntz_literal(inspection_cutoff(as_of, months)))
    overdue = overdue.select(*unit).distinct()
    skilled = t["technician_type"].select("employee_id", "type_id").distinct().join(t["employee"], "employee_id", "left_semi")
    able = (
        overdue.select("type_id", "room_number")
        .dropna()
        .distinct()
        .join(skilled, "type_id")
        .join(t["room_access"].select("employee_id", "room_number").distinct(), ["employee_id", "room_number"])
        .groupBy("type_id", "room_number")
        .agg(F.sort_array(F.collect_list("employee_id")).alias("technicians"))
    )
    types = skilled.select("type_id").distinct().withColumn("known", F.lit(True))
    status = (
        F.when(F.col("known").isNull(), "no_technician")
        .when(F.col("room_number").isNull(), "no_room")
        .when(F.col("technicians").isNull(), "no_access")
        .otherwise("ready")
    )
    found = overdue.join(types, "type_id", "left").join(able, ["type_id", "room_number"], "left")
    return found.select(*unit, status.alias("status"), F.coalesce("technicians", F.array().cast("array<bigint>")).alias("technicians"))


ASSIGN_ADMISSION_NUMBERS_SQL = """
WITH new_keys AS (
  SELECT DISTINCT start_date, ssn FROM admission a
  WHERE NOT EXISTS (SELECT 1 FROM admission_number n
                    WHERE n.start_date = a.start_date AND n.ssn = a.ssn
                      AND n.admission_num IS NOT NULL)
)
SELECT CAST((SELECT coalesce(max(admission_num), 0) FROM admission_number)
            + row_number() OVER (ORDER BY start_date, ssn) AS BIGINT) AS admission_num,
       start_date, ssn
FROM new_keys
"""


# ---------------------------------------------------------------- insurance share


def apply_insurance_percent(admission: DataFrame, percent: Decimal = DEFAULT_INSURANCE_PERCENT) -> DataFrame:
    """Set every row's insurance share to ``percent``, whatever it held; idempotent."""
    return admission.withColumn("percent_insurance", F.lit(percent).cast(PERCENT)).select(
        *ADMISSION_COLUMNS
    )


APPLY_INSURANCE_PERCENT_SQL = """
SELECT visit_cost, CAST(65.00 AS DECIMAL(5,2)) AS percent_insurance, start_date,
       future_visit_date, end_date, ssn
FROM admission
"""


# ---------------------------------------------------------------- emergency follow-ups


def schedule_emergency_followups(
    t: Tables, months: int = FOLLOWUP_MONTHS, distinct: bool = True
) -> DataFrame:
    """Follow-up dates for admissions with an Emergency stay: start plus ``months`` calendar months.

    ``distinct=False`` leaves one row per matching stay, for a caller (a stream) that
    de-duplicates the keys itself.
    """
    rooms = rooms_with_service({"room_service": t["room_service"]}, EMERGENCY)
    keys = t["room_stay"].join(rooms, "room_number", "left_semi").select(
        F.col("admission_start_date").alias("start_date"), "ssn"
    )
    if distinct:
        keys = keys.distinct()
    admitted = t["admission"].select("start_date", "ssn").distinct()
    return keys.join(admitted, ["start_date", "ssn"], "left_semi").select(
        "start_date", "ssn", add_calendar_months("start_date", months).alias("future_visit_date")
    )


def with_followups(admission: DataFrame, followups: DataFrame) -> DataFrame:
    """Admission rows with ``future_visit_date`` overwritten where a follow-up was scheduled."""
    new = followups.select(
        "start_date", "ssn", F.col("future_visit_date").alias("_new_followup"), F.lit(True).alias("_hit")
    )
    return (
        admission.join(new, ["start_date", "ssn"], "left")
        .withColumn(
            "future_visit_date",
            F.when(F.col("_hit"), F.col("_new_followup")).otherwise(F.col("future_visit_date")),
        )
        .select(*ADMISSION_COLUMNS)
    )


SCHEDULE_EMERGENCY_FOLLOWUPS_SQL = """
WITH keys AS (
  SELECT DISTINCT a.start_date, a.ssn
  FROM admission a JOIN room_stay s ON s.admission_start_date = a.start_date AND s.ssn = a.ssn
  JOIN room_service r ON r.room_number = s.room_number AND r.service = 'Emergency'
), shifted AS (
  SELECT start_date, ssn, CAST(start_date AS DATE) AS d,
         CAST(CAST(start_date AS DATE) + INTERVAL 2 MONTH AS DATE) AS target
  FROM keys
)
SELECT start_date, ssn,
  CAST(CASE WHEN d = last_day(d) THEN last_day(target) ELSE target END AS TIMESTAMP)
    + (date_trunc('second', start_date) - CAST(d AS TIMESTAMP)) AS future_visit_date
FROM shifted
"""


# ---------------------------------------------------------------- inspections


def inspection_cutoff(as_of: dt.datetime, months: int = INSPECTION_MONTHS) -> dt.datetime:
    """``as_of`` minus calendar months, by the same last-day rule as the follow-up shift."""
    as_of = as_of.replace(microsecond=0)
    year, month0 = divmod(as_of.year * 12 + as_of.month - 1 - months, 12)
    target_last = calendar.monthrange(year, month0 + 1)[1]
    start_is_last = as_of.day == calendar.monthrange(as_of.year, as_of.month)[1]
    day = target_last if start_is_last else min(as_of.day, target_last)
    return as_of.replace(year=year, month=month0 + 1, day=day)


def with_refreshed_inspections(
    units: DataFrame,
    technician_type: DataFrame,
    as_of: dt.datetime = INSPECTION_AS_OF,
    months: int = INSPECTION_MONTHS,
) -> DataFrame:
    """``units`` with stale inspection times set to ``as_of``, all other columns kept.

    A unit is stale when some technician_type row has its type and its inspection is
    strictly before ``as_of`` minus ``months`` calendar months; null times stay null.
    Adds ``refreshed``, true for changed rows.
    """
    as_of = as_of.replace(microsecond=0)
    cutoff = inspection_cutoff(as_of, months)
    staffed = technician_type.select("type_id").distinct().withColumn("_staffed", F.lit(True))
    stale = F.coalesce(F.col("_staffed"), F.lit(False)) & (
        F.col("last_inspection_time") < ntz_literal(cutoff)
    )
    return (
        units.join(staffed, "type_id", "left")
        .withColumn("refreshed", F.coalesce(stale, F.lit(False)))
        .withColumn(
            "last_inspection_time",
            F.when(F.col("refreshed"), ntz_literal(as_of)).otherwise(F.col("last_inspection_time")),
        )
        .drop("_staffed")
    )


def refresh_inspections(
    t: Tables, as_of: dt.datetime = INSPECTION_AS_OF, months: int = INSPECTION_MONTHS
) -> DataFrame:
    """Units of a type someone works with, inspected strictly before the cutoff, get ``as_of``.

    Null inspection times stay null. Adds ``refreshed``, true for changed rows.
    """
    return with_refreshed_inspections(t["equipment_unit"], t["technician_type"], as_of, months).select(
        "year_of_purchase", "last_inspection_time", "serial_number", "room_number", "type_id", "refreshed"
    )


REFRESH_INSPECTIONS_SQL = """
SELECT year_of_purchase,
  CASE WHEN stale THEN TIMESTAMP '2025-01-15 00:00:00' ELSE last_inspection_time END
    AS last_inspection_time,
  serial_number, room_number, type_id, stale AS refreshed
FROM (
  SELECT u.*, coalesce(u.type_id IN (SELECT type_id FROM technician_type)
                       AND u.last_inspection_time < TIMESTAMP '2024-11-15 00:00:00', false) AS stale
  FROM equipment_unit u
)
"""

INSPECTION_PLAN_SQL = """
WITH u AS (
  SELECT DISTINCT serial_number, type_id, room_number, last_inspection_time FROM equipment_unit
  WHERE last_inspection_time < TIMESTAMP '2024-11-15'
),
k AS (SELECT DISTINCT employee_id, type_id FROM technician_type WHERE employee_id IN (SELECT employee_id FROM employee))
SELECT serial_number, type_id, room_number, last_inspection_time,
  CASE WHEN type_id NOT IN (SELECT type_id FROM k) THEN 'no_technician' WHEN room_number IS NULL THEN 'no_room'
       WHEN len(technicians) = 0 THEN 'no_access' ELSE 'ready' END AS status, technicians
FROM (
  SELECT u.*, coalesce((SELECT list(DISTINCT k.employee_id ORDER BY k.employee_id) FROM k JOIN room_access a USING (employee_id)
    WHERE k.type_id = u.type_id AND a.room_number = u.room_number), []) AS technicians
  FROM u
) u
"""
