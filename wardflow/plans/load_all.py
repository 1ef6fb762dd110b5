"""Load all tables in one run: parents first, each validated against its parents' accepted rows.

Each table's outcome is written once, partitioned by status, under
``<run>/outcome/<table>``: the ``status=accepted`` folder is the accepted table and
the children of the table read their parent keys from it, so no validation is ever
recomputed. Rejected rows of every table go to one quarantine with the table name,
the rule and the row as JSON. Admission numbers given out while loading admissions
are written into a final admission_number table beside the accepted stored ones, and follow-ups
set by Emergency stays into a final admission table. The summary counts input rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.operators import ingest as I
from wardflow.operators import rules as R
from wardflow.schemas import SCHEMAS, STORED_TABLES
from wardflow.session import new_run_dir
from wardflow.sources.tables import load_tables, table_path, write_and_read


def _accepted(outcome: DataFrame, table: str) -> DataFrame:
    return outcome.filter(F.col("status") == F.lit(I.ACCEPTED)).select(*SCHEMAS[table].names)


def validate_and_load_all(spark: SparkSession, tables_dir: str, run: str | None = None) -> DataFrame:
    """Validate and load the eleven stored tables; returns (table_name, status, rule, row_count)."""
    run = run or new_run_dir(spark, "validate_and_load_all")
    t = load_tables(spark, tables_dir, STORED_TABLES)
    outcomes: dict[str, DataFrame] = {}

    def keep(table: str, outcome: DataFrame) -> DataFrame:
        outcomes[table] = write_and_read(
            outcome, f"{run}/outcome/{table}", partition_by=["status"]
        )
        return outcomes[table]

    employee = _accepted(keep("employee", I.ingest_employees(t["employee"], full_rows=True)), "employee")
    keep("doctor", I.ingest_doctors(t["doctor"], employee))
    patient = _accepted(keep("patient", I.ingest_patients(t["patient"])), "patient")
    room_service = _accepted(keep("room_service", I.ingest_room_services(t["room_service"])), "room_service")
    admissions = keep(
        "admission", I.ingest_admissions(t["admission"], patient, t["admission_number"])
    )
    admission = _accepted(admissions, "admission")
    given_numbers = admissions.filter(F.col("admission_num").isNotNull()).select(
        *SCHEMAS["admission_number"].names
    )
    numbers = keep("admission_number", I.ingest_admission_numbers(t["admission_number"], admission))
    _accepted(numbers, "admission_number").unionByName(given_numbers).write.parquet(
        table_path(f"{run}/tables", "admission_number")
    )
    keep("examination", I.ingest_examinations(t["examination"], employee, admission))
    stays = keep("room_stay", I.ingest_room_stays(t["room_stay"], admission, room_service))
    keep("equipment_unit", I.ingest_equipment_units(t["equipment_unit"], t["technician_type"]))
    keep("technician_type", I.ingest_technician_types(t["technician_type"], employee))
    keep("room_access", I.ingest_room_access(t["room_access"], employee))

    R.with_followups(admission, I.followups_from_stays(stays)).write.parquet(
        table_path(f"{run}/tables", "admission")
    )
    quarantine = None
    summary = None
    for table in STORED_TABLES:
        outcome = outcomes[table]
        rejected = outcome.filter(F.col("status") == F.lit(I.REJECTED)).select(
            F.lit(table).alias("table_name"),
            "rule",
            F.to_json(F.struct(*SCHEMAS[table].names)).alias("record"),
        )
        counts = outcome.groupBy("status", "rule").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(table).alias("table_name"), "status", "rule", "row_count"
        )
        quarantine = rejected if quarantine is None else quarantine.unionByName(rejected)
        summary = counts if summary is None else summary.unionByName(counts)
    quarantine.write.parquet(f"{run}/quarantine")
    return summary


# ---------------------------------------------------------------- reference SQL (DuckDB)
#
# The per-table outcome SQL of the ingest module, with every parent lookup pointed at
# the accepted rows of that parent in the same load.


def _against_accepted(sql: str) -> str:
    return (
        sql.replace("FROM employee e ", "FROM accepted_employee e ")
        .replace("FROM admission a ", "FROM accepted_admission a ")
        .replace("FROM patient p ", "FROM accepted_patient p ")
        .replace("FROM room_service WHERE service", "FROM accepted_room_service WHERE service")
    )


_OUTCOMES = {
    "employee": I.INGEST_EMPLOYEES_SQL,
    "doctor": _against_accepted(I.INGEST_DOCTORS_SQL),
    "patient": I.INGEST_PATIENTS_SQL,
    "room_service": I.INGEST_ROOM_SERVICES_SQL,
    "admission": _against_accepted(I.INGEST_ADMISSIONS_SQL),
    "admission_number": _against_accepted(I.INGEST_ADMISSION_NUMBERS_SQL),
    "examination": _against_accepted(I.INGEST_EXAMINATIONS_SQL),
    "room_stay": _against_accepted(I.INGEST_ROOM_STAYS_SQL),
    "equipment_unit": I.INGEST_EQUIPMENT_UNITS_SQL,
    "technician_type": _against_accepted(I.INGEST_TECHNICIAN_TYPES_SQL),
    "room_access": _against_accepted(I.INGEST_ROOM_ACCESS_SQL),
}

VALIDATE_AND_LOAD_ALL_SQL = (
    "WITH "
    + ",\n".join(
        [
            f"out_employee AS ({_OUTCOMES['employee']})",
            "accepted_employee AS (SELECT employee_id FROM out_employee WHERE status = 'accepted')",
            f"out_doctor AS ({_OUTCOMES['doctor']})",
            f"out_patient AS ({_OUTCOMES['patient']})",
            "accepted_patient AS (SELECT ssn FROM out_patient WHERE status = 'accepted')",
            f"out_room_service AS ({_OUTCOMES['room_service']})",
            "accepted_room_service AS (SELECT * FROM out_room_service WHERE status = 'accepted')",
            f"out_admission AS ({_OUTCOMES['admission']})",
            "accepted_admission AS (SELECT start_date, ssn FROM out_admission WHERE status = 'accepted')",
            f"out_admission_number AS ({_OUTCOMES['admission_number']})",
            f"out_examination AS ({_OUTCOMES['examination']})",
            f"out_room_stay AS ({_OUTCOMES['room_stay']})",
            f"out_equipment_unit AS ({_OUTCOMES['equipment_unit']})",
            f"out_technician_type AS ({_OUTCOMES['technician_type']})",
            f"out_room_access AS ({_OUTCOMES['room_access']})",
        ]
    )
    + "\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, status, rule, count(*) AS row_count "
        f"FROM out_{name} GROUP BY status, rule"
        for name in STORED_TABLES
    )
)
