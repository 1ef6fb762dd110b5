"""Runnable jobs: each takes a session and the folder holding the tables.

A job loads only the tables it reads (typed, schema-checked), composes the lazy
plan of its operator and returns the result DataFrame. Jobs that change tables also
write their outputs to a fresh run folder under the shared folder and return the
written result read back, so the work is done once.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.operators import analytics as A
from wardflow.operators import changes as C
from wardflow.operators import exposure as E
from wardflow.operators import hierarchy as H
from wardflow.operators import history as HI
from wardflow.operators import ingest as I
from wardflow.operators import quality as Q
from wardflow.operators import register as G
from wardflow.operators import reports as P
from wardflow.operators import rules as R
from wardflow.operators import timeline as TL
from wardflow.schemas import ALL_TABLES
from wardflow.session import new_run_dir, shared_dir
from wardflow.sources.snapshots import write_snapshot
from wardflow.sources.tables import load_tables, table_counts, table_path, write_and_read
from wardflow.plans.load_all import validate_and_load_all
from wardflow.plans.load_rooms import load_rooms_and_types
from wardflow.streaming import jobs as S

Tables = dict[str, DataFrame]


def _load(spark: SparkSession, tables_dir: str, *names: str):
    return load_tables(spark, tables_dir, names)


# ---------------------------------------------------------------- analytical queries


def run_critical_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Critical-case patients (two or more ICU stays), registered as the view ``critical_cases``."""
    t = _load(spark, tables_dir, "room_stay", "room_service", "patient")
    out = A.critical_cases(t)
    out.createOrReplaceTempView("critical_cases")
    return out


def run_critical_cases_by_admission(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Critical-case patients counted by distinct admissions with an ICU stay."""
    t = _load(spark, tables_dir, "room_stay", "room_service", "patient")
    return A.critical_cases(t, distinct_admissions=True)


def run_frequent_icu_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _load(spark, tables_dir, "room_stay", "room_service", "patient")
    return A.frequent_icu_patients(t)


def run_doctors_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Doctor load labels, registered as the view ``doctors_load``."""
    t = _load(spark, tables_dir, "doctor", "examination")
    out = A.doctors_load(t)
    out.createOrReplaceTempView("doctors_load")
    return out


def run_doctor_admission_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _load(spark, tables_dir, "doctor", "examination")
    return A.doctor_admission_counts(t)


def run_overloaded_doctors_by_school(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _load(spark, tables_dir, "doctor", "examination", "employee")
    return A.overloaded_doctors_by_school(t)


def run_underloaded_comments_on_critical(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _load(spark, tables_dir, "doctor", "examination", "room_stay", "room_service", "patient")
    return A.underloaded_comments_on_critical(t)


def run_doctors_by_school(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.doctors_by_school(_load(spark, tables_dir, "doctor"))


def run_direct_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.direct_reports(_load(spark, tables_dir, "employee"))


def run_headcount_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.headcount_by_level(_load(spark, tables_dir, "employee"))


def run_employees_with_most_access(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.employees_with_most_access(_load(spark, tables_dir, "room_access"))


def run_insurance_paid_per_patient(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.insurance_paid_per_patient(_load(spark, tables_dir, "admission"))


def run_visits_per_patient(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.visits_per_patient(_load(spark, tables_dir, "patient", "admission"))


def run_next_visit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.next_visit(_load(spark, tables_dir, "admission"))


def run_patients_with_followup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.patients_with_followup(_load(spark, tables_dir, "admission", "patient"))


def run_admission_rooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.admission_rooms(_load(spark, tables_dir, "admission", "room_stay"))


def run_repeat_examiners(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.repeat_examiners(_load(spark, tables_dir, "examination"))


def run_locate_equipment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.locate_equipment(_load(spark, tables_dir, "equipment_unit"))


def run_understaffed_equipment_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.understaffed_equipment_types(_load(spark, tables_dir, "equipment_unit", "technician_type"))


def run_types_purchased_in_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.types_purchased_in_years(_load(spark, tables_dir, "equipment_unit"))


# ---------------------------------------------------------------- audits

QUALITY_TABLES = (
    "employee",
    "doctor",
    "patient",
    "admission",
    "admission_number",
    "examination",
    "room_stay",
    "room_service",
    "equipment_unit",
    "technician_type",
    "room_access",
)


def run_audit_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.audit_not_null(_load(spark, tables_dir, *QUALITY_TABLES))


def run_audit_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.audit_domains(_load(spark, tables_dir, "employee", "admission", "equipment_unit"))


def run_audit_text_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.audit_text_lengths(_load(spark, tables_dir, *QUALITY_TABLES))


def run_audit_primary_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.audit_primary_keys(_load(spark, tables_dir, *QUALITY_TABLES))


def run_audit_unique_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.audit_unique_keys(_load(spark, tables_dir, "employee", "admission_number"))


def run_audit_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.audit_foreign_keys(_load(spark, tables_dir, *QUALITY_TABLES))


def run_require_admission_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.require_admission_number(_load(spark, tables_dir, "admission_number"))


def run_require_exam_comment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.require_exam_comment(_load(spark, tables_dir, "examination"))


def run_check_supervisors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.check_supervisors(_load(spark, tables_dir, "employee"))


def run_data_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.data_quality_report(_load(spark, tables_dir, *QUALITY_TABLES))


# ---------------------------------------------------------------- rules


def run_assign_admission_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number new admissions and append the numbers to a new version of admission_number."""
    t = _load(spark, tables_dir, "admission", "admission_number")
    run = new_run_dir(spark, "assign_admission_numbers")
    added = write_and_read(R.assign_admission_numbers(t), f"{run}/new_numbers")
    t["admission_number"].unionByName(added).write.parquet(table_path(run, "admission_number"))
    return added


def run_apply_insurance_percent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.apply_insurance_percent(_load(spark, tables_dir, "admission")["admission"])


def run_schedule_emergency_followups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schedule follow-ups and write the admission table carrying them."""
    t = _load(spark, tables_dir, "room_stay", "room_service", "admission")
    run = new_run_dir(spark, "schedule_emergency_followups")
    followups = write_and_read(R.schedule_emergency_followups(t), f"{run}/followups")
    R.with_followups(t["admission"], followups).write.parquet(table_path(run, "admission"))
    return followups


def run_refresh_inspections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh stale inspections and write the equipment_unit table with the new times."""
    t = _load(spark, tables_dir, "equipment_unit", "technician_type")
    run = new_run_dir(spark, "refresh_inspections")
    result = write_and_read(R.refresh_inspections(t), f"{run}/refresh")
    result.drop("refreshed").write.parquet(table_path(run, "equipment_unit"))
    return result


# ---------------------------------------------------------------- reports


def run_patient_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.patient_report(_load(spark, tables_dir, "admission", "patient"))


def run_doctor_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.doctor_report(_load(spark, tables_dir, "examination", "employee", "doctor"))


def run_admission_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _load(spark, tables_dir, "admission_number", "admission", "room_stay", "examination")
    return P.admission_report(t)


def run_discharge_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _load(spark, tables_dir, "admission", "examination", "employee", "patient")
    return P.discharge_summaries(t)


# ---------------------------------------------------------------- batch ingestion


def _ingest_output(spark: SparkSession, job: str, table: str, outcome: DataFrame) -> tuple[str, DataFrame]:
    """Write a validation outcome once, partitioned by status, and read it back.

    The ``status=accepted`` folder holds the rows to append to the table and the
    ``status=rejected`` folder is the quarantine, each row with the rule it failed.
    """
    run = new_run_dir(spark, job)
    return run, write_and_read(outcome, table_path(run, table), partition_by=["status"])


def run_ingest_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _load(spark, tables_dir, "patient")
    return _ingest_output(spark, "ingest_patients", "patient", I.ingest_patients(t["patient"]))[1]


def run_ingest_doctors(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _load(spark, tables_dir, "doctor", "employee")
    outcome = I.ingest_doctors(t["doctor"], t["employee"])
    return _ingest_output(spark, "ingest_doctors", "doctor", outcome)[1]


def run_ingest_room_services(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _load(spark, tables_dir, "room_service")
    outcome = I.ingest_room_services(t["room_service"])
    return _ingest_output(spark, "ingest_room_services", "room_service", outcome)[1]


def run_ingest_room_access(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _load(spark, tables_dir, "room_access", "employee")
    outcome = I.ingest_room_access(t["room_access"], t["employee"])
    return _ingest_output(spark, "ingest_room_access", "room_access", outcome)[1]


def run_ingest_technician_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _load(spark, tables_dir, "technician_type", "employee")
    outcome = I.ingest_technician_types(t["technician_type"], t["employee"])
    return _ingest_output(spark, "ingest_technician_types", "technician_type", outcome)[1]


def run_ingest_admission_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _load(spark, tables_dir, "admission_number", "admission")
    outcome = I.ingest_admission_numbers(t["admission_number"], t["admission"])
    return _ingest_output(spark, "ingest_admission_numbers", "admission_number", outcome)[1]


def run_ingest_examinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _load(spark, tables_dir, "examination", "employee", "admission")
    outcome = I.ingest_examinations(t["examination"], t["employee"], t["admission"])
    return _ingest_output(spark, "ingest_examinations", "examination", outcome)[1]


def run_ingest_equipment_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _load(spark, tables_dir, "equipment_unit", "technician_type")
    outcome = I.ingest_equipment_units(t["equipment_unit"], t["technician_type"])
    return _ingest_output(spark, "ingest_equipment_units", "equipment_unit", outcome)[1]


def run_ingest_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _load(spark, tables_dir, "employee")
    outcome = I.ingest_employees(t["employee"], full_rows=True)
    stored = _ingest_output(spark, "ingest_employees", "employee", outcome)[1]
    return stored.select("employee_id", "manager_id", "employee_level", "office_number", "status", "rule")


def run_ingest_room_stays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate stays, then write the admission table with the Emergency follow-ups."""
    t = _load(spark, tables_dir, "room_stay", "admission", "room_service")
    outcome = I.ingest_room_stays(t["room_stay"], t["admission"], t["room_service"])
    run, result = _ingest_output(spark, "ingest_room_stays", "room_stay", outcome)
    followups = I.followups_from_stays(result)
    R.with_followups(t["admission"], followups).write.parquet(table_path(run, "admission"))
    return result


def run_ingest_admissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate admissions and write the new admission numbers beside the outcome."""
    t = _load(spark, tables_dir, "admission", "patient", "admission_number")
    outcome = I.ingest_admissions(t["admission"], t["patient"], t["admission_number"])
    run, result = _ingest_output(spark, "ingest_admissions", "admission", outcome)
    (
        result.filter(result.admission_num.isNotNull())
        .select("admission_num", "start_date", "ssn")
        .write.parquet(f"{run}/admission_number_added")
    )
    return result


# ---------------------------------------------------------------- changes and deletes

CHANGE_TABLES = ("admission", "admission_number", "admission_change")


def run_apply_payment_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply payments; write the new admission table and the rejected changes with a reason."""
    t = _load(spark, tables_dir, *CHANGE_TABLES)
    updated, rejected = C.apply_payment_changes(t, t["admission_change"])
    run = new_run_dir(spark, "apply_payment_changes")
    rejected.write.parquet(f"{run}/quarantine")
    return write_and_read(updated, table_path(run, "admission"))


def run_discharge_admissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply discharges; write the new admission table, summaries and rejected changes."""
    t = _load(spark, tables_dir, "admission", "admission_change", "examination", "employee", "patient")
    updated, winners, rejected = C.discharge_admissions(t, t["admission_change"])
    run = new_run_dir(spark, "discharge_admissions")
    rejected.write.parquet(f"{run}/quarantine")
    P.discharge_summaries(t, keys=winners).write.parquet(f"{run}/discharge_summaries")
    return write_and_read(updated, table_path(run, "admission"))


def run_rekey_admissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay re-keys; write the new admission and admission_number tables."""
    t = _load(spark, tables_dir, "admission", "admission_number", "examination", "room_stay",
              "admission_change")
    run = new_run_dir(spark, "rekey_admissions")
    replayed = write_and_read(C.replay_rekeys(t, t["admission_change"]), f"{run}/replay")
    moves = replayed.filter(F.col("kind") == F.lit("move"))
    C.rekey_table(t["admission"], moves).write.parquet(table_path(run, "admission"))
    C.rekey_table(t["admission_number"], moves).write.parquet(table_path(run, "admission_number"))
    return replayed.filter(F.col("kind") == F.lit("change")).select(
        "seq", "status", "final_start_date", "final_ssn"
    )


def _deletion_summary(before: Tables, after: Tables) -> DataFrame:
    """rows_before and rows_deleted per table, from counts of the input and the written output."""
    parts = [
        before[name].select(F.lit(name).alias("table_name"), F.lit(1).alias("b"), F.lit(0).alias("a"))
        .unionByName(after[name].select(F.lit(name).alias("table_name"), F.lit(0).alias("b"), F.lit(1).alias("a")))
        for name in after
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("table_name").agg(
        F.sum("b").cast("bigint").alias("rows_before"),
        (F.sum("b") - F.sum("a")).cast("bigint").alias("rows_deleted"),
    )


def _write_tables(run: str, tables: Tables) -> Tables:
    return {name: write_and_read(df, table_path(run, name)) for name, df in tables.items()}


def run_cascade_delete_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete employee 10, its reports at any depth and their rows; write the five tables."""
    t = _load(spark, tables_dir, "employee", *C.EMPLOYEE_DEPENDANTS)
    remaining, _ = C.cascade_delete_employees(t, root=10)
    written = _write_tables(new_run_dir(spark, "cascade_delete_employees"), remaining)
    return _deletion_summary({n: t[n].select() for n in written}, {n: d.select() for n, d in written.items()})


def run_purge_admissions_before(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete admissions started before 2020-01-01 and their children; write the four tables."""
    t = _load(spark, tables_dir, "admission", "admission_number", "examination", "room_stay")
    remaining, _ = C.purge_admissions_before(t, datetime.datetime(2020, 1, 1))
    written = _write_tables(new_run_dir(spark, "purge_admissions_before"), remaining)
    return _deletion_summary({n: t[n].select() for n in written}, {n: d.select() for n, d in written.items()})


def run_admission_change_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of the whole feed that was refused, as given, with the first reason that holds."""
    t = load_tables(
        spark, tables_dir, ("admission", "admission_number", "examination", "room_stay", "admission_change")
    )
    return C.apply_change_feed(t, t["admission_change"])[1]


def run_discharge_summaries_applied(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A summary for every discharge of the whole feed that was applied, at the state of its turn."""
    t = _load(spark, tables_dir, "admission", "admission_number", "examination", "room_stay", "admission_change", "employee",
              "patient")
    return P.applied_discharge_summaries(t, C.apply_change_feed(t, t["admission_change"])[2])


def run_admission_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state that each admission went through as the whole feed was applied."""
    t = _load(spark, tables_dir, "admission", "admission_number", "examination", "room_stay", "admission_change")
    return HI.admission_history(t, t["admission_change"])


# ---------------------------------------------------------------- time and records


def run_repair_admission_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find admissions for rows that refer to none; write the three child tables with repaired keys."""
    t = _load(spark, tables_dir, "admission", *TL.CHILDREN)
    run = new_run_dir(spark, "repair_admission_links")
    links = write_and_read(TL.repair_admission_links(t), f"{run}/links")
    for name, repaired in TL.with_repaired_links(t, links).items():
        repaired.write.parquet(table_path(run, name))
    return links


def run_readmissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Admissions after which the patient came back within 30 days."""
    return TL.readmissions(_load(spark, tables_dir, "admission")["admission"])


def run_daily_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients, intensive-care patients and rooms in use at every midnight."""
    return TL.daily_census(_load(spark, tables_dir, "room_stay", "room_service"))


def run_room_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long and by how many patients every room on record was used."""
    return TL.room_usage(_load(spark, tables_dir, "room", "room_stay"))


def run_trace_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Everyone who may have caught an infection that the patient with the most stays brought in."""
    return E.trace_exposure(_load(spark, tables_dir, "room_stay")["room_stay"])


def run_inspection_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overdue equipment with the employees who can inspect it."""
    return R.inspection_plan(_load(spark, tables_dir, "equipment_unit", "technician_type", "room_access", "employee"))


def run_patient_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One entry per person; rows without a nine-digit ssn are written to a quarantine."""
    register, unknown = G.patient_register(_load(spark, tables_dir, "patient")["patient"])
    run = new_run_dir(spark, "patient_register")
    unknown.write.parquet(f"{run}/quarantine")
    return write_and_read(register, f"{run}/register")


# ---------------------------------------------------------------- hierarchy


def run_reporting_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.reporting_chains(_load(spark, tables_dir, "employee"))


def run_transitive_report_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.transitive_report_counts(_load(spark, tables_dir, "employee"))


# ---------------------------------------------------------------- sources and sinks


def run_load_hospital_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, schema-checked read of the twelve tables, registered as views, with row counts."""
    t = load_tables(spark, tables_dir, ALL_TABLES, register_views=True, every_file=True)
    return table_counts(t)


def run_snapshot_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all twelve tables as a new snapshot version under the shared snapshots folder."""
    t = load_tables(spark, tables_dir, ALL_TABLES)
    target = f"{shared_dir(spark)}/wardflow-snapshots/hospital"
    return write_snapshot(t, target)[1]


def run_load_rooms_and_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load rooms and equipment types, then the five tables that refer to them."""
    return load_rooms_and_types(spark, tables_dir)


# ---------------------------------------------------------------- streaming


def run_stream_ingest_examinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.stream_ingest_examinations(spark, tables_dir)


def run_stream_ingest_admissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.stream_ingest_admissions(spark, tables_dir)


def run_stream_emergency_followups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.stream_emergency_followups(spark, tables_dir)


def run_stream_discharge_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.stream_discharge_summaries(spark, tables_dir)


def run_stream_ingest_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.stream_ingest_employees(spark, tables_dir)


def run_stream_admission_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.stream_admission_changes(spark, tables_dir)


def run_validate_and_load_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate_and_load_all(spark, tables_dir)
