"""Missing values and whole rows, with expected results written by hand."""

from __future__ import annotations

import pytest

from tests.helpers import D, T, empty, table
from wardflow.operators import quality as Q
from wardflow.operators.ingest import ingest_batch
from wardflow.plans import jobs
from wardflow.schemas import SCHEMAS, STORED_TABLES
from wardflow.sources.tables import SchemaMismatchError, load_tables, write_tables


def test_missing_patient_names_are_counted(spark):
    tables = {name: empty(spark, name) for name in STORED_TABLES}
    tables["patient"] = table(spark, "patient", [
        ("000000001", "Ann", None, None, None, None, None),
        ("000000002", "", "Low", None, None, None, None),
        ("000000003", "Eve", "", None, None, None, None),
    ])
    found = {(r.table_name, r.column_name): r.null_rows for r in Q.audit_not_null(tables).collect()}
    patient = {column: n for (name, column), n in found.items() if name == "patient"}
    assert patient == {"ssn": 0, "first_name": 1, "last_name": 2}


def test_accepted_employees_keep_all_columns_and_empty_tables_pass(spark, scratch_dir):
    boss = ("Head", "Ann", "Low", D("9.00"), 1, 5, "Main", "Town", "01234", None, "General")
    write_tables({"employee": table(spark, "employee", [boss]), "patient": empty(spark, "patient")}, scratch_dir)
    spark.conf.set("spark.wardflow.output.dir", f"{scratch_dir}/out")
    try:
        assert [r.status for r in jobs.run_ingest_employees(spark, scratch_dir).collect()] == ["accepted"]
        assert jobs.run_ingest_patients(spark, scratch_dir).count() == 0
    finally:
        spark.conf.unset("spark.wardflow.output.dir")
    stored = spark.read.parquet(f"{scratch_dir}/out/wardflow-runs/ingest_employees/*/employee.parquet")
    assert tuple(stored.select(SCHEMAS["employee"].names).first()) == boss


def test_number_stored_for_another_admission_is_refused(spark):
    day, later = T(2020, 1, 1), T(2020, 1, 2)
    stored = {
        "admission": table(spark, "admission", [(D("1.00"), D("65.00"), x, None, None, "A") for x in (day, later)]),
        "admission_number": table(spark, "admission_number", [(1, day, "A")]),
    }
    new = table(spark, "admission_number", [(1, later, "A")])
    assert [(r.status, r.rule) for r in ingest_batch(stored, "admission_number", new).collect()] == [("rejected", "unique")]


def test_a_file_with_a_renamed_column_fails_the_load(spark, scratch_dir):
    access = table(spark, "room_access", [(1, 2)])
    access.write.parquet(f"{scratch_dir}/room_access.parquet")
    access.withColumnRenamed("room_number", "room").write.mode("append").parquet(f"{scratch_dir}/room_access.parquet")
    with pytest.raises(SchemaMismatchError):
        load_tables(spark, scratch_dir, ("room_access",), every_file=True)
    other = f"{scratch_dir}/other"
    access.write.parquet(f"{other}/room_access.parquet")
    access.selectExpr("employee_id", "'2' AS room_number").write.mode("append").parquet(f"{other}/room_access.parquet")
    with pytest.raises(Exception, match="CANNOT_MERGE_SCHEMAS"):
        load_tables(spark, other, ("room_access",), every_file=True)
