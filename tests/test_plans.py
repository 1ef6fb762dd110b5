"""Physical plans stay on the JVM: no Python UDF, cartesian product or nested-loop join."""

import contextlib
import io

import pytest

from wardflow.plans import jobs


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()

PLAIN_JOBS = [
    "critical_cases", "doctors_load", "doctor_admission_counts", "underloaded_comments_on_critical",
    "headcount_by_level", "employees_with_most_access", "visits_per_patient", "patients_with_followup",
    "understaffed_equipment_types", "types_purchased_in_years", "data_quality_report",
    "admission_report", "discharge_summaries", "doctor_report", "refresh_inspections",
]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("name", PLAIN_JOBS)
def test_plan_has_no_python_or_cartesian(spark, data_root, name):
    df = getattr(jobs, f"run_{name}")(spark, f"{data_root}/sf0.001")
    plan = plan_text(df)
    assert not [op for op in FORBIDDEN if op in plan]


def test_scan_reads_only_needed_columns_and_pushes_filters(spark, data_root):
    df = jobs.run_locate_equipment(spark, f"{data_root}/sf0.001")
    plan = plan_text(df)
    assert "PushedFilters: [IsNotNull(serial_number), EqualTo(serial_number,K00-0007M)]" in plan
    assert "ReadSchema: struct<serial_number:string,room_number:bigint>" in plan
