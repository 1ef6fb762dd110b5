"""Analytical queries and views over the hospital tables.

Each function takes ``t``, a mapping of table name to DataFrame, plus parameters,
and returns a lazy DataFrame. Grouping is always expressed as aggregations that
Spark combines partially before the shuffle, so hot keys (a patient with hundreds of
admissions, a doctor with a tenth of all examinations) do not pile up in one task.
Small dimension sides (room services, doctors) are left to Spark's size-checked
broadcast threshold and adaptive execution; nothing is broadcast by hint.

The ``*_SQL`` constants state the same results in DuckDB SQL over views named after
the tables. They are written differently on purpose (set operations, ``NOT IN``,
joins back to group maxima) so that comparing both checks the DataFrame rewrites.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.schemas import LEVEL_DIVISION, LEVEL_GENERAL, LEVEL_REGULAR

Tables = dict[str, DataFrame]

ICU = "ICU"
EMERGENCY = "Emergency"
OVERLOADED = "Overloaded"
UNDERLOADED = "Underloaded"


def rooms_with_service(t: Tables, service: str) -> DataFrame:
    """Distinct room numbers offering a service, compared exactly ('icu' is not 'ICU')."""
    return (
        t["room_service"].filter(F.col("service") == F.lit(service)).select("room_number").distinct()
    )


# ---------------------------------------------------------------- critical cases


def critical_cases(
    t: Tables, service: str = ICU, at_least: int = 2, distinct_admissions: bool = False
) -> DataFrame:
    """Patients with at least ``at_least`` stays in rooms offering ``service``.

    A stay is a distinct (room, admission start) of the patient in such a room, so two
    ICU rooms in one admission count twice. With ``distinct_admissions`` the count is
    of distinct admission starts instead. The count is aggregated per ssn before the
    join to patient, which keeps one row per patient row.
    """
    stays = t["room_stay"].join(rooms_with_service(t, service), "room_number", "left_semi")
    unit = ["ssn", "admission_start_date"] if distinct_admissions else [
        "ssn",
        "room_number",
        "admission_start_date",
    ]
    counts = (
        stays.select(*unit)
        .distinct()
        .groupBy("ssn")
        .agg(F.count(F.lit(1)).alias("icu_admissions"))
        .filter(F.col("icu_admissions") >= F.lit(at_least))
    )
    return counts.join(t["patient"].select("ssn", "first_name", "last_name"), "ssn").select(
        F.col("ssn").alias("patient_ssn"), "first_name", "last_name", "icu_admissions"
    )


CRITICAL_CASES_SQL = """
WITH icu_stay AS (
  SELECT DISTINCT s.ssn, s.room_number, s.admission_start_date
  FROM room_stay s
  WHERE s.room_number IN (SELECT room_number FROM room_service WHERE service = 'ICU')
)
SELECT p.ssn AS patient_ssn, p.first_name, p.last_name, c.n AS icu_admissions
FROM patient p
JOIN (SELECT ssn, count(*) AS n FROM icu_stay GROUP BY ssn HAVING count(*) >= 2) c
  ON p.ssn = c.ssn
"""

CRITICAL_CASES_BY_ADMISSION_SQL = """
WITH icu_admission AS (
  SELECT DISTINCT s.ssn, s.admission_start_date
  FROM room_stay s
  WHERE s.room_number IN (SELECT room_number FROM room_service WHERE service = 'ICU')
)
SELECT p.ssn AS patient_ssn, p.first_name, p.last_name, c.n AS icu_admissions
FROM patient p
JOIN (SELECT ssn, count(*) AS n FROM icu_admission GROUP BY ssn HAVING count(*) >= 2) c
  ON p.ssn = c.ssn
"""


def frequent_icu_patients(t: Tables, more_than: int = 4, service: str = ICU) -> DataFrame:
    """Distinct critical-case patients whose count of intensive-care stays exceeds ``more_than``."""
    return (
        critical_cases(t, service=service)
        .filter(F.col("icu_admissions") > F.lit(more_than))
        .select("patient_ssn")
        .distinct()
    )


FREQUENT_ICU_PATIENTS_SQL = f"""
SELECT DISTINCT patient_ssn FROM ({CRITICAL_CASES_SQL}) v WHERE icu_admissions > 4
"""


# ---------------------------------------------------------------- doctor load


def doctor_admission_counts(t: Tables) -> DataFrame:
    """Per doctor: distinct admissions examined and distinct examination rows; zeros when none.

    Examination rows are deduplicated once (a shuffle on all four columns spreads a
    busy doctor over many tasks); both counts are then partial aggregations per doctor.
    """
    exams = t["examination"].select("employee_id", "start_date", "comments", "ssn").distinct()
    per_exam = exams.groupBy("employee_id").agg(F.count(F.lit(1)).alias("examinations"))
    per_admission = (
        exams.select("employee_id", "start_date", "ssn")
        .distinct()
        .groupBy("employee_id")
        .agg(F.count(F.lit(1)).alias("admissions"))
    )
    doctors = t["doctor"].select("employee_id").distinct()
    return (
        doctors.join(per_admission, "employee_id", "left")
        .join(per_exam, "employee_id", "left")
        .select(
            F.col("employee_id").alias("doctor_id"),
            F.coalesce("admissions", F.lit(0)).cast("bigint").alias("admissions"),
            F.coalesce("examinations", F.lit(0)).cast("bigint").alias("examinations"),
        )
    )


DOCTOR_ADMISSION_COUNTS_SQL = """
SELECT d.employee_id AS doctor_id,
  (SELECT count(*) FROM (SELECT DISTINCT start_date, ssn FROM examination e
                         WHERE e.employee_id = d.employee_id)) AS admissions,
  (SELECT count(*) FROM (SELECT DISTINCT employee_id, start_date, comments, ssn FROM examination e
                         WHERE e.employee_id = d.employee_id)) AS examinations
FROM (SELECT DISTINCT employee_id FROM doctor) d
"""


def doctors_load(t: Tables, more_than: int = 10) -> DataFrame:
    """Every distinct (doctor, school) labelled Overloaded above ``more_than`` distinct admissions.

    One aggregate and one left join replace the two-pass "overloaded, then the rest"
    formulation: doctors without examinations get a count of 0 and are Underloaded.
    """
    loads = (
        t["examination"]
        .select("employee_id", "start_date", "ssn")
        .distinct()
        .groupBy("employee_id")
        .agg(F.count(F.lit(1)).alias("load_count"))
    )
    doctors = t["doctor"].select("employee_id", "medical_school").distinct()
    return doctors.join(loads, "employee_id", "left").select(
        F.col("employee_id").alias("doctor_id"),
        F.col("medical_school").alias("graduated_from"),
        F.when(F.coalesce("load_count", F.lit(0)) > F.lit(more_than), F.lit(OVERLOADED))
        .otherwise(F.lit(UNDERLOADED))
        .alias("load"),
    )


DOCTORS_LOAD_SQL = """
WITH busy AS (
  SELECT employee_id FROM examination GROUP BY employee_id
  HAVING count(DISTINCT (start_date, ssn)) > 10
), docs AS (SELECT DISTINCT employee_id, medical_school FROM doctor)
SELECT employee_id AS doctor_id, medical_school AS graduated_from, 'Overloaded' AS load
FROM docs WHERE employee_id IN (SELECT employee_id FROM busy)
UNION ALL
SELECT employee_id, medical_school, 'Underloaded'
FROM docs WHERE employee_id NOT IN (SELECT employee_id FROM busy)
"""


def overloaded_doctors_by_school(t: Tables, school: str = "Easton Medical School") -> DataFrame:
    """Overloaded doctors of one school (matched exactly), with names from employee."""
    loaded = doctors_load(t).filter(
        (F.col("load") == F.lit(OVERLOADED)) & (F.col("graduated_from") == F.lit(school))
    )
    emp = t["employee"].select(F.col("employee_id").alias("doctor_id"), "first_name", "last_name")
    return loaded.join(emp, "doctor_id").select("doctor_id", "first_name", "last_name")


OVERLOADED_DOCTORS_BY_SCHOOL_SQL = f"""
SELECT v.doctor_id, e.first_name, e.last_name
FROM ({DOCTORS_LOAD_SQL}) v JOIN employee e ON e.employee_id = v.doctor_id
WHERE v.load = 'Overloaded' AND v.graduated_from = 'Easton Medical School'
"""


def underloaded_comments_on_critical(t: Tables) -> DataFrame:
    """Examination rows by underloaded doctors on critical-case patients, any admission.

    Both views act as semi-join filters, so several rows per doctor or patient in them
    cannot multiply the output.
    """
    underloaded = (
        doctors_load(t)
        .filter(F.col("load") == F.lit(UNDERLOADED))
        .select(F.col("doctor_id").alias("employee_id"))
    )
    critical = critical_cases(t).select(F.col("patient_ssn").alias("ssn"))
    return (
        t["examination"]
        .join(underloaded, "employee_id", "left_semi")
        .join(critical, "ssn", "left_semi")
        .select(F.col("employee_id").alias("doctor_id"), F.col("ssn").alias("patient_ssn"), "comments")
    )


UNDERLOADED_COMMENTS_ON_CRITICAL_SQL = f"""
SELECT e.employee_id AS doctor_id, e.ssn AS patient_ssn, e.comments
FROM examination e
WHERE e.employee_id IN (SELECT doctor_id FROM ({DOCTORS_LOAD_SQL}) l WHERE l.load = 'Underloaded')
  AND e.ssn IN (SELECT patient_ssn FROM ({CRITICAL_CASES_SQL}) c)
"""


# ---------------------------------------------------------------- staff


def doctors_by_school(t: Tables, school: str = "Easton Medical School") -> DataFrame:
    """Doctor rows whose school equals ``school`` exactly."""
    return (
        t["doctor"]
        .filter(F.col("medical_school") == F.lit(school))
        .select("employee_id", "medical_school", "specialty", "gender")
    )


DOCTORS_BY_SCHOOL_SQL = """
SELECT employee_id, medical_school, specialty, gender FROM doctor
WHERE medical_school = 'Easton Medical School'
"""


def direct_reports(t: Tables, manager_id: int = 10) -> DataFrame:
    """Employee rows whose manager is ``manager_id``; not transitive."""
    return (
        t["employee"]
        .filter(F.col("manager_id") == F.lit(manager_id))
        .select("employee_id", "first_name", "last_name", "salary")
    )


DIRECT_REPORTS_SQL = """
SELECT employee_id, first_name, last_name, salary FROM employee WHERE manager_id = 10
"""

HEADCOUNT_LABELS = (
    ("Regular Employees", LEVEL_REGULAR),
    ("Division Managers", LEVEL_DIVISION),
    ("General Managers", LEVEL_GENERAL),
)


def headcount_by_level(t: Tables) -> DataFrame:
    """Distinct employees per management level; always three rows, zeros included.

    One scan with conditional counts over distinct (level, id) pairs, then an unpivot
    of the single result row. A global aggregate yields one row even on empty input.
    """
    pairs = (
        t["employee"]
        .filter(F.col("employee_level").isin([level for _, level in HEADCOUNT_LABELS]))
        .select("employee_level", "employee_id")
        .distinct()
    )
    counts = pairs.agg(
        *[
            F.count_if(F.col("employee_level") == F.lit(level)).alias(f"c{i}")
            for i, (_, level) in enumerate(HEADCOUNT_LABELS)
        ]
    )
    stacked = ", ".join(f"'{label}', c{i}" for i, (label, _) in enumerate(HEADCOUNT_LABELS))
    return counts.selectExpr(f"stack({len(HEADCOUNT_LABELS)}, {stacked}) AS (type, count)").select(
        "type", F.col("count").cast("bigint").alias("count")
    )


HEADCOUNT_BY_LEVEL_SQL = """
SELECT 'Regular Employees' AS type, count(DISTINCT employee_id) AS count
FROM employee WHERE employee_level = 'Regular'
UNION ALL
SELECT 'Division Managers', count(DISTINCT employee_id) FROM employee WHERE employee_level = 'Division'
UNION ALL
SELECT 'General Managers', count(DISTINCT employee_id) FROM employee WHERE employee_level = 'General'
"""


def employees_with_most_access(t: Tables) -> DataFrame:
    """Employees with access to the most distinct rooms, every tie kept.

    The maximum is a one-row global aggregate; the counts join to it on equality, so
    no row is dropped to break a tie and no cartesian product is formed.
    """
    counts = (
        t["room_access"]
        .select("employee_id", "room_number")
        .distinct()
        .groupBy("employee_id")
        .agg(F.count(F.lit(1)).alias("rooms_accessible"))
    )
    top = counts.agg(F.max("rooms_accessible").alias("rooms_accessible"))
    return counts.join(top, "rooms_accessible").select("employee_id", "rooms_accessible")


EMPLOYEES_WITH_MOST_ACCESS_SQL = """
WITH c AS (
  SELECT employee_id, count(DISTINCT room_number) AS rooms_accessible
  FROM room_access GROUP BY employee_id
)
SELECT employee_id, rooms_accessible FROM c
WHERE rooms_accessible >= ALL (SELECT rooms_accessible FROM c)
"""


# ---------------------------------------------------------------- patients and admissions


def insurance_paid_per_patient(t: Tables) -> DataFrame:
    """Sum of cost x percent / 100 per admitted ssn, exact in decimal and not rounded."""
    share = (F.col("visit_cost") * F.col("percent_insurance") / F.lit(100)).cast("decimal(38,6)")
    return t["admission"].groupBy("ssn").agg(F.sum(share).alias("total_paid_by_insurance"))


INSURANCE_PAID_PER_PATIENT_SQL = """
SELECT ssn, CAST(sum(CAST(visit_cost AS DECIMAL(38,6)) * percent_insurance / 100) AS DECIMAL(38,6))
  AS total_paid_by_insurance
FROM admission GROUP BY ssn
"""


def visits_per_patient(t: Tables) -> DataFrame:
    """Distinct admission starts for every patient row, 0 for patients never admitted."""
    visits = (
        t["admission"]
        .select("ssn", "start_date")
        .distinct()
        .groupBy("ssn")
        .agg(F.count(F.lit(1)).alias("num_visits"))
    )
    return (
        t["patient"]
        .select("ssn", "first_name", "last_name")
        .join(visits, "ssn", "left")
        .select(
            "ssn",
            "first_name",
            "last_name",
            F.coalesce("num_visits", F.lit(0)).cast("bigint").alias("num_visits"),
        )
    )


VISITS_PER_PATIENT_SQL = """
SELECT p.ssn, p.first_name, p.last_name,
  (SELECT count(DISTINCT a.start_date) FROM admission a WHERE a.ssn = p.ssn) AS num_visits
FROM patient p
"""


def _latest_followup(admission: DataFrame) -> DataFrame:
    """Per ssn, the largest non-null follow-up among the rows of its latest start.

    The maximum of the struct (start, follow-up) orders by start first and puts null
    follow-ups below any value, so one partial aggregation finds it.
    """
    return admission.groupBy("ssn").agg(
        F.max(F.struct("start_date", "future_visit_date"))
        .getField("future_visit_date")
        .alias("future_visit_date")
    )


def next_visit(t: Tables, ssn: str | None = None) -> DataFrame:
    """Follow-up date on each admitted patient's latest admission; null when there is none."""
    admission = t["admission"]
    if ssn is not None:
        admission = admission.filter(F.col("ssn") == F.lit(ssn))
    return _latest_followup(admission).select("ssn", "future_visit_date")


NEXT_VISIT_SQL = """
SELECT k.ssn,
  (SELECT max(a.future_visit_date) FROM admission a
   WHERE a.ssn = k.ssn AND a.start_date = k.latest) AS future_visit_date
FROM (SELECT ssn, max(start_date) AS latest FROM admission GROUP BY ssn) k
"""


def patients_with_followup(t: Tables) -> DataFrame:
    """Patients whose latest admission has a follow-up; earlier admissions do not count."""
    followups = _latest_followup(t["admission"]).filter(F.col("future_visit_date").isNotNull())
    return (
        t["patient"]
        .select("ssn", "first_name", "last_name")
        .join(followups, "ssn")
        .select("ssn", "first_name", "last_name", "future_visit_date")
    )


PATIENTS_WITH_FOLLOWUP_SQL = f"""
SELECT p.ssn, p.first_name, p.last_name, n.future_visit_date
FROM patient p JOIN ({NEXT_VISIT_SQL}) n ON p.ssn = n.ssn
WHERE n.future_visit_date IS NOT NULL
"""


def admission_rooms(t: Tables, ssn: str | None = None, start_date=None) -> DataFrame:
    """Each admission row paired with each of its room stays, on the composite admission key."""
    admission = t["admission"]
    stays = t["room_stay"]
    if ssn is not None:
        admission = admission.filter(F.col("ssn") == F.lit(ssn))
    if start_date is not None:
        admission = admission.filter(F.col("start_date") == F.lit(start_date))
    stays = stays.select(
        F.col("admission_start_date").alias("start_date"), "ssn", "room_number"
    )
    return admission.select("start_date", "future_visit_date", "ssn").join(
        stays, ["start_date", "ssn"]
    ).select("start_date", "future_visit_date", "ssn", "room_number")


ADMISSION_ROOMS_SQL = """
SELECT a.start_date, a.future_visit_date, a.ssn, s.room_number
FROM admission a, room_stay s
WHERE a.start_date = s.admission_start_date AND a.ssn = s.ssn
"""


def repeat_examiners(t: Tables, ssn: str | None = None, more_than: int = 2) -> DataFrame:
    """(patient, employee) pairs with more than ``more_than`` distinct examination rows."""
    exams = t["examination"]
    if ssn is not None:
        exams = exams.filter(F.col("ssn") == F.lit(ssn))
    return (
        exams.select("employee_id", "start_date", "comments", "ssn")
        .distinct()
        .groupBy("ssn", "employee_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > F.lit(more_than))
        .select("ssn", "employee_id")
    )


REPEAT_EXAMINERS_SQL = """
SELECT ssn, employee_id FROM (SELECT DISTINCT * FROM examination)
GROUP BY ssn, employee_id HAVING count(*) > 2
"""


# ---------------------------------------------------------------- equipment


def locate_equipment(t: Tables, serial: str = "K00-0007M") -> DataFrame:
    """Room of every unit with this serial number; one row per unit row, null when in storage."""
    return t["equipment_unit"].filter(F.col("serial_number") == F.lit(serial)).select(
        "room_number"
    )


LOCATE_EQUIPMENT_SQL = """
SELECT room_number FROM equipment_unit WHERE serial_number = 'K00-0007M'
"""


def understaffed_equipment_types(t: Tables, min_techs: int = 2) -> DataFrame:
    """Types (from units and skills together) with fewer than ``min_techs`` distinct employees."""
    types = (
        t["equipment_unit"]
        .select("type_id")
        .union(t["technician_type"].select("type_id"))
        .filter(F.col("type_id").isNotNull())
        .distinct()
    )
    staffed = (
        t["technician_type"]
        .select("type_id", "employee_id")
        .filter(F.col("employee_id").isNotNull())
        .distinct()
        .groupBy("type_id")
        .agg(F.count(F.lit(1)).alias("techs"))
        .filter(F.col("techs") >= F.lit(min_techs))
    )
    return types.join(staffed, "type_id", "left_anti")


UNDERSTAFFED_EQUIPMENT_TYPES_SQL = """
SELECT type_id FROM (
  SELECT type_id FROM equipment_unit UNION SELECT type_id FROM technician_type
) t
WHERE type_id IS NOT NULL AND type_id NOT IN (
  SELECT type_id FROM technician_type WHERE type_id IS NOT NULL
  GROUP BY type_id HAVING count(DISTINCT employee_id) >= 2
)
"""


def types_purchased_in_years(t: Tables, years: Sequence[int] = (2010, 2011)) -> DataFrame:
    """Types with at least one unit bought in each listed year: one filtered aggregate."""
    wanted = sorted(set(years))
    return (
        t["equipment_unit"]
        .filter(F.col("year_of_purchase").isin(wanted))
        .select("type_id", "year_of_purchase")
        .distinct()
        .groupBy("type_id")
        .agg(F.count(F.lit(1)).alias("years"))
        .filter(F.col("years") == F.lit(len(wanted)))
        .select("type_id")
    )


TYPES_PURCHASED_IN_YEARS_SQL = """
SELECT type_id FROM equipment_unit WHERE year_of_purchase = 2010
INTERSECT
SELECT type_id FROM equipment_unit WHERE year_of_purchase = 2011
"""
