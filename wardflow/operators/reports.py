"""Entity reports for many requested keys at once, each with a status.

A report answers for a whole DataFrame of requested keys in one plan: child tables
are aggregated per key (stays and examinations separately, so they cannot multiply
each other) and then joined to the keys. Every requested key yields a row, with a
status in place of "not found" messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from wardflow.functions.columns import person_name, postal_address, row_struct
from wardflow.schemas import TS

Tables = dict[str, DataFrame]

ROOM_ENTRY = StructType(
    [
        StructField("room_number", LongType()),
        StructField("start_date", TS),
        StructField("end_date", TS),
    ]
)
NOTE_ENTRY = StructType(
    [StructField("doctor_name", StringType()), StructField("comments", StringType())]
)


def _empty_if_null(c: F.Column, element: object) -> F.Column:
    return F.coalesce(c, F.array().cast(ArrayType(element)))


# ---------------------------------------------------------------- patients


def patient_report(t: Tables, keys: DataFrame | None = None) -> DataFrame:
    """Name and address per requested ssn; 'found' per patient row, else one 'not_found' row.

    Default keys: every ssn that has an admission.
    """
    if keys is None:
        keys = t["admission"].select("ssn")
    keys = keys.select("ssn").distinct()
    patients = t["patient"].select(
        "ssn",
        "first_name",
        "last_name",
        postal_address("street", "town", "zip").alias("address"),
        F.lit("found").alias("status"),
    )
    return keys.join(patients, "ssn", "left").select(
        "ssn",
        "first_name",
        "last_name",
        "address",
        F.coalesce("status", F.lit("not_found")).alias("status"),
    )


PATIENT_REPORT_SQL = """
SELECT k.ssn, p.first_name, p.last_name,
  CASE WHEN p.ssn IS NOT NULL THEN
    coalesce(p.street, '') || ', ' || coalesce(p.town, '') || ', ' || coalesce(p.zip, '') END AS address,
  CASE WHEN p.ssn IS NULL THEN 'not_found' ELSE 'found' END AS status
FROM (SELECT DISTINCT ssn FROM admission) k LEFT JOIN patient p ON p.ssn = k.ssn
"""


# ---------------------------------------------------------------- doctors


def doctor_report(t: Tables, keys: DataFrame | None = None) -> DataFrame:
    """Doctor profile per requested id with status found, not_a_doctor or no_employee.

    Found ids give one row per (employee row, doctor row) pair; the others one row
    with the id only. Default keys: every employee id that examined someone.
    """
    if keys is None:
        keys = t["examination"].select("employee_id")
    keys = keys.select("employee_id").distinct()
    employee = t["employee"].select("employee_id", "first_name", "last_name")
    doctor = t["doctor"].select("employee_id", "gender", "medical_school", "specialty")
    found = (
        keys.join(employee, "employee_id")
        .join(doctor, "employee_id")
        .select(
            F.col("employee_id").alias("doctor_id"),
            "first_name",
            "last_name",
            "gender",
            F.col("medical_school").alias("graduated_from"),
            "specialty",
            F.lit("found").alias("status"),
        )
    )
    has_employee = employee.select("employee_id").distinct().withColumn("_emp", F.lit(True))
    has_doctor = doctor.select("employee_id").distinct().withColumn("_doc", F.lit(True))
    missing = (
        keys.join(has_employee, "employee_id", "left")
        .join(has_doctor, "employee_id", "left")
        .filter(F.col("_emp").isNull() | F.col("_doc").isNull())
        .select(
            F.col("employee_id").alias("doctor_id"),
            *[F.lit(None).cast("string").alias(c) for c in (
                "first_name", "last_name", "gender", "graduated_from", "specialty"
            )],
            F.when(F.col("_emp").isNull(), F.lit("no_employee"))
            .otherwise(F.lit("not_a_doctor"))
            .alias("status"),
        )
    )
    return found.unionByName(missing)


DOCTOR_REPORT_SQL = """
WITH k AS (SELECT DISTINCT employee_id FROM examination)
SELECT k.employee_id AS doctor_id, e.first_name, e.last_name, d.gender,
       d.medical_school AS graduated_from, d.specialty, 'found' AS status
FROM k JOIN employee e ON e.employee_id = k.employee_id JOIN doctor d ON d.employee_id = k.employee_id
UNION ALL
SELECT k.employee_id, NULL, NULL, NULL, NULL, NULL,
  CASE WHEN k.employee_id NOT IN (SELECT employee_id FROM employee) THEN 'no_employee'
       ELSE 'not_a_doctor' END
FROM k
WHERE k.employee_id NOT IN (SELECT employee_id FROM employee)
   OR k.employee_id NOT IN (SELECT employee_id FROM doctor)
"""


# ---------------------------------------------------------------- admissions


def rooms_per_admission(room_stay: DataFrame) -> DataFrame:
    """Per admission key: its stays as (room, from, to), sorted by from, room, to, nulls first."""
    return room_stay.groupBy(F.col("admission_start_date").alias("start_date"), "ssn").agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct("start_date", "room_number", "end_date"))),
            lambda s: F.struct(
                s["room_number"].alias("room_number"),
                s["start_date"].alias("start_date"),
                s["end_date"].alias("end_date"),
            ),
        ).alias("rooms")
    )


def doctors_per_admission(examination: DataFrame) -> DataFrame:
    """Per admission key: the examining employee of every examination row, sorted, repeats kept."""
    return examination.groupBy("start_date", "ssn").agg(
        F.sort_array(F.collect_list("employee_id")).alias("doctor_ids")
    )


def admission_report(t: Tables, keys: DataFrame | None = None) -> DataFrame:
    """Per admission number: patient, start, cost, rooms and doctors, with a status.

    'found' gives one row per admission row of the number's single key; a key that is
    no admission gives 'not_found', several keys 'ambiguous'. Stays are matched on the
    admission they belong to, so later transfers are included.
    """
    numbers = t["admission_number"].filter(F.col("admission_num").isNotNull())
    if keys is not None:
        numbers = numbers.join(keys.select("admission_num").distinct(), "admission_num", "left_semi")
    per_number = (
        numbers.select("admission_num", "start_date", "ssn")
        .distinct()
        .groupBy("admission_num")
        .agg(F.count(F.lit(1)).alias("_keys"), F.min(F.struct("start_date", "ssn")).alias("_key"))
    )
    single = per_number.filter(F.col("_keys") == 1).select(
        "admission_num", "_key.start_date", "_key.ssn"
    )
    admission = t["admission"].select(
        "start_date", "ssn", F.col("visit_cost").alias("total_payment"), F.lit(True).alias("_adm")
    )
    resolved = single.join(admission, ["start_date", "ssn"], "left")
    wanted = resolved.filter(F.col("_adm").isNotNull()).select("start_date", "ssn").distinct()
    stays = t["room_stay"].join(
        wanted.withColumnRenamed("start_date", "admission_start_date"),
        ["admission_start_date", "ssn"],
        "left_semi",
    )
    exams = t["examination"].join(wanted, ["start_date", "ssn"], "left_semi")
    found = (
        resolved.filter(F.col("_adm").isNotNull())
        .join(rooms_per_admission(stays), ["start_date", "ssn"], "left")
        .join(doctors_per_admission(exams), ["start_date", "ssn"], "left")
        .select(
            "admission_num",
            "ssn",
            "start_date",
            "total_payment",
            _empty_if_null(F.col("rooms"), ROOM_ENTRY).alias("rooms"),
            _empty_if_null(F.col("doctor_ids"), LongType()).alias("doctor_ids"),
            F.lit("found").alias("status"),
        )
    )
    not_found = resolved.filter(F.col("_adm").isNull()).select(
        "admission_num", F.lit("not_found").alias("status")
    )
    ambiguous = per_number.filter(F.col("_keys") > 1).select(
        "admission_num", F.lit("ambiguous").alias("status")
    )
    unresolved = not_found.unionByName(ambiguous).select(
        "admission_num",
        F.lit(None).cast("string").alias("ssn"),
        F.lit(None).cast(TS).alias("start_date"),
        F.lit(None).cast("decimal(18,2)").alias("total_payment"),
        F.array().cast(ArrayType(ROOM_ENTRY)).alias("rooms"),
        F.array().cast(ArrayType(LongType())).alias("doctor_ids"),
        "status",
    )
    return found.unionByName(unresolved)


# ---------------------------------------------------------------- discharge summaries


def notes_per_admission(examination: DataFrame, employee: DataFrame) -> DataFrame:
    """Per admission key: (doctor name, comment) for every examination and employee row pair."""
    names = employee.select("employee_id", person_name("first_name", "last_name").alias("doctor_name"))
    return (
        examination.join(names, "employee_id")
        .groupBy("start_date", "ssn")
        .agg(F.sort_array(F.collect_list(F.struct("doctor_name", "comments"))).alias("notes"))
    )


def discharge_summaries(t: Tables, keys: DataFrame | None = None) -> DataFrame:
    """For admissions being closed: patient name and address and every doctor's comment.

    Default keys: admissions whose end is not recorded. A key appears only when some
    examination has it; examinations by unknown employees give no note.
    """
    if keys is None:
        keys = t["admission"].filter(F.col("end_date").isNull())
    keys = keys.select("start_date", "ssn").distinct()
    exams = t["examination"].join(keys, ["start_date", "ssn"], "left_semi")
    examined = exams.select("start_date", "ssn").distinct()
    patients = t["patient"].select(
        "ssn",
        person_name("first_name", "last_name").alias("patient_name"),
        postal_address("street", "town", "zip").alias("address"),
    )
    return (
        examined.join(notes_per_admission(exams, t["employee"]), ["start_date", "ssn"], "left")
        .join(patients, "ssn")
        .select(
            "ssn",
            "start_date",
            "patient_name",
            "address",
            _empty_if_null(F.col("notes"), NOTE_ENTRY).alias("notes"),
        )
    )


def applied_discharge_summaries(t: Tables, applied: DataFrame) -> DataFrame:
    """The summary of each applied discharge (seq, start_date, ssn), for admissions that have an examination.

    Of several patient rows with one ssn the first in the order of all columns counts, so a discharge gives one row.
    Replayed discharges of one admission share its summary, which is put together once.
    """
    first = (
        t["patient"]
        .join(applied.select("ssn").distinct(), "ssn", "left_semi")
        .groupBy("ssn")
        .agg(F.min(row_struct(t["patient"].columns)).alias("row"))
        .select("row.*")
    )
    summaries = discharge_summaries(t | {"patient": first}, keys=applied)
    return applied.join(summaries, ["start_date", "ssn"]).select("seq", "ssn", "start_date", "patient_name", "address", "notes")


ADMISSION_REPORT_SQL = """
WITH per_number AS (
  SELECT admission_num, count(*) AS keys, min(start_date) AS start_date, min(ssn) AS ssn
  FROM (SELECT DISTINCT admission_num, start_date, ssn FROM admission_number
        WHERE admission_num IS NOT NULL)
  GROUP BY admission_num
), rooms AS (
  SELECT admission_start_date AS start_date, ssn,
    list({'room_number': room_number, 'start_date': start_date, 'end_date': end_date}
         ORDER BY start_date NULLS FIRST, room_number NULLS FIRST, end_date NULLS FIRST) AS rooms
  FROM room_stay GROUP BY 1, 2
), docs AS (
  SELECT start_date, ssn, list(employee_id ORDER BY employee_id) AS doctor_ids
  FROM examination GROUP BY 1, 2
)
SELECT n.admission_num, a.ssn, a.start_date, a.visit_cost AS total_payment,
       coalesce(r.rooms, []) AS rooms, coalesce(d.doctor_ids, []) AS doctor_ids, 'found' AS status
FROM per_number n
JOIN admission a ON n.keys = 1 AND a.start_date = n.start_date AND a.ssn = n.ssn
LEFT JOIN rooms r ON r.start_date = n.start_date AND r.ssn = n.ssn
LEFT JOIN docs d ON d.start_date = n.start_date AND d.ssn = n.ssn
UNION ALL
SELECT admission_num, NULL, NULL, NULL, [], [],
       CASE WHEN keys > 1 THEN 'ambiguous' ELSE 'not_found' END
FROM per_number n
WHERE keys > 1 OR NOT EXISTS (
  SELECT 1 FROM admission a WHERE a.start_date = n.start_date AND a.ssn = n.ssn)
"""

DISCHARGE_SUMMARIES_SQL = """
WITH closing AS (SELECT DISTINCT start_date, ssn FROM admission WHERE end_date IS NULL),
examined AS (
  SELECT DISTINCT x.start_date, x.ssn FROM examination x JOIN closing c USING (start_date, ssn)
),
notes AS (
  SELECT x.start_date, x.ssn,
    list({'doctor_name': coalesce(m.first_name, '') || ' ' || coalesce(m.last_name, ''),
          'comments': x.comments}
         ORDER BY coalesce(m.first_name, '') || ' ' || coalesce(m.last_name, ''),
                  x.comments NULLS FIRST) AS notes
  FROM examination x JOIN closing c USING (start_date, ssn)
  JOIN employee m ON m.employee_id = x.employee_id
  GROUP BY 1, 2
)
SELECT e.ssn, e.start_date,
  coalesce(p.first_name, '') || ' ' || coalesce(p.last_name, '') AS patient_name,
  coalesce(p.street, '') || ', ' || coalesce(p.town, '') || ', ' || coalesce(p.zip, '') AS address,
  coalesce(n.notes, []) AS notes
FROM examined e JOIN patient p ON p.ssn = e.ssn
LEFT JOIN notes n ON n.start_date = e.start_date AND n.ssn = e.ssn
"""
