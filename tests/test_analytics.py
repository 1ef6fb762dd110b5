"""Queries on small made-up tables that sit on each side of every threshold."""

from wardflow.operators import analytics as A
from tests.helpers import D, T, empty, rows, table


def _rooms(spark):
    return table(spark, "room_service", [(1, "ICU"), (2, "icu"), (3, "ICU Step-Down"), (4, "ICU"), (4, "Emergency")])


def test_critical_cases_counts_stays_and_needs_patient_row(spark):
    stays = table(spark, "room_stay", [
        (T(2020, 1, 1), T(2020, 1, 2), 1, T(2020, 1, 1), "A"),
        (T(2020, 1, 2), T(2020, 1, 3), 4, T(2020, 1, 1), "A"),   # second ICU room, same admission
        (T(2020, 1, 2), T(2020, 1, 3), 4, T(2020, 1, 1), "A"),   # repeated row counts once
        (T(2020, 2, 1), T(2020, 2, 2), 2, T(2020, 2, 1), "B"),   # 'icu' is not ICU
        (T(2020, 2, 1), T(2020, 2, 2), 1, T(2020, 2, 1), "B"),
        (T(2020, 3, 1), T(2020, 3, 2), 1, T(2020, 3, 1), "C"),   # no patient row
        (T(2020, 4, 1), T(2020, 4, 2), 1, T(2020, 4, 1), "C"),
    ])
    patients = table(spark, "patient", [("A", "Ann", "X", None, None, None, None),
                                        ("A", "Ann", "X", None, None, None, None),
                                        ("B", "Bo", "Y", None, None, None, None)])
    t = {"room_stay": stays, "room_service": _rooms(spark), "patient": patients}
    assert rows(A.critical_cases(t)) == {("A", "Ann", "X", 2): 2}
    assert rows(A.critical_cases(t, distinct_admissions=True)) == {}


def test_doctors_load_threshold_and_doctors_without_exams(spark):
    exams = [(7, T(2020, 1, d), "note", "P") for d in range(1, 12)]           # 11 admissions
    exams += [(8, T(2020, 1, d), c, "P") for d in range(1, 11) for c in ("a", "b")]  # 10 admissions
    exams += [(99, T(2020, 1, 1), "x", "P")]                                    # not a doctor
    t = {
        "examination": table(spark, "examination", exams),
        "doctor": table(spark, "doctor", [(7, "S", "f", "x"), (8, "S", "m", "y"), (9, "T", None, None)]),
    }
    assert rows(A.doctors_load(t)) == {(7, "S", "Overloaded"): 1, (8, "S", "Underloaded"): 1,
                                       (9, "T", "Underloaded"): 1}
    assert rows(A.doctor_admission_counts(t)) == {(7, 11, 11): 1, (8, 10, 20): 1, (9, 0, 0): 1}


def test_headcount_has_three_rows_with_zeros(spark):
    emp = table(spark, "employee", [
        (None, "a", "b", D("1.00"), 1, None, None, None, None, None, "General"),
        (None, "a", "b", D("1.00"), 1, None, None, None, None, None, "General"),
        (None, "a", "b", D("1.00"), 2, None, None, None, None, 1, "regular"),
    ])
    assert rows(A.headcount_by_level({"employee": emp})) == {
        ("Regular Employees", 0): 1, ("Division Managers", 0): 1, ("General Managers", 1): 1}
    assert rows(A.headcount_by_level({"employee": empty(spark, "employee")})) == {
        ("Regular Employees", 0): 1, ("Division Managers", 0): 1, ("General Managers", 0): 1}


def test_most_access_keeps_ties(spark):
    access = table(spark, "room_access", [(1, 1), (1, 2), (2, 3), (2, 4), (2, 4), (3, 1)])
    assert rows(A.employees_with_most_access({"room_access": access})) == {(1, 2): 1, (2, 2): 1}


def test_latest_admission_decides_followup(spark):
    adm = table(spark, "admission", [
        (D("1.00"), D("10.00"), T(2020, 1, 1), T(2020, 3, 1), None, "A"),
        (D("1.00"), D("10.00"), T(2021, 1, 1), None, None, "A"),          # latest has none
        (D("1.00"), D("10.00"), T(2021, 1, 1), None, None, "B"),          # same start, other patient
        (D("1.00"), D("10.00"), T(2021, 1, 1), T(2021, 5, 1), None, "B"),
    ])
    t = {"admission": adm, "patient": table(spark, "patient", [("A", "a", "x", None, None, None, None),
                                                              ("B", "b", "y", None, None, None, None)])}
    assert rows(A.next_visit(t)) == {("A", None): 1, ("B", T(2021, 5, 1)): 1}
    assert rows(A.patients_with_followup(t)) == {("B", "b", "y", T(2021, 5, 1)): 1}


def test_understaffed_and_years(spark):
    units = table(spark, "equipment_unit", [(2010, None, "s1", 1, 100), (2011, None, "s2", 1, 100),
                                            (2010, None, "s3", 1, 200), (None, None, "s4", 1, 300)])
    techs = table(spark, "technician_type", [(1, 100), (2, 100), (1, 200), (1, 200), (3, 400)])
    t = {"equipment_unit": units, "technician_type": techs}
    assert rows(A.understaffed_equipment_types(t)) == {(200,): 1, (300,): 1, (400,): 1}
    assert rows(A.types_purchased_in_years(t)) == {(100,): 1}


def test_insurance_is_exact_decimal(spark):
    adm = table(spark, "admission", [
        (D("248726458.00"), D("65.00"), T(2020, 1, 1), None, None, "A"),
        (D("0.01"), D("33.33"), T(2020, 1, 2), None, None, "A"),
        (None, D("65.00"), T(2020, 1, 3), None, None, "B"),
    ])
    got = dict(A.insurance_paid_per_patient({"admission": adm}).collect())
    assert got == {"A": D("161672197.700000") + D("0.003333"), "B": None}
