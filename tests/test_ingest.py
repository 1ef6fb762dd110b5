"""Batch validation on small made-up rows: rule order, first-row-wins, repeated rows."""

from wardflow.operators import ingest as I
from tests.helpers import D, T, rows, table


def _employee(eid, level, manager, office=None, first="F", salary=D("10.00")):
    return (None, first, "L", salary, eid, office, None, None, None, manager, level)


def test_identical_rows_accept_exactly_one(spark):
    rs = table(spark, "room_service", [(1, "ICU"), (1, "ICU"), (1, "ICU"), (1, "icu"), (2, ""), (None, "x")])
    got = rows(I.ingest_room_services(rs))
    assert got == {
        (1, "ICU", "accepted", None): 1,
        (1, "ICU", "rejected", "primary_key"): 2,
        (1, "icu", "accepted", None): 1,
        (2, "", "rejected", "not_null"): 1,
        (None, "x", "rejected", "not_null"): 1,
    }


def test_first_failing_rule_and_earliest_row_wins(spark):
    emp = table(spark, "employee", [_employee(1, "General", None)])
    doc = table(spark, "doctor", [
        (1, "B School", "f", "x"),
        (1, "A School", "f", "y"),          # earlier in column order: wins the key
        (2, "A School", "f", "y"),          # unknown employee
        (1, None, "f", "y"),                # missing school comes before the key rule
        (1, "A School", "female-longer-than-ten", "y"),
    ])
    got = rows(I.ingest_doctors(doc, emp), "medical_school", "gender", "specialty", "status", "rule")
    assert got == {
        ("A School", "f", "y", "accepted", None): 1,
        ("B School", "f", "x", "rejected", "primary_key"): 1,
        ("A School", "f", "y", "rejected", "foreign_key"): 1,
        (None, "f", "y", "rejected", "not_null"): 1,
        ("A School", "female-longer-than-ten", "y", "rejected", "length"): 1,
    }


def test_employees_supervisors_then_orphans_until_stable(spark):
    emp = table(spark, "employee", [
        _employee(1, "General", None, office=1),
        _employee(2, "Division", 1, office=2),
        _employee(3, "Regular", 2, office=3),
        _employee(4, "General", 1, office=4),       # a General with a manager
        _employee(5, "Division", 4, office=5),      # under a rejected General: orphaned
        _employee(6, "Regular", 5, office=6),       # orphaned one level later
        _employee(7, "Regular", 3, office=7),       # manager is not a Division
        _employee(8, "Intern", None, office=3),     # office taken by an earlier row
        _employee(9, "Regular", 2, office=None, salary=D("0.00")),
    ])
    got = {r.employee_id: r.rule for r in I.ingest_employees(emp).collect()}
    assert got == {1: None, 2: None, 3: None, 4: "supervisor", 5: "foreign_key", 6: "foreign_key",
                   7: "supervisor", 8: "unique", 9: "domain"}


def test_admissions_share_and_numbering(spark):
    pat = table(spark, "patient", [("A", "a", "x", None, None, None, None), ("B", "b", "y", None, None, None, None)])
    adm = table(spark, "admission", [
        (D("5.00"), D("150.00"), T(2020, 1, 2), None, None, "A"),
        (D("5.00"), None, T(2020, 1, 1), None, None, "B"),
        (D("6.00"), None, T(2020, 1, 1), None, None, "B"),   # same key, later in order
        (D("0.00"), None, T(2020, 1, 3), None, None, "A"),
        (D("1.00"), None, T(2020, 1, 4), None, None, "Z"),
        (D("1.00"), None, T(2019, 1, 1), None, None, "A"),   # already numbered
    ])
    numbers = table(spark, "admission_number", [(41, T(2019, 1, 1), "A"), (None, T(2020, 1, 2), "A")])
    got = rows(I.ingest_admissions(adm, pat, numbers), "visit_cost", "percent_insurance", "ssn",
               "status", "rule", "admission_num")
    assert got == {
        (D("5.00"), D("65.00"), "A", "accepted", None, 43): 1,
        (D("5.00"), D("65.00"), "B", "accepted", None, 42): 1,
        (D("6.00"), D("65.00"), "B", "rejected", "primary_key", None): 1,
        (D("0.00"), D("65.00"), "A", "rejected", "domain", None): 1,
        (D("1.00"), D("65.00"), "Z", "rejected", "foreign_key", None): 1,
        (D("1.00"), D("65.00"), "A", "accepted", None, None): 1,
    }


def test_examinations_comment_rules(spark):
    emp = table(spark, "employee", [_employee(1, "General", None)])
    adm = table(spark, "admission", [(D("1.00"), D("65.00"), T(2020, 1, 1), None, None, "A")])
    exams = table(spark, "examination", [
        (1, T(2020, 1, 1), "", "A"), (1, T(2020, 1, 1), "  ", "A"), (1, T(2020, 1, 1), "n/a", "A"),
        (1, T(2020, 1, 1), "n/a", "A"), (1, T(2020, 1, 1), "é" * 1001, "A"), (2, T(2020, 1, 1), "x", "A"),
    ])
    got = rows(I.ingest_examinations(exams, emp, adm), "comments", "rule")
    assert got == {("", "comment_missing"): 1, ("  ", None): 1, ("n/a", None): 1,
                   ("n/a", "primary_key"): 1, ("é" * 1001, "length"): 1, ("x", "foreign_key"): 1}


def test_batch_into_stored_tables(spark):
    stored_emp = table(spark, "employee", [_employee(1, "General", None, office=1),
                                           _employee(2, "Division", 1, office=2)])
    incoming = table(spark, "employee", [
        _employee(3, "Regular", 2, office=3),   # manager stored earlier
        _employee(2, "Division", 1, office=9),  # id already stored
        _employee(4, "Regular", 1, office=4),   # stored manager is not a Division
    ])
    got = {(r.employee_id, r.office_number): r.rule
           for r in I.ingest_batch({"employee": stored_emp}, "employee", incoming).collect()}
    assert got == {(3, 3): None, (2, 9): "primary_key", (4, 4): "supervisor"}
    access = table(spark, "room_access", [(1, 5), (1, 6), (7, 5)])
    t = {"employee": stored_emp, "room_access": table(spark, "room_access", [(1, 5)])}
    assert rows(I.ingest_batch(t, "room_access", access), "employee_id", "room_number", "rule") == {
        (1, 5, "primary_key"): 1, (1, 6, None): 1, (7, 5, "foreign_key"): 1}


def test_a_row_that_repeats_a_stored_key_claims_no_other(spark):
    day, numbered, other = T(2024, 1, 1), "111111111", "222222222"
    admissions = [(D("1.00"), D("65.00"), day, None, None, x) for x in (numbered, other)]
    t = {"admission": table(spark, "admission", admissions), "admission_number": table(spark, "admission_number", [(5, day, numbered)])}
    new = table(spark, "admission_number", [(7, day, numbered), (7, day, other)]).coalesce(1)
    assert {(r.ssn, r.status, r.rule) for r in I.ingest_batch(t, "admission_number", new).collect()} == {
        (numbered, "rejected", "primary_key"),
        (other, "accepted", None),
    }
