"""The register of persons, on made-up patient rows."""

from __future__ import annotations

from wardflow.operators.register import patient_register
from tests.helpers import table


def test_one_entry_keeps_everything_on_record(spark):
    given = [
        ("012-34-5678", "Ann ", "Lee", "Elm St", "Troy", "1234", "(555) 010-0000"),
        ("012345678", "Ann", "Lee", "Elm St", "Troy", "01234-77", "5550100000"),
        ("012345678", "Ann", None, " ", None, None, "-"),
        ("012345678", "", " ", "Elm St", "TROY", "012345", None),
        ("999999999", "", None, None, "", None, None),
        ("12345678", "Bo", "X", None, None, None, None), (None, "Cy", "Y", None, None, None, None),
    ]
    register, unknown = patient_register(table(spark, "patient", given))
    one, other = sorted(register.collect(), key=lambda r: r.ssn)
    assert one.ssn == "012345678" and one.record_count == 4
    assert [tuple(x) for x in one.names] == [("Ann", None), ("Ann", "Lee")]
    assert [tuple(x) for x in one.addresses] == [("Elm St", "TROY", "012345"), ("Elm St", "Troy", "01234")]
    assert one.telephones == ["5550100000"]
    assert tuple(other) == ("999999999", [], [], [], 1)
    assert sorted(r.first_name for r in unknown.collect()) == ["Bo", "Cy"]
