"""Loading rooms and equipment types, and rows that refer to them, on made-up rows."""

from __future__ import annotations

from wardflow.operators.ingest import ingest_equipment_units
from wardflow.plans.load_rooms import ingest_equipment_types, ingest_rooms, reject_unknown
from tests.helpers import rows, table


def test_rooms_and_types_are_accepted_once(spark):
    rooms = ingest_rooms(table(spark, "room", [(1, 1), (1, 0), (1, None), (0, 1), (2, 3), (3, 0), (3, 0)]))
    assert rows(rooms, "room_number", "occupied", "rule") == {
        (1, 0, None): 1, (1, 1, "primary_key"): 1, (1, None, "not_null"): 1, (0, 1, "domain"): 1, (2, 3, "domain"): 1,
        (3, 0, None): 1, (3, 0, "primary_key"): 1,
    }
    # 51 letters of two bytes each are too long for a model, 50 are not
    types = [(1, "é" * 51, None, None), (1, "é" * 50, None, None), (2, None, "x" * 2001, None), (3, None, None, "x" * 1000)]
    assert rows(ingest_equipment_types(table(spark, "equipment_type", types)), "type_id", "rule") == {
        (1, "length"): 1, (1, None): 1, (2, "length"): 1, (3, None): 1,
    }


def test_rows_of_unknown_rooms_and_types_are_rejected(spark):
    units = [
        (2020, None, "a", 1, 7), (2020, None, "b", None, 7), (2020, None, "c", 9, 8), (2020, None, "d", 1, 8), (0, None, "e", 9, 8),
        (2020, None, "f", 9, 7),
    ]
    outcome = ingest_equipment_units(table(spark, "equipment_unit", units), table(spark, "technician_type", []))
    parents = {"room_number": table(spark, "room", [(1, 0)]), "type_id": table(spark, "equipment_type", [(7, None, None, None)])}
    assert rows(reject_unknown(outcome, parents), "serial_number", "status", "rule") == {
        ("a", "accepted", None): 1, ("b", "accepted", None): 1, ("c", "rejected", "unknown_room"): 1,
        ("d", "rejected", "unknown_type"): 1, ("e", "rejected", "domain"): 1, ("f", "rejected", "unknown_room"): 1,
    }
