"""Declared schemas of the hospital tables, and the metadata the checks use.

Every table is read with an explicit ``StructType``: types are never inferred. The
same module records each table's key, required columns, text widths and the
references between tables, so that audits, ingestion and loading share one
definition of the data model.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)
PERCENT = DecimalType(5, 2)
TS = TimestampNTZType()
LONG = LongType()
TEXT = StringType()


def _struct(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


SCHEMAS: dict[str, StructType] = {
    "employee": _struct(
        ("job_title", TEXT),
        ("first_name", TEXT),
        ("last_name", TEXT),
        ("salary", MONEY),
        ("employee_id", LONG),
        ("office_number", LONG),
        ("street", TEXT),
        ("town", TEXT),
        ("zip", TEXT),
        ("manager_id", LONG),
        ("employee_level", TEXT),
    ),
    "doctor": _struct(
        ("employee_id", LONG),
        ("medical_school", TEXT),
        ("gender", TEXT),
        ("specialty", TEXT),
    ),
    "patient": _struct(
        ("ssn", TEXT),
        ("first_name", TEXT),
        ("last_name", TEXT),
        ("street", TEXT),
        ("town", TEXT),
        ("zip", TEXT),
        ("telephone", TEXT),
    ),
    "admission": _struct(
        ("visit_cost", MONEY),
        ("percent_insurance", PERCENT),
        ("start_date", TS),
        ("future_visit_date", TS),
        ("end_date", TS),
        ("ssn", TEXT),
    ),
    "admission_number": _struct(
        ("admission_num", LONG),
        ("start_date", TS),
        ("ssn", TEXT),
    ),
    "examination": _struct(
        ("employee_id", LONG),
        ("start_date", TS),
        ("comments", TEXT),
        ("ssn", TEXT),
    ),
    "room_stay": _struct(
        ("start_date", TS),
        ("end_date", TS),
        ("room_number", LONG),
        ("admission_start_date", TS),
        ("ssn", TEXT),
    ),
    "room_service": _struct(
        ("room_number", LONG),
        ("service", TEXT),
    ),
    "equipment_unit": _struct(
        ("year_of_purchase", LONG),
        ("last_inspection_time", TS),
        ("serial_number", TEXT),
        ("room_number", LONG),
        ("type_id", LONG),
    ),
    "technician_type": _struct(
        ("employee_id", LONG),
        ("type_id", LONG),
    ),
    "room_access": _struct(
        ("employee_id", LONG),
        ("room_number", LONG),
    ),
    "admission_change": _struct(
        ("seq", LONG),
        ("changed_at", TS),
        ("kind", TEXT),
        ("admission_num", LONG),
        ("start_date", TS),
        ("ssn", TEXT),
        ("visit_cost", MONEY),
        ("end_date", TS),
        ("new_start_date", TS),
        ("new_ssn", TEXT),
    ),
    "room": _struct(
        ("room_number", LONG),
        ("occupied", LONG),
    ),
    "equipment_type": _struct(
        ("type_id", LONG),
        ("model", TEXT),
        ("operational_instructions", TEXT),
        ("description", TEXT),
    ),
}

# The eleven stored tables, parents before children; admission_change is a feed.
STORED_TABLES: tuple[str, ...] = (
    "employee",
    "doctor",
    "patient",
    "room_service",
    "admission",
    "admission_number",
    "examination",
    "room_stay",
    "equipment_unit",
    "technician_type",
    "room_access",
)
ALL_TABLES: tuple[str, ...] = STORED_TABLES + ("admission_change",)

# Primary key of each stored table.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "employee": ("employee_id",),
    "doctor": ("employee_id",),
    "patient": ("ssn",),
    "admission": ("start_date", "ssn"),
    "admission_number": ("start_date", "ssn"),
    "examination": ("employee_id", "start_date", "comments", "ssn"),
    "room_stay": ("room_number", "admission_start_date", "ssn"),
    "room_service": ("room_number", "service"),
    "equipment_unit": ("serial_number", "type_id"),
    "technician_type": ("employee_id", "type_id"),
    "room_access": ("employee_id", "room_number"),
}

# Columns declared NOT NULL, in addition to the key columns.
DECLARED_NOT_NULL: dict[str, tuple[str, ...]] = {
    "employee": ("first_name", "last_name", "employee_level"),
    "doctor": ("medical_school",),
    "patient": ("first_name", "last_name"),
    "admission": ("visit_cost", "percent_insurance"),
    "room_stay": ("start_date", "end_date"),
}

# Columns that must hold a value: declared NOT NULL columns then key columns, in table order.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    table: tuple(
        f.name
        for f in SCHEMAS[table].fields
        if f.name in DECLARED_NOT_NULL.get(table, ()) or f.name in PRIMARY_KEYS[table]
    )
    for table in STORED_TABLES
}

# Unique columns other than the key; any number of rows may lack a value.
UNIQUE_COLUMNS: tuple[tuple[str, str], ...] = (
    ("employee", "office_number"),
    ("admission_number", "admission_num"),
)

# Declared widths, in bytes of UTF-8, of the text columns that have one.
TEXT_WIDTHS: dict[str, dict[str, int]] = {
    "employee": {
        "job_title": 1000,
        "first_name": 1000,
        "last_name": 1000,
        "street": 1000,
        "town": 1000,
        "zip": 5,
        "employee_level": 30,
    },
    "doctor": {"medical_school": 1000, "gender": 10, "specialty": 1000},
    "patient": {
        "ssn": 9,
        "first_name": 1000,
        "last_name": 1000,
        "street": 1000,
        "town": 1000,
        "zip": 5,
        "telephone": 10,
    },
    "admission": {"ssn": 9},
    "admission_number": {"ssn": 9},
    "examination": {"comments": 2000, "ssn": 9},
    "room_stay": {"ssn": 9},
    "room_service": {"service": 1000},
    "equipment_unit": {"serial_number": 10},
}

# Fixed-width (blank-padded) text columns: trailing spaces are not part of the value.
FIXED_WIDTH: dict[str, tuple[str, ...]] = {
    "employee": ("zip",),
    "patient": ("ssn", "zip", "telephone"),
    "admission": ("ssn",),
    "admission_number": ("ssn",),
    "examination": ("ssn",),
    "room_stay": ("ssn",),
}


@dataclass(frozen=True)
class Reference:
    """A foreign key: ``child.child_cols`` must match ``parent.parent_cols``."""

    edge: str
    child: str
    child_cols: tuple[str, ...]
    parent: str
    parent_cols: tuple[str, ...]


# References between stored tables that have a parent table. Rooms and equipment
# types have no table of their own, so their numbers are not checked.
REFERENCES: tuple[Reference, ...] = (
    Reference("employee.manager_id", "employee", ("manager_id",), "employee", ("employee_id",)),
    Reference("doctor.employee_id", "doctor", ("employee_id",), "employee", ("employee_id",)),
    Reference("admission.ssn", "admission", ("ssn",), "patient", ("ssn",)),
    Reference(
        "admission_number.admission",
        "admission_number",
        ("start_date", "ssn"),
        "admission",
        ("start_date", "ssn"),
    ),
    Reference(
        "examination.employee_id", "examination", ("employee_id",), "employee", ("employee_id",)
    ),
    Reference(
        "examination.admission",
        "examination",
        ("start_date", "ssn"),
        "admission",
        ("start_date", "ssn"),
    ),
    Reference(
        "room_stay.admission",
        "room_stay",
        ("admission_start_date", "ssn"),
        "admission",
        ("start_date", "ssn"),
    ),
    Reference(
        "technician_type.employee_id",
        "technician_type",
        ("employee_id",),
        "employee",
        ("employee_id",),
    ),
    Reference(
        "room_access.employee_id", "room_access", ("employee_id",), "employee", ("employee_id",)
    ),
)

# Employee levels of the management hierarchy, as stored.
LEVEL_GENERAL = "General"
LEVEL_DIVISION = "Division"
LEVEL_REGULAR = "Regular"
