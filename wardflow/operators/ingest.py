"""Validation of incoming batches: rewrite, check, keep good rows, quarantine bad ones.

Every incoming row gets a ``status`` ('accepted' or 'rejected') and the ``rule`` it
failed first. Rules run in a fixed order per table:

1. Row rules (missing values, value ranges, widths, references) are one ``when``
   chain over columns. A reference check is a presence flag from a left join with
   the distinct parent keys, which Spark broadcasts when the parent is small and
   otherwise shuffles, splitting hot child keys with adaptive skew handling.
2. Key rules (primary key, unique) keep, per key, the first surviving row in the
   order of all columns, nulls first. The first row is found with ``min`` over a
   struct of the columns outside the key, a per-key aggregate combined partially
   before the shuffle, so a key held by a third of all rows costs no more than any
   other. Only keys held more than once are joined back, a small set that Spark
   broadcasts when its size allows. Exactly one of several identical rows wins.

Row tags come from ``monotonically_increasing_id`` on the input, before any join, so
they are stable when the input is a file scan or otherwise materialised (a
checkpointed or written DataFrame): a recomputed task then tags the same rows alike.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions.columns import (
    add_calendar_months,
    blank_as_null,
    byte_length,
    is_missing,
    strip_padding,
)
from wardflow.operators import rules as R
from wardflow.operators.analytics import EMERGENCY, rooms_with_service
from wardflow.operators.hierarchy import reporting_chains
from wardflow.operators.quality import supervisor_rule, with_presence
from wardflow.schemas import FIXED_WIDTH, SCHEMAS, TEXT_WIDTHS
from wardflow.session import ensure_checkpoint_dir

Tables = dict[str, DataFrame]

ACCEPTED = "accepted"
REJECTED = "rejected"
TAG = "_row_tag"
RULE = "_rule"


@dataclass(frozen=True)
class KeyRule:
    """Rows after the first surviving one with the same non-null key fail ``name``."""

    name: str
    key: tuple[str, ...]


def tag_rows(df: DataFrame) -> DataFrame:
    """Give each input row a unique tag (stable for a scan or materialised input)."""
    return df.withColumn(TAG, F.monotonically_increasing_id())


def first_failing(rules: list[tuple[str, Column]]) -> Column:
    """Name of the first rule whose condition holds, or null."""
    out = None
    for name, failing in rules:
        cond = F.coalesce(failing, F.lit(False))
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out if out is not None else F.lit(None).cast("string")


def apply_key_rule(df: DataFrame, rule: KeyRule, order_cols: list[str]) -> DataFrame:
    """Mark survivors that are not the first of their key (by ``order_cols``, then tag)."""
    key_present = F.lit(True)
    for c in rule.key:
        key_present = key_present & F.col(c).isNotNull()
    survivors = df.filter(F.col(RULE).isNull() & key_present)
    others = [c for c in order_cols if c not in rule.key]
    repeated = (
        survivors.groupBy(*rule.key)
        .agg(F.count(F.lit(1)).alias("_rows"), F.min(F.struct(*others, TAG)).alias("_first"))
        .filter(F.col("_rows") > 1)
        .select(*rule.key, F.col(f"_first.{TAG}").alias("_winner"))
    )
    return (
        df.join(repeated, list(rule.key), "left")
        .withColumn(
            RULE,
            F.when(F.col(RULE).isNull() & (F.col("_winner") != F.col(TAG)), F.lit(rule.name))
            .otherwise(F.col(RULE)),
        )
        .select(*df.columns)
    )


def finish(df: DataFrame, columns: list[str]) -> DataFrame:
    """Project the output columns with status and rule."""
    return df.select(
        *columns,
        F.when(F.col(RULE).isNull(), F.lit(ACCEPTED)).otherwise(F.lit(REJECTED)).alias("status"),
        F.col(RULE).alias("rule"),
    )


def validate(
    df: DataFrame,
    row_rules: list[tuple[str, Column]],
    key_rules: list[KeyRule],
    order_cols: list[str],
    stored: DataFrame | None = None,
) -> DataFrame:
    """Tagged rows with ``_rule`` set to the first failing rule (row rules, then key rules).

    Keys on ``stored`` rows are taken. A row that repeats one is rejected before the batch's own rows are compared, so it
    cannot claim another of its keys from a row that is otherwise fine.
    """
    return apply_key_rules(df.withColumn(RULE, first_failing(row_rules)), key_rules, order_cols, stored)


def apply_key_rules(
    df: DataFrame, key_rules: list[KeyRule], order_cols: list[str], stored: DataFrame | None = None
) -> DataFrame:
    """Mark survivors that repeat a stored key, then those that are not the first of their key in the batch."""
    out = df
    if stored is not None:
        for rule in key_rules:
            out = reject_seen_keys(out, stored.select(*rule.key).dropna(), list(rule.key), rule.name)
    for rule in key_rules:
        out = apply_key_rule(out, rule, order_cols)
    return out


def too_wide(table: str, column: str) -> Column:
    """The column's value (unpadded for fixed-width text) is longer than its width in bytes."""
    c = F.col(column)
    if column in FIXED_WIDTH.get(table, ()):
        c = strip_padding(c)
    return byte_length(c) > F.lit(TEXT_WIDTHS[table][column])


def any_too_wide(table: str, columns: list[str]) -> Column:
    out = F.lit(False)
    for c in columns:
        out = out | F.coalesce(too_wide(table, c), F.lit(False))
    return out


def any_missing(table: str, columns: list[str]) -> Column:
    out = F.lit(False)
    for c in columns:
        text = SCHEMAS[table][c].dataType.simpleString() == "string"
        out = out | is_missing(c, text)
    return out


def _cols(table: str) -> list[str]:
    return [f.name for f in SCHEMAS[table].fields]


# ---------------------------------------------------------------- simple tables


def ingest_patients(new: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Patients: trailing spaces leave fixed-width text, '' becomes null, then checks."""
    cols = _cols("patient")
    cleaned = tag_rows(new).select(
        *[
            blank_as_null(strip_padding(c) if c in FIXED_WIDTH["patient"] else F.col(c)).alias(c)
            for c in cols
        ],
        TAG,
    )
    out = validate(
        cleaned,
        [
            ("not_null", any_missing("patient", ["ssn", "first_name", "last_name"])),
            ("length", any_too_wide("patient", list(TEXT_WIDTHS["patient"]))),
        ],
        [KeyRule("primary_key", ("ssn",))],
        cols,
        stored,
    )
    return finish(out, cols)


def ingest_doctors(new: DataFrame, employee: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Doctors against stored employee ids; text kept exactly as given."""
    cols = _cols("doctor")
    tagged = with_presence(tag_rows(new), employee, {"employee_id": "employee_id"}, "_emp")
    out = validate(
        tagged,
        [
            ("not_null", any_missing("doctor", ["employee_id", "medical_school"])),
            ("length", any_too_wide("doctor", ["medical_school", "specialty", "gender"])),
            ("foreign_key", ~F.col("_emp")),
        ],
        [KeyRule("primary_key", ("employee_id",))],
        cols,
        stored,
    )
    return finish(out, cols)


def ingest_room_services(new: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Room services; services compare exactly, rooms are not checked (no room table)."""
    cols = _cols("room_service")
    out = validate(
        tag_rows(new),
        [
            ("not_null", any_missing("room_service", cols)),
            ("length", any_too_wide("room_service", ["service"])),
        ],
        [KeyRule("primary_key", tuple(cols))],
        cols,
        stored,
    )
    return finish(out, cols)


def _ingest_employee_link(table: str, new: DataFrame, employee: DataFrame, stored: DataFrame | None) -> DataFrame:
    cols = _cols(table)
    tagged = with_presence(tag_rows(new), employee, {"employee_id": "employee_id"}, "_emp")
    out = validate(
        tagged,
        [("not_null", any_missing(table, cols)), ("foreign_key", ~F.col("_emp"))],
        [KeyRule("primary_key", tuple(cols))],
        cols,
        stored,
    )
    return finish(out, cols)


def ingest_room_access(new: DataFrame, employee: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Room access rows against stored employee ids."""
    return _ingest_employee_link("room_access", new, employee, stored)


def ingest_technician_types(new: DataFrame, employee: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Employee skills with equipment types against stored employee ids."""
    return _ingest_employee_link("technician_type", new, employee, stored)


def ingest_admission_numbers(new: DataFrame, admission: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Admission numbers: required, unique, on an existing admission, one per admission."""
    cols = _cols("admission_number")
    tagged = with_presence(
        tag_rows(new), admission, {"start_date": "start_date", "ssn": "ssn"}, "_adm"
    )
    out = validate(
        tagged,
        [
            ("number_missing", F.col("admission_num").isNull()),
            ("not_null", any_missing("admission_number", ["start_date", "ssn"])),
            ("foreign_key", ~F.col("_adm")),
        ],
        [KeyRule("primary_key", ("start_date", "ssn")), KeyRule("unique", ("admission_num",))],
        cols,
        stored,
    )
    return finish(out, cols)


def examination_row_rules(new: DataFrame, employee: DataFrame, admission: DataFrame) -> DataFrame:
    """Examination rows with ``_rule`` set by the row rules (everything but the key rule).

    Works on a batch or a stream: the reference checks are joins with static parents.
    """
    flagged = with_presence(new, employee, {"employee_id": "employee_id"}, "_emp")
    flagged = with_presence(flagged, admission, {"start_date": "start_date", "ssn": "ssn"}, "_adm")
    return flagged.withColumn(
        RULE,
        first_failing(
            [
                ("comment_missing", is_missing("comments", text=True)),
                ("not_null", any_missing("examination", ["employee_id", "start_date", "ssn"])),
                ("length", any_too_wide("examination", ["comments", "ssn"])),
                ("foreign_key", ~(F.col("_emp") & F.col("_adm"))),
            ]
        ),
    )


def ingest_examinations(
    new: DataFrame, employee: DataFrame, admission: DataFrame, stored: DataFrame | None = None
) -> DataFrame:
    """Examinations: a comment is required everywhere; any employee may examine."""
    cols = _cols("examination")
    out = examination_row_rules(tag_rows(new), employee, admission)
    return finish(apply_key_rules(out, [KeyRule("primary_key", tuple(cols))], cols, stored), cols)


def ingest_room_stays(
    new: DataFrame,
    admission: DataFrame,
    room_service: DataFrame,
    months: int = R.FOLLOWUP_MONTHS,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Room stays, plus the follow-up each accepted Emergency stay sets on its admission."""
    cols = _cols("room_stay")
    tagged = with_presence(
        tag_rows(new), admission, {"admission_start_date": "start_date", "ssn": "ssn"}, "_adm"
    )
    emergency = rooms_with_service({"room_service": room_service}, EMERGENCY).withColumn(
        "_emergency", F.lit(True)
    )
    tagged = tagged.join(emergency, "room_number", "left")
    out = validate(
        tagged,
        [
            ("not_null", any_missing("room_stay", cols)),
            ("foreign_key", ~F.col("_adm")),
        ],
        [KeyRule("primary_key", ("room_number", "admission_start_date", "ssn"))],
        cols,
        stored,
    )
    followup = F.when(
        F.col(RULE).isNull() & F.col("_emergency").isNotNull(),
        add_calendar_months("admission_start_date", months),
    )
    return finish(out.withColumn("emergency_followup", followup), cols + ["emergency_followup"]).select(
        *cols, "status", "rule", "emergency_followup"
    )


def followups_from_stays(stays_outcome: DataFrame) -> DataFrame:
    """One follow-up per admission key from the accepted Emergency stays of a batch."""
    return (
        stays_outcome.filter(F.col("emergency_followup").isNotNull())
        .select(
            F.col("admission_start_date").alias("start_date"),
            "ssn",
            F.col("emergency_followup").alias("future_visit_date"),
        )
        .distinct()
    )


def ingest_equipment_units(
    new: DataFrame,
    technician_type: DataFrame,
    as_of: dt.datetime = R.INSPECTION_AS_OF,
    months: int = R.INSPECTION_MONTHS,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Equipment units: stale inspections are refreshed first, then the rows are checked."""
    cols = _cols("equipment_unit")
    # Tags are taken from the input itself, before the join that refreshes times.
    refreshed = R.with_refreshed_inspections(tag_rows(new), technician_type, as_of, months)
    out = validate(
        refreshed,
        [
            ("not_null", any_missing("equipment_unit", ["serial_number", "type_id"])),
            ("domain", F.col("year_of_purchase") <= 0),
            ("length", too_wide("equipment_unit", "serial_number")),
        ],
        [KeyRule("primary_key", ("serial_number", "type_id"))],
        cols,
        stored,
    )
    return finish(out, cols)


# ---------------------------------------------------------------- admissions


def ingest_admissions(
    new: DataFrame,
    patient: DataFrame,
    admission_number: DataFrame,
    earlier_keys: DataFrame | None = None,
    numbered_after: int | None = None,
) -> DataFrame:
    """Admissions: insurance share set to 65, checks, then numbers for new accepted keys.

    Accepted keys without a stored non-null number are numbered after the largest
    stored number, in ascending (start_date, ssn); other rows get a null number.
    ``earlier_keys`` (keys accepted by earlier batches) makes a repeat of such a key a
    primary-key rejection, and ``numbered_after`` continues the numbering after the
    numbers earlier batches gave out.
    """
    cols = _cols("admission")
    rewritten = R.apply_insurance_percent(new)
    tagged = with_presence(tag_rows(rewritten), patient, {"ssn": "ssn"}, "_pat")
    out = validate(
        tagged,
        [
            ("not_null", any_missing("admission", ["visit_cost", "start_date", "ssn"])),
            ("domain", F.col("visit_cost") <= 0),
            ("length", any_too_wide("admission", ["ssn"])),
            ("foreign_key", ~F.col("_pat")),
        ],
        [KeyRule("primary_key", ("start_date", "ssn"))],
        cols,
    )
    if earlier_keys is not None:
        out = reject_seen_keys(out, earlier_keys, ["start_date", "ssn"])
    outcome = finish(out, cols)
    new_keys = (
        outcome.filter(F.col("status") == F.lit(ACCEPTED))
        .select("start_date", "ssn")
        .join(R.numbered_keys(admission_number), ["start_date", "ssn"], "left_anti")
    )
    after = R.largest_number(admission_number)
    if numbered_after is not None:
        after = max(after, numbered_after)
    numbers = R.number_new_keys(new_keys, after).withColumn("status", F.lit(ACCEPTED))
    return outcome.join(numbers, ["start_date", "ssn", "status"], "left").select(
        *cols, "status", "rule", "admission_num"
    )


def reject_seen_keys(rows: DataFrame, seen: DataFrame, key: list[str], rule: str = "primary_key") -> DataFrame:
    """Surviving rows whose key was already accepted earlier fail ``rule``."""
    seen = seen.select(*key).distinct().withColumn("_seen", F.lit(True))
    return (
        rows.join(seen, key, "left")
        .withColumn(
            RULE,
            F.when(F.col(RULE).isNull() & F.col("_seen").isNotNull(), F.lit(rule)).otherwise(F.col(RULE)),
        )
        .drop("_seen")
    )


# ---------------------------------------------------------------- employees


def ingest_employees(
    new: DataFrame, stored: DataFrame | None = None, full_rows: bool = False
) -> DataFrame:
    """Employees, supervisor rules first, reference to the manager checked until stable.

    A manager's level is that of the first row (in the order of all columns) with its
    id; an id on no row passes the supervisor rule. After the key rules, rows whose
    manager is on no accepted row are rejected, repeatedly, since each rejection can
    orphan that employee's own reports; each round is checkpointed.

    ``stored`` holds rows accepted before (for example by earlier micro-batches). They
    come first in every order, so they keep their ids and offices, serve as managers,
    and are not themselves re-checked or returned.
    """
    cols = _cols("employee")
    incoming = new.select(*cols).withColumn("_stored", F.lit(False))
    if stored is not None:
        incoming = stored.select(*cols).withColumn("_stored", F.lit(True)).unionByName(incoming)
    order = ["_order"] + cols
    tagged = tag_rows(incoming).withColumn("_order", (~F.col("_stored")).cast("int"))
    first_rows = tagged.groupBy("employee_id").agg(
        F.min(F.struct(*[F.col(c) for c in order])).getField("employee_level").alias("_mgr_level")
    )
    mgr = first_rows.select(
        F.col("employee_id").alias("manager_id"),
        (F.col("_mgr_level") == F.lit("Division")).alias("_is_division"),
        (F.col("_mgr_level") == F.lit("General")).alias("_is_general"),
        F.lit(True).alias("_known"),
    ).dropna(subset=["manager_id"])
    tagged = tagged.join(mgr, "manager_id", "left")
    supervisor = supervisor_rule(
        F.col("employee_level"),
        F.col("manager_id"),
        F.coalesce(F.col("_known"), F.lit(False)),
        F.col("_is_division"),
        F.col("_is_general"),
    ).isNotNull()
    fresh = ~F.col("_stored")
    out = validate(
        tagged,
        [
            ("supervisor", fresh & supervisor),
            (
                "not_null",
                fresh & any_missing("employee", ["first_name", "last_name", "employee_id", "employee_level"]),
            ),
            (
                "domain",
                fresh & ((F.col("salary") <= 0) | (F.col("employee_id") <= 0) | (F.col("office_number") <= 0)),
            ),
            (
                "length",
                fresh & any_too_wide(
                    "employee",
                    ["job_title", "first_name", "last_name", "street", "town", "zip", "employee_level"],
                ),
            ),
        ],
        [KeyRule("primary_key", ("employee_id",)), KeyRule("unique", ("office_number",))],
        order,
    )
    out = reject_orphaned_reports(out.select(*cols, "_stored", TAG, RULE))
    shown = cols if full_rows else ["employee_id", "manager_id", "employee_level", "office_number"]
    return finish(out.filter(~F.col("_stored")), shown)


def reject_orphaned_reports(rows: DataFrame) -> DataFrame:
    """Reject surviving rows whose manager is on no surviving row, and repeatedly their reports.

    Repeating the removal until nothing changes rejects exactly the surviving rows whose
    chain of managers, followed through surviving rows, stops at an id that is on no
    surviving row; rows in a cycle, and rows whose chain reaches someone without a
    manager, stay. The chains are walked by pointer jumping, in about log2(depth)
    rounds rather than one round per level.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    current = rows.checkpoint(eager=True)
    alive = current.filter(F.col(RULE).isNull()).select("employee_id", "manager_id")
    orphans = (
        reporting_chains({"employee": alive})
        .filter(F.col("ends_at_unknown"))
        .select("employee_id", F.lit(True).alias("_orphan"))
    )
    return (
        current.join(orphans, "employee_id", "left")
        .withColumn(
            RULE,
            F.when(F.col(RULE).isNull() & F.col("_orphan").isNotNull(), F.lit("foreign_key"))
            .otherwise(F.col(RULE)),
        )
        .drop("_orphan")
    )


# ---------------------------------------------------------------- any table


def ingest_batch(t: Tables, table: str, new: DataFrame) -> DataFrame:
    """Validate incoming rows for ``table`` against the stored tables ``t``.

    Parents are the stored tables; rows whose key is already stored are rejected as
    duplicates before the incoming rows are compared with each other. Returns one row per incoming row with status and rule (plus the new
    admission number, or the follow-up date, where the table has one). ``new`` should
    be a file scan or a checkpointed DataFrame, so that its rows are tagged the same
    way if a task is recomputed.
    """
    if table == "employee":
        return ingest_employees(new, stored=t.get("employee"), full_rows=True)
    if table == "admission":
        stored = t.get("admission")
        return ingest_admissions(
            new,
            t["patient"],
            t["admission_number"],
            earlier_keys=stored.select("start_date", "ssn") if stored is not None else None,
        )
    stored = t.get(table)
    return {
        "doctor": lambda: ingest_doctors(new, t["employee"], stored),
        "patient": lambda: ingest_patients(new, stored),
        "room_service": lambda: ingest_room_services(new, stored),
        "admission_number": lambda: ingest_admission_numbers(new, t["admission"], stored),
        "examination": lambda: ingest_examinations(new, t["employee"], t["admission"], stored),
        "room_stay": lambda: ingest_room_stays(new, t["admission"], t["room_service"], stored=stored),
        "equipment_unit": lambda: ingest_equipment_units(new, t["technician_type"], stored=stored),
        "technician_type": lambda: ingest_technician_types(new, t["employee"], stored),
        "room_access": lambda: ingest_room_access(new, t["employee"], stored),
    }[table]()


# ---------------------------------------------------------------- reference SQL (DuckDB)
#
# The same outcomes stated with windows: the first surviving row per key is the one
# numbered 1 in the order of all columns, nulls first.


def _outcome_sql(
    source: str,
    columns: list[str],
    row_rules: list[tuple[str, str]],
    key_rules: list[tuple[str, list[str]]],
    extra: str = "",
) -> str:
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in columns)
    cases = " ".join(f"WHEN {cond} THEN '{name}'" for name, cond in row_rules)
    steps = [f"s0 AS (SELECT *, CASE {cases} END AS r0 FROM ({source}) src)"]
    for i, (name, key) in enumerate(key_rules):
        part = ", ".join(key)
        present = " AND ".join(f"{k} IS NOT NULL" for k in key)
        steps.append(
            f"s{i + 1} AS (SELECT *, CASE WHEN r{i} IS NULL AND {present} AND row_number() OVER "
            f"(PARTITION BY {part}, (r{i} IS NULL AND {present}) ORDER BY {order}) > 1 "
            f"THEN '{name}' ELSE r{i} END AS r{i + 1} FROM s{i})"
        )
    last = len(key_rules)
    return (
        "WITH " + ",\n".join(steps) + f"\nSELECT {', '.join(columns)}, "
        f"CASE WHEN r{last} IS NULL THEN 'accepted' ELSE 'rejected' END AS status, r{last} AS rule"
        f"{extra} FROM s{last}"
    )


def _too_long(column: str, width: int) -> str:
    return f"coalesce(strlen({column}) > {width}, false)"


INGEST_PATIENTS_SQL = _outcome_sql(
    "SELECT nullif(rtrim(ssn, ' '), '') AS ssn, nullif(first_name, '') AS first_name, "
    "nullif(last_name, '') AS last_name, nullif(street, '') AS street, nullif(town, '') AS town, "
    "nullif(rtrim(zip, ' '), '') AS zip, nullif(rtrim(telephone, ' '), '') AS telephone FROM patient",
    ["ssn", "first_name", "last_name", "street", "town", "zip", "telephone"],
    [
        ("not_null", "ssn IS NULL OR first_name IS NULL OR last_name IS NULL"),
        ("length", " OR ".join([
            _too_long("ssn", 9), _too_long("zip", 5), _too_long("telephone", 10),
            _too_long("first_name", 1000), _too_long("last_name", 1000),
            _too_long("street", 1000), _too_long("town", 1000),
        ])),
    ],
    [("primary_key", ["ssn"])],
)

INGEST_DOCTORS_SQL = _outcome_sql(
    "SELECT * FROM doctor",
    ["employee_id", "medical_school", "gender", "specialty"],
    [
        ("not_null", "employee_id IS NULL OR medical_school IS NULL OR medical_school = ''"),
        ("length", " OR ".join([
            _too_long("medical_school", 1000), _too_long("specialty", 1000), _too_long("gender", 10),
        ])),
        ("foreign_key", "NOT EXISTS (SELECT 1 FROM employee e WHERE e.employee_id = src.employee_id)"),
    ],
    [("primary_key", ["employee_id"])],
)

INGEST_ROOM_SERVICES_SQL = _outcome_sql(
    "SELECT * FROM room_service",
    ["room_number", "service"],
    [
        ("not_null", "room_number IS NULL OR service IS NULL OR service = ''"),
        ("length", _too_long("service", 1000)),
    ],
    [("primary_key", ["room_number", "service"])],
)


def _employee_link_sql(table: str, other: str) -> str:
    return _outcome_sql(
        f"SELECT * FROM {table}",
        ["employee_id", other],
        [
            ("not_null", f"employee_id IS NULL OR {other} IS NULL"),
            ("foreign_key", "NOT EXISTS (SELECT 1 FROM employee e WHERE e.employee_id = src.employee_id)"),
        ],
        [("primary_key", ["employee_id", other])],
    )


INGEST_ROOM_ACCESS_SQL = _employee_link_sql("room_access", "room_number")
INGEST_TECHNICIAN_TYPES_SQL = _employee_link_sql("technician_type", "type_id")

INGEST_ADMISSION_NUMBERS_SQL = _outcome_sql(
    "SELECT * FROM admission_number",
    ["admission_num", "start_date", "ssn"],
    [
        ("number_missing", "admission_num IS NULL"),
        ("not_null", "start_date IS NULL OR ssn IS NULL OR ssn = ''"),
        ("foreign_key", "NOT EXISTS (SELECT 1 FROM admission a "
                        "WHERE a.start_date = src.start_date AND a.ssn = src.ssn)"),
    ],
    [("primary_key", ["start_date", "ssn"]), ("unique", ["admission_num"])],
)

INGEST_EXAMINATIONS_SQL = _outcome_sql(
    "SELECT * FROM examination",
    ["employee_id", "start_date", "comments", "ssn"],
    [
        ("comment_missing", "comments IS NULL OR comments = ''"),
        ("not_null", "employee_id IS NULL OR start_date IS NULL OR ssn IS NULL OR ssn = ''"),
        ("length", f"{_too_long('comments', 2000)} OR {_too_long("rtrim(ssn, ' ')", 9)}"),
        ("foreign_key", "NOT EXISTS (SELECT 1 FROM employee e WHERE e.employee_id = src.employee_id) "
                        "OR NOT EXISTS (SELECT 1 FROM admission a "
                        "WHERE a.start_date = src.start_date AND a.ssn = src.ssn)"),
    ],
    [("primary_key", ["employee_id", "start_date", "comments", "ssn"])],
)

INGEST_ROOM_STAYS_SQL = _outcome_sql(
    "SELECT * FROM room_stay",
    ["start_date", "end_date", "room_number", "admission_start_date", "ssn"],
    [
        ("not_null", "start_date IS NULL OR end_date IS NULL OR room_number IS NULL "
                     "OR admission_start_date IS NULL OR ssn IS NULL OR ssn = ''"),
        ("foreign_key", "NOT EXISTS (SELECT 1 FROM admission a "
                        "WHERE a.start_date = src.admission_start_date AND a.ssn = src.ssn)"),
    ],
    [("primary_key", ["room_number", "admission_start_date", "ssn"])],
    extra=", CASE WHEN r1 IS NULL AND room_number IN "
    "(SELECT room_number FROM room_service WHERE service = 'Emergency') THEN "
    "CAST(CASE WHEN CAST(admission_start_date AS DATE) = last_day(CAST(admission_start_date AS DATE)) "
    "THEN last_day(CAST(admission_start_date AS DATE) + INTERVAL 2 MONTH) "
    "ELSE CAST(CAST(admission_start_date AS DATE) + INTERVAL 2 MONTH AS DATE) END AS TIMESTAMP) "
    "+ (date_trunc('second', admission_start_date) - CAST(CAST(admission_start_date AS DATE) AS TIMESTAMP)) "
    "END AS emergency_followup",
)

INGEST_EQUIPMENT_UNITS_SQL = _outcome_sql(
    "SELECT year_of_purchase, CASE WHEN type_id IN (SELECT type_id FROM technician_type) "
    "AND last_inspection_time < TIMESTAMP '2024-11-15 00:00:00' THEN TIMESTAMP '2025-01-15 00:00:00' "
    "ELSE last_inspection_time END AS last_inspection_time, serial_number, room_number, type_id "
    "FROM equipment_unit",
    ["year_of_purchase", "last_inspection_time", "serial_number", "room_number", "type_id"],
    [
        ("not_null", "serial_number IS NULL OR serial_number = '' OR type_id IS NULL"),
        ("domain", "year_of_purchase <= 0"),
        ("length", _too_long("serial_number", 10)),
    ],
    [("primary_key", ["serial_number", "type_id"])],
)

_ADMISSION_OUTCOME_SQL = _outcome_sql(
    "SELECT visit_cost, CAST(65.00 AS DECIMAL(5,2)) AS percent_insurance, start_date, "
    "future_visit_date, end_date, ssn FROM admission",
    ["visit_cost", "percent_insurance", "start_date", "future_visit_date", "end_date", "ssn"],
    [
        ("not_null", "visit_cost IS NULL OR start_date IS NULL OR ssn IS NULL OR ssn = ''"),
        ("domain", "visit_cost <= 0"),
        ("length", _too_long("rtrim(ssn, ' ')", 9)),
        ("foreign_key", "NOT EXISTS (SELECT 1 FROM patient p WHERE p.ssn = src.ssn)"),
    ],
    [("primary_key", ["start_date", "ssn"])],
)

INGEST_ADMISSIONS_SQL = f"""
WITH outcome AS ({_ADMISSION_OUTCOME_SQL}),
fresh AS (
  SELECT start_date, ssn FROM outcome o WHERE status = 'accepted' AND NOT EXISTS (
    SELECT 1 FROM admission_number n WHERE n.start_date = o.start_date AND n.ssn = o.ssn
      AND n.admission_num IS NOT NULL)
),
numbered AS (
  SELECT start_date, ssn,
    CAST((SELECT coalesce(max(admission_num), 0) FROM admission_number)
         + row_number() OVER (ORDER BY start_date, ssn) AS BIGINT) AS admission_num
  FROM fresh
)
SELECT o.*, CASE WHEN o.status = 'accepted' THEN n.admission_num END AS admission_num
FROM outcome o LEFT JOIN numbered n ON n.start_date = o.start_date AND n.ssn = o.ssn
"""

_EMPLOYEE_COLUMNS = [
    "job_title", "first_name", "last_name", "salary", "employee_id", "office_number",
    "street", "town", "zip", "manager_id", "employee_level",
]
_EMPLOYEE_ORDER = ", ".join(f"{c} ASC NULLS FIRST" for c in _EMPLOYEE_COLUMNS)

INGEST_EMPLOYEES_SQL = f"""
WITH RECURSIVE first_rows AS (
  SELECT employee_id, employee_level FROM (
    SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY {_EMPLOYEE_ORDER}) AS rn
    FROM employee WHERE employee_id IS NOT NULL)
  WHERE rn = 1
),
r0 AS (
  SELECT e.*, CASE
    WHEN (e.employee_level = 'Regular' AND (e.manager_id IS NULL OR (m.employee_id IS NOT NULL
            AND m.employee_level IS DISTINCT FROM 'Division')))
      OR (e.employee_level = 'Division' AND (e.manager_id IS NULL OR (m.employee_id IS NOT NULL
            AND m.employee_level IS DISTINCT FROM 'General')))
      OR (e.employee_level = 'General' AND e.manager_id IS NOT NULL) THEN 'supervisor'
    WHEN e.first_name IS NULL OR e.first_name = '' OR e.last_name IS NULL OR e.last_name = ''
      OR e.employee_id IS NULL OR e.employee_level IS NULL OR e.employee_level = '' THEN 'not_null'
    WHEN e.salary <= 0 OR e.employee_id <= 0 OR e.office_number <= 0 THEN 'domain'
    WHEN coalesce(strlen(e.job_title) > 1000, false) OR coalesce(strlen(e.first_name) > 1000, false)
      OR coalesce(strlen(e.last_name) > 1000, false) OR coalesce(strlen(e.street) > 1000, false)
      OR coalesce(strlen(e.town) > 1000, false) OR coalesce(strlen(rtrim(e.zip, ' ')) > 5, false)
      OR coalesce(strlen(e.employee_level) > 30, false) THEN 'length'
  END AS r0
  FROM employee e LEFT JOIN first_rows m ON m.employee_id = e.manager_id
),
r1 AS (
  SELECT *, CASE WHEN r0 IS NULL AND row_number() OVER (
      PARTITION BY employee_id, (r0 IS NULL) ORDER BY {_EMPLOYEE_ORDER}) > 1
    THEN 'primary_key' ELSE r0 END AS r1 FROM r0
),
r2 AS (
  SELECT *, CASE WHEN r1 IS NULL AND office_number IS NOT NULL AND row_number() OVER (
      PARTITION BY office_number, (r1 IS NULL AND office_number IS NOT NULL)
      ORDER BY {_EMPLOYEE_ORDER}) > 1
    THEN 'unique' ELSE r1 END AS r2 FROM r1
),
alive AS (SELECT employee_id, manager_id FROM r2 WHERE r2 IS NULL),
orphan(employee_id) AS (
  SELECT a.employee_id FROM alive a
  WHERE a.manager_id IS NOT NULL AND a.manager_id NOT IN (SELECT employee_id FROM alive)
  UNION
  SELECT a.employee_id FROM alive a JOIN orphan o ON a.manager_id = o.employee_id
)
SELECT employee_id, manager_id, employee_level, office_number,
  CASE WHEN r2 IS NULL AND employee_id NOT IN (SELECT employee_id FROM orphan) THEN 'accepted'
       ELSE 'rejected' END AS status,
  CASE WHEN r2 IS NULL AND employee_id IN (SELECT employee_id FROM orphan) THEN 'foreign_key'
       ELSE r2 END AS rule
FROM r2
"""
