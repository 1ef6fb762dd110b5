"""Constraint checks re-aimed as data-quality audits, and the rejecting business rules.

Row-level checks (missing values, value ranges, text widths, missing admission
numbers and comments) are conditional counts: all such checks of one table run in
a single aggregation over one scan, then the one-row result is unpivoted. Reference
checks join that same aggregation through presence flags (left joins with the
distinct parent keys). Key checks are group-by counts, combined partially before
the shuffle so that a key repeated on a third of all rows costs no more than any
other.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from wardflow.functions.columns import byte_length, is_missing, strip_padding, violates
from wardflow.schemas import (
    FIXED_WIDTH,
    LEVEL_DIVISION,
    LEVEL_GENERAL,
    LEVEL_REGULAR,
    PRIMARY_KEYS,
    REFERENCES,
    REQUIRED_COLUMNS,
    SCHEMAS,
    STORED_TABLES,
    TEXT_WIDTHS,
    UNIQUE_COLUMNS,
    Reference,
)

Tables = dict[str, DataFrame]


@dataclass(frozen=True)
class RowCheck:
    """A per-row condition counted over one table."""

    check_name: str
    table: str
    detail: str | None
    failing: Column
    width: int | None = None


def _is_text(table: str, column: str) -> bool:
    return isinstance(SCHEMAS[table][column].dataType, StringType)


def domain_rules() -> list[tuple[str, str, Column]]:
    """The value-range rules of the schema; a null value makes no predicate false."""
    return [
        ("employee", "salary_positive", F.col("salary") > 0),
        ("employee", "employee_id_positive", F.col("employee_id") > 0),
        ("employee", "office_number_positive", F.col("office_number") > 0),
        ("admission", "visit_cost_positive", F.col("visit_cost") > 0),
        (
            "admission",
            "percent_in_range",
            (F.col("percent_insurance") >= 0) & (F.col("percent_insurance") <= 100),
        ),
        ("equipment_unit", "year_positive", F.col("year_of_purchase") > 0),
    ]


def _measured(table: str, column: str) -> Column:
    c = F.col(column)
    return strip_padding(c) if column in FIXED_WIDTH.get(table, ()) else c


def row_checks(kinds: tuple[str, ...] = ("not_null", "domain", "length")) -> list[RowCheck]:
    """Row-level checks of every stored table, in table order."""
    checks: list[RowCheck] = []
    for table in STORED_TABLES:
        if "not_null" in kinds:
            for column in REQUIRED_COLUMNS[table]:
                checks.append(
                    RowCheck("not_null", table, column, is_missing(column, _is_text(table, column)))
                )
    if "domain" in kinds:
        for table, rule, predicate in domain_rules():
            checks.append(RowCheck("domain", table, rule, violates(predicate)))
    if "length" in kinds:
        for table, widths in TEXT_WIDTHS.items():
            for column, width in widths.items():
                checks.append(
                    RowCheck(
                        "length",
                        table,
                        column,
                        F.coalesce(byte_length(_measured(table, column)) > width, F.lit(False)),
                        width,
                    )
                )
    if "number_missing" in kinds:
        checks.append(
            RowCheck("number_missing", "admission_number", None, F.col("admission_num").isNull())
        )
    if "comment_missing" in kinds:
        checks.append(
            RowCheck("comment_missing", "examination", None, is_missing("comments", text=True))
        )
    return checks


def count_row_checks(t: Tables, checks: list[RowCheck]) -> DataFrame:
    """Count failing rows per check: one aggregation per table, unpivoted to one row per check.

    Result columns: check_name, table_name, detail, width, violations.
    """
    by_table: dict[str, list[RowCheck]] = {}
    for check in checks:
        by_table.setdefault(check.table, []).append(check)
    parts = []
    for table, table_checks in by_table.items():
        counts = t[table].agg(
            *[F.count_if(c.failing).alias(f"v{i}") for i, c in enumerate(table_checks)]
        )
        rows = F.array(
            *[
                F.struct(
                    F.lit(c.check_name).alias("check_name"),
                    F.lit(table).alias("table_name"),
                    F.lit(c.detail).cast("string").alias("detail"),
                    F.lit(c.width).cast("int").alias("width"),
                    F.col(f"v{i}").cast("bigint").alias("violations"),
                )
                for i, c in enumerate(table_checks)
            ]
        )
        parts.append(counts.select(F.inline(rows)))
    return _union_all(parts)


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# ---------------------------------------------------------------- single audits


def audit_not_null(t: Tables) -> DataFrame:
    """Rows missing each required column (null, or '' for text), zeros included."""
    return count_row_checks(t, row_checks(("not_null",))).select(
        "table_name", F.col("detail").alias("column_name"), F.col("violations").alias("null_rows")
    )


def audit_domains(t: Tables) -> DataFrame:
    """Rows breaking each value-range rule; a null value passes."""
    return count_row_checks(t, row_checks(("domain",))).select(
        "table_name", F.col("detail").alias("rule"), "violations"
    )


def audit_text_lengths(t: Tables) -> DataFrame:
    """Text values longer than their declared width in bytes; fixed-width text is measured unpadded."""
    return count_row_checks(t, row_checks(("length",))).select(
        "table_name", F.col("detail").alias("column_name"), "width", "violations"
    )


def _duplicate_summary(df: DataFrame, key: list[str]) -> DataFrame:
    """Over non-null keys: distinct values on two or more rows, and the rows holding them."""
    groups = (
        df.select(*key)
        .dropna(how="any")
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
    )
    return groups.agg(
        F.count(F.lit(1)).alias("duplicated"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows_involved"),
    )


def audit_primary_keys(t: Tables) -> DataFrame:
    """Per table: key values on two or more rows, and the excess rows beyond one per such key."""
    parts = [
        _duplicate_summary(t[table], list(PRIMARY_KEYS[table])).select(
            F.lit(table).alias("table_name"),
            F.col("duplicated").alias("duplicated_keys"),
            (F.col("rows_involved") - F.col("duplicated")).alias("excess_rows"),
        )
        for table in STORED_TABLES
        if table in t
    ]
    return _union_all(parts)


def audit_unique_keys(t: Tables) -> DataFrame:
    """Per unique column: non-null values on two or more rows, and the rows holding them."""
    parts = [
        _duplicate_summary(t[table], [column]).select(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col("duplicated").alias("duplicated_values"),
            "rows_involved",
        )
        for table, column in UNIQUE_COLUMNS
    ]
    return _union_all(parts)


def with_presence(df: DataFrame, parent_keys: DataFrame, on: dict[str, str], flag: str) -> DataFrame:
    """Add boolean ``flag``: the row's columns ``on`` (child -> parent) match some parent row."""
    parents = (
        parent_keys.select(*[F.col(p).alias(c) for c, p in on.items()])
        .dropna(how="any")
        .distinct()
        .withColumn(flag, F.lit(True))
    )
    return df.join(parents, list(on.keys()), "left").withColumn(
        flag, F.coalesce(F.col(flag), F.lit(False))
    )


def _flag(i: int) -> str:
    return f"_ref{i}"


def with_reference_flags(t: Tables) -> Tables:
    """Each child table with one presence flag per reference it holds.

    The flags let reference checks join the row checks in one aggregation per table,
    so a child table is scanned once for both.
    """
    flagged = dict(t)
    for i, ref in enumerate(REFERENCES):
        if ref.child in flagged and ref.parent in t:
            flagged[ref.child] = with_presence(
                flagged[ref.child], t[ref.parent], dict(zip(ref.child_cols, ref.parent_cols)), _flag(i)
            )
    return flagged


def reference_checks(t: Tables) -> list[RowCheck]:
    """Orphan checks: all referring columns set, and no parent row holds those values."""
    checks = []
    for i, ref in enumerate(REFERENCES):
        if ref.child not in t or ref.parent not in t:
            continue
        present = F.lit(True)
        for c in ref.child_cols:
            present = present & F.col(c).isNotNull()
        checks.append(RowCheck("foreign_key", ref.child, ref.edge, present & ~F.col(_flag(i))))
    return checks


def audit_foreign_keys(t: Tables) -> DataFrame:
    """Orphan rows per reference between tables, zeros included."""
    return count_row_checks(with_reference_flags(t), reference_checks(t)).select(
        F.col("detail").alias("edge"), F.col("violations").alias("orphan_rows")
    )


def require_admission_number(t: Tables) -> DataFrame:
    """Admission number rows without a number, repeats kept."""
    return t["admission_number"].filter(F.col("admission_num").isNull()).select("start_date", "ssn")


def require_exam_comment(t: Tables) -> DataFrame:
    """Examination rows whose comment is null or ''; blanks and placeholders are comments."""
    return (
        t["examination"]
        .filter(is_missing("comments", text=True))
        .select("employee_id", "start_date", "ssn")
    )


def manager_levels(employee: DataFrame) -> DataFrame:
    """Per employee id: whether any of its rows is a Division, or a General, manager."""
    return employee.groupBy(F.col("employee_id").alias("manager_id")).agg(
        F.max(F.col("employee_level") == F.lit(LEVEL_DIVISION)).alias("is_division"),
        F.max(F.col("employee_level") == F.lit(LEVEL_GENERAL)).alias("is_general"),
        F.lit(True).alias("known"),
    )


def supervisor_rule(level: Column, manager: Column, known: Column, mgr_division: Column,
                    mgr_general: Column) -> Column:
    """Name of the broken supervisor rule, or null. Levels compare exactly; others pass.

    ``known`` says the manager id is on some employee row; an unknown manager passes
    here and is left to the reference check.
    """
    return (
        F.when((level == F.lit(LEVEL_REGULAR)) & manager.isNull(), F.lit("regular_needs_manager"))
        .when((level == F.lit(LEVEL_DIVISION)) & manager.isNull(), F.lit("division_needs_manager"))
        .when((level == F.lit(LEVEL_GENERAL)) & manager.isNotNull(), F.lit("general_has_manager"))
        .when(
            (level == F.lit(LEVEL_REGULAR)) & known & ~F.coalesce(mgr_division, F.lit(False)),
            F.lit("regular_manager_not_division"),
        )
        .when(
            (level == F.lit(LEVEL_DIVISION)) & known & ~F.coalesce(mgr_general, F.lit(False)),
            F.lit("division_manager_not_general"),
        )
    )


def check_supervisors(t: Tables) -> DataFrame:
    """Employee rows breaking the supervisor rules, one row each with the broken rule.

    A manager qualifies when any row of its id has the required level. The per-id
    levels are one row per id, so joining them cannot multiply employee rows.
    """
    mgr = manager_levels(t["employee"])
    joined = t["employee"].join(mgr, "manager_id", "left")
    rule = supervisor_rule(
        F.col("employee_level"),
        F.col("manager_id"),
        F.coalesce(F.col("known"), F.lit(False)),
        F.col("is_division"),
        F.col("is_general"),
    )
    return (
        joined.select("employee_id", "employee_level", "manager_id", rule.alias("rule"))
        .filter(F.col("rule").isNotNull())
    )


def data_quality_report(t: Tables) -> DataFrame:
    """Every audit in one report: failing rows per check, table and detail.

    Row-level checks of a table share one scan. Supervisor rules contribute only the
    rules they find; every other check reports zeros too.
    """
    rows = count_row_checks(
        with_reference_flags(t),
        row_checks(("not_null", "domain", "length", "number_missing", "comment_missing"))
        + reference_checks(t),
    ).select("check_name", "table_name", "detail", "violations")
    keys = audit_primary_keys(t).select(
        F.lit("primary_key").alias("check_name"),
        "table_name",
        F.lit(None).cast("string").alias("detail"),
        F.col("excess_rows").alias("violations"),
    )
    unique = audit_unique_keys(t).select(
        F.lit("unique").alias("check_name"),
        "table_name",
        F.col("column_name").alias("detail"),
        F.col("rows_involved").alias("violations"),
    )
    supervisors = (
        check_supervisors(t)
        .groupBy("rule")
        .agg(F.count(F.lit(1)).alias("violations"))
        .select(
            F.lit("supervisor").alias("check_name"),
            F.lit("employee").alias("table_name"),
            F.col("rule").alias("detail"),
            "violations",
        )
    )
    return _union_all([rows, keys, unique, supervisors])


# ---------------------------------------------------------------- reference SQL (DuckDB)


def _sql_text_missing(table: str, column: str) -> str:
    return f"({column} IS NULL OR {column} = '')" if _is_text(table, column) else f"{column} IS NULL"


AUDIT_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, "
    f"count(*) FILTER (WHERE {_sql_text_missing(table, column)}) AS null_rows FROM {table}"
    for table in STORED_TABLES
    for column in REQUIRED_COLUMNS[table]
)

AUDIT_DOMAINS_SQL = """
SELECT 'employee' AS table_name, 'salary_positive' AS rule,
       count(*) FILTER (WHERE NOT (salary > 0)) AS violations FROM employee
UNION ALL SELECT 'employee', 'employee_id_positive', count(*) FILTER (WHERE NOT (employee_id > 0)) FROM employee
UNION ALL SELECT 'employee', 'office_number_positive', count(*) FILTER (WHERE NOT (office_number > 0)) FROM employee
UNION ALL SELECT 'admission', 'visit_cost_positive', count(*) FILTER (WHERE NOT (visit_cost > 0)) FROM admission
UNION ALL SELECT 'admission', 'percent_in_range',
       count(*) FILTER (WHERE NOT (percent_insurance BETWEEN 0 AND 100)) FROM admission
UNION ALL SELECT 'equipment_unit', 'year_positive', count(*) FILTER (WHERE NOT (year_of_purchase > 0)) FROM equipment_unit
"""


def _sql_width_measure(table: str, column: str) -> str:
    if column in FIXED_WIDTH.get(table, ()):
        return f"strlen(rtrim({column}, ' '))"
    return f"strlen({column})"


AUDIT_TEXT_LENGTHS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, CAST({width} AS INTEGER) AS width, "
    f"count(*) FILTER (WHERE {_sql_width_measure(table, column)} > {width}) AS violations FROM {table}"
    for table, widths in TEXT_WIDTHS.items()
    for column, width in widths.items()
)

AUDIT_PRIMARY_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, count(*) AS duplicated_keys, "
    f"coalesce(sum(n - 1), 0) AS excess_rows FROM ("
    f"SELECT count(*) AS n FROM {table} WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in PRIMARY_KEYS[table])
    + f" GROUP BY {', '.join(PRIMARY_KEYS[table])} HAVING count(*) > 1)"
    for table in STORED_TABLES
)

AUDIT_UNIQUE_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS duplicated_values, "
    f"coalesce(sum(n), 0) AS rows_involved FROM ("
    f"SELECT count(*) AS n FROM {table} WHERE {column} IS NOT NULL GROUP BY {column} HAVING count(*) > 1)"
    for table, column in UNIQUE_COLUMNS
)


def _sql_orphans(ref: Reference) -> str:
    not_null = " AND ".join(f"c.{col} IS NOT NULL" for col in ref.child_cols)
    match = " AND ".join(f"p.{pc} = c.{cc}" for pc, cc in zip(ref.parent_cols, ref.child_cols))
    return (
        f"SELECT '{ref.edge}' AS edge, count(*) AS orphan_rows FROM {ref.child} c "
        f"WHERE {not_null} AND NOT EXISTS (SELECT 1 FROM {ref.parent} p WHERE {match})"
    )


AUDIT_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(_sql_orphans(ref) for ref in REFERENCES)

REQUIRE_ADMISSION_NUMBER_SQL = """
SELECT start_date, ssn FROM admission_number WHERE admission_num IS NULL
"""

REQUIRE_EXAM_COMMENT_SQL = """
SELECT employee_id, start_date, ssn FROM examination WHERE comments IS NULL OR comments = ''
"""

CHECK_SUPERVISORS_SQL = """
SELECT e.employee_id, e.employee_level, e.manager_id,
  CASE
    WHEN e.employee_level = 'Regular' AND e.manager_id IS NULL THEN 'regular_needs_manager'
    WHEN e.employee_level = 'Division' AND e.manager_id IS NULL THEN 'division_needs_manager'
    WHEN e.employee_level = 'General' AND e.manager_id IS NOT NULL THEN 'general_has_manager'
    WHEN e.employee_level = 'Regular'
         AND EXISTS (SELECT 1 FROM employee m WHERE m.employee_id = e.manager_id)
         AND NOT EXISTS (SELECT 1 FROM employee m WHERE m.employee_id = e.manager_id
                         AND m.employee_level = 'Division') THEN 'regular_manager_not_division'
    WHEN e.employee_level = 'Division'
         AND EXISTS (SELECT 1 FROM employee m WHERE m.employee_id = e.manager_id)
         AND NOT EXISTS (SELECT 1 FROM employee m WHERE m.employee_id = e.manager_id
                         AND m.employee_level = 'General') THEN 'division_manager_not_general'
  END AS rule
FROM employee e
WHERE rule IS NOT NULL
"""

_EDGE_TABLES = "\n".join(
    f"    WHEN '{ref.edge}' THEN '{ref.child}'" for ref in REFERENCES
)

DATA_QUALITY_REPORT_SQL = f"""
SELECT 'not_null' AS check_name, table_name, column_name AS detail, null_rows AS violations
FROM ({AUDIT_NOT_NULL_SQL})
UNION ALL
SELECT 'domain', table_name, rule, violations FROM ({AUDIT_DOMAINS_SQL})
UNION ALL
SELECT 'length', table_name, column_name, violations FROM ({AUDIT_TEXT_LENGTHS_SQL})
UNION ALL
SELECT 'primary_key', table_name, NULL, excess_rows FROM ({AUDIT_PRIMARY_KEYS_SQL})
UNION ALL
SELECT 'unique', table_name, column_name, rows_involved FROM ({AUDIT_UNIQUE_KEYS_SQL})
UNION ALL
SELECT 'foreign_key', CASE edge
{_EDGE_TABLES}
  END, edge, orphan_rows FROM ({AUDIT_FOREIGN_KEYS_SQL})
UNION ALL
SELECT 'number_missing', 'admission_number', NULL, count(*) FROM ({REQUIRE_ADMISSION_NUMBER_SQL})
UNION ALL
SELECT 'comment_missing', 'examination', NULL, count(*) FROM ({REQUIRE_EXAM_COMMENT_SQL})
UNION ALL
SELECT 'supervisor', 'employee', rule, count(*) FROM ({CHECK_SUPERVISORS_SQL}) GROUP BY rule
"""
