"""Changes to stored tables: payments, discharges, re-keys, cascading and dated deletes.

Parquet files are not updated in place: each operator returns the new version of a
table as a DataFrame, which the jobs write to a new folder. Changes arrive as a feed
with an arrival ``seq``; rows sharing a seq are copies and count once. For payments
and discharges the last change per admission wins, found with ``max`` over
``struct(seq, value)`` per key, a partial aggregation that a hot admission cannot
skew. Re-keys depend on one another, so they are replayed in order, but only within
a connected group of keys that changes link together, and a large group in several turns.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from wardflow.functions.columns import ntz_literal
from wardflow.operators.hierarchy import reporting_chains
from wardflow.operators.numbering import number_rows
from wardflow.operators.rules import ADMISSION_COLUMNS
from wardflow.schemas import LONG, PRIMARY_KEYS, REFERENCES, STORED_TABLES, TS
from wardflow.session import ensure_checkpoint_dir

Tables = dict[str, DataFrame]

KEY = ["start_date", "ssn"]
PAYMENT = "payment"
DISCHARGE = "discharge"
REKEY = "rekey"
KNOWN_KINDS = (PAYMENT, DISCHARGE, REKEY)


def changes_of_kind(changes: DataFrame, kind: str) -> DataFrame:
    """Changes of one kind (compared exactly), each seq once."""
    return changes.filter(F.col("kind") == F.lit(kind)).dropDuplicates(["seq"])


def number_keys(admission_number: DataFrame) -> DataFrame:
    """Per admission number: how many distinct keys hold it, and the key when there is one."""
    return (
        admission_number.filter(F.col("admission_num").isNotNull())
        .select("admission_num", *KEY)
        .distinct()
        .groupBy("admission_num")
        .agg(F.count(F.lit(1)).alias("_keys"), F.min(F.struct(*KEY)).alias("_key"))
        .select(
            "admission_num",
            "_keys",
            F.col("_key.start_date").alias("start_date"),
            F.col("_key.ssn").alias("ssn"),
        )
    )


# ---------------------------------------------------------------- payments


def classify_payments(changes: DataFrame, admission_number: DataFrame) -> DataFrame:
    """Payment changes with their admission key and ``reason`` (null when valid)."""
    payments = changes_of_kind(changes, PAYMENT).select("seq", "admission_num", "visit_cost")
    resolved = payments.join(number_keys(admission_number), "admission_num", "left")
    reason = (
        F.when(F.col("_keys").isNull(), F.lit("unknown_number"))
        .when(F.col("_keys") > 1, F.lit("ambiguous_number"))
        .when(~F.coalesce(F.col("visit_cost") > 0, F.lit(False)), F.lit("cost_not_positive"))
    )
    return resolved.select(
        "seq",
        "admission_num",
        "visit_cost",
        F.when(F.col("_keys") == 1, F.col("start_date")).alias("start_date"),
        F.when(F.col("_keys") == 1, F.col("ssn")).alias("ssn"),
        reason.alias("reason"),
    )


def apply_payment_changes(t: Tables, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Admission rows with ``visit_cost`` set by the last valid payment of their key.

    Returns the new admission table and the rejected changes with their reason.
    The insurance share is not touched.
    """
    classified = classify_payments(changes, t["admission_number"])
    winners = (
        classified.filter(F.col("reason").isNull())
        .groupBy(*KEY)
        .agg(F.max(F.struct("seq", "visit_cost")).getField("visit_cost").alias("_cost"))
        .withColumn("_hit", F.lit(True))
    )
    updated = (
        t["admission"]
        .join(winners, KEY, "left")
        .withColumn(
            "visit_cost", F.when(F.col("_hit"), F.col("_cost")).otherwise(F.col("visit_cost"))
        )
        .select(*ADMISSION_COLUMNS)
    )
    rejected = classified.filter(F.col("reason").isNotNull())
    return updated, rejected


# ---------------------------------------------------------------- discharges


def winning_discharges(t: Tables, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per admission key, the discharge with the largest seq; and the changes for unknown keys."""
    discharges = changes_of_kind(changes, DISCHARGE).select("seq", *KEY, "end_date")
    keys = t["admission"].select(*KEY).distinct().withColumn("_known", F.lit(True))
    checked = discharges.join(keys, KEY, "left")
    known = checked.filter(F.col("_known").isNotNull())
    rejected = checked.filter(F.col("_known").isNull()).select(
        "seq", *KEY, "end_date", F.lit("unknown_admission").alias("reason")
    )
    winners = known.groupBy(*KEY).agg(
        F.max(F.struct("seq", "end_date")).alias("_w")
    ).select(*KEY, F.col("_w.seq").alias("seq"), F.col("_w.end_date").alias("end_date"))
    return winners, rejected


def discharge_admissions(t: Tables, changes: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Admission rows with ``end_date`` set by the last discharge of their key.

    A null end reopens the admission, and an end before the start is kept. Returns the
    new admission table, the winning changes (the admissions to summarise), and the
    rejected changes.
    """
    winners, rejected = winning_discharges(t, changes)
    new = winners.select(*KEY, F.col("end_date").alias("_end"), F.lit(True).alias("_hit"))
    updated = (
        t["admission"]
        .join(new, KEY, "left")
        .withColumn("end_date", F.when(F.col("_hit"), F.col("_end")).otherwise(F.col("end_date")))
        .select(*ADMISSION_COLUMNS)
    )
    return updated, winners, rejected


# ---------------------------------------------------------------- re-keys

REPLAY_SCHEMA = StructType(
    [
        StructField("kind", StringType()),
        StructField("seq", LONG),
        StructField("status", StringType()),
        StructField("orig_start_date", TS),
        StructField("orig_ssn", StringType()),
        StructField("final_start_date", TS),
        StructField("final_ssn", StringType()),
    ]
)


def key_components(edges: DataFrame) -> DataFrame:
    """Connected components of keys linked by (src, dst) edges: node -> smallest node.

    Each round, labels spread one edge and then jump to the label of their label, so
    a chain of linked keys settles in about log2 of its length rounds; each round is
    checkpointed so the plan stays short.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    both = edges.select("src", "dst").union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.distinct().checkpoint(eager=True)
    labels = both.select(F.col("src").alias("node")).distinct().withColumn("label", F.col("node"))
    labels = labels.checkpoint(eager=True)
    while True:
        proposed = (
            both.join(labels.withColumnRenamed("node", "dst"), "dst")
            .groupBy(F.col("src").alias("node"))
            .agg(F.min("label").alias("proposed"))
        )
        spread = labels.join(proposed, "node", "left").select(
            "node",
            F.least(F.col("label"), F.coalesce(F.col("proposed"), F.col("label"))).alias("label"),
            F.col("label").alias("_before"),
        )
        # shortcut: take the label of the label, so labels travel ever longer hops
        via = spread.select(F.col("node").alias("label"), F.col("label").alias("_via"))
        updated = (
            spread.join(via, "label", "left")
            .select(
                "node",
                F.least(F.col("label"), F.coalesce(F.col("_via"), F.col("label"))).alias("label"),
                "_before",
            )
            .withColumn("_changed", F.col("label") < F.col("_before"))
            .drop("_before")
            .checkpoint(eager=True)
        )
        if updated.filter(F.col("_changed")).isEmpty():
            return updated.drop("_changed")
        labels = updated.drop("_changed")


def rekey_turns(rekeys: DataFrame, at_once: int) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Re-keys to replay one turn after another, each with ``group`` (the keys it is linked with), and the groups' keys.

    Groups of up to ``at_once`` re-keys share no key, so they all go in the first turn. Larger ones are cut into stretches
    of ``at_once`` re-keys in seq order. Within such a stretch fewer keys are linked, so it falls into groups of its own,
    and none is larger than the stretch.
    """
    old = F.struct("start_date", "ssn")
    new = F.struct(F.col("new_start_date").alias("start_date"), F.col("new_ssn").alias("ssn"))

    def linked(part: DataFrame) -> tuple[DataFrame, DataFrame]:
        keys = key_components(part.select(old.alias("src"), new.alias("dst"))).withColumnRenamed("label", "group")
        return part.withColumn("node", old).join(keys, "node").drop("node"), keys

    whole, keys = linked(rekeys)
    whole = whole.checkpoint(eager=True)
    large = whole.groupBy("group").count().where(F.col("count") > at_once).select("group").checkpoint(eager=True)
    yield whole.join(large, "group", "left_anti"), keys.join(large, "group", "left_anti")
    if large.isEmpty():
        return
    rest = number_rows(whole.join(large, "group", "left_semi").drop("group"), ["seq"], first=0, name="place")
    for start in range(0, rest.count(), at_once):
        yield linked(rest.where(F.col("place").between(start, start + at_once - 1)).drop("place"))


def replay_rekeys(t: Tables, changes: DataFrame, at_once: int = 1_000_000) -> DataFrame:
    """Decide every re-key in arrival order and trace where each original key ends up.

    Output rows of kind 'change' carry (seq, status, final key when applied); rows of
    kind 'move' map an original key to its final key; rows of kind 'step' record that
    the rows of an original key moved to a new key at a seq.

    A re-key with a missing value, or whose old key has examinations or stays, is refused whatever came before it. The
    others are replayed by groups of linked keys, in parallel, with at most ``at_once`` re-keys in one call. What stands
    at each key is kept between turns.
    """
    # Defined here so that it is shipped to executors by value, whether or not this
    # package is installed there.
    columns = [f.name for f in REPLAY_SCHEMA.fields]

    def _replay_group(rekeys: pd.DataFrame, standing: pd.DataFrame) -> pd.DataFrame:
        """Apply one group's re-keys in seq order, given the original keys that stand at its keys."""
        origins: dict = {}
        taken = set()
        for r in standing.itertuples(index=False):
            origins.setdefault((r.start_date, r.ssn), []).append((r.orig_start_date, r.orig_ssn))
            if r.is_admission:
                taken.add((r.start_date, r.ssn))
        out = []
        for r in rekeys.sort_values("seq").itertuples(index=False):
            old, new = (r.start_date, r.ssn), (r.new_start_date, r.new_ssn)
            if old not in taken or (new != old and new in taken):
                out.append(("change", r.seq, "rejected", None, None, None, None))
                continue
            out.append(("change", r.seq, "applied", None, None, *new))
            if new != old:
                moving = origins.pop(old)
                out.extend(("step", r.seq, None, *origin, *new) for origin in moving)
                origins.setdefault(new, []).extend(moving)
                taken.remove(old)
                taken.add(new)
        return pd.DataFrame(out, columns=columns)

    ensure_checkpoint_dir(changes.sparkSession)
    rekeys = changes_of_kind(changes, REKEY).select("seq", *KEY, "new_start_date", "new_ssn").checkpoint(eager=True)
    complete = rekeys.dropna()

    # Only keys that some re-key touches matter: each stored table is semi-joined with
    # that small key set before anything is de-duplicated, so the cost follows the
    # number of re-keys, not the size of the stored tables.
    def present(name: str, touched: DataFrame, start: str = "start_date") -> DataFrame:
        return t[name].select(F.col(start).alias("start_date"), "ssn").join(touched, KEY, "left_semi").distinct()

    old_keys = complete.select(*KEY).distinct()
    in_use = present("examination", old_keys).union(present("room_stay", old_keys, "admission_start_date"))
    possible = complete.join(in_use, KEY, "left_anti").checkpoint(eager=True)
    refused = rekeys.join(possible, "seq", "left_anti").select(F.lit("change").alias("kind"), "seq", F.lit("rejected").alias("status"))

    touched = possible.select(*KEY).union(possible.select("new_start_date", "new_ssn")).distinct().checkpoint(eager=True)
    standing = (
        present("admission", touched).withColumn("is_admission", F.lit(True))
        .union(present("admission_number", touched).withColumn("is_admission", F.lit(False)))
        .groupBy(F.col("start_date").alias("orig_start_date"), F.col("ssn").alias("orig_ssn"))
        .agg(F.max("is_admission").alias("is_admission"))
        .select("*", F.col("orig_start_date").alias("start_date"), F.col("orig_ssn").alias("ssn"))
    )
    origin = ["orig_start_date", "orig_ssn"]
    final = ["final_start_date", "final_ssn"]

    def last_steps(replayed: DataFrame) -> DataFrame:
        last = replayed.where("kind = 'step'").groupBy(*origin).agg(F.max(F.struct("seq", *final)).alias("last"))
        return last.select(*origin, *[F.col("last").getField(x).alias(x) for x in final])

    replayed = done = None
    for turn, keys in rekey_turns(possible, at_once):
        if done is not None:
            moved = standing.join(last_steps(done), origin, "left")
            kept = [F.coalesce(f, k).alias(k) for f, k in zip(final, KEY)]
            standing = moved.select(*origin, "is_admission", *kept).checkpoint(eager=True)
        at_keys = standing.join(keys.select("node.*", F.col("group").alias("key_group")), KEY).groupBy("key_group")
        done = turn.groupBy("group").cogroup(at_keys).applyInPandas(_replay_group, REPLAY_SCHEMA).checkpoint(eager=True)
        replayed = done if replayed is None else replayed.union(done)
    away = (F.col("final_start_date") != F.col("orig_start_date")) | (F.col("final_ssn") != F.col("orig_ssn"))
    moves = last_steps(replayed).where(away).withColumn("kind", F.lit("move"))
    return replayed.unionByName(moves, allowMissingColumns=True).unionByName(refused, allowMissingColumns=True)


def rekey_table(df: DataFrame, moves: DataFrame, start_col: str = "start_date") -> DataFrame:
    """Rows of ``df`` whose key moved take their final key; others are unchanged."""
    mapping = moves.select(
        F.col("orig_start_date").alias(start_col),
        F.col("orig_ssn").alias("ssn"),
        "final_start_date",
        "final_ssn",
    )
    cols = df.columns
    return (
        df.join(mapping, [start_col, "ssn"], "left")
        .withColumn(start_col, F.coalesce(F.col("final_start_date"), F.col(start_col)))
        .withColumn("ssn", F.when(F.col("final_ssn").isNotNull(), F.col("final_ssn")).otherwise(F.col("ssn")))
        .select(*cols)
    )


# ---------------------------------------------------------------- deletes


def descendants(employee: DataFrame, roots: DataFrame) -> DataFrame:
    """Ids deleted with ``roots`` (column employee_id): the roots and, repeatedly, every
    employee row reporting to a deleted id.

    An id with one manager shares its manager's fate unless it is a root. Pointer jumping therefore takes it up to the next
    id that decides: a root, one whose rows name several managers, or the top, in about log2 of the steps between. Only
    the deciding ids are then searched from the roots, a frontier at a time; ids already found end it in a cycle.
    """
    ensure_checkpoint_dir(employee.sparkSession)
    links = (
        employee.select("employee_id", "manager_id")
        .dropna()
        .distinct()
        .checkpoint(eager=True)
    )
    found = roots.select("employee_id").dropna().distinct().checkpoint(eager=True)
    per_id = links.groupBy("employee_id").agg(F.count("*").alias("_managers"), F.min("manager_id").alias("manager_id"))
    followers = per_id.where("_managers = 1").select("employee_id", "manager_id").join(found, "employee_id", "left_anti")
    several = per_id.where("_managers > 1").select("employee_id").join(found, "employee_id", "left_anti")
    deciding = found.union(several).withColumn("manager_id", F.lit(None).cast("bigint"))
    fate = reporting_chains({"employee": followers.union(deciding)}).select("employee_id", "top_id").checkpoint(eager=True)

    up = links.join(several, "employee_id", "left_semi").join(
        fate.select(F.col("employee_id").alias("manager_id"), "top_id"), "manager_id"
    )
    up = up.select("employee_id", "top_id").dropna().distinct().checkpoint(eager=True)
    frontier = found
    while True:
        nxt = (
            up.join(frontier.withColumnRenamed("employee_id", "top_id"), "top_id", "left_semi")
            .select("employee_id")
            .distinct()
            .join(found, "employee_id", "left_anti")
            .checkpoint(eager=True)
        )
        if nxt.isEmpty():
            break
        found = found.union(nxt).checkpoint(eager=True)
        frontier = nxt
    return fate.join(found.withColumnRenamed("employee_id", "top_id"), "top_id", "left_semi").select("employee_id")


def cascade_delete(t: Tables, table: str, keys: DataFrame) -> tuple[Tables, DataFrame]:
    """Delete the rows of ``table`` whose primary key is in ``keys``, and all their dependants.

    Deletion follows every reference of the schema, parents before children: a deleted
    employee takes its reports at any depth, its doctor row, examinations, skills and
    room access; a deleted patient takes its admissions, which take their numbers,
    examinations and stays. A row goes when one of its references matches a deleted
    parent key; rows with a null reference stay. The deleted keys of a table are
    checkpointed once, since several child tables join them. Only tables in ``t``
    change.

    Returns the remaining tables and a summary per table: table_name, rows_before,
    rows_deleted.
    """
    ensure_checkpoint_dir(t[table].sparkSession)
    roots = keys.select(*PRIMARY_KEYS[table]).dropna().distinct()
    if table == "employee":
        roots = descendants(t["employee"], roots)
    gone: dict[str, DataFrame] = {}
    remaining: Tables = {}
    summaries = []
    for name in STORED_TABLES:
        if name not in t:
            continue
        marked = t[name]
        flags = []
        if name == table:
            marked = marked.join(roots.withColumn("_d0", F.lit(True)), list(PRIMARY_KEYS[name]), "left")
            flags.append("_d0")
        for i, ref in enumerate(REFERENCES, start=1):
            if ref.child != name or ref.parent == ref.child or ref.parent not in gone:
                continue
            parent_keys = (
                gone[ref.parent]
                .select(*[F.col(p).alias(c) for p, c in zip(ref.parent_cols, ref.child_cols)])
                .distinct()
                .withColumn(f"_d{i}", F.lit(True))
            )
            marked = marked.join(parent_keys, list(ref.child_cols), "left")
            flags.append(f"_d{i}")
        if not flags:
            continue
        deleted = F.lit(False)
        for flag in flags:
            deleted = deleted | F.coalesce(F.col(flag), F.lit(False))
        marked = marked.withColumn("_gone", deleted)
        if name == table:
            # Keys without a row count too: what depends on them goes as well.
            gone[name] = roots.checkpoint(eager=True)
        elif any(ref.parent == name and ref.child != name for ref in REFERENCES):
            gone[name] = (
                marked.filter(F.col("_gone")).select(*PRIMARY_KEYS[name]).distinct().checkpoint(eager=True)
            )
        summaries.append(
            marked.agg(
                F.count(F.lit(1)).alias("rows_before"),
                F.count_if(F.col("_gone")).alias("rows_deleted"),
            ).select(F.lit(name).alias("table_name"), "rows_before", "rows_deleted")
        )
        remaining[name] = marked.filter(~F.col("_gone")).select(*t[name].columns)
    summary = summaries[0]
    for s in summaries[1:]:
        summary = summary.unionByName(s)
    return remaining, summary


EMPLOYEE_DEPENDANTS = ("doctor", "examination", "technician_type", "room_access")


def cascade_delete_employees(t: Tables, root: int = 10) -> tuple[Tables, DataFrame]:
    """Delete an employee, every report at any depth, and every row that depends on them."""
    spark = t["employee"].sparkSession
    roots = spark.range(1).select(F.lit(root).cast("bigint").alias("employee_id"))
    return cascade_delete(t, "employee", roots)


def purge_admissions_before(t: Tables, cutoff: dt.datetime) -> tuple[Tables, DataFrame]:
    """Delete admissions started before ``cutoff`` with their numbers, examinations and stays.

    The date filter is pushed into the admission scan, so only the old keys are
    collected; every table is still read whole, since all of its rows are rewritten.
    Child rows whose key is no admission stay.
    """
    old = t["admission"].filter(F.col("start_date") < ntz_literal(cutoff)).select(*KEY)
    return cascade_delete(t, "admission", old)


# ---------------------------------------------------------------- reference SQL (DuckDB)

APPLY_PAYMENT_CHANGES_SQL = """
WITH p AS (SELECT DISTINCT seq, admission_num, visit_cost FROM admission_change WHERE kind = 'payment'),
nk AS (
  SELECT admission_num, count(*) AS k, min(start_date) AS start_date, min(ssn) AS ssn
  FROM (SELECT DISTINCT admission_num, start_date, ssn FROM admission_number
        WHERE admission_num IS NOT NULL)
  GROUP BY admission_num
),
valid AS (
  SELECT p.seq, nk.start_date, nk.ssn, p.visit_cost
  FROM p JOIN nk ON nk.admission_num = p.admission_num
  WHERE nk.k = 1 AND p.visit_cost > 0
),
win AS (
  SELECT start_date, ssn, visit_cost FROM (
    SELECT *, row_number() OVER (PARTITION BY start_date, ssn ORDER BY seq DESC) AS rn FROM valid)
  WHERE rn = 1
)
SELECT coalesce(w.visit_cost, a.visit_cost) AS visit_cost, a.percent_insurance, a.start_date,
       a.future_visit_date, a.end_date, a.ssn
FROM admission a LEFT JOIN win w ON w.start_date = a.start_date AND w.ssn = a.ssn
"""

DISCHARGE_ADMISSIONS_SQL = """
WITH d AS (SELECT DISTINCT seq, start_date, ssn, end_date FROM admission_change WHERE kind = 'discharge'),
win AS (
  SELECT start_date, ssn, end_date FROM (
    SELECT *, row_number() OVER (PARTITION BY start_date, ssn ORDER BY seq DESC) AS rn FROM d)
  WHERE rn = 1
)
SELECT a.visit_cost, a.percent_insurance, a.start_date, a.future_visit_date,
  CASE WHEN w.start_date IS NOT NULL THEN w.end_date ELSE a.end_date END AS end_date, a.ssn
FROM admission a LEFT JOIN win w ON w.start_date = a.start_date AND w.ssn = a.ssn
"""

CASCADE_DELETE_EMPLOYEES_SQL = """
WITH RECURSIVE gone(id) AS (
  SELECT CAST(10 AS BIGINT)
  UNION
  SELECT e.employee_id FROM employee e JOIN gone g ON e.manager_id = g.id
)
SELECT 'employee' AS table_name, count(*) AS rows_before,
       count(*) FILTER (WHERE employee_id IN (SELECT id FROM gone)) AS rows_deleted FROM employee
UNION ALL SELECT 'doctor', count(*), count(*) FILTER (WHERE employee_id IN (SELECT id FROM gone)) FROM doctor
UNION ALL SELECT 'examination', count(*), count(*) FILTER (WHERE employee_id IN (SELECT id FROM gone)) FROM examination
UNION ALL SELECT 'technician_type', count(*), count(*) FILTER (WHERE employee_id IN (SELECT id FROM gone)) FROM technician_type
UNION ALL SELECT 'room_access', count(*), count(*) FILTER (WHERE employee_id IN (SELECT id FROM gone)) FROM room_access
"""

PURGE_ADMISSIONS_BEFORE_SQL = """
WITH gone AS (SELECT DISTINCT start_date, ssn FROM admission WHERE start_date < TIMESTAMP '2020-01-01')
SELECT 'admission' AS table_name, count(*) AS rows_before,
  count(*) FILTER (WHERE (start_date, ssn) IN (SELECT (start_date, ssn) FROM gone)) AS rows_deleted
FROM admission
UNION ALL SELECT 'admission_number', count(*),
  count(*) FILTER (WHERE (start_date, ssn) IN (SELECT (start_date, ssn) FROM gone)) FROM admission_number
UNION ALL SELECT 'examination', count(*),
  count(*) FILTER (WHERE (start_date, ssn) IN (SELECT (start_date, ssn) FROM gone)) FROM examination
UNION ALL SELECT 'room_stay', count(*),
  count(*) FILTER (WHERE (admission_start_date, ssn) IN (SELECT (start_date, ssn) FROM gone)) FROM room_stay
"""


# ---------------------------------------------------------------- the whole feed in seq order


def key_intervals(replayed: DataFrame) -> DataFrame:
    """Where the rows of each moved original key were, as seq intervals.

    One row per (orig key, location, from_seq, to_seq): the rows were at the location
    for seq values after from_seq and up to to_seq, the re-key that moved them on (null meaning unbounded).
    Keys that never moved have no rows here and stay at their own key throughout.
    """
    steps = replayed.filter(F.col("kind") == F.lit("step")).select(
        "seq", "orig_start_date", "orig_ssn",
        F.col("final_start_date").alias("loc_start_date"), F.col("final_ssn").alias("loc_ssn"),
    )
    first = steps.groupBy("orig_start_date", "orig_ssn").agg(F.min("seq").alias("to_seq")).select(
        "orig_start_date", "orig_ssn",
        F.col("orig_start_date").alias("loc_start_date"), F.col("orig_ssn").alias("loc_ssn"),
        F.lit(None).cast("bigint").alias("from_seq"), "to_seq",
    )
    by_origin = Window.partitionBy("orig_start_date", "orig_ssn").orderBy("seq")
    later = steps.select(
        "orig_start_date", "orig_ssn", "loc_start_date", "loc_ssn",
        F.col("seq").alias("from_seq"), F.lead("seq").over(by_origin).alias("to_seq"),
    )
    return first.unionByName(later)


def _covers(seq: F.Column) -> F.Column:
    return (F.col("from_seq").isNull() | (F.col("from_seq") < seq)) & (
        F.col("to_seq").isNull() | (seq <= F.col("to_seq"))
    )


def admission_at(events: DataFrame, intervals: DataFrame, admission: DataFrame) -> DataFrame:
    """For events (seq, at_start_date, at_ssn): the original admission key at that key then.

    Adds ``adm_start_date`` / ``adm_ssn`` (null when no admission was there). Moved
    admissions are found through their intervals (an equi-join on the location plus a
    seq range filter); unmoved ones are at their own key, found by semi-joining the
    events with the admission table, so the large table is never de-duplicated.
    """
    origins = admission.select(
        F.col("start_date").alias("orig_start_date"), F.col("ssn").alias("orig_ssn")
    )
    moved_admissions = intervals.join(origins, ["orig_start_date", "orig_ssn"], "left_semi")
    moved = events.join(
        moved_admissions,
        (F.col("loc_start_date") == F.col("at_start_date")) & (F.col("loc_ssn") == F.col("at_ssn"))
        & _covers(F.col("seq")),
    ).select("seq", F.col("orig_start_date").alias("adm_start_date"), F.col("orig_ssn").alias("adm_ssn"))
    moved_origins = intervals.select(
        F.col("orig_start_date").alias("at_start_date"), F.col("orig_ssn").alias("at_ssn")
    ).distinct()
    unmoved = (
        events.join(
            admission.select(F.col("start_date").alias("at_start_date"), F.col("ssn").alias("at_ssn")),
            ["at_start_date", "at_ssn"],
            "left_semi",
        )
        .join(moved_origins, ["at_start_date", "at_ssn"], "left_anti")
        .select("seq", F.col("at_start_date").alias("adm_start_date"), F.col("at_ssn").alias("adm_ssn"))
    )
    return events.join(moved.unionByName(unmoved), "seq", "left")


class PlacedFeed(NamedTuple):
    """The changes of a feed, each with the admission (its original key) that it met at its turn; null where there was none."""

    feed: DataFrame
    replayed: DataFrame  # the outcome of replay_rekeys
    discharges: DataFrame  # seq, at_start_date, at_ssn, end_date
    payments: DataFrame  # seq, visit_cost, at_start_date, at_ssn; only those whose number stands at one key
    numberless: DataFrame  # payments whose number stands at no key or several: seq, reason
    rekeys: DataFrame  # seq, at_start_date, at_ssn, new_start_date, new_ssn, applied


def place_changes(t: Tables, changes: DataFrame) -> PlacedFeed:
    """Find the admission that each change of the feed meets, in the state left by changes with smaller seqs.

    Re-keys do not depend on payments or discharges, so they are replayed first. A discharge then meets the admission
    standing at its key at its seq, and a payment the one at the single key that all rows of its number stand at.
    """
    ensure_checkpoint_dir(changes.sparkSession)
    feed = changes.dropDuplicates(["seq"])
    replayed = replay_rekeys(t, feed).checkpoint(eager=True)
    intervals = key_intervals(replayed).checkpoint(eager=True)
    discharges = changes_of_kind(feed, DISCHARGE).select(
        "seq", F.col("start_date").alias("at_start_date"), F.col("ssn").alias("at_ssn"), "end_date"
    )

    payments = changes_of_kind(feed, PAYMENT).select("seq", "admission_num", "visit_cost")
    holders = (
        t["admission_number"].filter(F.col("admission_num").isNotNull())
        .select("admission_num", F.col("start_date").alias("orig_start_date"), F.col("ssn").alias("orig_ssn"))
        .distinct()
    )
    held = payments.join(holders, "admission_num")
    moved_loc = held.join(intervals, ["orig_start_date", "orig_ssn"]).filter(_covers(F.col("seq"))).select(
        "seq", "loc_start_date", "loc_ssn"
    )
    still_loc = held.join(
        intervals.select("orig_start_date", "orig_ssn").distinct(), ["orig_start_date", "orig_ssn"], "left_anti"
    ).select("seq", F.col("orig_start_date").alias("loc_start_date"), F.col("orig_ssn").alias("loc_ssn"))
    locations = (
        moved_loc.unionByName(still_loc).distinct()
        .groupBy("seq")
        .agg(F.count(F.lit(1)).alias("_locs"), F.min(F.struct("loc_start_date", "loc_ssn")).alias("_loc"))
    )
    resolved = payments.join(locations, "seq", "left").select(
        "seq", "visit_cost", "_locs",
        F.col("_loc.loc_start_date").alias("at_start_date"), F.col("_loc.loc_ssn").alias("at_ssn"),
    )
    reason = F.when(F.col("_locs").isNull(), "unknown_number").when(F.col("_locs") > 1, "ambiguous_number")
    resolved = resolved.withColumn("reason", reason)
    applied = replayed.where("kind = 'change'").select("seq", (F.col("status") == "applied").alias("applied"))
    rekeys = changes_of_kind(feed, REKEY).join(applied, "seq").select(
        "seq", F.col("start_date").alias("at_start_date"), F.col("ssn").alias("at_ssn"), "new_start_date", "new_ssn", "applied"
    )
    return PlacedFeed(
        feed,
        replayed,
        admission_at(discharges, intervals, t["admission"]),
        admission_at(resolved.where("reason is null").select("seq", "at_start_date", "at_ssn", "visit_cost"), intervals, t["admission"]),
        resolved.where("reason is not null").select("seq", "reason"),
        admission_at(rekeys, intervals, t["admission"]),
    )


def apply_change_feed(t: Tables, changes: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply every change in ascending seq, each seeing the state left by smaller seqs.

    The last applied change of each kind per admission wins. Kinds other than payment, discharge and rekey are rejected.

    Returns the final admission rows with ``admission_num`` (the single number held at
    the final key, else null), the rejected changes as given with the first reason that holds, and the applied
    discharges (seq, start_date, ssn) to summarise.
    """
    feed, replayed, placed, paid, numberless, rekeys = place_changes(t, changes)
    unknown_kind = feed.filter(~F.coalesce(F.col("kind").isin(list(KNOWN_KINDS)), F.lit(False))).select(
        "seq", F.lit("unknown_kind").alias("reason")
    )
    applied_discharges = placed.filter(F.col("adm_start_date").isNotNull())
    discharge_win = applied_discharges.groupBy("adm_start_date", "adm_ssn").agg(
        F.max(F.struct("seq", "end_date")).getField("end_date").alias("_end"),
        F.lit(True).alias("_ended"),
    )
    positive = F.coalesce(F.col("visit_cost") > 0, F.lit(False))
    payment_win = paid.filter(F.col("adm_start_date").isNotNull() & positive).groupBy("adm_start_date", "adm_ssn").agg(
        F.max(F.struct("seq", "visit_cost")).getField("visit_cost").alias("_cost"),
        F.lit(True).alias("_paid"),
    )

    # final rows: every change of an admission (new end, new cost, new key) in one
    # small table keyed by its original key, joined to the admission table once
    moves = replayed.filter(F.col("kind") == F.lit("move"))
    per_key = (
        discharge_win.select(
            F.col("adm_start_date").alias("start_date"), F.col("adm_ssn").alias("ssn"),
            "_end", "_ended", F.lit(None).cast("decimal(18,2)").alias("_cost"),
            F.lit(None).cast("boolean").alias("_paid"),
            F.lit(None).cast(TS).alias("_to_start"), F.lit(None).cast("string").alias("_to_ssn"),
        )
        .unionByName(payment_win.select(
            F.col("adm_start_date").alias("start_date"), F.col("adm_ssn").alias("ssn"),
            F.lit(None).cast(TS).alias("_end"), F.lit(None).cast("boolean").alias("_ended"),
            "_cost", "_paid",
            F.lit(None).cast(TS).alias("_to_start"), F.lit(None).cast("string").alias("_to_ssn"),
        ))
        .unionByName(moves.select(
            F.col("orig_start_date").alias("start_date"), F.col("orig_ssn").alias("ssn"),
            F.lit(None).cast(TS).alias("_end"), F.lit(None).cast("boolean").alias("_ended"),
            F.lit(None).cast("decimal(18,2)").alias("_cost"), F.lit(None).cast("boolean").alias("_paid"),
            F.col("final_start_date").alias("_to_start"), F.col("final_ssn").alias("_to_ssn"),
        ))
        .groupBy(*KEY)
        .agg(
            F.max("_ended").alias("_ended"), F.max("_end").alias("_end"),
            F.max("_paid").alias("_paid"), F.max("_cost").alias("_cost"),
            F.max("_to_start").alias("_to_start"), F.max("_to_ssn").alias("_to_ssn"),
        )
    )
    updated = (
        t["admission"]
        .join(per_key, KEY, "left")
        .select(
            F.when(F.col("_paid"), F.col("_cost")).otherwise(F.col("visit_cost")).alias("visit_cost"),
            "percent_insurance",
            F.coalesce(F.col("_to_start"), F.col("start_date")).alias("start_date"),
            "future_visit_date",
            F.when(F.col("_ended"), F.col("_end")).otherwise(F.col("end_date")).alias("end_date"),
            F.when(F.col("_to_ssn").isNotNull(), F.col("_to_ssn")).otherwise(F.col("ssn")).alias("ssn"),
        )
    )
    numbers = (
        rekey_table(t["admission_number"], moves)
        .filter(F.col("admission_num").isNotNull())
        .select(*KEY, "admission_num").distinct()
        .groupBy(*KEY)
        .agg(F.count(F.lit(1)).alias("_n"), F.min("admission_num").alias("_num"))
        .select(*KEY, F.when(F.col("_n") == 1, F.col("_num")).alias("admission_num"))
    )
    final = updated.join(numbers, KEY, "left").select(*ADMISSION_COLUMNS, "admission_num")

    refused = rekeys.where("not applied")
    nowhere = F.col("adm_start_date").isNull()
    reasons = (
        unknown_kind
        .unionByName(placed.filter(nowhere).select("seq", F.lit("unknown_admission").alias("reason")))
        .unionByName(numberless)
        .unionByName(paid.filter(nowhere | ~positive).select(
            "seq", F.when(nowhere, F.lit("unknown_admission")).otherwise(F.lit("cost_not_positive")).alias("reason")
        ))
        .unionByName(refused.select(
            "seq", F.when(nowhere, F.lit("unknown_admission")).otherwise(F.lit("rekey_refused")).alias("reason")
        ))
    )
    rejected = feed.join(reasons, "seq").select(*feed.columns, "reason")
    summaries_for = applied_discharges.select(
        "seq", F.col("at_start_date").alias("start_date"), F.col("at_ssn").alias("ssn")
    )
    return final, rejected, summaries_for


# Re-keys in seq order as a recursive walk; the state is the list of occupied keys
# among the keys that re-keys touch.
REKEY_ADMISSIONS_SQL = """
WITH RECURSIVE changes AS (
  SELECT DISTINCT seq, start_date, ssn, new_start_date, new_ssn
  FROM admission_change WHERE kind = 'rekey'
),
ranked AS (
  SELECT c.*, row_number() OVER (ORDER BY seq) AS k,
    {'s': start_date, 'p': ssn} AS old_key,
    {'s': new_start_date, 'p': new_ssn} AS new_key,
    EXISTS (SELECT 1 FROM examination x WHERE x.start_date = c.start_date AND x.ssn = c.ssn)
      OR EXISTS (SELECT 1 FROM room_stay r WHERE r.admission_start_date = c.start_date
                 AND r.ssn = c.ssn) AS has_children,
    start_date IS NULL OR ssn IS NULL OR new_start_date IS NULL OR new_ssn IS NULL AS incomplete
  FROM changes c
),
occupied0 AS (
  SELECT coalesce(list(DISTINCT {'s': a.start_date, 'p': a.ssn}), []) AS occ
  FROM admission a
  WHERE EXISTS (SELECT 1 FROM ranked r WHERE (r.start_date = a.start_date AND r.ssn = a.ssn)
                OR (r.new_start_date = a.start_date AND r.new_ssn = a.ssn))
),
steps(k, occ, seq, ok, new_key) AS (
  SELECT 0, (SELECT occ FROM occupied0), NULL::BIGINT, NULL::BOOLEAN,
         NULL::STRUCT(s TIMESTAMP, p VARCHAR)
  UNION ALL
  SELECT c.k,
    CASE WHEN d.ok AND c.new_key <> c.old_key
         THEN list_append(list_filter(s.occ, lambda x: x <> c.old_key), c.new_key)
         ELSE s.occ END,
    c.seq, d.ok, c.new_key
  FROM steps s
  JOIN ranked c ON c.k = s.k + 1
  CROSS JOIN LATERAL (SELECT
    NOT c.incomplete AND list_contains(s.occ, c.old_key)
    AND (c.new_key = c.old_key OR NOT list_contains(s.occ, c.new_key))
    AND NOT c.has_children AS ok) d
)
SELECT seq,
  CASE WHEN ok THEN 'applied' ELSE 'rejected' END AS status,
  CASE WHEN ok THEN new_key.s END AS final_start_date,
  CASE WHEN ok THEN new_key.p END AS final_ssn
FROM steps WHERE k > 0
"""
