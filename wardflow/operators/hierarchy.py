"""The management hierarchy: chains to the top, and direct and transitive report counts.

An id's manager is the smallest non-null manager_id among its rows. Levels are free
text, so depth is not bounded and cycles (self-managers, two-step loops) occur.

Chains use pointer jumping: every unresolved id jumps to its pointer's pointer each
round, so a chain of length L resolves in about log2(L) rounds, each one join and
one checkpoint. Ids whose chain loops never resolve and are reported as cycles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.session import ensure_checkpoint_dir

Tables = dict[str, DataFrame]


def managers(employee: DataFrame) -> DataFrame:
    """One row per distinct employee id with its manager (smallest non-null manager_id)."""
    return (
        employee.filter(F.col("employee_id").isNotNull())
        .groupBy("employee_id")
        .agg(F.min("manager_id").alias("manager_id"))
    )


def reporting_chains(t: Tables) -> DataFrame:
    """Per employee: top of its chain, steps to it, whether it ends at an unknown id or loops.

    State per id: ``nxt`` (the id reached so far), ``dist`` (steps to it) and, once
    resolved, ``top``, ``depth`` and ``unknown``. An id with no manager is its own top;
    an id whose manager has no row stops there with ``ends_at_unknown``.
    """
    spark = t["employee"].sparkSession
    ensure_checkpoint_dir(spark)
    mgr = managers(t["employee"]).checkpoint(eager=True)
    known = mgr.select(F.col("employee_id").alias("manager_id"), F.lit(True).alias("_known"))
    start = mgr.join(known, "manager_id", "left")
    done_now = F.col("manager_id").isNull() | F.col("_known").isNull()
    state = start.select(
        "employee_id",
        F.when(done_now, F.lit(None).cast("bigint")).otherwise(F.col("manager_id")).alias("nxt"),
        F.when(done_now, F.lit(0)).otherwise(F.lit(1)).cast("bigint").alias("dist"),
        F.when(done_now, F.col("employee_id")).alias("top"),
        F.when(done_now, F.lit(0)).cast("bigint").alias("depth"),
        F.when(done_now, F.col("manager_id").isNotNull()).alias("unknown"),
    ).checkpoint(eager=True)
    while True:
        ahead = state.select(
            F.col("employee_id").alias("nxt"),
            F.col("nxt").alias("a_nxt"),
            F.col("dist").alias("a_dist"),
            F.col("top").alias("a_top"),
            F.col("depth").alias("a_depth"),
            F.col("unknown").alias("a_unknown"),
        )
        pending = F.col("top").isNull()
        resolves = pending & F.col("a_top").isNotNull()
        stepped = state.join(ahead, "nxt", "left").select(
            "employee_id",
            F.when(pending & ~resolves, F.col("a_nxt")).alias("nxt"),
            F.when(pending & ~resolves, F.col("dist") + F.col("a_dist"))
            .otherwise(F.col("dist"))
            .alias("dist"),
            F.when(resolves, F.col("a_top")).otherwise(F.col("top")).alias("top"),
            F.when(resolves, F.col("dist") + F.col("a_depth")).otherwise(F.col("depth")).alias("depth"),
            F.when(resolves, F.col("a_unknown")).otherwise(F.col("unknown")).alias("unknown"),
            resolves.alias("_resolved_now"),
        ).checkpoint(eager=True)
        if stepped.filter(F.col("_resolved_now")).isEmpty():
            state = stepped.drop("_resolved_now")
            break
        state = stepped.drop("_resolved_now")
    in_cycle = F.col("top").isNull()
    return state.select(
        "employee_id",
        F.col("top").alias("top_id"),
        F.col("depth"),
        F.when(in_cycle, F.lit(False)).otherwise(F.col("unknown")).alias("ends_at_unknown"),
        in_cycle.alias("in_cycle"),
    )


def cycle_members(mgr: DataFrame, looping: DataFrame) -> DataFrame:
    """Members of manager cycles with a canonical cycle id (the smallest id on the cycle).

    ``looping`` holds the ids whose chain loops; each has a known manager in the same
    set. Pointer doubling keeps, per id, the id 2^k steps ahead and the smallest id
    within those steps; once 2^k reaches the number of looping ids, every pointer sits
    on a cycle, and the ids pointed at are exactly the cycle members.
    """
    spark = mgr.sparkSession
    n = looping.count()
    state = (
        looping.join(mgr, "employee_id")
        .select("employee_id", F.col("manager_id").alias("ahead"), F.col("employee_id").alias("low"))
        .checkpoint(eager=True)
    )
    reach = 1
    while reach < n:
        nxt = state.select(
            F.col("employee_id").alias("ahead"),
            F.col("ahead").alias("_ahead2"),
            F.col("low").alias("_low2"),
        )
        state = (
            state.join(nxt, "ahead")
            .select(
                "employee_id",
                F.col("_ahead2").alias("ahead"),
                F.least(F.col("low"), F.col("_low2")).alias("low"),
            )
            .checkpoint(eager=True)
        )
        reach *= 2
    members = state.select(F.col("ahead").alias("employee_id")).distinct()
    if n == 0:
        return spark.createDataFrame([], "employee_id bigint, cycle_id bigint")
    return members.join(state, "employee_id").select("employee_id", F.col("low").alias("cycle_id"))


def reports_below(forest: DataFrame) -> DataFrame:
    """How many ids lie below each id of a forest (employee_id, manager_id); ids without any are left out.

    After k rounds an id knows how many ids lie fewer than 2^k levels below it, itself included, and which id is 2^k levels
    above. The next round adds its count to the one of that id. So rounds grow with log2 of the depth, and ids whose
    pointer has passed the top drop out of the work.
    """
    sizes = forest.select("employee_id", F.lit(1).cast("bigint").alias("size")).checkpoint(eager=True)
    above = forest.where("manager_id is not null").withColumnRenamed("manager_id", "up").checkpoint(eager=True)
    while not above.isEmpty():
        gained = above.join(sizes, "employee_id").groupBy(F.col("up").alias("employee_id")).agg(F.sum("size").alias("gained"))
        sizes = (
            sizes.join(gained, "employee_id", "full")
            .select("employee_id", (F.coalesce("size", F.lit(0)) + F.coalesce("gained", F.lit(0))).alias("size"))
            .checkpoint(eager=True)
        )
        further = above.select(F.col("employee_id").alias("up"), F.col("up").alias("further"))
        above = above.join(further, "up").select("employee_id", F.col("further").alias("up")).checkpoint(eager=True)
    return sizes.select("employee_id", (F.col("size") - 1).alias("size")).where("size > 0")


def transitive_report_counts(t: Tables) -> DataFrame:
    """Per employee id: distinct direct reports and distinct reports at any depth.

    No (report, manager) pairs are formed. Cutting the out-edge of every cycle member
    leaves a forest; each id's count of reports is its subtree size there, found by
    ``reports_below`` in about log2(depth) rounds. Every id whose chain
    enters a cycle reaches all of its members, so a member's count is the size of its
    cycle's whole component minus one.
    """
    spark = t["employee"].sparkSession
    ensure_checkpoint_dir(spark)
    mgr = managers(t["employee"]).checkpoint(eager=True)
    chains = reporting_chains(t)
    looping = chains.filter(F.col("in_cycle")).select("employee_id")
    members = cycle_members(mgr, looping).checkpoint(eager=True)
    cut = (
        mgr.join(members.withColumn("_member", F.lit(True)), "employee_id", "left")
        .select(
            "employee_id",
            F.when(F.col("_member").isNull(), F.col("manager_id")).alias("manager_id"),
        )
        .checkpoint(eager=True)
    )
    sizes = reports_below(cut)
    subtree = mgr.select("employee_id").join(sizes, "employee_id", "left").select(
        "employee_id", F.coalesce(F.col("size"), F.lit(0)).cast("bigint").alias("size")
    )
    components = (
        members.join(subtree, "employee_id")
        .groupBy("cycle_id")
        .agg(F.sum(F.lit(1) + F.col("size")).alias("_component"))
    )
    member_counts = members.join(components, "cycle_id").select(
        "employee_id", (F.col("_component") - 1).cast("bigint").alias("_member_reports")
    )
    direct = (
        mgr.filter(F.col("manager_id").isNotNull() & (F.col("manager_id") != F.col("employee_id")))
        .groupBy(F.col("manager_id").alias("employee_id"))
        .agg(F.count(F.lit(1)).alias("direct_reports"))
    )
    return (
        subtree.join(member_counts, "employee_id", "left")
        .join(direct, "employee_id", "left")
        .select(
            "employee_id",
            F.coalesce("direct_reports", F.lit(0)).cast("bigint").alias("direct_reports"),
            F.coalesce("_member_reports", "size").cast("bigint").alias("all_reports"),
        )
    )


REPORTING_CHAINS_SQL = """
WITH RECURSIVE m AS (
  SELECT employee_id, min(manager_id) AS manager_id FROM employee
  WHERE employee_id IS NOT NULL GROUP BY employee_id
), walk(origin, cur, steps, path, stop) AS (
  SELECT employee_id, employee_id, 0, [employee_id], NULL::VARCHAR FROM m
  UNION ALL
  SELECT w.origin,
         mm.manager_id,
         w.steps + 1,
         list_append(w.path, mm.manager_id),
         CASE WHEN list_contains(w.path, mm.manager_id) THEN 'cycle'
              WHEN mm.manager_id NOT IN (SELECT employee_id FROM m) THEN 'unknown' END
  FROM walk w JOIN m mm ON mm.employee_id = w.cur
  WHERE w.stop IS NULL AND mm.manager_id IS NOT NULL
), last AS (
  SELECT origin, arg_max(cur, steps) AS cur, max(steps) AS steps, arg_max(stop, steps) AS stop
  FROM walk GROUP BY origin
)
SELECT origin AS employee_id,
  CASE WHEN stop = 'cycle' THEN NULL
       WHEN stop = 'unknown' THEN (SELECT w.cur FROM walk w WHERE w.origin = l.origin AND w.steps = l.steps - 1)
       ELSE cur END AS top_id,
  CASE WHEN stop = 'cycle' THEN NULL WHEN stop = 'unknown' THEN steps - 1 ELSE steps END AS depth,
  coalesce(stop = 'unknown', false) AS ends_at_unknown,
  coalesce(stop = 'cycle', false) AS in_cycle
FROM last l
"""

TRANSITIVE_REPORT_COUNTS_SQL = """
WITH RECURSIVE m AS (
  SELECT employee_id, min(manager_id) AS manager_id FROM employee
  WHERE employee_id IS NOT NULL GROUP BY employee_id
), up(report, boss) AS (
  SELECT employee_id, manager_id FROM m WHERE manager_id IS NOT NULL AND manager_id <> employee_id
  UNION
  SELECT u.report, mm.manager_id FROM up u JOIN m mm ON mm.employee_id = u.boss
  WHERE mm.manager_id IS NOT NULL AND mm.manager_id <> u.report
)
SELECT m.employee_id,
  (SELECT count(*) FROM m r WHERE r.manager_id = m.employee_id AND r.employee_id <> m.employee_id)
    AS direct_reports,
  (SELECT count(DISTINCT report) FROM up WHERE up.boss = m.employee_id) AS all_reports
FROM m
"""
