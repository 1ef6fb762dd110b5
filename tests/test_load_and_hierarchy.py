"""The full validated load, and management chains on small made-up hierarchies."""

from pyspark.sql import functions as F

from wardflow.operators import hierarchy as H
from wardflow.plans.load_all import validate_and_load_all
from wardflow.schemas import STORED_TABLES
from wardflow.sources.tables import load_tables
from wardflow.schemas import SCHEMAS
from tests.helpers import D, table


def test_load_all_outcomes_add_up(spark, data_root, scratch_dir):
    folder = f"{data_root}/sf0.001"
    t = load_tables(spark, folder, STORED_TABLES)
    summary = validate_and_load_all(spark, folder, run=f"{scratch_dir}/run")
    counts = {}
    for r in summary.collect():
        counts[r.table_name] = counts.get(r.table_name, 0) + r.row_count
    for name in STORED_TABLES:
        assert counts[name] == t[name].count(), name
    quarantine = spark.read.parquet(f"{scratch_dir}/run/quarantine")
    rejected = sum(r.row_count for r in summary.collect() if r.status == "rejected")
    assert quarantine.count() == rejected


def _emp(eid, manager):
    return (None, "F", "L", D("1.00"), eid, None, None, None, None, manager, "Regular")


def test_chains_cycles_and_unknown_managers(spark):
    emp = table(spark, "employee", [
        _emp(1, None), _emp(2, 1), _emp(3, 2), _emp(4, 3), _emp(5, 4),   # depth 4 under 1
        _emp(6, 7), _emp(7, 6), _emp(8, 6),                               # two-step cycle and a tail
        _emp(9, 9),                                                       # self-manager
        _emp(10, 99), _emp(11, 10),                                       # manager on no row
        _emp(12, None), _emp(12, 1),                                      # smallest manager counts
    ])
    chains = {r.employee_id: (r.top_id, r.depth, r.ends_at_unknown, r.in_cycle)
              for r in H.reporting_chains({"employee": emp}).collect()}
    assert chains == {
        1: (1, 0, False, False), 2: (1, 1, False, False), 3: (1, 2, False, False),
        4: (1, 3, False, False), 5: (1, 4, False, False),
        6: (None, None, False, True), 7: (None, None, False, True), 8: (None, None, False, True),
        9: (None, None, False, True),
        10: (10, 0, True, False), 11: (10, 1, True, False),
        12: (1, 1, False, False),
    }
    counts = {r.employee_id: (r.direct_reports, r.all_reports)
              for r in H.transitive_report_counts({"employee": emp}).collect()}
    assert counts[1] == (2, 5)
    assert counts[6] == (2, 2)       # 7 and 8 directly; 7 loops back, 8 reaches 6
    assert counts[7] == (1, 2)       # 6 directly, 8 through 6
    assert counts[9] == (0, 0)       # a self-manager is not its own report
    assert counts[10] == (1, 1)


def _walk_counts(managers: dict[int, int | None]) -> dict[int, int]:
    """Reports at any depth by following every chain one step at a time."""
    counts = {e: 0 for e in managers}
    for start in managers:
        seen = {start}
        cur = managers[start]
        while cur is not None and cur in managers and cur not in seen:
            counts[cur] += 1
            seen.add(cur)
            cur = managers[cur]
    return counts


def test_report_counts_match_a_plain_walk(spark):
    managers = {1: None}
    managers.update({i: i - 1 for i in range(2, 32)})          # a chain 30 deep
    managers.update({40: 41, 41: 42, 42: 40})                  # a three-member cycle
    managers.update({43: 40, 44: 43, 45: 44, 46: 41})          # tails into it, 3 deep
    managers.update({50: 50, 51: 50, 52: 77})                  # self-manager, unknown manager
    emp = table(spark, "employee", [_emp(e, m) for e, m in managers.items()])
    got = {r.employee_id: r.all_reports for r in H.transitive_report_counts({"employee": emp}).collect()}
    assert got == _walk_counts(managers)


def test_long_chains_take_few_rounds(spark, monkeypatch):
    """A chain of 3,000 made-up employees: both the counts and the cascade double their reach each round."""
    from pyspark.sql.classic.dataframe import DataFrame as Frame

    from wardflow.operators.changes import descendants

    calls = []
    checkpoint = Frame.checkpoint
    monkeypatch.setattr(Frame, "checkpoint", lambda self, eager=True: calls.append(1) or checkpoint(self, eager))
    chain = spark.createDataFrame([(i, i - 1 if i else None) for i in range(3000)], "employee_id long, manager_id long")
    counts = {r.employee_id: r.all_reports for r in H.transitive_report_counts({"employee": chain}).collect()}
    assert counts == {i: 2999 - i for i in range(3000)}
    assert len(calls) < 80
    calls.clear()
    gone = descendants(chain, spark.createDataFrame([(1000,)], "employee_id long"))
    assert sorted(r.employee_id for r in gone.collect()) == list(range(1000, 3000))
    assert len(calls) < 30


def test_cascade_follows_several_managers_cycles_and_ids_without_rows(spark):
    from wardflow.operators.changes import cascade_delete_employees, descendants

    links = [(2, 10), (3, 2), (4, 3), (4, 8), (5, 4), (6, 7), (7, 6), (8, None), (9, 8), (11, 5), (11, 12), (12, 11), (13, 12), (14, 99)]
    rows_ = spark.createDataFrame(links, "employee_id long, manager_id long")
    gone = descendants(rows_, spark.createDataFrame([(10,)], "employee_id long"))
    assert sorted(r.employee_id for r in gone.collect()) == [2, 3, 4, 5, 10, 11, 12, 13]
    doctors = spark.createDataFrame([(10, "x", None, None), (8, "x", None, None)], SCHEMAS["doctor"])
    t = {"employee": spark.createDataFrame([], SCHEMAS["employee"]), "doctor": doctors}
    remaining, _ = cascade_delete_employees(t, root=10)
    assert [r.employee_id for r in remaining["doctor"].collect()] == [8]
