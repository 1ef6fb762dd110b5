"""Gapless numbering, and change application checked against one-at-a-time replays."""

import collections
import random

from pyspark.sql import functions as F

from wardflow.operators import changes as C
from wardflow.operators.history import admission_history
from wardflow.operators.numbering import number_rows
from tests.helpers import D, T, rows, table


def test_numbering_is_gapless_and_independent_of_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"))
    for parts in (1, 3, 17):
        out = number_rows(df.repartition(parts), ["k"], first=101, name="n").collect()
        assert sorted((r.k, r.n) for r in out) == [(k, k + 101) for k in range(5000)]


def _feed(seq, kind, num=None, start=None, ssn=None, cost=None, end=None, new_start=None, new_ssn=None):
    return (seq, T(2024, 1, 1), kind, num, start, ssn, cost, end, new_start, new_ssn)


def _simulate(adm, num, children, feed):
    """Apply the feed one change at a time, in seq order, on plain Python state."""
    loc = {k: k for k in {(r[2], r[5]) for r in adm} | {(r[1], r[2]) for r in num}}
    agroups = {(r[2], r[5]) for r in adm}
    at = lambda k: [g for g, l in loc.items() if l == k and g in agroups]
    holders = collections.defaultdict(set)
    for n, s, p in num:
        if n is not None:
            holders[n].add((s, p))
    cost, end = {}, {}
    for ch in sorted({c[0]: c for c in feed}.values()):
        seq, _, kind, n, s, p, c, e, ns, np_ = ch
        if kind == "payment" and n in holders:
            locs = {loc[g] for g in holders[n]}
            if len(locs) == 1 and c is not None and c > 0:
                for g in at(next(iter(locs))):
                    cost[g] = c
        elif kind == "discharge":
            for g in at((s, p)):
                end[g] = e
        elif kind == "rekey":
            o, new = (s, p), (ns, np_)
            if None in o or None in new or not at(o) or (new != o and at(new)) or o in children:
                continue
            for g in [g for g, l in loc.items() if l == o]:
                loc[g] = new
    out = collections.Counter()
    for r in adm:
        g = (r[2], r[5])
        out[(cost.get(g, r[0]), loc[g][0], end.get(g, r[4]), loc[g][1])] += 1
    return out


def test_change_feed_matches_one_at_a_time_replay(spark):
    rnd = random.Random(7)
    days = [T(2020, 1, d) for d in range(1, 7)]
    people = ["A", "B", "C"]
    keys = [(d, p) for d in days for p in people]
    adm = [(D("10.00"), D("65.00"), d, None, None, p) for d, p in rnd.sample(keys, 8)]
    adm.append(adm[0])  # a repeated admission row
    num = [(i + 1, d, p) for i, (_, _, d, _, _, p) in enumerate(adm[:6])] + [(3, days[5], "C")]
    children = {(adm[1][2], adm[1][5])}
    exams = [(1, adm[1][2], "note", adm[1][5])]
    feed = []
    for seq in rnd.sample(range(1, 400), 120):
        kind = rnd.choice(["payment", "discharge", "rekey", "rekey", "cancel"])
        d, p = rnd.choice(keys)
        if kind == "payment":
            feed.append(_feed(seq, kind, num=rnd.randint(1, 8), cost=D(rnd.choice(["-1.00", "5.00", "7.50"]))))
        elif kind == "discharge":
            feed.append(_feed(seq, kind, start=d, ssn=p, end=rnd.choice([None, T(2021, 1, 1)])))
        else:
            nd, np_ = rnd.choice(keys)
            feed.append(_feed(seq, kind, start=d, ssn=p, new_start=nd, new_ssn=np_))
    feed.append(feed[0])  # a replayed copy of one seq
    t = {
        "admission": table(spark, "admission", adm),
        "admission_number": table(spark, "admission_number", num),
        "examination": table(spark, "examination", exams),
        "room_stay": table(spark, "room_stay", []),
    }
    changes = table(spark, "admission_change", feed)
    final, rejected, _ = C.apply_change_feed(t, changes)
    got = rows(final, "visit_cost", "start_date", "end_date", "ssn")
    assert got == _simulate(adm, num, children, feed)

    versions = sorted(map(tuple, admission_history(t, changes).collect()), key=lambda r: r[:3])
    stored = {(r[2], r[5]) for r in adm}
    assert {r[:2] for r in versions if r[2:6:3] == (0, None)} == stored
    assert sorted([r[3] for r in versions if r[3]] + [r.seq for r in rejected.collect()]) == sorted({c[0] for c in feed})
    for upto in (50, 150, 250, 400):  # the version in force after any change is what a feed cut off there leaves
        state = {r[:2]: (r[8], r[6], r[9], r[7]) for r in versions if (r[3] or 0) <= upto < (r[4] or 500)}
        assert len(state) == len(stored)
        once = [r for i, r in enumerate(adm) if r not in adm[:i]]
        assert collections.Counter(state.values()) == _simulate(once, num, children, [c for c in feed if c[0] <= upto])


def test_large_groups_of_rekeys_are_replayed_in_turns(spark):
    rnd = random.Random(3)
    keys = [(T(2020, 1, d), p) for d in range(1, 8) for p in "AB"]
    feed = [
        _feed(seq, "rekey", start=a[0], ssn=a[1], new_start=b[0], new_ssn=b[1])
        for seq in rnd.sample(range(-200, 200), 60) for a, b in [rnd.choices(keys, k=2)]
    ]
    t = {
        "admission": table(spark, "admission", [(D(1), D(65), d, None, None, p) for d, p in keys[::2]]),
        "admission_number": table(spark, "admission_number", [(i, d, p) for i, (d, p) in enumerate(keys[::3])]),
        "examination": table(spark, "examination", [(1, *keys[4][:1], "note", keys[4][1])]),
        "room_stay": table(spark, "room_stay", []),
    }
    changes = table(spark, "admission_change", feed)
    assert len(list(C.rekey_turns(changes, at_once=25))) == 4
    assert rows(C.replay_rekeys(t, changes, at_once=25)) == rows(C.replay_rekeys(t, changes))


def test_cascade_from_patient_reaches_grandchildren(spark):
    t = {
        "patient": table(spark, "patient", [("A", "a", "x", None, None, None, None),
                                            ("B", "b", "y", None, None, None, None)]),
        "admission": table(spark, "admission", [(D("1.00"), D("65.00"), T(2020, 1, 1), None, None, "A"),
                                                (D("1.00"), D("65.00"), T(2020, 1, 1), None, None, "B")]),
        "admission_number": table(spark, "admission_number", [(1, T(2020, 1, 1), "A"), (2, T(2020, 1, 1), "B")]),
        "examination": table(spark, "examination", [(5, T(2020, 1, 1), None, "A"), (5, T(2020, 1, 1), "x", "B")]),
        "room_stay": table(spark, "room_stay", [(T(2020, 1, 1), T(2020, 1, 2), 3, T(2020, 1, 1), "A")]),
    }
    keys = spark.createDataFrame([("A",)], "ssn string")
    remaining, summary = C.cascade_delete(t, "patient", keys)
    assert {r.table_name: r.rows_deleted for r in summary.collect()} == {
        "patient": 1, "admission": 1, "admission_number": 1, "examination": 1, "room_stay": 1}
    assert rows(remaining["examination"], "ssn") == {("B",): 1}


def test_long_key_chain_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "src long, dst long")
    labels = {r.node: r.label for r in C.key_components(edges).collect()}
    assert {labels[i] for i in range(41)} == {0}
    assert labels[100] == labels[101] == 100


def test_refused_changes_are_kept_with_their_first_reason(spark):
    a, b, c, gone = (T(2020, 1, day) for day in (1, 2, 3, 4))
    t = {
        "admission": table(spark, "admission", [
            (D("10.00"), D("65.00"), day, None, None, ssn) for day, ssn in ((a, "A"), (b, "B"), (c, "C"))
        ]),
        "admission_number": table(spark, "admission_number", [
            (1, a, "A"), (2, b, "B"), (2, c, "C"), (3, gone, "A"),
        ]),
        "examination": table(spark, "examination", [(1, b, "note", "B")]),
        "room_stay": table(spark, "room_stay", []),
    }
    feed = [
        _feed(1, "cancel"),
        _feed(2, "payment", num=9, cost=D("5.00")),
        _feed(3, "payment", cost=D("5.00")),
        _feed(4, "payment", num=2, cost=D("-5.00")),
        _feed(5, "payment", num=3, cost=D("-5.00")),
        _feed(6, "payment", num=1, cost=D("0.00")),
        _feed(7, "payment", num=1),
        _feed(8, "payment", num=1, cost=D("5.00")),
        _feed(9, "discharge", start=gone, ssn="A"),
        _feed(10, "discharge", start=a, ssn="A"),
        _feed(11, "rekey", start=gone, ssn="A", new_start=gone, new_ssn="B"),
        _feed(12, "rekey", start=b, ssn="B", new_start=gone, new_ssn="B"),  # has an examination
        _feed(13, "rekey", start=a, ssn="A", new_start=gone, new_ssn="C"),
        _feed(14, "discharge", start=a, ssn="A"),  # moved away by the change before
    ]
    refused = C.apply_change_feed(t, table(spark, "admission_change", [*feed, feed[0]]))[1]
    reasons = {
        1: "unknown_kind", 2: "unknown_number", 3: "unknown_number", 4: "ambiguous_number",
        5: "unknown_admission", 6: "cost_not_positive", 7: "cost_not_positive", 9: "unknown_admission",
        11: "unknown_admission", 12: "rekey_refused", 14: "unknown_admission",
    }
    assert rows(refused) == collections.Counter((*x, reasons[x[0]]) for x in feed if x[0] in reasons)


def test_each_applied_discharge_has_one_summary(spark):
    """A re-keyed admission, replayed rows, a reopening and a repeated patient, all made up."""
    from wardflow.operators.reports import applied_discharge_summaries

    old, new, seen = T(2020, 1, 1), T(2020, 2, 1), T(2020, 3, 1)
    feed = [
        _feed(1, "discharge", start=old, ssn="A"), _feed(2, "rekey", start=old, ssn="A", new_start=new, new_ssn="A"),
        _feed(3, "discharge", start=old, ssn="A"), _feed(4, "discharge", start=new, ssn="A", end=old),
        _feed(5, "discharge", start=seen, ssn="B", end=seen), _feed(6, "discharge", start=seen, ssn="B"),
        _feed(7, "discharge", start=T(2021, 1, 1), ssn="B"),
    ]
    t = {
        "admission": table(spark, "admission", [(D("1.00"), D("65.00"), s, None, None, p) for s, p in ((old, "A"), (seen, "B"))]),
        "admission_number": table(spark, "admission_number", []),
        "examination": table(spark, "examination", [(1, seen, "fine", "B"), (9, seen, "lost", "B"), (1, new, "later", "A")]),
        "room_stay": table(spark, "room_stay", []),
        "patient": table(spark, "patient", [("B", "Bo", "Y", None, "Troy", None, None), ("B", "Bo", None, "Elm", None, None, None),
                                            ("A", "Al", "X", None, None, None, None)]),
        "employee": table(spark, "employee", [(None, "Dee", "Doc", None, 1, None, None, None, None, None, "Regular")]),
    }
    _, rejected, applied = C.apply_change_feed(t, table(spark, "admission_change", feed * 2))
    found = {r.seq: (r.ssn, r.start_date, r.patient_name, r.address, [tuple(x) for x in r.notes])
             for r in applied_discharge_summaries(t, applied).collect()}
    bo = ("B", seen, "Bo ", "Elm, , ", [("Dee Doc", "fine")])
    assert found == {4: ("A", new, "Al X", ", , ", [("Dee Doc", "later")]), 5: bo, 6: bo}
    assert sorted(r.seq for r in rejected.collect()) == [3, 7]
