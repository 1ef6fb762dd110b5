"""Nearest events, readmissions and presence over time, on made-up rows at the exact limits."""

from __future__ import annotations

import datetime as dt

from wardflow.operators import timeline as TL
from tests.helpers import D, T, rows, table

A = T(2024, 3, 10, 12)
SECOND, HOUR, DAY = dt.timedelta(seconds=1), dt.timedelta(hours=1), dt.timedelta(days=1)


def admission(start, ssn, end=None):
    return (D(1), D(65), start, None, end, ssn)


def test_orphans_take_the_nearest_admission_within_a_day(spark):
    starts = [(A, "1"), (A, "1"), (A + 2 * DAY, "1"), (A, "2"), (A + 2 * HOUR, "2"), (A, "3")]
    numbers = [(1, A - DAY, "1"), (1, A - DAY, "1"), (2, A - DAY - SECOND, "1"), (3, A + DAY, "1"), (4, A, "1"), (5, A, "9")]
    exams = [(7, A + HOUR, "x", "2"), (7, A + HOUR + SECOND, None, "2"), (8, A + HOUR - SECOND, "y", "2"), (9, A, "z", "2")]
    stays = [(None, None, 5, A + 23 * HOUR, "3"), (A, A, 5, A + 25 * HOUR, "3"), (A, A, 6, None, "3")]
    t = {
        "admission": table(spark, "admission", [admission(*x) for x in starts]),
        "admission_number": table(spark, "admission_number", numbers),
        "examination": table(spark, "examination", exams),
        "room_stay": table(spark, "room_stay", stays),
    }
    links = TL.repair_admission_links(t)
    assert rows(links) == dict.fromkeys(
        [
            ("admission_number", A - DAY, "1", 2, "repaired", A),
            ("admission_number", A - DAY - SECOND, "1", 1, "not_found", None),
            ("admission_number", A + DAY, "1", 1, "ambiguous", None),
            ("admission_number", A, "9", 1, "not_found", None),
            ("examination", A + HOUR, "2", 1, "ambiguous", None),
            ("examination", A + HOUR + SECOND, "2", 1, "repaired", A + 2 * HOUR),
            ("examination", A + HOUR - SECOND, "2", 1, "repaired", A),
            ("room_stay", A + 23 * HOUR, "3", 1, "repaired", A),
            ("room_stay", A + 25 * HOUR, "3", 1, "not_found", None),
        ],
        1,
    )
    repaired = TL.with_repaired_links(t, links)
    assert rows(repaired["admission_number"])[(1, A, "1")] == 2
    assert sorted(r.admission_num for r in repaired["admission_number"].collect()) == [1, 1, 2, 3, 4, 5]
    assert rows(repaired["room_stay"]) == {(None, None, 5, A, "3"): 1, (A, A, 5, A + 25 * HOUR, "3"): 1, (A, A, 6, None, "3"): 1}


def test_readmission_is_the_first_start_at_or_after_the_end(spark):
    given = [
        admission(A, "1", A + DAY), admission(A, "1", None), admission(A + 31 * DAY, "1", A + 31 * DAY),
        admission(A, "2", A + DAY), admission(A + 31 * DAY + SECOND, "2"),
        admission(A, "3", A + 3 * DAY), admission(A + 2 * DAY, "3", A + 3 * DAY), admission(A + 3 * DAY, "3", A),
        admission(A, "4", None), admission(A + HOUR, "4", A + HOUR), admission(A + 5 * HOUR, "4", A + 4 * HOUR),
    ]
    assert rows(TL.readmissions(table(spark, "admission", given * 2))) == dict.fromkeys(
        [
            ("1", A, A + DAY, A + 31 * DAY, 30),
            ("3", A, A + 3 * DAY, A + 3 * DAY, 0),
            ("3", A + 2 * DAY, A + 3 * DAY, A + 3 * DAY, 0),
            ("4", A + HOUR, A + HOUR, A + 5 * HOUR, 0),
        ],
        1,
    )


def test_census_counts_midnights(spark):
    day = lambda n, hours=0: T(2024, 3, n, hours)
    stays = [
        (day(1, 8), day(3), 1, day(1), "1"), (day(2), day(4, 1), 2, day(1), "1"), (day(2, 1), day(3, 1), 1, day(1), "2"),
        (day(7), day(7, 5), 9, day(1), "3"), (day(9), day(8), 1, day(1), "4"), (None, day(20), 1, day(1), "5"),
        (day(5, 1), day(5, 2), 1, day(1), "6"),
    ]
    t = {
        "room_stay": table(spark, "room_stay", stays * 2),
        "room_service": table(spark, "room_service", [(2, "ICU"), (2, "ICU"), (9, "icu")]),
    }
    found = {r.day.day: tuple(r)[1:] for r in TL.daily_census(t).collect()}
    assert found == {1: (0, 0, 0), 2: (1, 1, 2), 3: (2, 1, 2), 4: (1, 1, 1), 5: (0, 0, 0), 6: (0, 0, 0), 7: (1, 0, 1)}
    assert TL.daily_census(t | {"room_stay": t["room_stay"].limit(0)}).count() == 0


def test_room_usage_counts_overlaps_once(spark):
    at = lambda hours, month=3: T(2024, month, 10, hours)
    stays = [
        (at(1), at(3), 1, A, "1"), (at(2), at(4), 1, A, "1"), (at(3), at(5), 1, A, "2"), (at(5), at(6), 1, A, "3"),
        (at(8), at(9, 5), 1, A, "4"), (at(1, 4), at(2, 4), 1, A, "5"), (at(1), at(2), 3, A, "1"), (at(2), at(1), 2, A, "1"),
    ]
    t = {"room": table(spark, "room", [(1, 1), (1, 0), (2, None)]), "room_stay": table(spark, "room_stay", stays * 2)}
    used = 5 * 3600 + int((at(9, 5) - at(8)).total_seconds())
    assert rows(TL.room_usage(t)) == {(1, 5, used, 2, at(3)): 1, (2, 0, 0, 0, None): 1}
