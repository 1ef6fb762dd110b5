"""Exposure through shared rooms against a moment-by-moment walk, on made-up stays."""

from __future__ import annotations

import datetime as dt
import random

from wardflow.operators.exposure import trace_exposure
from tests.helpers import T, table

START = T(2024, 1, 1)


def hour(n):
    return START + dt.timedelta(hours=n)


def walk(stays, hours):
    """Carriers found one hour after another; within an hour, until nothing changes."""
    stays = {s for s in stays if s[0] and s[1] and s[1] > s[0]}
    per = {}
    for s in stays:
        per.setdefault(s[4], []).append(s[0])
    source = min(per, key=lambda p: (-len(per[p]), p))
    begin = min(per[source])
    found = {source: (begin, [])}
    for n in range(hours + 1):
        now = hour(n)
        if not begin <= now <= begin + dt.timedelta(days=365):
            continue
        present = {(s[2], s[4]) for s in stays if s[0] <= now < s[1]}
        new = set()
        while True:
            infected = {room for room, p in present if p in found or p in new}
            more = {p for room, p in present if room in infected and p not in found} - new
            if not more:
                break
            new |= more
        for p in new:
            mine = {room for room, q in present if q == p}
            found[p] = (now, sorted({room for room, q in present if room in mine and q != p}))
    return found


def test_exposure_matches_a_walk_through_time(spark):
    for seed, rooms, length in ((1, 6, 400), (2, 3, 900), (3, 12, 200)):
        rnd = random.Random(seed)
        stays = []
        for _ in range(120):
            begin = rnd.randrange(length)
            stays.append((hour(begin), hour(begin + rnd.randint(-1, 12)), rnd.randint(1, rooms), START, f"p{rnd.randint(1, 40)}"))
        stays += [stays[0], (None, hour(5), 1, START, "p1"), (hour(5), None, 1, START, "p2")]
        found = {r.ssn: (r.exposed_at, r.rooms) for r in trace_exposure(table(spark, "room_stay", stays)).collect()}
        assert found == walk(stays, length + 12)


def test_exposure_ends_after_a_year_and_needs_an_overlap(spark):
    year = 365 * 24
    stays = [
        (hour(0), hour(1), 1, START, "a"), (hour(year - 1), hour(year + 9), 2, START, "a"), (hour(1), hour(2), 1, START, "b"),
        (hour(year), hour(year + 2), 2, START, "c"), (hour(year + 1), hour(year + 2), 2, START, "d"),
    ]
    found = {r.ssn: (r.exposed_at, r.rooms) for r in trace_exposure(table(spark, "room_stay", stays)).collect()}
    assert found == {"a": (hour(0), []), "c": (hour(year), [2])}
    assert trace_exposure(table(spark, "room_stay", [])).count() == 0
