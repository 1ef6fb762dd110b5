"""Questions about when things happened: nearest events, readmissions, and who was where on a day or at a moment.

Events of one patient or room are never paired with each other. Matching looks at neighbours in sorted order, within
stretches of time, so that a patient with very many admissions is spread over many tasks. Counting who is present
merges each one's overlapping stays, turns them into arrivals and departures, and adds those up over time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.columns import micros
from wardflow.operators.analytics import ICU, rooms_with_service
from wardflow.schemas import TS

Tables = dict[str, DataFrame]

KEY = ["start_date", "ssn"]
DAY = 86_400_000_000
#: Child tables of an admission, and their column that holds its start.
CHILDREN = {"admission_number": "start_date", "examination": "start_date", "room_stay": "admission_start_date"}


# ---------------------------------------------------------------- nearest events


def neighbours_in_time(probes: DataFrame, events: DataFrame, within: dt.timedelta, strict: Column | None = None) -> DataFrame:
    """Each probe's latest earlier and earliest later event of the same ssn, if they are at most ``within`` away.

    Both tables have ssn and ``at``; the probes' other columns pass through. Adds ``before`` and ``after``, null where
    there is none. An event at the very time of a probe counts as after it, or as before it where ``strict`` holds.

    Time is cut into stretches of at least ``within``, so a neighbour lies in the probe's own stretch or the next one. Inside
    a stretch the events are read off in sorted order; from the next ones only the first or last event is needed.
    """
    days = -(-within // dt.timedelta(days=1))
    stretch = F.floor(F.unix_date(F.to_date("at")) / days).alias("stretch")
    events = events.select("ssn", "at", stretch)
    payload = [x for x in probes.columns if x not in ("ssn", "at")]
    # At one time: probes, then events, then strict probes. Seen from the end of time, the last event before a probe is its next.
    place = F.when(strict, 2).otherwise(0) if strict is not None else F.lit(0)
    probe = probes.select("ssn", "at", stretch, F.struct(F.lit(True).alias("given"), *payload).alias("probe"), place.alias("place"))
    both = probe.unionByName(events.withColumn("place", F.lit(1)), allowMissingColumns=True)
    event = F.when(F.col("probe").isNull(), F.col("at"))
    inside = Window.partitionBy("ssn", "stretch")
    so_far = (Window.unboundedPreceding, Window.currentRow)
    later = F.last(event, ignorenulls=True).over(inside.orderBy(F.desc("at"), F.desc("place")).rowsBetween(*so_far))
    earlier = F.last(event, ignorenulls=True).over(inside.orderBy("at", "place").rowsBetween(*so_far))
    found = both.select("ssn", "at", "stretch", "probe", later.alias("after"), earlier.alias("before")).where("probe is not null")

    edges = events.groupBy("ssn", "stretch").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    following = edges.select("ssn", (F.col("stretch") - 1).alias("stretch"), "first")
    preceding = edges.select("ssn", (F.col("stretch") + 1).alias("stretch"), "last")
    found = found.join(following, ["ssn", "stretch"], "left").join(preceding, ["ssn", "stretch"], "left")
    after, before = F.coalesce("after", "first"), F.coalesce("before", "last")
    limit = within // dt.timedelta(microseconds=1)
    return found.select(
        "ssn",
        "at",
        *[F.col("probe").getField(x).alias(x) for x in payload],
        F.when(micros(before) >= micros("at") - limit, before).alias("before"),
        F.when(micros(after) <= micros("at") + limit, after).alias("after"),
    )


def repair_admission_links(t: Tables, within: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """For child rows that belong to no admission: the same patient's admission that starts nearest in time.

    One row per child table and key without an admission: table_name, start_date, ssn, row_count, status and
    new_start_date. 'repaired' names the nearest start at most ``within`` away; two equally near ones make it 'ambiguous', and
    none 'not_found'. Rows without a complete key refer to nothing and are no orphans.
    """
    admissions = t["admission"].select(*KEY).dropna().distinct()
    orphans = [
        t[name].groupBy(F.col(start).alias("start_date"), "ssn").count().dropna().join(admissions, KEY, "left_anti")
        .select(F.lit(name).alias("table_name"), F.col("start_date").alias("at"), "ssn", F.col("count").alias("row_count"))
        for name, start in CHILDREN.items()
    ]
    orphans = orphans[0].unionByName(orphans[1]).unionByName(orphans[2])
    near = neighbours_in_time(orphans, admissions.select("ssn", F.col("start_date").alias("at")), within)
    back, on = micros("at") - micros("before"), micros("after") - micros("at")
    status = (
        F.when(F.col("before").isNull() & F.col("after").isNull(), "not_found").when(back == on, "ambiguous").otherwise("repaired")
    )
    nearest = F.when(F.col("after").isNull() | (back < on), F.col("before")).otherwise(F.col("after"))
    return near.withColumn("status", status).select(
        "table_name",
        F.col("at").alias("start_date"),
        "ssn",
        "row_count",
        "status",
        F.when(F.col("status") == "repaired", nearest).alias("new_start_date"),
    )


def with_repaired_links(t: Tables, links: DataFrame) -> Tables:
    """The three child tables with the keys that ``repair_admission_links`` repaired; other rows are unchanged."""
    repaired = {}
    for name, start in CHILDREN.items():
        moved = links.where((F.col("table_name") == name) & (F.col("status") == "repaired"))
        moved = moved.select(F.col("start_date").alias(start), "ssn", "new_start_date")
        own = [F.coalesce("new_start_date", start).alias(x) if x == start else F.col(x) for x in t[name].columns]
        repaired[name] = t[name].join(moved, [start, "ssn"], "left").select(own)
    return repaired


def readmissions(admission: DataFrame, within: dt.timedelta = dt.timedelta(days=30)) -> DataFrame:
    """Admissions after which the same patient came back within ``within`` of leaving, and the whole days between.

    An admission ends at the latest end on its rows. One that is open, or ends before it starts, has no readmission but
    can be one. The readmission is the first admission that starts after this one does and not before it ends.
    """
    stays = admission.groupBy(*KEY).agg(F.max("end_date").alias("end_date")).where("start_date is not null and ssn is not null")
    ended = stays.where("end_date >= start_date").withColumn("at", F.col("end_date"))
    starts = stays.select("ssn", F.col("start_date").alias("at"))
    found = neighbours_in_time(ended, starts, within, strict=F.col("end_date") == F.col("start_date")).where("after is not null")
    return found.select(
        "ssn",
        "start_date",
        "end_date",
        F.col("after").alias("readmitted_at"),
        F.floor((micros("after") - micros("end_date")) / DAY).alias("days_between"),
    )


# ---------------------------------------------------------------- presence over time


def real_stays(room_stay: DataFrame) -> DataFrame:
    """Stays with both times set and an end after the start."""
    return room_stay.where("start_date is not null and end_date is not null and end_date > start_date")


def merged_stays(stays: DataFrame, by: list[str]) -> DataFrame:
    """Stretches in which at least one stay (``low`` up to but not including ``high``) is going on, for each key.

    Of stays that begin together only the longest matters, so one key has at most a row for each beginning.
    """
    longest = stays.groupBy(*by, "low").agg(F.max("high").alias("high"))
    order = Window.partitionBy(*by).orderBy("low")
    reached = F.max("high").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opened = longest.withColumn("opens", F.coalesce(F.col("low") > reached, F.lit(True)).cast("int"))
    numbered = opened.withColumn("island", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*by, "island").agg(F.min("low").alias("low"), F.max("high").alias("high")).drop("island")


def daily_census(t: Tables) -> DataFrame:
    """For every day, the patients in a room at midnight, those in intensive care, and the rooms in use.

    Days run from the earliest start to the latest end of a stay, with zeros where nobody stays. A stay covers a midnight at
    which it has begun and not ended. A patient in two rooms counts once, and so does a room with two patients.
    No row is made for each patient and day: each one's stays are merged, count as one arrival and one departure by day, and
    only the days' sums are added up over time. Without any stay there are no days.
    """
    stays = real_stays(t["room_stay"])
    day, last = F.to_date("start_date"), F.to_date("end_date")
    nights = stays.select(
        "ssn",
        "room_number",
        F.when(F.col("start_date") == day.cast(TS), day).otherwise(F.date_add(day, 1)).alias("low"),
        F.when(F.col("end_date") == last.cast(TS), last).otherwise(F.date_add(last, 1)).alias("high"),
    ).where("low < high")
    intensive = nights.join(rooms_with_service(t, ICU), "room_number", "left_semi")
    moves = None
    for name, some, key in (("patients", nights, "ssn"), ("icu_patients", intensive, "ssn"), ("rooms_in_use", nights, "room_number")):
        merged = merged_stays(some.where(F.col(key).isNotNull()), [key])
        ends = F.explode(F.array(F.struct(F.col("low").alias("day"), F.lit(1).alias(name)), F.struct(F.col("high").alias("day"), F.lit(-1).alias(name))))
        part = merged.select(ends.alias("end")).select("end.*")
        moves = part if moves is None else moves.unionByName(part, allowMissingColumns=True)
    span = stays.agg(F.min(day).alias("first"), F.max(last).alias("last")).where("first is not null")
    days = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    # The calendar has a row for each day, whatever the number of stays, so one task adds it up.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    names = ["patients", "icu_patients", "rooms_in_use"]
    sums = moves.groupBy("day").agg(*[F.sum(x).alias(x) for x in names])
    running = [F.coalesce(F.sum(x).over(so_far), F.lit(0)).cast("bigint").alias(x) for x in names]
    return days.join(sums, "day", "left").select("day", *running)


def number_present(stays: DataFrame) -> DataFrame:
    """For every room and moment ``at`` when somebody comes or goes: how many ``arrived``, ``left`` and are there ``now``.

    Takes room_number, low and high. ``since`` is the start of the unbroken use that the moment belongs to, null while the
    room is empty. Use is broken where all leave, even if others arrive at that moment.

    The number is added up within months first, so that a room with very many stays is spread over tasks, and what each
    month begins with comes from one row a month.
    """
    ends = F.array(
        F.struct(F.col("low").alias("at"), F.lit(1).alias("arrived"), F.lit(0).alias("left")),
        F.struct(F.col("high").alias("at"), F.lit(0).alias("arrived"), F.lit(1).alias("left")),
    )
    moves = stays.select("room_number", F.explode(ends).alias("end")).select("room_number", "end.*")
    moments = moves.groupBy("room_number", "at").agg(F.sum("arrived").alias("arrived"), F.sum("left").alias("left"))
    moments = moments.withColumn("month", F.trunc(F.to_date("at"), "month"))
    net = F.sum(F.col("arrived") - F.col("left"))
    by_month = Window.partitionBy("room_number").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    opening = moments.groupBy("room_number", "month").agg(net.alias("net"))
    opening = opening.select("room_number", "month", F.coalesce(F.sum("net").over(by_month), F.lit(0)).alias("opening"))
    inside = Window.partitionBy("room_number", "month").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    counted = moments.withColumn("within", net.over(inside)).join(opening, ["room_number", "month"])
    counted = counted.withColumn("now", F.col("opening") + F.col("within"))

    fresh = F.when((F.col("now") > 0) & (F.col("now") == F.col("arrived")), F.col("at"))
    starts = counted.groupBy("room_number", "month").agg(F.max(fresh).alias("fresh"))
    starts = starts.select("room_number", "month", F.max("fresh").over(by_month).alias("carried"))
    since = F.coalesce(F.max(fresh).over(inside), F.col("carried"))
    return counted.join(starts, ["room_number", "month"]).select(
        "room_number", "at", "arrived", "left", "now", F.when(F.col("now") > 0, since).alias("since")
    )


def room_usage(t: Tables) -> DataFrame:
    """For every room on record: its patients, the seconds it was in use, and the most patients at once.

    One row per room_number: patients, used_seconds, most_patients and most_patients_at, the first moment with that
    number. Stays that overlap count once in the time; a patient's own overlapping stays are one. A stay that
    ends as another begins does not overlap it. Rooms without stays have zeros and no moment.
    """
    rooms = t["room"].select("room_number").dropna().distinct()
    stays = real_stays(t["room_stay"]).join(rooms, "room_number", "left_semi").where("ssn is not null")
    merged = merged_stays(stays.select("room_number", "ssn", F.col("start_date").alias("low"), F.col("end_date").alias("high")), ["room_number", "ssn"])
    present = number_present(merged)
    now = F.col("now")
    before = now - F.col("arrived") + F.col("left")
    # The time in use is the sum of the moments at which a room empties, less those at which it fills.
    edge = F.when((before > 0) & (now == 0), micros("at")).when((before == 0) & (now > 0), -micros("at")).otherwise(0)
    usage = present.select("room_number", "at", "now", edge.alias("edge")).groupBy("room_number").agg(
        F.floor(F.sum("edge") / 1_000_000).alias("used_seconds"),
        F.max("now").alias("most_patients"),
        F.max_by("at", F.struct("now", -micros("at"))).alias("most_patients_at"),
    )
    patients = merged.select("room_number", "ssn").distinct().groupBy("room_number").agg(F.count("*").alias("patients"))
    return rooms.join(patients, "room_number", "left").join(usage, "room_number", "left").select(
        "room_number",
        *[F.coalesce(x, F.lit(0)).cast("bigint").alias(x) for x in ("patients", "used_seconds", "most_patients")],
        "most_patients_at",
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

REPAIR_ADMISSION_LINKS_SQL = """
WITH a AS (SELECT DISTINCT start_date, ssn FROM admission),
keys AS (
  SELECT 'admission_number' AS table_name, start_date, ssn FROM admission_number
  UNION ALL SELECT 'examination', start_date, ssn FROM examination
  UNION ALL SELECT 'room_stay', admission_start_date, ssn FROM room_stay
),
orphans AS (
  SELECT table_name, start_date, ssn, count(*) AS row_count FROM keys k
  WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.start_date = k.start_date AND a.ssn = k.ssn)
  GROUP BY ALL
),
near AS (
  SELECT o.table_name, o.start_date, o.ssn, a.start_date AS found,
    abs(epoch_us(a.start_date) - epoch_us(o.start_date)) AS away
  FROM orphans o JOIN a ON a.ssn = o.ssn
    AND a.start_date BETWEEN o.start_date - INTERVAL 24 HOUR AND o.start_date + INTERVAL 24 HOUR
),
best AS (
  SELECT table_name, start_date, ssn, count(*) AS ties, min(found) AS found FROM near n
  WHERE away = (SELECT min(away) FROM near m WHERE m.table_name = n.table_name AND m.start_date = n.start_date AND m.ssn = n.ssn)
  GROUP BY ALL
)
SELECT o.table_name, o.start_date, o.ssn, o.row_count,
  CASE WHEN b.ties IS NULL THEN 'not_found' WHEN b.ties > 1 THEN 'ambiguous' ELSE 'repaired' END AS status,
  CASE WHEN b.ties = 1 THEN b.found END AS new_start_date
FROM orphans o LEFT JOIN best b USING (table_name, start_date, ssn)
"""

READMISSIONS_SQL = """
WITH a AS (SELECT start_date, ssn, max(end_date) AS end_date FROM admission GROUP BY ALL),
pairs AS (
  SELECT a.ssn, a.start_date, a.end_date, min(b.start_date) AS readmitted_at
  FROM a JOIN a b ON b.ssn = a.ssn AND b.start_date > a.start_date AND b.start_date >= a.end_date
    AND b.start_date <= a.end_date + INTERVAL 720 HOUR
  WHERE a.end_date >= a.start_date
  GROUP BY ALL
)
SELECT *, (epoch_us(readmitted_at) - epoch_us(end_date)) // 86400000000 AS days_between FROM pairs
"""

DAILY_CENSUS_SQL = """
WITH s AS (SELECT * FROM room_stay WHERE end_date > start_date),
days AS (
  SELECT unnest(generate_series(CAST(min(start_date) AS DATE), CAST(max(end_date) AS DATE), INTERVAL 1 DAY)) AS midnight FROM s
)
SELECT CAST(midnight AS DATE) AS day, count(DISTINCT ssn) AS patients,
  count(DISTINCT ssn) FILTER (WHERE room_number IN (SELECT room_number FROM room_service WHERE service = 'ICU')) AS icu_patients,
  count(DISTINCT room_number) AS rooms_in_use
FROM days LEFT JOIN s ON s.start_date <= midnight AND midnight < s.end_date
GROUP BY midnight
"""

ROOM_USAGE_SQL = """
WITH s AS (SELECT DISTINCT room_number, ssn, start_date, end_date FROM room_stay WHERE end_date > start_date),
crowd AS (
  SELECT m.room_number, m.start_date AS moment, count(DISTINCT s.ssn) AS n
  FROM (SELECT DISTINCT room_number, start_date FROM s) m
  JOIN s ON s.room_number = m.room_number AND s.start_date <= m.start_date AND m.start_date < s.end_date
  GROUP BY ALL
),
most AS (SELECT room_number, n, min(moment) AS moment FROM crowd c
         WHERE n = (SELECT max(n) FROM crowd d WHERE d.room_number = c.room_number) GROUP BY ALL),
cut AS (
  SELECT room_number, start_date, end_date, greatest(start_date, coalesce(max(end_date) OVER (
    PARTITION BY room_number ORDER BY start_date, end_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), start_date)) AS fresh
  FROM s
),
used AS (SELECT room_number, sum(greatest(epoch_us(end_date) - epoch_us(fresh), 0)) // 1000000 AS used FROM cut GROUP BY room_number),
who AS (SELECT room_number, count(DISTINCT ssn) AS patients FROM s GROUP BY room_number)
SELECT r.room_number, coalesce(who.patients, 0) AS patients, CAST(coalesce(used.used, 0) AS BIGINT) AS used_seconds,
  coalesce(most.n, 0) AS most_patients, most.moment AS most_patients_at
FROM (SELECT DISTINCT room_number FROM room) r
LEFT JOIN who USING (room_number) LEFT JOIN used USING (room_number) LEFT JOIN most USING (room_number)
"""
