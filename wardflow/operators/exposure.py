"""Who may have caught an infection that started with one patient and spread through shared rooms."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.columns import ntz_literal
from wardflow.operators.timeline import merged_stays, number_present, real_stays
from wardflow.session import ensure_checkpoint_dir

ROOM_USE = ["room_number", "since"]


def earliest(found: DataFrame, known: DataFrame, by: list[str]) -> tuple[DataFrame, DataFrame]:
    """The earliest ``at`` of each key in both tables, and those of ``found`` that are new or earlier than known."""
    before = known.withColumnRenamed("at", "known_at")
    better = found.join(before, by, "left").where("known_at is null or at < known_at").drop("known_at").checkpoint(eager=True)
    return known.join(better, by, "left_anti").unionByName(better).checkpoint(eager=True), better


def trace_exposure(room_stay: DataFrame, within: dt.timedelta = dt.timedelta(days=365)) -> DataFrame:
    """Everyone who shared a room with a carrier within ``within`` of the start, when they first did, and in which rooms.

    The source is the patient with the most stays (of several, the smallest ssn), a carrier from their first stay on. Others
    become carriers at the first moment that they share a room with one, and pass it on from that very moment. A stay
    covers its start but not its end. Without any stay nobody is a carrier.

    Patients are never paired. While a room is in unbroken use, somebody present is always there as the next one arrives.
    So once a carrier is in it, everyone there and everyone who comes later catches it, and the whole stretch of use is
    described by the moment when its first carrier was there. Each round passes moments from patients to stretches and
    back, only where they became earlier, so the rounds follow the longest chain of stretches and not the number of stays.
    """
    spark = room_stay.sparkSession
    ensure_checkpoint_dir(spark)
    given = real_stays(room_stay).where("ssn is not null and room_number is not null").distinct()
    per_patient = given.groupBy("ssn").agg(F.count("*").alias("stays"), F.min("start_date").alias("at"))
    source = per_patient.orderBy(F.desc("stays"), "ssn").select("ssn", "at").limit(1).checkpoint(eager=True)
    first = source.first()
    if first is None:
        return source.select("ssn", F.col("at").alias("exposed_at"), F.array().cast("array<bigint>").alias("rooms"))
    in_time = F.col("at") <= ntz_literal(first["at"] + within)

    spans = given.select("room_number", "ssn", F.col("start_date").alias("low"), F.col("end_date").alias("high"))
    merged = merged_stays(spans, ["room_number", "ssn"]).checkpoint(eager=True)
    moments = number_present(merged).checkpoint(eager=True)
    stays = merged.join(moments.select("room_number", F.col("at").alias("low"), "since"), ["room_number", "low"])
    stays = stays.where((F.col("high") > ntz_literal(first["at"])) & (F.col("low") <= ntz_literal(first["at"] + within)))
    stays = stays.checkpoint(eager=True)

    def reached(by: list[str], carriers: DataFrame, to: list[str]) -> DataFrame:
        meeting = stays.join(carriers, by).where("high > at")
        return meeting.groupBy(*to).agg(F.min(F.greatest("low", "at")).alias("at")).where(in_time)

    patients = newly = source
    uses = stays.select(*ROOM_USE, F.col("low").alias("at")).limit(0)
    while not newly.isEmpty():
        uses, entered = earliest(reached(["ssn"], newly, ROOM_USE), uses, ROOM_USE)
        patients, newly = earliest(reached(ROOM_USE, entered, ["ssn"]), patients, ["ssn"])

    # At that moment everyone in a carrier's room is one, so a room counts if somebody else is in it too.
    there = stays.join(patients, "ssn").where("low <= at and at < high").select("ssn", "at", "room_number")
    crowd = crowded_at(there, merged)
    rooms = there.join(crowd, ["room_number", "at"], "left_semi").groupBy("ssn").agg(F.sort_array(F.collect_set("room_number")).alias("rooms"))
    rooms = rooms.join(source, "ssn", "left_anti")
    return patients.join(rooms, "ssn", "left").select(
        "ssn", F.col("at").alias("exposed_at"), F.coalesce("rooms", F.array().cast("array<bigint>")).alias("rooms")
    )


def crowded_at(asked: DataFrame, stays: DataFrame) -> DataFrame:
    """The (room_number, at) of ``asked`` at which at least two patients are in the room."""
    # A question is a stay of no length: it makes its moment appear and leaves the number present as it is.
    questions = asked.select("room_number", F.col("at").alias("low"), F.col("at").alias("high")).distinct()
    present = number_present(stays.select("room_number", "low", "high").unionByName(questions))
    return present.where("now >= 2").select("room_number", "at")
