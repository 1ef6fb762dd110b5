"""Upgrade of the old table layouts: text dates plus ``HHmm`` text times to timestamps.

The old layout kept each date as 'yyyy-MM-dd' text and each time of day as up to four
digits without leading zeros ('905' is 09:05, '0' is midnight). The upgrade parses
both with built-in expressions and rejects a row when any present value does not
parse: a date that is not a real day, or a time that is not 1 to 4 digits with
hours below 24 and minutes below 60 (such as '1175').
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions.columns import byte_length
from wardflow.schemas import SCHEMAS, TEXT_WIDTHS, TS
from wardflow.session import new_run_dir
from wardflow.sources.tables import table_path, write_and_read

DATE_FORMAT = "yyyy-MM-dd"


def parse_clock(text: Column) -> tuple[Column, Column]:
    """(valid, minutes after midnight) for ``HHmm`` text; invalid text gives (False, null)."""
    digits = F.regexp_like(text, F.lit("^[0-9]{1,4}$"))
    value = F.when(digits, text.cast("int"))
    valid = F.coalesce(digits & (F.floor(value / 100) < 24) & (value % 100 < 60), F.lit(False))
    return valid, F.when(valid, F.floor(value / 100) * 60 + value % 100)


def date_and_clock(date_text: Column, time_text: Column | None) -> tuple[Column, Column]:
    """(valid, timestamp) from a date text and an optional time text."""
    day = F.try_to_date(date_text, DATE_FORMAT)
    if time_text is None:
        ok = day.isNotNull()
        return ok, F.when(ok, F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day),
                                                   F.lit(0), F.lit(0), F.lit(0)))
    clock_ok, minutes = parse_clock(time_text)
    ok = day.isNotNull() & clock_ok
    ts = F.make_timestamp_ntz(
        F.year(day), F.month(day), F.dayofmonth(day),
        F.floor(minutes / 60).cast("int"), (minutes % 60).cast("int"), F.lit(0),
    )
    return ok, F.when(ok, ts)


# Old layouts: per table, each timestamp column of the current layout and the (date
# text, time text) columns it is made from; a missing time column means midnight.
LEGACY_LAYOUTS: dict[str, dict[str, tuple[str, str | None]]] = {
    "admission": {
        "start_date": ("start_date", "start_time"),
        "future_visit_date": ("future_visit_date", None),
        "end_date": ("end_date", "end_time"),
    },
    "examination": {"start_date": ("start_date", "start_time")},
    "room_stay": {
        "start_date": ("start_date", None),
        "end_date": ("end_date", None),
        "admission_start_date": ("admission_start_date", "admission_start_time"),
    },
    "equipment_unit": {"last_inspection_time": ("last_inspection_time", None)},
}


def upgrade_legacy(
    legacy: DataFrame, parts: dict[str, tuple[str, str | None]], keep: list[str]
) -> DataFrame:
    """Parse text dates and times into timestamps; a row with any unreadable value is rejected.

    ``parts`` maps each output timestamp to its (date text, time text or None) columns;
    ``keep`` are columns passed through unchanged. A value that is absent (its date
    and time both null) stays null. Output: ``keep``, the timestamps (null when the
    row is rejected) and ``status`` ('upgraded' or 'rejected').
    """
    parsed = []
    ok = F.lit(True)
    for target, (date_col, time_col) in parts.items():
        given = F.col(date_col).isNotNull()
        if time_col is not None:
            given = given | F.col(time_col).isNotNull()
        valid, value = date_and_clock(F.col(date_col), F.col(time_col) if time_col else None)
        ok = ok & (~given | valid)
        parsed.append((target, given, value))
    return legacy.select(
        *keep,
        *[F.when(ok & given, value).cast(TS).alias(target) for target, given, value in parsed],
        F.when(ok, F.lit("upgraded")).otherwise(F.lit("rejected")).alias("status"),
    )


def upgrade_legacy_admissions(legacy: DataFrame) -> DataFrame:
    """Old admission rows to (ssn, start_date, end_date, future_visit_date, status).

    Input columns: ssn, start_text, start_time, end_text, end_time, future_text. An
    end or follow-up that is absent (both parts null) stays null; a rejected row keeps
    its ssn and has null timestamps.
    """
    return upgrade_legacy(
        legacy,
        {
            "start_date": ("start_text", "start_time"),
            "end_date": ("end_text", "end_time"),
            "future_visit_date": ("future_text", None),
        },
        keep=["ssn"],
    )


def upgrade_legacy_table(legacy: DataFrame, table: str) -> DataFrame:
    """Old rows of a table, in the columns of ``LEGACY_LAYOUTS``, to its current columns and ``status``."""
    own, layout = SCHEMAS[table].names, LEGACY_LAYOUTS[table]
    return upgrade_legacy(legacy, layout, [x for x in own if x not in layout]).select(*own, "status")


def upgrade_legacy_examinations(legacy: DataFrame) -> DataFrame:
    """Old examination rows to the current columns, status and reason.

    A row is rejected for its 'time' if that does not parse, else for its 'length' if the comment is wider than the current
    layout allows; the old one had room for more. A rejected row keeps its whole comment and has no start.
    """
    parsed = upgrade_legacy_table(legacy, "examination")
    too_long = F.coalesce(byte_length("comments") > TEXT_WIDTHS["examination"]["comments"], F.lit(False))
    reasoned = parsed.withColumn("reason", F.when(F.col("status") == "rejected", "time").when(too_long, "length"))
    fits = F.col("reason").isNull()
    return reasoned.withColumn("start_date", F.when(fits, F.col("start_date"))).withColumn(
        "status", F.when(fits, "upgraded").otherwise("rejected")
    )


def store_upgraded(upgraded: DataFrame, table: str) -> DataFrame:
    """Write upgraded and rejected rows apart in a fresh folder, and read both back.

    ``status=upgraded`` holds the rows to load and ``status=rejected`` is the quarantine.
    """
    run = new_run_dir(upgraded.sparkSession, f"upgrade_legacy_{table}")
    return write_and_read(upgraded, table_path(run, table), partition_by=["status"])
