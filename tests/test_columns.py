import datetime as dt

from pyspark.sql import functions as F

from wardflow.functions.columns import add_calendar_months, postal_address, byte_length, violates
from wardflow.operators.rules import inspection_cutoff


def test_month_shift_keeps_time_and_month_ends(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2020, 2, 29, 10, 30, 15, 250000),), (dt.datetime(2020, 12, 30),),
         (dt.datetime(2020, 3, 6, 5, 0),), (dt.datetime(2021, 1, 31, 23, 59, 59),), (None,)],
        "ts timestamp_ntz",
    )
    got = [r[0] for r in df.select(add_calendar_months("ts", 2)).collect()]
    assert got == [
        dt.datetime(2020, 4, 30, 10, 30, 15),
        dt.datetime(2021, 2, 28),
        dt.datetime(2020, 5, 6, 5, 0),
        dt.datetime(2021, 3, 31, 23, 59, 59),
        None,
    ]


def test_cutoff_uses_same_month_rule():
    assert inspection_cutoff(dt.datetime(2025, 1, 15)) == dt.datetime(2024, 11, 15)
    assert inspection_cutoff(dt.datetime(2021, 4, 30, 8, 0)) == dt.datetime(2021, 2, 28, 8, 0)
    assert inspection_cutoff(dt.datetime(2021, 3, 15)) == dt.datetime(2021, 1, 15)


def test_address_keeps_separators_for_missing_parts(spark):
    df = spark.createDataFrame([("Elm St", None, "01234"), (None, None, None)], "s string, t string, z string")
    assert [r[0] for r in df.select(postal_address("s", "t", "z")).collect()] == ["Elm St, , 01234", ", , "]


def test_width_counts_bytes_and_null_predicate_passes(spark):
    df = spark.createDataFrame([("é" * 6,), ("abc",)], "s string")
    assert [r[0] for r in df.select(byte_length("s")).collect()] == [12, 3]
    nums = spark.createDataFrame([(None,), (0,), (5,)], "v int")
    assert [r[0] for r in nums.select(violates(F.col("v") > 0)).collect()] == [False, True, False]
