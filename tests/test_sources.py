"""Loading, snapshots and the legacy upgrade."""

import pytest

from wardflow.sources.legacy import upgrade_legacy_admissions
from wardflow.sources.snapshots import read_snapshot, write_snapshot
from wardflow.sources.tables import SchemaMismatchError, load_tables, read_table, table_counts
from tests.helpers import T, rows


def test_schema_mismatch_fails(spark, scratch_dir):
    spark.createDataFrame([(1, "x")], "room_number int, service string").write.parquet(
        f"{scratch_dir}/room_service.parquet"
    )
    with pytest.raises(SchemaMismatchError):
        read_table(spark, scratch_dir, "room_service")


def test_counts_and_snapshot_round_trip(spark, data_root, scratch_dir):
    names = ("room_service", "technician_type", "admission_change")
    t = load_tables(spark, f"{data_root}/sf0.001", names)
    counts = {r.table_name: (r.row_count, r.distinct_row_count) for r in table_counts(t).collect()}
    assert all(d <= n for n, d in counts.values())
    target = f"{scratch_dir}/snap"
    write_snapshot(t, target)
    _, written = write_snapshot(t, target)  # a second snapshot replaces the first for readers
    assert {r.table_name: r.rows_written for r in written.collect()} == {k: v[0] for k, v in counts.items()}
    back = read_snapshot(spark, target, names)
    for name in names:
        assert back[name].schema == t[name].schema
        assert rows(back[name]) == rows(t[name])


def test_legacy_times_parse_or_reject(spark):
    legacy = spark.createDataFrame(
        [
            ("A", "2020-03-06", "905", None, None, "2020-05-06"),
            ("B", "2020-03-06", "0", "2020-03-07", "2359", None),
            ("C", "2020-03-06", "1175", None, None, None),   # minutes 75
            ("D", "2020-02-30", "1000", None, None, None),   # no such day
            ("E", "2020-03-06", "12345", None, None, None),  # five digits
            ("F", "2020-03-06", "2400", None, None, None),
        ],
        "ssn string, start_text string, start_time string, end_text string, end_time string, "
        "future_text string",
    )
    got = {r.ssn: (r.start_date, r.end_date, r.future_visit_date, r.status)
           for r in upgrade_legacy_admissions(legacy).collect()}
    assert got == {
        "A": (T(2020, 3, 6, 9, 5), None, T(2020, 5, 6), "upgraded"),
        "B": (T(2020, 3, 6), T(2020, 3, 7, 23, 59), None, "upgraded"),
        "C": (None, None, None, "rejected"),
        "D": (None, None, None, "rejected"),
        "E": (None, None, None, "rejected"),
        "F": (None, None, None, "rejected"),
    }


def test_legacy_layout_of_room_stays(spark):
    from wardflow.sources.legacy import LEGACY_LAYOUTS, upgrade_legacy

    old = spark.createDataFrame(
        [("2020-03-06", "2020-03-08", 101, "2020-03-05", "2330", "A"),
         ("2020-03-06", "2020-03-08", 102, "2020-03-05", "2360", "B")],
        "start_date string, end_date string, room_number bigint, admission_start_date string, "
        "admission_start_time string, ssn string",
    )
    got = {r.ssn: (r.start_date, r.admission_start_date, r.status)
           for r in upgrade_legacy(old, LEGACY_LAYOUTS["room_stay"], ["room_number", "ssn"]).collect()}
    assert got == {"A": (T(2020, 3, 6), T(2020, 3, 5, 23, 30), "upgraded"), "B": (None, None, "rejected")}


def test_legacy_layouts_of_examinations_and_units(spark):
    from wardflow.sources.legacy import LEGACY_LAYOUTS, upgrade_legacy

    exams = spark.createDataFrame(
        [(7, "2021-01-31", "5", "note", "A"), (7, "2021-01-31", "99x", "note", "B")],
        "employee_id bigint, start_date string, start_time string, comments string, ssn string",
    )
    got = {r.ssn: (r.start_date, r.status)
           for r in upgrade_legacy(exams, LEGACY_LAYOUTS["examination"], ["employee_id", "ssn"]).collect()}
    assert got == {"A": (T(2021, 1, 31, 0, 5), "upgraded"), "B": (None, "rejected")}
    units = spark.createDataFrame(
        [("K1", "2021-03-02"), ("K2", None), ("K3", "03/02/2021")],
        "serial_number string, last_inspection_time string",
    )
    got = {r.serial_number: (r.last_inspection_time, r.status)
           for r in upgrade_legacy(units, LEGACY_LAYOUTS["equipment_unit"], ["serial_number"]).collect()}
    assert got == {"K1": (T(2021, 3, 2), "upgraded"), "K2": (None, "upgraded"), "K3": (None, "rejected")}


def test_a_single_file_without_a_column_fails(spark, scratch_dir):
    path = f"{scratch_dir}/doctor.parquet"
    whole = spark.createDataFrame([(1, "Easton", "F", "ENT")], "employee_id long, medical_school string, gender string, specialty string")
    whole.write.parquet(path)
    assert load_tables(spark, scratch_dir, ["doctor"], every_file=True)["doctor"].count() == 1
    whole.drop("specialty").write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatchError):
        load_tables(spark, scratch_dir, ["doctor"], every_file=True)
