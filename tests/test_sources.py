"""Flight CSV folders, the matrix as text, and the saved-output markers
(files made up for the test)."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import os

import pytest

from fleetcast.plans import sensors, training
from fleetcast.sources import files
from fleetcast.sources.store import VersionedTable, read_marker, write_marker

from .fixtures import EXPECTED_MATRIX, FLIGHT_LINES, write_tables


def _write_flight_files(folder: str, header: str = "date;Value") -> None:
    groups = {}
    for name, t, v in FLIGHT_LINES:
        groups.setdefault(name, []).append(f"{t};{'' if v is None else v}")
    for name, lines in groups.items():
        with open(os.path.join(folder, name), "w") as fh:
            fh.write(header + "\n" + "\n".join(lines) + "\n")


def test_one_scan_reads_all_flight_files(spark, scratch_dir):
    _write_flight_files(scratch_dir)
    df = files.scan_sensor_csv(spark, scratch_dir)
    rows = df.collect()
    assert len(rows) == len(FLIGHT_LINES)
    assert {r.aircraft_id for r in rows} == {"XY-AAA", "XY-AAB"}
    assert sum(1 for r in rows if r.value is None) == 1
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    assert buf.getvalue().count("FileScan csv") == 1


def test_flight_files_of_one_day_skip_others(spark, scratch_dir):
    _write_flight_files(scratch_dir)
    df = files.scan_flight_files(spark, scratch_dir, "XY-AAA", dt.date(2024, 3, 1))
    names = {r.file_name for r in df.collect()}
    assert names == {"010324-1-XY-AAA.csv", "010324-2-XY-AAA.csv"}
    assert len(df.inputFiles()) == 2


def test_extension_may_be_in_upper_case(spark, scratch_dir):
    _write_flight_files(scratch_dir)
    with open(os.path.join(scratch_dir, "010324-3-XY-AAA.CSV"), "w") as fh:
        fh.write("date;Value\n2024-03-01 10:00:00;5\n")
    assert files.scan_sensor_csv(spark, scratch_dir).count() == len(FLIGHT_LINES) + 1
    assert files.scan_flight_files(spark, scratch_dir, "XY-AAA", "2024-03-01").select("file_name").distinct().count() == 3


def test_matrix_text_keeps_spaces_in_ids(spark, scratch_dir):
    row = spark.createDataFrame([("QA-AB ", dt.date(2024, 3, 1), 1.0, 1, 0.0, 2.0, "NonMaintenance")], files.MATRIX_SCHEMA)
    files.write_matrix(row, f"{scratch_dir}/matrix")
    assert files.read_matrix(spark, f"{scratch_dir}/matrix").collect() == row.collect()


def test_columns_are_found_by_name_in_each_file(spark, scratch_dir):
    _write_flight_files(scratch_dir)
    with open(os.path.join(scratch_dir, "090324-a b+c%20-XY-AAA.csv"), "w") as fh:
        fh.write('VALUE;unit;Date\n5.25;"a;b";2024-03-09T10:00:00.000\n;;2024-03-09 10:05:00\n')
    rows = files.scan_sensor_csv(spark, scratch_dir).where("day = '2024-03-09'").orderBy("sample_time").collect()
    assert [(r.file_name, r.sample_time, r.value) for r in rows] == [
        ("090324-a b+c%20-XY-AAA.csv", "2024-03-09 10:05:00", None),
        ("090324-a b+c%20-XY-AAA.csv", "2024-03-09T10:00:00.000", 5.25),
    ]


def test_quoted_values_may_hold_line_breaks(spark, scratch_dir):
    with open(os.path.join(scratch_dir, "010324-1-XY-AAA.csv"), "w") as fh:
        fh.write('Unit;date;Value\n"bar\n(gauge)";2024-03-01 10:00:00;5\nbar;"2024-03-01 10:05:00\n";6\n')
    assert [(r.day, r.value) for r in files.scan_sensor_csv(spark, scratch_dir).collect()] == [(dt.date(2024, 3, 1), 5.0), (dt.date(2024, 3, 1), 6.0)]


def test_matrix_text_round_trip_keeps_nulls(spark, sf001):
    back = training.matrix_round_trip(spark, sf001)
    saved = training.saved_matrix(spark, sf001)
    assert back.schema == files.MATRIX_SCHEMA
    assert back.exceptAll(saved).count() == 0 and saved.exceptAll(back).count() == 0


def test_markers_and_versions(spark, scratch_dir):
    assert read_marker(spark, f"{scratch_dir}/none") is None
    write_marker(spark, f"{scratch_dir}/m", a=1)
    assert read_marker(spark, f"{scratch_dir}/m") == {"a": 1}
    table = VersionedTable(spark, f"{scratch_dir}/t")
    assert table.read() is None
    table.commit(spark.range(3), note="one")
    table.commit(spark.range(5), note="two")
    assert table.read().count() == 5 and table.latest()["note"] == "two"


def test_jdbc_range_options():
    from fleetcast.sources.jdbc import jdbc_options

    # The address is made up for the test; nothing connects to it.
    opts = jdbc_options(
        "jdbc:postgresql://warehouse/dw", "public.utilization", partition_column="day",
        lower_bound="2024-01-01", upper_bound="2025-12-31", num_partitions=64, fetch_size=5000,
    )
    assert opts["partitionColumn"] == "day" and opts["numPartitions"] == "64"
    assert opts["fetchsize"] == "5000" and opts["lowerBound"] == "2024-01-01"
    with pytest.raises(ValueError):
        jdbc_options("jdbc:x", "t", partition_column="day")


def test_union_of_layouts_matches_by_name(spark):
    from fleetcast.sources.files import union_readings

    a = spark.createDataFrame([("f1", 1.0)], "file_name string, value double")
    b = spark.createDataFrame([(2.0, "f2", "x")], "value double, file_name string, extra string")
    rows = {(r.file_name, r.value, r.extra) for r in union_readings(a, b).collect()}
    assert rows == {("f1", 1.0, None), ("f2", 2.0, "x")}


def test_results_outlive_later_jobs(spark, scratch_dir):
    tables = write_tables(spark, scratch_dir)
    first = training.matrix_round_trip(spark, tables)
    training.cast_and_encode_matrix(spark, tables)
    assert first.count() == len(EXPECTED_MATRIX)


def test_no_lines_give_no_readings(spark, scratch_dir):
    tables = write_tables(spark, scratch_dir, samples=[])
    assert sensors.ingest_flight_samples(spark, tables).count() == 0
