"""Hand-computed cases of the matrix rules (inputs made up for the test)."""

from __future__ import annotations

import datetime as dt

import pytest

from fleetcast.plans import fleet, sensors, training

from .fixtures import EXPECTED_MATRIX, write_tables


@pytest.fixture()
def edge_tables(spark, scratch_dir):
    return write_tables(spark, scratch_dir)


def test_matrix_matches_hand_computed_rows(spark, edge_tables):
    rows = training.compute_training_matrix(spark, edge_tables).collect()
    got = {(r.aircraft_id, r.day): (r.sensor_avg, r.label) for r in rows}
    assert got == EXPECTED_MATRIX
    assert len(rows) == len(EXPECTED_MATRIX)


def test_positive_days_merge_overlapping_horizons(spark, edge_tables):
    rows = fleet.positive_days(spark, edge_tables).collect()
    per_aircraft = {}
    for r in rows:
        per_aircraft.setdefault(r.aircraft_id, set()).add(r.day)
    assert len(per_aircraft["XY-AAA"]) == 7
    assert len(per_aircraft["XY-AAC"]) == 9
    assert "XY-AAB" not in per_aircraft
    first = min(per_aircraft["XY-AAA"])
    assert first == dt.date(2024, 3, 1)


def test_horizon_below_one_is_rejected(spark, edge_tables):
    with pytest.raises(ValueError):
        fleet.positive_days(spark, edge_tables, horizon=0)


def test_file_day_keeps_lines_after_midnight(spark, edge_tables):
    row = sensors.flight_files_for_aircraft_day(spark, edge_tables, "XY-AAA", "2024-03-01").collect()[0]
    assert row.files == 2 and row.samples == 5
    assert row.sensor_avg == pytest.approx(42.0)
    row = sensors.flight_files_for_aircraft_day(spark, edge_tables, "XY-AAA", "2024-03-02").collect()[0]
    assert row.files == 0 and row.samples == 0 and row.sensor_avg is None


def test_daily_mean_pools_lines_not_files(spark, edge_tables):
    rows = {(r.aircraft_id, r.day): r for r in sensors.daily_sensor_mean(spark, edge_tables).collect()}
    r = rows[("XY-AAA", dt.date(2024, 3, 1))]
    assert r.sensor_avg == pytest.approx(40.0) and r.samples == 4 and r.files == 2
    assert rows[("XY-AAA", dt.date(2024, 2, 29))].samples == 1


def test_redelivery_counts_once_from_latest(spark, scratch_dir):
    t1, t2 = dt.datetime(2024, 3, 2), dt.datetime(2024, 3, 5)
    samples = [
        ("010324-1-XY-AAA.csv", 1, "2024-03-01 08:00:00", 10.0, t1),
        ("010324-1-XY-AAA.csv", 1, "2024-03-01 08:00:00", 10.0, t1),
        ("010324-1-XY-AAA.csv", 2, "2024-03-01 08:05:00", 20.0, t1),
        ("010324-1-XY-AAA.csv", 2, "2024-03-01 08:05:00", 30.0, t2),
    ]
    tables = write_tables(spark, scratch_dir, samples=samples)
    r = sensors.daily_sensor_mean(spark, tables).collect()[0]
    assert r.samples == 2 and r.sensor_avg == pytest.approx(20.0)
    copies = {x.line_no: x.copies for x in sensors.dedupe_flight_samples(spark, tables).collect()}
    assert copies == {1: 2, 2: 2}
