"""Compacted logs, replaced deliveries and silence alerts across restarts (arrivals made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fleetcast.plans import sensors
from fleetcast.streaming import jobs, silence
from fleetcast.streaming.changelog import Changelog

from .compare import assert_same, rows_of_spark
from .fixtures import write_tables

SAMPLES = "file_name string, line_no int, sample_time string, value double, received_at timestamp_ntz"


def _arrive(spark, folder, part, rows):
    spark.createDataFrame(rows, SAMPLES).coalesce(1).write.parquet(f"{folder}/part={part:04d}")


def test_reading_opens_the_base_and_newer_batches_only(spark, tmp_path):
    log = Changelog(spark, f"{tmp_path}/log", ["k"], {"n": F.sum("n"), "top": F.max("top")}, "k int, n long, top int")
    rows = spark.readStream.schema("k int, n long, top int").option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/in/part=*")
    for part in range(7):
        new = spark.createDataFrame([(k % 3, 1, part * 10 + k) for k in range(5)], "k int, n long, top int")
        new.coalesce(1).write.parquet(f"{tmp_path}/in/part={part}")
        now = log.follow(rows, f"{tmp_path}/checkpoint", most_batches=3)
        seen = {r["k"]: (r["n"], r["top"]) for r in now.collect()}
        assert seen == {0: (2 * part + 2, part * 10 + 3), 1: (2 * part + 2, part * 10 + 4), 2: (part + 1, part * 10 + 2)}
    batches = {name.split("batch=")[1].split("/")[0] for name in log._stored().where("k >= 0").inputFiles() if "batch=" in name}
    assert log._base()["batch"] == 5 and len(batches) == 7  # listed, but pruned by number before any is opened
    opened = log._stored()._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(batch" in opened and "(batch" in opened


def test_a_changed_delivery_on_time_replaces_the_value(spark, tmp_path):
    name, time = "010324-1-XY-AAA.csv", "2024-03-01 08:00:00"
    deliveries = [(1.0, dt.datetime(2024, 3, 1, 9)), (5.0, dt.datetime(2024, 3, 2, 9))]
    for part, (value, at) in enumerate(deliveries):
        _arrive(spark, tmp_path / "land", part, [(name, 1, time, value, at)])
    found = jobs.stream_daily_sensor_mean(spark, f"{tmp_path}/land/part=*", f"{tmp_path}/state", max_files=1)
    tables = write_tables(spark, str(tmp_path / "tables"), samples=[(name, 1, time, value, at) for value, at in deliveries])
    assert_same(rows_of_spark(found.select("aircraft_id", "day", "sensor_avg", "samples")), rows_of_spark(sensors.daily_sensor_mean(spark, tables).select("aircraft_id", "day", "sensor_avg", "samples")))
    # Too late to replace anything, though it names another day.
    _arrive(spark, tmp_path / "land", 2, [(name, 1, "2024-03-02 08:00:00", 9.0, dt.datetime(2024, 3, 20))])
    again = jobs.stream_daily_sensor_mean(spark, f"{tmp_path}/land/part=*", f"{tmp_path}/state").collect()
    assert [(r["sensor_avg"], r["samples"], r["late_lines"]) for r in again] == [(5.0, 1, 0)]


def test_silence_is_told_while_it_lasts_and_once(spark, tmp_path):
    start = dt.datetime(2024, 3, 1)

    def arrive(part, *arrivals):
        _arrive(spark, tmp_path / "land", part, [(f"010324-1-XY-{a}.csv", 1, None, None, start + dt.timedelta(hours=h)) for a, h in arrivals])
        rows = silence.stream_silent_aircraft(spark, f"{tmp_path}/land/part=*", f"{tmp_path}/state").collect()
        assert all(r["alert_at"] - r["silent_since"] == dt.timedelta(hours=72) for r in rows)
        hours = [None if r["resumed_at"] is None else (r["resumed_at"] - start).total_seconds() / 3600 for r in rows]
        return sorted((r["aircraft_id"][3:], (r["silent_since"] - start).total_seconds() / 3600, h) for r, h in zip(rows, hours, strict=True))

    assert arrive(0, ("AAA", 0), ("AAB", 0), ("AAB", 72), ("AAA", 0)) == []
    assert arrive(1, ("AAB", 73)) == [("AAA", 0, None)]
    assert arrive(2, ("AAB", 100)) == [("AAA", 0, None)]
    assert arrive(3, ("AAA", 120), ("AAB", 300)) == [("AAA", 0, 120), ("AAA", 120, None), ("AAB", 100, 300)]


def test_merged_lines_are_read_without_combining_them_again(spark, tmp_path):
    for part in range(3):
        _arrive(spark, tmp_path / "land", part, [("010324-1-XY-AAA.csv", 1, None, float(part), dt.datetime(2024, 3, 1 + part))])
    log = jobs._latest_lines(spark, f"{tmp_path}/log")
    now = log.follow(jobs.read_landing(spark, f"{tmp_path}/land/part=*", SAMPLES), f"{tmp_path}/checkpoint", most_batches=1)
    assert [r["value"] for r in now.collect()] == [2.0]
    assert "Exchange" not in now._jdf.queryExecution().executedPlan().toString()


def test_many_small_arrivals_share_a_batch(spark, tmp_path):
    for part in range(6):
        _arrive(spark, tmp_path / "land", part, [("010324-1-XY-AAA.csv", part, "2024-03-01 08:00:00", 1.0, dt.datetime(2024, 3, 1, 9))])
    assert jobs.stream_daily_sensor_mean(spark, f"{tmp_path}/land/part=*", f"{tmp_path}/state").first()["samples"] == 6
    assert [p.name for p in (tmp_path / "state" / "lines").glob("batch=*")] == ["batch=0"]


def test_silences_come_out_right_when_files_land_out_of_order(spark, tmp_path):
    start = dt.datetime(2024, 3, 1)
    for part, hour in enumerate((0, 200, 60, 120)):
        _arrive(spark, tmp_path / "land", part, [("010324-1-XY-AAA.csv", 1, None, None, start + dt.timedelta(hours=hour))])
    rows = silence.stream_silent_aircraft(spark, f"{tmp_path}/land/part=*", f"{tmp_path}/state", max_files=1).collect()
    assert [(r["silent_since"], r["resumed_at"]) for r in rows] == [(start + dt.timedelta(hours=120), start + dt.timedelta(hours=200))]


def test_an_alert_is_raised_before_the_aircraft_returns(spark, tmp_path):
    start = dt.datetime(2024, 3, 1)
    for part, (aircraft, hour) in enumerate((("AAA", 0), ("AAB", 100), ("AAA", 110))):
        _arrive(spark, tmp_path / "land", part, [(f"010324-1-XY-{aircraft}.csv", 1, None, None, start + dt.timedelta(hours=hour))])
    silence.stream_silent_aircraft(spark, f"{tmp_path}/land/part=*", f"{tmp_path}/state", max_files=1)
    raised = spark.read.parquet(f"{tmp_path}/state/alerts").collect()
    assert [(r["batch"], r["aircraft_id"], r["silent_since"]) for r in raised] == [(1, "XY-AAA", start)]


def test_requests_see_the_delivery_of_their_time(spark, tmp_path):
    def at(hour):
        return dt.datetime(2024, 3, 1, hour)

    name = "010324-1-XY-AAA.csv"
    rows = [(name, 1, None, 1.0, at(9)), (name, 1, None, 1.0, at(9)), (name, 2, None, 3.0, at(9)), (name, 1, None, 7.0, at(12)), (name, 2, None, None, at(14))]
    samples = spark.createDataFrame(rows, SAMPLES)
    keys = spark.createDataFrame([(h, "XY-AAA", "010324", at(h)) for h in (8, 9, 12, 15)], "request_id long, aircraft_id string, day_token string, requested_at timestamp_ntz")
    found = {r["request_id"]: (r["samples"], r["sensor_avg"]) for r in jobs.means_as_of(keys, samples).collect()}
    assert found == {9: (2, 2.0), 12: (2, 5.0), 15: (1, 7.0)}
