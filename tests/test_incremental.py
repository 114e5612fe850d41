"""The matrix refresh and the stream jobs equal their batch counterparts, in
steps and across restarts (arrival batches made up from the sample tables)."""

from __future__ import annotations

import datetime as dt
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from fleetcast.operators import matrix as mops
from fleetcast.operators.samples import clean_lines
from fleetcast.plans import fleet, lines, refresh, scoring, sensors, training
from fleetcast.plans.lines import clean_lines_table
from fleetcast.sources.store import read_marker
from fleetcast.sources.tables import FLIGHT_SAMPLES_SCHEMA, INTERRUPTIONS_SCHEMA, read_flight_samples, read_interruptions, read_table, read_utilization
from fleetcast.streaming import jobs
from fleetcast.workspace import work_dir

from .compare import assert_same, rows_of_spark
from .fixtures import EXPECTED_MATRIX, T0, flight_rows, write_tables


def _matrix_upto(spark, tables, cutoff):
    return mops.build_training_matrix(
        read_utilization(spark, tables).where(F.col("loaded_at") <= F.lit(cutoff)),
        clean_lines(read_flight_samples(spark, tables).where(F.col("received_at") <= F.lit(cutoff))),
        read_interruptions(spark, tables).where(F.col("reported_at") <= F.lit(cutoff)),
    )


def test_refresh_in_steps_equals_one_build(spark, sf001, scratch_dir):
    cuts = [dt.datetime(2024, 6, 1), dt.datetime(2025, 1, 15), dt.datetime(2025, 9, 1)]
    state = f"{scratch_dir}/steps"
    for c in cuts:
        stepped = refresh.refresh_training_matrix(spark, sf001, cutoff=c, state_dir=state)
        assert_same(rows_of_spark(stepped), rows_of_spark(_matrix_upto(spark, sf001, c)))
    again = refresh.refresh_training_matrix(spark, sf001, cutoff=cuts[-1], state_dir=state)
    assert again.count() == stepped.count()
    whole = refresh.refresh_training_matrix(spark, sf001, cutoff=cuts[-1], state_dir=f"{scratch_dir}/once")
    assert_same(rows_of_spark(whole), rows_of_spark(stepped))


def _landing(spark, tables, table, column, folder, cut=None):
    df = read_table(spark, tables, table)
    months = [r[0] for r in df.select(F.date_trunc("month", column).alias("m")).distinct().orderBy("m").collect()]
    for i, m in enumerate(months):
        if cut is not None and m >= cut:
            continue
        df.where(F.date_trunc("month", column) == F.lit(m)).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/part={i:04d}"
        )
    return f"{folder}/part=*", months


def test_stream_positive_days_survives_restart(spark, sf001, scratch_dir):
    land = f"{scratch_dir}/land"
    path, months = _landing(spark, sf001, "interruptions", "reported_at", land, cut=dt.datetime(2025, 1, 1))
    state = f"{scratch_dir}/state"
    jobs.stream_positive_days(spark, path, state)
    _landing(spark, sf001, "interruptions", "reported_at", land)
    final = jobs.stream_positive_days(spark, path, state)
    assert_same(rows_of_spark(final), rows_of_spark(fleet.positive_days(spark, sf001)))


def test_stream_ingest_equals_batch_ingest(spark, sf001, scratch_dir):
    path, _ = _landing(spark, sf001, "flight_samples", "received_at", f"{scratch_dir}/land")
    streamed = jobs.stream_flight_ingest(spark, path, f"{scratch_dir}/state")
    batch = sensors.ingest_flight_samples(spark, sf001, out_dir=f"{scratch_dir}/batch")
    assert_same(rows_of_spark(streamed), rows_of_spark(batch))


def test_stream_daily_mean_without_late_lines_equals_batch(spark, sf001, scratch_dir):
    path, _ = _landing(spark, sf001, "flight_samples", "received_at", f"{scratch_dir}/land")
    streamed = jobs.stream_daily_sensor_mean(spark, path, f"{scratch_dir}/state")
    on_time = streamed.where("late_lines = 0").select("aircraft_id", "day", "sensor_avg", "samples")
    batch = sensors.daily_sensor_mean(spark, sf001).select("aircraft_id", "day", "sensor_avg", "samples")
    assert_same(rows_of_spark(on_time), rows_of_spark(batch.join(on_time, ["aircraft_id", "day"], "left_semi")))
    assert streamed.agg(F.sum("late_lines")).first()[0] > 0


def test_stream_counts_deliveries_that_land_out_of_order(spark, scratch_dir):
    # One delivery is split over two landings, and another lands weeks behind its time.
    name, day = "010324-1-XY-AAA.csv", dt.datetime(2024, 3, 1, 8)
    landings = [
        [(name, 1, "2024-03-01 08:00:00", 1.0, day + dt.timedelta(days=30))],
        [(name, 1, "2024-03-01 08:00:00", 1.0, day), (name, 2, "2024-03-01 08:05:00", 1.0, day + dt.timedelta(days=30))],
    ]
    for rows in landings:
        spark.createDataFrame(rows, FLIGHT_SAMPLES_SCHEMA).write.mode("append").parquet(f"{scratch_dir}/land")
        found = jobs.stream_late_delivery_counts(spark, f"{scratch_dir}/land", f"{scratch_dir}/state")
    assert sorted(tuple(r)[1:] for r in found.collect()) == [(1, 0, 1), (1, 1, 2)]


def test_stream_closes_each_day_of_interruptions_once(spark, scratch_dir):
    def report(i, start, reported):
        return (i, "XY-AAA", start, "3453", "Delay", 5, reported)

    day = dt.datetime(2024, 3, 1, 8)
    landings = [
        [report(1, day, day), report(2, day + dt.timedelta(days=9), day + dt.timedelta(days=9))],
        [report(3, day, day + dt.timedelta(days=20))],
    ]
    for rows in landings:
        spark.createDataFrame(rows, INTERRUPTIONS_SCHEMA).write.mode("append").parquet(f"{scratch_dir}/land")
        counts = jobs.stream_interruption_counts(spark, f"{scratch_dir}/land", f"{scratch_dir}/state")
    final = spark.read.parquet(f"{scratch_dir}/state/final_days")
    assert sorted(tuple(r)[2:] for r in counts.collect()) == [(1, 0, 1), (1, 1, 1)]
    assert sorted((r.day.day, r.reports) for r in final.collect()) == [(1, 1), (10, 1)]


def test_stream_feature_rows_equal_batch_join(spark, sf001, scratch_dir):
    s, _ = _landing(spark, sf001, "flight_samples", "received_at", f"{scratch_dir}/ls")
    u, _ = _landing(spark, sf001, "utilization", "loaded_at", f"{scratch_dir}/lu")
    streamed = jobs.stream_feature_rows(spark, s, u, f"{scratch_dir}/state")
    assert_same(rows_of_spark(streamed), rows_of_spark(training.kpi_sensor_join(spark, sf001)))


def test_upsert_is_idempotent(spark, sf001, scratch_dir):
    state = f"{scratch_dir}/upsert"
    first = fleet.upsert_utilization(spark, sf001, state_dir=state)
    second = fleet.upsert_utilization(spark, sf001, state_dir=state)
    expected = fleet.latest_utilization(spark, sf001).drop("versions")
    assert_same(rows_of_spark(second), rows_of_spark(expected))
    assert_same(rows_of_spark(first), rows_of_spark(second))


def test_upsert_takes_in_later_rows_of_the_same_day(spark, scratch_dir):
    # KPI rows made up for the test.
    day, noon = dt.date(2024, 3, 1), dt.datetime(2024, 3, 10, 12, 0)
    morning = [("XY-AAA", day, 1.0, 1, 0.0, T0)]
    fleet.upsert_utilization(spark, write_tables(spark, f"{scratch_dir}/a", util=morning), state_dir=f"{scratch_dir}/state")
    later = write_tables(spark, f"{scratch_dir}/b", util=[*morning, ("XY-AAB", day, 2.0, 1, 0.0, noon)])
    assert fleet.upsert_utilization(spark, later, state_dir=f"{scratch_dir}/state").count() == 2


def test_refresh_takes_in_rows_that_land_behind_their_time(spark, scratch_dir):
    # The second aircraft's files land after everything else, with an earlier arrival time.
    late = [r for r in flight_rows() if "AAB" in r[0]]
    early = write_tables(spark, f"{scratch_dir}/a", samples=[r for r in flight_rows() if r not in late])
    refresh.refresh_training_matrix(spark, early, state_dir=f"{scratch_dir}/state")
    behind = [(*r[:4], T0 - dt.timedelta(days=1)) for r in late]
    whole = write_tables(spark, f"{scratch_dir}/b", samples=[r for r in flight_rows() if r not in late] + behind)
    found = refresh.refresh_training_matrix(spark, whole, state_dir=f"{scratch_dir}/state")
    assert {(r.aircraft_id, r.day) for r in found.collect()} == set(EXPECTED_MATRIX)


def test_refresh_after_each_landing_equals_a_full_build(spark, sf001, scratch_dir, monkeypatch):
    raw = {name: read_table(spark, sf001, name) for name in ("flight_samples", "utilization", "interruptions")}
    arrival = {"flight_samples": "received_at", "utilization": "loaded_at", "interruptions": "reported_at"}
    built = []
    whole = mops.build_training_matrix
    for after, upto in pairwise([dt.datetime(2020, 1, 1), dt.datetime(2025, 10, 1), dt.datetime(2025, 11, 1), dt.datetime(2030, 1, 1)]):
        for name, df in raw.items():
            landed = (F.col(arrival[name]) > F.lit(after)) & (F.col(arrival[name]) <= F.lit(upto))
            df.where(landed).write.mode("append").parquet(f"{scratch_dir}/{name}.parquet")
        with monkeypatch.context() as patch:
            patch.setattr(refresh.mops, "build_training_matrix", lambda *args: built.append(upto) or whole(*args))
            found = refresh.refresh_training_matrix(spark, scratch_dir)
        assert_same(rows_of_spark(found), rows_of_spark(_matrix_upto(spark, sf001, upto)))
    assert len(built) == 1  # only the first run builds the whole matrix


def test_refresh_moves_a_line_to_its_corrected_day(spark, scratch_dir):
    write_tables(spark, scratch_dir)
    refresh.refresh_training_matrix(spark, scratch_dir)
    # The only line of 8 March is delivered again, now dated 3 March.
    moved = [("080324-1-XY-AAA.csv", 1, "2024-03-03 12:00:00", 80.0, T0 + dt.timedelta(days=1))]
    spark.createDataFrame(moved, FLIGHT_SAMPLES_SCHEMA).write.mode("append").parquet(f"{scratch_dir}/flight_samples.parquet")
    days = {r.day.day for r in refresh.refresh_training_matrix(spark, scratch_dir).where("aircraft_id = 'XY-AAA'").collect()}
    assert days == {29, 1, 2, 3, 7}


def _requested(spark, folder):
    """The small tables with a request for every matrix row and one impossible day."""
    days = [*EXPECTED_MATRIX, ("XY-AAA", "2024-02-30")]
    return write_tables(spark, folder, requests=[(i, a, str(d), T0) for i, (a, d) in enumerate(days)])


def test_forecast_stages_agree(spark, scratch_dir):
    tables = _requested(spark, scratch_dir)
    first = sorted(scoring.run_forecast_from_stage(spark, tables, "sources").collect())
    assert {r.status for r in first} == {"ok", "bad_day", "no_samples"}
    for stage in ("matrix", "model"):
        assert sorted(scoring.run_forecast_from_stage(spark, tables, stage).collect()) == first


def test_stopped_runs_resume_after_their_own_outputs(spark, scratch_dir, monkeypatch):
    tables = _requested(spark, scratch_dir)
    assert scoring.resume_stage(spark, tables) == "sources"
    scoring.run_forecast_from_stage(spark, tables)
    assert scoring.resume_stage(spark, tables) == "model"

    def stop(*_):
        raise KeyboardInterrupt

    for job, stage in (("build_training_matrix", "sources"), ("fit_saved_matrix", "matrix")):
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(scoring.training, job, stop)
            scoring.run_forecast_from_stage(spark, tables)
        assert scoring.resume_stage(spark, tables) == stage


def test_stages_start_from_what_single_jobs_saved(spark, scratch_dir):
    tables = _requested(spark, scratch_dir)
    training.build_training_matrix(spark, tables)
    assert scoring.run_forecast_from_stage(spark, tables, "matrix").count() == len(EXPECTED_MATRIX) + 1


def test_unknown_stage_is_rejected(spark, scratch_dir):
    with pytest.raises(ValueError):
        scoring.run_forecast_from_stage(spark, scratch_dir, "nonsense")


def test_stream_with_no_arrivals_gives_empty_table(spark, scratch_dir):
    import os

    landing = f"{scratch_dir}/empty"
    os.makedirs(landing)
    out = jobs.stream_positive_days(spark, landing, f"{scratch_dir}/state")
    assert out.count() == 0 and out.columns == ["aircraft_id", "day", "next_event_day"]


def _clean(spark, folder):
    return rows_of_spark(clean_lines_table(spark, folder).drop("month", "file_month"))


def test_clean_lines_follow_appended_files(spark, sf001, scratch_dir):
    """Deliveries land in three parts; each refresh equals cleaning all of them at once."""
    raw = read_flight_samples(spark, sf001)
    table = f"{scratch_dir}/flight_samples.parquet"
    cuts = [dt.datetime(2024, 1, 1), dt.datetime(2024, 5, 1), dt.datetime(2025, 3, 1), dt.datetime(2030, 1, 1)]
    for after, upto in pairwise(cuts):
        raw.where((F.col("received_at") > F.lit(after)) & (F.col("received_at") <= F.lit(upto))).write.mode("append").parquet(table)
        assert_same(_clean(spark, scratch_dir), rows_of_spark(clean_lines(read_flight_samples(spark, scratch_dir))))


def test_added_file_rewrites_only_its_months_and_opens_no_covered_file(spark, scratch_dir, monkeypatch):
    write_tables(spark, scratch_dir)
    before = lines.current_runs(spark, scratch_dir)
    # A second delivery of one file corrects a value, and a file without a day in its name arrives.
    later = T0 + dt.timedelta(days=2)
    added = [("010324-1-XY-AAB.csv", 1, "2024-03-01 12:00:00", 7.0, later), ("unnamed.csv", 1, "2024-03-01 12:00:00", 1.0, later)]
    spark.createDataFrame(added, FLIGHT_SAMPLES_SCHEMA).write.mode("append").parquet(f"{scratch_dir}/flight_samples.parquet")

    def opened(*_):
        raise AssertionError("the whole source was read")

    with monkeypatch.context() as patch:
        patch.setattr(lines, "read_flight_samples", opened)
        after = lines.current_runs(spark, scratch_dir)
    assert set(before) == {"0224", "0324"} and set(after) == {"0224", "0324", lines.NO_MONTH}
    assert after["0224"] == before["0224"] and after["0324"] != before["0324"]
    assert_same(_clean(spark, scratch_dir), rows_of_spark(clean_lines(read_flight_samples(spark, scratch_dir))))


def test_files_that_land_during_a_build_are_taken_in_once_by_the_next(spark, scratch_dir, monkeypatch):
    write_tables(spark, scratch_dir)
    extra = spark.createDataFrame([("050324-1-XY-AAA.csv", 1, "2024-03-05 12:00:00", 7.0, T0)], FLIGHT_SAMPLES_SCHEMA)

    def land_first(*args):
        extra.write.mode("append").parquet(f"{scratch_dir}/flight_samples.parquet")
        return read_flight_samples(*args)

    with monkeypatch.context() as patch:
        patch.setattr(lines, "read_flight_samples", land_first)
        assert len(flight_rows()) == clean_lines_table(spark, scratch_dir).count()
    assert_same(_clean(spark, scratch_dir), rows_of_spark(clean_lines(read_flight_samples(spark, scratch_dir))))


def test_rewritten_files_rebuild_the_clean_lines_once(spark, scratch_dir):
    write_tables(spark, scratch_dir)
    clean_lines_table(spark, scratch_dir)
    write_tables(spark, scratch_dir, samples=[(*r[:3], -1.0, r[4]) for r in flight_rows()])
    assert {r.value for r in clean_lines_table(spark, scratch_dir).collect()} == {-1.0}
    marker = f"{work_dir(spark, scratch_dir, 'clean_lines')}/_complete"
    settled = read_marker(spark, marker)
    clean_lines_table(spark, scratch_dir)
    assert read_marker(spark, marker) == settled


def test_clean_lines_of_an_empty_table(spark, scratch_dir):
    write_tables(spark, scratch_dir, samples=[])
    assert clean_lines_table(spark, scratch_dir).count() == 0


def test_cleaning_lines_moves_and_sorts_them_once(spark):
    samples = spark.createDataFrame([("010324-1-XY-AAA.csv", 1, "2024-03-01 08:00:00", 1.0, dt.datetime(2024, 3, 1, 9))], FLIGHT_SAMPLES_SCHEMA)
    plan = clean_lines(samples)._jdf.queryExecution().sparkPlan().toString()
    full = clean_lines(samples)._jdf.queryExecution().executedPlan().toString()
    assert full.count("Exchange") == 1 and plan.count("Aggregate") == full[: full.index("Exchange")].count("Aggregate")
