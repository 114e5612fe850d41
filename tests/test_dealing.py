"""Large shuffles are dealt out by the number of rows (flight lines made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetcast.operators import dealing
from fleetcast.operators.samples import clean_lines
from fleetcast.plans import lines
from fleetcast.plans.curves import flight_curves
from fleetcast.plans.history import monthly_sensor_means
from fleetcast.sources import files
from fleetcast.sources.files import write_by_day
from fleetcast.sources.tables import FLIGHT_SAMPLES_SCHEMA
from fleetcast.streaming import changelog


@pytest.fixture()
def samples(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", 10)
    day = dt.datetime(2024, 3, 1)
    rows = [(f"010324-{k:02d}-XY-AAA.csv", n, f"{day:%Y-%m-%d} 08:{n:02d}:00", float(n), day + dt.timedelta(hours=9)) for k in range(40) for n in range(5)]
    spark.createDataFrame(rows, FLIGHT_SAMPLES_SCHEMA).write.parquet(f"{tmp_path}/samples")
    return spark.read.parquet(f"{tmp_path}/samples")


def _combined_before_shuffle(df) -> bool:
    """Whether rows are aggregated below the lowest shuffle, where all lines of a scan would be sorted."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return "Aggregate" in plan[plan.rindex("Exchange") :]


def test_more_lines_are_cleaned_by_more_tasks(spark, samples):
    lines = clean_lines(samples, dealing.tasks_for(samples))
    assert dealing.tasks_for(samples) == 20 and lines.count() == 200
    assert max(len(part) for part in lines.select("line_no").rdd.glom().collect()) <= 30


def test_curves_and_histories_sort_lines_after_the_shuffle_only(spark, samples):
    curves = flight_curves(samples)
    assert not _combined_before_shuffle(curves) and {tuple(r.curve) for r in curves.collect()} == {(0.0, 1.0, 2.0, 3.0, 4.0)}
    means = monthly_sensor_means(samples, dt.date(2024, 4, 1))
    assert not _combined_before_shuffle(means) and [r.sensor_avg for r in means.collect()] == [2.0]


def test_histories_move_the_day_of_a_line_but_not_its_time(spark, samples):
    plan = monthly_sensor_means(samples, dt.date(2024, 4, 1))._jdf.queryExecution().executedPlan().toString()
    moved, read = plan[: plan.rindex("Exchange")], plan[plan.rindex("Exchange") :]
    assert "sample_time" in read and "sample_time" not in moved


def test_a_large_day_is_written_by_several_tasks(spark, samples, tmp_path):
    write_by_day(clean_lines(samples), f"{tmp_path}/by_day", dealing.tasks_for(samples))
    assert len(list((tmp_path / "by_day" / "day=2024-03-01").glob("*.parquet"))) > 10
    assert spark.read.parquet(f"{tmp_path}/by_day").count() == 200


def test_many_small_flight_files_share_few_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "SCAN_TASKS", 1)
    for k in range(400):
        (tmp_path / f"010324-{k:03d}-XY-AAA.csv").write_text(f'Unit;VALUE;Date\n"a;b";{k};2024-03-01 08:00:00\n\n')
    lines = files.scan_sensor_csv(spark, str(tmp_path))
    assert lines.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert sorted(r.value for r in lines.collect()) == [float(k) for k in range(400)]


def _most_rows_in_a_file(df) -> int:
    return max(r["count"] for r in df.groupBy("_metadata.file_path").count().collect())


def test_cleaning_reads_few_lines_per_task_and_saves_small_files(spark, samples, tmp_path, monkeypatch):
    monkeypatch.setattr(dealing, "ROWS_PER_SCAN", 10)
    monkeypatch.setattr(lines, "ROWS_PER_FILE", 3)
    samples.repartitionByRange(40, "file_name").write.parquet(f"{tmp_path}/tables/flight_samples.parquet")
    source = spark.read.parquet(f"{tmp_path}/tables/flight_samples.parquet")
    scans, write = [source.rdd.getNumPartitions()], lines._write

    def watched(rows, out):
        scans.append(source.select("*").rdd.getNumPartitions())
        return write(rows, out)

    monkeypatch.setattr(lines, "_write", watched)
    cleaned = lines.clean_lines_table(spark, f"{tmp_path}/tables")
    scans.append(source.select("*").rdd.getNumPartitions())
    assert scans[0] == scans[2] < 20 <= scans[1]
    assert cleaned.count() == 200
    runs = f"{lines.work_dir(spark, f'{tmp_path}/tables', 'clean_lines')}/run=*"
    assert _most_rows_in_a_file(spark.read.parquet(runs)) <= 3


def test_arrived_lines_are_kept_in_small_files(spark, samples, tmp_path, monkeypatch):
    monkeypatch.setattr(changelog, "ROWS_PER_FILE", 3)
    combine = {"value": F.max_by("value", "received_at"), "received_at": F.max("received_at")}
    schema = "file_name string, line_no int, value double, received_at timestamp_ntz"
    log = changelog.Changelog(spark, f"{tmp_path}/log", ["file_name", "line_no"], combine, schema, shrinks=False)
    log.write(samples, 0)
    assert log.read().count() == 200 and _most_rows_in_a_file(spark.read.parquet(f"{tmp_path}/log")) <= 3
