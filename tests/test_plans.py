"""Plan checks: filters reach the scan, and no job runs Python per row."""

from __future__ import annotations

import contextlib
import io

import pytest

from fleetcast.plans import fleet, scoring, sensors, training


def _plan(df, mode="simple") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


def test_lookup_filters_in_the_scan(spark, sf001):
    plan = _plan(fleet.lookup_aircraft_day(spark, sf001, "QA-AAB", "2024-04-17"))
    assert "EqualTo(aircraft_id,QA-AAB)" in plan and "EqualTo(day," in plan


def test_subsystem_filter_in_the_scan(spark, sf001):
    plan = _plan(fleet.load_interruptions(spark, sf001))
    assert "EqualTo(subsystem,3453)" in plan


def test_file_prefix_in_the_scan(spark, sf001):
    plan = _plan(sensors.flight_files_for_aircraft_day(spark, sf001, "QA-AAB", "2024-04-17"))
    assert "StringStartsWith(file_name,170424)" in plan


def test_day_lookup_prunes_month_partitions(spark, sf001):
    plan = _plan(scoring.score_fleet_day(spark, sf001, "2024-04-17"))
    assert "PartitionFilters: [isnotnull(month" in plan


def test_scoring_reads_the_requested_months_only(spark, sf001):
    plan = _plan(scoring.predict_aircraft_day(spark, sf001, "QA-AAB", "2024-04-17"))
    assert "PartitionFilters: [isnotnull(file_month" in plan and "(file_month#" in plan
    assert "file_month" in _plan(scoring.request_features(spark, sf001)).split("PartitionFilters", 1)[1]


def test_matrix_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(training.compute_training_matrix(spark, sf001))
    assert "ReadSchema: struct<aircraft_id:string,day:date,value:double>" in plan


@pytest.mark.parametrize(
    "job",
    [
        training.compute_training_matrix,
        training.kpi_sensor_join,
        scoring.request_features,
        sensors.daily_sensor_mean,
        sensors.flight_summary,
        fleet.days_since_last_interruption,
        fleet.rolling_7day_utilization,
    ],
)
def test_no_python_udf(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert marker not in plan
