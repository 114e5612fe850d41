"""Each job with a DuckDB statement returns exactly what the statement
returns, at the small scale and on the table copy with odd rows."""

from __future__ import annotations

import pytest

from fleetcast.plans import fleet, scoring, sensors, training

from .compare import assert_same, duck, rows_of_spark, rows_of_sql

CASES = [
    (sensors, "daily_sensor_mean"),
    (sensors, "sensor_daily_stats"),
    (sensors, "sensor_daily_median"),
    (sensors, "sensor_anomaly_days"),
    (sensors, "dedupe_flight_samples"),
    (sensors, "sensor_value_histogram"),
    (sensors, "flight_summary"),
    (sensors, "midnight_crossing_flights"),
    (sensors, "file_day_mismatch"),
    (sensors, "late_file_deliveries"),
    (sensors, "sampling_interval_profile"),
    (sensors, "redelivered_files"),
    (sensors, "invalid_file_names"),
    (sensors, "approx_top_aircraft_by_samples"),
    (sensors, "flight_files_for_aircraft_day"),
    (sensors, "ingest_flight_samples"),
    (fleet, "latest_utilization"),
    (fleet, "upsert_utilization"),
    (fleet, "load_utilization"),
    (fleet, "duplicate_utilization_keys"),
    (fleet, "rolling_7day_utilization"),
    (fleet, "monthly_utilization_rollup"),
    (fleet, "top_delay_aircraft_monthly"),
    (fleet, "fleet_daily_totals"),
    (fleet, "lookup_aircraft_day"),
    (fleet, "watched_event_days"),
    (fleet, "positive_days"),
    (fleet, "interruption_precursors"),
    (fleet, "maintenance_episodes"),
    (fleet, "days_to_next_interruption"),
    (fleet, "days_since_last_interruption"),
    (fleet, "repeated_interruptions"),
    (fleet, "subsystem_interruption_summary"),
    (fleet, "interruption_report_lag"),
    (fleet, "load_interruptions"),
    (fleet, "interruption_rate_per_flight_hour"),
    (fleet, "aircraft_data_coverage"),
    (fleet, "orphan_sensor_days"),
    (fleet, "kpi_days_without_samples"),
    (fleet, "cycles_vs_flight_files"),
    (fleet, "hours_vs_sensor_airtime"),
    (training, "build_training_matrix"),
    (training, "kpi_sensor_join"),
    (training, "matrix_round_trip"),
    (training, "cast_and_encode_matrix"),
    (training, "majority_baseline"),
    (training, "label_balance_by_aircraft"),
    (training, "feature_label_correlation"),
    (training, "feature_drift_monthly"),
    (training, "horizon_sensitivity"),
    (training, "subsystem_positive_days"),
    (training, "censored_horizon_days"),
    (scoring, "validate_prediction_requests"),
    (scoring, "request_features"),
]


@pytest.mark.parametrize("scale", ["sf001", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_job_matches_its_sql(spark, request, scale, module, name):
    tables = request.getfixturevalue(scale)
    statement = getattr(module, f"{name.upper()}_SQL")
    df = getattr(module, name)(spark, tables)
    assert_same(rows_of_spark(df), rows_of_sql(duck(tables), statement), df.columns)
