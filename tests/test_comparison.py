"""Forecasts of the past, other models, and the tree in words."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fleetcast.config import FEATURES
from fleetcast.operators import model as mdl
from fleetcast.operators.matrix import build_training_matrix
from fleetcast.operators.samples import clean_lines
from fleetcast.plans import comparison, history, nightly, training
from fleetcast.sources.files import MATRIX_SCHEMA
from fleetcast.sources.tables import read_flight_samples, read_interruptions, read_utilization

from .compare import assert_same, rows_of_spark
from .fixtures import EXPECTED_MATRIX, write_tables


def test_monthly_rows_equal_the_matrix_of_what_had_arrived(spark, odd):
    samples, util, events = read_flight_samples(spark, odd), read_utilization(spark, odd), read_interruptions(spark, odd)
    known = history.monthly_training_rows(samples, util, events, dt.date(2025, 12, 1)).persist()
    for month in (dt.date(2024, 3, 1), dt.date(2025, 1, 1), dt.date(2025, 12, 1)):
        first = F.lit(month).cast("timestamp_ntz")
        whole = build_training_matrix(
            util.where(F.col("loaded_at") < first), clean_lines(samples.where(F.col("received_at") < first)), events.where(F.col("reported_at") < first)
        )
        columns = MATRIX_SCHEMA.fieldNames()
        found = known.where(F.col("tree_month") == F.lit(month)).select(*columns)
        assert found.count() > 0
        assert_same(rows_of_spark(found), rows_of_spark(mdl.usable(whole).select(*columns)))


def test_history_keeps_every_matrix_row(spark, scratch_dir):
    # All rows arrive in March, so no tree exists before April.
    found = history.scored_matrix_history(spark, write_tables(spark, scratch_dir))
    assert {(r.aircraft_id, r.day): (r.sensor_avg, r.label) for r in found.collect()} == EXPECTED_MATRIX
    assert found.where("prediction IS NOT NULL OR training_rows <> 0").count() == 0


def test_warnings_before_an_interruption(spark):
    # Forecasts and reports made up for the test; the second interruption has no forecast.
    day = dt.date(2024, 3, 10)
    events = [("A", dt.datetime(2024, 3, 10, 8), "3453"), ("A", dt.datetime(2024, 3, 10, 8), "3453"), ("B", dt.datetime(2024, 3, 10), "3453")]
    scored = [("A", 7, "Maintenance"), ("A", 6, "Maintenance"), ("A", 4, "Maintenance"), ("A", 4, "NonMaintenance"), ("A", 1, "NonMaintenance"), ("A", 0, None)]
    found = history.warning_lead(
        spark.createDataFrame(events, "aircraft_id string, start_time timestamp_ntz, subsystem string"),
        spark.createDataFrame([(a, day - dt.timedelta(n), p) for a, n, p in scored], "aircraft_id string, day date, prediction string"),
    )
    rows = {r.aircraft_id: tuple(r)[3:] for r in found.collect()}
    assert rows == {"A": (3, 2, day - dt.timedelta(6), 6), "B": (0, 0, None, None)}


def test_leaves_cover_each_row_once_with_the_class_of_the_tree(spark, sf001):
    rules = comparison.tree_leaf_rules(spark, sf001).collect()
    rows = mdl.usable(training.saved_matrix(spark, sf001))
    scored = mdl.predict_classes(training.saved_tree(spark, sf001), rows, F.lit(True)).select(*FEATURES, "prediction").collect()
    assert sum(r.matrix_rows for r in rules) == len(scored)
    for row in scored:
        inside = [
            r for r in rules
            if all((r[2 * i] is None or x > r[2 * i]) and (r[2 * i + 1] is None or x <= r[2 * i + 1]) for i, x in enumerate(row[:4]))
        ]
        assert [r.prediction for r in inside] == [row.prediction]


def test_classifiers_share_their_rows(spark, sf001):
    rows = comparison.compare_classifiers(spark, sf001).collect()
    assert {r.model for r in rows} == set(comparison.classifiers())
    assert len({(r.n_train, r.n_test, r.tn + r.fp, r.fn + r.tp) for r in rows}) == 1
    assert all(r.accuracy > 0.8 for r in rows)


def test_one_class_is_always_predicted(spark):
    rows = [(f"XY-{i:03}", dt.date(2024, 3, 1), 1.0, 1, 0.0, float(i), "Maintenance") for i in range(50)]
    for r in comparison.compare_on_split(spark.createDataFrame(rows, MATRIX_SCHEMA)).collect():
        assert r.tp == r.n_test > 0 and r.recall_maintenance == 1.0
    assert all(r.n_test == 0 and r.accuracy is None for r in comparison.compare_on_split(spark.createDataFrame([], MATRIX_SCHEMA)).collect())


def test_added_features_keep_the_matrix(spark, sf001):
    found = comparison.tree_depth_features(spark, sf001)
    assert_same(rows_of_spark(found.select(*MATRIX_SCHEMA.fieldNames())), rows_of_spark(training.saved_matrix(spark, sf001)))
    judged = F.col("base_prediction").isNotNull() & F.col("extended_prediction").isNotNull()
    assert found.where(judged != F.coalesce(F.col("part") == "test", F.lit(False))).count() == 0


def test_nightly_forecast_in_steps_equals_one_run(spark, scratch_dir):
    late = write_tables(spark, scratch_dir)
    assert nightly.nightly_fleet_forecast(spark, late, "2024-03-01T00:00:00").count() == 0
    rows = nightly.nightly_fleet_forecast(spark, late).collect()
    assert {(r.aircraft_id, r.day, r.sensor_avg) for r in rows} == {
        ("XY-AAA", dt.date(2024, 3, 8), 80.0), ("XY-AAB", dt.date(2024, 3, 1), 1.0),
    }
    assert all(r.prediction in ("Maintenance", "NonMaintenance") for r in rows)
