"""Forecasts from delivered files in separate runs, and every job without a usable row."""

from __future__ import annotations

import datetime as dt

import pytest

from fleetcast.plans import comparison, scoring, training

from .fixtures import FLIGHT_LINES, INTERRUPTIONS, UTILIZATION, write_tables


def _write_flights(*folders):
    files: dict[str, list[str]] = {}
    for name, time, value in FLIGHT_LINES:
        files.setdefault(name, []).append(f"{time};{'' if value is None else value}")
    for k, (name, lines) in enumerate(sorted(files.items())):
        with open(f"{folders[k % len(folders)]}/{name}", "w", encoding="utf-8") as file:
            file.write("\n".join(["date;Value", *lines]))


def _extracts(spark):
    kpis = spark.createDataFrame(UTILIZATION, "aircraftid string, timeid date, flighthours double, flightcycles int, delayedminutes double")
    return kpis, spark.createDataFrame(INTERRUPTIONS, "aircraftregistration string, starttime timestamp_ntz, subsystem string")


REQUESTS = [(1, "XY-AAA", "2024-03-01"), (2, "XY-AAA", "2024-03-01"), (3, "XY-AAA", "2024-3-1"), (4, "XY-AAB", "2024-03-02"), (5, "XY-AAA", "2024-03-03")]


def _files_opened(df) -> int:
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves().iterator()
    while leaves.hasNext():
        leaf = leaves.next()
        if leaf.metrics().contains("numFiles"):
            return leaf.metrics().apply("numFiles").value()
    return 0


def test_without_usable_rows_every_job_answers(spark, tmp_path):
    util = [(a, d, None, c, m, dt.datetime(2024, 3, 10)) for a, d, _, c, m in UTILIZATION]
    requests = [(*r, dt.datetime(2024, 4, 1)) for r in REQUESTS]
    tables = write_tables(spark, str(tmp_path), util=util, requests=requests)
    figures = training.train_maintenance_tree(spark, tables).first()
    assert (figures["n_train"], figures["n_test"], figures["n_excluded"], figures["tp"], figures["accuracy"]) == (0, 0, 6, 0, None)
    for job in (scoring.predict_maintenance_requests, scoring.run_forecast_from_stage):
        rows = job(spark, tables).collect()
        assert sorted(r["request_id"] for r in rows) == [1, 2, 3, 4, 5] and {r["prediction"] for r in rows} == {None}
    assert scoring.predict_aircraft_day(spark, tables).first()["status"] == "null_feature"
    assert {r["prediction"] for r in scoring.score_fleet_day(spark, tables).collect()} == {None}
    assert scoring.request_outcomes(spark, tables).count() == 0
    assert {r["n"] for r in training.confusion_counts(spark, tables).collect()} == {0}
    assert {r["support"] for r in training.classification_metrics(spark, tables).collect()} == {0}
    assert {r["importance"] for r in training.tree_feature_importance(spark, tables).collect()} == {0.0}
    assert training.tree_roc_auc(spark, tables).first()["auc"] is None
    assert training.evaluate_by_aircraft_holdout(spark, tables).first()["n_train"] == 0
    assert training.tune_tree_depth(spark, tables).count() == 0
    assert training.walk_forward_backtest(spark, tables).count() == 0
    assert comparison.tree_leaf_rules(spark, tables).count() == 0
