"""Approximate jobs stay within their stated error of a brute-force answer
computed with pandas on the collected sample rows."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from fleetcast.plans import fleet, scoring, sensors
from fleetcast.plans.lines import clean_lines_table
from fleetcast.sources.tables import read_utilization


@pytest.fixture(scope="module")
def lines_pd(spark, sf001):
    return clean_lines_table(spark, sf001).select("aircraft_id", "day", "value").toPandas()


def _rank_ok(values: np.ndarray, got: float, q: float, tol: float) -> bool:
    v = np.sort(values)
    n = len(v)
    ranks = np.nonzero(v == got)[0] + 1
    if len(ranks) == 0:
        return False
    lo, hi = (q - tol) * n, (q + tol) * n
    if math.floor(hi) >= math.ceil(lo):
        return bool(((ranks >= lo) & (ranks <= hi)).any())
    target = q * n
    best = min(range(1, n + 1), key=lambda r: abs(r - target))
    return bool(np.abs(ranks - target).min() <= abs(best - target) + 1)


def test_approx_quantiles_within_one_percent_of_rank(spark, sf001, lines_pd):
    got = sensors.approx_sensor_quantiles(spark, sf001).toPandas()
    vals = lines_pd.dropna(subset=["value"])
    for row in got.itertuples():
        v = vals.loc[vals.aircraft_id == row.aircraft_id, "value"].to_numpy()
        assert row.samples == len(v)
        assert row.p50 <= row.p90 <= row.p99
        for q, x in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert _rank_ok(v, x, q, 0.01)


def test_approx_daily_median_within_one_percent_of_rank(spark, sf001, lines_pd):
    got = sensors.approx_daily_sensor_median(spark, sf001).toPandas()
    vals = lines_pd.dropna(subset=["value"])
    groups = {k: g["value"].to_numpy() for k, g in vals.groupby(["aircraft_id", "day"])}
    assert len(got) == len(groups)
    for row in got.itertuples():
        v = groups[(row.aircraft_id, row.day)]
        assert row.samples == len(v)
        assert _rank_ok(v, row.median_approx, 0.5, 0.01)


def test_approx_distinct_within_five_percent(spark, sf001):
    got = {r.month: r for r in fleet.approx_distinct_aircraft_monthly(spark, sf001).collect()}
    util = read_utilization(spark, sf001).toPandas()
    util["month"] = pd.to_datetime(util["day"]).dt.to_period("M").dt.start_time.dt.date
    exact = util.groupby("month")["aircraft_id"].nunique()
    for month, n in exact.items():
        assert abs(got[month].kpi_aircraft - n) <= 0.05 * n


def test_top_aircraft_shares_respect_the_threshold(spark, sf001):
    got = sensors.approx_top_aircraft_by_samples(spark, sf001).toPandas()
    assert (got.share_estimate >= 0.045).all()
    shares = got.groupby("month")["share_estimate"].sum()
    assert (shares <= 1.0 + 1e-9).all()


def test_score_fleet_day_laws(spark, sf001):
    out = scoring.score_fleet_day(spark, sf001)
    rows = out.collect()
    assert len(rows) == len({r.aircraft_id for r in rows})
    assert len({r.day for r in rows}) <= 1
    for r in rows:
        has_null = any(getattr(r, c) is None for c in ("flight_hours", "flight_cycles", "delayed_minutes", "sensor_avg"))
        assert (r.prediction is None) == has_null
        assert r.prediction in (None, "Maintenance", "NonMaintenance")
