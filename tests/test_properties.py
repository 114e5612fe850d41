"""Laws of the labelling and averaging rules, checked on generated rows
(all rows are made up by the test)."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fleetcast.operators import interruptions as iops
from fleetcast.operators import matrix as mops
from fleetcast.operators import samples as sops
from fleetcast.sources.tables import FLIGHT_SAMPLES_SCHEMA, INTERRUPTIONS_SCHEMA

BASE = dt.date(2024, 2, 20)
T0 = dt.datetime(2024, 4, 1)
AIRCRAFT = ["XY-AAA", "XY-AAB", "xy-aaa"]

events = st.lists(
    st.tuples(st.sampled_from(AIRCRAFT), st.integers(0, 20), st.sampled_from(["3453", "2100", "3453 ", None])),
    max_size=12,
)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _events_df(spark, rows):
    data = [
        (i, a, dt.datetime.combine(BASE + dt.timedelta(days=d), dt.time(10)), s, "Delay", 10, T0)
        for i, (a, d, s) in enumerate(rows)
    ]
    return spark.createDataFrame(data, INTERRUPTIONS_SCHEMA)


def _features(spark):
    rows = [(a, BASE + dt.timedelta(days=d), 1.0, 1, 0.0, 5.0) for a in AIRCRAFT for d in range(0, 25)]
    return spark.createDataFrame(
        rows,
        "aircraft_id string, day date, flight_hours double, flight_cycles int, delayed_minutes double, sensor_avg double",
    )


@SETTINGS
@given(rows=events)
def test_labelling_keeps_rows_and_repeats_change_nothing(spark, rows):
    feats = _features(spark)
    once = mops.label_rows(feats, iops.positive_days(_events_df(spark, rows)))
    twice = mops.label_rows(feats, iops.positive_days(_events_df(spark, rows + rows)))
    assert once.count() == feats.count()
    assert once.exceptAll(twice).count() == 0


@SETTINGS
@given(rows=events, h=st.integers(1, 10))
def test_longer_horizon_never_removes_a_positive(spark, rows, h):
    ev = _events_df(spark, rows)
    short = iops.positive_days(ev, horizon=h).select("aircraft_id", "day")
    long = iops.positive_days(ev, horizon=h + 1).select("aircraft_id", "day")
    assert short.exceptAll(long).count() == 0


@SETTINGS
@given(
    values=st.lists(st.one_of(st.none(), st.floats(-50, 250, allow_nan=False).map(lambda v: round(v, 4))), min_size=1, max_size=15),
    cut=st.integers(0, 15),
)
def test_moving_lines_between_files_keeps_the_daily_mean(spark, values, cut):
    def lines(split):
        rows = []
        for i, v in enumerate(values):
            name = "010324-1-XY-AAA.csv" if i < split else "010324-2-XY-AAA.csv"
            rows.append((name, i + 1, f"2024-03-01 08:{i:02d}:00", v, T0))
        return sops.daily_sensor_mean(sops.day_lines(sops.clean_lines(spark.createDataFrame(rows, FLIGHT_SAMPLES_SCHEMA))))

    a = lines(0).select("sensor_avg", "samples").first()
    b = lines(min(cut, len(values))).select("sensor_avg", "samples").first()
    assert a.samples == b.samples == sum(v is not None for v in values)
    if a.samples:
        mean = math.fsum(v for v in values if v is not None) / a.samples
        assert math.isclose(a.sensor_avg, mean, rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(a.sensor_avg, b.sensor_avg, rel_tol=1e-9, abs_tol=1e-9)
    else:
        assert a.sensor_avg is None and b.sensor_avg is None


def test_tiny_values_and_nan_average_as_usual(spark):
    def mean(*values):
        rows = [("010324-1-XY-AAA.csv", i, "2024-03-01 08:00:00", v, T0) for i, v in enumerate(values)]
        return sops.daily_sensor_mean(sops.day_lines(sops.clean_lines(spark.createDataFrame(rows, FLIGHT_SAMPLES_SCHEMA)))).first().sensor_avg

    assert math.isclose(mean(1e-7, 3e-7), 2e-7)
    assert math.isnan(mean(1.0, math.nan))
