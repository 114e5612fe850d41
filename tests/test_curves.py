"""Sensor-curve jobs against exhaustive search, naive recomputation and exact ranks."""

from __future__ import annotations

import datetime as dt
import random
import statistics
from collections import defaultdict

import numpy as np
import pytest

from fleetcast.functions import sql
from fleetcast.plans import curves, sensors
from fleetcast.sources.store import read_marker
from fleetcast.workspace import work_dir

from .compare import duck
from .fixtures import T0, flight_rows, write_tables


@pytest.fixture(scope="module", params=["sf001", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def _alarms(days, values):
    """The rule told value by value, with a list for each sum."""
    found, begin = [], 0
    while True:
        size = 30
        while begin + size < len(values) and len(set(values[begin : begin + size])) == 1:
            size += 1
        base = values[begin : begin + size]
        if len(base) < 30 or len(set(base)) == 1:
            return found
        mean, spread = statistics.fmean(base), statistics.stdev(base)
        up, down = [0.0], [0.0]
        for k in range(begin + size, len(values)):
            z = (values[k] - mean) / spread
            up.append(max(0.0, up[-1] + z - 0.5))
            down.append(max(0.0, down[-1] - z - 0.5))
            if max(up[-1], down[-1]) > 5:
                sums = up if up[-1] > 5 else down
                first = k - (len(sums) - 1 - max(i for i, x in enumerate(sums) if x == 0)) + 1
                found.append((days[k], "up" if sums is up else "down", days[first], mean, statistics.fmean(values[first : k + 1])))
                begin = k + 1
                break
        else:
            return found


def test_level_shifts_follow_the_rule(spark, tables):
    daily = duck(tables).execute(f"SELECT aircraft_id, day, sensor_avg FROM ({sensors.DAILY_SENSOR_MEAN_SQL}) WHERE sensor_avg IS NOT NULL ORDER BY ALL").fetchall()
    own = defaultdict(list)
    for aircraft, day, value in daily:
        own[aircraft].append((day, value))
    events = duck(tables).execute("SELECT DISTINCT aircraft_id, CAST(start_time AS DATE) FROM interruptions WHERE subsystem = '3453' AND start_time IS NOT NULL").fetchall()
    expected = {(a, *alarm[:3]): alarm[3:] for a, rows in own.items() for alarm in _alarms(*map(list, zip(*rows, strict=True)))}
    rows = curves.sensor_level_shifts(spark, tables).collect()
    assert {tuple(r[:4]): tuple(r[4:6]) for r in rows} == {k: pytest.approx(v) for k, v in expected.items()} and len(rows) == len(expected)
    for r in rows:
        assert r["maintenance_followed"] == any(a == r["aircraft_id"] and 0 <= (d - r["alarm_day"]).days <= 6 for a, d in events)


def test_planted_shifts_are_found():
    random = np.random.default_rng(1)
    values = random.normal(50, 1, 300)
    values[200:] += 3
    found = curves.level_shifts(list(range(300)), values)
    assert [f[1] for f in found if 200 <= f[0] < 206] == ["up"]
    assert curves.level_shifts(list(range(300)), np.full(300, 7.0)) == []


def test_bands_lie_within_a_hundredth_of_the_ranks(spark, tables):
    own = defaultdict(list)
    for aircraft, month, value in duck(tables).execute(
        f"SELECT {sql.AIRCRAFT}, date_trunc('month', {sql.LINE_DAY}), value FROM ({sql.LATEST_LINES}) WHERE {sql.LINE_DAY} IS NOT NULL AND value IS NOT NULL"
    ).fetchall():
        own[aircraft, month.year * 12 + month.month].append(value)
    rows = curves.sensor_operating_band(spark, tables).collect()
    assert {(r["aircraft_id"], r["month"].year * 12 + r["month"].month) for r in rows} == set(own) and len(rows) == len(own)
    for r in rows:
        at = r["month"].year * 12 + r["month"].month
        window = np.sort(np.concatenate([own.get((r["aircraft_id"], at - k), []) for k in range(12)]))
        n = len(window)
        assert r["samples"] == n
        for name, q in (("low", 0.05), ("middle", 0.5), ("high", 0.95)):
            first, last = np.searchsorted(window, r[name]) + 1, np.searchsorted(window, r[name], side="right")
            away = max(first - q * n, q * n - last, 0)
            nearest = min(abs(k - q * n) for k in range(1, n + 1)) if n < 200 else 0
            assert last >= first and away <= max(0.01 * n, nearest) + 1e-9


def test_unchanged_months_are_answered_from_summaries(spark, tmp_path):
    tables = write_tables(spark, str(tmp_path))
    first = {(r["aircraft_id"], r["month"]): r for r in curves.sensor_operating_band(spark, tables).collect()}
    marker = f"{work_dir(spark, tables, 'sensor_sketches')}/_complete"
    before = read_marker(spark, marker)["months"]
    more = spark.createDataFrame([("020424-1-XY-AAA.csv", 1, "2024-04-02 10:00:00", 60.0, T0)], "file_name string, line_no int, sample_time string, value double, received_at timestamp_ntz")
    more.write.mode("append").parquet(f"{tables}/flight_samples.parquet")
    rows = {(r["aircraft_id"], r["month"]): r for r in curves.sensor_operating_band(spark, tables).collect()}
    after = read_marker(spark, marker)["months"]
    assert {m: p for m, p in after.items() if m in before} == before and set(after) - set(before) == {"0424"}
    april = rows.pop(("XY-AAA", dt.date(2024, 4, 1)))
    assert rows == first and april["samples"] == 9 and (april["low"], april["middle"], april["high"]) == (5.0, 50.0, 100.0)


def test_phases_equal_an_exhaustive_search():
    choose = random.Random(3)
    for _ in range(300):
        values = [choose.choice([1.1, 1.2, 1.3, 5.0, 9.7]) for _ in range(choose.randint(3, 12))]
        whole = [round(v * 10) for v in values]

        def gain(i, j, whole=whole):
            from fractions import Fraction

            return sum(Fraction(sum(part) ** 2, len(part)) for part in (whole[:i], whole[i:j], whole[j:]))

        cuts = [(i, j) for i in range(1, len(values) - 1) for j in range(i + 1, len(values))]
        assert curves.phase_cuts(np.array(values)) == max(cuts, key=lambda c: (gain(*c), -c[0], -c[1]))


def test_phases_cover_each_flight(spark, tables):
    samples = dict(duck(tables).execute(f"SELECT file_name, count(value) FROM ({sql.LATEST_LINES}) GROUP BY 1 HAVING count(value) > 2").fetchall())
    found = defaultdict(dict)
    for r in curves.flight_phases(spark, tables).collect():
        found[r["file_name"]][r["phase"]] = r
    assert {name: sum(r["samples"] for r in phases.values()) for name, phases in found.items()} == samples
    assert all(p[1]["last_line"] < p[2]["first_line"] <= p[2]["last_line"] < p[3]["first_line"] for p in found.values())


def _walked(a, b):
    cost = {}
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            before = [cost[c] for c in ((i - 1, j), (i, j - 1), (i - 1, j - 1)) if c in cost]
            cost[i, j] = abs(x - y) + (min(before) if before else 0)
    return cost[len(a) - 1, len(b) - 1]


def test_distance_equals_filling_the_whole_table():
    choose = np.random.default_rng(6)
    for _ in range(200):
        a, b = (choose.integers(0, 9, choose.integers(1, 9)).astype(float) for _ in range(2))
        assert curves.warping_distance(a, b) == _walked(a, b) == curves.warping_distance(b, a)


def test_curves_of_different_lengths_are_compared_together(monkeypatch):
    monkeypatch.setattr(curves, "VALUES_AT_ONCE", 40)
    choose = np.random.default_rng(7)
    a, b = ([choose.integers(0, 9, choose.integers(1, 12)).astype(float) for _ in range(100)] for _ in range(2))
    assert curves.warping_distances(a, b).tolist() == [_walked(x, y) for x, y in zip(a, b, strict=True)]


def test_nearest_past_flights_equal_comparing_all(spark, tmp_path):
    tables = write_tables(spark, str(tmp_path))
    own = defaultdict(list)
    for name, line, time, value, _ in flight_rows():
        if value is not None:
            own[name].append((time, value))
    rows = curves.similar_past_flights(spark, tables, nearest=3).orderBy("aircraft_id", "rank").collect()
    latest = {"XY-AAA": "080324-1-XY-AAA.csv", "XY-AAB": "020324-1-XY-AAB.csv"}
    expected = []
    for aircraft, name in latest.items():
        others = [(_walked([v for _, v in own[name]], [v for _, v in curve]), other) for other, curve in own.items() if aircraft in other and other != name]
        expected += [(aircraft, name, k + 1, other, distance) for k, (distance, other) in enumerate(sorted(others)[:3])]
    assert [tuple(r[:5]) for r in rows] == expected
    assert {r["past_file"]: r["maintenance_followed"] for r in rows}["070324-1-XY-AAA.csv"] is True
