"""Small hand-made tables with known answers (made up for the tests)."""

from __future__ import annotations

import datetime as dt

from fleetcast.sources.tables import (
    FLIGHT_SAMPLES_SCHEMA,
    INTERRUPTIONS_SCHEMA,
    PREDICTION_REQUESTS_SCHEMA,
    UTILIZATION_SCHEMA,
)

T0 = dt.datetime(2024, 3, 10, 8, 0)

# file, sample time, value -- one delivery each, line numbers by order.
FLIGHT_LINES = [
    ("290224-1-XY-AAA.csv", "2024-02-29 09:00:00", 5.0),
    ("290224-1-XY-AAA.csv", "2024-02-29 09:05:00", None),
    ("010324-1-XY-AAA.csv", "2024-03-01 08:00:00", 10.0),
    ("010324-1-XY-AAA.csv", "2024-03-01 08:05:00", 20.5),
    ("010324-1-XY-AAA.csv", "2024-03-01 08:10:00", 29.5),
    ("010324-2-XY-AAA.csv", "2024-03-01 23:55:00", 100.0),
    ("010324-2-XY-AAA.csv", "2024-03-02 00:00:00", 50.0),
    ("070324-1-XY-AAA.csv", "2024-03-07 12:00:00", 70.0),
    ("080324-1-XY-AAA.csv", "2024-03-08 12:00:00", 80.0),
    ("010324-1-XY-AAB.csv", "2024-03-01 12:00:00", 1.0),
    ("020324-1-XY-AAB.csv", "2024-03-02 12:00:00", 2.0),
]

UTILIZATION = [
    ("XY-AAA", dt.date(2024, 2, 29), 1.0, 1, 0.0),
    ("XY-AAA", dt.date(2024, 3, 1), 4.5, 2, 15.0),
    ("XY-AAA", dt.date(2024, 3, 2), 0.5, 1, 0.0),
    ("XY-AAA", dt.date(2024, 3, 3), 2.0, 1, 0.0),
    ("XY-AAA", dt.date(2024, 3, 7), 3.0, 1, 90.0),
    ("XY-AAA", dt.date(2024, 3, 8), 2.5, 1, 5.0),
    ("XY-AAB", dt.date(2024, 3, 1), 1.5, 1, 0.0),
]

INTERRUPTIONS = [
    ("XY-AAA", dt.datetime(2024, 3, 7, 6, 0, 0), "3453"),
    ("XY-AAA", dt.datetime(2024, 3, 7, 23, 59, 59), "3453"),
    ("XY-AAB", dt.datetime(2024, 3, 2, 10, 0, 0), "2100"),
    ("XY-AAC", dt.datetime(2024, 3, 3, 10, 0, 0), "3453"),
    ("XY-AAC", dt.datetime(2024, 3, 5, 10, 0, 0), "3453"),
]

# (aircraft, day, sensor_avg, label) of the expected matrix.
EXPECTED_MATRIX = {
    ("XY-AAA", dt.date(2024, 2, 29)): (5.0, "NonMaintenance"),
    ("XY-AAA", dt.date(2024, 3, 1)): (40.0, "Maintenance"),
    ("XY-AAA", dt.date(2024, 3, 2)): (50.0, "Maintenance"),
    ("XY-AAA", dt.date(2024, 3, 7)): (70.0, "Maintenance"),
    ("XY-AAA", dt.date(2024, 3, 8)): (80.0, "NonMaintenance"),
    ("XY-AAB", dt.date(2024, 3, 1)): (1.0, "NonMaintenance"),
}


def flight_rows():
    out, counters = [], {}
    for name, t, v in FLIGHT_LINES:
        counters[name] = counters.get(name, 0) + 1
        out.append((name, counters[name], t, v, T0))
    return out


def write_tables(spark, folder: str, samples=None, util=None, events=None, requests=None) -> str:
    """Write the four source tables to ``folder`` and return it."""
    samples = flight_rows() if samples is None else samples
    util = [(*u, T0) for u in UTILIZATION] if util is None else util
    events = (
        [(i + 1, a, s, sub, "Delay", 30, T0) for i, (a, s, sub) in enumerate(INTERRUPTIONS)]
        if events is None
        else events
    )
    requests = [] if requests is None else requests
    spark.createDataFrame(samples, FLIGHT_SAMPLES_SCHEMA).write.mode("overwrite").parquet(
        f"{folder}/flight_samples.parquet"
    )
    spark.createDataFrame(util, UTILIZATION_SCHEMA).write.mode("overwrite").parquet(f"{folder}/utilization.parquet")
    spark.createDataFrame(events, INTERRUPTIONS_SCHEMA).write.mode("overwrite").parquet(
        f"{folder}/interruptions.parquet"
    )
    spark.createDataFrame(requests, PREDICTION_REQUESTS_SCHEMA).write.mode("overwrite").parquet(
        f"{folder}/prediction_requests.parquet"
    )
    return folder
