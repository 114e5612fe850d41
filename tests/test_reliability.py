"""Jobs over the interruption log against their SQL and against corrected reports."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetcast.plans import reliability, training

from .compare import assert_same, duck, rows_of_spark, rows_of_sql
from .fixtures import INTERRUPTIONS, T0, write_tables


@pytest.mark.parametrize("scale", ["sf001", "odd"])
@pytest.mark.parametrize("name", ["interruption_free_days", "interruption_chains"])
def test_job_matches_its_sql(spark, request, scale, name):
    tables = request.getfixturevalue(scale)
    df = getattr(reliability, name)(spark, tables)
    assert_same(rows_of_spark(df), rows_of_sql(duck(tables), getattr(reliability, f"{name.upper()}_SQL")), df.columns)


def test_a_curve_worked_by_hand(spark):
    # Spells of 2, 3 and 3 days end with an event; those of 2 and 5 days are cut off.
    spells = spark.createDataFrame([("a", 2, True), ("a", 3, True), ("a", 3, True), ("a", 2, False), ("a", 5, False)], "part string, length int, ended boolean")
    rows = [(r["days"], r["at_risk"], r["events"], round(r["survival"], 6)) for r in reliability.survival_curve(spells, "part").orderBy("days").collect()]
    assert rows == [(0, 5, 0, 1.0), (2, 5, 1, 0.8), (3, 3, 2, round(0.8 / 3, 6))]


def test_corrected_reports_turn_the_rows_over(spark, tmp_path):
    # Reports typed badly on purpose.
    typed = [("xy-aaa ", INTERRUPTIONS[0][1], " 3453"), ("XY-AAB", dt.datetime(2024, 3, 2), "3453 "), ("XY-AAA", dt.datetime(2024, 3, 9), "34 53")]
    events = [(k, a, t, s, "Delay", 1, T0) for k, (a, t, s) in enumerate(typed)]
    tables = write_tables(spark, str(tmp_path / "typed"), events=events)
    rows = reliability.mislabelled_matrix_rows(spark, tables).collect()
    fixed = [(k, a.strip().upper(), t, s.strip(), "Delay", 1, T0) for k, (a, t, s) in enumerate(typed)]
    matrix = training.build_training_matrix(spark, write_tables(spark, str(tmp_path / "fixed"), events=fixed))
    expected = matrix.where(F.col("label") == "Maintenance").select("aircraft_id", "day").collect()
    assert sorted((r["aircraft_id"], r["day"]) for r in rows) == sorted(map(tuple, expected)) and len(rows) == 4
    assert {(r["aircraft_id"], tuple(r["report_ids"]), r["next_event_day"]) for r in rows} == {
        ("XY-AAA", (0,), dt.date(2024, 3, 7)), ("XY-AAB", (1,), dt.date(2024, 3, 2))
    }
