"""Jobs that score aircraft-days with the saved tree, and the staged runner."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.config import HORIZON_DAYS
from fleetcast.functions import sql
from fleetcast.functions.keys import day_token
from fleetcast.functions.labels import label_from_flag
from fleetcast.operators import model as mdl
from fleetcast.operators.interruptions import positive_days
from fleetcast.operators import requests as rops
from fleetcast.operators.utilization import latest_utilization
from fleetcast.plans import training
from fleetcast.plans.lines import clean_lines_table, lines_of_day, lines_of_files
from fleetcast.sources.files import load_model
from fleetcast.sources.store import read_marker, write_marker
from fleetcast.sources.tables import read_interruptions, read_prediction_requests, read_utilization
from fleetcast.workspace import new_dir, work_dir

STAGES = ("sources", "matrix", "model")


def first_requested_aircraft_day(spark: SparkSession, tables_dir: str) -> tuple[str, dt.date]:
    """Aircraft and day of the first request whose day is well formed.

    Used as the default target of single aircraft-day lookups.
    """
    row = (
        rops.parse_requests(read_prediction_requests(spark, tables_dir))
        .where(F.col("day").isNotNull())
        .orderBy("request_id")
        .select("aircraft_id", "day")
        .first()
    )
    if row is None:
        raise ValueError("no prediction request with a well-formed day")
    return row["aircraft_id"], row["day"]


def validate_prediction_requests(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed requests with their status; requests that are not ok are set aside."""
    checked = rops.validate_requests(
        read_prediction_requests(spark, tables_dir), read_utilization(spark, tables_dir)
    )
    out = out_dir or new_dir(spark, tables_dir, "request_quarantine")
    checked.where(F.col("status") != F.lit(rops.STATUS_OK)).write.mode("overwrite").parquet(out)
    return checked


def requested_lines(spark: SparkSession, tables_dir: str, requests: DataFrame) -> DataFrame:
    """Clean lines of the months that ``requests`` ask for."""
    return lines_of_files(spark, tables_dir, rops.parse_requests(requests).select(day_token("day").alias("day_token")))


def request_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features of every request, rebuilt from KPIs and the files named for it."""
    requests = read_prediction_requests(spark, tables_dir)
    return rops.request_features(
        requests, read_utilization(spark, tables_dir), requested_lines(spark, tables_dir, requests)
    )


def predict_maintenance_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each request with the saved tree (trained first if there is none)."""
    return score_requests(spark, tables_dir, training.saved_tree(spark, tables_dir))


def score_requests(spark: SparkSession, tables_dir: str, model: PipelineModel | None) -> DataFrame:
    """Score all requests with the given tree."""
    requests = read_prediction_requests(spark, tables_dir)
    return rops.predict_requests(
        model, requests, read_utilization(spark, tables_dir), requested_lines(spark, tables_dir, requests)
    )


def predict_aircraft_day(
    spark: SparkSession, tables_dir: str, aircraft: str | None = None, day: dt.date | str | None = None
) -> DataFrame:
    """Will one aircraft need unscheduled maintenance within the horizon of one day?

    One row: the features, a ``status`` that says what is missing, and the saved
    tree's ``prediction`` if it is ``ok``.  The filters on the aircraft, the day
    and the file names reach the scans.  By default the first request with a
    well-formed day is answered.
    """
    if aircraft is None or day is None:
        aircraft, day = first_requested_aircraft_day(spark, tables_dir)
    model = training.saved_tree(spark, tables_dir)
    request = spark.createDataFrame([(0, aircraft, str(day))], "request_id long, aircraft_id string, requested_day string")
    parsed = rops.parse_requests(request).first()["day"]
    util = read_utilization(spark, tables_dir).where((F.col("aircraft_id") == aircraft) & (F.col("day") == F.lit(parsed)))
    token = parsed.strftime("%d%m%y") if parsed else "no day"
    lines = requested_lines(spark, tables_dir, request).where(F.col("file_name").startswith(token))
    return rops.predict_requests(model, request, util, lines).drop("request_id")


def request_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each scored request's forecast came true.

    Every request scored ``ok`` by the saved tree is compared with what the
    interruption log shows afterwards: ``actual`` is ``Maintenance`` when a
    watched interruption started within the horizon of the requested day.
    ``correct`` tells whether the forecast matched.  Both are NULL when the horizon
    runs past the newest interruption of the log and none has started so far.  The positive days are
    joined on the aircraft-day, so no request meets the log more than once.
    """
    scored = predict_maintenance_requests(spark, tables_dir).where(F.col("status") == F.lit(rops.STATUS_OK))
    events = read_interruptions(spark, tables_dir)
    log_end = events.agg(F.to_date(F.max("start_time")).alias("end"))
    positive = positive_days(events).select(
        "aircraft_id", "day", F.lit(True).alias("_positive")
    )
    known = F.col("_positive").isNotNull() | (F.date_add("day", HORIZON_DAYS - 1) <= log_end.scalar())
    actual = F.when(known, label_from_flag(F.col("_positive").isNotNull()))
    return scored.join(positive, ["aircraft_id", "day"], "left").select(
        "request_id",
        "aircraft_id",
        "day",
        "prediction",
        actual.alias("actual"),
        (F.col("prediction") == actual).alias("correct"),
    )


def score_fleet_day(spark: SparkSession, tables_dir: str, day: dt.date | str | None = None) -> DataFrame:
    """Predict maintenance for every aircraft with KPIs and sensor lines on ``day``.

    Without a day, the latest day of the saved matrix (the days that have
    both) is scored.  Only the clean lines of that day are read: the month
    partition and the day's row-group statistics prune the rest.
    """
    model = training.saved_tree(spark, tables_dir)
    util = read_utilization(spark, tables_dir)
    if day is None:
        target = training.saved_matrix(spark, tables_dir).agg(F.max("day")).first()[0]
    else:
        target = dt.date.fromisoformat(str(day))
    if target is None:
        return spark.createDataFrame(
            [],
            "aircraft_id string, day date, flight_hours double, flight_cycles int, "
            "delayed_minutes double, sensor_avg double, prediction string",
        )
    lines = lines_of_day(clean_lines_table(spark, tables_dir), target)
    means = lines.groupBy("aircraft_id").agg(F.avg("value").alias("sensor_avg"))
    kpis = latest_utilization(util.where(F.col("day") == F.lit(target)), with_versions=False)
    rows = kpis.join(means, "aircraft_id", "inner")
    scored = mdl.predict_classes(model, rows, mdl.all_features())
    return scored.select(
        "aircraft_id",
        "day",
        "flight_hours",
        "flight_cycles",
        "delayed_minutes",
        "sensor_avg",
        "prediction",
    )


def resume_stage(spark: SparkSession, tables_dir: str) -> str:
    """The stage a stopped run should restart from: after the last output it saved."""
    run = read_marker(spark, _run_marker(spark, tables_dir)) or {"stage": "model", "matrix": None, "tree": None}
    matrix, tree = training.last_matrix(spark, tables_dir), training.last_tree(spark, tables_dir)
    if matrix is None or (run["stage"] == "sources" and run["matrix"] == matrix["path"]):
        return "sources"
    if tree is None or tree["table"] != matrix["path"] or (run["stage"] != "model" and run["tree"] == tree["path"]):
        return "matrix"
    return "model"


def _run_marker(spark: SparkSession, tables_dir: str) -> str:
    return work_dir(spark, tables_dir, "forecast", "_started")


def run_forecast_from_stage(spark: SparkSession, tables_dir: str, stage: str = "sources") -> DataFrame:
    """Run the forecast from a stage and score all requests.

    ``sources`` builds and saves the matrix, then trains and saves the tree;
    ``matrix`` reloads the saved matrix, trains and saves the tree; ``model``
    reloads the saved tree.  The outputs are those of
    :func:`~fleetcast.plans.training.build_training_matrix` and
    :func:`~fleetcast.plans.training.train_maintenance_tree`, so a stage can start
    from what those jobs saved.  A run first notes which outputs it found; after a
    stop, :func:`resume_stage` tells from that where to restart.  An unknown stage
    is rejected before anything is written.
    """
    if stage not in STAGES:
        raise ValueError(f"unknown stage {stage!r}; expected one of {', '.join(STAGES)}")
    matrix, tree = training.last_matrix(spark, tables_dir), training.last_tree(spark, tables_dir)
    if stage == "matrix" and matrix is None:
        raise RuntimeError("no complete saved matrix; run from stage 'sources'")
    if stage == "model" and tree is None:
        raise RuntimeError("no complete saved tree; run from stage 'matrix' or 'sources'")
    found = {"matrix": matrix and matrix["path"], "tree": tree and tree["path"]}
    write_marker(spark, _run_marker(spark, tables_dir), stage=stage, **found)
    if stage == "sources":
        training.build_training_matrix(spark, tables_dir)
    if stage != "model":
        training.fit_saved_matrix(spark, tables_dir)
    return score_requests(spark, tables_dir, load_model(training.last_tree(spark, tables_dir)["path"]))


# DuckDB statements of what the jobs above return, over the
# source tables registered as views under their names.

VALIDATE_PREDICTION_REQUESTS_SQL = f"""
WITH r AS (SELECT *, {sql.REQUESTED_DAY} AS day,
                  min(request_id) OVER (PARTITION BY aircraft_id, requested_day) AS first_request_id
           FROM prediction_requests),
k AS (SELECT DISTINCT aircraft_id FROM utilization)
SELECT request_id, r.aircraft_id, requested_day, day, k.aircraft_id IS NOT NULL AS known_aircraft,
       first_request_id,
       CASE WHEN day IS NULL THEN 'bad_day' WHEN k.aircraft_id IS NULL THEN 'unknown_aircraft'
            WHEN first_request_id <> request_id THEN 'repeat' ELSE 'ok' END AS status
FROM r LEFT JOIN k ON r.aircraft_id = k.aircraft_id
"""

REQUEST_FEATURES_SQL = f"""
WITH r AS (SELECT request_id, aircraft_id, {sql.REQUESTED_DAY} AS day FROM prediction_requests),
cur AS ({sql.RESOLVED_UTILIZATION}),
cnt AS (SELECT aircraft_id, day, count(*) AS kpi_rows FROM utilization GROUP BY ALL),
fm AS (SELECT {sql.AIRCRAFT} AS aircraft_id, substr(file_name, 1, 6) AS token,
              count(DISTINCT file_name) AS files, count(value) AS samples, avg(value) AS sensor_avg
       FROM ({sql.LATEST_LINES}) GROUP BY ALL)
SELECT r.request_id, r.aircraft_id, r.day, coalesce(cnt.kpi_rows, 0) AS kpi_rows,
       cur.flight_hours, cur.flight_cycles, cur.delayed_minutes,
       coalesce(fm.files, 0) AS files, coalesce(fm.samples, 0) AS samples, fm.sensor_avg
FROM r
LEFT JOIN cnt ON cnt.aircraft_id = r.aircraft_id AND cnt.day = r.day
LEFT JOIN cur ON cur.aircraft_id = r.aircraft_id AND cur.day = r.day
LEFT JOIN fm ON fm.aircraft_id = r.aircraft_id AND fm.token = strftime(r.day, '%d%m%y')
"""
