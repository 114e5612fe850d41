"""Streaming jobs: incremental versions of the batch jobs.

Every job reads a landing folder of Parquet files (new files are new
arrivals) with ``readStream`` and adds each micro-batch to a
:class:`Changelog`, which is exactly-once across restarts and keeps nothing in
the state store.  The ``checkpointLocation`` under ``state_dir`` records
progress: running a job again after a stop resumes from the last committed
micro-batch and gives the same final table as an unbroken run.

The rules are stated on each row's own timestamps (when it was received,
loaded or reported, and the day it belongs to), not on the order in which
micro-batches happen to see rows, so the final tables do not depend on how
arrivals are cut into batches.
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcast.config import HORIZON_DAYS, WATCHED_SUBSYSTEM
from fleetcast.functions.keys import (
    aircraft_from_file_name,
    file_day,
    line_day,
    line_time,
)
from fleetcast.operators import requests as rops
from fleetcast.operators.dealing import tasks_for
from fleetcast.operators.model import predict_classes
from fleetcast.operators.interruptions import check_horizon, filter_subsystem
from fleetcast.operators.samples import quarantine_reason
from fleetcast.sources.files import write_by_day
from fleetcast.sources.store import path_exists
from fleetcast.sources.tables import (
    FLIGHT_SAMPLES_SCHEMA,
    INTERRUPTIONS_SCHEMA,
    PREDICTION_REQUESTS_SCHEMA,
    UTILIZATION_SCHEMA,
)
from fleetcast.streaming.changelog import Changelog, run_to_end

LINE_KEY = ["file_name", "line_no"]

ALERT_SCHEMA = (
    "request_id bigint, aircraft_id string, day date, flight_hours double, flight_cycles int, "
    "delayed_minutes double, sensor_avg double, status string, prediction string"
)


#: Arrivals taken in at once: by size, so that many small files don't make many micro-batches.
BATCH_BYTES = 512 << 20

#: Aircraft-days that are sent to all tasks, a few dozen bytes each, instead of moving the sensor lines to them.
MOST_SENT = 1_000_000


def read_landing(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """A stream of the Parquet files arriving in ``path``, by ``max_files`` at once or else by size."""
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if max_files is None else ("maxFilesPerTrigger", max_files)
    return spark.readStream.schema(schema).option(*limit).parquet(path)


def _latest_lines(spark: SparkSession, path: str) -> Changelog:
    """File lines as their latest delivery has them."""
    combine = {
        "sample_time": F.max_by("sample_time", "received_at"),
        "value": F.max_by("value", "received_at"),
        "received_at": F.max("received_at"),
    }
    schema = "file_name string, line_no int, sample_time string, value double, received_at timestamp_ntz"
    return Changelog(spark, path, LINE_KEY, combine, schema, shrinks=False)


def stream_flight_ingest(spark: SparkSession, landing: str, state_dir: str, max_files: int | None = None) -> DataFrame:
    """Keep the typed readings table current as flight file lines arrive.

    A re-delivery replaces the earlier version of its lines.  After the stream
    has caught up, the readings (lines with a day) are written partitioned by
    day and the other lines to a quarantine folder with the reason.
    """
    log = _latest_lines(spark, f"{state_dir}/lines")
    arrivals = read_landing(spark, landing, FLIGHT_SAMPLES_SCHEMA, max_files)
    # Both tables are written from the merged lines, which are combined once.
    current = log.follow(arrivals, f"{state_dir}/checkpoint", most_batches=1)
    typed = current.select(
        "file_name",
        "line_no",
        aircraft_from_file_name("file_name").alias("aircraft_id"),
        file_day("file_name").alias("file_day"),
        line_day("sample_time").alias("day"),
        "value",
        "received_at",
        "sample_time",
    )
    readings = typed.where(F.col("day").isNotNull()).drop("sample_time")
    out = f"{state_dir}/tables-{uuid.uuid4().hex}"
    write_by_day(readings, f"{out}/readings", tasks_for(current))
    typed.where(F.col("day").isNull()).select(
        "file_name", "line_no", "sample_time", "received_at", quarantine_reason("sample_time").alias("reason")
    ).write.parquet(f"{out}/quarantine")
    return spark.read.schema(readings.schema).parquet(f"{out}/readings").select(readings.columns)


def stream_daily_sensor_mean(
    spark: SparkSession, landing: str, state_dir: str, allowed_hours: int = 72, max_files: int | None = None
) -> DataFrame:
    """Daily sensor means kept current as lines arrive, with a lateness allowance.

    A delivery of a line is on time when it arrives at most
    ``allowed_hours`` after the end of the line's day.  Each line counts
    once, from its latest on-time delivery, which replaces earlier ones; a line
    with no on-time delivery is counted as late, on the day of its latest delivery.
    """
    deadline = F.date_add("day", 1).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(allowed_hours))
    rows = (
        read_landing(spark, landing, FLIGHT_SAMPLES_SCHEMA, max_files)
        .withColumn("day", line_day("sample_time"))
        .where(F.col("day").isNotNull())
        .select(
            *LINE_KEY,
            F.col("day").alias("timely_day"),
            F.col("value").alias("timely_value"),
            F.when(F.col("received_at") <= deadline, F.col("received_at")).alias("timely_at"),
            F.col("day").alias("latest_day"),
            F.col("received_at").alias("latest_at"),
        )
    )
    combine = {
        "timely_day": F.max_by("timely_day", "timely_at"),
        "timely_value": F.max_by("timely_value", "timely_at"),
        "timely_at": F.max("timely_at"),
        "latest_day": F.max_by("latest_day", "latest_at"),
        "latest_at": F.max("latest_at"),
    }
    schema = (
        "file_name string, line_no int, timely_day date, timely_value double, timely_at timestamp_ntz, "
        "latest_day date, latest_at timestamp_ntz"
    )
    log = Changelog(spark, f"{state_dir}/lines", LINE_KEY, combine, schema, shrinks=False)
    current = log.follow(rows, f"{state_dir}/checkpoint")
    on_time = F.col("timely_at").isNotNull()
    day = F.when(on_time, F.col("timely_day")).otherwise(F.col("latest_day"))
    value = F.when(on_time, F.col("timely_value"))
    return current.groupBy(aircraft_from_file_name("file_name").alias("aircraft_id"), day.alias("day")).agg(
        F.avg(value).alias("sensor_avg"),
        F.count(value).alias("samples"),
        F.count_if(~on_time).alias("late_lines"),
    )


def stream_positive_days(
    spark: SparkSession,
    landing: str,
    state_dir: str,
    subsystem: str = WATCHED_SUBSYSTEM,
    horizon: int = HORIZON_DAYS,
    max_files: int | None = None,
) -> DataFrame:
    """Keep the Maintenance-horizon days current as interruption reports arrive.

    However late a report arrives, it adds its horizon; each positive day keeps
    the earliest event day it leads to.
    """
    h = check_horizon(horizon)
    events = filter_subsystem(read_landing(spark, landing, INTERRUPTIONS_SCHEMA, max_files), subsystem).where(
        F.col("start_time").isNotNull()
    ).select("aircraft_id", F.to_date("start_time").alias("next_event_day"))
    first, last = F.date_sub("next_event_day", h - 1), F.col("next_event_day")
    days = events.select("aircraft_id", "next_event_day", F.explode(F.sequence(first, last)).alias("day"))
    schema = "aircraft_id string, day date, next_event_day date"
    combine = {"next_event_day": F.min("next_event_day")}
    log = Changelog(spark, f"{state_dir}/positive_days", ["aircraft_id", "day"], combine, schema)
    return log.follow(days, f"{state_dir}/checkpoint")


def stream_interruption_counts(
    spark: SparkSession, landing: str, state_dir: str, allowed_hours: int = 48, max_files: int | None = None
) -> DataFrame:
    """Daily interruption counts per subsystem by start day.

    A report counts for its start day when it is entered at most
    ``allowed_hours`` after the day ends; later reports are counted as
    dropped.  A day's counted figures are therefore final once its allowance
    has passed.  After each run, the days whose allowance has passed by the
    newest report seen, and that no earlier run closed, are added to
    ``final_days``; reports that come in later still raise ``late_dropped`` in
    the returned table.
    """
    deadline = F.date_add("day", 1).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(allowed_hours))
    late = (F.col("reported_at") > deadline).cast("long")
    reports = (
        read_landing(spark, landing, INTERRUPTIONS_SCHEMA, max_files)
        .where(F.col("start_time").isNotNull() & F.col("subsystem").isNotNull())
        .withColumn("day", F.to_date("start_time"))
        .select("day", "subsystem", "aircraft_id", (1 - late).alias("counted"), late.alias("dropped"), F.col("reported_at").alias("last_report"))
    )
    combine = {"counted": F.sum("counted"), "dropped": F.sum("dropped"), "last_report": F.max("last_report")}
    schema = "day date, subsystem string, aircraft_id string, counted bigint, dropped bigint, last_report timestamp_ntz"
    log = Changelog(spark, f"{state_dir}/counts", ["day", "subsystem", "aircraft_id"], combine, schema)
    current = log.follow(reports, f"{state_dir}/checkpoint")
    counts = current.groupBy("day", "subsystem").agg(
        F.coalesce(F.sum("counted"), F.lit(0)).alias("reports"),
        F.coalesce(F.sum("dropped"), F.lit(0)).alias("late_dropped"),
        F.count_if((F.col("counted") > 0) & F.col("aircraft_id").isNotNull()).alias("aircraft"),
    )
    seen_until = current.agg(F.max("last_report")).first()[0]
    closed = counts.where(deadline <= F.lit(seen_until).cast("timestamp_ntz"))
    final = f"{state_dir}/final_days"
    if path_exists(spark, final):
        closed = closed.join(spark.read.schema(counts.schema).parquet(final), ["day", "subsystem"], "left_anti")
    closed.write.mode("append").parquet(final)
    return counts


def stream_late_delivery_counts(
    spark: SparkSession, landing: str, state_dir: str, late_hours: int = 24, max_files: int | None = None
) -> DataFrame:
    """Hourly counts of flight file deliveries and of late ones.

    A delivery is a distinct (file, arrival time), wherever its lines land; it is
    late when it arrives more than ``late_hours`` after its last sample.
    """
    rows = read_landing(spark, landing, FLIGHT_SAMPLES_SCHEMA, max_files).select(
        "file_name", "received_at", line_time("sample_time").alias("last_sample"), F.lit(1).cast("long").alias("lines")
    )
    combine = {"last_sample": F.max("last_sample"), "lines": F.sum("lines")}
    schema = "file_name string, received_at timestamp_ntz, last_sample timestamp_ntz, lines bigint"
    log = Changelog(spark, f"{state_dir}/deliveries", ["file_name", "received_at"], combine, schema)
    current = log.follow(rows, f"{state_dir}/checkpoint")
    is_late = F.coalesce(
        F.col("received_at") > F.col("last_sample") + F.make_dt_interval(F.lit(0), F.lit(late_hours)), F.lit(False)
    )
    return current.groupBy(F.date_trunc("hour", "received_at").cast("timestamp_ntz").alias("window_start")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if(is_late).alias("late"),
        F.sum("lines").alias("lines"),
    )


def stream_feature_rows(
    spark: SparkSession, samples_landing: str, util_landing: str, state_dir: str, max_files: int | None = None
) -> DataFrame:
    """Training feature rows kept current as KPI rows and flight files arrive.

    Two streams feed two logs: the latest delivery of each sensor line, and
    every KPI row as loaded (an append-only log, so repeated KPI rows stay
    separate).  The feature rows are the KPI rows joined to the daily means
    of the lines arrived so far.
    """
    arrivals = read_landing(spark, samples_landing, FLIGHT_SAMPLES_SCHEMA, max_files)
    lines = _latest_lines(spark, f"{state_dir}/lines").follow(arrivals, f"{state_dir}/lines_checkpoint")

    util = read_landing(spark, util_landing, UTILIZATION_SCHEMA, max_files)
    util_path = f"{state_dir}/kpi_rows"

    def append_kpis(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{util_path}/batch={int(batch_id)}")

    run_to_end(util.writeStream.outputMode("append").foreachBatch(append_kpis), f"{state_dir}/kpi_checkpoint")
    arrived = path_exists(spark, util_path)
    kpis = spark.read.schema(UTILIZATION_SCHEMA).parquet(util_path) if arrived else spark.createDataFrame([], UTILIZATION_SCHEMA)
    daily = (
        lines.withColumn("day", line_day("sample_time"))
        .where(F.col("day").isNotNull())
        .groupBy(aircraft_from_file_name("file_name").alias("aircraft_id"), "day")
        .agg(F.avg("value").alias("sensor_avg"))
    )
    return kpis.select("aircraft_id", "day", "flight_hours", "flight_cycles", "delayed_minutes").join(
        daily, ["aircraft_id", "day"], "inner"
    )


def means_as_of(keys: DataFrame, samples: DataFrame) -> DataFrame:
    """``samples`` and ``sensor_avg`` of the files named for each request, as delivered by then.

    A delivery of a line counts until the line's next one arrives.  Lines that count over the
    same time are summed first, so each request meets a few sums instead of all lines.
    """
    named = samples.select(
        *LINE_KEY, "value", "received_at", aircraft_from_file_name("file_name").alias("aircraft_id"), F.substring("file_name", 1, 6).alias("day_token")
    )
    files = ["aircraft_id", "day_token"]
    wanted = keys.select(*files).where("day_token IS NOT NULL").distinct()
    if wanted.count() <= MOST_SENT:
        wanted = F.broadcast(wanted)
    dealt = named.join(wanted, files, "left_semi").repartition(tasks_for(samples), "file_name")
    # Rows of a line with the same arrival time are copies.
    deliveries = dealt.groupBy(*files, *LINE_KEY, "received_at").agg(F.first("value").alias("value"))
    until = F.lead("received_at").over(Window.partitionBy("file_name", "line_no").orderBy("received_at"))
    sums = deliveries.withColumn("until", until).groupBy(*files, "received_at", "until").agg(F.count("value").alias("n"), F.sum("value").alias("total"))
    current = (F.col("received_at") <= F.col("requested_at")) & (F.col("until").isNull() | (F.col("until") > F.col("requested_at")))
    return keys.join(sums, files).where(current).groupBy("request_id").agg(
        F.sum("n").alias("samples"), F.try_divide(F.sum("total"), F.sum("n")).alias("sensor_avg")
    )


def features_as_of(requests: DataFrame, util: DataFrame, samples: DataFrame) -> DataFrame:
    """Request features using only KPI rows and lines that had arrived by the request.

    Visibility is per request: KPI rows loaded and sensor rows received at
    or before ``requested_at``.  Files are chosen by the day and aircraft in
    their name; each visible file line counts once, from its latest visible
    delivery.
    """
    req = rops.parse_requests(requests).withColumn("day_token", F.date_format("day", "ddMMyy"))
    keys = req.select("request_id", "aircraft_id", "day", "day_token", "requested_at")
    kpi = util.join(keys, ["aircraft_id", "day"], "inner").where(F.col("loaded_at") <= F.col("requested_at"))
    kpi_pick = kpi.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("kpi_rows"),
        F.max(F.struct("loaded_at", "flight_hours", "flight_cycles", "delayed_minutes")).alias("cur"),
    )
    means = means_as_of(keys.drop("day"), samples)
    return req.join(kpi_pick, "request_id", "left").join(means, "request_id", "left").select(
        "request_id",
        "aircraft_id",
        "day",
        F.coalesce("kpi_rows", F.lit(0)).cast("bigint").alias("kpi_rows"),
        F.col("cur.flight_hours").alias("flight_hours"),
        F.col("cur.flight_cycles").alias("flight_cycles"),
        F.col("cur.delayed_minutes").alias("delayed_minutes"),
        F.coalesce("samples", F.lit(0)).cast("bigint").alias("samples"),
        "sensor_avg",
    )


def stream_maintenance_alerts(
    spark: SparkSession,
    landing: str,
    util: DataFrame,
    samples: DataFrame,
    model: PipelineModel,
    state_dir: str,
    max_files: int | None = None,
) -> DataFrame:
    """Score each prediction request as it arrives, with the data arrived by then.

    The tree is loaded once by the caller and shared by all micro-batches.
    Each request is scored once; a re-run of a micro-batch rewrites the same
    alerts.
    """
    columns = ["aircraft_id", "day", "flight_hours", "flight_cycles", "delayed_minutes", "sensor_avg", "status", "prediction"]
    combine = {c: F.first(c) for c in columns}  # a request is scored once
    log = Changelog(spark, f"{state_dir}/alerts", ["request_id"], combine, ALERT_SCHEMA)

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        feats = rops.request_status(features_as_of(batch, util, samples))
        scored = predict_classes(model, feats, F.col("status") == F.lit(rops.STATUS_OK))
        log.write(scored.select("request_id", *columns), batch_id)

    requests = read_landing(spark, landing, PREDICTION_REQUESTS_SCHEMA, max_files)
    run_to_end(requests.writeStream.foreachBatch(score_batch), f"{state_dir}/checkpoint")
    return log.read()
