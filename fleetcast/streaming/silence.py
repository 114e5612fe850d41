"""Alerts for aircraft that have stopped delivering flight files.

Each micro-batch adds its arrivals to a log and raises an alert for every aircraft that
is silent by then, as the arrivals of all aircraft tell the time.  The silences
themselves, with the aircraft's return, are read from the log of arrivals, so they come
out right in whatever order the files land.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcast.functions.keys import aircraft_from_file_name
from fleetcast.sources.tables import FLIGHT_SAMPLES_SCHEMA
from fleetcast.streaming.changelog import Changelog, run_to_end
from fleetcast.streaming.jobs import read_landing


def _later(time: str, hours: int) -> Column:
    return F.col(time) + F.make_dt_interval(F.lit(0), F.lit(hours))


def silences(arrivals: DataFrame, limit_hours: int) -> DataFrame:
    """Gaps of more than ``limit_hours`` in ``arrivals(aircraft_id, received_at)``, up to the newest of all.

    ``resumed_at`` is NULL while an aircraft is silent.
    """
    newest = arrivals.agg(F.max("received_at").alias("newest"))
    resumed = F.lead("received_at").over(Window.partitionBy("aircraft_id").orderBy("received_at"))
    gaps = arrivals.select("aircraft_id", F.col("received_at").alias("silent_since"), _later("received_at", limit_hours).alias("alert_at"), resumed.alias("resumed_at"))
    return gaps.crossJoin(F.broadcast(newest)).where(F.coalesce("resumed_at", "newest") > F.col("alert_at")).drop("newest")


def stream_silent_aircraft(spark: SparkSession, landing: str, state_dir: str, limit_hours: int = 72, max_files: int | None = None) -> DataFrame:
    """One row per silence of more than ``limit_hours`` between an aircraft's arrivals.

    Every row counts as a sign of life, whatever it holds.  Time is the newest arrival
    of any aircraft.  Alerts go to ``alerts`` under ``state_dir`` with the micro-batch that
    finds the aircraft silent, before it returns; one repeated by a re-run is the same row.
    """
    log = Changelog(spark, f"{state_dir}/arrivals", ["aircraft_id", "received_at"], {"lines": F.sum("lines")}, "aircraft_id string, received_at timestamp_ntz, lines bigint")
    last = Changelog(spark, f"{state_dir}/last", ["aircraft_id"], {"received_at": F.max("received_at")}, "aircraft_id string, received_at timestamp_ntz")
    raised = {"alert_at": F.max("alert_at")}
    alerts = Changelog(spark, f"{state_dir}/alerts", ["aircraft_id", "silent_since"], raised, "aircraft_id string, silent_since timestamp_ntz, alert_at timestamp_ntz")

    def take_in(batch: DataFrame, batch_id: int) -> None:
        log.write(batch, batch_id)
        last.write(spark.read.schema(log.schema).parquet(f"{log.path}/batch={int(batch_id)}"), batch_id)
        alerts.write(silences(last.read(), limit_hours), batch_id)

    rows = read_landing(spark, landing, FLIGHT_SAMPLES_SCHEMA, max_files).select(
        aircraft_from_file_name("file_name").alias("aircraft_id"), "received_at", F.lit(1).cast("long").alias("lines")
    )
    run_to_end(rows.writeStream.foreachBatch(take_in), f"{state_dir}/checkpoint")
    return silences(log.read().select("aircraft_id", "received_at"), limit_hours)
