"""Jobs over the flight sensor lines.

Each function takes the folder holding the source tables and returns a
lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.functions import sql
from fleetcast.functions.keys import aircraft_from_file_name, line_day, month_start
from fleetcast.operators import samples as ops
from fleetcast.operators.dealing import tasks_for
from fleetcast.plans.lines import clean_lines_table, file_month
from fleetcast.sources.files import write_by_day
from fleetcast.sources.tables import read_flight_samples
from fleetcast.workspace import new_dir


def daily_sensor_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean sensor value per aircraft and calendar day, pooled over files."""
    return ops.daily_sensor_mean(ops.day_lines(clean_lines_table(spark, tables_dir)))


def sensor_daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spread of the sensor per aircraft-day, as candidate features."""
    return ops.sensor_daily_stats(ops.day_lines(clean_lines_table(spark, tables_dir)))


def sensor_daily_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median and 95th percentile per aircraft-day."""
    return ops.sensor_daily_median(ops.day_lines(clean_lines_table(spark, tables_dir)))


def approx_daily_sensor_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median per aircraft-day, within one percent of rank."""
    return ops.approx_daily_sensor_median(ops.day_lines(clean_lines_table(spark, tables_dir)))


def approx_sensor_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 50th/90th/99th percentiles of each aircraft's values."""
    return ops.approx_sensor_quantiles(clean_lines_table(spark, tables_dir))


def sensor_value_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of each aircraft's values in bins of width five."""
    return ops.sensor_value_histogram(clean_lines_table(spark, tables_dir))


def sensor_anomaly_days(spark: SparkSession, tables_dir: str, z: float = 3.0) -> DataFrame:
    """Aircraft-days whose mean lies more than ``z`` deviations from the usual.

    The per-aircraft level (mean and population deviation of its daily
    means) is an aggregation joined back; the deviation takes two passes
    over the aircraft's sorted daily means, which number at most one per
    calendar day.
    """
    daily = daily_sensor_mean(spark, tables_dir).where(F.col("sensor_avg").isNotNull())
    per_aircraft = daily.groupBy("aircraft_id").agg(
        F.count(F.lit(1)).alias("days"), ops.sorted_values("sensor_avg").alias("_means")
    )
    total = F.aggregate(F.col("_means"), F.lit(0.0), lambda acc, x: acc + x)
    level = per_aircraft.withColumn("aircraft_mean", total / F.col("days"))
    level = level.withColumn(
        "aircraft_std",
        F.sqrt(ops.squared_deviations(F.col("_means"), F.col("aircraft_mean")) / F.col("days")),
    ).where((F.col("days") >= 2) & (F.col("aircraft_std") > 0))
    scored = daily.join(level.drop("_means"), "aircraft_id").withColumn(
        "z", (F.col("sensor_avg") - F.col("aircraft_mean")) / F.col("aircraft_std")
    )
    return scored.where(F.abs("z") > F.lit(z)).select(
        "aircraft_id", "day", "sensor_avg", "aircraft_mean", "aircraft_std", "z"
    )


def dedupe_flight_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per file line from its latest delivery, with its copy count."""
    return ops.dedupe_flight_samples(clean_lines_table(spark, tables_dir))


def flight_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row per flight file."""
    return ops.flight_summary(clean_lines_table(spark, tables_dir))


def midnight_crossing_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose lines fall on more than one calendar day."""
    return ops.midnight_crossing_flights(clean_lines_table(spark, tables_dir))


def file_day_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose name day differs from their first line's day."""
    return ops.file_day_mismatch(clean_lines_table(spark, tables_dir))


def late_file_deliveries(spark: SparkSession, tables_dir: str, threshold_hours: float = 24.0) -> DataFrame:
    """Files first delivered more than a day after their last sample."""
    return ops.late_file_deliveries(read_flight_samples(spark, tables_dir), threshold_hours)


def sampling_interval_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sampling intervals used by each aircraft's files."""
    return ops.sampling_interval_profile(clean_lines_table(spark, tables_dir))


def redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files delivered more than once, and whether the deliveries agree."""
    return ops.redelivered_files(read_flight_samples(spark, tables_dir))


def invalid_file_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose names break the naming rule the keys rely on."""
    return ops.invalid_file_names(clean_lines_table(spark, tables_dir))


def approx_top_aircraft_by_samples(spark: SparkSession, tables_dir: str, share: float = 0.05) -> DataFrame:
    """Per month, aircraft holding at least ``share`` of the month's lines.

    Every line occurrence counts (repeated deliveries included).  Counting
    per (month, aircraft) is combined map-side into one row per pair and
    partition, which is already far below the line count, so the counts are
    exact -- well inside the allowed error.
    """
    rows = read_flight_samples(spark, tables_dir).select(
        month_start(line_day("sample_time")).alias("month"),
        aircraft_from_file_name("file_name").alias("aircraft_id"),
    ).where(F.col("month").isNotNull())
    counts = rows.groupBy("month", "aircraft_id").agg(F.count(F.lit(1)).alias("lines"))
    totals = counts.groupBy("month").agg(F.sum("lines").alias("n"))
    return (
        counts.join(totals, "month")
        .where(F.col("lines") >= F.lit(share) * F.col("n"))
        .select(
            "month",
            "aircraft_id",
            F.col("lines").cast("double").alias("lines_estimate"),
            (F.col("lines") / F.col("n")).alias("share_estimate"),
        )
    )


def flight_files_for_aircraft_day(
    spark: SparkSession,
    tables_dir: str,
    aircraft: str | None = None,
    day: dt.date | str | None = None,
) -> DataFrame:
    """Sensor mean of one aircraft's files for one day, chosen by file name.

    The files are those named ``<DDMMYY>-...-<aircraft>.csv``; the prefix
    test is pushed into the scan, which opens the files' month only.
    Exactly one row, even when nothing matches.  Without arguments the
    aircraft-day of the first well-formed prediction request is used.
    """
    if aircraft is None or day is None:
        from fleetcast.plans.scoring import first_requested_aircraft_day

        aircraft, day = first_requested_aircraft_day(spark, tables_dir)
    day = dt.date.fromisoformat(str(day))
    token = day.strftime("%d%m%y")
    lines = clean_lines_table(spark, tables_dir).where(
        (F.col("file_month") == file_month(F.lit(token)))
        & F.col("file_name").startswith(token)
        & (F.col("aircraft_id") == F.lit(aircraft))
    )
    return ops.sensor_mean(lines).select(
        F.lit(aircraft).alias("aircraft_id"),
        F.lit(day).alias("day"),
        "files",
        "samples",
        "sensor_avg",
    )


def ingest_flight_samples(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load delivered lines into a typed readings table partitioned by day.

    Each file line is written once, from its latest delivery; lines without
    a readable day go to a quarantine folder with a reason.  Returns the
    readings table as written.
    """
    out = out_dir or new_dir(spark, tables_dir, "readings")
    lines = clean_lines_table(spark, tables_dir)
    readings = lines.where(F.col("day").isNotNull()).select(
        "file_name", "line_no", "aircraft_id", "file_day", "day", "value", "received_at"
    )
    quarantine = lines.where(F.col("day").isNull()).select(
        "file_name", "line_no", "sample_time", "received_at", ops.quarantine_reason("sample_time").alias("reason")
    )
    write_by_day(readings, f"{out}/table", tasks_for(lines))
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.schema(readings.schema).parquet(f"{out}/table").select(readings.columns)


# DuckDB statements of what the jobs above return, over the
# source tables registered as views under their names.

DAILY_SENSOR_MEAN_SQL = sql.DAILY_MEANS

SENSOR_DAILY_STATS_SQL = f"""
SELECT aircraft_id, day, count(value) AS samples, count(*) - count(value) AS missing,
       min(value) AS min_value, max(value) AS max_value, stddev_samp(value) AS std_value
FROM ({sql.DAY_LINES}) GROUP BY aircraft_id, day
"""

SENSOR_DAILY_MEDIAN_SQL = f"""
WITH g AS (
  SELECT aircraft_id, day, count(value) AS samples, list_sort(list(value)) AS v
  FROM ({sql.DAY_LINES}) WHERE value IS NOT NULL GROUP BY aircraft_id, day),
p AS (SELECT *, CAST(0.5 AS DOUBLE) * (samples - 1) AS p50, CAST(0.95 AS DOUBLE) * (samples - 1) AS p95 FROM g)
SELECT aircraft_id, day, samples,
       v[CAST(floor(p50) AS BIGINT) + 1] + (p50 - floor(p50))
         * (v[least(CAST(floor(p50) AS BIGINT) + 2, samples)] - v[CAST(floor(p50) AS BIGINT) + 1]) AS median_value,
       v[CAST(floor(p95) AS BIGINT) + 1] + (p95 - floor(p95))
         * (v[least(CAST(floor(p95) AS BIGINT) + 2, samples)] - v[CAST(floor(p95) AS BIGINT) + 1]) AS p95_value
FROM p
"""

SENSOR_ANOMALY_DAYS_SQL = f"""
WITH d AS (SELECT aircraft_id, day, sensor_avg FROM ({sql.DAILY_MEANS}) WHERE sensor_avg IS NOT NULL),
g AS (SELECT aircraft_id, count(*) AS n, list_sort(list(sensor_avg)) AS v FROM d GROUP BY aircraft_id),
m AS (SELECT aircraft_id, n, v, list_reduce(v, lambda a, b: a + b, 0.0) / n AS aircraft_mean FROM g),
lvl AS (SELECT aircraft_id, n, aircraft_mean,
               sqrt(list_reduce(list_transform(v, lambda x: (x - aircraft_mean) * (x - aircraft_mean)),
                                lambda a, b: a + b, 0.0) / n) AS aircraft_std FROM m)
SELECT d.aircraft_id, d.day, d.sensor_avg, lvl.aircraft_mean, lvl.aircraft_std,
       (d.sensor_avg - lvl.aircraft_mean) / lvl.aircraft_std AS z
FROM d JOIN lvl USING (aircraft_id)
WHERE lvl.n >= 2 AND lvl.aircraft_std > 0
  AND abs((d.sensor_avg - lvl.aircraft_mean) / lvl.aircraft_std) > 3
"""

DEDUPE_FLIGHT_SAMPLES_SQL = """
SELECT file_name, line_no, arg_max_null(sample_time, received_at) AS sample_time,
       arg_max_null(value, received_at) AS value, max(received_at) AS received_at, count(*) AS copies
FROM flight_samples GROUP BY file_name, line_no
"""

SENSOR_VALUE_HISTOGRAM_SQL = f"""
WITH v AS (
  SELECT {sql.AIRCRAFT} AS aircraft_id,
         CAST(CASE WHEN value < 0 THEN -5 WHEN value >= 200 THEN 200
                   ELSE floor(value / 5) * 5 END AS DOUBLE) AS bin_low
  FROM ({sql.LATEST_LINES}) WHERE value IS NOT NULL)
SELECT aircraft_id, bin_low, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY aircraft_id) AS share
FROM v GROUP BY aircraft_id, bin_low
"""

FLIGHT_SUMMARY_SQL = f"""
WITH l AS (SELECT file_name, line_no, value, {sql.LINE_TIME} AS t FROM ({sql.LATEST_LINES}))
SELECT file_name, {sql.AIRCRAFT} AS aircraft_id, {sql.FILE_DAY} AS file_day,
       count(*) AS lines, count(value) AS samples, min(t) AS first_time, max(t) AS last_time,
       date_diff('second', min(t), max(t)) / 60.0 AS duration_minutes, avg(value) AS mean_value
FROM l GROUP BY file_name
"""

MIDNIGHT_CROSSING_FLIGHTS_SQL = f"""
WITH l AS (SELECT file_name, {sql.LINE_DAY} AS day FROM ({sql.LATEST_LINES})),
f AS (SELECT file_name, min(day) AS first_day, max(day) AS last_day FROM l
      WHERE day IS NOT NULL GROUP BY file_name)
SELECT f.file_name, {sql.AIRCRAFT} AS aircraft_id, {sql.FILE_DAY} AS file_day, first_day, last_day,
       (SELECT count(*) FROM l WHERE l.file_name = f.file_name AND l.day > f.first_day) AS next_day_lines
FROM f WHERE last_day > first_day
"""

FILE_DAY_MISMATCH_SQL = f"""
WITH l AS (SELECT file_name, line_no, {sql.LINE_DAY} AS day FROM ({sql.LATEST_LINES})),
f AS (SELECT file_name, arg_min(day, line_no) AS first_line_day FROM l
      WHERE day IS NOT NULL GROUP BY file_name)
SELECT file_name, {sql.FILE_DAY} AS file_day, first_line_day,
       coalesce({sql.FILE_DAY_SWAPPED} = first_line_day, false) AS swapped
FROM f WHERE {sql.FILE_DAY} IS NULL OR {sql.FILE_DAY} <> first_line_day
"""

LATE_FILE_DELIVERIES_SQL = f"""
WITH f AS (
  SELECT file_name, max({sql.LINE_TIME}) AS last_sample, min(received_at) AS first_received,
         count(DISTINCT received_at) AS deliveries
  FROM flight_samples GROUP BY file_name)
SELECT file_name, {sql.AIRCRAFT} AS aircraft_id, last_sample, first_received,
       date_diff('second', last_sample, first_received) / 3600.0 AS lateness_hours, deliveries
FROM f WHERE last_sample IS NOT NULL
  AND date_diff('second', last_sample, first_received) / 3600.0 > 24
"""

SAMPLING_INTERVAL_PROFILE_SQL = f"""
WITH l AS (SELECT file_name, line_no, {sql.LINE_TIME} AS t FROM ({sql.LATEST_LINES})),
lines AS (SELECT file_name, count(*) AS lines FROM l GROUP BY file_name),
g AS (SELECT file_name, date_diff('second', lag(t) OVER (PARTITION BY file_name ORDER BY line_no), t) AS gap
      FROM l WHERE t IS NOT NULL),
c AS (SELECT file_name, gap, count(*) AS n FROM g WHERE gap IS NOT NULL GROUP BY file_name, gap),
m AS (SELECT file_name, gap AS interval_s FROM c
      QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY n DESC, gap ASC) = 1)
SELECT {sql.AIRCRAFT} AS aircraft_id, interval_s, count(*) AS files, sum(lines) AS lines
FROM m JOIN lines USING (file_name) GROUP BY aircraft_id, interval_s
"""

REDELIVERED_FILES_SQL = """
WITH d AS (SELECT DISTINCT file_name, received_at, line_no, sample_time, value FROM flight_samples),
per_delivery AS (SELECT file_name, received_at, count(*) AS n FROM d GROUP BY file_name, received_at),
per_file AS (SELECT file_name, count(*) AS deliveries, min(received_at) AS first_received,
                    max(received_at) AS last_received, min(n) AS smallest
             FROM per_delivery GROUP BY file_name HAVING count(*) >= 2),
u AS (SELECT file_name, count(*) AS union_lines FROM
        (SELECT DISTINCT file_name, line_no, sample_time, value FROM d) GROUP BY file_name),
ln AS (SELECT file_name, count(DISTINCT line_no) AS lines FROM d GROUP BY file_name)
SELECT p.file_name, deliveries, first_received, last_received, lines, smallest = union_lines AS same_content
FROM per_file p JOIN u USING (file_name) JOIN ln USING (file_name)
"""

INVALID_FILE_NAMES_SQL = f"""
WITH n AS (SELECT file_name, count(DISTINCT line_no) AS lines FROM flight_samples GROUP BY file_name),
r AS (SELECT file_name, lines,
        CASE WHEN NOT suffix(file_name, '.csv') THEN 'extension'
             WHEN {sql.FILE_DAY} IS NULL THEN 'day_token'
             WHEN substr(file_name, 7, 1) <> '-'
               OR (CASE WHEN length(file_name) >= 11 THEN substr(file_name, length(file_name) - 10, 1)
                        ELSE '' END) <> '-' THEN 'separator'
             WHEN NOT regexp_full_match({sql.AIRCRAFT}, '[A-Z]{{2}}-[A-Z]{{3}}') THEN 'aircraft'
        END AS reason FROM n)
SELECT file_name, reason, lines FROM r WHERE reason IS NOT NULL
"""

APPROX_TOP_AIRCRAFT_BY_SAMPLES_SQL = f"""
WITH r AS (SELECT date_trunc('month', {sql.LINE_DAY}) AS month, {sql.AIRCRAFT} AS aircraft_id
           FROM flight_samples WHERE {sql.LINE_DAY} IS NOT NULL),
c AS (SELECT CAST(month AS DATE) AS month, aircraft_id, count(*) AS lines FROM r GROUP BY ALL),
t AS (SELECT month, sum(lines) AS n FROM c GROUP BY month)
SELECT month, aircraft_id, CAST(lines AS DOUBLE) AS lines_estimate, lines / n AS share_estimate
FROM c JOIN t USING (month) WHERE lines >= 0.05 * n
"""

FLIGHT_FILES_FOR_AIRCRAFT_DAY_SQL = f"""
WITH target AS (
  SELECT aircraft_id AS a, {sql.REQUESTED_DAY} AS d FROM prediction_requests
  WHERE {sql.REQUESTED_DAY} IS NOT NULL ORDER BY request_id LIMIT 1),
l AS (SELECT x.* FROM ({sql.LATEST_LINES}) x, target
      WHERE substr(file_name, 1, 6) = strftime(target.d, '%d%m%y') AND {sql.AIRCRAFT} = target.a)
SELECT target.a AS aircraft_id, target.d AS day, (SELECT count(DISTINCT file_name) FROM l) AS files,
       (SELECT count(value) FROM l) AS samples, (SELECT avg(value) FROM l) AS sensor_avg
FROM target
"""

INGEST_FLIGHT_SAMPLES_SQL = f"""
SELECT file_name, line_no, {sql.AIRCRAFT} AS aircraft_id, {sql.FILE_DAY} AS file_day,
       {sql.LINE_DAY} AS day, value, received_at
FROM ({sql.LATEST_LINES}) WHERE {sql.LINE_DAY} IS NOT NULL
"""
