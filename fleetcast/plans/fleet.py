"""Jobs over utilization KPIs and interruption reports, and coverage checks
that compare them with the sensor lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.config import HORIZON_DAYS, WATCHED_SUBSYSTEM
from fleetcast.functions import sql
from fleetcast.functions.keys import (
    aircraft_from_file_name,
    file_day,
    line_day,
    month_start,
    seconds_between,
)
from fleetcast.operators import interruptions as iops
from fleetcast.operators import samples as sops
from fleetcast.operators import utilization as uops
from fleetcast.plans.lines import clean_lines_table
from fleetcast.sources.store import VersionedTable
from fleetcast.sources.tables import (
    UTILIZATION_SCHEMA,
    load_interruptions as read_subsystem_interruptions,
    read_flight_samples,
    read_interruptions,
    read_utilization,
)
from fleetcast.workspace import code_digest, work_dir


def resolved_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uops.latest_utilization(read_utilization(spark, tables_dir), with_versions=False)


def latest_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current KPI row per aircraft and day, with its version count."""
    return uops.latest_utilization(read_utilization(spark, tables_dir))


def load_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every KPI row, typed, with the number of rows sharing its aircraft-day."""
    return uops.load_utilization(read_utilization(spark, tables_dir))


def duplicate_utilization_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aircraft-days with more than one KPI row, and whether they agree."""
    return uops.duplicate_utilization_keys(read_utilization(spark, tables_dir))


def rolling_7day_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing seven-day workload per aircraft-day."""
    return uops.rolling_7day_utilization(resolved_utilization(spark, tables_dir))


def monthly_utilization_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly KPIs per aircraft, per month and in total."""
    return uops.monthly_utilization_rollup(resolved_utilization(spark, tables_dir))


def top_delay_aircraft_monthly(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ten aircraft with the most delayed minutes in each month."""
    return uops.top_delay_aircraft_monthly(resolved_utilization(spark, tables_dir), k)


def fleet_daily_totals(spark: SparkSession, tables_dir: str, subsystem: str = WATCHED_SUBSYSTEM) -> DataFrame:
    """Fleet-wide KPIs and interruptions per day."""
    return uops.fleet_daily_totals(
        resolved_utilization(spark, tables_dir), read_interruptions(spark, tables_dir), subsystem
    )


def lookup_aircraft_day(
    spark: SparkSession,
    tables_dir: str,
    aircraft: str | None = None,
    day: dt.date | str | None = None,
) -> DataFrame:
    """The warehouse KPI rows of one aircraft on one day.

    Both tests compare the raw columns with typed literals, so they are
    pushed into the scan.  Without arguments the aircraft-day of the first
    well-formed prediction request is looked up.
    """
    if aircraft is None or day is None:
        from fleetcast.plans.scoring import first_requested_aircraft_day

        aircraft, day = first_requested_aircraft_day(spark, tables_dir)
    day = dt.date.fromisoformat(str(day))
    return read_utilization(spark, tables_dir).where(
        (F.col("aircraft_id") == F.lit(aircraft)) & (F.col("day") == F.lit(day))
    ).select("aircraft_id", "day", "flight_hours", "flight_cycles", "delayed_minutes", "loaded_at")


def upsert_utilization(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Merge warehouse loads into a current KPI table keyed by aircraft-day.

    A load is the set of rows loaded on one calendar day.  Each run merges
    every load from the last applied one on, whose day may have brought more
    rows since, in one pass: the merge keeps the
    maximum under the current-row rule, which is associative and
    idempotent, so applying loads together, one by one, or twice gives the
    same table.  The new table and the last applied load date are committed
    together (see :class:`VersionedTable`); a run stopped before its commit
    leaves the previous table in force and is simply redone.
    """
    table = VersionedTable(
        spark, state_dir or work_dir(spark, tables_dir, f"utilization_current-{code_digest()}")
    )
    last = table.latest()
    util = read_utilization(spark, tables_dir)
    load_day = F.to_date("loaded_at")
    if last is not None and last.get("last_load") is not None:
        util = util.where(load_day >= F.lit(dt.date.fromisoformat(last["last_load"])))
    newest = util.agg(F.max(load_day)).first()[0]
    if newest is not None:
        current = table.read(UTILIZATION_SCHEMA)
        if current is None:
            current = spark.createDataFrame([], UTILIZATION_SCHEMA)
        merged = uops.merge_utilization(current, util)
        table.commit(merged, last_load=newest.isoformat())
    result = table.read(UTILIZATION_SCHEMA)
    if result is None:
        result = spark.createDataFrame([], UTILIZATION_SCHEMA)
    return result.select("aircraft_id", "day", "flight_hours", "flight_cycles", "delayed_minutes", "loaded_at")


def watched_event_days(spark: SparkSession, tables_dir: str, subsystem: str = WATCHED_SUBSYSTEM) -> DataFrame:
    """Distinct aircraft-days on which a watched interruption started."""
    return iops.watched_event_days(read_interruptions(spark, tables_dir), subsystem)


def interruption_precursors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subsystems whose interruptions tend to announce one of the watched subsystem."""
    return iops.interruption_precursors(read_interruptions(spark, tables_dir), read_utilization(spark, tables_dir))


def positive_days(
    spark: SparkSession, tables_dir: str, subsystem: str = WATCHED_SUBSYSTEM, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Aircraft-days within the horizon before a watched interruption."""
    return iops.positive_days(read_interruptions(spark, tables_dir), subsystem, horizon)


def maintenance_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive positive days per aircraft."""
    return iops.maintenance_episodes(positive_days(spark, tables_dir))


def days_to_next_interruption(spark: SparkSession, tables_dir: str, subsystem: str = WATCHED_SUBSYSTEM) -> DataFrame:
    """Days from each warehouse aircraft-day to the next watched interruption."""
    keys = read_utilization(spark, tables_dir).select("aircraft_id", "day").distinct()
    return iops.days_to_next_event(keys, watched_event_days(spark, tables_dir, subsystem))


def days_since_last_interruption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest interruption of any subsystem started by each warehouse day."""
    keys = read_utilization(spark, tables_dir).select("aircraft_id", "day").distinct()
    return iops.days_since_last_interruption(keys, read_interruptions(spark, tables_dir))


def repeated_interruptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interruptions entered more than once under different report ids."""
    return iops.repeated_interruptions(read_interruptions(spark, tables_dir))


def subsystem_interruption_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports, events, aircraft, duration and late reports per subsystem and kind."""
    return iops.subsystem_interruption_summary(read_interruptions(spark, tables_dir))


def interruption_report_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long after an interruption starts it is reported, per month."""
    return iops.interruption_report_lag(read_interruptions(spark, tables_dir))


def load_interruptions(spark: SparkSession, tables_dir: str, subsystem: str = WATCHED_SUBSYSTEM) -> DataFrame:
    """Typed reports of one subsystem, filtered in the scan."""
    return read_subsystem_interruptions(spark, tables_dir, subsystem)


def interruption_rate_per_flight_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interruptions per thousand flight hours per aircraft and month."""
    hours = resolved_utilization(spark, tables_dir).groupBy(
        "aircraft_id", month_start("day").alias("month")
    ).agg(F.sum("flight_hours").alias("flight_hours"))
    events = (
        read_interruptions(spark, tables_dir)
        .where(F.col("start_time").isNotNull())
        .groupBy("aircraft_id", month_start("start_time").alias("month"))
        .agg(F.count_distinct(F.struct("start_time", "subsystem")).alias("interruptions"))
    )
    joined = hours.join(events, ["aircraft_id", "month"], "full_outer")
    fh = F.coalesce("flight_hours", F.lit(0.0))
    n = F.coalesce("interruptions", F.lit(0)).cast("bigint")
    return joined.select(
        "aircraft_id",
        "month",
        fh.alias("flight_hours"),
        n.alias("interruptions"),
        F.when(fh != 0, n * F.lit(1000.0) / fh).alias("rate_per_1000h"),
    )


def approx_distinct_aircraft_monthly(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct aircraft reporting sensor data, KPIs and interruptions.

    HyperLogLog++ sketches with relative error ``rsd`` merge map-side; no
    set of ids is ever gathered.
    """
    sensor = (
        read_flight_samples(spark, tables_dir)
        .select(
            month_start(line_day("sample_time")).alias("month"),
            aircraft_from_file_name("file_name").alias("a"),
        )
        .where(F.col("month").isNotNull())
        .groupBy("month")
        .agg(F.approx_count_distinct("a", rsd).alias("sensor_aircraft"))
    )
    kpi = (
        read_utilization(spark, tables_dir)
        .groupBy(month_start("day").alias("month"))
        .agg(F.approx_count_distinct("aircraft_id", rsd).alias("kpi_aircraft"))
    )
    interrupted = (
        read_interruptions(spark, tables_dir)
        .where(F.col("start_time").isNotNull())
        .groupBy(month_start("start_time").alias("month"))
        .agg(F.approx_count_distinct("aircraft_id", rsd).alias("interrupted_aircraft"))
    )
    joined = sensor.join(kpi, "month", "full_outer").join(interrupted, "month", "full_outer")
    return joined.where(F.col("month").isNotNull()).select(
        "month",
        *[
            F.coalesce(c, F.lit(0)).cast("double").alias(c)
            for c in ("sensor_aircraft", "kpi_aircraft", "interrupted_aircraft")
        ],
    )


def _sensor_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (aircraft_id, day) with any sensor line, copies included."""
    return (
        read_flight_samples(spark, tables_dir)
        .select(aircraft_from_file_name("file_name").alias("aircraft_id"), line_day("sample_time").alias("day"))
        .where(F.col("day").isNotNull())
        .distinct()
    )


def aircraft_data_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per aircraft: days with KPIs, sensor lines, both, and interruption reports."""
    kpi = read_utilization(spark, tables_dir).select("aircraft_id", "day").distinct().withColumn("k", F.lit(True))
    sensor = _sensor_days(spark, tables_dir).withColumn("s", F.lit(True))
    days = kpi.join(sensor, ["aircraft_id", "day"], "full_outer").groupBy("aircraft_id").agg(
        F.count_if(F.col("k").isNotNull()).alias("kpi_days"),
        F.count_if(F.col("s").isNotNull()).alias("sensor_days"),
        F.count_if(F.col("k").isNotNull() & F.col("s").isNotNull()).alias("both_days"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )
    reports = read_interruptions(spark, tables_dir).groupBy("aircraft_id").agg(
        F.count(F.lit(1)).alias("interruption_reports")
    )
    return days.join(reports, "aircraft_id", "full_outer").select(
        "aircraft_id",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("kpi_days", "sensor_days", "both_days")],
        F.coalesce("interruption_reports", F.lit(0)).cast("bigint").alias("interruption_reports"),
        "first_day",
        "last_day",
    )


def orphan_sensor_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensor aircraft-days without any warehouse KPI row."""
    daily = sops.daily_sensor_mean(sops.day_lines(clean_lines_table(spark, tables_dir)))
    kpi = read_utilization(spark, tables_dir).select("aircraft_id", "day")
    return daily.join(kpi, ["aircraft_id", "day"], "left_anti").select("aircraft_id", "day", "samples", "files")


def kpi_days_without_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse aircraft-days with no sensor line on that day."""
    per_key = read_utilization(spark, tables_dir).groupBy("aircraft_id", "day").agg(
        F.count(F.lit(1)).alias("kpi_rows"),
        F.coalesce(F.bool_or(F.col("flight_cycles") > 0), F.lit(False)).alias("flew"),
    )
    return per_key.join(_sensor_days(spark, tables_dir), ["aircraft_id", "day"], "left_anti")


def _files_per_name_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct files per (aircraft, day named in the file), valid days only."""
    names = read_flight_samples(spark, tables_dir).select("file_name").distinct()
    return (
        names.select(
            aircraft_from_file_name("file_name").alias("aircraft_id"),
            file_day("file_name").alias("day"),
            "file_name",
        )
        .where(F.col("day").isNotNull())
        .groupBy("aircraft_id", "day")
        .agg(F.count(F.lit(1)).alias("files"))
    )


def cycles_vs_flight_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aircraft-days where warehouse cycles disagree with the number of files."""
    util = resolved_utilization(spark, tables_dir).select("aircraft_id", "day", "flight_cycles").withColumn(
        "has_kpi", F.lit(True)
    )
    joined = util.join(_files_per_name_day(spark, tables_dir), ["aircraft_id", "day"], "full_outer")
    files = F.coalesce("files", F.lit(0)).cast("bigint")
    has_kpi = F.coalesce("has_kpi", F.lit(False))
    cycles = F.col("flight_cycles")
    keep = (~has_kpi) | cycles.isNull() | (cycles.cast("bigint") != files)
    return joined.where(keep).select(
        "aircraft_id",
        "day",
        has_kpi.alias("has_kpi"),
        "flight_cycles",
        files.alias("files"),
        (files - cycles.cast("bigint")).alias("diff"),
    )


def hours_vs_sensor_airtime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse flight hours against the airborne time recorded in files."""
    lines = sops.timed_lines(clean_lines_table(spark, tables_dir))
    per_file = lines.groupBy("file_name").agg(
        F.count("line_time").alias("readable"),
        F.min("line_time").alias("first"),
        F.max("line_time").alias("last"),
    )
    airtime = F.when(F.col("readable") >= 2, seconds_between("first", "last")).otherwise(F.lit(0))
    per_day = (
        per_file.select(
            aircraft_from_file_name("file_name").alias("aircraft_id"),
            file_day("file_name").alias("day"),
            airtime.alias("airtime"),
        )
        .where(F.col("day").isNotNull())
        .groupBy("aircraft_id", "day")
        .agg(F.count(F.lit(1)).alias("files"), (F.sum("airtime") / F.lit(3600.0)).alias("airtime_hours"))
    )
    util = resolved_utilization(spark, tables_dir).select("aircraft_id", "day", "flight_hours")
    return util.join(per_day, ["aircraft_id", "day"], "inner").select(
        "aircraft_id",
        "day",
        "files",
        "airtime_hours",
        "flight_hours",
        (F.col("flight_hours") - F.col("airtime_hours")).alias("diff_hours"),
    )


# DuckDB statements of what the jobs above return, over the
# source tables registered as views under their names.

LATEST_UTILIZATION_SQL = f"""
WITH v AS (SELECT aircraft_id, day, count(DISTINCT (flight_hours, flight_cycles, delayed_minutes, loaded_at))
                  AS versions FROM utilization GROUP BY aircraft_id, day)
SELECT r.aircraft_id, r.day, r.flight_hours, r.flight_cycles, r.delayed_minutes, r.loaded_at, v.versions
FROM ({sql.RESOLVED_UTILIZATION}) r JOIN v USING (aircraft_id, day)
"""

UPSERT_UTILIZATION_SQL = f"""
SELECT aircraft_id, day, flight_hours, flight_cycles, delayed_minutes, loaded_at
FROM ({sql.RESOLVED_UTILIZATION})
"""

LOAD_UTILIZATION_SQL = """
SELECT aircraft_id, day, flight_hours, flight_cycles, delayed_minutes,
       count(*) OVER (PARTITION BY aircraft_id, day) AS key_rows
FROM utilization
"""

DUPLICATE_UTILIZATION_KEYS_SQL = """
SELECT aircraft_id, day, count(*) AS rows,
       count(DISTINCT (flight_hours, flight_cycles, delayed_minutes)) AS versions,
       count(DISTINCT (flight_hours, flight_cycles, delayed_minutes)) = 1 AS identical,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM utilization GROUP BY aircraft_id, day HAVING count(*) >= 2
"""

ROLLING_7DAY_UTILIZATION_SQL = f"""
WITH r AS ({sql.RESOLVED_UTILIZATION})
SELECT a.aircraft_id, a.day, sum(b.flight_hours) AS hours_7d, sum(b.flight_cycles) AS cycles_7d,
       sum(b.delayed_minutes) AS delay_7d, count(*) AS days_7d
FROM r a JOIN r b ON a.aircraft_id = b.aircraft_id AND b.day BETWEEN a.day - 6 AND a.day
GROUP BY a.aircraft_id, a.day
"""

MONTHLY_UTILIZATION_ROLLUP_SQL = f"""
WITH r AS (SELECT *, CAST(date_trunc('month', day) AS DATE) AS month FROM ({sql.RESOLVED_UTILIZATION}))
SELECT 'aircraft_month' AS level, aircraft_id, month, count(*) AS days,
       coalesce(sum(flight_hours), 0) AS flight_hours, coalesce(sum(flight_cycles), 0) AS flight_cycles,
       coalesce(sum(delayed_minutes), 0) AS delayed_minutes FROM r GROUP BY aircraft_id, month
UNION ALL
SELECT 'month', NULL, month, count(*), coalesce(sum(flight_hours), 0), coalesce(sum(flight_cycles), 0),
       coalesce(sum(delayed_minutes), 0) FROM r GROUP BY month
UNION ALL
SELECT 'total', NULL, NULL, count(*), coalesce(sum(flight_hours), 0), coalesce(sum(flight_cycles), 0),
       coalesce(sum(delayed_minutes), 0) FROM r
"""

TOP_DELAY_AIRCRAFT_MONTHLY_SQL = f"""
WITH m AS (SELECT CAST(date_trunc('month', day) AS DATE) AS month, aircraft_id,
                  sum(delayed_minutes) AS delay
           FROM ({sql.RESOLVED_UTILIZATION}) GROUP BY ALL HAVING sum(delayed_minutes) IS NOT NULL),
k AS (SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY delay DESC, aircraft_id ASC) AS INT)
             AS rank, aircraft_id, delay FROM m)
SELECT * FROM k WHERE rank <= 10
"""

FLEET_DAILY_TOTALS_SQL = f"""
WITH k AS (SELECT day, count(*) AS aircraft, sum(flight_hours) AS fh, sum(flight_cycles) AS fc,
                  sum(delayed_minutes) AS dm FROM ({sql.RESOLVED_UTILIZATION}) GROUP BY day),
e AS (SELECT CAST(start_time AS DATE) AS day, count(*) AS n, count(*) FILTER (WHERE subsystem = '3453') AS w
      FROM interruptions WHERE start_time IS NOT NULL GROUP BY ALL)
SELECT coalesce(k.day, e.day) AS day, coalesce(aircraft, 0) AS aircraft, coalesce(fh, 0) AS flight_hours,
       coalesce(fc, 0) AS flight_cycles, coalesce(dm, 0) AS delayed_minutes,
       coalesce(n, 0) AS interruptions, coalesce(w, 0) AS watched
FROM k FULL OUTER JOIN e ON k.day = e.day
"""

LOOKUP_AIRCRAFT_DAY_SQL = f"""
WITH target AS (
  SELECT aircraft_id AS a, {sql.REQUESTED_DAY} AS d FROM prediction_requests
  WHERE {sql.REQUESTED_DAY} IS NOT NULL ORDER BY request_id LIMIT 1)
SELECT aircraft_id, day, flight_hours, flight_cycles, delayed_minutes, loaded_at
FROM utilization, target WHERE aircraft_id = target.a AND day = target.d
"""

WATCHED_EVENT_DAYS_SQL = """
SELECT aircraft_id, CAST(start_time AS DATE) AS event_day, count(*) AS reports
FROM interruptions WHERE subsystem = '3453' AND start_time IS NOT NULL GROUP BY ALL
"""

POSITIVE_DAYS_SQL = """
WITH e AS (SELECT DISTINCT aircraft_id, CAST(start_time AS DATE) AS event_day
           FROM interruptions WHERE subsystem = '3453' AND start_time IS NOT NULL),
d AS (SELECT aircraft_id, event_day, CAST(unnest(generate_series(event_day - INTERVAL 6 DAY,
             CAST(event_day AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day FROM e)
SELECT aircraft_id, day, min(event_day) AS next_event_day FROM d GROUP BY aircraft_id, day
"""

INTERRUPTION_PRECURSORS_SQL = """
WITH w AS (SELECT aircraft_id, CAST(start_time AS DATE) AS event_day FROM interruptions WHERE subsystem = '3453'),
e AS (SELECT DISTINCT subsystem, aircraft_id, CAST(start_time AS DATE) AS day FROM interruptions
      WHERE subsystem <> '3453' AND start_time IS NOT NULL),
f AS (SELECT e.*, EXISTS (SELECT 1 FROM w WHERE w.aircraft_id = e.aircraft_id
                          AND w.event_day BETWEEN e.day AND e.day + 6) AS followed FROM e),
k AS (SELECT DISTINCT aircraft_id, day FROM utilization),
u AS (SELECT count(*) FILTER (WHERE EXISTS (SELECT 1 FROM w WHERE w.aircraft_id = k.aircraft_id
                              AND w.event_day BETWEEN k.day AND k.day + 6)) / nullif(count(*), 0) AS share FROM k)
SELECT subsystem, count(*) AS event_days, count(*) FILTER (WHERE followed) AS followed_days,
       count(*) FILTER (WHERE followed) / count(*) AS followed_share, any_value(u.share) AS usual_share,
       count(*) FILTER (WHERE followed) / count(*) / nullif(any_value(u.share), 0) AS lift
FROM f, u GROUP BY subsystem
"""

MAINTENANCE_EPISODES_SQL = f"""
WITH p AS ({POSITIVE_DAYS_SQL}),
g AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY aircraft_id ORDER BY day) AS INT) AS run FROM p)
SELECT aircraft_id, min(day) AS first_day, max(day) AS last_day,
       CAST(max(day) - min(day) + 1 AS INT) AS days, count(*) FILTER (WHERE day = next_event_day) AS events
FROM g GROUP BY aircraft_id, run
"""

DAYS_TO_NEXT_INTERRUPTION_SQL = """
WITH k AS (SELECT DISTINCT aircraft_id, day FROM utilization),
e AS (SELECT DISTINCT aircraft_id, CAST(start_time AS DATE) AS event_day
      FROM interruptions WHERE subsystem = '3453' AND start_time IS NOT NULL)
SELECT aircraft_id, day, next_event_day, CAST(next_event_day - day AS INT) AS days_to_next
FROM (SELECT k.aircraft_id, k.day,
             (SELECT min(event_day) FROM e WHERE e.aircraft_id = k.aircraft_id AND e.event_day >= k.day)
               AS next_event_day
      FROM k)
"""

DAYS_SINCE_LAST_INTERRUPTION_SQL = """
WITH k AS (SELECT DISTINCT aircraft_id, day FROM utilization),
c AS (SELECT k.aircraft_id, k.day, i.start_time, i.subsystem, i.report_id
      FROM k LEFT JOIN interruptions i ON i.aircraft_id = k.aircraft_id AND i.start_time IS NOT NULL
           AND CAST(i.start_time AS DATE) <= k.day
      QUALIFY row_number() OVER (PARTITION BY k.aircraft_id, k.day
                                 ORDER BY i.start_time DESC NULLS LAST, i.report_id ASC) = 1)
SELECT aircraft_id, day, start_time AS last_start_time, subsystem AS last_subsystem,
       report_id AS last_report_id, CAST(day - CAST(start_time AS DATE) AS INT) AS days_since
FROM c
"""

REPEATED_INTERRUPTIONS_SQL = """
SELECT aircraft_id, start_time, subsystem, count(*) AS reports, min(report_id) AS first_report_id,
       list_sort(list(report_id)) AS report_ids,
       list_sort(list(DISTINCT kind) FILTER (WHERE kind IS NOT NULL)) AS kinds
FROM interruptions GROUP BY aircraft_id, start_time, subsystem HAVING count(*) >= 2
"""

SUBSYSTEM_INTERRUPTION_SUMMARY_SQL = """
SELECT subsystem, kind, count(*) AS reports, count(DISTINCT (aircraft_id, start_time)) AS events,
       count(DISTINCT aircraft_id) AS aircraft, sum(duration_minutes) AS duration_minutes,
       count(*) FILTER (WHERE reported_at > start_time + INTERVAL 7 DAY) AS late_reports
FROM interruptions GROUP BY subsystem, kind
"""

INTERRUPTION_REPORT_LAG_SQL = """
WITH r AS (SELECT CAST(date_trunc('month', start_time) AS DATE) AS month,
                  date_diff('second', start_time, reported_at) / 3600.0 AS lag, subsystem
           FROM interruptions WHERE start_time IS NOT NULL)
SELECT month, count(*) AS reports, quantile_cont(lag, 0.5) AS median_lag_hours, max(lag) AS max_lag_hours,
       count(*) FILTER (WHERE lag > 168) AS late_reports,
       count(*) FILTER (WHERE lag > 168 AND subsystem = '3453') AS watched_late
FROM r GROUP BY month
"""

LOAD_INTERRUPTIONS_SQL = """
SELECT report_id, aircraft_id, start_time, CAST(start_time AS DATE) AS start_day, subsystem
FROM interruptions WHERE subsystem = '3453'
"""

INTERRUPTION_RATE_PER_FLIGHT_HOUR_SQL = f"""
WITH h AS (SELECT aircraft_id, CAST(date_trunc('month', day) AS DATE) AS month,
                  sum(flight_hours) AS fh
           FROM ({sql.RESOLVED_UTILIZATION}) GROUP BY ALL),
e AS (SELECT aircraft_id, CAST(date_trunc('month', start_time) AS DATE) AS month,
             count(DISTINCT (start_time, subsystem)) AS n
      FROM interruptions WHERE start_time IS NOT NULL GROUP BY ALL),
j AS (SELECT coalesce(h.aircraft_id, e.aircraft_id) AS aircraft_id, coalesce(h.month, e.month) AS month,
             coalesce(fh, 0) AS flight_hours, coalesce(n, 0) AS interruptions
      FROM h FULL OUTER JOIN e ON h.aircraft_id = e.aircraft_id AND h.month = e.month)
SELECT *, CASE WHEN flight_hours <> 0 THEN interruptions * 1000.0 / flight_hours END AS rate_per_1000h FROM j
"""

AIRCRAFT_DATA_COVERAGE_SQL = f"""
WITH k AS (SELECT DISTINCT aircraft_id, day FROM utilization),
s AS (SELECT DISTINCT {sql.AIRCRAFT} AS aircraft_id, {sql.LINE_DAY} AS day FROM flight_samples
      WHERE {sql.LINE_DAY} IS NOT NULL),
d AS (SELECT coalesce(k.aircraft_id, s.aircraft_id) AS aircraft_id, coalesce(k.day, s.day) AS day,
             k.day IS NOT NULL AS in_k, s.day IS NOT NULL AS in_s
      FROM k FULL OUTER JOIN s ON k.aircraft_id = s.aircraft_id AND k.day = s.day),
a AS (SELECT aircraft_id, count(*) FILTER (WHERE in_k) AS kpi_days, count(*) FILTER (WHERE in_s) AS sensor_days,
             count(*) FILTER (WHERE in_k AND in_s) AS both_days, min(day) AS first_day, max(day) AS last_day
      FROM d GROUP BY aircraft_id),
r AS (SELECT aircraft_id, count(*) AS n FROM interruptions GROUP BY aircraft_id)
SELECT coalesce(a.aircraft_id, r.aircraft_id) AS aircraft_id, coalesce(kpi_days, 0) AS kpi_days,
       coalesce(sensor_days, 0) AS sensor_days, coalesce(both_days, 0) AS both_days,
       coalesce(n, 0) AS interruption_reports, first_day, last_day
FROM a FULL OUTER JOIN r ON a.aircraft_id = r.aircraft_id
"""

ORPHAN_SENSOR_DAYS_SQL = f"""
SELECT aircraft_id, day, samples, files FROM ({sql.DAILY_MEANS}) d
WHERE NOT EXISTS (SELECT 1 FROM utilization u WHERE u.aircraft_id = d.aircraft_id AND u.day = d.day)
"""

KPI_DAYS_WITHOUT_SAMPLES_SQL = f"""
WITH s AS (SELECT DISTINCT {sql.AIRCRAFT} AS aircraft_id, {sql.LINE_DAY} AS day FROM flight_samples)
SELECT aircraft_id, day, count(*) AS kpi_rows, coalesce(bool_or(flight_cycles > 0), false) AS flew
FROM utilization u WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.aircraft_id = u.aircraft_id AND s.day = u.day)
GROUP BY aircraft_id, day
"""

CYCLES_VS_FLIGHT_FILES_SQL = f"""
WITH f AS (SELECT {sql.AIRCRAFT} AS aircraft_id, {sql.FILE_DAY} AS day, count(*) AS files
           FROM (SELECT DISTINCT file_name FROM flight_samples) WHERE {sql.FILE_DAY} IS NOT NULL GROUP BY ALL),
j AS (SELECT coalesce(r.aircraft_id, f.aircraft_id) AS aircraft_id, coalesce(r.day, f.day) AS day,
             r.aircraft_id IS NOT NULL AS has_kpi, r.flight_cycles, coalesce(f.files, 0) AS files
      FROM ({sql.RESOLVED_UTILIZATION}) r FULL OUTER JOIN f ON r.aircraft_id = f.aircraft_id AND r.day = f.day)
SELECT aircraft_id, day, has_kpi, flight_cycles, files, files - flight_cycles AS diff
FROM j WHERE NOT has_kpi OR flight_cycles IS NULL OR flight_cycles <> files
"""

HOURS_VS_SENSOR_AIRTIME_SQL = f"""
WITH l AS (SELECT file_name, {sql.LINE_TIME} AS t FROM ({sql.LATEST_LINES})),
pf AS (SELECT file_name, CASE WHEN count(t) >= 2 THEN date_diff('second', min(t), max(t)) ELSE 0 END
              AS airtime FROM l GROUP BY file_name),
pd AS (SELECT {sql.AIRCRAFT} AS aircraft_id, {sql.FILE_DAY} AS day, count(*) AS files,
              sum(airtime) / 3600.0 AS airtime_hours FROM pf WHERE {sql.FILE_DAY} IS NOT NULL GROUP BY ALL)
SELECT r.aircraft_id, r.day, files, airtime_hours, r.flight_hours, r.flight_hours - airtime_hours AS diff_hours
FROM ({sql.RESOLVED_UTILIZATION}) r JOIN pd ON r.aircraft_id = pd.aircraft_id AND r.day = pd.day
"""
