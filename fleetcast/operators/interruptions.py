"""Operators over interruption reports and the labels derived from them.

Every report on the watched subsystem counts as unscheduled maintenance,
dated by the calendar day its interruption started.  A day ``d`` of an
aircraft is *positive* when such an interruption starts on a day in
``[d, d + horizon - 1]``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.config import HORIZON_DAYS, WATCHED_SUBSYSTEM
from fleetcast.functions.keys import hours_between, month_start


def check_horizon(horizon: int) -> int:
    if int(horizon) < 1:
        raise ValueError(f"horizon must be at least 1 day, got {horizon}")
    return int(horizon)


def filter_subsystem(interruptions: DataFrame, subsystem: str = WATCHED_SUBSYSTEM) -> DataFrame:
    """Reports of one subsystem, matched exactly on the raw column.

    Comparing the raw column with a literal lets Parquet and JDBC sources
    apply the test in the scan; a trailing space or NULL does not match.
    """
    return interruptions.where(F.col("subsystem") == F.lit(subsystem))


def watched_event_days(interruptions: DataFrame, subsystem: str = WATCHED_SUBSYSTEM) -> DataFrame:
    """Distinct ``(aircraft_id, event_day)`` on which a watched interruption started.

    The subsystem match is exact; ``reports`` counts matching rows, repeated
    reports included.
    """
    return (
        filter_subsystem(interruptions, subsystem)
        .where(F.col("start_time").isNotNull())
        .groupBy("aircraft_id", F.to_date("start_time").alias("event_day"))
        .agg(F.count(F.lit(1)).alias("reports"))
    )


def expand_horizon(event_days: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Positive days: each event day and the ``horizon - 1`` days before it.

    Each event day becomes at most ``horizon`` rows, then one aggregation
    merges overlapping horizons and keeps the earliest event each day leads to.
    """
    h = check_horizon(horizon)
    days = F.explode(F.sequence(F.date_sub("event_day", h - 1), F.col("event_day")))
    return (
        event_days.select("aircraft_id", "event_day", days.alias("day"))
        .groupBy("aircraft_id", "day")
        .agg(F.min("event_day").alias("next_event_day"))
    )


def positive_days(
    interruptions: DataFrame, subsystem: str = WATCHED_SUBSYSTEM, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """All aircraft-days within the horizon before a watched interruption."""
    h = check_horizon(horizon)
    return expand_horizon(watched_event_days(interruptions, subsystem), h)


def interruption_precursors(
    interruptions: DataFrame, util: DataFrame, subsystem: str = WATCHED_SUBSYSTEM, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """How often an interruption of each other subsystem is followed by a watched one.

    ``followed_share`` is over the subsystem's distinct aircraft-days; ``lift``
    compares it with the same share over all aircraft-days of ``util``.
    """
    positive = positive_days(interruptions, subsystem, horizon).select("aircraft_id", "day", F.lit(1).alias("followed"))
    usual = (
        util.select("aircraft_id", "day").distinct().join(positive, ["aircraft_id", "day"], "left")
        .agg(F.try_divide(F.count("followed"), F.count("*")))
        .scalar()
    )
    events = (
        interruptions.where((F.col("subsystem") != F.lit(subsystem)) & F.col("start_time").isNotNull())
        .select("subsystem", "aircraft_id", F.to_date("start_time").alias("day"))
        .distinct()
    )
    counted = events.join(positive, ["aircraft_id", "day"], "left").groupBy("subsystem").agg(
        F.count("*").alias("event_days"), F.count("followed").alias("followed_days")
    )
    shares = counted.withColumn("followed_share", F.col("followed_days") / F.col("event_days")).withColumn("usual_share", usual)
    return shares.withColumn("lift", F.try_divide("followed_share", "usual_share"))


def maintenance_episodes(positive: DataFrame) -> DataFrame:
    """Runs of consecutive positive days per aircraft.

    Classic gaps-and-islands: along one aircraft's positive days, the day
    minus its row number is constant within a run.  The window holds one
    aircraft's positive days, bounded by the calendar.
    """
    w = Window.partitionBy("aircraft_id").orderBy("day")
    islands = positive.select(
        "aircraft_id",
        "day",
        (F.col("day") == F.col("next_event_day")).alias("is_event"),
        F.date_sub("day", F.row_number().over(w).cast("int")).alias("run"),
    )
    return islands.groupBy("aircraft_id", "run").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count(F.lit(1)).cast("int").alias("days"),
        F.count_if("is_event").alias("events"),
    ).select("aircraft_id", "first_day", "last_day", "days", "events")


def days_to_next_event(keys: DataFrame, event_days: DataFrame) -> DataFrame:
    """For each ``(aircraft_id, day)``, the earliest event day on or after it.

    The keys and event days of one aircraft are merged into one ordered
    sequence and a forward-looking window takes the smallest event day at or
    after each key; no range join, and one aircraft's window is bounded by
    the calendar.
    """
    tagged = keys.select("aircraft_id", "day", F.lit(None).cast("date").alias("ev")).unionByName(
        event_days.select("aircraft_id", F.col("event_day").alias("day"), F.col("event_day").alias("ev"))
    )
    w = (
        Window.partitionBy("aircraft_id")
        .orderBy(F.unix_date("day"))
        .rangeBetween(0, Window.unboundedFollowing)
    )
    with_next = tagged.select(
        "aircraft_id", "day", "ev", F.min("ev").over(w).alias("next_event_day")
    ).where(F.col("ev").isNull())
    return with_next.select(
        "aircraft_id",
        "day",
        "next_event_day",
        F.date_diff("next_event_day", "day").cast("int").alias("days_to_next"),
    )


def days_since_last_interruption(keys: DataFrame, interruptions: DataFrame) -> DataFrame:
    """For each ``(aircraft_id, day)``, the latest interruption started by then.

    Any subsystem counts.  Ties on start time go to the smallest report id.
    Reports are first reduced to the latest one per aircraft-day (combined
    map-side), so an aircraft with very many reports still brings at most
    one row per calendar day into the backward-looking window.
    """
    latest = F.struct(
        F.col("start_time").alias("start_time"),
        (-F.col("report_id")).alias("neg_id"),
        F.col("subsystem").alias("subsystem"),
        F.col("report_id").alias("report_id"),
    )
    events = (
        interruptions.where(F.col("start_time").isNotNull())
        .groupBy("aircraft_id", F.to_date("start_time").alias("day"))
        .agg(F.max(latest).alias("ev"))
    )
    tagged = keys.select(
        "aircraft_id", "day", F.lit(None).cast(events.schema["ev"].dataType).alias("ev")
    ).unionByName(events)
    w = (
        Window.partitionBy("aircraft_id")
        .orderBy(F.unix_date("day"))
        .rangeBetween(Window.unboundedPreceding, 0)
    )
    last = tagged.select("aircraft_id", "day", "ev", F.max("ev").over(w).alias("last")).where(
        F.col("ev").isNull()
    )
    return last.select(
        "aircraft_id",
        "day",
        F.col("last.start_time").alias("last_start_time"),
        F.col("last.subsystem").alias("last_subsystem"),
        F.col("last.report_id").alias("last_report_id"),
        F.date_diff("day", F.to_date("last.start_time")).cast("int").alias("days_since"),
    )


def repeated_interruptions(interruptions: DataFrame) -> DataFrame:
    """Interruptions entered more than once under different report ids."""
    groups = interruptions.groupBy("aircraft_id", "start_time", "subsystem").agg(
        F.count(F.lit(1)).alias("reports"),
        F.min("report_id").alias("first_report_id"),
        F.array_sort(F.collect_list("report_id")).alias("report_ids"),
        F.array_sort(F.collect_set("kind")).alias("kinds"),
    )
    return groups.where(F.col("reports") >= 2)


def subsystem_interruption_summary(interruptions: DataFrame, late_days: int = 7) -> DataFrame:
    """Per subsystem and kind: reports, distinct events, aircraft, duration, late reports."""
    late = F.col("reported_at") > (F.col("start_time") + F.make_dt_interval(F.lit(late_days)))
    return interruptions.groupBy("subsystem", "kind").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_distinct(F.struct("aircraft_id", "start_time")).alias("events"),
        F.count_distinct("aircraft_id").alias("aircraft"),
        F.sum("duration_minutes").cast("bigint").alias("duration_minutes"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late_reports"),
    )


def interruption_report_lag(
    interruptions: DataFrame, subsystem: str = WATCHED_SUBSYSTEM, late_hours: float = 168.0
) -> DataFrame:
    """Delay between an interruption's start and its report, per start month.

    The exact median keeps one counter per distinct lag of the month.
    """
    rows = interruptions.where(F.col("start_time").isNotNull()).select(
        month_start("start_time").alias("month"),
        hours_between("start_time", "reported_at").alias("lag"),
        "subsystem",
    )
    late = F.col("lag") > F.lit(late_hours)
    return rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("reports"),
        F.median("lag").alias("median_lag_hours"),
        F.max("lag").alias("max_lag_hours"),
        F.count_if(late).alias("late_reports"),
        F.count_if(late & (F.col("subsystem") == F.lit(subsystem))).alias("watched_late"),
    )
