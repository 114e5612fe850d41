"""Operators over the warehouse utilization KPIs.

The warehouse means to hold one row per aircraft and day but does not
enforce it: rows are loaded twice, and restated later with other figures.
``latest_utilization`` resolves a key to its current row; every report that
sums KPIs works on the resolved rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.functions.keys import month_start

KPI_COLUMNS = ["flight_hours", "flight_cycles", "delayed_minutes"]

# Order that picks the current row of a key: latest load first, then the
# greatest figures; a NULL field ranks below any value in struct order.
CURRENT_ORDER = ["loaded_at", "flight_hours", "flight_cycles", "delayed_minutes"]


def project_kpis(util: DataFrame) -> DataFrame:
    """The aircraft-day key and the three KPI features, nothing else."""
    return util.select("aircraft_id", "day", *KPI_COLUMNS)


def latest_utilization(util: DataFrame, with_versions: bool = True) -> DataFrame:
    """One current row per ``(aircraft_id, day)``.

    The row with the greatest ``loaded_at`` wins; ties go to the greatest
    flight hours, then cycles, then delay, NULL lowest.  ``versions`` counts
    the distinct ``(hours, cycles, delay, loaded_at)`` combinations of the
    key.  One aggregation, combined map-side, so a key loaded many times
    costs no more than one loaded twice.
    """
    aggs = [F.max(F.struct(*CURRENT_ORDER)).alias("cur")]
    if with_versions:
        aggs.append(
            F.count_distinct(
                F.struct("flight_hours", "flight_cycles", "delayed_minutes", "loaded_at")
            ).alias("versions")
        )
    resolved = util.groupBy("aircraft_id", "day").agg(*aggs)
    cols = [
        "aircraft_id",
        "day",
        F.col("cur.flight_hours").alias("flight_hours"),
        F.col("cur.flight_cycles").alias("flight_cycles"),
        F.col("cur.delayed_minutes").alias("delayed_minutes"),
        F.col("cur.loaded_at").alias("loaded_at"),
    ]
    if with_versions:
        cols.append("versions")
    return resolved.select(*cols)


def merge_utilization(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge a load into a keyed KPI table under the current-row rule.

    Because the rule picks a maximum under a total order, merging loads one
    by one, all at once, or the same load twice gives the same table.
    """
    cols = ["aircraft_id", "day", *KPI_COLUMNS, "loaded_at"]
    return latest_utilization(
        current.select(*cols).unionByName(incoming.select(*cols)), with_versions=False
    )


def load_utilization(util: DataFrame) -> DataFrame:
    """Every KPI row, typed, with the number of rows sharing its aircraft-day.

    The count is aggregated map-side and joined back, rather than computed
    by a window that would hold all copies of one key in one task.
    """
    counts = util.groupBy("aircraft_id", "day").agg(F.count(F.lit(1)).alias("key_rows"))
    return util.select("aircraft_id", "day", *KPI_COLUMNS).join(
        counts, ["aircraft_id", "day"], "inner"
    )


def duplicate_utilization_keys(util: DataFrame) -> DataFrame:
    """Aircraft-days with two or more KPI rows, and whether the copies agree."""
    per_key = util.groupBy("aircraft_id", "day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(*KPI_COLUMNS)).alias("versions"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    return per_key.where(F.col("rows") >= 2).select(
        "aircraft_id",
        "day",
        "rows",
        "versions",
        (F.col("versions") == 1).alias("identical"),
        "first_loaded_at",
        "last_loaded_at",
    )


def rolling_7day_utilization(resolved: DataFrame, days: int = 7) -> DataFrame:
    """Trailing totals over ``[day - (days - 1), day]`` per aircraft.

    The window holds one aircraft's resolved days, at most one row per
    calendar day, so its size is bounded by the calendar, not by the data.
    """
    w = (
        Window.partitionBy("aircraft_id")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-(days - 1), 0)
    )
    return resolved.select(
        "aircraft_id",
        "day",
        F.sum("flight_hours").over(w).alias("hours_7d"),
        F.sum("flight_cycles").over(w).alias("cycles_7d"),
        F.sum("delayed_minutes").over(w).alias("delay_7d"),
        F.count(F.lit(1)).over(w).alias("days_7d"),
    )


def monthly_utilization_rollup(resolved: DataFrame) -> DataFrame:
    """Per aircraft and month, per month, and in total -- one ROLLUP."""
    month = month_start("day").alias("month")
    rolled = resolved.rollup(month, "aircraft_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.coalesce(F.sum("flight_hours"), F.lit(0.0)).alias("flight_hours"),
        F.coalesce(F.sum("flight_cycles"), F.lit(0)).cast("bigint").alias("flight_cycles"),
        F.coalesce(F.sum("delayed_minutes"), F.lit(0.0)).alias("delayed_minutes"),
        F.grouping_id().alias("gid"),
    )
    level = (
        F.when(F.col("gid") == 0, F.lit("aircraft_month"))
        .when(F.col("gid") == 1, F.lit("month"))
        .otherwise(F.lit("total"))
    )
    return rolled.select(
        level.alias("level"),
        "aircraft_id",
        "month",
        "days",
        "flight_hours",
        "flight_cycles",
        "delayed_minutes",
    )


def top_delay_aircraft_monthly(resolved: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` aircraft with the most delayed minutes in each month.

    The rank filter lets Spark insert a per-partition group limit before the
    shuffle, so each month moves at most ``k`` rows per partition.
    """
    per_month = (
        resolved.groupBy(month_start("day").alias("month"), "aircraft_id")
        .agg(F.sum("delayed_minutes").alias("delay"))
        .where(F.col("delay").isNotNull())
    )
    w = Window.partitionBy("month").orderBy(F.col("delay").desc(), F.col("aircraft_id").asc())
    return (
        per_month.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("month", F.col("rank").cast("int").alias("rank"), "aircraft_id", "delay")
    )


def fleet_daily_totals(resolved: DataFrame, interruptions: DataFrame, watched: str) -> DataFrame:
    """Fleet totals per day: aircraft reporting, KPIs and interruptions started."""
    kpis = resolved.groupBy("day").agg(
        F.count(F.lit(1)).alias("aircraft"),
        F.sum("flight_hours").alias("flight_hours"),
        F.sum("flight_cycles").alias("flight_cycles"),
        F.sum("delayed_minutes").alias("delayed_minutes"),
    )
    events = (
        interruptions.where(F.col("start_time").isNotNull())
        .groupBy(F.to_date("start_time").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("interruptions"),
            F.count_if(F.col("subsystem") == F.lit(watched)).alias("watched"),
        )
    )
    return kpis.join(events, "day", "full_outer").select(
        "day",
        F.coalesce("aircraft", F.lit(0)).cast("bigint").alias("aircraft"),
        F.coalesce("flight_hours", F.lit(0.0)).alias("flight_hours"),
        F.coalesce("flight_cycles", F.lit(0)).cast("bigint").alias("flight_cycles"),
        F.coalesce("delayed_minutes", F.lit(0.0)).alias("delayed_minutes"),
        F.coalesce("interruptions", F.lit(0)).cast("bigint").alias("interruptions"),
        F.coalesce("watched", F.lit(0)).cast("bigint").alias("watched"),
    )
