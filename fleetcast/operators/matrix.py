"""The labelled aircraft-day feature matrix and reports built on it.

Features of an aircraft-day are its warehouse KPIs (flight hours, cycles,
delayed minutes) and its daily sensor mean.  Only days that have both give a
row (inner join); a row is labelled ``Maintenance`` when a watched
interruption starts within the horizon.

Plan shape: the daily means come out of an aggregation hash-partitioned by
``(aircraft_id, day)``, and the positive days out of another one with the
same key, so both joins only shuffle the utilization side; adaptive
execution turns a join into a broadcast when a side turns out small at run
time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcast.config import FEATURES, HORIZON_DAYS, KEY, MAINTENANCE, WATCHED_SUBSYSTEM
from fleetcast.functions.keys import month_start
from fleetcast.functions.labels import label_from_flag
from fleetcast.operators.interruptions import check_horizon, expand_horizon, positive_days, watched_event_days
from fleetcast.operators.samples import daily_sensor_mean, day_lines
from fleetcast.operators.utilization import project_kpis

KPI_COLUMNS = ["flight_hours", "flight_cycles", "delayed_minutes"]


def kpi_sensor_join(util: DataFrame, daily: DataFrame) -> DataFrame:
    """Each KPI row joined to its aircraft-day's daily sensor mean (inner)."""
    return project_kpis(util).join(daily.select(*KEY, "sensor_avg"), KEY, "inner")


def label_rows(features: DataFrame, positive: DataFrame) -> DataFrame:
    """Label each feature row by a left join to the distinct positive days."""
    flagged = features.join(
        positive.select(*KEY, F.lit(True).alias("_positive")), KEY, "left"
    )
    return flagged.select(
        *KEY, *FEATURES, label_from_flag(F.col("_positive").isNotNull()).alias("label")
    )


def build_training_matrix(
    util: DataFrame,
    lines: DataFrame,
    interruptions: DataFrame,
    subsystem: str = WATCHED_SUBSYSTEM,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """KPIs joined to daily sensor means, labelled by watched interruptions.

    ``lines`` are clean sensor lines (one row per file line, see
    :func:`fleetcast.operators.samples.clean_lines`).  One row per
    utilization row whose aircraft-day has sensor lines; repeated and
    restated KPI rows each give a row.
    """
    daily = daily_sensor_mean(day_lines(lines))
    features = kpi_sensor_join(util, daily)
    return label_rows(features, positive_days(interruptions, subsystem, horizon))


def horizon_sensitivity(
    matrix: DataFrame,
    interruptions: DataFrame,
    subsystem: str = WATCHED_SUBSYSTEM,
    horizons: range = range(1, 15),
) -> DataFrame:
    """Share of Maintenance rows for each horizon in ``horizons``.

    Each matrix row needs only the distance to its aircraft's next event day
    (at most ``max(horizons) - 1`` days ahead); one aggregation then counts
    all horizons at once, without relabelling the matrix once per horizon.
    """
    hs = [check_horizon(h) for h in horizons]
    nearest = expand_horizon(watched_event_days(interruptions, subsystem), max(hs))
    dist = matrix.select(*KEY).join(nearest, KEY, "left").select(
        F.date_diff("next_event_day", "day").alias("d")
    )
    counts = dist.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col("d") <= F.lit(h - 1)).alias(f"h{h}") for h in hs],
    )
    stacked = F.expr(
        "stack({n}, {pairs}) as (horizon, maintenance_rows)".format(
            n=len(hs), pairs=", ".join(f"{h}, h{h}" for h in hs)
        )
    )
    return counts.select("rows", stacked).select(
        F.col("horizon").cast("int").alias("horizon"),
        "rows",
        F.col("maintenance_rows").cast("bigint").alias("maintenance_rows"),
        (F.col("maintenance_rows") / F.col("rows")).alias("share"),
    )


def subsystem_positive_days(
    features: DataFrame, interruptions: DataFrame, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Per subsystem code, how many feature rows that code would label positive.

    Positive days are expanded for all codes at once, keyed by
    ``(subsystem, aircraft_id, day)``; the feature rows join them once.
    """
    h = check_horizon(horizon)
    events = interruptions.where(F.col("subsystem").isNotNull())
    per_code = events.groupBy("subsystem").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_distinct(
            F.when(
                F.col("start_time").isNotNull(),
                F.struct("aircraft_id", F.to_date("start_time").alias("d")),
            )
        ).alias("event_days"),
    )
    event_days = events.where(F.col("start_time").isNotNull()).select(
        "subsystem", "aircraft_id", F.to_date("start_time").alias("event_day")
    ).distinct()
    pos = event_days.select(
        "subsystem",
        "aircraft_id",
        F.explode(F.sequence(F.date_sub("event_day", h - 1), F.col("event_day"))).alias("day"),
    ).distinct()
    feature_rows = features.select(*KEY)
    hits = feature_rows.join(pos, KEY, "inner").groupBy("subsystem").agg(
        F.count(F.lit(1)).alias("positive_rows")
    )
    total = feature_rows.agg(F.count(F.lit(1))).scalar()
    return (
        per_code.join(hits, "subsystem", "left")
        .withColumn("feature_rows", total)
        .select(
            "subsystem",
            "reports",
            "event_days",
            F.coalesce("positive_rows", F.lit(0)).cast("bigint").alias("positive_rows"),
            "feature_rows",
            F.try_divide(F.coalesce("positive_rows", F.lit(0)), F.col("feature_rows")).alias("share"),
        )
    )


def feature_drift_monthly(matrix: DataFrame) -> DataFrame:
    """Monthly feature means and Maintenance share of the matrix."""
    return matrix.groupBy(month_start("day").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("flight_hours").alias("mean_flight_hours"),
        F.avg("flight_cycles").alias("mean_flight_cycles"),
        F.avg("delayed_minutes").alias("mean_delayed_minutes"),
        F.avg("sensor_avg").alias("mean_sensor_avg"),
        (F.count_if(F.col("label") == F.lit(MAINTENANCE)) / F.count(F.lit(1))).alias(
            "maintenance_share"
        ),
    )


def label_balance_by_aircraft(matrix: DataFrame) -> DataFrame:
    """Rows and Maintenance share per aircraft."""
    return matrix.groupBy("aircraft_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("label") == F.lit(MAINTENANCE)).alias("maintenance_rows"),
        (F.count_if(F.col("label") == F.lit(MAINTENANCE)) / F.count(F.lit(1))).alias("share"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )


def feature_label_correlation(matrix: DataFrame) -> DataFrame:
    """How strongly each feature moves with the Maintenance label.

    One row per feature: ``rows`` with both the feature and a known label,
    the Pearson correlation of the feature with the 0/1 label, and the
    feature's mean among Maintenance and NonMaintenance rows.  All four
    features come out of one aggregation.
    """
    y = F.when(F.col("label") == F.lit(MAINTENANCE), F.lit(1.0)).when(
        F.col("label") == F.lit("NonMaintenance"), F.lit(0.0)
    )
    cols = []
    for i, c in enumerate(FEATURES):
        x = F.when(y.isNotNull(), F.col(c).cast("double"))
        yy = F.when(F.col(c).isNotNull(), y)
        cols += [
            F.count(x).alias(f"n{i}"),
            F.corr(x, yy).alias(f"r{i}"),
            F.avg(F.when(yy == 1.0, x)).alias(f"m{i}"),
            F.avg(F.when(yy == 0.0, x)).alias(f"k{i}"),
        ]
    stats = matrix.agg(*cols)
    stacked = F.expr(
        "stack({n}, {rows}) as (feature, rows, correlation, mean_maintenance, mean_non_maintenance)".format(
            n=len(FEATURES),
            rows=", ".join(f"'{c}', n{i}, r{i}, m{i}, k{i}" for i, c in enumerate(FEATURES)),
        )
    )
    return stats.select(stacked)


def majority_baseline(matrix: DataFrame) -> DataFrame:
    """Accuracy of always predicting the more frequent label."""
    counts = matrix.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("label") == F.lit(MAINTENANCE)).alias("n_maintenance"),
        F.count_if(F.col("label") == F.lit("NonMaintenance")).alias("n_non_maintenance"),
    )
    majority = F.when(
        F.col("n_maintenance") > F.col("n_non_maintenance"), F.lit(MAINTENANCE)
    ).otherwise(F.lit("NonMaintenance"))
    top = F.greatest("n_maintenance", "n_non_maintenance")
    return counts.select(
        "n_rows",
        "n_maintenance",
        "n_non_maintenance",
        majority.alias("majority_label"),
        F.try_divide(top, F.col("n_rows")).cast("double").alias("majority_accuracy"),
    )


def censored_horizon_days(matrix: DataFrame, interruptions: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Matrix rows whose horizon runs past the last interruption in the log."""
    h = check_horizon(horizon)
    log_end = interruptions.agg(F.max(F.to_date("start_time"))).scalar()
    last = F.date_add("day", h - 1)
    return (
        matrix.select("aircraft_id", "day", "label")
        .withColumn("log_end", log_end)
        .where(last > F.col("log_end"))
        .select(
            "aircraft_id",
            "day",
            "label",
            "log_end",
            F.date_diff(last, F.col("log_end")).cast("int").alias("days_uncovered"),
        )
    )
