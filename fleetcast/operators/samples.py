"""Operators over flight sensor lines.

A line of a flight file can reach the platform several times: a file may be
delivered again days later, and a delivery may be loaded twice.  Every job
counts a ``(file_name, line_no)`` once, taking its content from the latest
delivery.  ``latest_delivery`` does that with one shuffle that brings the
deliveries of a file together.  Few lines are delivered twice, so combining them
ahead of the shuffle would sort all lines once more and save little.  Only the
columns a job asks for are carried through that shuffle.

Most operators here take *clean lines* (see :func:`clean_lines`): one row
per file line from its latest delivery, with the aircraft, the file's name
day and the line's day already derived.  Jobs write that table once and read
it back, so the deduplicating shuffle runs once per data change rather than
once per report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from fleetcast.functions.keys import (
    aircraft_from_file_name,
    file_day,
    file_day_swapped,
    hours_between,
    line_day,
    line_time,
    name_day_token,
    seconds_between,
)

LINE_KEY = ["file_name", "line_no"]


def _by_line(rows: DataFrame, tasks: int | None) -> GroupedData:
    """Group rows by file line, the files of a month side by side.

    Each of the ``tasks`` gets a range of files, which needs no further shuffle to be saved by month.
    """
    number = [] if tasks is None else [tasks]
    month = F.substring("file_name", 3, 4)
    return rows.withColumn("_month", month).repartitionByRange(*number, "_month", "file_name").groupBy("_month", *LINE_KEY)


def latest_delivery(
    samples: DataFrame, columns: dict[str, Column], with_copies: bool = False, tasks: int | None = None
) -> DataFrame:
    """One row per ``(file_name, line_no)`` from its latest delivery.

    ``columns`` maps output names to expressions over the raw line; each is
    evaluated before the shuffle (so only what is needed is moved) and taken
    from the row with the greatest ``received_at``.  Rows tied on ``received_at`` are copies of each other,
    so the choice among them does not matter.  The result also carries
    ``received_at`` and, if asked, ``copies`` (input rows of the line).
    """
    projected = samples.select(
        *LINE_KEY, "received_at", *[expr.alias(name) for name, expr in columns.items()]
    )
    aggs = [F.max_by(name, "received_at").alias(name) for name in columns]
    aggs.append(F.max("received_at").alias("received_at"))
    if with_copies:
        aggs.append(F.count(F.lit(1)).alias("copies"))
    return _by_line(projected, tasks).agg(*aggs).drop("_month")


CLEAN_LINE_COLUMNS = [
    "file_name",
    "line_no",
    "aircraft_id",
    "file_day",
    "day",
    "sample_time",
    "value",
    "received_at",
    "copies",
]


def clean_lines(samples: DataFrame, tasks: int | None = None) -> DataFrame:
    """One row per file line from its latest delivery, with derived keys.

    Columns: ``file_name, line_no, aircraft_id, file_day, day, sample_time,
    value, received_at, copies``.  ``day`` is NULL when the line's time has
    no readable day; ``copies`` counts the input rows of the line.  ``tasks`` share
    the shuffle (see :func:`fleetcast.operators.dealing.tasks_for`).
    """
    lines = latest_delivery(
        samples, {"sample_time": F.col("sample_time"), "value": F.col("value")}, with_copies=True, tasks=tasks
    )
    return _with_keys(lines)


def merge_clean_lines(lines: DataFrame, newer: DataFrame, tasks: int | None = None) -> DataFrame:
    """Clean lines of two sets of deliveries as if cleaned together.

    The latest delivery over both decides a line, and its copies add up, so the
    deliveries behind ``lines`` need not be read again.
    """
    both = lines.select(CLEAN_LINE_COLUMNS).unionByName(newer.select(CLEAN_LINE_COLUMNS))
    merged = _by_line(both, tasks).agg(
        F.max_by("sample_time", "received_at").alias("sample_time"),
        F.max_by("value", "received_at").alias("value"),
        F.max("received_at").alias("received_at"),
        F.sum("copies").alias("copies"),
    )
    return _with_keys(merged)


def _with_keys(lines: DataFrame) -> DataFrame:
    return lines.select(
        "file_name",
        "line_no",
        aircraft_from_file_name("file_name").alias("aircraft_id"),
        file_day("file_name").alias("file_day"),
        line_day("sample_time").alias("day"),
        "sample_time",
        "value",
        "received_at",
        "copies",
    )


def dedupe_flight_samples(lines: DataFrame) -> DataFrame:
    """One row per file line with the latest delivery's text and its copy count."""
    return lines.select("file_name", "line_no", "sample_time", "value", "received_at", "copies")


def day_lines(lines: DataFrame) -> DataFrame:
    """Clean lines that have a day: ``file_name, aircraft_id, day, value``."""
    return lines.where(F.col("day").isNotNull()).select("file_name", "aircraft_id", "day", "value")


def timed_lines(lines: DataFrame) -> DataFrame:
    """Clean lines with their parsed time (NULL when unreadable).

    Columns: ``file_name, line_no, line_time, value``.
    """
    return lines.select("file_name", "line_no", line_time("sample_time").alias("line_time"), "value")


def daily_sensor_mean(lines: DataFrame) -> DataFrame:
    """Mean sensor value per aircraft-day, pooled over all the day's files.

    ``lines`` is the output of :func:`day_lines`.  The mean is over lines,
    not over per-file means, and ignores NULL values; ``samples`` counts the
    lines with a value and ``files`` the distinct files of the day.
    """
    return lines.groupBy("aircraft_id", "day").agg(
        F.avg("value").alias("sensor_avg"),
        F.count("value").alias("samples"),
        F.count_distinct("file_name").alias("files"),
    )


def sensor_mean(lines: DataFrame) -> DataFrame:
    """Ungrouped files, samples and mean of the given lines: always one row."""
    return lines.agg(
        F.count_distinct("file_name").alias("files"),
        F.count("value").alias("samples"),
        F.avg("value").alias("sensor_avg"),
    )


def sorted_values(c: str = "value") -> Column:
    """The group's non-NULL values in ascending order, as an array."""
    return F.array_sort(F.collect_list(c))


def interpolated_quantile(values: Column, q: float) -> Column:
    """Quantile of a sorted array by linear interpolation at ``q * (n - 1)``.

    For sorted values v(0)..v(n-1) and i = floor(q * (n - 1)), the result
    is v(i) + (q * (n - 1) - i) * (v(i+1) - v(i)); NULL for an empty array.
    """
    n = F.size(values)
    pos = F.lit(q) * (n - 1)
    i = F.floor(pos).cast("int")
    lo = F.element_at(values, i + 1)
    hi = F.element_at(values, F.least(i + 2, n))
    return F.when(n > 0, lo + (pos - i) * (hi - lo))


def squared_deviations(values: Column, mean: Column) -> Column:
    """Sum of (x - mean)^2 over a sorted array, added in array order."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean))


def sensor_daily_stats(lines: DataFrame) -> DataFrame:
    """Count, missing values, extremes and sample deviation per aircraft-day.

    All of them combine before the shuffle, so no day's values are gathered.
    """
    return lines.groupBy("aircraft_id", "day").agg(
        F.count("value").alias("samples"),
        F.count_if(F.col("value").isNull()).alias("missing"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.stddev_samp("value").alias("std_value"),
    )


def sensor_daily_median(lines: DataFrame) -> DataFrame:
    """Exact median and 95th percentile per aircraft-day.

    Linear interpolation between the two nearest ranks, on the day's sorted
    values; a group holds one day of one aircraft, bounded by the sampling
    rate.
    """
    per_day = (
        lines.where(F.col("value").isNotNull())
        .groupBy("aircraft_id", "day")
        .agg(F.count("value").alias("samples"), sorted_values().alias("_values"))
    )
    return per_day.select(
        "aircraft_id",
        "day",
        "samples",
        interpolated_quantile(F.col("_values"), 0.5).alias("median_value"),
        interpolated_quantile(F.col("_values"), 0.95).alias("p95_value"),
    )


def approx_daily_sensor_median(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median per aircraft-day (rank error at most 1/accuracy)."""
    return (
        lines.where(F.col("value").isNotNull())
        .groupBy("aircraft_id", "day")
        .agg(
            F.count("value").alias("samples"),
            F.percentile_approx("value", 0.5, accuracy).alias("median_approx"),
        )
    )


def approx_sensor_quantiles(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of each aircraft's values.

    Sketches merge map-side, so an aircraft holding a large share of all
    lines does not overload one task.
    """
    q = F.percentile_approx(
        "value", F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99)), accuracy
    )
    return (
        lines.where(F.col("value").isNotNull())
        .groupBy("aircraft_id")
        .agg(F.count("value").alias("samples"), q.alias("q"))
        .select(
            "aircraft_id",
            "samples",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def sensor_value_histogram(lines: DataFrame, width: float = 5.0, top: float = 200.0) -> DataFrame:
    """Values per aircraft in bins of ``width``, open bins below 0 and at ``top``."""
    v = F.col("value")
    bin_low = (
        F.when(v < 0, F.lit(-width))
        .when(v >= top, F.lit(top))
        .otherwise(F.floor(v / width) * width)
        .cast("double")
    )
    counts = (
        lines.where(v.isNotNull())
        .groupBy("aircraft_id", bin_low.alias("bin_low"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # At most (top / width + 2) bins per aircraft, so the window stays small.
    total = F.sum("n").over(Window.partitionBy("aircraft_id"))
    return counts.select("aircraft_id", "bin_low", "n", (F.col("n") / total).alias("share"))


def flight_summary(lines: DataFrame) -> DataFrame:
    """One summary row per flight file."""
    lines = timed_lines(lines)
    first = F.min("line_time")
    last = F.max("line_time")
    per_file = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("value").alias("samples"),
        first.alias("first_time"),
        last.alias("last_time"),
        F.avg("value").alias("mean_value"),
    )
    return per_file.select(
        "file_name",
        aircraft_from_file_name("file_name").alias("aircraft_id"),
        file_day("file_name").alias("file_day"),
        "lines",
        "samples",
        "first_time",
        "last_time",
        (seconds_between("first_time", "last_time") / F.lit(60.0)).alias("duration_minutes"),
        "mean_value",
    )


def midnight_crossing_flights(lines: DataFrame) -> DataFrame:
    """Files whose lines fall on more than one calendar day."""
    per_day = (
        lines.where(F.col("day").isNotNull())
        .groupBy("file_name", "day")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_file = per_day.groupBy("file_name").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        (F.sum("n") - F.min_by("n", "day")).alias("next_day_lines"),
    )
    return per_file.where(F.col("last_day") > F.col("first_day")).select(
        "file_name",
        aircraft_from_file_name("file_name").alias("aircraft_id"),
        file_day("file_name").alias("file_day"),
        "first_day",
        "last_day",
        "next_day_lines",
    )


def file_day_mismatch(lines: DataFrame) -> DataFrame:
    """Files whose name day differs from the day of their first readable line."""
    per_file = (
        lines.where(F.col("day").isNotNull())
        .groupBy("file_name")
        .agg(F.min_by("day", "line_no").alias("first_line_day"))
    )
    fd = file_day("file_name")
    return per_file.where(fd.isNull() | (fd != F.col("first_line_day"))).select(
        "file_name",
        fd.alias("file_day"),
        "first_line_day",
        F.coalesce(file_day_swapped("file_name") == F.col("first_line_day"), F.lit(False)).alias(
            "swapped"
        ),
    )


def late_file_deliveries(samples: DataFrame, threshold_hours: float = 24.0) -> DataFrame:
    """Files first delivered more than ``threshold_hours`` after their last sample."""
    per_file = (
        samples.select("file_name", "received_at", line_time("sample_time").alias("t"))
        .groupBy("file_name")
        .agg(
            F.max("t").alias("last_sample"),
            F.min("received_at").alias("first_received"),
            F.count_distinct("received_at").alias("deliveries"),
        )
        .where(F.col("last_sample").isNotNull())
    )
    lateness = hours_between("last_sample", "first_received")
    return per_file.where(lateness > F.lit(threshold_hours)).select(
        "file_name",
        aircraft_from_file_name("file_name").alias("aircraft_id"),
        "last_sample",
        "first_received",
        lateness.alias("lateness_hours"),
        "deliveries",
    )


def sampling_interval_profile(lines: DataFrame) -> DataFrame:
    """Which sampling intervals each aircraft's files use.

    A file's interval is the most frequent gap in seconds between
    consecutive readable lines (by ``line_no``), ties to the smaller gap.
    The window holds the lines of one file, bounded by one flight's length.
    """
    lines = timed_lines(lines)
    per_file_lines = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"))
    readable = lines.where(F.col("line_time").isNotNull())
    w = Window.partitionBy("file_name").orderBy("line_no")
    gaps = readable.select(
        "file_name", seconds_between(F.lag("line_time").over(w), F.col("line_time")).alias("gap")
    ).where(F.col("gap").isNotNull())
    gap_counts = gaps.groupBy("file_name", "gap").agg(F.count(F.lit(1)).alias("n"))
    mode = gap_counts.groupBy("file_name").agg(
        F.max_by("gap", F.struct(F.col("n"), -F.col("gap"))).alias("interval_s")
    )
    return (
        mode.join(per_file_lines, "file_name")
        .groupBy(aircraft_from_file_name("file_name").alias("aircraft_id"), "interval_s")
        .agg(F.count(F.lit(1)).alias("files"), F.sum("lines").alias("lines"))
    )


def redelivered_files(samples: DataFrame) -> DataFrame:
    """Files delivered more than once and whether the deliveries agree.

    Deliveries hold the same content exactly when each delivery's set of
    distinct lines is as large as the union of all of them, which needs two
    counts instead of a comparison of sets.  Only files with two or more
    deliveries reach the content check.
    """
    deliveries = samples.groupBy("file_name", "received_at").agg(F.count(F.lit(1)).alias("rows"))
    multi = (
        deliveries.groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .where(F.col("deliveries") >= 2)
    )
    rows = samples.join(multi.select("file_name"), "file_name", "left_semi").select(
        "file_name", "received_at", "line_no", "sample_time", "value"
    ).distinct()
    per_delivery = rows.groupBy("file_name", "received_at").agg(
        F.count(F.lit(1)).alias("distinct_lines")
    )
    smallest = per_delivery.groupBy("file_name").agg(F.min("distinct_lines").alias("smallest"))
    union = (
        rows.select("file_name", "line_no", "sample_time", "value")
        .distinct()
        .groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("union_lines"),
            F.count_distinct("line_no").alias("lines"),
        )
    )
    return (
        multi.join(smallest, "file_name")
        .join(union, "file_name")
        .select(
            "file_name",
            "deliveries",
            "first_received",
            "last_received",
            "lines",
            (F.col("smallest") == F.col("union_lines")).alias("same_content"),
        )
    )


def invalid_file_names(lines: DataFrame) -> DataFrame:
    """Files whose names break the ``DDMMYY-token-aircraft.csv`` rule.

    ``reason`` is the first failing check: extension, day_token, separator,
    aircraft.
    """
    name = F.col("file_name")
    reason = (
        F.when(~name.endswith(".csv"), F.lit("extension"))
        .when(file_day(name).isNull(), F.lit("day_token"))
        .when(
            (F.substring(name, 7, 1) != F.lit("-")) | (F.substring(name, -11, 1) != F.lit("-")),
            F.lit("separator"),
        )
        .when(~aircraft_from_file_name(name).rlike(r"^[A-Z]{2}-[A-Z]{3}$"), F.lit("aircraft"))
    )
    per_file = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"))
    return per_file.select("file_name", reason.alias("reason"), "lines").where(F.col("reason").isNotNull())


def quarantine_reason(sample_time: Column | str) -> Column:
    """Why a line has no day: its time is missing or unreadable."""
    t = F.col(sample_time) if isinstance(sample_time, str) else sample_time
    return F.when(t.isNull() | (F.trim(t) == F.lit("")), F.lit("missing_time")).otherwise(
        F.lit("unreadable_day")
    )


def file_day_lines(lines: DataFrame) -> DataFrame:
    """Clean lines keyed by the aircraft and day token of their file.

    Columns: ``file_name, line_no, aircraft_id, day_token, value``.  The
    date inside each line is not used, so lines after midnight stay with
    the file's departure day.
    """
    return lines.select(
        "file_name", "line_no", "aircraft_id", name_day_token("file_name").alias("day_token"), "value"
    )


def file_day_means(lines: DataFrame) -> DataFrame:
    """Files, samples and mean value per (aircraft, file day token)."""
    return lines.groupBy("aircraft_id", "day_token").agg(
        F.count_distinct("file_name").alias("files"),
        F.count("value").alias("samples"),
        F.avg("value").alias("sensor_avg"),
    )
