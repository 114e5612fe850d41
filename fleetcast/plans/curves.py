"""Jobs over the course of the sensor: lasting shifts between days, each aircraft's usual
range, the phases of a flight, and earlier flights that went alike."""

from __future__ import annotations

import uuid
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcast.config import HORIZON_DAYS
from fleetcast.functions.keys import aircraft_from_file_name, line_time
from fleetcast.operators import samples as sops
from fleetcast.operators.dealing import tasks_for
from fleetcast.operators.interruptions import watched_event_days
from fleetcast.plans.lines import clean_lines_table, current_runs, lines_of_runs
from fleetcast.sources.store import read_marker, write_marker
from fleetcast.sources.tables import read_interruptions
from fleetcast.workspace import work_dir

#: Days in a baseline; deviations that don't count; how far they must add up to raise an alarm.
BASELINE_DAYS, SLACK, LIMIT = 30, 0.5, 5.0

#: Size of the quantile sketches: their rank error is well below half a percent.
SKETCH_SIZE = 800

#: Values of the curves that are compared together; their partial sums then stay in the processor's cache.
VALUES_AT_ONCE = 1 << 15


def _followed(start: Column, interruptions: DataFrame, rows: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Add ``maintenance_followed``: did a watched interruption start from ``start`` to the end of the horizon?"""
    days = watched_event_days(interruptions).select("aircraft_id", F.explode(F.sequence(F.date_sub("event_day", horizon - 1), "event_day")).alias("_day"))
    marked = days.distinct().withColumn("_followed", F.lit(True))
    found = rows.withColumn("_day", start).join(marked, ["aircraft_id", "_day"], "left")
    return found.withColumn("maintenance_followed", F.coalesce("_followed", F.lit(False))).drop("_day", "_followed")


def level_shifts(days: list, values: np.ndarray) -> list[tuple]:
    """Alarms of a two-sided cumulative sum over one aircraft's daily means.

    Each alarm is ``(alarm_day, direction, shift_start, level_before, level_after)``,
    and the value after it begins a new baseline.
    """
    found, begin = [], 0
    while len(values) - begin > BASELINE_DAYS:
        at = begin + BASELINE_DAYS
        while at < len(values) and values[begin:at].min() == values[begin:at].max():
            at += 1
        base = values[begin:at]
        if base.min() == base.max():
            break
        mean, spread = base.mean(), base.std(ddof=1)
        sums, starts = {"up": 0.0, "down": 0.0}, {}
        begin = len(values)
        for i in range(at, len(values)):
            z = (values[i] - mean) / spread
            for way, step in (("up", z - SLACK), ("down", -z - SLACK)):
                if sums[way] == 0:
                    starts[way] = i
                sums[way] = max(0.0, sums[way] + step)
            way = max(sums, key=sums.get)
            if sums[way] > LIMIT:
                found.append((days[i], way, days[starts[way]], float(mean), float(values[starts[way] : i + 1].mean())))
                begin = i + 1
                break
    return found


def sensor_level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which an aircraft's sensor level had lastingly moved, and whether maintenance followed.

    An aircraft has one mean a day, so its whole history fits one task.
    """
    daily = sops.daily_sensor_mean(sops.day_lines(clean_lines_table(spark, tables_dir))).where("sensor_avg IS NOT NULL")
    columns = ["alarm_day", "direction", "shift_start", "level_before", "level_after"]

    def detect(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("day")
        found = pd.DataFrame(level_shifts(rows["day"].tolist(), rows["sensor_avg"].to_numpy()), columns=columns)
        found.insert(0, "aircraft_id", key[0])
        return found

    schema = "aircraft_id string, alarm_day date, direction string, shift_start date, level_before double, level_after double"
    shifts = daily.select("aircraft_id", "day", "sensor_avg").groupBy("aircraft_id").applyInPandas(detect, schema)
    return _followed(F.col("alarm_day"), read_interruptions(spark, tables_dir), shifts).select("aircraft_id", *columns, "maintenance_followed")


def _monthly_sketches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A mergeable summary of each aircraft's values per month, from saved ones where the lines haven't changed.

    Lines are kept by the month in their file's name, and the run that wrote each of these
    months is known.  Only months with a new run are read.
    """
    out, runs = work_dir(spark, tables_dir, "sensor_sketches"), current_runs(spark, tables_dir)
    marker = read_marker(spark, f"{out}/_complete")
    known = marker["months"] if marker and marker["size"] == SKETCH_SIZE else {}
    new = {month: run for month, run in runs.items() if known.get(month, [None])[0] != run}
    kept = {month: known[month] for month in runs if month not in new}
    if new:
        path = f"{out}/{uuid.uuid4().hex}"
        lines = lines_of_runs(spark, tables_dir, new).where("day IS NOT NULL AND value IS NOT NULL")
        sketches = lines.groupBy("file_month", "aircraft_id", "month").agg(F.count("*").alias("samples"), F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch"))
        sketches.write.partitionBy("file_month").parquet(path)
        kept |= {month: [run, path] for month, run in new.items()}
        write_marker(spark, f"{out}/_complete", size=SKETCH_SIZE, months=kept)
    schema = "aircraft_id string, month date, samples bigint, sketch binary, file_month string"
    found = spark.createDataFrame([], schema)
    for path in sorted({path for _, path in kept.values()}):
        months = [month for month, (_, own) in kept.items() if own == path]
        found = found.union(spark.read.schema(schema).parquet(path).where(F.col("file_month").isin(months)))
    return found


def sketched_quantile(sketch: Column, n: Column, q: float) -> Column:
    """The value whose rank lies nearest to ``q * n``.

    A sketch gives the value at a fixed share of the ranks, rounded up.  With few
    values that may be the next rank, so their shares are looked up on a grid finer than the ranks.
    """
    shares = F.array(*[F.lit((k + 0.5) / 200) for k in range(200)])
    rank = F.greatest(F.lit(1.0), F.round(n * q))
    few = F.kll_sketch_get_quantile_double(sketch, shares)[F.floor(rank / n * 200 - 0.5 - 1e-9).cast("int")]
    return F.when(n <= 150, few).otherwise(F.kll_sketch_get_quantile_double(sketch, F.lit(q)))


def sensor_operating_band(spark: SparkSession, tables_dir: str, months: int = 12) -> DataFrame:
    """Each aircraft's usual sensor range over the ``months`` up to each month in which it has a value."""
    own = _monthly_sketches(spark, tables_dir)
    served = own.select("aircraft_id", "samples", "sketch", F.explode(F.sequence("month", F.add_months("month", months - 1), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    present = own.select("aircraft_id", "month").distinct()
    merged = served.join(present, ["aircraft_id", "month"], "left_semi").groupBy("aircraft_id", "month").agg(
        F.sum("samples").alias("samples"), F.kll_merge_agg_double("sketch").alias("sketch")
    )
    bands = {"low": 0.05, "middle": 0.5, "high": 0.95}
    return merged.select("aircraft_id", "month", "samples", *[sketched_quantile(F.col("sketch"), F.col("samples"), q).alias(name) for name, q in bands.items()])


def flight_curves(lines: DataFrame) -> DataFrame:
    """Each flight's non-NULL values in line order: ``file_name, aircraft_id, first_time, line_nos, curve``."""
    lines = lines.select("file_name", "line_no", "value", line_time("sample_time").alias("time")).repartition(tasks_for(lines), "file_name")
    points = F.array_sort(F.collect_list(F.when(F.col("value").isNotNull(), F.struct("line_no", "value"))))
    flights = lines.groupBy("file_name").agg(points.alias("points"), F.min("time").alias("first_time"))
    return flights.select(
        "file_name", aircraft_from_file_name("file_name").alias("aircraft_id"), "first_time", F.col("points.line_no").alias("line_nos"), F.col("points.value").alias("curve")
    )


def phase_cuts(values: np.ndarray) -> tuple[int, int]:
    """Where the second and third phase begin, so that the values stay closest to their phase's mean.

    Dividing the curve best means making the sum of ``total**2 / length`` over the phases
    largest.  Cuts that floating point can't tell apart are compared exactly, and the
    earliest wins.
    """
    n, middle = len(values), values - values.mean()
    total = np.concatenate(([0.0], np.cumsum(middle)))
    third = (total[n] - total[2:n]) ** 2 / (n - np.arange(2, n))
    best, near = -np.inf, []
    error = 1e-10 * float(middle @ middle) + 1e-300
    for i in range(1, n - 1):
        j = np.arange(i + 1, n)
        gain = total[i] ** 2 / i + (total[j] - total[i]) ** 2 / (j - i) + third[i - 1 :]
        if gain.max() >= best - error:
            best = max(best, float(gain.max()))
            near += [(float(gain[k]), i, int(j[k])) for k in np.flatnonzero(gain >= best - error)]
    near = [(i, j) for gain, i, j in near if gain >= best - error]
    if len(near) == 1 or values.min() == values.max():
        return near[0]
    sums = [Fraction(0)]
    for value in values.tolist():
        sums.append(sums[-1] + Fraction(repr(value)))
    return max(near, key=lambda c: (sums[c[0]] ** 2 / c[0] + (sums[c[1]] - sums[c[0]]) ** 2 / (c[1] - c[0]) + (sums[n] - sums[c[1]]) ** 2 / (n - c[1]), -c[0], -c[1]))


def flight_phases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each flight's sensor curve in three phases, cut where its level changes most."""

    @F.pandas_udf("array<int>")
    def cuts(curves: pd.Series) -> pd.Series:
        return curves.map(lambda curve: list(phase_cuts(np.asarray(curve, float))))

    flights = flight_curves(clean_lines_table(spark, tables_dir)).where(F.size("curve") > 2).withColumn("cuts", cuts("curve"))
    bounds = F.concat(F.array(F.lit(0)), "cuts", F.array(F.size("curve")))
    phases = flights.withColumn("bounds", bounds).select("*", F.explode(F.sequence(F.lit(1), F.lit(3))).alias("phase"))
    begin, end = F.element_at("bounds", F.col("phase")), F.element_at("bounds", F.col("phase") + 1)
    own = F.slice("curve", begin + 1, end - begin)
    mean = F.aggregate(own, F.lit(0.0), lambda total, value: total + value) / F.size(own)
    return phases.select(
        "file_name", "phase", "aircraft_id",
        F.element_at("line_nos", begin + 1).alias("first_line"), F.element_at("line_nos", end).alias("last_line"),
        F.size(own).cast("long").alias("samples"), mean.alias("mean_value"),
    )


def _side_by_side(curves: list[np.ndarray]) -> np.ndarray:
    """One column per curve; shorter ones are filled up with zeros."""
    lengths = np.array([len(curve) for curve in curves])
    table = np.zeros((len(curves), lengths.max()))
    table[np.arange(table.shape[1]) < lengths[:, None]] = np.concatenate(curves)
    return np.ascontiguousarray(table.T)


def _walk_together(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """Distances of some pairs, whose tables of partial sums are filled at once.

    The tables are filled by diagonals, whose cells don't depend on one another.  A cell depends
    only on earlier values, so what fills up a shorter curve changes nothing.
    """
    rows, ends = np.array([len(x) for x in a]), np.array([len(x) + len(y) - 2 for x, y in zip(a, b, strict=True)])
    a, b = _side_by_side(a), _side_by_side(b)
    n, m, found = len(a), len(b), np.empty(len(rows))
    before, last = np.full((2, n + 1, len(rows)), np.inf)
    before[0] = 0.0  # ahead of both first values
    for d in range(ends.max() + 1):
        low, high = max(0, d - m + 1), min(n - 1, d)
        now = np.full_like(last, np.inf)
        nearest = np.minimum(np.minimum(last[low : high + 1], last[low + 1 : high + 2]), before[low : high + 1])
        now[low + 1 : high + 2] = np.abs(a[low : high + 1] - b[d - high : d - low + 1][::-1]) + nearest
        done = np.flatnonzero(ends == d)
        found[done] = now[rows[done], done]
        before, last = last, now
    return found


def warping_distances(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """Per pair, the smallest sum of absolute differences when both curves are walked from end to end.

    Pairs of like lengths are compared together, as many as ``VALUES_AT_ONCE`` allows.
    """
    found, start = np.empty(len(a)), 0
    order = sorted(range(len(a)), key=lambda k: (len(a[k]), len(b[k])), reverse=True)
    while start < len(order):
        some = order[start : start + max(1, VALUES_AT_ONCE // len(a[order[start]]))]
        found[some] = _walk_together([a[k] for k in some], [b[k] for k in some])
        start += len(some)
    return found


def warping_distance(a: np.ndarray, b: np.ndarray) -> float:
    """The distance of a single pair (see :func:`warping_distances`)."""
    return float(warping_distances([a], [b])[0])


def similar_past_flights(spark: SparkSession, tables_dir: str, nearest: int = 5) -> DataFrame:
    """For each aircraft's latest flight, the earlier ones with the most similar curve, and what followed them.

    Every earlier flight is compared once, with its own aircraft's latest.
    """

    @F.pandas_udf("double")
    def distance(ours: pd.Series, theirs: pd.Series) -> pd.Series:
        return pd.Series(warping_distances([np.asarray(a, float) for a in ours], [np.asarray(b, float) for b in theirs]), dtype="float64")

    flights = flight_curves(clean_lines_table(spark, tables_dir)).where((F.size("curve") > 0) & F.col("first_time").isNotNull())
    latest = flights.groupBy("aircraft_id").agg(F.max(F.struct("first_time", "file_name", "curve")).alias("latest"))
    # There is one latest flight an aircraft, so it goes to the others; they lie dealt out evenly by their names.
    past = flights.withColumnRenamed("file_name", "past_file").join(F.broadcast(latest), "aircraft_id").where(F.col("first_time") < F.col("latest.first_time"))
    past = past.select("aircraft_id", F.col("latest.file_name").alias("file_name"), "past_file", "first_time", "curve", F.col("latest.curve").alias("now"))
    compared = past.withColumn("distance", distance("now", "curve")).drop("curve", "now")
    rank = F.row_number().over(Window.partitionBy("aircraft_id").orderBy("distance", "past_file"))
    ranked = compared.withColumn("rank", rank).where(F.col("rank") <= nearest)
    return _followed(F.to_date("first_time"), read_interruptions(spark, tables_dir), ranked).select(
        "aircraft_id", "file_name", "rank", "past_file", "distance", "maintenance_followed"
    )
