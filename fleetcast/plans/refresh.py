"""Keep the saved training matrix current instead of rebuilding it.

Each run works out which aircraft-days the rows that arrived since the previous
run can change: a new KPI row changes its own aircraft-day, a new watched
interruption relabels its aircraft's horizon days, and a new delivery of a
sensor line changes the day the line had and the day it has now.  Only those
aircraft-days are recomputed and merged into the saved matrix; every other row
is kept as saved.

Usually everything that has arrived is merged.  The sensor side then starts from
the shared clean lines: only the months rewritten since the previous run are
compared with what they held before, and only the affected months are opened to
recompute.  A run may also stop at a stated time.  A row has arrived by then when
its ``received_at``, ``loaded_at`` or ``reported_at`` is at or before it; as the
clean lines hold only the latest deliveries, such runs read the deliveries
themselves.  Changing from one way to the other builds the matrix anew.

The new matrix and its progress are committed together, so a stopped run leaves
the previous matrix in force and is simply run again.  The result always equals
the matrix built from scratch over the arrived rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.config import HORIZON_DAYS, KEY, WATCHED_SUBSYSTEM
from fleetcast.functions.keys import aircraft_from_file_name, line_day
from fleetcast.operators import matrix as mops
from fleetcast.operators import samples as sops
from fleetcast.operators.dealing import tasks_for
from fleetcast.operators.interruptions import positive_days
from fleetcast.plans.lines import current_runs, lines_of_runs
from fleetcast.sources.files import MATRIX_SCHEMA
from fleetcast.sources.store import VersionedTable
from fleetcast.sources.tables import read_flight_samples, read_interruptions, read_utilization
from fleetcast.workspace import code_digest, work_dir

LINE_KEY = ["file_name", "line_no"]


def _arrived(df: DataFrame, column: str, after: dt.datetime | None, upto: dt.datetime) -> DataFrame:
    cond = F.col(column) <= F.lit(upto)
    if after is not None:
        cond = cond & (F.col(column) > F.lit(after))
    return df.where(cond)


def _progress(df: DataFrame, column: str, cutoff: dt.datetime, last: dict | None) -> tuple[dict, bool]:
    """What has arrived of a source by ``cutoff``, and whether the part merged before is unchanged.

    Rows can land later than their arrival time says; then the merged part has
    grown, and the matrix must be built anew.
    """
    merged = F.col(column) <= F.lit(dt.datetime.fromisoformat(last["newest"])) if last and last["newest"] else F.lit(False)
    newest, rows, before = df.where(F.col(column) <= F.lit(cutoff)).agg(F.max(column), F.count("*"), F.count_if(merged)).first()
    return {"newest": newest.isoformat() if newest else None, "rows": rows}, last is None or before == last["rows"]


def _newest(times: list[dt.datetime | None]) -> dt.datetime | None:
    return max((t for t in times if t is not None), default=None)


def days_of_new_deliveries(arrived: DataFrame, new: DataFrame) -> DataFrame:
    """Aircraft-days that the lines in ``new`` had in any of their ``arrived`` deliveries."""
    touched = arrived.join(new.select(*LINE_KEY).distinct(), LINE_KEY, "left_semi")
    days = touched.select(aircraft_from_file_name("file_name").alias("aircraft_id"), line_day("sample_time").alias("day"))
    return days.where(F.col("day").isNotNull())


def days_that_differ(before: DataFrame, now: DataFrame) -> DataFrame:
    """Aircraft-days whose lines or values are not the same in two sets of clean lines.

    Each line is hashed; a line found on both sides cancels itself out in the XOR,
    which combines before the shuffle.
    """
    both = before.select("aircraft_id", "day", *LINE_KEY, "value").union(now.select("aircraft_id", "day", *LINE_KEY, "value"))
    mixed = both.where(F.col("day").isNotNull()).groupBy(*KEY).agg(F.bit_xor(F.xxhash64(*LINE_KEY, "value")).alias("mix"))
    return mixed.where("mix <> 0").select(*KEY)


def lines_on_days(keys: DataFrame, arrived: DataFrame) -> DataFrame:
    """Clean lines, as of the ``arrived`` deliveries, of all lines that ever lay on the aircraft-days ``keys``."""
    named = arrived.select(*LINE_KEY, aircraft_from_file_name("file_name").alias("aircraft_id"), line_day("sample_time").alias("day"))
    candidates = named.join(keys, KEY, "left_semi").select(*LINE_KEY).distinct()
    return sops.clean_lines(arrived.join(candidates, LINE_KEY, "left_semi"))


def recompute_rows(keys: DataFrame, lines: DataFrame, util: DataFrame, events: DataFrame, subsystem: str, horizon: int) -> DataFrame:
    """Matrix rows of the aircraft-days ``keys``."""
    daily = sops.daily_sensor_mean(sops.day_lines(lines).join(keys, KEY, "left_semi"))
    features = mops.kpi_sensor_join(util.join(keys, KEY, "left_semi"), daily)
    positive = positive_days(events, subsystem, horizon).join(keys, KEY, "left_semi")
    return mops.label_rows(features, positive)


def _table(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> VersionedTable:
    return VersionedTable(spark, state_dir or work_dir(spark, tables_dir, f"refreshed_matrix-{code_digest()}"))


def refreshed_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The matrix as the last refresh left it; empty before the first."""
    saved = _table(spark, tables_dir).read(MATRIX_SCHEMA)
    return saved if saved is not None else spark.createDataFrame([], MATRIX_SCHEMA)


def _changed_months(spark: SparkSession, tables_dir: str, last: dict, runs: dict) -> tuple[DataFrame, DataFrame] | None:
    """Lines of the months rewritten since ``last``, before and now; ``None`` if the old ones are gone."""
    changed = {m for m in last.keys() | runs.keys() if last.get(m) != runs.get(m)}
    before, now = ({m: run for m, run in r.items() if m in changed} for r in (last, runs))
    try:
        return lines_of_runs(spark, tables_dir, before), lines_of_runs(spark, tables_dir, now)
    except AnalysisException:  # removed by the storage's retention policy
        return None


def refresh_training_matrix(
    spark: SparkSession,
    tables_dir: str,
    cutoff: dt.datetime | str | None = None,
    state_dir: str | None = None,
    subsystem: str = WATCHED_SUBSYSTEM,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Merge the rows arrived up to ``cutoff`` into the saved matrix.

    Without a cutoff, everything that has arrived is merged.  Returns the
    whole saved matrix after the run.
    """
    table = _table(spark, tables_dir, state_dir)
    last = table.latest()
    if last is not None and last.get("code") != code_digest():
        last = None
    if isinstance(cutoff, str):
        cutoff = dt.datetime.fromisoformat(cutoff)
    if cutoff is not None and last and last["cutoff"] and cutoff < dt.datetime.fromisoformat(last["cutoff"]):
        return table.read(MATRIX_SCHEMA)

    samples, util, events = (
        read_flight_samples(spark, tables_dir),
        read_utilization(spark, tables_dir),
        read_interruptions(spark, tables_dir),
    )
    runs = months = None
    if cutoff is None:
        runs = current_runs(spark, tables_dir)
        months = _changed_months(spark, tables_dir, last["runs"], runs) if last and last["runs"] is not None else None
        received = months[1] if months else lines_of_runs(spark, tables_dir, runs)
        times = [df.agg(F.max(c)).first()[0] for df, c in ((received, "received_at"), (util, "loaded_at"), (events, "reported_at"))]
        cutoff = _newest([*times, dt.datetime.fromisoformat(last["cutoff"]) if last and last["cutoff"] else None])
    sources = {"util": (util, "loaded_at"), "events": (events, "reported_at")}
    if runs is None:
        sources["samples"] = (samples, "received_at")
    step = last is not None and (months is not None if runs is not None else last["runs"] is None)

    seen = {}
    for name, (df, column) in sources.items():
        seen[name], same = _progress(df, column, cutoff, last["seen"][name] if step else None)
        step = step and same
    if step and seen == last["seen"] and runs == last["runs"]:
        return table.read(MATRIX_SCHEMA)

    util_arrived = _arrived(util, "loaded_at", None, cutoff)
    events_arrived = _arrived(events, "reported_at", None, cutoff)
    lines = lines_of_runs(spark, tables_dir, runs) if runs is not None else None
    arrived = _arrived(samples, "received_at", None, cutoff)
    if step:
        after = {k: dt.datetime.fromisoformat(v["newest"]) if v["newest"] else None for k, v in last["seen"].items()}
        by_lines = days_that_differ(*months) if months else days_of_new_deliveries(arrived, _arrived(samples, "received_at", after["samples"], cutoff))
        by_kpis = _arrived(util, "loaded_at", after["util"], cutoff).select(*KEY)
        by_events = positive_days(_arrived(events, "reported_at", after["events"], cutoff), subsystem, horizon).select(*KEY)
        keys = by_lines.unionByName(by_kpis).unionByName(by_events).distinct().persist()
        if lines is None:
            lines = lines_on_days(keys, arrived)
        else:
            of_keys = [r[0] for r in keys.select(F.trunc("day", "month")).distinct().collect()]
            lines = lines.where(F.col("month").isin(of_keys))
        fresh = recompute_rows(keys, lines, util_arrived, events_arrived, subsystem, horizon)
        matrix = table.read(MATRIX_SCHEMA).join(keys, KEY, "left_anti").unionByName(fresh)
    else:
        if lines is None:
            lines = sops.clean_lines(arrived, tasks_for(samples))
        matrix = mops.build_training_matrix(util_arrived, lines, events_arrived, subsystem, horizon)
    until = cutoff.isoformat() if cutoff else None
    table.commit(matrix.select(*MATRIX_SCHEMA.fieldNames()), cutoff=until, seen=seen, runs=runs, code=code_digest())
    if step:
        keys.unpersist()
    return table.read(MATRIX_SCHEMA)
