"""The clean sensor lines table, written once and shared by the jobs.

Every sensor report needs each file line once, from its latest delivery.
Deduplicating is a shuffle of the whole sensor history, so it is done once:
the clean lines are written under the workspace, partitioned by the month in
the file's name and the month of the line's day, and sorted by day within each
file (so Parquet statistics skip row groups of other days).

A marker records which source files the table covers.  When files were only
added, their lines are merged into the saved ones: no covered file is opened
again, and only the months that the new files name are rewritten, as all
deliveries of a line carry the same file name.  When a covered file changed or
vanished, the table is rebuilt.

Each write goes to a new ``run`` folder, and the marker then names the run that
holds each month.  Readers therefore never see a half-written table, even while
another build runs.  Superseded folders are left for the storage's retention
policy.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from fleetcast.functions.keys import file_day
from fleetcast.operators import samples as sops
from fleetcast.operators.dealing import ROWS_PER_FILE, scans_shared, tasks_for
from fleetcast.sources.files import fingerprint, list_files, listing_digest
from fleetcast.sources.store import read_marker, write_marker
from fleetcast.sources.tables import FLIGHT_SAMPLES_SCHEMA, read_flight_samples, table_path
from fleetcast.workspace import work_dir

#: Raise it when the rules for clean lines or their layout change; older tables are then rebuilt.
RULES = 1

#: Stands for the month of files whose names hold no day.
NO_MONTH = "none"

CLEAN_LINES_SCHEMA = StructType(
    [
        FLIGHT_SAMPLES_SCHEMA["file_name"],
        FLIGHT_SAMPLES_SCHEMA["line_no"],
        StructField("aircraft_id", FLIGHT_SAMPLES_SCHEMA["file_name"].dataType),
        StructField("file_day", DateType()),
        StructField("day", DateType()),
        FLIGHT_SAMPLES_SCHEMA["sample_time"],
        FLIGHT_SAMPLES_SCHEMA["value"],
        FLIGHT_SAMPLES_SCHEMA["received_at"],
        StructField("copies", LongType()),
        StructField("month", DateType()),
        StructField("file_month", StringType()),
    ]
)


def file_month(token: Column) -> Column:
    """Month and year (``MMYY``) of a ``DDMMYY`` file token."""
    return F.substring(token, 3, 4)


def _month_of_name() -> Column:
    name = F.col("file_name")
    return F.when(file_day(name).isNotNull(), file_month(name)).otherwise(F.lit(NO_MONTH))


def _months(df: DataFrame) -> list[str]:
    """The file months of some lines: at most 1,201, as a token's year has two digits."""
    return [r[0] for r in df.select(_month_of_name().alias("m")).distinct().collect()]


def _write(lines: DataFrame, out: str) -> str:
    """Save clean lines by month, in day order; returns the name of the run.

    Cleaning leaves the files of a month side by side, so no task writes to many months.
    """
    run = uuid.uuid4().hex
    (
        lines.withColumn("month", F.trunc("day", "month"))
        .withColumn("file_month", _month_of_name())
        .sortWithinPartitions("file_month", "month", "day", "file_name", "line_no")
        .write.option("maxRecordsPerFile", ROWS_PER_FILE)
        .partitionBy("file_month", "month")
        .parquet(f"{out}/run={run}")
    )
    return run


def _read(spark: SparkSession, out: str, runs: dict[str, str]) -> DataFrame:
    """Clean lines whose file months lie in the given runs."""
    if not runs:
        return spark.createDataFrame([], CLEAN_LINES_SCHEMA)
    paths = [f"{out}/run={run}/file_month={month}" for month, run in sorted(runs.items())]
    reader = spark.read.schema(CLEAN_LINES_SCHEMA).option("basePath", out)
    return reader.parquet(*paths).select(CLEAN_LINES_SCHEMA.fieldNames())


def _landed_since(spark: SparkSession, tables_dir: str, listing: DataFrame) -> list[str]:
    now = list_files(spark, [table_path(tables_dir, "flight_samples")])
    return [r[0] for r in now.join(listing, "path", "left_anti").select("file_path").collect()]


def _build(spark: SparkSession, tables_dir: str, out: str, listing: DataFrame) -> dict[str, str]:
    """Clean the lines of all listed files anew."""
    samples = read_flight_samples(spark, tables_dir)
    # Files that landed after the listing are left to the next refresh.
    landed = _landed_since(spark, tables_dir, listing)
    if landed:
        samples = samples.where(~F.col("_metadata.file_path").isin(landed))
    tasks = tasks_for(samples)
    with scans_shared(spark, tasks):
        run = _write(sops.clean_lines(samples, tasks), out)
    written = spark.read.schema(CLEAN_LINES_SCHEMA).parquet(f"{out}/run={run}")
    return {r[0]: run for r in written.select("file_month").distinct().collect()}


def _merge(spark: SparkSession, out: str, runs: dict[str, str], added: list[str]) -> dict[str, str]:
    """Merge the lines of added files into the months that they name."""
    samples = spark.read.schema(FLIGHT_SAMPLES_SCHEMA).parquet(*added)
    months = _months(samples)
    if not months:
        return runs
    saved = _read(spark, out, {m: run for m, run in runs.items() if m in months})
    newer = sops.clean_lines(samples, tasks_for(samples))
    tasks = tasks_for(saved, samples)
    with scans_shared(spark, tasks):
        run = _write(sops.merge_clean_lines(saved, newer, tasks), out)
    return runs | dict.fromkeys(months, run)


def current_runs(spark: SparkSession, tables_dir: str) -> dict[str, str]:
    """The run that holds each file month, once the table covers all source files."""
    out = work_dir(spark, tables_dir, "clean_lines")
    source = [table_path(tables_dir, "flight_samples")]
    marker = read_marker(spark, f"{out}/_complete")
    if marker is not None and marker.get("rules") != RULES:
        marker = None
    if marker is not None and marker["sources"] == fingerprint(spark, source):
        return marker["runs"]

    files = f"{out}/files-{uuid.uuid4().hex}"
    list_files(spark, source).write.parquet(files)
    listing = spark.read.parquet(files)
    runs = None
    if marker is not None:
        covered, same = spark.read.parquet(marker["files"]), ["path", "length", "modificationTime"]
        if not covered.join(listing, same, "left_anti").take(1):
            added = [r[0] for r in listing.join(covered, same, "left_anti").select("path").collect()]
            runs = _merge(spark, out, marker["runs"], added) if added else marker["runs"]
    if runs is None:
        runs = _build(spark, tables_dir, out, listing)
    write_marker(spark, f"{out}/_complete", rules=RULES, sources=listing_digest(listing), files=files, runs=runs)
    return runs


def lines_of_runs(spark: SparkSession, tables_dir: str, runs: dict[str, str]) -> DataFrame:
    """Clean lines as they stood when :func:`current_runs` returned ``runs``, or of some of its months."""
    return _read(spark, work_dir(spark, tables_dir, "clean_lines"), runs)


def clean_lines_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved clean lines, brought up to date with the source files first.

    Columns are those of :func:`fleetcast.operators.samples.clean_lines`
    plus the partition columns ``month`` and ``file_month``.
    """
    return lines_of_runs(spark, tables_dir, current_runs(spark, tables_dir))


def lines_of_day(lines: DataFrame, day) -> DataFrame:
    """Clean lines of one day; the month filter prunes partitions."""
    return lines.where(
        (F.col("month") == F.trunc(F.lit(day), "month")) & (F.col("day") == F.lit(day))
    )


def lines_of_files(spark: SparkSession, tables_dir: str, tokens: DataFrame) -> DataFrame:
    """Clean lines of the months that ``tokens(day_token)`` name; other months aren't opened.

    The months are gathered first: there are at most 1,200, as a token's year has two digits.
    """
    months = [r[0] for r in tokens.select(file_month(F.col("day_token"))).distinct().collect()]
    return clean_lines_table(spark, tables_dir).where(F.col("file_month").isin([m for m in months if m]))
