"""File sources and sinks: flight CSV folders, the matrix as text, the model.

Flight files arrive as one ``;``-separated CSV with a header per flight,
named ``DDMMYY-<flight token>-<aircraft>.csv``.  A folder of them is read by
one scan (not one job per file), with the file name taken from the scan's
``_metadata`` column.  Each line is read as a variant keyed by its own file's
header, so files may order their columns differently or hold further ones.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, StringType, StructField, StructType

from fleetcast.functions.keys import aircraft_from_file_name, file_day, line_day, name_day_token

MATRIX_SCHEMA = StructType(
    [
        StructField("aircraft_id", StringType()),
        StructField("day", DateType()),
        StructField("flight_hours", DoubleType()),
        StructField("flight_cycles", IntegerType()),
        StructField("delayed_minutes", DoubleType()),
        StructField("sensor_avg", DoubleType()),
        StructField("label", StringType()),
    ]
)

MATRIX_TEXT_SCHEMA = StructType([StructField(f.name, StringType()) for f in MATRIX_SCHEMA.fields])


#: Tasks per core that share a scan of many small files.
SCAN_TASKS = 32


def few_tasks(files: DataFrame) -> DataFrame:
    """A scan with at most ``SCAN_TASKS`` tasks a core.

    Scans give a task no more than a few dozen files, however small; starting the
    tasks would then take longer than reading.
    """
    return files.coalesce(SCAN_TASKS * files.sparkSession.sparkContext.defaultParallelism)


# Extensions are written in either case.
ANY_CASE_CSV = "[cC][sS][vV]"


# A flight file holds a few kilobytes; a buffer of the usual two megabytes would take longer to fill than to parse.
BUFFER_CHARS = 8192


def scan_sensor_csv(
    spark: SparkSession, path: str | list[str], sep: str = ";", glob: str = f"*.{ANY_CASE_CSV}"
) -> DataFrame:
    """All flight files of one or several folders as readings.

    Columns: ``file_name, aircraft_id, file_day, sample_time, day, value``.
    The columns ``date`` and ``Value`` are found by name, in any case.  Empty or
    non-numeric values become NULL.  Each file is read in one piece, which opens small
    files faster than cutting them into lines first, and quoted values may hold line breaks.
    """
    raw = (
        spark.read.option("singleVariantColumn", "line")
        .option("header", True)
        .option("multiLine", True)
        .option("inputBufferSize", BUFFER_CHARS)
        .option("sep", sep)
        .option("pathGlobFilter", glob)
    )
    for kind in ("dateFormat", "timestampFormat", "timestampNTZFormat"):
        raw = raw.option(kind, "'text'")  # times stay as they are written
    fields = F.transform_keys(F.col("line").cast("map<string,string>"), lambda key, _: F.lower(key))
    # The scan reports names encoded as in a URL, where a plus sign stands for itself.
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    lines = few_tasks(raw.csv(path).select(name.alias("name"), fields.alias("fields")))
    name = F.col("name")
    return lines.select(
        name.alias("file_name"),
        aircraft_from_file_name(name).alias("aircraft_id"),
        file_day(name).alias("file_day"),
        F.col("fields")["date"].alias("sample_time"),
        line_day(F.col("fields")["date"]).alias("day"),
        F.col("fields")["value"].try_cast("double").alias("value"),
    )


def scan_flight_files(
    spark: SparkSession, path: str, aircraft: str, day: dt.date | str, sep: str = ";"
) -> DataFrame:
    """Only the files named for one aircraft and day, other files skipped.

    The glob ``DDMMYY-*-<aircraft>.csv`` is applied while listing, so other
    files are never opened.
    """
    day = dt.date.fromisoformat(str(day))
    return scan_sensor_csv(spark, path, sep=sep, glob=f"{day.strftime('%d%m%y')}-*{aircraft}.{ANY_CASE_CSV}").where(
        F.col("aircraft_id") == F.lit(aircraft)
    )


def scan_requested_files(spark: SparkSession, path: str | list[str], wanted: DataFrame, sep: str = ";") -> DataFrame:
    """Readings of the files named for the aircraft and days in ``wanted(aircraft_id, day)``.

    The scan compares names before it opens a file.  It needs the wanted names at
    planning time, so one short text per different aircraft-day is gathered.
    """
    key = F.concat(F.date_format("day", "ddMMyy"), F.col("aircraft_id"))
    keys = [r[0] for r in wanted.select(key.alias("key")).where("key IS NOT NULL").distinct().collect()]
    named = F.concat(name_day_token("file_name"), aircraft_from_file_name("file_name"))
    return scan_sensor_csv(spark, path, sep=sep).where(named.isin(keys))


def union_readings(*frames: DataFrame) -> DataFrame:
    """Readings from several scans (other folders or layouts) as one frame.

    Columns are matched by name, so layouts that order them differently
    combine correctly; a column one frame lacks is NULL there.
    """
    if not frames:
        raise ValueError("union_readings needs at least one frame")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def write_matrix(df: DataFrame, path: str, fmt: str = "csv") -> None:
    """Replace the matrix at ``path``; CSV gets a header row."""
    writer = df.select(*MATRIX_SCHEMA.fieldNames()).write.mode("overwrite")
    if fmt == "csv":
        writer = writer.option("header", True).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    writer.format(fmt).save(path)


def read_matrix(spark: SparkSession, path: str, fmt: str = "csv", as_text: bool = False) -> DataFrame:
    """Read a saved matrix with its declared schema (no inference).

    ``as_text`` reads every column as a string, for inspection of malformed
    values before casting.
    """
    schema = MATRIX_TEXT_SCHEMA if as_text else MATRIX_SCHEMA
    reader = spark.read.schema(schema)
    if fmt == "csv":
        reader = reader.option("header", True)
    return reader.format(fmt).load(path)


def write_by_day(lines: DataFrame, path: str, tasks: int) -> None:
    """Replace a table of sensor lines partitioned by day.

    Each of the ``tasks`` writes a range of days and files, so large days are cut into
    several files, and no task writes a file for every day.
    """
    dealt = lines.repartitionByRange(tasks, "day", "file_name").sortWithinPartitions("day", "file_name", "line_no")
    dealt.write.mode("overwrite").partitionBy("day").parquet(path)


def save_model(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_model(path: str | None) -> PipelineModel | None:
    """The model saved at ``path``; no path stands for a run that had nothing to learn from."""
    return None if path is None else PipelineModel.load(path)


def list_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Files under ``paths``: ``path, length, modificationTime`` and ``file_path``, as scans report it.

    No file content is read.
    """
    files = spark.read.format("binaryFile").load(list(paths))
    return few_tasks(files.select("path", "length", "modificationTime", "_metadata.file_path"))


def listing_digest(listing: DataFrame) -> str:
    """A digest of a :func:`list_files` result (names, sizes, modification times).

    The listing is reduced by Spark to one row -- file count, total size,
    newest modification time and the XOR of per-file hashes -- so it is not
    gathered, however many files there are.
    """
    row = listing.agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("length").alias("bytes"),
        F.max("modificationTime").alias("newest"),
        F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("mix"),
    ).first()
    text = f"{row['files']}|{row['bytes']}|{row['newest']}|{row['mix']}"
    return hashlib.sha1(text.encode("utf-8")).hexdigest()


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the files under ``paths`` that changes when any of them does."""
    return listing_digest(list_files(spark, paths))
