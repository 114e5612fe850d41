"""Typed readers of the four source tables.

Every reader applies a fixed schema (no inference) and returns a lazy
DataFrame, so Catalyst prunes columns and pushes filters into the Parquet
scan.  A table is found as ``<tables_dir>/<name>.parquet`` (a file or a
folder of part files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from fleetcast.config import WATCHED_SUBSYSTEM
from fleetcast.functions.keys import to_date_of
from fleetcast.operators.interruptions import filter_subsystem

FLIGHT_SAMPLES_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", IntegerType()),
        StructField("sample_time", StringType()),
        StructField("value", DoubleType()),
        StructField("received_at", TimestampNTZType()),
    ]
)

UTILIZATION_SCHEMA = StructType(
    [
        StructField("aircraft_id", StringType()),
        StructField("day", DateType()),
        StructField("flight_hours", DoubleType()),
        StructField("flight_cycles", IntegerType()),
        StructField("delayed_minutes", DoubleType()),
        StructField("loaded_at", TimestampNTZType()),
    ]
)

INTERRUPTIONS_SCHEMA = StructType(
    [
        StructField("report_id", LongType()),
        StructField("aircraft_id", StringType()),
        StructField("start_time", TimestampNTZType()),
        StructField("subsystem", StringType()),
        StructField("kind", StringType()),
        StructField("duration_minutes", IntegerType()),
        StructField("reported_at", TimestampNTZType()),
    ]
)

PREDICTION_REQUESTS_SCHEMA = StructType(
    [
        StructField("request_id", LongType()),
        StructField("aircraft_id", StringType()),
        StructField("requested_day", StringType()),
        StructField("requested_at", TimestampNTZType()),
    ]
)

SCHEMAS = {
    "flight_samples": FLIGHT_SAMPLES_SCHEMA,
    "utilization": UTILIZATION_SCHEMA,
    "interruptions": INTERRUPTIONS_SCHEMA,
    "prediction_requests": PREDICTION_REQUESTS_SCHEMA,
}


def typed_columns(df: DataFrame, schema: StructType, names: dict[str, str]) -> DataFrame:
    """Columns of an extract under the library's names and types.

    ``names`` maps each wanted column of ``schema`` to the extract's own name for
    it, whose case doesn't matter.
    """
    return df.select(*[F.col(f"`{theirs}`").cast(schema[ours].dataType).alias(ours) for ours, theirs in names.items()])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one source table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_flight_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "flight_samples")


def read_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "utilization")


def read_interruptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "interruptions")


def read_prediction_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "prediction_requests")


def load_interruptions(
    spark: SparkSession, tables_dir: str, subsystem: str = WATCHED_SUBSYSTEM
) -> DataFrame:
    """Interruption reports of one subsystem, with their start day.

    The equality filter on the raw ``subsystem`` column is pushed into the
    Parquet scan (row groups whose statistics exclude the code are skipped).
    The match is exact: a trailing space or NULL does not match.
    """
    return (
        filter_subsystem(read_interruptions(spark, tables_dir), subsystem)
        .select(
            "report_id",
            "aircraft_id",
            "start_time",
            to_date_of("start_time").alias("start_day"),
            "subsystem",
        )
    )
