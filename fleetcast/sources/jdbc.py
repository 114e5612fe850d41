"""Warehouse tables over JDBC, read in parallel ranges.

A plain JDBC read is one query on one connection: one task pulls the whole
table.  ``scan_jdbc`` splits the read on a numeric, date or timestamp column
into ``num_partitions`` ranges, each read by its own task on its own
connection, and fetches rows in batches.  Filters and column selections
applied to the returned DataFrame are pushed into each range query.

Credentials are passed by the caller (for instance from a secret store); the
library never holds them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.config import WATCHED_SUBSYSTEM
from fleetcast.operators.interruptions import filter_subsystem


def jdbc_options(
    url: str,
    table: str,
    partition_column: str | None = None,
    lower_bound: str | int | None = None,
    upper_bound: str | int | None = None,
    num_partitions: int = 1,
    fetch_size: int = 10000,
    **extra: str,
) -> dict[str, str]:
    """Reader options for a parallel range read of ``table``.

    With a partition column, both bounds are required; they only decide how
    the ranges are cut, rows outside them are still read by the first and
    last range.
    """
    opts = {"url": url, "dbtable": table, "fetchsize": str(fetch_size)}
    if partition_column is not None:
        if lower_bound is None or upper_bound is None:
            raise ValueError("a partition column needs lower_bound and upper_bound")
        if num_partitions < 1:
            raise ValueError("num_partitions must be at least 1")
        opts.update(
            partitionColumn=partition_column,
            lowerBound=str(lower_bound),
            upperBound=str(upper_bound),
            numPartitions=str(num_partitions),
        )
    opts.update({k: str(v) for k, v in extra.items()})
    return opts


def scan_jdbc(spark: SparkSession, url: str, table: str, **options) -> DataFrame:
    """Read a JDBC table, in parallel ranges when a partition column is given."""
    return spark.read.format("jdbc").options(**jdbc_options(url, table, **options)).load()


def utilization_from_jdbc(spark: SparkSession, url: str, table: str, **options) -> DataFrame:
    """Utilization KPIs from the warehouse, typed like the Parquet source."""
    df = scan_jdbc(spark, url, table, **options)
    return df.select(
        F.col("aircraft_id").cast("string"),
        F.col("day").cast("date"),
        F.col("flight_hours").cast("double"),
        F.col("flight_cycles").cast("int"),
        F.col("delayed_minutes").cast("double"),
        F.col("loaded_at").cast("timestamp_ntz"),
    )


def interruptions_from_jdbc(
    spark: SparkSession, url: str, table: str, subsystem: str = WATCHED_SUBSYSTEM, **options
) -> DataFrame:
    """Reports of one subsystem; the equality test runs in the database."""
    df = filter_subsystem(scan_jdbc(spark, url, table, **options), subsystem)
    return df.select(
        F.col("report_id").cast("bigint"),
        F.col("aircraft_id").cast("string"),
        F.col("start_time").cast("timestamp_ntz"),
        F.to_date(F.col("start_time").cast("timestamp_ntz")).alias("start_day"),
        F.col("subsystem").cast("string"),
    )
