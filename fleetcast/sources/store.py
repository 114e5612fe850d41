"""Saved outputs that later runs reuse: markers and versioned tables.

A Spark write is not visible to readers until its job commits, but a job
that stops midway can leave part files behind.  Jobs therefore publish an
output in two steps: write the data, then write a small *marker* recording
that the data is complete.  Readers trust only data with a marker.

A *versioned table* is a folder of snapshots ``v=<n>`` plus one marker per
committed version.  A run writes snapshot ``n + 1`` (overwriting leftovers of
an earlier attempt that never committed) and then commits it.  Readers see
the snapshot of the highest committed version, so a stop at any point leaves
the previous version in force, and a re-run recomputes the same next version.

Markers are one-row Parquet datasets written through Spark, so the same code
works on any file system the cluster uses.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a dataset folder exists (listing only, no data read)."""
    try:
        spark.read.format("binaryFile").load(path).schema
        return True
    except AnalysisException:
        return False


def write_marker(spark: SparkSession, marker_path: str, **fields) -> None:
    """Record that an output is complete, with some JSON-able details."""
    row = [(json.dumps(fields, sort_keys=True, default=str),)]
    spark.createDataFrame(row, "meta string").coalesce(1).write.mode("overwrite").parquet(marker_path)


def read_marker(spark: SparkSession, path: str) -> dict | None:
    """The details of a marker, or ``None`` if the output is not complete."""
    if not path_exists(spark, path):
        return None
    rows = spark.read.parquet(path).take(1)
    return json.loads(rows[0]["meta"]) if rows else None


class VersionedTable:
    """A table whose snapshots are replaced atomically by commit markers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _data(self, version: int) -> str:
        return f"{self.root}/data/v={version}"

    def _commit(self, version: int) -> str:
        return f"{self.root}/commits/v={version}"

    def committed(self) -> list[dict]:
        """Commit records, oldest first."""
        path = f"{self.root}/commits"
        if not path_exists(self.spark, path):
            return []
        rows = self.spark.read.parquet(path).select("v", "meta").collect()
        out = [dict(json.loads(r["meta"]), version=int(r["v"])) for r in rows]
        return sorted(out, key=lambda m: m["version"])

    def latest(self) -> dict | None:
        commits = self.committed()
        return commits[-1] if commits else None

    def read(self, schema=None) -> DataFrame | None:
        """The snapshot of the latest committed version, or ``None``."""
        last = self.latest()
        if last is None:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self._data(last["version"]))

    def commit(self, df: DataFrame, partition_by: list[str] | None = None, **meta) -> int:
        """Write ``df`` as the next version and commit it; returns the version."""
        last = self.latest()
        version = 1 if last is None else last["version"] + 1
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self._data(version))
        write_marker(self.spark, self._commit(version), **meta)
        return version
