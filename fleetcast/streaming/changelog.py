"""An exactly-once keyed sink for ``foreachBatch``: the changelog table.

Structured Streaming re-runs a micro-batch whose output was not committed to
the checkpoint.  A sink is exactly-once when such a re-run replaces, instead
of adding to, what the first attempt wrote.  ``Changelog`` writes micro-batch
``n`` to its own folder ``batch=n`` with overwrite, so a re-run rewrites the
same folder.

A job states how the rows of a key combine (latest value, sum, maximum...).
Each micro-batch is combined on its own before it is written, unless its keys
hardly repeat, and reading combines the batches in the same way.  Streams therefore
keep nothing in the state store, however many keys they have seen, and a row counts
no matter how late or out of order it lands.

Once enough batches have gathered, a finished run merges them into a base: one
row per key, sorted by key.  A marker names it and the last batch it holds, so
readers open the base and the batches after it, and never the older ones.  A base
without later batches is read as it is.  A stop before the marker is written leaves
all as it was.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.operators.dealing import ROWS_PER_FILE, scans_shared, tasks_for
from fleetcast.sources.store import path_exists, read_marker, write_marker

#: Batches read one by one before they are merged into a base.
MOST_BATCHES = 16


class Changelog:
    """Rows combined by ``key`` over all micro-batches.

    ``combine`` maps each other column to the aggregate that combines it.  It is
    applied to single rows and again to its own results, so it must not matter
    how rows are grouped on the way: ``sum``, ``min``, ``max``, ``min_by`` and
    ``max_by`` qualify.  ``schema`` is that of the combined rows.  Where a key seldom
    repeats within a batch, ``shrinks=False`` writes batches as they come, without a shuffle.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: Sequence[str], combine: dict[str, Column], schema: str, shrinks: bool = True
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = list(key)
        self.combine = combine
        self.schema = schema
        self.shrinks = shrinks

    def _combined(self, rows: DataFrame) -> DataFrame:
        if not self.shrinks:  # combining ahead of the shuffle would only sort the rows once more
            rows = rows.repartition(tasks_for(rows), self.key[0])
        return self._grouped(rows)

    def _grouped(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.key).agg(*[how.alias(name) for name, how in self.combine.items()])

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch (idempotent per ``batch_id``)."""
        rows = self._combined(batch) if self.shrinks else batch.select(*self.key, *self.combine)
        rows.write.mode("overwrite").option("maxRecordsPerFile", ROWS_PER_FILE).parquet(f"{self.path}/batch={int(batch_id)}")

    def follow(self, rows: DataFrame, checkpoint: str, most_batches: int = MOST_BATCHES) -> DataFrame:
        """Take in everything that has newly arrived on the stream ``rows``; returns the current table."""
        query = run_to_end(rows.writeStream.foreachBatch(self.write), checkpoint)
        # All batches are committed now, so none of them will be written again.
        last = max((progress["batchId"] for progress in query.recentProgress), default=-1)
        if last - self._base()["batch"] >= most_batches:
            self.compact(last)
        return self.read()

    def compact(self, last: int) -> None:
        """Merge the base and all batches up to ``last``, which must be committed, into a new base."""
        path = f"{self.path}-base/{uuid.uuid4().hex}"
        # Ranges of keys hold all rows of a key, so one shuffle serves both combining and order.
        stored = self._stored(last)
        tasks = tasks_for(stored)
        with scans_shared(self.spark, tasks):
            self._grouped(stored.repartitionByRange(tasks, *self.key)).sortWithinPartitions(*self.key).write.parquet(path)
        write_marker(self.spark, f"{self.path}-base/_complete", batch=last, path=path)

    def _base(self) -> dict:
        return read_marker(self.spark, f"{self.path}-base/_complete") or {"batch": -1, "path": None}

    def _stored(self, last: int | None = None) -> DataFrame:
        """Rows of the base and of the batches after it, up to ``last`` if given."""
        base = self._base()
        batches = self.spark.read.schema(f"{self.schema}, batch int").parquet(self.path).where(F.col("batch") > base["batch"])
        rows = (batches if last is None else batches.where(F.col("batch") <= last)).drop("batch")
        return rows if base["path"] is None else self.spark.read.schema(self.schema).parquet(base["path"]).union(rows)

    def read(self) -> DataFrame:
        """The current rows; empty before the first micro-batch."""
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        base = self._base()
        if base["path"] is not None and self._newest() <= base["batch"]:
            return self.spark.read.schema(self.schema).parquet(base["path"])
        return self._combined(self._stored())

    def _newest(self) -> int:
        """Number of the newest batch, from the names of the folders."""
        files = self.spark.read.schema(f"{self.schema}, batch int").parquet(self.path)
        return max((int(re.search(r"/batch=(\d+)/", f)[1]) for f in files.inputFiles()), default=-1)


def run_to_end(query_builder, checkpoint: str):
    """Start a streaming query that processes everything available, then stops.

    ``query_builder`` is a ``DataStreamWriter`` without its checkpoint; the
    checkpoint location records progress so a stopped run resumes where it
    left off.
    """
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
