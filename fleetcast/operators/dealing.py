"""How many tasks share the rows of a large shuffle.

A task that sorts more rows than its memory holds spills them to disk, and each row
may then be written several times.  The number of tasks therefore follows the number of
rows, not their compressed size, which says little about the memory they take.

The same holds for the tasks that read the rows and deal them out, as each keeps what it
has read in memory.  Sensor lines take only a few bytes each in a file, so a scan cut by
size alone gives a task many millions of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: Rows that one task sorts at a time.
ROWS_PER_TASK = 500_000

#: Rows that one task reads and deals out at a time, without sorting them.
ROWS_PER_SCAN = 2_000_000

#: Most rows in a saved file of lines.  A scan puts at most a few dozen files into one task, however small.
ROWS_PER_FILE = 200_000


def tasks_for(*tables: DataFrame) -> int:
    """Tasks among which to deal the rows of ``tables``.

    Saved tables are counted from the footers of their files, so no rows are read.
    """
    rows = sum(table.count() for table in tables)
    return max(tables[0].sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))


@contextmanager
def scans_shared(spark: SparkSession, tasks: int) -> Iterator[None]:
    """Cut the scans that run within by rows, where ``tasks`` (see :func:`tasks_for`) share the shuffle after them."""
    key = "spark.sql.files.minPartitionNum"
    before = spark.conf.get(key, None)
    fewest = -(-tasks * ROWS_PER_TASK // ROWS_PER_SCAN)
    spark.conf.set(key, max(fewest, spark.sparkContext.defaultParallelism, int(before or 0)))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)
