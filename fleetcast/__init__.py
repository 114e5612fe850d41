"""Fleet maintenance forecasting on Spark.

The library turns three raw sources -- per-flight sensor files, daily
utilization KPIs from the warehouse and operational interruption reports --
into a labelled aircraft-day feature matrix, trains a decision tree on it and
predicts whether an aircraft will need unscheduled maintenance on a watched
subsystem within the next days.

Layout:

* ``functions``  -- column expressions (key parsing, day tokens, label codes).
* ``sources``    -- typed readers and writers (tables, flight CSV folders,
  JDBC, the saved matrix and the saved model).
* ``operators``  -- DataFrame-to-DataFrame building blocks.
* ``plans``      -- end-to-end jobs that read a table folder and return a
  DataFrame; these are the entry points a scheduler calls.
* ``streaming``  -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"

from fleetcast.config import (
    FEATURES,
    HORIZON_DAYS,
    KEY,
    MAINTENANCE,
    NON_MAINTENANCE,
    WATCHED_SUBSYSTEM,
)

__all__ = [
    "__version__",
    "FEATURES",
    "HORIZON_DAYS",
    "KEY",
    "MAINTENANCE",
    "NON_MAINTENANCE",
    "WATCHED_SUBSYSTEM",
]
