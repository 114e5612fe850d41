"""Intermediate tables of a run, kept where every executor can read them.

Several operators read a result more than once or loop over it.  They write it
as Parquet under the session's checkpoint folder, so a lost executor never
costs more than the step at hand, and later joins start from a plain scan whose
oversized partitions Spark can split.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from fleetcast.workspace import checkpoint_root


def new_folder(spark: SparkSession, name: str) -> str:
    """A path nobody has used yet, for one output of this run."""
    return f"{checkpoint_root(spark)}/corpus/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and return the written table."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
