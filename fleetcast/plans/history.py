"""How the forecasts of the past would have done, month by month.

A new tree is trained at the start of each calendar month, from what had
arrived by then.  Every day of the month is scored with that tree.

The matrix as it was known at each month start is built for all months in one
pass.  A delivery of a sensor line counts from the month start after it arrived
until the month start after its next delivery, so the sensor history is
aggregated once, into sums per aircraft-day and span of months.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetcast.config import FEATURES, HORIZON_DAYS, KEY, MAINTENANCE, WATCHED_SUBSYSTEM
from fleetcast.functions.keys import aircraft_from_file_name, line_day, month_start
from fleetcast.functions.labels import label_from_flag
from fleetcast.operators import model as mdl
from fleetcast.operators.dealing import tasks_for
from fleetcast.operators.interruptions import filter_subsystem
from fleetcast.operators.utilization import KPI_COLUMNS
from fleetcast.plans.training import saved_matrix, sources_digest
from fleetcast.sources.files import MATRIX_SCHEMA, save_model
from fleetcast.sources.store import read_marker, write_marker
from fleetcast.sources.tables import read_flight_samples, read_interruptions, read_utilization
from fleetcast.workspace import work_dir

HISTORY_SCHEMA = (
    StructType(list(MATRIX_SCHEMA)).add("tree_month", "date").add("training_rows", "long").add("prediction", "string")
)


def known_from(arrival: str) -> Column:
    """The first month whose tree may use a row: the one that starts after it arrived."""
    return F.add_months(month_start(arrival), 1)


def monthly_sensor_means(samples: DataFrame, last_month: dt.date) -> DataFrame:
    """``sensor_avg`` of every aircraft-day as known at each month start up to ``last_month``."""
    line = ["file_name", "line_no"]
    # Lines seldom arrive twice within a month, so combining them ahead of the shuffle would only sort them once more.
    # Of a line's time only the day is moved.
    dealt = samples.select(*line, line_day("sample_time").alias("day"), "value", "received_at").repartition(tasks_for(samples), "file_name")
    # Of the deliveries that arrive within a month, only the last one is ever current.
    current = dealt.groupBy(*line, known_from("received_at").alias("known")).agg(
        F.max_by("day", "received_at").alias("day"), F.max_by("value", "received_at").alias("value")
    )
    until = F.lead("known").over(Window.partitionBy(*line).orderBy("known"))
    spans = (
        current.withColumn("until", until)
        .groupBy(aircraft_from_file_name("file_name").alias("aircraft_id"), "day", "known", "until")
        .agg(F.sum("value").alias("total"), F.count("value").alias("n"))
    )
    end = F.least(F.add_months("until", -1), F.lit(last_month))
    months = F.explode(F.expr("sequence(known, end, interval 1 month)")).alias("tree_month")
    return (
        spans.withColumn("end", end)
        .where(F.col("day").isNotNull() & (F.col("known") <= F.col("end")))
        .select(*KEY, months, "total", "n")
        .groupBy(*KEY, "tree_month")
        .agg(F.try_divide(F.sum("total"), F.sum("n")).alias("sensor_avg"))
    )


def monthly_training_rows(
    samples: DataFrame, util: DataFrame, interruptions: DataFrame, last_month: dt.date,
    subsystem: str = WATCHED_SUBSYSTEM, horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """The training matrix as known at each month start: its usable rows with ``tree_month``."""
    means = monthly_sensor_means(samples, last_month)
    kpis = util.select(*KEY, *KPI_COLUMNS, known_from("loaded_at").alias("known"))
    event = F.to_date("start_time")
    positive = (
        filter_subsystem(interruptions, subsystem)
        .where(F.col("start_time").isNotNull())
        .select(
            "aircraft_id",
            F.explode(F.sequence(F.date_sub(event, horizon - 1), event)).alias("day"),
            known_from("reported_at").alias("reported"),
        )
        .groupBy(*KEY)
        .agg(F.min("reported").alias("reported"))
    )
    rows = means.join(kpis, KEY).where("known <= tree_month").join(positive, KEY, "left")
    reported = F.coalesce(F.col("reported") <= F.col("tree_month"), F.lit(False))
    return mdl.usable(rows.select(*KEY, *FEATURES, label_from_flag(reported).alias("label"), "tree_month"))


def scored_matrix_history(spark: SparkSession, tables_dir: str, parallelism: int = 4) -> DataFrame:
    """Every matrix row, scored with the tree that was current on its day.

    ``training_rows`` counts the rows that tree learned from.  Each month's tree
    is saved, and so is the result, for :func:`interruption_warning_lead`.
    """
    out = f"{work_dir(spark, tables_dir, 'history')}/{uuid.uuid4().hex}"
    digest = sources_digest(spark, tables_dir)
    matrix = saved_matrix(spark, tables_dir).withColumn("tree_month", month_start("day"))
    months = [r[0] for r in matrix.select("tree_month").distinct().orderBy("tree_month").collect()]
    scored = spark.createDataFrame([], HISTORY_SCHEMA)
    if months:
        known = monthly_training_rows(
            read_flight_samples(spark, tables_dir), read_utilization(spark, tables_dir), read_interruptions(spark, tables_dir), months[-1]
        ).where(F.col("tree_month") >= F.lit(months[0]))
        known.hint("rebalance", "tree_month").write.partitionBy("tree_month").parquet(f"{out}/training")
        training = spark.read.schema(known.schema).parquet(f"{out}/training")
        sizes = dict(training.groupBy("tree_month").count().collect())

        def score(month: dt.date) -> DataFrame:
            rows = matrix.where(F.col("tree_month") == F.lit(month)).withColumn("training_rows", F.lit(sizes.get(month, 0)).cast("bigint"))
            if month not in sizes:
                return rows.withColumn("prediction", F.lit(None).cast("string"))
            tree = mdl.fit_tree(training.where(F.col("tree_month") == F.lit(month)))
            save_model(tree, f"{out}/trees/{month:%Y-%m}")
            return mdl.predict_classes(tree, rows, mdl.all_features())

        with ThreadPoolExecutor(parallelism) as pool:
            for part in pool.map(score, months):
                scored = scored.unionByName(part)
    scored.write.parquet(f"{out}/scored")
    write_marker(spark, f"{work_dir(spark, tables_dir, 'history')}/_complete", sources=digest, path=f"{out}/scored")
    return spark.read.schema(HISTORY_SCHEMA).parquet(f"{out}/scored")


def saved_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved history if it matches the current sources, else a new one."""
    marker = read_marker(spark, f"{work_dir(spark, tables_dir, 'history')}/_complete")
    if marker is None or marker["sources"] != sources_digest(spark, tables_dir):
        return scored_matrix_history(spark, tables_dir)
    return spark.read.schema(HISTORY_SCHEMA).parquet(marker["path"])


def warning_lead(interruptions: DataFrame, history: DataFrame, subsystem: str = WATCHED_SUBSYSTEM, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Per watched interruption, on which of the ``horizon`` days up to it a forecast warned."""
    days = history.where(F.col("prediction").isNotNull()).groupBy(*KEY).agg(
        F.max(F.col("prediction") == F.lit(MAINTENANCE)).alias("warned")
    )
    events = (
        filter_subsystem(interruptions, subsystem)
        .where(F.col("start_time").isNotNull())
        .select("aircraft_id", "start_time", F.to_date("start_time").alias("event_day"))
        .distinct()
    )
    before = F.explode(F.sequence(F.date_sub("event_day", horizon - 1), F.col("event_day")))
    found = events.withColumn("day", before).join(days, KEY, "left").groupBy("aircraft_id", "start_time", "event_day").agg(
        F.count("warned").cast("int").alias("scored_days"),
        F.count_if("warned").cast("int").alias("warned_days"),
        F.min(F.when(F.col("warned"), F.col("day"))).alias("first_warning"),
    )
    return found.withColumn("lead_days", F.date_diff("event_day", "first_warning"))


def interruption_warning_lead(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the forecasts before each watched interruption gave warning, and how early."""
    return warning_lead(read_interruptions(spark, tables_dir), saved_history(spark, tables_dir))
