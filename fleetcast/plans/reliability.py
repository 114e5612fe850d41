"""Jobs over the interruption log alone: how long aircraft stay free of trouble, how it
spreads between subsystems, and which training labels a mistyped report has spoilt."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcast.config import HORIZON_DAYS, NON_MAINTENANCE, WATCHED_SUBSYSTEM
from fleetcast.plans.training import saved_matrix
from fleetcast.sources.tables import read_interruptions
from fleetcast.workspace import new_dir


def free_spells(interruptions: DataFrame) -> DataFrame:
    """Days from each event day of an aircraft and subsystem to its next, or to the end of the log.

    ``ended`` says whether an event ended the spell; the others are only known to have
    lasted ``length`` days so far.
    """
    end = interruptions.agg(F.to_date(F.max("start_time"))).scalar()
    events = interruptions.where("subsystem IS NOT NULL AND start_time IS NOT NULL").select("aircraft_id", "subsystem", F.to_date("start_time").alias("day")).distinct()
    following = F.lead("day").over(Window.partitionBy("aircraft_id", "subsystem").orderBy("day"))
    spells = events.withColumn("next_day", following)
    return spells.select("subsystem", F.date_diff(F.coalesce("next_day", end), "day").alias("length"), F.col("next_day").isNotNull().alias("ended"))


def survival_curve(spells: DataFrame, group: str) -> DataFrame:
    """Share of spells that outlast each length (Kaplan-Meier), per ``group``.

    Spells that are cut off count as at risk up to their length.  Only lengths are
    ordered, never spells, so a window holds no more rows than there are days.
    """
    lengths = spells.groupBy(group, F.col("length").alias("days")).agg(F.count_if("ended").alias("events"), F.count("*").alias("spells"))
    start = lengths.select(group).distinct().select(group, F.lit(0).alias("days"), F.lit(0).alias("events"), F.lit(0).alias("spells"))
    lengths = lengths.union(start).groupBy(group, "days").agg(F.sum("events").alias("events"), F.sum("spells").alias("spells"))
    longer, shorter = Window.partitionBy(group).orderBy(F.desc("days")), Window.partitionBy(group).orderBy("days")
    steps = lengths.withColumn("at_risk", F.sum("spells").over(longer)).where("days = 0 OR events > 0")
    survival = F.product(1 - F.col("events") / F.col("at_risk")).over(shorter)
    return steps.select(group, "days", "at_risk", "events", survival.alias("survival"))


def interruption_free_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely an aircraft stays free of another interruption of a subsystem for so many days."""
    return survival_curve(free_spells(read_interruptions(spark, tables_dir)), "subsystem")


def interruption_chains(spark: SparkSession, tables_dir: str, gap_days: int = 30, least_share: float = 0.05) -> DataFrame:
    """Orders of subsystems whose interruptions follow one another on many aircraft.

    A chain's next interruption starts on a later day, at most ``gap_days`` after the
    one before.  Chains grow by one subsystem at a time.  Only those that enough
    aircraft go through are extended, and only by steps that are frequent themselves,
    as a chain is no more frequent than any unbroken part of it.  What is kept between
    rounds is an aircraft, a chain and the days on which it can end.
    """
    log = read_interruptions(spark, tables_dir).where("subsystem IS NOT NULL AND start_time IS NOT NULL")
    events = log.select("aircraft_id", "subsystem", F.to_date("start_time").alias("day")).distinct()
    fleet = events.agg(F.count_distinct("aircraft_id")).first()[0]
    out = new_dir(spark, tables_dir, "interruption_chains")

    def frequent(ends: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
        """The ends of frequent chains, and how many aircraft go through each."""
        ends.write.parquet(f"{out}/ends-{length}")
        ends = spark.read.schema(ends.schema).parquet(f"{out}/ends-{length}")
        counted = ends.groupBy("chain").agg(F.count_distinct("aircraft_id").alias("aircraft")).withColumn("share", F.col("aircraft") / F.lit(fleet))
        counted.where((F.col("aircraft") > 1) & (F.col("share") >= least_share)).write.parquet(f"{out}/chains/length={length}")
        found = spark.read.schema(counted.schema).parquet(f"{out}/chains/length={length}")
        return ends.join(found, "chain", "left_semi"), found

    later = events.select("aircraft_id", F.col("subsystem").alias("next"), F.col("day").alias("next_day"))
    near = (F.col("next_day") > F.col("day")) & (F.col("next_day") <= F.date_add("day", gap_days))
    steps = events.join(later, "aircraft_id").where(near)
    ends, found = frequent(steps.select("aircraft_id", F.array("subsystem", "next").alias("chain"), "day", "next_day").distinct(), 2)
    steps = ends.select("aircraft_id", F.col("chain")[0].alias("last"), "day", F.col("chain")[1].alias("next"), "next_day")
    ends = ends.select("aircraft_id", "chain", F.col("next_day").alias("day")).distinct()
    length = 2
    while found.take(1):
        length += 1
        grown = ends.withColumn("last", F.element_at("chain", -1)).join(steps, ["aircraft_id", "last", "day"])
        grown = grown.select("aircraft_id", F.concat("chain", F.array("next")).alias("chain"), F.col("next_day").alias("day")).distinct()
        ends, found = frequent(grown, length)
    return spark.read.schema(found.schema).parquet(f"{out}/chains").select("chain", "aircraft", "share")


def loosely(text: str) -> Column:
    """A text without white space at its ends and with A-Z in lower case, for comparisons that forgive typing."""
    return F.translate(F.regexp_replace(text, r"(?U)^\s+|\s+\z", ""), ascii_uppercase, ascii_lowercase)


def mislabelled_matrix_rows(
    spark: SparkSession, tables_dir: str, subsystem: str = WATCHED_SUBSYSTEM, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """NonMaintenance rows that a report would turn over if its aircraft and subsystem were typed right."""
    reports = read_interruptions(spark, tables_dir).where((loosely("subsystem") == subsystem.lower()) & F.col("start_time").isNotNull())
    start = F.to_date("start_time")
    days = reports.select("report_id", loosely("aircraft_id").alias("_aircraft"), start.alias("event_day"), F.explode(F.sequence(F.date_sub(start, horizon - 1), start)).alias("day"))
    listed = days.groupBy("_aircraft", "day").agg(F.min("event_day").alias("next_event_day"), F.array_sort(F.collect_list("report_id")).alias("report_ids"))
    rows = saved_matrix(spark, tables_dir).where(F.col("label") == NON_MAINTENANCE).withColumn("_aircraft", loosely("aircraft_id"))
    return rows.join(listed, ["_aircraft", "day"]).select(
        "aircraft_id", "day", "flight_hours", "flight_cycles", "delayed_minutes", "sensor_avg", "next_event_day", "report_ids"
    )


# DuckDB statements of what the jobs above return, over the
# source tables registered as views under their names.

INTERRUPTION_FREE_DAYS_SQL = """
WITH e AS (SELECT DISTINCT aircraft_id, subsystem, CAST(start_time AS DATE) AS day
           FROM interruptions WHERE subsystem IS NOT NULL AND start_time IS NOT NULL),
n AS (SELECT *, lead(day) OVER (PARTITION BY aircraft_id, subsystem ORDER BY day) AS next_day FROM e),
s AS (SELECT subsystem, coalesce(next_day, (SELECT CAST(max(start_time) AS DATE) FROM interruptions)) - day AS length,
             next_day IS NOT NULL AS ended FROM n),
d AS (SELECT DISTINCT subsystem, length AS days FROM s WHERE ended UNION SELECT DISTINCT subsystem, 0 FROM s),
r AS (SELECT d.subsystem, d.days, count(*) AS at_risk, count(*) FILTER (WHERE ended AND length = days) AS events
      FROM d JOIN s ON s.subsystem = d.subsystem AND s.length >= d.days GROUP BY ALL)
SELECT *, product(1 - events / at_risk) OVER (PARTITION BY subsystem ORDER BY days) AS survival FROM r
"""

# Chains of up to seven subsystems.
INTERRUPTION_CHAINS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT aircraft_id, subsystem, CAST(start_time AS DATE) AS day
                     FROM interruptions WHERE subsystem IS NOT NULL AND start_time IS NOT NULL),
c AS (SELECT aircraft_id, [subsystem] AS chain, day FROM e
      UNION
      SELECT c.aircraft_id, list_append(c.chain, e.subsystem), e.day
      FROM c JOIN e ON e.aircraft_id = c.aircraft_id AND e.day > c.day AND e.day <= c.day + 30
      WHERE len(c.chain) < 7)
SELECT chain, count(DISTINCT aircraft_id) AS aircraft,
       count(DISTINCT aircraft_id) / (SELECT count(DISTINCT aircraft_id) FROM e) AS share
FROM c WHERE len(chain) > 1 GROUP BY chain
HAVING count(DISTINCT aircraft_id) > 1 AND share >= 0.05
"""
