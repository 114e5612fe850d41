"""Jobs that build the training matrix, train the tree and evaluate it.

The matrix is built once and saved as a Parquet table in a new folder,
then published by a marker that names the folder and records the source
files it was built from.  Jobs that need the matrix read
the saved table while the marker matches the current sources, so the
expensive sensor aggregation runs once per data change, and lineage for the
many MLlib passes starts at a table instead of at the raw lines.  The tree is
saved the same way, with the matrix version it was trained on.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcast.config import FEATURES, HORIZON_DAYS, SEED, WATCHED_SUBSYSTEM
from fleetcast.functions import sql
from fleetcast.functions.keys import month_start
from fleetcast.operators import matrix as mops
from fleetcast.operators import model as mdl
from fleetcast.operators import samples as sops
from fleetcast.plans.lines import clean_lines_table
from fleetcast.sources.files import (
    MATRIX_SCHEMA,
    fingerprint,
    load_model,
    read_matrix,
    save_model,
    write_matrix,
)
from fleetcast.sources.store import read_marker, write_marker
from fleetcast.sources.tables import read_interruptions, read_utilization, table_path
from fleetcast.workspace import code_digest, new_dir, work_dir

MATRIX_SOURCES = ("flight_samples", "utilization", "interruptions")


def sources_digest(spark: SparkSession, tables_dir: str) -> str:
    """Changes whenever the sources of the matrix or the library's rules do."""
    paths = [table_path(tables_dir, t) for t in MATRIX_SOURCES]
    return f"{code_digest()}:{fingerprint(spark, paths)}"


def compute_training_matrix(
    spark: SparkSession,
    tables_dir: str,
    subsystem: str = WATCHED_SUBSYSTEM,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """The labelled matrix as a lazy plan over the source tables."""
    return mops.build_training_matrix(
        read_utilization(spark, tables_dir),
        clean_lines_table(spark, tables_dir),
        read_interruptions(spark, tables_dir),
        subsystem,
        horizon,
    )


def build_training_matrix(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the labelled aircraft-day matrix and save it, replacing any earlier one.

    Warehouse KPIs joined to daily sensor means, labelled Maintenance when a
    watched-subsystem interruption starts within seven days.  Returns the
    saved table.
    """
    out = out_dir or work_dir(spark, tables_dir, "matrix")
    digest = sources_digest(spark, tables_dir)
    path = f"{out}/table-{uuid.uuid4().hex}"
    compute_training_matrix(spark, tables_dir).write.mode("overwrite").parquet(path)
    write_marker(spark, f"{out}/_complete", sources=digest, path=path)
    return spark.read.schema(MATRIX_SCHEMA).parquet(path)


def saved_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved matrix if it matches the current sources, else a fresh build."""
    marker = last_matrix(spark, tables_dir)
    if marker is None or marker.get("sources") != sources_digest(spark, tables_dir):
        return build_training_matrix(spark, tables_dir)
    return spark.read.schema(MATRIX_SCHEMA).parquet(marker["path"])


def kpi_sensor_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unlabelled features: each KPI row with its aircraft-day's sensor mean."""
    daily = sops.daily_sensor_mean(sops.day_lines(clean_lines_table(spark, tables_dir)))
    return mops.kpi_sensor_join(read_utilization(spark, tables_dir), daily)


def matrix_round_trip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the matrix as delimited text with a header and load it back typed."""
    out = out_dir or new_dir(spark, tables_dir, "matrix_text")
    write_matrix(saved_matrix(spark, tables_dir), out, fmt="csv")
    return read_matrix(spark, out, fmt="csv")


def cast_and_encode_matrix(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Type the matrix read back as text and encode its label.

    Malformed values become NULL instead of failing; rows that cannot train
    are also written aside with the reason.
    """
    out = out_dir or new_dir(spark, tables_dir, "matrix_text")
    write_matrix(saved_matrix(spark, tables_dir), out, fmt="csv")
    text = read_matrix(spark, out, fmt="csv", as_text=True)
    typed = mdl.prepare(
        mdl.cast_features(text).withColumn("day", F.col("day").try_cast("date"))
    ).select("aircraft_id", "day", *FEATURES, "y", "valid", "label")
    reasons = F.concat_ws(
        ",",
        *[F.when(F.col(c).isNull(), F.lit(f"null_{c}")) for c in FEATURES],
        F.when(F.col("y").isNull(), F.lit("unknown_label")),
    )
    rejected = typed.where(~F.col("valid")).withColumn("reason", reasons)
    rejected.write.mode("overwrite").parquet(new_dir(spark, tables_dir, "matrix_rejects"))
    return typed.drop("label")


def split_train_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every matrix row with its part, ``train`` (about 70%) or ``test``."""
    return mdl.assign_part(saved_matrix(spark, tables_dir))


def _tree_dir(spark: SparkSession, tables_dir: str) -> str:
    return work_dir(spark, tables_dir, "tree")


def _scored_split(model, matrix: DataFrame) -> DataFrame:
    """All matrix rows with part, valid and the prediction of valid test rows."""
    rows = mdl.assign_part(mdl.prepare(matrix))
    test = rows.where(F.col("valid") & (F.col("part") == "test"))
    scored = mdl.score(model, test).drop("p_maintenance")
    others = rows.where(~(F.col("valid") & (F.col("part") == "test"))).withColumn(
        "prediction", F.lit(None).cast("double")
    )
    return scored.unionByName(others)


def train_maintenance_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the tree on a 70% split and report held-out metrics.

    The tree fitted on the training part (not refitted on all rows) is saved
    and reloads for scoring without retraining.
    """
    saved_matrix(spark, tables_dir)
    return holdout_metrics(*fit_saved_matrix(spark, tables_dir))


def holdout_metrics(model: PipelineModel | None, matrix: DataFrame) -> DataFrame:
    """One row of figures over the test part of ``matrix``: zero and NULL without a tree."""
    return mdl.holdout_metrics(_scored_split(model, matrix))


def last_matrix(spark: SparkSession, tables_dir: str) -> dict | None:
    """Marker of the last completely saved matrix: its ``path`` and ``sources``."""
    return read_marker(spark, f"{work_dir(spark, tables_dir, 'matrix')}/_complete")


def last_tree(spark: SparkSession, tables_dir: str) -> dict | None:
    """Marker of the last completely saved tree: its ``path`` and the ``table`` it learned from."""
    return read_marker(spark, f"{_tree_dir(spark, tables_dir)}/_complete")


def fit_saved_matrix(spark: SparkSession, tables_dir: str) -> tuple[PipelineModel | None, DataFrame]:
    """Train on the last saved matrix, whatever its sources do meanwhile, and save the tree."""
    return fit_matrix_in(spark, work_dir(spark, tables_dir, "matrix"), _tree_dir(spark, tables_dir))


def fit_matrix_in(spark: SparkSession, matrix_dir: str, tree_dir: str) -> tuple[PipelineModel | None, DataFrame]:
    """Train on the matrix that an earlier run saved in ``matrix_dir``, and save the tree in ``tree_dir``.

    Without a usable row the marker in ``tree_dir`` says that there is no tree.
    """
    marker = read_marker(spark, f"{matrix_dir}/_complete")
    if marker is None:
        raise RuntimeError(f"no complete matrix in {matrix_dir}")
    matrix = spark.read.schema(MATRIX_SCHEMA).parquet(marker["path"])
    rows = mdl.assign_part(mdl.usable(matrix))
    model, path = mdl.fit_tree(rows.where(F.col("part") == "train")), None
    if model is not None:
        path = f"{tree_dir}/model-{uuid.uuid4().hex}"
        save_model(model, path)
    write_marker(spark, f"{tree_dir}/_complete", matrix=marker["sources"], table=marker["path"], path=path)
    return model, matrix


def tree_in(spark: SparkSession, tree_dir: str) -> PipelineModel | None:
    """The tree that an earlier run saved in ``tree_dir``, or None if it had nothing to learn from."""
    marker = read_marker(spark, f"{tree_dir}/_complete")
    if marker is None:
        raise RuntimeError(f"no complete tree in {tree_dir}")
    return load_model(marker["path"])


def saved_tree(spark: SparkSession, tables_dir: str):
    """The saved tree if it was trained on the current matrix, else train one."""
    matrix_marker, tree_marker = last_matrix(spark, tables_dir), last_tree(spark, tables_dir)
    current = sources_digest(spark, tables_dir)
    fresh = (
        tree_marker is not None
        and matrix_marker is not None
        and matrix_marker.get("sources") == current
        and tree_marker.get("matrix") == current
    )
    if not fresh:
        train_maintenance_tree(spark, tables_dir)
        tree_marker = last_tree(spark, tables_dir)
    return load_model(tree_marker["path"])


def _test_part(matrix: DataFrame) -> DataFrame:
    rows = mdl.assign_part(mdl.usable(matrix))
    return rows.where(F.col("part") == "test")


def confusion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out rows by actual and predicted class, all four cells."""
    model = saved_tree(spark, tables_dir)
    return mdl.confusion_counts(mdl.score(model, _test_part(saved_matrix(spark, tables_dir))))


def classification_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class precision, recall and F1 of the saved tree over all usable rows."""
    model = saved_tree(spark, tables_dir)
    return mdl.classification_metrics(mdl.score(model, mdl.usable(saved_matrix(spark, tables_dir))))


def tree_feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance of each feature in the saved tree."""
    model = saved_tree(spark, tables_dir)
    return spark.createDataFrame(
        mdl.feature_importance(model), "feature string, importance double, rank int"
    )


def tree_roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area under the ROC curve of the tree's Maintenance probability on the test part."""
    model = saved_tree(spark, tables_dir)
    return mdl.roc_auc(mdl.score(model, _test_part(saved_matrix(spark, tables_dir))))


def tune_tree_depth(spark: SparkSession, tables_dir: str, depths: range = range(1, 11), folds: int = 5) -> DataFrame:
    """Pick the tree depth by cross-validated accuracy and save the refitted tree.

    Folds come from a hash of the row key.  MLlib's ``CrossValidator`` fits
    the depth-by-fold grid with parallel jobs and refits the best depth on
    all rows; ties go to the smaller depth.
    """
    rows = mdl.assign_fold(mdl.usable(saved_matrix(spark, tables_dir)), folds).select(*FEATURES, "y", "fold")
    columns = "max_depth int, folds int, mean_accuracy double, std_accuracy double, best boolean"
    if rows.isEmpty():
        return spark.createDataFrame([], columns)
    pipeline = mdl.tree_pipeline()
    tree = pipeline.getStages()[-1]
    grid = ParamGridBuilder().addGrid(tree.maxDepth, list(depths)).build()
    evaluator = MulticlassClassificationEvaluator(labelCol="y", predictionCol="prediction", metricName="accuracy")
    cv = CrossValidator(
        estimator=pipeline,
        estimatorParamMaps=grid,
        evaluator=evaluator,
        foldCol="fold",
        numFolds=folds,
        parallelism=8,
        seed=SEED,
    )
    fitted = cv.fit(rows)
    save_model(fitted.bestModel, new_dir(spark, tables_dir, "tuned_tree"))
    means = list(fitted.avgMetrics)
    stds = list(fitted.stdMetrics)
    best = max(range(len(means)), key=lambda i: (means[i], -i))
    out = [
        (int(d), int(folds), float(means[i]), float(stds[i]), i == best)
        for i, d in enumerate(depths)
    ]
    return spark.createDataFrame(out, columns)


def walk_forward_backtest(spark: SparkSession, tables_dir: str, parallelism: int = 8) -> DataFrame:
    """Month by month, train on all earlier rows and test on that month.

    The fits are independent Spark jobs and run from a small thread pool;
    the month list is a handful of dates.  Scoring of all months is one
    union and one aggregation.
    """
    rows = mdl.usable(saved_matrix(spark, tables_dir)).withColumn("month", month_start("day"))
    rows = rows.persist()
    months = [r["month"] for r in rows.select("month").distinct().orderBy("month").collect()]
    first_day = rows.agg(F.min("day")).first()[0]
    candidates = [m for m in months if first_day is not None and first_day < m]

    def fit(month):
        return month, mdl.fit_tree(rows.where(F.col("day") < F.lit(month)))

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        models = list(pool.map(fit, candidates))
    scored = None
    for month, model in models:
        part = mdl.score(model, rows.where(F.col("month") == F.lit(month))).withColumn(
            "n_train", F.lit(None).cast("bigint")
        )
        scored = part if scored is None else scored.unionByName(part)
    if scored is None:
        return spark.createDataFrame(
            [],
            "month date, n_train bigint, n_test bigint, tn bigint, fp bigint, fn bigint, tp bigint, accuracy double",
        )
    per_month = scored.groupBy("month").agg(F.count(F.lit(1)).alias("n_test"), *mdl.confusion_cells(scored))
    train_counts = rows.groupBy("month").agg(F.count(F.lit(1)).alias("n"))
    cumulative = train_counts.select(
        "month",
        F.coalesce(
            F.sum("n").over(Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).cast("bigint").alias("n_train"),
    )
    return per_month.join(cumulative, "month").select(
        "month",
        "n_train",
        "n_test",
        "tn",
        "fp",
        "fn",
        "tp",
        mdl.ratio(F.col("tn") + F.col("tp"), F.col("n_test")).alias("accuracy"),
    )


def evaluate_by_aircraft_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and test with whole aircraft held out (about 70% of aircraft train)."""
    rows = mdl.assign_part(mdl.usable(saved_matrix(spark, tables_dir)), key=("aircraft_id",))
    model = mdl.fit_tree(rows.where(F.col("part") == "train"))
    test = mdl.score(model, rows.where(F.col("part") == "test")).drop("p_maintenance")
    train = rows.where(F.col("part") == "train").withColumn("prediction", F.lit(None).cast("double"))
    both = test.unionByName(train)
    is_test = F.col("part") == "test"
    y, p = F.col("y"), F.col("prediction")
    cells = both.agg(
        F.count_distinct(F.when(~is_test, F.col("aircraft_id"))).alias("train_aircraft"),
        F.count_distinct(F.when(is_test, F.col("aircraft_id"))).alias("test_aircraft"),
        F.count_if(~is_test).alias("n_train"),
        F.count_if(is_test).alias("n_test"),
        F.count_if(is_test & (y == 0) & (p == 0)).alias("tn"),
        F.count_if(is_test & (y == 0) & (p == 1)).alias("fp"),
        F.count_if(is_test & (y == 1) & (p == 0)).alias("fn"),
        F.count_if(is_test & (y == 1) & (p == 1)).alias("tp"),
    )
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    return cells.select(
        "train_aircraft",
        "test_aircraft",
        "n_train",
        "n_test",
        "tn",
        "fp",
        "fn",
        "tp",
        mdl.ratio(tn + tp, F.col("n_test")).alias("accuracy"),
        mdl.ratio(tp, tp + fp).alias("precision_maintenance"),
        mdl.ratio(tp, tp + fn).alias("recall_maintenance"),
    )


def majority_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of always predicting the more frequent label."""
    return mops.majority_baseline(saved_matrix(spark, tables_dir))


def feature_label_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of each feature with the label, and its mean per class."""
    return mops.feature_label_correlation(saved_matrix(spark, tables_dir))


def label_balance_by_aircraft(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and Maintenance share per aircraft."""
    return mops.label_balance_by_aircraft(saved_matrix(spark, tables_dir))


def feature_drift_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly feature means and Maintenance share."""
    return mops.feature_drift_monthly(saved_matrix(spark, tables_dir))


def horizon_sensitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintenance share of the matrix for horizons of one to fourteen days."""
    return mops.horizon_sensitivity(saved_matrix(spark, tables_dir), read_interruptions(spark, tables_dir))


def subsystem_positive_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows each subsystem code would label Maintenance."""
    return mops.subsystem_positive_days(
        kpi_sensor_join(spark, tables_dir), read_interruptions(spark, tables_dir)
    )


def censored_horizon_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matrix rows whose horizon runs past the end of the interruption log."""
    return mops.censored_horizon_days(saved_matrix(spark, tables_dir), read_interruptions(spark, tables_dir))



# DuckDB statements of what the jobs above return, over the
# source tables registered as views under their names.

BUILD_TRAINING_MATRIX_SQL = sql.MATRIX

KPI_SENSOR_JOIN_SQL = sql.FEATURE_ROWS

MATRIX_ROUND_TRIP_SQL = sql.MATRIX

CAST_AND_ENCODE_MATRIX_SQL = f"""
SELECT aircraft_id, day, flight_hours, flight_cycles, delayed_minutes, sensor_avg,
       CASE label WHEN 'NonMaintenance' THEN 0 WHEN 'Maintenance' THEN 1 END AS y,
       flight_hours IS NOT NULL AND flight_cycles IS NOT NULL AND delayed_minutes IS NOT NULL
         AND sensor_avg IS NOT NULL AND label IN ('NonMaintenance', 'Maintenance') AS valid
FROM ({sql.MATRIX})
"""

MAJORITY_BASELINE_SQL = f"""
WITH c AS (SELECT count(*) AS n_rows, count(*) FILTER (WHERE label = 'Maintenance') AS n_maintenance,
                  count(*) FILTER (WHERE label = 'NonMaintenance') AS n_non_maintenance FROM ({sql.MATRIX}))
SELECT *, CASE WHEN n_maintenance > n_non_maintenance THEN 'Maintenance' ELSE 'NonMaintenance' END
          AS majority_label,
       CASE WHEN n_rows > 0 THEN greatest(n_maintenance, n_non_maintenance) / n_rows END AS majority_accuracy
FROM c
"""

LABEL_BALANCE_BY_AIRCRAFT_SQL = f"""
SELECT aircraft_id, count(*) AS rows, count(*) FILTER (WHERE label = 'Maintenance') AS maintenance_rows,
       count(*) FILTER (WHERE label = 'Maintenance') / count(*) AS share,
       min(day) AS first_day, max(day) AS last_day
FROM ({sql.MATRIX}) GROUP BY aircraft_id
"""

FEATURE_DRIFT_MONTHLY_SQL = f"""
SELECT CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS rows,
       avg(flight_hours) AS mean_flight_hours, avg(flight_cycles) AS mean_flight_cycles,
       avg(delayed_minutes) AS mean_delayed_minutes, avg(sensor_avg) AS mean_sensor_avg,
       count(*) FILTER (WHERE label = 'Maintenance') / count(*) AS maintenance_share
FROM ({sql.MATRIX}) GROUP BY ALL
"""

HORIZON_SENSITIVITY_SQL = f"""
WITH m AS ({sql.MATRIX}),
e AS (SELECT DISTINCT aircraft_id, CAST(start_time AS DATE) AS event_day
      FROM interruptions WHERE subsystem = '3453' AND start_time IS NOT NULL),
h AS (SELECT CAST(range AS INT) AS horizon FROM range(1, 15))
SELECT horizon, rows, maintenance_rows, maintenance_rows / rows AS share
FROM (SELECT h.horizon, (SELECT count(*) FROM m) AS rows,
             (SELECT count(*) FROM m WHERE EXISTS (SELECT 1 FROM e WHERE e.aircraft_id = m.aircraft_id
                AND e.event_day BETWEEN m.day AND m.day + (h.horizon - 1))) AS maintenance_rows
      FROM h)
"""

SUBSYSTEM_POSITIVE_DAYS_SQL = f"""
WITH f AS ({sql.FEATURE_ROWS}),
codes AS (SELECT subsystem, count(*) AS reports,
                 count(DISTINCT CASE WHEN start_time IS NOT NULL THEN (aircraft_id, CAST(start_time AS DATE)) END)
                   AS event_days
          FROM interruptions WHERE subsystem IS NOT NULL GROUP BY subsystem)
SELECT subsystem, reports, event_days, positive_rows, feature_rows,
       CASE WHEN feature_rows > 0 THEN positive_rows / feature_rows END AS share
FROM (SELECT c.subsystem, c.reports, c.event_days,
             (SELECT count(*) FROM f WHERE EXISTS (SELECT 1 FROM interruptions i WHERE i.subsystem = c.subsystem
                AND i.aircraft_id = f.aircraft_id AND i.start_time IS NOT NULL
                AND CAST(i.start_time AS DATE) BETWEEN f.day AND f.day + 6)) AS positive_rows,
             (SELECT count(*) FROM f) AS feature_rows
      FROM codes c)
"""

CENSORED_HORIZON_DAYS_SQL = f"""
WITH e AS (SELECT max(CAST(start_time AS DATE)) AS log_end FROM interruptions)
SELECT aircraft_id, day, label, e.log_end, CAST((day + 6) - e.log_end AS INT) AS days_uncovered
FROM ({sql.MATRIX}) m, e WHERE day + 6 > e.log_end
"""

FEATURE_LABEL_CORRELATION_SQL = f"""
WITH m AS (SELECT *, CASE label WHEN 'Maintenance' THEN 1.0 WHEN 'NonMaintenance' THEN 0.0 END AS y
           FROM ({sql.MATRIX})),
l AS (SELECT 'flight_hours' AS feature, CAST(flight_hours AS DOUBLE) AS x, y FROM m
      UNION ALL SELECT 'flight_cycles', CAST(flight_cycles AS DOUBLE), y FROM m
      UNION ALL SELECT 'delayed_minutes', delayed_minutes, y FROM m
      UNION ALL SELECT 'sensor_avg', sensor_avg, y FROM m)
SELECT feature, count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS rows,
       corr(x, y) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS correlation,
       avg(x) FILTER (WHERE y = 1.0) AS mean_maintenance,
       avg(x) FILTER (WHERE y = 0.0) AS mean_non_maintenance
FROM l GROUP BY feature
"""
