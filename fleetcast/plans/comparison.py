"""Other models and features next to the maintenance tree, and the tree in words."""

from __future__ import annotations

import uuid

from pyspark.ml.classification import DecisionTreeClassifier, GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.config import FEATURES, KEY, MAINTENANCE, SEED, TREE_PARAMS
from fleetcast.functions.labels import decode_prediction, encode_label
from fleetcast.operators import model as mdl
from fleetcast.plans.fleet import rolling_7day_utilization
from fleetcast.plans.sensors import sensor_daily_stats
from fleetcast.plans.training import saved_matrix, saved_tree
from fleetcast.sources.files import save_model
from fleetcast.workspace import work_dir

WORKLOAD_FEATURES = [*FEATURES, "hours_7d", "cycles_7d", "delay_7d", "std_value"]


def classifiers() -> dict:
    """The models compared, by name; the tree has its usual settings."""
    return {
        "decision_tree": DecisionTreeClassifier(seed=SEED, **TREE_PARAMS),
        "random_forest": RandomForestClassifier(seed=SEED, numTrees=20, maxDepth=5),
        "boosted_trees": GBTClassifier(seed=SEED, maxIter=20, maxDepth=3),
        "logistic_regression": LogisticRegression(maxIter=100),
    }


def compare_on_split(matrix: DataFrame) -> DataFrame:
    """Test counts and ratios of each classifier, all trained and tested on the same rows.

    If the training rows hold one class only, every model predicts that class.
    """
    rows = mdl.assign_part(mdl.usable(matrix)).select(*FEATURES, "part", F.col("y").cast("double").alias("y"))
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows).select("features", "y", "part").persist()
    train, scored = rows.where("part = 'train'"), rows
    classes = [r["y"] for r in train.select("y").distinct().collect()]
    models = classifiers()
    for name, kind in models.items():
        if len(classes) < 2:
            scored = scored.withColumn(name, F.lit(classes[0] if classes else 0.0))
            continue
        kind.setLabelCol("y").setPredictionCol(name).setRawPredictionCol("raw").setProbabilityCol("probability")
        scored = kind.fit(train).transform(scored).drop("raw", "probability")
    predictions = F.expr(f"stack({len(models)}, {', '.join(f'{name!r}, {name}' for name in models)}) as (model, prediction)")
    test = F.col("part") == "test"
    counted = scored.select("part", "y", predictions).groupBy("model").agg(
        F.count_if(~test).alias("n_train"),
        F.count_if(test).alias("n_test"),
        *[
            F.count_if(test & (F.col("y") == y) & (F.col("prediction") == p)).alias(cell)
            for cell, y, p in (("tn", 0, 0), ("fp", 0, 1), ("fn", 1, 0), ("tp", 1, 1))
        ],
    )
    names = rows.sparkSession.createDataFrame([(name,) for name in models], "model string")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in counted.columns[1:]]
    tp = F.col("tp")
    return names.join(counted, "model", "left").select("model", *counts).withColumns(
        {
            "accuracy": mdl.ratio(F.col("tn") + tp, F.col("n_test")),
            "precision_maintenance": mdl.ratio(tp, tp + F.col("fp")),
            "recall_maintenance": mdl.ratio(tp, tp + F.col("fn")),
        }
    )


def compare_classifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Would another common classifier forecast maintenance better than the tree?"""
    return compare_on_split(saved_matrix(spark, tables_dir))


def leaf_rules(model, matrix: DataFrame) -> DataFrame:
    """The tree's leaves as ranges of the features, with the matrix rows each covers."""
    leaves = mdl.leaf_ranges(model)
    leaf = F.lit(None).cast("int")
    for number, (above, upto, _) in enumerate(leaves):
        inside = F.lit(True)
        for feature, low, high in zip(FEATURES, above, upto, strict=True):
            inside = inside & (F.lit(True) if low is None else F.col(feature) > low) & (F.lit(True) if high is None else F.col(feature) <= high)
        leaf = F.when(inside, F.lit(number)).otherwise(leaf)
    covered = mdl.usable(matrix).groupBy(leaf.alias("leaf")).agg(
        F.count("*").alias("matrix_rows"), F.count_if(F.col("label") == MAINTENANCE).alias("maintenance_rows")
    )
    bounds = [f"{name}_{side}" for name in ("hours", "cycles", "delay", "sensor") for side in ("above", "upto")]
    rows = [
        (number, *[x for pair in zip(above, upto, strict=True) for x in pair], predicted)
        for number, (above, upto, predicted) in enumerate(leaves)
    ]
    schema = f"leaf int, {', '.join(f'{b} double' for b in bounds)}, predicted int"
    rules = matrix.sparkSession.createDataFrame(rows, schema)
    return rules.join(covered, "leaf", "left").select(
        *bounds,
        decode_prediction("predicted").alias("prediction"),
        F.coalesce("matrix_rows", F.lit(0)).alias("matrix_rows"),
        F.coalesce("maintenance_rows", F.lit(0)).alias("maintenance_rows"),
    )


def tree_leaf_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which hours, cycles, delays and sensor means lead the saved tree to its forecast."""
    return leaf_rules(saved_tree(spark, tables_dir), saved_matrix(spark, tables_dir))


def tree_depth_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Do a week's workload and the day's sensor spread improve the forecast?

    Adds both to every matrix row.  Two trees learn from the same training rows,
    one without and one with the added features; test rows get both predictions.
    The trees and their test figures are saved side by side in a new folder.
    """
    weekly = rolling_7day_utilization(spark, tables_dir).select(*KEY, "hours_7d", "cycles_7d", "delay_7d")
    spread = sensor_daily_stats(spark, tables_dir).select(*KEY, "std_value")
    matrix = saved_matrix(spark, tables_dir)
    out = f"{work_dir(spark, tables_dir, 'workload_features')}/{uuid.uuid4().hex}"
    rows = mdl.assign_part(matrix.join(weekly, KEY, "left").join(spread, KEY, "left"))
    rows = rows.withColumn("part", F.when(mdl.all_features(WORKLOAD_FEATURES), F.col("part")))
    rows = rows.select(*KEY, *WORKLOAD_FEATURES, "label", "part")
    rows.write.parquet(f"{out}/rows")
    rows = scored = spark.read.schema(rows.schema).parquet(f"{out}/rows")
    train = rows.where("part = 'train'").withColumn("y", encode_label("label"))
    test = F.coalesce(F.col("part") == "test", F.lit(False))
    some = not train.isEmpty()
    for name, features in (("base", FEATURES), ("extended", WORKLOAD_FEATURES)):
        if some:
            tree = mdl.fit_tree(train, features=features)
            save_model(tree, f"{out}/{name}")
            scored = mdl.predict_classes(tree, scored, test, features, f"{name}_prediction")
        else:
            scored = scored.withColumn(f"{name}_prediction", F.lit(None).cast("string"))
    both = F.expr("stack(2, 'base', base_prediction, 'extended', extended_prediction) as (features, predicted)")
    judged = scored.where(test).select(encode_label("label").alias("y"), both).withColumn("prediction", encode_label("predicted"))
    cells = judged.groupBy("features").agg(*mdl.confusion_cells(judged))
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    cells.withColumns(
        {
            "accuracy": mdl.ratio(tn + tp, tn + fp + fn + tp),
            "precision_maintenance": mdl.ratio(tp, tp + fp),
            "recall_maintenance": mdl.ratio(tp, tp + fn),
        }
    ).write.parquet(f"{out}/figures")
    return scored
