"""Forecasts as risks: calibrated on what happened, explained by feature, and kept only
while the tree behind them does best."""

from __future__ import annotations

import uuid
from itertools import combinations
from math import factorial

from pyspark.ml import PipelineModel
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.config import FEATURES
from fleetcast.functions.keys import month_start
from fleetcast.functions.labels import encode_label
from fleetcast.operators import model as mdl
from fleetcast.plans.scoring import score_requests
from fleetcast.plans.training import saved_matrix, saved_tree
from fleetcast.sources.files import save_model
from fleetcast.sources.store import write_marker
from fleetcast.workspace import work_dir


def _monthly_rows(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, list]:
    """Matrix rows without a missing feature, with their month and target, and the months in order."""
    rows = saved_matrix(spark, tables_dir).where(mdl.all_features()).withColumns({"month": month_start("day"), "y": encode_label("label")})
    return rows, [r[0] for r in rows.select("month").distinct().orderBy("month").collect()]


def calibrate(tree: PipelineModel, rows: DataFrame) -> PipelineModel | None:
    """The tree with one more stage: ``risk``, the isotonic fit of its scores to the labels of ``rows``.

    Rows are first summed up by score, of which a tree has one per leaf.  Without rows
    there is no calibration.
    """
    scores = mdl.score(tree, rows).groupBy(F.col("p_maintenance").alias("score")).agg(F.avg("y").alias("y"), F.count("*").cast("double").alias("n"))
    if scores.isEmpty():
        return None
    fitted = IsotonicRegression(featuresCol="score", labelCol="y", weightCol="n", predictionCol="risk").fit(scores)
    return PipelineModel([*tree.stages, fitted.setFeaturesCol("probability").setFeatureIndex(1)])


def calibrated_maintenance_risk(spark: SparkSession, tables_dir: str, miss_cost: float = 10.0, inspection_cost: float = 1.0) -> DataFrame:
    """Every matrix row with its risk of maintenance, and whether that is worth an inspection.

    The last third of the months tests, the third before calibrates, and the tree
    learns from the others.  An alarm is raised where missing a maintenance would cost
    more than inspecting in vain.  The calibrated tree is saved in a new folder that a
    marker names.
    """
    rows, months = _monthly_rows(spark, tables_dir)
    k = len(months) // 3
    parts = {m: "test" if i >= len(months) - k else "calibration" if i >= len(months) - 2 * k else "train" for i, m in enumerate(months)}
    part = F.lit(None).cast("string")
    for name in ("train", "calibration", "test"):
        part = F.when(F.col("month").isin([m for m in months if parts[m] == name]), F.lit(name)).otherwise(part)
    rows = rows.withColumn("part", part)
    tree = mdl.fit_tree(rows.where("part = 'train'"))
    calibrated = calibrate(tree, rows.where("part = 'calibration'")) if tree else None
    scored = mdl.score(tree, rows)
    if calibrated:
        out = work_dir(spark, tables_dir, "calibrated_tree")
        path = f"{out}/{uuid.uuid4().hex}"
        save_model(calibrated, path)
        write_marker(spark, f"{out}/_complete", path=path, miss_cost=miss_cost, inspection_cost=inspection_cost)
        scored = calibrated.transform(scored.drop("prediction"))
    else:
        scored = scored.withColumn("risk", F.lit(None).cast("double"))
    alarm = F.col("risk") * miss_cost > (1 - F.col("risk")) * inspection_cost
    return scored.select("aircraft_id", "day", "label", "part", F.col("p_maintenance").alias("score"), "risk", alarm.alias("alarm"))


def expected_risk(model: PipelineModel, known: frozenset[int]) -> Column:
    """The tree's mean risk where only the features with the numbers in ``known`` are given.

    Splits on other features follow both branches, weighted by their training rows.
    """

    def rows(node) -> list[float]:
        return list(node.impurityStats().stats())

    def walk(node) -> Column | float:
        if node.getClass().getSimpleName() == "LeafNode":
            return rows(node)[1] / sum(rows(node))
        left, right, at = walk(node.leftChild()), walk(node.rightChild()), node.split().featureIndex()
        if at in known:
            return F.when(F.col(FEATURES[at]) <= node.split().threshold(), left).otherwise(right)
        share = sum(rows(node.leftChild())) / sum(rows(node))
        return left * share + right * (1 - share)

    found = walk(model.stages[-1]._java_obj.rootNode())
    return found if isinstance(found, Column) else F.lit(float(found))


def feature_effects(model: PipelineModel) -> dict[str, Column]:
    """``base_risk``, ``risk`` and each feature's share of the difference (its Shapley value).

    A share is the change in risk when the feature becomes known, averaged over all
    orders in which the features can.  The tree becomes a plain expression, so rows are
    explained where they are.
    """
    numbers = range(len(FEATURES))
    groups = [frozenset(g) for size in range(len(FEATURES) + 1) for g in combinations(numbers, size)]
    risk = {group: expected_risk(model, group) for group in groups}
    found = {"base_risk": risk[groups[0]], "risk": risk[groups[-1]]}
    for own, name in zip(numbers, ("hours", "cycles", "delay", "sensor"), strict=True):
        effect = F.lit(0.0)
        for group in groups:
            if own not in group:
                orders = factorial(len(group)) * factorial(len(FEATURES) - 1 - len(group))
                effect = effect + (risk[group | {own}] - risk[group]) * (orders / factorial(len(FEATURES)))
        found[f"{name}_effect"] = effect
    return found


def explain_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much hours, cycles, delay and sensor level raised or lowered each request's risk."""
    model = saved_tree(spark, tables_dir)
    names = ["base_risk", "risk", "hours_effect", "cycles_effect", "delay_effect", "sensor_effect"]
    effects = feature_effects(model) if model else dict.fromkeys(names, F.lit(None).cast("double"))
    scored = score_requests(spark, tables_dir, model)
    return scored.select("*", *(F.when(F.col("prediction").isNotNull(), effects[name]).alias(name) for name in names))


def promote_maintenance_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's new tree against the one in use, which stays unless the new one forecasts that month better.

    A new tree learns from all days before the month.  A promoted tree is saved and a
    marker names it; otherwise the saved one is left as it is.
    """
    rows, months = _monthly_rows(spark, tables_dir)
    out = work_dir(spark, tables_dir, "promoted_tree")
    rows.write.parquet(path := f"{out}/rows-{uuid.uuid4().hex}")
    rows = spark.read.schema(rows.schema).parquet(path)
    used, used_month, found = None, None, []
    for month in months:
        earlier, own = rows.where(F.col("day") < F.lit(month)), rows.where(F.col("month") == F.lit(month))
        candidate = mdl.fit_tree(earlier)
        if candidate is None:
            continue
        scored = mdl.score(used, mdl.score(candidate, own, "new_"), "old_")
        right = [F.avg((F.col(p) == F.col("y")).cast("int")) for p in ("new_prediction", "old_prediction")]
        n_test, new, old = scored.agg(F.count("*"), *right).first()
        promoted = used is None or new > old
        if promoted:
            save_model(candidate, path := f"{out}/{uuid.uuid4().hex}")
            write_marker(spark, f"{out}/_complete", path=path, month=str(month))
            used, used_month = candidate, month
        found.append((month, earlier.count(), n_test, new, old, promoted, used_month))
    columns = "month date, n_train bigint, n_test bigint, candidate_accuracy double, current_accuracy double, promoted boolean, tree_month date"
    return spark.createDataFrame(found, columns)
