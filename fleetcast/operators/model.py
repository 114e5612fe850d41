"""Training and evaluation of the maintenance decision tree with MLlib.

The model is a ``PipelineModel`` of a ``VectorAssembler`` (the four features,
in order, unscaled) and a ``DecisionTreeClassifier``.  The target ``y`` is
1 for Maintenance and 0 for NonMaintenance.

Random assignments (train/test split, folds, aircraft holdout) hash the row
key with a seed instead of drawing ``rand()``: the assignment is then the
same on every recomputation, whatever the partitioning, which keeps a part
stable when a lost executor's tasks are re-run.

Evaluation never collects scored rows: confusion cells and ratios come out
of one aggregation over the scored DataFrame.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.config import FEATURES, SEED, TREE_PARAMS, TRAIN_FRACTION
from fleetcast.functions.labels import decode_prediction, encode_label

_BUCKETS = 1 << 30


def unit_hash(*cols: Column | str, salt: str) -> Column:
    """A deterministic pseudo-random number in [0, 1) from ``cols``."""
    return F.pmod(F.xxhash64(F.lit(salt), *cols), F.lit(_BUCKETS)) / F.lit(float(_BUCKETS))


def cast_features(df: DataFrame) -> DataFrame:
    """Type the features from text or any numeric type; bad text becomes NULL."""
    return df.withColumns(
        {
            "flight_hours": F.col("flight_hours").try_cast("double"),
            "flight_cycles": F.col("flight_cycles").try_cast("int"),
            "delayed_minutes": F.col("delayed_minutes").try_cast("double"),
            "sensor_avg": F.col("sensor_avg").try_cast("double"),
        }
    )


def prepare(matrix: DataFrame) -> DataFrame:
    """Encode the label as ``y`` and flag rows fit for training in ``valid``."""
    return matrix.withColumn("y", encode_label("label")).withColumn("valid", F.col("y").isNotNull() & all_features())


def all_features(features: Iterable[str] = FEATURES) -> Column:
    """Whether none of the features is NULL."""
    return reduce(Column.__and__, [F.col(c).isNotNull() for c in features])


def usable(matrix: DataFrame) -> DataFrame:
    """Rows with all four features and a known label, with ``y``."""
    return prepare(matrix).where("valid").drop("valid")


def assign_part(
    df: DataFrame,
    fraction: float = TRAIN_FRACTION,
    seed: int = SEED,
    key: Iterable[str] = ("aircraft_id", "day"),
) -> DataFrame:
    """Add ``part`` = ``train`` for about ``fraction`` of rows, else ``test``.

    The draw hashes ``key`` with ``seed``; it ignores the label, so the
    split is not stratified.  Rows sharing a key land in the same part.
    """
    u = unit_hash(*key, salt=f"split-{seed}")
    return df.withColumn("part", F.when(u < F.lit(fraction), F.lit("train")).otherwise(F.lit("test")))


def assign_fold(df: DataFrame, folds: int = 5, seed: int = SEED) -> DataFrame:
    """Add ``fold`` in ``[0, folds)`` from a hash of the row key."""
    u = unit_hash("aircraft_id", "day", salt=f"fold-{seed}")
    return df.withColumn("fold", F.floor(u * F.lit(folds)).cast("int"))


def tree_pipeline(seed: int = SEED, features: list[str] = FEATURES, **params) -> Pipeline:
    """Assembler plus decision tree with the default settings overridden by ``params``."""
    settings = {**TREE_PARAMS, **params}
    assembler = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="error")
    tree = DecisionTreeClassifier(labelCol="y", featuresCol="features", seed=seed, **settings)
    return Pipeline(stages=[assembler, tree])


def fit_tree(train: DataFrame, seed: int = SEED, features: list[str] = FEATURES, **params) -> PipelineModel | None:
    """Fit the tree on rows prepared by :func:`usable`; without rows there is no tree."""
    if train.isEmpty():
        return None
    return tree_pipeline(seed=seed, features=features, **params).fit(train.select(*features, "y"))


def score(model: PipelineModel | None, df: DataFrame, prefix: str = "") -> DataFrame:
    """Append ``prediction`` (0/1) and ``p_maintenance`` to ``df``; both are NULL without a tree.

    ``p_maintenance`` is the Maintenance share of training rows in the
    row's leaf.  Prediction runs in the JVM; no Python per row.
    """
    if model is None:
        nothing = F.lit(None).cast("double")
        return df.withColumns({f"{prefix}prediction": nothing, f"{prefix}p_maintenance": nothing})
    tree = model.stages[-1].copy()
    tree.setPredictionCol(f"{prefix}prediction").setProbabilityCol(f"{prefix}probability")
    tree.setRawPredictionCol(f"{prefix}raw")
    assembler = model.stages[0]
    out = tree.transform(assembler.transform(df))
    return out.withColumn(
        f"{prefix}p_maintenance", F.get(vector_to_array(F.col(f"{prefix}probability")), F.lit(1))
    ).drop("features", f"{prefix}probability", f"{prefix}raw")


def confusion_cells(scored: DataFrame, label: str = "y", prediction: str = "prediction") -> list[Column]:
    """Aggregates tn, fp, fn, tp (Maintenance positive) for ``df.agg``."""
    y, p = F.col(label), F.col(prediction)
    return [
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
    ]


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, NULL on a zero denominator."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def confusion_counts(scored: DataFrame) -> DataFrame:
    """Exactly four rows ``(actual, predicted, n)``, zeros included."""
    cells = scored.agg(*confusion_cells(scored))
    stacked = F.expr(
        "stack(4, 'NonMaintenance', 'NonMaintenance', tn, 'NonMaintenance', 'Maintenance', fp,"
        " 'Maintenance', 'NonMaintenance', fn, 'Maintenance', 'Maintenance', tp)"
        " as (actual, predicted, n)"
    )
    return cells.select(stacked)


def classification_metrics(scored: DataFrame) -> DataFrame:
    """Per-class support, predicted, correct, precision, recall, F1 and accuracy."""
    cells = scored.agg(*confusion_cells(scored), F.count(F.lit(1)).alias("n"))
    per_class = cells.select(
        F.expr(
            "stack(2, 'Maintenance', tp + fn, tp + fp, tp, 'NonMaintenance', tn + fp, tn + fn, tn)"
            " as (label, support, predicted, correct)"
        ),
        ratio(F.col("tn") + F.col("tp"), F.col("n")).alias("accuracy"),
    )
    precision = ratio(F.col("correct"), F.col("predicted"))
    recall = ratio(F.col("correct"), F.col("support"))
    f1 = F.try_divide(2 * precision * recall, precision + recall)
    return per_class.select(
        "label",
        F.col("support").cast("bigint").alias("support"),
        F.col("predicted").cast("bigint").alias("predicted"),
        F.col("correct").cast("bigint").alias("correct"),
        precision.alias("precision"),
        recall.alias("recall"),
        f1.alias("f1"),
        "accuracy",
    )


def holdout_metrics(rows: DataFrame) -> DataFrame:
    """One row of test metrics from all matrix rows.

    ``rows`` carries ``valid``, ``part`` and ``prediction`` (NULL for rows
    that were not scored).  Counts and confusion cells come out of a single
    aggregation.
    """
    test = F.col("valid") & (F.col("part") == F.lit("test"))
    y, p = F.col("y"), F.col("prediction")
    cells = rows.agg(
        F.count_if(F.col("valid") & (F.col("part") == F.lit("train"))).alias("n_train"),
        F.count_if(test).alias("n_test"),
        F.count_if(~F.col("valid")).alias("n_excluded"),
        F.count_if(test & (y == 0) & (p == 0)).alias("tn"),
        F.count_if(test & (y == 0) & (p == 1)).alias("fp"),
        F.count_if(test & (y == 1) & (p == 0)).alias("fn"),
        F.count_if(test & (y == 1) & (p == 1)).alias("tp"),
    )
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    accuracy = ratio(tn + tp, F.col("n_test"))
    return cells.select(
        "n_train",
        "n_test",
        "n_excluded",
        "tn",
        "fp",
        "fn",
        "tp",
        accuracy.alias("accuracy"),
        (F.lit(1.0) - accuracy).alias("test_error"),
        ratio(tp, tp + fp).alias("precision_maintenance"),
        ratio(tn, tn + fn).alias("precision_non_maintenance"),
        ratio(tp, tp + fn).alias("recall_maintenance"),
        ratio(tn, tn + fp).alias("recall_non_maintenance"),
    )


def roc_auc(scored: DataFrame, label: str = "y", score_col: str = "p_maintenance") -> DataFrame:
    """Exact area under the ROC curve, ties counting one half.

    Rows are first grouped by distinct score -- a tree has at most one score
    per leaf -- and the Mann-Whitney sum runs over that short list.
    """
    by_score = scored.groupBy(score_col).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")
    )
    below = F.coalesce(
        F.sum("neg").over(
            Window.orderBy(score_col).rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.lit(0),
    )
    pairs = by_score.select("pos", "neg", (F.col("pos") * below + F.col("pos") * F.col("neg") / 2.0).alias("w"))
    totals = pairs.agg(
        F.sum("pos").cast("bigint").alias("n_pos"),
        F.sum("neg").cast("bigint").alias("n_neg"),
        F.sum("w").alias("w"),
    )
    return totals.select(
        F.coalesce("n_pos", F.lit(0)).cast("bigint").alias("n_pos"),
        F.coalesce("n_neg", F.lit(0)).cast("bigint").alias("n_neg"),
        F.when(
            (F.col("n_pos") > 0) & (F.col("n_neg") > 0),
            F.col("w") / (F.col("n_pos") * F.col("n_neg")),
        ).alias("auc"),
    )


def predict_classes(
    model: PipelineModel | None, df: DataFrame, eligible: Column, features: list[str] = FEATURES, output: str = "prediction"
) -> DataFrame:
    """Append ``output`` (class name) for rows where ``eligible`` holds; NULL without a tree.

    Rows are assembled with NULL-tolerant settings and scored in one pass;
    the prediction of ineligible rows is masked to NULL afterwards, so no
    branch of the plan is evaluated twice.
    """
    if model is None:
        return df.withColumn(output, F.lit(None).cast("string"))
    tree = model.stages[-1].copy()
    tree.setPredictionCol("_prediction").setProbabilityCol("_probability").setRawPredictionCol("_raw")
    assembler = VectorAssembler(inputCols=features, outputCol="_features", handleInvalid="keep")
    tree.setFeaturesCol("_features")
    scored = tree.transform(assembler.transform(df.withColumn("_eligible", eligible)))
    return scored.withColumn(output, F.when(F.col("_eligible"), decode_prediction("_prediction"))).drop(
        "_features", "_prediction", "_probability", "_raw", "_eligible"
    )


def leaf_ranges(model: PipelineModel | None) -> list[tuple[list[float | None], list[float | None], int]]:
    """Per leaf of the fitted tree: lower bounds, upper bounds and class.

    The bounds follow the order of the features.  A row lies in a leaf if each
    value is greater than its lower bound and at most its upper bound; ``None``
    sets no limit.
    """
    if model is None:
        return []
    leaves = []

    def walk(node, above, upto):
        if node.getClass().getSimpleName() == "LeafNode":
            leaves.append((above, upto, int(node.prediction())))
            return
        at, limit = node.split().featureIndex(), node.split().threshold()
        # Splits further down lie inside the range so far, so the last one is the tightest.
        walk(node.leftChild(), above, [limit if i == at else x for i, x in enumerate(upto)])
        walk(node.rightChild(), [limit if i == at else x for i, x in enumerate(above)], upto)

    none = [None] * len(model.stages[0].getInputCols())
    walk(model.stages[-1]._java_obj.rootNode(), none, none)
    return leaves


def feature_importance(model: PipelineModel | None) -> list[tuple[str, float, int]]:
    """``(feature, importance, rank)`` of the fitted tree, highest first; all 0 without a tree."""
    imp = model.stages[-1].featureImportances.toArray().tolist() if model else []
    values = [float(imp[i]) if i < len(imp) else 0.0 for i in range(len(FEATURES))]
    order = sorted(range(len(FEATURES)), key=lambda i: (-values[i], i))
    rank = {i: r + 1 for r, i in enumerate(order)}
    return [(FEATURES[i], values[i], rank[i]) for i in range(len(FEATURES))]
