"""Calibrated risks, explanations and promoted trees against plain recomputation."""

from __future__ import annotations

from itertools import groupby, permutations

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from fleetcast.config import FEATURES
from fleetcast.operators import model as mdl
from fleetcast.plans import risk, scoring, training
from fleetcast.sources.store import read_marker
from fleetcast.workspace import work_dir

from .compare import assert_same, rows_of_spark


@pytest.fixture(scope="module", params=["sf001", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_risks_match_the_share_of_calibration_rows(spark, tables):
    rows = risk.calibrated_maintenance_risk(spark, tables).collect()
    assert len(rows) == training.saved_matrix(spark, tables).where(mdl.all_features()).count()
    months = sorted({r["day"].strftime("%Y%m") for r in rows})
    k = len(months) // 3
    for r in rows:
        at = months.index(r["day"].strftime("%Y%m"))
        assert r["part"] == ("test" if at >= len(months) - k else "calibration" if at >= len(months) - 2 * k else "train")
        assert r["alarm"] == (r["risk"] * 10 > (1 - r["risk"]) * 1)
    ordered = sorted((r["score"], r["risk"]) for r in rows)
    assert all(a[1] <= b[1] + 1e-12 for a, b in zip(ordered, ordered[1:], strict=False))
    own = sorted((round(r["risk"], 9), r["label"] == "Maintenance") for r in rows if r["part"] == "calibration")
    for value, group in groupby(own, key=lambda r: r[0]):
        labels = [label for _, label in group]
        assert value == pytest.approx(sum(labels) / len(labels), abs=1e-6)
    saved = PipelineModel.load(read_marker(spark, f"{work_dir(spark, tables, 'calibrated_tree')}/_complete")["path"])
    again = saved.transform(training.saved_matrix(spark, tables).where(mdl.all_features())).select("aircraft_id", "day", "risk")
    assert_same(rows_of_spark(again), [(r["aircraft_id"], r["day"].isoformat(), r["risk"]) for r in rows])


def test_effects_add_up_and_equal_all_orders(spark, tables):
    rows = risk.explain_predictions(spark, tables).collect()
    plain = scoring.predict_maintenance_requests(spark, tables)
    assert_same([tuple(r[: len(plain.columns)]) for r in rows], [tuple(r) for r in plain.collect()])
    model, ok = training.saved_tree(spark, tables), [r for r in rows if r["prediction"]]
    root = model.stages[-1]._java_obj.rootNode()

    def value(node, row, known):
        stats = list(node.impurityStats().stats())
        if node.getClass().getSimpleName() == "LeafNode":
            return stats[1] / sum(stats)
        feature, limit = FEATURES[node.split().featureIndex()], node.split().threshold()
        left, right = node.leftChild(), node.rightChild()
        if feature in known:
            return value(left if row[feature] <= limit else right, row, known)
        share = sum(left.impurityStats().stats()) / sum(stats)
        return value(left, row, known) * share + value(right, row, known) * (1 - share)

    assert ok and all(r["risk"] is None for r in rows if not r["prediction"])
    for row in ok[:3]:
        for feature, name in zip(FEATURES, ("hours", "cycles", "delay", "sensor"), strict=True):
            orders = list(permutations(FEATURES))
            gains = [value(root, row, o[: o.index(feature) + 1]) - value(root, row, o[: o.index(feature)]) for o in orders]
            assert row[f"{name}_effect"] == pytest.approx(sum(gains) / len(orders), abs=1e-12)
    for row in ok:
        assert row["base_risk"] + sum(row[f"{n}_effect"] for n in ("hours", "cycles", "delay", "sensor")) == pytest.approx(row["risk"])
        assert row["base_risk"] == ok[0]["base_risk"]
    leaf = mdl.score(model, plain.where("status = 'ok'").drop("prediction")).select("request_id", "p_maintenance").collect()
    assert {r[0]: pytest.approx(r[1]) for r in leaf} == {r["request_id"]: r["risk"] for r in ok}


def test_a_tree_is_promoted_only_if_better(spark, sf001):
    rows = risk.promote_maintenance_tree(spark, sf001).orderBy("month").collect()
    backtest = {r["month"]: r for r in training.walk_forward_backtest(spark, sf001).collect()}
    assert [r["month"] for r in rows] == sorted(backtest)
    used = None
    for r in rows:
        assert (r["n_train"], r["n_test"]) == (backtest[r["month"]]["n_train"], backtest[r["month"]]["n_test"])
        assert r["candidate_accuracy"] == pytest.approx(backtest[r["month"]]["accuracy"])
        assert r["promoted"] == (used is None or r["candidate_accuracy"] > r["current_accuracy"])
        used = r["month"] if r["promoted"] else used
        assert r["tree_month"] == used
    assert read_marker(spark, f"{work_dir(spark, sf001, 'promoted_tree')}/_complete")["month"] == str(used)


def test_without_usable_rows_there_are_no_risks(spark, tmp_path):
    from .fixtures import UTILIZATION, T0, write_tables

    tables = write_tables(spark, str(tmp_path), util=[(*u[:2], None, *u[3:], T0) for u in UTILIZATION], requests=[(1, "XY-AAA", "2024-03-01", T0)])
    assert risk.calibrated_maintenance_risk(spark, tables).count() == 0
    assert risk.explain_predictions(spark, tables).select(F.col("risk")).first()[0] is None
    assert risk.promote_maintenance_tree(spark, tables).count() == 0
