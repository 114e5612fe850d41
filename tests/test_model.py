"""The tree learns a planted rule, survives a save/load, and the metric jobs
keep their laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetcast.operators import model as mdl
from fleetcast.plans import training
from fleetcast.sources.files import load_model, save_model


@pytest.fixture(scope="module")
def planted(spark, sf001):
    """Matrix rows relabelled by a two-feature rule with 10% of labels flipped."""
    m = training.compute_training_matrix(spark, sf001)
    band = F.least(F.floor(F.col("sensor_avg") / 25), F.lit(7)).cast("int")
    rule = (F.col("flight_cycles") >= 2) & (band >= 1)
    noise = mdl.unit_hash("aircraft_id", "day", salt="noise") < 0.10
    labelled = m.withColumn("rule", rule.cast("int")).withColumn(
        "label", F.when(rule != noise, F.lit("Maintenance")).otherwise(F.lit("NonMaintenance"))
    )
    return mdl.assign_part(mdl.usable(labelled)).cache()


def test_tree_recovers_planted_rule(planted):
    model = mdl.fit_tree(planted.where("part = 'train'"), maxDepth=3)
    test = mdl.score(model, planted.where("part = 'test'"))
    agree = test.agg(F.avg((F.col("prediction") == F.col("rule")).cast("double"))).first()[0]
    assert agree >= 0.97


def test_saved_tree_predicts_as_before(planted, scratch_dir):
    model = mdl.fit_tree(planted.where("part = 'train'"))
    before = mdl.score(model, planted.where("part = 'test'")).select("aircraft_id", "day", "prediction")
    save_model(model, f"{scratch_dir}/tree")
    after = mdl.score(load_model(f"{scratch_dir}/tree"), planted.where("part = 'test'")).select(
        "aircraft_id", "day", "prediction"
    )
    assert before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0


def test_confusion_cells_always_four(spark, planted):
    one_class = planted.where("y = 0").limit(50)
    model = mdl.fit_tree(planted.where("part = 'train'"))
    rows = mdl.confusion_counts(mdl.score(model, one_class)).collect()
    assert len(rows) == 4
    assert sum(r.n for r in rows) == 50
    assert sum(r.n for r in rows if r.actual == "Maintenance") == 0


def test_train_job_laws(spark, sf001):
    r = training.train_maintenance_tree(spark, sf001).collect()[0]
    total = training.saved_matrix(spark, sf001).count()
    assert r.n_train + r.n_test + r.n_excluded == total
    assert r.tn + r.fp + r.fn + r.tp == r.n_test
    assert abs(r.accuracy + r.test_error - 1.0) < 1e-12
    assert abs(r.n_train / (r.n_train + r.n_test) - 0.7) < 3 / (r.n_train + r.n_test) ** 0.5


def test_split_is_disjoint_complete_and_stable(spark, sf001):
    a = training.split_train_test(spark, sf001)
    n = a.count()
    assert a.where("part in ('train', 'test')").count() == n
    b = training.split_train_test(spark, sf001).repartition(3)
    assert a.exceptAll(b).count() == 0


def test_metrics_jobs_laws(spark, sf001):
    cm = training.classification_metrics(spark, sf001).collect()
    assert {r.label for r in cm} == {"Maintenance", "NonMaintenance"}
    assert sum(r.support for r in cm) == sum(r.predicted for r in cm)
    imp = training.tree_feature_importance(spark, sf001).collect()
    assert len(imp) == 4 and all(0 <= r.importance <= 1 for r in imp)
    assert abs(sum(r.importance for r in imp) - 1) < 1e-9 or all(r.importance == 0 for r in imp)
    auc = training.tree_roc_auc(spark, sf001).collect()[0]
    assert auc.auc is None or 0.0 <= auc.auc <= 1.0


def test_roc_auc_matches_brute_force(spark):
    rows = [(0.1, 0), (0.1, 1), (0.4, 0), (0.4, 1), (0.4, 1), (0.8, 1), (0.2, 0), (0.8, 0)]
    df = spark.createDataFrame(rows, "p_maintenance double, y int")
    auc = mdl.roc_auc(df).collect()[0].auc
    pos = [p for p, y in rows if y == 1]
    neg = [p for p, y in rows if y == 0]
    brute = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg) / (len(pos) * len(neg))
    assert auc == pytest.approx(brute)


def test_tune_depth_has_one_best(spark, sf001):
    rows = training.tune_tree_depth(spark, sf001, depths=range(1, 4), folds=3).collect()
    assert len(rows) == 3 and sum(r.best for r in rows) == 1
    best = max(rows, key=lambda r: (r.mean_accuracy, -r.max_depth))
    assert best.best


def test_walk_forward_and_holdout_laws(spark, sf001):
    wf = training.walk_forward_backtest(spark, sf001).orderBy("month").collect()
    assert all(a.n_train <= b.n_train for a, b in zip(wf, wf[1:]))
    assert all(r.tn + r.fp + r.fn + r.tp == r.n_test for r in wf)
    h = training.evaluate_by_aircraft_holdout(spark, sf001).collect()[0]
    usable = mdl.usable(training.saved_matrix(spark, sf001))
    assert h.n_train + h.n_test == usable.count()
    assert h.train_aircraft + h.test_aircraft == usable.select("aircraft_id").distinct().count()


def test_request_outcomes_agree_with_positive_days(spark, sf001):
    from fleetcast.plans import fleet, scoring

    out = scoring.request_outcomes(spark, sf001)
    ok = scoring.predict_maintenance_requests(spark, sf001).where("status = 'ok'")
    assert out.count() == ok.count()
    pos = {(r.aircraft_id, r.day) for r in fleet.positive_days(spark, sf001).collect()}
    for r in out.collect():
        assert (r.actual == "Maintenance") == ((r.aircraft_id, r.day) in pos)
        assert r.correct == (None if r.actual is None else r.prediction == r.actual)


def test_one_aircraft_day_is_answered_as_its_request_is(spark, sf001):
    from fleetcast.plans import scoring

    asked = scoring.predict_maintenance_requests(spark, sf001).where("day is not null").orderBy("request_id").limit(3).collect()
    for r in asked:
        (own,) = scoring.predict_aircraft_day(spark, sf001, r.aircraft_id, r.day).collect()
        assert own.asDict() == {k: v for k, v in r.asDict().items() if k != "request_id"}
    (bad,) = scoring.predict_aircraft_day(spark, sf001, "XY-AAA", "2024-04-31").collect()
    assert (bad.status, bad.day, bad.prediction) == ("bad_day", None, None)


def test_probability_of_a_tree_that_saw_one_class(spark):
    rows = spark.createDataFrame([(1.0, 1, 0.0, float(k), 0.0) for k in range(5)], "flight_hours double, flight_cycles int, delayed_minutes double, sensor_avg double, y double")
    assert [r.p_maintenance for r in mdl.score(mdl.fit_tree(rows), rows).collect()] == [None] * 5


def test_malformed_matrix_text_becomes_null_not_an_error(spark):
    # Text rows made up for the test, including malformed values.
    rows = [
        ("XY-AAA", "2024-03-01", "4.5", "2", "15.0", "40.0", "Maintenance"),
        ("XY-AAA", "2024-03-02", "abc", "2", "15.0", "40.0", "NonMaintenance"),
        ("XY-AAA", "2024-03-03", "1.0", "2.5x", "", "40.0", "NonMaintenance"),
        ("XY-AAA", "2024-03-04", "1.0", "1", "0", "40.0", "maintenance"),
    ]
    text = spark.createDataFrame(
        rows, "aircraft_id string, day string, flight_hours string, flight_cycles string, "
        "delayed_minutes string, sensor_avg string, label string"
    )
    out = {r.day: r for r in mdl.prepare(mdl.cast_features(text)).collect()}
    assert out["2024-03-01"].valid and out["2024-03-01"].y == 1
    assert out["2024-03-02"].flight_hours is None and not out["2024-03-02"].valid
    assert out["2024-03-03"].flight_cycles is None and out["2024-03-03"].delayed_minutes is None
    assert out["2024-03-04"].y is None and not out["2024-03-04"].valid
