"""The logistic fit against an exact Newton solution, and train-only statistics."""

from __future__ import annotations

import random

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from pregame.plans import modelling
from pregame.plans.modelling import MODEL_FEATURES, fit_logistic


def _frame(spark, n=600, seed=11):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        a, b = rng.gauss(0, 1), rng.gauss(2, 3)
        c = a - b  # an exact combination, as the difference features are
        d = None if i % 7 == 0 else rng.random()
        p = 1 / (1 + np.exp(-(0.8 * a - 0.3 * b + 0.2)))
        split = "train" if i < n * 0.8 else "test"
        rows.append((split, int(rng.random() < p), a, b, c, d, None))
    return spark.createDataFrame(
        rows, "split string, target_home_win int, a double, b double, c double, d double, e double"
    ).withColumn("label_d", F.col("target_home_win").cast("double"))


def _newton(X, y):
    Xa = np.hstack([X, np.ones((len(X), 1))])
    w = np.zeros(Xa.shape[1])
    pen = np.eye(Xa.shape[1])
    pen[-1, -1] = 0
    for _ in range(100):
        p = 1 / (1 + np.exp(-Xa @ w))
        step = np.linalg.solve((Xa * (p * (1 - p))[:, None]).T @ Xa + pen, Xa.T @ (p - y) + pen @ w)
        w -= step
        if np.abs(step).max() < 1e-13:
            break
    return w


def test_logistic_matches_newton_optimum(spark):
    df = _frame(spark)
    train = df.where(F.col("split") == "train")
    prep, lr, _ = fit_logistic(train, ["a", "b", "c", "d", "e"]).stages
    assert prep.features == ["a", "b", "c", "d"]  # e has no train value and is dropped
    rows = prep.transform(train).select("features", "label_d").collect()
    X = np.array([r[0].toArray() for r in rows])
    y = np.array([r[1] for r in rows])
    exact = _newton(X, y)
    got = np.append(lr.coefficients.toArray(), lr.intercept)
    assert np.max(np.abs(got - exact) / np.maximum(1.0, np.abs(exact))) < 1e-6


def _model_frame(spark, n=600):
    """A made-up modelling frame in which one feature decides most games."""
    rng = random.Random(5)
    rows = []
    for i in range(n):
        values = [rng.gauss(0, 1) for _ in MODEL_FEATURES]
        split = "train" if i < n * 0.6 else "validation" if i < n * 0.8 else "test"
        rows.append((f"g{i}", split, int(values[0] + 0.3 * rng.gauss(0, 1) > 0), *values))
    features = ", ".join(f"{c} double" for c in MODEL_FEATURES)
    return spark.createDataFrame(rows, f"game_id string, split string, target_home_win int, {features}")


def _scores(df):
    return {r["game_id"]: r["score"] for r in df.collect()}


def test_held_out_rows_do_not_change_the_fit(spark):
    frame = _model_frame(spark)
    shifted = frame.withColumn(MODEL_FEATURES[0], F.col(MODEL_FEATURES[0]) + F.when(F.col("split") == "train", 0).otherwise(50))
    first, second = (fit_logistic(modelling.training_rows(f)) for f in (frame, shifted))
    assert first.stages[0].medians == second.stages[0].medians
    assert first.stages[1].coefficients == second.stages[1].coefficients


def test_forest_is_storable_repeatable_and_learns(spark, tmp_path):
    frame = _model_frame(spark)
    held = frame.where("split = 'test'")
    forest = modelling.fit_forest(modelling.training_rows(frame), trees=20)
    again = modelling.fit_forest(modelling.training_rows(frame.repartition(3)), trees=20)
    scored = modelling.score_rows(forest, held, "forest")
    forest.write().save(f"file://{tmp_path}/forest")
    loaded = PipelineModel.load(f"file://{tmp_path}/forest")
    assert _scores(scored) == _scores(modelling.score_rows(again, held, "forest"))
    assert _scores(scored) == _scores(modelling.score_rows(loaded, held, "forest"))
    right = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    majority = held.agg(F.avg(F.col("target_home_win").cast("double"))).first()[0]
    assert right > max(majority, 1 - majority) + 0.15


def test_selected_model_curve_and_report_use_its_test_scores(spark, sf0001, monkeypatch):
    monkeypatch.setattr(modelling, "_FITTED", {})
    monkeypatch.setitem(modelling.MODELS, "random_forest", lambda train: modelling.fit_forest(train, trees=5))
    table = modelling.train_select_evaluate(spark, sf0001).collect()
    assert len(table) == 4 and len({r["model"] for r in table if r["selected"]}) == 1
    winner = next(r for r in table if r["selected"] and r["split"] == "test")
    name = {"logistic_regression": modelling.logistic_scores, "random_forest": modelling.forest_model}[winner["model"]]
    test = name(spark, sf0001).where("split = 'test'")
    curve = modelling.selected_model_roc_curve(spark, sf0001)
    assert {r["model"] for r in curve.collect()} == {winner["model"]}
    assert curve.count() == test.select("score").distinct().count() + 1
    assert modelling.selected_model_test_report(spark, sf0001).count() > 0


def test_changed_rows_get_a_new_fit(spark, monkeypatch):
    monkeypatch.setattr(modelling, "_FITTED", {})
    frame = _model_frame(spark)
    first = modelling.fitted(frame, "logistic_regression")
    assert modelling.fitted(frame, "logistic_regression") is first
    flipped = frame.withColumn("target_home_win", 1 - F.col("target_home_win"))
    assert modelling.fitted(flipped, "logistic_regression") is not first
