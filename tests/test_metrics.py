"""Ranking and threshold metrics, medians and scaling on hand-worked inputs."""

from __future__ import annotations

import random

import pytest

from pregame.operators.classification import classification_report, confusion_matrix, report_from_counts
from pregame.operators.prep import fill_columns, scaling_frame
from pregame.operators.quantiles import approx_medians, exact_medians


def _scored(spark, labels, scores, group="g"):
    rows = [(group, lab, s, int(s >= 0.5)) for lab, s in zip(labels, scores)]
    return spark.createDataFrame(rows, "split string, label int, score double, prediction int")


def _brute_auc(labels, scores):
    pos = [s for lab, s in zip(labels, scores) if lab == 1]
    neg = [s for lab, s in zip(labels, scores) if lab == 0]
    total = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return total / (len(pos) * len(neg))


def test_confusion_includes_zero_cells(spark):
    df = spark.createDataFrame(
        [("g", 0, 0.1, 0), ("g", 0, 0.6, 1), ("g", 1, 0.7, 1), ("g", 1, 0.8, 1)],
        "split string, label int, score double, prediction int",
    )
    cells = {(r["actual"], r["predicted"]): r["n"] for r in confusion_matrix(df, ["split"]).collect()}
    assert cells == {(0, 0): 1, (0, 1): 1, (1, 0): 0, (1, 1): 2}


def test_report_reproduces_published_counts(spark):
    counts = spark.createDataFrame([("test", 131, 83, 57, 209)], "split string, tn long, fp long, fn long, tp long")
    rows = {r["row_label"]: r for r in report_from_counts(counts, ["split"]).collect()}
    assert rows["1"]["precision"] == pytest.approx(0.716, abs=5e-4)
    assert rows["1"]["recall"] == pytest.approx(0.786, abs=5e-4)
    assert rows["0"]["precision"] == pytest.approx(0.70, abs=5e-3)
    assert rows["0"]["recall"] == pytest.approx(0.61, abs=5e-3)
    assert rows["macro avg"]["f1"] == pytest.approx(0.70, abs=5e-3)
    assert rows["weighted avg"]["f1"] == pytest.approx(0.71, abs=5e-3)
    assert rows["accuracy"]["precision"] is None and rows["accuracy"]["support"] == 480


def test_report_gives_zero_when_undefined(spark):
    df = _scored(spark, [1, 1], [0.1, 0.2])
    rows = {r["row_label"]: r for r in classification_report(df, ["split"]).collect()}
    assert rows["1"]["precision"] == 0.0 and rows["0"]["precision"] == 0.0


def test_exact_median_averages_middle_values_and_drops_empty_columns(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, None), (3.0, None), (4.0, None), (None, None)], "a double, b double")
    rows = {r["feature"]: r for r in exact_medians(df, ["a", "b"]).collect()}
    assert set(rows) == {"a"} and rows["a"]["median"] == 2.5 and rows["a"]["non_null"] == 4


def test_exact_median_matches_sorting_on_many_values(spark):
    rng = random.Random(5)
    values = [float(rng.randint(0, 500)) for _ in range(20001)] + [rng.random() for _ in range(999)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    s = sorted(values)
    n = len(s)
    expected = (s[(n - 1) // 2] + s[n // 2]) / 2
    assert exact_medians(df, ["x"], accuracy=200).first()["median"] == expected
    approx = approx_medians(df, ["x"]).first()["median"]
    lo, hi = s[int(0.499 * n)], s[int(0.501 * n)]
    assert lo <= approx <= hi


def test_scaling_after_filling(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "a double")
    filled = fill_columns(df, {"a": 2.5})
    row = scaling_frame(filled, ["a"]).first()
    assert row["mean"] == 2.5
    assert row["scale"] == pytest.approx((sum((v - 2.5) ** 2 for v in [1, 2, 3, 4, 2.5]) / 5) ** 0.5)
    const = scaling_frame(spark.createDataFrame([(3.0,), (3.0,)], "a double"), ["a"]).first()
    assert const["scale"] == 1.0
