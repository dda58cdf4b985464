"""Calibration, redrawn AUCs, betting returns and title chances against plain versions of each."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
from pregame.plans import forecast, modelling


def _rising(points):
    """Least-squares rising fit of (score, label) pairs: score -> value, by pooling neighbours."""
    pools = []
    for score, labels in itertools.groupby(sorted(points), lambda p: p[0]):
        labels = [y for _, y in labels]
        pools.append([sum(labels), len(labels), [score]])
        while len(pools) > 1 and pools[-2][0] / pools[-2][1] >= pools[-1][0] / pools[-1][1]:
            total, n, scores = pools.pop()
            pools[-1] = [pools[-1][0] + total, pools[-1][1] + n, pools[-1][2] + scores]
    return {s: total / n for total, n, scores in pools for s in scores}


def test_calibration_is_the_best_rising_function(spark):
    rng = random.Random(3)
    rows = []
    for i in range(900):
        score = rng.choice([round(rng.random(), 2), rng.random(), 0.5, 0.5 + 1e-13])
        rows.append((f"g{i}", "validation" if i % 3 else "test", int(rng.random() < score**2), score))
    scored = spark.createDataFrame(rows, "game_id string, split string, label int, score double").repartition(7)
    known = _rising([(s, y) for _, split, y, s in rows if split == "validation"])
    at = sorted(known)
    found = modelling.calibrated(scored).collect()
    assert len(found) == len(rows)
    for r in found:
        assert abs(r.calibrated_prob - np.interp(r.score, at, [known[s] for s in at])) < 1e-9, r
    assert modelling.calibrated(scored.where("split = 'test'")).where("calibrated_prob IS NULL").count() == 300


def _auc(rows, weights):
    """Weighted AUC of (score, label) rows by comparing all pairs."""
    score, label = np.array(rows, float).T
    wins = np.sign(score[:, None] - score[None]) / 2 + 0.5
    pos, neg = weights * label, weights * (1 - label)
    return pos @ wins @ neg / (pos.sum() * neg.sum())


def test_title_chances_equal_all_outcomes(spark):
    games = [("1", "A", "B", 0.7), ("2", "B", "C", 0.4), ("3", "C", "A", 0.5), ("4", "A", "X", 0.9), ("5", "N", "C", 0.2)]
    listed = [(t, "L", "East") for t in "ABC"] + [("X", "L", None)]
    found = forecast.season_standings_of(
        spark.createDataFrame(games, "game_id string, home_team string, away_team string, home_win_prob double"),
        spark.createDataFrame(listed, "team_id string, league string, division string"),
    )
    expected, chances = Counter(), Counter()
    for outcome in itertools.product((True, False), repeat=len(games)):
        p = np.prod([g[3] if won else 1 - g[3] for g, won in zip(games, outcome)])
        wins = Counter({t: 0 for t in "ABCXN"})
        wins.update(g[1] if won else g[2] for g, won in zip(games, outcome))
        best = max(wins[t] for t in "ABC")
        level = [t for t in "ABC" if wins[t] == best]
        for t in wins:
            expected[t] += p * wins[t]
            chances[t] += p * (t in level) / len(level)
    rows = {r.team_id: r for r in found.collect()}
    assert rows.keys() == set("ABCXN") and (rows["N"].league, rows["N"].division, rows["X"].title_chance) == (None, None, None)
    for t, r in rows.items():
        assert abs(r.expected_wins - expected[t]) < 1e-9
        assert r.division is None or abs(r.title_chance - chances[t]) < 0.02


def test_reasons_add_up_to_the_forecast(spark, sf0001):
    assert Counter(map(forecast.reason_of, modelling.MODEL_FEATURES)) == {"team_form": 21, "recent_form": 6, "market": 7, "schedule": 9}
    rows = forecast.forecast_reasons(spark, sf0001).collect()
    assert rows
    for r in rows:
        odds = r.base + r.team_form + r.recent_form + r.market + r.schedule
        assert abs(odds - np.log(r.home_win_prob / (1 - r.home_win_prob))) < 1e-6
