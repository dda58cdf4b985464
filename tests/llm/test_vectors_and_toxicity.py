"""Hard negatives and clusters against brute force, toxicity against held-out texts."""

from __future__ import annotations

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from pregame.llm import clusters, negatives, toxicity

ODD_VECTORS = [None, [float("nan")] * 4, [1.0, None, 1.0, 1.0], [float("inf"), 0.0, 0.0, 0.0], [1.0, 2.0], []]


def _vectors(spark, points, labels=None):
    """The points as a table with odd vectors, made up for the tests, and a column named like a result."""
    rows = [(i, int(labels[i]) if labels is not None else 0, p.tolist(), 7) for i, p in enumerate(points)]
    rows += [(90_000 + i, 1, v, 7) for i, v in enumerate(ODD_VECTORS)]
    if labels is not None:
        rows.append((90_100, None, [1.0] * len(points[0]), 7))
    return spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>, cluster int")


def _hard_negatives(points, labels, anchors):
    whole = np.floor(points * 256).astype(int)
    expected = set()
    for a in anchors:
        scores = whole @ whole[a]
        best = [int(i) for i in np.lexsort((np.arange(len(points)), -scores)) if i != a]
        for p in [i for i in best if labels[i] == labels[a]][:5]:
            near = [i for i in best if labels[i] != labels[a] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            expected |= {(a, p, rank, i, int(scores[p]), int(scores[i])) for rank, i in enumerate(near[:5], 1)}
    return expected


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(3000, 40)) * np.geomspace(1, 0.01, 40)
    points[500:900] = points[500]  # many ties
    points[1000:1010] = 0
    labels = rng.integers(0, 3, len(points))
    labels[17], labels[100] = 50, 51  # the only rows of their labels
    rows = _vectors(spark, points, labels)
    expected = _hard_negatives(points, labels, range(0, len(points), 100))
    found = negatives.hard_negatives(rows, F.col("vec_id") % 100 == 0)
    assert sorted(map(tuple, found.collect())) == sorted(expected) and len(expected) > 300
    # A small sample only changes where the thresholds start.
    search = negatives.fill_windows
    monkeypatch.setattr(negatives, "fill_windows", lambda *a, **b: search(*a, **b, sample_rows=50))
    assert set(map(tuple, negatives.hard_negatives(rows.union(rows), F.col("vec_id") % 100 == 0).collect())) == expected
    assert negatives.hard_negatives(rows.limit(0), F.lit(True)).count() == 0


def test_lists_leave_out_only_what_cannot_reach():
    rng = np.random.default_rng(2)
    vectors = rng.integers(-50, 50, (400, 50)) // np.arange(1, 51)
    queries = rng.integers(-50, 50, (30, 50)) // np.arange(1, 51)
    least = np.full(30, 3000.0)
    index = negatives.Index(np.arange(400), np.zeros(400), vectors, float((least / np.linalg.norm(queries, axis=1)).min()))
    assert index.lengths[0] > index.lengths[1]
    query, row, score = index.reaching(queries, least)
    whole = queries @ vectors.T
    assert {(q, index.ids[r], s) for q, r, s in zip(query, row, score)} == {(q, r, whole[q, r]) for q, r in np.argwhere(whole >= 3000)}


def test_clusters_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(700, 64))
    points[:200] = points[0]
    points[300] = 1e30  # stays at the largest step
    points = np.concatenate([points, points[:5]])
    whole = np.floor(np.clip(points * 256, -(1 << 21), 1 << 21)).astype(np.int64)
    drawn = sorted(range(len(points)), key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:40]
    centroids = whole[drawn].copy()
    for turn in range(6):
        far = ((whole[:, None] - centroids[None]) ** 2).sum(2)
        nearest = far.argmin(1)
        if turn < 5:
            for c in set(nearest.tolist()):
                centroids[c] = whole[nearest == c].sum(0) // (nearest == c).sum()
    found, ends = clusters.clustered(_vectors(spark, points))
    assert (ends == centroids).all()
    assert sorted(map(tuple, found.collect())) == [(i, int(nearest[i]), int(far[i, nearest[i]])) for i in range(len(points))]
    few, ends = clusters.clustered(_vectors(spark, points[:7]))
    assert few.count() == 7 and len(ends) == 7
    assert clusters.clustered(_vectors(spark, points).limit(0))[0].count() == 0


def test_transform_keeps_distances_and_comes_back():
    rows = np.random.default_rng(4).integers(-1000, 1000, (20, 32))
    found = clusters.transformed(rows)
    assert (clusters.restored(found) == rows).all()
    assert (((found[0] - found[1]) ** 2).sum() == 32 * ((rows[0] - rows[1]) ** 2).sum()) and (found[:, 0] == rows.sum(1)).all()


def test_toxicity_of_held_out_texts(spark, odd_documents):
    rng = random.Random(5)
    # Made-up rude words in made-up prose.
    plain, rude = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}".replace("word", "w") for i in range(400)], ["blarg", "snork", "grumf"]
    rows = []
    for i in range(3000):
        words = rng.choices(plain, k=rng.choice([5, 50, 400]))
        toxic = int(rng.random() < 0.15)
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(rude).title() + rng.choice(["", ",", "***"]))
        rows.append((i, " ".join(words), toxic))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = table.where("doc_id < 2000").select("doc_id", "toxic").union(spark.createDataFrame([(1, None), (None, 1), (99_999, 1)], "doc_id long, toxic int"))
    model = toxicity.train(table.select("doc_id", "text"), labels)
    found = model.score([t for _, t, _ in rows[2000:]]) >= 0.3
    assert np.mean(found == [bool(t) for _, _, t in rows[2000:]]) > 0.98 and len(model.places) < 2000
    again = toxicity.train(table.select("doc_id", "text").repartition(7), labels.repartition(3))
    assert again.constant == model.constant and (again.weights == model.weights).all()
    scored = odd_documents.select(toxicity.toxicity(model, odd_documents["text"]).alias("s")).collect()
    assert len(scored) == odd_documents.count() and all(0 <= r.s <= 1 for r in scored)
    assert toxicity.train(table.limit(0), labels).score(["text", None]).max() < 1e-9
