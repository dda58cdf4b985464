"""Toxicity scores from a sparse logistic regression over hashed words.

A text's features are its words, pairs of neighbouring words and pairs with one word between
them, each hashed to one of 2**20 slots and counted once. The weights are learned online by
FTRL-proximal: every slot has a learning rate of its own, which falls as the slot is seen,
and an L1 penalty that keeps a weight at zero until the evidence for it outweighs the
penalty. So few weights remain, and these go to every task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pregame.llm.common import table
from pregame.llm.language import held_out

SLOT_BITS = 20
#: Distinct words that a Python worker remembers before it starts anew.
WORDS_KEPT = 1_000_000
LETTERS = re.compile(r"[^\W\d_]+")
#: Odd factors that mix the hashes of a pair's first and second word, for neighbours and for words with one between.
MIX = np.array([[0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], [0x165667B19E3779F9, 0xD6E8FEB86659FD93]], np.uint64)


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found


@lru_cache(1)
def _word_hashes() -> _WordHashes:
    """This Python worker's word memory, which outlives a task."""
    return _WordHashes()


def slots(text: str | None) -> np.ndarray:
    """The slot of every word, pair and pair with a gap of a text, repeats included."""
    known = _word_hashes()
    if len(known) > WORDS_KEPT:
        known.clear()
    words = LETTERS.findall((text or "").lower())
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    pairs = [hashes[:-gap] * a + hashes[gap:] * b for gap, (a, b) in enumerate(MIX, 1)]
    return (np.concatenate([hashes, *pairs]) >> np.uint64(64 - SLOT_BITS)).astype(np.int32)


@dataclass
class ToxicityModel:
    """The constant, which keeps scores at zero before any fit, and the slots that have a weight."""

    constant: float = -500.0
    places: np.ndarray = field(default_factory=lambda: np.empty(0, np.int32))
    weights: np.ndarray = field(default_factory=lambda: np.empty(0))

    def __post_init__(self) -> None:
        self.dense: np.ndarray | None = None

    def __reduce__(self) -> tuple:
        return ToxicityModel, (self.constant, self.places, self.weights)

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Chance of each text to be toxic; a text without words has the constant's."""
        if self.dense is None:
            self.dense = np.zeros(1 << SLOT_BITS)
            self.dense[self.places] = self.weights
        sums = np.full(len(texts), self.constant)
        for i, text in enumerate(texts):
            found = slots(text)
            sums[i] += self.dense[np.unique(found[self.dense[found] != 0])].sum()
        return 1 / (1 + np.exp(-np.clip(sums, -500, 500)))


def fit(features: list[np.ndarray], toxic: list[int], rate: float = 3.0, l1: float = 6.0, l2: float = 1.0, passes: int = 3) -> ToxicityModel:
    """FTRL-proximal over documents' distinct slots, in the order given, ``passes`` times."""
    size = 1 << SLOT_BITS  # the constant comes after the slots
    z, n = np.zeros(size + 1), np.zeros(size + 1)
    penalty = np.full(size + 1, l1)
    penalty[size] = 0

    def weights(at: np.ndarray | slice) -> np.ndarray:
        return np.where(np.abs(z[at]) <= penalty[at], 0, (np.sign(z[at]) * penalty[at] - z[at]) / ((1 + np.sqrt(n[at])) / rate + l2))

    for _ in range(passes):
        for found, label in zip(features, toxic, strict=True):
            at = np.append(found, size)
            own = weights(at)
            error = 1 / (1 + np.exp(-np.clip(own.sum(), -500, 500))) - label
            z[at] += error - (np.sqrt(n[at] + error**2) - np.sqrt(n[at])) / rate * own
            n[at] += error**2
    final = weights(slice(None))
    places = np.flatnonzero(final[:size]).astype(np.int32)
    return ToxicityModel(float(final[size]), places, final[places])


def train(documents: DataFrame, labels: DataFrame, sample_rows: int = 1 << 14) -> ToxicityModel:
    """Fit on about ``sample_rows`` of the ``documents`` (doc_id, text) that ``labels`` (doc_id, toxic) marks with 0 or 1.

    The sample is drawn by a hash of doc_id and learned in its order, so a rerun gives the
    same model. Tasks turn the texts into slots; one task learns from these. A document that
    is marked both ways counts as toxic.
    """
    spark = documents.sparkSession
    marked = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select(F.col("doc_id").alias("marked_id"), F.col("toxic").cast("int").alias("toxic"))
    draw = F.pmod(F.xxhash64("marked_id", F.lit(3)), F.lit(1 << 30))
    share = min(1.0, sample_rows / max(1, marked.count()))
    sample = marked.where(draw < share * (1 << 30)).groupBy("marked_id").agg(F.max("toxic").alias("toxic"), F.max(draw).alias("draw"))

    @F.pandas_udf("array<int>")
    def distinct(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([np.unique(slots(t)) for t in texts])

    def learn(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["draw", "marked_id"], kind="stable")
        found = fit(rows["slots"].tolist(), rows["toxic"].tolist())
        return pd.DataFrame({"constant": [found.constant], "places": [found.places], "weights": [found.weights]})

    texts = documents.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("marked_id"))
    learned = texts.select("marked_id", "draw", "toxic", distinct("text").alias("slots")).groupBy().applyInPandas(learn, "constant double, places array<int>, weights array<double>")
    rows = learned.toArrow()
    if not rows.num_rows:
        return ToxicityModel()
    return ToxicityModel(rows["constant"][0].as_py(), *(rows[c].combine_chunks().flatten().to_numpy() for c in ("places", "weights")))


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """Score of a text column, from 0 to 1."""
    shared = SparkSession.getActiveSession().sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.score(list(texts)))

    return score(text)


def document_toxicity(spark: SparkSession, folder: str, least: float = 0.3) -> DataFrame:
    """Toxicity of every document (doc_id, held_out, score, predicted); 1 is predicted from ``least`` on."""
    documents = table(spark, folder, "documents")
    model = train(documents.where(~held_out()), table(spark, folder, "labels"))
    scored = documents.select("doc_id", held_out().alias("held_out"), toxicity(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= least).cast("int"))
