"""Language identification with string kernels.

Two texts are as similar as the letter n-grams (one to three letters, word ends
included) that both contain; how often each occurs does not matter. Texts of known
language serve as landmarks: a Nyström map turns the kernel against them into plain
features, and one ridge regression per language separates it from the rest. The landmark
map, the regression and the landmarks' n-grams multiply into one n-gram by language
matrix, so a batch of documents is scored by a single matrix product.

Only the fit works on a sample: at most ``2 * per_language`` labelled texts for each
language. Prediction reads every text whole.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pregame.llm.common import table

UNKNOWN = "und"
ORDERS = 3
SLOT_BITS = 20
#: Characters looked at together; bounds the memory of a batch, also within one long text.
SPAN = 1 << 18

PREDICTION = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])


@lru_cache(1)
def _letters() -> np.ndarray:
    """For each code point: itself if a letter or mark, else 0, which stands for a word's end."""
    points = np.arange(sys.maxunicode + 1, dtype=np.int64)
    kinds = np.fromiter((unicodedata.category(chr(c))[0] in "LM" for c in range(len(points))), bool, len(points))
    return np.where(kinds, points, 0)


@lru_cache(1)
def _is_letter() -> np.ndarray:
    return np.fromiter((c > 0 and chr(c).isalpha() for c in _letters().tolist()), bool, sys.maxunicode + 1)


def _codes(text: str) -> np.ndarray:
    return _letters()[np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)]


def _grams(codes: np.ndarray, order: int) -> np.ndarray:
    """The n-grams of one order, each packed exactly into 63 bits; -1 where a word end lies inside."""
    n = len(codes) - order + 1
    if n <= 0:
        return np.empty(0, np.int64)
    packed = codes[:n].copy()
    inside = np.ones(n, bool)
    for k in range(1, order):
        packed = (packed << 21) | codes[k : n + k]
        if k < order - 1:
            inside &= codes[k : n + k] > 0
    packed[~inside | (packed == 0)] = -1
    return packed


def _slots(grams: np.ndarray, order: int) -> np.ndarray:
    mixed = (grams.astype(np.uint64) + np.uint64(order)) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


@dataclass
class LanguageModel:
    """``weights``: n-gram by language. ``slots`` finds an n-gram's row, ``grams`` proves it."""

    languages: list[str]
    weights: np.ndarray
    grams: list[np.ndarray]

    def __post_init__(self) -> None:
        self._tables = None

    def __getstate__(self) -> dict:
        return {"languages": self.languages, "weights": self.weights, "grams": self.grams}

    def __setstate__(self, state: dict) -> None:
        self.__init__(**state)

    def _lookup(self) -> list[tuple[np.ndarray, np.ndarray]]:
        if self._tables is None:
            self._tables, at = [], 0
            for order, known in enumerate(self.grams, 1):
                rows = np.full(1 << SLOT_BITS, -1, np.int32)
                rows[_slots(known, order)] = np.arange(at, at + len(known), dtype=np.int32)
                self._tables.append((rows, known))
                at += len(known)
        return self._tables

    def presence(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Which known n-grams each text contains, and whether it has any letter."""
        size = len(self.weights)
        found = np.zeros((len(texts), size + 1), bool)  # the last column takes what is unknown
        lettered = np.zeros(len(texts), bool)
        flat = found.reshape(-1)
        for codes, owner in _spans(texts):
            lettered[owner[_is_letter()[codes]]] = True
            at = 0
            for order, (rows, known) in enumerate(self._lookup(), 1):
                grams = _grams(codes, order)
                row = rows[_slots(grams, order)]
                if len(known):
                    row = np.where((row >= 0) & (known[np.maximum(row - at, 0)] == grams), row, size)
                else:
                    row = np.full(len(grams), size)
                flat[owner[: len(grams)] * (size + 1) + row] = True
                at += len(known)
        return found[:, :size], lettered

    def predict(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Language and score of each text; ``und`` and 0 for a text without a letter."""
        found, lettered = self.presence(texts)
        present = found.astype(np.float32)
        length = np.sqrt(np.maximum(present.sum(1, keepdims=True), 1))
        if not self.languages:
            return np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        scores = (present @ self.weights.astype(np.float32)) / length
        best = scores.argmax(1)
        names = np.where(lettered, np.array(self.languages, object)[best], UNKNOWN)
        return names, np.where(lettered, np.clip(scores[np.arange(len(texts)), best], 0, 1), 0).astype(float)


def _spans(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Letter codes of many texts in a row with a word end around each, and each code's text."""
    codes, owners, size = [], [], 0
    for i, text in enumerate(texts):
        own = np.concatenate(([0], _codes(text or ""), [0]))
        for start in range(0, len(own), SPAN):
            part = own[max(0, start - ORDERS + 1) : start + SPAN]
            codes.append(part)
            owners.append(np.full(len(part), i))
            size += len(part)
            if size >= SPAN:
                yield np.concatenate(codes), np.concatenate(owners)
                codes, owners, size = [], [], 0
    if codes:
        yield np.concatenate(codes), np.concatenate(owners)


def fit(texts: list[str], languages: list[str], landmarks: int = 256, ridge: float = 1e-2) -> LanguageModel:
    """Fit on labelled texts, the first ``landmarks`` of which span the Nyström map."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], np.zeros((0, 0)), [np.empty(0, np.int64)] * ORDERS)
    grams = []
    for order in range(1, ORDERS + 1):
        known = np.unique(np.concatenate([_grams(c, order) for c, _ in _spans(texts[:landmarks])]))
        known = known[known >= 0]
        _, first = np.unique(_slots(known, order), return_index=True)
        grams.append(known[np.sort(first)])  # one n-gram a slot, so that a lookup is exact
    model = LanguageModel(names, np.zeros((sum(map(len, grams)), len(names))), grams)
    present, _ = model.presence(texts)
    unit = present / np.sqrt(np.maximum(present.sum(1, keepdims=True), 1))
    marks = unit[:landmarks]
    values, vectors = np.linalg.eigh(marks @ marks.T)
    kept = values > 1e-6 * max(values.max(), 1e-12)
    to_features = marks.T @ (vectors[:, kept] / np.sqrt(values[kept]))
    features = unit @ to_features
    wanted = (np.array(languages)[:, None] == np.array(names)[None, :]).astype(float)
    # Each class weighs the same, however many examples it has.
    weight = (1 / wanted.sum(0))[wanted.argmax(1)][:, None]
    gram = features.T @ (features * weight)
    inverse = np.linalg.solve(gram + ridge * np.eye(len(gram)) * np.trace(gram) / len(gram), features.T @ (wanted * weight))
    model.weights = to_features @ inverse
    return model


def train(labelled: DataFrame, per_language: int = 100, longest: int = 1 << 17) -> LanguageModel:
    """Fit on a repeatable sample of ``labelled`` (doc_id, text, lang).

    A first pass over the narrow columns sets each language's sampling share, so the
    second brings only about ``per_language`` texts of each to the driver. Texts of more than
    ``longest`` characters are not learned from. Among equal scores the language that comes
    first by name wins.
    """
    labelled = labelled.select("doc_id", "text", "lang").where(F.col("lang").isNotNull())
    counts = labelled.groupBy("lang").count().collect()
    if not counts:
        return fit([], [])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    share = F.create_map(*[F.lit(x) for r in counts for x in (r["lang"], min(1.0, 1.5 * per_language / r["count"]))])
    rows = labelled.where(draw < share[F.col("lang")]).where(F.length("text").between(1, longest)).collect()
    rows.sort(key=lambda r: (r["doc_id"] is None, r["doc_id"] or 0, r["lang"], r["text"]))
    taken: dict[str, int] = {}
    kept = []
    for r in rows:
        taken[r["lang"]] = taken.get(r["lang"], 0) + 1
        if taken[r["lang"]] <= 2 * per_language:
            kept.append((taken[r["lang"]], r["lang"], r["text"]))
    kept.sort()  # languages take turns, so the landmarks hold all of them
    return fit([t for _, _, t in kept], [name for _, name, _ in kept])


def predicted(model: LanguageModel, text: Column) -> Column:
    """Struct (lang_pred, score) of a text column; the rest of the row stays in the JVM."""
    shared = SparkSession.getActiveSession().sparkContext.broadcast(model)

    @F.pandas_udf(PREDICTION)
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            parts = [shared.value.predict(list(texts[i : i + 128])) for i in range(0, len(texts), 128)]
            yield pd.DataFrame({name: np.concatenate([p[k] for p in parts]) if parts else [] for k, name in enumerate(PREDICTION.names)})

    return score(text)


def held_out(doc_id: str = "doc_id") -> Column:
    """The quarter of documents, by checksum of their id, that no fit sees."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document (doc_id, held_out, lang_pred, score)."""
    documents = table(spark, folder, "documents")
    model = train(documents.where(~held_out()))
    return documents.select("doc_id", held_out().alias("held_out"), predicted(model, F.col("text")).alias("p")).select("doc_id", "held_out", "p.*")
