"""Hard negatives: rows of another label that are almost as close to an anchor as a positive.

An anchor's positives are the rows of its own label with the largest inner products. Its
negatives for one of them come from a window of scores just below the positive's. Both are
threshold joins: find the rows whose score reaches a threshold, best first.

A shard keeps its vectors as an inverted index, one list of rows for each dimension. A row is
left out of the last lists where the norm of what it has there, times that of any query,
stays below every threshold. Scores accumulate list by list. Rows whose score so far cannot
reach the threshold any more, judged by the norms that remain, are dropped on the way.

A threshold starts where a sample of rows suggests that a window has just enough above it.
Windows that do not fill get lower thresholds until they are full or searched to their
bottom, so the sample decides on the work and never on the result.
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pregame.llm.common import table
from pregame.llm.shards import finite, matrix, search, steps
from pregame.session import stored

#: Dimensions whose lists are read together, and scores held at once.
STRIDE, SCORES = 16, 1 << 21
SCORED = "anchor_id long, window long, vec_id long, score long"
SCORED_COLUMNS = pa.schema([(name, pa.int64()) for name in ("anchor_id", "window", "vec_id", "score")])


class Index:
    """Inverted index over integer vectors for queries of norm one that ask for ``least`` or more."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, least: float = -np.inf):
        if len(np.unique(ids)) < len(ids):  # of rows that share an id the first by label and vector counts
            order = np.lexsort((*vectors.T[::-1], labels, ids))
            kept = order[np.diff(ids[order], prepend=ids[order[0]] - 1) != 0]
            ids, labels, vectors = ids[kept], labels[kept], vectors[kept]
        self.dimensions = np.argsort(-(vectors.astype(float) ** 2).sum(0), kind="stable")
        vectors = vectors[:, self.dimensions].astype(float)
        self.starts = list(range(0, max(1, vectors.shape[1]), STRIDE))
        #: Norm of each row from every list on, and zero at the end.
        norms = np.column_stack([np.linalg.norm(vectors[:, at:], axis=1) for at in self.starts] + [np.zeros(len(ids))])
        listed = (norms[:, :-1] * (1 + 1e-9) >= least).sum(1)
        order = np.argsort(-listed, kind="stable")
        self.ids, self.labels, self.vectors, self.norms = ids[order], labels[order], vectors[order], norms[order]
        #: How many rows each list has; they are the first ones.
        self.lengths = [int((listed > i).sum()) for i in range(len(self.starts) + 1)]

    def reaching(self, queries: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, row, score) wherever the inner product is at least the query's threshold."""
        queries = queries[:, self.dimensions].astype(float)
        rest = np.column_stack([np.linalg.norm(queries[:, at:], axis=1) for at in self.starts] + [np.zeros(len(queries))]) * (1 + 1e-9)
        rows = np.arange(self.lengths[0])
        scores = np.zeros((len(queries), len(rows)))
        found = []
        for i, at in enumerate(self.starts, 1):
            scores += queries[:, at : at + STRIDE] @ self.vectors[rows, at : at + STRIDE].T
            able = (scores + rest[:, i, None] * self.norms[rows, i] >= least[:, None] - 0.5).any(0)
            listed = rows < self.lengths[i]
            last = able & ~listed  # what these have left is in no list
            whole = scores[:, last] + queries[:, at + STRIDE :] @ self.vectors[rows[last], at + STRIDE :].T
            query, column = np.nonzero(whole >= least[:, None])
            found.append((query, rows[last][column], whole[query, column].astype(np.int64)))
            rows, scores = rows[able & listed], scores[:, able & listed]
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _index(rows: pa.Table, least: float = -np.inf) -> Index:
    return Index(rows["vec_id"].to_numpy(), rows["label"].to_numpy(), matrix(rows["vector"].combine_chunks(), np.int64), least)


def best(groups: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` best of each group: the largest scores, ties to the smaller id."""
    order = np.lexsort((ids, -scores, groups))
    ordered = groups[order]
    return order[np.arange(len(order)) - np.searchsorted(ordered, ordered) < k]


def _in_windows(index: Index, queries: pa.Table, k: int, same: bool) -> pa.Table:
    """The ``k`` best rows in each window of ``queries`` (vec_id, label, vector, windows)."""
    anchors, labels, vectors = queries["vec_id"].to_numpy(), queries["label"].to_numpy(), matrix(queries["vector"].combine_chunks(), np.int64)
    windows = queries["windows"].combine_chunks()
    owner = np.repeat(np.arange(len(anchors)), windows.value_lengths().to_numpy())
    name, low, high = (windows.flatten().field(f).to_numpy() for f in ("window", "low", "high"))
    lowest = np.full(len(anchors), np.iinfo(np.int64).max)
    np.minimum.at(lowest, owner, low)
    out = []
    block = max(1, SCORES // max(1, len(index.ids)))
    for at in range(0, len(anchors), block):
        query, row, score = index.reaching(vectors[at : at + block], lowest[at : at + block].astype(float))
        query += at
        fits = ((index.labels[row] == labels[query]) == same) & (index.ids[row] != anchors[query])
        query, row, score = query[fits], row[fits], score[fits]
        first = np.searchsorted(owner, query)
        for turn in range(int(np.bincount(owner).max(initial=0))):  # each anchor's first window, then its second, ...
            window = np.minimum(first + turn, len(owner) - 1)
            inside = np.flatnonzero((owner[window] == query) & (score >= low[window]) & (score <= high[window]))
            top = inside[best(query[inside], score[inside], index.ids[row[inside]], k)]
            out.append((anchors[query[top]], name[window[top]], index.ids[row[top]], score[top]))
    columns = (np.concatenate(x) for x in zip(*out, strict=True)) if out else [np.empty(0, np.int64)] * 4
    return pa.Table.from_arrays([pa.array(c, pa.int64()) for c in columns], schema=SCORED_COLUMNS)


def _norm(vector: str = "vector") -> Column:
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda total, x: total + x.cast("double") * x))


def _started(anchors: DataFrame, sample: Index, needed: int, same: bool) -> DataFrame:
    """``anchors`` with each window's first threshold where the sample has ``needed`` rows above it."""

    @F.pandas_udf("array<long>")
    def thresholds(ids: pd.Series, labels: pd.Series, vectors: pd.Series, lows: pd.Series, highs: pd.Series) -> pd.Series:
        out = []
        for anchor, label, vector, low, high in zip(ids, labels, vectors, lows, highs, strict=True):
            if len(vector) == len(sample.dimensions):
                scores = sample.vectors @ vector[sample.dimensions]
                scores = np.append(np.full(needed, -np.inf), np.sort(scores[((sample.labels == label) == same) & (sample.ids != anchor)]))
                low = np.maximum(low, scores[np.maximum(np.searchsorted(scores, high, "right") - needed, 0)])
            out.append(low.astype(np.int64))
        return pd.Series(out)

    start = thresholds("vec_id", "label", "vector", F.transform("windows", lambda w: w["low"]), F.transform("windows", lambda w: w["high"]))
    return anchors.withColumn("start", start).withColumn("windows", F.zip_with("windows", "start", lambda w, s: w.withField("low", s))).drop("start")


def fill_windows(vectors: DataFrame, anchors: DataFrame, k: int, same: bool, sample_rows: int = 2048) -> DataFrame:
    """(anchor_id, window, rank, vec_id, score): the ``k`` best rows, or all, in every window.

    ``vectors`` holds (vec_id, label, vector) and ``anchors`` also ``windows``, a list of
    (window, low, high, floor) with ``low`` equal to ``floor``: scores from ``floor`` to
    ``high`` count. Only rows of the ``same`` label as the anchor, or only others, take part.
    """
    by_score = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    ranked = lambda found: found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
    share = max(1, vectors.count() // sample_rows)
    if share > 4:
        taken = vectors.where(F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(share)) == 0).limit(2 * sample_rows).toArrow()
        if taken.num_rows and len(taken["vector"].combine_chunks().value_lengths().unique()) == 1:
            anchors = _started(anchors, _index(taken), 2 + 4 * k // share, same)
    waiting = stored(anchors, "windows")
    found = []
    while True:
        least = waiting.agg(F.min(F.array_min(F.transform("windows", lambda w: w["low"])) / F.greatest(_norm(), F.lit(1e-9)))).first()[0]
        if least is None:
            break
        rows = search(vectors, waiting, partial(_index, least=least), partial(_in_windows, k=k, same=same), SCORED)
        found.append(stored(ranked(rows), "in-windows"))
        filled = found[-1].where(F.col("rank") == k).groupBy("anchor_id").agg(F.collect_list("window").alias("filled"))
        open_ones = F.filter("windows", lambda w: ~F.coalesce(F.array_contains("filled", w["window"]), F.lit(False)) & (w["low"] > w["floor"]))
        lowered = F.transform(open_ones, lambda w: w.withField("low", F.greatest(w["floor"], w["high"] - 4 * (w["high"] - w["low"] + 1))))
        left = waiting.join(filled, F.col("vec_id") == F.col("anchor_id"), "left").withColumn("windows", lowered)
        waiting = stored(left.where(F.size("windows") > 0).select(waiting.columns), "windows")
    if not found:
        return vectors.sparkSession.createDataFrame([], SCORED + ", rank int")
    # A window that was searched again has some of its rows twice.
    return ranked(reduce(DataFrame.union, found).drop("rank").distinct())


def hard_negatives(
    rows: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80, scale: float = 256.0
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for ``rows`` (vec_id, label, embedding).

    ``anchor`` tells which rows are anchors. Scores are inner products of the vectors in
    steps of ``1 / scale``. A negative scores at least ``percent`` % of the positive and no
    more than it; so a positive below zero has none. Ties go to the smaller vec_id. Rows
    without an id or label, and vectors that are null or hold null or non-finite components,
    take no part. Of rows that share a vec_id the first by label and vector counts. Vectors
    of different lengths do not meet.
    """
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite(F.col("embedding")))
    vectors = stored(
        usable.select(*(F.col(c).cast("long").alias(c) for c in ("vec_id", "label")), steps(F.col("embedding"), scale).alias("vector"), anchor.alias("anchor")),
        "vectors",
    )
    anchors = vectors.where("anchor").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")
    vectors = vectors.drop("anchor")
    longest = vectors.agg(F.max(_norm())).first()[0] or 0.0
    most = F.ceil(_norm() * longest + 1)
    anchors = stored(anchors.withColumn("windows", F.array(_window(F.lit(0), -most, most))), "anchors")
    closest = fill_windows(vectors, anchors, positives, same=True).where("score >= 0")
    below = _window(F.col("vec_id"), F.ceil(F.col("score") * percent / 100.0), F.col("score"))
    closest = closest.groupBy("anchor_id").agg(F.collect_list(below).alias("windows"))
    wanted = anchors.drop("windows").join(closest, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id")
    wanted = stored(wanted, "anchors")
    scores = wanted.select(F.col("vec_id").alias("of"), F.inline("windows")).select("of", F.col("window").alias("positive_id"), F.col("high").alias("positive_score"))
    found = fill_windows(vectors, wanted, negatives, same=False)
    return found.join(scores, (F.col("anchor_id") == F.col("of")) & (F.col("window") == F.col("positive_id"))).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def _window(name: Column, floor: Column, high: Column) -> Column:
    floor = floor.cast("long")
    return F.struct(name.cast("long").alias("window"), floor.alias("low"), high.cast("long").alias("high"), floor.alias("floor"))


def embedding_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth vector; every seventh row has its label moved on by one."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = table(spark, folder, "embeddings").select("vec_id", label.alias("label"), "embedding")
    return hard_negatives(rows, F.col("vec_id") % 100 == 0)
