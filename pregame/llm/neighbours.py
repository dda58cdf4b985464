"""Nearest neighbours by inner product with vantage-point trees.

Vectors are dealt evenly to shards and each shard builds one tree: a vantage point splits
the vectors into a nearer and a farther half, down to small leaves. A search skips a half
that the triangle inequality rules out. ``relax`` multiplies the distance to that half, so
values above one skip more and may miss neighbours; one is an exact search.

The largest inner product becomes the smallest distance by one more coordinate that gives
all vectors the same length. The queries go to every tree in small batches, and each tree
returns only a query's best candidates, scored again on the original vectors.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pregame.llm import shards
from pregame.llm.common import table
from pregame.session import stored

LEAF = 512
#: Queries that go down a tree together.
QUERIES = 1024
#: Far above the rounding error of distances, far below any difference that matters.
SLACK = 1e-6
SCORED = "query_id long, vec_id long, score double"


@dataclass
class Node:
    """A leaf holds positions; an inner node the vantage point and the radius between its halves."""

    rows: np.ndarray | None = None
    point: np.ndarray | None = None
    radius: float = 0.0
    near: Node | None = None
    far: Node | None = None


def _grow(points: np.ndarray, rows: np.ndarray) -> Node:
    if len(rows) > LEAF:
        point = points[rows[0]]
        distance = np.linalg.norm(points[rows] - point, axis=1)
        radius = float(np.median(distance))
        near = distance <= radius
        if not near.all():
            return Node(None, point, radius, _grow(points, rows[near]), _grow(points, rows[~near]))
    return Node(rows)


class Tree:
    """Vantage-point tree over the rows of ``vectors``, all of one length."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        order = np.lexsort((*vectors.T[::-1], ids)) if len(np.unique(ids)) < len(ids) else np.argsort(ids)
        order = order[np.append(True, np.diff(ids[order]) != 0)]  # of rows that share an id the first counts
        ids, vectors = ids[order], vectors[order]
        # Of equal vectors only the k + 1 smallest ids can be among k neighbours (one may be the query).
        _, same = np.unique(vectors, axis=0, return_inverse=True)
        by_group = np.argsort(same, kind="stable")
        first = np.searchsorted(same[by_group], same[by_group])
        kept = np.sort(by_group[np.arange(len(ids)) - first <= k])
        self.ids, self.vectors, self.k = ids[kept], vectors[kept], k
        squares = (self.vectors**2).sum(1)
        self.length = float(squares.max())
        self.points = np.column_stack([self.vectors, np.sqrt(np.maximum(self.length - squares, 0))])
        self.root = _grow(self.points, np.arange(len(self.ids)))

    def search(self, query_ids: np.ndarray, queries: np.ndarray, relax: float = 1.0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query id, row id, score) of each query's k best rows by inner product, ties to smaller ids, without itself."""
        self.query_ids, self.queries, self.relax = query_ids, queries, relax
        self.lifted = np.column_stack([queries, np.zeros(len(queries))])
        self.squares = (queries**2).sum(1)
        self.best = np.full((len(queries), self.k), -np.inf)
        self.own = np.zeros(len(queries), np.int64)
        self.found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self._descend(self.root, np.arange(len(queries)))
        self._visit(self.root, np.arange(len(queries)))
        query, row, score = (np.concatenate(x) for x in zip(*self.found, strict=True))
        good = score >= self.best[query, 0] - SLACK
        query, row = query[good], row[good]
        score = (queries[query] * self.vectors[row]).sum(1)
        order = np.lexsort((self.ids[row], -score, query))
        query, row, score = query[order], row[order], score[order]
        top = np.arange(len(query)) - np.searchsorted(query, query) < self.k
        return query_ids[query[top]], self.ids[row[top]], score[top]

    def _scores(self, rows: np.ndarray, active: np.ndarray) -> np.ndarray:
        scores = self.queries[active] @ self.vectors[rows].T
        scores[self.query_ids[active][:, None] == self.ids[rows][None, :]] = -np.inf
        return scores

    def _raise(self, active: np.ndarray, scores: np.ndarray) -> None:
        both = np.concatenate([self.best[active], scores], axis=1)
        top = np.partition(both, both.shape[1] - self.k, axis=1)[:, -self.k :]
        top.sort(axis=1)
        self.best[active] = top

    def _distance(self, node: Node, active: np.ndarray) -> np.ndarray:
        return np.linalg.norm(self.lifted[active] - node.point, axis=1)

    def _descend(self, node: Node, active: np.ndarray) -> None:
        """A first bound for every query, from the leaf on its own side of each radius."""
        if not len(active):
            return
        if node.rows is not None:
            self._raise(active, self._scores(node.rows, active))
            self.own[active] = id(node)
            return
        near = self._distance(node, active) <= node.radius
        self._descend(node.near, active[near])
        self._descend(node.far, active[~near])

    def _visit(self, node: Node, active: np.ndarray) -> None:
        if not len(active):
            return
        if node.rows is not None:
            scores = self._scores(node.rows, active)
            other = self.own[active] != id(node)  # the first leaf has raised the bound before
            self._raise(active[other], scores[other])
            query, row = np.nonzero((scores >= self.best[active, :1] - SLACK) & (scores > -np.inf))
            self.found.append((active[query], node.rows[row], scores[query, row]))
            return
        distance = self._distance(node, active)
        # Squared distance and inner product: |q - p|^2 = |q|^2 + length - 2 <q, p>.
        reach = np.sqrt(np.maximum(self.squares[active] + self.length - 2 * self.best[active, 0], 0)) + SLACK
        self._visit(node.near, active[(distance - node.radius) * self.relax <= reach])
        self._visit(node.far, active[(node.radius - distance) * self.relax <= reach])


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector) of the rows that can be compared: no null, non-finite or all-zero vectors."""
    kept = vectors.where(F.col("vec_id").isNotNull() & shards.finite(F.col("embedding")) & F.exists("embedding", lambda x: x != 0))
    return kept.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))


def _tree(rows: pa.Table, k: int) -> Tree:
    return Tree(rows["vec_id"].to_numpy(), shards.matrix(rows["vector"].combine_chunks(), float), k)


def _search(tree: Tree, queries: pa.Table, relax: float) -> pa.Table:
    ids, vectors = queries["vec_id"].to_numpy(), shards.matrix(queries["vector"].combine_chunks(), float)
    parts = [tree.search(ids[at : at + QUERIES], vectors[at : at + QUERIES], relax) for at in range(0, len(ids), QUERIES)]
    return pa.table({name: np.concatenate(x) for name, x in zip(("query_id", "vec_id", "score"), zip(*parts, strict=True), strict=True)})


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, relax: float = 1.0, shard_rows: int = 1 << 16) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows of ``vectors`` with the largest inner product.

    Both tables hold (vec_id, embedding); a query never finds the row of its own id. Vectors
    of different lengths cannot be compared and do not meet. Ties go to the smaller vec_id.
    Of rows that share a vec_id the first by vector counts, as a row and as a query.
    """
    vectors = stored(usable(vectors), "vectors")
    queries = stored(usable(queries).groupBy("vec_id").agg(F.min("vector").alias("vector")), "queries")
    found = shards.search(vectors, queries, partial(_tree, k=k), partial(_search, relax=relax), SCORED, shard_rows)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = table(spark, folder, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
