"""Group vectors around centroids, in whole numbers throughout.

Vectors and centroids go through a Walsh-Hadamard transform, which only adds and subtracts.
It keeps distances up to a constant factor and puts the coarse shape of a vector first. The
search for a vector's nearest centroid sums squared differences of coefficients from coarse
to fine. After each step it completes the distance to the most promising centroid and drops
those that are strictly farther already. The others run through all coefficients, so the
nearest centroid and its distance are exact.

Each round reads the stored coefficients once. Tasks send one sum for each centroid, so
neither a large cluster nor a large table gathers in one place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pregame.llm.common import table
from pregame.llm.shards import finite, matrix, steps
from pregame.session import stored

#: Vectors compared at once.
BLOCK = 4096


def transformed(vectors: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard coefficients of integer rows, from few to many changes of sign.

    The number of columns is a power of two, ``n``; doing it twice, in the natural order of
    coefficients, gives the vector times ``n``.
    """
    return _butterflies(vectors)[:, _coarse_first(vectors.shape[1])]


def restored(coefficients: np.ndarray) -> np.ndarray:
    """The integer rows that have these coefficients."""
    n = coefficients.shape[1]
    natural = np.empty_like(coefficients)
    natural[:, _coarse_first(n)] = coefficients
    return _butterflies(natural) // n


def _butterflies(rows: np.ndarray) -> np.ndarray:
    n, half = rows.shape[1], 1
    while half < n:
        pairs = rows.reshape(len(rows), n // (2 * half), 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(rows), n)
        half *= 2
    return rows


def _coarse_first(n: int) -> np.ndarray:
    return np.argsort((np.diff(_butterflies(np.eye(n, dtype=np.int64)), axis=1) != 0).sum(1), kind="stable")


def nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid, ties to the smaller, and ``n`` times the squared distance.

    Both arguments are coefficients of ``n`` dimensions.
    """
    n = points.shape[1]
    ends = [e for e in (4, 8, 16, 32) if e < n] + [n]
    far = ((points[:, None, : ends[0]] - centroids[None, :, : ends[0]]) ** 2).sum(2)
    point, centroid = (x.ravel() for x in np.indices(far.shape))
    far = far.ravel()
    for start, end in zip(ends[:-1], ends[1:], strict=True):
        first = np.flatnonzero(np.diff(point, prepend=-1))  # every point keeps its most promising centroid
        ahead = np.flatnonzero(far == np.minimum.reduceat(far, first)[point])
        ahead = ahead[np.diff(point[ahead], prepend=-1) != 0]
        reached = far[ahead] + ((points[:, start:] - centroids[centroid[ahead], start:]) ** 2).sum(1)
        kept = far <= reached[point]
        point, centroid, far = point[kept], centroid[kept], far[kept]
        far = far + ((points[point, start:end] - centroids[centroid, start:end]) ** 2).sum(1)
    first = np.flatnonzero(np.diff(point, prepend=-1))
    least = np.minimum.reduceat(far, first)
    nearest = np.flatnonzero(far == least[point])
    return centroid[nearest[np.diff(point[nearest], prepend=-1) != 0]], least


def _assigned(batches: Iterable[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    coefficients = transformed(centroids)
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            part = batch.slice(at, BLOCK)
            points = matrix(part.column("coefficients"), np.int64)
            yield part, points, *nearest_centroids(points, coefficients)


def _transform(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = transformed(matrix(batch.column("vector"), np.int64)).astype(np.int32)
        bounds = np.arange(0, found.size + 1, found.shape[1] or 1, dtype=np.int32)[: len(found) + 1]
        yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.ListArray.from_arrays(bounds, found.ravel())], ["vec_id", "coefficients"])


def _sums(centroids: np.ndarray) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task's rows of (cluster, place, total): the sum of each coefficient, and the count in the last place."""

    def of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k, n = centroids.shape
        totals = np.zeros((k, n + 1), np.int64)
        for _, points, cluster, _ in _assigned(batches, centroids):
            order = np.argsort(cluster, kind="stable")
            own, first = np.unique(cluster[order], return_index=True)
            totals[own, :n] += np.add.reduceat(points[order], first)
            totals[:, n] += np.bincount(cluster, minlength=k)
        cluster, place = np.indices(totals.shape)
        used = (totals[:, n] > 0).repeat(n + 1)
        columns = (x.ravel()[used] for x in (cluster, place, totals))
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["cluster", "place", "total"])

    return of


def clustered(vectors: DataFrame, k: int = 40, rounds: int = 5, dimensions: int = 64, scale: float = 256.0, seed: int = 2) -> tuple[DataFrame, np.ndarray]:
    """Cluster ``vectors`` (vec_id, embedding): a table (vec_id, cluster, distance) and the centroids.

    Components count in whole steps of ``1 / scale``, rounded down, and stay at 2**21 steps
    beyond that. ``dimensions`` is a power of two; other vectors, and those that are null or
    hold null or non-finite components, are left out. The first centroids are the vectors
    whose ``seed:vec_id`` has the smallest SHA-256. Each round moves every centroid that has
    vectors to the floor of their mean. Rows that share a vec_id all count. With fewer than
    ``k`` vectors there are fewer centroids, and none for an empty table.
    """
    spark = vectors.sparkSession
    usable = vectors.where(finite(F.col("embedding")) & (F.size("embedding") == dimensions)).select(F.col("vec_id").cast("long").alias("vec_id"), steps(F.col("embedding"), scale).alias("vector"))
    points = stored(usable.mapInArrow(_transform, "vec_id long, coefficients array<int>"), "coefficients")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = points.orderBy(draw, "coefficients").limit(k).collect()
    if not first:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long"), np.empty((0, dimensions), np.int64)
    centroids = restored(np.array([r["coefficients"] for r in first], np.int64))
    for _ in range(rounds):
        sums = points.select("coefficients").mapInArrow(_sums(centroids), "cluster long, place long, total long")
        totals = np.zeros((len(centroids), dimensions + 1), object)
        for row in sums.groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38)")).alias("total")).collect():
            totals[row["cluster"], row["place"]] = int(row["total"])
        moved = totals[:, -1] > 0
        means = restored(totals[moved, :-1]) // totals[moved, -1:]
        centroids[moved] = means.astype(np.int64)

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, cluster, distance in _assigned(batches, centroids):
            columns = [part.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance // dimensions, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    return stored(points.mapInArrow(assign, "vec_id long, cluster int, distance long"), "clusters"), centroids


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every embedding, with its distance, the inertias and a checksum of the centroid."""
    found, centroids = clustered(table(spark, folder, "embeddings"))
    spread = {r["cluster"]: r["inertia"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    sums = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    of_cluster = lambda values, kind: F.get(F.array(*[F.lit(v) for v in values]).cast(f"array<{kind}>"), F.col("cluster"))
    return found.select(
        "vec_id",
        "cluster",
        "distance",
        of_cluster([spread.get(i, 0) for i in range(len(centroids))], "long").alias("cluster_inertia"),
        F.lit(sum(spread.values())).cast("long").alias("inertia"),
        of_cluster(sums, "string").alias("centroid_sha256"),
    )
