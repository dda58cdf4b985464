"""Let a table of queries meet a table of vectors shard by shard.

Every shard holds an even part of the vectors, and every query goes to all shards. A task
first reads its vectors and builds what it needs to search them, then takes the queries in
small batches. So each vector travels once, and a task holds one shard and one batch,
however many queries there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def matrix(column: pa.ListArray, kind: type) -> np.ndarray:
    """A column of equally long lists without nulls as a two-dimensional array."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False)
    return flat.reshape(len(column), len(flat) // max(1, len(column)))


def finite(vector: Column) -> Column:
    """Whether a vector exists and has neither null nor non-finite components."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def steps(vector: Column, scale: float, most: int = 1 << 21) -> Column:
    """Each component as ``floor(scale * x)``; beyond ``most`` it stays there, so that sums of products are exact."""
    return F.transform(vector, lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(float(most))), F.lit(float(-most)))).cast("int"))


def search(
    vectors: DataFrame,
    queries: DataFrame,
    build: Callable[[pa.Table], Any],
    find: Callable[[Any, pa.Table], pa.Table],
    schema: str,
    shard_rows: int = 1 << 16,
    group_rows: int = 1 << 20,
) -> DataFrame:
    """What ``find`` returns for every batch of ``queries`` in every shard of ``vectors``.

    Both tables hold ``vec_id`` and ``vector``; columns that only one has are null in the
    other's rows. Vectors of different lengths never meet. A shard has at most about
    ``shard_rows`` vectors, fewer if tasks would stay idle otherwise. More than
    ``group_rows`` queries are searched by several tasks for each shard.
    """
    spark = vectors.sparkSession
    rows = vectors.count()
    shards = max(-(-rows // shard_rows), min(-(-rows // 4096), 2 * spark.sparkContext.defaultParallelism), 1)
    groups = max(-(-queries.count() // group_rows), 1)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    held = vectors.withColumns({"shard": F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"), "asks": F.lit(False)}).withColumn("group", every(groups))
    asking = queries.withColumns({"group": F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int"), "asks": F.lit(True)}).withColumn("shard", every(shards))
    both = held.unionByName(asking, allowMissingColumns=True).withColumn("size", F.size("vector"))
    task = (F.col("shard") * groups + F.col("group")).cast("int")
    dealt = both.repartitionById(shards * groups, task).drop("shard", "group").sortWithinPartitions("size", "asks")

    def meet(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        size, built = None, None
        for batch in batches:
            kinds = 2 * batch.column("size").to_numpy().astype(np.int64) + batch.column("asks").to_numpy(zero_copy_only=False)
            bounds = [0, *(np.flatnonzero(np.diff(kinds)) + 1).tolist(), len(kinds)]
            for start, stop in zip(bounds[:-1], bounds[1:], strict=True):
                if start == stop:
                    continue
                part = batch.slice(start, stop - start)
                if kinds[start] // 2 != size:
                    size, built, waiting = kinds[start] // 2, None, []
                if kinds[start] % 2 == 0:
                    waiting.append(part)
                    continue
                if waiting:
                    built, waiting = build(pa.Table.from_batches(waiting)), []
                if built is not None:
                    yield from find(built, pa.Table.from_batches([part])).to_batches()

    return dealt.mapInArrow(meet, schema)
