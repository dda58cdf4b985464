"""Mix document sources to target weights by whole copies of documents.

A source's target is a share of all words, at most ``most`` times what the source has.
That gives each of its documents the same wanted number of copies, usually a fraction.
Pivotal rounding makes the fractions whole: two documents meet and one passes wanted words to
the other until one of them is wholly in or out. Chance decides the direction, so that every
document keeps its expected number of copies while the sum of words never changes.
Documents meet from the longest to the shortest, so what is left at the end is short.

Rounding runs in groups of at most ``group_rows`` documents, so a source of any size is
spread over many tasks. Each group leaves at most one document undecided; these meet again
in groups, level by level, until one per source is left for a last draw. All draws depend
on the documents alone: a rerun gives the same mix.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pregame.llm.common import table, word_count
from pregame.session import stored

#: Words this close to none or all of a document are none or all; only rounding errors lie between.
NEAR = 1e-6


def source_targets(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """(source, source_size, documents, target) from ``sizes`` (source, source_size, documents).

    Sources in code-point order, null last, take the weights in turn. What exceeds a
    source's limit is shared again by weight: a source gets ``level * weight`` or its limit,
    and the level that spends everything is the largest one over the sources in order of
    limit to weight. The windows run over one row per source, not over documents.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    rows = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(most))
    every = Window.partitionBy()
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    return (
        rows.withColumn("reach", left / F.sum("weight").over(onwards))
        .withColumn("level", F.max("reach").over(every))
        .select("source", "source_size", "documents", F.least("limit", F.col("level") * F.col("weight")).alias("target"))
    )


def _round(rows: pd.DataFrame) -> pd.DataFrame:
    """Pivotal rounding within one group; at most one row keeps a fraction.

    The row that is still open meets the next one. Either may rise, by the most that both
    allow, with the chance that leaves their expected shares as they were. A source's
    ``last`` group also draws what becomes of the row that is left.
    """
    rows = rows.sort_values(["size", "doc_id"], ascending=[False, True], kind="stable", ignore_index=True)
    waiting = ((rows["words"] > 0) & (rows["words"] < rows["size"])).to_numpy()
    size, words = (rows.loc[waiting, c].to_numpy(float).tolist() for c in ("size", "words"))
    seed = xxhash.xxh64_intdigest(rows["doc_id"].to_numpy().tobytes())
    draws = np.random.default_rng(seed).random(len(words) + 1).tolist()
    at = 0
    for i in range(1, len(words)):
        up, down = min(size[at] - words[at], words[i]), min(words[at], size[i] - words[i])
        moved = up if draws[i] * (up + down) < down else -down
        words[at] += moved
        words[i] -= moved
        for k in (at, i):
            words[k] = 0.0 if words[k] < NEAR else size[k] if words[k] > size[k] - NEAR else words[k]
        at = at if 0 < words[at] < size[at] else i
    if words and rows["last"].iloc[0] and 0 < words[at] < size[at]:
        words[at] = size[at] * (draws[0] * size[at] < words[at])
    rows.loc[waiting, "words"] = words
    return rows


def mix(documents: DataFrame, weights: Sequence[float] = (1, 2, 3), most: float = 3.0, group_rows: int = 4096) -> DataFrame:
    """Copies of each document in the mix: (doc_id, size, source_size, target, copies).

    ``documents`` has doc_id, text and source. Sizes count words; a null text has none. Rows
    that repeat a doc_id are decided one by one. An empty table gives an empty mix.
    """
    sized = stored(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    sources = stored(source_targets(sources, weights, most).withColumn("number", F.monotonically_increasing_id()), "targets")
    wanted = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    whole = F.floor(F.col("wanted") + 1e-12)
    groups = F.ceil(F.col("documents") / group_rows)
    state = (
        sized.withColumnRenamed("source", "of")
        .join(sources, F.col("of").eqNullSafe(F.col("source")))
        .withColumn("wanted", wanted)
        .select(
            *("doc_id", "size", "source_size", "target", "number"),
            whole.alias("whole"),
            (F.greatest(F.col("wanted") - whole, F.lit(0.0)) * F.col("size")).alias("words"),
            F.pmod(F.xxhash64("doc_id"), groups).alias("group"),
            groups.alias("groups"),
        )
    )
    settled = []
    left = sources.agg(F.max(groups)).first()[0] or 1
    while True:
        state = state.withColumn("last", F.col("groups") == 1)
        state = stored(state.groupBy("number", "group").applyInPandas(_round, state.schema), "rounded")
        undecided = (F.col("words") > 0) & (F.col("words") < F.col("size"))
        settled.append(state.where(~undecided))
        if left <= 1:
            break
        left = -(-left // group_rows)
        state = state.where(undecided).withColumns(
            {"group": F.floor(F.col("group") / group_rows), "groups": F.ceil(F.col("groups") / group_rows)}
        )
    return reduce(DataFrame.unionByName, settled).select(
        "doc_id", "size", "source_size", "target", (F.col("whole") + (F.col("words") > 0).cast("long")).alias("copies")
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix takes of every document, in words."""
    return mix(table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
