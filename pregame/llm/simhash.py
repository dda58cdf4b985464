"""Near-duplicate documents by SimHash fingerprints.

A fingerprint bit is set when more than half of a text's word shingles have it set in
their hash, so texts that share most shingles differ in few bits. All pairs within the
radius are found exactly:

* equal fingerprints are merged first, so copies cost nothing further;
* two fingerprints within ``radius`` bits agree on at least one of ``radius + 1`` bit
  bands, so only fingerprints that share a band meet;
* a band value that many fingerprints share is dealt out as pairs of tiles, each a task's
  worth of work, whatever its size;
* inside a task, tiles sorted by population count are compared by numpy exclusive-or and
  bit counts, and tile pairs whose population counts lie further apart than the radius
  are skipped.

A task returns only links to one member of each class it sees, never all pairs; classes
are then joined over the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pregame.llm.classes import smallest_reachable
from pregame.llm.common import table
from pregame.session import stored

SEED = 42
#: Shingles hashed, and fingerprints compared, at a time.
CHUNK = 1 << 15
TILE = 1024


def fingerprint(text: bytes | None, words: int = 4) -> int:
    """64-bit SimHash of a UTF-8 text over its lower-cased (A-Z) word shingles.

    A text with fewer words is one shingle; a null text or one without words gives 0.
    """
    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(words, len(tokens))
    first, last = starts[: len(tokens) - width + 1], ends[width - 1 :]
    votes = np.zeros(64, np.int64)
    for at in range(0, len(first), CHUNK):
        spans = zip(first[at : at + CHUNK].tolist(), last[at : at + CHUNK].tolist(), strict=True)
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(first), bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column, words: int = 4) -> Column:
    """The fingerprint as a signed long."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, words) for t in texts], np.uint64).view(np.int64), texts.index)

    return of(text.cast("binary"))


def classes(prints: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint the position of one member of its class, by tiled comparison."""
    order = np.argsort(np.bitwise_count(prints), kind="stable")
    prints = prints[order]
    counts = np.bitwise_count(prints).astype(int)
    root = np.arange(len(prints))
    for i in range(0, len(prints), TILE):
        for j in range(i, len(prints), TILE):
            if counts[j] - counts[min(i + TILE, len(prints)) - 1] > radius:
                break
            near = np.bitwise_count(prints[i : i + TILE, None] ^ prints[None, j : j + TILE]) <= radius
            a, b = np.nonzero(np.triu(near, 1) if i == j else near)
            _merge(root, a + i, b + j)
    out = np.empty(len(prints), np.int64)
    out[order] = order[root]
    return out


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked positions the same root; every root points at itself."""
    while len(a):
        x, y = root[a], root[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root[:] = root[root]


def _links(radius: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = [b for b in batches if b.num_rows]
        if not read:
            return
        rows = pa.Table.from_batches(read)
        bucket, prints, node = (rows.column(c).to_numpy() for c in ("bucket", "print", "node"))
        cuts = np.concatenate(([0], np.flatnonzero(np.diff(bucket)) + 1, [len(bucket)]))
        links = [np.empty((0, 2), np.int64)]
        for start, stop in zip(cuts[:-1], cuts[1:], strict=True):
            if stop - start > 1:
                own = node[start:stop]
                pairs = np.stack([own, own[classes(prints[start:stop].view(np.uint64), radius)]], 1)
                links.append(pairs[pairs[:, 0] != pairs[:, 1]])
        a, b = np.concatenate(links).T
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return of


def fingerprint_links(prints: DataFrame, radius: int = 4, tile_rows: int = 16384) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``radius`` bits of each other.

    ``prints`` has one row (print, node) per distinct fingerprint.
    """
    bands = radius + 1
    edges = [round(64 * i / bands) for i in range(bands + 1)]
    parts = [
        F.xxhash64(F.lit(i), F.shiftrightunsigned("print", edges[i]).bitwiseAND((1 << (edges[i + 1] - edges[i])) - 1))
        for i in range(bands)
    ]
    banded = prints.select("print", "node", F.explode(F.array(*parts)).alias("band"))
    crowded = (
        banded.groupBy("band")
        .count()
        .where(F.col("count") > tile_rows)
        .select("band", F.ceil(F.col("count") / tile_rows).cast("int").alias("tiles"))
    )
    tile = F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("tiles") - 1), lambda t: t != F.col("tile"))
    meets = F.when(F.col("tiles").isNull(), F.array(F.col("band"))).otherwise(
        F.transform(others, lambda t: F.xxhash64("band", F.least(t, F.col("tile")), F.greatest(t, F.col("tile"))))
    )
    return (
        banded.join(crowded, "band", "left")
        .withColumn("tile", tile)
        .select("print", "node", F.explode(meets).alias("bucket"))
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(_links(radius), "a long, b long")
    )


def near_duplicates(documents: DataFrame, words: int = 4, radius: int = 4) -> DataFrame:
    """(doc_id, print, component_id) of every row of ``documents`` (doc_id, text).

    ``component_id`` is the smallest doc_id reachable over links of at most ``radius``
    differing bits. Texts without words share fingerprint 0 and are linked like any
    other. Rows without a doc_id keep a null component and link nothing.
    """
    rows = stored(documents.select("doc_id", fingerprint_column(F.col("text"), words).alias("print")), "fingerprints")
    prints = rows.groupBy("print").agg(F.min("doc_id").alias("node")).where(F.col("node").isNotNull())
    prints = stored(prints, "distinct-fingerprints")
    found = smallest_reachable(fingerprint_links(prints, radius))
    label = prints.join(found, "node", "left").select("print", F.coalesce("smallest", "node").alias("component_id"))
    return rows.join(label, "print", "left").select(
        "doc_id", "print", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")
    )


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint in hexadecimal and near-duplicate class of every document."""
    found = near_duplicates(table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
