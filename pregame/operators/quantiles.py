"""Per-column medians over a wide DataFrame, exact or approximate.

The exact median never gathers a column into one task, and reads the data twice. Pass one
counts each column's non-null values and brackets the median between two values that stand
just below and above the middle of a summary. Pass two counts the distinct values inside the
bracket, a small fraction of the column; all values below it collapse into one count. A window
over those few values finds the exact middle. If a bracket ever misses it, the column is read
again without one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

#: How many summaries a task joins at once.
JOINED = 100


def long_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(feature, value) for every non-null value of the given columns, as doubles."""
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns])
    return df.select(F.inline(pairs)).where(F.col("value").isNotNull())


def approx_medians(df: DataFrame, columns: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """(feature, non_null, median): exact counts and a median whose rank is within
    ``n / accuracy`` of the middle. Columns without values are absent."""
    return (
        long_values(df, columns)
        .groupBy("feature")
        .agg(
            F.count(F.lit(1)).alias("non_null"),
            F.percentile_approx("value", 0.5, accuracy).alias("median"),
        )
    )


def _doubles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(columns)])


def _numbers(column: pa.Array) -> np.ndarray:
    return column.drop_null().to_numpy(zero_copy_only=False)


def _thinned(values: np.ndarray, ends: np.ndarray, points: int) -> tuple[np.ndarray, np.ndarray]:
    """So many of the rising ``values``, whose running weights are ``ends``; each stands for an equal share."""
    share = ends[-1] / points
    places = np.searchsorted(ends, (np.arange(points) + 0.5) * share)
    return values[np.minimum(places, len(values) - 1)], np.full(points, share)


def _ranked(parts: Sequence[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The values of all (values, weights) in ``parts`` in rising order, and their running weights."""
    values, weights = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.argsort(values, kind="stable")
    return values[order], np.cumsum(weights[order])


def _brackets(df: DataFrame, columns: Sequence[str], accuracy: int) -> dict[str, tuple[int, float, float]]:
    """Non-null count of each column that has values, and two values around its middle.

    Every batch is summed up by ``accuracy`` of its values, and so are a task's batches together.
    """

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list] = [[] for _ in columns]
        counts = [0] * len(columns)
        for batch in batches:
            for i, parts in enumerate(held):
                if len(values := np.sort(_numbers(batch.column(i)))):
                    counts[i] += len(values)
                    parts.append(_thinned(values, np.arange(1, len(values) + 1), accuracy))
                if len(parts) == JOINED:
                    held[i] = [_thinned(*_ranked(parts), accuracy)]
        rows = [(i, counts[i], *_thinned(*_ranked(parts), accuracy)) for i, parts in enumerate(held) if parts]
        place, n, points = [r[0] for r in rows], [r[1] for r in rows], [r[2].tobytes() for r in rows]
        yield pa.RecordBatch.from_pydict({"place": pa.array(place, pa.int32()), "n": pa.array(n, pa.int64()), "points": pa.array(points, pa.binary())})

    parts: dict[int, list] = {}
    for r in _doubles(df, columns).mapInArrow(summaries, "place int, n long, points binary").collect():
        parts.setdefault(r["place"], []).append((r["n"], np.frombuffer(r["points"])))
    found = {}
    for i, own in sorted(parts.items()):
        values, ends = _ranked([(points, np.full(accuracy, n / accuracy)) for n, points in own])
        low, high = np.searchsorted(ends, [ends[-1] * (0.5 - 2 / accuracy), ends[-1] * (0.5 + 2 / accuracy)])
        found[columns[i]] = sum(n for n, _ in own), float(values[low]), float(values[high])
    return found


def _middle(df: DataFrame, brackets: dict[str, tuple[int, float, float]]) -> list[Row]:
    """(feature, non_null, v1, v2): the two middle values of each column, given its non-null
    count and a bracket; a value is null where the bracket does not hold it."""
    columns = list(brackets)

    def inside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for i, (_, low, high) in enumerate(brackets.values()):
                values = _numbers(batch.column(i))
                below = values < low
                kept, copies = np.unique(values[~below & ~(values > high)], return_counts=True)
                found.append((np.full(len(kept) + 1, i), np.append(kept, -np.inf), np.append(copies, below.sum())))
            place, value, copies = (np.concatenate(x) for x in zip(*found, strict=True))
            yield pa.RecordBatch.from_pydict({"place": place, "value": value, "copies": copies})

    kept = _doubles(df, columns).mapInArrow(inside, "place long, value double, copies long").where("copies > 0")
    feature = F.element_at(F.array(*map(F.lit, columns)), (F.col("place") + 1).cast("int")).alias("feature")
    counts = kept.groupBy(feature, "value").agg(F.sum("copies").alias("copies"))
    total = F.create_map(*[F.lit(x) for c, (n, _, _) in brackets.items() for x in (c, n)])
    up_to_here = Window.partitionBy("feature").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = counts.withColumn("end", F.sum("copies").over(up_to_here)).withColumn("n", total[F.col("feature")])

    def holding(rank: Column) -> Column:
        """The value whose run of copies covers the 0-based ``rank``."""
        covers = (F.col("end") - F.col("copies") <= rank) & (rank < F.col("end"))
        return F.max(F.when(covers, F.col("value")))

    middle = (F.floor((F.col("n") - 1) / 2), F.floor(F.col("n") / 2))
    found = placed.groupBy("feature").agg(F.first("n").alias("non_null"), *[holding(k).alias(f"v{i}") for i, k in enumerate(middle, 1)])
    return found.collect()


def exact_medians(df: DataFrame, columns: Sequence[str], accuracy: int = 400) -> DataFrame:
    """(feature, non_null, median) with the exact median; an even count averages the two
    middle values (1, 2, 3, 4 give 2.5). Columns without values are absent.

    The result has one row per column, so it is made from rows that the passes return.
    """
    brackets = _brackets(df, columns, accuracy)
    found = _middle(df, brackets) if brackets else []
    missed = {r["feature"] for r in found if r["v1"] in (None, float("-inf")) or r["v2"] is None}
    if missed:
        found = [r for r in found if r["feature"] not in missed]
        found += _middle(df, {c: (brackets[c][0], float("-inf"), float("nan")) for c in missed})
    rows = [(r["feature"], r["non_null"], (r["v1"] + r["v2"]) / 2.0) for r in found]
    return df.sparkSession.createDataFrame(rows, "feature string, non_null bigint, median double")
