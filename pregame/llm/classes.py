"""Classes of linked items: the smallest item reachable from each, without leaving Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pregame.session import stored


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, smallest) for every node of ``links`` (a, b: long) that is not itself the smallest.

    Alternates two steps until nothing changes: every node hands its larger neighbours,
    then its smaller ones, to the smallest item it knows. Both keep classes connected and
    shrink long chains by a constant factor, so the number of steps grows with the
    logarithm of the longest chain. Minima are aggregated before they are shuffled, so a
    node with very many neighbours does not gather them in one task.
    """
    known = stored(_directed(links), "links")
    before = None
    while (now := _summary(known)) != before:
        before = now
        known = stored(_to_smallest(_to_smallest(known, larger=True), larger=False), "links")
    return known.select(F.col("a").alias("node"), F.col("b").alias("smallest"))


def _directed(links: DataFrame) -> DataFrame:
    """Each link once, from the larger to the smaller item."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _summary(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.col("b").cast("decimal(38,0)"))).first())


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else links
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("smallest"))
    moved = both.join(smallest, "a")
    if larger:
        return _directed(moved.where("b > a").select(F.col("b").alias("a"), F.col("smallest").alias("b")))
    handed = moved.select(F.col("b").alias("a"), F.col("smallest").alias("b"))
    return _directed(handed.unionByName(smallest.select("a", F.col("smallest").alias("b"))))
