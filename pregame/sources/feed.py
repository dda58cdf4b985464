"""Readers for the landed feed files and for stored tables.

Every reader is a lazy Parquet scan, so filters and column selections written later
reach the scan (``PushedFilters`` / ``ReadSchema`` in the plan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SNAPSHOT = "schedule_snapshot"
UPDATES = "schedule_updates"
TEAM_DIRECTORY = "team_directory"


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` landed as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one landed Parquet table."""
    return spark.read.parquet(table_path(folder, name))


def read_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The bulk snapshot of the schedule feed: one row per feed game (plus exact copies)."""
    return read_table(spark, folder, SNAPSHOT)


def read_updates(spark: SparkSession, folder: str) -> DataFrame:
    """The change feed: full images of a feed game after each change."""
    return read_table(spark, folder, UPDATES)


def read_team_directory(spark: SparkSession, folder: str) -> DataFrame:
    """The per-season team directory, under the feed's own column names."""
    return read_table(spark, folder, TEAM_DIRECTORY)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored table (a Parquet file or folder, partitioned or not)."""
    return spark.read.parquet(path)
