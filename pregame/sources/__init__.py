"""Readers for the landed feeds and writers for stored tables."""

from pregame.sources.feed import (
    SNAPSHOT,
    TEAM_DIRECTORY,
    UPDATES,
    read_parquet,
    read_snapshot,
    read_table,
    read_team_directory,
    read_updates,
    table_path,
)

__all__ = [
    "SNAPSHOT",
    "TEAM_DIRECTORY",
    "UPDATES",
    "read_parquet",
    "read_snapshot",
    "read_table",
    "read_team_directory",
    "read_updates",
    "table_path",
]
