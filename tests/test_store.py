"""Stored tables: shapes, laws, replacement and the required-column guard."""

from __future__ import annotations

import pytest

from pregame.operators.columns import MissingColumnsError
from pregame.plans import tables as T
from pregame.session import stored


def test_missing_columns_named_before_writing(spark, sf0001):
    snap = spark.read.parquet(f"{sf0001}/schedule_snapshot.parquet").drop("week", "home_score")
    with pytest.raises(MissingColumnsError) as err:
        T.validate_feeds({"schedule_snapshot": snap, "schedule_updates": snap.drop("season"), "team_directory": snap})
    assert err.value.missing == {
        "schedule_snapshot": ["week", "home_score"],
        "schedule_updates": ["season", "week", "home_score"],
        "team_directory": ["team_id"],
    }


def test_team_key_synonyms(spark):
    df = spark.createDataFrame([("X", "Full ", 2020), ("X", "Other", 2021)], "team string, team_full_name string, season int")
    teams = T.build_teams_of(df).collect()
    assert teams[0]["team_id"] == "X" and teams[0]["team_name"] == "Full "
    with pytest.raises(MissingColumnsError):
        T.build_teams_of(spark.createDataFrame([("a",)], "name string"))
