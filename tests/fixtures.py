"""A hand-worked schedule (made up for the tests) in the feed's own layout."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

FEED_SCHEMA = (
    "feed_game_id string, league string, season int, game_type string, week string, gameday string, "
    "gametime string, away_team string, home_team string, away_score int, home_score int, away_rest int, "
    "home_rest int, away_moneyline int, home_moneyline int, spread_line double, total_line double, "
    "div_game int, roof string, surface string, temp int, wind int, stadium string, notes string, "
    "updated_at timestamp"
)

# season, type, week, gameday, home, away, home score, away score, home odds, away odds, spread
HAND_ROWS = [
    (2021, "REG", "1", "2021-09-12", "A", "B", 24, 17, -150, 130, 3.0),  # cold start
    (2021, "REG", "2", "2021-09-19", "C", "A", 20, 20, 100, -120, -1.0),  # tie
    (2021, "REG", "3", "2021-09-23", "A", "C", 10, 27, 0, None, None),  # missing market
    (2021, "REG", "4", "2021-10-03", "B", "A", 13, 30, 350, -450, -7.0),  # band edge
    (2022, "REG", "1", "2022-09-11", "A", "B", 21, 14, -110, -110, 0.0),  # new season
    (2021, "POST", "19", "2022-01-16", "A", "C", 7, 3, None, None, None),  # dropped: type
    (2022, "REG", "2", "2022-09-18", "B", "C", None, None, None, None, None),  # dropped: unplayed
    (2022, "REG", "x", "2022-09-25", "C", "B", 9, 6, None, None, None),  # dropped: week
    (2009, "REG", "1", "2009-09-13", "A", "B", 3, 0, None, None, None),  # dropped: season
]


def hand_feed(spark: SparkSession, rows=HAND_ROWS) -> DataFrame:
    stamp = dt.datetime(2024, 1, 1)
    out = []
    for i, (season, gt, week, day, home, away, hs, as_, ho, ao, spread) in enumerate(rows):
        out.append(
            (
                f"g{i}",
                "L1",
                season,
                gt,
                week,
                day,
                "13:00",
                away,
                home,
                as_,
                hs,
                7,
                7,
                ao,
                ho,
                spread,
                44.0,
                0,
                "outdoors",
                "grass",
                60,
                5,
                "Field",
                None,
                stamp,
            )
        )
    return spark.createDataFrame(out, FEED_SCHEMA)


def empty_updates(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "change_id bigint, change_kind string, " + FEED_SCHEMA)
