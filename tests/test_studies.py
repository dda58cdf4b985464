"""Forecasts of open games and the walk-forward test, on small schedules."""

from __future__ import annotations

from fixtures import HAND_ROWS, hand_feed

from pregame.plans import tables as T
from pregame.plans.forecast import forecast_upcoming_games, upcoming_matchups


def test_open_games_see_only_results_and_rest(spark):
    # Two open games made up for the test; team N has no history.
    open_rows = [
        (2025, "REG", "1", "2025-09-07", "A", "B", None, None, None, None, None),
        (2025, "REG", "2", "2025-09-17", "N", "A", None, None, None, None, None),
    ]
    feed = hand_feed(spark, HAND_ROWS + open_rows)
    games = T.build_games_of(feed)
    upcoming = T.finish_games(T.resolve_game_keys(T.qualifying_games(feed, [2025], completed=False)))
    first, second = upcoming_matchups(games, upcoming).orderBy("week").collect()
    # A played 24:17, 20:20, 10:27, 30:13 and 21:14.
    assert (first["home_games_played_before"], first["home_cum_wins_before"]) == (5, 3)
    assert (second["away_games_played_before"], second["away_cum_wins_before"]) == (5, 3)
    assert round(second["away_pregame_last3_point_diff_pg"] * 3, 9) == -17 + 17 + 7
    assert (second["away_days_rest_calc"], second["home_days_rest_calc"]) == (10, 7)
    assert (second["home_games_played_before"], second["home_pregame_win_pct"]) == (0, 0.5)


def test_forecasts_cover_open_games_and_replace_earlier_ones(spark, sf0001):
    for _ in range(2):
        found = forecast_upcoming_games(spark, sf0001)
    assert spark.table("forecasts").count() == found.select("game_id").distinct().count() > 0
    assert found.where("week < 3 OR home_win_prob IS NULL OR prediction <> int(home_win_prob >= 0.5)").count() == 0
