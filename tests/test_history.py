"""Point-in-time history: the hand-worked team and the leakage properties."""

from __future__ import annotations

import pytest
from fixtures import HAND_ROWS, empty_updates, hand_feed
from pyspark.sql import functions as F

from pregame.plans import tables as T


def _team_games(spark, rows=HAND_ROWS):
    games = T.build_games_from_feeds(hand_feed(spark, rows), empty_updates(spark))
    return games, T.build_team_games_of(games)


def test_games_keep_only_qualifying_rows(spark):
    games, _ = _team_games(spark)
    ids = sorted(r[0] for r in games.select("game_id").collect())
    assert ids == sorted(
        ["2021_W01_B_at_A", "2021_W02_A_at_C", "2021_W03_C_at_A", "2021_W04_A_at_B", "2022_W01_B_at_A"]
    )
    tie = games.where(F.col("game_id") == "2021_W02_A_at_C").first()
    assert tie["home_win"] == 0 and tie["winner_team"] == "A"
    missing = games.where(F.col("game_id") == "2021_W03_C_at_A").first()
    assert missing["market_home_implied_prob"] is None and missing["market_implied_prob_diff"] is None


def test_team_a_history_matches_hand_worked_values(spark):
    _, tg = _team_games(spark)
    rows = tg.where(F.col("team_id") == "A").orderBy("season", "gameday").collect()
    expected = [
        ("2021_W01_B_at_A", 0, 0, 0, 0, 0, 0.5, 0.0, 0.5, 7),
        ("2021_W02_A_at_C", 1, 1, 0, 24, 17, 1.0, 24.0, 1.0, 7),
        ("2021_W03_C_at_A", 2, 1, 1, 44, 37, 0.5, 22.0, 0.5, 4),
        ("2021_W04_A_at_B", 3, 1, 2, 54, 64, 1 / 3, 18.0, 1 / 3, 10),
        ("2022_W01_B_at_A", 4, 2, 2, 84, 77, 0.5, 20.0, 1 / 3, 343),
    ]
    for row, exp in zip(rows, expected):
        got = (
            row["game_id"],
            row["games_played_before"],
            row["cum_wins_before"],
            row["cum_losses_before"],
            row["cum_points_for_before"],
            row["cum_points_against_before"],
            row["pregame_win_pct"],
            row["pregame_last3_points_for_pg"],
            row["pregame_last3_win_pct"],
            row["days_rest_calc"],
        )
        assert got[:6] == exp[:6]
        assert got[6:9] == pytest.approx(exp[6:9])
        assert got[9] == exp[9]


def test_first_rows_never_inherit_another_teams_totals(spark):
    _, tg = _team_games(spark)
    first_b = tg.where(F.col("team_id") == "B").orderBy("season", "gameday").first()
    assert (first_b["cum_wins_before"], first_b["cum_losses_before"], first_b["cum_points_for_before"]) == (0, 0, 0)


def test_changing_a_score_changes_no_earlier_or_same_game_feature(spark):
    _, before = _team_games(spark)
    rows = list(HAND_ROWS)
    season, gt, week, day, home, away, hs, as_, ho, ao, spread = rows[2]
    rows[2] = (season, gt, week, day, home, away, 45, 0, ho, ao, spread)
    _, after = _team_games(spark, rows)
    cols = [c for c in T.TEAM_GAMES_COLUMNS if c not in ("points_for", "points_against", "win")]
    early = F.col("gameday") <= "2021-09-23"
    a = sorted(before.where(early).select(cols).collect())
    b = sorted(after.where(early).select(cols).collect())
    assert a == b
    later_a = before.where(~early & (F.col("team_id") == "A")).select(cols).collect()
    later_b = after.where(~early & (F.col("team_id") == "A")).select(cols).collect()
    assert later_a != later_b


def test_row_order_and_partitioning_do_not_matter(spark):
    feed = hand_feed(spark)
    games = T.build_games_from_feeds(feed, empty_updates(spark))
    shuffled = T.build_games_from_feeds(feed.repartition(5).orderBy(F.rand(7)), empty_updates(spark))
    a = sorted(T.build_team_games_of(games).collect())
    b = sorted(T.build_team_games_of(shuffled).collect())
    assert a == b


def test_matchups_keep_one_row_per_game(spark):
    games, tg = _team_games(spark)
    m = T.build_matchups_of(games, tg)
    assert m.count() == games.count() and tg.count() == 2 * games.count()
    assert len(m.columns) == 56 and len(games.columns) == 25 and len(tg.columns) == 24
    row = m.where(F.col("game_id") == "2021_W04_A_at_B").first()
    assert row["home_team"] == "B" and row["away_games_played_before"] == 3
    assert row["calc_rest_diff"] == row["home_days_rest_calc"] - row["away_days_rest_calc"]
