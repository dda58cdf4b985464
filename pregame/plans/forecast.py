"""Forecasts of games that are still to be played, by a stored model."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pregame.operators.classification import threshold_predict
from pregame.operators.history import HISTORY_COLUMNS, history_window, point_in_time_history, unpivot_sides
from pregame.plans import tables as T
from pregame.plans.feed_state import current_feed_rows
from pregame.plans.modelling import MIN_MODEL_WEEK, fitted, model_frame_of, train_label_rate_of
from pregame.session import fresh_folder, stored
from pregame.sources import SNAPSHOT, UPDATES, read_snapshot, read_team_directory, read_updates, replace_table

#: The season whose open games are forecast; the games table ends before it.
COMING_SEASON = 2025
#: How often a season is played out to count titles: chances are then within about 0.01.
SEASON_DRAWS = 10_000
HISTORY_ORDER = ("season", "gameday", "week", "game_id", "is_home")


def upcoming_matchups(games: DataFrame, upcoming: DataFrame) -> DataFrame:
    """Matchups of ``upcoming`` games of a later season than all ``games``.

    A side's form before its first open game holds for all of them, since no result comes in
    between; only its days of rest count from the open game before.
    """
    rows = point_in_time_history(unpivot_sides(games.select(*T.GAMES_CORE).unionByName(upcoming.select(*T.GAMES_CORE))))
    first = history_window(["team_id"], HISTORY_ORDER).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    form = [c for c in HISTORY_COLUMNS if c != "days_rest_calc"]
    opened = F.when(F.col("points_for").isNull() | F.col("points_against").isNull(), F.struct(*form))
    entering = rows.withColumn("entering", F.first(opened, ignorenulls=True).over(first))
    sides = entering.withColumns({c: F.col("entering")[c] for c in form})
    return T.build_matchups_of(upcoming, sides.where(opened.isNotNull()))


def forecast_of(model: PipelineModel, matchups: DataFrame) -> DataFrame:
    """Home-win probability and prediction of every matchup from the first modelled week on."""
    scored = model.transform(matchups.where(F.col("week") >= MIN_MODEL_WEEK))
    return scored.select(
        *("game_id", "week", "gameday", "home_team", "away_team"),
        F.col("p_home").alias("home_win_prob"),
        threshold_predict("p_home").alias("prediction"),
    )


def coming_season(spark: SparkSession, folder: str, season: int = COMING_SEASON) -> tuple[DataFrame, DataFrame]:
    """The model frame of all completed games, and the matchups of the open games of ``season``."""
    snapshot, updates = read_snapshot(spark, folder), read_updates(spark, folder)
    T.validate_feeds({SNAPSHOT: snapshot, UPDATES: updates})
    current = current_feed_rows(snapshot, updates, T.GAME_SOURCE_COLUMNS)
    games = stored(T.build_games_of(current), "games")
    open_rows = T.qualifying_games(current, [season], completed=False)
    upcoming = stored(T.finish_games(T.resolve_game_keys(open_rows)), "upcoming")
    frame = stored(model_frame_of(T.build_matchups_of(games, T.build_team_games_of(games))), "model-frame")
    return frame, upcoming_matchups(games, upcoming)


def forecast_upcoming_games(spark: SparkSession, folder: str, season: int = COMING_SEASON) -> DataFrame:
    """Forecast every open game of ``season`` and store the result as table ``forecasts``.

    The logistic model is stored with its preprocessing and loaded again to score, as a
    later job would do that has only the stored model.
    """
    frame, matchups = coming_season(spark, folder, season)
    path = fresh_folder(spark, "logistic-model")
    fitted(frame, "logistic_regression").save(path)
    forecasts = forecast_of(PipelineModel.load(path), matchups)
    return replace_table(forecasts, "forecasts", fresh_folder(spark, "forecasts"))


def reason_of(feature: str) -> str:
    """The kind of reason that a feature belongs to."""
    if "last3_" in feature:
        return "recent_form"
    if any(part in feature for part in ("games_played", "cum_", "pregame_")):
        return "team_form"
    return "market" if feature.startswith("market_") or feature.endswith(("_line", "_moneyline")) else "schedule"


def forecast_reasons_of(model: PipelineModel, matchups: DataFrame) -> DataFrame:
    """How much each kind of reason adds to the log-odds of a home win, game by game.

    A feature adds its weight times its filled and standardised value; ``base`` is what an
    average game has.
    """
    prep, line, _ = model.stages
    scored = model.transform(matchups.where(F.col("week") >= MIN_MODEL_WEEK))
    sums = {reason: F.lit(0.0) for reason in ("team_form", "recent_form", "market", "schedule")}
    for feature, weight in zip(prep.features, line.coefficients.tolist(), strict=True):
        sums[reason_of(feature)] += F.col(feature) * weight  # the model leaves the standardised values in place
    return scored.select(
        *("game_id", F.col("p_home").alias("home_win_prob"), F.lit(float(line.intercept)).alias("base")),
        *[total.alias(reason) for reason, total in sums.items()],
    )


def forecast_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Why each game of the coming season is forecast as it is."""
    frame, matchups = coming_season(spark, folder)
    return forecast_reasons_of(fitted(frame, "logistic_regression"), matchups)


def title_chances(sides: DataFrame, draws: int = SEASON_DRAWS) -> DataFrame:
    """Each team's chance to have the most wins of its division; n teams level on top get 1/n each.

    ``sides`` has one row per team and game: league, division, team_id, game_id, is_home and
    home_win_prob. Seasons are played out ``draws`` times. A game's results are drawn from its
    id alone, so both sides see the same ones wherever they are counted. A task holds one
    division's wins.
    """

    def play(games: pd.DataFrame) -> pd.DataFrame:
        wins = {team: np.zeros(draws, np.int32) for team in sorted(set(games["team_id"]))}
        for team, seed, is_home, p in zip(games["team_id"], games["seed"], games["is_home"], games["home_win_prob"], strict=True):
            wins[team] += (np.random.default_rng(seed % 2**64).random(draws) < p) == (is_home == 1)
        most = np.max(list(wins.values()), axis=0)
        level = sum((won == most).astype(int) for won in wins.values())
        return pd.DataFrame([(team, float(np.mean((won == most) / level))) for team, won in wins.items()], columns=["team_id", "title_chance"])

    seeded = sides.where(F.col("division").isNotNull()).withColumn("seed", F.xxhash64("game_id"))
    return seeded.groupBy("league", "division").applyInPandas(play, "team_id string, title_chance double")


def season_standings_of(games: DataFrame, directory: DataFrame) -> DataFrame:
    """Expected wins and title chance of every team in ``games`` (game_id, home_team, away_team, home_win_prob).

    ``directory`` lists team_id, league and division; teams without a division have no title to win.
    """
    pairs = F.array(*[F.struct(F.col(f"{side}_team").alias("team_id"), F.lit(side == "home").cast("int").alias("is_home")) for side in ("home", "away")])
    sides = stored(games.select("game_id", "home_win_prob", F.inline(pairs)).join(directory, "team_id", "left"), "sides")
    chance = F.when(F.col("is_home") == 1, F.col("home_win_prob")).otherwise(1 - F.col("home_win_prob"))
    records = sides.groupBy("team_id", "league", "division").agg(F.count("*").alias("games"), F.sum(chance).alias("expected_wins"))
    return records.join(title_chances(sides), "team_id", "left").select("team_id", "league", "division", "games", "expected_wins", "title_chance")


def forecast_season_standings(spark: SparkSession, folder: str, season: int = COMING_SEASON) -> DataFrame:
    """Each team's expected wins over its open games of ``season`` and its chance to win its division.

    The first weeks, which the model does not cover, take the home-win rate of the train seasons.
    """
    frame, matchups = coming_season(spark, folder, season)
    scored = fitted(frame, "logistic_regression").transform(matchups)
    usual = train_label_rate_of(frame).first()["home_win_rate"]
    chance = F.when(F.col("week") >= MIN_MODEL_WEEK, F.col("p_home")).otherwise(F.lit(usual))
    listed = read_team_directory(spark, folder).where(F.col("season") == season).groupBy(F.col("team_abbr").alias("team_id"))
    listed = listed.agg(F.min(F.struct("league", F.col("team_div").alias("division"))).alias("at")).select("team_id", "at.*")
    return season_standings_of(scored.select("game_id", "home_team", "away_team", chance.alias("home_win_prob")), listed)
