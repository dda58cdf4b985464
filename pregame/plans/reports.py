"""Grouped summaries over games, matchups and team_games.

Each is one partial + final hash aggregation: rows are combined map-side, so a league,
season or band holding a large share of all games costs no more than any other. Ordering
is for presentation only and runs over the small aggregated result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pregame.functions import recent_form_band, rest_band, spread_band, tenth_bin
from pregame.operators.columns import require_columns
from pregame.plans import tables as T
from pregame.plans.tables import GAMES_SQL, MATCHUPS_SQL, TEAM_GAMES_SQL
from pregame.plans.feed_state import current_feed_rows
from pregame.sources import read_snapshot, read_updates


def _rate(c: str) -> F.Column:
    return F.avg(F.col(c).cast("double"))


# ---------------------------------------------------------------- summaries of games


def season_summary_of(games: DataFrame) -> DataFrame:
    """Games, home-win rate and mean scores per season, ascending season."""
    return (
        games.groupBy("season")
        .agg(
            F.count(F.lit(1)).alias("games_n"),
            _rate("home_win").alias("home_win_rate"),
            _rate("home_score").alias("avg_home_score"),
            _rate("away_score").alias("avg_away_score"),
        )
        .orderBy(F.asc_nulls_last("season"))
    )


def season_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per season: number of games, home-win rate and average home and away scores."""
    return season_summary_of(T.build_games(spark, folder))


def league_season_summary_of(games_with_source: DataFrame) -> DataFrame:
    """The season summary split by the league of each game's current feed row."""
    return (
        games_with_source.groupBy("league", "season")
        .agg(
            F.count(F.lit(1)).alias("games_n"),
            _rate("home_win").alias("home_win_rate"),
            _rate("home_score").alias("avg_home_score"),
            _rate("away_score").alias("avg_away_score"),
        )
        .orderBy("league", "season")
    )


def league_season_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Season summary per league, to compare home advantage and scoring across leagues."""
    current = current_feed_rows(read_snapshot(spark, folder), read_updates(spark, folder), [*T.GAME_SOURCE_COLUMNS, "league"])
    return league_season_summary_of(T.build_games_with_source(current))


# ---------------------------------------------------------------- bands over matchups


def spread_band_of(matchups: DataFrame) -> DataFrame:
    require_columns(matchups, ["spread_line"], "matchups")
    return matchups.select("game_id", spread_band("spread_line").alias("spread_bucket"))


def spread_band_query(spark: SparkSession, folder: str) -> DataFrame:
    """Each game's pregame point-spread band."""
    return spread_band_of(T.build_games(spark, folder))


def recent_form_band_of(matchups: DataFrame) -> DataFrame:
    return matchups.select("game_id", recent_form_band("last3_point_diff_pg_diff").alias("recent_form_group"))


def recent_form_band_query(spark: SparkSession, folder: str) -> DataFrame:
    """Each game's band by the sign of the home-minus-away last-three point differential."""
    return recent_form_band_of(T.build_matchups(spark, folder))


def _band_summary(df: DataFrame, band: F.Column, name: str) -> DataFrame:
    return (
        df.select(band.alias(name), "target_home_win")
        .groupBy(name)
        .agg(F.count(F.lit(1)).alias("games_n"), _rate("target_home_win").alias("home_win_rate"))
        .orderBy(F.desc("games_n"), F.asc_nulls_last(name))
    )


def spread_bucket_summary_of(matchups: DataFrame) -> DataFrame:
    """Games and home-win rate per spread band, largest first; empty bands absent."""
    require_columns(matchups, ["spread_line"], "matchups")
    return _band_summary(matchups, spread_band("spread_line"), "spread_bucket")


def spread_bucket_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Games and home-win rate per pregame point-spread band."""
    games = T.build_games(spark, folder)
    return spread_bucket_summary_of(games.withColumn("target_home_win", F.col("home_win")))


def recent_form_summary_of(matchups: DataFrame) -> DataFrame:
    """Games and home-win rate by recent-form band; a NULL band is its own row."""
    return _band_summary(matchups, recent_form_band("last3_point_diff_pg_diff"), "recent_form_group")


def recent_form_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Games and home-win rate by whether the home side's recent form was worse, equal or better."""
    return recent_form_summary_of(T.build_matchups(spark, folder))


def rest_advantage_summary_of(matchups: DataFrame) -> DataFrame:
    return _band_summary(matchups, rest_band("calc_rest_diff"), "rest_group")


def rest_advantage_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Games and home-win rate by whether the home side had more, equal or less rest."""
    return rest_advantage_summary_of(T.build_matchups(spark, folder))


def season_rest_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Games and home-win rate per season by the feed's own rest difference, beside the
    same by the computed one. A missing difference is a group of its own."""
    measures = [("sched", "sched_rest_diff"), ("calc", "calc_rest_diff")]
    groups = F.array(*[F.struct(F.lit(name).alias("measure"), rest_band(c).alias("rest_group")) for name, c in measures])
    rows = T.build_matchups(spark, folder).select("season", F.col("target_home_win").cast("double").alias("won"), F.inline(groups))
    figures = []
    for name, _ in measures:
        own = F.col("measure") == name
        figures += [F.count_if(own).alias(f"{name}_games_n"), F.avg(F.when(own, F.col("won"))).alias(f"{name}_home_win_rate")]
    return rows.groupBy("season", "rest_group").agg(*figures)


def spread_band_by_season_of(matchups: DataFrame) -> DataFrame:
    require_columns(matchups, ["spread_line"], "matchups")
    return (
        matchups.select("season", spread_band("spread_line").alias("spread_bucket"), "target_home_win")
        .groupBy("season", "spread_bucket")
        .agg(F.count(F.lit(1)).alias("games_n"), _rate("target_home_win").alias("home_win_rate"))
        .orderBy("season", "spread_bucket")
    )


def spread_band_by_season(spark: SparkSession, folder: str) -> DataFrame:
    """Games and home-win rate per season and spread band."""
    games = T.build_games(spark, folder)
    return spread_band_by_season_of(games.withColumn("target_home_win", F.col("home_win")))


def market_calibration_of(matchups: DataFrame) -> DataFrame:
    """Actual home-win rate per tenth of moneyline-implied home-win probability."""
    p = F.col("market_home_implied_prob")
    return (
        matchups.select(tenth_bin(p).alias("prob_bin"), p, "target_home_win")
        .groupBy("prob_bin")
        .agg(
            F.count(F.lit(1)).alias("games_n"),
            F.avg(p).alias("mean_implied_prob"),
            _rate("target_home_win").alias("home_win_rate"),
        )
        .orderBy(F.asc_nulls_last("prob_bin"))
    )


def market_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Calibration of the moneyline-implied home-win probability by tenth."""
    games = T.build_games(spark, folder)
    return market_calibration_of(games.withColumn("target_home_win", F.col("home_win")))


# ---------------------------------------------------------------- team standings and form


def team_season_records_of(team_games: DataFrame) -> DataFrame:
    """Standings per team and season; a tie counts as a loss and also as a tie."""
    return (
        team_games.groupBy("team_id", "season")
        .agg(
            F.count(F.lit(1)).alias("games"),
            F.sum("win").cast("bigint").alias("wins"),
            F.count_if(F.col("points_for") == F.col("points_against")).alias("ties"),
            F.sum("points_for").cast("bigint").alias("points_for"),
            F.sum("points_against").cast("bigint").alias("points_against"),
        )
        .select(
            "team_id",
            "season",
            "games",
            "wins",
            (F.col("games") - F.col("wins")).alias("losses"),
            "ties",
            "points_for",
            "points_against",
            (F.col("wins") / F.col("games")).alias("win_pct"),
        )
        .orderBy("team_id", "season")
    )


def team_season_records(spark: SparkSession, folder: str) -> DataFrame:
    """Each team's games, wins, losses, ties and points per season."""
    return team_season_records_of(T.unpivot_rows(T.build_games(spark, folder)))


def team_latest_form_of(team_rows: DataFrame, recent: int = 3) -> DataFrame:
    """Each team's form after its latest game: totals over all rows and means over the
    last ``recent`` rows.

    The totals and the latest game are one map-side combined group-by (``max_by`` on
    the history ordering); only the ``recent``-row tail uses a per-team window.
    """
    order = F.struct("season", "gameday", "week", "game_id", "is_home")
    ranked = team_rows.select(
        "team_id",
        "game_id",
        "gameday",
        "win",
        "points_for",
        "points_against",
        order.alias("pos"),
    )
    totals = ranked.groupBy("team_id").agg(
        F.count(F.lit(1)).alias("games_played"),
        F.sum("win").cast("bigint").alias("wins"),
        F.avg(F.col("points_for").cast("double")).alias("points_for_pg"),
        F.avg(F.col("points_against").cast("double")).alias("points_against_pg"),
        F.max_by(F.struct("game_id", "gameday"), "pos").alias("last"),
    )
    tail = _latest_rows(ranked, recent)
    return (
        totals.join(tail, "team_id")
        .select(
            "team_id",
            F.col("last.game_id").alias("last_game_id"),
            F.col("last.gameday").alias("last_gameday"),
            "games_played",
            "wins",
            (F.col("games_played") - F.col("wins")).alias("losses"),
            (F.col("wins") / F.col("games_played")).alias("win_pct"),
            "points_for_pg",
            "points_against_pg",
            "last3_win_pct",
            "last3_point_diff_pg",
        )
        .orderBy("team_id")
    )


def _latest_rows(ranked: DataFrame, recent: int) -> DataFrame:
    """Mean win and point margin over each team's ``recent`` latest rows."""
    w = Window.partitionBy("team_id").orderBy(F.desc("pos"))
    latest = ranked.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= recent)
    return latest.groupBy("team_id").agg(
        F.avg(F.col("win").cast("double")).alias("last3_win_pct"),
        (F.avg(F.col("points_for").cast("double")) - F.avg(F.col("points_against").cast("double"))).alias(
            "last3_point_diff_pg"
        ),
    )


def team_latest_form(spark: SparkSession, folder: str) -> DataFrame:
    """Each team's form entering its next game, after its most recent completed one."""
    return team_latest_form_of(T.unpivot_rows(T.build_games(spark, folder)))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_SPREAD_BAND_SQL = """CASE
    WHEN spread_line IS NULL OR isnan(spread_line) THEN 'missing_spread'
    WHEN spread_line >= 7 THEN 'home_favored_7_plus'
    WHEN spread_line >= 3 THEN 'home_favored_3_to_6_5'
    WHEN spread_line > 0 THEN 'home_favored_under_3'
    WHEN spread_line = 0 THEN 'pickem'
    WHEN spread_line > -3 THEN 'away_favored_under_3'
    WHEN spread_line > -7 THEN 'away_favored_3_to_6_5'
    ELSE 'away_favored_7_plus' END"""


def _sign_sql(col: str, negative: str, zero: str, positive: str) -> str:
    return f"CASE WHEN {col} < 0 THEN '{negative}' WHEN {col} = 0 THEN '{zero}' WHEN {col} > 0 THEN '{positive}' END"


_RECENT_FORM_SQL = _sign_sql(
    "last3_point_diff_pg_diff", "home_recent_form_worse", "recent_form_equal", "home_recent_form_better"
)
_REST_SQL = _sign_sql("calc_rest_diff", "home_less_rest", "equal_rest", "home_more_rest")

SEASON_SUMMARY_SQL = f"""WITH {GAMES_SQL}
SELECT season, count(*) AS games_n, avg(CAST(home_win AS DOUBLE)) AS home_win_rate,
       avg(CAST(home_score AS DOUBLE)) AS avg_home_score, avg(CAST(away_score AS DOUBLE)) AS avg_away_score
FROM games GROUP BY season ORDER BY season"""

LEAGUE_SEASON_SUMMARY_SQL = f"""WITH {GAMES_SQL}
SELECT league, season, count(*) AS games_n, avg(CAST(home_win AS DOUBLE)) AS home_win_rate,
       avg(CAST(home_score AS DOUBLE)) AS avg_home_score, avg(CAST(away_score AS DOUBLE)) AS avg_away_score
FROM games_all GROUP BY league, season ORDER BY league, season"""

SPREAD_BAND_SQL = f"""WITH {MATCHUPS_SQL}
SELECT game_id, {_SPREAD_BAND_SQL} AS spread_bucket FROM matchups"""

RECENT_FORM_BAND_SQL = f"""WITH {MATCHUPS_SQL}
SELECT game_id, {_RECENT_FORM_SQL} AS recent_form_group FROM matchups"""


def _band_summary_sql(band: str, name: str) -> str:
    return f"""WITH {MATCHUPS_SQL}
SELECT {band} AS {name}, count(*) AS games_n, avg(CAST(target_home_win AS DOUBLE)) AS home_win_rate
FROM matchups GROUP BY 1 ORDER BY games_n DESC, 1"""


SPREAD_BUCKET_SUMMARY_SQL = _band_summary_sql(_SPREAD_BAND_SQL, "spread_bucket")
RECENT_FORM_SUMMARY_SQL = _band_summary_sql(_RECENT_FORM_SQL, "recent_form_group")
REST_ADVANTAGE_SUMMARY_SQL = _band_summary_sql(_REST_SQL, "rest_group")

SPREAD_BAND_BY_SEASON_SQL = f"""WITH {MATCHUPS_SQL}
SELECT season, {_SPREAD_BAND_SQL} AS spread_bucket, count(*) AS games_n,
       avg(CAST(target_home_win AS DOUBLE)) AS home_win_rate
FROM matchups GROUP BY 1, 2 ORDER BY 1, 2"""

MARKET_CALIBRATION_SQL = f"""WITH {MATCHUPS_SQL}
SELECT floor(market_home_implied_prob * 10) / 10.0 AS prob_bin, count(*) AS games_n,
       avg(market_home_implied_prob) AS mean_implied_prob, avg(CAST(target_home_win AS DOUBLE)) AS home_win_rate
FROM matchups GROUP BY 1 ORDER BY 1"""

TEAM_SEASON_RECORDS_SQL = f"""WITH {TEAM_GAMES_SQL}
SELECT team_id, season, count(*) AS games, CAST(sum(win) AS BIGINT) AS wins,
       count(*) - CAST(sum(win) AS BIGINT) AS losses,
       count(*) FILTER (WHERE points_for = points_against) AS ties,
       CAST(sum(points_for) AS BIGINT) AS points_for, CAST(sum(points_against) AS BIGINT) AS points_against,
       CAST(sum(win) AS DOUBLE) / count(*) AS win_pct
FROM team_rows GROUP BY team_id, season ORDER BY team_id, season"""

TEAM_LATEST_FORM_SQL = f"""WITH {TEAM_GAMES_SQL},
ordered AS (
    SELECT *, row_number() OVER (
        PARTITION BY team_id ORDER BY season DESC, gameday DESC, week DESC, game_id DESC, is_home DESC) AS back
    FROM team_rows
)
SELECT team_id,
       max(CASE WHEN back = 1 THEN game_id END) AS last_game_id,
       max(CASE WHEN back = 1 THEN gameday END) AS last_gameday,
       count(*) AS games_played, CAST(sum(win) AS BIGINT) AS wins, count(*) - CAST(sum(win) AS BIGINT) AS losses,
       CAST(sum(win) AS DOUBLE) / count(*) AS win_pct,
       avg(CAST(points_for AS DOUBLE)) AS points_for_pg, avg(CAST(points_against AS DOUBLE)) AS points_against_pg,
       avg(CAST(win AS DOUBLE)) FILTER (WHERE back <= 3) AS last3_win_pct,
       avg(CAST(points_for AS DOUBLE)) FILTER (WHERE back <= 3)
           - avg(CAST(points_against AS DOUBLE)) FILTER (WHERE back <= 3) AS last3_point_diff_pg
FROM ordered GROUP BY team_id ORDER BY team_id"""
